"""Run a predefined text-processing plan: ``python -m farebox.llm --help``."""

import argparse
import inspect

from farebox.llm import plans
from farebox.session import build_session


def main() -> None:
    plans_by_name = {
        name: function
        for name, function in inspect.getmembers(plans, inspect.isfunction)
        if function.__module__ == plans.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="farebox.llm", description="Prepare text for training language models."
    )
    parser.add_argument("plan", choices=plans_by_name)
    parser.add_argument(
        "data_dir", help="holds documents.parquet, pages.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    parser.add_argument("--master", help="by default whatever spark-submit was given")
    args = parser.parse_args()

    result = plans_by_name[args.plan](build_session(args.master), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
