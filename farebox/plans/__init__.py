"""Predefined pipelines that run the library against a dataset directory.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Plans that need
their own tables create them in a new database in the shared folder and never modify the dataset.

If a result can be expressed in SQL, the constant ``<NAME>_SQL`` next to the function ``<name>`` holds the
equivalent DuckDB query, over views named after the dataset's tables. The tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farebox.plans import (
    dashboard,
    ingest,
    live,
    messages,
    models,
    quality,
    reports,
    rides,
    tables,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in (
            dashboard,
            rides,
            messages,
            tables,
            ingest,
            upkeep,
            live,
            quality,
            reports,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return the plan's DuckDB reference query, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
