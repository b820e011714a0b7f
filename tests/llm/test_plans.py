"""Compare the predefined plans with their reference SQL on the sample dataset and on edge-case rows."""

import random

import pytest
from pyspark.sql.types import StructType

from farebox.llm import plans
from tests.llm.support import DOCUMENT_SCHEMA, PAGE_SCHEMA, generate_text
from tests.support import assert_matches_sql, connect_duckdb, data_dir, write_table

SQL_BY_PLAN = {
    plans.url_verdicts: plans.URL_VERDICTS_SQL,
    plans.warc_revisits: plans.WARC_REVISITS_SQL,
    plans.lattice_scores: plans.WORD_BASELINE_SQL,
    plans.quality_verdicts: plans.BASE_MEASURES_SQL,
    plans.similar_groups: plans.SIMILAR_GROUPS_SQL,
    plans.infill_examples: plans.INFILL_EXAMPLES_SQL,
}


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus with a small vocabulary and varied whitespace to produce many duplicates and ties."""
    rng = random.Random(7)
    corpus_dir = tmp_path_factory.mktemp("odd corpus")
    fragments = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "#|",
        "x\u00a0y",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1f",
    ]
    texts = [
        None,
        "",
        " \n ",
        generate_text(rng, 30_000, "ab"),
        "w" * 20_000,
        "one two three four five " * 4,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.choice([1, 3, 8, 40, 300])))
        for _ in range(120)
    ]
    texts += texts[:20]
    documents = [
        {
            "doc_id": 3 * n - 20,
            "text": text,
            "lang": rng.choice(["x", "y", None]),
            "source": None,
        }
        for n, text in enumerate(texts)
    ]
    urls = [
        None,
        "",
        "HTTP://WWW.Example.com/en/",
        "x://a.net/fr/?q",
        "example.com/en/",
        "http://b.example.com/en/#",
    ]
    pages = [
        {"page_id": 50 - n, "url": rng.choice(urls), "html": text}
        for n, text in enumerate(texts)
    ]
    write_table(
        corpus_dir / "documents.parquet", documents, StructType.fromDDL(DOCUMENT_SCHEMA)
    )
    write_table(corpus_dir / "pages.parquet", pages, StructType.fromDDL(PAGE_SCHEMA))
    return str(corpus_dir)


@pytest.mark.parametrize("dataset", ["sample", "odd"])
@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, odd_corpus, plan, dataset):
    corpus_dir = data_dir("sf0.01") if dataset == "sample" else odd_corpus
    sql_columns = [
        name
        for name, *_ in connect_duckdb(corpus_dir)
        .sql(f"DESCRIBE {SQL_BY_PLAN[plan]}")
        .fetchall()
    ]
    assert_matches_sql(
        plan(spark, corpus_dir).select(sql_columns),
        connect_duckdb(corpus_dir),
        SQL_BY_PLAN[plan],
    )
