import random
from collections import Counter

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from farebox.session import write_and_reread
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    ITEM_SCHEMA,
    LANGUAGES,
    generate_text,
    table,
    split_words,
    generate_language_text,
)
from tests.support import write_table

# Adds input columns whose names collide with columns that the stages produce.
CONFLICTING_SCHEMA = f"{DOCUMENT_SCHEMA}, kept string, score string, leaks string, document string, size string"


@pytest.fixture(scope="module")
def passage():
    return generate_language_text(random.Random(0), "north", 30)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, passage):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_table(
        corpus_dir / "benchmark.parquet",
        [{"item_id": 1, "text": passage}],
        StructType.fromDDL(ITEM_SCHEMA),
    )
    write_table(
        corpus_dir / "documents.parquet", [], StructType.fromDDL(DOCUMENT_SCHEMA)
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, folder, passage):
    rng = random.Random(1)
    clean_rows = [
        (n, generate_language_text(rng, lang, 150), lang, f"s{n % 3}")
        for n, lang in enumerate([*LANGUAGES] * 12)
    ]
    clean_rows += [
        (None, generate_language_text(rng, "north", 150), None, None),
        (30, generate_language_text(rng, "south", 50_000), "south", "s0"),
    ]
    dropped_by_stage = {
        "quality_rules": [
            (40, None),
            (41, ""),
            (42, "too short"),
            (43, clean_rows[0][1].upper(), "north"),
        ],
        "language_id": [(44, generate_text(rng, 15, "0123456789"), "north")],
        "jaccard_join": [
            clean_rows[1],
            (45, clean_rows[2][1]),
            (46, clean_rows[3][1] + " and one more line"),
        ],
        "decontamination": [
            (47, f"{generate_language_text(rng, 'north', 90)} {passage}", "north")
        ],
    }

    def pad_to_schema(rows):
        return [(*row, *[None] * (4 - len(row)), *"abcde") for row in rows]

    expected_rows = Counter(
        pad_to_schema(
            [*clean_rows, *(row for rows in dropped_by_stage.values() for row in rows)]
        )
    )
    docs_df = table(spark, expected_rows.elements(), CONFLICTING_SCHEMA)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = write_and_reread(stage(spark, docs_df, folder), name)
        expected_rows -= Counter(pad_to_schema(dropped_by_stage[name]))
        assert Counter(map(tuple, docs_df.collect())) == expected_rows, name

    word_count = sum(
        len(split_words(row.text))
        for row in mix_stage(spark, docs_df, folder).collect()
    )
    assert word_count == pytest.approx(
        1.5 * sum(len(split_words(row[1])) for row in clean_rows), abs=2
    )


@pytest.mark.parametrize("n_languages", [30, 100])
def test_language_filter_keeps_clean_documents_with_many_languages(
    spark, folder, n_languages
):
    rng = random.Random(n_languages)
    # Synthetic languages that all share one alphabet.
    syllables = {
        f"l{n}": [word[:3] for word in generate_text(rng, 40).split()]
        for n in range(n_languages)
    }
    rows = [
        (n, generate_text(rng, 60, syllables[lang]), lang)
        for n, lang in enumerate([*syllables] * 10)
    ]
    assert corpus_pipeline.keep_known_languages(
        spark, table(spark, rows), folder
    ).count() >= 0.99 * len(rows)


def test_empty_input_produces_no_shards(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
