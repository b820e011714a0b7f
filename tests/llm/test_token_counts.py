import random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from farebox.llm import plans, prefix_bpe
from farebox.llm.prefix_bpe import PrefixTokenCounter
from farebox.llm.token_counts import count_tokens, tokens_in_prefix, truncate_to_budget
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    generate_text,
    table,
    tokenizer_path,
)
from tests.support import connect_duckdb, data_dir, get_executed_plan

TOKENIZER_PATH = tokenizer_path("byte_bpe_50k.json")
FRAGMENTS = (
    *(
        "'s",
        "'re",
        "'ll",
        "'ve",
        "'d",
        "'",
        "'S",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        " ",
        " ",
        "\x1c",
        "\x85",
    ),
    *(
        "a",
        "aaa",
        "the",
        "ing",
        " international",
        "é",
        "ß",
        "语言",
        "😀",
        "́",
        "12",
        "٣",
        "²",
        "!",
        "...",
        "==",
        "\0",
    ),
    *("<|endoftext|>", "<|endof", "|>", "l", "r", "e"),
)


@pytest.fixture(scope="module")
def encoded_length():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("together", [1, 400])
def test_prefix_counts_match_encoding_each_prefix_separately(encoded_length, together):
    rng = random.Random(together)
    counter = PrefixTokenCounter(TOKENIZER_PATH)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(400)]
    for start in range(0, len(texts), together):
        batch = texts[start : start + together]
        for text, counts in zip(batch, counter.tables(batch), strict=True):
            assert counts.tolist() == [
                encoded_length(text[:end]) for end in range(len(text) + 1)
            ], repr(text)


def test_segmenting_long_text_preserves_counts(encoded_length, monkeypatch):
    monkeypatch.setattr(prefix_bpe, "_SEGMENT_CHARS", 7)
    text = "".join(random.Random(1).choices(FRAGMENTS, k=600))
    (counts,) = PrefixTokenCounter(TOKENIZER_PATH).tables([text])
    assert counts.tolist() == [
        encoded_length(text[:end]) for end in range(len(text) + 1)
    ]


def test_counts_tokens_in_edge_case_and_very_long_texts(spark, encoded_length):
    rng = random.Random(2)
    texts = [
        None,
        "",
        " ",
        "a" * 50_001,
        " " * 20_000,
        generate_text(rng, 400_000),
        generate_text(rng, 3_000).replace(" ", ""),
    ]
    results = collect_by_id(
        count_tokens(make_documents_df(spark, texts), TOKENIZER_PATH).select(
            "doc_id", "n_tokens"
        )
    )
    assert [results[n].n_tokens for n in range(len(texts))] == [
        encoded_length(text or "") for text in texts
    ]


def test_stored_prefix_table_supports_token_budget_queries(spark, encoded_length):
    texts = [
        None,
        "",
        "We'll internationalize  the 语言 model.",
        generate_text(random.Random(3), 40),
    ]
    counts_df = count_tokens(
        make_documents_df(spark, texts), TOKENIZER_PATH, [0, 5], keep_table=True
    )
    result_df = counts_df.select(
        "text",
        "fit_chars",
        truncate_to_budget(5).alias("cut"),
        tokens_in_prefix(9).alias("in_nine"),
    )
    for row in result_df.collect():
        text = row.text or ""
        max_prefix_length = max(
            end for end in range(len(text) + 1) if encoded_length(text[:end]) <= 5
        )
        assert (row.fit_chars, row.cut or "", row.in_nine) == (
            [0, max_prefix_length],
            text[:max_prefix_length],
            encoded_length(text[:9]),
        )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    schema = "doc_id long, text string, n_tokens string, _record string, `a.b` int"
    documents_df = table(spark, [(None, "one two", "old", "kept", 1)] * 2, schema)
    assert [
        tuple(row) for row in count_tokens(documents_df, TOKENIZER_PATH).collect()
    ] == [(None, "one two", 2, "kept", 1, [])] * 2
    assert count_tokens(documents_df.limit(0), TOKENIZER_PATH).collect() == []


def test_filter_on_token_count_evaluates_udf_once(spark):
    filtered_df = count_tokens(make_documents_df(spark, ["a"]), TOKENIZER_PATH).where(
        col("n_tokens") > 1
    )
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        PrefixTokenCounter(tokenizer_path("word_bpe_49k.json"))


def test_token_counts_plan_matches_tokenizers_library(spark, encoded_length):
    documents = (
        connect_duckdb(data_dir("sf0.01"))
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    results = collect_by_id(plans.token_counts(spark, data_dir("sf0.01")))
    for doc_id, text in documents:
        n_tokens = encoded_length(text)
        assert results[doc_id][1:4] == (len(text.encode()), n_tokens, n_tokens > 512)
