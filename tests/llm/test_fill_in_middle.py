"""Test the fill-in-the-middle (FIM) transform against a reference implementation on synthetic texts."""

import hashlib
import random
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr, lit

from farebox.llm.fill_in_middle import (
    CHAR_UNIT_PATTERN,
    LINE_UNIT_PATTERN,
    WORD_UNIT_PATTERN,
    Sentinels,
    apply_fim,
    invert_fim,
)
from tests.llm.support import make_documents_df, generate_text, table
from tests.support import assert_same_rows, get_executed_plan

RESULT_COLUMNS = ("doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output")


def reference_fill_in_middle(
    doc_id, text, unit_pattern, fim_percent, spm_percent
) -> tuple:
    text = text or ""
    units = re.findall(unit_pattern, text)
    digest = hashlib.sha256(
        f"42:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= fim_percent:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (units[:low], units[low:high], units[high:])
    )
    if draws[3] % 100 < spm_percent:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def make_edge_case_documents() -> list[tuple]:
    rng = random.Random(3)
    fragments = [
        "a",
        "é",
        "😀",
        "e\u0301",
        "\u00a0",
        "\x00",
        "\x1c",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "<",
        ">",
        "<P",
        "M>",
    ]
    texts = [
        None,
        "",
        " ",
        "\n\n",
        "word",
        "has <S> inside",
        " " * 100_000,
        "w" * 100_000,
        generate_text(rng, 100_000),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.choice([1, 2, 6, 40]))) for _ in range(300)
    ]
    return [
        *enumerate(texts, start=-3),
        *[(500, "said twice over")] * 2,
        (None, "no id at all"),
    ]


@pytest.mark.parametrize(
    ("unit", "percent", "spm"),
    [
        (WORD_UNIT_PATTERN, 50, 80),
        (WORD_UNIT_PATTERN, 100, 50),
        (LINE_UNIT_PATTERN, 90, 0),
        (CHAR_UNIT_PATTERN, 100, 100),
    ],
)
def test_edge_cases_match_reference_and_round_trip(spark, unit, percent, spm):
    documents = make_edge_case_documents()
    result_df = apply_fim(table(spark, documents), percent, spm, unit)
    expected = [
        (*reference_fill_in_middle(doc_id, text, unit, percent, spm), text or "")
        for doc_id, text in documents
    ]
    assert_same_rows(result_df.select(*RESULT_COLUMNS, invert_fim()), expected)


def test_splits_fourteen_million_word_text_without_truncation(spark):
    n_words = 14_000_000
    long_text_df = spark.range(1).select(
        col("id").alias("doc_id"), expr(f"repeat(' a', id + {n_words})").alias("text")
    )
    digest = hashlib.sha256(b"42:0").hexdigest()
    low, high = sorted(
        int(digest[offset : offset + 8], 16) % (n_words + 1) for offset in (0, 8)
    )
    splits = (
        apply_fim(long_text_df, 100)
        .select("n_units", "prefix_chars", "middle_chars")
        .collect()
    )
    assert splits == [(n_words, 2 * low, 2 * (high - low))]


def test_custom_sentinels_round_trip(spark):
    sentinels = Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
    result_df = apply_fim(
        make_documents_df(spark, ["a <P> b c", "a <|mid|> b"]),
        100,
        0,
        sentinels=sentinels,
    )
    first, second = (
        result_df.withColumn("back", invert_fim(sentinels=sentinels))
        .orderBy("doc_id")
        .collect()
    )
    assert first.output.startswith("<|pre|>") and (first.form, first.back) == (
        "psm",
        first.text,
    )
    assert (second.form, second.output) == ("plain", second.text)


@pytest.mark.parametrize(
    "marks", [("<P>", "<P>"), ("", "<S>"), ("##", "<S>"), ("ab", "bc")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="told apart"):
        Sentinels(*marks)


def test_rejects_invalid_unit_patterns(spark):
    for unit_pattern in ("(a)", "a*"):
        with pytest.raises(ValueError, match="not be empty, nor capture"):
            apply_fim(make_documents_df(spark, ["a"]), unit=unit_pattern)
    with pytest.raises(PythonException, match="cover"):
        apply_fim(make_documents_df(spark, ["a" * 100 + " b"]), unit="a+").collect()


def test_invalid_utf8_becomes_replacement_characters(spark):
    invalid_utf8_df = make_documents_df(spark, [None]).withColumn(
        "text", lit(b"a \xff b \xe2\x82").cast("string")
    )
    assert apply_fim(invalid_utf8_df, 100).select("n_units", invert_fim()).first() == (
        4,
        "a \ufffd b \ufffd",
    )


def test_handles_empty_input_and_column_collisions(spark):
    assert apply_fim(make_documents_df(spark, [])).collect() == []
    documents_df = make_documents_df(spark, ["a b c"]).withColumns(
        {"form": lit(1), "Output": lit(2), "_cuts": lit(3)}
    )
    result_df = apply_fim(documents_df, 100, 0)
    assert result_df.select("form", invert_fim(), "_cuts", "text").first() == (
        "psm",
        "a b c",
        3,
        "a b c",
    )
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
