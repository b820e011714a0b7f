"""Test importance resampling against a reference implementation on synthetic texts."""

import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from farebox.llm import plans
from farebox.llm.importance import (
    HashedNgrams,
    fit_importance,
    resample,
    add_importance_weights,
)
from tests.llm.support import (
    ITEM_SCHEMA,
    make_documents_df,
    generate_text,
    table,
    generate_language_text,
)
from tests.support import assert_same_rows, connect_duckdb, data_dir, get_executed_plan

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank", "n_words")


def reference_features(text, order=2, n_buckets=10_000) -> tuple[int, list[int]]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    ngrams = [
        " ".join(words[start : start + n])
        for n in range(1, order + 1)
        for start in range(len(words) - n + 1)
    ]
    return len(words), [zlib.crc32(ngram.encode()) % n_buckets for ngram in ngrams]


def reference_resample(
    documents, target_texts, percent=25, min_words=20, order=2, n_buckets=10_000
) -> list[tuple]:
    features = [reference_features(text, order, n_buckets) for _, text in documents]
    raw_counts = Counter(
        bucket for _, doc_buckets in features for bucket in doc_buckets
    )
    target_counts = Counter(
        bucket
        for text in target_texts
        for bucket in reference_features(text, order, n_buckets)[1]
    )
    totals = raw_counts.total() + n_buckets, target_counts.total() + n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * totals[0] / ((raw_counts[b] + 1) * totals[1])
            )
        )
        for b in raw_counts
    }
    rows = []
    for (doc_id, _), (n_words, doc_buckets) in zip(documents, features):
        weight = sum(log_ratios[bucket] for bucket in doc_buckets) // max(
            len(doc_buckets), 1
        )
        draw = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        rows.append(
            [doc_id, len(doc_buckets), weight, weight + gumbel_noise, None, n_words]
        )
    eligible = sorted(
        (row for row in rows if row[5] >= min_words),
        key=lambda row: (-row[3], row[0] is None, row[0]),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return rows


def run_resample(
    spark, documents, target_texts, percent=25, min_words=20, featurizer=HashedNgrams()
):
    documents = table(spark, documents)
    model = fit_importance(
        documents, table(spark, enumerate(target_texts), ITEM_SCHEMA), featurizer
    )
    return resample(
        add_importance_weights(documents, model), percent, min_words
    ).select(*RESULT_COLUMNS)


def test_plan_matches_reference_on_sample_corpus(spark):
    conn = connect_duckdb(data_dir("sf0.01"))
    documents = conn.sql("SELECT doc_id, text FROM documents")
    target = conn.sql("SELECT text FROM benchmark")
    expected = reference_resample(
        documents.fetchall(), [text for (text,) in target.fetchall()]
    )
    assert_same_rows(plans.importance_sample(spark, data_dir("sf0.01")), expected)


@pytest.mark.parametrize(
    ("order", "buckets", "percent"), [(1, 7, 100), (2, 10_000, 25), (3, 101, 60)]
)
def test_edge_cases_match_reference(spark, order, buckets, percent):
    rng = random.Random(order)
    fragments = [
        "a",
        "B",
        "7",
        "É",
        "é",
        "😀",
        " ",
        " ",
        " ",
        "\x00",
        "_",
        "\n",
        "--",
        "\x7f",
    ]
    texts = [None, "", "?!", "w" * 50_000, generate_text(rng, 250_000, "abc")]
    texts += [
        "".join(rng.choices(fragments, k=rng.choice([1, 2, 9, 60]))) for _ in range(150)
    ]
    documents = [
        *enumerate(texts, start=-5),
        *[(900, "said twice over again")] * 3,
        (None, "no id at all"),
    ]
    result_df = run_resample(
        spark,
        documents,
        texts[:3] + texts[100:],
        percent,
        3,
        HashedNgrams(order, buckets),
    )
    assert_same_rows(
        result_df,
        reference_resample(
            documents, texts[:3] + texts[100:], percent, 3, order, buckets
        ),
    )


def test_ngrams_do_not_cross_document_boundaries():
    texts = ["one two", None, "three", "", "four\x00five six"]
    actual = [
        pair
        for text_indices, buckets in HashedNgrams(3).of(pa.array(texts))
        for pair in zip(text_indices, buckets)
    ]
    assert sorted(actual) == sorted(
        (n, bucket)
        for n, text in enumerate(texts)
        for bucket in reference_features(text, 3)[1]
    )


@pytest.mark.parametrize("stretch_bytes", [0, 1, 4, 30])
@pytest.mark.parametrize("order", [1, 2, 4])
def test_each_ngram_is_counted_once_regardless_of_chunk_boundaries(
    monkeypatch, order, stretch_bytes
):
    monkeypatch.setattr("farebox.llm.importance._STRETCH_BYTES", stretch_bytes)
    rng = random.Random(order)
    texts = [
        None,
        *(
            "".join(rng.choices("aBé   \x00", k=rng.choice([0, 1, 5, 90])))
            for _ in range(60)
        ),
    ]
    actual = [
        pair
        for text_indices, buckets in HashedNgrams(order).of(pa.array(texts))
        for pair in zip(text_indices, buckets)
    ]
    expected = [
        (n, bucket)
        for n, text in enumerate(texts)
        for bucket in reference_features(text, order)[1]
    ]
    assert sorted(actual) == sorted(expected)


def test_multi_chunk_text_matches_reference(spark):
    documents = [
        (1, "short one"),
        (2, f"{generate_text(random.Random(4), 999)} " * 800),
    ]
    assert_same_rows(
        run_resample(spark, documents, ["short"], 100),
        reference_resample(documents, ["short"], 100),
    )


def test_peak_memory_is_bounded_for_very_long_text(monkeypatch):
    monkeypatch.setattr("farebox.llm.importance._STRETCH_BYTES", 10_000)
    texts = pa.array(["word " * 200_000])
    tracemalloc.start()
    try:
        assert sum(len(buckets) for _, buckets in HashedNgrams().of(texts)) == 399_999
        assert tracemalloc.get_traced_memory()[1] < 3 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_tie_at_cutoff_breaks_by_smallest_id(spark):
    df = table(
        spark,
        [(n, 30, 0) for n in [None, *range(9)]],
        "doc_id long, n_words long, weight long",
    )
    tied_df = resample(df, 0).withColumn("weight", -col("score"))
    ranks = {row.doc_id: row.rank for row in resample(tied_df, 45).collect()}
    assert ranks == {None: None, **{n: n + 1 if n < 4 else None for n in range(9)}}
    assert resample(tied_df, 100).where("doc_id IS NULL").first().rank == 10


def test_sample_is_biased_toward_target_distribution(spark):
    rng = random.Random(1)
    documents = [
        (n, generate_language_text(rng, "north" if n % 2 else "south", 60))
        for n in range(400)
    ]
    sampled = (
        run_resample(
            spark,
            documents,
            [generate_language_text(rng, "north", 200) for _ in range(200)],
        )
        .where("rank > 0")
        .collect()
    )
    assert len(sampled) == 100 and sum(row.doc_id % 2 for row in sampled) > 75


def test_handles_empty_input_and_empty_sample(spark):
    assert run_resample(spark, [], ["a b"]).collect() == []
    assert_same_rows(
        run_resample(spark, [(1, "a b")], []), reference_resample([(1, "a b")], [])
    )


def test_overwrites_colliding_columns_and_preserves_others(spark):
    extra_columns = {
        name: lit("x")
        for name in (
            "rank",
            "Weight",
            "score",
            "row",
            "copy",
            "position",
            "_block",
            "a.b",
        )
    }
    documents_df = make_documents_df(spark, ["a b c", "d e"])
    weighted_df = add_importance_weights(
        documents_df.withColumns(extra_columns),
        fit_importance(documents_df, documents_df),
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(weighted_df)
    rows = resample(weighted_df, 100, 1).orderBy("rank").collect()
    assert [
        (row.rank, row.weight, row["copy"], row.position, row["a.b"]) for row in rows
    ] == [(rank, 0, "x", "x", "x") for rank in (1, 2)]
    assert {row.text for row in rows} == {"a b c", "d e"}
