"""Detect benchmark contamination: exact or lightly edited passages of benchmark items in documents."""

import logging
import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from farebox.llm.arrays import decode_texts
from farebox.llm.columns import make_text_udf, unique_column_name, with_struct_fields
from farebox.llm.qgram_filter import PassageIndex, MatchConfig
from farebox.llm.sparse_lookup import sparse_lookup
from farebox.session import write_and_reread

logger = logging.getLogger(__name__)

# Indexing this many benchmark characters takes about 100 MB per task. Larger benchmarks need multiple passes.
CHARS_PER_PASS = 2_000_000

_LEAKS = "array<struct<item_id:long,start:int,end:int,edits:int>>"
_SLICE_BYTES = 1 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    chars_per_pass: int = CHARS_PER_PASS,
) -> DataFrame:
    """Add a ``leaks`` column with the spans of ``text`` that match a window of a benchmark item's ``text``.

    Each leak has the ``item_id``, ``start`` and ``end`` character offsets, and the edit distance (``edits``) of its
    best window. Overlapping matches of the same item are merged. ``MatchConfig`` defines the match criteria.

    Null or empty texts have no leaks. Items too short to match reliably are skipped and logged in a warning.
    Benchmark items are deduplicated, and ``item_id`` may be null. Each document is searched independently and in
    full, so duplicate rows are preserved and empty input gives empty output. When multiple passes are needed, each
    one materializes only its matches.
    """
    items = benchmark.select(
        col("item_id").cast("long"), col("text").cast("binary")
    ).dropna(subset="text")
    n_passes = math.ceil(
        (items.agg(F.sum(length("text") + 1)).first()[0] or 0) / chars_per_pass
    )

    def find_leaks(pass_index: int) -> Column:
        pass_items = items.where(
            pmod(xxhash64("item_id", "text"), n_passes) == pass_index
        )
        return _match_benchmark_items(pass_items.distinct().toArrow(), config)

    leaks_col = unique_column_name(documents, "leaks")
    empty_leaks = array().cast(_LEAKS)
    if n_passes <= 1:
        result_df = documents.withColumn(
            leaks_col, find_leaks(0) if n_passes else empty_leaks
        )
    else:
        join_key = unique_column_name(documents, "digest")
        digest = unhex(sha2("text", 256))
        match_dfs = []
        for pass_index in range(n_passes):
            pass_df = with_struct_fields(
                documents.select("text"),
                struct(find_leaks(pass_index).alias(leaks_col)),
                [leaks_col],
            )
            pass_df = pass_df.select(explode(leaks_col).alias("leak"), "text").select(
                digest.alias(join_key), "leak"
            )
            match_dfs.append(write_and_reread(pass_df.distinct(), "hits"))
        leaks_df = (
            reduce(DataFrame.union, match_dfs)
            .groupBy(join_key)
            .agg(collect_list("leak").alias(leaks_col))
        )
        joined_df = sparse_lookup(
            documents.withColumn(join_key, digest),
            write_and_reread(leaks_df, "leaks"),
            join_key,
        )
        result_df = joined_df.drop(join_key).withColumn(
            leaks_col, coalesce(leaks_col, empty_leaks)
        )
    return with_struct_fields(
        result_df,
        struct(sort_array(array_distinct(leaks_col)).alias("leaks")),
        ["leaks"],
    ).drop(leaks_col)


def _match_benchmark_items(items: pa.Table, config: MatchConfig) -> Column:
    index = PassageIndex(decode_texts(items["text"].combine_chunks()), config)
    item_ids = items["item_id"].to_pylist()
    if skipped_ids := [item_ids[item_idx] for item_idx in index.too_short]:
        logger.warning(
            "Items of under %d characters aren't searched for: %s",
            config.q,
            skipped_ids,
        )

    def search(texts: pa.Array) -> list[list[tuple]]:
        leaks = [[] for _ in range(len(texts))]
        prev_key = None
        for text_idx, item_idx, start, end, edits in sorted(
            index.search(decode_texts(texts))
        ):
            if (text_idx, item_idx) == prev_key and start <= leaks[text_idx][-1][2]:
                _, start, prev_end, prev_edits = leaks[text_idx].pop()
                end = max(end, prev_end)
                edits = min(edits, prev_edits)
            leaks[text_idx].append((item_ids[item_idx], start, end, edits))
            prev_key = text_idx, item_idx
        return leaks

    return make_text_udf(search, _LEAKS, _SLICE_BYTES)("text")
