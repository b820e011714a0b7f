"""Cluster documents by Jaccard similarity of word shingles. The join is exact, with no false negatives or positives.

1. Identical shingle sets are deduplicated.
2. Sets with too many unique shingles (found in no other set) to reach the threshold are pruned. For most sets, a
   sample of their shingles is enough to prove this.
3. Prefix filtering: the remaining sets' shingles are sorted by frequency. Two similar sets must share one of each
   set's rarest shingles, so each set is sent to the *anchors* of that prefix. A shingle's anchor is the smallest
   key among the sets that contain it.
4. Equivalent sets (``twins``) have the same size and differ only in unique shingles, so they are equally similar to
   every other set. Only one representative is joined, so a million pages from one template are compared as one.
5. The sets at each anchor are joined using a prefix tree, in blocks of bounded size. Each task returns per-set link
   counts and a spanning forest, never the matching pairs.
6. The forests are merged into connected components.

Shingles and whole sets are compared by 64-bit hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from farebox.llm.anchor_join import count_links, spanning_links
from farebox.llm.columns import make_text_udf, unique_column_name
from farebox.llm.shingles import ShingleSets
from farebox.operators.skew import lookup, lookup_stored
from farebox.session import write_and_reread

# The prefilter samples this multiple of the largest fraction of unique shingles a set can have and still match.
_PREFILTER_MARGIN = 1.6
_SLICE_BYTES = 4 << 20

_JoinStrategy = Callable[[DataFrame, Fraction], DataFrame]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two sets of ``width``-word shingles are linked if their Jaccard similarity is at least ``percent`` percent."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be from 1 to 100 percent."
            )

    def least_overlap(self, size: Column) -> Column:
        return call_function("div", size * self.percent + 99, lit(100))


def find_similar_documents(
    documents_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row, based on the full ``text``.

    Only A-Z is lowercased. ``component_id`` is the smallest ``doc_id`` in the row's connected component, and
    ``n_links`` is the number of other rows it is directly linked to. A null text, or one without words, has an
    empty shingle set and no links. Duplicate rows are treated like any other exact match. A null ``doc_id`` sorts
    last. Other columns are ignored, and empty input gives empty output.

    Counting every link in a cluster of near-duplicates is quadratic in the cluster size.
    """
    return _classify(documents_df, config, count_links).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def cluster_documents(
    documents_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Like ``find_similar_documents``, but omits ``n_links``, so the cost is linear in near-duplicate cluster size."""
    return _classify(documents_df, config, spanning_links).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    documents_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each connected component, with its columns unchanged.

    Rows with the same id and text are deduplicated to one. Rows without words have no links and are all kept. The
    components are the same as in ``find_similar_documents``. Links are not counted, so the cost of a large cluster
    of near-duplicates is linear in its size.
    """
    linked_df = _classify(documents_df, config, spanning_links).where(
        col("n_links") > 0
    )
    key_col = unique_column_name(documents_df, "row_key")
    keep_col = unique_column_name(documents_df, "stays")
    keep_flags_df = linked_df.groupBy(col("row_key").alias(key_col)).agg(
        bool_or("is_first").alias(keep_col), count("*").alias("n")
    )
    keep_flags_df = write_and_reread(
        keep_flags_df.where(~col(keep_col) | (col("n") > 1)).drop("n"), "fates"
    )

    flagged_df = lookup_stored(
        documents_df.withColumn(key_col, _row_key()), keep_flags_df, [key_col]
    )
    deduplicated_df = flagged_df.where(col(keep_col).isNull())
    if not keep_flags_df.where(col(keep_col)).isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.where(col(keep_col)).dropDuplicates([key_col])
        )
    return deduplicated_df.drop(key_col, keep_col)


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _classify(
    documents_df: DataFrame, config: SimilarityConfig, join_strategy: _JoinStrategy
) -> DataFrame:
    documents_df = documents_df.select("doc_id", "text", _row_key().alias("row_key"))

    def summarize_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, config.width)
        return pa.StructArray.from_arrays(
            [shingle_sets.keys(), np.diff(shingle_sets.offsets)],
            ["set_key", "n_shingles"],
        )

    summary = make_text_udf(
        summarize_shingles, "set_key long, n_shingles long", _SLICE_BYTES
    )("text")
    summaries_df = documents_df.select(
        "doc_id", "row_key", summary.alias("set")
    ).select("doc_id", "row_key", "set.*")
    # Each scan task outputs only a few narrow rows, so rebalance to avoid writing small files.
    summaries_df = write_and_reread(summaries_df.hint("rebalance"), "shingle_sets")

    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", "row_key")
    sets_df = summaries_df.where(col("n_shingles") > 0).groupBy("set_key", "n_shingles")
    sets_df = write_and_reread(
        sets_df.agg(count("*").alias("copies"), F.min(sort_key).alias("first")),
        "distinct_sets",
    )

    ordered_df = _build_ordered_sets(
        documents_df, _prefilter_sets(documents_df, sets_df, config), config
    )
    components_df = (
        sets_df.join(
            _compute_links(ordered_df, config, join_strategy), "set_key", "left"
        )
        .withColumn("n_links", col("copies") - 1 + coalesce("links", lit(0)))
        .where(col("n_links") > 0)
        .select(
            "set_key",
            "n_links",
            "first",
            coalesce("component", "set_key").alias("component"),
        )
    )
    components_df = write_and_reread(components_df, "set_classes")
    canonical_docs_df = components_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    components_df = lookup(components_df, canonical_docs_df, ["component"]).select(
        "set_key", "n_links", "leader"
    )
    return lookup_stored(summaries_df, components_df, ["set_key"]).withColumns(
        {
            "component_id": coalesce("leader.doc_id", "doc_id"),
            "n_links": coalesce("n_links", lit(0)),
            "is_first": col("leader.row_key") == col("row_key"),
        }
    )


def _prefilter_sets(
    documents_df: DataFrame, sets_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop sets with too many unique shingles to reach the threshold, checking only the lowest shingle hashes."""
    sample_fraction = _PREFILTER_MARGIN * (100 - config.percent) / 100

    def sample_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, config.width)
        return pa.StructArray.from_arrays(
            [shingle_sets.keys(), shingle_sets.lowest(sample_fraction).lists()],
            ["set_key", "shingles"],
        )

    sample = make_text_udf(
        sample_shingles, "set_key long, shingles array<long>", _SLICE_BYTES
    )("text")
    shingles_df = documents_df.select(sample.alias("set"))
    # With a plain explode, Spark would add a filter for empty arrays and evaluate the shingling UDF twice.
    shingles_df = shingles_df.select(
        "set.set_key", explode_outer("set.shingles").alias("shingle")
    )
    key_ranges_df = shingles_df.groupBy("shingle").agg(
        F.min("set_key").alias("set_key"), F.max("set_key").alias("last")
    )
    unique_counts_df = (
        key_ranges_df.where(
            col("shingle").isNotNull() & (col("set_key") == col("last"))
        )
        .groupBy("set_key")
        .count()
    )
    max_unique = col("n_shingles") - config.least_overlap(col("n_shingles"))
    candidates_df = sets_df.join(unique_counts_df, "set_key", "left").where(
        coalesce("count", lit(0)) <= max_unique
    )
    return write_and_reread(
        candidates_df.select("first.row_key", "set_key", "n_shingles", "copies"),
        "hopeful_sets",
    )


def _build_ordered_sets(
    documents_df: DataFrame, candidates_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each set with its ``shared`` shingles, rarest first, and the ``anchors`` of its prefix.

    The prefix is just long enough that any similar set must overlap it. Unique shingles sort first and count toward
    its length. Equivalent sets have the same ``kind``, and any two of them have ``overlap`` shingles in common.
    """
    shingle_udf = make_text_udf(
        lambda texts: ShingleSets.of(texts, config.width).lists(),
        "array<long>",
        _SLICE_BYTES,
    )
    texts_df = lookup_stored(
        documents_df, candidates_df.select("row_key", "set_key"), ["row_key"], "inner"
    )
    shingle_sets_df = texts_df.select(
        "set_key", shingle_udf("text").alias("shingles")
    ).dropDuplicates(["set_key"])
    shingles_df = write_and_reread(shingle_sets_df, "shingles").select(
        "set_key", explode("shingles").alias("shingle")
    )

    counts_df = shingles_df.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("set_key").alias("anchor")
    )
    # Materialize the counts so the join uses a plain exchange, where AQE can split partitions skewed by frequent shingles.
    counts_df = write_and_reread(counts_df.where(col("holders") > 1), "shingle_counts")
    shared_shingles = sort_array(
        collect_list(struct("holders", "shingle", "anchor"))
    ).alias("shared")
    sets_df = (
        shingles_df.join(counts_df.hint("merge"), "shingle")
        .groupBy("set_key")
        .agg(shared_shingles)
        .join(candidates_df, "set_key")
    )

    prefix_length = (
        F.size("shared") - config.least_overlap(col("n_shingles")) + 1
    ).cast("int")
    ordered_df = sets_df.where(prefix_length > 0).select(
        *("set_key", "n_shingles", "copies"),
        col("shared.holders").alias("holders"),
        col("shared.shingle").alias("shared"),
        array_distinct(F.slice("shared.anchor", 1, prefix_length)).alias("anchors"),
        xxhash64("n_shingles", "shared.shingle").alias("kind"),
        F.size("shared").cast("long").alias("overlap"),
    )
    return write_and_reread(ordered_df, "ordered_sets")


def _compute_links(
    ordered_df: DataFrame, config: SimilarityConfig, join_strategy: _JoinStrategy
) -> DataFrame:
    """Return each linked set's ``component`` and its number of ``links`` to documents of other sets.

    Only one representative from each group of equivalent sets takes part in the join.
    """
    groups_df = ordered_df.groupBy("kind").agg(
        F.min("set_key").alias("stand_in"),
        F.sum("copies").alias("kind_copies"),
        count("*").alias("twins"),
    )
    sets_df = lookup(
        ordered_df, groups_df.where(col("twins") > 1), ["kind"]
    ).withColumns(
        {
            "stand_in": coalesce("stand_in", "set_key"),
            "kind_copies": coalesce("kind_copies", "copies"),
        }
    )
    representatives_df = sets_df.where(col("stand_in") == col("set_key")).withColumn(
        "copies", col("kind_copies")
    )
    matches_df = join_strategy(
        representatives_df.select(ordered_df.columns).drop("kind", "overlap"),
        Fraction(config.percent, 100),
    )

    is_similar_in_group = 100 * col("overlap") >= config.percent * (
        2 * col("n_shingles") - col("overlap")
    )
    links_in_group = when(
        is_similar_in_group, col("kind_copies") - col("copies")
    ).otherwise(0)
    sets_df = sets_df.select("set_key", "stand_in", links_in_group.alias("to_twins"))
    sets_df = lookup(
        sets_df, matches_df.withColumnRenamed("set_key", "stand_in"), ["stand_in"]
    )
    total_links = col("to_twins") + coalesce("links", lit(0))
    return sets_df.where(total_links > 0).select(
        "set_key",
        total_links.alias("links"),
        coalesce("component", "stand_in").alias("component"),
    )
