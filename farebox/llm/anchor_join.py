"""Similarity self-join of ordered shingle sets that share an anchor, using prefix trees of bounded size.

Each input row has a ``set_key``, ``n_shingles``, ``copies``, the shingles it has in common with other sets
(``shared``), their frequencies (``holders``), and its ``anchors``. The sets of each anchor are hash-partitioned into
blocks. A task processes one *cell*: a build-side block that is indexed in the trie and a probe-side block.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from farebox.llm.arrays import lengths_to_offsets
from farebox.llm.set_trie import SetTrie
from farebox.operators.components import component_roots
from farebox.operators.ordering import get_top_rows_per_group
from farebox.operators.skew import lookup, lookup_stored
from farebox.session import get_shuffle_partitions, write_and_reread

# Approximate upper limits on the sets and shingles per block. Each task holds two blocks in memory.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 19

# Anchors with more blocks than this are skewed: two pre-clustering rounds shuffle less than joining all block pairs.
CROWD_BLOCKS = 2

_ROUNDING = 1e-9


def count_links(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each linked set with its ``component`` and ``links``, the exact count of matching documents in other sets."""
    return _totals(
        _join_blocks(
            _explode_anchors(sets_df).withColumn("settled", lit(False)), threshold
        )
    )


def spanning_links(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the same sets and components as ``count_links``. ``links`` is positive, but only counts the matches seen.

    Skewed anchors are pre-clustered: their sets are partitioned into blocks twice, with different hash salts, and
    each block is self-joined, which connects near-duplicates. The largest cluster of each anchor, and any other
    cluster that exceeds one block, is marked ``settled``: links within it cannot change the components. All
    remaining pairs are then joined, except those between two clusters that are provably too far apart, so no link
    that affects the components is missed.
    """
    exploded_df = _explode_anchors(sets_df)
    skewed_anchors = exploded_df.groupBy("anchor").agg(
        _blocks(lit(True)).alias("blocks")
    )
    skewed_anchors = write_and_reread(
        skewed_anchors.where(col("blocks") > CROWD_BLOCKS), "crowds"
    )
    if skewed_anchors.isEmpty():
        return count_links(sets_df, threshold)

    skewed_df = lookup_stored(exploded_df, skewed_anchors, ["anchor"], "inner")
    salted_df = skewed_df.withColumn("deal", explode(array(lit(0), lit(1))))
    cell = struct(
        "anchor",
        "deal",
        pmod(xxhash64("deal", "set_key"), col("blocks")).alias("block"),
    )
    salted_df = salted_df.withColumns(
        {"cell": cell, "stored": lit(True), "probes": lit(True)}
    )
    # Drop the other anchors so a pair isn't deferred to a smaller anchor, where it might be split across blocks.
    initial_forests = _join_cells(
        salted_df.withColumn("anchors", array("anchor")), threshold
    )

    clustered_df = lookup_stored(
        exploded_df, _connected_components(initial_forests), ["set_key"]
    )
    clustered_df = clustered_df.withColumn(
        "component", coalesce("component", "set_key")
    )
    sizes = clustered_df.groupBy("anchor", "component").agg(
        count("*").alias("n"), _blocks(lit(True)).alias("blocks")
    )
    sizes = write_and_reread(sizes.where(col("n") > 1), "group_sizes")
    largest = get_top_rows_per_group(
        sizes, ["anchor"], [desc("n"), asc("component")], 1
    ).drop("position")
    settled_clusters = (
        largest.union(sizes.where(col("blocks") > 1))
        .distinct()
        .withColumn("settled", lit(True))
    )
    settled_clusters = write_and_reread(settled_clusters.drop("n"), "families")

    clustered_df = lookup_stored(
        clustered_df, settled_clusters, ["anchor", "component"]
    ).fillna(False, "settled")
    forests = initial_forests.union(_join_blocks(clustered_df, threshold))
    if not settled_clusters.groupBy("anchor").count().where(col("count") > 1).isEmpty():
        forests = forests.union(
            _join_clusters(clustered_df.where("settled"), threshold)
        )
    return _totals(forests)


def _join_clusters(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Join the settled clusters of each anchor with each other, pruning cluster pairs that cannot match.

    A cluster's *pivot* is its set with the smallest key, and its radius is the largest distance from the pivot to a
    member. Jaccard distance satisfies the triangle inequality, so two clusters cannot be linked if every set in one
    is further from the other's pivot than that cluster's radius plus ``1 - threshold``.
    """
    pivots = members.where(col("set_key") == col("component")).groupBy("anchor")
    pivots = pivots.agg(
        collect_list(struct("component", "blocks", "n_shingles", "shared")).alias(
            "pivots"
        )
    )
    members = lookup(members, pivots.where(size("pivots") > 1), ["anchor"], "inner")

    overlap = size(array_intersect("shared", "pivot.shared"))
    distance = 1 - overlap / (col("n_shingles") + col("pivot.n_shingles") - overlap)
    distance_bounds = members.withColumn("pivot", explode("pivots")).groupBy(
        "anchor",
        "component",
        "blocks",
        col("pivot.component").alias("other"),
        col("pivot.blocks").alias("theirs"),
    )
    distance_bounds = distance_bounds.agg(
        F.min(distance).alias("nearest"), F.max(distance).alias("furthest")
    )
    is_own_pivot = col("component") == col("other")
    pivot_window = Window.partitionBy("anchor", "other")
    gap = col("nearest") - F.max(when(is_own_pivot, col("furthest"))).over(pivot_window)
    pair_window = Window.partitionBy(
        "anchor", least("component", "other"), greatest("component", "other")
    )
    pairs = distance_bounds.withColumn("gap", gap).withColumn(
        "gap", F.max("gap").over(pair_window)
    )
    candidates = pairs.where(
        ~is_own_pivot & (col("gap") <= float(1 - threshold) + _ROUNDING)
    ).groupBy("anchor", "component")
    candidates = candidates.agg(collect_list(struct("other", "theirs")).alias("close"))

    cells = lookup(
        members.drop("pivots"), candidates, ["anchor", "component"], "inner"
    ).select("*", inline("close"))
    cells = cells.withColumn(
        "block", explode(sequence(lit(0).cast("long"), col("theirs") - 1))
    )
    block_ids = array("component", pmod(xxhash64("set_key"), col("blocks"))), array(
        "other", "block"
    )
    cell = struct(
        "anchor", concat(least(*block_ids), greatest(*block_ids)).alias("ends")
    )
    is_build_side = block_ids[0] < block_ids[1]
    cell_columns = {"cell": cell, "stored": is_build_side, "probes": ~is_build_side}
    return _join_cells(cells.withColumns(cell_columns), threshold)


def _explode_anchors(sets_df: DataFrame) -> DataFrame:
    return sets_df.withColumn("anchor", explode("anchors"))


def _blocks(condition: Column) -> Column:
    """Return an aggregate for the number of blocks needed by the sets in a group that satisfy ``condition``."""
    n_sets = count_if(condition)
    n_shingles = F.sum(when(condition, size("shared")).otherwise(0))
    return least(
        ceil(greatest(n_sets / BLOCK_SETS, n_shingles / BLOCK_SHINGLES)), n_sets
    )


def _join_blocks(df: DataFrame, threshold: Fraction) -> DataFrame:
    """Join each open (unsettled) block with itself and every later block. ``settled`` blocks are numbered last."""
    is_settled = col("settled")
    n_open = col("open_blocks")
    n_settled = col("settled_blocks")
    block_counts = df.groupBy("anchor").agg(
        _blocks(~is_settled).alias("open_blocks"),
        _blocks(is_settled).alias("settled_blocks"),
        count("*").alias("n"),
    )
    df = lookup(
        df,
        block_counts.where((col("n") > 1) & (n_open > 0)).drop("n"),
        ["anchor"],
        "inner",
    )

    offset = when(is_settled, n_open).otherwise(0)
    n_blocks = when(is_settled, n_settled).otherwise(n_open)
    block = offset + pmod(xxhash64("set_key"), n_blocks)
    other = col("other")
    other_blocks = sequence(
        lit(0).cast("long"), when(is_settled, n_open).otherwise(n_open + n_settled) - 1
    )
    cell = struct(
        "anchor", least(block, other).alias("low"), greatest(block, other).alias("high")
    )
    cells = df.withColumn("other", explode(other_blocks))
    return _join_cells(
        cells.withColumns(
            {"cell": cell, "stored": block <= other, "probes": block >= other}
        ),
        threshold,
    )


def _join_cells(cells: DataFrame, threshold: Fraction) -> DataFrame:
    cells = cells.select(
        "cell",
        "stored",
        "probes",
        "set_key",
        "n_shingles",
        "copies",
        "holders",
        "shared",
        "anchors",
    )
    # A cell's cost is superlinear in its size, so fix the partition count to stop AQE coalescing small partitions.
    cells = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), "cell"
    ).groupBy("cell")
    forests = cells.applyInArrow(
        lambda cell: _join_cell(cell, threshold), "set_key long, links long, root long"
    )
    return write_and_reread(forests.hint("rebalance"), "set_links")


def _connected_components(forests: DataFrame) -> DataFrame:
    """Return the ``component`` of each set, omitting each component's smallest key, which serves as its ID."""
    roots = component_roots(
        forests.select(col("set_key").alias("node"), col("root").alias("parent"))
    )
    return roots.select(col("node").alias("set_key"), col("parent").alias("component"))


def _totals(forests: DataFrame) -> DataFrame:
    link_counts = forests.groupBy("set_key").agg(F.sum("links").alias("links"))
    link_counts = link_counts.join(_connected_components(forests), "set_key", "left")
    return link_counts.withColumn("component", coalesce("component", "set_key"))


def _join_cell(cell: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set in the cell with its count of matching documents and its root in a spanning forest.

    A pair that shares several anchors is only counted at the smallest one.
    """
    keys, sizes, copies, is_build, is_probe = (
        cell[name].to_numpy()
        for name in ("set_key", "n_shingles", "copies", "stored", "probes")
    )
    sets, n_elements = _rank_by_frequency(cell)
    anchor = cell["cell"][0]["anchor"].as_py()
    smaller_anchors = [
        {other for other in anchors if other < anchor}
        for anchors in cell["anchors"].to_pylist()
    ]
    mask_by_anchor: dict[int, np.ndarray] = {}
    for row, anchors in enumerate(smaller_anchors):
        for other in anchors:
            mask_by_anchor.setdefault(other, np.zeros(len(keys), bool))[row] = True

    links = np.zeros(len(keys), np.int64)
    roots = np.arange(len(keys))
    build_rows = np.flatnonzero(is_build)
    probe_rows = np.flatnonzero(is_probe)
    trie = SetTrie([sets[n] for n in build_rows], sizes[build_rows])
    for row, matches in trie.similar(
        [sets[n] for n in probe_rows], sizes[probe_rows], n_elements, threshold
    ):
        row = build_rows[row]
        matches = probe_rows[matches]
        matches = matches[(matches > row) | ~is_build[matches]]
        for other in smaller_anchors[row]:
            matches = matches[~mask_by_anchor[other][matches]]
        links[row] += copies[matches].sum()
        links[matches] += copies[row]
        if (roots[matches] != roots[row]).any():
            roots[np.isin(roots, roots[matches])] = roots[row]

    # Use the smallest key as the root so that forests from different cells mostly agree.
    min_keys = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(min_keys, roots, keys)
    return pa.table({"set_key": keys, "links": links, "root": min_keys[roots]}).filter(
        links > 0
    )


def _rank_by_frequency(cell: pa.Table) -> tuple[list[np.ndarray], int]:
    """Encode sets as corpus frequency ranks, most frequent first, so that near-duplicates share long trie prefixes."""
    shingles = cell["shared"].combine_chunks()
    frequencies = cell["holders"].combine_chunks().flatten().to_numpy()
    distinct, first_index, inverse = np.unique(
        shingles.flatten().to_numpy(), return_index=True, return_inverse=True
    )
    rank = np.empty(len(distinct), np.int64)
    rank[np.argsort(frequencies[first_index], kind="stable")] = np.arange(
        len(distinct)
    )[::-1]
    split_offsets = lengths_to_offsets(shingles.value_lengths().to_numpy())[1:-1]
    return [ranks[::-1] for ranks in np.split(rank[inverse], split_offsets)], len(
        distinct
    )
