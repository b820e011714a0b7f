"""Assign blocks from multiple sources to shards with the distribution of a uniform shuffle, without shuffling them.

In a uniform shuffle, the per-source block counts in the first half of the shards follow a multivariate
hypergeometric distribution. Sampling those counts and recursing into each half gives the exact number of blocks
each shard takes from each source (Sanders et al., "Efficient Parallel Random Sampling", 2018). All randomness
is hash-based, so a retried task produces the same assignment.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    ceil,
    col,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from farebox.functions.basics import array_literal, bind_once
from farebox.llm.columns import uniform
from farebox.session import get_shuffle_partitions, write_and_reread

# Sampling only considers outcomes within _TAIL_STDDEVS * (stddev + 1) of the mean. The total probability of the
# remaining outcomes is below double precision.
_TAIL_STDDEVS = 12
_SHUFFLE_ROUNDS = 48
# Materialize and repartition the tree nodes after this many levels.
_LEVELS_PER_JOB = 8


def assign_blocks_to_shards(
    spark: SparkSession, quotas: list[int], blocks_per_shard: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` and a ``position`` in it to each ``block`` of each ``source_no`` (an index into ``quotas``).

    Shard sizes differ by at most one block. Each shard takes a disjoint range from a permutation of each source's
    blocks, then orders its blocks with a shard-specific permutation.
    """
    allocations_df = split_quotas(
        spark, quotas, math.ceil(sum(quotas) / blocks_per_shard), seed
    )
    prefix_sums = aggregate(
        "counts",
        array(_long_literal(0)),
        lambda acc, n: array_append(acc, element_at(acc, -1) + n),
    )
    exploded_df = allocations_df.select(
        "shard",
        _array_sum(col("counts")).alias("blocks"),
        posexplode(arrays_zip("counts", "firsts", prefix_sums.alias("slots"))).alias(
            "source_no", "share"
        ),
    ).where(col("share.counts") > 0)
    exploded_df = exploded_df.withColumn(
        "step", explode(sequence(_long_literal(0), col("share.counts") - 1))
    )

    quota = get(array_literal(quotas, "long"), col("source_no"))
    block = permute_index(
        col("share.firsts") + col("step"),
        quota,
        _derive_key(seed, "block", "source_no"),
    )
    position = permute_index(
        col("share.slots") + col("step"),
        col("blocks"),
        _derive_key(seed, "position", "shard"),
    )
    return exploded_df.select(
        "source_no", block.alias("block"), "shard", position.alias("position")
    )


def split_quotas(
    spark: SparkSession, quotas: list[int], num_shards: int, seed: int
) -> DataFrame:
    """Return one row per ``shard`` with its per-source block ``counts`` and range start offsets (``firsts``)."""
    base_size, remainder = divmod(sum(quotas), max(num_shards, 1))
    low, high = col("shard"), col("end")
    middle = shiftright(low + high + 1, 1)
    left_capacity = (
        (middle - low) * base_size
        + least(middle, lit(remainder))
        - least(low, lit(remainder))
    )

    def make_node(shard: Column, end: Column, counts: Column, starts: Column) -> Column:
        return struct(
            shard.alias("shard"),
            end.alias("end"),
            counts.alias("counts"),
            starts.alias("firsts"),
        )

    def split_node(left_counts: Column) -> Column:
        right_counts = zip_with(
            "counts", left_counts, lambda total, left_count: total - left_count
        )
        right_starts = zip_with(
            "firsts", left_counts, lambda start, left_count: start + left_count
        )
        return array(
            make_node(low, middle, left_counts, col("firsts")),
            make_node(middle, high, right_counts, right_starts),
        )

    root = make_node(
        _long_literal(0),
        _long_literal(num_shards),
        array_literal(quotas, "long"),
        array_literal([0] * len(quotas), "long"),
    )
    nodes_df = spark.range(min(num_shards, 1), numPartitions=1).select(
        inline(array(root))
    )
    for level in range(max(num_shards - 1, 0).bit_length()):
        if level and level % _LEVELS_PER_JOB == 0:
            nodes_df = write_and_reread(nodes_df, "mix_tree").repartition(
                get_shuffle_partitions(spark), "shard"
            )
        left_counts = multivariate_hypergeometric(
            col("counts"), left_capacity, _derive_key(seed, "split", "shard", "end")
        )
        nodes_df = nodes_df.select(inline(bind_once(left_counts, split_node))).where(
            low < high
        )
    return nodes_df.drop("end").repartition(get_shuffle_partitions(spark), "shard")


def multivariate_hypergeometric(counts: Column, draws: Column, key: Column) -> Column:
    """Sample the number of items per category in ``draws`` draws without replacement, given category ``counts``."""

    def make_state(
        remaining_items: Column, remaining_draws: Column, sampled_counts: Column
    ) -> Column:
        return struct(
            remaining_items.alias("items"),
            remaining_draws.alias("to_draw"),
            sampled_counts.alias("drawn"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        sampled_count = hypergeometric(
            acc["items"], count, acc["to_draw"], xxhash64(key, F.size(acc["drawn"]))
        )
        return bind_once(
            sampled_count,
            lambda n: make_state(
                acc["items"] - count, acc["to_draw"] - n, array_append(acc["drawn"], n)
            ),
        )

    initial_state = make_state(
        _array_sum(counts), draws.cast("long"), array().cast("array<long>")
    )
    return aggregate(counts, initial_state, sample_category, lambda acc: acc["drawn"])


def hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement from ``population`` items.

    ``successes`` is the number of successes in the population. Uses single-pass weighted reservoir sampling over
    the outcomes, deriving each outcome's weight from the previous one.
    """
    success_rate = successes / greatest(population, lit(1))
    mean = draws * success_rate
    margin = _TAIL_STDDEVS * (
        sqrt(mean * (1 - success_rate) * (1 - draws / greatest(population, lit(1)))) + 1
    )
    lower_bound = greatest(
        _long_literal(0), draws + successes - population, floor(mean - margin)
    )
    upper_bound = least(successes, draws, ceil(mean + margin))

    def make_state(weight: Column, total_weight: Column, selected: Column) -> Column:
        return struct(
            weight.alias("weight"), total_weight.alias("seen"), selected.alias("kept")
        )

    def update_reservoir(acc: Column, n: Column) -> Column:
        total_weight = acc["seen"] + acc["weight"]
        selected = when(uniform(key, n) * total_weight < acc["weight"], n).otherwise(
            acc["kept"]
        )
        ratio = (
            (successes - n)
            / (n + 1)
            * (draws - n)
            / (population - successes - draws + n + 1)
        )
        return make_state(acc["weight"] * ratio, total_weight, selected)

    initial_state = make_state(lit(1.0), lit(0.0), lower_bound)
    return aggregate(
        sequence(lower_bound, upper_bound),
        initial_state,
        update_reservoir,
        lambda acc: acc["kept"],
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed permutation of 0 to ``size`` - 1 (Hoang et al., "swap-or-not", 2012)."""

    def swap_or_not(current: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - current, size)
        return bind_once(
            partner,
            lambda other: when(
                xxhash64(key, round_no, greatest(current, other)) < 0, other
            ).otherwise(current),
        )

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _derive_key(seed: int, purpose: str, *column_names: str) -> Column:
    return xxhash64(lit(seed), lit(purpose), *column_names)


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, _long_literal(0), lambda total, count: total + count)


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
