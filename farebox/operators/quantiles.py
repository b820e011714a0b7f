"""Exact per-group quantiles that scale to arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, rint, when

from farebox.functions.basics import any_of, all_not_null
from farebox.session import materialize


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per non-empty group, with a column for each of the named ``quantiles``.

    For n sorted values, quantile q is the value at zero-based rank q * (n - 1), with linear interpolation.
    Rows with a null key or value are ignored.

    Spark's ``percentile`` holds a whole group in memory. This function computes value counts first, then uses
    a histogram of unit-width buckets to locate the target ranks, and sorts only the buckets that contain them.
    """
    value_counts = materialize(
        df.where(all_not_null(*keys, value_col)).groupBy(*keys, value_col).count()
    )
    value_counts = value_counts.withColumn("band", rint(value_col))
    count, offset = col("count"), col("before")
    target_ranks = {name: q * (col("total") - 1) for name, q in quantiles.items()}

    def contains_rank(rank: Column) -> Column:
        return (offset <= rank) & (rank < offset + count)

    by_group = Window.partitionBy(*keys)
    target_buckets = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum(count).alias("count"))
        .withColumns(
            {
                "total": F.sum(count).over(by_group),
                "before": F.sum(count).over(by_group.orderBy("band")) - count,
            }
        )
        .where(
            any_of(
                contains_rank(floor(rank)) | contains_rank(ceil(rank))
                for rank in target_ranks.values()
            )
        )
        .drop("count")
    )
    by_bucket = Window.partitionBy(*keys, "band").orderBy(value_col)
    ranked = value_counts.join(target_buckets, [*keys, "band"]).withColumn(
        "before", offset + F.sum(count).over(by_bucket) - count
    )

    def interpolate(rank: Column) -> Column:
        lower, upper = (
            F.max(when(contains_rank(round_fn(rank)), col(value_col)))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * F.max(rank - floor(rank))

    return ranked.groupBy(*keys).agg(
        *(interpolate(rank).alias(name) for name, rank in target_ranks.items())
    )
