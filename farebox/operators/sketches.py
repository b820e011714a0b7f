"""Approximate aggregations using bounded-size sketches, for metrics whose exact computation would shuffle every ID."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from farebox.functions.basics import all_not_null
from farebox.operators.series import DAYS_PER_WEEK, lag_by_days, aggregate_trailing_days
from farebox.schemas import BYTES, DATE, LONG, columns
from farebox.sources.table import TableSpec

# Partitioned by day so that a day with late-arriving rides can be recomputed independently.
RIDER_SUMMARIES = TableSpec(
    "rider_summaries", columns(rides=LONG, sketch=BYTES, event_date=DATE), "event_date"
)

# 2^14 HyperLogLog registers: at most 16 KiB per day, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Bounds a quantile's relative rank error to 1/2000.
_QUANTILE_ACCURACY = 2_000

# Number of counters in a frequent-items sketch; the count error is at most 3.5/8192 of the total row count.
_SKETCH_COUNTERS = 6_000

# Per-task frequent-items sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 64


def build_rider_summaries(rides: DataFrame) -> DataFrame:
    """Build a ride count and a HyperLogLog sketch of passenger IDs for each day."""
    # Hash the IDs first because the sketch ignores the empty string, which is a valid ID.
    passenger_hash = when(all_not_null("passenger_id"), xxhash64("passenger_id"))
    return (
        rides.where(all_not_null("event_date"))
        .groupBy("event_date")
        .agg(
            count("*").alias("rides"),
            hll_sketch_agg(passenger_hash, _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def _estimate_distinct_passengers() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch", True))


def estimate_riders_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count rides and estimate distinct passengers from ``start_date`` to ``end_date``, inclusive."""
    return summaries.where(col("event_date").between(start_date, end_date)).agg(
        coalesce(F.sum("rides"), lit(0)).alias("rides"),
        _estimate_distinct_passengers().alias("passengers"),
    )


def estimate_active_riders(summaries: DataFrame) -> DataFrame:
    """Estimate distinct passengers for each day and for its trailing seven-day window."""
    return aggregate_trailing_days(
        summaries.withColumn("passengers", hll_sketch_estimate("sketch")),
        DAYS_PER_WEEK,
        lag_by_days(0, "rides").alias("rides"),
        lag_by_days(0, "passengers").alias("passengers"),
        _estimate_distinct_passengers().alias("passengers_7d"),
    )


def estimate_fare_quantiles(
    rides: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate fare percentiles per status. Each result is a fare observed for that status, not an interpolation."""
    quantiles = percentile_approx(
        "fare_usd", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        rides.where(all_not_null("fare_usd"))
        .groupBy("status")
        .agg(count("*").alias("fares"), quantiles.alias("fare"))
        .select(
            "status",
            "fares",
            inline(arrays_zip(lit(list(percentiles)).alias("percent"), "fare")),
        )
        .select("status", "percent", "fares", "fare")
    )


def find_frequent_passengers(rides: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Find passengers with at least ``min_share`` of all rides, with an error margin of 0.05% of all rides."""
    if not 0.001 <= min_share <= 1:
        raise ValueError(
            f"The sketch can find shares from 0.001 to 1, not {min_share}."
        )
    partial_sketches_df = (
        rides.where(all_not_null("passenger_id"))
        .groupBy(pmod(spark_partition_id(), _MERGE_GROUPS))
        .agg(
            count("*").alias("rows"),
            call_function(
                "approx_top_k_accumulate", col("passenger_id"), lit(_SKETCH_COUNTERS)
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input produces no rows, since Spark can't merge zero sketches.
    merged_df = partial_sketches_df.groupBy(lit(True)).agg(
        F.sum("rows").alias("total_rides"),
        call_function(
            "approx_top_k_combine", col("sketch"), lit(_SKETCH_COUNTERS)
        ).alias("sketch"),
    )
    candidates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(round(2 / min_share))
    )
    counts_df = merged_df.select(
        inline(candidates).alias("passenger_id", "rides"), "total_rides"
    )
    return counts_df.where(col("rides") >= min_share * col("total_rides"))
