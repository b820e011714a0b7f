"""Time series metrics for rides. Each pre-aggregates so that later steps process one row per time bucket."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
)

from farebox.domain import CANCELLED, COMPLETED
from farebox.functions.basics import all_not_null
from farebox.functions.clock import (
    HOUR,
    MINUTE,
    date_of,
    time_bucket,
    timestamp_from_date,
)
from farebox.operators.summarize import REVENUE, RIDES, GroupKey, summarize
from farebox.session import materialize

ZOOM_LEVELS = ("minute", "hour", "day", "week", "month")
MINUTES_PER_DAY = 24 * 60
DAYS_PER_WEEK = 7


def rollup_zoom_levels(
    rides: DataFrame, units: Sequence[str] = ZOOM_LEVELS
) -> DataFrame:
    """Roll up per-minute ride counts and revenue into time buckets for each of ``units``."""
    buckets = [
        struct(
            lit(unit).alias("unit"),
            time_bucket("minute", unit).cast("timestamp_ntz").alias("bucket_start"),
        )
        for unit in units
    ]
    return (
        summarize(rides, [RIDES, REVENUE], [GroupKey("started_at", "minute")])
        .select(inline(array(*buckets)), "rides", "revenue")
        .groupBy("unit", "bucket_start")
        .agg(F.sum("rides").alias("rides"), F.sum("revenue").alias("revenue"))
    )


def fill_minute_gaps(rides: DataFrame, window_size: int = 15) -> DataFrame:
    """Return zero-filled per-minute counts for each day with rides, with a ``window_size``-minute moving average."""
    counts_df = materialize(
        summarize(
            rides.where(all_not_null("started_at")),
            [RIDES],
            [GroupKey("started_at", "minute")],
        )
    )
    # Start each day's grid before midnight so its first moving averages include the end of the previous day.
    grid_df = (
        counts_df.select(date_of("minute").alias("day"))
        .distinct()
        .withColumn(
            "offset", explode(sequence(lit(1 - window_size), lit(MINUTES_PER_DAY - 1)))
        )
        .withColumn(
            "minute", timestamp_from_date("day", col("offset").cast("long") * MINUTE)
        )
    )
    trailing_window = (
        Window.partitionBy("day").orderBy("offset").rowsBetween(1 - window_size, 0)
    )
    return (
        grid_df.join(counts_df, "minute", "left")
        .fillna(0, "rides")
        .withColumn(
            f"avg_{window_size}m", F.sum("rides").over(trailing_window) / window_size
        )
        .where(col("offset") >= 0)
        .select("minute", "rides", f"avg_{window_size}m")
    )


def demand_spikes(
    rides: DataFrame,
    min_rides: int = 5,
    surge_factor: float = 2,
    drop_factor: float = 0.25,
) -> DataFrame:
    """Flag surges and drops in hourly ride counts against the same hour's average over the previous seven days.

    The first week is omitted because it has no full baseline. A surge requires a count of at least
    ``min_rides``, and a drop requires a baseline of at least ``min_rides``.
    """
    hourly_counts = array(
        *(
            F.sum(when(col("hour") == hour, col("count")).otherwise(0))
            for hour in range(24)
        )
    )
    grid_df = (
        rides.where(all_not_null("started_at"))
        .groupBy(date_of("started_at").alias("day"), F.hour("started_at").alias("hour"))
        .count()
        .groupBy("day")
        .agg(hourly_counts.alias("counts"))
        .select("day", posexplode("counts").alias("hour", "rides"))
    )

    hour_window = Window.partitionBy("hour").orderBy(unix_date("day"))
    ride_count = col("rides")
    baseline = col("baseline")
    flag = (
        when(
            (ride_count >= min_rides) & (ride_count >= surge_factor * baseline), "surge"
        )
        .when((baseline >= min_rides) & (ride_count <= drop_factor * baseline), "drop")
        .otherwise("normal")
    )
    prior_week_total = coalesce(
        F.sum(ride_count).over(hour_window.rangeBetween(-DAYS_PER_WEEK, -1)), lit(0)
    )
    hour_start = timestamp_from_date("day", col("hour") * HOUR)
    return (
        grid_df.withColumns(
            {
                "baseline": prior_week_total / DAYS_PER_WEEK,
                "first_day": F.min("day").over(hour_window),
            }
        )
        .where(datediff("day", "first_day") >= DAYS_PER_WEEK)
        .select(hour_start.alias("hour"), "rides", "baseline", flag.alias("flag"))
    )


def aggregate_trailing_days(
    daily_df: DataFrame, days: int, *aggregates: Column
) -> DataFrame:
    """Aggregate over a trailing window of ``days`` days that ends on each ``event_date`` in ``daily_df``, inclusive.

    ``aggregates`` may use :func:`lag_by_days` to select a single day's value.
    """
    exploded_df = daily_df.withColumn(
        "days_ago", explode(sequence(lit(0), lit(days - 1)))
    )
    return (
        exploded_df.groupBy(date_add("event_date", "days_ago").alias("event_date"))
        .agg(F.min("days_ago").alias("nearest"), *aggregates)
        .where(col("nearest") == 0)
        .drop("nearest")
    )


def lag_by_days(days: int, column: str) -> Column:
    """Return ``column`` from ``days`` days earlier, or null if missing. For use in :func:`aggregate_trailing_days`."""
    return F.max(when(col("days_ago") == days, col(column)))


def daily_kpis(rides: DataFrame) -> DataFrame:
    """Compute daily KPIs, including previous-day and trailing seven-day revenue."""
    daily_df = (
        rides.where(all_not_null("event_date"))
        .groupBy("event_date")
        .agg(
            count("*").alias("rides"),
            (count_if(col("status") == CANCELLED) / count("*")).alias("cancel_rate"),
            F.sum("fare_usd").alias("revenue"),
            F.sum(when(col("status") == COMPLETED, col("fare_usd"))).alias(
                "completed_revenue"
            ),
            count_distinct("driver_id").alias("drivers"),
            count_distinct("passenger_id").alias("passengers"),
        )
    )
    return aggregate_trailing_days(
        daily_df,
        DAYS_PER_WEEK,
        *(lag_by_days(0, name).alias(name) for name in daily_df.columns[1:]),
        lag_by_days(1, "revenue").alias("previous_revenue"),
        F.sum("revenue").alias("revenue_7d"),
    )
