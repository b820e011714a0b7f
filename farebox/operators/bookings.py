"""Detect passengers who start a ride within a minute of starting another."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)

from farebox.functions.clock import MINUTE, floor_to_multiple, micros
from farebox.operators.skew import lookup
from farebox.session import materialize

CONCURRENT_RIDE_WINDOW = MINUTE


def find_concurrent_bookings(events: DataFrame) -> DataFrame:
    """Return events whose passenger started other rides in the trailing minute, with a distinct count of those rides.

    ``events`` must have no null ``ride_id``, ``passenger_id`` or ``started_at``, and no duplicate rows.

    Uses a sweep line instead of a pairwise self-join. A ride is *open* for a minute after each of its starts, and a
    running sum over the interval boundaries gives the number of open rides at each start. The window is partitioned
    by passenger and minute bucket, which spreads a high-volume account across many tasks.
    """
    time, minute = col("time"), col("minute")
    start_minute = floor_to_multiple(time, CONCURRENT_RIDE_WINDOW)
    bucketed = events.withColumn("time", micros("started_at")).withColumn(
        "minute", explode(array(start_minute, start_minute + CONCURRENT_RIDE_WINDOW))
    )
    # Most starts are the passenger's only event in both of their buckets, so filter them out early.
    candidate_buckets = (
        bucketed.groupBy("passenger_id", "minute")
        .count()
        .where(col("count") > 1)
        .drop("count")
    )
    bucketed = materialize(
        lookup(bucketed, candidate_buckets, ["passenger_id", "minute"], "inner")
    )
    starts = bucketed.where(time >= minute)

    start_markers = starts.select(
        "passenger_id", "minute", "time", lit(True).alias("is_start")
    )
    running_window = Window.partitionBy("passenger_id", "minute").orderBy("time")
    concurrent_starts = (
        _interval_boundaries(bucketed)
        .unionByName(start_markers, allowMissingColumns=True)
        .groupBy("passenger_id", "minute", "time")
        .agg(F.sum("step").alias("step"), bool_or("is_start").alias("is_start"))
        .withColumn("other_rides", F.sum("step").over(running_window) - 1)
        .where(col("is_start") & (col("other_rides") > 0))
        .select("passenger_id", "time", "other_rides")
    )
    return lookup(starts, concurrent_starts, ["passenger_id", "time"], "inner").select(
        *events.columns, "other_rides"
    )


def _interval_boundaries(bucketed: DataFrame) -> DataFrame:
    """Emit a ``step`` of 1 or -1 at each ``time`` when a ride opens or closes within a minute bucket.

    Regardless of how many starts it has, a ride is open until its last start in the previous minute expires, and
    again from its first start in the current minute.
    """
    time, minute, closes, opens = map(col, ("time", "minute", "closes", "opens"))
    intervals = bucketed.groupBy("passenger_id", "minute", "ride_id").agg(
        F.max(when(time < minute, time + CONCURRENT_RIDE_WINDOW + 1)).alias("closes"),
        F.min(when(time >= minute, time)).alias("opens"),
    )
    overlaps = coalesce(opens <= closes, lit(False))
    steps = [
        (when(closes.isNotNull(), minute), 1),
        (when(~overlaps, closes), -1),
        (when(~overlaps, opens), 1),
    ]
    boundaries = array(
        *(struct(ts.alias("time"), lit(step).alias("step")) for ts, step in steps)
    )
    return intervals.select("passenger_id", "minute", inline(boundaries)).where(
        time.isNotNull()
    )
