"""Event-time window aggregations. Each window is emitted once the watermark passes it, then evicted from state.

The watermark advances between batches, so event order within a single backlog never makes an event late. In later
batches, events in closed windows are dropped; see :mod:`farebox.streaming.paced` for more conservative watermarking.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    lit,
    session_window,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from farebox.domain import CANCELLED, MAX_OUT_OF_ORDER_SECONDS
from farebox.functions.basics import all_not_null
from farebox.functions.clock import date_of, from_instant, to_instant
from farebox.functions.geo import point_from_columns
from farebox.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIME, columns
from farebox.sources.table import Table, TableSpec
from farebox.streaming.runner import (
    DRAIN,
    Run,
    start_append_stream,
    get_small_state_options,
)

CLOSED_MINUTES = TableSpec(
    "closed_minutes", columns(minute=TIME, rides=LONG, closed_on=DATE)
)
CELL_DEMAND = TableSpec(
    "cell_demand",
    columns(window_start=TIME, cell_lat=INT, cell_lon=INT, rides=LONG, cancelled=LONG),
)
SHIFTS = TableSpec(
    "shifts",
    columns(
        driver_id=TEXT, shift_start=TIME, last_start=TIME, rides=LONG, revenue=DOUBLE
    ),
)

# Spark's watermark starts at the Unix epoch and would drop earlier events, so event time is shifted forward by
# 2000 years. The offset is a whole number of weeks, which keeps windows aligned.
_EVENT_TIME_OFFSET = "INTERVAL 730485 DAYS"


def with_event_time(
    events: DataFrame, watermark_delay_seconds: int = MAX_OUT_OF_ORDER_SECONDS
) -> DataFrame:
    """Drop events with a null ``started_at`` and derive a watermarked ``event_time`` column from it."""
    event_time = to_instant(col("started_at") + expr(_EVENT_TIME_OFFSET))
    timestamped_df = events.where(all_not_null("started_at")).withColumn(
        "event_time", event_time
    )
    return timestamped_df.withWatermark(
        "event_time", f"{watermark_delay_seconds} seconds"
    )


def window_start() -> Column:
    """Return the wall-clock start of a ``window`` over ``event_time``, with the event-time offset removed."""
    return from_instant("window.start") - expr(_EVENT_TIME_OFFSET)


def close_minutes(
    events: DataFrame, table: Table, run: Run = DRAIN, today: date | None = None
) -> StreamingQuery:
    """Append the ride count for each one-minute tumbling window, with the date on which the window closed.

    ``closed_on`` is the current UTC date unless ``today`` overrides it for a replay.
    """
    closed_on = lit(today) if today else date_of(from_instant(current_timestamp()))
    minute_counts_df = (
        with_event_time(events)
        .groupBy(window("event_time", "1 minute"))
        .agg(count("*").alias("rides"))
        .select(window_start().alias("minute"), "rides", closed_on.alias("closed_on"))
    )
    return start_append_stream(
        table, minute_counts_df, run, get_small_state_options(events.sparkSession)
    )


def map_demand(
    events: DataFrame,
    table: Table,
    run: Run = DRAIN,
    length: str = "15 minutes",
    step: str = "5 minutes",
) -> StreamingQuery:
    """Append ride and cancellation counts per pickup cell and sliding window."""
    pickup = point_from_columns("pickup")
    demand_df = (
        with_event_time(events.where(pickup.in_service_box()))
        .groupBy(window("event_time", length, step), *pickup.cell())
        .agg(
            count("*").alias("rides"),
            count_if(col("status") == CANCELLED).alias("cancelled"),
        )
        .withColumn("window_start", window_start())
    )
    return start_append_stream(
        table, demand_df, run, get_small_state_options(events.sparkSession)
    )


def end_shifts(
    events: DataFrame, table: Table, run: Run = DRAIN, gap_duration: str = "60 minutes"
) -> StreamingQuery:
    """Append each driver's shifts: session windows with at most ``gap_duration`` between consecutive ride starts."""
    shifts_df = (
        with_event_time(events.where(all_not_null("driver_id")))
        .groupBy("driver_id", session_window("event_time", gap_duration))
        .agg(
            F.min("started_at").alias("shift_start"),
            F.max("started_at").alias("last_start"),
            count("*").alias("rides"),
            F.sum("fare_usd").alias("revenue"),
        )
    )
    # Merge sessions within each partition first, so a hot driver key doesn't shuffle one row per ride.
    return start_append_stream(
        table,
        shifts_df,
        run,
        {"spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True},
    )
