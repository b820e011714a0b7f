"""Running aggregates with no watermark, so every event is counted however late it arrives."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, try_divide, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.basics import all_not_null
from farebox.functions.clock import date_of
from farebox.operators import messages
from farebox.operators.maintenance import upsert
from farebox.schemas import DATE, DOUBLE, INT, LONG, RIDE_EVENT, TEXT, columns
from farebox.sources.table import Table, TableSpec
from farebox.streaming.runner import (
    DRAIN,
    Run,
    start_foreach_batch_stream,
    start_publish_stream,
    get_small_state_options,
)

_INVENTORY_COLUMNS = (
    "log_partition",
    "messages",
    "first_offset",
    "last_offset",
    "missing_offsets",
    "null_keys",
    "value_bytes",
)
LOG_INVENTORY = TableSpec(
    "log_inventory", columns(**dict.fromkeys(_INVENTORY_COLUMNS, LONG))
)

# The average fare is ``revenue / fares``.
DAILY_ROLLUP = TableSpec(
    "daily_rollup",
    columns(
        driver_id=TEXT,
        rides=LONG,
        revenue=DOUBLE,
        fares=LONG,
        updated_on=DATE,
        event_date=DATE,
    ),
    "event_date",
)

# Maps each latest-ride column to its source event field. The first two form the sort key that picks the latest ride.
_LATEST_FIELD_MAP = {
    "last_started_at": "started_at",
    "last_arrival_no": "arrival_no",
    "last_ride_id": "ride_id",
    "last_status": "status",
    "last_lat": "dropoff_lat",
    "last_lon": "dropoff_lon",
}
_LATEST_FIELD_TYPES = {
    name: RIDE_EVENT[field].dataType for name, field in _LATEST_FIELD_MAP.items()
}

# The bucket is a hash of ``driver_id``.
DRIVER_STATE = TableSpec(
    "driver_state",
    columns(
        driver_id=TEXT, rides=LONG, revenue=DOUBLE, **_LATEST_FIELD_TYPES, bucket=INT
    ),
    "bucket",
)


def publish_log_inventory(
    messages_df: DataFrame, table: Table, run: Run = DRAIN
) -> StreamingQuery:
    """Maintain an unpartitioned table of cumulative statistics for each partition of a message log."""
    return start_publish_stream(
        table,
        messages.summarize_log_partitions(messages_df),
        run,
        options=get_small_state_options(messages_df.sparkSession),
    )


def upsert_daily_rollup(
    events: DataFrame, table: Table, run: Run = DRAIN
) -> StreamingQuery:
    """Upsert ride counts and revenue per day and driver. Late rides update the totals for their start date."""

    def merge_aggregates(df: DataFrame) -> DataFrame:
        sum_exprs = _build_sum_exprs("rides", "revenue", "fares")
        return df.groupBy("event_date", "driver_id").agg(
            *sum_exprs, F.max("updated_on").alias("updated_on")
        )

    increments_df = events.select(
        "driver_id",
        lit(1).alias("rides"),
        col("fare_usd").alias("revenue"),
        all_not_null("fare_usd").cast("int").alias("fares"),
        date_of("arrived_at").alias("updated_on"),
        date_of("started_at").alias("event_date"),
    )
    return _start_incremental_aggregation(table, increments_df, merge_aggregates, run)


def read_daily_rollup(table: Table) -> DataFrame:
    """Read the daily rollup and compute the average fare for each row."""
    avg_fare = try_divide("revenue", "fares").alias("avg_fare")
    return table.read().select(
        "event_date", "driver_id", "rides", "revenue", avg_fare, "updated_on"
    )


def upsert_driver_state(
    events: DataFrame, table: Table, run: Run = DRAIN, buckets: int = 8
) -> StreamingQuery:
    """Upsert each driver's totals and latest ride by start time, so a late event never replaces a newer ride.

    Each batch rewrites only the buckets containing its drivers. ``buckets`` must not change for an existing table.
    """

    def merge_aggregates(df: DataFrame) -> DataFrame:
        latest_ride = F.max(
            when(all_not_null("last_started_at"), struct(*_LATEST_FIELD_MAP))
        ).alias("latest")
        totals_df = df.groupBy("bucket", "driver_id").agg(
            *_build_sum_exprs("rides", "revenue"), latest_ride
        )
        return totals_df.select("*", "latest.*").drop("latest")

    increments_df = events.where(all_not_null("driver_id")).select(
        "driver_id",
        lit(1).alias("rides"),
        col("fare_usd").alias("revenue"),
        *(col(field).alias(name) for name, field in _LATEST_FIELD_MAP.items()),
        pmod(xxhash64("driver_id"), buckets).cast("int").alias("bucket"),
    )
    return _start_incremental_aggregation(table, increments_df, merge_aggregates, run)


def read_driver_state(table: Table) -> DataFrame:
    """Read the driver state, excluding the internal columns used by the upsert."""
    return table.read().drop("last_arrival_no", "bucket")


def _build_sum_exprs(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _start_incremental_aggregation(
    table: Table,
    increments_df: DataFrame,
    merge_aggregates: Callable[[DataFrame], DataFrame],
    run: Run,
) -> StreamingQuery:
    """Merge each batch of ``increments_df`` into the table exactly once. The table holds all aggregation state."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.confirm_batch(batch_id):
            upsert(table, merge_aggregates(batch_df), merge_aggregates, batch_id)

    return start_foreach_batch_stream(table, increments_df, upsert_batch, run)
