"""Streaming double-booking alerts that remain correct for arbitrarily late events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.basics import all_not_null
from farebox.functions.clock import date_of, floor_to_multiple, from_micros, micros
from farebox.operators.bookings import CONCURRENT_RIDE_WINDOW, find_concurrent_bookings
from farebox.operators.maintenance import upsert
from farebox.operators.rides import with_event_date
from farebox.operators.skew import lookup
from farebox.schemas import DATE, LONG, TEXT, TIME, columns
from farebox.session import cached, materialize
from farebox.sources.table import Table, TableSpec
from farebox.streaming.runner import DRAIN, Run, start_foreach_batch_stream

_START_SCHEMA = columns(
    arrival_no=LONG, ride_id=TEXT, passenger_id=TEXT, started_at=TIME
)

RIDE_STARTS = TableSpec(
    "ride_starts", columns(_START_SCHEMA, event_date=DATE), "event_date"
)
BOOKING_ALERTS = TableSpec(
    "booking_alerts",
    columns(_START_SCHEMA, other_rides=LONG, event_date=DATE),
    "event_date",
)


def alert_double_bookings(
    events: DataFrame, alerts_table: Table, starts_table: Table, run: Run = DRAIN
) -> StreamingQuery:
    """Upsert one alert for each event whose passenger started other rides in the minute up to that event.

    Alerts are written with their micro-batch, without waiting for a watermark. A late event can trigger alerts
    for much older events, so all ride starts are retained in ``starts_table``. Each batch re-evaluates only its
    own passengers, in the minutes around its events.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if alerts_table.confirm_batch(batch_id):
            return
        with cached(batch_df):
            alerts_df = find_concurrent_bookings(
                _get_nearby_starts(batch_df, starts_table)
            ).where("complete")
            # Write the starts first. A retried batch may then append duplicates, which readers tolerate.
            starts_table.append(batch_df)
            upsert(alerts_table, alerts_df, _keep_highest_count, batch_id)

    valid_df = events.where(all_not_null("ride_id", "passenger_id", "started_at"))
    return start_foreach_batch_stream(
        alerts_table,
        with_event_date(valid_df.select(*_START_SCHEMA.names)),
        write_batch,
        run,
    )


def _get_nearby_starts(batch_df: DataFrame, starts_table: Table) -> DataFrame:
    """Return the batch's ride starts and the stored starts for the same passengers in the surrounding minutes.

    ``complete`` flags the starts whose concurrent rides are all included. An event affects its own minute and
    the next, and evaluating those also requires the previous minute.
    """
    minute = floor_to_multiple(micros("started_at"), CONCURRENT_RIDE_WINDOW)
    shifted_df = batch_df.withColumn("shift", explode(lit([-1, 0, 1])))
    shifted_df = shifted_df.withColumn(
        "minute", minute + col("shift") * CONCURRENT_RIDE_WINDOW
    )
    days = starts_table.partitions_of(
        shifted_df.select(date_of(from_micros("minute")).alias("event_date"))
    )
    new_df = batch_df.withColumn("complete", lit(True))
    stored_df = starts_table.read_partitions(days)
    if stored_df.isEmpty():
        return new_df
    minutes_df = shifted_df.groupBy("passenger_id", "minute").agg(
        (F.max("shift") >= 0).alias("complete")
    )
    matched_df = lookup(
        stored_df.withColumn("minute", minute),
        minutes_df,
        ["passenger_id", "minute"],
        "inner",
    )
    return materialize(new_df.unionByName(matched_df.drop("minute")).distinct())


def _keep_highest_count(alerts_df: DataFrame) -> DataFrame:
    """Keep the highest ``other_rides`` count per event. Counts never decrease, so the highest is the latest."""
    return alerts_df.groupBy(*RIDE_STARTS.schema.names).agg(
        F.max("other_rides").alias("other_rides")
    )
