"""Streaming ingestion that deduplicates events by ride ID, keeping the first arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.basics import all_not_null
from farebox.operators.rides import with_event_date
from farebox.schemas import LONG, RIDE_FIELDS, STORED_RIDE, columns
from farebox.session import cached
from farebox.sources.table import Table, TableSpec
from farebox.streaming.runner import (
    ROCKSDB_STATE_OPTIONS,
    DRAIN,
    Run,
    start_foreach_batch_stream,
    get_last_started_batch_id,
)

FIRST_ARRIVALS = TableSpec(
    "first_arrivals", columns(columns(arrival_no=LONG), STORED_RIDE), "event_date"
)

_ARRIVAL_KEY = ["ride_id", "arrival_no"]


def store_first_arrivals(
    events: DataFrame, table: Table, run: Run = DRAIN
) -> StreamingQuery:
    """Append the first event for each ride ID, and all events with a null ID, to a day-partitioned table.

    IDs are kept in the state store indefinitely, so a batch needs no table scan. The state holds each ID's first
    arrival number and no other ride fields, so it stays small and contains no passenger data. An aggregation is
    used instead of ``dropDuplicates``, which keeps an arbitrary event within a batch and shuffles every duplicate
    of a ride to a single task.

    Batches may arrive out of order. An earlier arrival of an already stored ride replaces that ride, at the
    cost of a table scan and a rewrite of the affected partitions.
    """
    # The current timestamp is constant within a micro-batch, including when the batch is retried.
    keyed_df = events.where(all_not_null("ride_id")).withColumn(
        "batch_time", current_timestamp()
    )
    was_seen = (F.min("batch_time") < F.max("batch_time")).alias("was_seen")
    first_arrivals_df = keyed_df.groupBy("ride_id").agg(
        F.min("arrival_no").alias("arrival_no"), was_seen
    )
    combined_df = first_arrivals_df.unionByName(
        events.select("arrival_no", *RIDE_FIELDS), allowMissingColumns=True
    )
    last_started_batch_id = get_last_started_batch_id(table, run)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(
            with_event_date(_select_first_events(batch_df))
        ) as deduped_df:
            if batch_id == last_started_batch_id:
                # The interrupted attempt may have written any part of this batch, so skip rows already stored.
                stored_df = table.create().read_partitions(
                    table.partitions_of(deduped_df)
                )
                table.append(
                    deduped_df.where("NOT was_seen").join(
                        stored_df, "arrival_no", "left_anti"
                    )
                )
            else:
                table.append(deduped_df.where("NOT was_seen"))
            _replace_rides(table, deduped_df.where("was_seen").drop("was_seen"))

    return start_foreach_batch_stream(
        table, combined_df, write_batch, run, "update", ROCKSDB_STATE_OPTIONS
    )


def _select_first_events(batch_df: DataFrame) -> DataFrame:
    """Return the events that the batch's aggregate rows identify as first arrivals, plus those with a null ride ID."""
    first_arrivals_df = batch_df.where(all_not_null("was_seen")).select(
        *_ARRIVAL_KEY, "was_seen"
    )
    events = batch_df.where(isnull("was_seen")).drop("was_seen")
    null_id_df = events.where(isnull("ride_id")).withColumn("was_seen", lit(False))
    return (
        events.dropDuplicates(_ARRIVAL_KEY)
        .join(first_arrivals_df.hint("merge"), _ARRIVAL_KEY)
        .unionByName(null_id_df)
    )


def _replace_rides(table: Table, updates_df: DataFrame) -> None:
    if days := table.partitions_of(updates_df):
        days = {
            *days,
            *table.partitions_of(table.read().join(updates_df, "ride_id", "left_semi")),
        }
        unchanged_df = table.read_partitions(days).join(
            updates_df, "ride_id", "left_anti"
        )
        table.replace(unchanged_df.unionByName(updates_df), clear=days)
