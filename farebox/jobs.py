"""End-to-end jobs: publish trips to the log, ingest the log into the rides table, and refresh the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farebox.operators import dashboard, upkeep
from farebox.operators.messages import encode
from farebox.operators.rides import build_rides_from_trips
from farebox.sources.catalog import RIDES_TABLE, Database
from farebox.sources.live_table import LiveTable
from farebox.sources.log import MessageLog
from farebox.streaming.ingest import start_ingest
from farebox.streaming.redrive import redrive
from farebox.streaming.runner import Run, await_termination


class DataLossError(RuntimeError):
    """Raised when fewer rides were stored in the table than were published."""


def publish_trips(trips: DataFrame, log: MessageLog) -> int:
    """Assign fares and ids to raw trips, append them to the log, and return the number of messages sent."""
    return log.publish(encode(build_rides_from_trips(trips)))


def publish_trip_stream(
    trips: DataFrame, log: MessageLog, run_config: Run
) -> StreamingQuery:
    """Publish a stream of raw trips. ``run_config`` must specify a checkpoint.

    Delivery is at-least-once: a micro-batch that is retried after a crash is sent again. Ride ids are
    deterministic, so the duplicates can be identified downstream.
    """
    if not run_config.checkpoint:
        raise ValueError("Publishing a stream needs a checkpoint.")
    writer = trips.writeStream.foreachBatch(
        lambda batch_df, _: publish_trips(batch_df, log)
    )
    return (
        writer.option("checkpointLocation", run_config.checkpoint)
        .trigger(**run_config.trigger())
        .start()
    )


def ingest_and_build_dashboard(
    messages: DataFrame, database: Database, table_name: str = RIDES_TABLE.name
) -> DataFrame:
    """Ingest new messages from a stream, and return the dashboard cards computed over the whole table."""
    start_ingest(messages, database, table_name).wait()
    return dashboard.refresh(database.spark, database.full_name(table_name))


def redrive_quarantine(
    messages: DataFrame, database: Database, table_name: str = RIDES_TABLE.name
) -> None:
    """Repair quarantined messages where possible, and store the recovered rides.

    A live table's ingest can keep running. For any other table it must be stopped, because this function runs it.
    """
    if (live := LiveTable(database, table_name)).exists():
        upkeep.redrive(live)
    else:
        await_termination(redrive(database, table_name))
        start_ingest(messages, database, table_name).wait()


def status_summary(database: Database, table_name: str = RIDES_TABLE.name) -> DataFrame:
    """Return the ride count and mean fare (in whole cents) per status, as a sanity check on a stored table."""
    return database.sql(
        dashboard.build_status_summary_sql(database.full_name(table_name))
    )


def publish_and_summarize(
    trips: DataFrame,
    log: MessageLog,
    database: Database,
    table_name: str = RIDES_TABLE.name,
) -> DataFrame:
    """Publish and ingest trips, check for data loss, and return the status summary."""
    sent_count = publish_trips(trips, log)
    stored_count = sum(
        commit.stored
        for commit in start_ingest(log.stream(), database, table_name).wait()
    )
    if stored_count < sent_count:
        raise DataLossError(
            f"{sent_count} rides were sent, but only {stored_count} reached {database.full_name(table_name)}."
        )
    return status_summary(database, table_name)
