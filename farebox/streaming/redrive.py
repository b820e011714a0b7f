"""Reprocessing of quarantined messages with known, repairable faults.

For a file sink, the redrive streams from the quarantine table to the repairs table, which the ingest reads alongside
the log. Both stages are exactly-once with separate checkpoints, so either can be stopped and restarted at any point.
A live table needs no streaming query; see :func:`farebox.operators.upkeep.redrive`. In both cases the quarantine is
left unchanged, and the repairs record which messages have been reprocessed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from farebox.operators import upkeep
from farebox.operators.messages import repair_messages
from farebox.operators.rides import with_event_date
from farebox.schemas import RIDE_FIELDS
from farebox.sources.catalog import RIDES_TABLE, Database
from farebox.sources.live_table import LiveTable
from farebox.sources.table import TableError
from farebox.streaming.ingest import (
    get_quarantine_spec,
    get_repairs_spec,
    read_table_stream,
)
from farebox.streaming.runner import DRAIN, Run, start_append_stream

REPAIRED, QUARANTINED = "repaired", "quarantined"

_LOG_POSITION_COLUMNS = ["log_partition", "log_offset"]


def redrive(
    database: Database, table: str = RIDES_TABLE.name, run: Run = DRAIN
) -> StreamingQuery:
    """Repair newly quarantined messages. The ingest writes the recovered rides in its next commit."""
    if not database.has(get_repairs_spec(table)):
        raise TableError(
            f"The ingest into {database.full_name(table)} wasn't started with a table of repairs."
        )
    quarantined_df = read_table_stream(database.open(get_quarantine_spec(table)))
    return start_append_stream(
        database.table(get_repairs_spec(table)), repair_messages(quarantined_df), run
    )


def get_redrive_outcomes(
    database: Database, table: str = RIDES_TABLE.name
) -> DataFrame:
    """Return the log position, ``outcome`` and recovered ride, if any, of every message ever quarantined."""
    if (live_table := LiveTable(database, table)).exists():
        quarantined_df = live_table.create().quarantine()
        repairs_df = upkeep.read_repaired_rides(live_table)
    else:
        quarantined_df = database.open(get_quarantine_spec(table)).read()
        repairs_df = database.open(get_repairs_spec(table)).read()
    joined_df = quarantined_df.select(*_LOG_POSITION_COLUMNS).join(
        repairs_df.withColumn("outcome", lit(REPAIRED)), _LOG_POSITION_COLUMNS, "left"
    )
    outcome = coalesce("outcome", lit(QUARANTINED)).alias("outcome")
    return with_event_date(
        joined_df.select(*_LOG_POSITION_COLUMNS, outcome, *RIDE_FIELDS)
    )
