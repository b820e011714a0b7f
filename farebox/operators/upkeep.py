"""Maintenance jobs for a table that is being written by a running ingest.

Each job first moves the batches committed so far into the settled tables, then operates on those as regular
tables. Jobs never block the ingest. Batches committed during a job, including late-arriving rides, are ordered
after it. If a job is interrupted at any point, readers still see each row exactly once, and rerunning the job
completes it. Jobs are mutually exclusive: a concurrent job raises ``TableBusy`` without changing anything.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from farebox.domain import MALFORMED, WELL_FORMED
from farebox.functions.basics import all_not_null
from farebox.operators import erasure, maintenance
from farebox.operators.erasure import ErasureResult
from farebox.operators.messages import extract_extra_fields, is_kind, repair_messages
from farebox.operators.rides import with_event_date
from farebox.session import cached
from farebox.sources.live_table import SETTLED_MARKER, LiveTable
from farebox.sources.table import Table

logger = logging.getLogger(__name__)

_REDRIVEN_MARKER = "_redriven"
_LOG_POSITION_COLUMNS = ["log_partition", "log_offset"]


@contextmanager
def maintaining(live: LiveTable, job_name: str) -> Iterator[Table]:
    """Hold the maintenance lock for ``job_name``, settle all committed batches and yield the settled rides table."""
    with live.claim(job_name):
        last_settled = live.mark(SETTLED_MARKER)
        last_committed = live.last_batch()
        rides_table, quarantine_table = live.catch_up()
        if last_committed > last_settled:
            pending_df = live.recent().where(
                col("batch").between(last_settled + 1, last_committed)
            )
            _copy_unsettled_batches(
                pending_df.where(is_kind(WELL_FORMED)).drop(*_LOG_POSITION_COLUMNS),
                rides_table,
                last_settled,
            )
            _copy_unsettled_batches(
                pending_df.where(is_kind(MALFORMED)).withColumnRenamed(
                    "event_date", "logged_date"
                ),
                quarantine_table,
                last_settled,
            )
            live.hand_over(last_committed)
            logger.info(
                "Settled the batches %d to %d of %s.",
                last_settled + 1,
                last_committed,
                live.name,
            )
        yield rides_table


def settle(live: LiveTable) -> Table:
    """Move all committed batches to the settled tables, in files near the target size, and return the rides table.

    The work is incremental: new rows are appended, verified against the source, and only then made visible.
    """
    with maintaining(live, "settle") as rides_table:
        return rides_table


def compact(live: LiveTable, before: date | None = None) -> None:
    """Compact partitions older than ``before`` (default: all) into files of the target size. Rows are unchanged."""
    with maintaining(live, "compact") as rides_table:
        maintenance.compact(rides_table, before)
        maintenance.compact(live.settled_quarantine, before)


def reload_days(
    live: LiveTable, rides: DataFrame, start_date: date, end_date: date
) -> None:
    """Overwrite the partitions from ``start_date`` to ``end_date`` with the ``rides`` that started on those days."""
    with maintaining(live, "reload") as rides_table:
        maintenance.reload_days(rides_table, rides, start_date, end_date)


def erase(live: LiveTable, passenger_ids: Sequence[str]) -> ErasureResult:
    """Erase these passengers' rides, including repaired ones, and the quarantined messages that reference them.

    The returned count covers rides only. Erasure is complete once the returned stale folders are deleted, which
    doesn't affect the ingest.
    """
    with maintaining(live, "erase") as rides_table:
        erased_count = erasure.erase_rides(rides_table, passenger_ids).erased
        erasure.erase_quarantined(live.settled_quarantine, passenger_ids)
        return ErasureResult(erased_count, live.unused_folders())


def redrive(live: LiveTable) -> None:
    """Repair quarantined messages with known defects and append each to the rides table exactly once.

    Each batch is redriven only once, so a repaired ride that is later overwritten or erased isn't reinserted.
    """
    with maintaining(live, "redrive") as rides_table:
        last_redriven = live.mark(_REDRIVEN_MARKER)
        last_settled = live.mark(SETTLED_MARKER)
        if last_settled <= last_redriven:
            return
        repaired_df = with_event_date(
            repair_messages(
                live.settled_quarantine.read().where(col("batch") > last_redriven)
            )
        )
        with cached(
            repaired_df.withColumns(extract_extra_fields(rides_table.added))
        ) as repaired_df:
            # An interrupted run may have written some of these rows already, so anti-join to avoid duplicates.
            existing_df = rides_table.read_partitions(
                rides_table.partitions_of(repaired_df)
            ).where(all_not_null(*_LOG_POSITION_COLUMNS))
            rides_table.append(
                repaired_df.join(existing_df, _LOG_POSITION_COLUMNS, "left_anti")
            )
        live.set_mark(_REDRIVEN_MARKER, last_settled)


def read_repaired_rides(live: LiveTable) -> DataFrame:
    """Read the repaired rides, each with the log partition and offset of its source message."""
    return live.settled.read().where(all_not_null(*_LOG_POSITION_COLUMNS)).drop("batch")


def _copy_unsettled_batches(df: DataFrame, target: Table, last_settled: int) -> None:
    """Append and verify rows from batches after ``last_settled``, first removing any left by an interrupted run."""
    partitions = target.partitions_of(df)
    is_unsettled = col("batch") > last_settled
    if not partitions:
        return
    if dirty_partitions := target.partitions_of(
        target.read_partitions(partitions).where(is_unsettled)
    ):
        target.replace(
            target.read_partitions(dirty_partitions).where(
                isnull("batch") | ~is_unsettled
            ),
            clear=dirty_partitions,
        )
    target.append(target.packed(df))
    common_columns = [name for name in target.schema.names if name in df.columns]
    written_df = target.read_partitions(partitions).where(is_unsettled)
    maintenance.verify_same_rows(
        df.select(common_columns), written_df.select(common_columns), target
    )
