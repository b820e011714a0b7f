"""Exactly-once ingestion of raw messages into the date-partitioned rides table.

The ingest is stateless and has no watermark. Late rides are written to their event date partition, and
duplicates in the log are not removed. Columns added to the table are populated from the message fields
with the same names.
"""

import logging
import re
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, format_string, raise_error, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farebox.domain import FRESHNESS_SLA_SECONDS, MALFORMED, WELL_FORMED
from farebox.functions.clock import SECOND, date_of, micros
from farebox.operators.messages import (
    decode,
    extract_extra_fields,
    is_kind,
    count_by_kind,
    malformed,
    with_fault,
)
from farebox.operators.rides import table_rows, with_event_date
from farebox.schemas import MESSAGE, QUARANTINED_MESSAGE, RIDE, columns
from farebox.sources.catalog import RIDES_TABLE, Database
from farebox.sources.dataset import stream_files
from farebox.sources.live_table import LiveTable
from farebox.sources.table import PARQUET, Table, TableSpec
from farebox.streaming.runner import (
    DRAIN,
    Run,
    start_append_stream,
    start_foreach_batch_stream,
    get_last_started_batch_id,
)

logger = logging.getLogger(__name__)

_OBSERVATION_NAME = "ingest"
_MALFORMED_ERROR_TEMPLATE = "Malformed message at partition %d, offset %d"
_POLL_SECONDS = 1


class MalformedMessage(RuntimeError):
    """Raised when a strict ingest cannot decode a message. No rows from that batch are committed."""

    def __init__(self, log_partition: int, log_offset: int):
        super().__init__(_MALFORMED_ERROR_TEMPLATE % (log_partition, log_offset))
        self.log_partition = log_partition
        self.log_offset = log_offset


@dataclass(frozen=True)
class CommitMetrics:
    """Record counts and duration of one ingest micro-batch.

    ``overdue`` counts rides that reached the log too long after their start time to meet the freshness SLA.
    ``first_logged`` and ``last_logged`` are in epoch microseconds.
    """

    batch_id: int
    seconds: float
    messages: int
    stored: int
    blank: int
    malformed: int
    overdue: int
    first_logged: int
    last_logged: int


class Ingest:
    """A running ingest job. With ``strict``, it fails on the first malformed message.

    For a :class:`LiveTable`, a single query reads and decodes each message once and atomically commits rides,
    quarantined messages and log offsets.

    Other tables are written through their format's native sink, and malformed messages are only counted unless a
    ``quarantine`` table is given. Quarantining runs a second query over the same log; each query is independently
    exactly-once. A file sink can only be appended to by its own query, so repaired messages are read from a second
    source, the ``repairs`` table. That source cannot be added or removed once a checkpoint exists. Commit metrics
    cover only the log.
    """

    def __init__(
        self,
        messages: DataFrame,
        rides: Table | LiveTable,
        run: Run = DRAIN,
        *,
        quarantine: Table | None = None,
        repairs: Table | None = None,
        strict: bool = False,
    ):
        if strict and quarantine:
            raise ValueError(
                "A strict ingest fails at a malformed message, so it has nothing to quarantine."
            )
        if isinstance(rides, LiveTable) and (quarantine or repairs):
            raise ValueError("A live table has its own quarantine and repairs.")
        self.rides = rides
        self.commits: list[CommitMetrics] = []
        decoded_df = decode(messages)
        observed_df = (
            _fail_on_malformed(decoded_df) if strict else decoded_df
        ).observe(_OBSERVATION_NAME, *_build_batch_metrics())
        if isinstance(rides, LiveTable):
            self._queries = [
                start_foreach_batch_stream(
                    rides, _project_by_kind(observed_df, rides), rides.commit, run
                )
            ]
        else:
            self._start_sinks(
                decoded_df,
                observed_df.where(is_kind(WELL_FORMED)),
                run,
                quarantine,
                repairs,
            )

    def _start_sinks(
        self,
        decoded_df: DataFrame,
        valid_df: DataFrame,
        run: Run,
        quarantine: Table | None,
        repairs: Table | None,
    ) -> None:
        if repairs:
            valid_df = valid_df.select(*repairs.schema.names).union(
                read_table_stream(repairs)
            )
        if self.rides.added:
            valid_df = valid_df.withColumns(extract_extra_fields(self.rides.added))
        self._queries = [
            start_append_stream(self.rides, with_event_date(valid_df), run)
        ]
        if quarantine:
            malformed_df = malformed(decoded_df).withColumn(
                "logged_date", date_of("logged_at")
            )
            quarantine_run = replace(
                run, checkpoint=run.checkpoint and f"{run.checkpoint}/quarantine"
            )
            try:
                self._queries.append(
                    start_append_stream(quarantine, malformed_df, quarantine_run)
                )
            except Exception:
                self.stop()
                raise

    def __enter__(self) -> "Ingest":
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    @property
    def is_active(self) -> bool:
        return any(query.isActive for query in self._queries)

    def poll(self) -> list[CommitMetrics]:
        """Return metrics for the commits since the last call, or raise if either query has failed.

        Batches committed to the table before a restart are not reread, so they are not reported.
        """
        failures = [query.exception() for query in self._queries]
        last_batch_id = self.commits[-1].batch_id if self.commits else -1
        new_commits = [
            CommitMetrics(
                batch.batchId,
                seconds=batch.batchDuration / 1000,
                **batch.observedMetrics[_OBSERVATION_NAME].asDict(),
            )
            for batch in self._queries[0].recentProgress
            if batch.batchId > last_batch_id
            and _OBSERVATION_NAME in batch.observedMetrics
            and batch.observedMetrics[_OBSERVATION_NAME].messages
        ]
        self.commits += new_commits
        for commit in new_commits:
            logger.info("Committed %s", commit)
        for failure in filter(None, failures):
            raise _translate_failure(failure)
        return new_commits

    def wait(self) -> list[CommitMetrics]:
        """Block until the ingest terminates, logging each commit, and return the metrics for all commits."""
        try:
            while self.is_active:
                self.pause()
                self.poll()
            self.poll()
            return self.commits
        finally:
            self.stop()

    def attend(self, tasks: Sequence[tuple[float, Callable[[], object]]]) -> None:
        """Run each ``(interval_seconds, task)`` periodically while the ingest is active, and once more after it ends.

        Tasks run sequentially on the calling thread while the ingest continues to commit.
        """
        next_run_times = [time.monotonic()] * len(tasks)
        while self.is_active:
            for index, (interval_seconds, task) in enumerate(tasks):
                if time.monotonic() >= next_run_times[index]:
                    next_run_times[index] = time.monotonic() + interval_seconds
                    task()
            self.pause()
            self.poll()
        for _, task in tasks:
            task()

    def pause(self) -> None:
        """Wait for one poll interval or until a query terminates. Failures are raised later by :meth:`poll`."""
        active_query = next((query for query in self._queries if query.isActive), None)
        if active_query:
            with suppress(StreamingQueryException):
                active_query.awaitTermination(_POLL_SECONDS)

    def catch_up(self) -> None:
        """Block until a live ingest has committed all messages currently in the log."""
        for query in self._queries:
            with suppress(StreamingQueryException):
                query.processAllAvailable()
        self.poll()

    def stop(self) -> None:
        for query in self._queries:
            query.stop()


def get_quarantine_spec(table: str = RIDES_TABLE.name) -> TableSpec:
    """Return the spec of the quarantine table that stores malformed messages for ``table``."""
    return TableSpec(f"{table}_quarantine", QUARANTINED_MESSAGE, "logged_date")


def get_repairs_spec(table: str = RIDES_TABLE.name) -> TableSpec:
    """Return the spec of the repairs table for ``table``, which stores repaired messages with their decoded rides."""
    return TableSpec(f"{table}_repairs", columns(MESSAGE, RIDE))


def read_table_stream(table: Table) -> DataFrame:
    """Read the rows that another query commits to a table as a streaming DataFrame."""
    if table.format == PARQUET:
        return stream_files(table.spark, table.location, table.schema)
    return table.spark.readStream.table(table.name)


def start_ingest(
    messages: DataFrame,
    database: Database,
    table: str = RIDES_TABLE.name,
    run: Run = DRAIN,
    strict: bool = False,
) -> Ingest:
    """Start ingesting a message stream, creating the database and table if they do not exist.

    New Parquet tables are created as a :class:`LiveTable`. Other formats provide their own table maintenance, and
    existing file sink tables remain file sinks.
    """
    live_table = LiveTable(database, table)
    if live_table.exists() or (
        database.format == PARQUET and not database.has(RIDES_TABLE.named(table))
    ):
        return Ingest(messages, live_table.create(), run, strict=strict)
    return ingest_log(messages, database, table, run, strict)


def ingest_log(
    messages: DataFrame,
    database: Database,
    table: str = RIDES_TABLE.name,
    run: Run = DRAIN,
    strict: bool = False,
) -> Ingest:
    """Start an ingest using the format's native sink, creating the database and tables if they do not exist."""
    quarantine = None if strict else database.table(get_quarantine_spec(table))
    rides = database.rides(table)
    supports_repairs = (
        database.has(get_repairs_spec(table))
        or get_last_started_batch_id(rides, run) < 0
    )
    repairs = database.table(get_repairs_spec(table)) if supports_repairs else None
    return Ingest(
        messages, rides, run, quarantine=quarantine, repairs=repairs, strict=strict
    )


def add_message_fields(
    rides: Table | LiveTable, fields: StructType
) -> Table | LiveTable:
    """Evolve the table schema by adding a column for each of the message ``fields`` that it lacks.

    Stop the ingest first. It resumes from its checkpoint and populates the new columns; existing rows have nulls.
    """
    if reserved := {name.lower() for name in fields.names} & {
        *QUARANTINED_MESSAGE.names,
        "batch",
        "kind",
    }:
        raise ValueError(
            f"The ingest has its own use for the names {sorted(reserved)}."
        )
    extract_extra_fields(fields)
    return rides.add_columns(fields)


def store_events(events: DataFrame, rides: Table, run: Run = DRAIN) -> StreamingQuery:
    """Append a stream of already decoded events to the rides table."""
    return start_append_stream(rides, table_rows(events), run)


def _project_by_kind(decoded_df: DataFrame, table: LiveTable) -> DataFrame:
    """Populate the columns each message kind needs. Only malformed messages keep raw bytes; they use the log date."""
    is_ride = is_kind(WELL_FORMED)
    is_malformed = is_kind(MALFORMED)
    return with_fault(decoded_df).withColumns(
        {
            **{
                name: when(is_ride, value)
                for name, value in extract_extra_fields(table.added).items()
            },
            **{
                name: when(is_malformed, col(name))
                for name in ("msg_key", "msg_value", "logged_at")
            },
            "event_date": when(is_ride, date_of("started_at")).otherwise(
                date_of("logged_at")
            ),
        }
    )


def _build_batch_metrics() -> list[Column]:
    logged_micros = micros("logged_at")
    return [
        *count_by_kind(),
        count_if(
            logged_micros - micros("started_at") > FRESHNESS_SLA_SECONDS * SECOND
        ).alias("overdue"),
        F.min(logged_micros).alias("first_logged"),
        F.max(logged_micros).alias("last_logged"),
    ]


def _fail_on_malformed(decoded_df: DataFrame) -> DataFrame:
    error_expr = raise_error(
        format_string(_MALFORMED_ERROR_TEMPLATE, "log_partition", "log_offset")
    )
    return decoded_df.withColumn(
        "kind", when(is_kind(MALFORMED), error_expr).otherwise(col("kind"))
    )


def _translate_failure(failure: StreamingQueryException) -> Exception:
    position_match = re.search(
        _MALFORMED_ERROR_TEMPLATE.replace("%d", r"(-?\d+)"), str(failure)
    )
    return (
        MalformedMessage(*map(int, position_match.groups()))
        if position_match
        else failure
    )
