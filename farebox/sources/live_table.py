"""A rides table that supports streaming ingestion concurrently with batch maintenance.

Readers query two views, ``rides`` and ``rides_quarantine``. Each writer has its own underlying tables:

- Ingestion appends each batch to ``rides_recent``, partitioned by batch, message kind and date. A single statement
  registers all partitions of a batch, so its rides and malformed messages become visible together.
- Maintenance owns ``rides_settled`` and ``rides_settled_quarantine``, which are regular date-partitioned tables.

A persisted batch ID, the *high-water mark*, splits the views: batches up to and including it are read from the
settled tables, and later ones from the recent table. Copying recent rows to the settled tables is therefore
invisible to readers until the mark advances, and even then only the source of the rows changes. See
:mod:`farebox.operators.upkeep` for this handover.

One ingestion job and one maintenance job may run at a time, in the same or separate processes; a second maintenance
job is rejected. Without a shared metastore, a reader sees another process's commits when it opens the table or calls
:meth:`LiveTable.catch_up`.
"""

import json
import time
import uuid
from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from farebox.domain import MALFORMED, WELL_FORMED
from farebox.schemas import (
    DATE,
    LONG,
    MESSAGE,
    QUARANTINED_MESSAGE,
    RIDE,
    TEXT,
    columns,
)
from farebox.session import settings
from farebox.sources.catalog import LOOKUP_CLUSTERING, RIDES_TABLE, Database
from farebox.sources.claims import claimed
from farebox.sources.files import FileSystemClient
from farebox.sources.layout import balanced
from farebox.sources.snapshot import Day, Snapshot, escape_glob_paths
from farebox.sources.table import (
    NULL_PARTITION,
    PARQUET,
    Table,
    TableError,
    TableSpec,
    find_table,
    quote_sql_string,
)

SETTLED_MARKER = "_settled"

# Lineage columns of a settled ride: the batch that ingested it, or the log position of the message it was repaired from.
_ORIGIN_SCHEMA = columns(batch=LONG, log_partition=LONG, log_offset=LONG)
# Commit marker, written to a batch directory last. A directory without it is a failed attempt.
_OFFSETS_FILE = "_offsets.json"
_LEASES_DIR = "_claims"


class CommittedOffset(NamedTuple):
    """The last committed offset of a log partition, and its commit time in epoch microseconds."""

    offset: int
    since: int


@dataclass(frozen=True)
class LiveTable:
    database: Database
    table: str = RIDES_TABLE.name

    format = PARQUET

    @property
    def spark(self) -> SparkSession:
        return self.database.spark

    @cached_property
    def files(self) -> FileSystemClient:
        return FileSystemClient(self.spark)

    @property
    def name(self) -> str:
        return self._full_name()

    @property
    def location(self) -> str:
        """The directory of the recent batches, the high-water marks and, by default, the ingestion checkpoint."""
        return f"{self.database.folder}/{self.table}_recent"

    @property
    def settled(self) -> Table:
        schema = columns(RIDE, _ORIGIN_SCHEMA, start_micros=LONG, event_date=DATE)
        return self.database.open(
            TableSpec(
                f"{self.table}_settled",
                schema,
                "event_date",
                LOOKUP_CLUSTERING,
                (*_ORIGIN_SCHEMA,),
            )
        )

    @property
    def settled_quarantine(self) -> Table:
        schema = columns(columns(batch=LONG), QUARANTINED_MESSAGE)
        return self.database.open(
            TableSpec(f"{self.table}_settled_quarantine", schema, "logged_date")
        )

    @property
    def added(self) -> tuple[StructField, ...]:
        return self.settled.added

    def exists(self) -> bool:
        return self.database.format == PARQUET and self.files.exists(self.location)

    def create(self) -> "LiveTable":
        """Create the table if it doesn't exist, or register it if it is missing from the catalog.

        Existing catalog entries are left unchanged, because a writer may be active.
        """
        if not self.exists() and (
            self.database.format != PARQUET
            or self.database.has(RIDES_TABLE.named(self.table))
        ):
            raise TableError(
                f"{self.name} is or would be a table of another kind than a live one."
            )
        if not self.spark.catalog.tableExists(self.name):
            self.files.make_folder(self.location)
            for suffix in ("settled", "settled_quarantine"):
                self.files.make_folder(f"{self.database.folder}/{self.table}_{suffix}")
            self._define(self.settled, self.settled_quarantine)
        return self

    def catch_up(self) -> tuple[Table, Table]:
        """Sync the catalog with commits from a stopped job or another process, and return the two settled tables."""
        settled_tables = (
            self.create().settled.create(),
            self.settled_quarantine.create(),
        )
        self._define(*settled_tables)
        return settled_tables

    def claim(self, job_name: str) -> AbstractContextManager[None]:
        """Hold an exclusive maintenance lease on the settled tables in a ``with`` block, or raise ``TableBusy``."""
        return claimed(
            self.files, f"{self.create().settled.location}/{_LEASES_DIR}", job_name
        )

    def add_columns(self, new_columns: StructType) -> "LiveTable":
        """Add any of ``new_columns`` that are missing from the rides schema. Stop ingestion first."""
        with self.claim("widen"):
            self.settled.add_columns(new_columns)
            self.catch_up()
        return self

    def read(self) -> DataFrame:
        return find_table(self.spark, self.name)

    def tiers(self) -> tuple[DataFrame, DataFrame]:
        """Return the settled and recent rides behind the view, each with all columns of its underlying table."""
        high_water_mark = self.mark(SETTLED_MARKER)
        return self.settled.read().where(
            _build_settled_predicate(high_water_mark)
        ), self.recent().where(_build_recent_predicate(WELL_FORMED, high_water_mark))

    def quarantine(self) -> DataFrame:
        return find_table(self.spark, self._full_name("quarantine"))

    def recent(self) -> DataFrame:
        """Return all messages from batches that are still registered, including their ``batch`` and ``kind``."""
        return find_table(self.spark, self._full_name("recent"))

    def snapshot(self) -> Snapshot:
        settled = self.settled
        high_water_mark = self.mark(SETTLED_MARKER)
        self.spark.catalog.refreshTable(self.name)
        return Snapshot(
            self.spark.sql(self._rides_text(settled, high_water_mark)),
            settled.schema,
            expr(_build_settled_predicate(high_water_mark)),
        )

    def commit(self, messages_df: DataFrame, batch_id: int) -> None:
        """Idempotently write a batch of messages, each tagged with its ``kind``, and register its partitions."""
        if batch_id <= self.mark(SETTLED_MARKER):
            return
        batch_dir = self._batches(after=batch_id - 1).get(batch_id)
        if not batch_dir:
            batch_dir = f"{self.location}/{batch_id:010d}-{uuid.uuid4().hex}"
            layout = balanced(messages_df, "event_date")
            with settings(messages_df.sparkSession, layout.settings):
                layout.rows.write.parquet(batch_dir, partitionBy=["kind", "event_date"])
            self.files.write_text(
                f"{batch_dir}/{_OFFSETS_FILE}",
                json.dumps(self._offsets_with(batch_dir)),
            )
        self._register({batch_id: batch_dir}, messages_df.sparkSession)

    def last_batch(self) -> int:
        """Return the ID of the latest committed batch, or -1 if there is none."""
        return self._newest()[0]

    def offsets(self) -> dict[int, CommittedOffset]:
        """Return each log partition's committed offset. Offsets are stored with every batch to survive restarts."""
        offsets_path = self._newest()[1]
        stored_offsets = (
            json.loads(self.files.read_text(offsets_path)) if offsets_path else {}
        )
        return {
            int(partition): CommittedOffset(*entry)
            for partition, entry in stored_offsets.items()
        }

    def mark(self, name: str) -> int:
        """Return the named high-water mark: the last batch ID that maintenance step processed, or -1 if none."""
        return max(self.files.numbers(f"{self.location}/{name}"), default=-1)

    def set_mark(self, name: str, batch_id: int, content: str = "") -> None:
        self.files.write_text(f"{self.location}/{name}/{batch_id:010d}", content)

    def hand_over(self, last_batch_id: int) -> None:
        """Switch the views to the settled copies of all batches up to and including ``last_batch_id``.

        Batches from the previous handover are dropped from the catalog. The current ones stay for in-flight queries.
        """
        previous_mark = self.mark(SETTLED_MARKER)
        self.set_mark(
            SETTLED_MARKER,
            last_batch_id,
            self.files.read_text(
                f"{self._batches(last_batch_id - 1)[last_batch_id]}/{_OFFSETS_FILE}"
            ),
        )
        self._show(self.settled, self.settled_quarantine)
        if stale_partitions := [
            _build_partition_clause(*partition)
            for partition in self._registered()
            if partition[0] <= previous_mark
        ]:
            self.spark.sql(
                f"ALTER TABLE {self._full_name('recent')} DROP IF EXISTS {', '.join(stale_partitions)}"
            )

    def unused_folders(self, grace: int = 0) -> list[str]:
        """Return directories that no view references, for a retention job to delete. Call while holding :meth:`claim`.

        To protect long-running queries, set ``grace``. This excludes directories replaced by the last ``grace``
        handovers or by the last ``grace`` rewrites of each settled table.
        """
        settled_tables = self.catch_up()
        marks = [-1, *self.files.numbers(f"{self.location}/{SETTLED_MARKER}")]
        cutoff_batch_id = marks[max(len(marks) - 1 - grace, 0)]
        superseded_dirs = [
            batch_dir
            for batch_id, batch_dir in self._attempts()
            if batch_id <= cutoff_batch_id
        ]
        return superseded_dirs + [
            path
            for table in settled_tables
            for path in table.unused_folders(grace) + table.abandoned()
        ]

    def _full_name(self, suffix: str | None = None) -> str:
        return self.database.full_name(
            f"{self.table}_{suffix}" if suffix else self.table
        )

    def _attempts(self) -> list[tuple[int, str]]:
        names = (name for name in self.files.names(self.location) if name[0].isdigit())
        return [
            (int(name.partition("-")[0]), f"{self.location}/{name}") for name in names
        ]

    def _batches(self, after: int) -> dict[int, str]:
        later_attempts = (attempt for attempt in self._attempts() if attempt[0] > after)
        return {
            batch_id: batch_dir
            for batch_id, batch_dir in later_attempts
            if self.files.exists(f"{batch_dir}/{_OFFSETS_FILE}")
        }

    def _newest(self) -> tuple[int, str | None]:
        """Return the latest committed batch ID and its offsets file, which is the marker file for a settled batch."""
        high_water_mark = self.mark(SETTLED_MARKER)
        for batch_id, batch_dir in reversed(self._attempts()):
            if batch_id > high_water_mark and self.files.exists(
                f"{batch_dir}/{_OFFSETS_FILE}"
            ):
                return batch_id, f"{batch_dir}/{_OFFSETS_FILE}"
        high_water_mark = self.mark(SETTLED_MARKER)
        return high_water_mark, (
            f"{self.location}/{SETTLED_MARKER}/{high_water_mark:010d}"
            if high_water_mark >= 0
            else None
        )

    def _offsets_with(self, batch_dir: str) -> dict[int, CommittedOffset]:
        positions_df = self.spark.read.schema(
            "log_partition long, log_offset long"
        ).parquet(*escape_glob_paths([batch_dir]))
        offsets = self.offsets()
        for partition, offset in (
            positions_df.groupBy("log_partition").max("log_offset").collect()
        ):
            if partition not in offsets or offset > offsets[partition].offset:
                offsets[partition] = CommittedOffset(offset, time.time_ns() // 1000)
        return offsets

    def _define(self, settled: Table, quarantine: Table) -> None:
        """Sync the recent table's schema and partitions, and the view definitions, with storage."""
        recent_table = self._full_name("recent")
        added_schema = StructType(list(settled.added))
        schema = columns(
            RIDE,
            MESSAGE,
            added_schema,
            fault=TEXT,
            batch=LONG,
            kind=TEXT,
            event_date=DATE,
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {recent_table} ({schema.toDDL()}) USING {PARQUET} "
            f"PARTITIONED BY (batch, kind, event_date) LOCATION {quote_sql_string(self.location)}"
        )
        if missing_fields := [
            field
            for field in added_schema
            if field.name not in self.spark.table(recent_table).columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {recent_table} ADD COLUMNS ({StructType(missing_fields).toDDL()})"
            )
        if batch_dirs := self._batches(after=self.mark(SETTLED_MARKER)):
            registered_ids = {batch_id for batch_id, _, _ in self._registered()}
            self._register(
                {
                    batch_id: batch_dirs[batch_id]
                    for batch_id in batch_dirs.keys() - registered_ids
                },
                self.spark,
            )
        self._show(settled, quarantine)

    def _registered(self) -> list[tuple[int, str, Day]]:
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self._full_name('recent')}"
        ).collect()
        return [
            (int(batch_id), kind, _parse_partition_date(day))
            for batch_id, kind, day in (
                _parse_partition_values(row[0].split("/")) for row in partition_rows
            )
        ]

    def _register(self, batch_dirs: dict[int, str], spark: SparkSession) -> None:
        partition_clauses = [
            f"{_build_partition_clause(batch_id, kind, _parse_partition_date(day))} LOCATION {quote_sql_string(f'{batch_dir}/kind={kind}/event_date={day}')}"
            for batch_id, batch_dir in batch_dirs.items()
            for kind in (WELL_FORMED, MALFORMED)
            for day in _parse_partition_values(
                self.files.names(f"{batch_dir}/kind={kind}")
            )
        ]
        if partition_clauses:
            with settings(
                spark, {"spark.sql.addPartitionInBatch.size": len(partition_clauses)}
            ):
                spark.sql(
                    f"ALTER TABLE {self._full_name('recent')} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
                )

    def _show(self, settled: Table, quarantine: Table) -> None:
        """Define the views at the stored high-water mark. Unlike replacing a view, altering it keeps it available."""
        high_water_mark = self.mark(SETTLED_MARKER)
        column_names = QUARANTINED_MESSAGE.names[:-1]
        view_queries = {
            self._full_name("quarantine"): self._both_tiers(
                quarantine, column_names, MALFORMED, high_water_mark
            ),
            self.name: self._rides_text(settled, high_water_mark),
        }
        for name, query in view_queries.items():
            ddl_command = (
                "ALTER VIEW"
                if self.spark.catalog.tableExists(name)
                else "CREATE VIEW IF NOT EXISTS"
            )
            self.spark.sql(f"{ddl_command} {name} AS {query}")

    def _rides_text(self, settled: Table, high_water_mark: int) -> str:
        return self._both_tiers(
            settled,
            [field.name for field in (*RIDE, *settled.added)],
            WELL_FORMED,
            high_water_mark,
        )

    def _both_tiers(
        self, settled: Table, column_names: list[str], kind: str, high_water_mark: int
    ) -> str:
        select_list = ", ".join(f"`{name}`" for name in column_names)
        return (
            f"SELECT {select_list}, {settled.partition_by} FROM {settled.name} WHERE {_build_settled_predicate(high_water_mark)} UNION ALL "
            f"SELECT {select_list}, event_date FROM {self._full_name('recent')} WHERE {_build_recent_predicate(kind, high_water_mark)}"
        )


def open_rides_table(
    database: Database, table: str = RIDES_TABLE.name
) -> Table | LiveTable:
    """Open a rides table for reading, as a live table if one exists and as a regular table otherwise."""
    live_table = LiveTable(database, table)
    return (
        live_table.create()
        if live_table.exists()
        else database.open(RIDES_TABLE.named(table))
    )


def _build_settled_predicate(high_water_mark: int) -> str:
    """Build the SQL predicate for visible settled rows. Rows written directly by maintenance have a null batch."""
    return f"batch IS NULL OR batch <= {high_water_mark}"


def _build_recent_predicate(kind: str, high_water_mark: int) -> str:
    return f"kind = '{kind}' AND batch > {high_water_mark}"


def _parse_partition_values(dir_names: Iterable[str]) -> list[str]:
    return [name.partition("=")[2] for name in dir_names if "=" in name]


def _parse_partition_date(value: str) -> Day:
    return None if value == NULL_PARTITION else date.fromisoformat(value)


def _build_partition_clause(batch_id: int, kind: str, day: Day) -> str:
    return f"PARTITION (batch = {batch_id}, kind = '{kind}', event_date = {quote_sql_string(str(day)) if day else 'NULL'})"
