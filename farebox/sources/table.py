"""A catalog table backed by Parquet files.

Plain Parquet has no ``MERGE`` and no atomic overwrite, so each rewrite goes to a new directory under
``_revisions`` and the catalog locations are then updated one partition at a time. Readers see either the old
or the new partition, never a partial one, and no file is modified or deleted. Read a table by name rather
than by path, and use only one writer at a time.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from farebox.domain import TARGET_FILE_BYTES
from farebox.functions.basics import null_safe_isin
from farebox.schemas import DATE
from farebox.session import settings
from farebox.sources.files import FileSystemClient
from farebox.sources.layout import Clustering, WriteLayout, balanced, packed
from farebox.sources.snapshot import Snapshot, escape_glob_paths

Partition = date | int | None

PARQUET = "parquet"
SINK_LOG_DIR = "_spark_metadata"
ADDED_COLUMNS_DIR = "_columns"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_REVISIONS_DIR = "_revisions"
_BATCH_SUFFIX = "-batch"
_COMMIT_MARKER = "_COMMITTED"
# Table property that records the latest revision registered in the catalog.
_CURRENT_REVISION_PROPERTY = "farebox.revision"


class TableError(RuntimeError):
    """Raised when a table is missing or does not meet the job's requirements."""


def quote_sql_string(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def find_table(
    spark: SparkSession, name: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Return the committed rows of table ``name``, after validating that it has the required columns."""
    if not spark.catalog.tableExists(name):
        raise TableError(f"The catalog has no table {name}.")
    spark.catalog.refreshTable(name)
    df = spark.table(name)
    missing = sorted(set(required_columns) - set(df.columns))
    if missing:
        raise TableError(f"Table {name} lacks the columns {missing}.")
    return df


@dataclass(frozen=True)
class TableSpec:
    """The table definition a job expects. The partition column, if any, must be last and a date or an integer."""

    name: str
    schema: StructType
    partition_by: str | None = None
    clustering: Clustering | None = None
    """How batch writes sort the rows within each file."""

    optional: tuple[StructField, ...] = ()
    """Columns of ``schema`` that a writer may omit."""

    def named(self, name: str) -> "TableSpec":
        return replace(self, name=name)


@dataclass(frozen=True)
class Table:
    """An external table with a fully qualified name. Obtain one from :class:`farebox.sources.catalog.Database`."""

    spark: SparkSession
    name: str
    location: str
    schema: StructType
    partition_by: str | None = None
    format: str = PARQUET
    file_bytes: int = TARGET_FILE_BYTES
    added: tuple[StructField, ...] = ()
    """Columns of ``schema`` that were added after the table was created."""

    clustering: Clustering | None = None
    optional: tuple[StructField, ...] = ()

    @cached_property
    def files(self) -> FileSystemClient:
        return FileSystemClient(self.spark)

    def create(self) -> "Table":
        """Create the table if it does not exist, and sync the catalog with the contents of its directory."""
        exists = self.spark.catalog.tableExists(self.name)
        if exists:
            self._check_definition()
        if self.format == PARQUET:
            self.files.make_folder(self.location)
        if not exists:
            partition_clause = (
                f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
            )
            # Spark would register no columns at a file sink's root directory, so that location is set afterwards.
            location = (
                f"{self.location}/{SINK_LOG_DIR}"
                if self.is_stream_sink()
                else self.location
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING {self.format} {partition_clause} "
                f"LOCATION {quote_sql_string(location)} "
                f"TBLPROPERTIES ('write.target-file-size-bytes' = '{self.file_bytes}')"
            )
        if self.format == PARQUET:
            self._catch_up()
        return self

    def with_added_columns(self) -> "Table":
        """Return this table with the added columns recorded in its directory, placed before the partition column."""
        markers = (
            self.files.names(f"{self.location}/{ADDED_COLUMNS_DIR}")
            if self.format == PARQUET
            else []
        )
        if len(markers) == len(self.added):
            return self
        marker_parts = (marker.split(".") for marker in markers)
        added = tuple(
            StructType.fromDDL(
                ", ".join(f"`{name}` {dtype}" for _, name, dtype in marker_parts)
            )
        )
        fields = [field for field in self.schema if field not in self.added] + list(
            added
        )
        fields.sort(key=lambda field: field.name == self.partition_by)
        return replace(self, schema=StructType(fields), added=added)

    def add_columns(self, columns: StructType) -> "Table":
        """Add any of ``columns`` that are missing and return the updated table. Stop the table's writer first.

        No data files are rewritten, and existing rows read as null. Each column is first recorded in the
        table's directory, so a catalog that missed the change or has never seen the table can sync it later.
        """
        if self.format != PARQUET:
            raise TableError(
                f"Alter {self.name} with the commands of its own format, {self.format}."
            )
        table = self.with_added_columns()
        for column in columns:
            name, dtype = column.name, column.dataType.simpleString()
            existing = next(
                (field for field in table.schema if field.name.lower() == name.lower()),
                None,
            )
            if existing is None and re.fullmatch(
                r"[A-Za-z]\w* [a-z_]+", f"{name} {dtype}", re.ASCII
            ):
                table.files.touch(
                    f"{self.location}/{ADDED_COLUMNS_DIR}/{len(table.added):04d}.{name}.{dtype}"
                )
                table = table.with_added_columns()
            elif existing is None or (existing.name, existing.dataType) != (
                name,
                column.dataType,
            ):
                raise TableError(
                    f"Table {self.name} can't gain a column {name} of type {dtype}."
                )
        return table.create()

    def read(self) -> DataFrame:
        return find_table(self.spark, self.name, self.schema.names)

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        return self.read().where(null_safe_isin(self.partition_by, list(partitions)))

    def snapshot(self) -> Snapshot:
        return Snapshot(self.read())

    def partitions(self) -> list[Partition]:
        """Return the partition values registered in the catalog."""
        return list(map(self._partition_in, self._registered()))

    def file_sizes(self) -> dict[Partition, list[int]]:
        """Return the size in bytes of each file visible to readers, by partition, using only directory listings."""
        sizes = defaultdict(list)
        for path, (size, _) in self.snapshot().stamps().items():
            sizes[self._partition_in(path.split("/")[-2])].append(size)
        return dict(sizes)

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``rows``."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def is_stream_sink(self) -> bool:
        """Return whether Spark's file sink writes this table. If so, readers see only the files in its metadata log."""
        return self.format == PARQUET and self.files.exists(
            f"{self.location}/{SINK_LOG_DIR}"
        )

    def balanced(self, rows: DataFrame) -> WriteLayout:
        return self._clustered(
            balanced(self._keyed(rows), self.partition_by, self.file_bytes)
        )

    def packed(self, rows: DataFrame) -> WriteLayout:
        return self._clustered(
            packed(self._keyed(rows), col(self.partition_by), self.file_bytes)
        )

    def append(self, rows: DataFrame | WriteLayout) -> None:
        self._refuse_stream_sink()
        layout = rows if isinstance(rows, WriteLayout) else self.balanced(rows)
        with settings(layout.rows.sparkSession, layout.settings):
            self._conformed(layout.rows).write.insertInto(self.name)

    def replace(
        self,
        rows: DataFrame | WriteLayout,
        *,
        clear: Iterable[Partition] = (),
        verify: Callable[[DataFrame], None] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if it is unpartitioned.

        Partitions in ``clear`` are truncated unless ``rows`` has data for them. ``verify`` receives the
        written rows and may raise to abort the commit, leaving the table unchanged. A ``batch_id`` is
        committed together with the rows; see :meth:`confirm_batch`.
        """
        if self.format != PARQUET:
            raise TableError(
                f"Rewrite {self.name} with the commands of its own format, {self.format}."
            )
        self._refuse_stream_sink()
        layout = rows if isinstance(rows, WriteLayout) else self.balanced(rows)
        revision_dir = self._new_revision(batch_id)
        with settings(layout.rows.sparkSession, layout.settings):
            layout.rows.write.parquet(revision_dir, partitionBy=self.partition_by)
        for value in clear:
            self.files.make_folder(
                f"{revision_dir}/{self.partition_by}={NULL_PARTITION if value is None else value}"
            )
        if verify:
            verify(
                self.spark.read.schema(self.schema).parquet(
                    *escape_glob_paths([revision_dir])
                )
            )
        self.files.touch(f"{revision_dir}/{_COMMIT_MARKER}")
        self._point_at([revision_dir])

    def confirm_batch(self, batch_id: int) -> bool:
        """Return whether this batch's rewrite was committed, so a retry can skip it. If so, also sync the catalog."""
        revisions = self._revisions()
        committed = any(
            path.endswith(f"{_BATCH_SUFFIX}{batch_id}") and self._is_committed(path)
            for path in revisions
        )
        if committed:
            self._catch_up()
        return committed

    def unused_folders(self, grace: int = 0) -> list[str]:
        """Return the obsolete directories left by rewrites, for a retention job to delete.

        Set ``grace`` if a writer or a long query may be running: directories superseded by the latest
        ``grace`` rewrites are then excluded.
        """
        revisions = self._revisions()
        revisions = revisions[: max(len(revisions) - grace, 0)]
        committed = [path for path in revisions if self._is_committed(path)]
        latest_revisions = self._newest_partitions(committed)
        last_batch = [
            path for path in committed if _BATCH_SUFFIX in path.rpartition("/")[2]
        ][-1:]
        retained = {*committed[-1:], *last_batch, *latest_revisions.values()}
        unused = [path for path in revisions if path not in retained]
        for path in (self.location, *sorted(retained)):
            superseded = (
                name
                for name in self._partition_folders(path)
                if latest_revisions.get(name, path) != path
            )
            unused += [f"{path}/{name}" for name in superseded]
        return unused

    def abandoned(self) -> list[str]:
        """Return the staging directories left by killed appends. Call this only when no writer is running."""
        names = self.files.names(self.location)
        return [
            f"{self.location}/{name}"
            for name in names
            if name.startswith(("_temporary", ".spark-staging"))
        ]

    def _keyed(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the schema and recompute the time key, which may be stale after a timestamp correction."""
        return self._conformed(
            rows.drop(self.clustering.time_key) if self.clustering else rows
        )

    def _clustered(self, layout: WriteLayout) -> WriteLayout:
        can_sort = self.clustering and not layout.rows.isStreaming
        return (
            self.clustering.applied(layout, self.partition_by) if can_sort else layout
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Project ``rows`` onto the table schema, filling missing added or optional columns with null."""
        if self.clustering and self.clustering.time_key not in rows.columns:
            rows = self.clustering.with_time_key(rows)
        for field in (*self.added, *self.optional):
            if field.name not in rows.columns:
                rows = rows.withColumn(field.name, lit(None).cast(field.dataType))
        return rows.select(*self.schema.names)

    def _check_definition(self) -> None:
        if missing := [
            field
            for field in self.added
            if field.name not in self.spark.table(self.name).columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(missing).toDDL()})"
            )
        metadata = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        }
        if metadata.get("Type") == "VIEW":
            raise TableError(
                f"{self.name} is a view. If it is that of a live table, open it as one."
            )
        columns = self.spark.table(self.name).dtypes
        if columns != [
            (field.name, field.dataType.simpleString()) for field in self.schema
        ]:
            raise TableError(f"Table {self.name} exists with other columns: {columns}.")
        if self.format == PARQUET:
            actual, expected = (
                self.files.qualified(location)
                for location in (metadata["Location"], self.location)
            )
            if actual != expected and not actual.startswith(f"{expected}/_"):
                raise TableError(
                    f"Table {self.name} exists at {actual}, not at {self.location}."
                )

    def _catch_up(self) -> None:
        """Sync the catalog with changes made by an interrupted writer or by one that used another catalog."""
        if self.is_stream_sink():
            self._set_location(self.location)
        elif self.partition_by and (appended := self._partition_folders(self.location)):
            # Avoid ``recoverPartitions``, which would also reset rewritten partitions to their original locations.
            self._locate_partitions(
                dict.fromkeys(set(appended) - set(self._registered()), self.location)
            )
        if revisions := self._revisions():
            current = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            ).get(_CURRENT_REVISION_PROPERTY, "")
            newer = (path for path in revisions if path.rpartition("/")[2] > current)
            if committed := list(filter(self._is_committed, newer)):
                self._point_at(committed)

    def _refuse_stream_sink(self) -> None:
        if self.is_stream_sink():
            raise TableError(
                f"A stream fills {self.name}, so readers would miss batch writes. Write to a copy."
            )

    def _revisions(self) -> list[str]:
        root = f"{self.location}/{_REVISIONS_DIR}"
        return [f"{root}/{name}" for name in self.files.names(root)]

    def _new_revision(self, batch_id: int | None) -> str:
        names = self.files.names(f"{self.location}/{_REVISIONS_DIR}")
        number = int(names[-1].partition(_BATCH_SUFFIX)[0]) + 1 if names else 0
        return f"{self.location}/{_REVISIONS_DIR}/{number:010d}" + (
            "" if batch_id is None else f"{_BATCH_SUFFIX}{batch_id}"
        )

    def _is_committed(self, revision: str) -> bool:
        return self.files.exists(f"{revision}/{_COMMIT_MARKER}")

    def _partition_folders(self, path: str) -> list[str]:
        return [
            name
            for name in self.files.names(path)
            if name.startswith(f"{self.partition_by}=")
        ]

    def _partition_in(self, dir_name: str) -> Partition:
        parse = (
            date.fromisoformat
            if self.schema[self.partition_by].dataType == DATE
            else int
        )
        value = dir_name.partition("=")[2]
        return None if value == NULL_PARTITION else parse(value)

    def _newest_partitions(self, revisions: list[str]) -> dict[str, str]:
        return {
            name: path for path in revisions for name in self._partition_folders(path)
        }

    def _registered(self) -> list[str]:
        return [
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def _set_location(self, path: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {quote_sql_string(path)}")

    def _point_at(self, revisions: list[str]) -> None:
        if self.partition_by:
            self._locate_partitions(self._newest_partitions(revisions))
        else:
            self._set_location(revisions[-1])
        latest = quote_sql_string(revisions[-1].rpartition("/")[2])
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_CURRENT_REVISION_PROPERTY}' = {latest})"
        )

    def _locate_partitions(self, parent_dirs: dict[str, str]) -> None:
        registered = set(self._registered())
        add_clauses = []
        for name, parent_dir in parent_dirs.items():
            value = name.partition("=")[2]
            partition = f"PARTITION ({self.partition_by} = {'NULL' if value == NULL_PARTITION else quote_sql_string(value)})"
            location = f"LOCATION {quote_sql_string(f'{parent_dir}/{name}')}"
            if name in registered:
                self.spark.sql(f"ALTER TABLE {self.name} {partition} SET {location}")
            else:
                add_clauses.append(f"{partition} {location}")
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(add_clauses)}")
