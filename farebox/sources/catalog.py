"""Catalog and database helpers that let writers and readers resolve tables by name."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from farebox.schemas import DATE, LONG, RIDE, STORED_RIDE, columns
from farebox.session import new_scratch_dir
from farebox.sources.files import FileSystemClient
from farebox.sources.layout import Clustering
from farebox.sources.table import (
    PARQUET,
    Table,
    TableError,
    TableSpec,
    find_table,
    quote_sql_string,
)

SESSION_CATALOG = "spark_catalog"
RIDES_TABLE = TableSpec("rides", STORED_RIDE, "event_date")

LOOKUP_CLUSTERING = Clustering(
    "started_at", "start_micros", ("ride_id", "passenger_id")
)
CLUSTERED_RIDES = TableSpec(
    "rides",
    columns(RIDE, start_micros=LONG, event_date=DATE),
    "event_date",
    LOOKUP_CLUSTERING,
)


def attach_catalog(
    spark: SparkSession,
    name: str,
    implementation: str,
    warehouse: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Register a catalog plugin under ``name``. Its JAR must be on the classpath when it is first used.

    ``options`` holds plugin-specific properties, such as ``type``, ``uri`` and object store settings.
    """
    prefix = f"spark.sql.catalog.{name}"
    spark.conf.set(prefix, implementation)
    for key, value in {"warehouse": warehouse, **(options or {})}.items():
        spark.conf.set(f"{prefix}.{key}", value)


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


@dataclass(frozen=True)
class Database:
    """A database in a catalog, with one directory per table under ``location``."""

    spark: SparkSession
    name: str
    location: str
    catalog: str = SESSION_CATALOG
    format: str = PARQUET

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Database":
        """Return a uniquely named database in the shared directory, isolating this run's tables from other runs."""
        scratch_dir = new_scratch_dir(spark, prefix)
        return cls(spark, scratch_dir.rpartition("/")[2], scratch_dir)

    @cached_property
    def folder(self) -> str:
        """The fully qualified ``location``. The catalog would resolve a relative path against its own warehouse."""
        return (
            FileSystemClient(self.spark).qualified(self.location)
            if self.format == PARQUET
            else self.location
        )

    def create(self) -> "Database":
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.catalog, self.name)} LOCATION {quote_sql_string(self.folder)}"
        )
        return self

    def full_name(self, table_name: str) -> str:
        return _quote_identifier(self.catalog, self.name, table_name)

    def table(self, spec: TableSpec, dir_name: str | None = None) -> Table:
        """Return a table for writing, creating it and the database if they do not exist."""
        self.create()
        return self._handle(spec, dir_name).create()

    def rides(self, name: str = RIDES_TABLE.name) -> Table:
        """Return a date-partitioned rides table for writing."""
        return self.table(RIDES_TABLE.named(name))

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table is registered in the catalog or its Parquet directory exists."""
        table = self._handle(spec)
        dir_exists = self.format == PARQUET and table.files.exists(table.location)
        return dir_exists or self.spark.catalog.tableExists(table.name)

    def open(self, spec: TableSpec) -> Table:
        """Open a table for reading. An existing catalog entry is not modified, because a writer may be active."""
        if self.spark.catalog.tableExists(self.full_name(spec.name)):
            return self._handle(spec)
        if not self.has(spec):
            raise TableError(
                f"There is no table {self.full_name(spec.name)}, in the catalog or under {self.folder}."
            )
        return self.table(spec)

    def _handle(self, spec: TableSpec, dir_name: str | None = None) -> Table:
        location = f"{self.folder}/{dir_name or spec.name}"
        table = Table(
            self.spark,
            self.full_name(spec.name),
            location,
            spec.schema,
            spec.partition_by,
            self.format,
        )
        return replace(
            table, clustering=spec.clustering, optional=spec.optional
        ).with_added_columns()

    def sql(self, query: str) -> DataFrame:
        """Refresh this database's tables and run user SQL, resolving unqualified table names against it."""
        catalog = self.spark.catalog
        previous_namespace = (
            _quote_identifier(catalog.currentCatalog())
            + "."
            + catalog.currentDatabase()
        )
        self.spark.sql(f"USE {_quote_identifier(self.catalog, self.name)}")
        try:
            for table in self.spark.sql("SHOW TABLES").collect():
                if not table.isTemporary:
                    catalog.refreshTable(self.full_name(table.tableName))
            return self.spark.sql(query)
        finally:
            self.spark.sql(f"USE {previous_namespace}")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Return one row of catalog metadata per column of the named table, each with the table's row count."""
    df = find_table(spark, name)
    column_metadata = [
        struct(
            lit(position).alias("position"),
            lit(column.name).alias("column_name"),
            lit(column.dataType).alias("data_type"),
            lit(column.nullable).alias("nullable"),
            lit(column.isPartition).alias("is_partition"),
        )
        for position, column in enumerate(spark.catalog.listColumns(name), start=1)
    ]
    return df.agg(count("*").alias("table_rows")).select(
        inline(array(*column_metadata)), "table_rows"
    )
