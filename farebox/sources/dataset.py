"""Readers for a dataset: a directory with one Parquet file or directory per table, named ``<table>.parquet``."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farebox import schemas
from farebox.session import get_shared_dir
from farebox.sources.catalog import Database
from farebox.sources.files import FileSystemClient
from farebox.sources.table import quote_sql_string

TABLE_SCHEMAS = {
    "rides": schemas.STORED_RIDE,
    "ride_events": schemas.RIDE_EVENT,
    "ride_messages": schemas.MESSAGE,
    "raw_trips": schemas.RAW_TRIP,
    "dashboard_cards": schemas.SAVED_CARD,
    "ingest_commits": schemas.INGEST_COMMIT,
    "dashboard_refreshes": schemas.DASHBOARD_REFRESH,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table, applying its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[table_name])
        if table_name in TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(get_table_path(data_dir, table_name))


def read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table as a stream. The table must have a declared schema."""
    return stream_files(
        spark, get_table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    nested: bool = False,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, or a directory that receives new files, oldest file first.

    ``nested`` enables recursive lookup in non-partition subdirectories. ``max_bytes`` limits the input size of each
    micro-batch; by default a micro-batch reads all new files.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", nested)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    fs = FileSystemClient(spark)
    if not fs.is_file(path):
        return reader.parquet(path)
    # The streaming file source accepts a single file only as a glob pattern.
    parent_dir, _, file_name = fs.qualified(path).rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{file_name}}}")


def attach_tables(spark: SparkSession, data_dir: str, *table_names: str) -> Database:
    """Register dataset tables with declared schemas as external tables and return their database. No data is copied."""
    db_name = "dataset_" + hashlib.sha256(str(data_dir).encode()).hexdigest()[:16]
    database = Database(
        spark, db_name, f"{get_shared_dir(spark)}/farebox/{db_name}"
    ).create()
    for table_name in table_names:
        location = FileSystemClient(spark).qualified(
            get_table_path(data_dir, table_name)
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database.full_name(table_name)} ({TABLE_SCHEMAS[table_name].toDDL()}) "
            f"USING parquet LOCATION {quote_sql_string(location)}"
        )
    return database
