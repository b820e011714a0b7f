"""Helpers for building small inputs and comparing results."""

import math
import os
import uuid
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farebox import schemas
from farebox.sources.catalog import Database
from farebox.sources.dataset import stream_files

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def ride(**fields) -> dict:
    """Build a ride record. Omitted fields are treated as null, and timestamps may be ISO strings."""
    for name in ("started_at", "arrived_at"):
        if isinstance(fields.get(name), str):
            fields[name] = datetime.fromisoformat(fields[name])
    return {
        "event_date": fields["started_at"].date() if fields.get("started_at") else None,
        **fields,
    }


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.STORED_RIDE
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def uri_to_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri, allow_fragments=False).path))


def read_parquet_rows(directory: str) -> list[dict]:
    """Read the rows of every Parquet file under a directory, including files that no table references."""
    return [
        row
        for path in uri_to_path(directory).rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


def corrupt_checksums(directory: str, spared: str) -> None:
    """Corrupt the Hadoop checksums of local Parquet files, except those whose path contains ``spared``."""
    for crc_path in uri_to_path(directory).rglob(".*.parquet.crc"):
        if spared not in str(crc_path):
            crc_path.write_bytes(
                crc_path.read_bytes()[:8] + bytes(crc_path.stat().st_size - 8)
            )


class LandingZone:
    """The input directory of a file stream, which tests write files to."""

    def __init__(
        self,
        spark: SparkSession,
        directory: Path,
        schema: StructType = schemas.RIDE_EVENT,
    ):
        self._spark = spark
        self._folder = directory
        self._schema = schema
        directory.mkdir(parents=True)

    def deliver(self, rows: Iterable[dict]) -> None:
        staging_path = self._folder / ".arriving"
        write_table(staging_path, rows, self._schema)
        staging_path.rename(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )

    def stream(self) -> DataFrame:
        return stream_files(self._spark, str(self._folder), self._schema)

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(str(self._folder))


def reopen_with_fresh_catalog(database: Database) -> Database:
    """Reopen the database location with no tables registered in the catalog, as another process would see it."""
    return Database(database.spark, f"other_{uuid.uuid4().hex}", database.location)


def remove_last_commit(checkpoint: str) -> Path:
    """Delete a checkpoint's latest commit file to simulate a crash just before the last batch was committed."""
    commit_path = max(
        (uri_to_path(checkpoint) / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    commit_path.unlink()
    commit_path.with_name(f".{commit_path.name}.crc").unlink(missing_ok=True)
    return commit_path


def connect_duckdb(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(dataset_dir).glob("*.parquet"):
        source = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows in a deterministic order."""
    return sort_rows(df.collect())


def sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (value is None, 0 if value is None else value)
            for value in row
            if not isinstance(value, float)
        ]
        doubles = (value for value in row if isinstance(value, float))
        rounded_keys = [
            (True, 0) if math.isnan(value) else (False, round(value, 5))
            for value in doubles
        ]
        return [value is None for value in row], exact_keys, rounded_keys

    return sorted((tuple(row) for row in rows), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, counting duplicates. Doubles are compared with a small tolerance."""
    actual, expected = (
        collect_sorted_rows(rows) if isinstance(rows, DataFrame) else sort_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that a DataFrame has the same column names, column types and rows as the DuckDB query result."""
    expected_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    assert_same_rows(df, connection.sql(sql).fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
