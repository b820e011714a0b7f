"""Helpers for the Spark session and the shared directory where jobs store intermediate results."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scratch_dirs: dict[str, str] = {}


def build_session(
    master: str | None = None, options: Mapping[str, object] | None = None
) -> SparkSession:
    """Build a session for the CLI and tests. The library itself works with any session."""
    builder = SparkSession.builder.appName("farebox").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(options or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Override session config inside a ``with`` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="farebox-")
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    name = f"{prefix}_{uuid.uuid4().hex}"
    _scratch_dirs[name] = f"{get_shared_dir(spark)}/farebox/{name}"
    return _scratch_dirs[name]


def find_owned_scratch_dirs(path: str) -> list[str]:
    """Return the scratch directories owned by this process whose names are components of ``path``."""
    return [_scratch_dirs[name] for name in path.split("/") if name in _scratch_dirs]


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()


def write_and_reread(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use this instead of ``materialize`` between loop iterations.

    A checkpoint inherits its plan's size estimate, which every join multiplies, so after a dozen iterations Spark
    spends longer computing the estimate than processing the data. A Parquet scan uses the actual file sizes.
    """
    scratch_dir = new_scratch_dir(df.sparkSession, prefix)
    df.write.parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the plan and avoids starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pyarrow.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` inside a ``with`` block. Spark recomputes the cached partitions of any lost executor."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
