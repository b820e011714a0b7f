"""Partitioning strategies that distribute rows across write tasks and control output file sizes."""

import math
import secrets
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from farebox.domain import TARGET_FILE_BYTES
from farebox.functions.clock import micros
from farebox.session import new_scratch_dir, settings, create_small_df
from farebox.sources.files import FileSystemClient

# A ride takes just under this many bytes when stored as Parquet.
TYPICAL_ROW_BYTES = 70

# A group that would fit in one file even at this row size is written as a single file. For larger groups,
# the row size is estimated by writing a sample.
_LARGE_ROW_BYTES = 4 * TYPICAL_ROW_BYTES
_SAMPLE_ROWS = 100_000

# Size packed files slightly below the target, because actual sizes vary around the estimate.
_TARGET_FILL_RATIO = 0.9

# Use far more shuffle partitions than days, so that a low-volume day rarely shares one with a skewed day and
# gets split along with it. Adaptive query execution (AQE) coalesces the empty and small partitions.
_NUM_BUCKETS = 1_500

# Maximum number of group counts to collect and broadcast: a few megabytes, or centuries of daily partitions.
MAX_PACKED_GROUPS = 100_000

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class WriteLayout:
    """A DataFrame prepared for writing, and the session settings that the write requires."""

    rows: DataFrame
    settings: dict[str, object]


@dataclass(frozen=True)
class Clustering:
    """Sort order and Bloom filter settings that enable data skipping within each file, for any lookup value.

    Rows are sorted by the ``time`` column, so a time range spans only a few pages, and every row group has a Bloom
    filter for each of the ``keys``. Sorting within the write tasks needs no extra shuffle, and frequent values
    don't skew the tasks.

    Spark reports a filter on a ``timestamp_ntz`` column as pushed down, but never passes it to Parquet. The table
    therefore also stores the timestamp as integer microseconds in the ``time_key`` column.
    """

    time: str
    time_key: str
    keys: tuple[str, ...]
    rows_per_group: int = 25_000
    rows_per_page: int = 2_000

    def with_time_key(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.time_key, micros(self.time))

    def applied(self, layout: WriteLayout, partition_by: str) -> WriteLayout:
        parquet_settings = {
            "parquet.block.row.count.limit": self.rows_per_group,
            "parquet.page.row.count.limit": self.rows_per_page,
            **{f"parquet.bloom.filter.enabled#{key}": True for key in self.keys},
            **{
                f"parquet.bloom.filter.expected.ndv#{key}": self.rows_per_group
                for key in self.keys
            },
        }
        return WriteLayout(
            layout.rows.sortWithinPartitions(partition_by, self.time_key),
            layout.settings | parquet_settings,
        )


def _build_write_settings(rows_per_file: int, file_bytes: int) -> dict[str, object]:
    return {
        "spark.sql.files.maxRecordsPerFile": rows_per_file,
        _AQE_ENABLED_KEY: True,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": file_bytes,
        **build_isolated_staging_settings(),
    }


def build_isolated_staging_settings() -> dict[str, int]:
    """Return settings that give a write its own staging directory.

    Hadoop's output committer commits all completed task output in the staging directory, which by default
    includes output left behind by an earlier job that was killed.
    """
    return {"mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1)}


def balanced(
    df: DataFrame, partition_by: str | None, file_bytes: int = TARGET_FILE_BYTES
) -> WriteLayout:
    """Build a single-pass layout for batch or streaming: AQE coalesces small partitions and splits skewed ones."""
    write_settings = _build_write_settings(file_bytes // TYPICAL_ROW_BYTES, file_bytes)
    # Spark drops the hint unless AQE is already enabled, and stateful streaming queries disable it.
    with settings(df.sparkSession, {_AQE_ENABLED_KEY: True}):
        return WriteLayout(
            df.hint("rebalance", _NUM_BUCKETS, partition_by) if partition_by else df,
            write_settings,
        )


def packed(
    df: DataFrame, group_key: Column, file_bytes: int = TARGET_FILE_BYTES
) -> WriteLayout:
    """Build a two-pass layout for bulk writes: each group gets the fewest equal-sized files within ``file_bytes``.

    Each file is written by its own task, so a heavily skewed group is written as fast as any other.
    ``group_key`` is a partition value such as a date. One row count per group is collected and broadcast back;
    with more than ``MAX_PACKED_GROUPS`` groups, this falls back to :func:`balanced`.
    """
    spark = df.sparkSession
    counts_df = df.groupBy(group_key.alias("_group")).count()
    group_counts = counts_df.take(MAX_PACKED_GROUPS + 1)
    if not 0 < len(group_counts) <= MAX_PACKED_GROUPS:
        layout = balanced(df.withColumn("_group", group_key), "_group", file_bytes)
        return WriteLayout(layout.rows.drop("_group"), layout.settings)

    max_group_rows = max(row["count"] for row in group_counts)
    rows_per_file = max_group_rows
    if max_group_rows > file_bytes / _LARGE_ROW_BYTES:
        row_bytes = _measure_row_bytes(df, sum(row["count"] for row in group_counts))
        rows_per_file = max(int(_TARGET_FILL_RATIO * file_bytes / row_bytes), 1)

    task_ranges, num_tasks = [], 0
    for group_value, count in group_counts:
        num_files = math.ceil(count / rows_per_file)
        task_ranges.append((group_value, num_tasks, num_files))
        num_tasks += num_files
    task_ranges = create_small_df(
        spark, task_ranges, f"_group {counts_df.dtypes[0][1]}, _first int, _files int"
    )

    # Include the input partition ID in the hash so that duplicate rows are also spread across tasks.
    shard = pmod(xxhash64(*df.columns, "_source"), col("_files"))
    # Rows from a group that the counting pass didn't see default to task 0, so they are still written.
    task_id = coalesce(col("_first") + shard, lit(0)).cast("int")
    repartitioned_df = (
        df.withColumn("_source", spark_partition_id())
        .join(broadcast(task_ranges), group_key.eqNullSafe(col("_group")), "left")
        .select(*df.columns, task_id.alias("_task"))
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )
    return WriteLayout(
        repartitioned_df,
        _build_write_settings(
            math.ceil(rows_per_file / _TARGET_FILL_RATIO) + 1, file_bytes
        ),
    )


def _measure_row_bytes(df: DataFrame, total_rows: int) -> float:
    """Estimate Parquet bytes per row from a sample, deleting it afterwards because data erasure wouldn't cover it."""
    spark = df.sparkSession
    fs = FileSystemClient(df.sparkSession)
    sample_dir = f"{new_scratch_dir(spark, 'row_size')}/sample"
    df.sample(min(1.0, _SAMPLE_ROWS / total_rows), seed=0).repartition(1).write.parquet(
        sample_dir
    )
    row_bytes = fs.size(sample_dir) / max(spark.read.parquet(sample_dir).count(), 1)
    fs.remove_scratch(sample_dir)
    return row_bytes
