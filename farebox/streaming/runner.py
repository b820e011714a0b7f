"""Helpers for starting streaming queries: triggers, checkpoints, and append and ``foreachBatch`` sinks."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farebox.domain import COMMIT_INTERVAL_SECONDS
from farebox.session import settings, get_shuffle_partitions
from farebox.sources.live_table import LiveTable
from farebox.sources.table import ADDED_COLUMNS_DIR, PARQUET, SINK_LOG_DIR, Table

_CHECKPOINT_DIR = "_checkpoint"
_PAIRING_MARKER_PREFIX = "_pair-"
_MIN_STATE_PARTITIONS = 8

# For state that grows with the data: RocksDB keeps it on disk, and each batch uploads only its changelog.
ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}


class CheckpointMismatch(RuntimeError):
    """Raised when a checkpoint does not match its table, so continuing would lose or duplicate rows."""


@dataclass(frozen=True)
class Run:
    """Trigger and checkpoint settings for a streaming query.

    With ``every_seconds``, the query commits at that interval until stopped. Otherwise it processes all available
    data and terminates. ``checkpoint`` defaults to a directory inside the target table.
    """

    every_seconds: float | None = None
    checkpoint: str | None = None

    def checkpoint_for(self, table: Table | LiveTable) -> str:
        return self.checkpoint or f"{table.location}/{_CHECKPOINT_DIR}"

    def trigger(self) -> dict:
        if self.every_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{round(self.every_seconds * 1000)} milliseconds"}


DRAIN = Run()
LIVE = Run(COMMIT_INTERVAL_SECONDS)


def get_small_state_options(spark: SparkSession) -> dict[str, int]:
    """Return options that limit small state to one wave of tasks, since each partition adds per-batch overhead."""
    max_partitions = max(spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS)
    return {
        "spark.sql.shuffle.partitions": min(
            get_shuffle_partitions(spark), max_partitions
        )
    }


def start_append_stream(
    table: Table,
    df: DataFrame,
    run: Run = DRAIN,
    options: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Append a stream to a table exactly once. Each batch becomes visible atomically when the sink logs it.

    ``options`` are session settings that apply only to this query.
    """
    layout = table.balanced(df)
    writer = (
        _build_stream_writer(layout.rows, table, run)
        .format(table.format)
        .outputMode("append")
    )
    if table.partition_by:
        writer = writer.partitionBy(table.partition_by)
    # Windows are finalized in the no-data micro-batch that follows the batch that advanced the watermark.
    no_data_batch_options = {"spark.sql.streaming.noDataMicroBatches.enabled": True}
    with settings(
        df.sparkSession, {**layout.settings, **no_data_batch_options, **(options or {})}
    ):
        return writer.toTable(table.name)


def start_foreach_batch_stream(
    table: Table | LiveTable,
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    run: Run = DRAIN,
    mode: str = "append",
    options: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``write_batch``, which updates ``table`` and must be idempotent."""
    writer = (
        _build_stream_writer(df, table, run).outputMode(mode).foreachBatch(write_batch)
    )
    with settings(df.sparkSession, options or {}):
        return writer.start()


def start_publish_stream(
    table: Table,
    aggregate_df: DataFrame,
    run: Run = DRAIN,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    options: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """After each batch, apply ``transform`` to a running aggregate and overwrite an unpartitioned table with it."""
    return start_foreach_batch_stream(
        table,
        aggregate_df,
        lambda batch_df, _: table.replace(transform(batch_df)),
        run,
        "complete",
        options,
    )


def await_termination(query: StreamingQuery) -> StreamingQuery:
    """Block until the query terminates, raising any failure. Stop the query if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def get_last_started_batch_id(table: Table, run: Run) -> int:
    """Return the ID of the only batch that may be replayed on restart, or -1 if the query has never run."""
    return _get_last_batch_id(table, f"{run.checkpoint_for(table)}/offsets")


def _build_stream_writer(
    df: DataFrame, table: Table | LiveTable, run: Run
) -> DataStreamWriter:
    checkpoint = run.checkpoint_for(table)
    if table.format == PARQUET:
        _pair_checkpoint_with_table(table, checkpoint)
    return df.writeStream.option("checkpointLocation", checkpoint).trigger(
        **run.trigger()
    )


def _pair_checkpoint_with_table(table: Table | LiveTable, checkpoint: str) -> None:
    """Pair a new checkpoint with an empty table using marker files, or validate an existing pair.

    Any other combination is rejected because batches are identified by ID. With a different checkpoint, the table
    would treat new batches as already committed. With a different table, the checkpoint would skip all input that
    it had already read.
    """
    files = table.files
    table_entries = files.names(table.location)
    table_markers = [
        name for name in table_entries if name.startswith(_PAIRING_MARKER_PREFIX)
    ]
    checkpoint_markers = [
        name
        for name in files.names(checkpoint)
        if name.startswith(_PAIRING_MARKER_PREFIX)
    ]
    if table_markers and table_markers == checkpoint_markers:
        _validate_checkpoint_progress(table, checkpoint)
        return
    if (
        set(table_entries) - {_CHECKPOINT_DIR, ADDED_COLUMNS_DIR}
        or _get_last_batch_id(table, f"{checkpoint}/offsets") >= 0
    ):
        raise CheckpointMismatch(
            f"The checkpoint {checkpoint} doesn't belong to the table {table.name}."
        )
    marker = (
        checkpoint_markers[0]
        if checkpoint_markers
        else f"{_PAIRING_MARKER_PREFIX}{uuid.uuid4()}"
    )
    if not checkpoint_markers:
        files.touch(f"{checkpoint}/{marker}")
    files.touch(f"{table.location}/{marker}")


def _validate_checkpoint_progress(table: Table | LiveTable, checkpoint: str) -> None:
    """Raise if the table and checkpoint are out of sync, as when one was restored from an older backup."""
    is_live = isinstance(table, LiveTable)
    if is_live or table.is_stream_sink():
        table_batch_id = (
            table.last_batch()
            if is_live
            else _get_last_batch_id(table, f"{table.location}/{SINK_LOG_DIR}")
        )
        committed_batch_id, started_batch_id = (
            _get_last_batch_id(table, f"{checkpoint}/{log}")
            for log in ("commits", "offsets")
        )
        if not committed_batch_id <= table_batch_id <= started_batch_id:
            raise CheckpointMismatch(
                f"The table {table.name} is at batch {table_batch_id}, but the checkpoint {checkpoint} at batch {committed_batch_id}."
            )


def _get_last_batch_id(table: Table | LiveTable, log_dir: str) -> int:
    file_stems = (name.removesuffix(".compact") for name in table.files.names(log_dir))
    return max((int(stem) for stem in file_stems if stem.isdigit()), default=-1)
