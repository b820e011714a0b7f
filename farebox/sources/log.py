"""Message logs that support batch and streaming reads with the :data:`farebox.schemas.MESSAGE` schema."""

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from farebox.domain import NUM_LOG_PARTITIONS
from farebox.functions.basics import any_of, array_literal
from farebox.functions.clock import MILLISECOND, from_instant, from_micros
from farebox.schemas import MESSAGE
from farebox.session import materialize, settings
from farebox.sources.dataset import stream_files
from farebox.sources.files import FileSystemClient
from farebox.sources.layout import build_isolated_staging_settings

logger = logging.getLogger(__name__)

# Spark places partition columns last in the schema.
_FOLDER_LOG_SCHEMA = StructType(
    sorted(MESSAGE, key=lambda column: column.name == "log_partition")
)

# Holds one numbered file per publish, recording the next offset of each partition.
_END_OFFSETS_DIR = "_ends"
# Kafka's sentinel value for a partition's earliest offset.
_EARLIEST_OFFSET = -2


class PublishError(RuntimeError):
    """Messages could not be written to the log."""


@dataclass(frozen=True)
class FolderLog:
    """A message log stored as Parquet files, with one subdirectory per partition.

    Messages are hash-partitioned by key, and each partition's offsets start at 0. Each task writes its own offset
    range in every partition, which avoids a shuffle. Concurrent publishers are not supported.

    It can also read a captured log whose files contain all five columns; set ``nested`` if they are in subdirectories.
    """

    spark: SparkSession
    folder: str
    partitions: int = NUM_LOG_PARTITIONS
    max_bytes_per_batch: int | None = None
    nested: bool = False

    def create(self) -> "FolderLog":
        """Create the log's partition directories if they don't exist."""
        fs = FileSystemClient(self.spark)
        expected_dirs = {
            f"log_partition={partition_id}" for partition_id in range(self.partitions)
        }
        existing_dirs = {
            name for name in fs.names(self.folder) if not name.startswith(("_", "."))
        }
        if existing_dirs and existing_dirs != expected_dirs:
            raise PublishError(
                f"{self.folder} isn't a log of {self.partitions} partitions."
            )
        for name in expected_dirs - existing_dirs:
            fs.make_folder(f"{self.folder}/{name}")
        return self

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(_FOLDER_LOG_SCHEMA).option(
            "recursiveFileLookup", self.nested
        )
        return reader.parquet(self.folder).select(*MESSAGE.names)

    def read_after(self, cutoff_micros: int) -> DataFrame:
        """Read messages logged after an epoch timestamp in microseconds."""
        return filter_logged_after(self.read(), cutoff_micros)

    def read_from(self, offsets: Mapping[int, int]) -> DataFrame:
        """Read listed partitions from their offsets and the others in full. For older files, only footers are read."""
        partition = col("log_partition")
        offset = col("log_offset")
        offset_filters = (
            (partition == partition_id) & (offset >= start_offset)
            for partition_id, start_offset in offsets.items()
        )
        return self.read().where(
            any_of([~partition.isin(list(offsets)), *offset_filters])
        )

    def stream(self) -> DataFrame:
        messages_df = stream_files(
            self.spark,
            self.folder,
            _FOLDER_LOG_SCHEMA,
            nested=self.nested,
            max_bytes=self.max_bytes_per_batch,
        )
        return messages_df.select(*MESSAGE.names)

    def publish(self, messages_df: DataFrame) -> int:
        """Append the binary ``msg_key`` and ``msg_value`` of each row, and return the number of messages sent.

        Existing messages are not read. Offsets are reserved before the write, so a failed write leaves a gap.
        """
        self.create()
        partition = col("log_partition")
        task_id = col("task")
        row_id = col("place")
        partitioned_df = messages_df.select("msg_key", "msg_value").withColumn(
            "log_partition", pmod(xxhash64("msg_key"), self.partitions)
        )
        id_columns = {
            "task": spark_partition_id(),
            "place": monotonically_increasing_id(),
        }
        with _wrap_publish_errors(self.folder), settings(
            messages_df.sparkSession, build_isolated_staging_settings()
        ):
            indexed_df = materialize(
                partitioned_df.sortWithinPartitions(partition).withColumns(id_columns)
            )
            # Each (task, partition) pair is one contiguous range of row IDs, and becomes one output file.
            row_ranges = sorted(
                indexed_df.groupBy(task_id, partition)
                .agg(F.min(row_id), F.count("*"))
                .collect()
            )
            if row_ranges:
                offset_deltas = array_literal(self._reserve(row_ranges), "long")
                range_index = task_id * self.partitions + partition
                offset = row_id + get(offset_deltas, range_index.cast("int"))
                metadata_columns = {
                    "log_offset": offset,
                    "logged_at": from_instant(current_timestamp()),
                }
                indexed_df.withColumns(metadata_columns).select(
                    MESSAGE.names
                ).write.parquet(self.folder, "append", "log_partition")
        return _report_sent_count(sum(count for *_, count in row_ranges), self.folder)

    def _reserve(self, row_ranges: list[tuple[int, int, int, int]]) -> list[int]:
        """Reserve offsets for each (task, partition) range, and return the deltas that convert row IDs to offsets."""
        fs = FileSystemClient(self.spark)
        version = max(fs.numbers(f"{self.folder}/{_END_OFFSETS_DIR}"), default=-1)
        end_offsets = (
            json.loads(fs.read_text(f"{self.folder}/{_END_OFFSETS_DIR}/{version}"))
            if version >= 0
            else self._ends_by_scan()
        )
        offset_deltas = [0] * (row_ranges[-1][0] + 1) * self.partitions
        for task_id, partition, first_row_id, count in row_ranges:
            offset_deltas[task_id * self.partitions + partition] = (
                end_offsets[partition] - first_row_id
            )
            end_offsets[partition] += count
        fs.write_text(
            f"{self.folder}/{_END_OFFSETS_DIR}/{version + 1}", json.dumps(end_offsets)
        )
        return offset_deltas

    def _ends_by_scan(self) -> list[int]:
        """Compute end offsets by scanning the log. Only needed once, for a log with no recorded end offsets."""
        existing_df = self.read()
        max_offsets = (
            dict(existing_df.groupBy("log_partition").max("log_offset").collect())
            if existing_df.inputFiles()
            else {}
        )
        return [
            max_offsets.get(partition, -1) + 1 for partition in range(self.partitions)
        ]


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by an existing Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = NUM_LOG_PARTITIONS

    def read_options(self) -> dict[str, str]:
        """Return the source options. New queries start at the earliest offset; restarted ones use their checkpoint."""
        defaults = {"subscribe": self.topic, "startingOffsets": "earliest"}
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def read_after(self, cutoff_micros: int) -> DataFrame:
        """Read messages logged after an epoch timestamp in microseconds. The broker resolves the starting offsets."""
        start_options = {
            "startingTimestamp": str(cutoff_micros // MILLISECOND),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return filter_logged_after(
            replace(self, options={**self.options, **start_options}).read(),
            cutoff_micros,
        )

    def read_from(self, offsets: Mapping[int, int]) -> DataFrame:
        """Read listed partitions from their offsets and the others in full."""
        return self.starting_at(offsets).read()

    def starting_at(self, offsets: Mapping[int, int]) -> "KafkaLog":
        starting_offsets = {
            **dict.fromkeys(range(self.partitions), _EARLIEST_OFFSET),
            **offsets,
        }
        start_options = {
            "startingOffsets": json.dumps({self.topic: starting_offsets}),
            "failOnDataLoss": "false",
        }
        return replace(self, options={**self.options, **start_options})

    def stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.read_options())
        )

    def publish(self, messages_df: DataFrame) -> int:
        """Publish each row with at-least-once delivery, and return the number of messages sent."""
        records_df = messages_df.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        observation = Observation()
        with _wrap_publish_errors(self.topic):
            records_df.observe(observation, F.count("*").alias("sent")).write.save(
                format="kafka", **self.write_options()
            )
        return _report_sent_count(observation.get["sent"], self.topic)


MessageLog = FolderLog | KafkaLog


def filter_logged_after(messages_df: DataFrame, cutoff_micros: int) -> DataFrame:
    return messages_df.where(col("logged_at") > from_micros(lit(cutoff_micros)))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("partition").cast("long").alias("log_partition"),
        col("offset").alias("log_offset"),
        from_instant("timestamp").alias("logged_at"),
    )


@contextmanager
def _wrap_publish_errors(destination: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise PublishError(f"Publishing to {destination} failed.") from error


def _report_sent_count(sent_count: int, destination: str) -> int:
    logger.info("Sent %d messages to %s.", sent_count, destination)
    return sent_count
