"""Replay captured data as a stream, one delivery at a time."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from farebox.functions.basics import safe_lit
from farebox.functions.clock import date_of
from farebox.session import new_scratch_dir
from farebox.sources.dataset import stream_files
from farebox.sources.files import FileSystemClient

BACKLOG_DATE = date.min

# Small row groups let multiple tasks read a single delivery file in parallel.
_ROW_GROUP_BYTES = 8 * 1024 * 1024


class Deliveries:
    """Replays captured rows as a file stream, in delivery date order.

    The input is partitioned by delivery date and staged in a single pass. Each iteration then moves one delivery
    into the landing directory that :meth:`stream` watches, and yields its date.
    """

    def __init__(self, capture_df: DataFrame, delivery_date: Column):
        self._spark = capture_df.sparkSession
        self._schema = capture_df.schema
        self._files = FileSystemClient(self._spark)
        scratch_dir = new_scratch_dir(self._spark, "deliveries")
        self._held = f"{scratch_dir}/held"
        self.landing = f"{scratch_dir}/landing"

        writer = capture_df.withColumn("delivery", delivery_date).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.parquet(self._held, partitionBy="delivery")
        self._files.make_folder(self.landing)
        name_parts = (name.partition("=") for name in self._files.names(self._held))
        self.dates = [
            date.fromisoformat(value)
            for key, _, value in name_parts
            if key == "delivery"
        ]

    @classmethod
    def daily(cls, capture_df: DataFrame, time_col: str) -> "Deliveries":
        """Create one delivery for each date in ``time_col``."""
        return cls(capture_df, date_of(time_col))

    @classmethod
    def cut_at(cls, capture_df: DataFrame, time_col: str, cutoff: date) -> "Deliveries":
        """Create two deliveries: rows before ``cutoff`` are dated ``BACKLOG_DATE``, and the rest ``cutoff``."""
        return cls(
            capture_df,
            when(
                date_of(time_col) < safe_lit(cutoff), safe_lit(BACKLOG_DATE)
            ).otherwise(safe_lit(cutoff)),
        )

    def stream(self) -> DataFrame:
        return stream_files(self._spark, self.landing, self._schema, nested=True)

    def deliver(self, day: date) -> None:
        """Move the delivery for ``day`` to the landing directory, if it is still staged."""
        staged_path = f"{self._held}/delivery={day}"
        if self._files.exists(staged_path):
            self._files.rename(staged_path, f"{self.landing}/{day}")

    def read(self, day: date) -> DataFrame:
        """Read a delivery that is already in the landing directory."""
        return self._spark.read.schema(self._schema).parquet(f"{self.landing}/{day}")

    def __iter__(self) -> Iterator[date]:
        for day in self.dates:
            self.deliver(day)
            yield day
