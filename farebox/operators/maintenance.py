"""Maintenance jobs for a date-partitioned rides table. Each job can be rerun after an interruption."""

import logging
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, shiftright, when, xxhash64

from farebox.functions.basics import all_not_null
from farebox.functions.clock import timestamp_literal
from farebox.operators.rides import table_rows
from farebox.operators.skew import lookup
from farebox.schemas import DATE, LONG, RIDE, RIDE_EVENT, STORED_RIDE, columns
from farebox.session import cached
from farebox.sources.table import Partition, Table, TableSpec

logger = logging.getLogger(__name__)

DISTINCT_RIDES = TableSpec(
    "distinct_rides", columns(RIDE, copies=LONG, event_date=DATE), "event_date"
)
EVENTS_WITHOUT_ID = TableSpec("events_without_id", RIDE_EVENT)


class VerificationError(RuntimeError):
    """Raised when a rewrite would change rows unexpectedly. The rewrite is not published."""


def backfill(table: Table, rides: DataFrame) -> None:
    """Append rides in one batch, writing as few files per day as the target file size allows."""
    table.append(table.packed(table_rows(rides)))


def scan_time_range(
    rides: DataFrame, start: datetime, end: datetime, *, undated: bool = False
) -> DataFrame:
    """Return the rides with a start time in ``[start, end)``.

    Spark prunes partitions only on the partition column, so ``event_date`` is filtered too. These jobs populate it
    for every ride with a start time, but other writers may not. Set ``undated`` to also scan the null partition.
    """
    event_date = col("event_date")
    in_date_range = event_date.between(
        start.date(), (end - timedelta(microseconds=1)).date()
    )
    return rides.where(
        (in_date_range | event_date.isNull() if undated else in_date_range)
        & (col("started_at") >= timestamp_literal(start))
        & (col("started_at") < timestamp_literal(end))
    )


def with_source_file(rows: DataFrame) -> DataFrame:
    """Add a ``file`` column with the path of each row's source file."""
    return rows.withColumn("file", col("_metadata.file_path"))


def build_day_report(table: Table) -> DataFrame:
    """Summarize each daily partition as ``rides, revenue, first_start, last_start, files``."""
    per_file = (
        with_source_file(table.read())
        .groupBy("event_date", "file")
        .agg(
            count("*").alias("rides"),
            F.sum("fare_usd").alias("revenue"),
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
        )
    )
    return per_file.groupBy("event_date").agg(
        F.sum("rides").alias("rides"),
        F.sum("revenue").alias("revenue"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
        count("*").alias("files"),
    )


def compact(table: Table, before: date | None = None) -> dict[Partition, int]:
    """Compact the partitions whose average file size is under half the target, without changing any rows.

    If ``before`` is given, only earlier days are compacted. Files in other partitions are never opened, and the new
    files are verified against the table before being published. Returns each partition's original file count.
    """
    file_sizes = table.file_sizes()
    fragmented = [
        day
        for day, sizes in file_sizes.items()
        if len(sizes) > 1 + sum(sizes) / (table.file_bytes / 2)
    ]
    if before:
        fragmented = [day for day in fragmented if day and day < before]

    def verify(written: DataFrame) -> None:
        verify_same_rows(table.read_partitions(fragmented), written, table)

    if fragmented:
        table.replace(table.packed(table.read_partitions(fragmented)), verify=verify)
    logger.info(
        "Compacted %d of the %d partitions of %s.",
        len(fragmented),
        len(file_sizes),
        table.name,
    )
    return {day: len(sizes) for day, sizes in file_sizes.items()}


def verify_same_rows(originals: DataFrame, copies: DataFrame, table: Table) -> None:
    if mismatched := _find_mismatched_partitions(originals, copies, table.partition_by):
        raise VerificationError(
            f"Rewriting {table.name} would change the rows of {mismatched}."
        )


def _find_mismatched_partitions(
    before: DataFrame, after: DataFrame, partition_by: str
) -> list[Partition]:
    """Find partitions whose row counts or row-hash checksums differ, without shuffling the rows themselves."""
    # xxhash64 skips nulls, so hash the null flags too. Sum the hash in 16-bit chunks to avoid overflow.
    row_hash = xxhash64(
        *before.columns, *(col(name).isNull() for name in before.columns)
    )
    hash_chunks = [
        shiftright("digest", shift).bitwiseAND(0xFFFF) for shift in range(0, 64, 16)
    ]
    signed_rows = before.withColumn("sign", lit(1)).unionByName(
        after.withColumn("sign", lit(-1))
    )
    signed_sums = [
        F.sum("sign"),
        *(F.sum(chunk * col("sign")) for chunk in hash_chunks),
    ]
    partition_diffs = (
        signed_rows.withColumn("digest", row_hash)
        .groupBy(partition_by)
        .agg(*signed_sums)
        .collect()
    )
    return [partition for partition, *diffs in partition_diffs if any(diffs)]


def reload_days(table: Table, rides: DataFrame, first: date, last: date) -> None:
    """Overwrite the partitions from ``first`` to ``last`` inclusive with the ``rides`` that started on those days.

    Days in the range with no matching rides are cleared. Other partitions are left untouched.
    """
    if first > last:
        raise ValueError(f"The range from {first} to {last} is empty.")
    existing_days = [
        day for day in table.partitions() if day is not None and first <= day <= last
    ]
    table.replace(
        table_rows(rides).where(col("event_date").between(first, last)),
        clear=existing_days,
    )


def merge_new_rides(table: Table, events: DataFrame, unmatched_table: Table) -> None:
    """Insert the first arrival of each ride id that isn't already in any partition of the table.

    Events with a null id can't be matched, and are each appended once to ``unmatched_table``. Existing rows are
    never updated.
    """
    first_arrivals = (
        events.where(all_not_null("ride_id"))
        .groupBy("ride_id")
        .agg(F.min("arrival_no").alias("arrival_no"))
    )
    # As long as the incoming ids are small enough to broadcast, the semi join avoids shuffling the table's ids.
    existing_ids = (
        table.read()
        .select("ride_id")
        .distinct()
        .join(first_arrivals, "ride_id", "left_semi")
    )
    new_arrivals = first_arrivals.join(existing_ids, "ride_id", "left_anti")
    table.append(table_rows(events.join(new_arrivals, "arrival_no", "left_semi")))
    unmatched_table.append(
        events.where(col("ride_id").isNull()).join(
            unmatched_table.read(), "arrival_no", "left_anti"
        )
    )


def write_deduplicated(rides: DataFrame, target: Table) -> None:
    """Overwrite ``target`` with the deduplicated rides, recording each row's occurrence count in ``copies``."""
    target.replace(
        rides.groupBy(*STORED_RIDE.names).agg(count("*").alias("copies")),
        clear=target.partitions(),
    )


def with_version_count(distinct_rides: DataFrame) -> DataFrame:
    """Add a ``versions`` column with the number of distinct rows sharing the ride id, or null if the id is null."""
    counts = distinct_rides.where(all_not_null("ride_id")).groupBy("ride_id").count()
    versions = when(all_not_null("ride_id"), coalesce("count", lit(1))).alias(
        "versions"
    )
    conflicts = counts.where(col("count") > 1)
    return lookup(distinct_rides, conflicts, ["ride_id"]).select(
        *distinct_rides.columns, versions
    )


def upsert(
    table: Table,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int | None = None,
) -> None:
    """Merge ``changes`` into the table, rewriting only the affected partitions.

    ``merge_fn`` receives the union of the existing rows and the changes, and must return one row per key.
    """
    with cached(changes.select(*table.schema.names)) as changes:
        affected_partitions = table.partitions_of(changes)
        if affected_partitions:
            table.replace(
                merge_fn(
                    changes.unionByName(table.read_partitions(affected_partitions))
                ),
                batch_id=batch_id,
            )
