"""Erase passenger data from stored rides and messages.

Only the daily partitions that contain matching rows are rewritten. They are committed together, then become visible
to readers one at a time. An interrupted erasure therefore neither loses nor duplicates rows, and can be completed by
rerunning it. The old files of those partitions still contain the erased rows: :class:`ErasureResult` lists their
folders, and the erasure is complete only once they are deleted.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from farebox.functions.basics import null_safe_isin
from farebox.functions.clock import date_of
from farebox.operators.maintenance import VerificationError
from farebox.operators.messages import MALFORMED, decode, is_kind
from farebox.operators.skew import lookup
from farebox.schemas import DATE, MESSAGE, columns
from farebox.session import create_small_df
from farebox.sources.table import Partition, Table, TableSpec

# Message log retained for replays, partitioned by the date each message was logged.
RETAINED_LOG = TableSpec(
    "retained_log", columns(MESSAGE, logged_date=DATE), "logged_date"
)

_ERASE_FLAG = "_doomed"
_HIGH_WATER_MARKS = "_reached"


@dataclass(frozen=True)
class ErasureResult:
    erased: dict[Partition, int]
    """Number of rows erased from each partition that was non-empty."""

    stale_folders: list[str]
    """All table folders that readers no longer use, whether from this rewrite or an earlier one."""


def append_to_retained_log(messages: DataFrame, log: Table) -> None:
    """Append the messages whose offset is above the retained log's high-water mark for their partition."""
    last_offsets = create_small_df(
        log.spark, _get_last_offsets(log).items(), "log_partition bigint, last bigint"
    )
    new_messages = lookup(messages, last_offsets, ["log_partition"]).where(
        isnull("last") | (col("log_offset") > col("last"))
    )
    log.append(new_messages.withColumn("logged_date", date_of("logged_at")))


def erase_rides(rides: Table, passenger_ids: Sequence[str]) -> ErasureResult:
    """Erase the rides whose passenger id exactly matches one of ``passenger_ids``."""
    should_erase = null_safe_isin(
        "passenger_id", _validate_passenger_ids(passenger_ids)
    )
    return _erase_rows(rides, lambda df: df.withColumn(_ERASE_FLAG, should_erase))


def erase_messages(log: Table, passenger_ids: Sequence[str]) -> ErasureResult:
    """Erase these passengers' well-formed messages, and any malformed messages that contain one of their ids.

    A malformed message matches if it contains the id's bytes not followed by a digit, since a trailing digit would
    make it a different passenger's id. The remaining messages keep their offsets. Each partition's high-water mark
    is recorded first, so that :func:`append_to_retained_log` can't re-ingest an erased message.
    """
    ids = _validate_passenger_ids(passenger_ids)
    for partition, offset in _get_last_offsets(log.create()).items():
        if not log.files.exists(
            marker_path := f"{log.location}/{_HIGH_WATER_MARKS}/{partition}_{offset}"
        ):
            log.files.touch(marker_path)
    should_erase = null_safe_isin("passenger_id", ids) | (
        is_kind(MALFORMED) & _contains_any_id(ids)
    )
    return _erase_rows(log, lambda df: decode(df).withColumn(_ERASE_FLAG, should_erase))


def erase_quarantined(quarantine: Table, passenger_ids: Sequence[str]) -> ErasureResult:
    """Erase the quarantined messages that contain one of these ids, matching as in :func:`erase_messages`."""
    should_erase = _contains_any_id(_validate_passenger_ids(passenger_ids))
    return _erase_rows(quarantine, lambda df: df.withColumn(_ERASE_FLAG, should_erase))


def _get_last_offsets(log: Table) -> dict[int, int]:
    stored_offsets = (
        log.read().groupBy("log_partition").agg(F.max("log_offset")).collect()
    )
    marker_offsets = (
        map(int, marker.split("_"))
        for marker in log.files.names(f"{log.location}/{_HIGH_WATER_MARKS}")
    )
    return dict(sorted(map(tuple, (*stored_offsets, *marker_offsets))))


def _validate_passenger_ids(passenger_ids: Sequence[str]) -> list[str]:
    if isinstance(passenger_ids, str) or not passenger_ids or not all(passenger_ids):
        raise ValueError(
            "An erasure needs a list of passenger ids, none of them empty."
        )
    return list(passenger_ids)


def _contains_any_id(ids: list[str]) -> Column:
    """Match payloads containing any of ``ids``. Latin-1 maps each byte to one character, so binary data works too."""
    escaped_ids = (
        "".join(f"\\x{byte:02x}" for byte in passenger_id.encode())
        for passenger_id in ids
    )
    return F.decode("msg_value", "ISO-8859-1").rlike(
        f"(?:{'|'.join(escaped_ids)})(?![0-9])"
    )


def _erase_rows(
    table: Table, flag_rows: Callable[[DataFrame], DataFrame]
) -> ErasureResult:
    table, partition_col = table.create(), table.partition_by
    counts = (
        flag_rows(table.read())
        .groupBy(partition_col)
        .agg(count_if(_ERASE_FLAG), count("*"))
        .collect()
    )
    expected_counts = {
        partition: total - erased for partition, erased, total in counts if erased
    }

    def verify_row_counts(written: DataFrame) -> None:
        if dict(written.groupBy(partition_col).count().collect()) != {
            partition: n for partition, n in expected_counts.items() if n
        }:
            raise VerificationError(
                f"Erasing from {table.name} would change other rows."
            )

    if expected_counts:
        remaining_rows = flag_rows(table.read_partitions(expected_counts)).where(
            ~col(_ERASE_FLAG)
        )
        table.replace(remaining_rows, clear=expected_counts, verify=verify_row_counts)
    return ErasureResult(
        {partition: erased for partition, erased, _ in counts}, table.unused_folders()
    )
