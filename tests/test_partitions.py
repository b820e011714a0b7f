"""Tests for per-partition consumer lag and watermarks, using synthetic messages."""

import random
import time
from datetime import date, datetime, timedelta

import pytest

from farebox import schemas
from farebox.operators import upkeep
from farebox.operators.lag import compute_lag_by_minute, compute_current_lag
from farebox.operators.messages import decode
from farebox.plans.live import STREAM_BACKLOG_MINUTES_SQL, stream_backlog_minutes
from farebox.sources.live_table import LiveTable
from farebox.sources.log import FolderLog
from farebox.sources.table import Table
from farebox.streaming import freshness
from farebox.streaming.ingest import Ingest
from farebox.streaming.paced import OPEN_MINUTES, PACED_MINUTES, PacedMinutes
from farebox.streaming.runner import DRAIN
from tests import odd_data
from tests.support import (
    LandingZone,
    assert_same_rows,
    connect_duckdb,
    reopen_with_fresh_catalog,
    make_df,
    ride,
    remove_last_commit,
)
from tests.test_ingest import seconds_ago

MIDNIGHT = datetime(2024, 3, 10)


def make_message(
    partition: int,
    offset: int,
    logged_at: datetime = MIDNIGHT,
    value: bytes | None = None,
) -> dict:
    return {
        "log_partition": partition,
        "log_offset": offset,
        "logged_at": logged_at,
        "msg_value": value,
    }


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "log", schemas.MESSAGE)


def reference_partition_check(
    messages: list[dict], commits: list[dict], checked_at: datetime, partition: int
) -> tuple:
    def get_committed_offset(as_of: datetime) -> int | None:
        prior_commits = (
            commit
            for commit in commits
            if commit["committed_at"] and commit["committed_at"] <= as_of
        )
        return max(
            (
                commit["last_offset"]
                for commit in prior_commits
                if commit["log_partition"] == partition
            ),
            default=None,
        )

    logged = [
        msg
        for msg in messages
        if msg["log_partition"] == partition and msg["logged_at"] <= checked_at
    ]
    committed_offset = get_committed_offset(checked_at)
    pending = [
        msg
        for msg in logged
        if committed_offset is None or msg["log_offset"] > committed_offset
    ]
    wait_seconds = [(checked_at - msg["logged_at"]).total_seconds() for msg in pending]
    is_stalled = max(
        wait_seconds, default=0
    ) > 60 and committed_offset == get_committed_offset(
        checked_at - timedelta(seconds=60)
    )
    end_offset = max((msg["log_offset"] for msg in logged), default=None)
    return (
        checked_at,
        partition,
        end_offset,
        committed_offset,
        len(wait_seconds),
        max(wait_seconds, default=None),
        is_stalled,
    )


def test_lag_matches_reference_implementation_for_out_of_order_input(spark):
    rng = random.Random(1)

    def random_timestamp() -> datetime:
        return MIDNIGHT + timedelta(
            minutes=rng.randrange(115, 135), microseconds=rng.choice([0, 0, -1, 1, 3e7])
        )

    messages = [
        make_message(offset % 3, offset - 20, random_timestamp())
        for offset in rng.sample(range(200), 80)
    ]
    commits = [
        {
            "log_partition": rng.choice([0, 1, 9]),
            "last_offset": rng.randrange(-20, 160),
            "committed_at": committed_at,
        }
        for committed_at in [
            None,
            MIDNIGHT - timedelta(days=1),
            *(random_timestamp() for _ in range(25)),
        ]
    ]
    checks = [
        (MIDNIGHT + timedelta(minutes=n), partition)
        for n in range(1440)
        for partition in range(3)
    ]
    lag_df = compute_lag_by_minute(
        make_df(spark, messages, schemas.MESSAGE),
        make_df(spark, commits, schemas.INGEST_COMMIT),
    )
    assert_same_rows(
        lag_df,
        [reference_partition_check(messages, commits, *check) for check in checks],
    )


def test_stalled_partition_is_flagged_after_restart_while_others_advance(
    spark, landing, database, tmp_path
):
    table = LiveTable(database).create()
    log = FolderLog(spark, str(tmp_path / "log"))
    # Simulate a stall: the ingest never receives the later messages of partition 1 or any from partition 3.
    filtered_stream = landing.stream().where("log_offset < 100")
    landing.deliver(
        [make_message(partition, 5, seconds_ago(700)) for partition in range(3)]
    )
    Ingest(filtered_stream, table).wait()
    upkeep.settle(table)
    for folder in table.unused_folders():
        table.files.remove_scratch(folder)

    table = LiveTable(reopen_with_fresh_catalog(database)).create()
    stalled_messages = [
        make_message(1, 100, seconds_ago(600)),
        make_message(1, 170, seconds_ago(1)),
        make_message(3, 100, seconds_ago(600)),
    ]
    landing.deliver(
        [
            *stalled_messages,
            make_message(0, 9, seconds_ago(1)),
            make_message(0, 100, seconds_ago(600)),
        ]
    )
    restarted_at = time.time()
    (ingest := Ingest(filtered_stream, table)).wait()

    lag_df = compute_current_lag(log, table.offsets(), now=restarted_at + 60).drop(
        "checked_at", "oldest_wait"
    )
    expected = [
        (0, 100, 9, 1, False),
        (1, 170, 5, 2, True),
        (2, 5, 5, 0, False),
        (3, 100, None, 1, True),
    ]
    assert_same_rows(lag_df, expected)
    status = freshness.FreshnessMonitor(
        log, ingest, table, database.table(freshness.REFRESHED_CARDS)
    ).refresh()
    assert (status.alert, status.waiting_messages, status.stalled_partitions) == (
        freshness.STALLED,
        4,
        [3],
    )
    assert 600 <= status.waiting_seconds < 700


@pytest.fixture
def minutes(database) -> PacedMinutes:
    return PacedMinutes(database.table(PACED_MINUTES), database.table(OPEN_MINUTES))


def deliver(landing: LandingZone, *ride_starts: tuple[int, str]) -> None:
    """Deliver one ride message per (log partition, start time of day) pair, plus a blank message on partition 7."""
    rides = (
        (partition, ride(started_at=f"1969-12-31 {time_of_day}"))
        for partition, time_of_day in ride_starts
    )
    landing.deliver(
        [
            make_message(7, 0),
            *(
                make_message(partition, 0, value=odd_data.encode_payload(record))
                for partition, record in rides
            ),
        ]
    )


def closed(minutes: PacedMinutes) -> list[tuple]:
    return sorted(
        (f"{row.minute:%H:%M}", row.rides, row.closed_on.day)
        for row in minutes.closed.read().collect()
    )


def test_slow_partition_keeps_windows_open_until_idle(landing, minutes):
    batches = [
        [(0, "10:00:30"), (0, "10:30:00"), (1, "09:59:00"), (1, "10:01:04.999")],
        [(0, "10:40:00"), (1, "10:00:59"), (1, "10:01:05"), (1, "09:59:59")],
        [(0, "10:00:00")],
        [(1, "10:20:00"), (1, "10:39:00")],
    ]
    for day, ride_starts in enumerate(batches, start=1):
        deliver(landing, *ride_starts)
        minutes.advance(decode(landing.stream()), date(2024, 1, day))
    assert closed(minutes) == [
        ("09:59", 1, 1),
        ("10:00", 2, 2),
        ("10:01", 2, 3),
        ("10:30", 1, 3),
    ]
    assert minutes.state.read().where("minute IS NOT NULL").count() == 2
    watermarks = datetime(1969, 12, 31, 10, 39, 55), datetime(1969, 12, 31, 10, 38, 55)
    assert_same_rows(
        minutes.partitions(), [(0, watermarks[0], 1, 1), (1, watermarks[1], 1, 2)]
    )


def test_failure_while_closing_windows_does_not_append_duplicates(
    landing, minutes, monkeypatch
):
    deliver(landing, (0, "10:00:00"), (0, "10:05:00"))
    original_replace = Table.replace
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Table,
            "replace",
            lambda *args, **kwargs: (
                original_replace(*args, **kwargs) if kwargs else 1 / 0
            ),
        )
        minutes.advance(decode(landing.stream()), date(2024, 1, 1))
    remove_last_commit(DRAIN.checkpoint_for(minutes.state))

    deliver(landing, (1, "10:00:10"), (0, "10:07:00"), (1, "10:07:00"))
    minutes.advance(decode(landing.stream()), date(2024, 1, 2))
    assert closed(minutes) == [("10:00", 1, 1), ("10:05", 1, 2)]
    assert sum(row.late_rides for row in minutes.partitions().collect()) == 1


def test_backlog_matches_reference_sql_with_one_file_per_batch(spark, odd_dataset):
    expected = connect_duckdb(odd_dataset).sql(STREAM_BACKLOG_MINUTES_SQL).fetchall()
    assert_same_rows(
        stream_backlog_minutes(spark, odd_dataset, max_bytes_per_batch=1), expected
    )


def test_backlog_in_reverse_event_time_order_drops_no_rides(
    spark, landing, minutes, tmp_path
):
    for time_of_day in ("12:00:00", "11:00:00", "10:00:00"):
        deliver(landing, (0, time_of_day))
    minutes.advance(
        decode(FolderLog(spark, str(tmp_path / "log"), max_bytes_per_batch=1).stream()),
        date(2024, 1, 1),
    )
    assert minutes.state.confirm_batch(2) and closed(minutes) == [
        ("10:00", 1, 1),
        ("11:00", 1, 1),
    ]
