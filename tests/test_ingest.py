"""Test streaming ingestion with synthetic messages, some of them deliberately malformed."""

import time
from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, when

from farebox import jobs, schemas
from farebox.operators import dashboard
from farebox.operators.rides import derive_rides
from farebox.plans import sql_parts
from farebox.plans.ingest import dashboard_freshness, stream_progress
from farebox.sources import dataset
from farebox.sources.catalog import RIDES_TABLE
from farebox.sources.deliveries import Deliveries
from farebox.sources.log import FolderLog
from farebox.sources.table import TableError
from farebox.streaming import freshness
from farebox.streaming.ingest import (
    Ingest,
    MalformedMessage,
    ingest_log,
    get_quarantine_spec,
    store_events,
)
from farebox.streaming.replay import ingest_deliveries
from farebox.streaming.runner import DRAIN, CheckpointMismatch, Run, await_termination
from tests import odd_data
from tests.support import (
    LandingZone,
    assert_same_rows,
    connect_duckdb,
    make_df,
    uri_to_path,
    ride,
    remove_last_commit,
)


class FakeMessageLog(LandingZone):
    def __init__(self, spark, folder):
        super().__init__(spark, folder, schemas.MESSAGE)
        self.read_after = FolderLog(spark, str(folder)).read_after
        self.read_from = FolderLog(spark, str(folder)).read_from
        self._offset = 0

    def send(self, *values, logged_at=odd_data.ARRIVAL_DAYS[0]):
        """Append one message per value, given as a raw payload or a (ride_id, started_at) tuple."""
        messages = []
        for offset, value in enumerate(values, start=self._offset):
            if isinstance(value, tuple):
                value = odd_data.encode_payload(
                    ride(ride_id=value[0], started_at=value[1])
                )
            messages.append(odd_data.make_message(offset, value, logged_at))
        self.deliver(messages)
        self._offset += len(values)


@pytest.fixture
def log(spark, tmp_path) -> FakeMessageLog:
    return FakeMessageLog(spark, tmp_path / "log")


def stored(database) -> list:
    return sorted(
        (row.ride_id, str(row.event_date)) for row in database.rides().read().collect()
    )


def quarantined(database) -> list:
    table = database.table(get_quarantine_spec("rides"))
    return sorted(
        (row.log_partition, row.log_offset, bytes(row.msg_value))
        for row in table.read().collect()
    )


def test_stores_late_duplicate_and_null_timestamp_rides(log, database):
    first_ride = ("a", "2024-01-01 23:59:59")
    log.send(first_ride, ("b", "2024-01-02 00:00:00"), b"", b"\xffjunk")
    (commit,) = ingest_log(log.stream(), database).wait()
    assert (commit.messages, commit.stored, commit.blank, commit.malformed) == (
        4,
        2,
        1,
        1,
    )

    log.send(("late", "2024-01-01 23:59:30"), first_ride, ("timeless", None), b"null")
    for expected_commits in (1, 0):
        assert len(ingest_log(log.stream(), database).wait()) == expected_commits
        assert stored(database) == [
            ("a", "2024-01-01"),
            ("a", "2024-01-01"),
            ("b", "2024-01-02"),
            ("late", "2024-01-01"),
            ("timeless", "None"),
        ]
        assert quarantined(database) == [(0, 3, b"\xffjunk"), (1, 7, b"null")]


def test_replayed_batch_adds_no_rows_or_files(log, database):
    log.send(("a", "2024-01-01 00:00:00"), b"junk")
    ingest_log(log.stream(), database).wait()
    files = sorted(uri_to_path(database.folder).rglob("*.parquet"))
    tables = (database.rides(), database.table(get_quarantine_spec("rides")))
    removed_commits = [
        remove_last_commit(DRAIN.checkpoint_for(table)) for table in tables
    ]

    ingest_log(log.stream(), database).wait()
    assert all(commit.exists() for commit in removed_commits)
    assert sorted(uri_to_path(database.folder).rglob("*.parquet")) == files
    assert (len(stored(database)), len(quarantined(database))) == (1, 1)


def test_readers_ignore_uncommitted_files(spark, log, database):
    log.send(("a", "2024-01-01 00:00:00"))
    ingest_log(log.stream(), database).wait()
    rides = database.rides()
    orphan_df = make_df(
        spark, [ride(ride_id="orphan", started_at="2024-01-01 00:00:00")]
    )
    orphan_df.write.parquet(rides.location, "append", "event_date")
    assert stored(database) == [("a", "2024-01-01")]
    spark.sql(f"DROP TABLE {rides.name}")
    assert stored(database) == [("a", "2024-01-01")]
    with pytest.raises(TableError, match="A stream fills"):
        rides.append(rides.read())


def test_ingest_resumes_when_table_is_missing_from_catalog(spark, log, database):
    for ride_id in "ab":
        log.send((ride_id, "2024-01-01 00:00:00"))
        ingest_log(log.stream(), database).wait()
        spark.sql(f"DROP TABLE {database.full_name('rides')}")
    assert stored(database) == [("a", "2024-01-01"), ("b", "2024-01-01")]
    columns = spark.catalog.listColumns(database.rides().name)
    assert [column.name for column in columns if column.isPartition] == ["event_date"]


def test_rejects_mismatched_checkpoint_and_table(spark, log, database, tmp_path):
    log.send(("a", None))
    rides_config = Run(checkpoint=str(tmp_path / "own"))
    other_config = Run(checkpoint=str(tmp_path / "other"))
    ingest_log(log.stream(), database, "rides", rides_config).wait()
    ingest_log(log.stream(), database, "more_rides", other_config).wait()
    database.rides("loaded").append(make_df(spark, [ride(ride_id="x")]))

    for table_name, run_config in [
        ("rides", DRAIN),
        ("rides", other_config),
        ("new", rides_config),
        ("loaded", DRAIN),
    ]:
        with pytest.raises(CheckpointMismatch):
            ingest_log(log.stream(), database, table_name, run_config)
    assert spark.streams.active == []


def test_rejects_table_restored_from_older_backup(log, database):
    for ride_id in "ab":
        log.send((ride_id, None))
        ingest_log(log.stream(), database).wait()
    (uri_to_path(database.rides().location) / "_spark_metadata" / "1").unlink()
    with pytest.raises(CheckpointMismatch, match="batch 0"):
        ingest_log(log.stream(), database)


def test_strict_ingest_fails_at_same_offset_on_retry(log, database):
    log.send(("good", None), b" ")
    ingest_log(log.stream(), database, strict=True).wait()
    log.send(("beside", None), b'{"fare_usd":"12.5"}')
    for _ in range(2):
        with pytest.raises(MalformedMessage) as exc_info:
            ingest_log(log.stream(), database, strict=True).wait()
        assert (exc_info.value.log_partition, exc_info.value.log_offset) == (0, 3)
        assert stored(database) == [("good", "None")]


def test_failed_write_raises_and_retry_does_not_double_count(log, database):
    log.send(("a", "2024-01-01 00:00:00"))
    ingest_log(log.stream(), database).wait()
    blocking_file = uri_to_path(database.rides().location) / "event_date=2024-01-02"
    blocking_file.touch()
    log.send(("b", "2024-01-02 00:00:00"), ("c", "2024-01-01 00:00:00"))
    with pytest.raises(StreamingQueryException):
        ingest_log(log.stream(), database).wait()
    assert len(stored(database)) == 1

    blocking_file.unlink()
    assert [commit.stored for commit in ingest_log(log.stream(), database).wait()] == [
        2
    ]
    assert len(stored(database)) == 3


def test_max_bytes_per_batch_splits_backlog(spark, odd_dataset, database):
    log = FolderLog(
        spark,
        dataset.get_table_path(odd_dataset, "ride_messages"),
        max_bytes_per_batch=1,
    )
    assert len(ingest_log(log.stream(), database).wait()) == 3
    assert_same_rows(
        database.rides().read(),
        connect_duckdb(odd_dataset).sql(f"FROM {sql_parts.LOGGED_RIDES}").fetchall(),
    )


def test_skewed_partition_is_split_across_tasks_and_small_partition_gets_one_file(
    spark, database, tmp_path
):
    started_at = when(col("id") % 100 > 0, lit("2024-03-10 12:00:00")).otherwise(
        lit("2024-03-11 12:00:00")
    )
    rides_df = derive_rides(
        spark.range(40_000, numPartitions=8).withColumn("start", started_at),
        "id",
        "start",
    )
    rides_df.write.parquet(str(tmp_path / "events"))
    table = replace(database.rides(), file_bytes=1024 * 1024)
    await_termination(
        store_events(
            dataset.stream_files(spark, str(tmp_path / "events"), schemas.RIDE), table
        )
    )

    large_day_files, small_day_files = (
        list(folder.glob("*.parquet"))
        for folder in sorted(uri_to_path(table.location).glob("event_date=*"))
    )
    assert len({path.name.split("-")[1] for path in large_day_files}) >= 3
    assert max(path.stat().st_size for path in large_day_files) <= table.file_bytes
    assert len(small_day_files) == 1


def test_live_ingest_commits_at_trigger_interval(log, database):
    log.send(("a", None))
    ingest = Ingest(log.stream(), database.rides(), Run(every_seconds=3600))
    try:
        while not ingest.poll():
            ingest.pause()
        log.send(("b", None))
        ingest.pause()
        assert ingest.is_active and len(ingest.commits) == 1
        assert stored(database) == [("a", "None")]
    finally:
        ingest.stop()


def test_end_to_end_pipeline_is_idempotent(spark, odd_dataset, database):
    log = dataset.read_stream(spark, odd_dataset, "ride_messages")
    first_run, second_run = (
        jobs.ingest_and_build_dashboard(log, database).collect() for _ in range(2)
    )
    assert_same_rows(second_run, first_run)


def test_progress_accounts_for_every_message(spark, odd_dataset):
    expected_sql = f"""
        SELECT logged_at::DATE AS day, count(*), count(*) FILTER (kind = 'well_formed') AS stored,
               count(*) FILTER (kind = 'blank'), count(*) FILTER (kind = 'malformed'), sum(stored) OVER (ORDER BY day)
        FROM {sql_parts.DECODED_MESSAGES} GROUP BY day"""
    progress_df = stream_progress(spark, odd_dataset)
    assert_same_rows(
        progress_df.drop("seconds"),
        connect_duckdb(odd_dataset).sql(expected_sql).fetchall(),
    )
    assert progress_df.where(col("seconds") <= 0).isEmpty()


def test_delivery_stored_before_crash_is_reported_once(log, database):
    log.send(("a", None), b"")
    deliveries = Deliveries.daily(log.read(), "logged_at")
    rides = database.rides()
    deliveries.deliver(date(2024, 3, 10))
    Ingest(deliveries.stream(), rides).wait()
    remove_last_commit(DRAIN.checkpoint_for(rides))
    assert [
        (report.messages, report.stored)
        for report in ingest_deliveries(deliveries, rides)
    ] == [(2, 1)]
    assert rides.read().count() == 1


def seconds_ago(seconds: float) -> datetime:
    return datetime.fromtimestamp(int(time.time() - seconds), UTC).replace(tzinfo=None)


def test_freshness_alerts_distinguish_slow_late_at_source_and_stalled(log, database):
    rides = database.rides()
    cards = database.table(freshness.REFRESHED_CARDS)
    ingest = Ingest(log.stream(), rides, Run(every_seconds=0))
    monitor = freshness.FreshnessMonitor(log, ingest, rides, cards, limit_seconds=600)

    def send_and_refresh(
        started_seconds_ago: float, logged_seconds_ago: float
    ) -> freshness.FreshnessResult:
        log.send(
            ("a", seconds_ago(started_seconds_ago)),
            logged_at=seconds_ago(logged_seconds_ago),
        )
        if ingest.is_active:
            ingest.catch_up()
        return monitor.refresh()

    try:
        assert (
            send_and_refresh(started_seconds_ago=3000, logged_seconds_ago=3000).alert
            == freshness.SLOW
        )
        assert (
            send_and_refresh(started_seconds_ago=500, logged_seconds_ago=200).alert
            == freshness.LATE_AT_SOURCE
        )
        on_time = send_and_refresh(started_seconds_ago=101, logged_seconds_ago=100)
        assert (
            on_time.alert,
            on_time.total_rides,
            on_time.new_rides,
            on_time.waiting_messages,
        ) == (None, 3, 1, 0)
        assert 100 <= on_time.delay_seconds < 200
    finally:
        ingest.stop()
    assert_same_rows(cards.read(), dashboard.cards(rides.read()))

    monitor = freshness.FreshnessMonitor(log, ingest, rides, cards, limit_seconds=10)
    stalled = send_and_refresh(started_seconds_ago=50, logged_seconds_ago=50)
    assert (stalled.alert, stalled.total_rides, stalled.waiting_messages) == (
        freshness.STALLED,
        3,
        1,
    )


def test_old_messages_ingested_before_restart_raise_no_alert(log, database):
    log.send(("a", None))
    ingest_log(log.stream(), database).wait()
    restarted_ingest = ingest_log(log.stream(), database)
    cards = database.table(freshness.REFRESHED_CARDS)
    result = freshness.FreshnessMonitor(
        log, restarted_ingest, database.open(RIDES_TABLE), cards
    ).watch()
    assert (result.total_rides, result.waiting_messages, result.alert) == (1, 0, None)


def test_replay_measures_latency_per_delivery(spark, odd_dataset):
    results = dashboard_freshness(spark, odd_dataset).orderBy("logged_date").collect()
    assert len(results) == 3
    assert results[-1].total_rides == sum(row.new_rides for row in results)
    assert all(row.delay_seconds > 0 and row.waiting_messages == 0 for row in results)
