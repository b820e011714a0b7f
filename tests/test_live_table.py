"""Tests for live table maintenance during ingestion, using synthetic messages, some deliberately malformed."""

import threading
from collections import Counter
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from farebox.operators import maintenance, upkeep
from farebox.plans.upkeep import MAINTAINED_DAYS_SQL, live_table_maintenance
from farebox.sources.claims import TableBusy
from farebox.sources.live_table import LiveTable
from farebox.sources.table import Table, TableError, find_table
from farebox.streaming import redrive
from farebox.streaming.ingest import (
    Ingest,
    MalformedMessage,
    add_message_fields,
    ingest_log,
    start_ingest,
)
from farebox.streaming.runner import DRAIN, CheckpointMismatch, Run
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    data_dir,
    reopen_with_fresh_catalog,
    make_df,
    uri_to_path,
    read_parquet_rows,
    ride,
    remove_last_commit,
)
from tests.test_ingest import FakeMessageLog
from tests.test_upkeep import NEW_COLUMNS, make_payload

TENTH = date(2024, 3, 10)
ELEVENTH = date(2024, 3, 11)
NEXT_DAY = "2024-03-11 08:00:00"


@pytest.fixture
def log(spark, tmp_path) -> FakeMessageLog:
    return FakeMessageLog(spark, tmp_path / "log")


@pytest.fixture
def table(database) -> LiveTable:
    return LiveTable(database).create()


def run_ingest(log: FakeMessageLog, table: LiveTable, *payloads: bytes) -> None:
    if payloads:
        log.send(*payloads)
    Ingest(log.stream(), table).wait()


def read_ride_ids_and_quarantine(table: LiveTable) -> tuple[str, list[bytes]]:
    """Return the sorted one-letter ride IDs as a single string, and the sorted quarantined payloads."""
    rides = table.read().collect()
    quarantined = table.quarantine().collect()
    return "".join(sorted(row.ride_id for row in rides)), sorted(
        bytes(row.msg_value) for row in quarantined
    )


def count_files_by_day(table: LiveTable) -> dict:
    return {day: len(files) for day, files in table.snapshot().files.items()}


@pytest.mark.parametrize("sample", [True, False], ids=["sample", "odd"])
def test_maintenance_plan_matches_reference_sql(spark, odd_dataset, sample):
    dataset_dir = data_dir("sf0.01") if sample else odd_dataset
    stages_df = live_table_maintenance(spark, dataset_dir)
    assert_matches_sql(
        stages_df.drop("files"), connect_duckdb(dataset_dir), MAINTAINED_DAYS_SQL
    )
    assert {
        row.files
        for row in stages_df.where("stage = 2 AND event_date < '2024-03-14'").collect()
    } == {1}
    assert not stages_df.where("stage = 1 AND files > 1").isEmpty()


def test_batch_is_read_once_and_commits_rides_and_quarantine_atomically(
    spark, log, table, monkeypatch
):
    log.send(make_payload(ride_id="a"), b"junk", b" ")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveTable, "_offsets_with", lambda *_: 1 / 0)
        run_ingest(log, table)
    assert (
        read_ride_ids_and_quarantine(table)
        == read_ride_ids_and_quarantine(
            LiveTable(reopen_with_fresh_catalog(table.database)).create()
        )
        == ("", [])
    )

    with Ingest(log.stream(), table, Run(every_seconds=0.1)) as ingest:
        ingest.catch_up()
        (query,) = spark.streams.active
        assert sum(progress.numInputRows for progress in query.recentProgress) == 3
    assert [
        (commit.stored, commit.malformed, commit.blank) for commit in ingest.commits
    ] == [(1, 1, 1)]
    assert read_ride_ids_and_quarantine(table) == ("a", [b"junk"])
    assert table.quarantine().select("log_offset", "fault", "logged_date").first() == (
        1,
        "not_a_json_object",
        TENTH,
    )


def test_written_but_unregistered_batch_is_not_rewritten(log, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(LiveTable, "_register", lambda *_: 1 / 0)
        run_ingest(log, table, make_payload(ride_id="a"), b"junk")
    files = sorted(uri_to_path(table.location).rglob("*.parquet"))
    assert read_ride_ids_and_quarantine(table) == ("", [])
    run_ingest(log, table)
    assert (
        read_ride_ids_and_quarantine(table) == ("a", [b"junk"])
        and sorted(uri_to_path(table.location).rglob("*.parquet")) == files
    )


def test_late_rides_reach_compacted_partitions_and_only_selected_partitions_are_rewritten(
    log, table
):
    for ride_id in "ab":
        run_ingest(
            log,
            table,
            make_payload(ride_id=ride_id),
            make_payload(ride_id=ride_id, started_at=NEXT_DAY),
            b'{"ride_id":"n"}',
        )
    assert count_files_by_day(table) == {TENTH: 2, ELEVENTH: 2, None: 2}
    upkeep.compact(table, ELEVENTH)
    run_ingest(
        log,
        table,
        make_payload(ride_id="c"),
        make_payload(ride_id="c", started_at=NEXT_DAY),
    )
    assert count_files_by_day(table) == {TENTH: 2, ELEVENTH: 2, None: 1}
    assert len(table.read().where(f"event_date = '{TENTH}'").inputFiles()) == 2

    upkeep.compact(table, ELEVENTH)
    assert count_files_by_day(table) == {TENTH: 1, ELEVENTH: 2, None: 1}
    assert read_ride_ids_and_quarantine(table) == ("aabbccnn", [])
    assert {row.batch for row in table.recent().collect()} == {2}
    assert [
        uri_to_path(folder).name[:10] for folder in table.unused_folders(grace=1)
    ] == ["0000000000", "0000000001"]


@pytest.mark.parametrize(
    ("owner", "step"),
    [(maintenance, "verify_same_rows"), (LiveTable, "set_mark"), (LiveTable, "_show")],
)
def test_settle_failure_at_any_step_exposes_each_row_exactly_once(
    log, table, monkeypatch, owner, step
):
    run_ingest(log, table, make_payload(ride_id="a"), b"old")
    upkeep.settle(table)
    run_ingest(
        log,
        table,
        make_payload(ride_id="b"),
        make_payload(ride_id="b"),
        b'{"ride_id":"n"}',
        b"new",
    )
    original = getattr(owner, step)
    expected = ("abbn", [b"new", b"old"])

    def inject_failure(*args):
        return (
            original(*args)
            if step == "_show" and table.mark("_settled") == 0
            else 1 / 0
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(owner, step, inject_failure)
        upkeep.settle(table)
    assert (
        read_ride_ids_and_quarantine(table)
        == read_ride_ids_and_quarantine(
            LiveTable(reopen_with_fresh_catalog(table.database)).create()
        )
        == expected
    )

    for _ in range(2):
        for folder in table.unused_folders():
            table.files.remove_scratch(folder)
        assert read_ride_ids_and_quarantine(table) == expected
        upkeep.settle(table)
    assert table.settled.read().count() == 4


def test_reader_in_another_session_stays_consistent_across_settles(spark, log, table):
    reader_session = spark.newSession()
    for expected_count in (1, 2):
        run_ingest(log, table, make_payload(ride_id="a"))
        assert find_table(reader_session, table.name).count() == expected_count
        upkeep.settle(table)
        assert find_table(reader_session, table.name).count() == expected_count


def test_reader_without_file_listing_cache_needs_no_refresh(spark, log, table):
    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.hive.filesourcePartitionFileCacheSize", 0)
    for expected_count in (1, 2, 3):
        run_ingest(log, table, make_payload(ride_id="a"))
        assert reader_session.table(table.name).count() == expected_count
        upkeep.settle(table)
        assert reader_session.table(table.name).count() == expected_count


def test_erasure_is_rejected_during_compaction_that_would_restore_its_rows(
    log, table, monkeypatch
):
    for record_id in "ax":
        run_ingest(log, table, make_payload(ride_id=record_id, passenger_id=record_id))
        upkeep.settle(table)
    other_table = LiveTable(reopen_with_fresh_catalog(table.database))
    original_verify = maintenance.verify_same_rows
    busy_errors = []

    def verify_and_erase(*args) -> None:
        original_verify(*args)
        with pytest.raises(TableBusy, match="compact-") as exc_info:
            upkeep.erase(other_table, ["x"])
        busy_errors.append(exc_info)

    with monkeypatch.context() as patch:
        patch.setattr(maintenance, "verify_same_rows", verify_and_erase)
        upkeep.compact(table)
    assert len(busy_errors) == 1 and read_ride_ids_and_quarantine(table) == ("ax", [])
    assert upkeep.erase(other_table, ["x"]).erased == {
        TENTH: 1
    } and read_ride_ids_and_quarantine(other_table) == ("a", [])


def test_ingest_starts_and_commits_while_maintenance_lock_is_held(log, table):
    with upkeep.maintaining(table, "long job") as settled_table:
        run_ingest(log, table, make_payload(ride_id="a"))
        assert (
            read_ride_ids_and_quarantine(table) == ("a", [])
            and settled_table.read().isEmpty()
        )


def test_stale_catalog_does_not_restore_erased_or_replaced_rows(spark, log, table):
    run_ingest(
        log,
        table,
        make_payload(ride_id="a"),
        make_payload(ride_id="x", passenger_id="p"),
        make_payload(ride_id="y", started_at=NEXT_DAY),
    )
    upkeep.settle(table)
    other_table = LiveTable(reopen_with_fresh_catalog(table.database))
    upkeep.erase(other_table, ["p"])
    upkeep.reload_days(
        other_table,
        make_df(spark, [ride(ride_id="r", started_at=NEXT_DAY)]),
        ELEVENTH,
        ELEVENTH,
    )

    run_ingest(log, table, make_payload(ride_id="b"))
    upkeep.compact(table)
    other_table.catch_up()
    assert (
        read_ride_ids_and_quarantine(table)
        == read_ride_ids_and_quarantine(other_table)
        == ("abr", [])
    )


def test_copy_that_fails_verification_is_not_published(log, table, monkeypatch):
    run_ingest(log, table, make_payload(ride_id="a"), make_payload(ride_id="b"))
    original_packed = Table.packed
    monkeypatch.setattr(
        Table,
        "packed",
        lambda self, df: original_packed(self, df.where("ride_id = 'a'")),
    )
    with pytest.raises(maintenance.VerificationError):
        upkeep.settle(table)
    assert read_ride_ids_and_quarantine(table) == ("ab", [])


def test_erasure_removes_all_copies_and_batch_replay_does_not_restore_them(
    spark, log, table
):
    erased_payloads = [
        make_payload(ride_id="x", passenger_id="leaver_1"),
        make_payload(ride_id="y", passenger_id="leaver_1", fare_usd="5"),
    ]
    other_payloads = [
        make_payload(ride_id="a", passenger_id="leaver_10"),
        make_payload(ride_id="m", fare_usd="5", started_at=NEXT_DAY),
    ]
    run_ingest(
        log, table, *erased_payloads, *other_payloads, b"\xffleaver_1", b"\xffleaver_10"
    )
    upkeep.redrive(table)
    assert read_ride_ids_and_quarantine(table)[0] == "amxy"
    orphaned_df = make_df(spark, [ride(passenger_id="leaver_1")])
    orphaned_df.write.parquet(f"{table.settled.location}/_temporary/7/task")

    upkeep.reload_days(
        table,
        make_df(spark, [ride(ride_id="r", started_at=NEXT_DAY)]),
        ELEVENTH,
        ELEVENTH,
    )
    result = upkeep.erase(table, ["leaver_1"])
    for folder in result.stale_folders:
        table.files.remove_scratch(folder)
    assert result.erased == {TENTH: 2, ELEVENTH: 0}
    stored_text = str(read_parquet_rows(table.database.folder))
    assert stored_text.count("leaver_1") == stored_text.count("leaver_10") == 2

    remove_last_commit(DRAIN.checkpoint_for(table))
    reopened_table = LiveTable(reopen_with_fresh_catalog(table.database)).create()
    run_ingest(
        log,
        reopened_table,
        make_payload(ride_id="z", passenger_id="leaver_1", started_at=NEXT_DAY),
    )
    upkeep.redrive(reopened_table)
    assert read_ride_ids_and_quarantine(reopened_table) == (
        "arz",
        [other_payloads[1], b"\xffleaver_10"],
    )


def test_readers_see_each_row_once_during_concurrent_ingest_and_maintenance(log, table):
    snapshots, stop_event = [], threading.Event()

    def send_and_read_until_stopped() -> None:
        while not stop_event.is_set():
            log.send(make_payload(ride_id=str(len(snapshots))))
            snapshots.append(Counter(row.ride_id for row in table.read().collect()))

    with Ingest(log.stream(), table, Run(every_seconds=0.1)) as ingest:
        reader_thread = threading.Thread(target=send_and_read_until_stopped)
        reader_thread.start()
        try:
            while len(table.files.numbers(f"{table.location}/_settled")) < 3:
                assert reader_thread.is_alive() and ingest.is_active
                upkeep.compact(table)
            assert reader_thread.is_alive()
        finally:
            stop_event.set()
            reader_thread.join()
        ingest.catch_up()

    snapshots.append(Counter(row.ride_id for row in table.read().collect()))
    assert all(earlier <= later for earlier, later in zip(snapshots, snapshots[1:]))
    assert snapshots[-1] == Counter(map(str, range(len(snapshots) - 1)))


def test_periodic_tasks_run_at_their_intervals_during_ingest(log, table):
    call_counts = Counter()

    def send_three_then_stop() -> None:
        call_counts["often"] += 1
        if call_counts["often"] <= 3:
            log.send(make_payload(ride_id="a"))
            ingest.catch_up()
        else:
            ingest.stop()

    def compact() -> None:
        call_counts["rarely"] += 1
        upkeep.compact(table)

    with Ingest(log.stream(), table, Run(every_seconds=0.1)) as ingest:
        ingest.attend([(0, send_three_then_stop), (3600, compact)])
    assert call_counts == {"often": 5, "rarely": 2}
    assert read_ride_ids_and_quarantine(table) == ("aaa", []) and count_files_by_day(
        table
    ) == {TENTH: 1}


def test_interrupted_redrive_writes_each_ride_exactly_once(log, table, monkeypatch):
    run_ingest(
        log,
        table,
        make_payload(ride_id="a"),
        make_payload(ride_id="a", fare_usd="5"),
        b"junk",
    )
    upkeep.settle(table)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LiveTable, "set_mark", lambda *_: 1 / 0)
        upkeep.redrive(table)
    upkeep.redrive(table)
    assert_same_rows(
        table.read().select("ride_id", "fare_usd"), [("a", None), ("a", 5.0)]
    )
    outcomes_df = redrive.get_redrive_outcomes(table.database).select(
        "log_offset", "outcome"
    )
    assert_same_rows(outcomes_df, [(1, "repaired"), (2, "quarantined")])


def test_schema_evolution_applies_to_both_tiers_and_repaired_rides(log, table):
    run_ingest(log, table, make_payload(ride_id="settled", tip_usd=1))
    upkeep.settle(table)
    run_ingest(log, table, make_payload(ride_id="recent", tip_usd=1))
    add_message_fields(table, NEW_COLUMNS)
    run_ingest(
        log,
        table,
        make_payload(ride_id="late", tip_usd=2, app_version=4),
        make_payload(ride_id="mended", fare_usd="3", tip_usd=3),
    )
    expected = [("settled", None, None), ("recent", None, None), ("late", "4", 2.0)]
    assert_same_rows(table.read().select("ride_id", *NEW_COLUMNS.names), expected)

    upkeep.redrive(
        reopened_table := LiveTable(reopen_with_fresh_catalog(table.database))
    )
    assert_same_rows(
        reopened_table.read().select("ride_id", *NEW_COLUMNS.names),
        [*expected, ("mended", None, 3.0)],
    )


def test_strict_ingest_rejects_entire_batch_with_malformed_message(log, table):
    log.send(make_payload(ride_id="a"), b"junk")
    with pytest.raises(MalformedMessage, match="offset 1"):
        Ingest(log.stream(), table, strict=True).wait()
    assert read_ride_ids_and_quarantine(table) == ("", []) and table.offsets() == {}


def test_ingest_rejects_different_checkpoint_or_outdated_table(log, table, tmp_path):
    run_ingest(log, table, make_payload(ride_id="a"))
    with pytest.raises(CheckpointMismatch):
        Ingest(log.stream(), table, Run(checkpoint=str(tmp_path / "other")))
    next(uri_to_path(table.location).glob("0*/_offsets.json")).unlink()
    with pytest.raises(CheckpointMismatch, match="batch -1"):
        Ingest(log.stream(), table)


def test_table_type_is_fixed_at_creation(log, database):
    log.send(make_payload(ride_id="a"))
    ingest_log(log.stream(), database, "sink").wait()
    log.send(make_payload(ride_id="b"))
    for table_name in ("sink", "rides"):
        start_ingest(log.stream(), database, table_name).wait()
    assert (
        database.rides("sink").read().count() == LiveTable(database).read().count() == 2
    )
    for open_as_wrong_type in (LiveTable(database, "sink").create, database.rides):
        with pytest.raises(TableError):
            open_as_wrong_type()
