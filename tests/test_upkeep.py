"""Tests for schema evolution, redrive and erasure, using synthetic messages, many of them deliberately malformed."""

import json
from datetime import date, datetime

import duckdb
import pytest

from farebox import jobs, schemas
from farebox.operators import erasure, maintenance
from farebox.operators.messages import extract_extra_fields, repair_messages
from farebox.sources.catalog import Database
from farebox.sources.files import FileSystemClient
from farebox.sources.table import Table, TableError
from farebox.streaming import redrive
from farebox.streaming.ingest import (
    Ingest,
    add_message_fields,
    ingest_log,
    get_quarantine_spec,
    get_repairs_spec,
)
from farebox.streaming.runner import DRAIN, Run, await_termination
from tests import odd_data
from tests.support import (
    assert_same_rows,
    make_df,
    uri_to_path,
    ride,
    remove_last_commit,
)
from tests.test_ingest import FakeMessageLog

NEW_COLUMNS = schemas.columns(app_version=schemas.TEXT, tip_usd=schemas.DOUBLE)


@pytest.fixture
def log(spark, tmp_path) -> FakeMessageLog:
    return FakeMessageLog(spark, tmp_path / "log")


def make_payload(**fields) -> bytes:
    return json.dumps({"started_at": "2024-03-10 08:00:00", **fields}).encode()


def messages(spark, payloads):
    return make_df(
        spark,
        (
            odd_data.make_message(offset, payload)
            for offset, payload in enumerate(payloads)
        ),
        schemas.MESSAGE,
    )


def get_data_file_mtimes(table: Table) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in uri_to_path(table.location).rglob("*.parquet")
    }


def test_extra_fields_are_null_on_type_mismatch(spark):
    cases = {
        b'{"t":7,"d":1.5e1,"n":-3,"b":true}': ("7", 15.0, -3, True),
        b'{"t":"x","d":"1.5","n":"3","b":"true"}': ("x", None, None, None),
        b'{"T":"x","d":1e999,"n":1.5,"b":1,"o":{"t":"x"}}': (None, None, None, None),
        b'{"t":[1],"d":"x","\\u0064":2,"n":9223372036854775808,"b":false,"b":null}': (
            "[1]",
            2.0,
            None,
            None,
        ),
    }
    fields = extract_extra_fields(
        schemas.StructType.fromDDL("t string, d double, n bigint, b boolean")
    )
    decoded_df = (
        messages(spark, cases).withColumns(fields).orderBy("log_offset").select(*fields)
    )
    assert [tuple(row) for row in decoded_df.collect()] == list(cases.values())


def test_added_columns_persist_across_catalogs_without_rewriting_files(
    spark, log, database
):
    log.send(make_payload(ride_id="early", tip_usd=1))
    ingest_log(log.stream(), database).wait()
    mtimes_before = get_data_file_mtimes(database.rides())
    for _ in range(2):
        add_message_fields(database.rides(), NEW_COLUMNS)
    log.send(
        make_payload(ride_id="late", tip_usd=2, app_version="4.1"),
        make_payload(ride_id="mended", fare_usd="3", tip_usd=3),
    )

    reopened_database = Database(spark, f"{database.name}_again", database.location)
    ingest_log(log.stream(), reopened_database).wait()
    jobs.redrive_quarantine(log.stream(), reopened_database)
    expected = [("early", None, None), ("late", "4.1", 2.0), ("mended", None, 3.0)]
    for db in (database, reopened_database):
        assert_same_rows(
            db.rides().read().select("ride_id", *NEW_COLUMNS.names), expected
        )
    assert mtimes_before.items() <= get_data_file_mtimes(database.rides()).items()


def test_backfill_and_compaction_support_added_columns(spark, database):
    rides_table = database.rides().add_columns(NEW_COLUMNS)
    for ride_id in "ab":
        maintenance.backfill(
            rides_table,
            make_df(spark, [ride(ride_id=ride_id, started_at="2024-03-10 08:00")]),
        )
    maintenance.compact(rides_table)
    assert_same_rows(
        rides_table.read().select("ride_id", "tip_usd"), [("a", None), ("b", None)]
    )


@pytest.mark.parametrize(
    "columns",
    ["fare_usd string", "Status string", "`a.b` double", "kind string", "day date"],
)
def test_invalid_columns_are_rejected(database, columns):
    with pytest.raises((TableError, ValueError)):
        add_message_fields(database.rides(), schemas.StructType.fromDDL(columns))
    assert database.rides().schema == schemas.STORED_RIDE


def test_only_known_format_errors_are_repaired(spark):
    eight_am = datetime(2024, 3, 10, 8)
    cases = {
        make_payload(fare_usd="-1.5e1", pickup_lat="0") + b" \n": (-15.0, eight_am),
        make_payload(fare_usd="2", started_at="2024-03-10T02:30:00.1239Z"): (
            2.0,
            datetime(2024, 3, 10, 2, 30, 0, 123000),
        ),
        make_payload(started_at="2024-03-01T00:10:00+05:45"): (
            None,
            datetime(2024, 2, 29, 18, 25),
        ),
        make_payload(started_at="2024-03-09T14:00:00-18:00"): (None, eight_am),
        make_payload(started_at="2024-03-10T07:30:00-00:30"): (None, eight_am),
        make_payload(started_at="2024-03-10T08:00:00"): (None, eight_am),
    }
    unrepairable_payloads = [
        *(
            make_payload(fare_usd=fare)
            for fare in (" 1", "01", "1.", "+1", "NaN", "1e999", "", "1\n", True)
        ),
        *(
            make_payload(started_at=f"2024-03-10T08:00:00{zone}")
            for zone in ("+18:01", "+01:60", "+0100", "z", "Z\n")
        ),
        *(
            make_payload(started_at=ts)
            for ts in (
                "2024-02-30T08:00:00",
                "2024-03-10 08:00:00Z",
                "2024-03-10T24:00:00",
            )
        ),
        *(
            make_payload(fare_usd="1")[:-1],
            make_payload(fare_usd="1") + b"{}",
            make_payload(fare_usd="1", started_at=5),
        ),
        b'{"fare_usd":"1\xff"}',
    ]
    repaired_df = repair_messages(
        messages(spark, [*cases, *unrepairable_payloads])
    ).select("log_offset", "fare_usd", "started_at")
    assert_same_rows(
        repaired_df,
        [(offset, *expected) for offset, expected in enumerate(cases.values())],
    )


def test_redrive_interrupted_at_any_stage_stores_rides_exactly_once(log, database):
    log.send(
        make_payload(ride_id="a"), make_payload(ride_id="a", fare_usd="5"), b"junk"
    )
    ingest_log(log.stream(), database).wait()
    for table in (database.table(get_repairs_spec()), database.rides()):
        jobs.redrive_quarantine(log.stream(), database)
        remove_last_commit(DRAIN.checkpoint_for(table))
    jobs.redrive_quarantine(log.stream(), database)
    assert_same_rows(
        database.rides().read().select("ride_id", "fare_usd"), [("a", None), ("a", 5.0)]
    )
    assert_same_rows(
        redrive.get_redrive_outcomes(database).select("log_offset", "outcome"),
        [(1, "repaired"), (2, "quarantined")],
    )
    assert b"junk" in {
        bytes(row.msg_value)
        for row in database.open(get_quarantine_spec()).read().collect()
    }


def test_running_ingest_picks_up_repaired_messages(log, database):
    log.send(make_payload(ride_id="a", fare_usd="5"))
    ingest = ingest_log(log.stream(), database, run=Run(every_seconds=0.2))
    try:
        ingest.catch_up()
        await_termination(redrive.redrive(database))
        ingest.catch_up()
    finally:
        ingest.stop()
    assert database.rides().read().count() == 1
    assert [commit.messages for commit in ingest.commits] == [1]


def test_ingest_started_without_repairs_resumes_and_rejects_redrive(log, database):
    log.send(make_payload(ride_id="a"))
    Ingest(log.stream(), database.rides()).wait()
    log.send(make_payload(ride_id="b"))
    ingest_log(log.stream(), database).wait()
    assert database.rides().read().count() == 2
    with pytest.raises(TableError, match="repairs"):
        redrive.redrive(database)


def test_erase_rides_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, database, monkeypatch
):
    passengers_by_start = {
        "2024-03-10 08:00": ["p1", "p1", "P1", None],
        "2024-03-11 08:00": ["p10"],
        None: ["p2"],
    }
    rides_table = database.rides()
    rides_table.append(
        make_df(
            spark,
            [
                ride(passenger_id=p, started_at=start)
                for start, ids in passengers_by_start.items()
                for p in ids
            ],
        )
    )
    unaffected_mtimes = {
        path: mtime
        for path, mtime in get_data_file_mtimes(rides_table).items()
        if "2024-03-11" in str(path)
    }

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystemClient, "touch", lambda *_: 1 / 0)
        erasure.erase_rides(rides_table, ["p1", "p2"])
    assert rides_table.read().count() == 6

    result = erasure.erase_rides(rides_table, ["p1", "p2"])
    assert result.erased == {date(2024, 3, 10): 2, date(2024, 3, 11): 0, None: 1}
    for stale_dir in result.stale_folders:
        rides_table.files.remove_scratch(stale_dir)
    parquet_rows = duckdb.sql(
        f"SELECT passenger_id FROM read_parquet({list(map(str, get_data_file_mtimes(rides_table)))})"
    ).fetchall()
    assert_same_rows(parquet_rows, [("P1",), (None,), ("p10",)])
    assert_same_rows(rides_table.read().select("passenger_id"), parquet_rows)
    assert unaffected_mtimes.items() <= get_data_file_mtimes(rides_table).items()
    assert not any(erasure.erase_rides(rides_table, ["p1", "p2"]).erased.values())


def test_erase_messages_also_matches_passenger_id_in_malformed_payloads(
    spark, database
):
    matching = [
        make_payload(passenger_id="p.1"),
        b'{"passenger_id":"\\u0070.1"}',
        b"\xffp.1",
        b'{"id":"p.10","x":"p.1"',
    ]
    non_matching = [
        make_payload(passenger_id="p.10"),
        make_payload(driver_id="p.1"),
        b"\xffp.10",
        b"px1",
        None,
        b" ",
    ]
    log_table = database.table(erasure.RETAINED_LOG)
    erasure.append_to_retained_log(messages(spark, non_matching + matching), log_table)
    assert sum(erasure.erase_messages(log_table, ["p.1"]).erased.values()) == len(
        matching
    )
    erasure.append_to_retained_log(
        messages(spark, [*non_matching, *matching, b"new"]), log_table
    )
    assert_same_rows(
        log_table.read().select("log_offset", "msg_value"),
        [*enumerate(non_matching), (10, b"new")],
    )


def test_remove_scratch_rejects_paths_outside_current_run_scratch_dirs(
    spark, database, tmp_path
):
    for path in (tmp_path, f"{database.create().location}/..", database.location):
        with pytest.raises(PermissionError):
            FileSystemClient(spark).remove_scratch(str(path))
