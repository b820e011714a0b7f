import pytest

from farebox import cli
from farebox.plans.sql_parts import LOGGED_RIDES
from farebox.sources.catalog import Database
from farebox.sources.dataset import get_table_path
from farebox.sources.live_table import LiveTable
from tests.support import connect_duckdb, uri_to_path


@pytest.fixture
def farebox(spark, tmp_path, capsys):
    """Return a CLI runner that drops the catalog's tables before each command to simulate a new process."""

    def run(*args, warehouse: bool = True) -> str:
        for table in (
            spark.catalog.listTables("taxi")
            if spark.catalog.databaseExists("taxi")
            else []
        ):
            spark.sql(
                f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} taxi.{table.name}"
            )
        cli.main(
            [
                *map(str, args),
                *(["--warehouse", str(tmp_path / "warehouse")] if warehouse else []),
            ]
        )
        return capsys.readouterr().out

    return run


def count(dataset_dir: str, sql: str) -> str:
    return f"|{connect_duckdb(dataset_dir).sql(sql).fetchall()[0][0]}"


def test_end_to_end_from_raw_trips_to_dashboard(farebox, odd_dataset, tmp_path):
    log_path = tmp_path / "log"
    trip_count = count(odd_dataset, "SELECT count(*) FROM raw_trips")
    with pytest.raises(SystemExit, match="no table"):
        farebox("cards")

    for _ in range(2):
        source_args = (
            "--trips",
            get_table_path(odd_dataset, "raw_trips"),
            "--checkpoint",
            tmp_path / "published",
        )
        farebox("publish", *source_args, "--log", log_path, warehouse=False)
    assert (
        farebox("peek", "--log", log_path, "--count", 2, warehouse=False).count(
            '{"ride_id"'
        )
        == 2
    )
    farebox("ingest", "--log", log_path, "--dashboard", "--upkeep", 3600)
    farebox("ingest", "--log", log_path)

    assert trip_count in farebox("sql", "SELECT count(*) FROM rides")
    assert "avg_fare" in farebox("sql")
    assert "timestamp_ntz" in farebox("describe")
    assert f"{trip_count}.0" in farebox("cards", "--rows", 1000)

    farebox(
        "reload",
        "--table",
        "history",
        "--source-table",
        "rides",
        "--first",
        "2023-01-01",
        "--last",
        "2024-12-31",
    )
    dated_trip_count = count(odd_dataset, "SELECT count(started_at) FROM raw_trips")
    assert dated_trip_count in farebox(
        "sql", "--table", "history", "SELECT count(*) FROM history"
    )


def test_batch_table_maintenance_commands(farebox, odd_dataset):
    events_path = get_table_path(odd_dataset, "ride_events")
    for command in ("backfill", "backfill", "merge"):
        farebox(command, "--events", events_path)
    farebox("compact")
    assert farebox("unused") == ""
    assert "event_date=2024-03-10" in farebox("unused", "--grace", 0)
    assert count(odd_dataset, "SELECT 2 * count(*) FROM ride_events") in farebox(
        "sql", "SELECT count(*) FROM rides"
    )


def test_schema_evolution_and_redrive(farebox, odd_dataset):
    log_path = get_table_path(odd_dataset, "ride_messages")
    farebox("ingest", "--log", log_path)
    farebox("widen", "tip_usd double")
    assert "|repaired   |1 " in farebox("redrive")
    farebox("ingest", "--log", log_path)
    ride_count = count(odd_dataset, f"SELECT count(*) + 1 FROM {LOGGED_RIDES}")
    assert ride_count in farebox(
        "sql", "SELECT count(*) FROM rides WHERE tip_usd IS NULL"
    )


def test_erase_lists_stale_directories_left_on_disk(farebox, odd_dataset):
    log_path = get_table_path(odd_dataset, "ride_messages")
    for command in ("backfill", "retain"):
        farebox(command, "--log", log_path)
    stale_dirs = farebox("erase", "passenger_0001").splitlines()
    assert {
        uri_to_path(directory).parent.name
        for directory in stale_dirs
        if uri_to_path(directory).exists()
    } == {"rides", "retained_log"}
    assert "|0 " in farebox(
        "sql", "SELECT count(*) FROM rides WHERE passenger_id = 'passenger_0001'"
    )


def test_live_table_supports_lag_compact_find_and_erase(farebox, odd_dataset):
    log_path = get_table_path(odd_dataset, "ride_messages")
    find_args = ("--passenger", "passenger_0001", "--rows", 1000)
    farebox("ingest", "--log", log_path, "--max-bytes-per-batch", 1)
    assert farebox("lag", "--log", log_path).count("|0      |NULL       |false") == 3
    farebox("compact", "--before", "2024-03-11")
    match_count = farebox("find", *find_args).count("passenger_0001")
    assert f"|{match_count}" == count(
        odd_dataset,
        f"SELECT countif(passenger_id = 'passenger_0001') FROM {LOGGED_RIDES}",
    )

    assert "rides_recent/0000000002-" in farebox("erase", "passenger_0001")
    assert "passenger_0001" not in farebox("find", *find_args)
    remaining_count = count(
        odd_dataset, f"SELECT count(*) - {match_count} FROM {LOGGED_RIDES}"
    )
    assert f"{remaining_count}.0" in farebox("cards", "--changed-days", "--rows", 1000)


def test_ingest_skips_maintenance_and_backfill_fails_while_lease_is_held(
    spark, farebox, odd_dataset, tmp_path, caplog
):
    log_path = get_table_path(odd_dataset, "ride_messages")
    with LiveTable(
        Database(spark, "other_process", str(tmp_path / "warehouse" / "taxi"))
    ).claim("erase"):
        farebox("ingest", "--log", log_path, "--upkeep", 3600)
        with pytest.raises(SystemExit, match="Another job holds .*erase-"):
            farebox("backfill", "--log", log_path)
    assert "left for next time" in caplog.text
    assert count(odd_dataset, f"SELECT count(*) FROM {LOGGED_RIDES}") in farebox(
        "sql", "SELECT count(*) FROM rides"
    )


def test_live_cards_and_paced_minutes_are_queryable_by_name(farebox, odd_dataset):
    log_path = get_table_path(odd_dataset, "ride_messages")
    farebox("maintain", "cards", "--log", log_path)
    assert "late_rides" in farebox("pace", "--log", log_path)
    ride_count = count(odd_dataset, f"SELECT count(*) FROM {LOGGED_RIDES}")
    assert f"{ride_count}.0" in farebox(
        "sql", "SELECT value FROM live_cards WHERE card = 'total_rides'"
    )
    assert "2023-11-05" in farebox("sql", "SELECT min(minute) FROM paced_minutes")


def test_strict_ingest_reports_partition_and_offset_of_malformed_message(
    farebox, odd_dataset
):
    with pytest.raises(
        SystemExit, match=r"Malformed message at partition \d, offset \d+"
    ):
        farebox(
            "ingest", "--strict", "--log", get_table_path(odd_dataset, "ride_messages")
        )


def test_invalid_sql_exits_with_error_message(farebox, odd_dataset):
    farebox("backfill", "--events", get_table_path(odd_dataset, "ride_events"))
    with pytest.raises(SystemExit, match="tip_usd"):
        farebox("sql", "SELECT tip_usd FROM rides")


def test_maintain_writes_result_to_dedicated_table(farebox, odd_dataset):
    farebox(
        "maintain", "drivers", "--events", get_table_path(odd_dataset, "ride_events")
    )
    driver_count = count(
        odd_dataset, "SELECT count(DISTINCT driver_id) FROM ride_events"
    )
    assert driver_count in farebox("sql", "SELECT count(*) FROM driver_state")


def test_maintain_accepts_message_log_as_source(farebox, odd_dataset):
    farebox(
        "maintain",
        "first-arrivals",
        "--log",
        get_table_path(odd_dataset, "ride_messages"),
    )
    deduplicated_count = count(
        odd_dataset,
        f"SELECT count(DISTINCT ride_id) + count(*) - count(ride_id) FROM {LOGGED_RIDES}",
    )
    assert deduplicated_count in farebox("sql", "SELECT count(*) FROM first_arrivals")


def test_plan_writes_result_to_parquet(spark, farebox, odd_dataset, tmp_path):
    farebox(
        "plan",
        "total_rides",
        odd_dataset,
        "--output",
        tmp_path / "result",
        warehouse=False,
    )
    output_row = spark.read.parquet(str(tmp_path / "result")).first()
    assert f"|{output_row.rides}" == count(odd_dataset, "SELECT count(*) FROM rides")
