"""Tests for data skipping: lookups scan only a small fraction of a large, synthetic daily partition."""

from datetime import datetime

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    hour,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from farebox.functions.clock import from_micros, micros, timestamp_literal
from farebox.operators import lookups, maintenance
from farebox.operators.rides import derive_rides
from farebox.plans.upkeep import RIDE_LOOKUPS_SQL, lookup_costs
from farebox.schemas import STORED_RIDE
from farebox.sources.catalog import CLUSTERED_RIDES, Database
from farebox.sources.live_table import LiveTable
from tests.support import assert_same_rows, connect_duckdb, data_dir, make_df, ride

ROW_COUNT = 400_000
HOUR_RANGE = datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 3)


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory):
    """Return one day of rides, not sorted by time. A third share one start time, and each passenger has two rides."""
    micros_since_midnight = when(
        col("id") % 3 > 0, pmod(xxhash64("id"), 86_400) * 1_000_000
    ).otherwise(0)
    start_time = from_micros(
        micros(timestamp_literal(datetime(2024, 3, 10))) + micros_since_midnight
    )
    rides_df = derive_rides(
        spark.range(ROW_COUNT, numPartitions=8).withColumn("start", start_time),
        "id",
        "start",
    )
    passenger_id = concat(
        lit("p"), monotonically_increasing_id() % 25_000, lit("_"), spark_partition_id()
    )
    path = str(tmp_path_factory.mktemp("lookups") / "day")
    rides_df.withColumn("passenger_id", passenger_id).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module", params=["compacted", "live"])
def stored(request, spark, day):
    database = Database.scratch(spark, "lookups")
    if request.param == "live":
        maintenance.backfill(LiveTable(database).create().settled, day)
        return LiveTable(database)
    table = database.table(CLUSTERED_RIDES)
    for predicate in ("ride_id < '8'", "ride_id >= '8'"):
        table.append(day.where(predicate))
    assert list(maintenance.compact(table).values()) == [2]
    return table


def test_time_range_lookup_scans_few_extra_rows(day, stored):
    result = lookups.find_by_start_time(stored, *HOUR_RANGE)
    assert_same_rows(
        result.rides, day.where(hour("started_at") == 2).select(STORED_RIDE.names)
    )
    assert result.rides.count() <= result.rows_read < ROW_COUNT / 20


def test_selective_id_lookup_scans_only_matching_row_groups(day, stored):
    expected = day.where("passenger_id = 'p77_3'").select(STORED_RIDE.names).collect()
    passenger_result = lookups.find_by_passenger_ids(stored, ["p77_3"])
    ride_result = lookups.find_by_ride_ids(stored, [expected[0].ride_id, None])
    assert_same_rows(passenger_result.rides, expected)
    assert_same_rows(ride_result.rides, expected[:1])
    assert (
        0 < passenger_result.rows_read < ROW_COUNT / 5
        and 0 < ride_result.rows_read < ROW_COUNT / 5
    )


def test_ids_match_exactly_and_null_matches_nothing(stored):
    for ids in (["P77_3", "p77_3 "], [None], []):
        result = lookups.find_by_passenger_ids(stored, ids)
        assert result.rides.isEmpty() and result.rows_read < ROW_COUNT / 10


def test_lookup_finds_ride_by_updated_start_time(spark, database):
    table = database.table(CLUSTERED_RIDES)
    table.append(make_df(spark, [ride(started_at="2024-03-10 20:00")]))
    table.replace(
        table.read().withColumn("started_at", timestamp_literal(HOUR_RANGE[0]))
    )
    assert lookups.find_by_start_time(table, *HOUR_RANGE).rides.count() == 1


def test_lookup_costs_reports_rows_found_and_read(spark):
    expected_counts = (
        connect_duckdb(data_dir("sf0.01"))
        .sql(f"SELECT lookup, count(*) FROM ({RIDE_LOOKUPS_SQL}) GROUP BY 1")
        .fetchall()
    )
    costs = lookup_costs(spark, data_dir("sf0.01")).collect()
    assert_same_rows([row[:2] for row in costs], expected_counts)
    assert all(row.rows_found <= row.rows_read < row.table_rows / 4 for row in costs)
