"""Tests for the Spark physical plan properties that determine whether jobs scale to large tables."""

import re

import pytest

from farebox.plans import get_all_plans
from tests.support import data_dir, get_executed_plan

PLANS = get_all_plans()

# Expected scan columns for lazily evaluated plans; the others trigger Spark jobs before returning.
LAZY_PLAN_COLUMNS = {
    "total_rides": "",
    "avg_trip_distance": "distance_km",
    "rides_by_status": "status",
    "avg_fare_by_status": "fare_usd status",
    "status_summary": "fare_usd status",
    "rides_per_minute": "started_at",
    "top_drivers_by_revenue": "driver_id fare_usd",
    "dashboard_snapshot": "driver_id distance_km fare_usd status started_at",
    "time_bucket_rollup": "fare_usd started_at",
    "demand_spikes": "started_at",
    "daily_kpis": "driver_id passenger_id fare_usd status event_date",
    "daily_top_drivers": "driver_id fare_usd event_date",
    "passenger_retention": "passenger_id event_date",
    "pickup_grid_demand": "pickup_lat pickup_lon fare_usd status started_at",
    "origin_destination_flows": "pickup_lat pickup_lon dropoff_lat dropoff_lon fare_usd",
    "approx_fare_quantiles": "fare_usd status",
    "approx_frequent_passengers": "passenger_id",
    "json_decode": "msg_value log_partition log_offset",
    "message_schema_drift": "msg_value logged_at",
}


def plan(spark, name: str) -> str:
    return get_executed_plan(PLANS[name](spark, data_dir("sf0.001")))


@pytest.mark.parametrize("name", LAZY_PLAN_COLUMNS)
def test_plan_uses_single_column_pruned_scan_and_no_python_udfs(spark, name):
    physical_plan = plan(spark, name)
    (scanned_columns,) = re.findall(r"FileScan parquet [\w.]*\[(.*?)\]", physical_plan)
    assert re.findall(r"(\w+)#", scanned_columns) == LAZY_PLAN_COLUMNS[name].split()
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", physical_plan)


@pytest.mark.parametrize(
    "name",
    [
        "price_trips",
        "derive_rides",
        "json_decode",
        "json_encode",
        "fare_audit",
        "point_in_box",
    ],
)
def test_row_level_transformations_do_not_shuffle(spark, name):
    assert "Exchange" not in plan(spark, name)


@pytest.mark.parametrize(
    "name", ["top_drivers_by_revenue", "summarize_rides", "message_peek"]
)
def test_top_n_avoids_global_sort(spark, name):
    assert "TakeOrderedAndProject" in plan(spark, name)


@pytest.mark.parametrize(
    "name", ["daily_top_drivers", "dashboard_snapshot", "saved_cards_run"]
)
def test_top_n_per_group_applies_limit_before_shuffle(spark, name):
    assert re.search("WindowGroupLimit.*Partial", plan(spark, name))


def test_saved_cards_share_single_rides_scan(spark):
    scans = re.findall(
        r"FileScan parquet [\w.]*\[(.*?)\]", plan(spark, "saved_cards_run")
    )
    assert (
        len(
            [
                scanned_columns
                for scanned_columns in scans
                if "card_id" not in scanned_columns
            ]
        )
        == 1
    )


def test_service_area_filter_is_pushed_down(spark):
    assert re.search(
        r"PushedFilters: \[[^]]*IsNotNull\(pickup_lat\)",
        plan(spark, "pickup_grid_demand"),
    )


def test_time_range_filter_prunes_partitions(spark):
    assert re.search(
        r"PartitionFilters: \[[^]]*event_date#\d+ >= 2024-02-28",
        plan(spark, "scan_days"),
    )
