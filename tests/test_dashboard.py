from datetime import datetime

import pytest

from farebox import jobs, schemas
from farebox.operators import dashboard, saved_cards
from farebox.operators.summarize import REVENUE, RIDES, GroupKey, Measure, summarize
from farebox.plans.dashboard import SAVED_CARDS_RUN_SQL
from farebox.sources import dataset
from farebox.sources.table import TableError, TableSpec
from tests.support import assert_same_rows, connect_duckdb, make_df, ride

DUPLICATE_RIDE = ride(
    driver_id="driver_003",
    distance_km=2.0,
    fare_usd=5.0,
    status="in_progress",
    started_at="2024-01-02 00:02:00",
)
SEVEN_RIDES = [
    ride(
        driver_id="driver_001",
        distance_km=10.0,
        fare_usd=20.0,
        status="completed",
        started_at="2024-01-01 23:59:00",
    ),
    ride(
        driver_id="driver_001",
        distance_km=0.5,
        fare_usd=3.0,
        status="cancelled",
        started_at="2024-01-01 23:59:59",
    ),
    ride(
        driver_id="driver_002",
        distance_km=9.0,
        fare_usd=23.0,
        status="completed",
        started_at="2024-01-02 00:00:00",
    ),
    DUPLICATE_RIDE,
    DUPLICATE_RIDE,
    ride(driver_id="driver_004", status="completed", started_at="2024-01-02 00:02:30"),
    ride(distance_km=0.5, fare_usd=3.0),
]


@pytest.fixture
def rides(spark):
    return make_df(spark, SEVEN_RIDES)


def test_cards_include_duplicates_and_rows_with_nulls(rides):
    assert_same_rows(dashboard.total_rides(rides), [(7,)])
    assert_same_rows(dashboard.avg_trip_distance(rides), [(4.0,)])
    status_counts = [("completed", 3), ("cancelled", 1), ("in_progress", 2), (None, 1)]
    assert_same_rows(dashboard.rides_by_status(rides), status_counts)
    assert_same_rows(
        dashboard.rides_per_minute(rides),
        [
            (datetime(2024, 1, 1, 23, 59), 2),
            (datetime(2024, 1, 2), 1),
            (datetime(2024, 1, 2, 0, 2), 3),
            (None, 1),
        ],
    )


def test_revenue_ranking_breaks_ties_by_driver_id_and_sorts_nulls_last(rides):
    expected_ranking = [
        (1, "driver_001", 23.0),
        (2, "driver_002", 23.0),
        (3, "driver_003", 10.0),
        (4, None, 3.0),
        (5, "driver_004", None),
    ]
    assert dashboard.rank_drivers_by_revenue(rides).collect() == expected_ranking
    assert (
        dashboard.rank_drivers_by_revenue(rides, limit=2).collect()
        == expected_ranking[:2]
    )
    assert_same_rows(
        dashboard.rank_drivers_by_revenue(rides, limit=0), expected_ranking
    )
    assert_same_rows(
        dashboard.rank_drivers_by_revenue(rides, limit=5000), expected_ranking
    )


def test_summarize_supports_sort_measure_index_and_direction(rides):
    ascending_df = summarize(
        rides,
        [REVENUE, RIDES],
        [GroupKey("status")],
        sort_by=1,
        descending=False,
        limit=2,
    )
    assert ascending_df.collect() == [(1, "cancelled", 3.0, 1), (2, None, 3.0, 1)]
    assert summarize(rides, [RIDES], [GroupKey("status")], limit=1).collect() == [
        (1, "cancelled", 1)
    ]


@pytest.mark.parametrize(
    "measure", [Measure("x", "median", "fare_usd"), Measure("x", "sum")]
)
def test_summarize_rejects_invalid_measure(rides, measure):
    with pytest.raises(ValueError):
        summarize(rides, [measure])


@pytest.mark.parametrize(
    "fares, mean",
    [
        ([10.01, 10.02], 10.02),
        ([-10.01, -10.02], -10.02),
        ([1.005], 1.01),
        ([1.004999999999], 1.0),
        ([2.67, 2.675, 2.68, None], 2.68),
        ([0.01, 0.0, 0.0], 0.0),
        ([123_456_789.01, 123_456_789.02], 123_456_789.02),
        ([1e30, 3e30], 2e30),
        ([None], None),
    ],
)
def test_status_summary_rounds_exact_mean(spark, database, fares, mean):
    database.rides().append(
        make_df(spark, [ride(status="completed", fare_usd=fare) for fare in fares])
    )
    assert jobs.status_summary(database).collect() == [("completed", len(fares), mean)]


def test_refresh_reports_missing_table_or_column(spark, database):
    with pytest.raises(TableError, match="no table"):
        dashboard.refresh(spark, database.create().full_name("rides"))
    incomplete_table = database.table(
        TableSpec(
            "other", schemas.columns(status=schemas.TEXT, fare_usd=schemas.DOUBLE)
        )
    )
    with pytest.raises(TableError, match="distance_km"):
        dashboard.refresh(spark, incomplete_table.name)


def test_run_cards_reports_rejection_reasons(spark, odd_dataset, rides):
    result = saved_cards.run_cards(
        dataset.read(spark, odd_dataset, "dashboard_cards"), rides
    )
    assert {row.card_id: row.reason for row in result.rejected.collect()} == {
        8: "measure_field (unset) is not a double column",
        9: "group_field 'started_at' is not a text column",
        10: "time_unit 'week' is none of minute, hour, day, month",
        11: "group_field (unset) is not a time column",
        12: "group_field 'event_date' is not a text column",
        13: "measure_field 'Fare_usd' is not a double column",
        14: "measure (unset) is none of count, sum, avg",
    }


def test_run_cards_supports_very_large_row_limits(spark, odd_dataset):
    cards_df = dataset.read(spark, odd_dataset, "dashboard_cards").replace(
        5, 2_000_000_000, "row_limit"
    )
    connection = connect_duckdb(odd_dataset)
    connection.register("changed_cards", cards_df.toArrow())
    assert_same_rows(
        saved_cards.run_cards(
            cards_df, dataset.read(spark, odd_dataset, "rides")
        ).answers,
        connection.sql(
            SAVED_CARDS_RUN_SQL.replace("dashboard_cards", "changed_cards")
        ).fetchall(),
    )


def test_run_cards_returns_empty_result_when_no_card_is_valid(spark, rides):
    result = saved_cards.run_cards(
        make_df(spark, [{"card_id": 1}], schemas.SAVED_CARD), rides
    )
    assert (
        result.answers.columns,
        result.answers.count(),
        result.rejected.count(),
    ) == (["card_id", "label", "value"], 0, 1)
