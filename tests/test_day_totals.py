"""Test that an incremental refresh reads only changed partitions and matches a full recompute of the cards."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from farebox.operators import dashboard, erasure, maintenance, upkeep
from farebox.operators.day_totals import (
    DayTotals,
    get_day_totals_spec,
    get_month_totals_spec,
)
from farebox.operators.summarize import (
    AVG_FARE,
    REVENUE,
    RIDES,
    GroupKey,
    Measure,
    summarize,
)
from farebox.sources.catalog import Database
from farebox.sources.live_table import LiveTable
from farebox.sources.snapshot import Snapshot
from farebox.sources.table import Table
from farebox.streaming.ingest import Ingest
from tests import odd_data
from tests.support import (
    assert_same_rows,
    reopen_with_fresh_catalog,
    make_df,
    uri_to_path,
    corrupt_checksums,
    ride,
)
from tests.test_ingest import FakeMessageLog

RIDE_ROWS = odd_data.with_event_dates(odd_data.rides(300, seed=3))
LEAP_DAY = date(2024, 2, 29)
FEBRUARY = date(2024, 2, 1)
LATE_RIDE = ride(
    started_at="2024-02-29 12:00", driver_id="late", passenger_id="late", fare_usd=1e7
)


def make_populated_totals(database: Database) -> DayTotals:
    database.rides().append(make_df(database.spark, RIDE_ROWS))
    totals = DayTotals(database.rides(), database.table(get_day_totals_spec()))
    assert set(totals.refresh()) == {row["event_date"] for row in RIDE_ROWS}
    return totals


@pytest.fixture
def totals(database) -> DayTotals:
    return make_populated_totals(database)


def assert_totals_up_to_date(totals: DayTotals) -> None:
    assert_same_rows(totals.cards(), dashboard.cards(totals.rides.read()))


def test_refresh_after_restart_reads_only_late_ride_partition(spark, totals, database):
    totals.rides.append(make_df(spark, [LATE_RIDE]))
    expected = dashboard.cards(totals.rides.read()).collect()
    old_files = set(totals.cards().inputFiles())
    corrupt_checksums(totals.rides.location, spared=str(LEAP_DAY))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        totals.rides.read().collect()

    reopened_db = reopen_with_fresh_catalog(database)
    totals = DayTotals(reopened_db.rides(), reopened_db.table(get_day_totals_spec()))
    assert (totals.refresh(), totals.refresh()) == ([LEAP_DAY], [])
    assert_same_rows(totals.cards(), expected)
    assert {
        uri_to_path(path).parent.name
        for path in old_files ^ set(totals.cards().inputFiles())
    } == {f"event_date={LEAP_DAY}"}


def test_refresh_detects_rewritten_emptied_and_dropped_partitions(spark, totals):
    maintenance.reload_days(
        totals.rides, make_df(spark, [LATE_RIDE]), LEAP_DAY, date(2024, 3, 1)
    )
    spark.sql(
        f"ALTER TABLE {totals.rides.name} DROP PARTITION (event_date = '2024-03-10')"
    )
    assert totals.refresh() == [LEAP_DAY]
    assert_totals_up_to_date(totals)
    erasure.erase_rides(totals.rides, ["late"])
    totals.rides.append(make_df(spark, [ride(status="undated")]))
    assert None in totals.refresh()
    assert_totals_up_to_date(totals)


def test_refresh_detects_file_rewritten_in_place_by_external_tool(spark, tmp_path):
    totals = make_populated_totals(
        Database(spark, "edited_in_place", str(tmp_path / "100% [odd] folder #2"))
    )
    (path,) = (uri_to_path(totals.rides.location) / f"event_date={LEAP_DAY}").glob(
        "*.parquet"
    )
    pq.write_table(pq.ParquetFile(path).read()[:1], path)
    path.with_name(f".{path.name}.crc").unlink()
    assert totals.refresh() == [LEAP_DAY]
    assert_totals_up_to_date(totals)


def test_interrupted_refresh_does_not_double_count(spark, totals, monkeypatch):
    totals.rides.append(make_df(spark, [LATE_RIDE]))
    original_point_at = Table._point_at
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Table,
            "_point_at",
            lambda table, target: (
                1 / 0 if target[-1][-1] == "1" else original_point_at(table, target)
            ),
        )
        totals.refresh()
    assert totals.refresh() == []
    assert_totals_up_to_date(totals)


def test_rides_committed_during_refresh_are_deferred_to_next_refresh(
    spark, totals, monkeypatch
):
    totals.rides.append(make_df(spark, [LATE_RIDE]))
    expected = dashboard.cards(totals.rides.read()).collect()
    original_versions = Snapshot.versions
    with monkeypatch.context() as patch:
        patch.setattr(
            Snapshot,
            "versions",
            lambda self: totals.rides.append(make_df(spark, [LATE_RIDE]))
            or original_versions(self),
        )
        totals.refresh()
    assert_same_rows(totals.cards(), expected)
    assert totals.refresh() == [LEAP_DAY]
    assert_totals_up_to_date(totals)


def test_refresh_tracks_live_table_across_commits_and_failed_handover(
    spark, database, tmp_path, monkeypatch
):
    log = FakeMessageLog(spark, tmp_path / "log")
    live_table = LiveTable(database).create()
    totals = DayTotals(live_table, database.table(get_day_totals_spec()))
    assert totals.refresh() == []
    assert_totals_up_to_date(totals)
    for started_at, event_date in (("2024-02-29 12:00:00", LEAP_DAY), (None, None)):
        log.send(("a", started_at), b"made-up junk")
        Ingest(log.stream(), live_table).wait()
        assert totals.refresh() == [event_date]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LiveTable, "hand_over", lambda *_: 1 / 0)
        upkeep.settle(live_table)
    totals.refresh()
    assert_totals_up_to_date(totals)


def test_summarize_uses_preaggregated_totals_when_possible(totals):
    measures = [
        RIDES,
        REVENUE,
        AVG_FARE,
        Measure("km", "avg", "distance_km"),
        Measure("n", "count", "distance_km"),
    ]
    cases = [
        (True, measures, [], {}),
        (True, measures, [GroupKey("event_date"), GroupKey("status")], {}),
        (
            True,
            measures,
            [GroupKey("started_at", "hour"), GroupKey("started_at", "month")],
            {},
        ),
        (True, [REVENUE], [GroupKey("driver_id")], {"sort_by": 0, "limit": 3}),
        (False, measures, [GroupKey("driver_id"), GroupKey("status")], {}),
        (False, [RIDES], [GroupKey("started_at", "second")], {}),
        (False, [Measure("north", "avg", "pickup_lat")], [], {}),
    ]
    for uses_totals, case_measures, group_keys, sort_options in cases:
        result_df = totals.summarize(case_measures, group_keys, **sort_options)
        assert all(
            ("day_totals/" in path) == uses_totals for path in result_df.inputFiles()
        )
        assert_same_rows(
            result_df,
            summarize(totals.rides.read(), case_measures, group_keys, **sort_options),
        )


@pytest.fixture
def with_months(totals, database) -> DayTotals:
    return replace(totals, months=database.table(get_month_totals_spec()))


def get_input_partitions(df, grain: str) -> set[str]:
    return {
        uri_to_path(path).parent.name.partition("=")[2]
        for path in df.inputFiles()
        if f"{grain}_totals/" in path
    }


def test_past_months_are_read_from_monthly_totals(spark, with_months):
    with_months.rides.append(
        make_df(
            spark, [LATE_RIDE, {**LATE_RIDE, **ride(started_at="2024-02-01 00:00")}]
        )
    )
    with_months.refresh(today=date(2024, 3, 7))
    assert FEBRUARY not in with_months.months.partitions()
    assert with_months.refresh(today=date(2024, 3, 8)) == []
    assert with_months.months.read().where("driver_id = 'late'").select(
        "rides", "fare_sum"
    ).collect() == [(2, 2e7)]

    cards_df = with_months.cards()
    assert (
        max(get_input_partitions(cards_df, "month")) == str(FEBRUARY)
        and min(get_input_partitions(cards_df, "day")) > "2024-03"
    )
    assert_same_rows(cards_df, dashboard.cards(with_months.rides.read()))
    for unit, uses_monthly_totals in (
        ("quarter", True),
        ("week", False),
        (None, False),
    ):
        query_args = [RIDES, AVG_FARE], [
            GroupKey("event_date", unit),
            GroupKey("driver_id"),
        ]
        result_df = with_months.summarize(*query_args)
        assert bool(get_input_partitions(result_df, "month")) == uses_monthly_totals
        assert_same_rows(result_df, summarize(with_months.rides.read(), *query_args))


def test_stale_month_is_skipped_and_is_the_only_month_recomputed(
    spark, totals, with_months
):
    with_months.refresh()
    old_files = set(with_months.months.read().inputFiles())
    totals.rides.append(make_df(spark, [LATE_RIDE]))
    totals.refresh()
    assert str(LEAP_DAY) in get_input_partitions(with_months.cards(), "day")
    assert_totals_up_to_date(with_months)

    assert with_months.refresh() == []
    changed_files = old_files ^ set(with_months.months.read().inputFiles())
    assert {uri_to_path(path).parent.name for path in changed_files} == {
        f"event_date={FEBRUARY}"
    }
    assert str(LEAP_DAY) not in get_input_partitions(with_months.cards(), "day")
    assert_totals_up_to_date(with_months)


def test_month_partition_is_cleared_when_all_its_days_are_empty(spark, with_months):
    with_months.refresh()
    assert not with_months.months.read_partitions([FEBRUARY]).isEmpty()
    maintenance.reload_days(with_months.rides, make_df(spark, []), FEBRUARY, LEAP_DAY)
    with_months.refresh()
    assert with_months.months.read_partitions([FEBRUARY]).isEmpty()
    assert_totals_up_to_date(with_months)
