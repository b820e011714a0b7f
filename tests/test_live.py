"""Test that streaming results are independent of micro-batch boundaries, restarts and replayed batches."""

import random
from datetime import date, datetime

import duckdb
import pytest

from farebox import schemas
from farebox.plans import live
from farebox.sources.table import NULL_PARTITION, Table
from farebox.streaming import alerts, dedupe, totals, windows
from farebox.streaming import cards as live_cards
from farebox.streaming.cards import LiveCards
from farebox.streaming.runner import DRAIN, await_termination
from tests import odd_data
from tests.support import (
    LandingZone,
    make_arrow_table,
    assert_same_rows,
    reopen_with_fresh_catalog,
    uri_to_path,
    ride,
    remove_last_commit,
)

EVENTS = odd_data.events(300, seed=21)


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "events")


def run_reference_sql(sql: str, events: list[dict] = EVENTS) -> list:
    connection = duckdb.connect()
    connection.register("ride_events", make_arrow_table(events, schemas.RIDE_EVENT))
    return connection.sql(sql).fetchall()


def run_with_crash(
    landing: LandingZone, table: Table, start_query, events: list[dict] = EVENTS
) -> None:
    """Process the events in three runs, removing the second run's last checkpoint commit to force a replay."""
    for run_index, batch in enumerate((events[:40], events[40:200], events[200:])):
        landing.deliver(batch)
        await_termination(start_query())
        if run_index == 1:
            remove_last_commit(DRAIN.checkpoint_for(table))


def shuffle_events() -> list[dict]:
    return random.Random(1).sample(EVENTS, len(EVENTS))


def test_live_cards_match_batch_cards(landing, database):
    cards = LiveCards(database).create()
    assert_same_rows(cards.read(), run_reference_sql(live.STREAM_LIVE_CARDS_SQL, []))
    run_with_crash(
        landing,
        cards.figures,
        lambda: cards.publish(landing.stream()),
        shuffle_events(),
    )
    assert_same_rows(cards.read(), run_reference_sql(live.STREAM_LIVE_CARDS_SQL))
    assert_same_rows(
        LiveCards(reopen_with_fresh_catalog(database)).create().read(),
        run_reference_sql(live.STREAM_LIVE_CARDS_SQL),
    )


def test_single_event_updates_six_state_rows_and_only_affected_partitions(
    landing, database
):
    cards = LiveCards(database)
    late_ride = ride(started_at="2024-03-11 00:00", driver_id="new", fare_usd=1.0)
    landing.deliver(EVENTS)
    await_termination(cards.publish(landing.stream()))
    old_files = set(cards.read().inputFiles())
    landing.deliver([late_ride])
    query = await_termination(cards.publish(landing.stream()))
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 6
    changed_partitions = {
        uri_to_path(path).parent.name
        for path in old_files ^ set(cards.read().inputFiles())
    }
    assert changed_partitions == {"day=2024-03-11", f"day={NULL_PARTITION}"}
    assert_same_rows(
        cards.read(),
        run_reference_sql(live.STREAM_LIVE_CARDS_SQL, [*EVENTS, late_ride]),
    )


def test_top_ten_stays_correct_when_refunds_exhaust_reserve(
    landing, database, monkeypatch
):
    cards = LiveCards(database, reserve=2)
    sent_events = []
    rescans = []
    original_all_drivers = live_cards._all_drivers
    monkeypatch.setattr(
        live_cards,
        "_all_drivers",
        lambda *args: rescans.append(args[-1]) or original_all_drivers(*args),
    )
    fare_batches = [
        {
            **{f"d{n:02d}": 100.0 - n // 2 for n in range(30)},
            None: 91.0,
            "unpriced": None,
        },
        {"d00": -99.0, "d29": 50.0, "d12": -0.001},
        {f"d{n:02d}": -200.0 for n in range(1, 12)},
        {"d01": 500.0},
    ]
    for batch in fare_batches:
        landing.deliver(
            events := [
                ride(driver_id=driver, fare_usd=fare) for driver, fare in batch.items()
            ]
        )
        sent_events += events
        await_termination(cards.publish(landing.stream()))
        assert_same_rows(
            cards.read(), run_reference_sql(live.STREAM_LIVE_CARDS_SQL, sent_events)
        )
    assert rescans == [1]


def test_partially_published_cards_are_not_visible(landing, database, monkeypatch):
    cards = LiveCards(database)
    landing.deliver(EVENTS[::2])
    await_termination(cards.publish(landing.stream()))
    landing.deliver(EVENTS[1::2])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(LiveCards, "_show", lambda *_: 1 / 0)
        await_termination(cards.publish(landing.stream()))
    assert_same_rows(
        cards.read(), run_reference_sql(live.STREAM_LIVE_CARDS_SQL, EVENTS[::2])
    )
    await_termination(cards.publish(landing.stream()))
    assert_same_rows(cards.read(), run_reference_sql(live.STREAM_LIVE_CARDS_SQL))


def test_daily_rollup_counts_each_delivery_exactly_once(landing, database):
    table = database.table(totals.DAILY_ROLLUP)
    run_with_crash(
        landing, table, lambda: totals.upsert_daily_rollup(landing.stream(), table)
    )
    assert_same_rows(
        totals.read_daily_rollup(table), run_reference_sql(live.DAILY_ROLLUP_UPSERT_SQL)
    )


def test_upsert_interrupted_after_commit_completes_on_restart(
    landing, database, monkeypatch
):
    table = database.table(totals.DAILY_ROLLUP)
    landing.deliver(EVENTS[:100])
    await_termination(totals.upsert_daily_rollup(landing.stream(), table))
    landing.deliver(EVENTS[100:])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(Table, "_point_at", lambda *_: 1 / 0)
        await_termination(totals.upsert_daily_rollup(landing.stream(), table))
    await_termination(totals.upsert_daily_rollup(landing.stream(), table))
    assert_same_rows(
        totals.read_daily_rollup(table), run_reference_sql(live.DAILY_ROLLUP_UPSERT_SQL)
    )


def test_late_ride_rewrites_only_its_partition(landing, database):
    table = database.table(totals.DAILY_ROLLUP)
    for batch in (
        EVENTS,
        [
            ride(
                arrival_no=10_000,
                started_at="2024-03-11 00:00",
                arrived_at="2024-04-01 00:00",
            )
        ],
    ):
        landing.deliver(batch)
        await_termination(totals.upsert_daily_rollup(landing.stream(), table))
    latest_revision = max((uri_to_path(table.location) / "_revisions").iterdir())
    assert [path.name for path in latest_revision.glob("event_date=*")] == [
        "event_date=2024-03-11"
    ]


def test_driver_state_is_independent_of_delivery_order(landing, database):
    table = database.table(totals.DRIVER_STATE)
    run_with_crash(
        landing,
        table,
        lambda: totals.upsert_driver_state(landing.stream(), table),
        shuffle_events(),
    )
    assert_same_rows(
        totals.read_driver_state(table), run_reference_sql(live.STREAM_DRIVER_STATE_SQL)
    )


def test_deduplication_state_survives_restarts(landing, database):
    table = database.table(dedupe.FIRST_ARRIVALS)
    run_with_crash(
        landing, table, lambda: dedupe.store_first_arrivals(landing.stream(), table)
    )
    assert_same_rows(table.read(), run_reference_sql(live.STREAM_DEDUPE_RIDES_SQL))


def test_deduplication_is_independent_of_delivery_order(landing, database):
    table = database.table(dedupe.FIRST_ARRIVALS)
    run_with_crash(
        landing,
        table,
        lambda: dedupe.store_first_arrivals(landing.stream(), table),
        shuffle_events(),
    )
    assert_same_rows(table.read(), run_reference_sql(live.STREAM_DEDUPE_RIDES_SQL))


def test_deduplication_state_stores_ride_ids_without_other_ride_fields(
    spark, landing, database
):
    table = database.table(dedupe.FIRST_ARRIVALS)
    first_arrival = ride(
        arrival_no=1, ride_id="a", passenger_id="someone", started_at="2024-03-10 08:00"
    )
    for events in (
        [first_arrival, first_arrival, {**first_arrival, "arrival_no": 2}],
        [first_arrival],
    ):
        landing.deliver(events)
        await_termination(dedupe.store_first_arrivals(landing.stream(), table))
        assert table.read().select("arrival_no", "passenger_id").collect() == [
            (1, "someone")
        ]
    (state,) = spark.read.load(DRAIN.checkpoint_for(table), "statestore").collect()
    assert state.key.ride_id == "a" and "someone" not in str(state)


def test_deduplication_completes_partially_written_batch_on_restart(landing, database):
    table = database.table(dedupe.FIRST_ARRIVALS)
    landing.deliver(EVENTS)
    await_termination(dedupe.store_first_arrivals(landing.stream(), table))
    remove_last_commit(DRAIN.checkpoint_for(table))
    for path in sorted(uri_to_path(table.location).glob("event_date=*/*.parquet"))[::2]:
        path.unlink()
    await_termination(dedupe.store_first_arrivals(landing.stream(), table))
    assert_same_rows(table.read(), run_reference_sql(live.STREAM_DEDUPE_RIDES_SQL))


def test_late_events_trigger_double_booking_alerts_for_stored_rides(landing, database):
    table = database.table(alerts.BOOKING_ALERTS)
    ride_starts = database.table(alerts.RIDE_STARTS)
    run_with_crash(
        landing,
        table,
        lambda: alerts.alert_double_bookings(landing.stream(), table, ride_starts),
        shuffle_events(),
    )
    assert_same_rows(
        table.read().drop("event_date"),
        run_reference_sql(live.STREAM_DOUBLE_BOOKINGS_SQL),
    )


def make_events_at(*start_times: str | None, **fields) -> list[dict]:
    return [
        ride(arrival_no=index, started_at=started_at, **fields)
        for index, started_at in enumerate(start_times)
    ]


def test_closed_minute_window_is_never_updated_or_reemitted(landing, database):
    table = database.table(windows.CLOSED_MINUTES)
    deliveries = {
        date(2024, 1, 2): make_events_at(
            "2024-01-02 00:01:04.999", "2024-01-02 00:00:00", "2024-01-01 23:59:59"
        ),
        date(2024, 1, 3): make_events_at(
            "2024-01-01 23:59:30",
            "2024-01-02 00:00:59.999",
            None,
            "2024-01-02 00:01:05",
        ),
        date(2024, 1, 4): make_events_at("2024-01-02 00:00:10"),
    }
    for day, events in deliveries.items():
        landing.deliver(events)
        query = await_termination(
            windows.close_minutes(landing.stream(), table, today=day)
        )
    expected = [
        (datetime(2024, 1, 1, 23, 59), 1, date(2024, 1, 2)),
        (datetime(2024, 1, 2), 2, date(2024, 1, 3)),
    ]
    assert_same_rows(table.read(), expected)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


@pytest.mark.parametrize(
    ("start", "spec", "sql"),
    [
        (windows.close_minutes, windows.CLOSED_MINUTES, live.STREAM_CLOSED_MINUTES_SQL),
        (windows.map_demand, windows.CELL_DEMAND, live.STREAM_SLIDING_DEMAND_SQL),
        (windows.end_shifts, windows.SHIFTS, live.STREAM_DRIVER_SHIFTS_SQL),
    ],
    ids=["minutes", "demand", "shifts"],
)
def test_windows_handle_extreme_event_times(landing, database, start, spec, sql):
    start_times = (
        "0001-01-02 00:00",
        "1969-12-31 23:58:30",
        "1970-01-01 00:00",
        "2024-03-10 02:30",
        "9999-12-30 00:00",
    )
    landing.deliver(
        events := make_events_at(
            *start_times, driver_id="a", pickup_lat=40.7, pickup_lon=-74.0
        )
    )
    await_termination(start(landing.stream(), table := database.table(spec)))
    assert_same_rows(table.read().drop("closed_on"), run_reference_sql(sql, events))


def test_shift_session_spans_batches_and_gap_of_exactly_one_hour(landing, database):
    table = database.table(windows.SHIFTS)
    for start_times in (
        ["2024-03-10 01:30"],
        ["2024-03-10 02:30"],
        ["2024-03-10 03:30:00.001", "2024-03-10 03:30:05"],
    ):
        landing.deliver(make_events_at(*start_times, driver_id="a", fare_usd=4.0))
        query = await_termination(windows.end_shifts(landing.stream(), table))
    assert_same_rows(
        table.read(),
        [("a", datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 2, 30), 2, 8.0)],
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_sliding_windows_are_emitted_once_and_evicted_from_state(landing, database):
    table = database.table(windows.CELL_DEMAND)
    for start_times in (
        ["2024-01-01 10:00"],
        ["2024-01-01 10:05:05"],
        ["2024-01-01 12:00"],
    ):
        landing.deliver(make_events_at(*start_times, pickup_lat=40.7, pickup_lon=-74.0))
        query = await_termination(windows.map_demand(landing.stream(), table))
    counts = [
        (row.window_start.strftime("%H:%M"), row.rides)
        for row in table.read().collect()
    ]
    assert sorted(counts) == [("09:50", 1), ("09:55", 2), ("10:00", 2), ("10:05", 1)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
