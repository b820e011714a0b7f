"""Test the distributed algorithms against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from farebox.domain import LATITUDE_BOUNDS, LONGITUDE_BOUNDS
from farebox.models.hotspots import pickup_hotspots
from farebox.operators import maps, ordering, pooling, regulars, sketches, skew
from farebox.operators.quantiles import compute_exact_quantiles
from farebox.plans import get_all_plans, get_reference_sql
from farebox.session import settings
from tests import odd_data
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_df,
    get_executed_plan,
    ride,
)

EDGE_CASE_RIDES = odd_data.with_event_dates(odd_data.rides(500, seed=31))


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small test inputs still span multiple partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def is_in_bounding_box(row: dict, endpoint: str) -> bool:
    lat = row[f"{endpoint}_lat"]
    lon = row[f"{endpoint}_lon"]
    return (
        None not in (lat, lon)
        and LATITUDE_BOUNDS[0] <= lat <= LATITUDE_BOUNDS[1]
        and LONGITUDE_BOUNDS[0] <= lon <= LONGITUDE_BOUNDS[1]
    )


def test_row_position_is_global_across_partitions_with_ties(spark, many_tasks):
    df = spark.range(3000).select(
        "id", when(col("id") % 3 > 0, col("id") % 50).alias("score")
    )
    numbered_df = ordering.with_row_position(df, [desc_nulls_last("score"), asc("id")])
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.score is None, -(row.score or 0), row.id)
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        numbered_df,
        [(position, *row) for position, row in enumerate(sorted_rows, start=1)],
    )


def test_preceding_max_propagates_across_partitions(spark, many_tasks):
    rng = random.Random(3)
    values = [
        rng.randrange(-500, 0) + (900 if n == 700 else n // 4) for n in range(2000)
    ]
    df = spark.createDataFrame(
        [(n * n, value) for n, value in enumerate(values)], "arrival long, value long"
    )
    expected = [
        (n * n, value, preceding_max)
        for n, (value, preceding_max) in enumerate(
            zip(values, [None, *accumulate(values, max)])
        )
    ]
    assert_same_rows(
        ordering.with_preceding_max(df, "arrival", "value", "best"), expected
    )


def test_lookup_broadcasts_small_tables_and_otherwise_salts_hot_keys(
    spark, many_tasks, monkeypatch
):
    join_key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id") % 100)
    df = spark.range(4000).select(join_key.alias("key"), "id")
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    for note_length, is_broadcast in ((1, True), (1000, False)):
        lookup_df = df.groupBy("key").agg(
            F.count("*").alias("size"), repeat(lit("x"), note_length).alias("note")
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            joined_df = skew.lookup(df, lookup_df, ["key"])
            assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast
            assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
            if not is_broadcast:
                partition_sizes = Counter(
                    row[0]
                    for row in joined_df.select(spark_partition_id(), "size").collect()
                )
                assert max(partition_sizes.values()) < 4000 / 3


def test_salted_lookup_preserves_columns_of_any_name_and_type(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    extra_columns = [
        "7 AS _SALT",
        "8 AS `a.b`",
        "array(named_struct('tags', map('k', id))) AS nested",
    ]
    df = spark.range(3).selectExpr(
        "id AS key", *extra_columns, "parse_json('1') AS loose"
    )
    joined_df = skew.lookup(
        df, spark.range(2).selectExpr("id AS key", "9 AS _salt_"), ["key"]
    )
    assert joined_df.columns == [*df.columns, "_salt_"]
    actual = sorted(
        (row.key, row[1], row[2], row.nested[0].tags, row[-1])
        for row in joined_df.collect()
    )
    assert actual == [
        (0, 7, 8, {"k": 0}, 9),
        (1, 7, 8, {"k": 1}, 9),
        (2, 7, 8, {"k": 2}, None),
    ]


@pytest.mark.parametrize(
    "name", ["dedupe_rides", "shareable_rides", "stream_double_bookings"]
)
def test_plans_match_reference_sql_with_lookup_broadcast_disabled(
    spark, odd_dataset, monkeypatch, name
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    plan = get_all_plans()[name]
    assert_matches_sql(
        plan(spark, odd_dataset), connect_duckdb(odd_dataset), get_reference_sql(plan)
    )


def test_driver_repositioning_pairs_trips_across_partition_boundaries(
    spark, odd_dataset, many_tasks
):
    plan = get_all_plans()["driver_repositioning"]
    with settings(spark, {"spark.sql.shuffle.partitions": 37}):
        assert_matches_sql(
            plan(spark, odd_dataset),
            connect_duckdb(odd_dataset),
            get_reference_sql(plan),
        )


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(5)
    groups = {
        size: [
            rng.choice([3.0, -0.0, 0.0, 0.5, rng.uniform(-9, 40)]) for _ in range(size)
        ]
        for size in (1, 2, 3, 10, 11, 999)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.9, "greatest": 1.0}
    assert_same_rows(
        compute_exact_quantiles(
            spark.createDataFrame(rows, "size int, value double"),
            ["size"],
            "value",
            probabilities,
        ),
        [
            (size, *np.quantile(values, list(probabilities.values())).tolist())
            for size, values in groups.items()
        ],
    )


def reference_groups(rides: list[dict]) -> list[tuple]:
    ride_ids_by_edge = defaultdict(set)
    for row in rides:
        if None not in (
            row.get("driver_id"),
            row.get("passenger_id"),
            row.get("ride_id"),
        ):
            ride_ids_by_edge[
                ("driver", row["driver_id"]), ("passenger", row["passenger_id"])
            ].add(row["ride_id"])
    component_by_node = {}
    for edge in (
        edge for edge, ride_ids in ride_ids_by_edge.items() if len(ride_ids) >= 3
    ):
        merged = set().union(*(component_by_node.get(node, {node}) for node in edge))
        component_by_node.update(dict.fromkeys(merged, merged))
    rows = []
    for node, component in component_by_node.items():
        drivers = [member_id for kind, member_id in component if kind == "driver"]
        rows.append(
            (
                *node,
                min(drivers, key=str.encode),
                len(drivers),
                len(component) - len(drivers),
            )
        )
    return rows


def test_rider_groups_match_connected_components_on_long_chains(spark):
    driver_ids = [
        f"d{number:03d}" for number in random.Random(8).sample(range(120), 120)
    ]
    edges = [
        (driver_id, f"between {n + step}")
        for n, driver_id in enumerate(driver_ids)
        for step in (0, 1)
        if n % 90 != 89
    ]
    edges += [("hub", f"regular {n}") for n in range(50)] + [
        ("same", "same"),
        ("\U0001f600", "x"),
        ("\uffff", "x"),
    ]
    rides = [
        ride(driver_id=edge[0], passenger_id=edge[1], ride_id=ride_id)
        for edge in edges
        for ride_id in "abc"
    ]
    rides += [
        ride(driver_id="hub", passenger_id="same", ride_id=ride_id)
        for ride_id in ("1", "1", "2", None)
    ] + EDGE_CASE_RIDES
    assert_same_rows(
        regulars.find_rider_groups(make_df(spark, rides)), reference_groups(rides)
    )


def test_component_roots_converges_to_single_root_on_long_chain(spark):
    length = 20_000
    edges_df = spark.range(length).selectExpr("id + 1 AS node", "id AS parent")
    roots = regulars.component_roots(edges_df).collect()
    assert sorted(map(tuple, roots)) == [(node, 0) for node in range(1, length + 1)]


def test_flow_pagerank_matches_exact_solution(spark):
    rng = random.Random(13)
    locations = [
        (rng.uniform(*LATITUDE_BOUNDS), rng.uniform(*LONGITUDE_BOUNDS))
        for _ in range(40)
    ]
    routes = [
        (rng.choice(locations[:25]), rng.choice(locations[10:32])) for _ in range(150)
    ]
    routes += [
        (locations[35], locations[36]),
        (locations[36], locations[35]),
        (locations[0], locations[35]),
        (locations[37], locations[37]),
    ]
    rides = [
        ride(pickup_lat=a[0], pickup_lon=a[1], dropoff_lat=b[0], dropoff_lon=b[1])
        for a, b in routes
    ] + EDGE_CASE_RIDES

    edges = [
        [
            (
                math.floor(row[f"{endpoint}_lat"] * 100),
                math.floor(row[f"{endpoint}_lon"] * 100),
            )
            for endpoint in ("pickup", "dropoff")
        ]
        for row in rides
        if is_in_bounding_box(row, "pickup") and is_in_bounding_box(row, "dropoff")
    ]
    cells = sorted({cell for edge in edges for cell in edge})
    transitions = np.zeros((len(cells), len(cells)))
    for origin, destination in edges:
        transitions[cells.index(destination), cells.index(origin)] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    teleport = np.full(len(cells), 0.15 / len(cells))
    expected_scores = np.linalg.solve(
        np.eye(len(cells)) - 0.85 * transitions / transitions.sum(axis=0), teleport
    )

    scores = {
        (row.cell_lat, row.cell_lon): row.score
        for row in maps.compute_flow_pagerank(make_df(spark, rides)).collect()
    }
    assert scores == pytest.approx(dict(zip(cells, expected_scores)), rel=5e-4)
    assert sum(scores.values()) == pytest.approx(1)


def test_hotspots_match_reference_kmeans(spark):
    rng = random.Random(17)
    rides = [
        ride(pickup_lat=rng.gauss(40.6, 0.06), pickup_lon=rng.gauss(-74.1, 0.1))
        for _ in range(400)
    ]
    rides += EDGE_CASE_RIDES
    points = np.array(
        [
            (row["pickup_lat"], row["pickup_lon"])
            for row in rides
            if is_in_bounding_box(row, "pickup")
        ]
    )
    centroids = np.array(
        [
            (40.477 + 0.44 * (n // 3 + 0.5) / 3, -74.259 + 0.559 * (n % 3 + 0.5) / 3)
            for n in range(9)
        ]
    )
    for _ in range(10):
        assignments = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for n in set(assignments):
            centroids[n] = points[assignments == n].mean(axis=0)
    expected = [
        (n, *centroids[n].tolist(), int((assignments == n).sum())) for n in range(9)
    ]
    assert_same_rows(pickup_hotspots(make_df(spark, rides)), expected)


@pytest.mark.parametrize(
    "spread, fleet_share, trips_per_shard",
    [(0.02, 0, 10_000), (0.006, 0.98, 2)],
    ids=["many passengers", "one fleet"],
)
def test_shareable_rides_match_brute_force(spark, spread, fleet_share, trips_per_shard):
    rng = random.Random(19)
    rides = [
        ride(
            passenger_id=(
                "fleet" if rng.random() < fleet_share else str(rng.randrange(50))
            ),
            started_at=datetime(2024, 3, 9, 23, 50)
            + timedelta(seconds=20 * rng.randrange(60)),
            distance_km=rng.choice([None, 1.5, 7.25]),
            **{
                f"{endpoint}_lat": 40.7 + rng.uniform(0, spread)
                for endpoint in ("pickup", "dropoff")
            },
            **{
                f"{endpoint}_lon": -74 + rng.uniform(0, spread)
                for endpoint in ("pickup", "dropoff")
            },
        )
        for _ in range(700)
    ]
    rides += rides[:50]

    def is_nearby(left: dict, right: dict, endpoint: str) -> bool:
        return (
            111
            * math.hypot(
                left[f"{endpoint}_lat"] - right[f"{endpoint}_lat"],
                left[f"{endpoint}_lon"] - right[f"{endpoint}_lon"],
            )
            <= 0.5
        )

    daily_totals = defaultdict(lambda: [0, 0, 0.0])
    for row in rides:
        is_shareable = any(
            row["passenger_id"] != candidate["passenger_id"]
            and abs(row["started_at"] - candidate["started_at"])
            <= timedelta(seconds=120)
            and is_nearby(row, candidate, "pickup")
            and is_nearby(row, candidate, "dropoff")
            for candidate in rides
        )
        totals = daily_totals[row["event_date"]]
        totals[:] = (
            totals[0] + 1,
            totals[1] + is_shareable,
            totals[2] + is_shareable * (row["distance_km"] or 0),
        )
    assert all(
        0 < shareable_count < ride_count
        for ride_count, shareable_count, _ in daily_totals.values()
    )
    result_df = pooling.shareable_rides(
        make_df(spark, rides), trips_per_shard=trips_per_shard
    )
    assert_same_rows(
        result_df, [(day, *totals) for day, totals in daily_totals.items()]
    )


def test_nearby_cell_search_shuffles_cells_once(spark, monkeypatch):
    plans = []
    original_search = pooling._search_nearby_cells

    def search_spy(*args):
        plans.append(get_executed_plan(result_df := original_search(*args)))
        return result_df

    monkeypatch.setattr(pooling, "_search_nearby_cells", search_spy)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        pooling.shareable_rides(make_df(spark, EDGE_CASE_RIDES))
    assert plans[0].count("Scan ExistingRDD") == 1 and "Join" not in plans[0]


@pytest.mark.parametrize(
    "limit, shuffled_first", [(skew.BROADCAST_BYTES, False), (-1, True)]
)
def test_trips_are_filtered_before_shuffle_unless_lookup_is_salted(
    spark, monkeypatch, limit, shuffled_first
):
    plans = []

    def lookup_spy(df, *args):
        plans.append(get_executed_plan(df))
        return skew.lookup(df, *args)

    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(pooling, "lookup", lookup_spy)
    pooling.shareable_rides(make_df(spark, EDGE_CASE_RIDES))
    assert ["Exchange" in plan for plan in plans] == [shuffled_first]


def test_shareable_rides_match_across_block_boundaries_in_all_directions(spark):
    block_width = pooling._BLOCK_CELLS * 0.5 / 111 / math.sqrt(2) / pooling._SLACK
    corner = {
        f"{endpoint}_{axis}": degrees
        for endpoint in ("pickup", "dropoff")
        for axis, degrees in (("lat", 40.7), ("lon", -74))
    }
    corner = {
        name: round(degrees / block_width) * block_width
        for name, degrees in corner.items()
    }
    time_boundary = datetime(2024, 3, 7, 11, 40)
    rides, expected = [], []
    for n, signs in enumerate(product((-1, 1), repeat=4)):
        for side, passenger_id in ((-1, "a"), (1, "b")):
            coordinates = {
                name: degrees + side * sign * 0.00159
                for (name, degrees), sign in zip(corner.items(), signs)
            }
            started_at = time_boundary + timedelta(days=7 * n, minutes=side)
            rides.append(
                ride(
                    passenger_id=passenger_id,
                    started_at=started_at,
                    distance_km=2.0,
                    **coordinates,
                )
            )
        expected.append((started_at.date(), 2, 2, 4.0))
    assert_same_rows(pooling.shareable_rides(make_df(spark, rides)), expected)


def test_shareable_rides_do_not_match_duplicates_or_incomplete_rides(spark):
    started_at = datetime(2024, 3, 9, 12)
    route = {
        "pickup_lat": 40.7,
        "pickup_lon": -74.0,
        "dropoff_lat": 40.8,
        "dropoff_lon": -73.9,
    }
    unmatched_ride = ride(
        passenger_id="a", started_at=started_at, distance_km=2.0, **route
    )
    incomplete_rides = [
        unmatched_ride | {"passenger_id": "b", name: None}
        for name in ("passenger_id", "started_at", *route)
    ]
    later_ride = unmatched_ride | {
        "started_at": started_at + timedelta(hours=1),
        "event_date": None,
        "distance_km": None,
    }
    null_date_rides = [
        later_ride,
        later_ride,
        later_ride | {"passenger_id": "", "pickup_lat": 40.704},
    ]
    result_df = pooling.shareable_rides(
        make_df(
            spark, [unmatched_ride, unmatched_ride, *incomplete_rides, *null_date_rides]
        )
    )
    assert_same_rows(result_df, [(started_at.date(), 2, 0, 0.0), (None, 3, 3, 0.0)])
    assert pooling.shareable_rides(make_df(spark, incomplete_rides)).count() == 0


def test_distinct_rider_estimates_are_within_tolerance(spark):
    start_date = date(2024, 3, 1)
    riders_by_offset = {
        0: range(30_000),
        1: range(20_000, 40_000),
        5: range(5),
        7: range(0),
        20: range(0),
    }
    riders_by_date = {
        start_date + timedelta(offset): {str(n) for n in ids}
        for offset, ids in riders_by_offset.items()
    }
    riders_by_date[start_date + timedelta(7)].add("")
    rides = [
        {"event_date": day, "passenger_id": passenger_id}
        for day, ids in riders_by_date.items()
        for passenger_id in [*ids, *ids, None]
    ]
    summaries_df = sketches.build_rider_summaries(
        make_df(spark, [*rides, {"passenger_id": "undated"}])
    )

    estimates = sketches.estimate_active_riders(summaries_df).collect()
    assert {row.event_date for row in estimates} == set(riders_by_date)
    for day, ride_count, daily_estimate, weekly_estimate in estimates:
        weekly_riders = set().union(
            *(
                ids
                for other_day, ids in riders_by_date.items()
                if 0 <= (day - other_day).days < 7
            )
        )
        assert ride_count == 2 * len(riders_by_date[day]) + 1
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(riders_by_date[day]), len(weekly_riders)), rel=0.03
        )
    two_day_estimate = sketches.estimate_riders_between(
        summaries_df, start_date, start_date + timedelta(1)
    ).first()
    assert two_day_estimate.passengers == pytest.approx(40_000, rel=0.03)
    assert tuple(
        sketches.estimate_riders_between(
            summaries_df, date(2000, 1, 1), date(2000, 1, 2)
        ).first()
    ) == (0, 0)


def test_fare_quantile_estimates_are_within_rank_error_bound(spark):
    rng = random.Random(23)
    rides = [
        ride(status="many", fare_usd=round(rng.lognormvariate(3, 1), 2))
        for _ in range(60_000)
    ] + EDGE_CASE_RIDES
    fares_by_status = defaultdict(list)
    for row in rides:
        if row["fare_usd"] is not None:
            fares_by_status[row["status"]].append(row["fare_usd"])
    quantiles = sketches.estimate_fare_quantiles(
        make_df(spark, rides).repartition(13)
    ).collect()
    assert len(quantiles) == 6 * len(fares_by_status)
    for status, percentile, count, fare in quantiles:
        ranks = [
            rank
            for rank, value in enumerate(sorted(fares_by_status[status]), start=1)
            if value == fare
        ]
        assert count == len(fares_by_status[status])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.001 * count + 1
        )


def test_frequent_passengers_finds_heavy_hitters_in_long_tailed_data(spark):
    ride_counts = {
        "fleet": 60_000,
        "": 700,
        "just in": 600,
        "just out": 399,
        **{f"rare {n}": 1 for n in range(138_301)},
    }
    passenger_ids = [
        passenger_id
        for passenger_id, count in ride_counts.items()
        for _ in range(count)
    ] + [None] * 5000
    random.Random(29).shuffle(passenger_ids)
    rides_df = make_df(
        spark, [{"passenger_id": passenger_id} for passenger_id in passenger_ids]
    ).repartition(5)
    heavy_hitters = sketches.find_frequent_passengers(rides_df).collect()
    assert {row.passenger_id for row in heavy_hitters} == {"fleet", "", "just in"}
    assert all(
        row.total_rides == 200_000
        and abs(row.rides - ride_counts[row.passenger_id]) <= 100
        for row in heavy_hitters
    )
