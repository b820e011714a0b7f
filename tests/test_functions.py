import math
import uuid
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit, unix_seconds

from farebox.domain import LATITUDE_BOUNDS, LONGITUDE_BOUNDS, STATUS_WEIGHTS
from farebox.functions import clock, draws, geo, labels, tariff
from farebox.functions.basics import safe_lit, null_safe_isin, matches_fully
from farebox.session import settings


def value(spark, expression):
    return spark.range(1).select(expression).first()[0]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_arithmetic_ignores_session_time_zone(spark, zone):
    new_york_dst_gap_ts = clock.timestamp_literal(
        datetime(2024, 3, 10, 2, 30, 45, 678_901)
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        row = (
            spark.range(1)
            .select(
                *(
                    clock.time_bucket(new_york_dst_gap_ts, unit)
                    for unit in (*clock.CLOCK_UNITS, *clock.CALENDAR_UNITS)
                ),
                clock.format_to_second(new_york_dst_gap_ts),
                clock.format_to_minute(new_york_dst_gap_ts),
                unix_seconds(clock.to_instant(new_york_dst_gap_ts)),
                clock.from_instant(clock.to_instant(new_york_dst_gap_ts)),
            )
            .first()
        )
    assert tuple(row) == (
        datetime(2024, 3, 10, 2, 30, 45, 678_000),
        datetime(2024, 3, 10, 2, 30, 45),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2),
        date(2024, 3, 10),
        date(2024, 3, 4),
        date(2024, 3, 1),
        date(2024, 1, 1),
        date(2024, 1, 1),
        "2024-03-10 02:30:45",
        "2024-03-10 02:30",
        int(datetime(2024, 3, 10, 2, 30, 45, tzinfo=UTC).timestamp()),
        datetime(2024, 3, 10, 2, 30, 45, 678_901),
    )


def test_time_bucket_floors_pre_epoch_timestamps(spark):
    pre_epoch_ts = clock.timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 999_999))
    assert value(spark, clock.time_bucket(pre_epoch_ts, "minute")) == datetime(
        1969, 12, 31, 23, 59
    )


def test_rejects_unknown_units_and_timezone_aware_datetimes():
    with pytest.raises(ValueError, match="fortnight"):
        clock.time_bucket("started_at", "fortnight")
    with pytest.raises(ValueError, match="zone-free"):
        clock.timestamp_literal(datetime(2024, 1, 1, tzinfo=UTC))


def test_null_safe_isin_handles_null_and_min_date(spark):
    null_date = lit(None).cast("date")
    assert value(spark, null_safe_isin(null_date, [None])) is True
    assert value(spark, null_safe_isin(null_date, [date.min])) is False
    assert value(spark, null_safe_isin(safe_lit(date.min), [date.min, None])) is True
    assert value(spark, null_safe_isin(safe_lit(date.min), [])) is False


def test_matches_fully_rejects_trailing_newline(spark):
    assert value(spark, matches_fully(lit("abc\n"), "abc|x")) is False


def test_distance_is_planar_with_same_scale_on_both_axes(spark):
    origin = geo.Point(lit(40.0), lit(-74.0))
    assert value(
        spark, origin.km_to(geo.Point(lit(40.3), lit(-73.6)))
    ) == pytest.approx(55.5)


@pytest.mark.parametrize(
    "km, rate, fare",
    [
        (10.0, 2.3456, 23.46),
        (0.5, 3.2, 3.0),
        (5.0, -2.0, 3.0),
        (None, 2.0, None),
        (5.0, None, None),
    ],
)
def test_billed_fare_applies_minimum_and_propagates_nulls(spark, km, rate, fare):
    assert (
        value(
            spark, tariff.billed_fare(lit(km).cast("double"), lit(rate).cast("double"))
        )
        == fare
    )


@pytest.mark.parametrize(
    "number, label", [(7, "driver_007"), (12345, "driver_12345"), (None, None)]
)
def test_padded_id_does_not_truncate(spark, number, label):
    assert (
        value(spark, labels.padded_id(lit(number).cast("long"), "driver_", 3)) == label
    )


def test_surrogate_ids_are_distinct_version_4_uuids(spark):
    ids = [
        row[0]
        for row in spark.range(-500, 500)
        .select(labels.surrogate_id("id", "trip"))
        .collect()
    ]
    assert len(set(ids)) == 1000
    assert all(
        uuid.UUID(id_str).version == 4 and str(uuid.UUID(id_str)) == id_str
        for id_str in ids
    )


def collect_draws(keys_df, seed=draws.DEFAULT_SEED):
    category = draws.weighted_choice(
        draws.random_hash("id", "category", seed), STATUS_WEIGHTS
    )
    return {
        row[0]: row[1:]
        for row in keys_df.select(
            "id", *draws.point_in_box("id", seed), category
        ).collect()
    }


def test_draws_depend_only_on_key_and_seed(spark):
    draws_by_key = collect_draws(spark.range(200))
    assert (
        collect_draws(spark.range(50, 100).repartition(7)).items()
        <= draws_by_key.items()
    )
    assert collect_draws(spark.range(200), seed=1) != draws_by_key


def get_quarter_index(degrees: float, bounds: tuple[float, float]) -> int:
    return min(3, math.floor(4 * (degrees - bounds[0]) / (bounds[1] - bounds[0])))


def test_draws_are_uniform_across_similar_keys(spark):
    draws_by_key = collect_draws(spark.range(40_000))
    assert len({draw[:2] for draw in draws_by_key.values()}) == len(draws_by_key)
    for last_digit in range(10):
        sample = [draw for key, draw in draws_by_key.items() if key % 10 == last_digit]
        n = len(sample)
        assert all(
            lat == round(lat, 6) and lon == round(lon, 6) for lat, lon, _ in sample
        )
        cell_counts = Counter(
            (
                get_quarter_index(lat, LATITUDE_BOUNDS),
                get_quarter_index(lon, LONGITUDE_BOUNDS),
            )
            for lat, lon, _ in sample
        )
        assert set(cell_counts) == {
            (row, column) for row in range(4) for column in range(4)
        }
        assert all(
            abs(count - n / 16) <= 1.25 * math.sqrt(n) for count in cell_counts.values()
        )
        category_counts = Counter(draw[2] for draw in sample)
        for status, weight in STATUS_WEIGHTS.items():
            assert abs(category_counts[status] - n * weight / 20) <= 2.5 * math.sqrt(n)


def test_weighted_choice_never_selects_zero_weight_category(spark):
    choices_df = spark.range(100).select(
        draws.weighted_choice(draws.random_hash("id", "x"), {"never": 0, "always": 2})
    )
    assert {row[0] for row in choices_df.collect()} == {"always"}
