"""Tests that evaluate the models on held-out rides."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from farebox import schemas
from farebox.models import demand
from farebox.models.anomalies import AnomalyModel
from farebox.models.cancellations import CancellationModel
from farebox.models.fares import FareModel
from farebox.plans import models
from farebox.sources import dataset
from tests.support import assert_same_rows, data_dir, make_df

SCALE_FACTORS = ["sf0.01", "sf0.1"]


def filter_unseen_events(spark, dataset_dir: str, scored_df):
    """Return the scored events whose ride ID is not in the rides table, as a pandas DataFrame."""
    events_df = dataset.read(spark, dataset_dir, "ride_events").where(
        col("ride_id").isNotNull()
    )
    unseen_df = events_df.join(
        dataset.read(spark, dataset_dir, "rides"), "ride_id", "left_anti"
    )
    return scored_df.join(unseen_df, "arrival_no", "left_semi").toPandas()


def area_under_curve(scores, is_positive) -> float:
    ranks = scores.rank()
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_fare_model_beats_flat_rate_baseline(spark, scale):
    quotes = filter_unseen_events(
        spark, data_dir(scale), models.fare_model(spark, data_dir(scale))
    ).query("3 <= fare_usd <= 400")
    baseline_fare = np.maximum(3, 2.5 * quotes.distance_km)
    assert (quotes.predicted_fare - quotes.fare_usd).abs().mean() <= 0.75 * (
        baseline_fare - quotes.fare_usd
    ).abs().mean()


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_risk_scores_rank_cancellations_and_are_calibrated(spark, scale):
    predictions = filter_unseen_events(
        spark, data_dir(scale), models.cancellation_model(spark, data_dir(scale))
    )
    predictions = predictions[predictions.status.isin(["cancelled", "completed"])]
    is_cancelled = predictions.status == "cancelled"
    assert area_under_curve(predictions.risk, is_cancelled) >= 0.68
    assert ((predictions.risk - is_cancelled) ** 2).mean() < is_cancelled.var(ddof=0)


@pytest.mark.parametrize("history", ["odd_dataset", "empty_dataset"])
def test_every_valid_event_is_scored_without_target_leakage(
    spark, request, odd_dataset, history
):
    rides_df = dataset.read(spark, request.getfixturevalue(history), "rides")
    events_df = dataset.read(spark, odd_dataset, "ride_events")
    relabelled_df = events_df.withColumns(
        {"status": lit("cancelled"), "fare_usd": lit(399.0)}
    )
    valid_count = events_df.where(
        "started_at IS NOT NULL AND distance_km BETWEEN 0 AND 100"
    ).count()
    for predict, prediction_col, bounds in (
        (FareModel.train(rides_df).quote, "predicted_fare", (3, 1000)),
        (CancellationModel.train(rides_df).score, "risk", (0, 1)),
    ):
        predictions_df = predict(events_df).select("arrival_no", prediction_col)
        assert (
            predictions_df.where(col(prediction_col).between(*bounds)).count()
            == predictions_df.count()
            == valid_count
        )
        assert_same_rows(
            predict(relabelled_df).select("arrival_no", prediction_col), predictions_df
        )


@pytest.mark.parametrize("scale", SCALE_FACTORS)
def test_forecast_beats_seasonal_naive_baseline(spark, scale):
    rides_df = dataset.read(spark, data_dir(scale), "rides")
    shifted_hour = expr(
        "cast(day + 7 AS timestamp_ntz) + hour_of_day * INTERVAL 1 HOUR"
    ).alias("hour")
    last_week_df = demand.hourly_pickups(rides_df).select(
        "district_lat", "district_lon", shifted_hour, "pickups"
    )
    results = (
        demand.backtest(rides_df)
        .join(last_week_df, last_week_df.columns[:3], "left")
        .fillna(0)
        .toPandas()
    )
    assert set(results.groupby(["district_lat", "district_lon"]).size()) == {168}
    assert (
        np.sqrt(
            ((results.forecast - results.actual) ** 2).mean()
            / ((results.pickups - results.actual) ** 2).mean()
        )
        <= 0.9
    )


def test_forecast_ignores_outliers_and_target_week_data(spark):
    week_start = date(2024, 3, 4)
    daily_counts = {week_start - timedelta(days): 10 for days in range(1, 22)} | {
        week_start - timedelta(7): 500,
        week_start: 9999,
    }
    pickups = [(407, -740, day, 8, count) for day, count in daily_counts.items()] + [
        (408, -740, week_start, 8, 1)
    ]
    schema = (
        "district_lat int, district_lon int, day date, hour_of_day int, pickups long"
    )
    forecast = demand.forecast_week(
        spark.createDataFrame(pickups, schema), week_start
    ).collect()
    assert len(forecast) == 168
    assert {(row.hour_of_day == 8, row.forecast) for row in forecast} == {
        (True, 10.0),
        (False, 0.0),
    }


def test_injected_anomalies_rank_near_top_with_expected_reasons(spark):
    dataset_dir = data_dir("sf0.1")
    events_df = dataset.read(spark, dataset_dir, "ride_events")
    normal_df = events_df.where(
        "driver_id = 'driver_001' AND distance_km BETWEEN 3 AND 6 AND fare_usd BETWEEN 7 AND 15"
    )
    template = normal_df.orderBy("arrival_no").first().asDict()
    distance_km = template["distance_km"]
    fare = template["fare_usd"]
    overrides = {
        "fare": {"fare_usd": 17 * fare},
        "distance": {"distance_km": distance_km / 5, "fare_usd": 3.0},
        "time": {"started_at": None},
    }
    anomalies = [
        {**template, **overrides[reason], "arrival_no": -n, "ride_id": reason}
        for n, reason in enumerate(overrides, 1)
    ]
    model = AnomalyModel.train(
        dataset.read(spark, dataset_dir, "rides").where("started_at IS NOT NULL")
    )
    ranked = model.rank(
        events_df.unionByName(make_df(spark, anomalies, schemas.RIDE_EVENT))
    ).toPandas()

    assert sorted(ranked.position) == list(
        range(1, events_df.count() + len(overrides) + 1)
    )
    assert ranked.sort_values("position").score.is_monotonic_decreasing
    injected = ranked[ranked.arrival_no < 0]
    assert list(injected.main_reason) == list(injected.ride_id)
    assert injected.position.max() <= 0.05 * len(ranked)
