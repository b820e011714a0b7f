"""Plans that train models on the stored rides. Models that score events are saved and reloaded before scoring."""

from pyspark.sql import DataFrame, SparkSession

from farebox.models import demand, hotspots
from farebox.models.anomalies import AnomalyModel
from farebox.models.cancellations import CancellationModel
from farebox.models.fares import FareModel
from farebox.session import new_scratch_dir
from farebox.sources import dataset


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual fare for each event."""
    model_path = new_scratch_dir(spark, "fare_model")
    FareModel.train(dataset.read(spark, data_dir, "rides")).save(model_path)
    predictions_df = FareModel.load(model_path).quote(
        dataset.read(spark, data_dir, "ride_events")
    )
    return predictions_df.select(
        "arrival_no", "distance_km", "fare_usd", "predicted_fare"
    )


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted cancellation risk and actual status for each event."""
    model_path = new_scratch_dir(spark, "cancellation_model")
    CancellationModel.train(dataset.read(spark, data_dir, "rides")).save(model_path)
    events_df = dataset.read(spark, data_dir, "ride_events").select(
        "arrival_no", "status", *CancellationModel.INPUTS
    )
    return (
        CancellationModel.load(spark, model_path)
        .score(events_df)
        .select("arrival_no", "status", "risk")
    )


def ride_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the events by anomaly score, with the reasons for each score."""
    model_path = new_scratch_dir(spark, "anomaly_model")
    AnomalyModel.train(dataset.read(spark, data_dir, "rides")).save(model_path)
    return AnomalyModel.load(spark, model_path).rank(
        dataset.read(spark, data_dir, "ride_events")
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly pickups per district for the last week of data."""
    return demand.backtest(dataset.read(spark, data_dir, "rides"))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nine pickup hotspots where drivers can wait for rides."""
    return hotspots.pickup_hotspots(dataset.read(spark, data_dir, "rides"))
