"""Predict a ride's cancellation probability from its distance, hour of day and driver."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, hour, lit, log1p, rint

from farebox.domain import CANCELLED, COMPLETED
from farebox.functions.basics import all_not_null
from farebox.models.features import HOURS, Features, is_valid_ride
from farebox.operators.skew import lookup
from farebox.session import materialize, create_small_df

# Prior precision (inverse variance) of the hour and driver effects. Higher values shrink them more toward zero.
_HOUR_PRECISION = 4
_DRIVER_PRECISION = 3


def _context_columns() -> list[Column]:
    return [hour("started_at").alias("hour"), rint("distance_km").alias("km")]


def _build_features() -> Features:
    return Features([col("km") / 10, log1p("km")], [(col("hour"), HOURS)])


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class CancellationModel:
    """A logistic regression on distance and hour, plus a table of per-driver log-odds offsets.

    The number of drivers grows with the data, so their offsets are stored as rows rather than coefficients.
    """

    INPUTS = ("driver_id", "distance_km", "started_at")

    regression: LogisticRegressionModel
    drivers: DataFrame

    @classmethod
    def train(cls, rides: DataFrame) -> "CancellationModel":
        counts = materialize(
            rides.where(is_valid_ride() & col("status").isin(CANCELLED, COMPLETED))
            .groupBy(
                "driver_id",
                *_context_columns(),
                (col("status") == CANCELLED).cast("double").alias("label"),
            )
            .agg(count("*").alias("rides"))
        )
        # Add one pseudo-observation per class so the model can be fitted even on empty input.
        prior = create_small_df(
            rides.sparkSession, [(0.0, 1), (1.0, 1)], "label double, rides bigint"
        )
        pooled = counts.groupBy("hour", "km", "label").agg(
            F.sum("rides").alias("rides")
        )
        estimator = LogisticRegression(standardization=False, tol=1e-5)
        regression = _build_features().fit(
            estimator,
            pooled.unionByName(prior, allowMissingColumns=True),
            _HOUR_PRECISION,
        )

        # Estimate each driver's offset independently with a single Newton step from zero.
        probability = col("chance")
        ride_count = col("rides")
        gradient = F.sum(ride_count * (col("label") - probability))
        fisher_information = F.sum(ride_count * probability * (1 - probability))
        driver_offsets = (
            counts.where(all_not_null("driver_id"))
            .withColumn("chance", _sigmoid(_build_features().weighted_sum(regression)))
            .groupBy("driver_id")
            .agg(
                (gradient / (fisher_information + _DRIVER_PRECISION)).alias(
                    "driver_offset"
                )
            )
        )
        return cls(regression, driver_offsets)

    def save(self, path: str) -> None:
        self.regression.save(f"{path}/regression")
        self.drivers.write.parquet(f"{path}/drivers")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CancellationModel":
        return cls(
            LogisticRegressionModel.load(f"{path}/regression"),
            spark.read.parquet(f"{path}/drivers"),
        )

    def score(self, events: DataFrame) -> DataFrame:
        """Return the valid events with their cancellation ``risk``. Unknown drivers get an offset of zero."""
        joined_df = lookup(events.where(is_valid_ride()), self.drivers, ["driver_id"])
        risk = _sigmoid(
            _build_features().weighted_sum(self.regression)
            + coalesce("driver_offset", lit(0.0))
        )
        return joined_df.select("*", *_context_columns()).select(
            *events.columns, risk.alias("risk")
        )
