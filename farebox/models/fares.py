"""Fare prediction. The fare per kilometre is learned from the hour of day and the pickup location."""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, floor, hour, try_divide, when

from farebox.domain import LATITUDE_BOUNDS, LONGITUDE_BOUNDS, MINIMUM_FARE, RATES_PER_KM
from farebox.functions.geo import (
    CELLS_PER_DEGREE,
    DISTRICTS_PER_DEGREE,
    grid_range,
    point_from_columns,
)
from farebox.functions.tariff import metered_fare
from farebox.models.features import HOURS, Features, is_valid_ride
from farebox.session import create_small_df

MAX_VALID_FARE = 400

# Rates outside the tariff range by more than this factor come from unit or data entry errors.
_RATE_TOLERANCE = 1.25

# Regularization strength: each effect is shrunk toward zero as if it had this many extra rides at the baseline rate.
_PRIOR_RIDES = 2


def _context_columns() -> list[Column]:
    """Return the rate predictors: ``hour`` and the pickup grid cell, which is null outside the service area."""
    pickup = point_from_columns("pickup")
    lat, lon = (when(pickup.in_service_box(), index) for index in pickup.cell())
    return [
        hour("started_at").alias("hour"),
        lat.alias("cell_lat"),
        lon.alias("cell_lon"),
    ]


def _build_features() -> Features:
    """Build the features: a categorical hour and, per axis, a centred coordinate and a categorical district index."""
    numeric, categorical = [], []
    for name, bounds in (("cell_lat", LATITUDE_BOUNDS), ("cell_lon", LONGITUDE_BOUNDS)):
        position = col(name) / (CELLS_PER_DEGREE / DISTRICTS_PER_DEGREE)
        midpoint = sum(bounds) / 2 * DISTRICTS_PER_DEGREE
        numeric.append(position - midpoint)
        categorical.append((floor(position), grid_range(bounds, DISTRICTS_PER_DEGREE)))
    return Features(numeric, [(col("hour"), HOURS), *categorical])


@dataclass(frozen=True)
class FareModel:
    regression: LinearRegressionModel

    @classmethod
    def train(cls, rides: DataFrame) -> "FareModel":
        """Aggregate rides to a mean rate per hour and cell in one scan, then fit a ridge regression to the means."""
        min_rate, max_rate = RATES_PER_KM
        rate = try_divide("fare_usd", "distance_km")
        has_valid_rate = (
            is_valid_ride()
            & col("fare_usd").between(MINIMUM_FARE, MAX_VALID_FARE)
            # On shorter rides the minimum fare can mask the per-kilometre rate.
            & (col("distance_km") >= MINIMUM_FARE / min_rate)
            & rate.between(min_rate / _RATE_TOLERANCE, max_rate * _RATE_TOLERANCE)
        )
        means = (
            rides.where(has_valid_rate)
            .groupBy(*_context_columns())
            .agg(avg(rate).alias("label"), count("*").alias("rides"))
        )
        # Add one pseudo-observation at the tariff midpoint so the model can be fitted even on empty input.
        prior = create_small_df(
            rides.sparkSession,
            [((min_rate + max_rate) / 2, 1)],
            "label double, rides bigint",
        )
        estimator = LinearRegression(standardization=False, solver="normal")
        return cls(
            _build_features().fit(
                estimator,
                means.unionByName(prior, allowMissingColumns=True),
                _PRIOR_RIDES,
            )
        )

    def save(self, path: str) -> None:
        self.regression.save(path)

    @classmethod
    def load(cls, path: str) -> "FareModel":
        return cls(LinearRegressionModel.load(path))

    def quote(self, events: DataFrame) -> DataFrame:
        """Return the valid events with a ``predicted_fare``. Needs no shuffle, so it supports streaming DataFrames."""
        return (
            events.where(is_valid_ride())
            .select("*", *_context_columns())
            .withColumn("rate", _build_features().weighted_sum(self.regression))
            .select(
                *events.columns,
                metered_fare("distance_km", col("rate")).alias("predicted_fare")
            )
        )
