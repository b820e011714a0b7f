"""Feature encoding and training utilities shared by the fare and cancellation models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    sequence,
    transform,
)

from farebox.functions.basics import array_literal, all_not_null
from farebox.session import cached

LinearModel = LinearRegressionModel | LogisticRegressionModel

MAX_VALID_DISTANCE_KM = 100
HOURS = range(24)


def is_valid_ride() -> Column:
    """Check that a ride has a start time and a plausible distance, both of which the models require."""
    return all_not_null("started_at") & col("distance_km").between(
        0, MAX_VALID_DISTANCE_KM
    )


@dataclass(frozen=True)
class Features:
    """The inputs of a linear model: numeric features, and categorical features with their ranges of values.

    Null inputs contribute zero.
    """

    numbers: Sequence[Column]
    categories: Sequence[tuple[Column, range]]

    def fit(
        self,
        estimator: LinearRegression | LogisticRegression,
        aggregated_df: DataFrame,
        shrinkage: float,
    ) -> LinearModel:
        """Fit an L2-regularized model to aggregated rows, each with a ``label`` and a ``rides`` count as its weight.

        The penalty is equivalent to ``shrinkage`` rides, so its influence decreases as the data grows. The row
        count is bounded by the number of time and space buckets rather than by data volume, and using a single
        partition avoids a shuffle on every iteration.
        """
        numeric = array(*(coalesce(feature, lit(0.0)) for feature in self.numbers))
        vector = array_to_vector(
            concat(numeric, *(_one_hot(*category) for category in self.categories))
        )
        with cached(
            aggregated_df.repartition(1).withColumn("features", vector)
        ) as training_df:
            total_rides = training_df.agg(F.sum("rides")).first()[0]
            return (
                estimator.setWeightCol("rides")
                .setRegParam(shrinkage / total_rides)
                .fit(training_df)
            )

    def weighted_sum(self, model: LinearModel) -> Column:
        """Return the model's linear predictor as a column expression, avoiding a feature vector per row."""
        weights = iter(model.coefficients.toArray().tolist())
        terms = [feature * next(weights) for feature in self.numbers]
        for value, levels in self.categories:
            level_weights = array_literal([next(weights) for _ in levels], "double")
            terms.append(get(level_weights, (value - levels.start).cast("int")))
        return sum((coalesce(term, lit(0.0)) for term in terms), lit(model.intercept))


def _one_hot(value: Column, levels: range) -> Column:
    level_array = sequence(lit(levels.start), lit(levels.stop - 1))
    return transform(level_array, lambda level: level.eqNullSafe(value).cast("double"))
