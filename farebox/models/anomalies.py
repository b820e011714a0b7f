"""Frequency-based anomaly scoring for rides, with a per-facet breakdown.

Each *facet* is a conditional distribution of a value (``answer``) given a context (``given``), such as the fare
per kilometre given the hour. The model stores the historical count of every value. A facet's surprise is the
log ratio of a typical value's count to the count of the ride's value. The score is the sum over all facets, so
several anomalies can outrank a single one. Null and invalid values are counted like any other value.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    map_from_entries,
    nullif,
    rint,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
    xxhash64,
)

from farebox.domain import MINIMUM_FARE, RATES_PER_KM
from farebox.functions.geo import DISTRICTS_PER_DEGREE, point_from_columns, route_km
from farebox.operators.ordering import get_top_rows
from farebox.operators.skew import lookup

# Ratios are bucketed on a log2 scale, clamped to plus or minus this value.
_MAX_LOG2_RATIO = 12


def _log_bucket(ratio: Column, buckets_per_doubling: int) -> Column:
    """Return the log-scale bucket of a ratio. Zero and negative ratios fall into the lowest bucket."""
    clamped = least(
        greatest(ratio, lit(2.0**-_MAX_LOG2_RATIO)), lit(2.0**_MAX_LOG2_RATIO)
    )
    return when(ratio.isNotNull(), rint(log2(clamped) * buckets_per_doubling))


def _district_key(prefix: str) -> Column:
    point = point_from_columns(prefix)
    return when(
        point.in_service_box(),
        concat_ws(",", *point.cell(prefix, DISTRICTS_PER_DEGREE)),
    ).otherwise("elsewhere")


def _facet_definitions() -> dict[str, tuple[Column, Column]]:
    """Return the (context, value) expressions for each facet. Every value expression has bounded cardinality."""
    km = col("distance_km")
    fare = col("fare_usd")
    hour = F.hour("started_at")
    no_context = lit("")
    is_minimum_fare = (fare == MINIMUM_FARE) & (km * RATES_PER_KM[0] <= MINIMUM_FARE)
    rate_bucket = when(is_minimum_fare, "minimum").otherwise(
        _log_bucket(try_divide(fare, km), 6).cast("string")
    )
    return {
        "route": (_district_key("pickup"), _district_key("dropoff")),
        "time": (no_context, weekday("started_at") * 24 + hour),
        # The offset prevents rounding on very short distances from looking like an anomaly.
        "distance": (no_context, _log_bucket((km + 0.1) / (route_km() + 0.1), 4)),
        "fare": (hour, rate_bucket),
        "driver": (col("driver_id"), _log_bucket(km + 1, 1)),
    }


def _explode_facets() -> Column:
    """Explode a ride into one row per facet. Hashing lets all facets share two narrow columns and handles nulls."""
    rows = [
        struct(
            lit(facet).alias("facet"),
            xxhash64(context).alias("given"),
            xxhash64(value).alias("answer"),
        )
        for facet, (context, value) in _facet_definitions().items()
    ]
    return inline(array(*rows))


@dataclass(frozen=True)
class AnomalyModel:
    """``habits`` has one row per facet and context, with per-value ``counts`` and their ride-weighted mean, ``typical``."""

    habits: DataFrame

    @classmethod
    def train(cls, rides: DataFrame) -> "AnomalyModel":
        count = col("count").cast("double")
        return cls(
            rides.select(_explode_facets())
            .groupBy("facet", "given", "answer")
            .count()
            .groupBy("facet", "given")
            .agg(
                map_from_entries(collect_list(struct("answer", "count"))).alias(
                    "counts"
                ),
                (F.sum(count * count) / F.sum(count)).alias("typical"),
            )
        )

    def save(self, path: str) -> None:
        self.habits.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnomalyModel":
        return cls(spark.read.parquet(path))

    def rank(self, events: DataFrame) -> DataFrame:
        """Rank all events by descending anomaly ``score``, with each facet's contribution and the ``main_reason``.

        A facet contributes zero when its context was not seen in training, such as for a new driver.
        """
        facets_df = lookup(
            events.select("arrival_no", "ride_id", _explode_facets()),
            self.habits,
            ["facet", "given"],
        )
        value_count = coalesce(try_element_at("counts", col("answer")), lit(0))
        surprise = greatest(log((col("typical") + 1) / (value_count + 1)), lit(0.0))

        def facet_surprise(facet: str) -> Column:
            return F.max(when(col("facet") == facet, col("surprise")))

        surprise_cols = {facet: f"{facet}_surprise" for facet in _facet_definitions()}
        surprises_df = (
            facets_df.select(
                "arrival_no", "ride_id", "facet", surprise.alias("surprise")
            )
            .groupBy("arrival_no", "ride_id")
            .agg(
                *(
                    facet_surprise(facet).alias(name)
                    for facet, name in surprise_cols.items()
                )
            )
        )
        max_surprise = nullif(greatest(*surprise_cols.values()), lit(0.0))
        reason = coalesce(
            *(
                when(col(name) == max_surprise, facet)
                for facet, name in surprise_cols.items()
            )
        )
        score = sum(map(col, surprise_cols.values()))
        scored_df = surprises_df.select(
            "arrival_no",
            "ride_id",
            score.alias("score"),
            reason.alias("main_reason"),
            *surprise_cols.values(),
        )
        return get_top_rows(scored_df, [desc("score"), asc("arrival_no")])
