"""Compute the six ride dashboard cards, individually or together in a single scan of the rides.

Rows are neither filtered by status nor deduplicated, so revenue includes cancelled rides.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    grouping,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from farebox.domain import NUM_TOP_DRIVERS
from farebox.functions.clock import (
    MINUTE,
    floor_to_multiple,
    from_micros,
    micros,
    format_to_minute,
)
from farebox.operators.ordering import get_top_rows_per_group
from farebox.operators.summarize import (
    AVG_FARE,
    REVENUE,
    RIDES,
    GroupKey,
    Measure,
    build_rank_order,
    summarize,
)
from farebox.sources.table import find_table

CARD_COLUMNS = ("driver_id", "distance_km", "fare_usd", "status", "started_at")

TOTAL_RIDES = "total_rides"
AVG_TRIP_DISTANCE = "avg_trip_distance"
RIDES_BY_STATUS = "rides_by_status"
AVG_FARE_BY_STATUS = "avg_fare_by_status"
RIDES_PER_MINUTE = "rides_per_minute"
TOP_DRIVERS_BY_REVENUE = "top_drivers_by_revenue"


def total_rides(rides: DataFrame) -> DataFrame:
    return summarize(rides, [RIDES])


def avg_trip_distance(rides: DataFrame) -> DataFrame:
    return summarize(rides, [Measure("avg_distance_km", "avg", "distance_km")])


def rides_by_status(rides: DataFrame) -> DataFrame:
    return summarize(rides, [RIDES], [GroupKey("status")])


def avg_fare_by_status(rides: DataFrame) -> DataFrame:
    return summarize(rides, [AVG_FARE], [GroupKey("status")])


def rides_per_minute(rides: DataFrame) -> DataFrame:
    """Count rides per start minute. Empty minutes are omitted, and null start times are grouped into one row."""
    return summarize(rides, [RIDES], [GroupKey("started_at", "minute")])


def rank_drivers_by_revenue(
    rides: DataFrame, limit: int = NUM_TOP_DRIVERS
) -> DataFrame:
    """Return the top ``limit`` drivers ranked by total fares. A limit of 0 returns all drivers."""
    return summarize(
        rides, [REVENUE], [GroupKey("driver_id")], sort_by="revenue", limit=limit
    )


def aggregate_card_totals(rides: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate the counts and sums that the cards need by status, by minute and by driver.

    The ``within`` columns are added to every grouping set.
    """
    keys = ("status", "minute", "driver_id")
    dimension = when(grouping("status") == 0, "status").when(
        grouping("minute") == 0, "minute"
    )
    return (
        rides.withColumn("minute", floor_to_multiple(micros("started_at"), MINUTE))
        .groupingSets([[*within, key] for key in keys], *within, *keys)
        .agg(
            dimension.otherwise("driver").alias("dimension"),
            F.count("*").alias("rides"),
            F.sum("fare_usd").alias("fare_sum"),
            F.count("fare_usd").alias("fares"),
            F.sum("distance_km").alias("distance_sum"),
            F.count("distance_km").alias("distances"),
        )
    )


def _card_contribution(
    card: str, label: Column | None, amount: Column, count: Column | None = None
) -> Column:
    """Build a group's partial aggregate for one card metric: total ``amount``, divided by total ``count`` if given."""
    return struct(
        lit(card).alias("card"),
        lit(label).cast("string").alias("label"),
        amount.cast("double").alias("amount"),
        lit(count).cast("long").alias("count"),
    )


def build_cards_from_totals(totals: DataFrame) -> DataFrame:
    """Build the cards as ``card, label, value`` rows. The two overall metrics are present even for empty input."""
    rides = col("rides")
    status = col("status")
    dimension = col("dimension")
    by_status = array(
        _card_contribution(TOTAL_RIDES, None, rides),
        _card_contribution(
            AVG_TRIP_DISTANCE, None, col("distance_sum"), col("distances")
        ),
        _card_contribution(RIDES_BY_STATUS, status, rides),
        _card_contribution(AVG_FARE_BY_STATUS, status, col("fare_sum"), col("fares")),
    )
    by_minute = array(
        _card_contribution(
            RIDES_PER_MINUTE, format_to_minute(from_micros("minute")), rides
        )
    )
    by_driver = array(
        _card_contribution(TOP_DRIVERS_BY_REVENUE, col("driver_id"), col("fare_sum"))
    )
    partials = (
        when(dimension == "status", by_status)
        .when(dimension == "minute", by_minute)
        .otherwise(by_driver)
    )
    defaults = array(
        _card_contribution(TOTAL_RIDES, None, lit(0)),
        _card_contribution(AVG_TRIP_DISTANCE, None, lit(None)),
    )

    metrics = (
        totals.select(inline(partials))
        .unionByName(
            totals.sparkSession.range(1, numPartitions=1).select(inline(defaults))
        )
        .groupBy("card", "label")
        .agg(
            try_divide(F.sum("amount"), coalesce(F.sum("count"), lit(1))).alias("value")
        )
    )
    # Apply the top-N limit to drivers only, by putting every other metric in its own group.
    group_keys = ["card", when(col("card") != TOP_DRIVERS_BY_REVENUE, col("label"))]
    return get_top_rows_per_group(
        metrics, group_keys, build_rank_order("value", ["label"]), NUM_TOP_DRIVERS
    ).drop("position")


def cards(rides: DataFrame) -> DataFrame:
    """Compute all six cards in one scan, so they stay consistent with each other under concurrent appends."""
    return build_cards_from_totals(aggregate_card_totals(rides))


def refresh(spark: SparkSession, table_name: str) -> DataFrame:
    """Compute the cards over all completed commits of the named table."""
    return cards(find_table(spark, table_name, CARD_COLUMNS))


# Floating-point sums depend on row order, which can change how a mean on a half-cent boundary is rounded, and
# casting every row to decimal is slow. Instead, whole-cent fares are summed as integers, other fares are counted
# by value, and only those few subtotals are cast to decimal. Amounts that don't fit a decimal fall back to doubles.
_STATUS_SUMMARY_SQL = """
WITH marked AS (
  SELECT status, fare_usd, rint(fare_usd * 100) / 100 = fare_usd AND abs(fare_usd) < 1e12 AS in_cents
  FROM {table}
), counted AS (
  SELECT status, if(in_cents, 0.01D, fare_usd) AS unit,
         try_sum(if(in_cents, CAST(rint(fare_usd * 100) AS BIGINT), 1)) AS units,
         count(*) AS rides, count(fare_usd) AS fares, sum(fare_usd) AS rough
  FROM marked
  GROUP BY 1, 2
), subtotals AS (
  SELECT *, try_cast(unit AS DECIMAL(19, 12)) * try_cast(units AS DECIMAL(18, 0)) AS exact
  FROM counted
)
SELECT status, sum(rides) AS rides,
       if(count(exact) = count(unit),
          CAST(round(try_divide(sum(exact), sum(fares)), 2) AS DOUBLE),
          round(try_divide(sum(rough), sum(fares)), 2)) AS avg_fare
FROM subtotals
GROUP BY status
"""


def build_status_summary_sql(table_name: str) -> str:
    """Build the Spark SQL for ride count and mean fare per status, rounded to cents (half away from zero)."""
    return _STATUS_SUMMARY_SQL.format(table=table_name)
