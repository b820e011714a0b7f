"""Plans for the dashboard cards and similar aggregations."""

import logging

from pyspark.sql import DataFrame, SparkSession

from farebox import jobs
from farebox.operators import dashboard, saved_cards
from farebox.operators.summarize import (
    AVG_FARE,
    REVENUE,
    RIDES,
    GroupKey,
    Measure,
    summarize,
)
from farebox.plans import sql_parts
from farebox.sources import dataset
from farebox.sources.table import find_table

logger = logging.getLogger(__name__)


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride count and average fare, rounded to cents, per status by querying the catalog table with SQL."""
    return jobs.status_summary(dataset.attach_tables(spark, data_dir, "rides"))


STATUS_SUMMARY_SQL = sql_parts.status_summary("rides")


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six cards in a single scan of the rides table."""
    return dashboard.refresh(
        spark, dataset.attach_tables(spark, data_dir, "rides").full_name("rides")
    )


DASHBOARD_SNAPSHOT_SQL = f"FROM {sql_parts.cards('rides')}"


def total_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all rides in the table."""
    return dashboard.total_rides(dataset.read(spark, data_dir, "rides"))


TOTAL_RIDES_SQL = "SELECT count(*) AS rides FROM rides"


def avg_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average of the stored trip distances."""
    return dashboard.avg_trip_distance(dataset.read(spark, data_dir, "rides"))


AVG_TRIP_DISTANCE_SQL = "SELECT avg(distance_km) AS avg_distance_km FROM rides"


def rides_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per status."""
    return dashboard.rides_by_status(dataset.read(spark, data_dir, "rides"))


RIDES_BY_STATUS_SQL = "SELECT status, count(*) AS rides FROM rides GROUP BY status"


def avg_fare_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded average fare per status."""
    return dashboard.avg_fare_by_status(dataset.read(spark, data_dir, "rides"))


AVG_FARE_BY_STATUS_SQL = (
    "SELECT status, avg(fare_usd) AS avg_fare FROM rides GROUP BY status"
)


def rides_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides by start minute over the full history."""
    return dashboard.rides_per_minute(dataset.read(spark, data_dir, "rides"))


RIDES_PER_MINUTE_SQL = "SELECT date_trunc('minute', started_at) AS minute, count(*) AS rides FROM rides GROUP BY 1"


def revenue_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all drivers by total revenue."""
    return dashboard.rank_drivers_by_revenue(
        dataset.read(spark, data_dir, "rides"), limit=0
    )


REVENUE_BY_DRIVER_SQL = """
SELECT row_number() OVER (ORDER BY round(revenue, 2) DESC NULLS LAST, driver_id NULLS LAST) AS position, *
FROM (SELECT driver_id, sum(fare_usd) AS revenue FROM rides GROUP BY driver_id)"""


def top_drivers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 drivers by total revenue."""
    return dashboard.rank_drivers_by_revenue(dataset.read(spark, data_dir, "rides"))


TOP_DRIVERS_BY_REVENUE_SQL = f"""
SELECT * REPLACE (position::INT AS position) FROM ({REVENUE_BY_DRIVER_SQL}) WHERE position <= 10"""


def summarize_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides by day, driver and status, and return the top 1,000 groups by revenue."""
    distance_measures = [
        Measure("total_km", "sum", "distance_km"),
        Measure("avg_km", "avg", "distance_km"),
    ]
    return summarize(
        dataset.read(spark, data_dir, "rides"),
        [RIDES, REVENUE, AVG_FARE, *distance_measures],
        [GroupKey("started_at", "day"), GroupKey("driver_id"), GroupKey("status")],
        sort_by="revenue",
        limit=1000,
    )


SUMMARIZE_RIDES_SQL = """
SELECT (row_number() OVER (ORDER BY round(revenue, 2) DESC NULLS LAST,
                           day NULLS LAST, driver_id NULLS LAST, status NULLS LAST))::INT AS position, *
FROM (SELECT started_at::DATE AS day, driver_id, status, count(*) AS rides, sum(fare_usd) AS revenue,
             avg(fare_usd) AS avg_fare, sum(distance_km) AS total_km, avg(distance_km) AS avg_km
      FROM rides GROUP BY ALL)
QUALIFY position <= 1000"""


def summarize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by month, priority and status, using the same operator as the ride cards."""
    return summarize(
        dataset.read(spark, data_dir, "orders"),
        [
            Measure("orders"),
            Measure("total_price", "sum", "o_totalprice"),
            Measure("avg_price", "avg", "o_totalprice"),
        ],
        [
            GroupKey("o_orderdate", "month"),
            GroupKey("o_orderpriority"),
            GroupKey("o_orderstatus"),
        ],
    )


SUMMARIZE_ORDERS_SQL = """
SELECT date_trunc('month', o_orderdate)::DATE AS month, o_orderpriority, o_orderstatus, count(*) AS orders,
       sum(o_totalprice) AS total_price, avg(o_totalprice) AS avg_price
FROM orders GROUP BY ALL"""


def passengers_by_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all passengers by ride count, the card's first measure."""
    return summarize(
        dataset.read(spark, data_dir, "rides"),
        [RIDES, REVENUE],
        [GroupKey("passenger_id")],
        sort_by=0,
    )


PASSENGERS_BY_RIDES_SQL = """
SELECT row_number() OVER (ORDER BY rides DESC, passenger_id NULLS LAST) AS position, *
FROM (SELECT passenger_id, count(*) AS rides, sum(fare_usd) AS revenue FROM rides GROUP BY passenger_id)"""


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 24 hourly buckets by rides started, over the full history."""
    return summarize(
        dataset.read(spark, data_dir, "rides"),
        [RIDES],
        [GroupKey("started_at", "hour")],
        sort_by=0,
        limit=24,
    )


BUSIEST_HOURS_SQL = """
SELECT (row_number() OVER (ORDER BY rides DESC, hour NULLS LAST))::INT AS position, *
FROM (SELECT date_trunc('hour', started_at) AS hour, count(*) AS rides FROM rides GROUP BY 1)
QUALIFY position <= 24"""


def saved_cards_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all valid saved cards and log the rejection reason for each invalid card."""
    rides = find_table(
        spark, dataset.attach_tables(spark, data_dir, "rides").full_name("rides")
    )
    result = saved_cards.run_cards(
        dataset.read(spark, data_dir, "dashboard_cards"), rides
    )
    for card in result.rejected.toLocalIterator():
        logger.warning("Card %d (%s) was rejected: %s.", *card)
    return result.answers


_VALID_CARDS = """(
  SELECT * FROM dashboard_cards
  WHERE (measure = 'count' OR (measure IN ('sum', 'avg') AND measure_field IN
          ('pickup_lat', 'pickup_lon', 'dropoff_lat', 'dropoff_lon', 'distance_km', 'fare_usd')))
    AND ((time_unit IS NULL AND coalesce(group_field, 'status') IN ('ride_id', 'driver_id', 'passenger_id', 'status'))
          OR (group_field = 'started_at' AND time_unit IN ('minute', 'hour', 'day', 'month')))
)"""

SAVED_CARDS_RUN_SQL = f"""
WITH cells AS (
  SELECT card_id, measure, sort_dir, row_limit, is_ride,
         CASE group_field WHEN 'ride_id' THEN ride_id WHEN 'driver_id' THEN driver_id WHEN 'status' THEN status
              WHEN 'passenger_id' THEN passenger_id
              WHEN 'started_at' THEN strftime(date_trunc(time_unit, started_at), '%Y-%m-%d %H:%M:%S') END AS label,
         CASE measure_field WHEN 'pickup_lat' THEN pickup_lat WHEN 'pickup_lon' THEN pickup_lon
              WHEN 'dropoff_lat' THEN dropoff_lat WHEN 'dropoff_lon' THEN dropoff_lon
              WHEN 'distance_km' THEN distance_km WHEN 'fare_usd' THEN fare_usd END AS amount
  FROM {_VALID_CARDS} LEFT JOIN (SELECT *, true AS is_ride FROM rides) ON true
  WHERE is_ride OR group_field IS NULL
), answers AS (
  SELECT card_id, label, sort_dir, row_limit,
         CASE measure WHEN 'count' THEN count(is_ride) WHEN 'sum' THEN sum(amount) ELSE avg(amount) END AS value
  FROM cells GROUP BY card_id, label, measure, sort_dir, row_limit
)
SELECT card_id, label, value FROM answers
QUALIFY coalesce(row_limit, 0) <= 0 OR row_limit >= row_number() OVER (
  PARTITION BY card_id
  ORDER BY round(value, 4) * CASE sort_dir WHEN 'asc' THEN 1 WHEN 'desc' THEN -1 END NULLS LAST, label NULLS LAST)"""
