"""Time series, account and geospatial reports on the stored rides."""

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import accounts, maps, pooling, regulars, series, sketches
from farebox.plans import sql_parts
from farebox.sources import dataset
from farebox.sources.catalog import Database


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.read(spark, data_dir, "rides")


def time_bucket_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides and revenue by minute, hour, day, week and month for the time chart."""
    return series.rollup_zoom_levels(_rides(spark, data_dir))


TIME_BUCKET_ROLLUP_SQL = """
SELECT unit, date_trunc(unit, started_at) AS bucket_start, count(*) AS rides, sum(fare_usd) AS revenue
FROM rides, (VALUES ('minute'), ('hour'), ('day'), ('week'), ('month')) AS units(unit) GROUP BY ALL"""


def minute_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute ride counts and a moving average, with gaps zero-filled so that outages are visible."""
    return series.fill_minute_gaps(_rides(spark, data_dir))


MINUTE_SERIES_FILLED_SQL = """
WITH counts AS (SELECT date_trunc('minute', started_at) AS minute, count(*) AS rides FROM rides GROUP BY 1),
grid AS (
  SELECT day + to_minutes(step) AS minute
  FROM (SELECT DISTINCT minute::DATE AS day FROM counts WHERE minute IS NOT NULL), range(1440) AS steps(step)
)
SELECT minute, coalesce(rides, 0) AS rides,
       sum(coalesce(rides, 0)) OVER (ORDER BY minute RANGE INTERVAL 14 MINUTE PRECEDING) / 15 AS avg_15m
FROM grid LEFT JOIN counts USING (minute)"""


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag surges and drops in hourly rides against the average for that hour over the previous seven days."""
    return series.demand_spikes(_rides(spark, data_dir))


DEMAND_SPIKES_SQL = """
WITH counts AS (SELECT date_trunc('hour', started_at) AS hour, count(*) AS rides FROM rides GROUP BY 1),
grid AS (
  SELECT day + to_hours(step) AS hour FROM (SELECT DISTINCT hour::DATE AS day FROM counts), range(24) AS steps(step)
  WHERE day >= (SELECT min(hour)::DATE + 7 FROM counts)
), compared AS (
  SELECT grid.hour, coalesce(sum(rides) FILTER (back = 0), 0)::BIGINT AS rides,
         coalesce(sum(rides) FILTER (back > 0), 0) / 7 AS baseline
  FROM (SELECT *, unnest(range(8)) AS back FROM grid) AS grid
  LEFT JOIN counts ON counts.hour = grid.hour - to_days(back::INT)
  GROUP BY grid.hour
)
SELECT *, CASE WHEN rides >= 5 AND rides >= 2 * baseline THEN 'surge'
               WHEN baseline >= 5 AND rides <= baseline / 4 THEN 'drop' ELSE 'normal' END AS flag
FROM compared"""


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs: rides, cancellation rate, revenue, and active drivers and passengers."""
    return series.daily_kpis(_rides(spark, data_dir))


DAILY_KPIS_SQL = """
SELECT *,
       sum(revenue) OVER (ORDER BY event_date RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
         AS previous_revenue,
       sum(revenue) OVER (ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING) AS revenue_7d
FROM (SELECT event_date, count(*) AS rides, count(*) FILTER (status = 'cancelled') / count(*) AS cancel_rate,
             sum(fare_usd) AS revenue, sum(fare_usd) FILTER (status = 'completed') AS completed_revenue,
             count(DISTINCT driver_id) AS drivers, count(DISTINCT passenger_id) AS passengers
      FROM rides WHERE event_date IS NOT NULL GROUP BY event_date)"""


def daily_top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers by revenue for each day."""
    return accounts.daily_top_drivers(_rides(spark, data_dir))


DAILY_TOP_DRIVERS_SQL = """
SELECT event_date, (row_number() OVER (PARTITION BY event_date
         ORDER BY round(revenue, 2) DESC NULLS LAST, driver_id NULLS LAST))::INT AS position, driver_id, rides, revenue
FROM (SELECT event_date, driver_id, count(*) AS rides, sum(fare_usd) AS revenue FROM rides GROUP BY ALL)
QUALIFY position <= 10"""


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity, cancellation and fare metrics for each driver."""
    return accounts.driver_scorecards(_rides(spark, data_dir))


DRIVER_SCORECARD_SQL = """
SELECT driver_id, count(*) AS rides, count(*) FILTER (status = 'cancelled') / count(*) AS cancel_rate,
       count(DISTINCT event_date) AS active_days, count(DISTINCT passenger_id) AS passengers, sum(fare_usd) AS revenue,
       quantile_cont(fare_usd, 0.5) AS median_fare, quantile_cont(fare_usd, 0.9) AS p90_fare,
       sum(fare_usd) FILTER (distance_km > 0)
         / sum(distance_km) FILTER (distance_km > 0 AND fare_usd IS NOT NULL) AS fare_per_km
FROM rides WHERE driver_id IS NOT NULL GROUP BY driver_id"""


def driver_repositioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deadhead distance (kilometres driven empty between trips) per driver and day."""
    return accounts.deadhead_distance(_rides(spark, data_dir))


DRIVER_REPOSITIONING_SQL = f"""
WITH trips AS (
  SELECT driver_id, started_at, pickup_lat, pickup_lon, dropoff_lat, dropoff_lon, max(event_date) AS event_date
  FROM rides
  WHERE status = 'completed' AND driver_id IS NOT NULL AND started_at IS NOT NULL AND {sql_parts.ROUTE_IN_BOX}
  GROUP BY ALL
), approaches AS (
  SELECT *, CASE WHEN started_at <= lag(started_at) OVER in_turn + INTERVAL 2 HOUR THEN
    {sql_parts.km("pickup_lat - lag(dropoff_lat) OVER in_turn", "pickup_lon - lag(dropoff_lon) OVER in_turn")} END AS km
  FROM trips
  WINDOW in_turn AS (PARTITION BY driver_id ORDER BY started_at, pickup_lat, pickup_lon, dropoff_lat, dropoff_lon)
)
SELECT driver_id, event_date, count(*) AS trips, count(km) AS approaches, coalesce(sum(km), 0) AS empty_km
FROM approaches GROUP BY ALL"""


def passenger_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly passenger retention, with cohorts defined by the week of the first ride."""
    return accounts.passenger_retention(_rides(spark, data_dir))


PASSENGER_RETENTION_SQL = """
WITH weeks AS (
  SELECT DISTINCT passenger_id, date_trunc('week', event_date)::DATE AS week FROM rides
  WHERE passenger_id IS NOT NULL AND event_date IS NOT NULL
), members AS (
  SELECT passenger_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
  FROM weeks GROUP BY passenger_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(*) AS passengers, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN members USING (passenger_id) GROUP BY cohort_week, weeks_later, cohort_size"""


def regular_rider_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of drivers and passengers connected by repeat rides."""
    return regulars.find_rider_groups(_rides(spark, data_dir))


def pickup_grid_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by pickup cell and hour of day for the heat map."""
    return maps.compute_pickup_demand(_rides(spark, data_dir))


PICKUP_GRID_DEMAND_SQL = f"""
SELECT *, rides / sum(rides) OVER (PARTITION BY hour_of_day) AS hour_share
FROM (SELECT {sql_parts.cell("pickup", "cell")}, hour(started_at)::INT AS hour_of_day, count(*) AS rides,
             count(*) FILTER (status = 'cancelled') AS cancelled, avg(fare_usd) AS avg_fare
      FROM rides WHERE started_at IS NOT NULL AND {sql_parts.PICKUP_IN_BOX} GROUP BY ALL)"""


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides and revenue by origin and destination cell, with the ride count in the reverse direction."""
    return maps.compute_flows(_rides(spark, data_dir))


ORIGIN_DESTINATION_FLOWS_SQL = f"""
WITH flows AS (
  SELECT {sql_parts.cell("pickup", "from")}, {sql_parts.cell("dropoff", "to")}, count(*) AS rides,
         sum(fare_usd) AS revenue
  FROM rides WHERE {sql_parts.ROUTE_IN_BOX} GROUP BY ALL
)
SELECT there.*, there.rides / sum(there.rides) OVER (PARTITION BY there.from_lat, there.from_lon) AS origin_share,
       coalesce(back.rides, 0) AS return_rides
FROM flows AS there LEFT JOIN flows AS back
  ON there.from_lat = back.to_lat AND there.from_lon = back.to_lon
 AND there.to_lat = back.from_lat AND there.to_lon = back.from_lon"""


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells by PageRank over the origin-destination graph."""
    return maps.compute_flow_pagerank(_rides(spark, data_dir))


def shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides per day that could have been pooled with another passenger's ride."""
    return pooling.shareable_rides(_rides(spark, data_dir))


SHAREABLE_RIDES_SQL = f"""
WITH candidates AS (
  SELECT *, row_number() OVER () AS id, epoch_ms(started_at) AS ms FROM rides
  WHERE passenger_id IS NOT NULL AND started_at IS NOT NULL AND {sql_parts.ROUTE_IN_BOX}
), shared AS (
  SELECT DISTINCT a.id, true AS found
  FROM (SELECT *, ms // 120000 + unnest([-1, 0, 1]) AS slot FROM candidates) AS a
  JOIN candidates AS b ON a.slot = b.ms // 120000
  WHERE abs(a.ms - b.ms) <= 120000 AND a.passenger_id <> b.passenger_id
    AND {sql_parts.km("a.pickup_lat - b.pickup_lat", "a.pickup_lon - b.pickup_lon")} <= 0.5
    AND {sql_parts.km("a.dropoff_lat - b.dropoff_lat", "a.dropoff_lon - b.dropoff_lon")} <= 0.5
)
SELECT event_date, count(*) AS rides, count(found) AS shareable,
       coalesce(sum(distance_km) FILTER (found), 0) AS shareable_km
FROM candidates LEFT JOIN shared USING (id) GROUP BY event_date"""


def approx_active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch of each day's passengers, and estimate daily and weekly riders from the sketches alone."""
    sketch_table = Database.scratch(spark, "riders").table(sketches.RIDER_SUMMARIES)
    sketch_table.replace(sketches.build_rider_summaries(_rides(spark, data_dir)))
    return sketches.estimate_active_riders(sketch_table.read())


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail fare quantiles for each status."""
    return sketches.estimate_fare_quantiles(_rides(spark, data_dir))


def approx_frequent_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: passengers who account for roughly 0.25% or more of all rides."""
    return sketches.find_frequent_passengers(_rides(spark, data_dir))
