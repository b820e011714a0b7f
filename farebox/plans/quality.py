"""Data quality checks for the stored rides and audits of the streaming configuration."""

from pyspark.sql import DataFrame, SparkSession

from farebox import schemas
from farebox.operators import arrivals, quality
from farebox.operators.messages import decode, extract_well_formed_rides
from farebox.plans import sql_parts
from farebox.sources import dataset
from farebox.sources.catalog import Database


def ride_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rides into a clean table and a quarantine, and count each day's failures by rule."""
    return quality.validate_rides(
        dataset.read(spark, data_dir, "rides"), Database.scratch(spark, "quality")
    ).report()


RIDE_QUALITY_REPORT_SQL = f"""
WITH checked AS (
  SELECT event_date, {" OR ".join(f"{name} IS NULL" for name in schemas.RIDE_FIELDS)} AS missing_field,
         NOT (regexp_full_match(ride_id, '[0-9a-f]{{8}}(-[0-9a-f]{{4}}){{3}}-[0-9a-f]{{12}}')
              AND regexp_full_match(driver_id, 'driver_[0-9]{{3,}}')
              AND regexp_full_match(passenger_id, 'passenger_[0-9]{{4,}}')) AS bad_id,
         status NOT IN ('completed', 'cancelled', 'in_progress') AS bad_status,
         NOT ({sql_parts.ROUTE_IN_BOX}) AS outside_box,
         fare_usd < 3 OR distance_km < 0 OR distance_km > 78.96 AS bad_amount
  FROM rides
)
SELECT event_date, count(*) AS rides, count(*) FILTER (missing_field) AS missing_field,
       count(*) FILTER (bad_id) AS bad_id, count(*) FILTER (bad_status) AS bad_status,
       count(*) FILTER (outside_box) AS outside_box, count(*) FILTER (bad_amount) AS bad_amount,
       count(*) FILTER (missing_field OR bad_id OR bad_status OR outside_box OR bad_amount) AS failed
FROM checked GROUP BY event_date"""


def fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides whose distance is inconsistent with their coordinates or whose fare is outside the tariff range."""
    return quality.find_fare_anomalies(dataset.read(spark, data_dir, "rides"))


FARE_AUDIT_SQL = f"""
SELECT ride_id, driver_id, started_at, 'distance' AS finding, distance_km AS actual, {sql_parts.ROUTE_KM} AS expected
FROM rides WHERE abs(actual - expected) > 0.011
UNION ALL SELECT ride_id, driver_id, started_at, 'fare_low', fare_usd, greatest(3, 1.8 * distance_km) AS lowest
FROM rides WHERE distance_km IS NOT NULL AND lowest - fare_usd > 0.005
UNION ALL SELECT ride_id, driver_id, started_at, 'fare_high', fare_usd, greatest(3, 3.2 * distance_km) AS highest
FROM rides WHERE distance_km IS NOT NULL AND fare_usd - highest > 0.005"""


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and value range for each column of the rides table."""
    return quality.profile_columns(dataset.read(spark, data_dir, "rides"))


def _build_profile_sql(name: str, kind: str) -> str:
    num_expr, text_expr = (
        name if kind == data_type else "NULL" for data_type in ("double", "string")
    )
    time_expr = name if kind in ("date", "timestamp_ntz") else "NULL"
    return f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS nulls, count(DISTINCT {name}) AS distinct_values,
       min({num_expr}::DOUBLE) AS min_number, max({num_expr}::DOUBLE) AS max_number, avg({num_expr}::DOUBLE) AS mean_number,
       max(length({text_expr}::VARCHAR))::INT AS max_length,
       min({time_expr}::TIMESTAMP) AS min_time, max({time_expr}::TIMESTAMP) AS max_time
FROM rides"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _build_profile_sql(f.name, f.dataType.simpleString()) for f in schemas.STORED_RIDE
)


def reconcile_log_and_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the rides that are only in the log, only in the table, or mismatched between the two."""
    log_rides_df = extract_well_formed_rides(
        decode(dataset.read(spark, data_dir, "ride_messages"))
    )
    return quality.reconcile_rides(log_rides_df, dataset.read(spark, data_dir, "rides"))


RECONCILE_LOG_AND_TABLE_SQL = f"""
WITH copies AS (
  SELECT * EXCLUDE (side), count(*) FILTER (side = 'log') AS logged, count(*) FILTER (side = 'table') AS kept
  FROM (SELECT *, 'log' AS side FROM {sql_parts.LOGGED_RIDES}
        UNION ALL SELECT * REPLACE (started_at::DATE AS event_date), 'table' FROM rides) GROUP BY ALL
), ids AS (
  SELECT event_date, ride_id, sum(logged) AS logged, sum(kept) AS kept, sum(least(logged, kept)) AS same
  FROM copies GROUP BY event_date, ride_id
)
SELECT event_date, sum(logged)::BIGINT AS log_rows, sum(kept)::BIGINT AS table_rows, sum(same)::BIGINT AS matched,
       log_rows - matched AS only_in_log, table_rows - matched AS only_in_table,
       count(ride_id) FILTER (logged > same AND kept > same) AS altered_ids
FROM ids GROUP BY event_date"""


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per day that would be late under each candidate watermark delay."""
    return arrivals.lateness_report(dataset.read(spark, data_dir, "ride_events"))


LATE_EVENT_AUDIT_SQL = """
WITH lags AS (
  SELECT arrived_at::DATE AS arrived_date, epoch_ms(max(started_at) OVER (
           ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_ms(started_at) AS behind
  FROM ride_events WHERE started_at IS NOT NULL
)
SELECT arrived_date, allowed_seconds, count(*) AS events,
       count(*) FILTER (behind > 1000 * allowed_seconds) AS late_events
FROM lags, (VALUES (0), (5), (30), (300), (3600), (86400)) AS allowances(allowed_seconds) GROUP BY ALL"""


def commit_interval_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and visibility latency of each commit, assuming a 30-second commit interval."""
    return arrivals.commit_report(dataset.read(spark, data_dir, "ride_events"))


COMMIT_INTERVAL_REPORT_SQL = """
SELECT commit_at, count(*) AS rides, count(DISTINCT [started_at::DATE]) AS partitions,
       quantile_cont(wait, 0.5) AS median_wait, max(wait) AS max_wait
FROM (SELECT started_at, time_bucket(INTERVAL 30 SECOND, arrived_at) + INTERVAL 30 SECOND AS commit_at,
             (epoch_us(commit_at) - epoch_us(started_at)) / 1e6 AS wait FROM ride_events)
GROUP BY commit_at"""


def freshness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-to-dashboard latency per hour and partition from the recorded commits and refreshes."""
    tables = ("ride_messages", "ingest_commits", "dashboard_refreshes")
    return arrivals.freshness_report(
        arrivals.message_visibility(
            *(dataset.read(spark, data_dir, name) for name in tables)
        )
    )


FRESHNESS_AUDIT_SQL = """
WITH commits AS (
  SELECT DISTINCT log_partition, last_offset,
         min(committed_at) OVER (PARTITION BY log_partition ORDER BY last_offset DESC) AS committed_at
  FROM ingest_commits
), refreshes AS (
  SELECT DISTINCT began_at, min(shown_at) OVER (ORDER BY began_at DESC) AS shown_at FROM dashboard_refreshes
), waits AS (
  SELECT m.log_partition, logged_at, (epoch_us(committed_at) - epoch_us(logged_at)) / 1e6 AS commit_wait,
         (epoch_us(shown_at) - epoch_us(committed_at)) / 1e6 AS refresh_wait,
         (epoch_us(shown_at) - epoch_us(logged_at)) / 1e6 AS delay
  FROM ride_messages m ASOF LEFT JOIN commits c ON m.log_partition = c.log_partition AND log_offset <= last_offset
  ASOF LEFT JOIN refreshes ON committed_at <= began_at
)
SELECT date_trunc('hour', logged_at) AS hour, log_partition, count(*) AS messages,
       count(*) - count(commit_wait) AS uncommitted, count(*) - count(delay) AS unshown,
       count(*) FILTER (delay > 60) AS late, avg(delay) AS mean_delay, max(commit_wait) AS max_commit_wait,
       max(refresh_wait) AS max_refresh_wait
FROM waits GROUP BY ALL"""
