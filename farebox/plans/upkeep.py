"""Maintenance, clustered lookups, pre-aggregation and ingestion lag monitoring for a growing rides table."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, lit

from farebox.operators import lookups, upkeep
from farebox.operators.day_totals import DayTotals, get_day_totals_spec
from farebox.operators.lag import compute_lag_by_minute
from farebox.operators.summarize import AVG_FARE, REVENUE, RIDES, GroupKey
from farebox.plans import sql_parts
from farebox.session import create_small_df
from farebox.sources import dataset
from farebox.sources.catalog import CLUSTERED_RIDES, Database
from farebox.sources.deliveries import Deliveries
from farebox.sources.live_table import LiveTable
from farebox.sources.table import Table
from farebox.streaming.ingest import Ingest
from farebox.streaming.runner import Run

WANTED_PASSENGERS = ("passenger_0042",)
WANTED_HOUR = (datetime(2024, 2, 29, 14), datetime(2024, 2, 29, 15))


def live_table_maintenance(
    spark: SparkSession,
    data_dir: str,
    pause_at: date = date(2024, 3, 15),
    compact_before: date = date(2024, 3, 14),
    reload_day: date = date(2024, 3, 13),
    passenger_ids: Sequence[str] = ("passenger_0001",),
) -> DataFrame:
    """Return daily ride counts, revenue and file counts after each of five table lifecycle stages.

    The stages are: ingest the daily batches before ``pause_at``; compact; reload one day from the events; erase
    passengers; and ingest the remaining batches. Ingestion keeps running during maintenance and is restarted for the
    last stage. The table is private to this run, so the stale files containing the erased rows are deleted too.
    """
    table = LiveTable(Database.scratch(spark, "upkeep")).create()
    deliveries = Deliveries.daily(
        dataset.read(spark, data_dir, "ride_messages"), "logged_at"
    )
    stage_metrics = []

    def record_metrics() -> None:
        by_file = (
            table.read()
            .withColumn("file", input_file_name())
            .groupBy("event_date", "file")
        )
        by_day = by_file.agg(RIDES.expression(), REVENUE.expression()).groupBy(
            "event_date"
        )
        stage_metrics.append(
            (
                by_day.agg(F.sum("rides"), F.sum("revenue"), count("*")).collect(),
                table.quarantine().count(),
            )
        )

    def ingest_days(ingest: Ingest, days: list[date]) -> None:
        for day in days:
            deliveries.deliver(day)
            ingest.catch_up()
        record_metrics()

    with Ingest(deliveries.stream(), table, Run(every_seconds=0.1)) as ingest:
        ingest_days(ingest, [day for day in deliveries.dates if day < pause_at])
        upkeep.compact(table, compact_before)
        record_metrics()
        upkeep.reload_days(
            table, dataset.read(spark, data_dir, "ride_events"), reload_day, reload_day
        )
        record_metrics()
        for stale_dir in upkeep.erase(table, passenger_ids).stale_folders:
            table.files.remove_scratch(stale_dir)
        record_metrics()
    with Ingest(deliveries.stream(), table, Run(every_seconds=0.1)) as ingest:
        ingest_days(ingest, [day for day in deliveries.dates if day >= pause_at])

    rows = [
        (stage, day, ride_count, revenue, quarantined_count, file_count)
        for stage, (daily_metrics, quarantined_count) in enumerate(
            stage_metrics, start=1
        )
        for day, ride_count, revenue, file_count in daily_metrics
    ]
    schema = "stage int, event_date date, rides long, revenue double, quarantined long, files long"
    return create_small_df(spark, rows, schema)


# Covers every column of ``live_table_maintenance`` except the file count.
MAINTAINED_DAYS_SQL = f"""
WITH stages(stage) AS (VALUES (1), (2), (3), (4), (5)), logged AS MATERIALIZED (
  SELECT *, started_at::DATE AS event_date, logged_at < '2024-03-15' AS early
  FROM {sql_parts.DECODED_MESSAGES} JOIN ride_messages USING (log_partition, log_offset, logged_at)
), lives AS (
  SELECT event_date, fare_usd, if(early, 1, 5) AS since, CASE
    WHEN early AND event_date = '2024-03-13' THEN 3 WHEN early AND passenger_id = 'passenger_0001' THEN 4 END AS gone
  FROM logged WHERE kind = 'well_formed'
  UNION ALL
  SELECT event_date, fare_usd, 3, if(passenger_id = 'passenger_0001', 4, NULL)
  FROM {sql_parts.EVENT_RIDES} WHERE event_date = '2024-03-13'
), set_aside AS (
  SELECT if(early, 1, 5) AS since, if(early AND {sql_parts.contains_any_id_sql(["passenger_0001"])}, 4, 6) AS gone
  FROM logged WHERE kind = 'malformed'
)
SELECT stage, event_date, count(*) AS rides, sum(fare_usd) AS revenue,
       (SELECT count(*) FROM set_aside WHERE since <= stage AND stage < gone) AS quarantined
FROM stages JOIN lives ON since <= stage AND stage < coalesce(gone, 6)
GROUP BY stage, event_date"""


def log_partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute consumer lag for each log partition from the recorded offset commits."""
    return compute_lag_by_minute(
        *(
            dataset.read(spark, data_dir, name)
            for name in ("ride_messages", "ingest_commits")
        )
    )


LOG_PARTITION_LAG_SQL = """
WITH checks AS (
  SELECT day + to_minutes(n) AS checked_at, log_partition
  FROM (SELECT DISTINCT logged_at::DATE AS day FROM ride_messages), range(1440) AS minutes(n),
       (SELECT DISTINCT log_partition FROM ride_messages)
), ends AS (
  SELECT log_partition, logged_at AS checked_at,
         max(log_offset) OVER (PARTITION BY log_partition ORDER BY logged_at) AS end_offset
  FROM ride_messages
), reached AS (
  SELECT log_partition, committed_at AS checked_at,
         max(last_offset) OVER (PARTITION BY log_partition ORDER BY committed_at) AS committed_offset
  FROM ingest_commits WHERE committed_at IS NOT NULL
), earlier AS (
  SELECT log_partition, checked_at + INTERVAL 60 SECOND AS checked_at, committed_offset AS earlier_offset FROM reached
), offsets AS MATERIALIZED (
  FROM checks ASOF LEFT JOIN ends USING (log_partition, checked_at)
  ASOF LEFT JOIN reached USING (log_partition, checked_at) ASOF LEFT JOIN earlier USING (log_partition, checked_at)
)
SELECT checked_at, offsets.log_partition, end_offset, committed_offset, count(log_offset) AS waiting,
       epoch_us(checked_at - min(logged_at)) / 1e6 AS oldest_wait,
       coalesce(oldest_wait > 60 AND committed_offset IS NOT DISTINCT FROM earlier_offset, false) AS stalled
FROM offsets LEFT JOIN ride_messages AS message ON message.log_partition = offsets.log_partition
  AND logged_at <= checked_at AND log_offset >= coalesce(committed_offset + 1, -9223372036854775808)
GROUP BY 1, 2, 3, 4, earlier_offset"""


def _create_clustered_rides_table(
    spark: SparkSession, data_dir: str, database: Database
) -> Table:
    table = database.table(CLUSTERED_RIDES)
    table.append(table.packed(dataset.read(spark, data_dir, "rides")))
    return table


def _run_lookups(
    rides: Table,
    ride_ids: Sequence[str] | None,
    passenger_ids: Sequence[str],
    time_range: tuple[datetime, datetime],
) -> dict[str, lookups.LookupResult]:
    return {
        "ride": lookups.find_by_ride_ids(
            rides,
            (
                rides.read().agg(F.max("ride_id")).first()
                if ride_ids is None
                else ride_ids
            ),
        ),
        "passenger": lookups.find_by_passenger_ids(rides, passenger_ids),
        "hour": lookups.find_by_start_time(rides, *time_range),
    }


def ride_lookups(
    spark: SparkSession,
    data_dir: str,
    ride_ids: Sequence[str] | None = None,
    passenger_ids: Sequence[str] = WANTED_PASSENGERS,
    time_range: tuple[datetime, datetime] = WANTED_HOUR,
) -> DataFrame:
    """Load a clustered table and look up rides by ride ID (default: the maximum), passenger ID and time range."""
    rides = _create_clustered_rides_table(
        spark, data_dir, Database.scratch(spark, "lookups")
    )
    results = _run_lookups(rides, ride_ids, passenger_ids, time_range)
    ride_df, passenger_df, hour_df = (
        result.rides.select(lit(name).alias("lookup"), "*")
        for name, result in results.items()
    )
    return ride_df.union(passenger_df).union(hour_df)


RIDE_LOOKUPS_SQL = """
SELECT 'ride' AS lookup, * FROM rides WHERE ride_id = (SELECT max(ride_id) FROM rides)
UNION ALL SELECT 'passenger', * FROM rides WHERE passenger_id = 'passenger_0042'
UNION ALL SELECT 'hour', * FROM rides WHERE started_at >= '2024-02-29 14:00' AND started_at < '2024-02-29 15:00'"""


def lookup_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched, scanned and total row counts for each lookup in ``ride_lookups``."""
    rides = _create_clustered_rides_table(
        spark, data_dir, Database.scratch(spark, "lookups")
    )
    results = _run_lookups(rides, None, WANTED_PASSENGERS, WANTED_HOUR)
    total_rows = rides.read().count()
    costs = [
        (name, result.rides.count(), result.rows_read, total_rows)
        for name, result in results.items()
        if total_rows
    ]
    return create_small_df(
        spark, costs, "lookup string, rows_found long, rows_read long, table_rows long"
    )


def driver_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's weekly ride count, revenue and average fare from the dashboard's daily aggregates."""
    database = Database.scratch(spark, "day_totals")
    totals = DayTotals(
        _create_clustered_rides_table(spark, data_dir, database),
        database.table(get_day_totals_spec()),
    )
    totals.refresh()
    return totals.summarize(
        [RIDES, REVENUE, AVG_FARE],
        [GroupKey("event_date", "week"), GroupKey("driver_id")],
    )


DRIVER_WEEKS_SQL = """
SELECT date_trunc('week', event_date)::DATE AS week, driver_id, count(*) AS rides, sum(fare_usd) AS revenue,
       avg(fare_usd) AS avg_fare
FROM rides GROUP BY ALL"""


def driver_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's monthly ride count, revenue and average fare from the stored monthly aggregates."""
    database = Database.scratch(spark, "month_totals")
    totals = DayTotals.beside(
        _create_clustered_rides_table(spark, data_dir, database), database
    )
    totals.refresh()
    return totals.summarize(
        [RIDES, REVENUE, AVG_FARE],
        [GroupKey("event_date", "month"), GroupKey("driver_id")],
    )


DRIVER_MONTHS_SQL = """
SELECT date_trunc('month', event_date)::DATE AS month, driver_id, count(*) AS rides, sum(fare_usd) AS revenue,
       avg(fare_usd) AS avg_fare
FROM rides GROUP BY ALL"""
