"""Create, load and maintain a date-partitioned rides table."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from farebox import schemas
from farebox.functions.clock import time_bucket
from farebox.operators import erasure, maintenance
from farebox.operators.rides import with_event_date
from farebox.operators.summarize import REVENUE, RIDES
from farebox.plans import sql_parts
from farebox.session import create_small_df
from farebox.sources import catalog, dataset
from farebox.sources.catalog import Database
from farebox.sources.layout import packed
from farebox.sources.table import Table

LEAVING_PASSENGERS = ("passenger_0002", "passenger_0042", "passenger_0137")


def _create_rides_table(
    spark: SparkSession, data_dir: str, database: Database
) -> Table:
    table = database.rides()
    table.append(dataset.read(spark, data_dir, "rides"))
    return table


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the table, rerun the idempotent create, and list its columns from the catalog."""
    database = Database.scratch(spark, "describe")
    _create_rides_table(spark, data_dir, database)
    return catalog.describe_table(spark, database.rides().name)


DESCRIBE_TABLE_SQL = f"""
SELECT position::INT AS position, column_name,
       CASE WHEN column_name LIKE '%id' OR column_name = 'status' THEN 'string'
            WHEN column_name = 'started_at' THEN 'timestamp_ntz'
            WHEN column_name = 'event_date' THEN 'date' ELSE 'double' END AS data_type,
       true AS nullable, column_name = 'event_date' AS is_partition, (SELECT count(*) FROM rides) AS table_rows
FROM unnest({schemas.STORED_RIDE.names}) WITH ORDINALITY AS listed(column_name, position)"""


def dataset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the dataset's ride tables in the catalog and query each by name for its row count."""
    database = dataset.attach_tables(spark, data_dir, *dataset.TABLE_SCHEMAS)
    return database.sql(DATASET_TABLES_SQL)


DATASET_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS table_rows FROM {name}"
    for name in dataset.TABLE_SCHEMAS
)


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the events into a new table and return statistics for each date partition."""
    table = Database.scratch(spark, "backfill").rides()
    maintenance.backfill(table, dataset.read(spark, data_dir, "ride_events"))
    return maintenance.build_day_report(table)


def scan_days(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 2, 28, 18),
    end: datetime = datetime(2024, 3, 1, 6),
) -> DataFrame:
    """Load the rides and read a time range, pruning to the dates it spans plus the null-date partition."""
    table = _create_rides_table(spark, data_dir, Database.scratch(spark, "scan"))
    return maintenance.scan_time_range(table.read(), start, end, undated=True)


SCAN_DAYS_SQL = "FROM rides WHERE started_at >= '2024-02-28 18:00:00' AND started_at < '2024-03-01 06:00:00'"


def compact_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events as simulated hourly commits, compact the table, and compare file counts before and after."""
    table = Database.scratch(spark, "compact").rides()
    events_df = dataset.read(spark, data_dir, "ride_events")
    table.append(packed(with_event_date(events_df), time_bucket("arrived_at", "hour")))
    files_before_df = create_small_df(
        spark, maintenance.compact(table).items(), "day date, files_before bigint"
    )
    return (
        maintenance.build_day_report(table)
        .join(files_before_df, col("event_date").eqNullSafe(col("day")))
        .select(
            "event_date",
            "rides",
            "revenue",
            "files_before",
            col("files").alias("files_after"),
        )
    )


def reload_day_partitions(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 3, 10),
    last: date = date(2024, 3, 16),
) -> DataFrame:
    """Load the rides, overwrite a range of date partitions from the events, and return daily totals for the table."""
    table = _create_rides_table(spark, data_dir, Database.scratch(spark, "reload"))
    maintenance.reload_days(
        table, dataset.read(spark, data_dir, "ride_events"), first, last
    )
    driver_count = count_distinct("driver_id").alias("drivers")
    return (
        table.read()
        .groupBy("event_date")
        .agg(RIDES.expression(), REVENUE.expression(), driver_count)
    )


RELOAD_DAY_PARTITIONS_SQL = f"""
SELECT event_date, count(*) AS rides, sum(fare_usd) AS revenue, count(DISTINCT driver_id) AS drivers
FROM (FROM rides WHERE NOT coalesce(event_date BETWEEN '2024-03-10' AND '2024-03-16', false)
      UNION ALL FROM {sql_parts.EVENT_RIDES} WHERE event_date BETWEEN '2024-03-10' AND '2024-03-16')
GROUP BY event_date"""


def replay_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rides, run an insert-only merge of the events on ``ride_id``, and return the full table."""
    database = Database.scratch(spark, "merge")
    table = _create_rides_table(spark, data_dir, database)
    missing_id_table = database.table(maintenance.EVENTS_WITHOUT_ID)
    maintenance.merge_new_rides(
        table, dataset.read(spark, data_dir, "ride_events"), missing_id_table
    )
    return table.read()


REPLAY_MERGE_SQL = f"""
FROM rides UNION ALL
SELECT {sql_parts.RIDE_FIELDS_SQL}, started_at::DATE FROM ride_events ANTI JOIN rides USING (ride_id)
WHERE ride_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrival_no) = 1"""


def dedupe_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the rides and return it with the number of distinct versions per ride ID."""
    deduped_table = Database.scratch(spark, "dedupe").table(maintenance.DISTINCT_RIDES)
    maintenance.write_deduplicated(
        dataset.read(spark, data_dir, "rides"), deduped_table
    )
    return maintenance.with_version_count(
        deduped_table.read().select(*schemas.STORED_RIDE.names, "copies")
    )


DEDUPE_RIDES_SQL = """
SELECT *, CASE WHEN ride_id IS NOT NULL THEN count(*) OVER (PARTITION BY ride_id) END AS versions
FROM (SELECT *, count(*) AS copies FROM rides GROUP BY ALL)"""


def erase_passengers(
    spark: SparkSession,
    data_dir: str,
    passenger_ids: Sequence[str] = LEAVING_PASSENGERS,
) -> DataFrame:
    """Load the rides and the message log, erase passengers from both, and count erased and remaining rows per day.

    Both tables are private to this run, so the stale files containing the erased rows are deleted too.
    """
    database = Database.scratch(spark, "erase")
    rides_table = _create_rides_table(spark, data_dir, database)
    log_table = database.table(erasure.RETAINED_LOG)
    erasure.append_to_retained_log(
        dataset.read(spark, data_dir, "ride_messages"), log_table
    )

    report_rows = []
    for store, table, erase_fn in (
        ("table", rides_table, erasure.erase_rides),
        ("log", log_table, erasure.erase_messages),
    ):
        result = erase_fn(table, passenger_ids)
        for stale_dir in result.stale_folders:
            table.files.remove_scratch(stale_dir)
        remaining_counts = dict(
            table.read().groupBy(table.partition_by).count().collect()
        )
        report_rows += [
            (store, day, erased_count, remaining_counts.get(day, 0))
            for day, erased_count in result.erased.items()
        ]
    return create_small_df(
        spark, report_rows, "store string, day date, erased bigint, kept bigint"
    )


ERASE_PASSENGERS_SQL = f"""
SELECT store, day, count(*) FILTER (theirs) AS erased, count(*) FILTER (theirs IS NOT TRUE) AS kept
FROM (
  SELECT 'table' AS store, event_date AS day, passenger_id IN {LEAVING_PASSENGERS} AS theirs FROM rides
  UNION ALL
  SELECT 'log', logged_at::DATE,
         passenger_id IN {LEAVING_PASSENGERS} OR kind = 'malformed' AND {sql_parts.contains_any_id_sql(LEAVING_PASSENGERS)}
  FROM {sql_parts.DECODED_MESSAGES} JOIN ride_messages USING (log_partition, log_offset, logged_at)
)
GROUP BY ALL"""
