"""Streaming ingest plans: backlog processing, restart recovery, strict mode, monitoring and dashboard refresh."""

import logging
import time
from collections import Counter
from dataclasses import astuple
from datetime import date
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from farebox import jobs, schemas
from farebox.functions.clock import date_of
from farebox.operators import dashboard
from farebox.operators.messages import decode, build_fault_report, count_by_kind
from farebox.operators.summarize import REVENUE, RIDES, GroupKey, summarize
from farebox.plans import sql_parts
from farebox.session import materialize, create_small_df
from farebox.sources import dataset
from farebox.sources.catalog import Database
from farebox.sources.deliveries import BACKLOG_DATE, Deliveries
from farebox.sources.live_table import LiveTable
from farebox.sources.log import FolderLog
from farebox.sources.table import Table
from farebox.streaming import redrive
from farebox.streaming.freshness import REFRESHED_CARDS, FreshnessMonitor
from farebox.streaming.ingest import (
    Ingest,
    MalformedMessage,
    add_message_fields,
    start_ingest,
    store_events,
)
from farebox.streaming.replay import ingest_deliveries
from farebox.streaming.runner import DRAIN, Run, await_termination

logger = logging.getLogger(__name__)

# Start date of the second delivery, for plans that split the input in two.
MIDWEEK = date(2024, 3, 13)

# Fields that producers added to their messages, and the date from which the table schema includes them.
NEW_FIELDS = schemas.columns(app_version=schemas.TEXT, tip_usd=schemas.DOUBLE)
NEW_FIELDS_FROM = date(2024, 3, 14)


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _compute_daily_totals(rides: Table) -> DataFrame:
    return summarize(rides.read(), [RIDES, REVENUE], [GroupKey("event_date")])


def _ingest_log(log: DataFrame) -> LiveTable:
    ingest = start_ingest(log, Database.scratch(log.sparkSession, "ingest"))
    ingest.wait()
    return ingest.rides


def ride_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a new table, with malformed messages quarantined, and return the table."""
    return _ingest_log(dataset.read_stream(spark, data_dir, "ride_messages")).read()


RIDE_STREAM_INGEST_SQL = f"FROM {sql_parts.LOGGED_RIDES}"


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log and summarize the quarantined messages by date and fault type."""
    return build_fault_report(
        _ingest_log(dataset.read_stream(spark, data_dir, "ride_messages")).quarantine()
    )


QUARANTINE_REPORT_SQL = f"""
WITH faults AS (
  SELECT log_partition, log_offset, logged_at,
         CASE WHEN text IS NULL THEN 'not_utf8' WHEN object IS NULL THEN 'not_a_json_object'
              WHEN (log_partition, log_offset) IN (
                SELECT log_partition, log_offset FROM {sql_parts.JSON_FIELDS}
                WHERE field IN {sql_parts.NUMERIC_FIELDS} AND NOT ({sql_parts.IS_NUMBER} OR json_type = 'null'))
              THEN 'bad_number' ELSE 'bad_time' END AS fault
  FROM {sql_parts.JSON_OBJECTS}
  SEMI JOIN (FROM {sql_parts.DECODED_MESSAGES} WHERE kind = 'malformed') USING (log_partition, log_offset)
)
SELECT logged_at::DATE AS logged_date, fault, count(*) OVER (PARTITION BY logged_date, fault) AS messages,
       logged_at, log_partition, log_offset
FROM faults
QUALIFY row_number() OVER (PARTITION BY logged_date, fault ORDER BY logged_at, log_partition, log_offset) = 1"""


def quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log, redrive the quarantine twice, and return the outcome for each malformed message.

    The second redrive is a no-op. ``table_rows`` is the final row count of the rides table.
    """
    log = dataset.read_stream(spark, data_dir, "ride_messages")
    rides = _ingest_log(log)
    for _ in range(2):
        jobs.redrive_quarantine(log, rides.database)
    return redrive.get_redrive_outcomes(rides.database).withColumn(
        "table_rows", lit(rides.read().count()).cast("long")
    )


QUARANTINE_REDRIVE_SQL = f"""
WITH decoded AS (FROM {sql_parts.DECODED_MESSAGES}), mended AS (FROM {sql_parts.REPAIRED_MESSAGES} WHERE kind = 'well_formed'),
outcomes AS (
  SELECT log_partition, log_offset, if(mended.kind IS NULL, 'quarantined', 'repaired') AS outcome,
         {", ".join(f"mended.{name}" for name in schemas.RIDE_FIELDS)}, mended.started_at::DATE AS event_date
  FROM decoded LEFT JOIN mended USING (log_partition, log_offset) WHERE decoded.kind = 'malformed'
)
SELECT *, (SELECT count(*) FROM mended) AS table_rows FROM outcomes"""


def ingest_add_columns(
    spark: SparkSession,
    data_dir: str,
    fields: StructType = NEW_FIELDS,
    cutoff_date: date = NEW_FIELDS_FROM,
) -> DataFrame:
    """Ingest the messages before ``cutoff_date``, add ``fields`` to the schema, resume, and return the full table."""
    database = Database.scratch(spark, "add_columns")
    deliveries = Deliveries.cut_at(
        dataset.read(spark, data_dir, "ride_messages"), "logged_at", cutoff_date
    )
    deliveries.deliver(BACKLOG_DATE)
    Ingest(deliveries.stream(), database.rides()).wait()
    rides = add_message_fields(database.rides(), fields)
    deliveries.deliver(cutoff_date)
    Ingest(deliveries.stream(), rides).wait()
    return rides.read().select(*schemas.STORED_RIDE.names, *fields.names)


INGEST_ADD_COLUMNS_SQL = f"""
SELECT {sql_parts.RIDE_FIELDS_SQL}, started_at::DATE AS event_date, app_version, tip_usd
FROM {sql_parts.DECODED_MESSAGES} LEFT JOIN (
  SELECT log_partition, log_offset, max(value) FILTER (field = 'app_version') AS app_version,
         max(try_cast(value AS DOUBLE)) FILTER (field = 'tip_usd' AND {sql_parts.IS_NUMBER}) AS tip_usd
  FROM {sql_parts.JSON_FIELDS} WHERE logged_at >= '{NEW_FIELDS_FROM}' GROUP BY ALL
) USING (log_partition, log_offset)
WHERE kind = 'well_formed'"""


def messages_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw log into a new table and build the six dashboard cards from it."""
    log = dataset.read_stream(spark, data_dir, "ride_messages")
    return jobs.ingest_and_build_dashboard(log, Database.scratch(spark, "chain"))


MESSAGES_TO_DASHBOARD_SQL = f"FROM {sql_parts.cards(sql_parts.LOGGED_RIDES)}"


def trips_to_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw trips to a new log, ingest it into a new table, and return the status summary."""
    database = Database.scratch(spark, "chain")
    log = FolderLog(spark, f"{database.folder}/log")
    return jobs.publish_and_summarize(
        dataset.read(spark, data_dir, "raw_trips"), log, database
    )


TRIPS_TO_STATUS_SUMMARY_SQL = sql_parts.status_summary(sql_parts.PRICED_TRIPS)


def ingest_restart_exactly_once(
    spark: SparkSession, data_dir: str, cutoff_date: date = MIDWEEK
) -> DataFrame:
    """Return the table's daily totals after a simulated crash, a restart, and another restart with no new data.

    The first run ingests the messages before ``cutoff_date``. Its last checkpoint commit file is then renamed
    to simulate a crash between the table commit and the checkpoint commit.
    """
    rides = Database.scratch(spark, "restart").rides()
    deliveries = Deliveries.cut_at(
        dataset.read(spark, data_dir, "ride_messages"), "logged_at", cutoff_date
    )

    def run_ingest(run_number: int) -> DataFrame:
        Ingest(deliveries.stream(), rides).wait()
        return materialize(
            _compute_daily_totals(rides).select(lit(run_number).alias("run"), "*")
        )

    deliveries.deliver(BACKLOG_DATE)
    first_run_df = run_ingest(1)
    commits_dir = f"{DRAIN.checkpoint_for(rides)}/commits"
    for last_batch_id in sorted(
        filter(str.isdigit, rides.files.names(commits_dir)), key=int
    )[-1:]:
        rides.files.rename(
            f"{commits_dir}/{last_batch_id}", f"{commits_dir}/{last_batch_id}.withdrawn"
        )
    deliveries.deliver(cutoff_date)
    return _union_all([first_run_df, run_ingest(2), run_ingest(3)])


INGEST_RESTART_EXACTLY_ONCE_SQL = f"""
SELECT run, started_at::DATE AS event_date, count(*) AS rides, sum(fare_usd) AS revenue
FROM {sql_parts.DECODED_MESSAGES} JOIN (VALUES (1), (2), (3)) AS runs(run) ON run > 1 OR logged_at < '{MIDWEEK}'
WHERE kind = 'well_formed' GROUP BY ALL"""


def ingest_stop_on_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily deliveries in strict mode and report each as committed, failed or waiting."""
    log = dataset.read(spark, data_dir, "ride_messages")
    rides = Database.scratch(spark, "strict").rides()
    deliveries = Deliveries.daily(log, "logged_at")
    outcomes = []
    try:
        for report in ingest_deliveries(deliveries, rides, strict=True):
            outcomes.append((report.logged_date, "committed", report.stored))
    except MalformedMessage as exc:
        logger.error("The ingest stopped: %s.", exc)
        failed_delivery_rows = rides.read().count() - sum(
            stored_rows for _, _, stored_rows in outcomes
        )
        outcomes.append(
            (deliveries.dates[len(outcomes)], "failed", failed_delivery_rows)
        )
    outcomes += [(day, "waiting", 0) for day in deliveries.dates[len(outcomes) :]]

    return (
        decode(log)
        .groupBy(date_of("logged_at").alias("logged_date"))
        .agg(*count_by_kind())
        .join(
            create_small_df(
                spark, outcomes, "logged_date date, outcome string, stored_rows bigint"
            ),
            "logged_date",
        )
        .select("logged_date", "messages", "malformed", "outcome", "stored_rows")
    )


INGEST_STOP_ON_MALFORMED_SQL = f"""
WITH days AS (
  SELECT logged_at::DATE AS logged_date, count(*) AS messages, count(*) FILTER (kind = 'malformed') AS malformed,
         count(*) FILTER (kind = 'well_formed') AS good
  FROM {sql_parts.DECODED_MESSAGES} GROUP BY 1
)
SELECT logged_date, messages, malformed,
       CASE WHEN logged_date > failed_on THEN 'waiting' WHEN logged_date = failed_on THEN 'failed'
            ELSE 'committed' END AS outcome,
       CASE WHEN logged_date >= failed_on THEN 0 ELSE good END AS stored_rows
FROM (SELECT *, min(logged_date) FILTER (malformed > 0) OVER () AS failed_on FROM days)"""


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the messages read, stored and skipped, and the ingest duration, for each daily delivery."""
    deliveries = Deliveries.daily(
        dataset.read(spark, data_dir, "ride_messages"), "logged_at"
    )
    reports = list(
        ingest_deliveries(deliveries, Database.scratch(spark, "progress").rides())
    )
    running_totals = accumulate(report.stored for report in reports)
    return create_small_df(
        spark,
        [
            (*astuple(report)[:-1], total_stored, report.seconds)
            for report, total_stored in zip(reports, running_totals)
        ],
        "logged_date date, messages bigint, stored bigint, blank bigint, malformed bigint, "
        "stored_so_far bigint, seconds double",
    )


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each daily delivery added to each date partition, by querying the table."""
    rides = Database.scratch(spark, "late_rows").rides()
    deliveries = Deliveries.daily(
        dataset.read(spark, data_dir, "ride_events"), "arrived_at"
    )
    deltas, previous_counts = [], Counter()
    for arrived_date in deliveries:
        await_termination(store_events(deliveries.stream(), rides))
        counts = Counter(dict(rides.read().groupBy("event_date").count().collect()))
        deltas += [
            (arrived_date, day, added, counts[day])
            for day, added in (counts - previous_counts).items()
        ]
        previous_counts = counts
    return create_small_df(
        spark,
        deltas,
        "arrived_date date, event_date date, added_rows bigint, total_rows bigint",
    )


STREAM_LATE_ROWS_SQL = """
SELECT *, (sum(added_rows) OVER (PARTITION BY event_date ORDER BY arrived_date))::BIGINT AS total_rows
FROM (SELECT arrived_at::DATE AS arrived_date, started_at::DATE AS event_date, count(*) AS added_rows
      FROM ride_events GROUP BY ALL)"""


def dashboard_refresh_after_commit(
    spark: SparkSession, data_dir: str, cutoff_date: date = MIDWEEK
) -> DataFrame:
    """Return the dashboard cards for the empty table, the events before ``cutoff_date``, and all events."""
    rides = Database.scratch(spark, "refresh").rides()
    deliveries = Deliveries.cut_at(
        dataset.read(spark, data_dir, "ride_events"), "arrived_at", cutoff_date
    )

    def refresh_dashboard(refresh_number: int) -> DataFrame:
        return materialize(
            dashboard.refresh(spark, rides.name).select(
                lit(refresh_number).alias("refresh"), "*"
            )
        )

    snapshots = [refresh_dashboard(0)]
    for day in (BACKLOG_DATE, cutoff_date):
        deliveries.deliver(day)
        await_termination(store_events(deliveries.stream(), rides))
        snapshots.append(refresh_dashboard(len(snapshots)))
    return _union_all(snapshots)


DASHBOARD_REFRESH_AFTER_COMMIT_SQL = " UNION ALL ".join(
    f"SELECT {refresh_number} AS refresh, * FROM {sql_parts.cards(f'(FROM ride_events WHERE {predicate})')}"
    for refresh_number, predicate in enumerate(
        ("false", f"arrived_at < '{MIDWEEK}'", "true")
    )
)


def dashboard_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed daily deliveries to a running ingest and measure the latency from each delivery to the dashboard.

    The ingest commits as soon as it can, so the delays reflect processing time only. The rest of the
    freshness limit is the budget for the commit and refresh intervals.
    """
    database = Database.scratch(spark, "freshness")
    rides = LiveTable(database).create()
    cards = database.table(REFRESHED_CARDS)
    deliveries = Deliveries.daily(
        dataset.read(spark, data_dir, "ride_messages"), "logged_at"
    )
    log = FolderLog(spark, deliveries.landing, nested=True)
    ingest = Ingest(log.stream(), rides, Run(every_seconds=0))
    monitor = FreshnessMonitor(log, ingest, rides, cards)
    measurements = []
    try:
        for day in deliveries:
            delivered_at = time.time()
            ingest.catch_up()
            measurements.append((day, *astuple(monitor.refresh(delivered_at))))
    finally:
        ingest.stop()
    return create_small_df(
        spark,
        measurements,
        "logged_date date, total_rides bigint, new_rides bigint, overdue_rides bigint, delay_seconds double, "
        "waiting_messages bigint, waiting_seconds double, alert string, stalled_partitions array<bigint>",
    )
