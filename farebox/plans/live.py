"""Plans whose results are maintained incrementally by streaming queries."""

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.messages import decode
from farebox.plans import sql_parts
from farebox.sources import dataset
from farebox.sources.catalog import Database
from farebox.sources.deliveries import Deliveries
from farebox.sources.log import FolderLog
from farebox.streaming import alerts, dedupe, totals, windows
from farebox.streaming.cards import LiveCards
from farebox.streaming.paced import OPEN_MINUTES, PACED_MINUTES, PacedMinutes
from farebox.streaming.runner import await_termination


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.read_stream(spark, data_dir, "ride_events")


def _build_daily_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries.daily(dataset.read(spark, data_dir, "ride_events"), "arrived_at")


def stream_live_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the six dashboard cards incrementally, reading each event once, and return the latest version."""
    cards = LiveCards(Database.scratch(spark, "live_cards"))
    await_termination(cards.publish(_read_event_stream(spark, data_dir)))
    return cards.read()


STREAM_LIVE_CARDS_SQL = f"FROM {sql_parts.cards('ride_events')}"


def stream_closed_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides in each one-minute window closed by the watermark."""
    minutes_table = Database.scratch(spark, "minutes").table(windows.CLOSED_MINUTES)
    await_termination(
        windows.close_minutes(_read_event_stream(spark, data_dir), minutes_table)
    )
    return minutes_table.read().select("minute", "rides")


STREAM_CLOSED_MINUTES_SQL = """
SELECT date_trunc('minute', started_at) AS minute, count(*) AS rides FROM ride_events GROUP BY 1
HAVING minute + INTERVAL 1 MINUTE <= (SELECT max(started_at) - INTERVAL 5 SECOND FROM ride_events)"""


def stream_closed_minutes_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed one-minute windows and their closing dates, restarting the stream for each daily delivery."""
    minutes_table = Database.scratch(spark, "minutes").table(windows.CLOSED_MINUTES)
    deliveries = _build_daily_deliveries(spark, data_dir)
    for day in deliveries:
        await_termination(
            windows.close_minutes(deliveries.stream(), minutes_table, today=day)
        )
    return minutes_table.read()


STREAM_CLOSED_MINUTES_RESUME_SQL = """
WITH marks AS (
  SELECT arrived_at::DATE AS day, max(max(started_at)) OVER (ORDER BY day) - INTERVAL 5 SECOND AS watermark
  FROM ride_events GROUP BY day
), closings AS (
  SELECT minute, min(day) AS closed_on
  FROM (SELECT DISTINCT date_trunc('minute', started_at) AS minute FROM ride_events)
  JOIN marks ON minute + INTERVAL 1 MINUTE <= watermark
  GROUP BY minute
)
SELECT minute, count(*) AS rides, closed_on
FROM ride_events JOIN closings ON date_trunc('minute', started_at) = minute AND arrived_at::DATE <= closed_on
GROUP BY minute, closed_on"""


def stream_backlog_minutes(
    spark: SparkSession, data_dir: str, max_bytes_per_batch: int = 1 << 30
) -> DataFrame:
    """Return closed one-minute windows from a backlog read in size-limited batches, with no ride dropped as late."""
    database = Database.scratch(spark, "backlog")
    paced_minutes = PacedMinutes(
        database.table(PACED_MINUTES), database.table(OPEN_MINUTES)
    )
    log = FolderLog(
        spark,
        dataset.get_table_path(data_dir, "ride_messages"),
        max_bytes_per_batch=max_bytes_per_batch,
    )
    paced_minutes.advance(decode(log.stream()))
    return paced_minutes.closed.read().select("minute", "rides")


STREAM_BACKLOG_MINUTES_SQL = f"""
WITH starts AS MATERIALIZED (FROM {sql_parts.DECODED_MESSAGES} WHERE started_at IS NOT NULL),
partitions AS (SELECT max(started_at) - INTERVAL 5 SECOND AS watermark FROM starts GROUP BY log_partition)
SELECT date_trunc('minute', started_at) AS minute, count(*) AS rides FROM starts GROUP BY 1
HAVING minute + INTERVAL 1 MINUTE <= (SELECT min(watermark) FROM partitions)"""


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides and cancellations per pickup cell in closed 15-minute windows that slide every 5 minutes."""
    demand_table = Database.scratch(spark, "demand").table(windows.CELL_DEMAND)
    await_termination(
        windows.map_demand(_read_event_stream(spark, data_dir), demand_table)
    )
    return demand_table.read()


STREAM_SLIDING_DEMAND_SQL = f"""
WITH used AS (FROM ride_events WHERE started_at IS NOT NULL AND {sql_parts.PICKUP_IN_BOX})
SELECT time_bucket(INTERVAL 5 MINUTE, started_at) - to_minutes(earlier) AS window_start,
       {sql_parts.cell("pickup", "cell")}, count(*) AS rides, count(*) FILTER (status = 'cancelled') AS cancelled
FROM used, (VALUES (0), (5), (10)) AS shifts(earlier)
GROUP BY 1, 2, 3
HAVING window_start + INTERVAL 15 MINUTE <= (SELECT max(started_at) - INTERVAL 5 SECOND FROM used)"""


def stream_driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's rides into shifts and return the shifts that have ended."""
    shifts_table = Database.scratch(spark, "shifts").table(windows.SHIFTS)
    await_termination(
        windows.end_shifts(_read_event_stream(spark, data_dir), shifts_table)
    )
    return shifts_table.read()


STREAM_DRIVER_SHIFTS_SQL = """
WITH used AS (
  SELECT *, started_at > lag(started_at) OVER (PARTITION BY driver_id ORDER BY started_at) + INTERVAL 1 HOUR AS begins
  FROM ride_events WHERE driver_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT driver_id, min(started_at) AS shift_start, max(started_at) AS last_start, count(*) AS rides,
       sum(fare_usd) AS revenue
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY driver_id ORDER BY started_at) AS shift FROM used)
GROUP BY driver_id, shift
HAVING last_start + INTERVAL 1 HOUR <= (SELECT max(started_at) - INTERVAL 5 SECOND FROM used)"""


def stream_dedupe_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream by ride ID, keeping the first arrival, and return the resulting table."""
    table = Database.scratch(spark, "first_arrivals").table(dedupe.FIRST_ARRIVALS)
    await_termination(
        dedupe.store_first_arrivals(_read_event_stream(spark, data_dir), table)
    )
    return table.read()


STREAM_DEDUPE_RIDES_SQL = f"""
SELECT arrival_no, {sql_parts.RIDE_FIELDS_SQL}, started_at::DATE AS event_date FROM ride_events
QUALIFY ride_id IS NULL OR row_number() OVER (PARTITION BY ride_id ORDER BY arrival_no) = 1"""


def stream_driver_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each driver's running totals and latest ride from the event stream, and return the final state."""
    table = Database.scratch(spark, "drivers").table(totals.DRIVER_STATE)
    await_termination(
        totals.upsert_driver_state(_read_event_stream(spark, data_dir), table)
    )
    return totals.read_driver_state(table)


STREAM_DRIVER_STATE_SQL = """
WITH latest AS (
  SELECT driver_id, started_at AS last_started_at, ride_id AS last_ride_id, status AS last_status,
         dropoff_lat AS last_lat, dropoff_lon AS last_lon
  FROM ride_events WHERE started_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY started_at DESC, arrival_no DESC) = 1
)
FROM (SELECT driver_id, count(*) AS rides, sum(fare_usd) AS revenue FROM ride_events
      WHERE driver_id IS NOT NULL GROUP BY driver_id)
LEFT JOIN latest USING (driver_id)"""


def daily_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily delivery into a rollup of rides and revenue by date and driver, and return the rollup."""
    table = Database.scratch(spark, "rollup").table(totals.DAILY_ROLLUP)
    deliveries = _build_daily_deliveries(spark, data_dir)
    for _ in deliveries:
        await_termination(totals.upsert_daily_rollup(deliveries.stream(), table))
    return totals.read_daily_rollup(table)


DAILY_ROLLUP_UPSERT_SQL = """
SELECT started_at::DATE AS event_date, driver_id, count(*) AS rides, sum(fare_usd) AS revenue,
       avg(fare_usd) AS avg_fare, max(arrived_at)::DATE AS updated_on
FROM ride_events GROUP BY ALL"""


def stream_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each event whose passenger started another ride at the same time or up to a minute before."""
    database = Database.scratch(spark, "bookings")
    alerts_table = database.table(alerts.BOOKING_ALERTS)
    starts_table = database.table(alerts.RIDE_STARTS)
    await_termination(
        alerts.alert_double_bookings(
            _read_event_stream(spark, data_dir), alerts_table, starts_table
        )
    )
    return alerts_table.read().drop("event_date")


STREAM_DOUBLE_BOOKINGS_SQL = """
SELECT own.arrival_no, own.ride_id, own.passenger_id, own.started_at, count(DISTINCT rival.ride_id) AS other_rides
FROM ride_events AS own JOIN ride_events AS rival
  ON own.passenger_id = rival.passenger_id AND own.ride_id <> rival.ride_id
 AND rival.started_at BETWEEN own.started_at - INTERVAL 60 SECOND AND own.started_at
GROUP BY ALL"""
