"""Row-level ride transformations that require no shuffle."""

from pyspark.sql import DataFrame, SparkSession

from farebox import domain
from farebox.functions import clock, draws, labels
from farebox.operators import rides
from farebox.plans import sql_parts
from farebox.schemas import COORDINATES
from farebox.sources import dataset


def price_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw trip's distance, fare, and coordinates rounded to storage precision."""
    priced_df = rides.price(dataset.read(spark, data_dir, "raw_trips"))
    return priced_df.select("trip_id", *COORDINATES, "distance_km", "fare_usd")


PRICE_TRIPS_SQL = f"SELECT trip_id, {', '.join(COORDINATES)}, distance_km, fare_usd FROM {sql_parts.PRICED_TRIPS}"


def point_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each trip's location with a deterministic point sampled uniformly from the service bounding box."""
    lat, lon = draws.point_in_box("trip_id")
    return dataset.read(spark, data_dir, "raw_trips").select(
        "trip_id", lat.alias("lat"), lon.alias("lon")
    )


def weighted_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trip a deterministic status, sampled with the default status weights."""
    category = draws.weighted_choice(
        draws.random_hash("trip_id", "category"), domain.STATUS_WEIGHTS
    )
    return dataset.read(spark, data_dir, "raw_trips").select(
        "trip_id", category.alias("category")
    )


def derive_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic rides from the keys and timestamps of the ``events`` table."""
    return rides.derive_rides(
        dataset.read(spark, data_dir, "events"), key="event_id", time="ts"
    )


def _split_digest_sql(digest: str) -> str:
    return ", ".join(
        f"('0x' || {digest}[{8 * n - 7}:{8 * n}])::BIGINT AS {digest}{n}"
        for n in (1, 2, 3, 4)
    )


DERIVE_RIDES_SQL = f"""
WITH hashed AS (
  SELECT ts, md5('id:' || event_id) AS a, md5('geo:' || event_id) AS g, md5('attr:' || event_id) AS b FROM events
), drawn AS (
  SELECT ts, a, {_split_digest_sql("g")}, {_split_digest_sql("b")},
         40477000 + g1 % 440001 AS pickup_lat, -74259000 + g2 % 559001 AS pickup_lon,
         40477000 + g3 % 440001 AS dropoff_lat, -74259000 + g4 % 559001 AS dropoff_lon,
         floor({sql_parts.ROUTE_KM} / 1e4 + 0.5)::BIGINT AS c
  FROM hashed
)
SELECT {sql_parts.surrogate_id_sql("a")} AS ride_id,
       printf('driver_%03d', 1 + b1 % 200) AS driver_id, printf('passenger_%04d', 1 + b2 % 500) AS passenger_id,
       {", ".join(f"{name} / 1e6 AS {name}" for name in COORDINATES)},
       c / 1e2 AS distance_km, greatest(300, (c * (1800 + b3 % 1401) + 500) // 1000) / 1e2 AS fare_usd,
       CASE WHEN b4 % 20 < 14 THEN 'completed' WHEN b4 % 20 < 17 THEN 'cancelled' ELSE 'in_progress' END AS status,
       date_trunc('second', ts) AS started_at, ts::DATE AS event_date
FROM drawn"""


def project_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each ride event onto the rides table schema, as ingestion does."""
    return rides.table_rows(dataset.read(spark, data_dir, "ride_events"))


PROJECT_RIDES_SQL = f"FROM {sql_parts.EVENT_RIDES}"


def trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's start time as a stored timestamp, partition date, minute bucket and wire-format string."""
    return dataset.read(spark, data_dir, "raw_trips").select(
        "trip_id",
        clock.time_bucket("started_at", "millisecond").alias("started_at"),
        clock.date_of("started_at").alias("event_date"),
        clock.time_bucket("started_at", "minute").alias("minute"),
        clock.format_to_second("started_at").alias("wire_time"),
    )


TRIP_TIMES_SQL = """
SELECT trip_id, date_trunc('millisecond', started_at) AS started_at, started_at::DATE AS event_date,
       date_trunc('minute', started_at) AS minute, strftime(started_at, '%Y-%m-%d %H:%M:%S') AS wire_time
FROM raw_trips"""


def trip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's surrogate ride ID and its zero-padded driver and passenger IDs."""
    return dataset.read(spark, data_dir, "raw_trips").select(
        "trip_id",
        labels.surrogate_id("trip_id", "trip").alias("ride_id"),
        labels.padded_id("driver_no", *domain.DRIVER_ID_FORMAT).alias("driver_id"),
        labels.padded_id("passenger_no", *domain.PASSENGER_ID_FORMAT).alias(
            "passenger_id"
        ),
    )


TRIP_LABELS_SQL = f"""
SELECT trip_id, {sql_parts.surrogate_id_sql("digest")} AS ride_id,
       {sql_parts.label("driver_no", "driver_", 3)} AS driver_id,
       {sql_parts.label("passenger_no", "passenger_", 4)} AS passenger_id
FROM (SELECT *, md5('trip:' || trip_id) AS digest FROM raw_trips)"""
