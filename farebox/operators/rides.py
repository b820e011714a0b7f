"""Build rides from raw trips, decoded events, or any table with a key and a timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, greatest, lit

from farebox import domain
from farebox.functions import draws
from farebox.functions.clock import date_of, time_bucket
from farebox.functions.geo import point_from_columns
from farebox.functions.labels import digest, padded_id, surrogate_id
from farebox.functions.tariff import billed_fare, billed_km, fast_round
from farebox.schemas import COORDINATES, RIDE_FIELDS, STORED_RIDE


def with_event_date(rides: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column: the ride's start date, regardless of its arrival time."""
    return rides.withColumn("event_date", date_of("started_at"))


def table_rows(rides: DataFrame) -> DataFrame:
    """Select the eleven ride fields unchanged and add ``event_date``."""
    return with_event_date(rides.select(*RIDE_FIELDS))


def price(trips: DataFrame) -> DataFrame:
    """Add ``distance_km`` and ``fare_usd``, and round the coordinates for storage.

    The order matters: distance comes from the unrounded coordinates, the fare from the rounded distance.
    """
    return (
        trips.withColumn("distance_km", billed_km())
        .withColumn("fare_usd", billed_fare("distance_km", col("rate_per_km")))
        .withColumns(
            {name: fast_round(name, domain.COORDINATE_DECIMALS) for name in COORDINATES}
        )
    )


def build_rides_from_trips(trips: DataFrame) -> DataFrame:
    """Price raw trips and assign their ids. Ride ids are deterministic across runs."""
    derived_cols = {
        "ride_id": surrogate_id("trip_id", "trip"),
        "driver_id": padded_id("driver_no", *domain.DRIVER_ID_FORMAT),
        "passenger_id": padded_id("passenger_no", *domain.PASSENGER_ID_FORMAT),
        "started_at": time_bucket("started_at", "second"),
    }
    return price(trips).withColumns(derived_cols).select(*RIDE_FIELDS)


def derive_rides(df: DataFrame, key: str, time: str) -> DataFrame:
    """Generate one synthetic ride per row of ``df``, seeded only by its ``key``. For demos and load tests.

    Pseudorandom values come from MD5 and amounts are rounded as integers, so any SQL engine can reproduce the result.
    """
    hashed = df.select(
        surrogate_id(key, "id").alias("ride_id"),
        time_bucket(col(time).cast("timestamp_ntz"), "second").alias("started_at"),
        digest(key, "geo").alias("places"),
        digest(key, "attr").alias("details"),
    )
    driver_hash, passenger_hash, rate_hash, status_hash = draws.split_hex_digest(
        "details"
    )
    bounds = (domain.LATITUDE_BOUNDS, domain.LONGITUDE_BOUNDS) * 2
    generated = hashed.withColumns(
        {
            **dict(
                zip(
                    COORDINATES,
                    map(
                        draws.coordinate_steps, draws.split_hex_digest("places"), bounds
                    ),
                )
            ),
            "driver_no": draws.uniform_int(driver_hash, 1, domain.NUM_DRIVERS),
            "passenger_no": draws.uniform_int(passenger_hash, 1, domain.NUM_PASSENGERS),
            "mills_per_km": draws.uniform_int(
                rate_hash, *(round(bound * 1000) for bound in domain.RATES_PER_KM)
            ),
            "status": draws.weighted_choice(status_hash, domain.STATUS_WEIGHTS),
        }
    )
    decametres = floor(
        point_from_columns("pickup").km_to(point_from_columns("dropoff"))
        / (draws.STEPS_PER_DEGREE / 100)
        + 0.5
    )
    fare_cents = floor((col("decametres") * col("mills_per_km") + 500) / 1000)
    rides = generated.withColumn("decametres", decametres).withColumns(
        {
            **{name: col(name) / draws.STEPS_PER_DEGREE for name in COORDINATES},
            "driver_id": padded_id("driver_no", *domain.DRIVER_ID_FORMAT),
            "passenger_id": padded_id("passenger_no", *domain.PASSENGER_ID_FORMAT),
            "distance_km": col("decametres") / 100,
            "fare_usd": greatest(fare_cents / 100, lit(domain.MINIMUM_FARE)),
        }
    )
    return with_event_date(rides).select(*STORED_RIDE.names)
