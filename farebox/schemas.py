"""Schema definitions. All columns are nullable, and all timestamps are UTC values stored as ``TIMESTAMP_NTZ``."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
TEXT_ARRAY = ArrayType(TEXT)


def columns(*base_schemas: StructType, **extra_fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``extra_fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in extra_fields.items()]
    )


def get_field_names_by_type(schema: StructType, data_type: DataType) -> list[str]:
    return [field.name for field in schema if field.dataType == data_type]


# A ride, with fields in wire-format order.
RIDE = columns(
    ride_id=TEXT,
    driver_id=TEXT,
    passenger_id=TEXT,
    pickup_lat=DOUBLE,
    pickup_lon=DOUBLE,
    dropoff_lat=DOUBLE,
    dropoff_lon=DOUBLE,
    distance_km=DOUBLE,
    fare_usd=DOUBLE,
    status=TEXT,
    started_at=TIME,
)
RIDE_FIELDS = tuple(RIDE.names)
COORDINATES = ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")

# A row of the rides table, which is partitioned by ``event_date``.
STORED_RIDE = columns(RIDE, event_date=DATE)

# A decoded ride with its arrival sequence number and timestamp.
RIDE_EVENT = columns(columns(arrival_no=LONG), RIDE, arrived_at=TIME)

# A raw message with its log partition and offset.
MESSAGE = columns(
    msg_key=BYTES, msg_value=BYTES, log_partition=LONG, log_offset=LONG, logged_at=TIME
)

# A malformed message quarantined during ingestion, partitioned by the date it was appended to the log.
QUARANTINED_MESSAGE = columns(MESSAGE, fault=TEXT, logged_date=DATE)

# An offset commit attempt for one log partition. ``committed_at`` is null if the commit failed.
INGEST_COMMIT = columns(
    commit_no=LONG, log_partition=LONG, last_offset=LONG, committed_at=TIME
)

# A dashboard refresh, which reads the data committed as of ``began_at``. ``shown_at`` is null if it failed.
DASHBOARD_REFRESH = columns(refresh_no=LONG, began_at=TIME, shown_at=TIME)

# A trip before pricing and ID assignment.
RAW_TRIP = columns(
    trip_id=LONG,
    driver_no=LONG,
    passenger_no=LONG,
    **dict.fromkeys(COORDINATES, DOUBLE),
    rate_per_km=DOUBLE,
    status=TEXT,
    started_at=TIME,
)

# The saved query definition for a dashboard card.
SAVED_CARD = columns(
    card_id=LONG,
    title=TEXT,
    display=TEXT,
    measure=TEXT,
    measure_field=TEXT,
    group_field=TEXT,
    time_unit=TEXT,
    sort_dir=TEXT,
    row_limit=INT,
)

# A single metric value on the dashboard.
CARD_VALUE = columns(card=TEXT, label=TEXT, value=DOUBLE)
