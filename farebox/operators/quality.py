"""Data quality checks on stored rides: validation, fare auditing, column profiling and reconciliation with the log."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from farebox import domain
from farebox.functions.basics import any_of, null_safe_isin, all_not_null, matches_fully
from farebox.functions.geo import route_km
from farebox.functions.labels import UUID_PATTERN, padded_id_pattern
from farebox.functions.tariff import metered_fare
from farebox.operators.rides import table_rows, with_event_date
from farebox.schemas import DATE, RIDE, RIDE_FIELDS, STORED_RIDE, TEXT_ARRAY, columns
from farebox.session import materialize, settings
from farebox.sources.catalog import RIDES_TABLE, Database
from farebox.sources.layout import balanced
from farebox.sources.table import Table, TableSpec

# The billed distance along the diagonal of the service box.
MAX_RIDE_KM = 78.96

# Maximum rounding error in a stored distance and in a fare.
DISTANCE_TOLERANCE_KM = 0.011
FARE_TOLERANCE = 0.005

# Profiling unpivots all columns into three typed slots. Each maps to (accepted source types, target type).
_TYPE_SLOTS = {
    "text": (StringType, "string"),
    "number": (NumericType, "double"),
    "time": (DateType | TimestampNTZType, "timestamp_ntz"),
}

_FAILED_RIDES = TableSpec(
    "failed", columns(RIDE, broken_rules=TEXT_ARRAY, event_date=DATE), "event_date"
)


def rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true when a ride violates it. Only ``missing_field`` flags nulls."""
    endpoints = ("pickup", "dropoff")
    return {
        "missing_field": ~all_not_null(*RIDE_FIELDS),
        "bad_id": (
            ~matches_fully("ride_id", UUID_PATTERN)
            | ~matches_fully("driver_id", padded_id_pattern(*domain.DRIVER_ID_FORMAT))
            | ~matches_fully(
                "passenger_id", padded_id_pattern(*domain.PASSENGER_ID_FORMAT)
            )
        ),
        "bad_status": ~col("status").isin(*domain.STATUS_WEIGHTS),
        "outside_box": any_of(
            ~col(f"{end}_lat").between(*domain.LATITUDE_BOUNDS)
            | ~col(f"{end}_lon").between(*domain.LONGITUDE_BOUNDS)
            for end in endpoints
        ),
        "bad_amount": (col("fare_usd") < domain.MINIMUM_FARE)
        | ~col("distance_km").between(0, MAX_RIDE_KM),
    }


def with_broken_rules(rides: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that a ride violates."""
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules().items())
    )
    return rides.withColumn("broken_rules", array_compact(violations))


@dataclass(frozen=True)
class ValidationResult:
    clean: Table
    quarantined: Table

    def report(self) -> DataFrame:
        """Return daily counts of rides across both tables, violations of each rule and rides that fail any rule."""
        rides = self.quarantined.read().unionByName(
            self.clean.read(), allowMissingColumns=True
        )
        return rides.groupBy("event_date").agg(
            F.count("*").alias("rides"),
            *(
                count_if(array_contains("broken_rules", name)).alias(name)
                for name in rules()
            ),
            F.count("broken_rules").alias("failed"),
        )


def validate_rides(
    rides: DataFrame, database: Database, name: str = "validated"
) -> ValidationResult:
    """Split rides into the new tables ``<name>_clean`` and ``<name>_quarantined``.

    A single write populates both tables, so each row is read once and written to exactly one of them.
    """
    validation_status = when(size("broken_rules") == 0, "clean").otherwise(
        "quarantined"
    )
    layout = balanced(with_broken_rules(rides.select(*STORED_RIDE.names)), "event_date")
    with settings(rides.sparkSession, layout.settings):
        writer = layout.rows.withColumn("verdict", validation_status).write
        writer.parquet(
            f"{database.folder}/{name}", partitionBy=["verdict", "event_date"]
        )
    return ValidationResult(
        database.table(RIDES_TABLE.named(f"{name}_clean"), f"{name}/verdict=clean"),
        database.table(
            _FAILED_RIDES.named(f"{name}_quarantined"), f"{name}/verdict=quarantined"
        ),
    )


def find_fare_anomalies(rides: DataFrame) -> DataFrame:
    """Return one row for each distance inconsistent with its coordinates and each fare outside the tariff range."""
    km, fare = col("distance_km"), col("fare_usd")
    min_fare, max_fare = (metered_fare(km, lit(rate)) for rate in domain.RATES_PER_KM)
    checks = {
        "distance": (F.abs(km - route_km()) > DISTANCE_TOLERANCE_KM, km, route_km()),
        "fare_low": (min_fare - fare > FARE_TOLERANCE, fare, min_fare),
        "fare_high": (fare - max_fare > FARE_TOLERANCE, fare, max_fare),
    }
    findings = [
        when(
            failed,
            struct(
                lit(name).alias("finding"),
                actual.alias("actual"),
                expected.alias("expected"),
            ),
        )
        for name, (failed, actual, expected) in checks.items()
    ]
    anomalous_rides = rides.where(any_of(failed for failed, _, _ in checks.values()))
    return anomalous_rides.select(
        "ride_id", "driver_id", "started_at", inline(array_compact(array(*findings)))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null count, exact distinct count and value range.

    A single scan computes the value counts of every column, and the statistics are derived from those counts.
    Columns must be of string, numeric, date or ``timestamp_ntz`` type.
    """
    unpivoted = df.select(
        inline(
            array(
                *(
                    _build_value_struct(index, field)
                    for index, field in enumerate(df.schema)
                )
            )
        )
    )
    value_counts = unpivoted.groupBy("index", *_TYPE_SLOTS).count()
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1)
    zero_counts = zero_counts.select(
        col("id").cast("int").alias("index"), lit(0).alias("count")
    )

    has_value = any_of(all_not_null(slot) for slot in _TYPE_SLOTS)
    count = col("count")
    number = col("number")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(get(lit(df.columns), col("index")).alias("column_name"))
        .agg(
            F.sum(when(has_value, 0).otherwise(count)).alias("nulls"),
            count_if(has_value).alias("distinct_values"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            try_divide(F.sum(number * count), F.sum(when(has_value, count))).alias(
                "mean_number"
            ),
            F.max(length("text")).alias("max_length"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
    )


def _build_value_struct(index: int, field: StructField) -> Column:
    """Build a struct of the column index and the column's value, stored in the slot that matches its type."""
    matching_slots = [
        slot
        for slot, (source_types, _) in _TYPE_SLOTS.items()
        if isinstance(field.dataType, source_types)
    ]
    if not matching_slots:
        raise ValueError(
            f"Can't profile {field.name}, a column of {field.dataType.simpleString()}."
        )
    slots = (
        (col(field.name) if slot in matching_slots else lit(None))
        .cast(target_type)
        .alias(slot)
        for slot, (_, target_type) in _TYPE_SLOTS.items()
    )
    return struct(lit(index).alias("index"), *slots)


def reconcile_rides(logged: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile the rides in the log with those in the table by day, matching duplicates one-to-one.

    ``altered_ids`` counts the ride ids with unmatched rows on both sides. The log retains a few days and the
    table holds the full history, so days absent from the log are only counted. A ride is attributed to its
    start date, even if it is stored in a different or null date partition.
    """
    in_log = materialize(
        logged.groupBy(*STORED_RIDE.names).agg(F.count("*").alias("log_rows"))
    )
    on_logged_day = null_safe_isin(
        "event_date",
        [row[0] for row in in_log.select("event_date").distinct().collect()],
    )
    dates = with_event_date(
        stored.select(col("event_date").alias("stored_under"), "started_at")
    )
    daily_counts = materialize(
        dates.groupBy("stored_under", "event_date").agg(
            F.count("*").alias("table_rows")
        )
    )
    partitions = [
        row[0]
        for row in daily_counts.where(on_logged_day)
        .select("stored_under")
        .distinct()
        .collect()
    ]
    rides_to_compare = table_rows(
        stored.where(null_safe_isin("event_date", partitions))
    ).where(on_logged_day)
    in_table = rides_to_compare.withColumn("table_rows", lit(1))
    other_day_counts = daily_counts.where(~on_logged_day).drop("stored_under")

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0)).alias(name)

    log_count = col("log_rows")
    table_count = col("table_rows")
    matched = col("matched")
    return (
        in_log.unionByName(in_table, allowMissingColumns=True)
        .unionByName(other_day_counts, allowMissingColumns=True)
        .groupBy(*STORED_RIDE.names)
        .agg(sum_or_zero("log_rows"), sum_or_zero("table_rows"))
        .withColumn("matched", least(log_count, table_count))
        .groupBy("event_date", "ride_id")
        .agg(sum_or_zero("log_rows"), sum_or_zero("table_rows"), sum_or_zero("matched"))
        .groupBy("event_date")
        .agg(
            sum_or_zero("log_rows"),
            sum_or_zero("table_rows"),
            sum_or_zero("matched"),
            F.sum(log_count - matched).alias("only_in_log"),
            F.sum(table_count - matched).alias("only_in_table"),
            count_if(
                all_not_null("ride_id")
                & (log_count > matched)
                & (table_count > matched)
            ).alias("altered_ids"),
        )
    )
