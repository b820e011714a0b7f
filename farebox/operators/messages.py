"""Wire format serialization and raw message log reports. Encoding and decoding also support streaming DataFrames."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    forall,
    from_json,
    inline,
    lit,
    make_dt_interval,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructField

from farebox import schemas
from farebox.domain import (
    BLANK,
    NUM_LOG_PARTITIONS,
    MALFORMED,
    WELL_FORMED,
    WIRE_TIME_FORMAT,
)
from farebox.functions import strict_json
from farebox.functions.basics import all_of, optimizer_barrier, bind_once, matches_fully
from farebox.operators.ordering import get_top_rows
from farebox.operators.rides import table_rows
from farebox.schemas import RIDE_FIELDS

_NUMERIC_FIELDS = schemas.get_field_names_by_type(schemas.RIDE, schemas.DOUBLE)
_WIRE_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?"
_ISO_TIME_PATTERN = r"\A((?!0000)\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)(\.\d{1,9})?(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?\z"
_MILLIS_TIMESTAMP_LENGTH = len(f"{WIRE_TIME_FORMAT}.SSS")

_LITERAL_PATTERNS = {
    "double": strict_json.NUMBER_PATTERN,
    "bigint": r"-?\d+",
    "boolean": "true|false",
}

# The timestamp is read as a string and validated here, because Spark's parser accepts many other formats.
_PARSED_SCHEMA = schemas.columns(
    **{
        field.name: schemas.DOUBLE if field.name in _NUMERIC_FIELDS else schemas.TEXT
        for field in schemas.RIDE
    },
    **{strict_json.CORRUPT_RECORD_FIELD: schemas.TEXT},
)


def encode_ride_json() -> Column:
    """Serialize the ride fields as a JSON object in wire order, with explicit nulls and second precision."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": WIRE_TIME_FORMAT}
    return to_json(struct(*RIDE_FIELDS), options)


def encode(rides: DataFrame) -> DataFrame:
    """Encode each ride as a message, with its id in ``msg_key`` and its JSON in ``msg_value``, both as UTF-8."""
    return rides.select(
        col("ride_id").cast("binary").alias("msg_key"),
        encode_ride_json().cast("binary").alias("msg_value"),
    )


def _text() -> Column:
    """Return ``msg_value`` as a string, or null if it isn't valid UTF-8."""
    return try_validate_utf8(col("msg_value").cast("string"))


def decode(messages: DataFrame) -> DataFrame:
    """Add each message's ``kind`` and its eleven ride fields, which are null unless it is well-formed.

    A message is *blank* if it is null or only whitespace. It is *well-formed* if it is a single strict JSON
    object in UTF-8 whose coordinates, distance and fare are finite numbers and whose ``started_at`` is a valid
    wire-format timestamp with optional fractional seconds; any of these may be null or missing. Anything else
    is *malformed*. Unknown fields are ignored, and the timestamp is truncated to milliseconds.

    Each message is parsed once. Only nested or invalid messages need a second, stricter validation pass.
    """
    ride = col("_ride")
    values = {**{name: ride[name] for name in RIDE_FIELDS}, "started_at": col("_time")}
    fields = [
        when(is_kind(WELL_FORMED), value).alias(name) for name, value in values.items()
    ]
    return (
        messages.withColumn("_text", _text())
        .withColumn(
            "_ride", from_json("_text", _PARSED_SCHEMA, strict_json.STRICT_JSON_OPTIONS)
        )
        .withColumn(
            "_time",
            substring(ride["started_at"], 1, _MILLIS_TIMESTAMP_LENGTH).try_cast(
                "timestamp_ntz"
            ),
        )
        .withColumn("_kind", _classify_message(col("_text"), ride, col("_time")))
        .withColumn("kind", optimizer_barrier(col("_kind")))
        .select(*messages.columns, "kind", *fields)
    )


def _classify_message(text: Column, ride: Column, timestamp: Column) -> Column:
    valid_time = ride["started_at"].isNull() | (
        matches_fully(ride["started_at"], _WIRE_TIME_PATTERN) & timestamp.isNotNull()
    )
    passes_fast_path = ride[
        strict_json.CORRUPT_RECORD_FIELD
    ].isNull() & strict_json.ends_at_first_brace(text)
    valid_types = passes_fast_path | _numbers_are_unquoted(text)
    return (
        when(
            ride.isNotNull() & valid_time & _numbers_are_finite(ride) & valid_types,
            WELL_FORMED,
        )
        .when(strict_json.is_blank(col("msg_value").cast("string")), BLANK)
        .otherwise(MALFORMED)
    )


def _numbers_are_finite(ride: Column) -> Column:
    return all_of(
        ride[name].isNull() | (F.abs(ride[name]) < float("inf"))
        for name in _NUMERIC_FIELDS
    )


def _numbers_are_unquoted(text: Column) -> Column:
    """Check that each numeric field is a JSON number or null. Returns null if ``text`` isn't a strict JSON object."""
    return forall(
        strict_json.top_level_field_types(text),
        lambda entry: ~entry["field"].isin(_NUMERIC_FIELDS)
        | entry["json_type"].isin("number", "null"),
    )


def malformed(decoded: DataFrame) -> DataFrame:
    """Return the malformed messages with their original log columns and their ``fault``."""
    return with_fault(decoded.where(is_kind(MALFORMED))).select(
        *schemas.MESSAGE.names, "fault"
    )


def with_fault(decoded: DataFrame) -> DataFrame:
    """Add ``fault``, the first validation error of each malformed message. Others get null and aren't reparsed.

    The possible values are ``not_utf8``, ``not_a_json_object``, ``bad_number`` and ``bad_time``.
    """
    text = col("_text")
    unquoted = col("_unquoted")
    fault = (
        when(text.isNull(), "not_utf8")
        .when(unquoted.isNull(), "not_a_json_object")
        .when(~unquoted | ~_numbers_are_finite(col("_ride")), "bad_number")
        .otherwise("bad_time")
    )
    return (
        decoded.withColumn("_text", when(is_kind(MALFORMED), _text()))
        .withColumn(
            "_ride", from_json(text, _PARSED_SCHEMA, strict_json.STRICT_JSON_OPTIONS)
        )
        .withColumn("_unquoted", when(text.isNotNull(), _numbers_are_unquoted(text)))
        .select(*decoded.columns, when(is_kind(MALFORMED), fault).alias("fault"))
    )


def repair_messages(quarantined: DataFrame) -> DataFrame:
    """Repair known errors in malformed messages and return those that become well-formed, decoded.

    In a strict JSON object, quoted numbers are unquoted, and an ISO 8601 ``started_at``, with or without an
    offset, is converted to UTC. The last occurrence of a duplicate key takes precedence, so the repaired fields
    are appended to ``msg_value``, which preserves the original values.
    """
    text, raw_fields = col("_text"), col("_sent")
    repaired_fields = [
        *(
            when(
                matches_fully(raw_fields[name], strict_json.NUMBER_PATTERN),
                concat(lit(f',"{name}":'), raw_fields[name]),
            )
            for name in _NUMERIC_FIELDS
        ),
        concat(
            lit(',"started_at":"'),
            _convert_iso_to_wire_time(raw_fields["started_at"]),
            lit('"'),
        ),
    ]
    repaired_json = concat_ws(
        "", regexp_replace(text, r"\}[ \t\r\n]*+\z", ""), *repaired_fields, lit("}")
    )
    repaired = (
        quarantined.withColumn("_text", _text())
        .where(strict_json.top_level_field_types(text).isNotNull())
        .withColumn(
            "_sent", strict_json.extract_fields(text, [*_NUMERIC_FIELDS, "started_at"])
        )
        .withColumn("msg_value", optimizer_barrier(repaired_json.cast("binary")))
    )
    return (
        decode(repaired.select(*schemas.MESSAGE.names))
        .where(is_kind(WELL_FORMED))
        .drop("kind")
    )


def _convert_iso_to_wire_time(iso_time: Column) -> Column:
    """Convert a valid ``T``-separated ISO 8601 timestamp to UTC. Other input, or an offset over 18 hours, gives null."""
    date, time, fraction, sign, offset = (
        regexp_extract(iso_time, _ISO_TIME_PATTERN, group) for group in range(1, 6)
    )
    utc_offset = coalesce(
        concat(sign, offset).try_cast("interval hour to minute"), make_dt_interval()
    )
    return concat(
        (concat_ws(" ", date, time).try_cast("timestamp_ntz") - utc_offset).cast(
            "string"
        ),
        fraction,
    )


def extract_extra_fields(fields: Iterable[StructField]) -> dict[str, Column]:
    """Extract top-level fields of ``msg_value`` that aren't in the ride schema. A type mismatch gives null.

    Strings are decoded like a ride's string fields. A double, bigint or boolean must be unquoted and in range.
    """
    field_types = {field.name: field.dataType.simpleString() for field in fields}
    if unsupported := sorted(
        set(field_types.values()) - {"string", *_LITERAL_PATTERNS}
    ):
        raise ValueError(
            f"A message's fields can't be decoded as {', '.join(unsupported)}."
        )

    def extract_field(name: str, dtype: str) -> Column:
        if dtype == "string":
            return strict_json.extract_fields(_text(), [name])[name]
        literal = strict_json.extract_tagged_fields(_text(), [name])[name]
        value = bind_once(
            literal,
            lambda raw: when(
                matches_fully(raw, _LITERAL_PATTERNS[dtype]), raw
            ).try_cast(dtype),
        )
        return (
            bind_once(value, lambda number: when(F.abs(number) < float("inf"), number))
            if dtype == "double"
            else value
        )

    return {name: extract_field(name, dtype) for name, dtype in field_types.items()}


def is_kind(kind: str) -> Column:
    return col("kind") == kind


def extract_well_formed_rides(decoded: DataFrame) -> DataFrame:
    """Convert the well-formed decoded messages to rows of the rides table."""
    return table_rows(decoded.where(is_kind(WELL_FORMED)))


def extract_well_formed_events(
    decoded: DataFrame, partitions: int = NUM_LOG_PARTITIONS
) -> DataFrame:
    """Convert the well-formed decoded messages to ride events. ``partitions`` is the log's maximum partition count.

    ``arrival_no`` is unique and follows offset order within each partition, so a ride that is resent with the
    same key sorts after the original. The log is unordered across partitions, and the numbers imply no order there.
    """
    partition = col("log_partition")
    partition_error = raise_error(
        lit(f"The log has more than {partitions} partitions.")
    )
    arrival_no = when(
        partition < partitions, col("log_offset") * partitions + partition
    ).otherwise(partition_error)
    return decoded.where(is_kind(WELL_FORMED)).select(
        arrival_no.alias("arrival_no"),
        *RIDE_FIELDS,
        col("logged_at").alias("arrived_at"),
    )


def count_by_kind() -> list[Column]:
    """Return aggregate expressions that count decoded messages in total and by kind."""
    return [
        F.count("*").alias("messages"),
        count_if(is_kind(WELL_FORMED)).alias("stored"),
        count_if(is_kind(BLANK)).alias("blank"),
        count_if(is_kind(MALFORMED)).alias("malformed"),
    ]


def build_fault_report(quarantined: DataFrame) -> DataFrame:
    """Count messages by day and fault, with the log position of the first occurrence for debugging."""
    first_occurrence = F.min(struct("logged_at", "log_partition", "log_offset")).alias(
        "first"
    )
    fault_counts = quarantined.groupBy("logged_date", "fault").agg(
        F.count("*").alias("messages"), first_occurrence
    )
    return fault_counts.select("logged_date", "fault", "messages", "first.*")


def get_oldest_messages(messages: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` oldest raw messages in the log, with their ``position``."""
    raw_messages = messages.select(
        "log_partition", "log_offset", "logged_at", "msg_key", "msg_value"
    )
    return get_top_rows(
        raw_messages, [asc("logged_at"), asc("log_partition"), asc("log_offset")], count
    )


def summarize_log_partitions(messages: DataFrame) -> DataFrame:
    """Summarize each log partition, including its number of missing offsets, without decoding any messages."""
    first_offset = F.min("log_offset")
    last_offset = F.max("log_offset")
    return messages.groupBy("log_partition").agg(
        F.count("*").alias("messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - F.count("*")).alias("missing_offsets"),
        count_if(col("msg_key").isNull()).alias("null_keys"),
        F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("value_bytes"),
    )


def summarize_field_usage(messages: DataFrame) -> DataFrame:
    """Report how often and when producers send each top-level field and JSON type, and whether the ride schema has it.

    Every message that is a strict JSON object is included, whether or not it is a well-formed ride.
    """
    return (
        messages.select("logged_at", inline(strict_json.top_level_field_types(_text())))
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("messages"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
        .withColumn("declared", col("field").isin(*RIDE_FIELDS))
    )
