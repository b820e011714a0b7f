"""Plans that publish to and read from a message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farebox import jobs
from farebox.operators import messages
from farebox.plans import sql_parts
from farebox.schemas import RIDE_FIELDS
from farebox.session import new_scratch_dir
from farebox.sources import dataset
from farebox.sources.catalog import Database
from farebox.sources.log import FolderLog
from farebox.streaming import totals
from farebox.streaming.runner import await_termination


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message and return its kind and, if it is well-formed, its ride fields."""
    decoded_df = messages.decode(dataset.read(spark, data_dir, "ride_messages"))
    return decoded_df.select("log_partition", "log_offset", "kind", *RIDE_FIELDS)


JSON_DECODE_SQL = f"SELECT * EXCLUDE (logged_at) FROM {sql_parts.DECODED_MESSAGES}"


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each event to a message key and JSON payload without publishing it."""
    events_df = dataset.read(spark, data_dir, "ride_events")
    return events_df.select(
        "arrival_no",
        col("ride_id").alias("msg_key"),
        messages.encode_ride_json().alias("msg_value"),
    )


def message_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five oldest messages as raw bytes."""
    return messages.get_oldest_messages(dataset.read(spark, data_dir, "ride_messages"))


MESSAGE_PEEK_SQL = """
SELECT (row_number() OVER (ORDER BY logged_at, log_partition, log_offset))::INT AS position,
       log_partition, log_offset, logged_at, msg_key, msg_value
FROM ride_messages QUALIFY position <= 5"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the messages, and when each was first and last seen."""
    return messages.summarize_field_usage(
        dataset.read(spark, data_dir, "ride_messages")
    )


MESSAGE_SCHEMA_DRIFT_SQL = f"""
SELECT field, json_type, count(*) AS messages, min(logged_at) AS first_seen, max(logged_at) AS last_seen,
       field IN {RIDE_FIELDS} AS declared
FROM {sql_parts.JSON_FIELDS} GROUP BY field, json_type"""


def message_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole log and report per-partition statistics, including missing offsets and null keys."""
    inventory = Database.scratch(spark, "log_scan").table(totals.LOG_INVENTORY)
    await_termination(
        totals.publish_log_inventory(
            dataset.read_stream(spark, data_dir, "ride_messages"), inventory
        )
    )
    return inventory.read()


MESSAGE_STREAM_SCAN_SQL = """
SELECT log_partition, count(*) AS messages, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       max(log_offset) - min(log_offset) + 1 - count(*) AS missing_offsets,
       count(*) - count(msg_key) AS null_keys, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM ride_messages GROUP BY log_partition"""


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every event to a new log and count the messages, null keys and payload bytes per partition."""
    log = FolderLog(spark, new_scratch_dir(spark, "log"))
    log.publish(messages.encode(dataset.read(spark, data_dir, "ride_events")))
    return messages.summarize_log_partitions(log.read()).select(
        "log_partition", "messages", "null_keys", "value_bytes"
    )


def price_and_publish_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the raw trips, publish them to a new log, and return the decoded messages."""
    log = FolderLog(spark, new_scratch_dir(spark, "log"))
    jobs.publish_trips(dataset.read(spark, data_dir, "raw_trips"), log)
    return messages.decode(log.read()).select(
        col("log_partition").cast("int"), *RIDE_FIELDS
    )
