"""Tests for the wire format against a pure-Python reference implementation. All payloads are synthetic."""

import json
import math
import random
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from farebox import schemas
from farebox.operators import messages
from farebox.plans.messages import json_encode, message_publish, price_and_publish_trips
from farebox.plans.rides import PRICE_TRIPS_SQL, TRIP_LABELS_SQL
from farebox.schemas import RIDE_FIELDS
from farebox.sources import dataset
from farebox.sources.log import FolderLog, KafkaLog, PublishError, from_kafka_records
from tests import odd_data
from tests.support import assert_same_rows, connect_duckdb, make_df

NUMERIC_FIELDS = schemas.get_field_names_by_type(schemas.RIDE, schemas.DOUBLE)
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    int: "number",
    float: "number",
    dict: "object",
    list: "array",
    type(None): "null",
}
WIRE_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?", re.ASCII
)

TRICKY_PAYLOADS = [
    *odd_data.BLANK_PAYLOADS,
    *odd_data.MALFORMED_PAYLOADS,
    *odd_data.EDGE_CASE_PAYLOADS,
    b"\x0c",
    b"\xc2\xa0",
    b"\xef\xbb\xbf{}",
    b' \n{"ride_id" : "a" , "fare_usd" : 3 }\r\n',
    b'{"\\u0072ide_id":"\\u00e9\\n\\ud83d\\ude00"}',
    b'{"ride_id":"\xed\xa0\x80"}',
    b'{"ride_id":"raw\nline break"}',
    b'{"unknown":"raw\ttab"}',
    b'{"unknown":"bad \\x escape"}',
    b'{"ride_id":true,"status":[1,"a"],"driver_id":{"a":null}}',
    b'{"ride_id":"a","ride_id":null}',
    b'{"fare_usd":3,"fare_usd":"x"}',
    b'{"fare_usd":{"a":1,"a":2},"fare_usd":null,"distance_km":1}',
    b'{"fare_usd":[1],"fare_usd":2}',
    b'{"fare_usd":1e999,"fare_usd":1}',
    b'{"started_at":"bad","started_at":"2024-01-01 00:00:00"}',
    b'{"_error":"x","":1}',
    b'{"a":1},{"b":2}',
    b'{"a":1},{"end":null}]}',
    b'{"a":1}],"objects":[{"b":2}',
    b'{"a":1}}',
    b'{"a":1}x',
    b'{"a":1,}',
    b"{a:1}",
    b'{"a":1 /* comment */}',
    b'[{"ride_id":"a"}]',
    b'"text"',
    b"7",
    b'{"note":"' + b'\\"' * 40_000 + b'}"}',
    b'{"note":"' + b'\\"' * 40_000,
    *(
        b'{"fare_usd":%s}' % number
        for number in b'0 -0.0 1E2 1e-400 1e999 -1e999 01 +1 .5 1. NaN -Infinity "NaN" "" "3" true [] {}'.split()
    ),
    b'{"fare_usd":1' + b"0" * 400 + b"}",
    *(
        b'{"started_at":"%s"}' % timestamp
        for timestamp in (
            b"2024-02-29 23:59:59.999999999",
            b"2024-03-10 02:30:00.5",
            b"0001-01-01 00:00:00",
            b"1582-10-10 00:00:00",
            b"0000-01-01 00:00:00",
            b"2023-02-29 00:00:00",
            b"2024-01-01 24:00:00",
            b"2024-01-01 23:59:60",
            b"2024-01-01 00:00:00.",
            b"2024-01-01 00:00:00.1234567890",
            b"2024-01-01T00:00:00",
            b"2024-01-01 00:00:00Z",
            b"2024-01-01 00:00:00\\n",
            b" 2024-01-01 00:00:00",
            b"2024-1-1 0:0:0",
            b"2024-01-01",
            b"",
        )
    ),
    b'{"started_at":1710504518}',
]


def generate_corrupted_payloads(count: int) -> list[bytes]:
    """Generate fuzzed payloads by replacing, inserting or deleting one or two bytes in valid ones."""
    rng = random.Random(7)
    valid_payloads = [
        odd_data.encode_payload(ride) for ride in odd_data.rides(50, seed=3)
    ] + odd_data.EDGE_CASE_PAYLOADS * 5
    insertions = [b"", *(bytes([byte]) for byte in b'{}[]",:\\ 0e-.\xff')]
    corrupted_payloads = []
    for _ in range(count):
        payload = rng.choice(valid_payloads)
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(payload) + 1)
            payload = (
                payload[:position]
                + rng.choice(insertions)
                + payload[position + rng.randrange(2) :]
            )
        corrupted_payloads.append(payload)
    return corrupted_payloads


def refuse(constant: str):
    raise ValueError(constant)


def strict_object(value: bytes | None) -> dict | None:
    try:
        parsed = json.loads((value or b"").decode(), parse_constant=refuse)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def decode_field_value(name: str, value):
    if value is None:
        return None
    if name in NUMERIC_FIELDS:
        if type(value) not in (int, float) or not math.isfinite(value):
            raise ValueError(name)
        return float(value)
    if name == "started_at":
        if not (isinstance(value, str) and WIRE_TIMESTAMP_PATTERN.fullmatch(value)):
            raise ValueError(name)
        return datetime.strptime(
            (value if "." in value else f"{value}.0")[:23], "%Y-%m-%d %H:%M:%S.%f"
        )
    return (
        value
        if isinstance(value, str)
        else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
    )


def reference_decode(value: bytes | None) -> tuple:
    null_fields = (None,) * len(RIDE_FIELDS)
    if not (value or b"").strip(b" \t\r\n"):
        return ("blank", *null_fields)
    parsed = strict_object(value)
    try:
        return (
            "well_formed",
            *(decode_field_value(name, parsed.get(name)) for name in RIDE_FIELDS),
        )
    except (AttributeError, OverflowError, ValueError):
        return ("malformed", *null_fields)


def make_message_log_df(spark, payloads):
    return make_df(
        spark,
        [
            odd_data.make_message(offset, payload)
            for offset, payload in enumerate(payloads)
        ],
        schemas.MESSAGE,
    )


@pytest.mark.parametrize(
    "values",
    [TRICKY_PAYLOADS, generate_corrupted_payloads(4000)],
    ids=["tricky", "corrupted"],
)
def test_decode_matches_reference_implementation(spark, values):
    decoded_rows = (
        messages.decode(make_message_log_df(spark, values))
        .select("log_offset", "kind", *RIDE_FIELDS)
        .collect()
    )
    assert len(decoded_rows) == len(values)
    mismatches = [
        (values[row[0]], row[1:])
        for row in decoded_rows
        if row[1:] != reference_decode(values[row[0]])
    ]
    assert mismatches == []


def test_malformed_message_reports_first_fault(spark):
    expected_faults = {
        b'{"ride_id":"\xff"}': "not_utf8",
        b'{"fare_usd":"1"} x': "not_a_json_object",
        b"[]": "not_a_json_object",
        b'{"fare_usd":"1","started_at":"soon"}': "bad_number",
        b'{"fare_usd":1e999}': "bad_number",
        b'{"fare_usd":1,"started_at":"2024-02-30 00:00:00"}': "bad_time",
    }
    malformed_rows = messages.malformed(
        messages.decode(make_message_log_df(spark, [*expected_faults, b"{}", b""]))
    ).collect()
    assert {
        bytes(row.msg_value): row.fault for row in malformed_rows
    } == expected_faults


def test_arrival_numbers_follow_offset_order_within_each_partition(spark):
    decoded_df = messages.decode(
        make_message_log_df(spark, [b"{}", b"junk", b"{}", b"{}", b"{}"])
    )
    events_df = messages.extract_well_formed_events(decoded_df, partitions=3)
    assert events_df.dtypes == make_df(spark, [], schemas.RIDE_EVENT).dtypes
    assert sorted(row.arrival_no for row in events_df.collect()) == [0, 8, 9, 13]
    with pytest.raises(SparkRuntimeException, match="more than 2 partitions"):
        messages.extract_well_formed_events(decoded_df, partitions=2).collect()


def test_field_usage_counts_every_valid_json_object(spark):
    payloads = TRICKY_PAYLOADS + generate_corrupted_payloads(1000)
    json_objects = filter(None, map(strict_object, payloads))
    expected = Counter(
        (name, JSON_TYPES[type(value)])
        for parsed in json_objects
        for name, value in parsed.items()
    )
    usage = messages.summarize_field_usage(
        make_message_log_df(spark, payloads)
    ).collect()
    assert {(row.field, row.json_type): row.messages for row in usage} == expected
    assert {row.field for row in usage if row.declared} == set(RIDE_FIELDS)


def whole_seconds(ride: dict) -> tuple:
    truncated_start = ride["started_at"] and ride["started_at"].replace(microsecond=0)
    return tuple({**ride, "started_at": truncated_start}[name] for name in RIDE_FIELDS)


def test_encoded_events_match_wire_format(spark, odd_dataset):
    events = {
        row.arrival_no: row.asDict()
        for row in dataset.read(spark, odd_dataset, "ride_events").collect()
    }
    encoded_rows = json_encode(spark, odd_dataset).collect()
    assert len(encoded_rows) == len(events)
    for arrival_no, key, value in encoded_rows:
        assert key == events[arrival_no]["ride_id"]
        assert tuple(json.loads(value)) == RIDE_FIELDS
        assert "." not in (json.loads(value)["started_at"] or "")
        assert reference_decode(value.encode())[1:] == whole_seconds(events[arrival_no])


def test_rides_round_trip_through_log(spark, tmp_path):
    rides = odd_data.rides(300, seed=9)
    log = FolderLog(spark, str(tmp_path / "log"))
    assert log.publish(messages.encode(make_df(spark, rides, schemas.RIDE))) == len(
        rides
    )
    assert_same_rows(
        messages.decode(log.read()).select(*RIDE_FIELDS), map(whole_seconds, rides)
    )


def test_second_publish_appends_after_existing_messages(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path / "log"))
    batch_df = spark.range(400).selectExpr(
        "binary(string(id)) AS msg_key", "binary('{}') AS msg_value"
    )
    log.publish(batch_df)
    first_batch = log.read().collect()
    log.publish(batch_df.repartition(3))
    second_batch = [row for row in log.read().collect() if row not in first_batch]

    assert len(first_batch) == len(second_batch) == 400
    for partition in range(4):
        old_offsets, new_offsets = (
            sorted(r.log_offset for r in rows if r.log_partition == partition)
            for rows in (first_batch, second_batch)
        )
        assert old_offsets + new_offsets == list(range(2 * len(old_offsets)))
    assert (
        len(
            {
                (bytes(row.msg_key), row.log_partition)
                for row in first_batch + second_batch
            }
        )
        == 400
    )
    assert all(
        70 <= count <= 130
        for count in Counter(row.log_partition for row in first_batch).values()
    )


def test_publish_does_not_read_existing_messages(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path))
    batch_df = spark.range(3).selectExpr("X'00' AS msg_key", "X'01' AS msg_value")
    log.publish(batch_df)
    original_contents = {
        path: path.read_bytes() for path in tmp_path.rglob("*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"deliberately corrupted")
    log.publish(batch_df)
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert_same_rows(
        log.read().select("log_offset"), [(offset,) for offset in range(6)]
    )


def test_publish_continues_from_last_offset_without_end_offset_metadata(
    spark, tmp_path
):
    log = FolderLog(spark, str(tmp_path), partitions=1)
    make_df(spark, [odd_data.make_message(99, b"old")], schemas.MESSAGE).write.parquet(
        log.folder, "append", "log_partition"
    )
    log.publish(spark.sql("SELECT X'00' AS msg_key, X'01' AS msg_value"))
    assert_same_rows(log.read().select("log_offset"), [(99,), (100,)])


def test_publish_report_counts_every_event(spark, odd_dataset):
    report = message_publish(spark, odd_dataset).collect()
    expected_counts = (
        connect_duckdb(odd_dataset)
        .sql("SELECT count(*), count(*) - count(ride_id) FROM ride_events")
        .fetchall()[0]
    )
    payload_sizes = [
        len(row.msg_value)
        for row in messages.encode(
            dataset.read(spark, odd_dataset, "ride_events")
        ).collect()
    ]
    assert sorted(row.log_partition for row in report) == [0, 1, 2, 3]
    assert [sum(row[column] for row in report) for column in (1, 2, 3)] == [
        *expected_counts,
        sum(payload_sizes),
    ]


def test_failed_publish_raises_and_writes_no_messages(spark, tmp_path):
    log = FolderLog(spark, str(tmp_path / "log"))
    failing_value = when(col("id") == 99, raise_error(lit("disk full"))).otherwise(
        lit(b"{}")
    )
    with pytest.raises(PublishError):
        log.publish(
            spark.range(100).select(
                lit(b"k").alias("msg_key"), failing_value.alias("msg_value")
            )
        )
    assert log.read().count() == 0


def test_log_rejects_partition_count_change(spark, tmp_path):
    FolderLog(spark, str(tmp_path)).create().create()
    with pytest.raises(PublishError, match="8 partitions"):
        FolderLog(spark, str(tmp_path), partitions=8).create()


def test_published_trips_are_priced_and_labelled(spark, odd_dataset):
    expected_sql = f"""
        SELECT ride_id, driver_id, passenger_id, priced.* EXCLUDE (trip_id), status, date_trunc('second', started_at)
        FROM ({PRICE_TRIPS_SQL}) AS priced JOIN ({TRIP_LABELS_SQL}) USING (trip_id) JOIN raw_trips USING (trip_id)"""
    published_df = price_and_publish_trips(spark, odd_dataset)
    assert_same_rows(
        published_df.drop("log_partition"),
        connect_duckdb(odd_dataset).sql(expected_sql).fetchall(),
    )
    assert {row.log_partition for row in published_df.collect()} == {0, 1, 2, 3}


def test_kafka_log_reads_from_earliest_offset(spark):
    log = KafkaLog(spark, "broker:9092", "rides", {"kafka.security.protocol": "SSL"})
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
    }
    assert log.read_options() == {
        **common_options,
        "subscribe": "rides",
        "startingOffsets": "earliest",
    }
    starting_offsets = json.loads(
        log.starting_at({2: 70}).read_options()["startingOffsets"]
    )
    assert starting_offsets == {"rides": {"0": -2, "1": -2, "2": 70, "3": -2}}
    assert log.write_options() == {**common_options, "topic": "rides"}

    records_df = spark.sql(
        "SELECT X'01', X'02', 3, 4L, TIMESTAMP '2024-03-10 02:30:00Z'"
    )
    records_df = records_df.toDF("key", "value", "partition", "offset", "timestamp")
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == make_df(spark, [], schemas.MESSAGE).dtypes
    assert tuple(messages_df.first()) == (
        b"\x01",
        b"\x02",
        3,
        4,
        datetime(2024, 3, 10, 2, 30),
    )
