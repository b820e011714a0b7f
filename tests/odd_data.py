"""A small synthetic dataset dominated by nulls, duplicates, ties and boundary values.

Values are sampled from short lists, so rows often share field values and fall exactly on thresholds.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from farebox import schemas
from farebox.schemas import DOUBLE, LONG, TEXT, TIME
from tests.support import write_table

# The last two IDs sort in opposite orders in UTF-8 and UTF-16.
EDGE_CASE_IDS = ["DRIVER_001", "driver_001\n", "", "é", "\uffff", "\U0001f600"]
DRIVERS = ["driver_001"] * 6 + [f"driver_{n:03d}" for n in range(2, 14)] + EDGE_CASE_IDS
PASSENGERS = ["passenger_0001"] * 4 + [
    "passenger_0002",
    "passenger_0003",
    "passenger_12",
    "driver_002",
    "",
    " ",
]
EDGE_CASE_STATUSES = ["Completed", "completed ", "", 'held "a,b"\\\n', "完了"]
STATUSES = ["completed"] * 8 + ["cancelled"] * 3 + ["in_progress"] + EDGE_CASE_STATUSES
LATITUDES = [40.7, 40.701, 40.7031, 40.7045, 40.709] * 3 + [
    40.477,
    40.917,
    40.917001,
    0.0,
    -0.0,
]
LONGITUDES = [-74.0, -74.001, -74.003] * 5 + [-74.259, -73.7, -73.699999, 40.7]
FARES = [3.0, 3.0, 10.01, 10.02, 2.675, 1.005, 23.0, 0.0, -0.0, -7.5, 250_000.25]
DISTANCES = [0.0, 0.11, 0.5, 1.67, 9.0, 78.96, 78.97, -1.0, 2500.0]

# Covers midnight, a leap day, a Monday, and both New York DST transitions (the skipped and repeated hours).
BASE_TIMESTAMPS = [
    datetime(2024, 2, 28, 18),
    datetime(2024, 2, 29, 23, 59),
    datetime(2024, 3, 1, 6),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 11),
    datetime(2024, 3, 12, 23, 59, 30),
    datetime(2023, 11, 5, 1, 30),
]
TIME_OFFSETS_SECONDS = [
    0,
    0,
    0.001,
    -0.001,
    5,
    30,
    59.999,
    60,
    60.001,
    120,
    120.001,
    3600,
    3660,
    7200,
    7260.001,
    10_805,
]
ARRIVAL_DAYS = [datetime(2024, 3, 10), datetime(2024, 3, 12), datetime(2024, 3, 13)]

# Intentionally invalid payloads.
MALFORMED_PAYLOADS = [
    b"null",
    b"[]",
    b'{"ride_id":',
    b"\xff\xfe{}",
    b'{"fare_usd":"1"}',
    b'{"a":NaN}',
    b"{'a':1}",
    b"{} {}",
]
BLANK_PAYLOADS = [None, b"", b" \t\r\n"]
EDGE_CASE_PAYLOADS = [
    b"{}",
    b'{"ride_id":7,"Status":"x","extra":{"a":[1]}}',
    b'{"fare_usd":"x","fare_usd":4,"note":"}"}',
]

CARDS = [
    ("count", "ignored", None, None, None, None),
    ("avg", "fare_usd", None, None, "desc", 1),
    ("sum", "fare_usd", "driver_id", None, "desc", 3),
    ("count", None, "driver_id", None, "asc", 4),
    ("avg", "distance_km", "status", None, "sideways", 2),
    ("sum", "pickup_lat", "started_at", "hour", None, 0),
    ("count", None, "started_at", "month", "desc", -1),
    ("count", None, "ride_id", None, "desc", 5),
    ("sum", None, None, None, None, None),
    ("count", None, "started_at", None, None, None),
    ("count", None, "started_at", "week", None, None),
    ("count", None, None, "day", None, None),
    ("count", None, "event_date", None, None, None),
    ("avg", "Fare_usd", None, None, None, None),
    (None, None, None, None, None, None),
]

EVENTS_SCHEMA = schemas.columns(event_id=LONG, ts=TIME)
ORDERS_SCHEMA = schemas.columns(
    o_orderdate=TIME, o_orderpriority=TEXT, o_orderstatus=TEXT, o_totalprice=DOUBLE
)


def _choose_or_null(rng: random.Random, values: list):
    return None if rng.random() < 0.06 else rng.choice(values)


def rides(count: int, seed: int) -> list[dict]:
    rng = random.Random(seed)
    rows = [dict.fromkeys(schemas.RIDE_FIELDS)] * 2
    while len(rows) < count:
        base_time = _choose_or_null(rng, BASE_TIMESTAMPS)
        ride_number = rng.randrange(count)
        rows.append(
            {
                "ride_id": _choose_or_null(
                    rng,
                    [f"{ride_number:08x}-0000-4000-8000-00000000000a"] * 8
                    + ["hot", ""],
                ),
                "driver_id": _choose_or_null(rng, DRIVERS),
                "passenger_id": _choose_or_null(rng, PASSENGERS),
                **{
                    name: _choose_or_null(
                        rng, LATITUDES if "lat" in name else LONGITUDES
                    )
                    for name in schemas.COORDINATES
                },
                "distance_km": _choose_or_null(rng, DISTANCES),
                "fare_usd": _choose_or_null(rng, FARES),
                "status": _choose_or_null(rng, STATUSES),
                "started_at": base_time
                and base_time + timedelta(seconds=rng.choice(TIME_OFFSETS_SECONDS)),
            }
        )
        if rng.random() < 0.15:
            rows.append(
                {**rng.choice(rows), **rng.choice([{}, {}, {"fare_usd": 99.0}])}
            )
    return rows


def events(count: int, seed: int) -> list[dict]:
    """Generate ride events that arrive over three days, mostly in event-time order."""
    rng = random.Random(seed)

    def pick_send_time(ride: dict) -> datetime:
        return (
            ride["started_at"]
            if ride["started_at"] and rng.random() < 0.8
            else rng.choice(BASE_TIMESTAMPS)
        )

    sorted_rides = sorted(rides(count, seed), key=pick_send_time)
    return [
        {
            **ride,
            "arrival_no": 7 * index - 100,
            "arrived_at": ARRIVAL_DAYS[3 * index // len(sorted_rides)]
            + timedelta(seconds=10 * index),
        }
        for index, ride in enumerate(sorted_rides)
    ]


def encode_payload(ride: dict) -> bytes:
    fields = {name: ride.get(name) for name in schemas.RIDE_FIELDS}
    return json.dumps(
        fields, default=lambda timestamp: timestamp.isoformat(" ")
    ).encode()


def make_message(
    offset: int, value: bytes | None, logged_at: datetime = ARRIVAL_DAYS[0]
) -> dict:
    key = None if offset % 5 == 0 else b"\xff%d" % offset
    return dict(zip(schemas.MESSAGE.names, (key, value, offset % 3, offset, logged_at)))


def _make_messages(stored_rides: list[dict]) -> list[dict]:
    day1, day2, day3 = ARRIVAL_DAYS
    redelivered = [
        encode_payload(ride) for ride in stored_rides[:60] + stored_rides[:10]
    ]
    updated = [
        encode_payload({**ride, "status": "changed"}) for ride in stored_rides[60:80]
    ]
    dated_payloads = [
        (value, day1) for value in redelivered + BLANK_PAYLOADS + EDGE_CASE_PAYLOADS
    ] + [(value, day2) for value in updated + MALFORMED_PAYLOADS]
    dated_payloads += [(encode_payload(ride), day3) for ride in rides(40, seed=4)]
    return [
        make_message(2 * index + 11, value, day)
        for index, (value, day) in enumerate(dated_payloads)
    ]


def _make_trips(stored_rides: list[dict]) -> list[dict]:
    rng = random.Random(5)
    return [
        {
            **ride,
            "trip_id": 3 * index - 10,
            "driver_no": _choose_or_null(rng, [1, 42, 12345]),
            "passenger_no": _choose_or_null(rng, [7, 99999]),
            "pickup_lat": ride["pickup_lat"]
            and ride["pickup_lat"] + rng.random() / 1000,
            "rate_per_km": _choose_or_null(rng, [1.8, 2.4567, 3.2, 0.0, -2.0]),
            "started_at": ride["started_at"]
            and ride["started_at"] + timedelta(microseconds=999),
        }
        for index, ride in enumerate(stored_rides)
    ]


def _make_commits_and_refreshes() -> tuple[list[dict], list[dict]]:
    """Generate out-of-order commits and refreshes with failures and ties. The log's last offsets stay uncommitted."""
    rng = random.Random(7)

    def random_timestamp() -> datetime:
        return rng.choice(ARRIVAL_DAYS) + timedelta(
            seconds=rng.choice([0, 30, 60, 60.001, 90, 7200])
        )

    commits = [
        {
            "commit_no": n,
            "log_partition": n % 3,
            "last_offset": rng.randrange(280),
            "committed_at": timestamp,
        }
        for n, timestamp in enumerate(
            _choose_or_null(rng, [random_timestamp()]) for _ in range(40)
        )
    ]
    refreshes = [
        {
            "refresh_no": n,
            "began_at": timestamp,
            "shown_at": _choose_or_null(
                rng, [timestamp, timestamp + timedelta(seconds=45)]
            ),
        }
        for n, timestamp in enumerate(random_timestamp() for _ in range(12))
    ]
    return commits, refreshes


def with_event_dates(rows: list[dict]) -> list[dict]:
    return [
        {**row, "event_date": row["started_at"] and row["started_at"].date()}
        for row in rows
    ]


def _with_inconsistent_dates(stored_rides: list[dict]) -> list[dict]:
    """Append duplicates and new rides that have ``started_at`` but a null ``event_date``, or vice versa."""
    duplicates = [{**ride, "event_date": None} for ride in stored_rides[::10]]
    new_rides = with_event_dates(rides(120, seed=6))
    inconsistent_rides = [
        {**ride, "event_date" if index % 3 else "started_at": None}
        for index, ride in enumerate(new_rides)
    ]
    return stored_rides + duplicates + inconsistent_rides


def write_dataset(output_dir: Path, empty: bool = False) -> str:
    """Write each table as a directory of three Parquet files, and the saved cards as a single file.

    If ``empty`` is set, only the saved cards table has rows.
    """
    stored_rides = with_event_dates(rides(600, seed=1))
    card_fields = schemas.SAVED_CARD.names[3:]
    prices = [1.5, 2.5, None, float("nan"), float("inf")]
    commits, refreshes = _make_commits_and_refreshes()
    tables = {
        "ingest_commits": (commits, schemas.INGEST_COMMIT),
        "dashboard_refreshes": (refreshes, schemas.DASHBOARD_REFRESH),
        "rides": (_with_inconsistent_dates(stored_rides), schemas.STORED_RIDE),
        "ride_events": (events(400, seed=2), schemas.RIDE_EVENT),
        "ride_messages": (_make_messages(stored_rides), schemas.MESSAGE),
        "raw_trips": (_make_trips(stored_rides), schemas.RAW_TRIP),
        "events": (
            [
                {"event_id": n // 2 - 5, "ts": ride["started_at"]}
                for n, ride in enumerate(stored_rides)
            ],
            EVENTS_SCHEMA,
        ),
        "orders": (
            [
                {
                    "o_orderdate": ride["started_at"],
                    "o_orderpriority": ride["driver_id"],
                    "o_totalprice": prices[n % 5],
                }
                for n, ride in enumerate(stored_rides[:80])
            ],
            ORDERS_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        for part in range(3):
            write_table(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                [] if empty else rows[part::3],
                schema,
            )
    cards = [
        {"card_id": index, **dict(zip(card_fields, card))}
        for index, card in enumerate(CARDS)
    ]
    write_table(output_dir / "dashboard_cards.parquet", cards, schemas.SAVED_CARD)
    return str(output_dir)
