"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

from collections.abc import Iterable

from farebox.schemas import COORDINATES, RIDE_FIELDS

RIDE_FIELDS_SQL = ", ".join(RIDE_FIELDS)
PICKUP_IN_BOX = (
    "pickup_lat BETWEEN 40.477 AND 40.917 AND pickup_lon BETWEEN -74.259 AND -73.700"
)
ROUTE_IN_BOX = f"{PICKUP_IN_BOX} AND {PICKUP_IN_BOX.replace('pickup', 'dropoff')}"


def km(lat_diff: str, lon_diff: str) -> str:
    """Return SQL for the planar distance in kilometers, given latitude and longitude differences."""
    return f"(sqrt(({lat_diff}) * ({lat_diff}) + ({lon_diff}) * ({lon_diff})) * 111)"


def round_sql(expr: str, scale: int) -> str:
    return f"(round_even(({expr}) * 1e{scale}, 0) / 1e{scale})"


def cell(endpoint: str, name: str) -> str:
    return ", ".join(
        f"floor({endpoint}_{axis} * 100)::INT AS {name}_{axis}"
        for axis in ("lat", "lon")
    )


def label(number: str, prefix: str, width: int) -> str:
    return f"CASE WHEN {number} IS NOT NULL THEN printf('{prefix}%0{width}d', {number}) END"


def surrogate_id_sql(digest: str) -> str:
    groups = ", ".join(
        f"{digest}[{span}]" for span in ("1:8", "9:12", "14:16", "18:20", "21:32")
    )
    return f"printf('%s-%s-4%s-8%s-%s', {groups})"


def contains_any_id_sql(passenger_ids: Iterable[str]) -> str:
    """Return a SQL predicate matching payloads whose bytes contain one of the IDs, not followed by a digit."""
    hex_pattern = "|".join(
        passenger_id.encode().hex().upper() for passenger_id in passenger_ids
    )
    return f"regexp_matches(hex(msg_value), '^(..)*({hex_pattern})($|[^3]|3[A-F])')"


ROUTE_KM = km("dropoff_lat - pickup_lat", "dropoff_lon - pickup_lon")

EVENT_RIDES = (
    f"(SELECT {RIDE_FIELDS_SQL}, started_at::DATE AS event_date FROM ride_events)"
)

PRICED_TRIPS = f"""(
  SELECT * REPLACE ({", ".join(f"{round_sql(name, 6)} AS {name}" for name in COORDINATES)}),
         CASE WHEN distance_km * rate_per_km IS NOT NULL
              THEN {round_sql("greatest(3, distance_km * rate_per_km)", 2)} END AS fare_usd
  FROM (SELECT *, {round_sql(ROUTE_KM, 2)} AS distance_km FROM raw_trips)
)"""

# DuckDB's JSON parser accepts NaN, infinities and trailing commas, so reject those with a regex.
JSON_OBJECTS = r"""(
  SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^[ \t\r\n]*\{') AND NOT regexp_matches(
           regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]') THEN text END AS object
  FROM (SELECT *, try(decode(msg_value)) AS text FROM ride_messages)
)"""

JSON_FIELDS = f"""(
  SELECT log_partition, log_offset, logged_at, entry.key AS field,
         arg_max_null(entry.value ->> '$', entry.id) AS value,
         CASE arg_max(entry.type, entry.id) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
              WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
              ELSE 'number' END AS json_type
  FROM {JSON_OBJECTS} AS message, json_each(message.object) AS entry
  GROUP BY log_partition, log_offset, logged_at, entry.key
)"""

NUMERIC_FIELDS = (*COORDINATES, "distance_km", "fare_usd")
IS_NUMBER = (
    "json_type = 'number' AND coalesce(isfinite(try_cast(value AS DOUBLE)), false)"
)


def _typed_field_sql(name: str) -> str:
    value_sql = f"max(value) FILTER (field = '{name}')"
    if name == "started_at":
        return f"try_cast({value_sql}[1:23] AS TIMESTAMP) AS {name}"
    return (
        f"try_cast({value_sql} AS DOUBLE) AS {name}"
        if name in NUMERIC_FIELDS
        else f"{value_sql} AS {name}"
    )


def _decode_messages_sql(fields_sql: str) -> str:
    """Return a subquery that classifies and decodes messages, given the top-level fields of their JSON objects."""
    return rf"""(
  WITH pivoted AS (
    SELECT log_partition, log_offset, {", ".join(map(_typed_field_sql, RIDE_FIELDS))},
           bool_and(CASE
             WHEN json_type = 'null' THEN true
             WHEN field IN {NUMERIC_FIELDS} THEN {IS_NUMBER}
             WHEN field = 'started_at' THEN try_cast(value[1:23] AS TIMESTAMP) IS NOT NULL AND value[1:4] <> '0000'
               AND regexp_full_match(value, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,9}})?')
             ELSE true END) AS typed
    FROM {fields_sql}
    GROUP BY log_partition, log_offset
  ), sorted AS (
    SELECT *, CASE WHEN msg_value IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'blank'
                   WHEN object IS NOT NULL AND coalesce(typed, true) THEN 'well_formed'
                   ELSE 'malformed' END AS kind
    FROM {JSON_OBJECTS} LEFT JOIN pivoted USING (log_partition, log_offset)
  )
  SELECT log_partition, log_offset, logged_at, kind,
         {", ".join(f"CASE WHEN kind = 'well_formed' THEN {name} END AS {name}" for name in RIDE_FIELDS)}
  FROM sorted
)"""


DECODED_MESSAGES = _decode_messages_sql(JSON_FIELDS)

# Same as DECODED_MESSAGES, but normalizes quoted numbers and ISO 8601 timestamps first.
REPAIRED_MESSAGES = _decode_messages_sql(rf"""(
  WITH parts AS (
    SELECT *, field IN {NUMERIC_FIELDS} AND regexp_full_match(value, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS quoted,
           unnest(regexp_extract(value,
             '^(\d{{4}}-\d\d-\d\d)T((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?(?:Z|([+-])(\d\d):([0-5]\d))?$',
             ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']))
    FROM {JSON_FIELDS}
  ), zoned AS (
    SELECT *, coalesce(60 * try_cast(hours AS INT) + try_cast(minutes AS INT), 0) AS ahead FROM parts
  )
  SELECT log_partition, log_offset, field, if(quoted, 'number', json_type) AS json_type,
         coalesce(CASE WHEN field = 'started_at' AND day >= '0001' AND ahead <= 18 * 60 THEN
           (try_cast(day || ' ' || clock AS TIMESTAMP) - to_minutes(if(sign = '-', -ahead, ahead)))::VARCHAR || fraction
         END, value) AS value
  FROM zoned
)""")

LOGGED_RIDES = f"(SELECT {RIDE_FIELDS_SQL}, started_at::DATE AS event_date FROM {DECODED_MESSAGES} WHERE kind = 'well_formed')"


def cards(rides: str) -> str:
    """Return a subquery that computes the six dashboard cards over a table or subquery."""
    return f"""(
  WITH shown AS MATERIALIZED (FROM {rides})
  SELECT 'total_rides' AS card, NULL::VARCHAR AS label, count(*)::DOUBLE AS value FROM shown
  UNION ALL SELECT 'avg_trip_distance', NULL, avg(distance_km) FROM shown
  UNION ALL SELECT 'rides_by_status', status, count(*) FROM shown GROUP BY 2
  UNION ALL SELECT 'avg_fare_by_status', status, avg(fare_usd) FROM shown GROUP BY 2
  UNION ALL SELECT 'rides_per_minute', strftime(started_at, '%Y-%m-%d %H:%M'), count(*) FROM shown GROUP BY 2
  UNION ALL (SELECT 'top_drivers_by_revenue', driver_id, sum(fare_usd) FROM shown GROUP BY 2
             ORDER BY round(sum(fare_usd), 2) DESC NULLS LAST, driver_id NULLS LAST LIMIT 10)
)"""


def status_summary(rides: str) -> str:
    """Return SQL for the ride count and exactly rounded average fare per status, over a table or subquery."""
    return f"""
SELECT status, rides, sign(total) * ((2 * abs(total) + fares * 10000000) // (2 * fares * 10000000)) / 100 AS avg_fare
FROM (SELECT status, count(*) AS rides, count(fare_usd) AS fares,
             (sum(fare_usd::VARCHAR::DECIMAL(24, 9)) * 1000000000)::HUGEINT AS total
      FROM {rides} GROUP BY status)"""
