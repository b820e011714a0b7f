"""Arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

``date_trunc``, ``date_format`` and casts to ``timestamp`` use the session time zone, which shifts times
that fall in a daylight saving gap. These helpers avoid them, so results don't depend on that time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    substring_index,
    timestamp_micros,
    trunc,
    unix_micros,
)

from farebox.functions.basics import ColumnOrName, column

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

CLOCK_UNITS = {
    "millisecond": MILLISECOND,
    "second": SECOND,
    "minute": MINUTE,
    "hour": HOUR,
}
CALENDAR_UNITS = ("day", "week", "month", "quarter", "year")

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ONE_MICROSECOND_SQL = "INTERVAL 1 MICROSECOND"


def timestamp_literal(value: datetime) -> Column:
    if value.tzinfo is not None:
        raise ValueError(f"Expected a zone-free UTC time, got {value.isoformat()}.")
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch."""
    return call_function(
        "div", column(timestamp) - expr(_EPOCH_SQL), expr(_ONE_MICROSECOND_SQL)
    )


def from_micros(epoch_micros: ColumnOrName) -> Column:
    return expr(_EPOCH_SQL) + expr(_ONE_MICROSECOND_SQL) * column(epoch_micros)


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - pmod(value, step)


def date_of(timestamp: ColumnOrName) -> Column:
    return column(timestamp).cast("date")


def timestamp_from_date(day: ColumnOrName, micros_since_midnight: Column) -> Column:
    """Build a timestamp from a date and an offset in microseconds since midnight."""
    return (
        column(day).cast("timestamp_ntz")
        + expr(_ONE_MICROSECOND_SQL) * micros_since_midnight
    )


def time_bucket(timestamp: ColumnOrName, unit: str) -> Column:
    """Truncate ``timestamp`` to ``unit``, returning a date for a day or longer. Weeks start on Monday."""
    if unit in CLOCK_UNITS:
        return from_micros(floor_to_multiple(micros(timestamp), CLOCK_UNITS[unit]))
    if unit in CALENDAR_UNITS:
        return date_of(timestamp) if unit == "day" else trunc(date_of(timestamp), unit)
    raise ValueError(
        f"Unknown time unit {unit!r}; choose from {[*CLOCK_UNITS, *CALENDAR_UNITS]}."
    )


def format_to_second(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(
        column(timestamp).cast("timestamp_ntz").cast("string"), ".", 1
    )


def format_to_minute(timestamp: ColumnOrName) -> Column:
    """Format as ``yyyy-MM-dd HH:mm``."""
    return substring_index(column(timestamp).cast("string"), ":", 2)


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to an instant (``timestamp``), the only type that watermarks accept."""
    return timestamp_micros(micros(timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert an instant (``timestamp``) to a UTC ``timestamp_ntz``."""
    return from_micros(unix_micros(instant))
