"""Ride and account identifiers."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, greatest, length, lit, lpad, md5

from farebox.functions.basics import ColumnOrName, column

UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def padded_id(number: ColumnOrName, prefix: str, min_digits: int) -> Column:
    """Return ``prefix`` followed by the number zero-padded to ``min_digits``. Longer numbers are not truncated."""
    number_str = column(number).cast("string")
    return concat(
        lit(prefix),
        lpad(number_str, greatest(length(number_str), lit(min_digits)), "0"),
    )


def padded_id_pattern(prefix: str, min_digits: int) -> str:
    return f"{prefix}[0-9]{{{min_digits},}}"


def digest(key: ColumnOrName, namespace: str) -> Column:
    """Return the 32-character MD5 hex digest of the namespaced key."""
    return md5(concat(lit(f"{namespace}:"), column(key).cast("string")))


def surrogate_id(key: ColumnOrName, namespace: str) -> Column:
    """Return a deterministic id in UUID v4 format, so a retry produces the same ride id."""
    hex_digest = digest(key, namespace)
    return concat(
        hex_digest.substr(1, 8),
        lit("-"),
        hex_digest.substr(9, 4),
        lit("-4"),
        hex_digest.substr(14, 3),
        lit("-8"),
        hex_digest.substr(18, 3),
        lit("-"),
        hex_digest.substr(21, 12),
    )
