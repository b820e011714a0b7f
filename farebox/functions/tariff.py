"""Billed distance and fare calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import rint, when

from farebox.domain import AMOUNT_DECIMALS, MINIMUM_FARE
from farebox.functions.basics import ColumnOrName, column
from farebox.functions.geo import route_km


def fast_round(value: ColumnOrName, decimals: int = AMOUNT_DECIMALS) -> Column:
    """Round using double arithmetic, because ``round`` allocates a BigDecimal for every row."""
    scale = 10.0**decimals
    return rint(column(value) * scale) / scale


def billed_km() -> Column:
    """Return the pickup-to-dropoff distance, rounded to 0.01 km."""
    return fast_round(route_km())


def metered_fare(distance_km: ColumnOrName, rate: Column) -> Column:
    """Return the unrounded distance times rate, but at least the minimum fare. Null if either input is null."""
    amount = column(distance_km) * rate
    return when(amount < MINIMUM_FARE, MINIMUM_FARE).otherwise(amount)


def billed_fare(distance_km: ColumnOrName, rate: Column) -> Column:
    return fast_round(metered_fare(distance_km, rate))
