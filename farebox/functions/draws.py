"""Deterministic, hash-based random sampling.

A *draw* is a hash of a row's key. Unlike ``rand``, it doesn't depend on partitioning or row order, so a
retried task produces the same values.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, conv, lit, pmod, when, xxhash64

from farebox.domain import COORDINATE_DECIMALS, LATITUDE_BOUNDS, LONGITUDE_BOUNDS
from farebox.functions.basics import ColumnOrName, column
from farebox.functions.geo import Point

DEFAULT_SEED = 42
STEPS_PER_DEGREE = 10**COORDINATE_DECIMALS


def random_hash(key: ColumnOrName, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a 64-bit draw. Different salts give independent draws for the same key."""
    return xxhash64(lit(seed), lit(salt), key)


def split_hex_digest(hex_digest: ColumnOrName) -> list[Column]:
    """Split 32 hex digits into four 32-bit draws, for results that must be reproducible in other engines."""
    return [
        conv(column(hex_digest).substr(start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    ]


def uniform_int(drawn: Column, low: int, high: int) -> Column:
    """Map a draw to a uniform integer from ``low`` to ``high``, inclusive."""
    return low + pmod(drawn, high - low + 1)


def coordinate_steps(drawn: Column, bounds: tuple[float, float]) -> Column:
    """Map a draw to a uniform coordinate within ``bounds``, in microdegrees."""
    return uniform_int(drawn, *(round(bound * STEPS_PER_DEGREE) for bound in bounds))


def point_in_box(
    key: ColumnOrName,
    seed: int = DEFAULT_SEED,
    lat_bounds: tuple[float, float] = LATITUDE_BOUNDS,
    lon_bounds: tuple[float, float] = LONGITUDE_BOUNDS,
) -> Point:
    """Sample a point uniformly from a bounding box, by default the service area."""
    return Point(
        coordinate_steps(random_hash(key, "latitude", seed), lat_bounds)
        / STEPS_PER_DEGREE,
        coordinate_steps(random_hash(key, "longitude", seed), lon_bounds)
        / STEPS_PER_DEGREE,
    )


def weighted_choice(drawn: Column, weights: Mapping[str, int]) -> Column:
    """Pick a key of ``weights`` with probability proportional to its integer weight."""
    if not weights or min(weights.values()) < 0 or sum(weights.values()) == 0:
        raise ValueError(
            "Weights must not be negative, and at least one must be positive."
        )
    bucket = pmod(drawn, sum(weights.values()))
    cumulative_weights = accumulate(weights.values())
    return coalesce(
        *(
            when(bucket < upper_bound, choice)
            for choice, upper_bound in zip(weights, cumulative_weights)
        )
    )
