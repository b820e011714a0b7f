"""Planar distances and grid cells."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, sqrt

from farebox.domain import KM_PER_DEGREE, LATITUDE_BOUNDS, LONGITUDE_BOUNDS

# Grid resolution: a cell is about 1 km across, a district about 10 km.
CELLS_PER_DEGREE = 100
DISTRICTS_PER_DEGREE = 10


def planar_km(delta_lat: Column, delta_lon: Column) -> Column:
    """Convert degree offsets to the unrounded planar distance used for fares, with the same scale on both axes."""
    return sqrt(delta_lat * delta_lat + delta_lon * delta_lon) * KM_PER_DEGREE


class Point(NamedTuple):
    """A latitude and a longitude, in degrees."""

    lat: Column
    lon: Column

    def km_to(self, other: "Point") -> Column:
        return planar_km(other.lat - self.lat, other.lon - self.lon)

    def in_service_box(self) -> Column:
        return self.lat.between(*LATITUDE_BOUNDS) & self.lon.between(*LONGITUDE_BOUNDS)

    def cell(
        self, prefix: str = "cell", cells_per_degree: int = CELLS_PER_DEGREE
    ) -> list[Column]:
        """Return the grid cell of a point in the service area, as ``<prefix>_lat`` and ``<prefix>_lon``."""
        return [
            floor(degrees * cells_per_degree).cast("int").alias(f"{prefix}_{axis}")
            for axis, degrees in zip(self._fields, self)
        ]


def point_from_columns(prefix: str) -> Point:
    """Build a point from the columns ``<prefix>_lat`` and ``<prefix>_lon``."""
    return Point(col(f"{prefix}_lat"), col(f"{prefix}_lon"))


def route_km() -> Column:
    return point_from_columns("pickup").km_to(point_from_columns("dropoff"))


def route_in_service_box() -> Column:
    return (
        point_from_columns("pickup").in_service_box()
        & point_from_columns("dropoff").in_service_box()
    )


def grid_range(
    bounds: tuple[float, float], cells_per_degree: int = CELLS_PER_DEGREE
) -> range:
    """Return the grid row or column indices that cover ``bounds``."""
    return range(
        math.floor(bounds[0] * cells_per_degree),
        math.floor(bounds[1] * cells_per_degree) + 1,
    )


_ROWS = grid_range(LATITUDE_BOUNDS)
_COLUMNS = grid_range(LONGITUDE_BOUNDS)


def cell_count() -> int:
    """Return the number of grid cells that intersect the service area."""
    return len(_ROWS) * len(_COLUMNS)


def encode_cell_index(prefix: str) -> Column:
    """Encode the grid cell in ``<prefix>_lat`` and ``<prefix>_lon`` as an index in ``[0, cell_count())``."""
    return (
        (col(f"{prefix}_lat") - _ROWS.start) * len(_COLUMNS)
        + col(f"{prefix}_lon")
        - _COLUMNS.start
    )


def decode_cell_index(index_col: str) -> list[Column]:
    """Decode a cell index into ``cell_lat`` and ``cell_lon``."""
    return [
        (floor(col(index_col) / len(_COLUMNS)) + _ROWS.start)
        .cast("int")
        .alias("cell_lat"),
        (col(index_col) % len(_COLUMNS) + _COLUMNS.start).alias("cell_lon"),
    ]
