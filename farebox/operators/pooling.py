"""Find rides that could have been shared with another passenger.

A trip is a point in five dimensions: its start time and its four coordinates. Only the existence of a match
matters, so trip pairs are never enumerated:

1. The space is divided into grid cells small enough that any two trips in a cell are within tolerance. A cell
   with multiple passengers is resolved from its aggregates alone, and denser demand resolves more cells this way.
2. A single-passenger cell is compared with nearby cells that contain another passenger; the grid geometry bounds
   their number. If a neighbour is entirely within tolerance of all the cell's trips, the cell is also resolved.
3. Only trips in the remaining cells are compared with those in neighbouring cells, stopping at the first match.
   Dense cells are sharded for this join.

Passengers are identified by a 64-bit hash, which keeps rows small and fixed-width.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_append,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from farebox.domain import KM_PER_DEGREE
from farebox.functions.basics import all_not_null
from farebox.functions.clock import SECOND, micros
from farebox.functions.geo import planar_km, route_in_service_box
from farebox.operators.skew import can_broadcast, lookup
from farebox.schemas import COORDINATES
from farebox.session import materialize

_AXES = ("time", *COORDINATES)

# Width in cells of the blocks used to pair cells. Wider blocks mean fewer boundary crossings but more cells per block.
_BLOCK_CELLS = 7

# Safety factor for floating-point error wherever geometry is only used to prune the search.
_SLACK = 1.001


@dataclass(frozen=True)
class _MatchTolerance:
    """Maximum distance and time difference between two matching trips."""

    km: float
    micros: int

    def along(self, axis: str) -> float:
        return self.micros if axis == "time" else _SLACK * self.km / KM_PER_DEGREE

    def cell_index(self, axis: str, position: Column) -> Column:
        cell_size = (
            self.micros
            if axis == "time"
            else self.km / KM_PER_DEGREE / math.sqrt(2) / _SLACK
        )
        return floor(position / cell_size)

    def cell(self, event_date: str, position: Callable[[str], Column]) -> Column:
        """Return the grid cell that contains a point, given its position along each axis."""
        indexes = (self.cell_index(axis, position(axis)).alias(axis) for axis in _AXES)
        return struct(col(event_date).alias("event_date"), *indexes)

    def covers(self, distance: Callable[[str], Column]) -> Column:
        """Check whether the given per-axis distances are within tolerance."""
        pickup_km, dropoff_km = (
            planar_km(distance(f"{end}_lat"), distance(f"{end}_lon"))
            for end in ("pickup", "dropoff")
        )
        return (
            (distance("time") <= self.micros)
            & (pickup_km <= self.km)
            & (dropoff_km <= self.km)
        )


def shareable_rides(
    rides: DataFrame,
    max_km: float = 0.5,
    max_seconds: int = 120,
    trips_per_shard: int = 10_000,
) -> DataFrame:
    """Return the daily number of candidate ``rides``, and the count and total distance of those with a match.

    A match is another passenger's ride that starts within ``max_seconds`` and whose pickup and dropoff are
    each within ``max_km`` of this ride's.
    """
    if max_km <= 0 or max_seconds <= 0:
        raise ValueError(
            "The distance and the time within which rides can be shared must be positive."
        )
    tolerance = _MatchTolerance(max_km, max_seconds * SECOND)
    candidates = (
        rides.where(all_not_null("passenger_id", "started_at") & route_in_service_box())
        .withColumns(
            {"passenger": xxhash64("passenger_id"), "time": micros("started_at")}
        )
        .withColumn("cell", tolerance.cell("event_date", col))
    )
    # Duplicate trips are compared only once, so shards are sized by distinct trips. An approximate count is enough.
    distinct_trips = approx_count_distinct(xxhash64("passenger", *_AXES), rsd=0.3)
    cells = materialize(
        candidates.groupBy("cell").agg(
            *_ride_aggregates(),
            greatest(ceil(distinct_trips / trips_per_shard), lit(1)).alias("shards"),
            when(F.min("passenger") == F.max("passenger"), F.min("passenger")).alias(
                "only_passenger"
            ),
            *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        )
    )
    cell_matches = materialize(_search_nearby_cells(cells, tolerance))
    shareable_dfs = [
        cells.where(col("only_passenger").isNull()),
        cell_matches.where("settled"),
        _find_trips_with_partner(
            candidates, cell_matches.where(~col("settled")), tolerance
        ),
    ]
    metrics = cells.select(
        "cell.event_date",
        "rides",
        lit(0).alias("shareable"),
        lit(0.0).alias("shareable_km"),
    )
    for df in shareable_dfs:
        metrics = metrics.union(df.select("cell.event_date", lit(0), "rides", "km"))
    return metrics.groupBy("event_date").agg(
        *(F.sum(name).alias(name) for name in metrics.columns[1:])
    )


def _ride_aggregates() -> list[Column]:
    return [count("*").alias("rides"), F.sum("distance_km").alias("km")]


def _build_candidate_pairs(cells: DataFrame, tolerance: _MatchTolerance) -> DataFrame:
    """Pair each single-passenger cell (``own``) with every cell in its blocks (``other``). Pairs may repeat across blocks.

    Each cell is replicated to the blocks within tolerance in the positive direction of each axis. For two cells
    within tolerance, the lower one's range extends to the higher, so they share a block without replicating in the
    negative direction. The grid geometry bounds the number of cells per block, regardless of trip volume.
    """

    def block_index(axis: str, position: Column) -> Column:
        return floor(tolerance.cell_index(axis, position) / _BLOCK_CELLS)

    # Cell indexes can be derived from the bounds, so they are left out of the shuffled rows.
    bound_cols = [f"{bound}_{axis}" for bound in ("low", "high") for axis in _AXES]
    cell_cols = ["event_date", "shards", "only_passenger", *bound_cols]
    replicated = cells.withColumn("event_date", col("cell.event_date")).select(
        *cell_cols, "rides", "km"
    )
    for axis in _AXES:
        first = block_index(axis, col(f"low_{axis}"))
        last = block_index(axis, col(f"high_{axis}") + tolerance.along(axis))
        replicated = replicated.withColumn(
            f"block_{axis}", explode(sequence(first, last))
        )
    replicated = replicated.withColumn(
        "block", xxhash64(*(f"block_{axis}" for axis in _AXES))
    )
    cells_in_block = collect_list(struct(*cell_cols)).over(Window.partitionBy("block"))
    return (
        replicated.withColumn("others", cells_in_block)
        .where(all_not_null("only_passenger"))
        .select(*cell_cols, "rides", "km", explode("others").alias("other"))
        .alias("own")
    )


def _search_nearby_cells(cells: DataFrame, tolerance: _MatchTolerance) -> DataFrame:
    """Return single-passenger cells whose ``neighbours`` may contain a match; ``settled`` marks a guaranteed match."""

    def cell_key(side: str) -> Column:
        return tolerance.cell(
            f"{side}.event_date", lambda axis: col(f"{side}.low_{axis}")
        ).alias("cell")

    def axis_distance(from_bound: str, to_bound: str) -> Callable[[str], Column]:
        return lambda axis: greatest(
            col(f"other.{to_bound}_{axis}") - col(f"own.{from_bound}_{axis}"),
            col(f"own.{to_bound}_{axis}") - col(f"other.{from_bound}_{axis}"),
            lit(0),
        )

    may_match = tolerance.covers(axis_distance("high", "low"))
    all_match = tolerance.covers(axis_distance("low", "high"))
    return (
        _build_candidate_pairs(cells, tolerance)
        .where(
            may_match
            & ~col("own.only_passenger").eqNullSafe(col("other.only_passenger"))
        )
        .groupBy(cell_key("own"), "own.shards", "own.rides", "own.km")
        .agg(
            bool_or(all_match).alias("settled"),
            collect_set(
                when(~all_match, struct(cell_key("other"), "other.shards"))
            ).alias("neighbours"),
        )
    )


def _find_trips_with_partner(
    candidates: DataFrame, unresolved_cells: DataFrame, tolerance: _MatchTolerance
) -> DataFrame:
    """Return the trips in unresolved cells that have a match in a neighbouring cell."""
    search_cells = unresolved_cells.select(
        inline(array_append("neighbours", struct("cell", "shards")))
    ).distinct()
    trip_keys = ["cell", "passenger", *_AXES]
    if can_broadcast(search_cells):
        trips = (
            lookup(candidates, search_cells, ["cell"], "inner")
            .groupBy(*trip_keys, "shards")
            .agg(*_ride_aggregates())
        )
    else:
        # A salted lookup would send all duplicates of a trip to one task, so aggregate them first.
        trips = lookup(
            candidates.groupBy(*trip_keys).agg(*_ride_aggregates()),
            search_cells,
            ["cell"],
            "inner",
        )
    shard = pmod(xxhash64("passenger", *_AXES), col("shards"))
    trips = materialize(trips.withColumn("shard", shard).drop("shards"))

    def explode_shards(shard_count_col: str) -> Column:
        return explode(sequence(lit(0), col(shard_count_col) - 1))

    shard_pairs = (
        unresolved_cells.withColumn("neighbour", explode("neighbours"))
        .withColumn("shard", explode_shards("shards"))
        .withColumn("in_shard", explode_shards("neighbour.shards"))
        .select("cell", "shard", col("neighbour.cell").alias("in_cell"), "in_shard")
    )
    is_match = (
        (col("own.in_cell") == col("other.cell"))
        & (col("own.in_shard") == col("other.shard"))
        & (col("own.passenger") != col("other.passenger"))
        & tolerance.covers(
            lambda axis: F.abs(col(f"own.{axis}") - col(f"other.{axis}"))
        )
    )
    probe_trips = trips.join(shard_pairs, ["cell", "shard"]).alias("own")
    return (
        probe_trips.join(trips.alias("other"), is_match, "left_semi")
        .select(*trips.columns)
        .distinct()
    )
