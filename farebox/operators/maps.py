"""Spatial demand aggregations. The service box has about 2,600 grid cells, which bounds the size of any group of cells."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    hour,
    least,
    when,
)

from farebox.domain import CANCELLED
from farebox.functions.basics import array_literal, all_not_null
from farebox.functions.geo import (
    cell_count,
    encode_cell_index,
    decode_cell_index,
    point_from_columns,
    route_in_service_box,
)
from farebox.session import materialize

_MAX_ITERATIONS = 1_000


def compute_pickup_demand(rides: DataFrame) -> DataFrame:
    """Aggregate rides, cancellations, average fare and share of hourly rides by pickup cell and hour of day."""
    pickup = point_from_columns("pickup")
    return (
        rides.where(all_not_null("started_at") & pickup.in_service_box())
        .groupBy(*pickup.cell(), hour("started_at").alias("hour_of_day"))
        .agg(
            count("*").alias("rides"),
            count_if(col("status") == CANCELLED).alias("cancelled"),
            avg("fare_usd").alias("avg_fare"),
        )
        .withColumn(
            "hour_share",
            col("rides") / F.sum("rides").over(Window.partitionBy("hour_of_day")),
        )
    )


def _aggregate_cell_pairs(rides: DataFrame) -> DataFrame:
    return (
        rides.where(route_in_service_box())
        .groupBy(
            *point_from_columns("pickup").cell("from"),
            *point_from_columns("dropoff").cell("to"),
        )
        .agg(count("*").alias("rides"), F.sum("fare_usd").alias("revenue"))
        .withColumn(
            "origin_share",
            col("rides")
            / F.sum("rides").over(Window.partitionBy("from_lat", "from_lon")),
        )
    )


def compute_flows(rides: DataFrame) -> DataFrame:
    """Aggregate rides, revenue, share of the origin's rides and return rides by origin-destination cell pair."""
    origin = encode_cell_index("from")
    destination = encode_cell_index("to")
    pair_total = F.sum("rides").over(
        Window.partitionBy(least(origin, destination), greatest(origin, destination))
    )
    return_rides = when(origin == destination, col("rides")).otherwise(
        pair_total - col("rides")
    )
    return _aggregate_cell_pairs(rides).withColumn("return_rides", return_rides)


def compute_flow_pagerank(
    rides: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank of each cell in the origin-destination graph, with edges weighted by ride count.

    ``tolerance`` bounds the relative error of every score. The edges stay distributed and are aggregated once
    per iteration; only the score vector, with one entry per grid cell, is sent to the tasks and collected.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, got {damping}.")
    origin = encode_cell_index("from").alias("origin")
    destination = encode_cell_index("to").alias("cell")
    edges = materialize(
        _aggregate_cell_pairs(rides).select(origin, destination, "origin_share")
    )
    cells = edges.select(explode(array("origin", "cell")).alias("cell")).distinct()
    uniform = np.zeros(cell_count())
    active_cells = [row.cell for row in cells.collect()]
    uniform[active_cells] = 1 / max(len(active_cells), 1)

    def get_cell_value(values: np.ndarray, cell_col: str) -> Column:
        return get(array_literal(values.tolist(), "double"), col(cell_col))

    def update_scores(scores: np.ndarray) -> np.ndarray:
        propagated = np.zeros_like(scores)
        inflow = edges.groupBy("cell").agg(
            F.sum(get_cell_value(scores, "origin") * col("origin_share"))
        )
        for cell, mass in inflow.collect():
            propagated[cell] = damping * mass
        # The remaining probability mass teleports uniformly, including all the mass of dangling nodes.
        return propagated + (1 - propagated.sum()) * uniform

    # The error satisfies the same linear system as the scores, with the residual in place of the teleport term.
    scores = _solve_fixed_point(
        update_scores, uniform, tolerance * (1 - damping) * uniform
    )
    return cells.select(
        *decode_cell_index("cell"), get_cell_value(scores, "cell").alias("score")
    )


def _solve_fixed_point(
    step: Callable[[np.ndarray], np.ndarray], estimate: np.ndarray, atol: np.ndarray
) -> np.ndarray:
    """Iterate until ``step`` changes no entry by more than its absolute tolerance in ``atol``.

    Uses Anderson acceleration: each estimate is the combination of previous results that minimizes the residual.
    This takes about half as many iterations as plain fixed-point iteration, and each iteration is a Spark job.
    """
    results, residuals = [], []
    for _ in range(_MAX_ITERATIONS):
        result = step(estimate)
        residual = result - estimate
        if np.all(np.abs(residual) <= atol):
            return result
        estimate = result
        if results:
            weights = np.linalg.lstsq((residual - np.array(residuals)).T, residual)[0]
            estimate = result - weights @ (result - np.array(results))
        results.append(result)
        residuals.append(residual)
    raise RuntimeError(f"The scores haven't settled after {_MAX_ITERATIONS} steps.")
