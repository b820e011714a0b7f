"""Find waiting locations for drivers by k-means clustering of all pickups.

MLlib's k-means controls its own initialization and stopping criterion. Initializing from a fixed grid and running
a fixed number of iterations gives the same centroids and cluster IDs on every run.
"""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, avg, count

from farebox.domain import LATITUDE_BOUNDS, LONGITUDE_BOUNDS
from farebox.functions.geo import point_from_columns
from farebox.session import cached, create_small_df

Centroid = tuple[float, float]


def pickup_hotspots(
    rides: DataFrame, grid_size: int = 3, iterations: int = 10
) -> DataFrame:
    """Return ``grid_size ** 2`` hotspots with their pickup counts, numbered in row-major order from the south-west."""
    if grid_size < 2 or iterations < 1:
        raise ValueError(
            "Clustering needs a side of at least 2 and at least one iteration."
        )
    centroids = list(
        product(
            _bin_midpoints(LATITUDE_BOUNDS, grid_size),
            _bin_midpoints(LONGITUDE_BOUNDS, grid_size),
        )
    )
    pickups = rides.where(point_from_columns("pickup").in_service_box()).select(
        "pickup_lat", "pickup_lon"
    )
    with cached(pickups) as points:
        for _ in range(iterations):
            clusters = {
                row.hotspot: row
                for row in _update_centroids(points, centroids).collect()
            }
            centroids = [
                (clusters[i].lat, clusters[i].lon) if i in clusters else centroid
                for i, centroid in enumerate(centroids)
            ]
    hotspots = [
        (i, *centroid, clusters[i].pickups if i in clusters else 0)
        for i, centroid in enumerate(centroids)
    ]
    return create_small_df(
        rides.sparkSession,
        hotspots,
        "hotspot int, lat double, lon double, pickups bigint",
    )


def _bin_midpoints(bounds: tuple[float, float], num_bins: int) -> list[float]:
    low, high = bounds
    return [low + (high - low) * (i + 0.5) / num_bins for i in range(num_bins)]


def _update_centroids(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Assign points to the nearest centroid and return each cluster's mean and size. Ties go to the lowest index."""
    pickup = point_from_columns("pickup")
    offsets = [(pickup.lat - lat, pickup.lon - lon) for lat, lon in centroids]
    nearest_index = array_position("squares", array_min("squares")) - 1
    return (
        points.withColumn(
            "squares", array(*(dlat * dlat + dlon * dlon for dlat, dlon in offsets))
        )
        .groupBy(nearest_index.alias("hotspot"))
        .agg(
            avg(pickup.lat).alias("lat"),
            avg(pickup.lon).alias("lon"),
            count("*").alias("pickups"),
        )
    )
