"""Driver and passenger reports. The data can be skewed, as one fleet account may have a large share of all rides."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from farebox.domain import CANCELLED, COMPLETED, NUM_TOP_DRIVERS
from farebox.functions.basics import all_not_null
from farebox.functions.clock import HOUR, micros, time_bucket
from farebox.functions.geo import Point, route_in_service_box
from farebox.operators.ordering import get_top_rows_per_group
from farebox.operators.quantiles import compute_exact_quantiles
from farebox.operators.summarize import (
    REVENUE,
    RIDES,
    GroupKey,
    build_rank_order,
    summarize,
)
from farebox.schemas import COORDINATES

# After a longer gap, the driver is assumed to have been off duty rather than en route to the next pickup.
MAX_TRIP_GAP = 2 * HOUR


def daily_top_drivers(rides: DataFrame, limit: int = NUM_TOP_DRIVERS) -> DataFrame:
    """Return the top ``limit`` drivers by revenue for each day."""
    daily_totals = summarize(
        rides, [RIDES, REVENUE], [GroupKey("event_date"), GroupKey("driver_id")]
    )
    top_drivers = get_top_rows_per_group(
        daily_totals, ["event_date"], build_rank_order("revenue", ["driver_id"]), limit
    )
    return top_drivers.select("event_date", "position", "driver_id", "rides", "revenue")


def driver_scorecards(rides: DataFrame) -> DataFrame:
    """Compute each driver's activity, cancellation rate, distinct passengers, revenue, and exact median and p90 fare."""
    fare, km = col("fare_usd"), col("distance_km")
    has_fare_and_distance = fare.isNotNull() & (km > 0)
    totals = (
        rides.where(all_not_null("driver_id"))
        .groupBy("driver_id")
        .agg(
            count("*").alias("rides"),
            (count_if(col("status") == CANCELLED) / count("*")).alias("cancel_rate"),
            count_distinct("event_date").alias("active_days"),
            count_distinct("passenger_id").alias("passengers"),
            F.sum(fare).alias("revenue"),
            (
                F.sum(when(has_fare_and_distance, fare))
                / F.sum(when(has_fare_and_distance, km))
            ).alias("fare_per_km"),
        )
    )
    fare_quantiles = compute_exact_quantiles(
        rides, ["driver_id"], "fare_usd", {"median_fare": 0.5, "p90_fare": 0.9}
    )
    scorecards = totals.join(fare_quantiles, "driver_id", "left")
    return scorecards.select(
        *totals.columns[:-1], "median_fare", "p90_fare", "fare_per_km"
    )


def deadhead_distance(rides: DataFrame, max_gap: int = MAX_TRIP_GAP) -> DataFrame:
    """Sum the distance from each dropoff to the next pickup over completed trips, per driver and day.

    Trips are range-partitioned into evenly sized blocks, and consecutive trips are paired within each block. Only
    a driver's first and last trips per day and block are passed on for pairing across block boundaries, so no task
    sorts all the trips of a skewed account. ``event_date`` only determines the day a trip is reported under; trips
    with a null date are still included in the ordering.
    """

    def deadhead_km(previous_trip: Column, trip: Column) -> Column:
        dropoff = Point(previous_trip["dropoff_lat"], previous_trip["dropoff_lon"])
        pickup = Point(trip["pickup_lat"], trip["pickup_lon"])
        return when(
            trip["time"] - previous_trip["time"] <= max_gap, dropoff.km_to(pickup)
        )

    trips = (
        rides.where(
            (col("status") == COMPLETED)
            & all_not_null("driver_id", "started_at")
            & route_in_service_box()
        )
        .groupBy("driver_id", micros("started_at").alias("time"), *COORDINATES)
        .agg(F.max("event_date").alias("event_date"))
        .repartitionByRange("driver_id", "time", *COORDINATES)
        .withColumns(
            {"block": spark_partition_id(), "trip": struct("time", *COORDINATES)}
        )
    )
    block_totals = (
        trips.withColumn(
            "previous",
            lag("trip").over(Window.partitionBy("driver_id", "block").orderBy("trip")),
        )
        .withColumn("km", deadhead_km(col("previous"), col("trip")))
        .groupBy("driver_id", "block", "event_date")
        .agg(
            count("*").alias("trips"),
            count("km").alias("approaches"),
            F.sum("km").alias("empty_km"),
            F.min(when(col("previous").isNull(), col("trip"))).alias("unpaired"),
            F.max("trip").alias("last"),
        )
    )
    preceding_blocks = (
        Window.partitionBy("driver_id")
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    zero = lit(0.0)
    return (
        block_totals.withColumn("previous", F.max("last").over(preceding_blocks))
        .withColumn("km", deadhead_km(col("previous"), col("unpaired")))
        .groupBy("driver_id", "event_date")
        .agg(
            F.sum("trips").alias("trips"),
            (F.sum("approaches") + count("km")).alias("approaches"),
            (coalesce(F.sum("empty_km"), zero) + coalesce(F.sum("km"), zero)).alias(
                "empty_km"
            ),
        )
    )


def passenger_retention(rides: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, assigning each passenger to the week of their first ride."""
    return (
        rides.where(all_not_null("passenger_id", "event_date"))
        .select("passenger_id", time_bucket("event_date", "week").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("passenger_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(count("*").alias("passengers"))
        .withColumn(
            "cohort_size", F.max("passengers").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("passengers") / col("cohort_size"))
    )
