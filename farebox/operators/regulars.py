"""Find groups of drivers and passengers who repeatedly ride together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit

from farebox.functions.basics import all_not_null
from farebox.operators.components import component_roots
from farebox.operators.skew import lookup
from farebox.session import materialize


def find_rider_groups(rides: DataFrame, min_rides: int = 3) -> DataFrame:
    """Return each linked driver and passenger with the minimum driver id and the size of their connected component.

    A driver and a passenger are linked if they share at least ``min_rides`` distinct rides. Each passenger node is
    first contracted into its minimum driver id, which leaves a much smaller driver-only graph.
    """
    edges = materialize(
        rides.where(all_not_null("driver_id", "passenger_id", "ride_id"))
        .groupBy("driver_id", "passenger_id")
        .agg(count_distinct("ride_id").alias("rides"))
        .where(col("rides") >= min_rides)
        .drop("rides")
    )
    passenger_nodes = materialize(
        edges.groupBy("passenger_id").agg(F.min("driver_id").alias("node"))
    )
    roots = component_roots(
        lookup(edges, passenger_nodes, ["passenger_id"]).select(
            "node", col("driver_id").alias("parent")
        )
    )

    def to_members(df: DataFrame, kind: str, node_col: str) -> DataFrame:
        return df.select(
            lit(kind).alias("kind"),
            col(f"{kind}_id").alias("member_id"),
            col(node_col).alias("node"),
        )

    members = (
        to_members(edges, "driver", "driver_id")
        .distinct()
        .union(to_members(passenger_nodes, "passenger", "node"))
    )
    members = lookup(members, roots, ["node"])
    members = materialize(
        members.select(
            "kind", "member_id", coalesce("parent", "node").alias("group_id")
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        count_if(col("kind") == "driver").alias("drivers"),
        count_if(col("kind") == "passenger").alias("passengers"),
    )
    return lookup(members, group_sizes, ["group_id"]).select(
        "kind", "member_id", "group_id", "drivers", "passengers"
    )
