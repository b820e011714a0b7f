"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from farebox.operators.skew import lookup
from farebox.session import materialize, write_and_reread


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its root ``parent``, the smallest node in its connected component.

    ``edges`` holds undirected ``node``/``parent`` pairs. Large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) alternate until every component is a star. The number of
    iterations is roughly logarithmic in the length of the longest chain, and the edge count never grows.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = write_and_reread(_small_star(materialize(_large_star(edges))), "edges")
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger to its smaller endpoint, then drop self-loops and duplicates."""
    endpoints = ("node", "parent")
    directed = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    return directed.where(col("node") != col("parent")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return _canonicalize_edges(
        lookup(edges, min_neighbours, ["parent"]).select(
            "node", coalesce("least", "parent").alias("parent")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup(
        edges, edges.groupBy("node").agg(F.min("parent").alias("least")), ["node"]
    )
    source_node = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    return _canonicalize_edges(
        joined.select(source_node.alias("node"), col("least").alias("parent"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count_if(col("side") == 0).alias("parents"), count("*").alias("edges")
    )
    return degrees.where((col("parents") > 0) & (col("edges") > 1)).isEmpty()
