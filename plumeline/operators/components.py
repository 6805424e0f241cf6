"""Connected components by alternating large-star and small-star passes.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a chain of n nodes takes about log n passes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from plumeline.operators.skew import lookup
from plumeline.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Self-loops are ignored.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("other")
    )
    current_edges = checkpoint(
        oriented_edges.where(col("node") != col("other")).distinct()
    )
    while not _has_converged(current_edges):
        current_edges = checkpoint(_small_star(_large_star(current_edges)))
    return current_edges.union(current_edges.select("other", "other").distinct()).toDF(
        "node", "root"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("other").alias("least"))
        .withColumnRenamed("node", "other")
    )
    joined = lookup(edges, min_neighbours, ["other"], "left")
    return joined.select("node", coalesce("least", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    leaf = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return (
        lookup(edges, min_neighbours, ["node"])
        .select(leaf.alias("node"), col("least").alias("other"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select("node", lit(True).alias("greater")).union(
        edges.select("other", lit(False))
    )
    node_flags = endpoints.groupBy("node").agg(
        (bool_or("greater") & (count("*") > 1)).alias("tangled")
    )
    return node_flags.where("tangled").isEmpty()
