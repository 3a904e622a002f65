"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.operators.joins import hash_salt, salted_join
from tickwright.session import checkpoint_with_aggregates


def find_connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots are omitted.

    Edges are rewired by alternating large-star and small-star steps until every component is a
    star around its root (Kiveris et al., "Connected Components in MapReduce and Beyond"). The
    number of steps is logarithmic in the path length. Both steps salt each node's edges, so a
    high-degree node's edges are never processed by a single task.
    """
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    ).filter("node != root")
    edges, metrics = checkpoint_with_aggregates(edges, moved=F.count("*"))
    while metrics["moved"]:
        rewired = _small_star(_small_star(_large_star(edges), hash_salt(edges, "root")))
        edges, metrics = checkpoint_with_aggregates(rewired, moved=F.count_if("moved"))
    return edges.select("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    first_hops = edges.select("node", F.col("root").alias("via"))
    return salted_join(first_hops, min_neighbours, ["via"], "node", "left").select(
        "node",
        F.coalesce("least", "via").alias("root"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, salt: Column | None = None) -> DataFrame:
    """Connect each node and its distinct smaller neighbours to their minimum, per salt bucket."""
    node = F.col("node")
    root = F.col("root")
    min_neighbour = F.col("least")
    return (
        edges.withColumn("salt", F.col("node") if salt is None else salt)
        .repartition("node", "salt")
        .groupBy("node", "salt", "root")
        .agg(F.max("moved").alias("moved"))
        .withColumn("least", F.min(root).over(Window.partitionBy("node", "salt")))
        .select(
            F.when(root == min_neighbour, node).otherwise(root).alias("node"),
            min_neighbour.alias("root"),
            (F.col("moved") | (root != min_neighbour)).alias("moved"),
        )
    )
