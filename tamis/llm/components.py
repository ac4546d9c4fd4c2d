"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamis.session import stage


def _point_to_least(edges: DataFrame, upward: bool) -> DataFrame:
    """Replace the edges of every node ``u`` by edges to the least node near it.

    ``upward`` moves the larger neighbours of each node, otherwise the smaller ones and the node
    itself are moved.
    """
    near = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if upward:
        near = near.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = near.groupBy("u").agg(F.min("v").alias("least"))
    least = least.withColumn("least", F.least("u", "least"))
    moved = near.join(least, "u")
    if upward:
        moved = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"),
                                                            F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("v").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``edges`` (``a, b``): the least node it is linked to.

    Each round turns the neighbourhoods of all nodes into stars around their least node; the graph
    is done when a round changes nothing, after about as many rounds as the logarithm of its
    size. Nothing but a checksum of the edges leaves the cluster.
    """
    edges = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where(F.col("a") != F.col("b")).distinct(), "component_edges")
    check = F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    before, now = None, edges.agg(*check).first()
    while now != before and now[0]:
        edges = stage(_point_to_least(_point_to_least(edges, True), False), "component_edges")
        before, now = now, edges.agg(*check).first()
    found = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("id"), "component").distinct())
