"""Connected components of a link table, computed wholly as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(edges: DataFrame) -> DataFrame:
    """Each node of column ``u`` with its smallest neighbour ``v``."""
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    nearest = _nearest(both).select("u", F.least("u", "m").alias("m"))
    return (both.filter("v > u").join(nearest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    nearest = _nearest(edges)
    moved = edges.join(nearest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(nearest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``root``.

    Alternates two rewirings that tie every node to its smallest known
    neighbour until nothing changes, which takes a number of steps that grows
    with the logarithm of the component size.  Each step is cut off with a
    checkpoint in the shared folder, so lost executors cost one step at most.
    Links with a null end and links of a node to itself are ignored; nodes
    without links do not appear in the result.
    """
    edges = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .filter("u > v and %s is not null and %s is not null" % ("u", "v")).distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        state = now
        edges = _small_star(_large_star(edges)).checkpoint()
