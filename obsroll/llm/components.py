"""Connected components of an undirected graph, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsroll.llm.saved import saved


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every node that occurs in ``links``: ``node``, ``component``.

    A component is named by its smallest node. Nodes may be of any type that
    sorts; links with a null end are ignored, and a link from a node to itself
    only lists that node. Each round points nodes at smaller neighbours, first
    the larger ones, then the smaller ones, until all links are stars; the
    number of rounds grows with the logarithm of the longest path. Each round's
    links are written to the shared checkpoint folder, so no round depends on an
    executor that may be lost. A node with very many links is only ever one
    row of an aggregate and the small side of a join that Spark can split.
    """
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    edges = saved(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    nodes = edges
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = saved(_small_star(_large_star(edges)), "links")
    root = edges.where("u <> v").select(F.col("u").alias("node"), F.col("v").alias("component"))
    # Roots are the nodes that point at nothing smaller.
    listed = nodes.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    return listed.join(root, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _state(edges: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(edges.where("u <> v").agg(F.count("*"), total).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node points at the node's smallest neighbour."""
    both = edges.where("u <> v").select(
        F.explode(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")
    ).select("e.u", "e.v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours point at the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
