"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefence.operators.joins import join_small
from pricefence.sources.storage import materialize

# Rows of a counted table that may be sent to every task.
BROADCAST_ROWS = 1_000_000


def _with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """`edges` (node, other) with the `least` of each node.

    The least ones are stored first.  Edges are combined before they are
    shuffled for that, and then need no shuffle, so a node with very many edges
    is no task of its own.
    """
    least, n = materialize(least, "least")
    return join_small(edges, least, n, BROADCAST_ROWS, "node")


def _point_to_least(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the least of the node and its neighbours."""
    both = edges.select("high", "low").unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("least", "node").alias("least"))
    return _with_least(both.where("other > node"), least).select(F.col("other").alias("high"), F.col("least").alias("low"))


def _join_smaller(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the least of them."""
    edges = edges.toDF("node", "other")
    moved = _with_least(edges, edges.groupBy("node").agg(F.min("other").alias("least")))
    return (moved.where("other > least").select(F.col("other").alias("high"), F.col("least").alias("low"))
            .unionByName(moved.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct())


def least_reachable(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For each node with a link to another: `node` and `component`, the least node it can reach.

    Links are re-pointed in rounds until every component is a star around its
    least node, which takes about the logarithm of the longest path.  Each
    round is stored, so a lost executor costs one round at most.  Nodes are
    whole numbers; links with NULL and links of a node to itself count for nothing.
    """
    edges = (links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("high <> low").distinct())
    edges, _ = materialize(edges, "links")
    before = None
    while True:
        sums = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")),
                         F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if sums == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = sums
        pointed, _ = materialize(_point_to_least(edges).distinct(), "pointed_links")
        edges, _ = materialize(_join_smaller(pointed), "links")
