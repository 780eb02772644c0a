"""Connected components of an undirected graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``, where
    ``component`` is the smallest node reachable.

    Each turn first points every node's larger neighbours at its smallest
    neighbour, then every node's smaller neighbours, until nothing changes. The
    number of turns grows with the logarithm of the longest chain. A turn's
    edges are written to shared storage, and a node with very many neighbours
    costs two partial minimums and a join, not one task.
    """
    edges = _pairs(edges.toDF("a", "b").selectExpr("greatest(a, b) AS node", "least(a, b) AS other"))
    known = _state(edges)
    while known[0]:
        near = edges.union(edges.select("other", "node"))
        least = near.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = near.where("other > node").join(least, "node").select(F.col("other").alias("node"), "least").distinct()
        down = larger.groupBy("node").agg(F.min("least").alias("root"))
        joined = larger.join(down, "node")
        edges = _pairs(joined.select("node", "root").union(joined.select("least", "root")).toDF("node", "other"))
        state = _state(edges)
        if state == known:
            break
        known = state
    roots = edges.select("other", "other").distinct()
    return edges.select("node", "other").union(roots).toDF("node", "component")


def _pairs(edges: DataFrame) -> DataFrame:
    return stored(edges.where("node <> other").distinct(), "edges")


def _state(edges: DataFrame) -> tuple:
    """Row count and content hash, to notice that a turn changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
