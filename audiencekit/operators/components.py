"""Connected components: groups of keys linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.session import new_store


def linked_by(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Links ``(a, b)`` from every ``key`` to the smallest one with the same ``value``.
    NULL links nothing. A value shared by n keys gives n links, not a link for each pair."""
    pairs = rows.select(F.col(key).alias("a"), F.col(value).alias("value")).where("value IS NOT NULL").distinct()
    return pairs.join(pairs.groupBy("value").agg(F.min("a").alias("b")), "value").where("a <> b").select("a", "b")


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, root)`` of every node of ``links(a, b)``: the smallest node it is linked with
    over any number of others, or itself.

    Each turn hangs every node's larger neighbours, and the node, on its smallest neighbour. So
    distances halve about every turn, and a chain of a thousand links takes some ten turns, not a thousand. The
    links of a turn are stored, so a lost executor repeats one turn at most.
    """
    links = _stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while (state := _content(links)) != before:
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _stored(hung.union(least).where("a <> b").distinct())
        # then every node keeps its smallest link, and that one takes over the others
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        passed = links.join(least, "a").where("b <> least").select("b", "least")
        links = _stored(least.union(passed.select(F.greatest("b", "least"), F.least("b", "least"))).toDF("a", "b").distinct())
    return links.toDF("node", "root").union(links.select("b", "b").distinct())


def _stored(links: DataFrame) -> DataFrame:
    path = new_store(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _content(links: DataFrame) -> tuple:
    """Row count and content hash, which stay the same once a turn changes nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
