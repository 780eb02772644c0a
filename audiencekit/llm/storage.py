"""Intermediate results of one run, stored where every node can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from audiencekit.session import new_store


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back, so a
    lost executor never forces its inputs to be computed again."""
    path = new_store(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
