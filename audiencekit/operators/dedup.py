"""Key resolution: distinct pairs, conflicting keys, first value per key,
latest version per key and key audits.

Spark reduces the rows of each task before the shuffle in all of these, so a key
holding a third of the table costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_pairs(df: DataFrame, key: str, value: str) -> DataFrame:
    """Distinct (key, value) pairs; NULL is a value of its own."""
    return df.select(key, value).distinct()


def key_audit(df: DataFrame, key: str, keys_out: str = "distinct_keys", rows_out: str = "row_count") -> DataFrame:
    """Distinct non-NULL keys against rows; they agree only when the key is
    unique and never NULL."""
    return df.agg(F.count_distinct(key).alias(keys_out), F.count(F.lit(1)).alias(rows_out))


def conflicting_keys(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """Pairs whose (non-NULL) key has at least two distinct non-NULL values.

    A NULL value does not count as a value, but its pair is kept for such a key.
    """
    keys = (
        pairs.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(value).alias("__values"))
        .where(F.col("__values") > 1)
        .select(key)
    )
    return pairs.join(keys, key, "left_semi")


def first_value_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key (NULL key one group) with its smallest value in
    code-point order; NULL only when the key has no other value."""
    return df.groupBy(key).agg(F.min(value).alias(value))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The first row in ``order`` for each key (NULL one key), all columns kept.

    Spark keeps only the first row of each key in a task before it shuffles, so a key
    with many rows costs no more than others. Columns that the caller does not use are not shuffled.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("__place", place).where("__place = 1").drop("__place")


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """The row with the greatest ``version`` for each key, all columns kept.

    Rows equal in key and version must be identical, so the pick is unique.
    """
    return first_per_key(df, keys, [F.desc(version)])
