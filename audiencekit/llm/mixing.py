"""Mixing sources to target weights by Poisson replication.

A source that should make up more of the mix than it does is repeated, one that
should make up less is thinned. Each document is copied ``k`` times, where ``k``
inverts the Poisson distribution with its source's mean repetition rate at a
number hashed from the document's ID. No coordination is needed, reruns give the
same mix, and the shares meet their targets as documents add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.storage import stored

#: Shares are raised to this power and scaled to 1: under 1, small sources gain.
FLATTENING = 0.7


def flattened_weights(docs: DataFrame, power: float = FLATTENING) -> DataFrame:
    """``(source, weight)`` in proportion to each source's characters to the ``power``."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("chars"))
    return sizes.select("source", F.pow("chars", F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``(source, rate, chances)``: the mean number of copies that gives each source its
    weight's share of as many characters as ``docs`` has, and the Poisson
    distribution function at 0, 1, 2 and so on. A NULL source is one of its own;
    a source without a weight gets rate 0."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("chars"))
    joined = sizes.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
    joined = joined.select("s.source", "chars", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    totals = joined.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight")).first()
    share = F.col("weight") / F.lit(float(totals.all_weight or 1) or 1.0)
    rate = share * F.lit(float(totals.all_chars or 0)) / F.col("chars")
    # logarithms keep large rates from underflowing; the tail past the last step is negligible
    chances = F.expr(
        "aggregate(sequence(1, cast(ceil(rate + 10 * sqrt(rate) + 20) AS int)), "
        "struct(-rate AS log, exp(-rate) AS sum, array(exp(-rate)) AS all), "
        "(s, k) -> struct(s.log + ln(rate / k) AS log, s.sum + exp(s.log + ln(rate / k)) AS sum, "
        "array_append(s.all, s.sum + exp(s.log + ln(rate / k))) AS all)).all"
    )
    return joined.select("source", rate.alias("rate")).withColumn(
        "chances", F.when(F.col("rate") > 0, chances).otherwise(F.array(F.lit(1.0)))
    )


def uniform(*columns: Column | str) -> Column:
    """A number in [0, 1) hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0**-53)


def mixed(docs: DataFrame, weights: DataFrame | None = None, seed: int = 7) -> DataFrame:
    """``docs`` (with ``doc_id``, ``source``, ``text``) replicated to ``weights(source,
    weight)`` and globally shuffled, with a column ``copy`` from 1 (replacing any
    such column).

    Rows that repeat an ID get the same number of copies each; a NULL text counts
    as one character.
    """
    rates = stored(repetition_rates(docs, weights if weights is not None else flattened_weights(docs)), "rates")
    rates = rates.select(F.col("source").alias("_source"), F.col("chances").alias("_chances"))
    placed = docs.drop("copy").join(rates, docs["source"].eqNullSafe(rates["_source"]))
    # steps of the distribution function at or under the document's number
    copies = F.size(F.filter("_chances", lambda c: c <= uniform("doc_id", F.lit(seed))))
    copied = placed.withColumn("copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies)))).drop("_source", "_chances")
    order = F.xxhash64("doc_id", "copy", F.lit(seed + 1))
    return copied.withColumn("_order", order).orderBy("_order").drop("_order")
