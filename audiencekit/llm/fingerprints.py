"""Document fingerprints by consistent weighted sampling.

A document is its words, weighted by how often they occur. For each place of the fingerprint
two gamma variates and a uniform one, hashed from the word and the place, turn every word's
weight into a score; the word with the smallest score, and the level its weight reached, are the
place's sample. Two documents agree in a place with probability equal to their generalised
Jaccard similarity: the sum of the smaller weights over the sum of the larger ones.

All of it runs in Spark's generated code. Each place is an aggregate of its own, which keeps the
compiled methods small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
DIGITS = 4
WORD_BREAK = r"[\x20\x09-\x0D]+"


def _fraction(bits: Column, start: int, width: int) -> Column:
    """``width`` bits of a hash as a number strictly between 0 and 1."""
    part = F.shiftrightunsigned(bits, start).bitwiseAND(F.lit((1 << width) - 1))
    return (part + F.lit(0.5)) * F.lit(2.0**-width)


def _sample(place: int) -> Column:
    """The score of a word (``__term``, with the logarithm of its weight in ``__weight``) at a place in the high bits,
    so that the minimum finds the sample, and the sample's hash in the low ones."""
    one, two = F.xxhash64("__term", F.lit(2 * place)), F.xxhash64("__term", F.lit(2 * place + 1))
    spread = -F.ln(_fraction(one, 0, 32) * _fraction(one, 32, 32))
    scale = -F.ln(_fraction(two, 0, 21) * _fraction(two, 21, 21))
    shift = _fraction(two, 42, 22)
    level = F.floor(F.col("__weight") / spread + shift)
    score = F.ln(scale) - spread * (level - shift + 1)
    rank = ((score + F.lit(16384.0)) * F.lit(65536.0)).cast("long")
    identity = F.hash(one, level).cast("long").bitwiseAND(F.lit((1 << 32) - 1))
    return F.shiftleft(rank, 32).bitwiseOR(identity)


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (four characters a place) of each document of ``texts``.

    Upper and lower case are the same. A NULL text or one without words has an
    empty fingerprint. Rows that repeat the keys are one document. If ``texts`` is
    already partitioned by some of the keys nothing is shuffled; otherwise only
    counted words are.
    """
    words = F.explode_outer(F.split(F.lower(text), WORD_BREAK)).alias("__word")
    terms = texts.select(*keys, words).select(*keys, F.when(F.col("__word") != "", F.xxhash64("__word")).alias("__term"))
    counted = terms.groupBy(*keys, "__term").agg(F.ln(F.count("*")).alias("__weight"))
    least = [F.min(F.when(F.col("__term").isNotNull(), _sample(i))).alias(f"__{i}") for i in range(SAMPLES)]
    placed = counted.groupBy(*keys).agg(*least)
    digits = [F.lpad(F.lower(F.hex(F.col(f"__{i}").bitwiseAND(F.lit((1 << 4 * DIGITS) - 1)))), DIGITS, "0") for i in range(SAMPLES)]
    return placed.select(*keys, F.when(F.col("__0").isNotNull(), F.concat(*digits)).otherwise("").alias("fingerprint"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of the places in which both fingerprints agree, an estimate of the
    generalised Jaccard similarity; 1 for two documents without words, 0 if only one
    has none."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    part = lambda x, i: F.substring(x.cast("binary"), i * DIGITS + 1, DIGITS)  # bytes are found without counting characters
    agreed = F.size(F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: part(a, i) == part(b, i)))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(agreed / SAMPLES)
