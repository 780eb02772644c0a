"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before it kept. ``run`` writes every stage's result to shared storage, so a later
stage never computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm import mixing, near_duplicates, packing, quality_rules, toxicity
from audiencekit.llm.storage import stored
from audiencekit.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return toxicity.keep_clean(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, which share 80% or more of
    their five-word shingles."""
    dropped = near_duplicates.near_duplicates(docs, percent=80).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(stored(dropped, "dropped"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or thinned to their source's target weight, shuffled."""
    return mixing.mixed(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences."""
    return packing.packed(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
