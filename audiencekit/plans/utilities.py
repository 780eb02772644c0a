"""ZIP-to-utility (TDU) resolution: distinct pairs, conflicts, a single utility
per ZIP, audits and a seeded preview."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.functions.random import fresh_tag, seeded_tag
from audiencekit.operators.dedup import conflicting_keys, distinct_pairs, first_value_per_key, key_audit
from audiencekit.session import new_store
from audiencekit.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)


def _zip_tdu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zip_tdu").select("zip", "tdu")


def zip_tdu_distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (zip, tdu) pairs, compared exactly."""
    return distinct_pairs(_zip_tdu(spark, tables_dir), "zip", "tdu")


def zip_tdu_pair_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ZIPs against distinct pairs."""
    return key_audit(zip_tdu_distinct_pairs(spark, tables_dir), "zip", "distinct_zips", "pair_rows")


def zip_tdu_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of ZIPs served by two or more distinct utilities."""
    return conflicting_keys(zip_tdu_distinct_pairs(spark, tables_dir), "zip", "tdu")


def resolve_conflicts(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """One row per conflicting key with its smallest value and ``rid = 1``."""
    return (
        conflicting_keys(pairs, key, value)
        .groupBy(key).agg(F.min(value).alias(value))
        .withColumn("rid", F.lit(1))
    )


def resolve_zip_tdu(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole dedup job: audit, store the conflicts, keep the first utility
    of each conflicting ZIP, audit again; the two counts must then agree."""
    store = new_store(spark, "zip_tdu")
    pairs = zip_tdu_distinct_pairs(spark, tables_dir)
    before = key_audit(pairs, "zip").first()
    log.info("distinct pairs: %s ZIPs, %s rows", before["distinct_keys"], before["row_count"])
    conflicts = replace_table(conflicting_keys(pairs, "zip", "tdu"), f"{store}/conflicts")
    resolved = replace_table(resolve_conflicts(conflicts, "zip", "tdu"), f"{store}/resolved")
    after = key_audit(resolved, "zip").first()
    log.info("resolved: %s ZIPs, %s rows", after["distinct_keys"], after["row_count"])
    if after["distinct_keys"] != after["row_count"]:
        raise RuntimeError(f"resolution left repeated ZIPs: {after}")
    return resolved.select("zip", "tdu", F.col("rid").cast("int"))


def zip_tdu_resolution_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The before and after audits of the dedup job as two rows."""
    pairs = zip_tdu_distinct_pairs(spark, tables_dir)
    before = key_audit(pairs, "zip", "distinct_zips").withColumn("stage", F.lit("before"))
    after = key_audit(resolve_conflicts(pairs, "zip", "tdu"), "zip", "distinct_zips").withColumn(
        "stage", F.lit("after"))
    return before.unionByName(after).select("stage", "distinct_zips", "row_count")


def zip_tdu_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ZIP (NULL one group) with its alphabetically first utility."""
    return first_value_per_key(_zip_tdu(spark, tables_dir), "zip", "tdu")


def zip_tdu_normalized_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conflicts that remain after folding case and outer white space."""
    norm = _zip_tdu(spark, tables_dir).where(F.col("tdu").isNotNull() & F.col("zip").isNotNull()).select(
        "zip", F.lower(F.regexp_replace("tdu", r"^\s+|\s+$", "")).alias("tdu_norm"))
    return conflicting_keys(norm.distinct(), "zip", "tdu_norm")


def zip_tdu_random_preview(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 100) -> DataFrame:
    """First ``n`` rows by ZIP then utility (NULL last) with a seeded and a
    fresh random tag. Each task keeps its own first ``n`` before the merge."""
    first = _zip_tdu(spark, tables_dir).orderBy(F.col("zip").asc_nulls_last(), F.col("tdu").asc_nulls_last()).limit(n)
    return first.select("zip", "tdu", seeded_tag(seed, "zip", "tdu").alias("rand_seeded"),
                        fresh_tag().alias("rand_fresh"))


# ----------------------------------------------------------------- SQL statements of the results

ZIP_TDU_DISTINCT_PAIRS_SQL = "SELECT zip, tdu FROM zip_tdu GROUP BY zip, tdu"

ZIP_TDU_PAIR_AUDIT_SQL = f"SELECT COUNT(DISTINCT zip) AS distinct_zips, COUNT(*) AS pair_rows FROM ({ZIP_TDU_DISTINCT_PAIRS_SQL})"

ZIP_TDU_CONFLICTS_SQL = f"""
SELECT a.zip, a.tdu FROM ({ZIP_TDU_DISTINCT_PAIRS_SQL}) a
JOIN (SELECT zip FROM ({ZIP_TDU_DISTINCT_PAIRS_SQL}) WHERE zip IS NOT NULL
      GROUP BY zip HAVING COUNT(DISTINCT tdu) > 1) b ON a.zip = b.zip
"""

RESOLVE_ZIP_TDU_SQL = f"""
SELECT zip, tdu, rid FROM (
  SELECT zip, tdu, CAST(ROW_NUMBER() OVER (PARTITION BY zip ORDER BY tdu NULLS LAST) AS INTEGER) AS rid
  FROM ({ZIP_TDU_CONFLICTS_SQL})) WHERE rid = 1
"""

ZIP_TDU_RESOLUTION_AUDIT_SQL = f"""
SELECT 'before' AS stage, COUNT(DISTINCT zip) AS distinct_zips, COUNT(*) AS row_count FROM ({ZIP_TDU_DISTINCT_PAIRS_SQL})
UNION ALL
SELECT 'after', COUNT(DISTINCT zip), COUNT(*) FROM ({RESOLVE_ZIP_TDU_SQL})
"""

ZIP_TDU_KEEP_FIRST_SQL = "SELECT zip, MIN(tdu) AS tdu FROM zip_tdu GROUP BY zip"

ZIP_TDU_NORMALIZED_CONFLICTS_SQL = """
WITH n AS (SELECT DISTINCT zip, lower(regexp_replace(tdu, '^\\s+|\\s+$', '', 'g')) AS tdu_norm
           FROM zip_tdu WHERE tdu IS NOT NULL AND zip IS NOT NULL)
SELECT zip, tdu_norm FROM n WHERE zip IN (SELECT zip FROM n GROUP BY zip HAVING COUNT(*) > 1)
"""
