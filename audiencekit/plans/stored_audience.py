"""The audience as a table that lasts from run to run: refreshed when new vendor records
arrive, and joined with scores that are kept in a table of their own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.functions.dates import ntz_literal
from audiencekit.functions.scoring import NATIONAL_MODEL
from audiencekit.operators.dedup import latest_per_key
from audiencekit.plans.audience import AUDIENCE_COLUMNS, band, number_audience, select_audience
from audiencekit.session import new_store
from audiencekit.sources.fs import delete_own
from audiencekit.sources.tables import bucketed_table, lasting_path, read_table, replace_table, stored_table

PREVIOUS_RUN = dt.datetime(2020, 1, 25)
SAME_SCORE = 1e-9
BUCKETS = 64


def audience_as_of(prospects: DataFrame, distances: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """``(individual_key, center, national_score)`` of the eligible pairs, from the latest record of each
    person that was there at ``as_of`` (None: all records)."""
    if as_of is not None:
        prospects = prospects.where(F.col("updated_at") <= ntz_literal(as_of))
    people = latest_per_key(prospects, ["individual_key"], "updated_at")
    pairs = select_audience(people, distances).select("individual_key", "center", NATIONAL_MODEL.score().alias("national_score"))
    return pairs.groupBy("individual_key", "center").agg(F.max("national_score").alias("national_score"))


def refresh_audience(present: DataFrame, path: str) -> DataFrame:
    """Replace the audience stored at ``path`` with ``present`` and return what changed:
    ``(individual_key, center, change, old_score, new_score)`` of pairs that ``entered``, ``left`` or were
    ``rescored``.

    The present audience is written first and both versions are compared as stored, so the report fits what later
    readers find. If the run fails before its last step, the table stays as it was.
    """
    spark = present.sparkSession
    before = stored_table(spark, path)
    now = replace_table(present, path)
    if before is None:
        before = spark.createDataFrame([], present.schema)
    side = lambda df, score: df.select("individual_key", "center", F.col("national_score").alias(score), F.lit(True).alias(f"{score}_there"))
    both = side(before, "old_score").join(side(now, "new_score"), ["individual_key", "center"], "full_outer")
    moved = F.coalesce(F.abs(F.col("old_score") - F.col("new_score")) > SAME_SCORE, F.col("old_score").isNull() != F.col("new_score").isNull())
    change = F.when(F.col("old_score_there").isNull(), "entered").when(F.col("new_score_there").isNull(), "left").when(moved, "rescored")
    return both.withColumn("change", change).where("change IS NOT NULL").select("individual_key", "center", "change", "old_score", "new_score")


def refresh_stored_audience(spark: SparkSession, tables_dir: str, previous: dt.datetime = PREVIOUS_RUN) -> DataFrame:
    """Store the audience as it was at ``previous``, refresh it with all records that came since,
    and return the pairs that changed."""
    prospects, distances = read_table(spark, tables_dir, "prospects"), read_table(spark, tables_dir, "zip_distances")
    path = lasting_path(spark, "audience_scores")
    refresh_audience(audience_as_of(prospects, distances, previous), path)
    return refresh_audience(audience_as_of(prospects, distances), path)


def attached_scores(audience: DataFrame, scores: DataFrame) -> DataFrame:
    """The rows of ``audience`` with the ``national_score`` stored under their ``unique_id``."""
    return audience.join(scores.select("unique_id", "national_score"), "unique_id").select(*audience.columns, "national_score")


def attach_stored_scores(spark: SparkSession, tables_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Store the numbered audience and, apart from it, its scores and bands by campaign ID; then
    attach the stored scores. Both tables are bucketed by ID, so they join without a shuffle."""
    pairs = select_audience(read_table(spark, tables_dir, "prospects"), read_table(spark, tables_dir, "zip_distances"))
    staging = new_store(spark, "staging")
    try:
        numbered = number_audience(pairs, staging=staging)
        audience = bucketed_table(numbered, "stored_audience", lasting_path(spark, "stored_audience"), "unique_id", buckets)
    finally:
        delete_own(spark, staging)
    scored = band(audience.select("unique_id", NATIONAL_MODEL.score().alias("national_score")))
    scores = bucketed_table(scored, "stored_scores", lasting_path(spark, "stored_scores"), "unique_id", buckets)
    return attached_scores(audience.select(*AUDIENCE_COLUMNS, "unique_id"), scores)
