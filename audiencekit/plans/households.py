"""Household score reports: time parts of the scoring stamp, whole-table ranks
and tiles, exact and approximate percentiles, latest score per household and
appends with running IDs.

Every whole-table ranking runs distributed (see ``operators.ranking``); none
moves the table into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.functions.dates import add_calendar, calendar_parts, from_epoch_millis, from_epoch_seconds, \
    to_epoch_seconds
from audiencekit.operators.dedup import latest_per_key
from audiencekit.operators.ids import append_with_ids, read_id_table
from audiencekit.operators.ranking import (exact_percentiles, global_dense_rank, global_ntile, global_rank,
                                           global_row_number, sort_key, tile_profile)
from audiencekit.session import new_store
from audiencekit.sources.tables import read_table

SCORE_COLUMNS = ["hh_key", "score", "scored_at_ms"]


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "household_scores").select(*SCORE_COLUMNS)


def scored_at_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring stamp as a UTC wall-clock timestamp and its calendar parts."""
    ts = from_epoch_millis("scored_at_ms")
    parts = calendar_parts(F.col("scored_at"))
    return _scores(spark, tables_dir).select("hh_key", "scored_at_ms", ts.alias("scored_at")).select(
        "hh_key", "scored_at_ms", "scored_at", *[c.alias(n) for n, c in parts.items()])


def score_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review (10 days on) and expiry (2 years 3 months 4 days 5:06 on) of each score."""
    s = _scores(spark, tables_dir).select("hh_key", from_epoch_millis("scored_at_ms").alias("scored_at"))
    return s.select(
        "hh_key", "scored_at",
        add_calendar("scored_at", days=10).alias("review_at"),
        add_calendar("scored_at", years=2, months=3, days=4, hours=5, minutes=6).alias("expires_at"),
    )


def score_epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch seconds of each stamp, as a timestamp and back again."""
    whole_seconds = F.expr("(scored_at_ms - pmod(scored_at_ms, 1000)) div 1000")  # floor, in 64-bit integers
    s = _scores(spark, tables_dir).select("hh_key", "scored_at_ms", whole_seconds.alias("epoch_seconds"))
    s = s.withColumn("scored_at_second", from_epoch_seconds("epoch_seconds"))
    return s.withColumn("back_seconds", to_epoch_seconds("scored_at_second"))


def household_score_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every score row over the whole table, ties sharing a rank."""
    return global_rank(_scores(spark, tables_dir), ["score"], out="score_rank")


def household_score_dense_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of every score row over the whole table."""
    return global_dense_rank(_scores(spark, tables_dir), ["score"], out="score_dense_rank")


def household_score_row_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows numbered 1..N by score (NULL last), household, time."""
    order = [sort_key("score"), F.col("hh_key").asc(), F.col("scored_at_ms").asc()]
    return global_row_number(_scores(spark, tables_dir), order, out="row_num")


def household_score_ntile(spark: SparkSession, tables_dir: str, n_tiles: int = 10) -> DataFrame:
    """Equal-count tiles, best scores (NULL counted largest) in tile 1."""
    order = [sort_key("score", descending=True), F.col("hh_key").asc(), F.col("scored_at_ms").asc()]
    return global_ntile(_scores(spark, tables_dir), n_tiles, order, out="tile")


def household_decile_profile(spark: SparkSession, tables_dir: str, n_tiles: int = 10) -> DataFrame:
    """Score range and size of each of ten equal-count tiles, highest first."""
    prof = tile_profile(_scores(spark, tables_dir), "score", n_tiles, descending=True, tile_out="decile")
    return prof.select("decile", F.col("min_value").alias("min_score"), F.col("max_value").alias("max_score"),
                       "row_count").orderBy("decile")


def household_score_percentiles(spark: SparkSession, tables_dir: str, p: float = 0.25) -> DataFrame:
    """Exact continuous and discrete percentile of the scores, descending."""
    return exact_percentiles(_scores(spark, tables_dir), "score", p, descending=True)


def approx_household_score_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Score deciles from one pass of a mergeable quantile sketch.

    The rank error is at most N / ``accuracy`` and every answer is a score that
    occurs; no row is sorted or shuffled beyond the sketches.
    """
    ps = [round(i / 10, 1) for i in range(1, 10)]
    q = _scores(spark, tables_dir).agg(F.percentile_approx("score", ps, accuracy).alias("q"))
    # one row per p even when there is no score at all (the sketch is then NULL)
    rows = F.array(*[F.struct(F.lit(p).alias("p"), F.col("q")[i].alias("approx_score")) for i, p in enumerate(ps)])
    return q.select(F.explode(rows).alias("r")).select("r.p", "r.approx_score")


def household_top_scores(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` best-scored rows with their position.

    Each task keeps its own best ``n`` before the merge, so only ``n`` rows per
    task travel; the positions are then numbered over those ``n`` rows alone.
    """
    order = [F.col("score").desc(), F.col("hh_key").asc(), F.col("scored_at_ms").asc()]
    top = _scores(spark, tables_dir).where(F.col("score").isNotNull()).orderBy(*order).limit(n)
    return top.select(*SCORE_COLUMNS, F.row_number().over(Window.orderBy(*order)).alias("position"))


def latest_scores(scores: DataFrame) -> DataFrame:
    """The newest row of each household; a NULL newest score stays NULL."""
    return latest_per_key(scores.select(*SCORE_COLUMNS), ["hh_key"], "scored_at_ms")


def household_latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per household: its latest score."""
    return latest_scores(_scores(spark, tables_dir))


def append_scores_with_ids(scores: DataFrame, target: str) -> DataFrame:
    """Append score rows to the stored table at ``target`` with running IDs,
    in time, household and score order (NULL last)."""
    order = [F.col("scored_at_ms").asc(), F.col("hh_key").asc(), F.col("score").asc_nulls_last()]
    return append_with_ids(scores.select(*SCORE_COLUMNS), target, order, id_col="id")


def append_household_scores_with_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All score rows appended once to a new ID table; returns the table."""
    target = new_store(spark, "household_score_ids")
    append_scores_with_ids(_scores(spark, tables_dir), target)
    return read_id_table(spark, target).select("id", *SCORE_COLUMNS)


def audience_household_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible pair's national score beside its household's latest score."""
    from audiencekit.plans.audience import score, select_audience

    prospects = read_table(spark, tables_dir, "prospects")
    distances = read_table(spark, tables_dir, "zip_distances")
    scored = score(select_audience(prospects, distances), keep=["individual_key", "hh_key", "center"])
    latest = latest_scores(_scores(spark, tables_dir)).select("hh_key", F.col("score").alias("household_score"))
    return scored.join(latest, "hh_key", "left").select(
        "individual_key", "hh_key", "center", "national_score", "household_score")


# ----------------------------------------------------------------- SQL statements of the results

SCORED_AT_TIME_PARTS_SQL = """
SELECT hh_key, scored_at_ms, ts AS scored_at, CAST(year(ts) AS INTEGER) AS year,
       CAST(quarter(ts) AS INTEGER) AS quarter, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(weekofyear(ts) AS INTEGER) AS week_of_year, CAST(week(ts) AS INTEGER) AS week_iso
FROM (SELECT *, TIMESTAMP '1970-01-01' + to_milliseconds(scored_at_ms) AS ts FROM household_scores)
"""

SCORE_EXPIRY_SQL = """
SELECT hh_key, ts AS scored_at, ts + INTERVAL 10 DAY AS review_at,
       ts + INTERVAL 27 MONTH + INTERVAL 4 DAY + INTERVAL 5 HOUR + INTERVAL 6 MINUTE AS expires_at
FROM (SELECT *, TIMESTAMP '1970-01-01' + to_milliseconds(scored_at_ms) AS ts FROM household_scores)
"""

SCORE_EPOCH_SECONDS_SQL = """
SELECT hh_key, scored_at_ms, es AS epoch_seconds, TIMESTAMP '1970-01-01' + to_seconds(es) AS scored_at_second,
       epoch(TIMESTAMP '1970-01-01' + to_seconds(es))::BIGINT AS back_seconds
FROM (SELECT *, CAST(floor(scored_at_ms / 1000) AS BIGINT) AS es FROM household_scores)
"""

HOUSEHOLD_SCORE_RANK_SQL = """
SELECT hh_key, score, scored_at_ms, RANK() OVER (ORDER BY score ASC NULLS LAST)::BIGINT AS score_rank
FROM household_scores
"""

HOUSEHOLD_SCORE_DENSE_RANK_SQL = """
SELECT hh_key, score, scored_at_ms, DENSE_RANK() OVER (ORDER BY score ASC NULLS LAST)::BIGINT AS score_dense_rank
FROM household_scores
"""

HOUSEHOLD_SCORE_ROW_NUMBER_SQL = """
SELECT hh_key, score, scored_at_ms,
       ROW_NUMBER() OVER (ORDER BY score ASC NULLS LAST, hh_key, scored_at_ms)::BIGINT AS row_num
FROM household_scores
"""

HOUSEHOLD_SCORE_NTILE_SQL = """
SELECT hh_key, score, scored_at_ms,
       CAST(NTILE(10) OVER (ORDER BY score DESC NULLS FIRST, hh_key, scored_at_ms) AS INTEGER) AS tile
FROM household_scores
"""

HOUSEHOLD_DECILE_PROFILE_SQL = """
SELECT decile, MIN(score) AS min_score, MAX(score) AS max_score, COUNT(*) AS row_count
FROM (SELECT score, CAST(NTILE(10) OVER (ORDER BY score DESC NULLS FIRST, hh_key, scored_at_ms) AS INTEGER)
             AS decile FROM household_scores)
GROUP BY decile ORDER BY decile
"""

HOUSEHOLD_SCORE_PERCENTILES_SQL = """
SELECT 'cont' AS method, CAST(percentile_cont(0.25) WITHIN GROUP (ORDER BY score DESC) AS DOUBLE) AS value
FROM household_scores
UNION ALL
SELECT 'disc', CAST(percentile_disc(0.25) WITHIN GROUP (ORDER BY score DESC) AS DOUBLE) FROM household_scores
"""

HOUSEHOLD_TOP_SCORES_SQL = """
SELECT hh_key, score, scored_at_ms,
       CAST(ROW_NUMBER() OVER (ORDER BY score DESC, hh_key, scored_at_ms) AS INTEGER) AS position
FROM household_scores WHERE score IS NOT NULL
ORDER BY score DESC, hh_key, scored_at_ms LIMIT 100
"""

HOUSEHOLD_LATEST_SCORES_SQL = """
SELECT hh_key, score, scored_at_ms FROM household_scores
QUALIFY ROW_NUMBER() OVER (PARTITION BY hh_key ORDER BY scored_at_ms DESC) = 1
"""

APPEND_HOUSEHOLD_SCORES_WITH_IDS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY scored_at_ms, hh_key, score NULLS LAST)::BIGINT AS id,
       hh_key, score, scored_at_ms
FROM household_scores
"""
