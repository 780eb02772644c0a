"""Fitting the national model to outcomes, measuring how well it ranks, and watching its inputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.functions.dates import from_epoch_millis
from audiencekit.functions.scoring import NATIONAL_MODEL, LogisticModel
from audiencekit.operators.ranking import global_row_number, tile_of
from audiencekit.plans.audience import NEAREST_CENTER_AUDIENCE_SQL, nearest_center_audience, select_audience
from audiencekit.plans.households import HOUSEHOLD_LATEST_SCORES_SQL, latest_scores
from audiencekit.session import new_store
from audiencekit.sources.tables import read_table

#: Short names of the model's terms, in the order of its features.
TERMS = ("G", "I", "F", "R", "V", "D", "C", "M", "P", "S", "T")
RESPONSE_SCORE = 0.5
PENALTY = 0.005
TRAINING_INPUTS = (
    "gender1", "invest_insur_investments_all", "propensity_to_buy_luxury_truck_full_size",
    "mt_price_motivated_personal_care_product_users", "mt_monitored_home_security_system_owners", "num_sourc_verify_hh",
    "mt_likely_cruiser", "mt_online_magazinenewspaper_subscribers", "mt_retired_but_still_working", "mt_active_on_fb",
)
WATCHED_INPUTS = tuple(c for c in TRAINING_INPUTS if c != "invest_insur_investments_all")  # the numbers among them


def fit_logistic(rows: DataFrame, terms: list[str], outcome: str, penalty: float = PENALTY, turns: int = 50) -> tuple[np.ndarray, int]:
    """Weights (the intercept first) that minimise the mean logistic loss of ``outcome`` (0 or 1) plus
    ``penalty`` times the sum of all squared weights, and the number of rows.

    Newton's method: each turn sums the loss, its slope and its second derivatives over the rows in Spark, and only these
    sums reach the driver. A step that would raise the loss is halved. Without rows all weights are 0.
    """
    path = new_store(rows.sparkSession, "training")
    x = [F.lit(1.0), *(F.col(t).cast("double") for t in terms)]
    rows.select(F.array(*x).alias("x"), F.col(outcome).cast("double").alias("y")).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    size = len(x)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]

    def sums(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, int]:
        z = sum((F.col("x")[i] * F.lit(float(w[i])) for i in range(1, size)), F.lit(float(w[0])))
        each = stored.select("x", "y", z.alias("z"), (1 / (1 + F.exp(-z))).alias("p"))
        loss = F.greatest("z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("z"))) - F.col("y") * F.col("z")
        each = each.select("x", loss.alias("loss"), (F.col("p") - F.col("y")).alias("slope"), (F.col("p") * (1 - F.col("p"))).alias("bend"))
        at: list[Column] = [F.count("*"), F.sum("loss"), *(F.sum(F.col("slope") * F.col("x")[i]) for i in range(size))]
        n, total, *found = each.agg(*at, *(F.sum(F.col("bend") * F.col("x")[i] * F.col("x")[j]) for i, j in pairs)).first()
        if not n:
            return 0.0, np.zeros(size), np.eye(size), 0
        second = np.zeros((size, size))
        for (i, j), value in zip(pairs, found[size:]):
            second[i, j] = second[j, i] = value / n
        return total / n + penalty * w @ w, np.array(found[:size]) / n + 2 * penalty * w, second + 2 * penalty * np.eye(size), n

    w = np.zeros(size)
    loss, slope, second, n = sums(w)
    for _ in range(turns):
        step = np.linalg.solve(second, slope)
        if np.abs(step).max() < 1e-9:
            break
        while (found := sums(w - step))[0] > loss + 1e-12:
            step = step / 2
        w, (loss, slope, second, _) = w - step, found
    return w, n


def with_outcomes(people: DataFrame, scores: DataFrame, at_least: float = RESPONSE_SCORE) -> DataFrame:
    """Rows whose household has a latest score, and ``responds``: whether it is ``at_least`` that high."""
    known = latest_scores(scores).where("score IS NOT NULL").select("hh_key", (F.col("score") >= at_least).cast("int").alias("responds"))
    return people.join(known, "hh_key")


def national_model_fit(spark: SparkSession, tables_dir: str, model: LogisticModel = NATIONAL_MODEL) -> DataFrame:
    """Intercept and weights of the national model, fitted to household outcomes."""
    pairs = select_audience(read_table(spark, tables_dir, "prospects"), read_table(spark, tables_dir, "zip_distances"))
    rows = pairs.where("mt_active_on_fb IS NOT NULL").select("hh_key", *(f.expr().alias(t) for t, f in zip(TERMS, model.features)))
    weights, n = fit_logistic(with_outcomes(rows, read_table(spark, tables_dir, "household_scores")), list(TERMS), "responds")
    found = [(term, float(w), n) for term, w in zip(("intercept", *TERMS), weights)]
    return spark.createDataFrame(found, "term string, weight double, training_rows long")


def national_score_gains(spark: SparkSession, tables_dir: str, n_tiles: int = 10) -> DataFrame:
    """Responders in each tenth of the scored people, best scores first."""
    people = nearest_center_audience(spark, tables_dir).where("national_score IS NOT NULL")
    people = with_outcomes(people, read_table(spark, tables_dir, "household_scores"))
    people = people.select("individual_key", F.round("national_score", 9).alias("rounded"), "responds")
    placed = global_row_number(people, [F.desc("rounded"), F.asc("individual_key")], "place", total_out="total")
    tiles = placed.groupBy(tile_of(F.col("place"), F.col("total"), n_tiles).alias("tile")).agg(
        F.count("*").alias("people"), F.sum("responds").alias("responders"))
    upto = Window.orderBy("tile")  # over the ten rows that are left
    share = F.sum("responders").over(upto) / F.nullif(F.sum("responders").over(Window.partitionBy()), F.lit(0))
    rate = F.col("responders") / F.col("people")
    return tiles.select("tile", "people", "responders", rate.alias("response_rate"), share.alias("cumulative_share")).orderBy("tile")


def training_records(prospects: DataFrame, scores: DataFrame) -> DataFrame:
    """Each household score with the model inputs of its people as their records stood when it was made, so a model
    trained on them sees nothing of what came later.

    A record counts from its delivery to the person's next one. Scores and records meet by household, so a
    person who had moved to another household by then is left out.
    """
    records = prospects.dropDuplicates(["individual_key", "updated_at"])
    until = F.lead("updated_at").over(Window.partitionBy("individual_key").orderBy("updated_at"))
    records = records.select("hh_key", "individual_key", "updated_at", until.alias("until"), *TRAINING_INPUTS)
    made = scores.where("score IS NOT NULL").distinct().withColumn("made", from_epoch_millis("scored_at_ms"))
    rows = made.join(records, "hh_key").where("updated_at <= made AND (until IS NULL OR made < until)")
    return rows.select("hh_key", "scored_at_ms", "individual_key", "score", "updated_at", *TRAINING_INPUTS)


def training_records_as_of_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for a new model, without hindsight."""
    return training_records(read_table(spark, tables_dir, "prospects"), read_table(spark, tables_dir, "household_scores"))


def model_input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of delivery and model input: rows, NULLs, range and mean, from one pass over the file."""
    rows = read_table(spark, tables_dir, "prospects").select(F.trunc("updated_at", "month").alias("month"), *WATCHED_INPUTS)
    stats = lambda c: F.struct(
        F.lit(c).alias("input_name"), F.count("*").alias("row_count"), F.count_if(F.col(c).isNull()).alias("null_rows"),
        F.min(c).cast("double").alias("min_value"), F.max(c).cast("double").alias("max_value"), F.avg(c).alias("mean_value"))
    months = rows.groupBy("month").agg(F.array(*(stats(c) for c in WATCHED_INPUTS)).alias("inputs"))
    return months.select("month", F.inline("inputs"))


# ----------------------------------------------------------------- SQL statements of the results

MODEL_INPUT_DRIFT_SQL = " UNION ALL ".join(
    f"""SELECT CAST(DATE_TRUNC('month', updated_at) AS DATE) AS month, '{c}' AS input_name, COUNT(*) AS row_count,
    COUNT(*) - COUNT({c}) AS null_rows, CAST(MIN({c}) AS DOUBLE) AS min_value, CAST(MAX({c}) AS DOUBLE) AS max_value,
    AVG({c}) AS mean_value FROM prospects GROUP BY 1"""
    for c in WATCHED_INPUTS
)

NATIONAL_SCORE_GAINS_SQL = f"""
WITH people AS (
  SELECT NTILE(10) OVER (ORDER BY ROUND(national_score, 9) DESC, individual_key) AS tile, CAST(score >= 0.5 AS INTEGER) AS responds
  FROM ({NEAREST_CENTER_AUDIENCE_SQL}) JOIN ({HOUSEHOLD_LATEST_SCORES_SQL}) USING (hh_key)
  WHERE national_score IS NOT NULL AND score IS NOT NULL)
SELECT CAST(tile AS INTEGER) AS tile, COUNT(*) AS people, CAST(SUM(responds) AS BIGINT) AS responders, AVG(responds) AS response_rate,
       SUM(SUM(responds)) OVER (ORDER BY tile) / NULLIF(SUM(SUM(responds)) OVER (), 0) AS cumulative_share
FROM people GROUP BY tile ORDER BY tile
"""

TRAINING_RECORDS_AS_OF_SCORE_SQL = f"""
WITH made AS (SELECT DISTINCT *, TIMESTAMP '1970-01-01' + TO_MILLISECONDS(scored_at_ms) AS made_at FROM household_scores WHERE score IS NOT NULL),
stood AS (
  SELECT m.hh_key AS scored_hh, scored_at_ms, score, p.* FROM made m JOIN prospects p ON updated_at <= made_at
  WHERE individual_key IN (SELECT individual_key FROM prospects q WHERE q.hh_key = m.hh_key)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY m.hh_key, scored_at_ms, individual_key ORDER BY updated_at DESC) = 1)
SELECT hh_key, scored_at_ms, individual_key, score, updated_at, {", ".join(TRAINING_INPUTS)}
FROM stood WHERE hh_key = scored_hh
"""
