"""Mailing lists: who is the same person, who gets a piece, and who is held back."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.functions.scoring import NATIONAL_MODEL
from audiencekit.operators.components import connected_groups, linked_by
from audiencekit.operators.dedup import first_per_key, latest_per_key
from audiencekit.operators.ranking import row_number_within
from audiencekit.plans.audience import NATIONAL_SCORES_SQL, select_audience
from audiencekit.session import new_store
from audiencekit.sources.tables import read_table, replace_table

MAIL_COLUMNS = ("given_name1", "surname", "contracted_address", "post_office_name", "state", "zip", "zip4", "carrier_route")


def match_text(text: str, stray: str = "") -> Column:
    """Text as records are compared: without outer white space (and ``stray`` characters),
    lower-cased; NULL if nothing is left."""
    bare = F.regexp_replace(F.lower(text), rf"(?U)^[\s{stray}]+|[\s{stray}]+$", "")
    return F.when(bare != "", bare)


def same_people(prospects: DataFrame) -> DataFrame:
    """``(individual_key, person_group, group_size)``: keys that stand for one person, because
    they share an e-mail address, or names, address and ZIP, directly or through others.

    ``person_group`` is the smallest key of the group. Links go from each key to the smallest with the same
    value, so an address that a third of the file shares costs one link a key.
    """
    email = match_text("email")
    person = [match_text("given_name1", "*&-"), match_text("surname", "*&-"), match_text("contracted_address"), match_text("zip")]
    complete = F.when(F.forall(F.array(*person), lambda part: part.isNotNull()), F.to_json(F.array(*person)))
    rows = prospects.select("individual_key", F.when(F.contains(email, F.lit("@")), email).alias("email"), complete.alias("person"))
    links = linked_by(rows, "individual_key", "email").union(linked_by(rows, "individual_key", "person"))
    groups = connected_groups(links)
    keys = prospects.select("individual_key").distinct()
    found = keys.join(groups.withColumnRenamed("node", "individual_key"), "individual_key", "left")
    found = found.select("individual_key", F.coalesce("root", "individual_key").alias("person_group"))
    sizes = found.groupBy("person_group").agg(F.count("*").alias("group_size"))
    return found.join(sizes, "person_group").select("individual_key", "person_group", "group_size")


def mailable_pairs(prospects: DataFrame, distances: DataFrame) -> DataFrame:
    """Eligible pairs of the people whose latest record has an address, with their ``national_score``."""
    # tested first, so that the text is shuffled only for callers that use it
    prospects = prospects.withColumn("__addressed", F.rlike("contracted_address", F.lit(r"(?U)\S")))
    people = latest_per_key(prospects, ["individual_key"], "updated_at").where("__addressed")
    return select_audience(people, distances).withColumn("national_score", NATIONAL_MODEL.score())


def mail_list(prospects: DataFrame, distances: DataFrame) -> DataFrame:
    """One addressed piece for each eligible household, to its best-scored person at the nearest center.

    A person's latest record has one ZIP, so the nearest center is picked for each ZIP before people are paired.
    """
    nearest = first_per_key(distances.where("distance IS NOT NULL"), ["zip"], ["distance", "center"])
    people = mailable_pairs(prospects, nearest)
    # rounded, so that scores which differ in the last bit tie; no score is worse than any
    score = -F.coalesce(F.round("national_score", 9), F.lit(-1.0))
    best = first_per_key(people, ["hh_key"], [score, "person_seq_no1", "individual_key"])
    return best.select("hh_key", "individual_key", *MAIL_COLUMNS, "center", "distance", "national_score")


def with_control_group(mailing: DataFrame, share: str = "0.1", seed: int = 100) -> DataFrame:
    """``mailing(hh_key, center, ..)`` with ``campaign_group``: a random ``share`` of each center's households,
    rounded half up, is ``control`` and the others are ``mail``.

    Households are drawn in the order of a hash of their key and the ``seed``, so a second run draws
    the same ones. A center of any size is drawn by many tasks. The mailing is stored first, as it is
    read several times and may be costly to make.
    """
    mailing = replace_table(mailing, f"{new_store(mailing.sparkSession, 'control_group')}/mailing")
    drawn = row_number_within(mailing, ["center"], [F.xxhash64(F.lit(seed), "hh_key").asc(), F.asc("hh_key")], "__draw")
    held = mailing.groupBy("center").agg(F.round(F.count("*") * F.lit(Decimal(share))).alias("__held"))
    group = F.when(F.col("__draw") <= F.col("__held"), "control").otherwise("mail").alias("campaign_group")
    return drawn.join(held, "center").select(*(drawn[c] for c in mailing.columns), group)


def allocated(pairs: DataFrame, capacity: int | None = None) -> DataFrame:
    """Of ``pairs(hh_key, individual_key, center, distance, national_score)``, those to mail when no center
    can serve more than ``capacity`` households (None: an even share, rounded up).

    Pairs are taken best score first, then by distance, person and center; one is skipped if its household has a
    piece or its center is full. Instead of going through them one by one, every household asks for its best pair at
    once. A center asked by too many sets a limit at the first one beyond its capacity, and those refused ask
    for their next best pair, until no center has too many. Households and centers judge by the same order, so this
    ends in the same choice. Only the limits, a row for each center, pass from turn to turn.
    """
    store = new_store(pairs.sparkSession, "allocation")
    # rounded, so that scores which differ in the last bit tie; no score is worse than any
    order = F.struct(-F.coalesce(F.round("national_score", 9), F.lit(-1.0)), "distance", "individual_key", "center")
    columns = ["hh_key", "individual_key", "center", "distance", "national_score"]
    pairs = replace_table(pairs.select(*columns).distinct().withColumn("rank", order), f"{store}/pairs")
    if capacity is None:
        sizes = pairs.agg(F.count_distinct("hh_key").alias("households"), F.count_distinct("center").alias("centers")).first()
        capacity = -(-sizes.households // max(sizes.centers, 1))
    best = Window.partitionBy("hh_key").orderBy("rank")
    limits = pairs.select("center", F.col("rank").alias("limit")).limit(0)
    while True:
        free = pairs.join(limits, "center", "left").where("limit IS NULL OR rank < limit").drop("limit")
        asked = free.withColumn("choice", F.row_number().over(best)).where("choice = 1").drop("choice")
        asked = replace_table(asked, f"{store}/asked")
        beyond = row_number_within(asked, ["center"], [F.asc("rank")], "place").where(F.col("place") == capacity + 1)
        beyond = replace_table(beyond.select("center", F.col("rank").alias("limit")), f"{store}/beyond")
        if beyond.isEmpty():
            return asked.select(*columns)
        lowered = limits.join(beyond, "center", "left_anti").union(beyond)
        limits = replace_table(lowered, f"{store}/limits")


def repaired_zip(text: str) -> Column:
    """A ZIP without outer white space and ``-NNNN`` suffix, its lost leading zeros restored."""
    bare = F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), r"-[0-9]{4}\z", "")
    return F.when(bare.rlike(r"^[0-9]{3,4}\z"), F.lpad(bare, 5, "0")).otherwise(bare)


def merge_purge_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person keys grouped into people, so that nobody is mailed twice."""
    return same_people(read_table(spark, tables_dir, "prospects"))


def household_mail_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The campaign's final mailing list, one piece for each household."""
    return mail_list(read_table(spark, tables_dir, "prospects"), read_table(spark, tables_dir, "zip_distances"))


def campaign_control_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mailing list with a random tenth of each center held back, to measure the campaign's effect."""
    found = household_mail_list(spark, tables_dir).select("hh_key", "individual_key", "center", "national_score")
    return with_control_group(found)


def allocate_center_mailings(spark: SparkSession, tables_dir: str, capacity: int | None = None) -> DataFrame:
    """The campaign's households spread over centers of limited capacity, the best-scored first."""
    prospects, distances = read_table(spark, tables_dir, "prospects"), read_table(spark, tables_dir, "zip_distances")
    return allocated(mailable_pairs(prospects, distances), capacity)


def audience_gained_by_zip_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible pairs of people whose stored ZIP matches no center until it is repaired."""
    prospects, distances = read_table(spark, tables_dir, "prospects"), read_table(spark, tables_dir, "zip_distances")
    lost = prospects.where("zip IS NOT NULL").join(distances.select("zip").distinct(), "zip", "left_anti")
    lost = lost.withColumn("stored_zip", F.col("zip")).withColumn("zip", repaired_zip("zip"))
    return select_audience(lost, distances, carry=("stored_zip",)).select(
        "individual_key", "stored_zip", "zip", "center", "distance", NATIONAL_MODEL.score().alias("national_score"))


# ----------------------------------------------------------------- SQL statements of the results

_SCORED = NATIONAL_SCORES_SQL.replace("FROM prospects p", "FROM {source} p")

HOUSEHOLD_MAIL_LIST_SQL = f"""
WITH latest AS (
  SELECT * FROM prospects QUALIFY ROW_NUMBER() OVER (PARTITION BY individual_key ORDER BY updated_at DESC) = 1),
near AS (
  SELECT * FROM ({_SCORED.format(source="latest")})
  QUALIFY ROW_NUMBER() OVER (PARTITION BY individual_key ORDER BY distance, center) = 1)
SELECT hh_key, individual_key, given_name1, surname, contracted_address, post_office_name, state, zip, zip4,
       carrier_route, center, distance, national_score
FROM near JOIN latest USING (individual_key)
WHERE TRIM(contracted_address) <> ''
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY hh_key ORDER BY ROUND(national_score, 9) DESC NULLS LAST, person_seq_no1, individual_key) = 1
"""

AUDIENCE_GAINED_BY_ZIP_REPAIR_SQL = f"""
WITH bare AS (
  SELECT *, REGEXP_REPLACE(TRIM(zip), '-[0-9]{{4}}$', '') AS short FROM prospects
  WHERE zip NOT IN (SELECT zip FROM zip_distances WHERE zip IS NOT NULL)),
lost AS (
  SELECT * REPLACE (IF(REGEXP_FULL_MATCH(short, '[0-9]{{3,4}}'), LPAD(short, 5, '0'), short) AS zip), zip AS stored_zip FROM bare)
SELECT individual_key, stored_zip, zip, center, distance, national_score
FROM ({_SCORED.replace("national_logit, national_score", "national_score, zip, stored_zip")
      .replace("hh_key, zip,", "hh_key, zip, stored_zip,").replace("p.updated_at", "p.updated_at, p.stored_zip").format(source="lost")})
"""
