"""Prospect-file quality and text jobs: latest versions, key audits, copies,
household member numbers, name and address cleaning, e-mail domains, ages and
recent changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.functions.dates import diff_days, diff_months, diff_years, hours_between, ntz_literal
from audiencekit.functions.text import after_first, before_first, find_position, ltrim_chars, rounded_int, \
    rtrim_chars, trim_chars
from audiencekit.operators.dedup import latest_per_key
from audiencekit.operators.ranking import row_number_within
from audiencekit.sources.tables import read_table

# Punctuation stripped from the ends of names by default.
NAME_PUNCTUATION = "-&*"

AS_OF_DATE = dt.date(2020, 2, 25)
AS_OF_TIME = dt.datetime(2020, 2, 25, 0, 0, 0)


def _prospects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prospects")


def prospect_latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered version of each person, all columns."""
    return latest_per_key(_prospects(spark, tables_dir), ["individual_key"], "updated_at")


def key_audit(prospects: DataFrame) -> DataFrame:
    """Rows against distinct people, households and addresses, copies and
    re-delivered people, as one row.

    Whole-row duplicates are counted from one grouping by all columns, which
    collapses copies map-side; the per-person versions come from that same
    grouping. The two single-row results are combined by a union and an
    aggregate, not a join.
    """
    cols = prospects.columns
    distinct_rows = prospects.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    whole = distinct_rows.agg(
        F.sum("__copies").cast("long").alias("row_count"),
        F.count_distinct("hh_key").alias("distinct_households"),
        F.count_distinct("addr_key").alias("distinct_addresses"),
        (F.sum("__copies") - F.count(F.lit(1))).cast("long").alias("copy_rows"),
    )
    versions = distinct_rows.groupBy("individual_key").agg(F.count_distinct("updated_at").alias("__v"))
    people = versions.agg(
        F.count(F.lit(1)).alias("distinct_individuals"),
        F.count(F.when(F.col("__v") > 1, F.lit(1))).alias("redelivered_individuals"),
    )
    out = ["row_count", "distinct_individuals", "distinct_households", "distinct_addresses", "copy_rows",
           "redelivered_individuals"]
    combined = whole.unionByName(people, allowMissingColumns=True)
    return combined.agg(*[F.max(c).cast("long").alias(c) for c in out])


def prospect_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct people, households and addresses, copies and re-deliveries."""
    return key_audit(_prospects(spark, tables_dir))


def prospect_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole rows delivered more than once, with how often."""
    p = _prospects(spark, tables_dir)
    return (
        p.groupBy(*p.columns).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("individual_key", "updated_at", "copies")
    )


def prospect_household_member_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each person record inside its household, in person order.

    Numbered with the skew-safe per-key row number, so one oversized
    household is spread over many tasks instead of sorted by one.
    """
    rows = _prospects(spark, tables_dir).select("hh_key", "individual_key", "person_seq_no1", "updated_at")
    order = [F.col("person_seq_no1").asc(), F.col("individual_key").asc(), F.col("updated_at").asc()]
    return row_number_within(rows, ["hh_key"], order, out="member_no").withColumn(
        "member_no", F.col("member_no").cast("int"))


def clean_prospect_names(spark: SparkSession, tables_dir: str, chars: str = NAME_PUNCTUATION) -> DataFrame:
    """Names with stray punctuation stripped from both ends, and each end alone."""
    return _prospects(spark, tables_dir).select(
        "individual_key", "updated_at", "given_name1",
        trim_chars("given_name1", chars).alias("given_trim"),
        ltrim_chars("given_name1", chars).alias("given_ltrim"),
        rtrim_chars("given_name1", chars).alias("given_rtrim"),
        trim_chars("surname", chars).alias("surname_trim"),
    )


def prospect_email_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of the first ``@`` and the domain after it."""
    return _prospects(spark, tables_dir).where(F.col("email").isNotNull()).select(
        "individual_key", "email", find_position("@", "email").alias("at_pos"),
        after_first("email", "@").alias("domain"))


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and people per lower-cased e-mail domain."""
    p = _prospects(spark, tables_dir).where(F.col("email").contains("@"))
    return p.groupBy(F.lower(after_first("email", "@")).alias("domain")).agg(
        F.count(F.lit(1)).alias("email_rows"), F.count_distinct("individual_key").alias("individuals"))


def split_contracted_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """House number and street, split at the first space."""
    p = _prospects(spark, tables_dir).where(F.col("contracted_address").isNotNull())
    first = find_position(" ", "contracted_address")
    return p.select("individual_key", "contracted_address", first.alias("first_space")).select(
        "individual_key", "contracted_address", "first_space",
        find_position(" ", "contracted_address", F.col("first_space") + 1).alias("second_space"),
        before_first("contracted_address", " ").alias("house_number"),
        after_first("contracted_address", " ").alias("street"),
    )


def prospect_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case variants and length of the surname; ``Apt`` written as ``Unit``."""
    return _prospects(spark, tables_dir).select(
        "individual_key", "surname", F.lower("surname").alias("surname_lower"),
        F.upper("surname").alias("surname_upper"), F.length("surname").alias("surname_length"),
        F.replace(F.col("contracted_address"), F.lit("Apt"), F.lit("Unit")).alias("address_unit"))


def address_pattern_search(spark: SparkSession, tables_dir: str, pattern: str = "%main st%",
                           exact_pattern: str = "%Main St%") -> DataFrame:
    """Addresses matching a case-insensitive wildcard, flagged when the exact
    case matches too."""
    return _prospects(spark, tables_dir).where(F.col("contracted_address").ilike(pattern)).select(
        "individual_key", "contracted_address", F.col("contracted_address").like(exact_pattern).alias("exact_case"))


def parse_adult_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct adult-count text with its parsed integer and frequency."""
    return _prospects(spark, tables_dir).groupBy("adv_num_adults").agg(F.count(F.lit(1)).alias("row_count")).select(
        "adv_num_adults", rounded_int("adv_num_adults").alias("adults"), "row_count")


def prospect_age(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """Age in calendar years, months and days crossed up to ``as_of``."""
    a = F.lit(as_of)
    return _prospects(spark, tables_dir).where(F.col("birth_date").isNotNull()).select(
        "individual_key", "birth_date", a.alias("as_of"),
        diff_years("birth_date", a).alias("diff_years"),
        diff_months("birth_date", a).alias("diff_months"),
        diff_days("birth_date", a).alias("diff_days"))


def recent_prospect_updates(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = AS_OF_TIME,
                            days: int = 10) -> DataFrame:
    """Records changed within ``days`` days up to ``as_of`` (a zone-free time;
    ``None`` means the query's current local time)."""
    a = F.localtimestamp() if as_of is None else ntz_literal(as_of)
    lo = F.timestamp_add("DAY", F.lit(-days), a)
    u = F.col("updated_at")
    return _prospects(spark, tables_dir).where((u >= lo) & (u <= a)).select(
        "individual_key", "updated_at", hours_between(u, a).alias("hours_before"))



def address_household_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address: rows, households, people and people delivered there in
    more than one version, to spot addresses whose records repeat.

    Both groupings are partial aggregations, so a crowded address is reduced
    before the shuffle; the two one-row-per-address results are joined on
    the address.
    """
    p = _prospects(spark, tables_dir)
    counts = p.groupBy("addr_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("hh_key").alias("households"),
        F.count_distinct("individual_key").alias("individuals"),
    )
    versions = p.groupBy("addr_key", "individual_key").agg(F.count_distinct("updated_at").alias("__v"))
    redelivered = versions.groupBy("addr_key").agg(
        F.count(F.when(F.col("__v") > 1, F.lit(1))).alias("redelivered_individuals"))
    return counts.join(redelivered, "addr_key").select(
        "addr_key", "row_count", "households", "individuals", "redelivered_individuals")

# ----------------------------------------------------------------- SQL statements of the results

PROSPECT_LATEST_RECORDS_SQL = """
SELECT * FROM prospects QUALIFY ROW_NUMBER() OVER (PARTITION BY individual_key ORDER BY updated_at DESC) = 1
"""

PROSPECT_KEY_AUDIT_SQL = """
SELECT COUNT(*) AS row_count, COUNT(DISTINCT individual_key) AS distinct_individuals,
       COUNT(DISTINCT hh_key) AS distinct_households, COUNT(DISTINCT addr_key) AS distinct_addresses,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM prospects)) AS copy_rows,
       (SELECT COUNT(*) FROM (SELECT individual_key FROM prospects GROUP BY individual_key
                              HAVING COUNT(DISTINCT updated_at) > 1)) AS redelivered_individuals
FROM prospects
"""

PROSPECT_EXACT_DUPLICATES_SQL = """
SELECT individual_key, updated_at, copies
FROM (SELECT *, COUNT(*) AS copies FROM prospects GROUP BY ALL) WHERE copies >= 2
"""

PROSPECT_HOUSEHOLD_MEMBER_NUMBER_SQL = """
SELECT hh_key, individual_key, person_seq_no1, updated_at,
       CAST(ROW_NUMBER() OVER (PARTITION BY hh_key ORDER BY person_seq_no1, individual_key, updated_at) AS INTEGER)
         AS member_no
FROM prospects
"""

PROSPECT_EMAIL_DOMAIN_SQL = """
SELECT individual_key, email, CAST(strpos(email, '@') AS INTEGER) AS at_pos,
       substr(email, strpos(email, '@') + 1) AS domain
FROM prospects WHERE email IS NOT NULL
"""

EMAIL_DOMAIN_COUNTS_SQL = """
SELECT lower(substr(email, strpos(email, '@') + 1)) AS domain, COUNT(*) AS email_rows,
       COUNT(DISTINCT individual_key) AS individuals
FROM prospects WHERE strpos(email, '@') > 0 GROUP BY 1
"""

SPLIT_CONTRACTED_ADDRESS_SQL = """
SELECT individual_key, contracted_address, CAST(f AS INTEGER) AS first_space,
       CAST(CASE WHEN strpos(substr(contracted_address, f + 1), ' ') = 0 THEN 0
                 ELSE f + strpos(substr(contracted_address, f + 1), ' ') END AS INTEGER) AS second_space,
       CASE WHEN f = 0 THEN '' ELSE substr(contracted_address, 1, f - 1) END AS house_number,
       substr(contracted_address, f + 1) AS street
FROM (SELECT *, strpos(contracted_address, ' ') AS f FROM prospects WHERE contracted_address IS NOT NULL)
"""

PROSPECT_TEXT_PROFILE_SQL = """
SELECT individual_key, surname, lower(surname) AS surname_lower, upper(surname) AS surname_upper,
       CAST(length(surname) AS INTEGER) AS surname_length, replace(contracted_address, 'Apt', 'Unit') AS address_unit
FROM prospects
"""

ADDRESS_PATTERN_SEARCH_SQL = """
SELECT individual_key, contracted_address, contracted_address LIKE '%Main St%' AS exact_case
FROM prospects WHERE contracted_address ILIKE '%main st%'
"""

PARSE_ADULT_COUNTS_SQL = """
SELECT adv_num_adults, TRY_CAST(ROUND(TRY_CAST(TRIM(adv_num_adults) AS DOUBLE)) AS BIGINT) AS adults,
       COUNT(*) AS row_count
FROM prospects GROUP BY adv_num_adults
"""

PROSPECT_AGE_SQL = """
SELECT individual_key, birth_date, DATE '2020-02-25' AS as_of,
       CAST(datediff('year', birth_date, DATE '2020-02-25') AS INTEGER) AS diff_years,
       CAST(datediff('month', birth_date, DATE '2020-02-25') AS INTEGER) AS diff_months,
       CAST(datediff('day', birth_date, DATE '2020-02-25') AS INTEGER) AS diff_days
FROM prospects WHERE birth_date IS NOT NULL
"""

RECENT_PROSPECT_UPDATES_SQL = """
SELECT individual_key, updated_at,
       epoch_us(TIMESTAMP '2020-02-25 00:00:00' - updated_at) / 3600000000.0 AS hours_before
FROM prospects
WHERE updated_at >= TIMESTAMP '2020-02-25 00:00:00' - INTERVAL 10 DAY AND updated_at <= TIMESTAMP '2020-02-25 00:00:00'
"""

CLEAN_PROSPECT_NAMES_SQL = """
SELECT individual_key, updated_at, given_name1, trim(given_name1, '-&*') AS given_trim,
       ltrim(given_name1, '-&*') AS given_ltrim, rtrim(given_name1, '-&*') AS given_rtrim,
       trim(surname, '-&*') AS surname_trim
FROM prospects
"""

ADDRESS_HOUSEHOLD_PROFILE_SQL = """
SELECT c.addr_key, c.row_count, c.households, c.individuals, r.redelivered_individuals
FROM (SELECT addr_key, COUNT(*) AS row_count, COUNT(DISTINCT hh_key) AS households,
             COUNT(DISTINCT individual_key) AS individuals FROM prospects GROUP BY addr_key) c
JOIN (SELECT addr_key, COUNT(*) FILTER (WHERE v > 1) AS redelivered_individuals
      FROM (SELECT addr_key, individual_key, COUNT(DISTINCT updated_at) AS v FROM prospects
            GROUP BY addr_key, individual_key)
      GROUP BY addr_key) r ON c.addr_key = r.addr_key
"""
