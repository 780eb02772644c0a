"""Text and date expressions on literal inputs with hand-worked answers."""

import datetime as dt

from pyspark.sql import functions as F

from audiencekit.functions import dates as D
from audiencekit.functions import text as T
from audiencekit.functions.random import fresh_tag, seeded_tag


def one(spark, expr, value=None, schema="x string"):
    df = spark.createDataFrame([(value,)], schema)
    return df.select(expr.alias("r")).first().r


def test_trim_sets(spark):
    assert one(spark, T.trim_chars("x", "-&*"), "*-&*A&BC-&-*-") == "A&BC"
    assert one(spark, T.ltrim_chars("x", "-&*"), "*-&*A&BC-&-*-") == "A&BC-&-*-"
    assert one(spark, T.rtrim_chars("x", "-&*"), "*-&*A&BC-&-*-") == "*-&*A&BC"
    assert one(spark, T.trim_chars("x", "-&*"), " *Avery") == " *Avery"
    assert one(spark, T.trim_chars("x", "-&*"), "*-&") == ""
    assert one(spark, T.trim_chars("x", "-&*"), None) is None


def test_positions_and_substrings(spark):
    assert one(spark, T.find_position("n", "x", 5), "324nfakfn") == 9
    assert one(spark, T.find_position("n", "x"), "324nfakfn") == 4
    assert one(spark, T.find_position("n", "x", F.lit(None).cast("int")), "324nfakfn") is None
    assert one(spark, F.substr(F.col("x"), F.lit(3), F.lit(100)), "abcdef") == "cdef"
    assert one(spark, T.email_domain("x"), "user@example.com") == "example.com"
    assert one(spark, T.email_domain("x"), "a@relay@x.example") == "relay@x.example"
    assert one(spark, T.email_domain("x"), "no-at-sign") == "no-at-sign"
    assert one(spark, T.before_first("x", " "), "12 Main St") == "12"
    assert one(spark, T.before_first("x", " "), "Nowhere") == ""


def test_rounded_int(spark):
    cases = {" 2": 2, "02": 2, "2.6": 3, "1.4": 1, "2.5": 3, "-2.5": -3, "U": None, "NA": None, "3+": None,
             "": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "x string")
    got = {r.x: r.r for r in df.select("x", T.rounded_int("x").alias("r")).collect()}
    assert got == cases


def test_calendar_parts_and_shifts(spark):
    ts = dt.datetime(2019, 10, 21, 12, 35, 36, 362000)
    df = spark.createDataFrame([(ts,)], "t timestamp_ntz")
    parts = df.select(*[c.alias(n) for n, c in D.calendar_parts("t").items()]).first().asDict()
    assert parts == {"year": 2019, "quarter": 4, "month": 10, "day": 21, "hour": 12, "week_of_year": 43,
                     "week_iso": 43}
    assert df.select(D.add_calendar("t", days=10).alias("r")).first().r == dt.datetime(2019, 10, 31, 12, 35, 36,
                                                                                        362000)
    end = spark.createDataFrame([(dt.datetime(2019, 12, 31, 12, 35, 36, 362000),)], "t timestamp_ntz")
    assert end.select(D.add_calendar("t", years=2, months=3, days=4, hours=5, minutes=6).alias("r")).first().r == \
        dt.datetime(2022, 4, 4, 17, 41, 36, 362000)


def test_epoch_conversions_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(1554514368123, 1554514368)], "ms long, s long")
            r = df.select(D.from_epoch_millis("ms").alias("a"), D.from_epoch_seconds("s").alias("b")).first()
            assert r.a == dt.datetime(2019, 4, 6, 1, 32, 48, 123000)
            assert r.b == dt.datetime(2019, 4, 6, 1, 32, 48)
            back = df.select(D.to_epoch_seconds(D.from_epoch_seconds("s")).alias("c")).first().c
            assert back == 1554514368
            big = spark.createDataFrame([(40_000_000_000,)], "s long").select(
                D.to_epoch_seconds(D.from_epoch_seconds("s")).alias("c")).first().c
            assert big == 40_000_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_boundary_differences(spark):
    pairs = [("2015-12-30", "2015-12-31", 0, 0, 1), ("2015-12-31", "2016-01-01", 1, 1, 1),
             ("2016-01-01", "2017-12-31", 1, 23, 730), ("2016-08-23", "2016-09-07", 0, 1, 15),
             ("2019-10-21", "2019-11-01", 0, 1, 11)]
    df = spark.createDataFrame([(a, b) for a, b, *_ in pairs], "a string, b string").select(
        F.col("a").cast("date").alias("a"), F.col("b").cast("date").alias("b"))
    got = [tuple(r) for r in df.select(D.diff_years("a", "b"), D.diff_months("a", "b"), D.diff_days("a", "b")).collect()]
    assert got == [tuple(p[2:]) for p in pairs]


def test_seeded_tag_is_repeatable(spark):
    df = spark.createDataFrame([("00001", "A"), ("00002", None)], "zip string, tdu string")
    a = [r.t for r in df.select(seeded_tag(100, "zip", "tdu").alias("t")).collect()]
    b = [r.t for r in df.repartition(3).orderBy("zip").select(seeded_tag(100, "zip", "tdu").alias("t")).collect()]
    assert a == b
    assert a != [r.t for r in df.select(seeded_tag(101, "zip", "tdu").alias("t")).collect()]
    assert all(isinstance(r.t, int) for r in df.select(fresh_tag().alias("t")).collect())


def test_recent_updates_window_ignores_session_zone(spark, data_root):
    from audiencekit.plans.prospects import recent_prospect_updates

    d = f"{data_root}/sf0.001"
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, recent_prospect_updates(spark, d).collect()))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = sorted(map(tuple, recent_prospect_updates(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == ny and utc


def test_epoch_seconds_across_a_daylight_saving_gap(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        # 02:15 on 2020-03-08 does not exist in Los Angeles; read as UTC it is an ordinary time
        df = spark.createDataFrame([(1583633705058,)], "ms long")
        r = df.select(D.from_epoch_millis("ms").alias("t")).select(
            "t", D.to_epoch_seconds("t").alias("s"), D.to_epoch_micros("t").alias("us"),
            D.hours_between(D.epoch_ntz(), "t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.t == dt.datetime(2020, 3, 8, 2, 15, 5, 58000)
    assert (r.s, r.us) == (1583633705, 1583633705058000)
    assert r.h == 1583633705058000 / 3_600_000_000.0
