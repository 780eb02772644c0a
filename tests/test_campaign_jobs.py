"""Mailing, modelling and stored-audience jobs against SQL, brute force or their laws."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiencekit.operators.components import connected_groups
from audiencekit.plans import mailing, modelling, stored_audience
from audiencekit.sources.tables import replace_table, stored_table
from tests.oracle import assert_same

CASES = [
    (mailing.household_mail_list, mailing.HOUSEHOLD_MAIL_LIST_SQL),
    (mailing.audience_gained_by_zip_repair, mailing.AUDIENCE_GAINED_BY_ZIP_REPAIR_SQL),
    (modelling.model_input_drift, modelling.MODEL_INPUT_DRIFT_SQL),
    (modelling.national_score_gains, modelling.NATIONAL_SCORE_GAINS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    assert assert_same(job(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}", sql) > 0


def test_training_records_match_sql(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert assert_same(modelling.training_records_as_of_score(spark, tables), tables, modelling.TRAINING_RECORDS_AS_OF_SCORE_SQL) > 0


def test_control_group_is_a_tenth_of_each_center(spark):
    rows = spark.range(1045).selectExpr("id AS hh_key", "IF(id < 1000, 'a', IF(id < 1015, 'b', IF(id < 1019, 'c', 'd'))) AS center")
    groups = [mailing.with_control_group(df, seed=s) for df, s in [(rows, 1), (rows.repartition(7), 1), (rows, 2)]]
    held = [{r.hh_key for r in g.where("campaign_group = 'control'").collect()} for g in groups]
    assert held[0] == held[1] != held[2]
    sizes = {r.center: r.n for r in groups[0].where("campaign_group = 'control'").groupBy("center").agg(F.count("*").alias("n")).collect()}
    assert sizes == {"a": 100, "b": 2, "d": 3} and groups[0].count() == 1045


def test_control_group_reads_a_stored_list(spark, data_root):
    found = mailing.campaign_control_group(spark, f"{data_root}/sf0.001")
    assert "prospects.parquet" not in found._jdf.queryExecution().executedPlan().toString()  # the list is not made again


def test_mail_list_keeps_households_with_missing_values(spark, data_root):
    tables = [spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("prospects", "zip_distances")]
    people, near = (df.limit(0) for df in tables)

    def rows(like, values, names):  # made up for the test; columns that are not named are NULL
        given = spark.createDataFrame(values, names)
        return like.unionByName(given, allowMissingColumns=True).select(like.columns)

    names = "individual_key long, hh_key long, person_seq_no1 long, zip string, contracted_address string, file_code string, invest_insur_investments_all string, updated_at timestamp_ntz"
    day = [dt.datetime(2020, 1, d) for d in (1, 2)]
    prospects = rows(people, [
        (1, 10, 2, "a", "1 Elm", "P", "Y", day[0]), (2, 10, 1, "a", "1 Elm", "P", "Y", day[0]), (2, 10, 1, "a", "1 Elm", "P", "Y", day[0]),
        (3, 11, 1, "a", "2 Elm", "P", "Y", day[0]), (3, 11, 1, "a", " \u2003\n", "P", "Y", day[1]), (4, 12, 1, "a", None, "P", "Y", day[0]),
        (5, None, None, "b", "3\nElm", "P", "Y", day[0]), (6, None, 1, "b", "4 Elm", "P", "Y", day[0]), (None, 13, 1, "c", "5 Elm", "P", "Y", None),
        (7, 14, 1, None, "6 Elm", "P", "Y", day[0]), (8, 15, 1, "d", "7 Elm", "P", "Y", day[0])], names)
    distances = rows(near, [
        ("a", "far", 0.9), ("a", "y", 0.2), ("a", "x", 0.2), ("a", "x", 0.2), ("a", "unknown", None), ("b", None, 0.5), ("b", "z", 0.5),
        ("c", "z", 0.1), ("d", "z", 1.0), (None, "z", 0.1)], "zip string, center string, distance double")
    found = mailing.mail_list(prospects, distances).select("hh_key", "individual_key", "center", "distance").collect()
    assert {tuple(r) for r in found} == {(10, 2, "x", 0.2), (None, 5, None, 0.5), (13, None, "z", 0.1)} and len(found) == 3


def best_first(pairs, capacity):
    """Pairs taken one by one, as long as household and center have room."""
    taken, room = {}, defaultdict(lambda: capacity)
    score = lambda p: float("inf") if p.national_score is None else -round(p.national_score, 9)
    for p in sorted(set(pairs), key=lambda p: (score(p), p.distance, p.individual_key, p.center)):
        if p.hh_key not in taken and room[p.center]:
            taken[p.hh_key] = tuple(p)
            room[p.center] -= 1
    return set(taken.values())


def find(root, x):
    while root.setdefault(x, x) != x:
        x = root[x]
    return x


def test_same_people_equal_brute_force(spark, data_root):
    prospects = spark.read.parquet(f"{data_root}/odd/prospects.parquet")
    root, seen = {}, {}
    for r in prospects.collect():
        bare = lambda s, stray="": (s or "").lower().strip(" \t\n" + stray)
        email, person = bare(r.email), (bare(r.given_name1, "*&-"), bare(r.surname, "*&-"), bare(r.contracted_address), bare(r.zip))
        for value in [email] * ("@" in email) + [person] * all(person):
            a, b = find(root, seen.setdefault(value, r.individual_key)), find(root, r.individual_key)
            root[max(a, b)] = min(a, b)
        find(root, r.individual_key)
    groups = defaultdict(list)
    for key in root:
        groups[find(root, key)].append(key)
    expected = {(key, group, len(keys)) for group, keys in groups.items() for key in keys}
    assert {tuple(r) for r in mailing.same_people(prospects).collect()} == expected
    assert max(map(len, groups.values())) > 1


def test_groups_follow_long_chains_and_crowded_values(spark):
    chain = [(i, i + 1) for i in range(1000)]
    assert {tuple(r) for r in connected_groups(spark.createDataFrame(chain, "a long, b long")).collect()} == {(i, 0) for i in range(1001)}
    people = spark.range(3000).select(  # a third of the people share an address, made up for the test
        F.col("id").alias("individual_key"), F.when(F.col("id") % 3 == 0, " Office@x.org").otherwise(F.col("id").cast("string")).alias("email"),
        *[F.lit(None).cast("string").alias(c) for c in ("given_name1", "surname", "contracted_address", "zip")])
    sizes = {r.group_size: r.n for r in mailing.same_people(people).groupBy("group_size").agg(F.count("*").alias("n")).collect()}
    assert sizes == {1: 2000, 1000: 1000}


def test_refresh_reports_changes_once_and_keeps_the_table_on_failure(spark, data_root, scratch):
    tables, path = f"{data_root}/sf0.01", f"{scratch}/audience"
    prospects, distances = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("prospects", "zip_distances"))
    old = stored_audience.audience_as_of(prospects, distances, dt.datetime(2020, 1, 25))
    new = stored_audience.audience_as_of(prospects, distances)
    assert {r.change for r in stored_audience.refresh_audience(old, path).collect()} == {"entered"}
    found = {(r[0], r[1]): tuple(r[2:]) for r in stored_audience.refresh_audience(new, path).collect()}
    before, after = ({(r[0], r[1]): r[2] for r in df.collect()} for df in (old, new))
    expected = {}
    for pair in before.keys() | after.keys():
        a, b = before.get(pair), after.get(pair)
        change = "entered" if pair not in before else "left" if pair not in after else "rescored"
        if change != "rescored" or (a is None) != (b is None) or a is not None and abs(a - b) > 1e-9:
            expected[pair] = (change, a, b)
    assert found == expected and {c for c, _, _ in found.values()} == {"entered", "left", "rescored"}
    assert stored_audience.refresh_audience(new, path).count() == 0
    with pytest.raises(Exception, match="stopped"):
        replace_table(new.withColumn("center", F.raise_error(F.lit("stopped")).cast("string")), path)
    assert stored_table(spark, path).count() == len(after)


def test_weights_reach_the_minimum(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4000, 3)) * [1, 5, 0.1]
    y = rng.random(4000) < 1 / (1 + np.exp(-(x @ [2, -1, 3] + 0.5)))
    rows = spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(x, y)], "a double, b double, c double, y int")
    found, n = modelling.fit_logistic(rows, ["a", "b", "c"], "y")
    full, w = np.column_stack([np.ones(4000), x]), np.zeros(4)
    for _ in range(200_000):  # plain gradient descent
        slope = full.T @ (1 / (1 + np.exp(-full @ w)) - y) / 4000 + 0.01 * w
        w -= 0.1 * slope
        if np.abs(slope).max() < 1e-8:
            break
    assert n == 4000 and np.abs(found - w).max() < 1e-4
    assert modelling.fit_logistic(rows.limit(0), ["a"], "y")[0].tolist() == [0, 0]
