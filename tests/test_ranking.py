"""Whole-table ranks, tiles and percentiles against Spark's own single-task
window functions, on small tables built here with ties, NULLs and skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from audiencekit.operators.ranking import (exact_percentiles, global_dense_rank, global_ntile, global_rank,
                                           global_row_number, number_by_group, row_number_within, sort_key,
                                           tile_profile)

SCHEMA = "k long, score double, t long"


def _rows(n, seed, null_share=0.1, hot_share=0.3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        r = rnd.random()
        if r < null_share:
            s = None
        elif r < null_share + hot_share:
            s = 0.5  # one value holding a large share of the rows
        else:
            s = round(rnd.random(), 2)
        out.append((i % 97, s, i))
    return out


@pytest.fixture(params=[(0, 1), (1, 1), (7, 3), (500, 1), (2000, 8)], ids=lambda p: f"n{p[0]}-parts{p[1]}")
def table(request, spark):
    n, parts = request.param
    return spark.createDataFrame(_rows(n, seed=n), SCHEMA).repartition(parts)


def _collect(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_row_number_matches_window(spark, table):
    order = [sort_key("score"), F.col("k").asc(), F.col("t").asc()]
    ours = global_row_number(table, order, out="rn")
    ref = table.select("*", F.row_number().over(Window.orderBy(*order)).alias("rn"))
    assert _collect(ours, ["k", "score", "t", "rn"]) == _collect(ref, ["k", "score", "t", "rn"])


@pytest.mark.parametrize("descending", [False, True])
def test_rank_and_dense_rank_match_window(spark, table, descending):
    o = sort_key("score", descending)
    ours = global_rank(table, ["score"], descending, out="r")
    ref = table.select("*", F.rank().over(Window.orderBy(o)).alias("r"))
    assert _collect(ours, ["k", "score", "t", "r"]) == _collect(ref, ["k", "score", "t", "r"])
    ours = global_dense_rank(table, ["score"], descending, out="r")
    ref = table.select("*", F.dense_rank().over(Window.orderBy(o)).alias("r"))
    assert _collect(ours, ["k", "score", "t", "r"]) == _collect(ref, ["k", "score", "t", "r"])


@pytest.mark.parametrize("n_tiles", [1, 3, 10])
def test_ntile_matches_window(spark, table, n_tiles):
    order = [sort_key("score", True), F.col("k").asc(), F.col("t").asc()]
    ours = global_ntile(table, n_tiles, order, out="tile")
    ref = table.select("*", F.ntile(n_tiles).over(Window.orderBy(*order)).alias("tile"))
    assert _collect(ours, ["k", "score", "t", "tile"]) == _collect(ref, ["k", "score", "t", "tile"])


def test_tile_profile_matches_window(spark, table):
    ours = tile_profile(table, "score", 10, descending=True, tile_out="tile")
    tiles = table.select("score", F.ntile(10).over(Window.orderBy(sort_key("score", True), "k", "t")).alias("tile"))
    ref = tiles.groupBy("tile").agg(F.min("score").alias("min_value"), F.max("score").alias("max_value"),
                                    F.count(F.lit(1)).alias("row_count"))
    cols = ["tile", "min_value", "max_value", "row_count"]
    assert _collect(ours, cols) == _collect(ref, cols)


@pytest.mark.parametrize("p", [0.0, 0.1, 0.25, 0.5, 0.99, 1.0])
@pytest.mark.parametrize("descending", [False, True])
def test_percentiles_match_builtin(spark, table, p, descending):
    direction = "DESC" if descending else "ASC"
    ref = table.agg(
        F.expr(f"percentile_cont({p}) WITHIN GROUP (ORDER BY score {direction})").alias("cont"),
        F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY score {direction})").alias("disc")).first()
    ours = {r.method: r.value for r in exact_percentiles(table, "score", p, descending).collect()}
    for m in ("cont", "disc"):
        if ref[m] is None:
            assert ours[m] is None
        else:
            assert ours[m] == pytest.approx(ref[m], rel=1e-12, abs=1e-12)


def test_percentiles_on_the_six_scores(spark):
    df = spark.createDataFrame([(s,) for s in [100, 200, 300, 300, 400, 500]], "score long")
    got = {r.method: r.value for r in exact_percentiles(df, "score", 0.25, descending=True).collect()}
    assert got == {"cont": 375.0, "disc": 400.0}


def test_ranks_on_the_six_scores(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate([100, 200, 300, 300, 400, 500], 1)], "id long, score long")
    r = {x.id: x.r for x in global_rank(df, ["score"], out="r").collect()}
    d = {x.id: x.r for x in global_dense_rank(df, ["score"], out="r").collect()}
    n = {x.id: x.r for x in global_row_number(df, [F.col("score"), F.col("id")], out="r").collect()}
    assert [r[i] for i in range(1, 7)] == [1, 2, 3, 3, 5, 6]
    assert [d[i] for i in range(1, 7)] == [1, 2, 3, 3, 4, 5]
    assert [n[i] for i in range(1, 7)] == [1, 2, 3, 4, 5, 6]
    tiles = {x.id: x.tile for x in global_ntile(df, 10, [F.col("score").desc(), F.col("id")], out="tile").collect()}
    assert sorted(tiles.values()) == [1, 2, 3, 4, 5, 6]


def test_number_by_group_lays_out_blocks(spark, table):
    numbered = number_by_group(table, ["k"], descending=True, out="id", start=11)
    rows = numbered.collect()
    ids = sorted(r.id for r in rows)
    assert ids == list(range(11, 11 + len(rows)))
    blocks = {}
    for r in rows:
        lo, hi = blocks.get(r.k, (r.id, r.id))
        blocks[r.k] = (min(lo, r.id), max(hi, r.id))
    keys = sorted(blocks, reverse=True)
    for a, b in zip(keys, keys[1:]):
        assert blocks[a][1] + 1 == blocks[b][0]
    assert _collect(numbered.drop("id"), ["k", "score", "t"]) == _collect(table, ["k", "score", "t"])


def test_number_by_group_reads_file_places_by_run(spark):
    rows = spark.range(600).selectExpr("IF(id % 3 = 0, NULL, id % 2) AS k", "id AS payload").repartition(4)
    numbered = number_by_group(rows, ["k"], out="n")
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "payload" in line and "regexp_extract" in line]
    places = {k: sorted(r.n for r in numbered.where(F.col("k").eqNullSafe(F.lit(k))).collect()) for k in (0, 1, None)}
    assert places == {0: [*range(1, 201)], 1: [*range(201, 401)], None: [*range(401, 601)]}
    assert number_by_group(rows.limit(0), ["k"], out="n").count() == 0


def test_hot_key_is_spread_over_tasks(spark):
    # a third of the rows share one key; the numbering must not sort them in one task
    rows = [(0 if i % 3 == 0 else i, i) for i in range(30000)]
    df = spark.createDataFrame(rows, "k long, t long").repartition(6)
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes",
            "spark.sql.adaptive.coalescePartitions.enabled")
    old = {k: spark.conf.get(k) for k in keys}
    try:
        # keep tiny partitions apart and read every written file as its own task,
        # so task placement shows where rows were written
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        numbered = number_by_group(df, ["k"], out="id")
        hot = numbered.where("k = 0").agg(F.min("id"), F.max("id"), F.count(F.lit(1))).first()
        ordered = global_row_number(df, [F.col("k"), F.col("t")], out="rn")
        sorted_tasks = ordered.where("k = 0").select(F.spark_partition_id()).distinct().count()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sorted_tasks > 1
    assert tuple(hot) == (1, 10000, 10000)


def test_numbering_across_many_files(spark):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled",
            "spark.sql.files.maxRecordsPerFile")
    old = {k: spark.conf.get(k) for k in keys}
    try:
        # many sort ranges, and several files per range, so offsets span many files
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.files.maxRecordsPerFile", "300")
        df = spark.range(40000).select((F.col("id") % 13).alias("k"), (F.col("id") * 7919 % 40000).alias("t"))
        rn = global_row_number(df.repartition(9), [F.col("k"), F.col("t")], out="rn")
        got = sorted((r.k, r.t, r.rn) for r in rn.collect())
        ids = number_by_group(df.repartition(9), ["k"], out="id").collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert [x[2] for x in got] == list(range(1, 40001))
    assert sorted(r.id for r in ids) == list(range(1, 40001))
    lo = {}
    for r in ids:
        a, b = lo.get(r.k, (r.id, r.id))
        lo[r.k] = (min(a, r.id), max(b, r.id))
    assert all(lo[k][1] + 1 == lo[k + 1][0] for k in range(12))


def test_numbers_within_groups_are_the_same_for_huge_groups(spark):
    rows = spark.range(900).selectExpr("IF(id % 3 = 0, NULL, IF(id % 3 = 1, -1, id DIV 10)) AS k", "id % 7 AS v", "id")
    by = [F.asc("v"), F.desc("id")]
    expected = rows.select("*", F.row_number().over(Window.partitionBy("k").orderBy(*by)).alias("n")).collect()
    for large in (1000, 300, 299, 3, 0):
        assert sorted(row_number_within(rows, ["k"], by, "n", large=large).collect(), key=str) == sorted(expected, key=str)
    plan = row_number_within(rows, ["k"], by)._jdf.queryExecution().executedPlan().toString()
    assert "parquet" not in plan.lower()  # no stored copy when no group is huge
