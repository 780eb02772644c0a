"""Appends whose IDs continue a stored table; a racing append fails."""

import os

import pytest
from pyspark.sql import functions as F

from audiencekit.operators.ids import ConcurrentAppendError, append_with_ids, read_id_table
from audiencekit.sources import fs

SCHEMA = "hh_key long, score double, scored_at_ms long"


def order():
    return [F.col("scored_at_ms").asc(), F.col("hh_key").asc(), F.col("score").asc_nulls_last()]


def test_ids_continue_across_appends(spark, scratch):
    target = os.path.join(scratch, "ids")
    first = spark.createDataFrame([(5, 0.1, 20), (6, None, 10), (6, None, 10)], SCHEMA)
    second = spark.createDataFrame([(7, 0.3, 1)], SCHEMA)
    append_with_ids(first, target, order())
    append_with_ids(second, target, order())
    got = sorted(tuple(r) for r in read_id_table(spark, target).select("id", "hh_key", "scored_at_ms").collect())
    assert got == [(1, 6, 10), (2, 6, 10), (3, 5, 20), (4, 7, 1)]


def test_racing_append_fails_instead_of_reusing_ids(spark, scratch):
    target = os.path.join(scratch, "ids")
    append_with_ids(spark.createDataFrame([(1, 0.5, 1)], SCHEMA), target, order())
    # another writer has already claimed the next IDs but not yet published its rows
    assert fs.create_exclusive(spark, f"{target}/_commits/{2:020d}", "other writer")
    with pytest.raises(ConcurrentAppendError):
        append_with_ids(spark.createDataFrame([(2, 0.6, 2)], SCHEMA), target, order())
    assert read_id_table(spark, target).count() == 1


def test_empty_append_does_not_block_later_ones(spark, scratch):
    target = os.path.join(scratch, "ids")
    assert append_with_ids(spark.createDataFrame([], SCHEMA), target, order()).count() == 0
    append_with_ids(spark.createDataFrame([(1, 0.5, 1)], SCHEMA), target, order())
    assert append_with_ids(spark.createDataFrame([], SCHEMA), target, order()).count() == 0
    append_with_ids(spark.createDataFrame([(2, 0.5, 1)], SCHEMA), target, order())
    assert sorted(r.id for r in read_id_table(spark, target).collect()) == [1, 2]


def test_next_append_finishes_an_interrupted_one(spark, scratch):
    target = os.path.join(scratch, "ids")
    staging = f"{target}/_staging-stopped"
    spark.createDataFrame([(1, 9, 0.5, 1)], "id long, " + SCHEMA).write.parquet(staging)
    assert fs.create_exclusive(spark, f"{target}/_commits/{1:020d}", staging)
    append_with_ids(spark.createDataFrame([(2, 0.6, 2)], SCHEMA), target, order())
    assert sorted((r.id, r.hh_key) for r in read_id_table(spark, target).collect()) == [(1, 9), (2, 2)]


def test_append_works_after_one_that_stopped_while_writing(spark, scratch):
    target = os.path.join(scratch, "ids")
    half_written = f"{target}/_staging-stopped/_temporary/0/part-0.snappy.parquet"
    assert fs.create_exclusive(spark, half_written, "not a whole file")
    append_with_ids(spark.createDataFrame([(1, 0.5, 1)], SCHEMA), target, order())
    append_with_ids(spark.createDataFrame([(2, 0.6, 2)], SCHEMA), target, order())
    assert sorted(r.id for r in read_id_table(spark, target).collect()) == [1, 2]
