"""CSV exports read back exactly; the single file respects its size limit."""

import os

import pytest
from pyspark.sql import functions as F

from audiencekit.sources import fs
from audiencekit.sources.export import (ExportTooLargeError, export_csv_parts, export_csv_single, read_csv_parts,
                                        read_csv_single, split_parts)

SCHEMA = "id long, name string, score double"
# text with commas, quotes, outer spaces, an empty string and NULLs, made up for the test
ROWS = [(1, "plain", 0.1), (2, "with, comma", 1e-7), (3, 'say "hi"', None), (4, "  spaced  ", 123456789.125),
        (5, "", -0.0), (6, None, 2.5), (None, "line\nbreak", 3.0)]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_single_gzip_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = os.path.join(scratch, "out", "audience.csv.gz")
    size = export_csv_single(df, path)
    assert size > 0 and fs.is_file(spark, path)
    back = read_csv_single(spark, path, df.schema)
    assert rows(back) == rows(df)
    assert [p.path for p in fs.list_files(spark, os.path.dirname(path))] == [fs.qualify(spark, path)]


def test_single_gzip_fails_over_limit(spark, scratch):
    df = spark.range(20000).select(F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("h"))
    path = os.path.join(scratch, "big.csv.gz")
    with pytest.raises(ExportTooLargeError):
        export_csv_single(df, path, limit_bytes=10_000)
    assert not fs.exists(spark, path)
    assert fs.list_files(spark, scratch) == []


def test_parts_stay_near_target(spark, scratch):
    df = spark.range(60000).select(F.col("id"), (F.col("id") % 97).alias("scf"), (F.col("id") * 7).alias("zip"),
                                   (F.col("id") / 3).alias("pene"))
    folder = os.path.join(scratch, "parts")
    files = export_csv_parts(df, folder, target_bytes=200_000)
    assert len(files) > 1
    assert max(f.size for f in files) <= 220_000
    back = read_csv_parts(spark, folder, df.schema)
    assert back.count() == 60000 and back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_single_gzip_takes_compressible_text_and_replaces_an_earlier_export(spark, scratch):
    path = os.path.join(scratch, "again.csv.gz")
    for rows in (20000, 5000):
        df = spark.range(rows).select(F.lit("x" * 100).alias("t"))
        assert export_csv_single(df, path, limit_bytes=50_000) < 50_000
        assert read_csv_single(spark, path, df.schema).count() == rows
    assert [f.path.rsplit("/", 1)[-1] for f in fs.list_files(spark, scratch)] == ["again.csv.gz"]


def test_carriage_returns_survive_a_single_export(spark, scratch):
    # line breaks in every position, made up for the test
    df = spark.createDataFrame([(1, "a\rb"), (2, "c\r\nd"), (3, "e\nf"), (4, 'g"\r,h')], "id long, note string")
    path = os.path.join(scratch, "breaks.csv.gz")
    export_csv_single(df, path)
    back = read_csv_single(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_many_tasks_read_back_a_single_export(spark, scratch):
    df = spark.range(0, 20000, 1, 6).select("id", F.sha2(F.col("id").cast("string"), 256).alias("h"))
    path = os.path.join(scratch, "many.csv.gz")
    size = export_csv_single(df, path)
    for share in (size // 4, 1000):
        folder = os.path.join(scratch, f"parts{share}")
        split_parts(spark, path, folder, share)
        found = sorted(os.listdir(folder))
        assert len(found) > 2
        whole = b"".join(open(os.path.join(folder, f), "rb").read() for f in found)
        assert whole == open(path, "rb").read()
