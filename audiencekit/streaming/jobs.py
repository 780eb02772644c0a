"""Streaming jobs over the input tables, each run until the input is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencekit.session import new_store
from audiencekit.sources.tables import read_table
from audiencekit.streaming.bands import read_band_counts, start_band_counts
from audiencekit.streaming.upsert import file_stream, run_upsert


def _source(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_audience_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band counts of the audience as prospect records stream in."""
    store = new_store(spark, "band_counts_stream")
    source = _source(tables_dir, "prospects")
    stream = file_stream(spark, source, spark.read.parquet(source).schema)
    q = start_band_counts(stream, read_table(spark, tables_dir, "zip_distances"), f"{store}/counts",
                          f"{store}/_checkpoint")
    q.awaitTermination()
    return read_band_counts(spark, f"{store}/counts")


def stream_prospect_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master of the latest version of each person, kept from a record stream."""
    store = new_store(spark, "prospect_master")
    return run_upsert(spark, _source(tables_dir, "prospects"), f"{store}/master", f"{store}/_checkpoint",
                      ["individual_key"], "updated_at", compact_after=0)


def stream_household_score_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest score per household, kept from a score stream."""
    store = new_store(spark, "household_latest")
    return run_upsert(spark, _source(tables_dir, "household_scores"), f"{store}/master", f"{store}/_checkpoint",
                      ["hh_key"], "scored_at_ms", compact_after=0)
