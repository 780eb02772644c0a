"""Running score-band counts of the eligible audience over a prospect stream.

Prospect records stream in and join the static distance table; the band
counts are Structured Streaming state, so a restart from the checkpoint
neither drops nor double-counts a record. Every micro-batch writes the
complete counts as a new version of the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audiencekit.functions.scoring import NATIONAL_MODEL, LogisticModel
from audiencekit.plans.audience import select_audience
from audiencekit.streaming import versions

COUNTS_SCHEMA = "national_decile int, pair_count long"


def band_counts(prospects: DataFrame, distances: DataFrame, model: LogisticModel = NATIONAL_MODEL) -> DataFrame:
    """Pairs per band of a (streaming or static) prospect input."""
    aud = select_audience(prospects, distances)
    return aud.select(model.band(model.score()).alias("national_decile")).groupBy("national_decile").agg(
        F.count(F.lit(1)).alias("pair_count"))


def start_band_counts(prospect_stream: DataFrame, distances: DataFrame, result: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    spark = prospect_stream.sparkSession

    def publish(batch: DataFrame, epoch: int) -> None:
        versions.write_version(spark, result, epoch, lambda prev: batch)  # every task commits its share of the state

    writer = (band_counts(prospect_stream, distances).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_band_counts(spark: SparkSession, result: str) -> DataFrame:
    counts = versions.read_latest(spark, result, COUNTS_SCHEMA)
    return counts.select(F.col("national_decile").cast("int"), F.col("pair_count").cast("long")).orderBy(
        F.col("national_decile").asc_nulls_last())
