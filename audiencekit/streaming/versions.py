"""A stored table kept as numbered versions, one per streaming micro-batch.

Micro-batch ``k`` reads the newest complete version older than ``k``, merges
its rows in and writes version ``k`` in full. A version is complete once its
``_SUCCESS`` marker exists. Because version ``k`` is always rebuilt from the
versions before it, re-running a batch after a failure rewrites the same
version with the same content: the stream's progress log and this layout
together apply every batch exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from audiencekit.sources import fs

_PREFIX = "v"


def _name(version: int) -> str:
    return f"{_PREFIX}{version:012d}"


def newest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The newest complete version (older than ``before``); None if there is none."""
    found = (int(d[1:]) for d in fs.list_dirs(spark, path) if d.startswith(_PREFIX) and d[1:].isdigit())
    older = sorted((v for v in found if before is None or v < before), reverse=True)
    return next((v for v in older if fs.exists(spark, f"{path}/{_name(v)}/_SUCCESS")), None)


def read_latest(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The newest complete version, or None when there is none yet."""
    newest = newest_version(spark, path)
    if newest is None:
        return None if schema is None else spark.createDataFrame([], schema)
    return spark.read.parquet(f"{path}/{_name(newest)}")


def write_version(spark: SparkSession, path: str, version: int,
                  build: Callable[[DataFrame | None], DataFrame]) -> None:
    """Write version ``version`` as ``build(previous)``, where ``previous`` is
    the newest complete version older than it (None for the first)."""
    older = newest_version(spark, path, version)
    previous = None if older is None else spark.read.parquet(f"{path}/{_name(older)}")
    build(previous).write.mode("overwrite").parquet(f"{path}/{_name(version)}")
