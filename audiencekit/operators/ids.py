"""Consecutive IDs: numbering a table once, and appending rows whose IDs
continue a stored table's running sequence."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.operators.ranking import global_row_number
from audiencekit.sources import fs


class ConcurrentAppendError(RuntimeError):
    """Another append claimed the same IDs first; nothing was added."""


def assign_ids(df: DataFrame, order: Sequence[Column], base: int = 0, out: str = "id") -> DataFrame:
    """Add IDs ``base + 1 .. base + N`` in ``order`` over the whole table."""
    return global_row_number(df, order, out=out, start=base + 1)


def read_id_table(spark, path: str) -> DataFrame:
    """Rows of an ID table written by :func:`append_with_ids`: those of its published batches."""
    batches = [f"{path}/{name}" for name in fs.list_dirs(spark, path) if name.startswith("batch-")]
    return spark.read.parquet(*batches)


def finish_appends(spark, path: str) -> None:
    """Publish appends that claimed their IDs but stopped before their rows
    became visible; the claim names where the rows are."""
    for claim in fs.list_files(spark, f"{path}/_commits"):
        final = f"{path}/batch-{claim.path.rsplit('/', 1)[-1]}"
        if not fs.exists(spark, final):
            staging = fs.read_text(spark, claim.path)
            if staging.startswith(f"{path}/_staging-") and fs.exists(spark, staging):
                fs.rename(spark, staging, final)


def append_with_ids(df: DataFrame, path: str, order: Sequence[Column], id_col: str = "id") -> DataFrame:
    """Append ``df`` to the stored table at ``path`` with IDs that continue it.

    New rows take IDs ``max(existing, 0) + 1`` onward in ``order``. Existing
    rows are never touched: each append lands in its own sub-folder. The
    first new ID is claimed with an atomic exclusive create of a commit marker
    before the rows become visible, so when two appends run at once the later
    one fails with :class:`ConcurrentAppendError` instead of reusing IDs.
    Returns the appended rows.
    """
    spark = df.sparkSession
    finish_appends(spark, path)
    if any(name.startswith("batch-") for name in fs.list_dirs(spark, path)):  # not what a stopped append left
        current = read_id_table(spark, path).agg(F.max(id_col)).first()[0] or 0
    else:
        current = 0
    first_id = int(current) + 1
    numbered = assign_ids(df, order, base=int(current), out=id_col)
    numbered = numbered.select(id_col, *[c for c in df.columns if c != id_col])
    staging = f"{path}/_staging-{uuid.uuid4().hex}"
    numbered.write.parquet(staging)
    if spark.read.parquet(staging).isEmpty():  # no rows claim no IDs
        empty = spark.createDataFrame([], numbered.schema)
        fs.delete_own(spark, staging)
        return empty
    marker = f"{path}/_commits/{first_id:020d}"
    if not fs.create_exclusive(spark, marker, staging):
        fs.delete_own(spark, staging)
        raise ConcurrentAppendError(f"IDs from {first_id} were claimed by another append to {path}")
    final = f"{path}/batch-{first_id:020d}"
    if not fs.rename(spark, staging, final) and not fs.exists(spark, final):
        raise RuntimeError(f"could not publish appended rows at {final}")
    return spark.read.parquet(final)
