"""Whole-table ranking without a single-partition window.

``ROW_NUMBER() OVER (ORDER BY ...)`` with no ``PARTITION BY`` makes Spark move
every row into one task. Here the table is range-partitioned and sorted by the
order instead (one shuffle that splits even a hot key across tasks, because
the order always ends in a tie-break), the sorted result is written as Parquet to
the shared checkpoint folder so the order is fixed for every later pass, and
each row's number is its index inside its file plus the number of rows in all
earlier files. The per-file counts are one row per file, so broadcasting them
is bounded by the number of files written, not by the rows.

Ranks with ties (``rank``, ``dense_rank``), tile profiles and percentiles
need no row-level sort at all: the table is first reduced to one row per
distinct key with its count (a partial aggregation that collapses hot keys
before the shuffle), and only that much smaller table is ordered.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.session import shared_root

#: A group of more rows than this is numbered by several tasks ..
LARGE_GROUP = 1_000_000
#: .. but only the biggest groups, so that their keys stay few enough to broadcast.
MOST_LARGE_GROUPS = 10_000


def sort_key(col: Column | str, descending: bool = False, nulls_largest: bool = True) -> Column:
    """Sort expression where NULL counts as larger than every value by default:
    last when ascending, first when descending."""
    c = F.col(col) if isinstance(col, str) else col
    if descending:
        return c.desc_nulls_first() if nulls_largest else c.desc_nulls_last()
    return c.asc_nulls_last() if nulls_largest else c.asc_nulls_first()


def _sorted_copy(df: DataFrame, order: Sequence[Column], staging: str | None = None) -> DataFrame:
    """Write ``df`` sorted by ``order`` to the shared folder and read it back
    with each row's place: the file's position in the sort and the row's
    index inside its file.

    ``orderBy`` range-partitions the rows (sampling the keys) and sorts each
    range; task ``i`` writes the ``i``-th range to ``part-i`` files, one after
    another when a task writes several files. Reading the files back fixes
    the order for every later pass, even when executors are lost.
    """
    spark = df.sparkSession
    path = f"{staging or shared_root(spark) + '/audiencekit'}/sorted-{uuid.uuid4().hex}"
    df.orderBy(*order).write.parquet(path)
    name = F.col("_metadata.file_name")
    return spark.read.parquet(path).select(
        "*",
        F.regexp_extract(name, r"^part-([0-9]+)", 1).cast("long").alias("__part"),
        F.regexp_extract(name, r"-c([0-9]+)[.]", 1).cast("long").alias("__file"),
        F.col("_metadata.row_index").alias("__row"),
    )


def _file_offsets(located: DataFrame, weight: str | None = None) -> DataFrame:
    """Per written file: rows (and weight) in all earlier files, and totals.

    One row per file, so it is small next to the table and is broadcast.
    """
    aggs = [F.count(F.lit(1)).alias("__pn")]
    if weight is not None:
        aggs.append(F.sum(weight).alias("__pw"))
    per_file = located.groupBy("__part", "__file").agg(*aggs)
    before = Window.orderBy("__part", "__file").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cols = [
        "__part", "__file",
        F.coalesce(F.sum("__pn").over(before), F.lit(0)).alias("__on"),
        F.sum("__pn").over(everything).alias("__tn"),
    ]
    if weight is not None:
        cols += [F.coalesce(F.sum("__pw").over(before), F.lit(0)).alias("__ow"),
                 F.sum("__pw").over(everything).alias("__tw")]
    return per_file.select(*cols)


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "row_num", start: int = 1,
                      total_out: str | None = None) -> DataFrame:
    """Number all rows ``start, start + 1, ...`` in ``order`` over the whole table.

    ``order`` should end in columns that make it total (up to identical rows);
    otherwise the numbering of tied rows is open. Output keeps ``df``'s columns
    and adds ``out`` as a long, and the table's row count as ``total_out`` when
    given.
    """
    cols = df.columns
    located = _sorted_copy(df, order)
    offsets = _file_offsets(located)
    extra = [F.col("__tn").cast("long").alias(total_out)] if total_out else []
    return located.join(offsets, ["__part", "__file"]).select(
        *[F.col(c) for c in cols],
        (F.col("__on") + F.col("__row") + F.lit(start)).cast("long").alias(out),
        *extra,
    )


def global_prefix(df: DataFrame, order: Sequence[Column], weight: str,
                  before_out: str = "weight_before", index_out: str = "index",
                  total_out: str | None = None, staging: str | None = None) -> DataFrame:
    """Running totals over the whole table in ``order``.

    Adds ``before_out``, the sum of ``weight`` over all earlier rows,
    ``index_out``, the 1-based row number, and the sum of all weights as
    ``total_out`` when given. Meant for tables with one row per distinct sort
    key (value counts), which are far smaller than the rows they summarise:
    the running sum inside each sorted file shuffles that table once more by
    file.
    """
    cols = df.columns
    located = _sorted_copy(df, order, staging)
    inside = Window.partitionBy("__part", "__file").orderBy("__row").rowsBetween(Window.unboundedPreceding, -1)
    local = located.select("*", F.coalesce(F.sum(weight).over(inside), F.lit(0)).alias("__lw"))
    offsets = _file_offsets(located, weight)
    extra = [F.col("__tw").cast("long").alias(total_out)] if total_out else []
    return local.join(offsets, ["__part", "__file"]).select(
        *[F.col(c) for c in cols],
        (F.col("__ow") + F.col("__lw")).cast("long").alias(before_out),
        (F.col("__on") + F.col("__row") + F.lit(1)).cast("long").alias(index_out),
        *extra,
    )


def value_positions(df: DataFrame, keys: Sequence[str], descending: bool = False) -> DataFrame:
    """One row per distinct key tuple with its place in the whole sorted table.

    Columns: the keys, ``rows`` (how often the tuple occurs), ``first_pos``
    (1-based position of its first row when all rows are sorted by ``keys``,
    NULL largest), ``dense`` (its position among distinct tuples) and
    ``total_rows`` (rows of the whole table). The
    input is reduced by a partial aggregation before any shuffle, so a key
    holding a third of all rows costs no more than any other.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    order = [sort_key(k, descending) for k in keys]
    placed = global_prefix(counts, order, "rows", before_out="__before", index_out="dense", total_out="total_rows")
    return placed.select(*keys, "rows", (F.col("__before") + 1).alias("first_pos"), "dense", "total_rows")


def _attach_positions(df: DataFrame, keys: Sequence[str], positions: DataFrame, cols: Sequence[str]) -> DataFrame:
    renamed = positions.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], *cols)
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(renamed[f"__k{i}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "inner").select(*[df[c] for c in df.columns], *[renamed[c] for c in cols])


def global_rank(df: DataFrame, keys: Sequence[str], descending: bool = False, out: str = "rank") -> DataFrame:
    """``RANK() OVER (ORDER BY keys)`` over the whole table, NULL largest:
    1 + the number of rows whose key comes strictly earlier."""
    pos = value_positions(df, keys, descending).withColumnRenamed("first_pos", out)
    return _attach_positions(df, keys, pos, [out])


def global_dense_rank(df: DataFrame, keys: Sequence[str], descending: bool = False,
                      out: str = "dense_rank") -> DataFrame:
    """``DENSE_RANK() OVER (ORDER BY keys)`` over the whole table, NULL largest."""
    pos = value_positions(df, keys, descending).withColumnRenamed("dense", out)
    return _attach_positions(df, keys, pos, [out])


def tile_of(row_num: Column, n_rows: Column, n_tiles: int) -> Column:
    """``NTILE(n)`` from a 1-based row number and the row count: tiles 1..m
    hold q+1 rows and the rest q rows, where q = N div n and m = N mod n."""
    n = F.lit(n_tiles).cast("long")
    q = F.floor(n_rows / n).cast("long")
    m = (n_rows - q * n).cast("long")
    cut = m * (q + 1)
    big = F.floor((row_num - 1) / (q + 1)).cast("long") + 1
    small = m + F.floor((row_num - 1 - cut) / F.greatest(q, F.lit(1))).cast("long") + 1
    return F.when(row_num <= cut, big).otherwise(small).cast("int")


def global_ntile(df: DataFrame, n_tiles: int, order: Sequence[Column], out: str = "tile") -> DataFrame:
    """``NTILE(n_tiles) OVER (ORDER BY order)`` over the whole table."""
    numbered = global_row_number(df, order, out="__rn", total_out="__total")
    return numbered.select(
        *df.columns, tile_of(F.col("__rn"), F.col("__total"), n_tiles).alias(out)
    )



def _tile_start(t: Column, q: Column, m: Column) -> Column:
    """First 1-based position of tile ``t``."""
    return F.when(t <= m, (t - 1) * (q + 1) + 1).otherwise(m * (q + 1) + (t - 1 - m) * q + 1)


def tile_profile(df: DataFrame, value: str, n_tiles: int = 10, descending: bool = True,
                 tile_out: str = "tile") -> DataFrame:
    """Minimum, maximum and row count per equal-count tile of ``value``.

    Rows are ordered by ``value`` (NULL largest) and cut into ``n_tiles`` tiles
    by position exactly as ``NTILE`` does. Ties may straddle tiles without
    changing any output, so the profile is computed from value counts alone:
    each distinct value covers a run of positions, and the run is split over
    the tiles it overlaps (at most ``n_tiles`` pieces). No row-level sort is
    needed. Columns: ``tile_out``, ``min_value``, ``max_value``, ``row_count``.
    """
    pos = value_positions(df, [value], descending)
    n = F.col("total_rows")
    q = F.floor(n / F.lit(n_tiles)).cast("long")
    m = (n - q * F.lit(n_tiles)).cast("long")
    first = F.col("first_pos")
    last = F.col("first_pos") + F.col("rows") - 1
    spans = pos.select(
        value, first.alias("__first"), last.alias("__last"), q.alias("__q"), m.alias("__m"),
        F.explode(F.sequence(tile_of(first, n, n_tiles), tile_of(last, n, n_tiles))).alias(tile_out),
    )
    t = F.col(tile_out)
    q_, m_ = F.col("__q"), F.col("__m")
    lo = F.greatest(F.col("__first"), _tile_start(t, q_, m_))
    hi = F.least(F.col("__last"), _tile_start(t + 1, q_, m_) - 1)
    return spans.groupBy(tile_out).agg(
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.sum(hi - lo + 1).cast("long").alias("row_count"),
    )


def exact_percentiles(df: DataFrame, value: str, p: float, descending: bool = False) -> DataFrame:
    """Exact continuous and discrete percentile of the non-NULL ``value``s.

    With the values sorted (descending when asked) as v1..vN: ``cont`` is
    v(f) + (h - f)(v(f+1) - v(f)) with h = 1 + p(N - 1) and f = floor(h);
    ``disc`` is v(k) with k = max(1, ceil(pN)). The direction is kept, never
    rewritten as 1 - p. Computed from value counts, so no row-level sort.
    Returns two rows (``method``, ``value``); both NULL without values.
    """
    from decimal import Decimal

    vals = df.where(F.col(value).isNotNull())
    pos = value_positions(vals, [value], descending)
    pd_ = F.lit(Decimal(repr(float(p)))).cast("decimal(20,18)")
    n = F.col("total_rows").cast("decimal(38,0)")
    h = F.lit(1) + pd_ * (n - 1)
    f = F.floor(h).cast("long")
    k = F.greatest(F.lit(1), F.ceil(pd_ * n).cast("long"))
    frac = (h - F.floor(h)).cast("double")
    first = F.col("first_pos")
    last = F.col("first_pos") + F.col("rows") - 1

    def covers(r: Column) -> Column:
        return (first <= r) & (r <= last)

    v = F.col(value).cast("double")
    picked = pos.agg(
        F.max(F.when(covers(f), v)).alias("__vf"),
        F.max(F.when(covers(f + 1), v)).alias("__vc"),
        F.max(F.when(covers(k), v)).alias("__vk"),
        F.max(F.when(covers(f), frac)).alias("__frac"),
    )
    cont = F.when(F.col("__frac") == 0, F.col("__vf")).otherwise(
        F.col("__vf") + F.col("__frac") * (F.col("__vc") - F.col("__vf"))
    )
    return picked.select(cont.alias("cont"), F.col("__vk").alias("disc")).select(
        F.expr("stack(2, 'cont', cont, 'disc', disc) as (method, value)")
    )


def number_by_group(df: DataFrame, keys: Sequence[str], descending: bool = False, out: str = "row_num",
                    start: int = 1, staging: str | None = None) -> DataFrame:
    """Consecutive numbers ``start ..`` over the whole table, ordered by
    ``keys`` only: rows of an earlier key tuple always get smaller numbers,
    and the order among rows of one key tuple is open.

    No global sort is needed. Each task sorts its own rows by key and writes
    them to the shared folder (so every key's rows form one run per file);
    the runs are counted, the counts are placed in key order with a running
    sum over that small table, and each row's number is its run's offset plus
    its index inside the run. A key holding a third of the table is split
    over as many runs as there are files.

    The result reads the copies written on the way. A caller that stores it
    may name a folder of its own as ``staging`` and delete that afterwards.
    """
    spark = df.sparkSession
    cols = df.columns
    path = f"{staging or shared_root(spark) + '/audiencekit'}/runs-{uuid.uuid4().hex}"
    df.sortWithinPartitions(*[sort_key(k, descending) for k in keys]).write.parquet(path)
    staged = spark.read.parquet(path).select(
        "*", F.col("_metadata.file_name").alias("__name"), F.col("_metadata.row_index").alias("__row"))
    runs = staged.groupBy(F.col("__name").alias("__run_name"), *keys).agg(
        F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"))
    # a file's place is read from its name once for each run, not for each row
    runs = runs.select("*", F.regexp_extract("__run_name", r"^part-([0-9]+)", 1).cast("long").alias("__p"),
                       F.regexp_extract("__run_name", r"-c([0-9]+)[.]", 1).cast("long").alias("__f"))
    order = [*[sort_key(k, descending) for k in keys], F.col("__p"), F.col("__f")]
    placed = global_prefix(runs, order, "__n", before_out="__before", index_out="__run", staging=staging)
    placed = placed.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], "__run_name", "__first", "__before")
    cond = staged["__name"] == placed["__run_name"]
    for i, k in enumerate(keys):
        cond = cond & staged[k].eqNullSafe(placed[f"__k{i}"])
    return staged.join(placed, cond).select(
        *[staged[c] for c in cols],
        (F.col("__before") + F.col("__row") - F.col("__first") + F.lit(start)).cast("long").alias(out),
    )


def row_number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "row_num",
                      large: int = LARGE_GROUP) -> DataFrame:
    """``ROW_NUMBER() OVER (PARTITION BY keys ORDER BY order)``, safe for a key
    that holds a large share of the table.

    A window sorts each key's rows in one task, which suits all but huge keys. So
    the rows of each key are counted first, and the biggest keys of more than
    ``large`` rows, at most ``MOST_LARGE_GROUPS`` of them, are numbered apart: by
    the distributed sort, which splits a key over many tasks, less the key's first
    number. Any other key then holds less than a ``MOST_LARGE_GROUPS``-th of the
    table or at most ``large`` rows. Without huge keys nothing is written.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > large)
    found = sizes.orderBy(F.desc("__n")).limit(MOST_LARGE_GROUPS).drop("__n").collect()
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long").alias(out)
    if not found:
        return df.select("*", place)
    huge = F.broadcast(df.sparkSession.createDataFrame(found, df.select(*keys).schema).toDF(*_key_names(keys)))
    numbered = global_row_number(
        df.join(huge, _same_keys(df, huge, keys), "left_semi"), [*[F.col(k).asc_nulls_last() for k in keys], *order], out="__rn")
    firsts = F.broadcast(numbered.groupBy(*keys).agg(F.min("__rn").alias("__first")).toDF(*_key_names(keys), "__first"))
    split = numbered.join(firsts, _same_keys(numbered, firsts, keys)).select(
        *[numbered[c] for c in df.columns], (F.col("__rn") - F.col("__first") + 1).alias(out))
    return df.join(huge, _same_keys(df, huge, keys), "left_anti").select("*", place).union(split)


def _key_names(keys: Sequence[str]) -> list[str]:
    return [f"__k{i}" for i in range(len(keys))]


def _same_keys(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` and their copies named by :func:`_key_names`; NULL equals NULL."""
    return reduce(and_, (df[k].eqNullSafe(other[n]) for k, n in zip(keys, _key_names(keys))))
