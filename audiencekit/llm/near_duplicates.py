"""Near-duplicate documents by bottom-k sketches.

Documents are sets of distinct word shingles. One hash function orders all
shingles, and a document retains the smallest ``SKETCH`` of its set. Inverted
lists are keyed by runs of three successive retained values: two sets that share
80% of their union also share such a run but for less than one pair in a million,
while documents that merely quote the same passage rarely do.

- Members of a short list are paired. The union of the two sketches estimates
  their similarity, and pairs far below the threshold end there.
- Members of a long list (a popular text with thousands of variants) are never
  all paired. Their shingles are ordered rarest first; a similar partner must
  share one of the first few, and the position of that one bounds the overlap.
  What remains is compared with one central member per list, and only members
  that stay apart from it are compared with the rest.
- Every link is confirmed on the full sets.

Equal sets are one class throughout, so exact copies cost one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.components import connected_components
from audiencekit.llm.membership import with_ids
from audiencekit.llm.storage import stored
from audiencekit.llm.words import mix, shingle_sets, slices

SHINGLE_WORDS = 5
SKETCH = 40
RUN = 3
SHORT_LIST = 32
#: Sketches this far below the threshold end a pair: over six standard errors, so
#: less than one similar pair in ten million ends here.
SLACK = 0.4


def _signed(values: np.ndarray) -> np.ndarray:
    """The upper 63 bits, which sort as signed numbers in the same order."""
    return (values >> np.uint64(1)).view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.empty(0, np.int64)])))


def sketches(docs: DataFrame) -> DataFrame:
    """``(id, n_shingles, set_key, sketch)`` of ``docs(id, text)``. Equal sets,
    and in practice only those, have equal ``set_key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), SHINGLE_WORDS)
            keys = [f"{int(s.sum()):016x}{int(mix(s ^ np.uint64(0x5BD1E995)).sum()):016x}" for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys),
                    _lists([_signed(s[:SKETCH]) for s in sets]),
                ],
                ["id", "n_shingles", "set_key", "sketch"],
            )

    return docs.mapInArrow(run, "id long, n_shingles long, set_key string, sketch array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """``(id, shingles)`` of ``docs(id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), _lists([_signed(s) for s in sets])], ["id", "shingles"]
            )

    return docs.mapInArrow(run, "id long, shingles array<long>")


def _run_lists(classes: DataFrame, percent: int) -> DataFrame:
    """``(key, id, n)``: every run of retained values of each class.

    Similar sets that differ share a run, unless one is four of the other's five
    shingles, which is a similarity of 80%. For that threshold such sets are also
    keyed by all four shingles. Smaller sets are similar only if equal."""
    runs = F.expr(
        f"transform(sequence(1, size(sketch) - {RUN - 1}), "
        f"i -> xxhash64({', '.join(f'sketch[i + {j - 1}]' for j in range(RUN))}))"
    )
    fours = F.when(F.col("n_shingles") == 4, F.array(F.xxhash64("sketch"))).otherwise(
        F.transform("sketch", lambda left_out: F.xxhash64(F.array_remove("sketch", left_out)))
    )

    def listed(sets: DataFrame, keys: Column) -> DataFrame:
        return sets.select(F.explode(keys).alias("key"), "id", F.col("n_shingles").alias("n"))

    lists = listed(classes.where("n_shingles >= 5"), runs)
    return lists.union(listed(classes.where("n_shingles IN (4, 5)"), fours)) if percent <= 80 else lists


def _estimated(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose union sketch leaves the threshold possible: of the smallest
    values of both sketches together, the share found in both."""
    sketch = classes.select("id", "sketch")
    joined = pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.array_intersect(F.array_intersect(union, "sketch_a"), "sketch_b")
    return joined.where(F.size(shared) >= (percent / 100 - SLACK) * F.size(union)).select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose full sets share ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            linked = []
            for i in range(len(batch)):
                a, b = left[i].values.to_numpy(), right[i].values.to_numpy()
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked))

    joined = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    return joined.mapInArrow(run, "a long, b long")


def _rare_first(sets: DataFrame, percent: int) -> DataFrame:
    """``(key, id, n, place)``: the shingles of each set that any similar
    partner must share one of, rarest first, without those that cannot matter.

    ``place`` counts the rarer shingles before the key. If the key is the first
    one shared, the overlap is at most ``n - place``; a list none of whose
    members is small enough for that overlap to suffice does not need the row.
    """
    t = percent / 100
    each = sets.select("id", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("key"))
    counted = each.join(each.groupBy("key").agg(F.count("*").alias("uses")), "key")
    ordered = counted.groupBy("id", "n").agg(F.array_sort(F.collect_list(F.struct("uses", "key"))).alias("keys"))
    prefix = F.slice("keys", 1, (F.col("n") - F.ceil(F.col("n") * t - 1e-9) + 1).cast("int"))
    rows = ordered.select("id", "n", F.posexplode(prefix).alias("place", "k")).where("k.uses > 1")
    rows = rows.select("k.key", "id", "n", "place")
    for _ in range(2):
        small = rows.groupBy("key").agg(F.min("n").alias("least"), F.count("*").alias("members"))
        needed = t / (1 + t) * (F.col("n") + F.greatest("least", t * F.col("n")))
        rows = rows.join(small, "key").where((F.col("members") > 1) & (F.col("n") - F.col("place") >= needed - 1e-6))
        rows = rows.select("key", "id", "n", "place")
    return rows


def _long_list_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links among members of long lists, given their full ``sets``; chains of
    links may stand for links between their members."""
    t = percent / 100
    rows = stored(_rare_first(sets, percent), "rare")
    center = rows.groupBy("key").agg(F.min(F.struct("place", "id")).alias("c")).select("key", F.col("c.id").alias("center"))
    spokes = rows.join(center, "key").where("id <> center")
    spokes = spokes.select(F.col("center").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_confirmed(spokes, sets, percent), "links")
    groups = stored(connected_components(links), "groups")
    grouped = rows.join(groups.toDF("id", "own_group"), "id", "left").withColumn(
        "own_group", F.coalesce("own_group", "id")
    )
    central = center.join(groups.toDF("center", "central"), "center", "left").select(
        "key", F.coalesce("central", "center").alias("central")
    )
    apart = grouped.join(central, "key").where("own_group <> central").drop("central")
    x, y = apart.alias("x"), grouped.alias("y")
    rest = x.join(
        y,
        (F.col("x.key") == F.col("y.key"))
        & (F.col("x.own_group") != F.col("y.own_group"))
        & (F.least(F.expr("x.n - x.place"), F.expr("y.n - y.place")) >= t / (1 + t) * F.expr("x.n + y.n") - 1e-6),
    ).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    return links.union(_confirmed(rest.distinct(), sets, percent))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when ``100 * shared >= percent * union`` over their
    shingle sets; ``component_id`` is the smallest ID reachable over links, and
    ``kept`` marks the document that has it. ``percent`` may be 80 or more.

    - No words, or a NULL text: an empty set, linked with nothing.
    - A NULL ID: the row is returned with no component, and kept.
    - Rows that repeat an ID are one document: linked if any of them is, and
      kept or dropped together.
    - Other columns of ``docs`` are ignored, so their names cannot clash.
    """
    if percent < 80:
        raise ValueError("sketches are sized for a similarity of 80% or more")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = stored(sketches(texts), "sketches")
    filled = rows.where("id IS NOT NULL AND n_shingles > 0")
    classes = filled.groupBy("set_key", "n_shingles").agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    classes = stored(classes.select("id", "set_key", "n_shingles", "sketch"), "classes")

    lists = stored(_run_lists(classes, percent), "lists")
    sizes = lists.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(lists.join(sizes, "key"), "shared")
    short = shared.where(f"members <= {SHORT_LIST}")
    x, y = short.alias("x"), short.alias("y")
    alike = (F.col("x.id") < F.col("y.id")) & (
        100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")
    )
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & alike)
    pairs = pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    pairs = stored(_estimated(pairs, classes, percent), "pairs")

    crowded = stored(shared.where(f"members > {SHORT_LIST}").select("id").distinct(), "crowded")
    wanted = stored(pairs.select("a").union(pairs.select("b")).union(crowded).distinct().toDF("id"), "wanted")
    sets = full_sets(with_ids(texts, wanted)).where(F.size("shingles") > 0)
    sets = stored(sets, "sets")
    links = _confirmed(pairs, sets, percent)
    if not crowded.isEmpty():
        links = links.union(_long_list_links(sets.join(crowded, "id", "left_semi"), percent))

    # rows of one ID may hold different sets; the ID then ties their classes
    member = filled.select("id", "set_key", "n_shingles").join(
        classes.select("set_key", "n_shingles", F.col("id").alias("class")), ["set_key", "n_shingles"]
    )
    copies = member.where("id <> class").select("class", "id")
    groups = connected_components(links.union(copies)).toDF("id", "component")
    result = rows.select("id", "n_shingles").join(groups, "id", "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
