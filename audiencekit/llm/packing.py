"""Packing documents into training sequences of a fixed length.

Pieces are dealt at random into groups of bounded size, and each group is packed
on its own: best fit, longest first, then a local search over the bins that are
not full. The search moves a piece, or exchanges one for one or two for one,
whenever that raises the sum of squared fills, so that the emptiest bin drains
into the others and disappears. Only lengths travel; token IDs never do.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.storage import stored
from audiencekit.llm.tokens import default_tokenizer, encoder, with_end
from audiencekit.llm.words import slices

CAPACITY = 2048
GROUP_PIECES = 16_384
#: Bins that an exchange is looked for in at once, and exchanges tried in a group.
TARGETS = 64
MAX_STEPS = 4000


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest piece first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    open_bins: dict[int, list[int]] = defaultdict(list)
    rooms: list[int] = []
    for piece in np.argsort(-lengths, kind="stable"):
        size = int(lengths[piece])
        at = bisect_left(rooms, size)
        if at == len(rooms):
            bins.append([])
            chosen, room = len(bins) - 1, capacity
        else:
            room = rooms[at]
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms.pop(at)
        bins[chosen].append(int(piece))
        room -= size
        if room:
            if not open_bins[room]:
                insort(rooms, room)
            open_bins[room].append(chosen)
    return bins


class Offers:
    """What a bin can give in an exchange: nothing, one piece or two, a set of pieces for each different sum."""

    def __init__(self, pieces: list[int], lengths: np.ndarray) -> None:
        sizes = lengths[pieces]
        one, at = np.unique(sizes, return_index=True)
        first, second = np.triu_indices(len(pieces), 1)
        two, pair = np.unique(sizes[first] + sizes[second], return_index=True)
        self.sums = np.concatenate([[0], one, two]).astype(np.int64)
        self.counts = np.repeat([0, 1, 2], [1, len(one), len(two)])
        self.places = [(), *((i,) for i in at.tolist()), *zip(first[pair].tolist(), second[pair].tolist())]


def exchange(bins: list[list[int]], lengths: np.ndarray, capacity: int, max_steps: int = MAX_STEPS) -> list[list[int]]:
    """Empty bins by local search: move a piece, or exchange one for one, two for one or one for two,
    between bins that are not full.

    A step takes length from a bin to one at least as full, so the sum of squared fills grows and room gathers in ever
    emptier bins, until some are empty. The emptiest bin gives first; its best step is taken among the fullest
    ``TARGETS`` bins that offer any, and every other bin is tried before it is passed over. The search ends with the fewest bins that
    the lengths allow, when no step is left, or after ``max_steps``; it never needs more bins than it was given.
    """
    bins = [list(b) for b in bins]
    fill = np.array([lengths[b].sum() for b in bins], np.int64)
    left, fewest, steps, moved = len(bins), -(-int(lengths.sum()) // capacity), 0, True
    offers: dict[int, Offers] = {}

    def offered(i: int) -> Offers:
        if i not in offers:
            offers[i] = Offers(bins[i], lengths)
        return offers[i]

    def best_step(giver: int, takers: np.ndarray) -> tuple | None:
        theirs = [offered(t) for t in takers]
        owner = np.repeat(np.arange(len(takers)), [len(o.sums) for o in theirs])
        start = np.cumsum([0, *(len(o.sums) for o in theirs)])
        own, back = offered(giver), np.concatenate([o.sums for o in theirs])
        gain = own.sums[:, None] - back
        full = fill[takers][owner]
        fits = (gain > 0) & (gain <= capacity - full) & (own.counts[:, None] + np.concatenate([o.counts for o in theirs]) <= 3)
        worth = np.where(fits, gain * (full - fill[giver] + gain), 0)
        give, take = divmod(int(worth.argmax()), len(back))
        if not worth[give, take]:
            return None
        at = owner[take]
        return int(takers[at]), own.places[give], theirs[at].places[take - start[at]], int(gain[give, take])

    while moved and left > fewest:
        moved = False
        open_bins = np.flatnonzero((fill > 0) & (fill < capacity))
        for giver in open_bins[np.argsort(fill[open_bins], kind="stable")]:
            while 0 < fill[giver] < capacity and left > fewest and steps < max_steps:
                others = open_bins[(fill[open_bins] < capacity) & (fill[open_bins] >= fill[giver]) & (open_bins != giver)]
                others = others[np.argsort(-fill[others], kind="stable")]
                groups = (others[i : i + TARGETS] for i in range(0, len(others), TARGETS))
                step = next(filter(None, (best_step(giver, group) for group in groups)), None)
                if step is None:
                    break
                taker, given, taken, gain = step
                ours, theirs = bins[giver], bins[taker]
                bins[giver] = [p for i, p in enumerate(ours) if i not in given] + [theirs[i] for i in taken]
                bins[taker] = [p for i, p in enumerate(theirs) if i not in taken] + [ours[i] for i in given]
                fill[giver] -= gain
                fill[taker] += gain
                del offers[giver], offers[taker]
                steps, moved, left = steps + 1, True, left - (not bins[giver])
    return [b for b in bins if b]


def pieces(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of ``docs(doc_id, text)``: ``doc_id,
    piece, start, length, ids_crc32``. Every document ends with ``end_id``, so an
    empty or NULL text is one piece of one token; repeated rows are packed each."""
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, starts = with_end(*encoder(path).encode(batch.column("text")), end_id)
            counts = -(-np.diff(starts) // capacity)
            doc = np.repeat(np.arange(len(counts)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = starts[doc] + piece * capacity
            end = np.minimum(begin + capacity, starts[doc + 1])
            data = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(data[4 * b : 4 * e]) for b, e in zip(begin, end)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(piece * capacity),
                    pa.array(end - begin),
                    pa.array(sums, pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def packed(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in the sequence.

    A full-length piece is a sequence of its own. The others are packed in
    groups of about ``GROUP_PIECES``, which costs at most one bin a group.
    """
    rows = stored(pieces(docs, tokenizer, end_id, capacity), "pieces")
    full, part = rows.where(F.col("length") == capacity), rows.where(F.col("length") < capacity)
    groups = max(1, round(part.count() / GROUP_PIECES))
    dealt = F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(groups))

    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        group = table.column("group")[0].as_py()
        for number, bin_ in enumerate(exchange(best_fit(lengths, capacity), lengths, capacity)):
            sequence[bin_] = number * groups + group
            offset[bin_] = np.cumsum(lengths[bin_]) - lengths[bin_]
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    part = part.withColumn("group", dealt).groupBy("group").applyInArrow(run, schema)
    # negative numbers keep whole-sequence pieces apart from packed ones
    alone = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return part.unionByName(alone)
