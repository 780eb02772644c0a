"""Phrases whose words occur together far more often than apart.

Most phrases of a large corpus occur once or twice, so they are not all counted by
name. A first pass hashes them, deals the hashes into partitions and keeps a
Misra-Gries summary of each: when a summary holds more phrases than its capacity, the
count of the one beyond it is taken off all, and those at zero go. As the capacity exceeds the
partition's occurrences divided by ``min_count``, less than ``min_count`` is ever taken
off, so every phrase that frequent survives. A second pass counts the survivors exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.llm.storage import stored
from audiencekit.llm.words import hash_windows, hash_words, mix, one_array, slices, split_words

PIECE_END = r"[.,;:!?\n\x0B\x0C\r]+"
NO_LANG = "und"
MIN_COUNT = 10
INSIDE_PERCENT = 50
TOP = 2000
#: Phrases in one summary's partition, and bits of the filters that are shared with all tasks (16 MB).
PARTITION_PHRASES = 2_500_000
BITS = 1 << 27
LINE = 1 << 15
HOT_SHARE = 1000


@dataclass
class Tokens:
    """Words of a slice without their punctuation: codes into ``dictionary``, the piece of
    text and the language (a code into ``langs``) of each, and a hash of both word and language."""

    codes: np.ndarray
    piece: np.ndarray
    lang: np.ndarray
    hashes: np.ndarray
    dictionary: pa.Array
    langs: pa.Array

    def phrases(self, width: int, within: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where a phrase of ``width`` words begins, and its hash. Both its parts
        of one word less must be in the filter ``within``."""
        inside = self.piece[width - 1 :] == self.piece[: len(self.piece) - width + 1]
        known = marked(within, hash_windows(self.hashes, width - 1) if width > 2 else self.hashes)
        at = np.flatnonzero(inside & known[:-1] & known[1:])
        return at, hash_windows(self.hashes, width)[at]


def read_tokens(batch: pa.RecordBatch) -> Tokens:
    text = pc.ascii_lower(pc.fill_null(batch.column("text"), "")).cast(pa.large_string())
    words = split_words(pc.replace_substring_regex(text, PIECE_END, " . "))  # a full stop is in no word
    ends = pc.equal(words.dictionary, ".").to_numpy(zero_copy_only=False)
    is_end = ends[words.codes] if len(ends) else np.empty(0, bool)
    langs = one_array(pc.fill_null(batch.column("lang"), NO_LANG)).dictionary_encode()
    owner = words.text_of[~is_end]
    lang = langs.indices.to_numpy()[owner]
    hashes = mix(hash_words(words.dictionary)[words.codes[~is_end]] ^ mix(hash_words(langs.dictionary))[lang])
    return Tokens(words.codes[~is_end], np.cumsum(is_end)[~is_end] + owner, lang, hashes, words.dictionary, langs.dictionary)


def word_counts(docs: DataFrame) -> DataFrame:
    """``(lang, phrase, hash, uses)`` of every single word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            t = read_tokens(batch)
            each, at, uses = np.unique(t.lang.astype(np.int64) * (len(t.dictionary) + 1) + t.codes, return_index=True, return_counts=True)
            columns = [t.langs.take(pa.array(t.lang[at])), t.dictionary.take(pa.array(t.codes[at])).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(t.hashes[at].view(np.int64)), pa.array(uses)], ["lang", "phrase", "hash", "uses"])

    counted = docs.mapInArrow(run, "lang string, phrase string, hash long, uses long")
    return counted.groupBy("lang", "phrase", "hash").agg(F.sum("uses").alias("uses"))


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter ``bits`` may hold each hash."""
    slot = hashes & np.uint64(BITS - 1)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def bit_filter(hashes: DataFrame) -> np.ndarray:
    """A filter with one bit set for each ``hash``. Its size is fixed: the fuller it is, the more
    other phrases pass, which costs time but changes no result."""
    slot = F.col("hash").bitwiseAND(F.lit(BITS - 1))
    lines = hashes.groupBy(F.floor(slot / LINE).alias("line")).agg(F.bitmap_construct_agg(slot % LINE).alias("bits"))
    found = np.zeros((BITS // LINE, LINE // 8), np.uint8)
    for line, bits in lines.collect():  # 16 MB at most
        found[line] = np.frombuffer(bits, np.uint8)
    return found.ravel()


class Summary:
    """A Misra-Gries summary of phrase hashes. Summaries and plain counts merge alike."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.taken = capacity, 0
        self.hashes, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((hashes, counts))
        if sum(len(h) for h, _ in self.waiting) > max(self.capacity, 1 << 18):
            self.merge()

    def merge(self) -> None:
        hashes, place = np.unique(np.concatenate([self.hashes, *(h for h, _ in self.waiting)]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([self.counts, *(c for _, c in self.waiting)]), len(hashes)).astype(np.int64)
        self.waiting.clear()
        if len(hashes) > self.capacity:
            beyond = np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1]
            self.taken += int(beyond)
            hashes, counts = hashes[counts > beyond], counts[counts > beyond] - beyond
        self.hashes, self.counts = hashes, counts

    def reaching(self, min_count: int) -> np.ndarray:
        """Hashes that may have occurred ``min_count`` times: all that did, and a few more."""
        self.merge()
        return self.hashes[self.counts + self.taken >= min_count]


def frequent_hashes(docs: DataFrame, width: int, within: np.ndarray, parts: int, min_count: int) -> DataFrame:
    """``hash`` of phrases of ``width`` words that survive in their partition's summary.

    A task counts the phrases of a few megabytes of text and sends each of the ``parts``
    its hashes and counts as one row. The occurrences of a part come first, as they set its capacity.
    """
    shared = docs.sparkSession.sparkContext.broadcast(within)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass = np.zeros(parts, np.int64)
        for batch in slices(batches):
            hashes, uses = np.unique(read_tokens(batch).phrases(width, shared.value)[1], return_counts=True)
            part = ((hashes >> np.uint64(40)) * np.uint64(parts) >> np.uint64(24)).astype(np.int64)  # ascends with the hash
            mass += np.bincount(part, uses, parts).astype(np.int64)
            bounds = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
            yield rows(part[bounds[:-1]], None, packed(hashes, bounds), packed(uses.astype(np.uint32), bounds))
        part = np.flatnonzero(mass)
        yield rows(part, mass[part], *[pa.nulls(len(part), pa.binary())] * 2)

    def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
        offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32))
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)])

    def rows(part: np.ndarray, mass: np.ndarray | None, hashes: pa.Array, uses: pa.Array) -> pa.RecordBatch:
        sizes = pa.nulls(len(part), pa.int64()) if mass is None else pa.array(mass)
        return pa.RecordBatch.from_arrays([pa.array(part), sizes, hashes, uses], ["part", "mass", "hashes", "uses"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total, summary = None, 0, None
        for batch in batches:
            for part, mass, hashes, uses in zip(*(batch.column(c) for c in ("part", "mass", "hashes", "uses"))):
                if part.as_py() != now:
                    if summary:
                        yield survivors(summary)
                    now, total, summary = part.as_py(), 0, None
                if mass.is_valid:
                    total += mass.as_py()
                else:
                    summary = summary or Summary(total // min_count + 1)
                    summary.add(np.frombuffer(hashes.as_buffer(), np.int64), np.frombuffer(uses.as_buffer(), np.uint32))
        if summary:
            yield survivors(summary)

    def survivors(summary: Summary) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(summary.reaching(min_count))], ["hash"])

    found = docs.mapInArrow(count, "part long, mass long, hashes binary, uses binary").repartition("part")
    return found.sortWithinPartitions("part", F.col("mass").isNull()).mapInArrow(summarise, "hash long")


def exact_counts(docs: DataFrame, filters: list[np.ndarray], min_count: int) -> DataFrame:
    """``(lang, phrase, uses)`` of phrases that occur ``min_count`` times, counted by their words.
    ``filters`` hold the frequent words, pairs and triples."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            t = read_tokens(batch)
            size = len(t.dictionary) + 1
            for width in (2, 3):
                at, hashed = t.phrases(width, shared.value[width - 2])
                at = at[marked(shared.value[width - 1], hashed)]
                _, term = np.unique(t.lang[at].astype(np.int64) * size + t.codes[at], return_inverse=True)
                for i in range(1, width):
                    _, first, term, uses = np.unique(term * size + t.codes[at + i], return_index=True, return_inverse=True, return_counts=True)
                first = at[first]
                each = [t.dictionary.take(pa.array(t.codes[first + i])).cast(pa.string()) for i in range(width)]
                phrase = pc.binary_join_element_wise(*each, " ")
                yield pa.RecordBatch.from_arrays([t.langs.take(pa.array(t.lang[first])), phrase, pa.array(uses)], ["lang", "phrase", "uses"])

    counted = docs.mapInArrow(run, "lang string, phrase string, uses long")
    return counted.groupBy("lang", "phrase").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= min_count)


def _with_uses(rows: DataFrame, counts: DataFrame, hot: DataFrame, part: str, out: str) -> DataFrame:
    """``rows`` with the count of their ``part``. The few ``hot`` phrases, which very many rows share, are
    broadcast; the other rows meet their counts in a join."""
    rows = rows.join(F.broadcast(hot.toDF("lang", part, "__hot")), ["lang", part], "left")
    # a key of its own for each row that has its count already; no phrase has a full stop
    key = F.when(F.col("__hot").isNull(), F.col(part)).otherwise(F.concat(F.lit("."), "phrase"))
    found = rows.withColumn("__key", key).join(counts.toDF("lang", "__key", "__uses"), ["lang", "__key"], "left")
    return found.withColumn(out, F.coalesce("__hot", "__uses")).drop("__hot", "__uses", "__key")


def collocations(docs: DataFrame, top: int = TOP, min_count: int = MIN_COUNT, inside_percent: int = INSIDE_PERCENT) -> DataFrame:
    """The ``top`` phrases of two or three words of each language of ``docs(lang, text)``.

    A phrase lies between punctuation marks and line ends; A-Z are lower-cased. With
    ``a`` occurrences of it, ``l`` and ``r`` of its two parts, its score is a million times
    ``a * a / (l * r)``, rounded down, where it is cut so that this is least. A phrase is left out if a longer
    one holds it in ``inside_percent`` of its occurrences or more. Returns ``lang, rank, phrase, a, l, r, n, score``,
    ``n`` being the words of the language.

    A NULL language is ``und``; a NULL or empty text has no words. Repeated documents count each,
    ties go to the commoner phrase and then the first in byte order, other columns are ignored.
    """
    docs = docs.select("lang", "text")
    words = stored(word_counts(docs), "words")
    sizes = words.groupBy("lang").agg(F.sum("uses").alias("n"))
    total = words.agg(F.sum("uses")).first()[0] or 0
    filters = [bit_filter(words.where(F.col("uses") >= min_count))]
    for width in (2, 3):
        filters.append(bit_filter(frequent_hashes(docs, width, filters[-1], -(-total // PARTITION_PHRASES) or 1, min_count)))
    phrases = stored(exact_counts(docs, filters, min_count), "phrases")

    counts = phrases.union(words.where(F.col("uses") >= min_count).select("lang", "phrase", "uses"))
    hot = counts.where(F.col("uses") * HOT_SHARE >= total)  # 3,000 at most, as each is that share of all occurrences
    parts = F.split("phrase", " ")
    tail = lambda start: F.array_join(F.slice(parts, start, 2), " ")
    three = F.size(parts) == 3
    cut = lambda k, left, right: F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))
    cuts = F.when(three, F.array(cut(1, parts[0], tail(2)), cut(2, tail(1), parts[2]))).otherwise(F.array(cut(1, parts[0], parts[1])))
    rows = phrases.select("lang", "phrase", F.col("uses").alias("a"), F.inline(cuts))
    rows = _with_uses(_with_uses(rows, counts, hot, "left", "l"), counts, hot, "right", "r")
    score = F.expr("1000000BD * CAST(a AS DECIMAL(15,0)) * a div (CAST(l AS DECIMAL(18,0)) * r)")
    scored = rows.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where(three).select("lang", F.explode(F.array(tail(1), tail(2))).alias("phrase"), "uses")
    longer = longer.groupBy("lang", "phrase").agg(F.max("uses").alias("longer"))
    scored = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # the best of each share of a language first, so that no task sorts a whole one
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(shares))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return best.where(F.col("rank") <= top).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
