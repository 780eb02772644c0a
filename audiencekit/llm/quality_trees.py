"""Quality scores of documents by boosted decision trees.

A document is a few dozen statistics of its characters, words and lines. Trees are grown
one after another on what the earlier ones left unexplained, from histograms: each
statistic is cut into bins once, and a split compares sums per bin. All trees have the
same depth and lie in flat arrays, so a batch of documents passes through a tree
in a few array steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.words import by_slices, one_array, pieces, split_words

THRESHOLD = 0.3
BINS = 64
DEPTH = 4
TREES = 80
RATE = 0.15
SMOOTHING = 5.0
MIN_ROWS = 5

#: Bytes of a text by kind; continuation bytes of UTF-8 belong to the letter they end.
KINDS = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (9, 11, 12, 32), "newline": (10, 13),
    "stop": b".,;:", "loud": b"!?", "quote": b"'\"()-", "mark": b"#*$%&", "rule": b"|<>", "other": b"/\\=_+@~^`[]{}",
    "wide": range(192, 256), "control": (*range(9), *range(14, 32), 127),
}
STATISTICS = [
    *KINDS, "words", "word_length", "longest_word", "distinct", "commonest", "marked_words", "capital_words",
    "lines", "words_per_line", "repeated_lines", "longest_line",
]


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text: shares of its characters by kind, then of
    its words and lines. A NULL or empty text has only zeros."""
    texts = pc.fill_null(one_array(texts), "").cast(pa.large_string())
    n = len(texts)
    kind = np.full(256, len(KINDS), np.int64)
    for number, members in enumerate(KINDS.values()):
        kind[list(members)] = number
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]] if data else np.empty(0, np.uint8)
    width = len(KINDS) + 1
    counts = np.bincount(np.repeat(np.arange(n) * width, np.diff(ends)) + kind[raw], minlength=n * width).reshape(n, width)
    shares = counts[:, :-1] / np.maximum(1, counts[:, :-1].sum(axis=1))[:, None]

    words = split_words(texts)
    lengths = pc.utf8_length(words.dictionary).to_numpy(zero_copy_only=False)[words.codes]
    owner, total = words.text_of, np.maximum(1, words.counts)
    size = len(words.dictionary) + 1
    uses = np.unique(owner * size + words.codes, return_counts=True)
    distinct = np.bincount(uses[0] // size, minlength=n)
    commonest, longest = np.zeros(n), np.zeros(n)
    np.maximum.at(commonest, uses[0] // size, uses[1])
    np.maximum.at(longest, owner, lengths)

    def share(pattern: str) -> np.ndarray:
        found = pc.match_substring_regex(words.dictionary, pattern).to_numpy(zero_copy_only=False)
        return np.bincount(owner, found[words.codes], n) / total

    codes, line_owner, lines = pieces(pc.split_pattern(texts, "\n"))
    filled = pc.utf8_length(lines).to_numpy(zero_copy_only=False)[codes]
    codes, line_owner, filled = codes[filled > 0], line_owner[filled > 0], filled[filled > 0]
    n_lines = np.bincount(line_owner, minlength=n)
    different = np.bincount(np.unique(line_owner * (len(lines) + 1) + codes) // (len(lines) + 1), minlength=n)
    longest_line = np.zeros(n)
    np.maximum.at(longest_line, line_owner, filled)
    some = np.maximum(1, n_lines)
    rest = [
        np.log1p(words.counts), np.bincount(owner, lengths, n) / total, longest, distinct / total, commonest / total,
        share(r"[#*$%&|<>!?]$"), share(r"^\p{Lu}{2}"), np.log1p(n_lines), np.log1p(words.counts / some),
        1 - different / some - (n_lines == 0), np.log1p(longest_line),
    ]
    return np.column_stack([shares, *rest]).astype(np.float32)


@dataclass
class Trees:
    """Complete trees of ``DEPTH`` levels: node ``i`` has the children ``2 i + 1`` and
    ``2 i + 2``, and a row goes to the second if its statistic is above the cut."""

    start: float
    statistic: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        z, every = np.full(len(rows), self.start), np.arange(len(rows))
        for statistic, cut, value in zip(self.statistic, self.cut, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, statistic[node]] > cut[node])
            z += value[node - len(cut)]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(rows: np.ndarray, good: np.ndarray, trees: int = TREES) -> Trees:
    """Boost ``trees`` trees on the logistic loss. Without rows every text scores 0.5."""
    inner = 2**DEPTH - 1
    model = Trees(0.0, np.zeros((0, inner), np.int64), np.zeros((0, inner), np.float32), np.zeros((0, inner + 1)))
    if not len(rows):
        return model
    model.start = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
    cuts = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0, method="lower").T
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)])
    z, grown = np.full(len(rows), model.start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-z))
        slope, bend = good - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        statistic, cut, last = np.zeros(inner, np.int64), np.full(inner, np.inf, np.float32), np.full(inner, BINS)
        for level in range(DEPTH):
            first, wide = 2**level - 1, 2**level
            best = np.full(wide, 1e-6)
            for number, bins in enumerate(binned):
                cell = (node - first) * BINS + bins
                sums = [np.bincount(cell, w, wide * BINS).reshape(wide, BINS).cumsum(axis=1) for w in (slope, bend, None)]
                (g, h, n), (g_all, h_all, n_all) = sums, (s[:, -1:] for s in sums)
                gain = g**2 / (h + SMOOTHING) + (g_all - g) ** 2 / (h_all - h + SMOOTHING) - g_all**2 / (h_all + SMOOTHING)
                gain = np.where((n >= MIN_ROWS) & (n_all - n >= MIN_ROWS), gain, 0)[:, :-1]
                at = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(wide), at] > best)
                best[better] = gain[better, at[better]]
                statistic[first + better], last[first + better], cut[first + better] = number, at[better], cuts[number][at[better]]
            node = 2 * node + 1 + (binned[statistic[node], np.arange(len(rows))] > last[node])
        leaf = node - inner
        value = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + SMOOTHING)
        z += value[leaf]
        grown.append((statistic, cut, value))
    model.statistic, model.cut, model.value = (np.stack(part) for part in zip(*grown))
    return model


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> Trees:
    """Fit on at most ``max_documents`` labelled documents of ``docs(doc_id, text)``,
    picked by a hash of their IDs. Only their statistics reach the driver, 100 bytes
    each. Rows with a NULL label are not used."""
    labelled = labels.where("quality IS NOT NULL").select("doc_id", "quality")
    sample = F.broadcast(labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))

    @F.arrow_udf("array<float>")
    def measured(texts: pa.Array) -> pa.Array:
        return by_slices(lambda part: pa.array(list(statistics(part)), pa.list_(pa.float32())), texts)

    rows = docs.select("doc_id", "text").join(sample, "doc_id").select(measured("text").alias("row"), "quality").toPandas()
    table = np.stack(rows["row"]) if len(rows) else np.empty((0, len(STATISTICS)), np.float32)
    return fit(table, rows["quality"].to_numpy(np.float64))


def with_quality(docs: DataFrame, model: Trees, text: str = "text", column: str = "quality") -> DataFrame:
    """``docs`` with the chance that each text is good, from 0 to 1. A NULL text scores
    as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return by_slices(lambda part: pa.array(shared.value.scores(statistics(part))), texts)

    return docs.withColumn(column, score(docs[text]))
