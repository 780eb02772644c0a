"""Quality rules whose thresholds come with a guarantee.

Each text gets a few shares in [0, 1] that are high in junk: symbols, repeated
passages, repeated lines, shouted words, stuttered words. Labelled documents then
choose, for every stratum (by default the language) and share, the cutoff from
which a document is rejected. A cutoff is only eligible while an exact binomial
test on the good labelled documents shows that it rejects fewer than
``max_false_rejection`` of them. Cutoffs are tested from the most lenient
downwards until the first failure, which needs no correction within a share; the
error level is divided by the number of shares and strata (Bonferroni).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.storage import stored
from audiencekit.llm.words import by_slices, hash_windows, mix, one_array, pieces, split_words

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = "[#*$%&|<>]"
STEPS = 100

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper_words", "n_stutters"]
SHARES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeats": ("n_repeat_words", "n_words"),
    "lines": ("n_dup_lines", "n_lines"),
    "upper": ("n_upper_words", "n_words"),
    "stutter": ("n_stutters", "n_words"),
}


def _repeated_words(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, the words covered by a window of words that occurs twice or more in it."""
    n_texts, counts = len(starts) - 1, np.diff(starts)
    windows = hash_windows(codes.astype(np.uint64), WINDOW)
    if not len(windows):
        return np.zeros(n_texts, np.int64)
    owner = np.repeat(np.arange(n_texts), counts)
    inside = np.arange(len(windows)) + WINDOW <= starts[owner[: len(windows)] + 1]
    place = np.flatnonzero(inside)
    keys = mix(windows[place] + owner[place].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, which, uses = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = place[uses[which] > 1]
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, repeated, 1)
    np.add.at(change, repeated + WINDOW, -1)
    covered = np.cumsum(change)[:-1] > 0
    return np.bincount(owner[covered], minlength=n_texts)


def count_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text of a batch."""
    texts = pc.fill_null(one_array(texts), "")
    words = split_words(texts)
    owner, n = words.text_of, len(texts)
    per_word = lambda values: np.bincount(
        owner, weights=values.to_numpy(zero_copy_only=False)[words.codes], minlength=n
    ).astype(np.int64)
    codes, line_owner, lines = pieces(pc.split_pattern(texts.cast(pa.large_string()), "\n"))
    filled = pc.not_equal(pc.ascii_trim_whitespace(lines), "").to_numpy(zero_copy_only=False)[codes]
    line_keys = line_owner[filled] * (len(lines) + 1) + codes[filled]
    n_lines = np.bincount(line_owner[filled], minlength=n)
    distinct = np.bincount(np.unique(line_keys) // (len(lines) + 1), minlength=n)
    same = np.flatnonzero((words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])) + 1
    return {
        "n_words": words.counts,
        "word_chars": per_word(pc.utf8_length(words.dictionary)),
        "n_symbols": per_word(pc.count_substring_regex(words.dictionary, SYMBOLS)),
        "n_dup_lines": n_lines - distinct,
        "n_repeat_words": _repeated_words(words.codes, words.starts),
        "n_lines": n_lines,
        "n_upper_words": per_word(pc.utf8_is_upper(words.dictionary)),
        "n_stutters": np.bincount(owner[same], minlength=n),
    }


def with_counts(docs: DataFrame, text: str = "text", column: str = "signals") -> DataFrame:
    """``docs`` with a struct column of the counts; a NULL text counts as empty."""

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def signals(texts: pa.Array) -> pa.Array:
        return by_slices(count, texts)

    def count(texts: pa.Array) -> pa.Array:
        counts = count_signals(texts)
        return pa.StructArray.from_arrays([pa.array(counts[c].astype(np.int64)) for c in COUNTS], COUNTS)

    return docs.withColumn(column, signals(docs[text]))


def base_failed(prefix: str = "") -> Column:
    """Too short to judge, or mostly repeated passages."""
    n, repeated = F.col(f"{prefix}n_words"), F.col(f"{prefix}n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)


def _step(share: str, prefix: str = "") -> Column:
    part, whole = (F.col(f"{prefix}{c}") for c in SHARES[share])
    return F.floor(F.coalesce(F.least(part / F.greatest(whole, F.lit(1)), F.lit(1.0)), F.lit(0.0)) * STEPS).cast("int")


def binomial_tail(hits: int, trials: int, rate: float) -> float:
    """Chance of at most ``hits`` successes in ``trials`` at ``rate``."""
    if hits >= trials:
        return 1.0
    log = math.lgamma
    terms = [
        log(trials + 1) - log(k + 1) - log(trials - k + 1) + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        for k in range(hits + 1)
    ]
    top = max(terms)
    return min(1.0, math.exp(top) * sum(math.exp(t - top) for t in terms))


def choose_cutoff(good: list[int], bad: list[int], rate: float, level: float) -> int | None:
    """The step from which to reject, given the good and bad labelled documents
    at each step; ``None`` if no step is shown to be safe."""
    trials, lost, caught, best = sum(good), 0, 0, (0, None)
    for step in range(len(good) - 1, 0, -1):
        lost, caught = lost + good[step], caught + bad[step]
        if binomial_tail(lost, trials, rate) > level:
            break
        best = max(best, (caught - 5 * lost, step), key=lambda x: x[0])
    return best[1]


def calibrate(
    labelled: DataFrame, stratum: str = "lang", label: str = "quality", max_false_rejection: float = 0.02, level: float = 0.05
) -> dict[str, dict[str, int]]:
    """Cutoffs by share and stratum from ``labelled`` documents with their counts.

    A document goes if any of its shares reaches the cutoff, so each share may reject only its part of
    ``max_false_rejection``; then all together keep within it. With chance ``1 - level`` that holds for every stratum.
    Every labelled row counts; rows with a NULL label do not. Only a histogram
    (strata x shares x 101 steps) reaches the driver.
    """
    steps = F.explode(F.array(*[F.struct(F.lit(s).alias("share"), _step(s).alias("step")) for s in SHARES])).alias("s")
    rows = labelled.where(F.col(label).isNotNull()).select(F.coalesce(stratum, F.lit("")).alias("stratum"), label, steps)
    found = rows.groupBy("stratum", "s.share", "s.step", label).count().collect()
    tables: dict[tuple[str, str], tuple[list[int], list[int]]] = {}
    for name, share, step, quality, count in found:
        good, bad = tables.setdefault((share, name), ([0] * (STEPS + 1), [0] * (STEPS + 1)))
        (good if quality else bad)[step] += count
    cutoffs: dict[str, dict[str, int]] = {}
    for (share, name), (good, bad) in tables.items():
        cutoff = choose_cutoff(good, bad, max_false_rejection / len(SHARES), level / len(tables))
        if cutoff is not None:
            cutoffs.setdefault(share, {})[name] = cutoff
    return cutoffs


def rejected(cutoffs: dict[str, dict[str, int]], stratum: str = "lang", prefix: str = "") -> Column:
    """Whether any share reaches its stratum's cutoff."""
    verdict = F.lit(False)
    for share, by_stratum in cutoffs.items():
        table = F.create_map(*[F.lit(x) for pair in by_stratum.items() for x in pair])
        cutoff = F.try_element_at(table, F.coalesce(stratum, F.lit("")))
        verdict = verdict | F.coalesce(_step(share, prefix) >= cutoff, F.lit(False))
    return verdict


def measured(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[str, dict[str, int]]]:
    """Stored counts of every document, without texts, and the calibrated cutoffs."""
    counts = stored(with_counts(docs.select("doc_id", "lang", "text")).select("doc_id", "lang", "signals.*"), "signals")
    return counts, calibrate(counts.join(labels.select("doc_id", "quality"), "doc_id"))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of every document of ``docs(doc_id, text, lang)``.

    A NULL or empty text has no words and fails the base rules; documents of a
    language with too few labels are judged by the base rules alone; repeated
    rows are judged each.
    """
    counts, cutoffs = measured(docs, labels)
    failed = base_failed()
    return counts.select(
        "doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & ~rejected(cutoffs)).alias("kept"), *COUNTS[5:]
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    _, cutoffs = measured(docs, labels)
    judged = with_counts(docs, column="_signals")
    passed = ~base_failed("_signals.") & ~rejected(cutoffs, prefix="_signals.")
    return judged.where(passed).drop("_signals")
