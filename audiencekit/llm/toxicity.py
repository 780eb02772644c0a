"""Toxicity by multiple-instance learning.

Labels exist for whole documents only, while a few sentences make a document
toxic. Every sentence gets a probability from its words and word beginnings; a
document is toxic if any sentence is (noisy-or). Fitting the document labels
through that combination teaches the sentence scores, which then locate the
offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.words import by_slices, one_array, split_words

SENTENCE_END = r"[.!?\n]+"
BUCKETS = 1 << 18
BEGINNINGS = (3, 4, 5, 6)
THRESHOLD = 0.7
LIKELY = 0.5
START_BIAS = -8.0
MIN_DOCUMENTS = 3
MIN_PRECISION = 0.85


@dataclass
class Sentences:
    """Words of a batch by sentence: word codes, the sentence of each word, the
    text of each sentence and the sentence's number within it."""

    codes: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    number: np.ndarray
    features: np.ndarray


def read_sentences(texts: pa.Array) -> Sentences:
    """Split texts at sentence ends and keep runs of letters, lower-cased.
    Sentences without letters are left out, but numbered."""
    texts = pc.replace_substring(pc.fill_null(one_array(texts), "").cast(pa.large_string()), "\x01", " ")
    marked = pc.replace_substring_regex(texts, SENTENCE_END, " \x01 ")
    words = split_words(pc.utf8_lower(pc.replace_substring_regex(marked, r"[^\p{L}\x01]+", " ")))
    ends = pc.equal(words.dictionary, "\x01").to_numpy(zero_copy_only=False)
    is_end = ends[words.codes] if len(ends) else np.empty(0, bool)
    owner = words.text_of
    passed = np.cumsum(is_end)
    before = np.concatenate([[0], passed])[words.starts[:-1]]
    number = (passed - before[owner])[~is_end]
    owner = owner[~is_end]
    first = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(number, prepend=-1))
    sentence = np.zeros(len(owner), np.int64)
    sentence[first] = 1
    columns = [words.dictionary, *(pc.utf8_slice_codeunits(words.dictionary, 0, k) for k in BEGINNINGS)]
    hashed = [
        pd.util.hash_array(c.to_numpy(zero_copy_only=False), hash_key=f"{i:016d}", categorize=False) if len(c) else np.empty(0, np.uint64)
        for i, c in enumerate(columns)
    ]
    features = (np.stack(hashed, axis=1) % np.uint64(BUCKETS)).astype(np.int64)
    return Sentences(words.codes[~is_end], np.cumsum(sentence) - 1, owner[first], number[first], features)


@dataclass
class ToxicityModel:
    """Weights of hashed word features and the score every sentence starts from."""

    weights: np.ndarray
    bias: float

    def sentence_scores(self, s: Sentences) -> np.ndarray:
        word = self.weights[s.features].sum(axis=1)
        z = np.bincount(s.sentence, weights=word[s.codes], minlength=len(s.text)) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def text_scores(self, s: Sentences, n: int) -> np.ndarray:
        """Noisy-or of the sentences that are ``LIKELY`` toxic, or the worst
        sentence's score if that is higher. Faint suspicions do not add up, so a
        clean text stays clean at any length. A text without words scores as one
        sentence without words."""
        each = np.minimum(self.sentence_scores(s), 1 - 1e-12)
        worst = np.full(n, 1 / (1 + np.exp(-self.bias)))
        np.maximum.at(worst, s.text, each)
        clean = np.bincount(s.text, weights=np.log1p(-np.where(each >= LIKELY, each, 0)), minlength=n)
        return np.maximum(worst, -np.expm1(clean))


def telling_features(s: Sentences, toxic: np.ndarray) -> np.ndarray:
    """Features found in ``MIN_DOCUMENTS`` toxic documents or more, and far
    likelier there than in clean ones. All others stay at weight 0."""
    words = len(s.features)
    found = np.unique(s.text[s.sentence].astype(np.int64) * words + s.codes)
    text, word = found // words, found % words

    def documents(label: int) -> np.ndarray:
        rows = toxic[text] == label
        count = np.zeros(BUCKETS, np.int64)
        for feature in s.features.T:  # one at a time, to bound the driver's memory
            count += np.bincount(np.unique(text[rows] * BUCKETS + feature[word[rows]]) % BUCKETS, minlength=BUCKETS)
        return count

    bad, good = documents(1), documents(0)
    bad_rate, good_rate = bad / max(1, (toxic == 1).sum()), (good + 1) / max(1, (toxic == 0).sum())
    return (bad >= MIN_DOCUMENTS) & (bad_rate > MIN_PRECISION * (bad_rate + good_rate))


def fit(texts: pa.Array, toxic: np.ndarray, turns: int = 100, rate: float = 0.2, penalty: float = 1e-4) -> ToxicityModel:
    """Fit document labels by gradient steps (Adam) on the noisy-or likelihood.

    Weights stay at 0 or above: a harmless word does not excuse an insult."""
    s, n = read_sentences(texts), len(toxic)
    telling = telling_features(s, toxic)
    used = telling[s.features].any(axis=1)[s.codes]
    words, code = np.unique(s.codes[used], return_inverse=True)
    sentence, features = s.sentence[used], s.features[words]
    width = features.shape[1]
    params = np.append(np.zeros(BUCKETS), START_BIAS)
    first, second = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for turn in range(1, turns + 1):
        by_word = params[features].sum(axis=1)
        z = np.bincount(sentence, weights=by_word[code], minlength=len(s.text)) + params[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.bincount(s.text, weights=np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=n)
        document = np.clip(-np.expm1(clean), 1e-9, 1 - 1e-9)
        slope = p * np.where(toxic == 1, -(1 - document) / document, 1.0)[s.text] / n
        by_word = np.bincount(code, weights=slope[sentence], minlength=len(words))
        gradient = np.bincount(features.ravel(), weights=np.repeat(by_word, width), minlength=BUCKETS)
        gradient = np.append(np.where(telling, gradient + penalty * params[:-1], 0), slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        params -= rate * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.999**turn)) + 1e-8)
        params[:-1] = np.maximum(params[:-1], 0)
    return ToxicityModel(params[:-1].astype(np.float32), float(params[-1]))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 4000) -> ToxicityModel:
    """Fit on at most ``max_documents`` labelled documents of ``docs(doc_id,
    text)``: up to half of them toxic, each half picked by a hash of its ID.
    Rows with a NULL label are not used; without any label every text scores low."""
    picked = [
        labels.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents // 2)
        for value in (1, 0)
    ]
    sample = F.broadcast(picked[0].union(picked[1]))  # at most max_documents IDs
    rows = docs.select("doc_id", "text").join(sample, "doc_id")

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        toxic = np.concatenate([b["toxic"].to_numpy() for b in batches]) if batches else np.zeros(0)
        if (toxic == 1).any():
            model = fit(pa.concat_arrays([b["text"] for b in batches]), toxic)
            yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    # one task fits the bounded sample, and only the weights reach the driver
    whole = rows.select("doc_id", "text", "toxic").repartition(1).sortWithinPartitions("doc_id")
    found = whole.mapInArrow(fit_sample, "weights binary, bias double").collect()
    if not found:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), START_BIAS)
    return ToxicityModel(np.frombuffer(found[0].weights, np.float32), found[0].bias)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", column: str = "toxicity") -> DataFrame:
    """``docs`` with a struct column: ``score`` of the text, and ``sentence`` and
    ``sentence_score`` of its worst sentence (its place among the parts between
    sentence ends; NULL for a text without words). A NULL text scores as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, sentence int, sentence_score double")
    def score(texts: pa.Array) -> pa.Array:
        return by_slices(score_slice, texts)

    def score_slice(texts: pa.Array) -> pa.Array:
        s, n = read_sentences(texts), len(texts)
        each = shared.value.sentence_scores(s)
        order = np.lexsort((-s.number, each, s.text))
        last = order[np.flatnonzero(np.diff(s.text[order], append=n))]
        number, worst = np.zeros(n, np.int32), np.zeros(n)
        number[s.text[last]], worst[s.text[last]] = s.number[last], each[last]
        empty = np.bincount(s.text, minlength=n) == 0
        return pa.StructArray.from_arrays(
            [pa.array(shared.value.text_scores(s, n)), pa.array(number, mask=empty), pa.array(worst, mask=empty)],
            ["score", "sentence", "sentence_score"],
        )

    return docs.withColumn(column, score(docs[text]))


def offending_sentences(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, score, sentence)``: the worst sentence of every toxic document."""
    found = with_toxicity(docs.select("doc_id", "text"), model).where(F.col("toxicity.score") >= threshold)
    parts = F.split("text", SENTENCE_END)
    return found.select("doc_id", "toxicity.score", F.trim(F.get(parts, F.col("toxicity.sentence"))).alias("sentence"))


def keep_clean(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, columns unchanged."""
    judged = with_toxicity(docs, train(docs, labels), column="_toxicity")
    return judged.where(F.col("_toxicity.score") < threshold).drop("_toxicity")
