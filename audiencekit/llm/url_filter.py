"""URL filter: host and path rules first, a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekit.llm.labelled_urls import labelled_urls
from audiencekit.llm.words import hash_windows

BUCKETS = 1 << 16
SIZES = (3, 4, 5)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)://[^/?#]*([^?#]*)", 1), F.lit(""))


def grams(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Owner and bucket of every character n-gram. Host and path grams differ."""
    owners, buckets = [], []
    for part, texts in enumerate((hosts, paths)):
        framed = [f"^{t}$".encode() for t in texts.to_pylist()]
        ends = np.cumsum([len(t) for t in framed])
        letters = np.frombuffer(b"".join(framed), np.uint8).astype(np.uint64)
        owner = np.repeat(np.arange(len(framed)), [len(t) for t in framed])
        for size in SIZES:
            hashed = hash_windows(letters + np.uint64(1000 * (part + 1) + size), size)
            inside = np.arange(len(hashed)) + size <= ends[owner[: len(hashed)]] if len(hashed) else np.empty(0, bool)
            owners.append(owner[: len(hashed)][inside])
            buckets.append((hashed[inside] % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(owners), np.concatenate(buckets)


@dataclass
class UrlModel:
    weights: np.ndarray
    bias: float

    def scores(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        owner, bucket = grams(hosts, paths)
        z = np.bincount(owner, weights=self.weights[bucket], minlength=len(hosts)) + self.bias
        return 1 / (1 + np.exp(-z))


def split_url(url: str) -> tuple[str, str]:
    rest = url.partition("://")[2].split("?")[0].split("#")[0]
    host, slash, path = rest.partition("/")
    return host.lower(), slash + path


def train(examples: list[tuple[str, int]] | None = None, turns: int = 300, rate: float = 0.05, penalty: float = 1e-3) -> UrlModel:
    """Fit ``(url, blocked)`` examples by gradient descent."""
    examples = examples or labelled_urls()
    parts = [split_url(u) for u, _ in examples]
    owner, bucket = grams(pa.array([h for h, _ in parts]), pa.array([p for _, p in parts]))
    blocked = np.array([b for _, b in examples], float)
    weights, bias = np.zeros(BUCKETS), 0.0
    for _ in range(turns):
        z = np.bincount(owner, weights=weights[bucket], minlength=len(blocked)) + bias
        slope = 1 / (1 + np.exp(-z)) - blocked
        weights -= rate * (np.bincount(bucket, weights=slope[owner], minlength=BUCKETS) / len(blocked) * 10 + penalty * weights)
        bias -= rate * slope.mean()
    return UrlModel(weights.astype(np.float32), float(bias))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits: its host or a subdomain, and a
    path beginning with the rule's. NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judged(urls: DataFrame, rules: dict[str, str], model: UrlModel | None = None, url: str = "url", threshold: float = 0.7) -> DataFrame:
    """``urls`` with ``host, path, rule, blocked_score, verdict``. ``rules`` maps
    ``host/path`` to ``block`` or ``allow``. A NULL URL, or one without ``://``, has
    empty parts and is judged by the model like any other. The threshold is above
    one half because a page wrongly kept out is lost, while one let in can still be
    dropped for its text."""
    fitted = model or train()

    @F.arrow_udf("double")
    def score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(fitted.scores(pc.fill_null(hosts, ""), pc.fill_null(paths, "")))

    parts = urls.withColumns({"host": url_host(urls[url]), "path": url_path(urls[url])})
    parts = parts.withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules), "blocked_score": score("host", "path")})
    verdict = F.lit(None).cast("string")
    for rule, outcome in rules.items():
        verdict = F.when(F.col("rule") == rule, outcome).otherwise(verdict)
    learned = F.when(F.col("blocked_score") >= threshold, "block").otherwise("allow")
    return parts.withColumn("verdict", F.coalesce(verdict, learned))
