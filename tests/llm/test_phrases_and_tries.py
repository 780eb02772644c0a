"""Phrases, quality trees and conversation tries on small invented rows, against brute
force or held-out labels."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa

from audiencekit.llm import collocations, conversation_trie, quality_trees


def best_phrases(rows, top, min_count):
    uses, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").lower()):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for width in (1, 2, 3):
                uses[lang].update(tuple(words[i : i + width]) for i in range(len(words) - width + 1))
    found = []
    for lang, count in uses.items():
        kept = []
        for phrase, a in count.items():
            longer = [p for p in count if len(p) > len(phrase) and phrase in (p[:2], p[1:]) and count[p] >= min_count]
            if len(phrase) == 1 or a < min_count or any(100 * count[p] >= 50 * a for p in longer):
                continue
            cuts = [(1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


def test_phrases_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PARTITION_PHRASES", 2000)  # several summaries
    rng = random.Random(5)
    word = lambda: rng.choice(["The", "ö", "a\x01b", "c|", *(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(4))])
    texts = ["".join(word() + rng.choice([" ", " ", "\t ", " ", ", ", "\n"]) for _ in range(rng.randrange(60))) for _ in range(400)]
    rows = [(rng.choice(["en", "en", "de", None]), t) for t in [*texts, None, "", " .. ", texts[0], "to be " * 5000]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string")
    found = collocations.collocations(docs, top=40, min_count=4)
    assert sorted(map(tuple, found.collect())) == best_phrases(rows, 40, 4)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_summary_keeps_every_frequent_phrase():
    rng = np.random.default_rng(3)
    stream = np.concatenate([rng.integers(100, 10**9, 40_000), np.repeat(np.arange(50), 10)])
    rng.shuffle(stream)
    summary = collocations.Summary(len(stream) // 10 + 1)
    for part in np.array_split(stream, 60):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
        assert len(summary.hashes) <= summary.capacity
    assert 0 < summary.taken < 10
    assert set(range(50)) <= set(summary.reaching(10).tolist())


def test_trees_tell_junk_from_text(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeionrst") for _ in range(rng.randrange(2, 9)))
    good = [" ".join(word() for _ in range(rng.randrange(5, 80))) + "." for _ in range(300)]
    junk = [" ".join(word() + rng.choice(["$$$", "***", " |"]) for _ in range(rng.randrange(5, 80))) for _ in range(100)]
    texts = [None, "", *good, *junk]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, quality double")
    labels = [(i, int(i < 302) if i > 1 else None, "x") for i in range(len(texts)) if i % 3]
    model = quality_trees.train(docs, spark.createDataFrame(labels, "doc_id long, quality int, text string"))
    scores = {r.doc_id: r.score for r in quality_trees.with_quality(docs, model, column="score").collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values()) and scores[0] == scores[1]
    assert all((scores[i] >= quality_trees.THRESHOLD) == (i < 302) for i in range(3, len(texts), 3))  # held out
    untaught = quality_trees.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert set(untaught.scores(quality_trees.statistics(pa.array(["a", None])))) == {0.5}


def trie(turns, ids):
    paths = {c: [(r, t) for _, r, t in sorted(turns[c])] for c in ids}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in sorted(ids):
        path = tuple(paths[c])
        ends[path].append(c)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    rows = []
    for node, found in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        digest = sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        leaves = sum(not children[n] for n in below)
        above = members[node[:-1]][0] if node else None
        rows.append((found[0], len(node), above, len(found), len(children[node]), leaves, saved, digest))
    return sorted(rows, key=str)


def test_trie_equals_brute_force_in_any_number_of_shards(spark):
    rng = random.Random(8)
    turns, rows = defaultdict(list), []
    for c in range(150):  # made-up turns; many conversations begin alike
        for t in range(rng.choice([1, 2, 3, 3, 4, 40 if c == 7 else 5])):
            turn = (t or None, rng.choice(["user", None]) if t else "user", rng.choice(["a", "b", "é", None]) if t % 3 else "hello")
            for _ in range(1 + (c % 50 == 0)):
                rows.append((c, *turn, "x"))
                turns[c].append((-1 if turn[0] is None else turn[0], turn[1] or "", turn[2] or ""))
    conversations = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string")
    ids = spark.createDataFrame([(c,) for c in [*range(150), 900, 901]], "conv_id long")
    expected = trie(turns, [*range(150), 900, 901])
    for size in (1 << 18, 60, 7):
        found = conversation_trie.prefix_trie(conversations, ids, shard_turns=size)
        assert sorted(map(tuple, found.collect()), key=str) == expected
    assert sorted(map(tuple, conversation_trie.prefix_trie(conversations).collect()), key=str) == trie(turns, range(150))
    assert conversation_trie.prefix_trie(conversations.limit(0)).count() == 0


def test_a_slice_of_a_batch_reads_as_the_whole():
    texts = [f"Ö{i} É. Ünten, zu" for i in range(50)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array(["de"] * 50)], ["text", "lang"])
    tokens = collocations.read_tokens(batch.slice(20, 5))
    assert tokens.dictionary.take(pa.array(tokens.codes)).to_pylist()[:3] == ["Ö20", "É", "Ünten"]
