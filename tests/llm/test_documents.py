"""Document operators on small invented texts, with nulls, empty and repeated
rows, against brute force or an exact round trip."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from audiencekit.llm import fingerprints, mixing, packing, quality_rules, token_records, toxicity
from audiencekit.llm.membership import with_ids
from audiencekit.llm.near_duplicates import near_duplicates
from audiencekit.llm.tokens import WordEncoder, default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, id string"


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def documents(spark, texts, first=1):
    """Rows with a column whose name clashes with a working name of the operators."""
    rows = [(first + i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def components(texts, percent=85):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) + 1 for i in range(len(texts))]


def test_near_duplicates_match_brute_force_with_a_crowded_group(spark):
    rng = random.Random(1)
    base, texts = words(rng, 150), [None, "", " \n", "one two", "One TWO"]
    for i in range(90):  # variants with one to five changed words: some linked only through others
        variant = list(base)
        for _ in range(1 + i % 5):
            variant[rng.randrange(150)] = f"new{rng.random()}"
        texts.append(" ".join(variant))
    passage = words(rng, 60)
    texts += [" ".join(words(rng, 90) + passage) for _ in range(40)]
    texts += [" ".join(base)] * 3 + [" ".join(words(rng, 3000))] * 2
    found = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [found[i + 1].component_id for i in range(len(texts))] == components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_texts_with_words_added_are_near_duplicates_at_every_length(spark):
    rng, texts = random.Random(5), []
    for i in range(400):
        longer = words(rng, 48 + i % 31)
        texts += [" ".join(longer), " ".join(longer[: 4 + -(-85 * (len(longer) - 4) // 100)])]
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert [found[i + 1] for i in range(len(texts))] == components(texts)


def test_near_duplicates_at_80_percent_include_the_shortest_texts(spark):
    rng, texts = random.Random(6), []
    for i in range(200):
        longer = words(rng, 7 + i % 40)
        cut = -(-80 * (len(longer) - 4) // 100)
        texts += [" ".join(longer), " ".join(longer[: 4 + cut]), " ".join(longer[-3 - cut :])]
    popular = words(rng, 8)  # a crowded list of texts that add one word to the same eight
    texts += [" ".join([*popular, f"new{i}"]) for i in range(50)] + [" ".join(popular)]
    docs = documents(spark, texts)
    for percent in (80, 83):
        found = {r.doc_id: r.component_id for r in near_duplicates(docs, percent=percent).collect()}
        assert [found[i + 1] for i in range(len(texts))] == components(texts, percent)


def test_rows_with_ids_equal_a_plain_join(spark):
    rows = spark.range(-3000, 3000).select("id", F.col("id").cast("string").alias("line"))
    rows = rows.union(rows.where("id < 0")).union(spark.sql("SELECT CAST(NULL AS LONG), 'none'"))
    ids = spark.range(-2999, 2999, 7).union(spark.sql("SELECT CAST(NULL AS LONG)"))
    found = with_ids(rows, ids)
    assert found.columns == rows.columns
    assert sorted(found.collect()) == sorted(rows.join(ids, "id", "left_semi").collect())
    assert with_ids(rows, ids.limit(0)).count() == 0


def test_near_duplicates_of_nothing_null_and_repeated_ids(spark):
    assert near_duplicates(documents(spark, []).limit(0)).count() == 0
    text = " ".join(f"a{i}" for i in range(30))
    rows = [(None, text), (2, text), (2, "other words"), (3, text), (4, "other words")]
    found = sorted(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect(), key=str)
    assert Counter((r.doc_id, r.component_id, r.kept) for r in found) == Counter(
        {(None, None, True): 1, (2, 2, True): 2, (3, 2, False): 1, (4, 2, False): 1}
    )


def test_quality_counts_and_a_safe_cutoff():
    good, bad = [0] * 101, [0] * 101
    good[2], good[60], bad[40] = 995, 5, 50
    assert quality_rules.choose_cutoff(good, bad, 0.02, 0.01) == 40
    assert quality_rules.choose_cutoff([0, 20], [0, 5], 0.02, 0.01) is None  # too few labels to be sure
    assert quality_rules.binomial_tail(0, 100, 0.02) == pytest.approx(0.98**100)


def test_quality_report_and_filter(spark):
    fine = " ".join(f"word{i}" for i in range(40))
    docs = documents(spark, [None, "", fine, "a b\na b\nc", fine + " # $", "la " * 60, fine])
    labels = spark.createDataFrame([(3, 1, 0), (99, None, 0)], "doc_id long, quality int, toxic int")
    report = {r.doc_id: r for r in quality_rules.quality_report(docs, labels).collect()}
    assert [report[i].kept for i in range(1, 8)] == [False, False, True, False, True, False, True]
    assert (report[4].n_words, report[4].n_dup_lines, report[5].n_symbols, report[6].n_repeat_words) == (5, 1, 2, 60)
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 5, 7]


def test_toxicity_learns_from_document_labels_and_finds_the_sentence(spark):
    rng = random.Random(2)
    texts, toxic = [], []
    for i in range(240):
        sentences = [" ".join(words(rng, 8)) for _ in range(6)]
        sentences = ["".join(c if not c.isdigit() else "abcdefghij"[int(c)] for c in s) for s in sentences]
        if i % 4 == 0:
            sentences[3] += " zounds" if i % 8 else " knave"  # stand-ins for insults, made up for the test
        texts.append(". ".join(sentences))
        toxic.append(int(i % 4 == 0))
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i + 1, t) for i, t in enumerate(toxic[:160])], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, model).collect()}
    held_out = [(scores[i + 1].score >= 0.7) == bool(toxic[i]) for i in range(160, 240)]
    assert np.mean(held_out) > 0.95 and scores[241].score == scores[242].score < 0.1
    found = toxicity.offending_sentences(docs, model).collect()
    assert found and all("zounds" in r.sentence or "knave" in r.sentence for r in found)
    assert toxicity.keep_clean(docs, labels).columns == docs.columns


def test_a_clean_text_of_any_length_is_not_toxic():
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    sentences = [" ".join(rng.choices(vocabulary, k=8)) for _ in range(100_000)]
    texts = [". ".join(sentences[6 * i : 6 * i + 6]) + " zounds" * (i % 4 == 0) for i in range(400)]  # a stand-in for an insult, made up for the test
    model = toxicity.fit(pa.array(texts), np.array([int(i % 4 == 0) for i in range(400)]))
    clean = ". ".join(sentences)
    scores = model.text_scores(toxicity.read_sentences(pa.array([clean, clean + " zounds"])), 2)
    assert scores[0] < toxicity.THRESHOLD <= scores[1]


def test_packing_places_every_token_once_and_fills_sequences(spark):
    rng = random.Random(3)
    docs = documents(spark, [None, "", *(" ".join(words(rng, rng.randrange(1, 900))) for _ in range(60)), "same", "same"])
    rows = packing.packed(docs, capacity=512).toPandas().sort_values(["sequence_id", "offset"])
    assert ((rows.length.groupby(rows.sequence_id).cumsum() - rows.length) == rows.offset).all()
    used = rows.groupby("sequence_id").length.sum()
    assert used.max() <= 512 and len(used) <= 1.02 * rows.length.sum() / 512  # no packing beats the mean
    ordered = rows.sort_values(["doc_id", "piece"])
    assert (ordered.start == ordered.piece * 512).all() and set(rows.doc_id) == set(range(1, 65))


def test_exchanges_need_fewer_bins_than_best_fit():
    rng = np.random.default_rng(6)
    saved = []
    for low, high, n in [(300, 1100, 300), (500, 900, 300), (1, 2048, 300), (2000, 2048, 20), (5, 6, 1)]:
        lengths = rng.integers(low, high, n)
        first = packing.best_fit(lengths, 2048)
        found = packing.exchange(first, lengths, 2048)
        assert sorted(sum(found, [])) == list(range(n)) and all(lengths[b].sum() <= 2048 for b in found)
        saved.append(len(first) - len(found))
    assert saved[0] > 0 and saved[1] > 3 and min(saved) >= 0
    assert len(packing.exchange([[0, 1], [2, 3], [4], [5]], np.array([6, 3, 5, 4, 1, 1]), 10)) == 2


def test_token_records_round_trip_in_id_order(spark, scratch):
    from tokenizers import Tokenizer

    texts = ["b A's  c", None, "", "Ünï\ncode 12 <|endoftext|> x", "long " * 5000]
    docs = documents(spark, texts, first=10).orderBy(F.desc("doc_id"))
    index = token_records.write_records(docs, scratch, partitions=3)
    got = {r.doc_id: r for r in token_records.read_records(index.orderBy(F.rand(1)), scratch).collect()}
    tokenizer, start = Tokenizer.from_file(default_tokenizer()), 0
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[10 + i].start, got[10 + i].ids) == (start, expected)
        start += len(expected)
    for r in token_records.checksums(index, scratch).collect():
        ids = got[r.doc_id].ids
        assert (r.start, r.n_tokens) == (got[r.doc_id].start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
    with pytest.raises(ValueError):
        token_records.unframe(memoryview(token_records.frame(b"payload")[:-1] + b"?"))


def test_mixing_meets_target_weights(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.lit("text of a document").alias("text"),
        F.when(F.col("id") % 10 > 0, "big").when(F.col("id") % 20 == 0, "small").alias("source"),
    )
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 0.0)], "source string, weight double")
    mix = mixing.mixed(docs, weights)
    counts = {r["source"]: r["count"] for r in mix.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"} and counts["small"] == pytest.approx(3000, rel=0.1)
    assert counts["big"] == pytest.approx(3000, rel=0.1)
    assert mixing.mixed(docs, weights).count() == mix.count()
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_fingerprint_likeness_is_weighted_jaccard_without_bias(spark):
    rng = random.Random(4)
    texts, true = [], []
    for i in range(1500):
        common = [f"{i}_{rng.randrange(9)}" for _ in range(rng.randrange(1, 30))]
        a, b = (common + [f"{i}_{rng.randrange(20)}" for _ in range(rng.randrange(12))] for _ in range(2))
        if i % 3 == 0:
            a, b = [f"x{i}", *[f"y{i}"] * 4], [f"y{i}"] * 4
        texts += [" ".join(a), " ".join(b)]
        x, y = Counter(a), Counter(b)
        true.append(sum((x & y).values()) / sum((x | y).values()))
    docs = documents(spark, texts, first=0).withColumnsRenamed({"doc_id": "term", "id": "word"})
    found = fingerprints.fingerprints(docs, ["term", "word"])
    sides = [found.where(F.col("term") % 2 == k).select(F.floor(F.col("term") / 2).alias("pair"), F.col("fingerprint").alias(n)) for k, n in ((0, "a"), (1, "b"))]
    near = {r.pair: r.near for r in sides[0].join(sides[1], "pair").select("pair", fingerprints.likeness("a", "b").alias("near")).collect()}
    error = np.array([near[i] for i in range(len(true))]) - true
    assert abs(error.mean()) < 0.01 and abs(error[::3].mean()) < 0.015
    assert error.std() < 1.1 * np.sqrt(0.25 / fingerprints.SAMPLES)


def test_equal_and_empty_texts_have_equal_fingerprints(spark):
    texts = ["a B  b", "b a\tB", None, " ", "a b"]
    found = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(documents(spark, texts), ["doc_id"]).collect()}
    assert found[1] == found[2] != found[5] and found[3] == found[4] == ""


def test_encoder_equals_the_tokenizer_on_every_kind_of_word():
    texts = [  # made up for the test
        "It's the END, the End. The end... and don't 're 'S l'été, L'ÉTÉ;",
        "<|endoftext|> <|ENDOFTEXT|>, x<|endoftext|>, a_b_. http://a.b/c?d=e. 12,5 1. ab12.",
        "½. Ⅳ. é. a≮ क़ क़. ΟΔΟΣ. İstanbul, ﬁ. 漢字, 힣. 𝒜, x\x01, \x85y.",
        "",
        None,
    ]
    words = WordEncoder(default_tokenizer())
    for _ in range(2):  # the second time from memory
        ids, starts = words.encode(pa.array(texts))
        found = [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])]
        assert found == [words.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_all_quality_shares_together_reject_few_good_documents(spark):
    rng = np.random.default_rng(9)
    shares = quality_rules.SHARES
    columns = sorted({c for pair in shares.values() for c in pair})
    whole = {pair[1] for pair in shares.values()}

    def rows(n, first):
        found = []
        for i in range(n):
            row = {c: 1000.0 if c in whole else float(rng.integers(0, 300)) for c in columns}
            for part, _ in shares.values():  # a twentieth of each share is high, on its own, in good and bad alike
                if part not in whole and rng.random() < (0.05 if first else 0.6):
                    row[part] = float(rng.integers(300, 1000))
            found.append(("en", int(first), *(row[c] for c in columns)))
        return found

    schema = "lang string, quality int, " + ", ".join(f"{c} double" for c in columns)
    cutoffs = quality_rules.calibrate(spark.createDataFrame(rows(12_000, True) + rows(3000, False), schema))
    good = spark.createDataFrame(rows(20_000, True), schema)
    assert cutoffs and good.where(quality_rules.rejected(cutoffs)).count() <= 0.02 * 20_000
