"""Conflicting-key resolution on a small hand-made table."""

from pyspark.sql import functions as F

from audiencekit.operators.dedup import conflicting_keys, distinct_pairs, first_value_per_key, key_audit, \
    latest_per_key
from audiencekit.plans.utilities import resolve_conflicts

# ZIPs and utility names are made up for the test
ROWS = [("00001", "B"), ("00001", "A"), ("00001", "A"), ("00002", "C"), ("00002", "C"), ("00003", "D"),
        ("00003", None), ("00004", "F"), ("00004", "E"), ("00004", None), (None, "G"), (None, "H")]


def _set(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_resolution_steps(spark):
    df = spark.createDataFrame(ROWS, "zip string, tdu string")
    pairs = distinct_pairs(df, "zip", "tdu")
    assert tuple(key_audit(pairs, "zip").first()) == (4, 10)
    conflicts = conflicting_keys(pairs, "zip", "tdu")
    assert _set(conflicts, ["zip", "tdu"]) == sorted(
        [("00001", "A"), ("00001", "B"), ("00004", "E"), ("00004", "F"), ("00004", None)], key=repr)
    resolved = resolve_conflicts(pairs, "zip", "tdu")
    assert _set(resolved, ["zip", "tdu", "rid"]) == [("00001", "A", 1), ("00004", "E", 1)]
    assert tuple(key_audit(resolved, "zip").first()) == (2, 2)
    first = first_value_per_key(df, "zip", "tdu")
    assert _set(first, ["zip", "tdu"]) == sorted(
        [("00001", "A"), ("00002", "C"), ("00003", "D"), ("00004", "E"), (None, "G")], key=repr)


def test_case_is_compared_exactly(spark):
    df = spark.createDataFrame([("1", "MESA POWER CO"), ("1", "Mesa Power Co")], "zip string, tdu string")
    assert resolve_conflicts(distinct_pairs(df, "zip", "tdu"), "zip", "tdu").first().tdu == "MESA POWER CO"


def test_latest_per_key_keeps_a_null_newest_value(spark):
    df = spark.createDataFrame([(1, 0.5, 10), (1, None, 20), (1, None, 20), (2, 0.1, 5)],
                               "hh_key long, score double, scored_at_ms long")
    got = _set(latest_per_key(df, ["hh_key"], "scored_at_ms"), ["hh_key", "score", "scored_at_ms"])
    assert got == sorted([(1, None, 20), (2, 0.1, 5)], key=repr)
    assert latest_per_key(df, ["hh_key"], "scored_at_ms").where(F.col("hh_key") == 1).count() == 1
