"""The national model on hand-worked rows: features, logit, score and bands
under the delivered cutoffs (all 1) and the tenths cutoffs."""

import math

import pytest
from pyspark.sql import functions as F

from audiencekit.functions.scoring import NATIONAL_MODEL, TENTHS_CUTOFFS, LogisticModel, score_band

COLS = ["gender1", "invest_insur_investments_all", "mt_active_on_fb", "mt_retired_but_still_working",
        "num_sourc_verify_hh", "distance", "mt_likely_cruiser", "mt_online_magazinenewspaper_subscribers",
        "mt_price_motivated_personal_care_product_users", "mt_monitored_home_security_system_owners",
        "propensity_to_buy_luxury_truck_full_size"]
SCHEMA = ("gender1 long, invest_insur_investments_all string, mt_active_on_fb double, "
          "mt_retired_but_still_working double, num_sourc_verify_hh long, distance double, mt_likely_cruiser double, "
          "mt_online_magazinenewspaper_subscribers double, mt_price_motivated_personal_care_product_users double, "
          "mt_monitored_home_security_system_owners double, propensity_to_buy_luxury_truck_full_size double")

# inputs, then logit, score, band with cutoffs all 1, band with tenths cutoffs
GOLDEN = [
    ((None, None, 0.0, None, None, None, None, None, None, None, None), 3.0, 0.952574127, 10, 1),
    ((2, "N", 0.5, 2.0, 7, 0.5, 9.0, 0.0, 3.0, 0.25, 16.0), 5.5, 0.995929862, 10, 1),
    ((1, "Y", 1.0, 0.0, 0, 0.75, 1.0, 1.0, 0.2, 0.0, -4.0), 3.25, 0.962673113, 10, 1),
    ((None, None, 0.0, None, None, 5.0, None, None, None, None, None), 2.0, 0.880797078, 10, 2),
    ((None, None, 0.0, 3.0, None, None, None, None, None, None, None), 0.0, 0.5, 10, 5),
    ((None, None, 0.0, 99.0, None, None, None, None, None, None, None), -96.0, 0.0, 10, 10),
    ((None, None, 35.0, None, None, None, None, None, None, None, None), 38.0, 1.0, 1, 1),
    ((None, None, 707.0, None, None, None, None, None, None, None, None), 710.0, 1.0, 1, 1),
    ((1, "Y", None, 0.0, 1, 0.5, 1.0, 1.0, 1.0, 1.0, 1.0), None, None, None, None),
]


def test_golden_rows(spark):
    df = spark.createDataFrame([g[0] for g in GOLDEN], SCHEMA)
    tenths = NATIONAL_MODEL.with_cutoffs(TENTHS_CUTOFFS)
    out = df.select(
        NATIONAL_MODEL.logit().alias("z"),
        NATIONAL_MODEL.score().alias("s"),
        NATIONAL_MODEL.band(NATIONAL_MODEL.score()).alias("b"),
        tenths.band(tenths.score()).alias("b10"),
    ).collect()
    for row, (_, z, s, b, b10) in zip(out, GOLDEN):
        if z is None:
            assert row.z is None and row.s is None and row.b is None and row.b10 is None
            continue
        assert row.z == pytest.approx(z)
        assert row.s == pytest.approx(s, abs=1e-9)
        assert not math.isnan(row.s)
        assert (row.b, row.b10) == (b, b10)


def test_fill_values_are_not_capped(spark):
    df = spark.createDataFrame([(None, None, None, None, None, None, None, None, None, None, None)], SCHEMA)
    f = df.select(*[c.alias(n) for n, c in NATIONAL_MODEL.feature_columns().items()]).first().asDict()
    assert f["mt_price_motivated_personal_care_product_users1"] == 0.0
    assert f["propensity_to_buy_luxury_truck_full_size1"] == 1.0
    assert f["gender11"] == 1 and f["invest_insur_investments_all1"] == 0
    assert all(v is not None for v in f.values())


def test_presence_is_not_truth(spark):
    df = spark.createDataFrame([(None, "N", 0.0, None, None, None, None, None, None, None, None)], SCHEMA)
    f = df.select(*[c.alias(n) for n, c in NATIONAL_MODEL.feature_columns().items()]).first()
    assert f["invest_insur_investments_all1"] == 1


def test_band_edges(spark):
    df = spark.createDataFrame([(0.9,), (0.8999999,), (0.1,), (0.0999,), (None,)], "s double")
    got = [r.b for r in df.select(score_band(F.col("s"), TENTHS_CUTOFFS).alias("b")).collect()]
    assert got == [1, 2, 9, 10, None]


def test_cutoffs_must_not_increase():
    with pytest.raises(ValueError):
        LogisticModel(1.0, NATIONAL_MODEL.features, (0.1, 0.2) + (0.1,) * 7)
