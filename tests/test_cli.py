import pytest

from audiencekit.__main__ import main
from audiencekit.streaming.jobs import stream_prospect_upsert


def test_main_writes_output(spark, data_root, scratch):
    out = f"{scratch}/bands"
    main(["audience.audience_band_report", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() >= 1
