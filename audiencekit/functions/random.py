"""Random tags for rows.

A seeded tag is a signed 64-bit hash of the seed and the row's values, so it is
the same in every run and under every partitioning. A fresh tag draws on
``rand()`` and changes from run to run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_tag(seed: int, *cols: Column | str) -> Column:
    """Signed 64-bit value that depends only on ``seed`` and the given columns."""
    return F.xxhash64(F.lit(seed), *cols)


def fresh_tag() -> Column:
    """Signed 64-bit value drawn anew in every run."""
    return F.xxhash64(F.rand(), F.monotonically_increasing_id())
