"""Rows whose ID is in a set of IDs, without shuffling the rows that are not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter in all and in one of its rows; 4 MB together.
BITS = 1 << 25
ROW_BITS = 1 << 15


def with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose ``id`` is in ``ids(id)``; a NULL is in no set.

    Each ID of the set marks one bit by its hash. The bits are broadcast, 4 MB
    however many IDs there are, and rows without their bit end there. The rest
    are dealt out evenly by ID, and the exact join decides on them. If the set is
    so large that most bits are marked, the result is the same and the join does
    the work.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(BITS))
    line, place = F.floor(slot / ROW_BITS), slot % ROW_BITS
    marked = ids.where("id IS NOT NULL").select(line.alias("__line"), place.alias("place")).repartition("__line")
    bits = marked.groupBy("__line").agg(F.bitmap_construct_agg("place").alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    possible = rows.withColumn("__line", line).join(F.broadcast(bits), "__line")
    possible = possible.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(rows.columns)
    return possible.repartition("id").join(ids, "id", "left_semi")
