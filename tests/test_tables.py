"""Inserting rows of differing layouts into a catalog table with column defaults."""

import pytest
from pyspark.sql import functions as F

from audiencekit.sources.tables import create_table, insert_by_name


def test_left_out_columns_take_their_defaults(spark, scratch):
    create_table(spark, "layouts", f"{scratch}/layouts", {"id": "bigint", "flag": "string", "n": "int", "note": "string"}, {"flag": "'N'", "n": "0"})
    old = spark.createDataFrame([(1, ""), (2, None)], "id long, note string")
    new = spark.createDataFrame([(None, " \u00fc ", 3), (7, "Y", 4)], "N int, FLAG string, Id long")
    insert_by_name([old, new], "layouts")
    stored = {(1, "N", 0, ""), (2, "N", 0, None), (3, " \u00fc ", None, None), (4, "Y", 7, None)}
    assert {tuple(r) for r in spark.table("layouts").collect()} == stored
    # nothing is added if one input is unfit or fails while it is written
    with pytest.raises(ValueError, match="other"):
        insert_by_name([old, old.withColumn("other", F.lit(1))], "layouts")
    with pytest.raises(Exception, match="stopped"):
        insert_by_name([old, new.withColumn("FLAG", F.raise_error(F.lit("stopped")).cast("string"))], "layouts")
    spark.catalog.refreshTable("layouts")
    assert {tuple(r) for r in spark.table("layouts").collect()} == stored
