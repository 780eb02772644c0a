"""Input tables and stored tables.

Input tables are Parquet files named ``<name>.parquet`` in a tables folder.
Stored tables are Parquet folders written by the jobs; writing one and reading
it back is how a job freezes a result (IDs, loads) for its later stages.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.session import shared_root
from audiencekit.sources import fs

#: Names the version of a stored table that counts.
CURRENT = "_current"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def lasting_path(spark: SparkSession, name: str) -> str:
    """Where the stored table ``name`` lies under the shared root, the same in every run."""
    return f"{shared_root(spark)}/audiencekit/tables/{name}"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of the stored table at ``path``, switch the
    table to it in one step and return the stored rows.

    Until the switch the table is the earlier version, so a run that fails leaves it as it
    was, and ``df`` may read that version itself. Superseded versions stay for those who
    still read them; removing them is left to the owner of the folder.
    """
    spark = df.sparkSession
    version = f"version-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{version}")
    fs.create_exclusive(spark, f"{path}/_next-{version}", version)
    fs.replace_file(spark, f"{path}/_next-{version}", f"{path}/{CURRENT}")
    return spark.read.schema(df.schema).parquet(f"{path}/{version}")


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The present version of a table written by :func:`replace_table`; None if there is none."""
    if not fs.exists(spark, f"{path}/{CURRENT}"):
        return None
    return spark.read.parquet(f"{path}/{fs.read_text(spark, f'{path}/{CURRENT}')}")


def bucketed_table(df: DataFrame, name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as the catalog table ``name`` in ``buckets`` sorted by ``key``, in a new
    version under ``path``. Tables bucketed alike join on the key without a shuffle."""
    spark = df.sparkSession
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    writer.option("path", f"{path}/version-{uuid.uuid4().hex}").saveAsTable(name, format="parquet")
    return spark.table(name)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the stored table at ``path``."""
    df.write.mode("append").parquet(path)


def create_table(spark: SparkSession, name: str, path: str, columns: Mapping[str, str], defaults: Mapping[str, str]) -> None:
    """Create the empty catalog table ``name`` at the new folder ``path``, replacing any earlier table of that name.

    ``columns`` gives each column's SQL type and ``defaults`` the SQL literal that a column takes when inserted rows
    lack it; NULL for columns that are not named there.
    """
    declared = ", ".join(f"`{c}` {kind} DEFAULT {defaults.get(c, 'NULL')}" for c, kind in columns.items())
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})
    spark.sql(f"CREATE TABLE IDENTIFIER(:t) ({declared}) USING PARQUET LOCATION '{path}'", args={"t": name})


def insert_by_name(inputs: Sequence[DataFrame], name: str) -> None:
    """Append the rows of all ``inputs`` to the catalog table ``name``, or none of them if one fails.

    Columns match by name, ignoring case. A column that an input lacks takes the default declared for the table; a
    NULL that it holds stays NULL. A column that the table lacks, or a name given twice, is an error.
    """
    table = inputs[0].sparkSession.table(name).schema
    fitted = []
    for rows in inputs:
        given = {c.lower(): place for place, c in enumerate(rows.columns)}
        unknown = given.keys() - {f.name.lower() for f in table}
        if unknown or len(given) < len(rows.columns):
            raise ValueError(f"columns {sorted(unknown) or rows.columns} do not fit table {name}")
        values = (rows[given[f.name.lower()]] if f.name.lower() in given else F.expr(f.metadata.get("CURRENT_DEFAULT", "NULL")) for f in table)
        fitted.append(rows.select(*(v.cast(f.dataType).alias(f.name) for v, f in zip(values, table))))
    reduce(DataFrame.union, fitted).write.insertInto(name)


def register_table(spark: SparkSession, name: str, path: str) -> None:
    """Name the stored table at ``path`` in the session catalog, replacing any
    earlier table of that name."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})
    spark.catalog.createTable(name, path=path, source="parquet")
