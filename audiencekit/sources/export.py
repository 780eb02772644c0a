"""CSV exports: size-bounded parallel part files, and one named gzip file.

Numbers are written with the shortest text that reads back to the same
value, so an export followed by a load returns the exported rows.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audiencekit.session import new_store
from audiencekit.sources import fs

# Largest single export file accepted by the object store the files go to.
SINGLE_FILE_LIMIT_BYTES = 4_900_000_000
# Size each parallel part file aims at.
PART_TARGET_BYTES = 16_000_000
# First bytes of every gzip part that Spark writes. No UTF-8 text holds them.
GZIP_START = b"\x1f\x8b\x08\0\0\0\0\0"
# Share of a single export file that one task reads back, but for the rest of its last part.
RANGE_BYTES = 64 << 20
PIECE_BYTES = 1 << 20


class ExportTooLargeError(RuntimeError):
    """The single export file would exceed its size limit; nothing was written."""


def csv_line_bytes(df: DataFrame, delimiter: str = ",", null_text: str = "") -> DataFrame:
    """Bytes of each row as an unquoted delimited line with its newline."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in df.columns]
    return df.select((F.octet_length(F.concat_ws(delimiter, *fields)) + 1).alias("line_bytes"))


def plain_numbers(df: DataFrame) -> DataFrame:
    """``df`` with floating-point columns as text without exponents (``0.0005``, not
    ``5.0E-4``). The digits are those of Spark's own text, which reads back to the same
    value; the exponent only moves the point among them."""

    def plain(name: str):
        text = F.col(name).cast("string")
        sign = F.when(text.startswith("-"), "-").otherwise("")
        whole, part = F.regexp_extract(text, r"^-?(\d+)\.(\d+)E", 1), F.regexp_extract(text, r"^-?(\d+)\.(\d+)E", 2)
        shift = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
        small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -shift - 1), whole, F.regexp_replace(part, "^0$", ""))
        large = F.concat(sign, whole, F.rpad(part, F.greatest(shift, F.length(part)), F.lit("0")))
        # a number with an exponent has one digit before the point, and more places than digits if large
        cut = F.length(sign) + 1 + shift
        large = F.concat(F.substr(large, F.lit(1), cut), F.lit("."), F.rpad(F.substr(large, cut + 1), F.greatest(F.length(large) - cut, F.lit(1)), F.lit("0")))
        return F.when(shift < 0, small).when(shift >= 0, large).otherwise(text).alias(name)

    return df.select(*[plain(c) if t in ("double", "float") else F.col(c) for c, t in df.dtypes])


def export_csv_parts(df: DataFrame, folder: str, target_bytes: int = PART_TARGET_BYTES) -> list[fs.FileInfo]:
    """Write ``df`` to ``folder`` as headerless comma-separated part files of
    about ``target_bytes`` each, NULL as an empty field.

    The exact output size is one aggregate over the rows; the number of files
    follows from it, and rows are dealt round-robin so every file gets the
    same share. Returns the written files.
    """
    df = plain_numbers(df)
    stats = csv_line_bytes(df).agg(F.sum("line_bytes").alias("b"), F.count(F.lit(1)).alias("n")).first()
    total, rows = int(stats.b or 0), int(stats.n or 0)
    files = max(1, math.ceil(total / target_bytes))
    per_file = max(1, math.ceil(rows / files))
    (
        df.repartition(files)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", per_file + max(1, per_file // 50))
        .csv(folder, header=False, nullValue="", emptyValue='""', quote='"', escape='"',
             ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    )
    return [f for f in fs.list_files(df.sparkSession, folder) if f.size > 0]


def read_csv_parts(spark, folder: str, schema: StructType) -> DataFrame:
    """Read back part files written by :func:`export_csv_parts`."""
    return spark.read.csv(folder, schema=schema, header=False, nullValue="", quote='"', escape='"',
                          mode="FAILFAST")


def export_csv_single(df: DataFrame, path: str, limit_bytes: int = SINGLE_FILE_LIMIT_BYTES) -> int:
    """Write ``df`` as one gzip-compressed CSV file at ``path``.

    No header; a field is enclosed in double quotes only when it needs them
    (a quote inside is doubled); NULL is written as ``null``; outer spaces are
    kept. Tasks write gzip parts in parallel. If their sizes add up to more than
    ``limit_bytes`` the job fails and ``path`` stays as it was; otherwise they are
    joined, since gzip files one after another are a gzip file, and replace any
    earlier export at ``path``. Returns the file size.
    """
    spark = df.sparkSession
    staging = f"{path}._staging-{uuid.uuid4().hex}"
    try:
        (
            df.write.option("compression", "gzip").option("lineSep", "\n")
            .csv(f"{staging}/parts", header=False, nullValue="null", emptyValue='""', quote='"', escape='"',
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        )
        parts = sorted(fs.list_files(spark, f"{staging}/parts"), key=lambda f: f.path)
        size = sum(f.size for f in parts)
        if size > limit_bytes:
            raise ExportTooLargeError(f"export would be {size} bytes, over the limit of {limit_bytes}")
        fs.join_files(spark, [f.path for f in parts], f"{staging}/joined")
        fs.replace_file(spark, f"{staging}/joined", path)
    finally:
        fs.delete_own(spark, staging)
    return size


def next_part(data: pa.NativeFile, start: int, stop: int) -> int | None:
    """Where the first gzip part that begins from ``start`` up to ``stop`` does so; None if none does."""
    data.seek(start)
    block = b""
    while start < stop and (piece := data.read(PIECE_BYTES)):
        block += piece
        if (found := block.find(GZIP_START)) >= 0:
            return start + found if start + found < stop else None
        rest = block[1 - len(GZIP_START) :]  # the next part may begin in it
        start += len(block) - len(rest)
        block = rest
    return None


def split_parts(spark: SparkSession, path: str, folder: str, range_bytes: int = RANGE_BYTES) -> None:
    """Copy the gzip parts of the file ``path`` to several files in ``folder``, each task those that begin in its range."""
    source, target, size = fs.qualify(spark, path), fs.qualify(spark, folder), fs.file_size(spark, path)
    fs.mkdirs(spark, folder)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start in (s for batch in batches for s in batch.column(0).to_pylist()):
            system, name = fs.arrow_path(source)
            with system.open_input_file(name) as data:
                first = next_part(data, start, min(start + range_bytes, size)) if start else 0
                if first is None:
                    continue
                left = (next_part(data, start + range_bytes, size) or size) - first
                data.seek(first)
                system, name = fs.arrow_path(f"{target}/from-{first:012d}.csv.gz")
                with system.open_output_stream(name, compression=None) as out:
                    while left and (piece := data.read(min(left, PIECE_BYTES))):
                        out.write(piece)
                        left -= len(piece)
            yield pa.RecordBatch.from_arrays([pa.array([first])], ["first"])

    ranges = spark.range(0, size, range_bytes, -(-size // range_bytes))
    ranges.mapInArrow(copy, "first long").write.format("noop").mode("overwrite").save()


def read_csv_single(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a file written by :func:`export_csv_single` (name ending ``.gz``).

    Its gzip parts hold whole records, so many tasks share them by way of copies in a new folder.
    """
    parts = new_store(spark, "export_parts")
    split_parts(spark, path, parts)
    return spark.read.csv(parts, schema=schema, header=False, nullValue="null", quote='"', escape='"',
                          multiLine=True, lineSep="\n", mode="FAILFAST")
