"""Token sequences as length-delimited binary records, with an offset index.

Record: payload length (8 bytes), masked CRC-32 of those bytes (4), payload,
masked CRC-32 of the payload (4). The payload is the IDs, 2 bytes each if the
vocabulary has at most 65,536 entries, else 4. Numbers are little-endian. A
masked checksum is the plain one rotated by 15 bits plus a constant, so that a
record that itself holds checksums is not mistaken for one.

A task writes one file under a name of its own attempt, and the index names the
files of the attempts that succeeded. What a lost executor left behind is never
read. The index allows reads in any order, such as shuffled ones.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.llm.tokens import default_tokenizer, encoder, with_end
from audiencekit.llm.words import slices

MASK = 0xA282EAD8
HEADER, FOOTER = 12, 4
INDEX = "doc_id long, file string, position long, bytes long, n_tokens long, width int, start_in_file long"
READ_BYTES = 8 << 20


def masked_crc(data: bytes | memoryview) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join([length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))])


def unframe(record: memoryview) -> memoryview:
    """The payload of one record; a damaged record raises ``ValueError``."""
    length, check = struct.unpack_from("<QI", record)
    payload = record[HEADER : HEADER + length]
    if masked_crc(record[:8]) != check or len(record) != HEADER + length + FOOTER:
        raise ValueError("damaged record length")
    if masked_crc(payload) != struct.unpack_from("<I", record, HEADER + length)[0]:
        raise ValueError("damaged record")
    return payload


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or an absolute path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def write_records(
    docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2, partitions: int | None = None
) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into record files under ``path`` in
    ascending ``doc_id`` order, write the index beside them and return it.

    ``start`` in the index counts the tokens of all documents before. A NULL or
    empty text holds ``end_id`` alone; a NULL ID comes first; repeated rows are
    written each.
    """
    spark, tokenizer = docs.sparkSession, tokenizer or default_tokenizer()
    fs_, folder = open_store(path)
    fs_.create_dir(f"{folder}/records", recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.records"
        store, target = open_store(path)
        words = encoder(tokenizer)
        width = 2 if words.tokenizer.get_vocab_size() <= 1 << 16 else 4
        position = start = 0
        with store.open_output_stream(f"{target}/records/{name}") as out:
            for batch in slices(batches):
                ids, starts = with_end(*words.encode(batch.column("text")), end_id)
                data, places = memoryview(ids.astype(f"<u{width}").tobytes()), []
                for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
                    record = frame(data[width * begin : width * end])
                    out.write(record)
                    places.append((position, len(record), end - begin, start))
                    position, start = position + len(record), start + end - begin
                at, size, tokens, before = (pa.array(c, pa.int64()) for c in zip(*places)) if places else [pa.array([], pa.int64())] * 4
                n = len(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([name] * n, pa.string()), at, size, tokens, pa.array([width] * n, pa.int32()), before],
                    [c.split()[0] for c in INDEX.split(", ")],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(count, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, INDEX).write.parquet(f"{path}/places")
    places = spark.read.schema(INDEX).parquet(f"{path}/places")
    # one row per file: file names are in ID order
    files = places.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    index = places.join(files, "file").withColumn("start", F.col("before") + F.col("start_in_file"))
    index.drop("before", "start_in_file").write.parquet(f"{path}/index")
    return read_index(docs.sparkSession, path)


def read_index(spark, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/index")


def _fetched(batch: pa.RecordBatch, path: str) -> Iterator[tuple[pa.Array, pa.Array, list[np.ndarray]]]:
    """IDs, starts and token sequences for index rows, neighbouring records
    together, up to ``READ_BYTES`` at a time."""
    store, target = open_store(path)
    rows = sorted(zip(*(batch.column(c).to_pylist() for c in ("file", "position", "bytes", "width", "doc_id", "start"))), key=lambda r: r[:2])
    at = 0
    while at < len(rows):
        end, (file, first, size, *_) = at + 1, rows[at]
        last = first + size
        while end < len(rows) and rows[end][0] == file and rows[end][1] == last and last - first < READ_BYTES:
            last, end = last + rows[end][2], end + 1
        with store.open_input_file(f"{target}/records/{file}") as source:
            data = memoryview(source.read_at(last - first, first))
        sequences = [
            np.frombuffer(unframe(data[p - first : p - first + n]), f"<u{width}") for _, p, n, width, *_ in rows[at:end]
        ]
        yield pa.array([r[4] for r in rows[at:end]], pa.int64()), pa.array([r[5] for r in rows[at:end]], pa.int64()), sequences
        at = end


def read_records(index: DataFrame, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` for the rows of ``index``, in whatever order they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, starts, sequences in _fetched(batch, path):
                offsets = np.concatenate([[0], np.cumsum([len(s) for s in sequences])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(sequences).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([doc_ids, starts, ids], ["doc_id", "start", "ids"])

    return index.mapInArrow(run, "doc_id long, start long, ids array<int>")


def checksums(index: DataFrame, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of the records read back for the
    rows of ``index``; the checksum is over the IDs as little-endian 32-bit
    numbers. The IDs stay in the task that reads them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, starts, sequences in _fetched(batch, path):
                sizes = pa.array([len(s) for s in sequences], pa.int64())
                sums = pa.array([zlib.crc32(s.astype("<u4")) for s in sequences], pa.int64())
                yield pa.RecordBatch.from_arrays([doc_ids, starts, sizes, sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return index.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
