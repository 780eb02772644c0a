"""File-system calls through Hadoop's FileSystem API, so the same code works on
local disks, HDFS and object stores."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    size: int
    modified_ms: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (``file:/...``, ``hdfs://...``)."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    return bool(fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)))


def join_files(spark: SparkSession, sources: list[str], target: str) -> None:
    """Write the bytes of ``sources``, one after another, to the new file
    ``target``. They stream through a small buffer."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, target)
    out = fs.create(p, False)
    for source in sources:
        data = fs.open(jvm.org.apache.hadoop.fs.Path(source))
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(data, out, 1 << 20, False)
        data.close()
    out.close()


def replace_file(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one step, in place of any file there."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    source, target = (hadoop.Path(qualify(spark, p)) for p in (src, dst))
    how = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    how[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(source.toUri(), conf).rename(source, target, how)


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small text file."""
    fs, p = _fs(spark, path)
    data = fs.open(p)
    try:
        return bytes(data.readAllBytes()).decode("utf-8")
    finally:
        data.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (a staging folder)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def create_exclusive(spark: SparkSession, path: str, text: str = "") -> bool:
    """Create ``path`` only if it does not exist yet; False if it already did.

    The create is atomic on HDFS and local disks, so two writers racing for
    the same name cannot both win.
    """
    fs, p = _fs(spark, path)
    try:
        out = fs.create(p, False)
    except Exception:
        if fs.exists(p):
            return False
        raise
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return True


def is_hidden(path: str) -> bool:
    """Whether Spark's file readers skip the file for its name."""
    return path.rsplit("/", 1)[-1].startswith(("_", "."))


def list_files(spark: SparkSession, path: str, recursive: bool = True, hidden: bool = False) -> list[FileInfo]:
    """Files under ``path``; those whose names start with ``_`` or ``.`` only if ``hidden``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, recursive)
    out = []
    while it.hasNext():
        st = it.next()
        if not hidden and is_hidden(st.getPath().getName()):
            continue
        out.append(FileInfo(st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return out


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def file_size(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return int(fs.getFileStatus(p).getLen())


def arrow_path(path: str) -> tuple[FileSystem, str]:
    """File system and name of a qualified path for use inside tasks, where Hadoop's calls are out of reach."""
    return (LocalFileSystem(), re.sub("^file:/+", "/", path)) if path.startswith("file:") else FileSystem.from_uri(path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())
