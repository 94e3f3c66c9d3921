"""Folder checks through Hadoop's FileSystem API, so they work on any URI Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder written by Spark finished: its job commit left a ``_SUCCESS`` marker."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a folder written by Spark (markers and hidden files left out)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest data file at ``path``, a file or a flat folder; 0 for patterns, nested folders and missing paths."""
    fs, p = _fs_path(spark, path)
    if any(c in path for c in ",*?[]{}\\") or not fs.exists(p):
        return 0
    found = [s for s in fs.listStatus(p) if not s.getPath().getName().startswith(("_", "."))]
    return 0 if any(s.isDirectory() for s in found) else max((s.getLen() for s in found), default=0)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Callers pass only folders they created in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _joining_fs(spark: SparkSession, path: str):
    """The file system of ``path`` if it can join files, else None. A local disk can only do so beneath its checksum layer."""
    fs, p = _fs_path(spark, path)
    if fs.getScheme() == "file" and hasattr(fs, "getRawFileSystem"):
        fs = fs.getRawFileSystem()
    return fs if fs.hasPathCapability(p, "fs.capability.paths.concat") else None


def can_join_files(spark: SparkSession, path: str) -> bool:
    return _joining_fs(spark, path) is not None


def write_joined(spark: SparkSession, path: str, write_first: Callable[[str], None], write_rest: Callable[[str], None]) -> None:
    """Write one data file into folder ``path``: the file of ``write_first``, followed by all those of ``write_rest``.

    Many tasks can write the rest, into a folder beside ``path`` that is removed at
    the end. HDFS joins the files without moving data; on a local disk this process
    appends them, a small buffer at a time. ``write_first`` creates ``path`` and must
    leave no ``_SUCCESS`` marker, which is set once the file is whole.
    """
    target = path.rstrip("/")
    parts = f"{target}-parts-{uuid.uuid4().hex[:12]}"
    old = set(data_files(spark, target))
    try:
        write_rest(parts)
        write_first(target)
        (first,) = set(data_files(spark, target)) - old
        jvm, fs = spark.sparkContext._jvm, _joining_fs(spark, target)
        new_path = jvm.org.apache.hadoop.fs.Path
        names = [f"{target}/{first}", *(f"{parts}/{name}" for name in data_files(spark, parts))]
        files = [p for p in map(new_path, names) if fs.getFileStatus(p).getLen() > 0]
        joined = new_path(f"{target}/part-{uuid.uuid4()}{first[first.index('.'):]}")
        fs.create(joined).close()
        if files:
            sources = spark.sparkContext._gateway.new_array(new_path, len(files))
            for i, file in enumerate(files):
                sources[i] = file
            fs.concat(joined, sources)
        remove(spark, f"{target}/{first}")
        fs.create(new_path(f"{target}/_SUCCESS")).close()
    finally:
        remove(spark, parts)
