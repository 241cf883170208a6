"""Write-once output folders: every write goes to a fresh attempt folder.

Jobs never delete or overwrite earlier output. A stage (or a micro-batch)
writes into `<folder>/attempt=<id>`; readers take one completed attempt (one
with Spark's `_SUCCESS` marker), the newest by name. A rerun therefore
replaces what readers see without removing anything a previous run wrote.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import SparkSession


def new_attempt(folder: str) -> str:
    """A fresh attempt folder under `folder`; names sort by creation time."""
    return os.path.join(folder, f"attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the immediate subfolders of `folder` (empty if it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def latest_attempt(spark: SparkSession, folder: str) -> str | None:
    """The newest completed attempt under `folder`, or None."""
    for name in reversed(subfolders(spark, folder)):
        path = os.path.join(folder, name)
        if name.startswith("attempt=") and exists(spark, os.path.join(path, "_SUCCESS")):
            return path
    return None


def file_state(spark: SparkSession, path: str) -> str:
    """A digest of the paths, sizes and modification times of all files at or under `path`."""
    fs, p = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr(sorted(found)).encode()).hexdigest()
