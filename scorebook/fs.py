"""Small Hadoop FileSystem helpers (work on any URI the cluster can reach)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(location)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, location: str) -> bool:
    p, fs = _path(spark, location)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, in place of an earlier one."""
    p, fs = _path(spark, location)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_texts(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Name and text of each small file that fits ``pattern``."""
    p, fs = _path(spark, pattern)
    io = spark.sparkContext._jvm.org.apache.commons.io.IOUtils
    texts = {}
    for status in fs.globStatus(p) or []:
        stream = fs.open(status.getPath())
        texts[status.getPath().getName()] = io.toString(stream, "UTF-8")
        stream.close()
    return texts


def new_run_dir(parent: str, label: str) -> str:
    """A fresh, unique folder name under ``parent`` for this run's own scratch data."""
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def remove_own_dir(spark: SparkSession, location: str, made_by_this_run: bool) -> None:
    """Delete a folder this run created itself. Refuses anything else, so a path taken from
    an argument, a setting or the data is never removed."""
    if not made_by_this_run:
        raise ValueError(f"refusing to delete {location!r}: it was not created by this run")
    p, fs = _path(spark, location)
    if fs.exists(p):
        fs.delete(p, True)
