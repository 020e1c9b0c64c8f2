"""Landed tables: one Parquet table per name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_COLUMNS = ["source_file", "line_no", "line", "file_modified"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed event-file lines: ``source_file, line_no, line, file_modified``."""
    return read_table(spark, data_dir, "event_lines").select(*LINE_COLUMNS)


def file_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later (and some stale) complete versions of landed files, same columns."""
    return read_table(spark, data_dir, "file_reissues").select(*LINE_COLUMNS)
