"""Parquet tables and SQL views over them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, location: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``location`` with ``df`` (written from the executors)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def write_counted(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """``write`` a table and return its rows, counted on the way. ``write`` must add no step of its own."""
    written = Observation()
    write(df.observe(written, F.count(F.lit(1)).alias("rows")))
    return written.get["rows"]


def register_view(spark: SparkSession, name: str, location: str) -> None:
    """Make the Parquet table at ``location`` queryable as ``name`` without copying it.
    Registering the same name again replaces the view."""
    quoted = location.replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING parquet OPTIONS (path '{quoted}')")


def write_and_register(spark: SparkSession, df: DataFrame, name: str, location: str) -> DataFrame:
    write_parquet(df, location)
    register_view(spark, name, location)
    return spark.table(name)
