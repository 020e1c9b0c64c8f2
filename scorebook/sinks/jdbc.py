"""Relational export over JDBC, written from the executors in batches.

Each table replaces its database copy (``mode("overwrite")``) and is written by the tasks
that hold its rows, 1000 rows per batch, so nothing is gathered on one machine. JDBC has no
map type, so map columns are stored as JSON text of their entries.

The database URL comes from ``spark.scorebook.jdbcUrl``; without it the export goes to an
embedded in-memory Derby database, which only the Spark process itself can see (useful for
single-process runs and tests, not for a cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

JDBC_URL_KEY = "spark.scorebook.jdbcUrl"
EMBEDDED_URL = "jdbc:derby:memory:scorebook;create=true"
EMBEDDED_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
BATCH_ROWS = 1000


def database_url(spark: SparkSession) -> str:
    return spark.conf.get(JDBC_URL_KEY, None) or EMBEDDED_URL


def _options(url: str) -> dict[str, str]:
    opts = {"url": url}
    if url.startswith("jdbc:derby:"):
        opts["driver"] = EMBEDDED_DRIVER
    return opts


def jdbc_ready(df: DataFrame) -> DataFrame:
    """Map columns become JSON text; everything else keeps its name and type."""
    return df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, MapType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_table(df: DataFrame, url: str, table: str) -> None:
    (
        jdbc_ready(df)
        .write.format("jdbc")
        .options(**_options(url))
        .option("dbtable", table)
        .option("batchsize", BATCH_ROWS)
        .mode("overwrite")
        .save()
    )


def read_table(spark: SparkSession, url: str, table: str) -> DataFrame:
    return spark.read.format("jdbc").options(**_options(url)).option("dbtable", table).load()


def row_counts(spark: SparkSession, url: str, tables: list[str]) -> DataFrame:
    """``table_name, row_count`` as read back from the database."""
    out = None
    for t in tables:
        part = read_table(spark, url, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out
