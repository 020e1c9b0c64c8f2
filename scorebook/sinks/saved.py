"""Tables that stay queryable by name after the session that made them has ended.

They are entered in the session's catalog, so every session of a cluster with a metastore finds them. A catalog that
ends with its application forgets them; their definitions are therefore also kept as SQL beside the data, and
``open_tables`` enters them again.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from scorebook import fs, settings
from scorebook.sinks.publish import write_counted


def _definitions(spark: SparkSession) -> str:
    return f"{settings.output_root(spark)}/saved_tables"


def save_table(df: DataFrame, name: str, location: str, bucket_by: str, buckets: int | None = None) -> int:
    """Write ``df`` to ``location``, which must be new, and give it the lasting ``name`` in the current database.

    Rows with one value of ``bucket_by`` lie in one bucket, by default as many as there are shuffle partitions. Tables
    with equal numbers of buckets join on that column without a shuffle. An earlier table of that name stays readable
    until the new one is complete; its files are left to those who still read them. Returns the number of rows."""
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    database = f"`{spark.catalog.currentDatabase()}`"
    written = f"{name}_{uuid.uuid4().hex}"
    empty = spark.createDataFrame([], df.schema).write.format("parquet").option("path", location)
    empty.bucketBy(buckets, bucket_by).sortBy(bucket_by).saveAsTable(f"{database}.{written}")
    together = df.repartition(buckets, bucket_by)  # one file for each bucket
    rows = write_counted(together, lambda table: table.write.insertInto(f"{database}.{written}"))
    spark.sql(f"DROP TABLE IF EXISTS {database}.`{name}`")
    spark.sql(f"ALTER TABLE {database}.{written} RENAME TO {database}.`{name}`")
    definition = spark.sql(f"SHOW CREATE TABLE {database}.`{name}`").first()[0]
    fs.write_text(spark, posixpath.join(_definitions(spark), f"{name}.sql"), definition)
    return rows


def open_tables(spark: SparkSession) -> list[str]:
    """Enter all saved tables in a catalog that doesn't know them; returns their names. Known ones are left alone."""
    definitions = fs.read_texts(spark, f"{_definitions(spark)}/*.sql")
    for definition in definitions.values():
        spark.sql(definition.replace("CREATE TABLE ", "CREATE TABLE IF NOT EXISTS ", 1))
    return [name.removesuffix(".sql") for name in definitions]
