"""Durable state for the streaming jobs: landed rows and tables replaced file by file.

Streaming jobs use ``foreachBatch`` with two kinds of Parquet tables under one state folder:

* ``LandedLog``: every received row, written once per micro-batch into its own
  ``_batch=<id>`` folder (overwritten if the batch is replayed after a failure, so a restart
  neither loses nor repeats rows), sub-partitioned by a hash bucket of the source file so the
  rows of a few files are read back with partition pruning.
* ``BucketedTable``: derived rows partitioned by a hash bucket of a key. A batch replaces the
  rows of the keys it touched: the new content of each touched bucket (untouched keys kept,
  touched keys recomputed) is checkpointed if the table exists, which cuts its lineage from it, then
  written with dynamic partition overwrite, so buckets the batch did not touch are left as
  they are. Each bucket keeps one marker row, so a bucket whose keys all disappear is still
  rewritten.

Only the list of touched bucket numbers reaches the driver; it is bounded by the bucket count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook import fs, settings
from scorebook.operators.spread import lookup

DEFAULT_BUCKETS = 64


def bucket_of(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class LandedLog:
    def __init__(self, spark: SparkSession, location: str, schema: StructType, key: str, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.location, self.schema, self.key, self.buckets = spark, location, schema, key, buckets

    def append(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*self.schema.fieldNames()).withColumn("_bucket", bucket_of(self.key, self.buckets))
        rows.write.mode("overwrite").partitionBy("_bucket").parquet(f"{self.location}/_batch={batch_id}")

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        if not fs.exists(self.spark, self.location):
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.option("basePath", self.location).parquet(self.location)
        if buckets is not None:
            df = df.where(F.col("_bucket").isin(buckets))
        return df.select(*self.schema.fieldNames())


class BucketedTable:
    def __init__(self, spark: SparkSession, location: str, schema: StructType, key: str, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.location, self.schema, self.key, self.buckets = spark, location, schema, key, buckets

    def _stored(self) -> DataFrame | None:
        if not fs.exists(self.spark, self.location):
            return None
        return self.spark.read.parquet(self.location)

    def read(self) -> DataFrame:
        stored = self._stored()
        if stored is None:
            return self.spark.createDataFrame([], self.schema)
        return stored.where(~F.col("_marker")).select(*self.schema.fieldNames())

    def replace_keys(self, touched_keys: DataFrame, new_rows: DataFrame) -> None:
        """Replace every row whose key is in ``touched_keys`` by ``new_rows`` (rows of those keys)."""
        touched = touched_keys.select(self.key).distinct().withColumn("_bucket", bucket_of(self.key, self.buckets))
        bucket_ids = sorted(r[0] for r in touched.select("_bucket").distinct().collect())
        if not bucket_ids:
            return
        cols = self.schema.fieldNames()
        fresh = new_rows.select(*cols).withColumn("_marker", F.lit(False))
        markers = self.spark.createDataFrame([(b,) for b in bucket_ids], "_bucket int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields], F.lit(True).alias("_marker"), "_bucket"
        )
        parts = [fresh.withColumn("_bucket", bucket_of(self.key, self.buckets)), markers]
        stored = self._stored()
        if stored is not None:
            kept = (
                stored.where(F.col("_bucket").isin(bucket_ids) & ~F.col("_marker"))
                .join(lookup(touched.select(self.key)), self.key, "left_anti")
                .select(*cols, "_marker", "_bucket")
            )
            parts.append(kept)
        content = parts[0]
        for p in parts[1:]:
            content = content.unionByName(p)
        if stored is not None:
            content = settings.checkpoint(content)
        (
            content.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_bucket")
            .parquet(self.location)
        )
