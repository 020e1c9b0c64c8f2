"""Order-preserving dense offsets over a table, computed without a single-task sort.

Spark has no distributed running sum over a global order: ``Window.orderBy`` without a
partition moves every row to one task. ``exclusive_prefix_sum`` range-partitions the rows
instead, runs a local running sum inside each range, and adds the total of all earlier ranges,
which is a table of one row per range (bounded by the number of ranges, so it is broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.settings import checkpoint


def exclusive_prefix_sum(
    df: DataFrame,
    order_cols: Sequence[str],
    size_col: str,
    out_col: str,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = sum of ``size_col`` over all rows strictly before each row in
    ``order_cols`` order (rows must be unique in ``order_cols``)."""
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: range boundaries come from a sample, and two uses of the plan may sample apart.
    ranged = checkpoint(df.repartitionByRange(n, *order_cols).withColumn("_ps_range", F.spark_partition_id()))
    before = Window.partitionBy("_ps_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_ps_local", F.coalesce(F.sum(size_col).over(before), F.lit(0)).cast("long"))
    totals = ranged.groupBy("_ps_range").agg(F.sum(size_col).cast("long").alias("_ps_total"))
    earlier = Window.orderBy("_ps_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        "_ps_range", F.coalesce(F.sum("_ps_total").over(earlier), F.lit(0)).cast("long").alias("_ps_base")
    )
    out = local.join(F.broadcast(bases), "_ps_range")
    return out.withColumn(out_col, F.col("_ps_base") + F.col("_ps_local")).drop("_ps_range", "_ps_local", "_ps_base")
