"""Cut a table into shards along a Hilbert curve through its metadata.

Several columns are quantised into cells of about equal share, and rows are sorted by the place of their
cell on a Hilbert curve, on which neighbours are alike in all of the columns at once. Shards are equal
runs of that order, so each covers a small range of every column and readers that filter on
any of them can skip most files by their minimum and maximum.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scorebook.operators.offsets import exclusive_prefix_sum
from scorebook.settings import checkpoint

#: Cells along each column: two to this power.
BITS = 5


def hilbert_shards(rows: DataFrame, dimensions: Sequence[str], shards: int, ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0, without gaps, along the curve).

    Sizes of shards differ by one row at most. ``dimensions`` are numeric or string columns; null comes
    before all values, and strings compare by their bytes. Rows of one cell are
    sorted by ``dimensions``, then ``ties``; equal ones lie in any order, and a cell of any size may
    be cut. An empty table gives an empty one. Existing columns ``shard`` and ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    cells = _cells(rows, dimensions)
    keys = [f"_cell_{i}" for i in range(len(dimensions))]
    curve = F.pandas_udf(lambda *cells: pd.Series(hilbert_index(np.stack(cells, axis=1), BITS)), "long")
    placed = rows.withColumns(dict(zip(keys, cells))).withColumn("_curve", curve(*keys)).drop(*keys)
    ranked, total = _ranked(placed, ["_curve", *dimensions, *ties])
    count, number = F.lit(max(1, total)), F.lit(shards)
    ranked = ranked.withColumn("shard", F.call_function("div", F.col("_rank") * number, count))
    first = F.call_function("div", F.col("shard") * count + number - 1, number)
    return ranked.withColumns({"slot": F.col("_rank") - first, "shard": F.col("shard").cast("int")}).drop("_curve", "_rank")


def _cells(rows: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """For each column, how many of its 2**BITS - 1 quantiles lie below the value."""
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    text = {name for name in dimensions if isinstance(rows.schema[name].dataType, StringType)}
    numbers = [name for name in dimensions if name not in text]
    cuts = {name: _text_quantiles(rows, name) for name in text}
    if numbers:
        found = rows.agg(*[F.percentile_approx(name, shares, 1000).alias(f"_{i}") for i, name in enumerate(numbers)]).first()
        cuts |= {name: Counter(values or []) for name, values in zip(numbers, found)}
    below = lambda name: sum((F.when(F.col(name) > cut, times).otherwise(0) for cut, times in cuts[name].items()), F.lit(0))
    return [below(name).cast("long") for name in dimensions]


def _text_quantiles(rows: DataFrame, name: str) -> dict[str, int]:
    """The quantiles of a string column, and how many of them each value is. Values are counted first, and placed by
    the counts of those before them; only the quantiles reach the driver."""
    counts = rows.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("times"))
    placed = exclusive_prefix_sum(counts, ["value"], "times", "before")
    total = placed.agg(F.sum("times")).first()[0] or 1
    cell = lambda place: F.floor(place * 2**BITS / total)
    cuts = cell(F.col("before") + F.col("times")) - cell(F.col("before"))
    found = placed.select("value", cuts.alias("cuts")).where("cuts > 0").collect()
    return {row.value: row.cuts for row in found}


def _ranked(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """``rows`` with their ``_rank`` from 0, and their number. They are sorted in ranges; a row's rank is
    its place in its range plus the sizes of earlier ranges (one row for each range)."""
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = checkpoint(ranged.withColumns({"_range": F.spark_partition_id(), "_place": place}))
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("size"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_start"))
    ranked = ranged.join(F.broadcast(starts), "_range").withColumn("_rank", F.col("_start") + F.col("_place"))
    return ranked.drop("_range", "_place", "_start"), ranged.count()


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whose columns hold ``bits`` bits.

    Cell coordinates are turned into the curve's transposed index by undoing, from the highest bit down,
    the reflections and exchanges of axes that the curve makes in each sub-cube; then a Gray code is
    resolved and the bits are interleaved.
    """
    axes = [column.astype(np.int64).copy() for column in cells.T]
    for bit in reversed(range(1, bits)):
        lower = (1 << bit) - 1
        for i, axis in enumerate(axes):
            reflect = (axis >> bit & 1).astype(bool)
            swap = np.where(reflect, 0, (axes[0] ^ axis) & lower)
            axes[0] = np.where(reflect, axes[0] ^ lower, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(1, bits):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | ((axis ^ flips) >> bit & 1)
    return index
