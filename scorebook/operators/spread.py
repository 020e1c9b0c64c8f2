"""How rows meet: in tasks of a bounded size, or where they are.

Adaptive execution merges shuffle partitions until each holds tens of megabytes of compressed rows. Sorted for a join or
a window, these take about thirty times that memory. ``spread`` deals rows to as many tasks as their number asks for.
``lookup`` is for small tables, such as one row for each file: rows joined to them need no shuffle, which would send all
rows of a huge file to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook import settings

ROWS_PER_TASK = 1 << 18
#: Rows of a small table that every executor may hold.
LOOKUP_ROWS = 200_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df``, of about ``rows`` rows, to tasks by ``keys``. Tables that give each core less than a full task are dealt
    as adaptive execution sees fit."""
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(tasks, *keys)


def lookup(df: DataFrame) -> DataFrame:
    """``df``, written once and sent to every executor in joins, unless it turns out to be large."""
    if not settings.has_checkpoint_dir(df.sparkSession):
        return df
    written = settings.checkpoint(df)
    return F.broadcast(written) if written.count() <= LOOKUP_ROWS else written
