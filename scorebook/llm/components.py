"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.settings import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of one type, in any direction and with repeats. Returns one row
    ``(node, root)`` for each linked node; ``root`` is the smallest node of its component.

    Each round ties all neighbours of a node to the smallest of them, which halves distances, so
    a chain of n nodes takes about log2(n) rounds. Links stay distributed; the driver sees only
    a checksum that tells when nothing changes any more.
    """
    a, b = links.columns
    stars = checkpoint(_without_loops(links.select(F.col(a).alias("node"), F.col(b).alias("root"))))
    seen = None
    while (checksum := _checksum(stars)) != seen:
        seen = checksum
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("nearest"))
        smallest = smallest.select("node", F.least("node", "nearest").alias("nearest"))
        neighbours = both.join(smallest, "node").select(F.col("root").alias("node"), F.col("nearest").alias("root"))
        stars = checkpoint(_without_loops(neighbours.unionByName(smallest.withColumnRenamed("nearest", "root"))))
    roots = stars.select(F.col("root").alias("node"), "root")
    return stars.unionByName(roots).distinct()


def _without_loops(links: DataFrame) -> DataFrame:
    low, high = F.least("node", "root"), F.greatest("node", "root")
    return links.where("node <> root").select(high.alias("node"), low.alias("root")).distinct()


def _checksum(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20)"))).first()
