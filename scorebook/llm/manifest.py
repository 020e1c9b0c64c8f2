"""A Merkle manifest of a dataset: proves for each row that it is the one recorded.

Leaves stand in trees; every 8 consecutive nodes (at the end of a tree, what is left) have their hash as
parent, until one node remains. Builders take aligned blocks of leaves and append a block's nodes to its log in the
order in which they are complete. So a node's place in the log follows from the sizes of the subtrees before it,
and a proof finds the siblings it needs there. The roots of blocks are the leaves of the next tier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from scorebook.operators.offsets import exclusive_prefix_sum

CHILDREN = 8
#: Levels above the leaves that one builder completes; its block then has 8 ** 4 = 4096 leaves.
BLOCK_LEVELS = 4
BLOCK = CHILDREN**BLOCK_LEVELS

_STEPS = "array<struct<before: string, after: string>>"


class Manifest(NamedTuple):
    """Logs of all tiers, the lowest first: ``row_tiers`` hold a tree for each group of rows, ``group_tiers``
    the tree over those trees' roots. ``groups`` maps a group's tree to its place there."""

    row_tiers: list[DataFrame]
    group_tiers: list[DataFrame]
    groups: DataFrame


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*columns: str) -> Column:
    """Digest of a row's values: each ``-`` if null, else its number of UTF-8 bytes, ``:`` and the value."""
    values = [F.col(name).cast("string") for name in columns]
    fields = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def levels_above(leaves: int) -> int:
    """Levels that a tree of so many leaves has above them, as far as one block goes."""
    return next(n for n in range(BLOCK_LEVELS + 1) if CHILDREN**n >= leaves or n == BLOCK_LEVELS)


def append_log(leaves: list[str], levels: int) -> list[str]:
    """Digests of all nodes over ``leaves``, each appended once its last leaf is there."""
    log, runs = [], [[] for _ in range(levels)]
    for number, node in enumerate(leaves, 1):
        for level in count():
            log.append(node)
            if level == levels:
                break
            runs[level].append(node)
            if number % CHILDREN ** (level + 1) and number < len(leaves):
                break
            node = digest("".join(runs[level]))
            runs[level].clear()
    return log


def log_position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where ``append_log`` puts node ``index`` of a level: after all nodes that end no later, but for its parents."""
    end = min((index + 1) * CHILDREN**level, leaves)
    done = sum(-(-end // CHILDREN**n) for n in range(level + 1))
    return done - 1 + sum((end - 1) // CHILDREN**n for n in range(level + 1, levels + 1))


def sibling_paths(log: list[str], leaves: int, levels: int) -> Iterator[list[dict[str, str]]]:
    """For each leaf of a block, the digests before and after its node in every run up to the block's root."""
    steps = []
    for level in range(levels):
        nodes = [log[log_position(level, i, leaves, levels)] for i in range(-(-leaves // CHILDREN**level))]
        steps.append([
            {"before": "".join(nodes[i - i % CHILDREN : i]), "after": "".join(nodes[i + 1 : i - i % CHILDREN + CHILDREN])}
            for i in range(len(nodes))
        ])
    for leaf in range(leaves):
        yield [step[leaf // CHILDREN**level] for level, step in enumerate(steps)]


def build(rows: DataFrame, group: str, key: str, folder: str) -> Manifest:
    """Write the manifest of ``rows`` to Parquet tables under ``folder``, which must be new.

    ``rows`` has a ``leaf`` digest and the digest ``presented`` that a later check compares with it. Rows form a
    tree for each value of ``group`` (null is a value), in order of ``key``, nulls first; rows that share a key stand
    in order of their leaf. The roots of these trees, in order of the groups, form the tree above.
    """
    spark, one = rows.sparkSession, F.lit(1).alias("_one")
    slim = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), "leaf", "presented", one)
    placed = exclusive_prefix_sum(slim, ["group", "key", "leaf"], "_one", "place")
    trees = placed.groupBy(F.col("group").alias("of")).agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    leaves = placed.join(trees, F.col("group").eqNullSafe(F.col("of")))
    leaves = leaves.select("tree", (F.col("place") - F.col("tree")).alias("index"), "size", "leaf", "key", "presented")
    row_tiers = _build_tiers(leaves, f"{folder}/rows")
    roots = row_tiers[-1].select("tree", F.element_at("log", -1).alias("leaf"), one)
    exclusive_prefix_sum(roots, ["tree"], "_one", "index").select("tree", "index", "leaf").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    above = groups.select(F.lit(0).cast("long").alias("tree"), "index", F.lit(groups.count()).alias("size"), "leaf")
    return Manifest(row_tiers, _build_tiers(above, f"{folder}/roots"), groups)


def _build_tiers(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Logs of each tier over ``tree, index, size, leaf``, up to one root for each tree; ``size`` is the tree's number
    of leaves. Further columns are kept with the blocks of the lowest tier, as arrays in order of the leaves."""
    spark, tiers = nodes.sparkSession, []
    while not tiers or tiers[-1].where(F.col("size") > BLOCK).limit(1).count():
        kept = [f for f in nodes.schema if f.name not in ("tree", "index", "size", "leaf")]
        schema = "tree long, index long, size long, log array<string>"
        schema += "".join(f", {f.name} array<{f.dataType.simpleString()}>" for f in kept)
        blocks = nodes.groupBy("tree", F.floor(F.col("index") / BLOCK).alias("_block")).applyInArrow(_build_block, schema)
        blocks.write.parquet(f"{folder}/tier={len(tiers)}")
        tiers.append(spark.read.schema(blocks.schema).parquet(f"{folder}/tier={len(tiers)}"))
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        nodes = tiers[-1].select("tree", "index", size, F.element_at("log", -1).alias("leaf"))
    return tiers


def _build_block(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("index").combine_chunks()
    tree, index, size = (nodes.column(name)[0].as_py() for name in ("tree", "index", "size"))
    kept = {name: nodes.column(name) for name in nodes.column_names if name not in ("tree", "index", "size", "leaf", "_block")}
    return pa.table({
        "tree": pa.array([tree], pa.int64()),
        "index": pa.array([index // BLOCK], pa.int64()),
        "size": pa.array([size], pa.int64()),
        "log": pa.array([append_log(nodes.column("leaf").to_pylist(), levels_above(size))], pa.list_(pa.string())),
        **{name: pa.array([column.to_pylist()], pa.list_(column.type)) for name, column in kept.items()},
    })


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[str], list[list[dict[str, str]]]]]:
    """Each block with its leaves' digests and their paths to the root of all."""
    for batch in batches:
        for n in range(len(batch)):
            block = batch.slice(n, 1).to_pylist()[0]
            count, levels = min(BLOCK, block["size"] - block["index"] * BLOCK), levels_above(block["size"])
            leaves = [block["log"][log_position(0, i, count, levels)] for i in range(count)]
            yield block, leaves, [path + block["path"] for path in sibling_paths(block["log"], count, levels)]


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, index, leaf, subroot, root, path`` of all leaves of ``tiers``, from those of its trees' roots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, leaves, paths in _blocks(batches):
            shared = [pa.array([block[name]] * len(leaves), kind) for name, kind in
                      (("tree", pa.int64()), ("subroot", pa.string()), ("root", pa.string()))]
            index = pa.array(range(block["index"] * BLOCK, block["index"] * BLOCK + len(leaves)), pa.int64())
            steps = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [shared[0], index, pa.array(leaves, pa.string()), *shared[1:], pa.array(paths, steps)],
                names=["tree", "index", "leaf", "subroot", "root", "path"],
            )

    for tier in reversed(tiers):
        blocks = tier.join(above.drop("leaf"), ["tree", "index"])
        above = blocks.mapInArrow(run, f"tree long, index long, leaf string, subroot string, root string, path {_STEPS}")
    return above


def check(manifest: Manifest) -> DataFrame:
    """For each row ``key, leaf``, the root ``subroot`` of its group and the ``root`` of all; ``proof_sha256``, over all
    siblings on its way there; ``folded_root``, what the ``presented`` digest gives with those siblings; and whether
    that is the root (``verified``)."""
    top = manifest.group_tiers[-1].select(
        "tree", "index", F.lit(None).cast("string").alias("subroot"), F.element_at("log", -1).alias("root"),
        F.array().cast(_STEPS).alias("path"),
    )
    groups = _descend(manifest.group_tiers, top).select("index", F.col("leaf").alias("subroot"), "root", "path")
    roots = groups.join(manifest.groups, "index").withColumn("index", F.lit(0).cast("long"))
    above = _descend(manifest.row_tiers[1:], roots).drop("leaf")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, leaves, paths in _blocks(batches):
            proofs, folded = [], []
            for node, path in zip(block["presented"], paths):
                proofs.append(digest("".join([step["before"] + step["after"] for step in path])))
                for step in path:
                    node = digest(step["before"] + node + step["after"])
                folded.append(node)
            subroot, root = ([block[name]] * len(leaves) for name in ("subroot", "root"))
            verified = [node == block["root"] for node in folded]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block["key"], key_type), *map(pa.array, (leaves, subroot, root, proofs, folded, verified))],
                names=["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
            )

    rows = manifest.row_tiers[0]
    key_type = to_arrow_type(rows.schema["key"].dataType.elementType)
    return rows.join(above, ["tree", "index"]).mapInArrow(
        run,
        f"key {rows.schema['key'].dataType.elementType.simpleString()}, leaf string, subroot string, root string, "
        "proof_sha256 string, folded_root string, verified boolean",
    )
