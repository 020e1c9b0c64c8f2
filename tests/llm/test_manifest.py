"""The manifest against a plain Merkle tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from scorebook.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """Root of a tree, and for each leaf the other nodes of its runs."""
    index, siblings = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for leaf, i in enumerate(index):
            siblings[leaf] += "".join(runs[i // 8][: i % 8] + runs[i // 8][i % 8 + 1 :])
        index, nodes = [i // 8 for i in index], [sha("".join(run)) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 600, 4096])
def test_nodes_are_where_the_sizes_say(leaves):
    for levels in {manifest.levels_above(leaves), manifest.BLOCK_LEVELS}:
        nodes = [str(n) for n in range(leaves)]
        log = manifest.append_log(nodes, levels)
        for level in range(levels + 1):
            places = [manifest.log_position(level, i, leaves, levels) for i in range(len(nodes))]
            assert [log[place] for place in places] == nodes
            nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]


def test_rows_against_a_plain_tree(spark, scratch_dir):
    sizes = {None: 1, "": 9, "b": 5000, "é": 70}  # 5000 rows are more than one block
    rows = [(n, group, f"{group} {n}", "x") for group, size in sizes.items() for n in range(size)]
    rows += [(3, "é", "é 3", "x"), (None, "é", None, "x")]
    table = spark.createDataFrame(rows, "id int, group string, text string, tree string").repartition(7)
    table = table.withColumn("leaf", manifest.row_digest("id", "text"))
    changed = F.when(F.col("text") == "b 4999", "0").otherwise(F.col("leaf"))
    found = manifest.check(manifest.build(table.withColumn("presented", changed), "group", "id", f"{scratch_dir}/m")).collect()

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))

    expected, groups = [], []
    for group in sizes:
        members = sorted((row for row in rows if row[1] == group), key=lambda row: (row[0] is not None, row[0]))
        groups.append((members, *tree([leaf(row) for row in members])))
    root, above = tree([subroot for _, subroot, _ in groups])
    for (members, subroot, siblings), upper in zip(groups, above):
        expected += [(row[0], leaf(row), subroot, root, sha(own + upper)) for row, own in zip(members, siblings)]
    order = lambda row: (row[2], row[1])
    assert sorted((tuple(row)[:5] for row in found), key=order) == sorted(expected, key=order)
    assert [row.key for row in found if not row.verified] == [4999]
    assert all(row.verified == (row.folded_root == root) for row in found)


def test_empty_table(spark, scratch_dir):
    rows = spark.createDataFrame([], "id long, group string, leaf string, presented string")
    assert manifest.check(manifest.build(rows, "group", "id", f"{scratch_dir}/m")).count() == 0
