import random

import pytest
from pyspark.sql import functions as F

from scorebook.operators import (
    Fill,
    cast_columns,
    exclusive_prefix_sum,
    forward_fill,
    forward_fill_many,
    pivot_first,
    preview,
    rename_columns,
    sequence_number,
    split_column,
    union_all,
)
from scorebook.operators.pivot import check_case_clashes


def _random_rows(seed, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice(["a", "b", "c", None])
        order = rng.choice([None] + list(range(-30, 120)))  # repeats, negatives and NULL orders
        is_header = rng.random() < 0.15
        value = rng.choice([None, "v1", "v2", "v3"])
        rows.append((i, key, order, is_header, value))
    return rows


def _brute_fill(rows):
    """Latest header at or before each row; among headers at one position the greatest value
    wins (NULL lowest), which is the operator's tie rule."""
    out = {}
    for rid, key, order, _h, _v in rows:
        if order is None:
            out[rid] = (None, False)
            continue
        headers = [(o2, (v2 is not None, v2 or ""), v2) for _, k2, o2, h2, v2 in rows
                   if h2 and k2 == key and o2 is not None and o2 <= order]
        out[rid] = (max(headers)[2], True) if headers else (None, False)
    return out


@pytest.mark.parametrize("seed,block", [(1, 4), (2, 8), (3, 1 << 18)])
def test_forward_fill_matches_brute_force(spark, seed, block):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, "rid long, k string, o long, h boolean, v string")
    got = forward_fill(
        df, partition_cols=["k"], order_col="o", is_header=F.col("h"), value=F.col("v"),
        out_col="filled", found_col="found", block_size=block, null_safe_keys=True,
    ).select("rid", "filled", "found").collect()
    expected = _brute_fill(rows)
    assert len(got) == len(rows)
    assert {r.rid: (r.filled, r.found) for r in got} == expected


def test_forward_fill_many_and_unique_positions(spark):
    rows = [("g", i, "h1" if i % 5 == 0 else ("h2" if i % 7 == 0 else "p"), f"x{i}") for i in range(1, 60)]
    df = spark.createDataFrame(rows, "g string, o long, kind string, v string")
    out = forward_fill_many(
        df, partition_cols=["g"], order_col="o",
        fills=[Fill("a", F.col("kind") == "h1", F.col("v")), Fill("b", F.col("kind") == "h2", F.col("v"))],
        block_size=8,
    ).orderBy("o").collect()
    for r in out:
        a = max((i for i in range(1, r.o + 1) if i % 5 == 0), default=None)
        b = max((i for i in range(1, r.o + 1) if i % 7 == 0 and i % 5 != 0), default=None)
        assert r.a == (f"x{a}" if a else None)
        assert r.b == (f"x{b}" if b else None)


def test_forward_fill_drop_repeats(spark):
    rows = [("f", 1, True, "g1"), ("f", 1, True, "g1"), ("f", 2, False, None), ("f", 2, False, None), ("f", 9, False, None)]
    df = spark.createDataFrame(rows, "f string, o long, h boolean, v string")
    out = forward_fill(df, partition_cols=["f"], order_col="o", is_header=F.col("h"), value=F.col("v"),
                       out_col="g", block_size=2, drop_repeats=True).orderBy("o").collect()
    assert [(r.o, r.g) for r in out] == [(1, "g1"), (2, "g1"), (9, "g1")]


def test_sequence_number_is_dense_per_sequence(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y", "z"]), i * 3 + rng.randint(0, 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o long")
    out = sequence_number(df, partition_cols=["k"], order_col="o", out_col="seq", block_size=16).collect()
    for k in "xyz":
        mine = sorted((r.o, r.seq) for r in out if r.k == k)
        assert [s for _, s in mine] == list(range(1, len(mine) + 1))


def test_exclusive_prefix_sum(spark):
    rows = [(f"file{i:03d}", (i * 7) % 11 + 1) for i in range(200)]
    df = spark.createDataFrame(rows, "name string, size long")
    out = {r.name: r.before for r in exclusive_prefix_sum(df, ["name"], "size", "before", num_ranges=7).collect()}
    running = 0
    for name, size in sorted(rows):
        assert out[name] == running
        running += size


def test_pivot_first_rules(spark):
    rows = [
        (1, 10, "click", 1.0), (1, 5, "click", None), (1, 7, "click", 3.0), (1, None, "view", 9.0),
        (1, None, "view", 2.0), (1, 3, "view", None), (2, 1, "other", 4.0), (None, 2, "signup", 5.0),
        (3, 4, "error", 6.0), (3, 4, "error", 0.5), (4, None, None, 1.0),
    ]
    df = spark.createDataFrame(rows, "user_id long, event_id long, event_type string, value double")
    out = {r.user_id: r for r in pivot_first(df, ["user_id"], "event_type", "value", "event_id", ["click", "error", "signup", "view"]).collect()}
    assert out[1].click == 3.0 and out[1].view == 2.0
    assert out[2].click is None
    assert out[None].signup == 5.0
    assert out[3].error == 0.5
    assert set(out) == {1, 2, 3, 4, None}


def test_case_clash_is_reported():
    with pytest.raises(ValueError, match="differ only in case"):
        check_case_clashes(["temp", "Temp", "date"])


def test_rename_swap_cast_split_union_preview(spark):
    df = spark.createDataFrame(
        [(1, "a b  c d", "B1", "T1", 70000, 12.9), (2, None, "B2", "T2", 5, -3.7), (3, "solo", "B3", "T3", None, 3e12)],
        "k long, name string, p_brand string, p_type string, p_size int, price double",
    )
    swapped = rename_columns(df, {"p_brand": "p_type", "p_type": "p_brand", "missing": "x"})
    assert swapped.columns == ["k", "name", "p_type", "p_brand", "p_size", "price"]
    assert swapped.first().p_type == "B1"
    cast = cast_columns(swapped, {"smallint": ["p_size"], "int": ["price"]}).orderBy("k").collect()
    assert [r.p_size for r in cast] == [None, 5, None]
    assert [r.price for r in cast] == [12, -3, None]
    with pytest.raises(TypeError):
        cast_columns(df, {"int": "price"})
    pieces = split_column(df, "name", width=3, delimiter=" ", prefix="piece").orderBy("k").collect()
    assert [(r.piece0, r.piece1, r.piece2) for r in pieces] == [("a", "b", ""), (None, None, None), ("solo", None, None)]
    widest = split_column(df.select("k", "name"), "name", delimiter=" ")
    assert widest.columns[-1] == "name4"
    parts = [df.where(F.col("k") == i) for i in (1, 2, 3)]
    assert union_all(parts).count() == 3 and len(parts) == 3
    with pytest.raises(ValueError):
        union_all([])
    assert [r.k for r in preview(df, ["k"], 2).collect()] == [1, 2]
