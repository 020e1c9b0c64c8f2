"""Key-value pivot: one row per group, one column per key, the first non-NULL value wins.

"First" is by an order column (lowest wins, NULL orders last, ties broken by the smallest
value), so the result does not depend on row order the way ``first()`` does. The first value of each
group and key is found on its own, so large groups are spread; each group then gathers one value for
each key. The work doesn't grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_first(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    value_col: str,
    order_col: str,
    keys: Iterable[str],
) -> DataFrame:
    """Pivot ``key_col``/``value_col`` pairs into one column per key in ``keys`` (in the given
    order). Rows whose key is not listed are ignored; a key with no value gives NULL."""
    keys = list(keys)
    value, order = F.col(value_col), F.col(order_col)
    groups = [F.col(c).alias(f"group{i}") for i, c in enumerate(group_cols)]
    names = [f"group{i}" for i in range(len(groups))]
    key = F.when(F.col(key_col).isin(keys), F.col(key_col)) if keys else F.lit(None).cast("string")
    candidate = F.when(value.isNotNull(), F.struct(order.isNull().alias("n"), order.alias("o"), value.alias("v")))
    firsts = df.select(*groups, key.alias("key"), candidate.alias("first")).groupBy(*names, "key").agg(F.min("first")["v"].alias("value"))
    entry = F.when(F.col("key").isNotNull() & F.col("value").isNotNull(), F.struct("key", "value"))
    gathered = firsts.groupBy(*names).agg(F.map_from_entries(F.collect_list(entry)).alias("values"))
    return gathered.select(
        *[F.col(name).alias(c) for name, c in zip(names, group_cols)],
        *[F.try_element_at("values", F.lit(k)).alias(k) for k in keys],
    )


def observed_keys(df: DataFrame, key_col: str) -> list[str]:
    """Distinct non-NULL keys, for pivots whose columns come from the data. Only these reach the driver,
    which holds the column names of any table."""
    return sorted(r[0] for r in df.where(F.col(key_col).isNotNull()).select(key_col).distinct().collect())


def check_case_clashes(keys: Iterable[str]) -> None:
    """Fail clearly when keys differ only in case: they cannot be separate Parquet columns."""
    by_lower: dict[str, list[str]] = {}
    for k in keys:
        by_lower.setdefault(k.lower(), []).append(k)
    clashes = sorted(sorted(v) for v in by_lower.values() if len(v) > 1)
    if clashes:
        listed = "; ".join(", ".join(repr(k) for k in group) for group in clashes)
        raise ValueError(f"pivot keys differ only in case and would collide as columns: {listed}")
