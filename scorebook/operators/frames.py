"""General DataFrame helpers: bulk rename, bulk lenient cast, delimited split, union, preview."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from scorebook.functions.casts import lenient_cast


def rename_columns(df: DataFrame, name_map: Mapping[str, str]) -> DataFrame:
    """Rename all at once, keeping column order; swaps work, unknown keys are ignored.

    (Chained ``withColumnRenamed`` would turn a swap of ``a`` and ``b`` into ``a, a``.)
    """
    return df.toDF(*[name_map.get(c, c) for c in df.columns])


def cast_columns(df: DataFrame, types: Mapping[str | DataType, Sequence[str]]) -> DataFrame:
    """Cast columns in place, given ``{type: [columns]}``; values that do not convert become
    NULL instead of failing. A column listed under two types takes the last one."""
    target: dict[str, str] = {}
    for t, cols in types.items():
        if isinstance(cols, str):  # would be read letter by letter
            raise TypeError(f"columns of type {t} must be in a list: [{cols!r}]")
        name = t.simpleString() if isinstance(t, DataType) else str(t)
        for c in cols:
            target[c] = name
    return df.withColumns({c: _cast_any(df, c, t) for c, t in target.items()})


def _cast_any(df: DataFrame, column: str, type_name: str):
    """Text goes through the lenient text casts; other types use ``try_cast``, which drops a
    fraction toward zero and gives NULL when the value does not fit."""
    if dict(df.dtypes)[column] == "string":
        return lenient_cast(F.col(column), type_name)
    return F.col(column).try_cast(type_name)


def split_column(
    df: DataFrame,
    column: str,
    width: int | None = None,
    delimiter: str = ",",
    prefix: str | None = None,
) -> DataFrame:
    """Append ``prefix0 .. prefix{width-1}``: the pieces of ``column`` split at every
    ``delimiter`` (quotes have no meaning). A missing piece is NULL, pieces past ``width`` are
    dropped, and NULL input gives NULL pieces. Without ``width`` the widest row decides (one
    small aggregate); an empty table then gets no piece columns."""
    pieces = F.split(F.col(column), "\\Q" + delimiter + "\\E", -1)
    if width is None:
        width = df.agg(F.max(F.size(pieces))).first()[0] or 0
    prefix = prefix if prefix is not None else column
    return df.withColumns({f"{prefix}{i}": F.get(pieces, i) for i in range(width)})


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Positional UNION ALL of any number of DataFrames (the list is left unchanged)."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    return functools.reduce(DataFrame.union, dfs)


def preview(df: DataFrame, order_cols: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order_cols`` order (a top-n sort, not a full sort)."""
    return df.orderBy(*order_cols).limit(n)
