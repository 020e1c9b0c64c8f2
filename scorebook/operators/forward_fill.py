"""Forward fill of header values along ordered sequences, without one task per sequence.

Each row takes ``value`` from the latest header row (``is_header``) at or before it in its
sequence (the rows sharing ``partition_cols``, ordered by ``order_col``). This is what a
``last(..., ignorenulls) OVER (PARTITION BY seq ORDER BY pos)`` window computes, but such a
window sends a whole sequence to one task, and a single event file may hold a large share of
all rows. Here the order column is cut into fixed-width blocks:

1. one aggregate finds, per block, the latest header inside it (map-side partial aggregation
   leaves one row per block, and only header rows carry data);
2. the latest header of all earlier blocks is carried into each block, by the same blocked
   fill applied to the block summary (one row per block), so even a sequence of billions of
   rows never forms a large window group at any level;
3. the carry joins back on ``(sequence, block)`` and a running window inside each block (at
   most ``block_size`` distinct positions per group) finishes the fill.

Groups are therefore bounded by ``block_size`` however skewed the sequences are. The carry
table is small (one row per block), so it is broadcast unless there are very many blocks. The rows
are shuffled exactly once, by ``(sequence, block)`` as the block window needs them, to as many
tasks as their number asks for, so that none sorts more as the input grows. Callers whose
header test is cheaper than their full row preparation should express ``is_header`` and
``value`` on raw columns, so the summary scan does not pay for the full preparation.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook import settings
from scorebook.operators.offsets import exclusive_prefix_sum
from scorebook.operators.spread import LOOKUP_ROWS, spread

# Rows per block: the window operator keeps a group of up to 4096 rows in its in-memory buffer.
DEFAULT_BLOCK_SIZE = 1 << 12
# Levels of blocks: the carry between blocks is itself a blocked forward fill over the block
# summary, so with two levels a window group never exceeds one block even for a sequence of
# block_size ** 3 rows; beyond that the top-level groups grow slowly (rows / block_size ** 2).
DEFAULT_LEVELS = 2


@dataclass(frozen=True)
class Fill:
    """One value to carry: ``out_col`` gets ``value`` of the latest row where ``is_header``;
    ``found_col`` (optional) is true where such a header exists at or before the row."""

    out_col: str
    is_header: Column
    value: Column
    found_col: str | None = None


def block_of(order_col: Column, block_size: int) -> Column:
    """Exact floor division of an integral order column by a power-of-two block size (an
    arithmetic shift, so negative positions and the full 64-bit range work; NULL stays NULL)."""
    if block_size < 1 or block_size & (block_size - 1):
        raise ValueError(f"block_size must be a power of two, got {block_size}")
    return F.shiftright(order_col.cast("long"), block_size.bit_length() - 1)


def _null_safe_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def forward_fill_many(
    df: DataFrame,
    *,
    partition_cols: Sequence[str],
    order_col: str,
    fills: Sequence[Fill],
    block_size: int = DEFAULT_BLOCK_SIZE,
    block_aggs: Sequence[Column] = (),
    carry_transform: Callable[[DataFrame], DataFrame] | None = None,
    drop_repeats: bool = False,
    null_safe_keys: bool = False,
    checkpoint_blocks: bool = True,
    levels: int = DEFAULT_LEVELS,
    distinct_positions: bool = False,
    keep: Column | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Apply several fills over the same sequences in one pass.

    Headers are matched on ties of ``order_col`` too (a header and a plain row at the same
    position see each other). Rows with a NULL order get NULL. ``block_aggs`` are extra
    aggregates computed in the block summary, and ``carry_transform`` may add columns to the
    per-block carry table (keyed by ``partition_cols`` plus ``_ff_block``); those columns reach
    every row through the same join. ``drop_repeats`` keeps one row per (sequence, order)
    position, for inputs whose repeated rows are exact copies. ``null_safe_keys`` treats NULL
    partition values as one sequence; leave it off when they are never NULL, so the join keeps
    the block window's partitioning. ``levels`` is the depth of the block hierarchy (1: a
    plain window over the block summary). ``distinct_positions`` promises that rows sharing a
    position in a sequence are exact copies, which allows a cheaper window frame.

    ``keep`` drops other rows (but for headers) before they are shuffled; blocks still count them. ``rows`` is about how
    many rows ``df`` has; otherwise they are counted with the blocks.
    """
    pcols = list(partition_cols)
    keys = [*pcols, "_ff_block"]
    order = F.col(order_col)
    base = df.withColumn("_ff_block", block_of(order, block_size))
    hdr_cols = []
    for i, f in enumerate(fills):
        name = f"_ff_hdr{i}"
        is_header = f.is_header & order.isNotNull()
        base = base.withColumn(name, F.when(is_header, F.struct(order.cast("long").alias("o"), f.value.alias("v"))))
        hdr_cols.append(name)

    # 1. latest header per block. The summary has one row per block, so it is checkpointed
    #    (reliably, in the session's checkpoint directory): the carry and anything derived
    #    from it then read it once instead of re-running the scan for each use.
    # (``max`` over a struct would need a sort-based aggregate with a full map-side sort; a
    # block holds at most ``block_size`` headers, so collecting them is bounded and hashes.)
    blocks = base.groupBy(*keys).agg(
        *[F.array_max(F.collect_list(h)).alias(f"_ff_last{i}") for i, h in enumerate(hdr_cols)],
        F.count("*").alias("_ff_rows"),
        *block_aggs,
    )
    known = None
    if checkpoint_blocks and settings.has_checkpoint_dir(df.sparkSession):
        blocks = settings.checkpoint(blocks)
        rows, known = blocks.agg(F.coalesce(F.sum("_ff_rows"), F.lit(0)), F.count("*")).first()
    blocks = blocks.drop("_ff_rows")
    # 2. carry from all earlier blocks of the same sequence
    carried = _carry_from_earlier_blocks(blocks, pcols, len(fills), block_size, levels, null_safe_keys, known)
    carry = blocks.drop(*[f"_ff_last{i}" for i in range(len(fills))])
    if null_safe_keys:
        carry = carry.join(carried, on=_null_safe_condition(carry, carried, keys), how="left").select(
            carry["*"], *[carried[f"_ff_carry{i}"] for i in range(len(fills))]
        )
    else:
        many = known is not None and known > LOOKUP_ROWS
        carry = (spread(carry, known, *keys) if many else carry).join(carried, on=keys, how="left")
    if carry_transform is not None:
        carry = carry_transform(carry)

    # 3. join the carry back and finish inside the block; headers stay for the rows after them
    if keep is not None:
        base = base.where(functools.reduce(Column.__or__, [F.col(h).isNotNull() for h in hdr_cols], keep))
    if null_safe_keys:
        joined = base.join(carry, on=_null_safe_condition(base, carry, keys), how="left")
        joined = joined.select(base["*"], *[carry[c] for c in carry.columns if c not in keys])
    else:
        if rows is not None:
            base = spread(base, rows, *keys)
            carry = F.broadcast(carry) if known is not None and known <= LOOKUP_ROWS else carry
        joined = base.join(carry, on=keys, how="left")
    # With distinct positions (or exact copies at a position) a running maximum over a ROWS
    # frame is exact and much cheaper; otherwise a RANGE frame lets rows at one position see
    # every header there.
    in_block = Window.partitionBy(*keys).orderBy(order)
    if distinct_positions:
        within = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        within = in_block.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined
    for i, f in enumerate(fills):
        latest = F.coalesce(F.max(hdr_cols[i]).over(within), F.col(f"_ff_carry{i}"))
        out = out.withColumn(f"_ff_latest{i}", F.when(F.col("_ff_block").isNotNull(), latest))
    if drop_repeats:
        out = out.withColumn("_ff_prev", F.lag(order).over(in_block))
        out = out.where(F.col("_ff_prev").isNull() | (F.col("_ff_prev") != order)).drop("_ff_prev")
    for i, f in enumerate(fills):
        out = out.withColumn(f.out_col, F.col(f"_ff_latest{i}.v"))
        if f.found_col:
            out = out.withColumn(f.found_col, F.col(f"_ff_latest{i}").isNotNull())
    drop = hdr_cols + [f"_ff_carry{i}" for i in range(len(fills))] + [f"_ff_latest{i}" for i in range(len(fills))]
    return out.drop(*drop)


def _carry_from_earlier_blocks(
    blocks: DataFrame, pcols: list[str], n: int, block_size: int, levels: int, null_safe_keys: bool,
    known: int | None,
) -> DataFrame:
    """Per block, the latest header struct of all strictly earlier blocks of its sequence.

    With one level this is a window over the block summary. With more, it is a forward fill
    over the summary itself: each block contributes a header at position ``2*block`` and a
    probe at ``2*block - 1``, so the probe sees exactly the blocks before it."""
    last = [f"_ff_last{i}" for i in range(n)]
    if levels <= 1:
        earlier = Window.partitionBy(*pcols).orderBy("_ff_block").rowsBetween(Window.unboundedPreceding, -1)
        return blocks.select(
            *pcols, "_ff_block", *[F.max(c).over(earlier).alias(f"_ff_carry{i}") for i, c in enumerate(last)]
        )
    headers = blocks.select(
        *pcols, (F.col("_ff_block") * 2).alias("_ff_pos"), F.lit(False).alias("_ff_probe"), *last
    )
    probes = blocks.select(
        *pcols,
        (F.col("_ff_block") * 2 - 1).alias("_ff_pos"),
        F.lit(True).alias("_ff_probe"),
        *[F.lit(None).cast(blocks.schema[c].dataType).alias(c) for c in last],
    )
    fills = [Fill(f"_ff_prior{i}", F.col(c).isNotNull() & ~F.col("_ff_probe"), F.col(c)) for i, c in enumerate(last)]
    filled = forward_fill_many(
        headers.unionByName(probes),
        partition_cols=pcols,
        order_col="_ff_pos",
        fills=fills,
        block_size=block_size,
        null_safe_keys=null_safe_keys,
        checkpoint_blocks=False,
        levels=levels - 1,
        distinct_positions=True,
        rows=2 * known if known is not None and known > LOOKUP_ROWS else None,
    )
    return filled.where(F.col("_ff_probe")).select(
        *pcols,
        F.shiftright(F.col("_ff_pos") + 1, 1).alias("_ff_block"),
        *[F.col(f"_ff_prior{i}").alias(f"_ff_carry{i}") for i in range(n)],
    )


def forward_fill(
    df: DataFrame,
    *,
    partition_cols: Sequence[str],
    order_col: str,
    is_header: Column,
    value: Column,
    out_col: str,
    found_col: str | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
    block_aggs: Sequence[Column] = (),
    carry_transform: Callable[[DataFrame], DataFrame] | None = None,
    drop_repeats: bool = False,
    null_safe_keys: bool = False,
    checkpoint_blocks: bool = True,
    levels: int = DEFAULT_LEVELS,
    distinct_positions: bool = False,
    keep: Column | None = None,
) -> DataFrame:
    """Add ``out_col``: ``value`` of the latest header at or before each row of its sequence
    (see ``forward_fill_many`` for the options). The result keeps ``_ff_block``, and any
    columns added by ``carry_transform``, for the caller; drop them when done."""
    return forward_fill_many(
        df,
        partition_cols=partition_cols,
        order_col=order_col,
        fills=[Fill(out_col, is_header, value, found_col)],
        block_size=block_size,
        block_aggs=block_aggs,
        carry_transform=carry_transform,
        drop_repeats=drop_repeats,
        null_safe_keys=null_safe_keys,
        checkpoint_blocks=checkpoint_blocks,
        levels=levels,
        distinct_positions=distinct_positions,
        keep=keep,
    )


def sequence_number(
    df: DataFrame,
    *,
    partition_cols: Sequence[str],
    order_col: str,
    out_col: str,
    tie_cols: Sequence[str] = (),
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """1-based position of each row in its sequence by ``order_col``, then ``tie_cols`` (rows equal in
    all of them in arbitrary order). Rows are numbered inside blocks; each block adds the row count of all
    earlier blocks of its sequence, taken from a distributed prefix sum over the block counts
    in (sequence, block) order minus the sum before the sequence's first block. No sequence is
    ranked in a single task. Partition values must not be NULL."""
    pcols = list(partition_cols)
    keys = [*pcols, "_sn_block"]
    base = df.withColumn("_sn_block", block_of(F.col(order_col), block_size))
    counts = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_sn_rows"))
    running = exclusive_prefix_sum(counts, keys, "_sn_rows", "_sn_global")
    starts = running.groupBy(*pcols).agg(F.min("_sn_global").alias("_sn_start"))
    carry = running.join(starts, pcols).select(*keys, (F.col("_sn_global") - F.col("_sn_start")).alias("_sn_before"))
    joined = base.join(carry, on=keys, how="left")
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(order_col, *tie_cols))
    return joined.withColumn(out_col, (F.col("_sn_before") + local).cast("long")).drop("_sn_block", "_sn_before")
