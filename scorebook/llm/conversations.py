"""Repair the turn structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn and then user and assistant turns in alternation. Each
row is kept, given the other role, or deleted, and turns with empty text may be inserted. The costs of what is still
to come, for each state of the conversation, are a Viterbi recursion from its end. Long conversations are cut into
chunks. All chunks start at once from a guess of the costs behind them. Then chunks whose guess was wrong run again
from the costs that the next chunk found, until those differ only by a constant from what was assumed: a constant
changes no decision. The edits follow from the start, by the least costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from scorebook.settings import checkpoint

#: Turns that share a chunk.
CHUNK_TURNS = 4096

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

# States: nothing yet; after a system, a user, an assistant turn. A conversation may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of the one role, user or assistant, that may follow a state.
NEXT = (USER, USER, ASSISTANT, USER)
#: Costs at the end of a conversation: turns that are missing are inserted.
END_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)

BLANK, DUPLICATE = "-", "="
WHITE_SPACE = " \t\n\v\f\r"
#: Initials that may follow each other.
LEGAL_PAIRS = ("su", "ua", "au")

Costs = tuple[int, int, int, int]


def kept_state(state: int, role: str) -> int | None:
    """The state after a row that keeps its role, or None where it may not."""
    if role == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if role == (None, None, "u", "a")[NEXT[state]] else None


def costs_before(rows: list[str], costs: Costs) -> list[Costs]:
    """Costs before each of ``rows`` and behind the last, given those behind the last.

    A row is its role's initial (``o`` for other ones than ``s``, ``u`` and ``a``), in upper case where its text is
    truncated; or ``-`` for a blank and ``=`` for a duplicate one, which must go."""
    found = [costs]
    for row in reversed(rows):
        costs = _costs_before(row, costs)
        found.append(costs)
    return found[::-1]


def _costs_before(row: str, after: Costs) -> Costs:
    costs = [cost + DELETE_COST for cost in after]
    if row not in "-=":
        extra = TRUNCATED_COST if row.isupper() else 0
        for state in range(4):
            kept = kept_state(state, row.lower())
            costs[state] = min(
                costs[state], after[NEXT[state]] + REROLE_COST + extra, *([] if kept is None else [after[kept] + extra])
            )
    user, assistant = costs[USER], costs[ASSISTANT]
    costs[USER], costs[ASSISTANT] = min(user, assistant + INSERT_COST), min(assistant, user + INSERT_COST)
    for state in (START, SYSTEM):
        costs[state] = min(costs[state], costs[USER] + INSERT_COST)
    return tuple(costs)


def alike(costs: Costs, others: Costs) -> bool:
    """Whether the two differ only by a constant."""
    return len({a - b for a, b in zip(costs, others)}) == 1


def fix_up(rows: list[str], assumed: Costs, found: Costs, actual: Costs) -> Costs:
    """Costs before ``rows`` given the ``actual`` ones behind them, but for a constant. From those ``assumed`` before,
    ``found`` came out; it holds as soon as the two runs are alike."""
    for row in reversed(rows):
        if alike(assumed, actual):
            return found
        assumed, actual = _costs_before(row, assumed), _costs_before(row, actual)
    return actual


def edits(rows: list[str], costs: list[Costs], state: int) -> Iterator[tuple[str, int]]:
    """Cheapest edits of ``rows`` from ``state`` on, each with the state after it; of equally cheap ones that whose
    letters come first. ``costs`` are those of ``costs_before``."""
    for row, here, after in zip(rows, costs, costs[1:]):
        extra = TRUNCATED_COST if row.isupper() else 0
        while after[state] + DELETE_COST != here[state] and here[NEXT[state]] + INSERT_COST == here[state]:
            state = NEXT[state]
            yield INSERT, state
        if after[state] + DELETE_COST == here[state]:
            yield DELETE, state
            continue
        kept = kept_state(state, row.lower())
        keeps = kept is not None and after[kept] + extra == here[state]
        state = kept if keeps else NEXT[state]
        yield (KEEP if keeps else REROLE), state


def closing_edits(state: int) -> Iterator[tuple[str, int]]:
    while END_COSTS[state]:
        state = NEXT[state]
        yield INSERT, state


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while taken := list(islice(rows, 5000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*taken), schema)], schema=schema)


def _arrow_schema(df: DataFrame, **more: pa.DataType) -> pa.Schema:
    return pa.schema([("conv_id", to_arrow_type(df.schema["conv_id"].dataType)), *more.items()])


def _classified(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``conv_id, chunk, rows, assumed, found`` of each chunk, from its texts in order, led by those seen earlier."""
    for (conversation, chunk), records in groupby(_records(batches), key=itemgetter(0, 1)):
        seen, rows = set(), []
        for _, _, _, role, text, seen_digest in records:
            if seen_digest is not None:
                seen.add((role, seen_digest))
                continue
            visible, key = text.strip(WHITE_SPACE), (role, hashlib.md5(text.encode()).hexdigest())
            initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
            if not visible:
                rows.append(BLANK)
            elif key in seen:
                rows.append(DUPLICATE)
            else:
                rows.append(initial if visible[-1] in ".!?" else initial.upper())
            seen.add(key)
        yield conversation, chunk, "".join(rows), END_COSTS, costs_before(rows, END_COSTS)[0]


def _chunks(turns: DataFrame) -> DataFrame:
    """``conv_id, chunk, rows, assumed``: the kind of each row in each chunk, and the costs behind the chunk."""
    keys = ["conv_id", "role", F.md5(F.col("text").cast("binary")).alias("seen")]
    places = turns.groupBy(*keys).agg(F.array_sort(F.collect_set("chunk")).alias("chunks")).where("size(chunks) > 1")
    later = F.explode(F.slice("chunks", 2, F.size("chunks") - 1)).alias("chunk")
    seen = places.select("conv_id", later, "role", "seen")
    rows = turns.unionByName(seen, allowMissingColumns=True).select("conv_id", "chunk", "turn", "role", "text", "seen")
    ordered = rows.repartition("conv_id", "chunk").sortWithinPartitions(
        "conv_id", "chunk", F.col("seen").desc_nulls_last(), "turn", "role", "text"
    )
    costs = pa.list_(pa.int64())
    schema = _arrow_schema(turns, chunk=pa.int64(), rows=pa.string(), assumed=costs, found=costs)
    ddl = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, chunk long, rows string, assumed array<long>, found array<long>"
    chunks = checkpoint(ordered.mapInArrow(lambda batches: _in_batches(_classified(batches), schema), ddl))

    def run_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = ((c, k, rows, actual, fix_up(rows, assumed, found, actual))
                 for c, k, rows, assumed, found, actual in _records(batches))
        return _in_batches(again, schema)

    end, order = F.array(*map(F.lit, END_COSTS)).cast("array<long>"), Window.partitionBy("conv_id").orderBy("chunk")
    while True:
        chunks = chunks.withColumn("actual", F.coalesce(F.lead("found").over(order), end))
        shifts = F.array_distinct(F.zip_with("assumed", "actual", lambda a, b: a - b))
        if not chunks.where(F.size(shifts) > 1).limit(1).count():
            return chunks.drop("actual", "found")
        chunks = checkpoint(chunks.mapInArrow(run_again, ddl))


def _edited(records: Iterator[tuple]) -> Iterator[tuple[str, str, str | None, str | None, tuple | None]]:
    """Edits of one conversation, ``edit, kind, role, text, row``: the role and text are those of the repaired turn, or
    None where none is left; an inserted turn has no row."""
    state, planned, kinds = START, iter(()), iter(())

    def inserted() -> tuple:
        return INSERT, "", "user" if state == USER else "assistant", "", None

    for row in records:
        _, _, rows, costs, _, role, text = row
        if rows is not None:
            planned, kinds = edits(rows, costs_before(rows, tuple(costs)), state), iter(rows)
            continue
        edit, state = next(planned)
        while edit == INSERT:
            yield inserted()
            edit, state = next(planned)
        if edit == DELETE:
            role_left = text = None
        elif edit == KEEP:
            role_left = role
        else:
            role_left = "user" if state == USER else "assistant"
        yield edit, next(kinds), role_left, text, row
    for _, state in closing_edits(state):
        yield inserted()


def _by_conversation(turns: DataFrame) -> DataFrame:
    """Rows of a conversation in order, each chunk's led by what ``_chunks`` found for it."""
    rows = _chunks(turns).unionByName(turns, allowMissingColumns=True)
    rows = rows.select("conv_id", "chunk", "rows", "assumed", "turn", "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "chunk", F.col("rows").desc_nulls_last(), "turn", "role", "text"
    )


def _turns(rows: DataFrame) -> DataFrame:
    # rows without a turn come first
    chunk = F.coalesce(F.floor(F.col("turn") / CHUNK_TURNS), F.lit(-(1 << 62))).cast("long")
    blank = F.lit(" ")
    return rows.select(
        "conv_id", chunk.alias("chunk"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"),
    )


def repaired_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, place, turn, role, text, edit``: the turns of each repaired conversation, numbered from 0. ``turn`` is
    that of the row a turn comes from, ``edit`` is K (kept), R (given the other role) or I (inserted, without text).

    ``rows`` has ``conv_id, turn, role, text``. They stand in order of ``turn``, nulls first, then ``role`` and ``text``.
    A null role or text counts as one blank. Rows without visible text, and those whose role and text an earlier row
    of the conversation has, are deleted. Keeping a text that doesn't end in ``.``, ``!`` or ``?`` costs 5.
    """
    turns = _turns(rows)
    schema = _arrow_schema(turns, place=pa.int64(), turn=pa.int64(), role=pa.string(), text=pa.string(), edit=pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, records in groupby(_records(batches), key=itemgetter(0)):
            left = (step for step in _edited(records) if step[0] != DELETE)
            for place, (edit, _, role, text, row) in enumerate(left):
                yield conversation, place, row and row[4], role, text, edit

    ddl = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, turn long, role string, text string, edit string"
    return _by_conversation(turns).mapInArrow(lambda batches: _in_batches(run(batches), schema), ddl)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repairs(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows`` (see ``repaired_turns``): what was wrong with it, how it was repaired,
    and a checksum of the result.

    ``gaps``: turn numbers missing between the first and the last. ``blank``, ``duplicate``, ``truncated``: rows by
    their first fault. ``illegal``: neighbours whose roles may not follow each other. ``cost`` and ``audit``: the edits, a
    letter for each (D: deleted; see ``repaired_turns``). ``repaired_sha256``: of ``role:text``, joined by line feeds.
    The checksum takes a conversation's turns one after another, so one task reads them; it holds none but the edits.
    """
    turns = _turns(rows)
    counts = {name: pa.int64() for name in COUNTS}
    schema = _arrow_schema(turns, **counts, audit=pa.string(), repaired_sha256=pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, records in groupby(_records(batches), key=itemgetter(0)):
            yield conversation, *_summary(_edited(records))

    ddl = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {''.join(f'{name} long, ' for name in COUNTS)}"
    return _by_conversation(turns).mapInArrow(
        lambda batches: _in_batches(run(batches), schema), f"{ddl}audit string, repaired_sha256 string"
    )


def _summary(steps: Iterator[tuple]) -> tuple:
    checksum, audit, separator = hashlib.sha256(), [], ""
    blank = duplicate = truncated = illegal = cost = distinct = 0
    first = last = before = None
    for edit, kind, role, text, row in steps:
        audit.append(edit)
        if edit != DELETE:
            checksum.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        cost += {DELETE: DELETE_COST, INSERT: INSERT_COST, KEEP: 0, REROLE: REROLE_COST}[edit]
        if row is None:
            continue
        turn, initial = row[4], row[5][:1]
        blank += kind == BLANK
        duplicate += kind == DUPLICATE
        truncated += kind.isupper()
        cost += TRUNCATED_COST * (kind.isupper() and edit != DELETE)
        illegal += before is not None and before + initial not in LEGAL_PAIRS
        before = initial
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
    gaps = 0 if first is None else last - first + 1 - distinct
    return gaps, blank, duplicate, truncated, illegal, cost, "".join(audit), checksum.hexdigest()
