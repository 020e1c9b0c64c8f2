"""Decode play notation: what each play was, and where it took the batter and every runner.

A play such as ``64(1)3/GDP.3-H`` has codes before the first ``/`` or ``.`` (joined by ``+`` or ``;``) and
runner advances after the first ``.`` (joined by ``;``). Each part yields moves, two characters each: who
(``B`` for the batter, or the base of a runner) and where to (a base, ``H`` for home, ``X`` for out). The
last move of each counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Where a play takes the batter, by its code.
BATTER_TO = {
    "S": "1", "E": "1", "FC": "1", "C": "1", "W": "1", "I": "1", "IW": "1", "HP": "1",
    "D": "2", "DGR": "2", "T": "3", "H": "H", "HR": "H", "K": "X",
}
#: Codes that by themselves move nobody.
NO_MOVE = ("NP", "WP", "PB", "BK", "DI", "OA", "FLE")


def _moves(*moves: Column | str) -> Column:
    return F.array(*[F.lit(m) if isinstance(m, str) else m for m in moves]).cast("array<string>")


def code_moves(code: Column) -> Column:
    """Moves of one code; NULL for an unknown one."""
    letters = F.regexp_extract(code, "^[A-Z]+", 0)
    batter_to = F.create_map(*[F.lit(x) for pair in BATTER_TO.items() for x in pair])
    base = F.regexp_extract(code, "^(?:SB|POCS|CS)([23H])", 1)
    runner = F.translate(base, "23H", "123")
    error = code.contains("E")
    named = F.transform(F.regexp_extract_all(code, F.lit(r"\(([B123])\)"), 1), lambda who: F.concat(who, F.lit("X")))
    batter = F.when(F.array_contains(named, "BX"), _moves()).when(code.rlike("[0-9]$"), _moves("BX")).otherwise(_moves("B1"))
    return (
        F.when(letters.isin(*BATTER_TO), _moves(F.concat(F.lit("B"), F.try_element_at(batter_to, letters))))
        .when(letters.isin(*NO_MOVE), _moves())
        .when(code.rlike("^SB[23H]"), _moves(F.concat(runner, base)))
        .when(code.rlike("^(PO)?CS[23H]"), F.when(error, _moves()).otherwise(_moves(F.concat(runner, F.lit("X")))))
        .when(code.rlike("^PO[123]"), F.when(error, _moves()).otherwise(_moves(F.concat(F.substring(code, 3, 1), F.lit("X")))))
        .when(code.rlike("^[0-9]"), F.when(error, _moves("B1")).otherwise(F.concat(named, batter)))
    )


def advance_moves(advance: Column) -> Column:
    """The move of one advance, ``1-3`` or ``2XH``; a runner put out is safe where an error follows."""
    who, to = F.substring(advance, 1, 1), F.substring(advance, 3, 1)
    safe = advance.rlike("^.-") | advance.rlike("^...*E[0-9]")
    return F.when(advance.rlike("^[B123][-X][123H]"), _moves(F.concat(who, F.when(safe, to).otherwise(F.lit("X")))))


def play_outcomes(plays: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row for each of ``plays``: ``source_file, line_no, game_id, player_id, event, batter_to, runner1_to,
    runner2_to, runner3_to``. ``event`` is the first code's letters (``OUT`` where fielders' numbers come
    first). Who stays has NULL; a play with a part that is not known has NULL throughout.
    ``keep`` names columns of ``plays`` to carry behind these."""
    halves = F.split(F.translate("play_description", "!?#", ""), r"\.", 2)
    codes = F.split(F.get(F.split(F.get(halves, 0), "/", 2), 0), "[+;]")
    advances = F.coalesce(F.split(F.get(halves, 1), ";"), _moves())
    parts = F.concat(F.transform(codes, code_moves), F.transform(advances, advance_moves))
    keys = ["source_file", "line_no", "game_id", "player_id"]
    # flatten gives NULL when any part is NULL
    moved = plays.select(*keys, *keep, F.get(codes, 0).alias("code"), F.flatten(parts).alias("moves"))
    event = F.when(F.col("code").rlike("^[0-9]"), F.lit("OUT")).otherwise(
        F.regexp_extract("code", "^(SB|POCS|CS|[A-Z]+)", 1)
    )

    def last(who: str) -> Column:
        return F.substring(F.try_element_at(F.filter("moves", lambda move: move.startswith(who)), F.lit(-1)), 2, 1)

    return moved.select(
        *keys,
        F.when(F.col("moves").isNotNull(), event).alias("event"),
        last("B").alias("batter_to"),
        *[last(base).alias(f"runner{base}_to") for base in "123"],
        *keep,
    )
