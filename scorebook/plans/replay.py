"""Replay games play by play: outs, runners and score after every play, and what follows from them.

Outs and bases clear with every half-inning, so half-innings are played on their own and scores are running sums of
their runs. What a move does to the runners is looked up in a table of all situations.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.forward_fill import forward_fill
from scorebook.operators.spread import lookup, spread
from scorebook.plans.outcomes import play_outcomes
from scorebook.plans.tables import game_events
from scorebook.settings import checkpoint

HOME = 4
BASES = {"1": 1, "2": 2, "3": 3, "H": HOME}
#: Where a move may lead; '' moves nobody.
MOVES = ("", *BASES, "X")
STATE_COLUMNS = ["outs", "runner1", "runner2", "runner3", "visitor_score", "home_score"]
#: What run expectancy depends on.
STATE = ("outs", "on_first", "on_second", "on_third")

HITS = {"S": 1, "D": 2, "DGR": 2, "T": 3, "H": 4, "HR": 4}
WALKS = ("W", "I", "IW")
#: Plate appearances that are never at-bats.
NO_AT_BAT = (*WALKS, "HP", "C")
PLATE_APPEARANCES = (*HITS, *NO_AT_BAT, "K", "E", "FC", "OUT")


def in_games(staged: DataFrame, event_type: str) -> DataFrame:
    """Staged records of one type with ``game_start`` (the ``record_id`` of their game's ``id`` record) and
    ``game_copy``, which numbers the ``id`` records of one ``game_id``. Records without a game are left out, those of
    type ``id`` stay. ``staged`` must hold both types."""
    records = staged.where(F.col("event_type").isin("id", event_type) & F.col("game_id").isNotNull())
    is_start = F.col("event_type") == "id"
    filled = forward_fill(
        records,
        partition_cols=["source_file"],
        order_col="line_no",
        is_header=is_start,
        value=F.col("record_id"),
        out_col="game_start",
        distinct_positions=True,
    )
    copy = F.row_number().over(Window.partitionBy("game_id").orderBy("record_id"))
    copies = records.where(is_start).select(F.col("record_id").alias("game_start"), copy.alias("game_copy"))
    return spread(filled, records.count(), "game_start").join(lookup(copies), "game_start")


def plays_by_game(staged: DataFrame) -> DataFrame:
    """``game_events`` with ``source_file, line_no`` and their game's ``game_start`` and ``game_copy``, see
    ``in_games``."""
    return game_events(in_games(staged, "play"), keep=("source_file", "line_no", "game_start", "game_copy"))


def advance(bases: dict[int, str], start: int, to: int) -> int:
    """Move who is on ``start`` (0: the batter) to ``to``. Runners ahead stay ahead, by the fewest bases needed.
    Changes ``bases`` and returns the runs scored."""
    moved = {to: bases.pop(start)}
    ahead = to
    for base in range(start + 1, HOME):
        if base in bases:
            ahead = max(base, ahead + 1)
            moved[ahead] = bases.pop(base)
    bases.update({base: who for base, who in moved.items() if base < HOME})
    return sum(base >= HOME for base in moved)


def _move_results() -> list[dict]:
    """What one move does, for every base it may start from, every move and all occupied bases, in the order of
    ``_move``. ``slots`` says for each base where its runner comes from, ``occupied`` has a bit for each base."""
    results = []
    for start in range(HOME):
        for to in MOVES:
            for occupied in range(1 << HOME):
                bases = {base: base for base in range(HOME) if occupied >> base & 1}
                runs = outs = 0
                if start in bases and to == "X":
                    del bases[start]
                    outs = 1
                elif start in bases and BASES.get(to, 0) > start:
                    runs = advance(bases, start, BASES[to])
                slots = [bases.get(base) for base in range(HOME)]
                results.append({"slots": slots, "occupied": sum(1 << base for base in bases), "outs": outs, "runs": runs})
    return results


def _move(start: int, to: Column) -> Column:
    """Where the results of a move begin in ``_move_results``; NULL moves nobody."""
    place = F.array_position(F.array(*map(F.lit, MOVES)), F.coalesce(to, F.lit(""))).cast("int") - 1
    return (place + start * len(MOVES)) * (1 << HOME)


def _play_half_inning(plays: Column) -> Column:
    """The state after each of ``plays``, an array in line order: ``outs, bases, runs, outs_made``. ``bases`` holds the
    batter's place and the three bases."""
    table = F.from_json(
        F.lit(json.dumps(_move_results())), "array<struct<slots: array<int>, occupied: int, outs: int, runs: int>>"
    )
    nobody = F.lit(None).cast("string")

    def move(state: Column, place: Column) -> Column:
        result = F.get(table, place + state["occupied"])
        return F.struct(
            F.transform(result["slots"], lambda slot: F.get(state["bases"], slot)).alias("bases"),
            result["occupied"].alias("occupied"),
            (state["outs"] + result["outs"]).alias("outs"),
            (state["runs"] + result["runs"]).alias("runs"),
        )

    def play(half: Column, one: Column) -> Column:
        runners = F.slice(half["bases"], 2, 3)
        before = F.struct(
            F.concat(F.array(one["batter"]), runners).alias("bases"),
            (half["occupied"] + 1).alias("occupied"), F.lit(0).alias("outs"), F.lit(0).alias("runs"),
        )

        def after(state: Column) -> Column:
            outs = half["outs"] + state["outs"]
            shown = F.struct(
                outs.alias("outs"), state["bases"].alias("bases"), state["runs"].alias("runs"), state["outs"].alias("outs_made")
            )
            return F.struct(
                state["bases"].alias("bases"),
                (state["occupied"] - state["occupied"] % 2).alias("occupied"),
                outs.alias("outs"),
                F.concat(half["states"], F.array(shown)).alias("states"),
            )

        return F.aggregate(one["moves"], before, move, after)

    start = F.struct(
        F.array(*[nobody] * HOME).alias("bases"), F.lit(0).alias("occupied"), F.lit(0).alias("outs"),
        F.array().cast("array<struct<outs: int, bases: array<string>, runs: int, outs_made: int>>").alias("states"),
    )
    return F.aggregate(plays, start, play, lambda half: half["states"])


def replay(plays: DataFrame) -> DataFrame:
    """One row for each of ``plays`` (from ``plays_by_game``): the state of the game after it, its ``event``, the
    ``half_inning`` it belongs to (numbered within the game), and the ``runs`` and ``outs_made`` on it.

    Outs and bases clear where the inning or the batting side changes, so each half-inning is played on its own, as one
    row. A play without either is skipped: it shows the state before it and has no half-inning. Runners are the ids of
    the batters who reached, '' where unknown.

    The rows of a game stay in one task. Group them by ``game_start`` first, and they aren't shuffled again."""
    decoded = play_outcomes(plays, keep=("record_id", "game_start", "game_copy", "inning", "is_home_team"))
    in_game = Window.partitionBy("game_start").orderBy("line_no")
    counted = F.col("inning").isNotNull() & F.col("is_home_team").isNotNull()
    side = F.when(counted, F.struct("inning", "is_home_team"))
    last_side = F.last("side", ignorenulls=True).over(in_game.rowsBetween(Window.unboundedPreceding, -1))
    changes = F.col("side").isNotNull() & ~F.col("side").eqNullSafe(F.col("last_side"))
    moves = enumerate(("batter_to", "runner1_to", "runner2_to", "runner3_to"))
    moves = [_move(base, F.when(F.col("side").isNotNull(), F.col(to))) for base, to in moves]
    one = F.struct(
        "line_no", "inning", "is_home_team", "event", "record_id",
        F.coalesce("player_id", F.lit("")).alias("batter"),
        F.array(*reversed(moves)).alias("moves"),
    )
    halves = (
        decoded.withColumn("side", side)
        .withColumn("last_side", last_side)
        .withColumn("half", F.sum(changes.cast("int")).over(in_game).cast("int"))
        .groupBy("game_start", "half", "source_file", "game_id", "game_copy")
        .agg(F.array_sort(F.collect_list(one)).alias("plays"))
    )
    states = halves.select("*", F.explode(F.arrays_zip("plays", _play_half_inning(F.col("plays")).alias("states"))).alias("at"))
    states = states.select("game_start", "half", "source_file", "game_id", "game_copy", "at.plays.*", "at.states.*")
    so_far = in_game.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def score(home: bool) -> Column:
        return F.sum(F.when(F.col("is_home_team") == home, F.col("runs")).otherwise(0)).over(so_far).cast("int")

    return states.select(
        "source_file", "line_no", "game_id", "game_copy", "inning", "is_home_team", "outs",
        *[F.get("bases", F.lit(base)).alias(f"runner{base}") for base in (1, 2, 3)],
        score(False).alias("visitor_score"), score(True).alias("home_score"),
        "event", "record_id",
        F.when(F.col("inning").isNotNull() & F.col("is_home_team").isNotNull(), F.col("half")).alias("half_inning"),
        "runs", "outs_made", "game_start",
    )


def game_states(replayed: DataFrame) -> DataFrame:
    return replayed.select(
        "source_file", "line_no", "game_id", "game_copy", "inning", "is_home_team", *STATE_COLUMNS
    )


def seasons_of(game_info: DataFrame, *columns: str) -> DataFrame:
    return game_info.select("game_id", F.year("date").alias("season"), *columns).where("season IS NOT NULL")


def season_games(replayed: DataFrame, game_info: DataFrame, *columns: str) -> DataFrame:
    """``game_id, visitor, home`` (final scores), ``season, hometeam, visteam`` and further columns of ``game_info``. A
    game held twice counts once; one without a date or a team is left out."""
    # scores never fall, so the highest is the final one
    finals = replayed.where("game_copy = 1").groupBy("game_start", "game_id").agg(
        F.max("visitor_score").alias("visitor"), F.max("home_score").alias("home")
    ).drop("game_start")
    games = finals.join(seasons_of(game_info, "hometeam", "visteam", *columns), "game_id")
    return games.where("hometeam IS NOT NULL AND visteam IS NOT NULL")


def sides(games: DataFrame, *columns: str) -> DataFrame:
    """``season, team, own, other`` and further columns for both teams of each of ``season_games``; ``opponent`` may be
    one of them."""
    home = {"team": "hometeam", "opponent": "visteam", "own": "home", "other": "visitor"}
    away = {"team": "visteam", "opponent": "hometeam", "own": "visitor", "other": "home"}
    wanted = ("season", "team", "own", "other", *columns)
    one, two = (games.select(*[F.col(side.get(name, name)).alias(name) for name in wanted]) for side in (home, away))
    return one.unionByName(two)


def season_standings(replayed: DataFrame, game_info: DataFrame) -> DataFrame:
    """Won-lost table of every season. A game held twice counts once; one without a date or a team is left out."""
    table = sides(season_games(replayed, game_info)).groupBy("season", "team").agg(
        F.count("*").alias("games"),
        F.count_if(F.col("own") > F.col("other")).alias("wins"),
        F.count_if(F.col("own") < F.col("other")).alias("losses"),
        F.count_if(F.col("own") == F.col("other")).alias("ties"),
        F.sum("own").alias("runs_for"),
        F.sum("other").alias("runs_against"),
    )
    share = (F.col("wins") + F.col("ties") / 2) / F.col("games")
    return table.withColumn("season_rank", F.rank().over(Window.partitionBy("season").orderBy(share.desc())))


def season_batting(plays: DataFrame, game_info: DataFrame) -> DataFrame:
    """Batting line of every player and season, from ``plays_by_game``. A game held twice counts once."""
    counted = plays.where("game_copy = 1 AND player_id IS NOT NULL")
    event = F.col("event")
    appearances = play_outcomes(counted, keep=("play_description", "game_start")).where(event.isin(*PLATE_APPEARANCES))
    sacrifice = F.col("play_description").contains("/SH") | F.col("play_description").contains("/SF")
    bases = F.create_map(*[F.lit(x) for pair in HITS.items() for x in pair])
    appearances = appearances.select(
        "game_start", "game_id", "player_id", "event",
        (~event.isin(*NO_AT_BAT) & ~sacrifice).alias("at_bat"),
        F.coalesce(F.try_element_at(bases, event), F.lit(0)).alias("bases"),
    )
    # one row for each player and game first, so that the join and the count of games stay small
    by_game = appearances.groupBy("player_id", "game_id", "game_start").agg(
        F.count("*").alias("plate_appearances"),
        F.count_if("at_bat").alias("at_bats"),
        F.count_if(F.col("bases") > 0).alias("hits"),
        F.count_if(F.col("bases") == 2).alias("doubles"),
        F.count_if(F.col("bases") == 3).alias("triples"),
        F.count_if(F.col("bases") == 4).alias("home_runs"),
        F.count_if(event.isin(*WALKS)).alias("walks"),
        F.count_if(event == "K").alias("strikeouts"),
    ).drop("game_start")
    totals = [F.sum(name).alias(name) for name in by_game.columns[2:]]
    lines = by_game.join(seasons_of(game_info), "game_id").groupBy("player_id", "season").agg(F.count("*").alias("games"), *totals)
    all_bases = F.col("hits") + F.col("doubles") + 2 * F.col("triples") + 3 * F.col("home_runs")
    return lines.withColumns(
        {
            "batting_average": F.try_divide(F.col("hits"), F.col("at_bats")),
            "slugging": F.try_divide(all_bases, F.col("at_bats")),
        }
    )


def plays_before(replayed: DataFrame) -> DataFrame:
    """Each play with what holds before it: ``outs, on_first, on_second, on_third`` and ``home_lead``, the home team's
    lead. ``to_come`` is the runs from the play to the end of its half-inning, and ``after`` the outs and occupied bases
    once it is over, NULL for the last play of a half-inning. A game held twice counts once."""
    half = Window.partitionBy("game_start", "half_inning").orderBy("line_no")
    gained = F.when(F.col("is_home_team"), F.col("runs")).otherwise(-F.col("runs"))
    bases = [F.col(f"runner{n}").isNotNull().alias(base) for n, base in enumerate(STATE[1:], start=1)]
    return replayed.where("game_copy = 1 AND half_inning IS NOT NULL").select(
        "game_start", "game_id", "line_no", "inning", "is_home_team", "event", "runs",
        F.when(F.lead("line_no").over(half).isNotNull(), F.struct("outs", *bases)).alias("after"),
        F.lag("outs", 1, 0).over(half).alias("outs"),
        *[F.lag(F.col(f"runner{n}").isNotNull(), 1, False).over(half).alias(base)
          for n, base in enumerate(STATE[1:], start=1)],
        (F.col("home_score") - F.col("visitor_score") - gained).alias("home_lead"),
        F.sum("runs").over(half.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("to_come"),
    )


def _counted_plays(replayed: DataFrame) -> DataFrame:
    """Plays that run expectancy averages: known ones with action, before the third out."""
    return plays_before(replayed).where("event <> 'NP' AND outs < 3")


def run_expectancy(replayed: DataFrame) -> DataFrame:
    """Average runs from a play to the end of its half-inning, by the outs and occupied bases before the play.
    Unknown plays, those without action and those after the third out are not averaged; runs on them count for
    earlier plays. A game held twice counts once."""
    return _counted_plays(replayed).groupBy(*STATE).agg(
        F.count("*").alias("plays"), F.avg("to_come").alias("expected_runs")
    )


def event_run_values(replayed: DataFrame) -> DataFrame:
    """What each kind of play is worth: the runs scored on it and the change in run expectancy, on average. Nothing is
    expected after the third out or the last play of a half-inning, or in a situation that no play began in."""
    # Few kinds of play and at most 24 situations: what follows the grouping is small.
    changes = checkpoint(
        _counted_plays(replayed).groupBy("event", F.struct(*STATE).alias("before"), "after").agg(
            F.count("*").alias("plays"), F.sum("runs").alias("runs"), F.sum("to_come").alias("to_come")
        )
    )
    worth = changes.groupBy("before").agg((F.sum("to_come") / F.sum("plays")).alias("expected"))
    before = worth.withColumnRenamed("expected", "expected_before")
    after = worth.select(F.col("before").alias("after"), F.col("expected").alias("expected_after"))
    change = F.coalesce("expected_after", F.lit(0.0)) - F.col("expected_before")
    return changes.join(before, "before").join(after, "after", "left").groupBy("event").agg(
        F.sum("plays").alias("plays"),
        (F.sum(F.col("plays") * change + F.col("runs")) / F.sum("plays")).alias("run_value"),
    )


def line_scores(replayed: DataFrame, game_info: DataFrame) -> DataFrame:
    """Runs, hits and runners left on base of each side, by inning. Half-innings that come in several stretches are
    added up. A game held twice counts once."""
    occupied = sum(F.col(f"runner{base}").isNotNull().cast("int") for base in (1, 2, 3))
    stretches = replayed.where("game_copy = 1 AND half_inning IS NOT NULL").groupBy(
        "game_start", "game_id", "inning", "is_home_team", "half_inning"
    ).agg(
        F.sum("runs").alias("runs"),
        F.count_if(F.col("event").isin(*HITS)).alias("hits"),
        F.max_by(occupied, "line_no").alias("left_on_base"),
    )
    innings = stretches.groupBy("game_start", "game_id", "inning", "is_home_team").agg(
        *[F.sum(name).alias(name) for name in ("runs", "hits", "left_on_base")]
    )
    team = F.when(F.col("is_home_team"), F.col("hometeam")).otherwise(F.col("visteam")).alias("team")
    return innings.join(game_info.select("game_id", "hometeam", "visteam"), "game_id", "left").select(
        "game_id", "inning", "is_home_team", team, "runs", "hits", "left_on_base"
    )
