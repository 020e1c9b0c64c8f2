"""What the results of games say about teams and situations: strengths, streaks and the chance to win."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.plans.replay import plays_before, season_games, sides

#: A situation of a game, before a play.
SITUATION = ("inning", "is_home_team", "outs", "on_first", "on_second", "on_third", "home_lead")
#: The chances of a situation are settled when a further pass changes none by more.
SETTLED = 1e-12
MOST_PASSES = 100_000


def winning_streaks(replayed: DataFrame, game_info: DataFrame) -> DataFrame:
    """The longest winning streak of every team in each season, and the dates of its first and last win.

    A team's games stand in order of date, number (none first) and game id. Ties neither end a streak nor count in it.
    Among equally long streaks the earliest is given; a team without a win has length 0 and no dates."""
    games = season_games(replayed, game_info, "date", "number").where("hometeam <> visteam")
    played = sides(games, "game_id", "date", "number")
    in_order = Window.partitionBy("season", "team").orderBy("date", "number", "game_id")
    lost = F.col("own") < F.col("other")
    # wins with as many losses before them form a streak
    streaks = played.withColumn("losses", F.count_if(lost).over(in_order)).groupBy("season", "team", "losses").agg(
        F.count_if(F.col("own") > F.col("other")).alias("wins"),
        F.min(F.when(F.col("own") > F.col("other"), F.col("date"))).alias("first_date"),
        F.max(F.when(F.col("own") > F.col("other"), F.col("date"))).alias("last_date"),
    )
    longest = F.max_by(F.struct("wins", "first_date", "last_date"), F.struct("wins", -F.col("losses"))).alias("longest")
    return streaks.groupBy("season", "team").agg(longest).select(
        "season", "team", F.col("longest.wins").alias("longest_streak"), "longest.first_date", "longest.last_date"
    )


def team_strength(replayed: DataFrame, game_info: DataFrame) -> DataFrame:
    """The strength of every team in each season. A team of strength s is expected to win the share s / (s + t) of its
    games against one of strength t, and strengths are such that each team's wins are as many as expected (a tie is
    half a win). One won and one lost game against a team of strength 1 are added for each team, which keeps unbeaten
    teams finite and groups of teams that never met comparable.

    Games are first summed for each pair of teams, so that a season's table is bounded by its teams, however many
    games they play."""
    played = sides(season_games(replayed, game_info), "opponent")
    won = F.when(F.col("own") > F.col("other"), 1.0).when(F.col("own") == F.col("other"), 0.5).otherwise(0.0)
    pairs = played.groupBy("season", "team", "opponent").agg(F.count("*").alias("games"), F.sum(won).alias("won"))
    return pairs.groupBy("season").applyInArrow(_fit_season, "season int, team string, games long, strength double")


def _fit_season(pairs: pa.Table) -> pa.Table:
    names, team = np.unique(pairs["team"].to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
    opponent = np.searchsorted(names, pairs["opponent"].to_numpy(zero_copy_only=False).astype(object))
    games, won = pairs["games"].to_numpy(), pairs["won"].to_numpy()
    played = np.zeros((len(names), len(names)))
    np.add.at(played, (team, opponent), games)
    strength = fitted_strengths(played, np.bincount(team, won, len(names)))
    return pa.table({
        "season": pa.array([pairs["season"][0].as_py()] * len(names), pa.int32()),
        "team": pa.array(names, pa.string()),
        "games": pa.array(played.sum(axis=1).astype(np.int64)),
        "strength": pa.array(strength),
    })


def fitted_strengths(played: np.ndarray, won: np.ndarray) -> np.ndarray:
    """Strengths at which every team wins as expected, from the games between each two and the wins of each; by
    Newton's method over their logarithms."""
    log = np.zeros(len(won))
    while True:
        expected = 1 / (1 + np.exp(log[None, :] - log[:, None]))  # share that the row's team wins against the column's
        alone = 1 / (1 + np.exp(-log))
        surplus = won + 1 - (played * expected).sum(axis=1) - 2 * alone
        spread = played * expected * expected.T
        slope = np.diag(spread.sum(axis=1) + 2 * alone * (1 - alone)) - spread
        step = np.linalg.solve(slope, surplus)
        log += np.clip(step, -1, 1)  # long steps may overshoot
        if np.abs(step).max() < 1e-12:
            return np.exp(log)


def win_probability(replayed: DataFrame) -> DataFrame:
    """The chance that the home team wins, for each situation that occurs, and the number of plays in it.

    A play leads to the next one's situation or, at the end of a game, to 1, 0.5 or 0: won, tied or lost by the home
    team. The chance of a situation is the mean over what its plays lead to. Plays are summed to transitions between
    situations first. The rules of the game bound how many of these there are, not the number of games, so the
    chances are solved in one place."""
    plays = plays_before(replayed).where("event <> 'NP' AND outs < 3")
    game = Window.partitionBy("game_start")
    # scores never fall, so the highest is the final one
    finals = replayed.where("game_copy = 1").groupBy("game_start").agg(
        (F.max("home_score") - F.max("visitor_score")).alias("margin")
    )
    base = lambda name: F.col(name).cast("long")
    key = (base("inning") * 2 + base("is_home_team")) * 4 + base("outs")
    key = ((key * 2 + base("on_first")) * 2 + base("on_second")) * 2 + base("on_third")
    keyed = plays.withColumn("situation", F.shiftleft(key, 32) + F.col("home_lead") + (1 << 31))
    moves = keyed.withColumn("following", F.lead("situation").over(game.orderBy("line_no"))).join(finals, "game_start")
    ended = F.when(F.col("following").isNull(), (F.signum("margin") + 1) / 2)
    moves = moves.groupBy("situation", "following", ended.alias("ended")).agg(F.count("*").alias("plays"))
    table = moves.toArrow()
    columns = table["situation"], table["following"].fill_null(0), table["ended"].fill_null(np.nan), table["plays"]
    keys, chances = solved_chances(*(column.to_numpy() for column in columns))
    solved = replayed.sparkSession.createDataFrame(
        pa.table({"situation": pa.array(keys, pa.int64()), "home_win_probability": pa.array(chances, pa.float64())})
    )
    found = keyed.groupBy("situation", *SITUATION).agg(F.count("*").alias("plays"))
    return found.join(solved, "situation").select(*SITUATION, "plays", "home_win_probability")


def solved_chances(
    situation: np.ndarray, following: np.ndarray, ended: np.ndarray, plays: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Situations and their chances, from transitions: to the worth ``ended`` or, where that is NaN, to ``following``.

    Pass n knows all games that end within n plays. Chances only rise, so that one from which no game is won or tied
    stays exactly 0."""
    keys, start = np.unique(situation, return_inverse=True)
    last, total = ~np.isnan(ended), np.bincount(start, plays, len(keys))
    at_once = np.bincount(start[last], (plays * ended)[last], len(keys))
    start, to, weight = start[~last], np.searchsorted(keys, following[~last]), plays[~last]
    chances = np.zeros(len(keys))
    for _ in range(MOST_PASSES):
        before, chances = chances, (at_once + np.bincount(start, weight * chances[to], len(keys))) / total
        if np.abs(chances - before).max(initial=0) < SETTLED:
            return keys, chances
    raise ValueError(f"the chances didn't settle within {MOST_PASSES} passes")
