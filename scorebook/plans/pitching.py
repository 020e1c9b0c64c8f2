"""Pitchers: their seasons, and how much they threw.

``pitchers`` is ``reports.pitcher_at_each_play`` with its ``record_id``. A game held twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.plans.replay import HITS, PLATE_APPEARANCES, WALKS, in_games, seasons_of
from scorebook.plans.tables import game_data

#: Letters of a pitch sequence that stand for a pitch; A, N and V are none.
PITCH = "[B-MO-UW-Z]"


def _pitched(plays: DataFrame, pitchers: DataFrame) -> DataFrame:
    known = pitchers.where("pitcher IS NOT NULL").select("record_id", F.col("pitcher").alias("pitched_by"))
    return plays.where("game_copy = 1").join(known, "record_id")


def earned_runs(staged: DataFrame) -> DataFrame:
    """``game_id, player_id, earned_runs`` from the games' ``data`` records; repeated records count again. ``staged`` must
    hold the ``id`` and ``data`` records."""
    data = game_data(in_games(staged, "data"), keep=("game_copy",)).where("game_copy = 1 AND metric_type = 'er'")
    return data.groupBy("game_id", F.col("player_code").alias("player_id")).agg(F.sum("metric_value").alias("earned_runs"))


def season_pitching(replayed: DataFrame, pitchers: DataFrame, earned: DataFrame, game_info: DataFrame) -> DataFrame:
    """Pitching line of every player and season with at least one batter faced; ``earned`` is from ``earned_runs``."""
    event = F.col("event")
    # one row for each player and game first, so that the join and the count of games stay small
    by_game = _pitched(replayed, pitchers).groupBy(F.col("pitched_by").alias("player_id"), "game_id").agg(
        F.count_if(event.isin(*PLATE_APPEARANCES)).alias("batters_faced"),
        F.sum("outs_made").alias("outs"),
        F.count_if(event.isin(*HITS)).alias("hits"),
        F.count_if(event.isin("H", "HR")).alias("home_runs"),
        F.count_if(event.isin(*WALKS)).alias("walks"),
        F.count_if(event == "K").alias("strikeouts"),
    )
    seasons = seasons_of(game_info)
    totals = [F.sum(name).alias(name) for name in by_game.columns[2:]]
    lines = by_game.join(seasons, "game_id").groupBy("player_id", "season").agg(F.count("*").alias("games"), *totals)
    charged = earned.join(seasons, "game_id").groupBy("player_id", "season").agg(F.sum("earned_runs").alias("earned_runs"))
    return (
        lines.where("batters_faced > 0")
        .join(charged, ["player_id", "season"], "left")
        .withColumn("earned_runs", F.coalesce("earned_runs", F.lit(0)))
        .withColumn("earned_run_average", F.try_divide(27 * F.col("earned_runs"), F.col("outs")))
    )


def pitcher_workload(plays: DataFrame, pitchers: DataFrame, game_info: DataFrame) -> DataFrame:
    """Pitches of every pitcher's game, the days since the pitcher's last one and the pitches of the week up to it.
    ``plays`` is from ``plays_by_game``. Pitches are NULL where none are recorded, and games without a date are
    left out."""
    # a sequence repeats the earlier pitches of the same batter up to its last dot
    thrown = F.regexp_count(F.substring_index("pitches", ".", -1), F.lit(PITCH))
    games = _pitched(plays, pitchers).groupBy(F.col("pitched_by").alias("player_id"), "game_id").agg(
        F.sum(thrown).alias("pitches")
    ).join(game_info.where("date IS NOT NULL").select("game_id", "date"), "game_id")
    # a player's window holds one row for each day, however many games there are
    days = games.groupBy("player_id", "date").agg(F.sum("pitches").alias("pitches"))
    career = Window.partitionBy("player_id").orderBy(F.unix_date("date"))
    rest = days.select(
        "player_id", "date",
        F.date_diff("date", F.lag("date").over(career)).alias("days_rest"),
        F.sum("pitches").over(career.rangeBetween(-6, Window.currentRow)).alias("pitches_7_days"),
    )
    return games.join(rest, ["player_id", "date"]).select(
        "player_id", "game_id", "date", "pitches", "days_rest", "pitches_7_days"
    )
