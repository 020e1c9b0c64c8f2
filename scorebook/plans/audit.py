"""Games whose records contradict each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def game_audit(
    replayed: DataFrame, lineups: DataFrame, game_rosters: DataFrame, earned: DataFrame, game_info: DataFrame
) -> DataFrame:
    """``game_id, problem, findings`` for every contradiction between the replayed plays and the other records:

    - ``outs``: half-innings that end with more than three outs
    - ``batter``: plays whose batter is not in the lineup (``lineups``: ``lineup_at_each_play`` with ``record_id``)
    - ``winner``: the winning pitcher played for a side that did not win
    - ``earned_runs``: earned runs (``pitching.earned_runs``) beyond the runs scored

    A game held twice is checked once, by its first copy."""
    plays = replayed.where("game_copy = 1")
    long_halves = plays.where("half_inning IS NOT NULL AND outs > 3").select("game_id", "half_inning").distinct()
    strangers = lineups.where("player_id IS NOT NULL AND NOT in_lineup").select("record_id")
    # scores never fall, so the highest is the final one
    finals = plays.groupBy("game_id").agg(F.max("visitor_score").alias("visitor"), F.max("home_score").alias("home"))

    winners = game_info.where("wp IS NOT NULL").select("game_id", F.col("wp").alias("player_id"))
    listed = game_rosters.where("is_home_team IS NOT NULL").join(winners, ["game_id", "player_id"]).groupBy("game_id").agg(
        F.min("is_home_team").alias("at_home"), F.max("is_home_team").alias("_last")
    ).where("at_home = _last")
    won = F.when(F.col("at_home"), F.col("home") > F.col("visitor")).otherwise(F.col("visitor") > F.col("home"))
    charged = earned.groupBy("game_id").agg(F.sum("earned_runs").alias("earned_runs"))

    found = {
        "outs": long_halves.groupBy("game_id").agg(F.count("*").alias("findings")),
        "batter": plays.join(strangers, "record_id", "left_semi").groupBy("game_id").agg(F.count("*").alias("findings")),
        "winner": finals.join(listed, "game_id").where(~won).select("game_id", F.lit(1).cast("long").alias("findings")),
        "earned_runs": finals.join(charged, "game_id").select(
            "game_id", (F.col("earned_runs") - F.col("home") - F.col("visitor")).alias("findings")
        ).where("findings > 0"),
    }
    return reduce(
        DataFrame.unionByName,
        [rows.select("game_id", F.lit(problem).alias("problem"), "findings") for problem, rows in found.items()],
    )
