"""Who the players are: one person under several ids, and how many there are at every level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.plans.reports import season_of
from scorebook.sinks.publish import write_parquet

#: Registers of a player summary, as a power of two: its error is about 0.6 percent.
SUMMARY_SIZE = 15
LEVELS = ("season", "team", "fielding_position")


def _pieces(max_edits: int) -> int:
    return max_edits + 1


def _piece_starts(length: Column, max_edits: int) -> list[Column]:
    """Where the pieces of a text of some length start (from 0), and its end."""
    return [F.floor(length * n / _pieces(max_edits)).cast("int") for n in range(_pieces(max_edits) + 1)]


def similar_texts(texts: DataFrame, column: str, max_edits: int) -> DataFrame:
    """``a, b, edits``: all pairs of different texts at most ``max_edits`` insertions, deletions or replacements apart,
    each once. ``texts`` must not repeat.

    A text is cut into one piece more than edits are allowed, so one piece at least stays whole, and moves by no more
    than ``max_edits``. Only texts that share a piece at such a place are compared."""
    length = F.char_length(column)
    sized = texts.select(F.col(column).alias("a"), length.alias("size"))
    starts = _piece_starts(F.col("size"), max_edits)
    pieces = F.array(*[
        F.struct(F.lit(n).alias("piece"), F.substring(F.col("a"), start + 1, end - start).alias("part"))
        for n, (start, end) in enumerate(zip(starts, starts[1:]))
    ])
    cut = sized.select("a", "size", F.inline(pieces))

    # the other text is as long or longer
    others = texts.select(F.col(column).alias("b"), length.alias("long"), F.explode(F.sequence(F.greatest(length - max_edits, F.lit(1)), length)).alias("size"))
    starts = _piece_starts(F.col("size"), max_edits)
    places = F.array(*[
        F.struct(F.lit(n).alias("piece"), (start + shift).alias("start"), (end - start).alias("length"))
        for n, (start, end) in enumerate(zip(starts, starts[1:])) for shift in range(-max_edits, max_edits + 1)
    ])
    places = others.select("b", "long", "size", F.inline(places)).where("start >= 0 AND start + length <= long")
    parts = places.select("b", "size", "piece", F.substring(F.col("b"), F.col("start") + 1, F.col("length")).alias("part"))
    candidates = cut.join(parts.distinct(), ["size", "piece", "part"]).where(
        (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))
    )
    edits = F.levenshtein("a", "b", max_edits)  # -1 beyond
    return candidates.select("a", "b", edits.alias("edits")).where("edits >= 0").distinct()


def same_player_candidates(game_rosters: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of player ids with equal or nearly equal names: ``player_id_a, player_id_b, name_edits, games_together``.

    Names compare without white space around them, in lower case. ``name_edits`` is the least between any two names of
    both. Who appears in one game under both ids is probably two people: ``games_together`` counts such games."""
    listed = game_rosters.where("player_id IS NOT NULL")
    name = F.lower(F.regexp_replace("player_name", r"(?U)^\s+|\s+$", ""))
    names = listed.select("player_id", name.alias("name")).where("name <> ''").distinct()
    texts = names.select("name").distinct()
    alike = similar_texts(texts, "name", max_edits)
    alike = alike.unionByName(alike.select(F.col("b").alias("a"), F.col("a").alias("b"), "edits"))
    alike = alike.unionByName(texts.select(F.col("name").alias("a"), F.col("name").alias("b"), F.lit(0).alias("edits")))
    first = names.select(F.col("player_id").alias("player_id_a"), F.col("name").alias("a"))
    second = names.select(F.col("player_id").alias("player_id_b"), F.col("name").alias("b"))
    pairs = first.join(alike, "a").join(second, "b").where("player_id_a < player_id_b")
    pairs = pairs.groupBy("player_id_a", "player_id_b").agg(F.min("edits").alias("name_edits"))

    games = listed.where("game_id IS NOT NULL").select("player_id", "game_id").distinct()
    of = lambda side: games.withColumnRenamed("player_id", f"player_id_{side}")
    together = pairs.join(of("a"), "player_id_a").join(of("b"), ["player_id_b", "game_id"])
    together = together.groupBy("player_id_a", "player_id_b").agg(F.count("*").alias("games_together"))
    return pairs.join(together, ["player_id_a", "player_id_b"], "left").fillna(0, ["games_together"])


def write_player_summaries(game_rosters: DataFrame, game_info: DataFrame, location: str) -> None:
    """Write one summary of its players for each season, team and fielding position, from which coarser counts follow."""
    games = game_info.select("game_id", season_of(F.col("date")).alias("season"), "hometeam", "visteam")
    team = F.when(F.col("is_home_team"), F.col("hometeam")).when(~F.col("is_home_team"), F.col("visteam"))
    listed = game_rosters.where("player_id IS NOT NULL AND fielding_position IS NOT NULL").join(games, "game_id")
    placed = listed.withColumn("team", team).where("season IS NOT NULL AND team IS NOT NULL")
    summaries = placed.groupBy(*LEVELS).agg(
        F.hll_sketch_agg("player_id", SUMMARY_SIZE).alias("players"), F.count("*").alias("roster_rows")
    )
    write_parquet(summaries, location)


def player_counts(spark: SparkSession, location: str) -> DataFrame:
    """About how many players there are (mostly within 1 percent), and how many roster rows exactly, by season, team and
    fielding position and for every subtotal, where the columns summed over are NULL."""
    return spark.read.parquet(location).cube(*LEVELS).agg(
        F.hll_sketch_estimate(F.hll_union_agg("players")).cast("double").alias("players"),
        F.sum("roster_rows").alias("roster_rows"),
    )
