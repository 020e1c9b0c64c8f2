"""Reports over the seven tables: the SQL a user runs once the tables are published.

Each function takes the built tables as DataFrames and returns a DataFrame. Groupings treat
NULL as a group of its own unless a report says otherwise, and string keys compare exactly.
Per-game inputs are pre-aggregated to one row per game before they are joined, so joins move
game-sized rows rather than play-sized ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.forward_fill import Fill, forward_fill_many, sequence_number
from scorebook.plans.tables import INFO_TYPES, STANDARD_INFO_KEYS, with_tables

LINEUP_SLOTS = 9
NO_PLAY = "NP"


def season_of(date_col: Column) -> Column:
    return F.year(date_col).cast("int")


def _game_seasons(game_info: DataFrame) -> DataFrame:
    return game_info.select("game_id", season_of(F.col("date")).alias("season"))


# ---------------------------------------------------------------- plays


def plays_by_inning_side(game_events: DataFrame) -> DataFrame:
    return game_events.groupBy("game_id", "inning", "is_home_team").agg(F.count(F.lit(1)).alias("plays"))


def plays_with_game_info(game_events: DataFrame, game_info: DataFrame) -> DataFrame:
    """Plays joined to their game's date and teams (plays without a game row are left out)."""
    games = game_info.select("game_id", "date", "hometeam", "visteam")
    plays = game_events.where(F.col("game_id").isNotNull())
    joined = plays.join(games, "game_id")
    batting_team = F.when(F.col("is_home_team"), F.col("hometeam")).when(~F.col("is_home_team"), F.col("visteam"))
    return joined.select(
        "game_id",
        "date",
        "hometeam",
        "visteam",
        "inning",
        "is_home_team",
        "player_id",
        "play_description",
        batting_team.alias("batting_team"),
    )


def plays_per_season(game_events: DataFrame, game_info: DataFrame) -> DataFrame:
    seasons = _game_seasons(game_info)
    plays_per_game = game_events.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.count(F.lit(1)).alias("plays")
    )
    per_game = seasons.join(plays_per_game, "game_id", "left")
    return per_game.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"), F.coalesce(F.sum("plays"), F.lit(0)).cast("long").alias("plays")
    )


def count_distribution(game_events: DataFrame) -> DataFrame:
    return game_events.groupBy("count").agg(
        F.count(F.lit(1)).alias("plays"), F.count("pitches").alias("with_pitches")
    )


def batter_play_counts(game_events: DataFrame) -> DataFrame:
    per_game = (
        game_events.where(F.col("player_id").isNotNull())
        .groupBy("player_id", "game_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if(F.col("play_description") == NO_PLAY).alias("no_plays"))
    )
    return per_game.groupBy("player_id").agg(
        F.sum("plays").cast("long").alias("plays"),
        F.sum("no_plays").cast("long").alias("no_plays"),
        F.count("game_id").alias("games"),
    )


def top_batters_by_plate_appearances(game_events: DataFrame, game_info: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` batters per season by plays other than 'NP' (ties by player_id)."""
    plays = game_events.where(
        F.col("player_id").isNotNull() & ~F.col("play_description").eqNullSafe(F.lit(NO_PLAY))
    )
    per_game = plays.groupBy("game_id", "player_id").agg(F.count(F.lit(1)).alias("n"))
    seasons = _game_seasons(game_info).where(F.col("season").isNotNull())
    counts = (
        per_game.join(seasons, "game_id")
        .groupBy("season", "player_id")
        .agg(F.sum("n").cast("long").alias("appearances"))
    )
    w = Window.partitionBy("season").orderBy(F.col("appearances").desc(), F.col("player_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top).select("season", "rank", "player_id", "appearances")


def pitch_data_coverage_by_season(game_events: DataFrame, game_info: DataFrame) -> DataFrame:
    """Per season: plays, and the share with a known ball-strike count (not NULL or '??')
    and with recorded pitches; older seasons often lack both."""
    per_game = game_events.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("count").isNotNull() & (F.col("count") != "??")).alias("known"),
        F.count("pitches").alias("pitched"),
    )
    joined = per_game.join(_game_seasons(game_info), "game_id")
    grouped = joined.groupBy("season").agg(
        F.sum("plays").cast("long").alias("plays"),
        F.sum("known").cast("long").alias("_known"),
        F.sum("pitched").cast("long").alias("_pitched"),
    )
    return grouped.select(
        "season",
        "plays",
        (F.col("_known") / F.col("plays")).alias("known_count_share"),
        (F.col("_pitched") / F.col("plays")).alias("pitches_share"),
    )


# ---------------------------------------------------------------- games


def games_per_day(game_info: DataFrame) -> DataFrame:
    return (
        game_info.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("number").isin(1, 2)).alias("doubleheader_games"))
    )


def attendance_by_team_season(game_info: DataFrame) -> DataFrame:
    grouped = game_info.groupBy("hometeam", season_of(F.col("date")).alias("season")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count("attendance").alias("reported"),
        F.sum(F.col("attendance").cast("long")).alias("total_attendance"),
        F.max("attendance").alias("max_attendance"),
    )
    avg = (F.col("total_attendance").cast("double") / F.col("reported")).alias("avg_attendance")
    return grouped.select("hometeam", "season", "games", "reported", "total_attendance", avg, "max_attendance")


def attendance_rank_by_season(attendance: DataFrame) -> DataFrame:
    """Rank teams within each season by total attendance (ties share a rank)."""
    known = attendance.where(
        F.col("hometeam").isNotNull() & F.col("season").isNotNull() & F.col("total_attendance").isNotNull()
    )
    w = Window.partitionBy("season").orderBy(F.col("total_attendance").desc())
    return known.select("hometeam", "season", "total_attendance", F.rank().over(w).cast("int").alias("season_rank"))


def games_by_site(game_info: DataFrame) -> DataFrame:
    return game_info.groupBy("site").agg(
        F.count(F.lit(1)).alias("games"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("hometeam").alias("home_teams"),
    )


def night_day_split(game_info: DataFrame) -> DataFrame:
    return game_info.groupBy(season_of(F.col("date")).alias("season"), "daynight").agg(
        F.count(F.lit(1)).alias("games"),
        F.count("timeofgame").alias("timed"),
        F.avg(F.col("timeofgame").cast("double")).alias("avg_minutes"),
    )


def game_duration_quantiles(game_info: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90 of game length per season (rank error about 1/accuracy)."""
    timed = game_info.where(F.col("timeofgame").isNotNull())
    return timed.groupBy(season_of(F.col("date")).alias("season")).agg(
        F.count(F.lit(1)).alias("games"),
        F.percentile_approx("timeofgame", 0.5, accuracy).cast("smallint").alias("p50"),
        F.percentile_approx("timeofgame", 0.9, accuracy).cast("smallint").alias("p90"),
    )


def doubleheaders(game_info: DataFrame) -> DataFrame:
    """Days on which one home team hosted two or more games, with their ids and numbers."""
    games = game_info.where(F.col("hometeam").isNotNull() & F.col("date").isNotNull())
    grouped = games.groupBy("hometeam", "date").agg(
        F.count(F.lit(1)).alias("games"),
        F.sort_array(F.collect_list(F.struct("game_id", "number"))).alias("_games"),
    )
    return grouped.where(F.col("games") >= 2).select(
        "hometeam",
        "date",
        "games",
        F.transform("_games", lambda g: g["game_id"]).alias("game_ids"),
        F.transform("_games", lambda g: g["number"]).alias("numbers"),
    )


def info_null_profile(game_info: DataFrame) -> DataFrame:
    """Per game_info column: how many games have a value and how many do not."""
    cols = [c for c in game_info.columns if c != "game_id"]
    totals = game_info.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in cols])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("filled")) for c in cols])
    return totals.select(F.explode(entries).alias("e"), "_rows").select(
        "e.column_name", F.col("e.filled").alias("filled"), (F.col("_rows") - F.col("e.filled")).alias("missing")
    )


def game_summary(
    game_info: DataFrame,
    game_events: DataFrame,
    game_rosters: DataFrame,
    comments: DataFrame,
    umpire_changes: DataFrame,
) -> DataFrame:
    """One line per game with counts of its plays, innings, substitutions, comments and
    umpire changes (each table pre-aggregated to one row per game before joining)."""
    plays = game_events.groupBy("game_id").agg(F.count(F.lit(1)).alias("plays"), F.max("inning").alias("innings"))
    subs = game_rosters.where(F.col("event_type") == "sub").groupBy("game_id").agg(F.count(F.lit(1)).alias("subs"))
    coms = comments.groupBy("game_id").agg(F.count(F.lit(1)).alias("comments"))
    umps = umpire_changes.groupBy("game_id").agg(F.count(F.lit(1)).alias("umpire_changes"))
    out = game_info.select("game_id", "date", "hometeam", "visteam")
    for part in (plays, subs, coms, umps):
        out = out.join(part.where(F.col("game_id").isNotNull()), "game_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "game_id",
        "date",
        "hometeam",
        "visteam",
        F.coalesce("plays", zero).alias("plays"),
        "innings",
        F.coalesce("subs", zero).alias("subs"),
        F.coalesce("comments", zero).alias("comments"),
        F.coalesce("umpire_changes", zero).alias("umpire_changes"),
    )


# ---------------------------------------------------------------- players and rosters


def player_game_appearances(game_rosters: DataFrame) -> DataFrame:
    rows = game_rosters.where(F.col("player_id").isNotNull() & F.col("game_id").isNotNull())
    per_game = rows.groupBy("player_id", "game_id").agg(
        F.max((F.col("event_type") == "start").cast("int")).alias("started"),
        F.count_if(F.col("event_type") == "sub").alias("subs"),
    )
    return per_game.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("started").cast("long").alias("starts"),
        F.sum("subs").cast("long").alias("subs"),
    )


def _first_player(condition: Column) -> Column:
    return F.min(F.when(condition, F.struct("record_id", "player_id")))["player_id"]


def starting_lineups(game_rosters: DataFrame) -> DataFrame:
    """Each game's starting batting order per side (nine ids) and starting pitcher."""
    starts = game_rosters.where(
        (F.col("event_type") == "start") & F.col("game_id").isNotNull() & F.col("is_home_team").isNotNull()
    )
    slots = [_first_player(F.col("batting_order") == k).alias(f"_slot{k}") for k in range(1, LINEUP_SLOTS + 1)]
    grouped = starts.groupBy("game_id", "is_home_team").agg(
        *slots, _first_player(F.col("fielding_position") == 1).alias("pitcher")
    )
    lineup = F.array(*[F.col(f"_slot{k}") for k in range(1, LINEUP_SLOTS + 1)])
    return grouped.select("game_id", "is_home_team", lineup.alias("lineup"), "pitcher")


def substitutions_per_game(game_rosters: DataFrame) -> DataFrame:
    return (
        game_rosters.where(F.col("event_type") == "sub")
        .groupBy("game_id", "is_home_team")
        .agg(F.count(F.lit(1)).alias("subs"), F.count_if(F.col("fielding_position") == 1).alias("pitching_subs"))
    )


def player_teams_per_season(game_rosters: DataFrame, game_info: DataFrame) -> DataFrame:
    appearances = (
        game_rosters.where(
            F.col("player_id").isNotNull() & F.col("is_home_team").isNotNull() & F.col("game_id").isNotNull()
        )
        .select("player_id", "game_id", "is_home_team")
        .distinct()
    )
    games = game_info.select("game_id", season_of(F.col("date")).alias("season"), "hometeam", "visteam")
    joined = appearances.join(games, "game_id")
    team = F.when(F.col("is_home_team"), F.col("hometeam")).otherwise(F.col("visteam"))
    return joined.groupBy("player_id", "season", team.alias("team")).agg(F.count_distinct("game_id").alias("games"))


def first_last_game_per_player(game_rosters: DataFrame, game_info: DataFrame) -> DataFrame:
    appearances = (
        game_rosters.where(F.col("player_id").isNotNull() & F.col("game_id").isNotNull())
        .select("player_id", "game_id")
        .distinct()
    )
    dated = game_info.where(F.col("date").isNotNull()).select("game_id", "date")
    joined = appearances.join(dated, "game_id")
    return joined.groupBy("player_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct(F.year("date")).alias("seasons"),
    )


def distinct_players_per_season_approx(game_rosters: DataFrame, game_info: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per season (HyperLogLog++, relative std. error ``rsd``)."""
    rows = game_rosters.where(F.col("player_id").isNotNull() & F.col("game_id").isNotNull())
    joined = rows.join(_game_seasons(game_info), "game_id")
    return joined.groupBy("season").agg(
        F.approx_count_distinct("player_id", rsd).cast("double").alias("players"),
        F.count(F.lit(1)).alias("rows"),
    )


def player_name_variants(game_rosters: DataFrame) -> DataFrame:
    """Player ids listed under more than one (trimmed) name."""
    named = game_rosters.where(F.col("player_id").isNotNull() & F.col("player_name").isNotNull())
    trimmed = F.regexp_replace(F.col("player_name"), r"(?U)^\s+|\s+$", "")
    per_name = named.groupBy("player_id", trimmed.alias("name")).agg(F.count(F.lit(1)).alias("n"))
    grouped = per_name.groupBy("player_id").agg(
        F.sort_array(F.collect_list("name")).alias("names"), F.sum("n").cast("long").alias("rows")
    )
    return grouped.where(F.size("names") >= 2)


def _side_sequences(game_events: DataFrame, rosters: DataFrame, play_side: Column) -> DataFrame:
    plays = game_events.where(F.col("game_id").isNotNull() & F.col("is_home_team").isNotNull()).select(
        "game_id",
        play_side.alias("_side"),
        "record_id",
        F.lit(True).alias("_is_play"),
        "inning",
        "is_home_team",
        "player_id",
        F.lit(None).cast("smallint").alias("batting_order"),
        F.lit(None).cast("smallint").alias("fielding_position"),
    )
    roster_rows = rosters.where(F.col("game_id").isNotNull() & F.col("is_home_team").isNotNull()).select(
        "game_id",
        F.col("is_home_team").alias("_side"),
        "record_id",
        F.lit(False).alias("_is_play"),
        F.lit(None).cast("smallint").alias("inning"),
        "is_home_team",
        "player_id",
        "batting_order",
        "fielding_position",
    )
    return plays.unionByName(roster_rows)


def lineup_at_each_play(game_events: DataFrame, game_rosters: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The batting side's lineup in force at each play: slot k holds the latest roster row of
    that side with batting order k before the play. ``keep`` may name ``record_id``, to carry it in front."""
    seq = _side_sequences(game_events, game_rosters, F.col("is_home_team"))
    fills = [
        Fill(f"_slot{k}", (~F.col("_is_play")) & (F.col("batting_order") == k), F.col("player_id"))
        for k in range(1, LINEUP_SLOTS + 1)
    ]
    filled = forward_fill_many(
        seq, partition_cols=["game_id", "_side"], order_col="record_id", fills=fills, distinct_positions=True
    )
    lineup = F.array(*[F.col(f"_slot{k}") for k in range(1, LINEUP_SLOTS + 1)])
    plays = filled.where(F.col("_is_play")).select(
        *keep, "game_id", "inning", "is_home_team", "player_id", lineup.alias("lineup")
    )
    in_lineup = F.coalesce(F.exists("lineup", lambda x: x == F.col("player_id")), F.lit(False))
    return plays.withColumn("in_lineup", in_lineup)


def pitcher_at_each_play(game_events: DataFrame, game_rosters: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fielding side's pitcher at each play: its latest roster row at position 1. ``keep`` may name
    ``record_id``, to carry it in front."""
    seq = _side_sequences(game_events, game_rosters, ~F.col("is_home_team"))
    fills = [Fill("pitcher", (~F.col("_is_play")) & (F.col("fielding_position") == 1), F.col("player_id"))]
    filled = forward_fill_many(
        seq, partition_cols=["game_id", "_side"], order_col="record_id", fills=fills, distinct_positions=True
    )
    return filled.where(F.col("_is_play")).select(
        *keep, "game_id", "inning", "is_home_team", F.col("player_id").alias("batter"), "pitcher"
    )


def earned_runs_by_pitcher_season(game_data: DataFrame, game_info: DataFrame) -> DataFrame:
    er = game_data.where(F.col("metric_type") == "er")
    joined = er.join(_game_seasons(game_info), "game_id", "left")
    return joined.groupBy("player_code", "season").agg(
        F.count_distinct("game_id").alias("games"),
        F.coalesce(F.sum("metric_value"), F.lit(0)).cast("long").alias("earned_runs"),
        F.count_if(F.col("metric_value").isNull()).alias("unknown_values"),
    )


# ---------------------------------------------------------------- umpires, comments, adjustments


def umpire_assignments(game_info: DataFrame, umpire_changes: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    plate = game_info.where(F.col("umphome").isNotNull()).select(
        F.col("umphome").alias("umpire_id"), one.alias("p"), zero.alias("b"), zero.alias("c")
    )
    bases = game_info.select(
        F.explode(F.array_distinct(F.array("ump1b", "ump2b", "ump3b"))).alias("umpire_id")
    ).where(F.col("umpire_id").isNotNull()).select("umpire_id", zero.alias("p"), one.alias("b"), zero.alias("c"))
    changes = umpire_changes.where(F.col("umpire_id").isNotNull()).select(
        "umpire_id", zero.alias("p"), zero.alias("b"), one.alias("c")
    )
    return (
        plate.unionByName(bases)
        .unionByName(changes)
        .groupBy("umpire_id")
        .agg(
            F.sum("p").cast("long").alias("plate_games"),
            F.sum("b").cast("long").alias("base_games"),
            F.sum("c").cast("long").alias("changes_in"),
        )
    )


def umpire_changes_by_position(umpire_changes: DataFrame) -> DataFrame:
    return umpire_changes.groupBy("position").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("game_id").alias("games"),
        F.max("inning").alias("max_inning"),
    )


def comments_search(comments: DataFrame, word: str = "rain") -> DataFrame:
    """Comments containing ``word`` (case ignored), with the number of non-overlapping hits."""
    needle = F.lit(word.lower())
    lowered = F.lower(F.col("comment"))
    hits = ((F.length(lowered) - F.length(F.replace(lowered, needle, F.lit("")))) / F.length(needle)).cast("int")
    return comments.where(lowered.contains(needle)).select("game_id", "comment", hits.alias("hits"))


def adjustments_summary(adjustments: DataFrame) -> DataFrame:
    return adjustments.groupBy("event_type").agg(
        F.max(F.col("adjustment_events_map")["event_name"]).alias("event_name"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("game_id").alias("games"),
    )


ADJUSTMENT_MAP_KEYS = ("event_name", "player_id", "hand", "batting_team", "batting_order_position", "base")


def adjustment_map_flat(adjustments: DataFrame) -> DataFrame:
    """Adjustments with the payload map spread into plain string columns."""
    m = F.col("adjustment_events_map")
    return adjustments.select("game_id", "event_type", *[F.try_element_at(m, F.lit(k)).alias(k) for k in ADJUSTMENT_MAP_KEYS])


# ---------------------------------------------------------------- timeline


def game_timeline(
    game_events: DataFrame,
    game_rosters: DataFrame,
    comments: DataFrame,
    umpire_changes: DataFrame,
    adjustments: DataFrame,
) -> DataFrame:
    """All of a game's plays, roster changes, comments, umpire changes and adjustments in
    record order, numbered 1.. per game. A record in two of the tables has its kinds in name order."""
    cols = ["game_id", "record_id", "kind", "player_id", "detail"]
    parts = [
        game_events.select("game_id", "record_id", F.lit("play").alias("kind"), "player_id", F.col("play_description").alias("detail")),
        game_rosters.select("game_id", "record_id", F.col("event_type").alias("kind"), "player_id", F.col("player_name").alias("detail")),
        comments.select("game_id", "record_id", F.lit("com").alias("kind"), F.lit(None).cast("string").alias("player_id"), F.col("comment").alias("detail")),
        umpire_changes.select("game_id", "record_id", F.lit("umpchange").alias("kind"), F.lit(None).cast("string").alias("player_id"), F.col("umpire_id").alias("detail")),
        adjustments.select(
            "game_id",
            "record_id",
            F.col("event_type").alias("kind"),
            F.try_element_at("adjustment_events_map", F.lit("player_id")).alias("player_id"),
            F.try_element_at(
                "adjustment_events_map",
                F.when(F.col("event_type") == "ladj", F.lit("batting_order_position"))
                .when(F.col("event_type").isin("badj", "padj"), F.lit("hand"))
                .otherwise(F.lit("base")),
            ).alias("detail"),
        ),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.where(F.col("game_id").isNotNull()).select(*cols)
    numbered = sequence_number(rows, partition_cols=["game_id"], order_col="record_id", out_col="seq", tie_cols=["kind"])
    return numbered.select("game_id", "seq", "kind", "player_id", "detail")


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the reports, used to test the plans above.


PLAYS_BY_INNING_SIDE_SQL = with_tables(
    "SELECT game_id, inning, is_home_team, count(*) AS plays FROM game_events GROUP BY ALL"
)

PLAYS_WITH_GAME_INFO_SQL = with_tables(
    """
SELECT e.game_id, i.date, i.hometeam, i.visteam, e.inning, e.is_home_team, e.player_id, e.play_description,
       CASE WHEN e.is_home_team THEN i.hometeam WHEN NOT e.is_home_team THEN i.visteam END AS batting_team
FROM game_events e JOIN game_info i ON e.game_id = i.game_id
"""
)

PLAYS_PER_SEASON_SQL = with_tables(
    """
SELECT CAST(year(i.date) AS INTEGER) AS season, count(*) AS games, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS plays
FROM game_info i LEFT JOIN (SELECT game_id, count(*) AS n FROM game_events GROUP BY game_id) p ON p.game_id = i.game_id
GROUP BY ALL
"""
)

COUNT_DISTRIBUTION_SQL = with_tables(
    'SELECT "count", count(*) AS plays, count(pitches) AS with_pitches FROM game_events GROUP BY ALL'
)

BATTER_PLAY_COUNTS_SQL = with_tables(
    """
SELECT player_id, count(*) AS plays, count(*) FILTER (WHERE play_description = 'NP') AS no_plays,
       count(DISTINCT game_id) AS games
FROM game_events WHERE player_id IS NOT NULL GROUP BY player_id
"""
)

TOP_BATTERS_BY_PLATE_APPEARANCES_SQL = with_tables(
    """
, counts AS (
  SELECT CAST(year(i.date) AS INTEGER) AS season, e.player_id, count(*) AS appearances
  FROM game_events e JOIN game_info i ON e.game_id = i.game_id
  WHERE e.player_id IS NOT NULL AND e.play_description IS DISTINCT FROM 'NP' AND i.date IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY appearances DESC, player_id) AS INTEGER) AS rank,
         player_id, appearances
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
"""
)

GAMES_PER_DAY_SQL = with_tables(
    """
SELECT date, count(*) AS games, count(*) FILTER (WHERE number IN (1, 2)) AS doubleheader_games
FROM game_info WHERE date IS NOT NULL GROUP BY date
"""
)

ATTENDANCE_BY_TEAM_SEASON_SQL = with_tables(
    """
SELECT hometeam, CAST(year(date) AS INTEGER) AS season, count(*) AS games, count(attendance) AS reported,
       CAST(sum(attendance) AS BIGINT) AS total_attendance,
       CAST(sum(attendance) AS DOUBLE) / nullif(count(attendance), 0) AS avg_attendance,
       max(attendance) AS max_attendance
FROM game_info GROUP BY ALL
"""
)

ATTENDANCE_RANK_BY_SEASON_SQL = with_tables(
    """
, t AS (
  SELECT hometeam, CAST(year(date) AS INTEGER) AS season, CAST(sum(attendance) AS BIGINT) AS total_attendance
  FROM game_info GROUP BY ALL
)
SELECT hometeam, season, total_attendance,
       CAST(rank() OVER (PARTITION BY season ORDER BY total_attendance DESC) AS INTEGER) AS season_rank
FROM t WHERE hometeam IS NOT NULL AND season IS NOT NULL AND total_attendance IS NOT NULL
"""
)

GAMES_BY_SITE_SQL = with_tables(
    """
SELECT site, count(*) AS games, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT hometeam) AS home_teams
FROM game_info GROUP BY site
"""
)

NIGHT_DAY_SPLIT_SQL = with_tables(
    """
SELECT CAST(year(date) AS INTEGER) AS season, daynight, count(*) AS games, count(timeofgame) AS timed,
       avg(CAST(timeofgame AS DOUBLE)) AS avg_minutes
FROM game_info GROUP BY ALL
"""
)

DOUBLEHEADERS_SQL = with_tables(
    """
SELECT hometeam, date, count(*) AS games, list(game_id ORDER BY game_id, number) AS game_ids,
       list(number ORDER BY game_id, number) AS numbers
FROM game_info WHERE hometeam IS NOT NULL AND date IS NOT NULL
GROUP BY hometeam, date HAVING count(*) >= 2
"""
)

GAME_SUMMARY_SQL = with_tables(
    """
SELECT i.game_id, i.date, i.hometeam, i.visteam,
       coalesce(p.plays, 0) AS plays, p.innings, coalesce(s.subs, 0) AS subs,
       coalesce(c.comments, 0) AS comments, coalesce(u.umpire_changes, 0) AS umpire_changes
FROM game_info i
LEFT JOIN (SELECT game_id, count(*) AS plays, max(inning) AS innings FROM game_events GROUP BY game_id) p ON p.game_id = i.game_id
LEFT JOIN (SELECT game_id, count(*) AS subs FROM game_rosters WHERE event_type = 'sub' GROUP BY game_id) s ON s.game_id = i.game_id
LEFT JOIN (SELECT game_id, count(*) AS comments FROM comments GROUP BY game_id) c ON c.game_id = i.game_id
LEFT JOIN (SELECT game_id, count(*) AS umpire_changes FROM umpire_change_events GROUP BY game_id) u ON u.game_id = i.game_id
"""
)

PLAYER_GAME_APPEARANCES_SQL = with_tables(
    """
SELECT player_id, count(DISTINCT game_id) AS games,
       count(DISTINCT game_id) FILTER (WHERE event_type = 'start') AS starts,
       count(*) FILTER (WHERE event_type = 'sub') AS subs
FROM game_rosters WHERE player_id IS NOT NULL AND game_id IS NOT NULL GROUP BY player_id
"""
)

STARTING_LINEUPS_SQL = with_tables(
    """
SELECT game_id, is_home_team,
       [arg_min(player_id, record_id) FILTER (WHERE batting_order = 1), arg_min(player_id, record_id) FILTER (WHERE batting_order = 2),
        arg_min(player_id, record_id) FILTER (WHERE batting_order = 3), arg_min(player_id, record_id) FILTER (WHERE batting_order = 4),
        arg_min(player_id, record_id) FILTER (WHERE batting_order = 5), arg_min(player_id, record_id) FILTER (WHERE batting_order = 6),
        arg_min(player_id, record_id) FILTER (WHERE batting_order = 7), arg_min(player_id, record_id) FILTER (WHERE batting_order = 8),
        arg_min(player_id, record_id) FILTER (WHERE batting_order = 9)] AS lineup,
       arg_min(player_id, record_id) FILTER (WHERE fielding_position = 1) AS pitcher
FROM game_rosters
WHERE event_type = 'start' AND game_id IS NOT NULL AND is_home_team IS NOT NULL
GROUP BY game_id, is_home_team
"""
)

SUBSTITUTIONS_PER_GAME_SQL = with_tables(
    """
SELECT game_id, is_home_team, count(*) AS subs, count(*) FILTER (WHERE fielding_position = 1) AS pitching_subs
FROM game_rosters WHERE event_type = 'sub' GROUP BY ALL
"""
)

PLAYER_TEAMS_PER_SEASON_SQL = with_tables(
    """
SELECT r.player_id, CAST(year(i.date) AS INTEGER) AS season,
       CASE WHEN r.is_home_team THEN i.hometeam ELSE i.visteam END AS team, count(DISTINCT r.game_id) AS games
FROM game_rosters r JOIN game_info i ON r.game_id = i.game_id
WHERE r.player_id IS NOT NULL AND r.is_home_team IS NOT NULL
GROUP BY ALL
"""
)

FIRST_LAST_GAME_PER_PLAYER_SQL = with_tables(
    """
SELECT r.player_id, min(i.date) AS first_date, max(i.date) AS last_date, count(DISTINCT year(i.date)) AS seasons
FROM game_rosters r JOIN game_info i ON r.game_id = i.game_id
WHERE r.player_id IS NOT NULL AND i.date IS NOT NULL
GROUP BY r.player_id
"""
)

PLAYER_NAME_VARIANTS_SQL = with_tables(
    r"""
, named AS (
  SELECT player_id, regexp_replace(player_name, '^\s+|\s+$', '', 'g') AS name
  FROM game_rosters WHERE player_id IS NOT NULL AND player_name IS NOT NULL
)
SELECT player_id, list_sort(list(DISTINCT name)) AS names, count(*) AS rows
FROM named GROUP BY player_id HAVING count(DISTINCT name) >= 2
"""
)

EARNED_RUNS_BY_PITCHER_SEASON_SQL = with_tables(
    """
SELECT d.player_code, CAST(year(i.date) AS INTEGER) AS season, count(DISTINCT d.game_id) AS games,
       CAST(coalesce(sum(d.metric_value), 0) AS BIGINT) AS earned_runs,
       count(*) FILTER (WHERE d.metric_value IS NULL) AS unknown_values
FROM game_data d LEFT JOIN game_info i ON d.game_id = i.game_id
WHERE d.metric_type = 'er'
GROUP BY ALL
"""
)

UMPIRE_ASSIGNMENTS_SQL = with_tables(
    """
, ids AS (
  SELECT umphome AS umpire_id, 1 AS p, 0 AS b, 0 AS c FROM game_info WHERE umphome IS NOT NULL
  UNION ALL
  SELECT u AS umpire_id, 0, 1, 0 FROM (SELECT unnest(list_distinct([ump1b, ump2b, ump3b])) AS u FROM game_info) WHERE u IS NOT NULL
  UNION ALL
  SELECT umpire_id, 0, 0, 1 FROM umpire_change_events WHERE umpire_id IS NOT NULL
)
SELECT umpire_id, CAST(sum(p) AS BIGINT) AS plate_games, CAST(sum(b) AS BIGINT) AS base_games,
       CAST(sum(c) AS BIGINT) AS changes_in
FROM ids GROUP BY umpire_id
"""
)

UMPIRE_CHANGES_BY_POSITION_SQL = with_tables(
    """
SELECT position, count(*) AS changes, count(DISTINCT game_id) AS games, max(inning) AS max_inning
FROM umpire_change_events GROUP BY position
"""
)

COMMENTS_SEARCH_SQL = with_tables(
    """
SELECT game_id, comment,
       CAST((length(lower(comment)) - length(replace(lower(comment), 'rain', ''))) / 4 AS INTEGER) AS hits
FROM comments WHERE contains(lower(comment), 'rain')
"""
)

ADJUSTMENTS_SUMMARY_SQL = with_tables(
    """
SELECT event_type, max(event_name) AS event_name, count(*) AS records, count(DISTINCT game_id) AS games
FROM adjustments_flat GROUP BY event_type
"""
)

ADJUSTMENT_MAP_FLAT_SQL = with_tables(
    """
SELECT game_id, event_type, event_name, player_id, hand, batting_team, batting_order_position, base
FROM adjustments_flat
"""
)

GAME_TIMELINE_SQL = with_tables(
    """
, rows AS (
  SELECT game_id, record_id, 'play' AS kind, player_id, play_description AS detail FROM game_events
  UNION ALL SELECT game_id, record_id, event_type, player_id, player_name FROM game_rosters
  UNION ALL SELECT game_id, record_id, 'com', NULL, comment FROM comments
  UNION ALL SELECT game_id, record_id, 'umpchange', NULL, umpire_id FROM umpire_change_events
  UNION ALL SELECT game_id, record_id, event_type, player_id, coalesce(hand, batting_order_position, base)
            FROM adjustments_flat
)
SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY record_id, kind) AS seq, kind, player_id, detail
FROM rows WHERE game_id IS NOT NULL
"""
)

INFO_NULL_PROFILE_SQL = with_tables(
    " UNION ALL ".join(
        f"SELECT '{k}' AS column_name, count(\"{k}\") AS filled, count(*) - count(\"{k}\") AS missing FROM game_info"
        for k in sorted(set(STANDARD_INFO_KEYS) | set(INFO_TYPES))
    )
)

PITCHER_AT_EACH_PLAY_SQL = with_tables(
    """
, seq AS (
  SELECT game_id, NOT is_home_team AS side, record_id, true AS is_play, inning, is_home_team, player_id
  FROM game_events WHERE game_id IS NOT NULL AND is_home_team IS NOT NULL
  UNION ALL
  SELECT game_id, is_home_team, record_id, false, NULL, is_home_team, player_id
  FROM game_rosters WHERE game_id IS NOT NULL AND is_home_team IS NOT NULL AND fielding_position = 1
), marked AS (
  SELECT *, max(CASE WHEN NOT is_play THEN record_id END)
              OVER (PARTITION BY game_id, side ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_rec
  FROM seq
)
SELECT m.game_id, m.inning, m.is_home_team, m.player_id AS batter, r.player_id AS pitcher
FROM marked m LEFT JOIN game_rosters r ON r.record_id = m.p_rec
WHERE m.is_play
"""
)

LINEUP_AT_EACH_PLAY_SQL = with_tables(
    """
, seq AS (
  SELECT game_id, is_home_team AS side, record_id, true AS is_play, inning, is_home_team, player_id,
         CAST(NULL AS SMALLINT) AS batting_order
  FROM game_events WHERE game_id IS NOT NULL AND is_home_team IS NOT NULL
  UNION ALL
  SELECT game_id, is_home_team, record_id, false, NULL, is_home_team, player_id, batting_order
  FROM game_rosters WHERE game_id IS NOT NULL AND is_home_team IS NOT NULL AND batting_order BETWEEN 1 AND 9
), marked AS (
  SELECT *, max(CASE WHEN NOT is_play AND batting_order = 1 THEN record_id END) OVER w AS s1, max(CASE WHEN NOT is_play AND batting_order = 2 THEN record_id END) OVER w AS s2, max(CASE WHEN NOT is_play AND batting_order = 3 THEN record_id END) OVER w AS s3, max(CASE WHEN NOT is_play AND batting_order = 4 THEN record_id END) OVER w AS s4, max(CASE WHEN NOT is_play AND batting_order = 5 THEN record_id END) OVER w AS s5, max(CASE WHEN NOT is_play AND batting_order = 6 THEN record_id END) OVER w AS s6, max(CASE WHEN NOT is_play AND batting_order = 7 THEN record_id END) OVER w AS s7, max(CASE WHEN NOT is_play AND batting_order = 8 THEN record_id END) OVER w AS s8, max(CASE WHEN NOT is_play AND batting_order = 9 THEN record_id END) OVER w AS s9
  FROM seq WINDOW w AS (PARTITION BY game_id, side ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), lined AS (
  SELECT m.game_id, m.inning, m.is_home_team, m.player_id, [r1.player_id, r2.player_id, r3.player_id, r4.player_id, r5.player_id, r6.player_id, r7.player_id, r8.player_id, r9.player_id] AS lineup
  FROM marked m
LEFT JOIN game_rosters r1 ON r1.record_id = m.s1
LEFT JOIN game_rosters r2 ON r2.record_id = m.s2
LEFT JOIN game_rosters r3 ON r3.record_id = m.s3
LEFT JOIN game_rosters r4 ON r4.record_id = m.s4
LEFT JOIN game_rosters r5 ON r5.record_id = m.s5
LEFT JOIN game_rosters r6 ON r6.record_id = m.s6
LEFT JOIN game_rosters r7 ON r7.record_id = m.s7
LEFT JOIN game_rosters r8 ON r8.record_id = m.s8
LEFT JOIN game_rosters r9 ON r9.record_id = m.s9
  WHERE m.is_play
)
SELECT *, coalesce(list_contains(lineup, player_id), false) AS in_lineup FROM lined
"""
)

PITCH_DATA_COVERAGE_BY_SEASON_SQL = with_tables(
    """
SELECT CAST(year(i.date) AS INTEGER) AS season, count(*) AS plays,
       count(*) FILTER (WHERE e."count" IS NOT NULL AND e."count" <> '??') / count(*) AS known_count_share,
       count(e.pitches) / count(*) AS pitches_share
FROM game_events e JOIN game_info i ON e.game_id = i.game_id
GROUP BY ALL
"""
)
