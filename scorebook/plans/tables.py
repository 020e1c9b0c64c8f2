"""The seven typed tables, each a function of the staging table alone.

Every builder takes the staged records (see ``plans.staging``) and returns a DataFrame; none
of them writes. Tag matches are exact and case-sensitive. Casts are lenient: text that does
not convert becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.casts import lenient_boolean, lenient_cast, lenient_integer
from scorebook.operators.pivot import check_case_clashes, observed_keys, pivot_first
from scorebook.plans.staging import (
    STAGED_RECORDS_SQL,
    sql_boolean,
    sql_date,
    sql_smallint,
    sql_timestamp,
    with_staged,
)

ADJUSTMENT_TAGS = ("badj", "padj", "ladj", "radj", "presadj")
ROSTER_TAGS = ("start", "sub")
UMPIRE_CHANGE_MARK = "umpchange"

# Adjustment payload labels: tag -> (event_name, key for col2, key for col3). The misspelt
# "Responsiblity" is the published label and is kept, since users filter on it.
ADJUSTMENT_LABELS = {
    "badj": ("Batter Adjustment", "player_id", "hand"),
    "padj": ("Pitcher Adjustment", "player_id", "hand"),
    "ladj": ("Lineup Adjustment", "batting_team", "batting_order_position"),
    "radj": ("Runner Adjustment", "player_id", "base"),
    "presadj": ("Pitcher Responsiblity Adjustment", "player_id", "base"),
}

# Game facts with a type other than string; these columns are always present in game_info.
INFO_TYPES = {
    "number": "smallint",
    "temp": "smallint",
    "timeofgame": "smallint",
    "windspeed": "smallint",
    "attendance": "int",
    "date": "date",
    "inputtime": "timestamp",
}


def _smallint(c: Column) -> Column:
    return lenient_integer(c, "smallint")


def game_events(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``play`` records: inning and batting side typed, the play itself left undecoded.
    ``keep`` names staged columns to carry in front (e.g. the source position)."""
    return staged.where(F.col("event_type") == "play").select(
        *keep,
        "record_id",
        "game_id",
        _smallint(F.col("col2")).alias("inning"),
        lenient_boolean(F.col("col3")).alias("is_home_team"),
        F.col("col4").alias("player_id"),
        F.col("col5").alias("count"),
        F.col("col6").alias("pitches"),
        F.col("col7").alias("play_description"),
    )


def info_records(staged: DataFrame) -> DataFrame:
    """``info`` records usable for the game table: non-NULL game id and key."""
    return staged.where(
        (F.col("event_type") == "info") & F.col("game_id").isNotNull() & F.col("col2").isNotNull()
    ).select("game_id", "record_id", F.col("col2").alias("info_key"), F.col("col3").alias("info_value"))


def game_info_keys(staged: DataFrame, keys: Iterable[str] | None = None) -> list[str]:
    """Sorted pivot keys: the observed keys (or ``keys``) plus the always-present typed ones.
    Keys differing only in case are an error."""
    found = set(observed_keys(info_records(staged), "info_key") if keys is None else keys)
    all_keys = sorted(found | set(INFO_TYPES))
    check_case_clashes(all_keys + ["game_id"])
    return all_keys


def game_info(staged: DataFrame, keys: Iterable[str] | None = None) -> DataFrame:
    """One row per game: each info key becomes a column holding the value of the lowest
    record_id among that game's non-NULL values, typed per ``INFO_TYPES``. Passing ``keys``
    fixes the columns and skips key discovery."""
    all_keys = game_info_keys(staged, keys)
    pivoted = pivot_first(info_records(staged), ["game_id"], "info_key", "info_value", "record_id", all_keys)
    return pivoted.select(
        "game_id",
        *[
            (lenient_cast(F.col(f"`{k}`"), INFO_TYPES[k]) if k in INFO_TYPES else F.col(f"`{k}`")).alias(k)
            for k in all_keys
        ],
    )


def game_versions(staged: DataFrame) -> DataFrame:
    """``version`` records: the format version that each game was written in. Not one of the seven tables;
    an example of a table that a user registers beside them."""
    return staged.where(F.col("event_type") == "version").select("game_id", _smallint(F.col("col2")).alias("version"))


def game_data(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``data`` records (earned runs per pitcher); repeated records stay repeated."""
    return staged.where(F.col("event_type") == "data").select(
        *keep,
        "game_id",
        F.col("col2").alias("metric_type"),
        F.col("col3").alias("player_code"),
        _smallint(F.col("col4")).alias("metric_value"),
    )


def game_rosters(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``start`` and ``sub`` records: who played, for which side, where in the order."""
    return staged.where(F.col("event_type").isin(*ROSTER_TAGS)).select(
        *keep,
        "game_id",
        "record_id",
        "event_type",
        F.col("col2").alias("player_id"),
        F.col("col3").alias("player_name"),
        lenient_boolean(F.col("col4")).alias("is_home_team"),
        _smallint(F.col("col5")).alias("batting_order"),
        _smallint(F.col("col6")).alias("fielding_position"),
    )


def umpire_change_pieces(col2: Column) -> Column:
    """``col2`` split on every comma (quotes have no meaning)."""
    return F.split(col2, ",", -1)


def is_umpire_change(col2: Column) -> Column:
    return col2.contains(UMPIRE_CHANGE_MARK)


def umpire_change_events(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records of any tag whose ``col2`` mentions ``umpchange``: pieces 1-3 of ``col2`` are the
    inning, the position and the new umpire (missing pieces are NULL)."""
    pieces = umpire_change_pieces(F.col("col2"))
    return staged.where(is_umpire_change(F.col("col2"))).select(
        *keep,
        "record_id",
        "game_id",
        _smallint(F.get(pieces, 1)).alias("inning"),
        F.get(pieces, 2).alias("position"),
        F.get(pieces, 3).alias("umpire_id"),
    )


def comments(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Free-text ``com`` records that are not umpire changes (NULL text reaches no table)."""
    return staged.where(
        (F.col("event_type") == "com") & F.col("col2").isNotNull() & ~is_umpire_change(F.col("col2"))
    ).select(*keep, "record_id", "game_id", F.col("col2").alias("comment"))


def adjustment_payload(tag: Column, col2: Column, col3: Column) -> Column:
    """Labelled map for an adjustment record; NULL for other tags."""
    payload = None
    for t, (name, key2, key3) in ADJUSTMENT_LABELS.items():
        m = F.create_map(F.lit("event_name"), F.lit(name), F.lit(key2), col2, F.lit(key3), col3)
        payload = F.when(tag == t, m) if payload is None else payload.when(tag == t, m)
    return payload


def adjustments(staged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Batter, pitcher, lineup, runner and pitcher-responsibility adjustments."""
    return staged.where(F.col("event_type").isin(*ADJUSTMENT_TAGS)).select(
        *keep,
        "record_id",
        "game_id",
        "event_type",
        adjustment_payload(F.col("event_type"), F.col("col2"), F.col("col3")).alias("adjustment_events_map"),
    )


# Output table name -> builder, in publishing order.
TABLE_BUILDERS = {
    "game_events": game_events,
    "game_info": game_info,
    "game_data": game_data,
    "game_rosters": game_rosters,
    "umpire_change_events": umpire_change_events,
    "comments": comments,
    "adjustments": adjustments,
}


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the tables, used to test the builders above. Each
# ``*_SELECT`` reads a relation named ``staged``; ``with_tables`` makes all of them available
# by table name to a reference query.

# Game facts documented for info records; the game_info check query (SQL) pivots on these.
STANDARD_INFO_KEYS = (
    "visteam", "hometeam", "site", "date", "number", "starttime", "daynight", "usedh",
    "umphome", "ump1b", "ump2b", "ump3b", "howscored", "pitches", "oscorer", "temp",
    "winddir", "windspeed", "fieldcond", "precip", "sky", "timeofgame", "attendance",
    "wp", "lp", "save", "inputtime",
)


def _sql_info_value(key: str) -> str:
    value = f"arg_min(col3, record_id) FILTER (WHERE col2 = '{key}' AND col3 IS NOT NULL)"
    t = INFO_TYPES.get(key)
    if t == "smallint":
        value = sql_smallint(value)
    elif t == "int":
        value = sql_smallint(value, "INTEGER")
    elif t == "date":
        value = sql_date(value)
    elif t == "timestamp":
        value = sql_timestamp(value)
    return f'{value} AS "{key}"'


GAME_EVENTS_SELECT = f"""
SELECT record_id, game_id, {sql_smallint('col2')} AS inning, {sql_boolean('col3')} AS is_home_team,
       col4 AS player_id, col5 AS "count", col6 AS pitches, col7 AS play_description
FROM staged WHERE event_type = 'play'
"""

GAME_INFO_SELECT = f"""
SELECT game_id, {', '.join(_sql_info_value(k) for k in sorted(set(STANDARD_INFO_KEYS) | set(INFO_TYPES)))}
FROM staged
WHERE event_type = 'info' AND game_id IS NOT NULL AND col2 IS NOT NULL
GROUP BY game_id
"""

GAME_DATA_SELECT = f"""
SELECT game_id, col2 AS metric_type, col3 AS player_code, {sql_smallint('col4')} AS metric_value
FROM staged WHERE event_type = 'data'
"""

GAME_ROSTERS_SELECT = f"""
SELECT game_id, record_id, event_type, col2 AS player_id, col3 AS player_name,
       {sql_boolean('col4')} AS is_home_team, {sql_smallint('col5')} AS batting_order,
       {sql_smallint('col6')} AS fielding_position
FROM staged WHERE event_type IN ('start', 'sub')
"""

UMPIRE_CHANGE_EVENTS_SELECT = f"""
SELECT record_id, game_id, {sql_smallint("string_split(col2, ',')[2]")} AS inning,
       string_split(col2, ',')[3] AS position, string_split(col2, ',')[4] AS umpire_id
FROM staged WHERE contains(col2, 'umpchange')
"""

COMMENTS_SELECT = """
SELECT record_id, game_id, col2 AS comment
FROM staged WHERE event_type = 'com' AND col2 IS NOT NULL AND NOT contains(col2, 'umpchange')
"""

ADJUSTMENTS_FLAT_SELECT = """
SELECT record_id, game_id, event_type,
       CASE event_type WHEN 'badj' THEN 'Batter Adjustment' WHEN 'padj' THEN 'Pitcher Adjustment'
                       WHEN 'ladj' THEN 'Lineup Adjustment' WHEN 'radj' THEN 'Runner Adjustment'
                       ELSE 'Pitcher Responsiblity Adjustment' END AS event_name,
       CASE WHEN event_type <> 'ladj' THEN col2 END AS player_id,
       CASE WHEN event_type IN ('badj', 'padj') THEN col3 END AS hand,
       CASE WHEN event_type = 'ladj' THEN col2 END AS batting_team,
       CASE WHEN event_type = 'ladj' THEN col3 END AS batting_order_position,
       CASE WHEN event_type IN ('radj', 'presadj') THEN col3 END AS base
FROM staged WHERE event_type IN ('badj', 'padj', 'ladj', 'radj', 'presadj')
"""

GAME_EVENTS_SQL = with_staged(GAME_EVENTS_SELECT)
GAME_INFO_SQL = with_staged(GAME_INFO_SELECT)
GAME_DATA_SQL = with_staged(GAME_DATA_SELECT)
GAME_ROSTERS_SQL = with_staged(GAME_ROSTERS_SELECT)
UMPIRE_CHANGE_EVENTS_SQL = with_staged(UMPIRE_CHANGE_EVENTS_SELECT)
COMMENTS_SQL = with_staged(COMMENTS_SELECT)


def with_tables(body: str) -> str:
    """A reference query that can read ``staged`` and every table by name (adjustments as
    ``adjustments_flat``)."""
    return (
        f"WITH staged AS ({STAGED_RECORDS_SQL}), game_events AS ({GAME_EVENTS_SELECT}), "
        f"game_info AS ({GAME_INFO_SELECT}), game_data AS ({GAME_DATA_SELECT}), "
        f"game_rosters AS ({GAME_ROSTERS_SELECT}), umpire_change_events AS ({UMPIRE_CHANGE_EVENTS_SELECT}), "
        f"comments AS ({COMMENTS_SELECT}), adjustments_flat AS ({ADJUSTMENTS_FLAT_SELECT}) {body}"
    )


TABLE_ROW_COUNTS_SQL = with_tables(
    """
SELECT 'events_initial' AS table_name, count(*) AS row_count FROM staged
UNION ALL SELECT 'game_events', count(*) FROM game_events
UNION ALL SELECT 'game_info', count(*) FROM game_info
UNION ALL SELECT 'game_data', count(*) FROM game_data
UNION ALL SELECT 'game_rosters', count(*) FROM game_rosters
UNION ALL SELECT 'umpire_change_events', count(*) FROM umpire_change_events
UNION ALL SELECT 'comments', count(*) FROM comments
UNION ALL SELECT 'adjustments', count(*) FROM adjustments_flat
"""
)

PUBLISHED_ROW_COUNTS_SQL = with_tables(
    """
SELECT 'game_events' AS table_name, count(*) AS row_count FROM game_events
UNION ALL SELECT 'game_info', count(*) FROM game_info
UNION ALL SELECT 'game_data', count(*) FROM game_data
UNION ALL SELECT 'game_rosters', count(*) FROM game_rosters
UNION ALL SELECT 'umpire_change_events', count(*) FROM umpire_change_events
UNION ALL SELECT 'comments', count(*) FROM comments
UNION ALL SELECT 'adjustments', count(*) FROM adjustments_flat
"""
)

FIRST_RECORDS_SQL = with_staged("SELECT * FROM staged ORDER BY source_file, line_no LIMIT 20")
