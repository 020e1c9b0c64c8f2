"""Data-quality checks over landed lines and staged records.

These report what the typed tables silently drop or change: records without a game, records
no table uses, values that do not cast, damaged text, repeated deliveries and conflicting
game facts. All of them are grouped aggregates or filters over the staging, never driver-side
loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.casts import lenient_boolean, lenient_cast, lenient_integer
from scorebook.plans.staging import TAGGED_RECORDS_SQL, sql_boolean, sql_date, sql_smallint, sql_timestamp
from scorebook.plans.tables import (
    ADJUSTMENT_TAGS,
    INFO_TYPES,
    ROSTER_TAGS,
    TABLE_BUILDERS,
    comments,
    is_umpire_change,
    umpire_change_events,
    umpire_change_pieces,
    with_tables,
)

REPLACEMENT_CHAR = "�"
FIELD_COLUMNS = ["col2", "col3", "col4", "col5", "col6", "col7"]


def game_count(staged: DataFrame) -> DataFrame:
    """``id`` records (a game copied into two files counts twice) and distinct game ids."""
    is_id = F.col("event_type") == "id"
    return staged.agg(
        F.count_if(is_id).alias("id_records"),
        F.count_distinct(F.when(is_id, F.col("col2"))).alias("distinct_games"),
    )


def table_row_counts(staged: DataFrame, staging_name: str = "events_initial") -> DataFrame:
    """Row counts of the staging table and of each output table built from it."""
    parts = [staged.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(staging_name).alias("table_name"), "row_count")]
    for name, build in TABLE_BUILDERS.items():
        parts.append(build(staged).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def routed() -> Column:
    """True for records that at least one of the seven tables uses."""
    tag, col2 = F.col("event_type"), F.col("col2")
    return F.coalesce(
        (tag == "play")
        | ((tag == "info") & F.col("game_id").isNotNull() & col2.isNotNull())
        | (tag == "data")
        | tag.isin(*ROSTER_TAGS)
        | F.coalesce(is_umpire_change(col2), F.lit(False))
        | ((tag == "com") & col2.isNotNull())
        | tag.isin(*ADJUSTMENT_TAGS),
        F.lit(False),
    )


def unrouted_records(staged: DataFrame) -> DataFrame:
    """Per tag, the records that reach none of the seven tables."""
    return staged.where(~routed()).groupBy("event_type").agg(F.count(F.lit(1)).alias("records"))


def com_routing_check(staged: DataFrame) -> DataFrame:
    """Every non-empty ``com`` record must land in exactly one of the comment and
    umpire-change tables; membership is checked against the tables' actual output."""
    coms = staged.where((F.col("event_type") == "com") & F.col("col2").isNotNull()).select("record_id", "col2")
    in_umps = umpire_change_events(staged).select("record_id", F.lit(1).alias("_u")).distinct()
    in_coms = comments(staged).select("record_id", F.lit(1).alias("_c")).distinct()
    joined = coms.join(in_umps, "record_id", "left").join(in_coms, "record_id", "left")
    u, c = F.col("_u").isNotNull(), F.col("_c").isNotNull()
    return joined.agg(
        F.count(F.lit(1)).alias("com_records"),
        F.count_if(is_umpire_change(F.col("col2"))).alias("to_umpire_changes"),
        F.count_if(~is_umpire_change(F.col("col2"))).alias("to_comments"),
        F.count_if(u & c).alias("to_both"),
        F.count_if(~u & ~c).alias("to_neither"),
    )


def duplicate_game_ids(staged: DataFrame) -> DataFrame:
    """Game ids whose ``id`` record appears more than once, with the files holding them."""
    ids = staged.where((F.col("event_type") == "id") & F.col("col2").isNotNull())
    grouped = ids.groupBy(F.col("col2").alias("game_id")).agg(
        F.count(F.lit(1)).alias("id_records"), F.sort_array(F.collect_set("source_file")).alias("files")
    )
    return grouped.where(F.col("id_records") > 1)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line positions delivered more than once, and whether all copies are equal."""
    grouped = lines.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("line").alias("_l0"),
        F.max("line").alias("_l1"),
        F.min("file_modified").alias("_m0"),
        F.max("file_modified").alias("_m1"),
        F.count_if(F.col("line").isNull()).alias("_ln"),
        F.count_if(F.col("file_modified").isNull()).alias("_mn"),
    )
    same_line = (F.col("_l0").eqNullSafe(F.col("_l1"))) & ((F.col("_ln") == 0) | (F.col("_ln") == F.col("copies")))
    same_time = (F.col("_m0").eqNullSafe(F.col("_m1"))) & ((F.col("_mn") == 0) | (F.col("_mn") == F.col("copies")))
    return grouped.where(F.col("copies") > 1).select(
        "source_file", "line_no", "copies", (same_line & same_time).alias("same_text")
    )


def info_key_conflicts(staged: DataFrame) -> DataFrame:
    """Game facts given more than once with different values, and the value kept."""
    info = staged.where(
        (F.col("event_type") == "info")
        & F.col("game_id").isNotNull()
        & F.col("col2").isNotNull()
        & F.col("col3").isNotNull()
    )
    per_value = info.groupBy("game_id", "col2", "col3").agg(F.min("record_id").alias("_first"))
    grouped = per_value.groupBy("game_id", F.col("col2").alias("info_key")).agg(
        F.sort_array(F.collect_list("col3")).alias("info_values"),
        F.min(F.struct("_first", "col3"))["col3"].alias("kept"),
    )
    return grouped.where(F.size("info_values") >= 2)


def malformed_play_records(tagged: DataFrame) -> DataFrame:
    """``play`` lines with a field count other than 7, or an inning or side that does not
    convert. Takes the tagged records (with ``field_count``)."""
    plays = tagged.where(F.col("event_type") == "play")
    inning_ok = lenient_integer(F.col("col2"), "smallint").isNotNull()
    side_ok = lenient_boolean(F.col("col3")).isNotNull()
    flagged = plays.select(
        "source_file", "line_no", F.col("field_count").cast("int").alias("field_count"),
        inning_ok.alias("inning_ok"), side_ok.alias("side_ok"),
    )
    return flagged.where((F.col("field_count") != 7) | ~F.col("inning_ok") | ~F.col("side_ok"))


def replacement_char_records(staged: DataFrame) -> DataFrame:
    """Records whose fields carry U+FFFD, with the names of those fields."""
    hits = [F.when(F.col(c).contains(REPLACEMENT_CHAR), F.lit(c)) for c in FIELD_COLUMNS]
    fields = F.filter(F.array(*hits), lambda x: x.isNotNull())
    return (
        staged.select("source_file", "line_no", "event_type", "game_id", fields.alias("fields"))
        .where(F.size("fields") > 0)
    )


def _candidate(table: str, column: str, raw: Column, typed: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), raw.alias("raw_value"),
        typed.isNull().alias("failed"),
    )


def cast_quarantine(staged: DataFrame) -> DataFrame:
    """Raw values that the typed tables turn into NULL, one row per (record, column).

    One pass: each record yields the typed columns its tag feeds, and only non-NULL raw
    values whose cast is NULL are kept."""
    tag = F.col("event_type")

    def smallint(c: Column) -> Column:
        return lenient_integer(c, "smallint")

    ump_inning = F.get(umpire_change_pieces(F.col("col2")), 1)
    candidates = F.concat(
        F.when(tag == "play", F.array(
            _candidate("game_events", "inning", F.col("col2"), smallint(F.col("col2"))),
            _candidate("game_events", "is_home_team", F.col("col3"), lenient_boolean(F.col("col3"))),
        )).otherwise(F.array()),
        F.when(tag.isin(*ROSTER_TAGS), F.array(
            _candidate("game_rosters", "is_home_team", F.col("col4"), lenient_boolean(F.col("col4"))),
            _candidate("game_rosters", "batting_order", F.col("col5"), smallint(F.col("col5"))),
            _candidate("game_rosters", "fielding_position", F.col("col6"), smallint(F.col("col6"))),
        )).otherwise(F.array()),
        F.when(tag == "data", F.array(
            _candidate("game_data", "metric_value", F.col("col4"), smallint(F.col("col4"))),
        )).otherwise(F.array()),
        F.when(F.coalesce(is_umpire_change(F.col("col2")), F.lit(False)), F.array(
            _candidate("umpire_change_events", "inning", ump_inning, smallint(ump_inning)),
        )).otherwise(F.array()),
        F.when(
            (tag == "info") & F.col("game_id").isNotNull() & F.col("col2").isin(*INFO_TYPES),
            F.array(
                *[
                    F.when(F.col("col2") == k, _candidate("game_info", k, F.col("col3"), lenient_cast(F.col("col3"), t)))
                    for k, t in INFO_TYPES.items()
                ]
            ),
        ).otherwise(F.array()),
    )
    exploded = staged.select("source_file", "line_no", F.explode(candidates).alias("c")).where(
        F.col("c").isNotNull() & F.col("c.raw_value").isNotNull() & F.col("c.failed")
    )
    return exploded.select("c.table_name", "c.column_name", "source_file", "line_no", "c.raw_value")


def file_summary(lines: DataFrame, tagged: DataFrame) -> DataFrame:
    """Per landed file: lines, kept records, dropped lines, games, CR-terminated lines, first
    and last line number, and modification time. Repeated rows count once."""
    distinct_lines = lines.groupBy("source_file", "line_no").agg(
        F.max(F.col("line").endswith("\r").cast("int")).alias("_cr"),
        F.max("file_modified").alias("_modified"),
    )
    per_file = distinct_lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_cr").cast("long").alias("cr_lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.max("_modified").alias("file_modified"),
    )
    per_game = tagged.groupBy("source_file", "game_id").agg(F.count(F.lit(1)).alias("_n"))
    records = per_game.groupBy("source_file").agg(
        F.sum("_n").cast("long").alias("records"), F.count("game_id").alias("games")
    )
    joined = per_file.join(records, "source_file", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "source_file",
        "lines",
        F.coalesce("records", zero).alias("records"),
        (F.col("lines") - F.coalesce("records", zero)).alias("dropped"),
        F.coalesce("games", zero).alias("games"),
        "cr_lines",
        "first_line_no",
        "last_line_no",
        "file_modified",
    )


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the checks, used to test the plans above.

GAME_COUNT_SQL = with_tables(
    """
SELECT count(*) FILTER (WHERE event_type = 'id') AS id_records,
       count(DISTINCT col2) FILTER (WHERE event_type = 'id') AS distinct_games
FROM staged
"""
)

UNROUTED_RECORDS_SQL = with_tables(
    """
SELECT event_type, count(*) AS records FROM staged
WHERE NOT coalesce(event_type = 'play'
   OR (event_type = 'info' AND game_id IS NOT NULL AND col2 IS NOT NULL)
   OR event_type = 'data' OR event_type IN ('start', 'sub')
   OR coalesce(contains(col2, 'umpchange'), false)
   OR (event_type = 'com' AND col2 IS NOT NULL)
   OR event_type IN ('badj', 'padj', 'ladj', 'radj', 'presadj'), false)
GROUP BY event_type
"""
)

COM_ROUTING_CHECK_SQL = with_tables(
    """
, coms AS (SELECT record_id, col2 FROM staged WHERE event_type = 'com' AND col2 IS NOT NULL),
flags AS (
  SELECT c.col2, u.record_id IS NOT NULL AS in_u, m.record_id IS NOT NULL AS in_c
  FROM coms c
  LEFT JOIN (SELECT DISTINCT record_id FROM umpire_change_events) u ON u.record_id = c.record_id
  LEFT JOIN (SELECT DISTINCT record_id FROM comments) m ON m.record_id = c.record_id
)
SELECT count(*) AS com_records, count(*) FILTER (WHERE contains(col2, 'umpchange')) AS to_umpire_changes,
       count(*) FILTER (WHERE NOT contains(col2, 'umpchange')) AS to_comments,
       count(*) FILTER (WHERE in_u AND in_c) AS to_both, count(*) FILTER (WHERE NOT in_u AND NOT in_c) AS to_neither
FROM flags
"""
)

DUPLICATE_GAME_IDS_SQL = with_tables(
    """
SELECT col2 AS game_id, count(*) AS id_records, list_sort(list(DISTINCT source_file)) AS files
FROM staged WHERE event_type = 'id' AND col2 IS NOT NULL
GROUP BY col2 HAVING count(*) > 1
"""
)

REPEATED_LINES_SQL = """
SELECT source_file, line_no, count(*) AS copies,
       count(DISTINCT (line, file_modified)) = 1 AS same_text
FROM event_lines GROUP BY source_file, line_no HAVING count(*) > 1
"""

INFO_KEY_CONFLICTS_SQL = with_tables(
    """
SELECT game_id, col2 AS info_key, list_sort(list(DISTINCT col3)) AS info_values, arg_min(col3, record_id) AS kept
FROM staged
WHERE event_type = 'info' AND game_id IS NOT NULL AND col2 IS NOT NULL AND col3 IS NOT NULL
GROUP BY game_id, col2 HAVING count(DISTINCT col3) >= 2
"""
)

MALFORMED_PLAY_RECORDS_SQL = f"""
SELECT source_file, line_no, CAST(field_count AS INTEGER) AS field_count, inning_ok, side_ok FROM (
  SELECT source_file, line_no, field_count,
         {sql_smallint('col2')} IS NOT NULL AS inning_ok, {sql_boolean('col3')} IS NOT NULL AS side_ok
  FROM ({TAGGED_RECORDS_SQL}) tagged WHERE event_type = 'play'
) WHERE field_count <> 7 OR NOT inning_ok OR NOT side_ok
"""

REPLACEMENT_CHAR_RECORDS_SQL = with_tables(
    """
SELECT source_file, line_no, event_type, game_id, fields FROM (
  SELECT source_file, line_no, event_type, game_id,
         list_filter([CASE WHEN contains(col2, chr(65533)) THEN 'col2' END, CASE WHEN contains(col3, chr(65533)) THEN 'col3' END,
                      CASE WHEN contains(col4, chr(65533)) THEN 'col4' END, CASE WHEN contains(col5, chr(65533)) THEN 'col5' END,
                      CASE WHEN contains(col6, chr(65533)) THEN 'col6' END, CASE WHEN contains(col7, chr(65533)) THEN 'col7' END],
                     lambda x: x IS NOT NULL) AS fields
  FROM staged
) WHERE len(fields) > 0
"""
)

FILE_SUMMARY_SQL = with_tables(
    """
, lines AS (
  SELECT source_file, line_no, bool_or(suffix(line, chr(13))) AS cr, max(file_modified) AS modified
  FROM event_lines GROUP BY source_file, line_no
), per_file AS (
  SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE cr) AS cr_lines, min(line_no) AS first_line_no,
         max(line_no) AS last_line_no, max(modified) AS file_modified
  FROM lines GROUP BY source_file
), recs AS (
  SELECT source_file, count(*) AS records, count(DISTINCT game_id) AS games FROM staged GROUP BY source_file
)
SELECT p.source_file, p.lines, coalesce(r.records, 0) AS records, p.lines - coalesce(r.records, 0) AS dropped,
       coalesce(r.games, 0) AS games, p.cr_lines, p.first_line_no, p.last_line_no, p.file_modified
FROM per_file p LEFT JOIN recs r ON r.source_file = p.source_file
"""
)


def _sql_typed(raw: str, type_name: str) -> str:
    if type_name == "smallint":
        return sql_smallint(raw)
    if type_name == "int":
        return sql_smallint(raw, "INTEGER")
    if type_name == "date":
        return sql_date(raw)
    return sql_timestamp(raw)


CAST_QUARANTINE_SQL = with_tables(
    """
, candidates AS (
  SELECT 'game_events' AS table_name, 'inning' AS column_name, source_file, line_no, col2 AS raw_value,
         """ + sql_smallint("col2") + """ IS NULL AS failed FROM staged WHERE event_type = 'play'
  UNION ALL SELECT 'game_events', 'is_home_team', source_file, line_no, col3, """ + sql_boolean("col3") + """ IS NULL
    FROM staged WHERE event_type = 'play'
  UNION ALL SELECT 'game_rosters', 'is_home_team', source_file, line_no, col4, """ + sql_boolean("col4") + """ IS NULL
    FROM staged WHERE event_type IN ('start', 'sub')
  UNION ALL SELECT 'game_rosters', 'batting_order', source_file, line_no, col5, """ + sql_smallint("col5") + """ IS NULL
    FROM staged WHERE event_type IN ('start', 'sub')
  UNION ALL SELECT 'game_rosters', 'fielding_position', source_file, line_no, col6, """ + sql_smallint("col6") + """ IS NULL
    FROM staged WHERE event_type IN ('start', 'sub')
  UNION ALL SELECT 'game_data', 'metric_value', source_file, line_no, col4, """ + sql_smallint("col4") + """ IS NULL
    FROM staged WHERE event_type = 'data'
  UNION ALL SELECT 'umpire_change_events', 'inning', source_file, line_no, string_split(col2, ',')[2],
         """ + sql_smallint("string_split(col2, ',')[2]") + """ IS NULL FROM staged WHERE contains(col2, 'umpchange')
""" + "".join(
        f"""  UNION ALL SELECT 'game_info', '{k}', source_file, line_no, col3, {_sql_typed("col3", t)} IS NULL
    FROM staged WHERE event_type = 'info' AND game_id IS NOT NULL AND col2 = '{k}'
"""
        for k, t in INFO_TYPES.items()
    ) + """)
SELECT table_name, column_name, source_file, line_no, raw_value FROM candidates WHERE raw_value IS NOT NULL AND failed
"""
)
