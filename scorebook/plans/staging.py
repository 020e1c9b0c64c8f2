"""Staging: every landed event-file line becomes one tagged record.

Input is the landed form ``(source_file, line_no, line, ...)``. Steps:

* repeated rows (same file and line number) count once;
* one trailing CR is dropped and lines without a character above U+0020 are skipped;
* the line is parsed as CSV into the seven-string record ``event_type, col2 .. col7``
  (a fixed schema, never inferred; later fields are dropped, empty ones are NULL);
* ``game_id`` is ``col2`` of the latest ``id`` record at or above the line in the same file
  (a file never inherits a game from another file);
* ``record_id`` is unique per ``(source_file, line_no)`` and orders records exactly as
  ``(source_file, line_no)`` do: each file gets a dense offset from a distributed prefix sum
  over the files in name order, plus the line's distance from the file's first line.

In strict mode a record without a game fails the job when its ``game_id`` is evaluated (for
example when the staging table is written); lenient mode leaves it NULL.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.csv_fields import csv_record, csv_tokens, has_visible_char, strip_line_terminator
from scorebook.operators.forward_fill import DEFAULT_BLOCK_SIZE, forward_fill
from scorebook.operators.offsets import exclusive_prefix_sum

RECORD_COLUMNS = ["event_type", "col2", "col3", "col4", "col5", "col6", "col7"]
STAGED_COLUMNS = ["source_file", "line_no", *RECORD_COLUMNS, "game_id", "record_id"]
STAGED_SCHEMA = (
    "source_file STRING, line_no BIGINT, event_type STRING, col2 STRING, col3 STRING, col4 STRING, "
    "col5 STRING, col6 STRING, col7 STRING, game_id STRING, record_id BIGINT"
)


# Only lines starting like this can have "id" as their first field; the rest are never parsed
# before the shuffle.
_HEADER_CANDIDATE = r'^"?id'


def kept_lines(lines: DataFrame) -> DataFrame:
    """``source_file, line_no, _text``: one trailing CR dropped, blank lines skipped."""
    text = strip_line_terminator(F.col("line"))
    placed = lines.where(F.col("line_no").isNotNull() & F.col("source_file").isNotNull())
    return placed.select("source_file", "line_no", text.alias("_text")).where(has_visible_char(F.col("_text")))


def game_header(text: Column) -> tuple[Column, Column]:
    """Whether a line is an ``id`` record, and the game it names (NULL where it names none)."""
    head = csv_record(text, ["tag", "game"])
    is_header = F.when(text.rlike(_HEADER_CANDIDATE), head["tag"] == F.lit("id")).otherwise(F.lit(False))
    return is_header, F.when(is_header, F.nullif(head["game"], F.lit("")))


def parse_text(df: DataFrame) -> DataFrame:
    """Replace ``_text`` by the seven-string record and ``field_count`` (the number of CSV
    fields before later ones are dropped; only computed when a consumer uses it)."""
    others = [c for c in df.columns if c != "_text"]
    parsed = df.select(*others, csv_record(F.col("_text"), RECORD_COLUMNS).alias("_rec"), "_text")
    return parsed.select(
        *others,
        *[F.nullif(F.col(f"_rec.{name}"), F.lit("")).alias(name) for name in RECORD_COLUMNS],
        F.size(csv_tokens(F.col("_text"))).alias("field_count"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Landed lines to raw records: ``source_file, line_no, event_type, col2..col7,
    field_count``."""
    return parse_text(kept_lines(lines))


def _with_file_offsets(carry: DataFrame) -> DataFrame:
    files = carry.groupBy("source_file").agg(
        F.min("_first_line").alias("_file_first"), F.max("_last_line").alias("_file_last")
    )
    files = files.withColumn("_span", F.col("_file_last") - F.col("_file_first") + 1)
    files = exclusive_prefix_sum(files, ["source_file"], "_span", "_file_offset")
    return carry.drop("_first_line", "_last_line").join(
        files.select("source_file", "_file_first", "_file_offset"), "source_file"
    )


def tag_records(
    lines: DataFrame,
    block_size: int = DEFAULT_BLOCK_SIZE,
    tags: Collection[str] | None = None,
    with_line: bool = False,
    mentioning: str | None = None,
) -> DataFrame:
    """All staged columns (game_id NULL where there is no game) plus ``field_count`` and
    ``has_id_above`` (whether any ``id`` record is at or above the line in its file), and the record's
    text as ``line`` if asked for.

    Only ``id`` lines are tokenized before the shuffle (to carry their game id); every other
    line travels as text and is parsed after it, so parsing is spread over all shuffle
    partitions however the input files are split. With ``tags``, only records of those types come
    back, and those with ``mentioning`` in their second field; other lines are dropped before the shuffle."""
    texts = kept_lines(lines)
    is_header, game = game_header(F.col("_text"))
    keep = None if tags is None else F.col("_text").rlike(f'^"?({"|".join(map(re.escape, tags))})') & F.lit(bool(tags))
    if tags is not None and mentioning:
        # quotes may stand anywhere in the text of a field
        keep = keep | F.translate("_text", '"', "").contains(mentioning)
    filled = forward_fill(
        texts,
        partition_cols=["source_file"],
        order_col="line_no",
        is_header=is_header,
        value=game,
        out_col="game_id",
        found_col="has_id_above",
        block_size=block_size,
        block_aggs=[F.min("line_no").alias("_first_line"), F.max("line_no").alias("_last_line")],
        carry_transform=_with_file_offsets,
        drop_repeats=True,
        distinct_positions=True,
        keep=keep,
    )
    record_id = F.col("_file_offset") + (F.col("line_no") - F.col("_file_first"))
    numbered = filled.select(
        "source_file", "line_no", "_text", "game_id", record_id.cast("long").alias("record_id"), "has_id_above"
    )
    parsed = parse_text(numbered.withColumn("line", F.col("_text")) if with_line else numbered)
    if tags is not None:
        mentioned = F.coalesce(F.col("col2").contains(mentioning), F.lit(False)) if mentioning else F.lit(False)
        parsed = parsed.where(F.col("event_type").isin(*tags) | mentioned)
    return parsed.select(
        "source_file",
        "line_no",
        *RECORD_COLUMNS,
        "game_id",
        "record_id",
        "field_count",
        "has_id_above",
        *(["line"] if with_line else []),
    )


def require_game(tagged: DataFrame) -> DataFrame:
    """Strict mode: evaluating ``game_id`` of a record without a game raises."""
    missing = F.raise_error(
        F.concat(
            F.lit("record without a game (no id record above it, or an empty game id) at "),
            F.col("source_file"),
            F.lit(" line "),
            F.col("line_no").cast("string"),
        )
    )
    return tagged.withColumn("game_id", F.when(F.col("game_id").isNull(), missing).otherwise(F.col("game_id")))


def stage_records(
    lines: DataFrame,
    lenient: bool = False,
    block_size: int = DEFAULT_BLOCK_SIZE,
    tags: Collection[str] | None = None,
    mentioning: str | None = None,
) -> DataFrame:
    """The staging table: ``source_file, line_no, event_type, col2..col7, game_id, record_id``, of all records
    or those that ``tags`` and ``mentioning`` select, see ``tag_records``."""
    tagged = tag_records(lines, block_size=block_size, tags=tags, mentioning=mentioning)
    if not lenient:
        tagged = require_game(tagged)
    return tagged.select(*STAGED_COLUMNS)


def orphan_records(lines: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Records that belong to no game, with the reason: ``no id above`` when no ``id`` record
    is at or above them in their file, else ``empty id`` (the latest one has no game id)."""
    tagged = tag_records(lines, block_size=block_size)
    reason = F.when(~F.col("has_id_above"), F.lit("no id above")).otherwise(F.lit("empty id"))
    return tagged.where(F.col("game_id").isNull()).select(
        "source_file", "line_no", "event_type", reason.alias("reason")
    )


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the staging, over a view named ``event_lines``. It states
# the same rules with a plain per-file window and is used to test the distributed plan above.
# The helpers render the lenient casts as DuckDB expressions for the other reference queries.


def sql_smallint(x: str, type_name: str = "SMALLINT") -> str:
    digits = rf"regexp_extract({x}, '^\s*([+-]?\d*)', 1)"
    return (
        rf"(CASE WHEN regexp_matches({x}, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST("
        rf"CASE WHEN regexp_matches({digits}, '\d') THEN {digits} ELSE '0' END AS {type_name}) END)"
    )


def sql_boolean(x: str) -> str:
    v = rf"lower(regexp_replace({x}, '^\s+|\s+$', '', 'g'))"
    return f"(CASE WHEN {v} IN ('1', 'true') THEN true WHEN {v} IN ('0', 'false') THEN false END)"


def sql_date(x: str) -> str:
    return f"CAST(coalesce(try_strptime({x}, '%Y-%m-%d'), try_strptime({x}, '%Y/%m/%d')) AS DATE)"


def sql_timestamp(x: str) -> str:
    return f"coalesce(TRY_CAST({x} AS TIMESTAMP), try_strptime({x}, '%Y/%m/%d %I:%M%p'))"


TAGGED_RECORDS_SQL = r"""
WITH landed AS (
  SELECT DISTINCT source_file, line_no, line FROM event_lines
  WHERE source_file IS NOT NULL AND line_no IS NOT NULL
), texts AS (
  SELECT source_file, line_no,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text
  FROM landed
), kept AS (
  SELECT source_file, line_no, regexp_extract_all(',' || text, ',("[^"]*(?:""[^"]*)*$|"[^"]*(?:""[^"]*)*"[^,]*|[^,]*)', 1) AS tokens
  FROM texts WHERE regexp_matches(text, '[^\x00-\x20]')
), fields AS (
  SELECT source_file, line_no, len(tokens) AS field_count,
         list_transform(tokens, lambda t: nullif(CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND suffix(t, '"')
                                              THEN replace(substr(t, 2, length(t) - 2), '""', '"') ELSE t END, '')) AS f
  FROM kept
), recs AS (
  SELECT source_file, line_no, field_count, f[1] AS event_type, f[2] AS col2, f[3] AS col3, f[4] AS col4,
         f[5] AS col5, f[6] AS col6, f[7] AS col7
  FROM fields
), marked AS (
  SELECT *, max(CASE WHEN event_type = 'id' THEN line_no END)
              OVER (PARTITION BY source_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS id_line
  FROM recs
), spans AS (
  SELECT source_file, min(line_no) AS first_line,
         sum(max(line_no) - min(line_no) + 1) OVER (ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM recs GROUP BY source_file
)
SELECT m.source_file, m.line_no, m.event_type, m.col2, m.col3, m.col4, m.col5, m.col6, m.col7,
       h.col2 AS game_id, CAST(coalesce(s.before, 0) + m.line_no - s.first_line AS BIGINT) AS record_id,
       m.field_count, m.id_line IS NOT NULL AS has_id_above
FROM marked m
JOIN spans s ON s.source_file = m.source_file
LEFT JOIN recs h ON h.source_file = m.source_file AND h.line_no = m.id_line
"""

STAGED_RECORDS_SQL = f"""
SELECT source_file, line_no, event_type, col2, col3, col4, col5, col6, col7, game_id, record_id
FROM ({TAGGED_RECORDS_SQL}) tagged
"""

ORPHAN_RECORDS_SQL = f"""
SELECT source_file, line_no, event_type,
       CASE WHEN NOT has_id_above THEN 'no id above' ELSE 'empty id' END AS reason
FROM ({TAGGED_RECORDS_SQL}) tagged
WHERE game_id IS NULL
"""


def with_staged(body: str) -> str:
    """A reference query over the staged records, available as ``staged``."""
    return f"WITH staged AS ({STAGED_RECORDS_SQL}) {body}"
