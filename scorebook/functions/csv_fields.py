"""CSV field extraction as native Spark expressions.

Event-file lines are parsed with comma separators and double-quote quoting: a quoted field
keeps its commas, and a doubled quote inside quotes stands for one quote; spaces are kept and
empty fields (also ``""``) are NULL. ``csv_record`` uses Spark's own CSV parser for a fixed
number of fields. ``csv_tokens`` splits a line into all of its raw fields with a JVM regular
expression (used where the number of fields matters); it is applied to ``',' + line`` so that
every field match starts with a comma and is never empty, and possessive quantifiers keep
long quoted comments (several KB) from deep backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by its separating comma: a quoted run (with "" escapes) and what follows it up to the
# next comma, all of the rest where the quote is never closed, or a run without commas.
CSV_FIELD_REGEX = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+|\z)|[^,]*+)'


def strip_line_terminator(line: Column) -> Column:
    """Drop one trailing carriage return (lines of CRLF files keep their CR)."""
    return F.when(line.endswith("\r"), F.substr(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def has_visible_char(line: Column) -> Column:
    """True when the line holds a character above U+0020 (blank and 0x1A-only lines are not)."""
    return line.rlike(r"[^\x00-\x20]")


# Spark CSV options giving the rules above: "" inside quotes is one quote, no trimming, no
# limit on field length.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
}


def csv_record(line: Column, names: list[str]) -> Column:
    """Struct of the first ``len(names)`` CSV fields of ``line`` as strings (later fields are
    dropped, missing ones are NULL; empty strings are left to the caller)."""
    # Spark's parser stops at 20,480 fields; a line that may have so many is cut behind the wanted ones.
    wanted = F.regexp_extract(F.concat(F.lit(","), line), f"^((?:{CSV_FIELD_REGEX}){{1,{len(names)}}},?)", 1)
    line = F.when(F.length(line) < 20_000, line).otherwise(F.substr(wanted, F.lit(2)))
    schema = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(line, schema, CSV_OPTIONS)


def csv_tokens(line: Column) -> Column:
    """All raw CSV fields of ``line`` (quotes still in place), as an array."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_REGEX), 1)


def _unquote(token: Column) -> Column:
    quoted = token.rlike(r'^"[^"]*+(?:""[^"]*+)*+"?+\z')  # also where the quote is never closed
    inner = F.regexp_extract(token, r'^"([^"]*+(?:""[^"]*+)*+)', 1)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(token)


def csv_field(tokens: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a token array, unquoted; missing or empty fields are NULL."""
    return F.nullif(_unquote(F.get(tokens, index)), F.lit(""))
