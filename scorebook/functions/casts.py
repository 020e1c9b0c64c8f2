"""Lenient casts that never fail, for raw event-file text under Spark's ANSI mode.

ANSI ``CAST`` raises on text such as ``unknown`` or ``12.5``; the typed tables instead turn
text that does not convert into NULL, ignore surrounding white space and drop a decimal
fraction from integers. Everything is built from native functions (``try_cast``,
``try_to_date``, ``try_to_timestamp``), so the session's settings are never changed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# An integer, optionally signed, optionally followed by a decimal fraction (".5" is 0).
_NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
_INTEGER_PART = r"^\s*([+-]?\d*)"
_PLAIN_INTEGER = r"^[+-]?\d+$"

# Formats tried after the standard date and timestamp forms.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/M/d")
TIMESTAMP_FORMATS = ("yyyy/M/d h:mma",)


# The white space that surrounding-space rules ignore (that of regex ``\s``).
WHITESPACE = " \t\n\x0b\x0c\r"


def _strip(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITESPACE))


def lenient_integer(c: Column, data_type: DataType | str) -> Column:
    """Integer cast: '12.5' gives 12, ' 61' gives 61; non-numbers and overflow give NULL."""
    stripped = _strip(c)
    plain = stripped.try_cast(data_type)
    digits = F.regexp_extract(stripped, _INTEGER_PART, 1)
    whole = F.when(digits.rlike(r"\d"), digits).otherwise(F.lit("0"))
    # plain integers (the common case) need no regular expression
    return F.when(plain.isNotNull() & stripped.rlike(_PLAIN_INTEGER), plain).when(
        stripped.rlike(_NUMBER_TEXT), whole.try_cast(data_type)
    )


def lenient_boolean(c: Column) -> Column:
    """'1'/'true' give true, '0'/'false' give false (case and surrounding space ignored)."""
    v = F.lower(_strip(c))
    return F.when(v.isin("1", "true"), F.lit(True)).when(v.isin("0", "false"), F.lit(False))


def lenient_date(c: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Date from the first format that parses; NULL when none does."""
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def lenient_timestamp(c: Column, formats: tuple[str, ...] = TIMESTAMP_FORMATS) -> Column:
    """Timestamp (session time zone) from a standard timestamp or one of ``formats``. A time without a
    date gives NULL."""
    return F.coalesce(F.when(c.rlike(r"^\s*[+-]?\d{4,}-"), c.try_cast("timestamp")), *[F.try_to_timestamp(c, F.lit(f)) for f in formats])


def lenient_cast(c: Column, type_name: str) -> Column:
    """Dispatch a lenient cast by type name: smallint/short, int/integer, bigint/long,
    boolean, date, timestamp or string."""
    t = type_name.lower()
    if t in ("smallint", "short"):
        return lenient_integer(c, "smallint")
    if t in ("int", "integer"):
        return lenient_integer(c, "int")
    if t in ("bigint", "long"):
        return lenient_integer(c, "bigint")
    if t in ("tinyint", "byte"):
        return lenient_integer(c, "tinyint")
    if t == "boolean":
        return lenient_boolean(c)
    if t == "date":
        return lenient_date(c)
    if t == "timestamp":
        return lenient_timestamp(c)
    if t == "string":
        return c.cast("string")
    return c.try_cast(t)
