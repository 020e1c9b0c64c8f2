import csv

import pytest
from pyspark.sql import functions as F

from scorebook.functions import (
    csv_field,
    csv_tokens,
    has_visible_char,
    lenient_boolean,
    lenient_date,
    lenient_integer,
    lenient_timestamp,
    strip_line_terminator,
)
from scorebook.functions.csv_fields import csv_record

LINES = [
    'start,bravb001,"Bo Bravo, Jr.",1,0,1',
    'com,"said ""hi"" ok"',
    "com,\"\"",
    ",leading,comma",
    "play,1,0,x,??,,S8/G,extra",
    "id,",
    "a,,b,",
    'com,"' + ("rain delay, " * 800) + '"',
    'name,"  stray spaces  ",Ñandú �',
    'play,1,0,p,00,"X,S8',
    'com,"never ""closed"", not even here, at all',
    'com,"a""',
]


def test_csv_fields_match_python_csv(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    toks = csv_tokens(F.col("line"))
    rows = df.select("line", F.size(toks).alias("n"), *[csv_field(toks, i).alias(f"f{i}") for i in range(8)]).collect()
    for r in rows:
        expected = next(csv.reader([r.line]))
        assert r.n == len(expected)
        got = [r[f"f{i}"] for i in range(8)]
        want = [(x if x != "" else None) for x in (expected + [None] * 8)[:8]]
        assert got == want, r.line[:60]


def test_long_lines_have_the_same_fields(spark):
    """A line that is cut before it is parsed gives what a short one gives."""
    odd = ['"a"b,c', 'a"b,"c,d"', '"",""', '"a,b']
    df = spark.createDataFrame([(line,) for line in LINES + odd], "line string")
    names = [f"f{i}" for i in range(9)]
    after = lambda first: csv_record(F.concat(F.lit(first + ","), "line"), names).dropFields("f0")
    rows = df.select("line", after("y").alias("short"), after("y" * 20_000).alias("long")).collect()
    assert [r.line for r in rows if r.short != r.long] == []


def test_line_terminator_and_blank_lines(spark):
    df = spark.createDataFrame([("a,b\r",), ("a,b\r\r",), ("\r",), ("",), ("\x1a",), ("  ",), (" x",)], "line string")
    out = df.select(strip_line_terminator(F.col("line")).alias("t")).select("t", has_visible_char(F.col("t")).alias("v")).collect()
    assert [r.t for r in out] == ["a,b", "a,b\r", "", "", "\x1a", "  ", " x"]
    assert [r.v for r in out] == [True, True, False, False, False, False, True]


@pytest.mark.parametrize(
    "raw,expected",
    [("12.5", 12), (" 61", 61), ("unknown", None), ("40000", None), ("-1", -1), ("0", 0), (".5", 0),
     ("4123.5", 4123), ("", None), (None, None), ("+3", 3), ("1e3", None), (" 7 ", 7), ("x", None)],
)
def test_lenient_smallint(spark, raw, expected):
    v = spark.createDataFrame([(raw,)], "s string").select(lenient_integer(F.col("s"), "smallint").alias("v")).first().v
    assert v == expected


def test_lenient_boolean_date_timestamp(spark):
    df = spark.createDataFrame(
        [("1", "2001/04/01", "2001/04/02 9:05PM"), (" TRUE ", "2001-04-02", "2001-04-02 21:05:00"),
         ("0", "2001/4/2", "junk"), ("false", "bad", None), ("yes", None, "2001/04/02 12:05AM")],
        "b string, d string, t string",
    )
    rows = df.select(
        lenient_boolean(F.col("b")).alias("b"),
        lenient_date(F.col("d")).cast("string").alias("d"),
        lenient_timestamp(F.col("t")).cast("string").alias("t"),
    ).collect()
    assert [r.b for r in rows] == [True, True, False, False, None]
    assert [r.d for r in rows] == ["2001-04-01", "2001-04-02", "2001-04-02", None, None]
    assert [r.t for r in rows] == ["2001-04-02 21:05:00", "2001-04-02 21:05:00", None, None, "2001-04-02 00:05:00"]
