"""Search the comments of all games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How soon further occurrences of a word stop counting, and how much long comments are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """Runs of letters, marks and digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def _occurrences(word: str) -> Column:
    return F.size(F.filter("_words", lambda held: held == word))


def ranked_comments(comments: DataFrame, query: str) -> DataFrame:
    """All comments that hold a word of ``query``, best first: the columns of ``comments`` and a ``score`` (BM25).

    Words count more the fewer comments hold them and the shorter the comment is. ``comments`` has ``comment``, and
    ``source_file, line_no``, which order equal scores. Its lengths and the comments that hold each word are counted in
    one pass, the scores are given in a second."""
    session = comments.sparkSession
    sought = list(dict.fromkeys(session.range(1).select(words(F.lit(query))).first()[0]))
    found = comments.withColumn("_words", words(F.col("comment")))
    occurrences = [_occurrences(word) for word in sought]
    total, length, *holding = found.agg(
        F.count("*"), F.avg(F.size("_words")), *[F.count_if(times > 0) for times in occurrences]
    ).first()
    score = F.lit(0.0)
    for times, held in zip(occurrences, holding):
        rarity = F.log(F.lit(1 + (total - held + 0.5) / (held + 0.5)))
        relative = F.size("_words") / F.lit(length or 1.0)
        damped = times + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative)
        score = score + rarity * (SATURATION + 1) * times / damped
    scored = found.withColumn("score", score).where("score > 0").drop("_words")
    return scored.orderBy(F.desc("score"), "source_file", "line_no")
