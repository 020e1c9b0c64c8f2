"""Re-issued event files: only the newest version of every file counts.

A version is the set of rows sharing ``(source_file, file_modified)``, from the original
landing or from re-issues. For each file the version with the greatest ``file_modified``
wins, whenever it arrived; older versions vanish entirely, including lines the newest one
dropped. The newest time per file is a small aggregate (one row per file, pre-aggregated on
the map side); every executor gets it for the semi join, so that no huge file is shuffled to one
task. Only with very many files is it a shuffle join, whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.spread import lookup, spread
from scorebook.plans.staging import STAGED_RECORDS_SQL, tag_records
from scorebook.plans.tables import GAME_EVENTS_SELECT
from scorebook.sources.landed import LINE_COLUMNS


def newest_versions(lines: DataFrame, reissues: DataFrame) -> DataFrame:
    """Lines of the newest version of every file; identical rows count once."""
    every = lines.select(*LINE_COLUMNS).unionByName(reissues.select(*LINE_COLUMNS))
    newest = every.groupBy("source_file").agg(F.max("file_modified").alias("file_modified"))
    kept = every.join(lookup(newest), ["source_file", "file_modified"], "left_semi")
    return kept.dropDuplicates(["source_file", "line_no"]).select(*LINE_COLUMNS)


def superseded_files(lines: DataFrame, reissues: DataFrame) -> DataFrame:
    """Files of which ``lines`` does not hold exactly the newest version: re-issued ones, new ones, and
    those that landed in several versions."""
    landed = lines.groupBy("source_file").agg(
        F.min("file_modified").alias("_oldest"), F.max("file_modified").alias("_newest"),
        F.count_if(F.col("file_modified").isNull()).alias("_undated"),
    )
    reissued = reissues.groupBy("source_file").agg(F.max("file_modified").alias("_reissued"))
    newest = F.greatest("_newest", "_reissued")
    return (
        landed.join(reissued, "source_file", "full")
        .where(~F.col("_oldest").eqNullSafe(newest) | (F.col("_undated") > 0))
        .select("source_file")
    )


def record_changes(lines: DataFrame, reissues: DataFrame) -> DataFrame:
    """What re-issues corrected: ``source_file, game_id, line, event_type, copies_before, copies_after`` for
    each record text that occurs more or less often in a game of a file than before. Only files with
    a newer version are staged; a record that merely moved is no change."""
    changed = lookup(superseded_files(lines, reissues))
    before = lines.join(changed, "source_file", "left_semi")
    after = newest_versions(before, reissues.join(changed, "source_file", "left_semi"))
    sides = [
        tag_records(side, with_line=True).select(
            "source_file", "game_id", "line", "event_type", F.lit(1 - new).alias("old"), F.lit(new).alias("new")
        )
        for new, side in enumerate((before, after))
    ]
    counted = sides[0].unionByName(sides[1]).groupBy("source_file", "game_id", "line", "event_type").agg(
        F.sum("old").alias("copies_before"), F.sum("new").alias("copies_after")
    )
    return counted.where("copies_before <> copies_after")


def record_history(lines: DataFrame, reissues: DataFrame) -> DataFrame:
    """Every record of every version of the files, with the time it was in force: ``source_file, game_id, line,
    event_type, copies, valid_from, valid_to``. A record that successive versions hold equally often is one row.

    The rows with ``valid_from <= t`` and ``valid_to`` NULL or later than ``t``, each taken ``copies`` times, are the
    records as they were at time ``t``, whenever the versions arrived."""
    every = lines.select(*LINE_COLUMNS).unionByName(reissues.select(*LINE_COLUMNS))
    in_file = Window.partitionBy("source_file").orderBy("file_modified")
    versions = every.select("source_file", "file_modified").distinct().select(
        F.struct("source_file", "file_modified").alias("version"),
        F.row_number().over(in_file).alias("number"),
        F.lead("file_modified").over(in_file).alias("replaced"),
    )
    # each version is staged as a file of its own
    apart = every.select(F.struct("source_file", "file_modified").alias("source_file"), "line_no", "line")
    records = tag_records(apart, with_line=True).withColumnRenamed("source_file", "version").join(lookup(versions), "version")
    record = ["source_file", "game_id", "line", "event_type"]
    records = records.select("version.*", *record[1:], "number", "replaced")
    # all that follows needs equal records together: they are shuffled once
    together = spread(records, every.count(), *record)
    held = together.groupBy(*record, "file_modified", "number", "replaced").agg(F.count("*").alias("copies"))
    # numbers of successive versions rise as row numbers do
    alike = Window.partitionBy(*record, "copies").orderBy("number")
    runs = held.withColumn("run", F.col("number") - F.row_number().over(alike))
    return runs.groupBy("source_file", "game_id", "line", "event_type", "copies", "run").agg(
        F.min("file_modified").alias("valid_from"), F.max_by("replaced", "number").alias("valid_to")
    ).drop("run")


def reissued_files(lines: DataFrame, reissues: DataFrame) -> DataFrame:
    """One row per re-issued file: versions received (the original landing included), the
    original and newest modification times, whether a re-issue replaces the original, and
    how many re-issued versions are no newer than the original (stale deliveries)."""
    original = lines.groupBy("source_file").agg(F.max("file_modified").alias("original_modified"))
    versions = reissues.select("source_file", "file_modified").distinct()
    per_file = versions.join(original, "source_file", "left").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_reissued_versions"),
        F.max("file_modified").alias("_newest_reissue"),
        F.max("original_modified").alias("original_modified"),
        F.count_if(F.col("file_modified") <= F.col("original_modified")).alias("stale_versions"),
    )
    newest = F.greatest("_newest_reissue", "original_modified")
    return per_file.select(
        "source_file",
        (F.col("_reissued_versions") + F.when(F.col("original_modified").isNotNull(), 1).otherwise(0)).alias("versions"),
        "original_modified",
        newest.alias("newest_modified"),
        (F.col("original_modified").isNull() | (F.col("_newest_reissue") > F.col("original_modified"))).alias("replaced"),
        "stale_versions",
    )


# Reference SQL (DuckDB dialect), over views ``event_lines`` and ``file_reissues``.
NEWEST_VERSIONS_SQL = """
WITH every_row AS (
  SELECT source_file, line_no, line, file_modified FROM event_lines
  UNION ALL SELECT source_file, line_no, line, file_modified FROM file_reissues
), newest AS (SELECT source_file, max(file_modified) AS file_modified FROM every_row GROUP BY source_file)
SELECT DISTINCT e.source_file, e.line_no, e.line, e.file_modified
FROM every_row e JOIN newest n ON e.source_file = n.source_file AND e.file_modified = n.file_modified
"""

REISSUED_GAME_EVENTS_SQL = (
    f"WITH event_lines AS ({NEWEST_VERSIONS_SQL}), staged AS ({STAGED_RECORDS_SQL}) {GAME_EVENTS_SELECT}"
)

REISSUED_FILES_SQL = """
WITH original AS (SELECT source_file, max(file_modified) AS original_modified FROM event_lines GROUP BY source_file),
versions AS (SELECT DISTINCT source_file, file_modified FROM file_reissues)
SELECT v.source_file,
       count(*) + CASE WHEN any_value(o.original_modified) IS NOT NULL THEN 1 ELSE 0 END AS versions,
       any_value(o.original_modified) AS original_modified,
       greatest(max(v.file_modified), any_value(o.original_modified)) AS newest_modified,
       any_value(o.original_modified) IS NULL OR max(v.file_modified) > any_value(o.original_modified) AS replaced,
       count(*) FILTER (WHERE v.file_modified <= o.original_modified) AS stale_versions
FROM versions v LEFT JOIN original o ON o.source_file = v.source_file
GROUP BY v.source_file
"""
