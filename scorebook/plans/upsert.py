"""The seven tables, brought up to date file by file as event files are re-issued.

Six of the tables keep each row's source file and line, whose order is that of ``record_id``; applying
re-issues replaces the rows of changed files in all of them. A row of ``game_info`` may draw on
several files, so it is made anew, from the current info records of all its files, for each game that a
changed file held before or holds now. Every step replaces whole files or games, so a run that stopped
part-way is simply repeated.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.casts import lenient_cast
from scorebook.operators.spread import lookup
from scorebook.plans.reissue import newest_versions, superseded_files
from scorebook.plans.staging import STAGED_SCHEMA, tag_records
from scorebook.plans.tables import INFO_TYPES, TABLE_BUILDERS
from scorebook.settings import checkpoint
from scorebook.streaming.incremental import GameFacts
from scorebook.streaming.state import DEFAULT_BUCKETS, BucketedTable

POSITION = ("source_file", "line_no")


class PublishedTables:
    """The seven tables under ``location``."""

    def __init__(self, spark: SparkSession, location: str, buckets: int = DEFAULT_BUCKETS):
        nothing = spark.createDataFrame([], STAGED_SCHEMA)
        self.tables = {
            name: BucketedTable(spark, f"{location}/{name}", _placed(name, nothing).schema, "source_file", buckets)
            for name in TABLE_BUILDERS
            if name != "game_info"
        }
        self.facts = GameFacts(spark, location, buckets)

    def load(self, lines: DataFrame) -> None:
        """Write the tables of all ``lines``."""
        self._replace(lines.select("source_file").distinct(), lines)

    def apply_reissues(self, lines: DataFrame, reissues: DataFrame) -> None:
        """Replace what changed files contributed; ``lines`` are those that the tables were loaded from."""
        changed = lookup(superseded_files(lines, reissues))
        current = [rows.join(changed, "source_file", "left_semi") for rows in (lines, reissues)]
        self._replace(changed, newest_versions(*current))

    def _replace(self, files: DataFrame, lines: DataFrame) -> None:
        files = checkpoint(files.where("source_file IS NOT NULL"))
        staged = checkpoint(tag_records(lines))
        # the tables are independent of each other; together they keep the cluster busy
        with ThreadPoolExecutor(max_workers=4) as pool:
            facts = pool.submit(self.facts.replace_files, files, staged)
            list(pool.map(lambda name: self.tables[name].replace_keys(files, _placed(name, staged)), self.tables))
            facts.result()

    def rows(self) -> DataFrame:
        """All rows of all tables as ``table_name, game_id, row_values``: a map from column name to the value as
        text, without NULL values. The entries of an adjustment's payload stand beside its other columns."""
        found = self.facts.games.read().select(
            F.lit("game_info").alias("table_name"), "game_id", _known(F.transform_values("facts", _typed_text)).alias("row_values")
        )
        for name, table in self.tables.items():
            rows = table.read()
            payload = [F.col(c) for c, kind in rows.dtypes if kind.startswith("map")]
            plain = [c for c, kind in rows.dtypes if c not in (*POSITION, "game_id") and not kind.startswith("map")]
            values = F.create_map(*[x for c in plain for x in (F.lit(c), F.col(c).cast("string"))])
            found = found.unionByName(
                rows.select(F.lit(name).alias("table_name"), "game_id", _known(F.map_concat(values, *payload)).alias("row_values"))
            )
        return found


def _placed(name: str, staged: DataFrame) -> DataFrame:
    return TABLE_BUILDERS[name](staged, keep=POSITION).drop("record_id")


def _known(values: Column) -> Column:
    return F.map_filter(values, lambda _, value: value.isNotNull())


def _typed_text(key: Column, value: Column) -> Column:
    text = value
    for name, kind in INFO_TYPES.items():
        text = F.when(key == name, lenient_cast(value, kind).cast("string")).otherwise(text)
    return text
