"""Incremental staging and derived tables as event-file lines land.

A landed line can change the game of lines that arrived earlier (an ``id`` line delivered
late), so each micro-batch re-stages exactly the files it touched, from all of their lines
received so far, and replaces those files' rows in the state tables. Files the batch did not
touch are never read or rewritten. Results therefore equal the batch staging over everything
received, whatever the arrival order, batch sizes or repeats.

* ``IncrementalStaging``: staged records by file (``record_id`` is computed when reading,
  because it depends on the set of files, and so may shift when a new file arrives).
* play counts: per (file, game) play counts, summed per game when read.
* game facts: info records by file, plus one row per game (a map of first values) upserted for
  the games whose facts changed; typed columns are projected when reading.
* ``NewestVersions``: the lines of the newest version of each file, from originals and
  re-issues arriving in any order (a stale version arriving late never wins).

The micro-batches run under Structured Streaming with a checkpoint location, so a restarted
job resumes after the last committed batch; replaying a batch rewrites the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from scorebook import settings
from scorebook.functions.casts import lenient_cast
from scorebook.operators.offsets import exclusive_prefix_sum
from scorebook.operators.pivot import check_case_clashes, observed_keys
from scorebook.operators.spread import lookup
from scorebook.plans.reissue import newest_versions
from scorebook.plans.staging import RECORD_COLUMNS, STAGED_COLUMNS, tag_records, with_staged
from scorebook.plans.tables import INFO_TYPES
from scorebook.streaming.state import DEFAULT_BUCKETS, BucketedTable, LandedLog

LINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("file_modified", TimestampType()),
    ]
)
RECORD_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("line_no", LongType())]
    + [StructField(c, StringType()) for c in RECORD_COLUMNS]
    + [StructField("game_id", StringType()), StructField("field_count", IntegerType()), StructField("has_id_above", BooleanType())]
)
PLAY_COUNT_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("game_id", StringType()), StructField("plays", LongType())]
)
INFO_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("game_id", StringType()),
        StructField("info_key", StringType()),
        StructField("info_value", StringType()),
    ]
)
GAME_FACTS_SCHEMA = StructType(
    [StructField("game_id", StringType()), StructField("facts", MapType(StringType(), StringType()))]
)


def with_record_ids(records: DataFrame) -> DataFrame:
    """Add ``record_id`` (file offset in name order plus distance from the file's first line),
    as the batch staging numbers records."""
    spans = records.groupBy("source_file").agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))
    spans = spans.withColumn("_span", F.col("_last") - F.col("_first") + 1)
    offsets = exclusive_prefix_sum(spans, ["source_file"], "_span", "_offset").select("source_file", "_first", "_offset")
    numbered = records.join(offsets, "source_file")
    return numbered.withColumn("record_id", (F.col("_offset") + F.col("line_no") - F.col("_first")).cast("long"))


class IncrementalStaging:
    """Staged records (and optional derived tables) kept current per micro-batch."""

    def __init__(self, spark: SparkSession, state_dir: str, buckets: int = DEFAULT_BUCKETS,
                 play_counts: bool = False, game_facts: bool = False):
        self.spark = spark
        self.landed = LandedLog(spark, f"{state_dir}/landed", LINE_SCHEMA, "source_file", buckets)
        self.records = BucketedTable(spark, f"{state_dir}/records", RECORD_SCHEMA, "source_file", buckets)
        self.plays = BucketedTable(spark, f"{state_dir}/play_counts", PLAY_COUNT_SCHEMA, "source_file", buckets) if play_counts else None
        self.facts = GameFacts(spark, state_dir, buckets) if game_facts else None
        self.buckets = buckets

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.landed.append(batch, batch_id)
        touched = settings.checkpoint(batch.select("source_file").where(F.col("source_file").isNotNull()).distinct())
        if touched.isEmpty():
            return
        bucket_ids = [r[0] for r in touched.select(F.pmod(F.xxhash64("source_file"), F.lit(self.buckets))).distinct().collect()]
        lines = self.landed.read(bucket_ids).join(touched, "source_file", "left_semi")
        restaged = settings.checkpoint(tag_records(lines).select(*RECORD_SCHEMA.fieldNames()))
        self.records.replace_keys(touched, restaged)
        if self.plays is not None:
            counts = (
                restaged.where((F.col("event_type") == "play") & F.col("game_id").isNotNull())
                .groupBy("source_file", "game_id")
                .agg(F.count(F.lit(1)).alias("plays"))
            )
            self.plays.replace_keys(touched, counts)
        if self.facts is not None:
            self.facts.replace_files(touched, restaged)

    def staged(self) -> DataFrame:
        return with_record_ids(self.records.read()).select(*STAGED_COLUMNS)

    def play_counts(self) -> DataFrame:
        return self.plays.read().groupBy("game_id").agg(F.sum("plays").cast("long").alias("plays"))

    def game_info(self) -> DataFrame:
        return self.facts.game_info()


class GameFacts:
    """Info records by file, and the facts of each game made from them (the first value of each key)."""

    def __init__(self, spark: SparkSession, state_dir: str, buckets: int = DEFAULT_BUCKETS):
        self.info = BucketedTable(spark, f"{state_dir}/info_records", INFO_SCHEMA, "source_file", buckets)
        self.games = BucketedTable(spark, f"{state_dir}/game_facts", GAME_FACTS_SCHEMA, "game_id", buckets)

    def replace_files(self, touched: DataFrame, restaged: DataFrame) -> None:
        """Take in the records of the ``touched`` files; games that they held before or hold now are made anew."""
        new_info = restaged.where(
            (F.col("event_type") == "info") & F.col("game_id").isNotNull() & F.col("col2").isNotNull()
        ).select("source_file", "line_no", "game_id", F.col("col2").alias("info_key"), F.col("col3").alias("info_value"))
        old_games = self.info.read().join(touched, "source_file", "left_semi").select("game_id")
        affected = settings.checkpoint(old_games.unionByName(new_info.select("game_id")).distinct())
        self.info.replace_keys(touched, new_info)
        info = self.info.read().join(affected, "game_id", "left_semi")
        first = (
            info.where(F.col("info_value").isNotNull())
            .groupBy("game_id", "info_key")
            .agg(F.min(F.struct("source_file", "line_no", "info_value"))["info_value"].alias("v"))
        )
        facts = info.select("game_id").distinct().join(
            first.groupBy("game_id").agg(F.map_from_entries(F.collect_list(F.struct("info_key", "v"))).alias("facts")),
            "game_id",
            "left",
        ).select("game_id", F.coalesce("facts", F.create_map().cast("map<string,string>")).alias("facts"))
        self.games.replace_keys(affected, facts)

    def game_info(self) -> DataFrame:
        """One row per game with a typed column for each key, also for keys that never have a value."""
        games = self.games.read()
        keys = observed_keys(self.info.read(), "info_key")
        all_keys = sorted(set(keys) | set(INFO_TYPES))
        check_case_clashes(all_keys + ["game_id"])
        cols = []
        for k in all_keys:
            raw = F.try_element_at("facts", F.lit(k))
            cols.append((lenient_cast(raw, INFO_TYPES[k]) if k in INFO_TYPES else raw).alias(k))
        return games.select("game_id", *cols)


class NewestVersions:
    """Current lines of every file: the newest version among all rows received so far."""

    def __init__(self, spark: SparkSession, state_dir: str, buckets: int = DEFAULT_BUCKETS):
        self.landed = LandedLog(spark, f"{state_dir}/landed", LINE_SCHEMA, "source_file", buckets)
        self.current = BucketedTable(spark, f"{state_dir}/current", LINE_SCHEMA, "source_file", buckets)
        self.buckets = buckets

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.landed.append(batch, batch_id)
        touched = settings.checkpoint(batch.select("source_file").where(F.col("source_file").isNotNull()).distinct())
        if touched.isEmpty():
            return
        bucket_ids = [r[0] for r in touched.select(F.pmod(F.xxhash64("source_file"), F.lit(self.buckets))).distinct().collect()]
        rows = self.landed.read(bucket_ids).join(lookup(touched), "source_file", "left_semi")
        empty = rows.where(F.lit(False))
        self.current.replace_keys(touched, newest_versions(rows, empty))

    def lines(self) -> DataFrame:
        return self.current.read()


def run_until_caught_up(stream: DataFrame, process, checkpoint_location: str) -> None:
    """Process everything available now in micro-batches, then stop (progress is kept in
    ``checkpoint_location`` for the next run)."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def line_stream(spark: SparkSession, data_dir: str, tables_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed line tables under ``data_dir`` (``<table>.parquet`` files or folders matching
    ``tables_glob``) read as a stream."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir}/{tables_glob}")


# Reference SQL (DuckDB dialect) for the caught-up play counts, over a view ``event_lines``.
PLAY_COUNTS_SQL = with_staged(
    "SELECT game_id, count(*) AS plays FROM staged WHERE event_type = 'play' AND game_id IS NOT NULL GROUP BY game_id"
)
