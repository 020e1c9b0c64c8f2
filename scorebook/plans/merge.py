"""Applying re-issued event files to a published play table without rewriting it.

The play table is kept with each row's source file and line (``BucketedTable`` keyed by
``source_file``, partitioned by a hash bucket of it), next to a small table of each file's
first and last kept line. Applying re-issues replaces only the rows and spans of the files
whose newest version changed; the buckets holding no changed file are not rewritten.
``record_id`` is computed when reading, from the file spans (a dense prefix sum over files in
name order), so ids stay unique and ordered after files change length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, ShortType, StringType, StructField, StructType

from scorebook import fs, settings
from scorebook.plans.reissue import newest_versions, superseded_files
from scorebook.plans.staging import tag_records
from scorebook.plans.tables import game_events
from scorebook.operators.offsets import exclusive_prefix_sum
from scorebook.streaming.state import DEFAULT_BUCKETS, BucketedTable

PLAY_ROW_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("game_id", StringType()),
        StructField("inning", ShortType()),
        StructField("is_home_team", BooleanType()),
        StructField("player_id", StringType()),
        StructField("count", StringType()),
        StructField("pitches", StringType()),
        StructField("play_description", StringType()),
    ]
)
SPAN_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("line_no", LongType())]
)
GAME_EVENT_COLUMNS = ["record_id", "game_id", "inning", "is_home_team", "player_id", "count", "pitches", "play_description"]


def _plays_and_spans(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    tagged = tag_records(lines)
    plays = game_events(tagged, keep=("source_file", "line_no")).select(*PLAY_ROW_SCHEMA.fieldNames())
    # the first and last kept line of each file carry its span
    spans = tagged.groupBy("source_file").agg(F.min("line_no").alias("a"), F.max("line_no").alias("b"))
    spans = spans.select("source_file", F.explode(F.array("a", "b")).alias("line_no"))
    return plays, spans


class PublishedPlays:
    """The play table under ``location``, loaded once and then merged with re-issues."""

    def __init__(self, spark: SparkSession, location: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.location = location
        self.plays = BucketedTable(spark, f"{location}/plays", PLAY_ROW_SCHEMA, "source_file", buckets)
        self.spans = BucketedTable(spark, f"{location}/spans", SPAN_SCHEMA, "source_file", buckets)

    def exists(self) -> bool:
        return fs.exists(self.spark, f"{self.location}/plays")

    def load(self, lines: DataFrame) -> None:
        """Publish the play table of ``lines`` (all files)."""
        plays, spans = _plays_and_spans(lines)
        files = lines.select("source_file").distinct()
        self.plays.replace_keys(files, plays)
        self.spans.replace_keys(files, spans)

    def apply_reissues(self, lines: DataFrame, reissues: DataFrame) -> None:
        """Replace the rows of files of which ``lines`` does not hold exactly the newest version; others stay as they are."""
        changed = settings.checkpoint(superseded_files(lines, reissues))
        if changed.isEmpty():
            return
        every = lines.unionByName(reissues).join(changed, "source_file", "left_semi")
        plays, spans = _plays_and_spans(newest_versions(every, every.where(F.lit(False))))
        self.plays.replace_keys(changed, plays)
        self.spans.replace_keys(changed, spans)

    def read(self) -> DataFrame:
        """The play table with ``record_id`` numbered over the current files."""
        spans = self.spans.read().groupBy("source_file").agg(
            F.min("line_no").alias("_first"), F.max("line_no").alias("_last")
        )
        spans = spans.withColumn("_span", F.col("_last") - F.col("_first") + 1)
        offsets = exclusive_prefix_sum(spans, ["source_file"], "_span", "_offset").select(
            "source_file", (F.col("_offset") - F.col("_first")).alias("_delta")
        )
        plays = self.plays.read().join(offsets, "source_file")
        return plays.withColumn("record_id", (F.col("_delta") + F.col("line_no")).cast("long")).select(*GAME_EVENT_COLUMNS)
