"""Rules that must hold at any size: many files, long lines, any tag, runs side by side."""

from tests.conftest import lines_df
from pyspark.sql import functions as F

from scorebook import jobs
from scorebook.functions.casts import lenient_timestamp
from scorebook.operators.frames import cast_columns
from scorebook.operators.offsets import exclusive_prefix_sum
from scorebook.plans.staging import stage_records


def test_prefix_sum_over_many_rows_with_other_columns(spark):
    rows = spark.range(200_000).select(F.format_string("k%07d", "id").alias("key"), "id", F.lit(2).alias("size"))
    wrong = exclusive_prefix_sum(rows.withColumn("extra", F.sha1("key")), ["key"], "size", "before", 40).where(
        "before <> 2 * id OR extra IS NULL"
    )
    assert wrong.count() == 0


def test_record_ids_are_unique_and_ordered_over_many_files(spark):
    files = spark.range(50_000).select(F.format_string("events/%06d.EVN", "id").alias("source_file"))
    text = F.array(F.lit("id,GAME"), F.lit("info,site,X"))
    lines = files.select("source_file", F.posexplode(text).alias("line_no", "line"))
    lines = lines.select("source_file", F.col("line_no").cast("long"), "line", F.current_timestamp().alias("file_modified"))
    staged = stage_records(lines).toPandas().sort_values(["source_file", "line_no"])
    assert len(staged) == 100_000
    assert staged.record_id.is_unique and staged.record_id.is_monotonic_increasing


def test_tags_are_chosen_before_the_shuffle(spark):
    lines = lines_df(spark, {"events/a": ["id,G", "info,a,b", '"play",1', "player,1", "id,H", "play,2"], "events/b": ["x", "id,I", "play,3"]})
    every = stage_records(lines, lenient=True)
    plays = stage_records(lines, lenient=True, tags=["play"])
    assert sorted(plays.collect()) == sorted(every.where("event_type = 'play'").collect())
    plan = plays._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index('"?(play)')  # the filter lies below the window, and so below its shuffle


def test_a_time_without_a_date_is_no_timestamp(spark):
    df = spark.createDataFrame([("12:30",), ("2001-04-01 12:30:00",), ("2001/4/1 1:05PM",)], "t string")
    found = [r[0] is not None for r in df.select(lenient_timestamp(F.col("t"))).collect()]
    assert found == [False, True, True]


def test_cast_columns_refuses_a_bare_name_anywhere(spark):
    df = spark.createDataFrame([("1", "2", "3")], "a string, b string, c string")
    try:
        cast_columns(df, {"int": ["a"], "short": "bc"})
    except TypeError:
        return
    raise AssertionError("a bare name was taken")


def test_an_earlier_result_outlives_a_later_run(spark, scratch_dir):
    for name, plays in (("a", 1), ("b", 2)):
        lines_df(spark, {"events/x": ["id,G"] + ["play,1,0,p,00,X,S8"] * plays}).write.parquet(f"{scratch_dir}/{name}/event_lines.parquet")
    first = jobs.build_game_events(spark, f"{scratch_dir}/a")
    second = jobs.build_game_events(spark, f"{scratch_dir}/b")
    assert (first.count(), second.count()) == (1, 2)
    # the table is a folder here, as large ones are; no game states its umpires
    assert [r.plays for r in jobs.stream_play_counts(spark, f"{scratch_dir}/b").collect()] == [2]
    assert jobs.umpire_assignments(spark, f"{scratch_dir}/b").count() == 0


def test_more_than_ten_thousand_pivot_keys(spark):
    from scorebook.operators.pivot import observed_keys, pivot_first

    facts = spark.range(10_001).selectExpr("id % 2 AS game", "concat('k', id) AS key", "cast(id AS string) AS value", "id AS place")
    keys = observed_keys(facts, "key")
    rows = {r.game: r for r in pivot_first(facts, ["game"], "key", "value", "place", keys).collect()}
    assert len(keys) == 10_001 and len(rows) == 2
    assert (rows[0]["k10000"], rows[1]["k10000"], rows[1]["k9999"]) == ("10000", None, "9999")
