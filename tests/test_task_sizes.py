"""No task gets more rows because a table is larger."""

import re

import pytest
from pyspark.sql import functions as F

from scorebook import jobs
from scorebook.operators import spread
from scorebook.operators.forward_fill import forward_fill_many
from scorebook.plans.reissue import newest_versions, record_history
from scorebook.plans import pitching, replay
from scorebook.plans.replay import plays_by_game
from scorebook.plans.reports import lineup_at_each_play
from scorebook.plans.staging import stage_records
from scorebook.plans.tables import game_events, game_rosters
from scorebook.settings import checkpoint
from scorebook.streaming import state
from tests.conftest import lines_df

GAME = ["id,G{0}", "start,a{0},A,0,1,1", *["play,1,0,a{0},??,,S8"] * 8]


@pytest.fixture()
def lines(spark):
    return lines_df(spark, {f"events/{n:02}": [line.format(n) for line in GAME] for n in range(80)})


@pytest.fixture()
def small_tasks(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)


def tasks_with_rows(df) -> int:
    return df.select(F.spark_partition_id().alias("task")).distinct().count()


def test_staging(spark, lines, small_tasks):
    assert tasks_with_rows(stage_records(lines)) > 30


def test_lineups(spark, lines, small_tasks):
    staged = checkpoint(stage_records(lines))
    lineups = lineup_at_each_play(game_events(staged), game_rosters(staged))
    assert tasks_with_rows(lineups) > 30
    assert lineups.where("in_lineup").count() == 80 * 8


def test_lineups_of_very_many_games(spark, lines, small_tasks, monkeypatch):
    """With too many blocks for every executor to hold."""
    monkeypatch.setitem(forward_fill_many.__globals__, "LOOKUP_ROWS", 10)
    staged = checkpoint(stage_records(lines))
    lineups = lineup_at_each_play(game_events(staged), game_rosters(staged))
    assert tasks_with_rows(lineups) > 30
    assert lineups.where("in_lineup").count() == 80 * 8


def test_plays_by_game(spark, lines, small_tasks):
    assert tasks_with_rows(plays_by_game(checkpoint(stage_records(lines)))) > 30


def test_situations_before_plays(spark, lines, small_tasks):
    replayed = replay.replay(plays_by_game(checkpoint(stage_records(lines))))
    assert tasks_with_rows(replay.plays_before(replayed)) > 30


def test_plays_with_their_pitchers(spark, lines, small_tasks):
    staged = checkpoint(stage_records(lines))
    pitchers = jobs._pitchers(staged, game_rosters(staged)).withColumn("pitcher", F.lit("p"))
    pitched = pitching._pitched(plays_by_game(staged), pitchers)
    assert tasks_with_rows(pitched) > 30
    assert pitched.count() == 80 * 8


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_record_history_shuffles_records_once_after_staging(spark, lines):
    by_record = re.findall(r"Exchange hashpartitioning\([^)]*\bline#", plan(record_history(lines, lines.limit(0))))
    assert len(by_record) == 1


def test_newest_versions_are_found_without_a_shuffle_by_file(spark, lines):
    assert plan(newest_versions(lines, lines.limit(0))).count("Exchange hashpartitioning") == 1


def test_a_new_table_is_written_once(spark, lines, scratch_dir, monkeypatch):
    written = []
    monkeypatch.setattr(state.settings, "checkpoint", lambda df: written.append(df) or checkpoint(df))
    table = state.BucketedTable(spark, f"{scratch_dir}/table", lines.schema, "source_file")
    table.replace_keys(lines.select("source_file"), lines)
    assert not written and table.read().count() == lines.count()
