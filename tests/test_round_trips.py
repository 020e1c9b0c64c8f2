"""Queries without reference SQL, checked by exact round trips and by accuracy bounds."""

import io
import zipfile
from collections import defaultdict

from pyspark.sql import functions as F

from scorebook.plans import reports
from scorebook.plans.staging import stage_records
from scorebook.plans.tables import game_info, game_rosters
from scorebook.sources import landed


def test_approximate_reports_are_within_bounds(spark, data_root):
    staged = stage_records(landed.event_lines(spark, f"{data_root}/sf0.01"), lenient=True).checkpoint(eager=True)
    info, rosters = game_info(staged), game_rosters(staged)

    approx = {r.season: r for r in reports.distinct_players_per_season_approx(rosters, info).collect()}
    seasons = info.select("game_id", F.year("date").cast("int").alias("season"))
    joined = rosters.where(F.col("player_id").isNotNull()).join(seasons, "game_id")
    exact = {r.season: r for r in joined.groupBy("season").agg(
        F.count_distinct("player_id").alias("players"), F.count(F.lit(1)).alias("rows")).collect()}
    assert set(approx) == set(exact)
    for season, e in exact.items():
        assert approx[season].rows == e.rows
        assert abs(approx[season].players - e.players) <= 0.05 * e.players

    quantiles = {r.season: r for r in reports.game_duration_quantiles(info).collect()}
    values = defaultdict(list)
    for r in info.where(F.col("timeofgame").isNotNull()).select(F.year("date").alias("s"), "timeofgame").collect():
        values[r.s].append(r.timeofgame)
    for season, vals in values.items():
        q = quantiles[season]
        assert q.games == len(vals)
        for target, got in ((0.5, q.p50), (0.9, q.p90)):
            at_most = sum(v <= got for v in vals) / len(vals)
            below = sum(v < got for v in vals) / len(vals)
            assert at_most >= target - 0.01 and below <= target + 0.01
