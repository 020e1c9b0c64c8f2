"""The distributed plans agree with plain reference SQL run in DuckDB."""

import datetime
import math

import duckdb
import pytest

from scorebook.plans import quality, reissue, reports, staging, tables
from scorebook.plans.staging import stage_records, tag_records
from scorebook.plans.tables import TABLE_BUILDERS
from scorebook.sources import landed


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("event_lines", "file_reissues"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _plans(spark, data_dir):
    lines = landed.event_lines(spark, data_dir)
    staged = stage_records(lines, lenient=True, block_size=1024)
    t = {name: build(staged) for name, build in TABLE_BUILDERS.items()}
    return {
        "staged": (staged, staging.STAGED_RECORDS_SQL),
        "orphans": (staging.orphan_records(lines, block_size=1024), staging.ORPHAN_RECORDS_SQL),
        "game_events": (t["game_events"], tables.GAME_EVENTS_SQL),
        "game_info": (t["game_info"], tables.GAME_INFO_SQL),
        "game_rosters": (t["game_rosters"], tables.GAME_ROSTERS_SQL),
        "umpire_changes": (t["umpire_change_events"], tables.UMPIRE_CHANGE_EVENTS_SQL),
        "row_counts": (quality.table_row_counts(staged), tables.TABLE_ROW_COUNTS_SQL),
        "file_summary": (quality.file_summary(lines, tag_records(lines, block_size=1024)), quality.FILE_SUMMARY_SQL),
        "lineups": (reports.lineup_at_each_play(t["game_events"], t["game_rosters"]), reports.LINEUP_AT_EACH_PLAY_SQL),
        "pitchers": (reports.pitcher_at_each_play(t["game_events"], t["game_rosters"]), reports.PITCHER_AT_EACH_PLAY_SQL),
        "timeline": (
            reports.game_timeline(t["game_events"], t["game_rosters"], t["comments"], t["umpire_change_events"], t["adjustments"]),
            reports.GAME_TIMELINE_SQL,
        ),
        "summary": (
            reports.game_summary(t["game_info"], t["game_events"], t["game_rosters"], t["comments"], t["umpire_change_events"]),
            reports.GAME_SUMMARY_SQL,
        ),
        "newest": (reissue.newest_versions(lines, landed.file_reissues(spark, data_dir)), reissue.NEWEST_VERSIONS_SQL),
    }


NAMES = ["staged", "orphans", "game_events", "game_info", "game_rosters", "umpire_changes", "row_counts",
         "file_summary", "lineups", "pitchers", "timeline", "summary", "newest"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_plans_match_reference_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    con = _duck(data_dir)
    plans = _plans(spark, data_dir)
    for name in NAMES:
        df, sql = plans[name]
        expected = con.sql(sql)
        assert df.columns == list(expected.columns), name
        assert _rows(df.collect()) == _rows(expected.fetchall()), name
