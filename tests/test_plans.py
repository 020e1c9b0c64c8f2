"""Physical plans stay native: no Python evaluation outside zip expansion."""

from scorebook.plans import replay, reports
from scorebook.plans.staging import stage_records
from scorebook.plans.tables import TABLE_BUILDERS
from scorebook.sources import landed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_and_tables_have_no_python(spark, data_root):
    staged = stage_records(landed.event_lines(spark, f"{data_root}/sf0.001"), lenient=True)
    for name, build in TABLE_BUILDERS.items():
        if name == "game_info":
            continue  # key discovery runs a job; its pivot is checked below with fixed keys
        plan = _plan(build(staged))
        assert not any(node in plan for node in PYTHON_NODES), name
    from scorebook.plans.tables import game_info

    assert not any(node in _plan(game_info(staged, keys=["temp"])) for node in PYTHON_NODES)


def test_reports_have_no_python(spark, data_root):
    staged = stage_records(landed.event_lines(spark, f"{data_root}/sf0.001"), lenient=True)
    t = {name: build(staged) for name, build in TABLE_BUILDERS.items() if name != "game_info"}
    plans = [
        reports.lineup_at_each_play(t["game_events"], t["game_rosters"]),
        reports.game_timeline(t["game_events"], t["game_rosters"], t["comments"], t["umpire_change_events"], t["adjustments"]),
        reports.batter_play_counts(t["game_events"]),
        replay.replay(replay.plays_by_game(staged)),
    ]
    for df in plans:
        assert not any(node in _plan(df) for node in PYTHON_NODES)


def test_staging_filters_reach_the_scan(spark, data_root):
    staged = stage_records(landed.event_lines(spark, f"{data_root}/sf0.001"), lenient=True)
    plan = _plan(staged.where("event_type = 'play'"))
    assert "file_modified" not in plan.split("ReadSchema")[1].split("\n")[0]
