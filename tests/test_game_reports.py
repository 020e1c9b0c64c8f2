"""Line scores, values of plays, pitchers, contradictions and file versions, worked by hand. All games are made up."""

import datetime

import pytest
from pyspark.sql import functions as F

from scorebook.plans import audit, pitching, reissue, replay, reports, tables
from scorebook.plans.staging import stage_records
from tests.conftest import lines_df


def play(inning, side, batter, pitches, text):
    return f"play,{inning},{side},{batter},00,{pitches},{text}"


def game(game_id, date, *records, wp="hp"):
    facts = {"date": date, "hometeam": "HOM", "visteam": "VIS", "wp": wp}
    return [
        f"id,{game_id}",
        *[f"info,{key},{value}" for key, value in facts.items() if value],
        'start,hp,"Home Pitcher",1,9,1', 'start,vp,"Visiting Pitcher",0,9,1', 'start,a,"A",0,1,7', 'start,x,"X",1,1,7',
        *records,
    ]


FIRST = game(
    "G1", "1999/04/05",
    play(1, 0, "a", "CBX", "S7"), play(1, 0, "vp", "CC.CNS", "K"), play(1, 0, "", "", "HR"), play(1, 0, "a", "", "NP"),
    'sub,hq,"Second Pitcher",1,9,1',
    play(1, 0, "a", "A*VX", "8"), play(1, 0, "b", "", "13"), play(1, 0, "a", "", "5"),
    play(1, 1, "x", "", "W"), play(1, 0, "a", "", "S8"),
    "data,er,hp,2", "data,er,hq,1", "data,er,hq,", "data,er,vp,0",
)
SECOND = game("G2", "1999/04/11", play(1, 0, "a", "X", "9"), play("", 1, "x", "B", "K"), "data,er,hp,0", wp="vp")
FILES = {
    "a.EVN": [*FIRST, *SECOND],
    "b.EVN": [*FIRST, *game("G3", "1999/04/11", play(1, 0, "a", "", "9"), wp=""), *game("G4", "", play(1, 0, "a", "X", "9"), wp="")],
}


@pytest.fixture(scope="module")
def made(spark):
    staged = stage_records(lines_df(spark, FILES), lenient=True).cache()
    plays = replay.plays_by_game(staged)
    info = tables.game_info(staged, ("hometeam", "visteam", "wp"))
    return staged, plays, replay.replay(plays).cache(), info


def test_line_scores(made):
    _, _, replayed, info = made
    found = {tuple(row)[:3]: tuple(row)[3:] for row in replay.line_scores(replayed, info).collect()}
    assert found.pop(("G1", 1, False)) == ("VIS", 2, 3, 1)  # the side bats in two stretches
    assert found.pop(("G1", 1, True)) == ("HOM", 0, 0, 1)
    assert found == {(name, 1, False): ("VIS", 0, 0, 0) for name in ("G2", "G3", "G4")}


def test_run_values(made):
    *_, replayed, _ = made
    found = {row.event: (row.plays, row.run_value) for row in replay.event_run_values(replayed).collect()}
    # no outs and empty bases: six plays, two runs to come on one of them; the runner on first scores after one out
    start = 2 / 6
    assert found["S"] == (2, pytest.approx(((2 - start) + (0 - start)) / 2))
    assert found["K"] == (1, pytest.approx(0))
    assert found["HR"] == (1, pytest.approx(0 - 2 + 2))
    assert found["W"] == (1, pytest.approx(-start))
    # in the first game from one and two outs, both worth nothing; three more first plays end their half-innings
    assert found["OUT"] == (5, pytest.approx(-start * 3 / 5))
    assert "NP" not in found


def test_pitchers(made):
    staged, plays, replayed, info = made
    pitchers = reports.pitcher_at_each_play(tables.game_events(staged), tables.game_rosters(staged), keep=("record_id",))
    lines = pitching.season_pitching(replayed, pitchers, pitching.earned_runs(staged), info).collect()
    assert {row.player_id: tuple(row)[1:] for row in lines} == {
        "hp": (1999, 3, 5, 3, 2, 1, 0, 1, 2, 18.0),
        "hq": (1999, 1, 4, 3, 1, 0, 0, 0, 1, 9.0),
        "vp": (1999, 2, 2, 0, 0, 0, 1, 1, 0, None),  # a play without an inning is skipped, its batter still counts
    }
    work = {tuple(row)[:2]: tuple(row)[2:] for row in pitching.pitcher_workload(plays, pitchers, info).collect()}
    first, second = datetime.date(1999, 4, 5), datetime.date(1999, 4, 11)
    assert work == {
        ("hp", "G1"): (first, 5, None, 5), ("hq", "G1"): (first, 1, None, 1), ("vp", "G1"): (first, None, None, None),
        ("hp", "G2"): (second, 1, 6, 6), ("hp", "G3"): (second, None, 6, 6), ("vp", "G2"): (second, 1, 6, 1),
    }


def test_contradictions(made):
    staged, _, replayed, info = made
    rosters = tables.game_rosters(staged)
    lineups = reports.lineup_at_each_play(tables.game_events(staged), rosters, keep=("record_id",))
    found = audit.game_audit(replayed, lineups, rosters, pitching.earned_runs(staged), info).collect()
    assert {tuple(row) for row in found} == {
        ("G1", "outs", 1), ("G1", "batter", 1), ("G1", "winner", 1), ("G1", "earned_runs", 1), ("G2", "winner", 1),
    }


def test_history_restores_every_time(spark):
    versions = {  # by day; the last one arrives among the re-issues though it is the oldest
        2: ["id,G1", "com,a", "com,a", "com,b"],
        3: ["com,z", "id,G1", "com,b", "com,a\r", "com,a"],
        4: ["id,G1", "com,a"],
        5: ["id,G1", "com,a", "com,a", "com,b"],
        1: ["id,G2", "com,b"],
    }
    frames = [lines_df(spark, {"a.EVN": lines}, f"2020-01-0{day} 00:00:00") for day, lines in versions.items()]
    other = lines_df(spark, {"b.EVN": ["id,G1", "com,b"]})
    reissues = frames[1].union(frames[2]).union(frames[3]).union(frames[4]).union(frames[1])
    history = reissue.record_history(frames[0].union(other), reissues)
    day = F.dayofmonth
    rows = history.where("source_file = 'a.EVN'").select(
        "game_id", "line", "copies", day("valid_from"), day("valid_to")
    ).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("G2", "id,G2", 1, 1, 2), ("G2", "com,b", 1, 1, 2), ("G1", "id,G1", 1, 2, None),
        ("G1", "com,a", 2, 2, 4), ("G1", "com,a", 1, 4, 5), ("G1", "com,a", 2, 5, None),
        ("G1", "com,b", 1, 2, 4), ("G1", "com,b", 1, 5, None), (None, "com,z", 1, 3, 4),
    ], key=str)
    assert history.where("source_file = 'b.EVN' AND valid_to IS NULL").count() == 2


def test_umpire_changes_are_found_in_any_record(spark):
    lines = ['com,"umpchange,3,umphome,u"', 'com,"rain"', 'x,"ump"change', "umpchange,1", "play,1,0,a,00,,umpchange"]
    frame = lines_df(spark, {"a.EVN": ["id,G1", *lines]})
    every = {tuple(row) for row in stage_records(frame, lenient=True).where("col2 LIKE '%umpchange%'").collect()}
    found = {tuple(row) for row in stage_records(frame, lenient=True, tags=(), mentioning="umpchange").collect()}
    assert found == every and len(found) >= 1
