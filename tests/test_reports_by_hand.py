"""Reports and checks over three games, worked by hand. The games are made up, with values missing, repeated and wrong."""

import datetime

import pytest
from pyspark.sql import functions as F

from scorebook.plans import quality, reissue, reports, tables
from scorebook.plans.staging import stage_records, tag_records
from tests.conftest import lines_df

FILES = {
    "a.EVN": [
        "id,G1", "info,date,1999/04/05", "info,hometeam,HOM", "info,visteam,VIS", "info,site,PARK", "info,number,1",
        "info,daynight,day", "info,timeofgame,120", "info,attendance,1000", "info,attendance,900",
        "info,umphome,u1", "info,ump1b,u2", "info,ump2b,u2",
        'start,p1,"Pat One",0,1,1', 'start,p2,"Kim Two",1,1,7', 'start,p2,"Kim Two",1,2,8',
        "play,1,0,p1,12,BX,S7", "play,1,0,p1,??,,NP", "play,1,1,p2,,,",
        'sub,p3,"Lee Three",1,1,1', "play,x,1,p3,12,C,K",
        'com,"Rain delay, then RAIN again"', 'com,"umpchange,3,1b,u9"',
        "data,er,p3,2", "data,er,p3,x", "badj,p1,L",
    ],
    "b.EVN": [
        "id,G2", "info,date,1999/04/05", "info,hometeam,HOM", "info,visteam,VIS", "info,site,PARK", "info,number,2",
        "info,daynight,night", "info,attendance,500", 'start,p1," Pat Oneal ",1,9,1', "play,1,0,p2,12,,W",
        "id,G3", "info,hometeam,HOM", "play,1,0,p1,00,X,9",
        "id,G1", "zzz,1", 'com,"caf�"', "\r",
    ],
}
DAY = datetime.date(1999, 4, 5)


def slots(**players):
    return [players.get(f"s{n}") for n in range(1, 10)]


REPORTS = {
    reports.plays_by_inning_side: [
        ("G1", 1, False, 2), ("G1", 1, True, 1), ("G1", None, True, 1), ("G2", 1, False, 1), ("G3", 1, False, 1),
    ],
    reports.plays_per_season: [(1999, 2, 5), (None, 1, 1)],
    reports.plays_with_game_info: [
        ("G1", DAY, "HOM", "VIS", 1, False, "p1", "S7", "VIS"), ("G1", DAY, "HOM", "VIS", 1, False, "p1", "NP", "VIS"),
        ("G1", DAY, "HOM", "VIS", 1, True, "p2", None, "HOM"), ("G1", DAY, "HOM", "VIS", None, True, "p3", "K", "HOM"),
        ("G2", DAY, "HOM", "VIS", 1, False, "p2", "W", "VIS"), ("G3", None, "HOM", None, 1, False, "p1", "9", None),
    ],
    reports.count_distribution: [("12", 3, 2), ("??", 1, 0), (None, 1, 0), ("00", 1, 1)],
    reports.batter_play_counts: [("p1", 3, 1, 2), ("p2", 2, 0, 2), ("p3", 1, 0, 1)],
    reports.top_batters_by_plate_appearances: [(1999, 1, "p2", 2), (1999, 2, "p1", 1), (1999, 3, "p3", 1)],
    reports.pitch_data_coverage_by_season: [(1999, 5, 3 / 5, 2 / 5), (None, 1, 1.0, 1.0)],
    reports.games_per_day: [(DAY, 2, 2)],
    reports.attendance_by_team_season: [("HOM", 1999, 2, 2, 1500, 750.0, 1000), ("HOM", None, 1, 0, None, None, None)],
    reports.games_by_site: [("PARK", 2, DAY, DAY, 1), (None, 1, None, None, 1)],
    reports.night_day_split: [(1999, "day", 1, 1, 120.0), (1999, "night", 1, 0, None), (None, None, 1, 0, None)],
    reports.doubleheaders: [("HOM", DAY, 2, ["G1", "G2"], [1, 2])],
    reports.game_summary: [
        ("G1", DAY, "HOM", "VIS", 4, 1, 1, 2, 1), ("G2", DAY, "HOM", "VIS", 1, 1, 0, 0, 0), ("G3", None, "HOM", None, 1, 1, 0, 0, 0),
    ],
    reports.player_game_appearances: [("p1", 2, 2, 0), ("p2", 1, 1, 0), ("p3", 1, 0, 1)],
    reports.starting_lineups: [
        ("G1", False, slots(s1="p1"), "p1"), ("G1", True, slots(s1="p2", s2="p2"), None), ("G2", True, slots(s9="p1"), "p1"),
    ],
    reports.substitutions_per_game: [("G1", True, 1, 1)],
    reports.player_teams_per_season: [
        ("p1", 1999, "VIS", 1), ("p1", 1999, "HOM", 1), ("p2", 1999, "HOM", 1), ("p3", 1999, "HOM", 1),
    ],
    reports.first_last_game_per_player: [("p1", DAY, DAY, 1), ("p2", DAY, DAY, 1), ("p3", DAY, DAY, 1)],
    reports.player_name_variants: [("p1", ["Pat One", "Pat Oneal"], 2)],
    reports.earned_runs_by_pitcher_season: [("p3", 1999, 1, 2, 1)],
    reports.umpire_assignments: [("u1", 1, 0, 0), ("u2", 0, 1, 0), ("u9", 0, 0, 1)],
    reports.umpire_changes_by_position: [("1b", 1, 1, 3)],
    reports.comments_search: [("G1", "Rain delay, then RAIN again", 2)],
    reports.adjustments_summary: [("badj", "Batter Adjustment", 1, 1)],
    reports.adjustment_map_flat: [("G1", "badj", "Batter Adjustment", "p1", "L", None, None, None)],
}
CHECKS = {
    quality.unrouted_records: [("id", 4), ("zzz", 1)],
    quality.com_routing_check: [(3, 1, 2, 0, 0)],
    quality.duplicate_game_ids: [("G1", 2, ["a.EVN", "b.EVN"])],
    quality.info_key_conflicts: [("G1", "attendance", ["1000", "900"], "1000")],
    quality.malformed_play_records: [("a.EVN", 21, 7, False, True)],
    quality.replacement_char_records: [("b.EVN", 16, "com", "G1", ["col2"])],
    quality.cast_quarantine: [
        ("game_events", "inning", "a.EVN", 21, "x"), ("game_data", "metric_value", "a.EVN", 25, "x"),
    ],
}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def made(spark):
    staged = stage_records(lines_df(spark, FILES), lenient=True).cache()
    keys = [*tables.INFO_TYPES, "hometeam", "visteam", "site", "daynight", "umphome", "ump1b", "ump2b", "ump3b"]
    built = {name: build(staged) for name, build in tables.TABLE_BUILDERS.items() if name != "game_info"}
    return built | {"game_info": tables.game_info(staged, keys).cache(), "umpire_changes": built["umpire_change_events"]}


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report(made, report):
    wanted = [name for name in report.__code__.co_varnames[: report.__code__.co_argcount] if name in made]
    assert rows(report(*[made[name] for name in wanted])) == sorted(REPORTS[report], key=repr)


@pytest.mark.parametrize("check", CHECKS, ids=lambda check: check.__name__)
def test_check(spark, check):
    assert rows(check(tag_records(lines_df(spark, FILES)))) == sorted(CHECKS[check], key=repr)


def test_missing_facts(made):
    found = {row.column_name: (row.filled, row.missing) for row in reports.info_null_profile(made["game_info"]).collect()}
    assert (found["date"], found["attendance"], found["ump3b"], found["hometeam"]) == ((2, 1), (2, 1), (0, 3), (3, 0))


def test_equal_attendance_shares_a_rank(spark):
    teams = [("A", 1999, 70), ("B", 1999, 70), ("C", 1999, 5), ("D", 1999, None), ("E", None, 9), (None, 1999, 9), ("C", 2000, 5)]
    ranked = reports.attendance_rank_by_season(spark.createDataFrame(teams, "hometeam string, season int, total_attendance long"))
    assert rows(ranked) == [("A", 1999, 70, 1), ("B", 1999, 70, 1), ("C", 1999, 5, 3), ("C", 2000, 5, 1)]


def test_files_and_their_deliveries(spark):
    lines = lines_df(spark, FILES)
    twice = lines.unionByName(lines.where("source_file = 'a.EVN' AND line_no < 3"))
    other = lines.where("source_file = 'b.EVN' AND line_no = 1").withColumn("line", F.lit("id,G7"))
    assert rows(quality.repeated_lines(twice.unionByName(other))) == [
        ("a.EVN", 1, 2, True), ("a.EVN", 2, 2, True), ("b.EVN", 1, 2, False),
    ]
    landed = datetime.datetime(2020, 1, 1)
    assert rows(quality.file_summary(twice, tag_records(twice))) == [
        ("a.EVN", 26, 26, 0, 1, 0, 1, 26, landed), ("b.EVN", 17, 16, 1, 3, 1, 1, 17, landed),
    ]
    again = lines_df(spark, {"a.EVN": ["id,G1"], "c.EVN": ["id,G8"]}, "2021-01-01 00:00:00")
    stale = lines_df(spark, {"a.EVN": ["id,G0"], "b.EVN": ["id,G0"]}, "2019-01-01 00:00:00")
    newer = datetime.datetime(2021, 1, 1)
    assert rows(reissue.reissued_files(lines, again.unionByName(stale))) == [
        ("a.EVN", 3, landed, newer, True, 1), ("b.EVN", 2, landed, landed, False, 1), ("c.EVN", 1, None, newer, True, 0),
    ]


def test_records_in_two_tables_have_a_fixed_order(spark):
    lines = ["id,G1", 'sub,"umpchange,3,1b,u9",Name,0,1,1', 'play,1,0,p,00,,K', 'badj,"umpchange,4,2b,u8",L']
    staged = stage_records(lines_df(spark, {"a.EVN": lines}), lenient=True)
    built = [build(staged) for name, build in tables.TABLE_BUILDERS.items() if name not in ("game_info", "game_data")]
    events, rosters, changes, comments, adjustments = built
    timeline = reports.game_timeline(events, rosters, comments, changes, adjustments).orderBy("seq")
    assert [(row.seq, row.kind, row.detail) for row in timeline.collect()] == [
        (1, "sub", "Name"), (2, "umpchange", "u9"), (3, "play", "K"), (4, "badj", "L"), (5, "umpchange", "u8"),
    ]
