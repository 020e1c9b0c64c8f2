import datetime

import pytest
from pyspark.sql import functions as F

from scorebook.plans import quality, reports
from scorebook.plans.staging import orphan_records, stage_records, tag_records
from scorebook.plans.tables import TABLE_BUILDERS, game_info
from tests.conftest import lines_df

# A made-up event file covering every table (ids, names and numbers are invented).
GOLDEN = [
    "id,AAA200104010",
    "version,2",
    "info,visteam,BBB",
    "info,hometeam,AAA",
    "info,date,2001/04/01",
    "info,number,0",
    "info,temp,61",
    "info,temp,99",
    "info,windspeed,-1",
    "info,timeofgame,171",
    "info,attendance,41250",
    "info,inputtime,2001/04/02 9:05PM",
    'start,alpha001,"Ada Alpha",0,1,8',
    'start,bravb001,"Bo Bravo, Jr.",1,0,1',
    "play,1,0,alpha001,12,CBFX,S8/G",
    "badj,charc001,R",
    "play,1,1,charc001,??,,HR/F7",
    'com,"rain delay, 20 minutes"',
    'com,"umpchange,5,umphome,deltd901"',
    'com,""',
    'sub,echoe001,"Eli Echo",1,0,1',
    "padj,echoe001,L",
    "ladj,0,4",
    "radj,alpha001,2",
    "presadj,bravb001,3",
    "data,er,bravb001,2",
    "id,AAA200104020",
    "info,date,2001-04-02",
    "info,temp,unknown",
    "info,attendance,",
    "info,attendance,900",
    "play,9,1,charc001,00,X,63/G",
    'com,"see the umpchange note"',
    "stat,bline,alpha001,0,1,1,4,0,1,0",
    "data,er,echoe001,x",
]


@pytest.fixture(scope="module")
def golden(spark):
    return stage_records(lines_df(spark, {"events/2001AAA.EVN": GOLDEN}), lenient=False)


def test_golden_staging(golden):
    rows = golden.orderBy("line_no").collect()
    assert len(rows) == 35
    assert {r.game_id for r in rows[:26]} == {"AAA200104010"}
    assert {r.game_id for r in rows[26:]} == {"AAA200104020"}
    assert [r.record_id for r in rows] == list(range(35))
    assert rows[33].col7 == "4"  # cut to seven fields


def test_golden_tables(golden):
    t = {name: build(golden) for name, build in TABLE_BUILDERS.items()}
    ev = {r.record_id: r for r in t["game_events"].collect()}
    assert sorted(ev) == [14, 16, 31]
    assert ev[16]["count"] == "??" and ev[16].pitches is None and ev[31]["count"] == "00"
    info = {r.game_id: r for r in t["game_info"].collect()}
    g1, g2 = info["AAA200104010"], info["AAA200104020"]
    assert (g1.temp, g1.windspeed, g1.attendance, g1.date) == (61, -1, 41250, datetime.date(2001, 4, 1))
    assert g1.inputtime == datetime.datetime(2001, 4, 2, 21, 5)
    assert (g2.temp, g2.attendance, g2.date, g2.visteam) == (None, 900, datetime.date(2001, 4, 2), None)
    assert sorted(r.metric_value if r.metric_value is not None else -99 for r in t["game_data"].collect()) == [-99, 2]
    rosters = {r.record_id: r for r in t["game_rosters"].collect()}
    assert sorted(rosters) == [12, 13, 20] and rosters[13].player_name == "Bo Bravo, Jr."
    umps = {r.record_id: (r.inning, r.position, r.umpire_id) for r in t["umpire_change_events"].collect()}
    assert umps == {18: (5, "umphome", "deltd901"), 32: (None, None, None)}
    assert [r.record_id for r in t["comments"].collect()] == [17]
    adj = {r.record_id: r.adjustment_events_map for r in t["adjustments"].collect()}
    assert sorted(adj) == [15, 21, 22, 23, 24]
    assert adj[22] == {"event_name": "Lineup Adjustment", "batting_team": "0", "batting_order_position": "4"}
    assert adj[24]["event_name"] == "Pitcher Responsiblity Adjustment"


def test_orphans_strict_and_lenient(spark):
    # made-up files: a comment before the first id, and an id line with an empty game id
    files = {"events/a.EVN": ["com,before", "id,G1", "play,1,0,p,00,,x"], "events/b.EVN": ["id,", "play,1,0,p,00,,x"]}
    lines = lines_df(spark, files)
    with pytest.raises(Exception, match="record without a game"):
        stage_records(lines, lenient=False).collect()
    lenient = {(r.source_file, r.line_no): r.game_id for r in stage_records(lines, lenient=True).collect()}
    assert lenient[("events/a.EVN", 1)] is None and lenient[("events/a.EVN", 3)] == "G1"
    assert lenient[("events/b.EVN", 2)] is None
    reasons = {(r.source_file, r.line_no): r.reason for r in orphan_records(lines).collect()}
    assert reasons == {("events/a.EVN", 1): "no id above", ("events/b.EVN", 1): "empty id", ("events/b.EVN", 2): "empty id"}


def test_dirty_lines(spark):
    # made-up CRLF lines, blank lines, a final 0x1A byte and repeated deliveries
    files = {"ngl_b/x.EVB": ["id,G9\r", "\r", "", "play,1,1,p1,??,,NP\r", "\x1a"]}
    lines = lines_df(spark, files)
    lines = lines.unionByName(lines.where(F.col("line_no") == 4))
    rows = stage_records(lines, lenient=True).orderBy("line_no").collect()
    assert [(r.line_no, r.event_type, r.col7, r.game_id) for r in rows] == [(1, "id", None, "G9"), (4, "play", "NP", "G9")]


def test_result_does_not_depend_on_partitioning(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/event_lines.parquet")
    one = stage_records(lines.repartition(1), lenient=True, block_size=512)
    many = stage_records(lines.repartition(16, "line"), lenient=True, block_size=1 << 18)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)


def test_game_info_case_clash(spark):
    # made-up info keys that differ only in case
    lines = lines_df(spark, {"events/c.EVN": ["id,G1", "info,temp,50", "info,Temp,51"]})
    with pytest.raises(ValueError, match="differ only in case"):
        game_info(stage_records(lines, lenient=True))


def test_empty_umpire_changes_and_typed_columns(spark):
    lines = lines_df(spark, {"events/d.EVN": ["id,G1", "info,,x", "info,temp,50", "play,1,0,p,00,,x"]})
    staged = stage_records(lines, lenient=True)
    ump = TABLE_BUILDERS["umpire_change_events"](staged)
    assert ump.count() == 0 and ump.columns == ["record_id", "game_id", "inning", "position", "umpire_id"]
    gi = game_info(staged)
    assert dict(gi.dtypes)["windspeed"] == "smallint" and gi.first().windspeed is None


def test_com_routing_law(spark, data_root):
    staged = stage_records(spark.read.parquet(f"{data_root}/odd/event_lines.parquet"), lenient=True)
    r = quality.com_routing_check(staged).first()
    assert r.to_umpire_changes + r.to_comments == r.com_records
    assert r.to_both == 0 and r.to_neither == 0


def test_field_count_of_long_lines(spark):
    lines = lines_df(spark, {"events/e.EVN": ["id,G1", "play,1,0,p,00,,x,extra", "PLAY,1,0,p,00,,x"]})
    bad = quality.malformed_play_records(tag_records(lines)).collect()
    assert [(r.line_no, r.field_count) for r in bad] == [(2, 8)]


def test_timeline_and_lineups_small(spark):
    lines = lines_df(spark, {"events/f.EVN": GOLDEN})
    staged = stage_records(lines, lenient=True)
    t = {name: build(staged) for name, build in TABLE_BUILDERS.items()}
    timeline = reports.game_timeline(t["game_events"], t["game_rosters"], t["comments"], t["umpire_change_events"], t["adjustments"])
    g1 = [(r.seq, r.kind) for r in timeline.where(F.col("game_id") == "AAA200104010").orderBy("seq").collect()]
    assert [s for s, _ in g1] == list(range(1, len(g1) + 1))
    assert [k for _, k in g1][:4] == ["start", "start", "play", "badj"]
    pitchers = reports.pitcher_at_each_play(t["game_events"], t["game_rosters"]).collect()
    first = [r for r in pitchers if r.batter == "alpha001"][0]
    assert first.pitcher == "bravb001"
