"""Re-issued files: what they change, and the seven tables after them. All event lines here are made up."""

from scorebook import jobs
from scorebook.plans.reissue import newest_versions, record_changes
from scorebook.plans.upsert import PublishedTables
from tests.conftest import lines_df

LANDED = {
    "events/a": ["id,G1", "version,2", "info,site,OLD", "info,attendance,100", "play,1,0,p1,00,X,S8", "com,rain", "badj,p1,L"],
    "events/b": ["id,G1", "info,site,SHARED", "info,temp,61", "play,2,0,p2,00,X,K", "id,G2", "data,er,p2,3", "start,p2,A B,0,1,9"],
    "events/c": ["id,GONE", "info,site,X", "play,1,1,p3,00,X,W"],
}
REISSUED = {
    "events/a": ["id,G1", "version,2", "info,attendance,120", "play,1,0,p1,00,X,S8", "play,1,0,p1,00,X,S8", "com,\"umpchange,2,ump1b,u1\""],
    "events/c": ["id,NEW", "play,1,1,p3,00,X,W"],
    "events/d": ["id,G4", "play,1,1,p4,00,X,D7"],
}
STALE = {"events/b": ["id,G9", "play,9,0,p9,00,X,K"]}


def _tables(spark):
    reissues = lines_df(spark, REISSUED, "2021-01-01 00:00:00").unionByName(lines_df(spark, STALE, "2019-01-01 00:00:00"))
    return lines_df(spark, LANDED), reissues


def _rows(published):
    return sorted((r.table_name, r.game_id, sorted(r.row_values.items())) for r in published.rows().collect())


def test_tables_after_reissues_equal_those_built_from_the_newest_versions(spark, scratch_dir):
    lines, reissues = _tables(spark)
    published = PublishedTables(spark, f"{scratch_dir}/merged", buckets=4)
    published.load(lines)
    published.apply_reissues(lines, reissues)
    merged = _rows(published)
    fresh = PublishedTables(spark, f"{scratch_dir}/fresh", buckets=4)
    fresh.load(newest_versions(lines, reissues))
    assert merged == _rows(fresh)
    assert ("game_info", "G1", [("attendance", "120"), ("site", "SHARED"), ("temp", "61")]) in merged
    assert ("umpire_change_events", "G1", [("inning", "2"), ("position", "ump1b"), ("umpire_id", "u1")]) in merged
    assert {game for _, game, _ in merged} == {"G1", "G2", "NEW", "G4"}
    published.apply_reissues(lines, reissues)
    assert _rows(published) == merged


def test_record_changes(spark):
    lines, reissues = _tables(spark)
    found = {(r.source_file, r.game_id, r.line): (r.copies_before, r.copies_after) for r in record_changes(lines, reissues).collect()}
    assert found[("events/a", "G1", "play,1,0,p1,00,X,S8")] == (1, 2)
    assert found[("events/a", "G1", "info,site,OLD")] == (1, 0)
    assert found[("events/c", "NEW", "play,1,1,p3,00,X,W")] == (0, 1)
    assert ("events/a", "G1", "version,2") not in found
    assert not any(file == "events/b" for file, _, _ in found)


def test_a_table_of_the_users_own(spark, scratch_dir):
    lines_df(spark, LANDED).write.parquet(f"{scratch_dir}/event_lines.parquet")
    assert [tuple(r) for r in jobs.build_registered_table(spark, scratch_dir).collect()] == [("G1", 2)]
    assert spark.table("comments").count() == 1
