import io
import zipfile

import pytest

from scorebook import jobs
from scorebook.plans import reissue
from tests.conftest import lines_df

FILES = {
    "events/a.EVN": ["id,G1", "info,temp,50", "play,1,0,p1,00,,S8", 'com,"rain, then sun"'],
    "ngl_b/b.EVB": ["com,orphan", "id,G2", "start,p2,\"Two, Jr.\",1,1,1", "badj,p2,R"],
}


def _zip_bytes():
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("events/", b"")
        z.writestr("readme.txt", b"not an event file")
        # made-up event file: CRLF endings, a Latin-1 byte, a trailing 0x1A and no final newline
        z.writestr("events/1999ABC.EVN", b"id,ABC199901010\r\nstart,p1,\"Pe\xf1a\",0,1,1\r\nplay,1,0,p1,00,,S8\r\n\x1a")
        z.writestr("events/old/1998ABC.EVN", b"id,OLD\n")
        z.writestr("../outside.EVN", b"id,EVIL\n")
        z.writestr("allstar/2000AS.EVE", b"id,AS2000\nplay,1,0,p9,00,,K\n")
    return buf.getvalue()


def test_newest_versions(spark):
    original = lines_df(spark, {"events/a.EVN": ["id,G1", "play,1,0,p,00,,OLD", "com,x"]}, "2020-01-01 00:00:00")
    newer = lines_df(spark, {"events/a.EVN": ["id,G1", "play,1,0,p,00,,NEW"]}, "2021-01-01 00:00:00")
    stale_late = lines_df(spark, {"events/a.EVN": ["id,G1", "play,1,0,p,00,,STALE", "x", "y"]}, "2020-06-01 00:00:00")
    reissues = newer.unionByName(stale_late).unionByName(newer)
    out = reissue.newest_versions(original, reissues).orderBy("line_no").collect()
    assert [r.line for r in out] == ["id,G1", "play,1,0,p,00,,NEW"]
    changed = [r.source_file for r in reissue.superseded_files(original, reissues).collect()]
    assert changed == ["events/a.EVN"]


def test_jobs_on_smallest_scale(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert jobs.game_count(spark, d).first().id_records > 0
    assert jobs.land_archive_lines(spark, d).count() > 0
    assert jobs.distinct_players_per_season_approx(spark, d).count() > 0


def test_published_plays_merge_only_changed_files(spark, scratch_dir):
    from scorebook.plans.merge import PublishedPlays
    from scorebook.plans.staging import stage_records
    from scorebook.plans.tables import game_events

    original = lines_df(spark, {
        "events/a.EVN": ["id,G1", "play,1,0,p1,00,,OLD"],
        "events/b.EVN": ["id,G2", "play,1,0,p2,00,,KEEP", "play,2,0,p2,00,,KEEP2"],
    }, "2020-01-01 00:00:00")
    reissued = lines_df(spark, {"events/a.EVN": ["id,G1", "com,fixed", "play,1,0,p1,00,,NEW", "play,2,1,p3,00,,ADDED"]},
                        "2021-01-01 00:00:00")
    published = PublishedPlays(spark, f"{scratch_dir}/plays", buckets=4)
    published.load(original)
    before = {r.play_description for r in published.read().collect()}
    assert before == {"OLD", "KEEP", "KEEP2"}
    published.apply_reissues(original, reissued)
    published.apply_reissues(original, reissued)  # applying again changes nothing
    merged = sorted((r.record_id, r.game_id, r.play_description) for r in published.read().collect())
    batch = game_events(stage_records(newest_versions_lines(original, reissued), lenient=True))
    expected = sorted((r.record_id, r.game_id, r.play_description) for r in batch.collect())
    assert merged == expected
    assert [d for _, _, d in merged] == ["NEW", "ADDED", "KEEP", "KEEP2"]
    both = PublishedPlays(spark, f"{scratch_dir}/landed_twice", buckets=4)  # the newer version landed beside the older
    both.load(original.unionByName(reissued))
    both.apply_reissues(original.unionByName(reissued), reissued.limit(0))
    assert sorted((r.record_id, r.game_id, r.play_description) for r in both.read().collect()) == expected


def newest_versions_lines(original, reissued):
    return reissue.newest_versions(original, reissued)


def test_publish_views_job_registers_twice_and_reads_back(spark, data_root):
    counts = {r.table_name: r.row_count for r in jobs.table_row_counts(spark, f"{data_root}/sf0.001").collect()}
    views = {r.view_name: r for r in jobs.publish_views(spark, f"{data_root}/sf0.001").collect()}
    assert set(views) == set(counts) - {"events_initial"}
    for name, row in views.items():
        assert row.row_count == counts[name]
        assert row.column_names == spark.table(name).columns
    assert views["game_events"].column_names[:3] == ["record_id", "game_id", "inning"]
