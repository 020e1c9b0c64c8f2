import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scorebook.plans.reissue import newest_versions
from scorebook.plans.staging import stage_records
from scorebook.plans.tables import game_info
from scorebook.sources import landed
from scorebook.streaming import game_spans
from scorebook.streaming.game_spans import follow_game_spans
from scorebook.streaming.incremental import IncrementalStaging, NewestVersions, line_stream, run_until_caught_up


def _write_shuffled(src_table, folder, prefix, parts, seed):
    """Split a landed table into ``parts`` files with rows in random order (lines of one file
    spread over several files), as lines arriving out of order would."""
    table = pq.read_table(src_table)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    size = (len(order) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = table.take(pa.array(order[i * size:(i + 1) * size]))
        path = os.path.join(folder, f"{prefix}_{i:02d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _same(a, b):
    cols = a.columns
    assert cols == b.columns
    rows_a = sorted((tuple(r) for r in a.collect()), key=repr)
    rows_b = sorted((tuple(r) for r in b.select(*cols).collect()), key=repr)
    return rows_a == rows_b


def test_incremental_staging_out_of_order_with_restart(spark, data_root, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    staging_dir = os.path.join(scratch_dir, "hold")
    os.makedirs(staging_dir)
    paths = _write_shuffled(f"{data_root}/sf0.001/event_lines.parquet", staging_dir, "event_lines", 5, seed=7)
    state = os.path.join(scratch_dir, "state")
    # first run sees two files, then stops
    for p in paths[:2]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    inc = IncrementalStaging(spark, state, buckets=8, play_counts=True, game_facts=True)
    run_until_caught_up(line_stream(spark, landing, "event_lines*.parquet", 1), inc.process, f"{state}/_progress")
    # the rest lands later; a new run resumes from the saved progress
    for p in paths[2:]:
        os.link(p, os.path.join(landing, os.path.basename(p)))
    inc = IncrementalStaging(spark, state, buckets=8, play_counts=True, game_facts=True)
    run_until_caught_up(line_stream(spark, landing, "event_lines*.parquet", 1), inc.process, f"{state}/_progress")

    batch = stage_records(landed.read_table(spark, f"{data_root}", "sf0.001/event_lines"), lenient=True)
    assert _same(inc.staged(), batch)
    plays = batch.where("event_type = 'play' AND game_id IS NOT NULL").groupBy("game_id").count().withColumnRenamed("count", "plays")
    assert _same(inc.play_counts(), plays)
    assert _same(inc.game_info(), game_info(batch))


def test_newest_versions_stream(spark, data_root, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    _write_shuffled(f"{data_root}/odd/event_lines.parquet", landing, "event_lines", 3, seed=3)
    _write_shuffled(f"{data_root}/odd/file_reissues.parquet", landing, "file_reissues", 3, seed=4)
    state = os.path.join(scratch_dir, "state")
    newest = NewestVersions(spark, state, buckets=8)
    run_until_caught_up(line_stream(spark, landing, "{event_lines,file_reissues}*.parquet", 1), newest.process, f"{state}/_progress")
    expected = newest_versions(
        landed.read_table(spark, data_root, "odd/event_lines"), landed.read_table(spark, data_root, "odd/file_reissues")
    )
    assert _same(newest.lines(), expected)


def test_late_id_lines_only_correct_the_spans_around_them(spark, scratch_dir):
    state = os.path.join(scratch_dir, "state")

    def land(number, *lines):
        frame = spark.createDataFrame(lines, "source_file string, line_no long, line string")
        landing = f"{scratch_dir}/event_lines_{number}.parquet"
        frame.withColumn("file_modified", F.lit("2020-01-01").cast("timestamp")).coalesce(1).write.parquet(landing)
        seen = changes()
        spans = follow_game_spans(spark, scratch_dir, "event_lines*.parquet", state)
        found = {tuple(row) for row in spans.collect()}
        return found, changes() - seen

    def changes():
        folder = f"{state}/changes"
        return {tuple(row) for row in spark.read.parquet(folder).collect()} if os.path.exists(folder) else set()

    far = 5 * game_spans.LINES_PER_BLOCK  # several blocks below the first game
    found, _ = land(0, ("a", 1, "id,G1"), ("a", 2, "play,1,0,p,00,,K"), ("a", far, "id,G9\r"), ("b", 7, '"id",""'))
    assert found == {("a", 1, far - 1, "G1"), ("a", far, None, "G9"), ("b", 7, None, None)}
    found, sent = land(1, ("a", 40, "id,G2"), ("a", far, "id,G9\r"), ("a", 41, "idle,G3"), ("a", 50, None))
    assert found == {("a", 1, 39, "G1"), ("a", 40, far - 1, "G2"), ("a", far, None, "G9"), ("b", 7, None, None)}
    assert sent == {("a", 1, 39, "G1"), ("a", 40, far - 1, "G2")}
    assert land(2, ("a", 60, "com,late"))[1] == set()


def test_spans_equal_the_batch_staging(spark, data_root, scratch_dir):
    _write_shuffled(f"{data_root}/odd/event_lines.parquet", scratch_dir, "event_lines", 4, seed=5)
    spans = follow_game_spans(spark, scratch_dir, "event_lines*.parquet", f"{scratch_dir}/state", 1)
    batch = stage_records(landed.read_table(spark, data_root, "odd/event_lines"), lenient=True)
    spans = spans.withColumnsRenamed({"source_file": "file", "game_id": "game"})
    inside = (F.col("source_file") == F.col("file")) & F.col("line_no").between(
        F.col("first_line"), F.coalesce("last_line", F.lit(2**62))
    )
    tagged = batch.join(spans, inside, "left")
    assert tagged.count() == batch.count()
    assert tagged.where("game_id IS NOT NULL").count() > 0
    assert tagged.where("NOT game_id <=> game").isEmpty()
