"""Which lines of each file belong to which game, kept current as lines land.

A game is an ``id`` line and what follows it up to the next one. Only ``id`` lines reach the keyed state. A new one
ends the span of the game above it and starts its own, so it sends two rows at most, however late it comes and however
many records it moves to another game. Nothing that landed earlier is read again.

Spans only ever shrink, so of the rows of one ``id`` line that with the lowest ``last_line`` holds, in whatever order
they are applied. Tables that hold tagged records can be corrected with just the rows of the latest batch.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from scorebook import fs
from scorebook.plans.staging import game_header, kept_lines, with_staged
from scorebook.streaming.incremental import line_stream

SPAN_SCHEMA = "source_file string, first_line long, last_line long, game_id string"
#: Keyed state with several parts for each key needs this store.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LINES_PER_BLOCK = 1 << 16


class GameSpans(StatefulProcessor):
    """The ``id`` lines of one file, stored in blocks of ``LINES_PER_BLOCK`` lines. One block is in memory at a time, so
    a file may hold any number of games."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.blocks = handle.getMapState("blocks", "block long", "lines array<long>, games array<string>")
        self.reach = handle.getValueState("reach", "lowest long, highest long")

    def _read(self, block: int) -> tuple[list[int], list[str | None]]:
        found = self.blocks.getValue((block,)) if self.blocks.containsKey((block,)) else None
        return (list(found[0]), list(found[1])) if found else ([], [])

    def _nearest(self, blocks: range, end: int) -> tuple[int, str | None] | None:
        """The first (``end`` 0) or last (-1) ``id`` line of the first of ``blocks`` that has any."""
        for block in blocks:
            lines, games = self._read(block)
            if lines:
                return lines[end], games[end]
        return None

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        lowest, highest = self.reach.get() if self.reach.exists() else (None, None)
        held, lines, games = None, [], []
        for row in rows:
            block = row.line_no // LINES_PER_BLOCK
            if block != held:
                if held is not None:
                    self.blocks.updateValue((held,), (lines, games))
                held, (lines, games) = block, self._read(block)
            lowest, highest = (block, block) if lowest is None else (min(lowest, block), max(highest, block))
            at = bisect_left(lines, row.line_no)
            if at < len(lines) and lines[at] == row.line_no:
                continue  # delivered before
            above = (lines[at - 1], games[at - 1]) if at else self._nearest(range(block - 1, lowest - 1, -1), -1)
            below = (lines[at], games[at]) if at < len(lines) else self._nearest(range(block + 1, highest + 1), 0)
            lines.insert(at, row.line_no)
            games.insert(at, row.game_id)
            if above:
                yield Row(source_file=key[0], first_line=above[0], last_line=row.line_no - 1, game_id=above[1])
            yield Row(
                source_file=key[0], first_line=row.line_no, last_line=below[0] - 1 if below else None, game_id=row.game_id
            )
        if held is not None:
            self.blocks.updateValue((held,), (lines, games))
            self.reach.update((lowest, highest))

    def close(self) -> None:
        pass


def span_changes(lines: DataFrame) -> DataFrame:
    """New and corrected spans for each batch of a stream of landed lines. ``last_line`` is NULL where no ``id`` line
    follows yet, ``game_id`` where the ``id`` line names no game."""
    is_header, game = game_header(F.col("_text"))
    headers = kept_lines(lines).where(is_header).select("source_file", "line_no", game.alias("game_id"))
    return headers.groupBy("source_file").transformWithState(GameSpans(), SPAN_SCHEMA, "Append", "None")


def current_spans(changes: DataFrame) -> DataFrame:
    """One row for each ``id`` line, from all changes sent so far."""
    return changes.groupBy("source_file", "first_line").agg(
        F.min("last_line").alias("last_line"), F.first("game_id").alias("game_id")
    )


def follow_game_spans(
    spark: SparkSession, data_dir: str, tables_glob: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in what has landed since the last run, then return the current spans. Changes are appended to
    ``state_dir``/changes, progress and keyed state are kept beside them."""
    # a session of its own, so that the caller's other streams keep their state store
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    changes = span_changes(line_stream(session, data_dir, tables_glob, max_files_per_trigger))
    query = (
        changes.writeStream.format("parquet")
        .option("path", f"{state_dir}/changes")
        .option("checkpointLocation", f"{state_dir}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not fs.exists(spark, f"{state_dir}/changes"):
        return current_spans(spark.createDataFrame([], SPAN_SCHEMA))
    return current_spans(spark.read.schema(SPAN_SCHEMA).parquet(f"{state_dir}/changes"))


# Reference SQL (DuckDB dialect) for the caught-up spans, over a view ``event_lines``.
GAME_SPANS_SQL = with_staged(
    "SELECT source_file, line_no AS first_line, "
    "lead(line_no) OVER (PARTITION BY source_file ORDER BY line_no) - 1 AS last_line, game_id "
    "FROM staged WHERE event_type = 'id'"
)
