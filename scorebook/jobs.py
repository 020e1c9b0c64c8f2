"""Ready-to-run jobs over a folder of landed tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds ``<table>.parquet`` tables
(``event_lines``, ``file_reissues``, ``event_archives``, and for the general operators
``events`` and ``part``), and returns a DataFrame. Jobs that publish write under
``settings.output_root(spark)``. Staging runs in lenient mode here because landed files
contain records without a game; ``plans.build.full_build`` exposes strict mode.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook import fs, settings
from scorebook.operators.forward_fill import forward_fill
from scorebook.operators.frames import cast_columns, preview, rename_columns, split_column
from scorebook.operators.pivot import observed_keys, pivot_first
from scorebook.operators.spread import spread
from scorebook.plans import audit, build as build_plan
from scorebook.plans import outcomes, pitching, players, quality, reissue, replay, reports, search, seasons, tables
from scorebook.plans.merge import PublishedPlays
from scorebook.plans.upsert import PublishedTables
from scorebook.plans.staging import STAGED_COLUMNS, orphan_records as orphan_plan, stage_records as stage_plan, tag_records
from scorebook.sinks import jdbc
from scorebook.sinks.publish import register_view, write_parquet
from scorebook.sources import archives, landed
from scorebook.streaming.game_spans import follow_game_spans
from scorebook.streaming.incremental import IncrementalStaging, NewestVersions, line_stream, run_until_caught_up

PREVIEW_ROWS = 20
SEARCH_WORD = "rain"
RANKED_SEARCH = "rain delay tarp"
EVENT_PIVOT_KEYS = ("click", "error", "purchase", "signup", "view")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.event_lines(spark, data_dir)


def _staged(
    spark: SparkSession, data_dir: str, tags: tuple[str, ...] | None = None, mentioning: str | None = None
) -> DataFrame:
    return stage_plan(_lines(spark, data_dir), lenient=True, tags=tags, mentioning=mentioning)


def _staged_for(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """The staged records that some of the seven tables are made of."""
    tags = tuple(tag for name in names for tag in TABLE_TAGS[name])
    mark = tables.UMPIRE_CHANGE_MARK if "umpire_change_events" in names else None
    return _staged(spark, data_dir, tags, mark)


#: Record types that each table is made of; umpire changes come from any record that mentions one.
TABLE_TAGS = {
    "game_events": ("play",),
    "game_info": ("info",),
    "game_data": ("data",),
    "game_rosters": ("start", "sub"),
    "umpire_change_events": (),
    "comments": ("com",),
    "adjustments": ("badj", "padj", "ladj", "radj", "presadj"),
}
#: Game facts that reports read; one that no game has is NULL.
REPORTED_INFO = (
    "visteam", "hometeam", "site", "starttime", "daynight", "umphome", "ump1b", "ump2b", "ump3b", "wp", "lp", "save",
)


class _Tables:
    """Some of the seven tables, over one staging of the records they are made of."""

    def __init__(self, spark: SparkSession, data_dir: str, names: tuple[str, ...]):
        self._staged = settings.checkpoint(_staged_for(spark, data_dir, *names))
        self._names = names

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._names:
            raise AttributeError(name)
        if name == "game_info":
            found = observed_keys(tables.info_records(self._staged), "info_key")
            return tables.game_info(self._staged, {*found, *REPORTED_INFO})
        return tables.TABLE_BUILDERS[name](self._staged)


def _tables(spark: SparkSession, data_dir: str, *names: str) -> _Tables:
    return _Tables(spark, data_dir, names)


def _run_root(spark: SparkSession) -> str:
    """A new folder for what one run writes, so that runs never touch each other's tables."""
    return fs.new_run_dir(settings.output_root(spark), "run")


def _publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    location = f"{_run_root(spark)}/{name}"
    write_parquet(df, location)
    register_view(spark, name, location)
    return spark.read.parquet(location)


# ------------------------------------------------------------------ staging and the tables


def stage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every landed line once and publish the staging table ``events_initial``."""
    location = f"{_run_root(spark)}/{build_plan.STAGING_TABLE}"
    return build_plan.write_staging(spark, _staged(spark, data_dir), location)


def _build_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    staged = _staged_for(spark, data_dir, name)
    if name == "game_info":  # its keys are looked up first
        staged = settings.checkpoint(staged)
    return _publish(spark, tables.TABLE_BUILDERS[name](staged), name)


def build_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_one(spark, data_dir, "game_events")


def build_game_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_one(spark, data_dir, "game_info")


def build_game_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_one(spark, data_dir, "game_data")


def build_game_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_one(spark, data_dir, "game_rosters")


def build_umpire_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_one(spark, data_dir, "umpire_change_events")


def build_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_one(spark, data_dir, "comments")


def build_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_one(spark, data_dir, "adjustments")


def full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage once, write and register all seven tables, report their row counts."""
    return build_plan.full_build(spark, _lines(spark, data_dir), _run_root(spark), lenient=True)


def lasting_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven tables under names that outlast this session, and report them as another session finds them."""
    names = build_plan.save_tables(spark, _lines(spark, data_dir), _run_root(spark), lenient=True)
    later = spark.newSession()
    found = [(name, later.table(name).count(), later.table(name).columns) for name in names]
    return spark.createDataFrame(found, "table_name string, row_count long, column_names array<string>")


def build_registered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven tables and one more of the user's own, ``game_versions``, in one run; returns its rows."""
    builders = tables.TABLE_BUILDERS | {"game_versions": tables.game_versions}
    build_plan.build_tables(spark, _lines(spark, data_dir), _run_root(spark), lenient=True, builders=builders)
    return spark.table("game_versions")


def play_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each play was, and where it took the batter and every runner."""
    plays = tables.game_events(_staged(spark, data_dir, ("play",)), keep=("source_file", "line_no"))
    return outcomes.play_outcomes(plays)


def _replayable(spark: SparkSession, data_dir: str, *more_tags: str) -> DataFrame:
    return settings.checkpoint(_staged(spark, data_dir, ("id", "play", *more_tags)))


def game_state_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outs, runners and score after every play."""
    return replay.game_states(replay.replay(replay.plays_by_game(_replayable(spark, data_dir))))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Won-lost table of every season, from the scores of the replayed games."""
    staged = _replayable(spark, data_dir, "info")
    return replay.season_standings(replay.replay(replay.plays_by_game(staged)), tables.game_info(staged, REPORTED_INFO))


def season_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting line of every player and season."""
    staged = _replayable(spark, data_dir, "info")
    return replay.season_batting(replay.plays_by_game(staged), tables.game_info(staged, REPORTED_INFO))


def run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average runs still to come in a half-inning, for each number of outs and occupied bases."""
    return replay.run_expectancy(replay.replay(replay.plays_by_game(_replayable(spark, data_dir))))


def event_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each kind of play is worth in runs."""
    return replay.event_run_values(replay.replay(replay.plays_by_game(_replayable(spark, data_dir))))


def line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, hits and runners left on base of each side, inning by inning."""
    return replay.line_scores(*_season_results(spark, data_dir))


def _with_rosters(spark: SparkSession, data_dir: str, *more_tags: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Staged records, and the plays by game, rosters and game facts among them."""
    staged = _replayable(spark, data_dir, "info", "start", "sub", *more_tags)
    return staged, replay.plays_by_game(staged), tables.game_rosters(staged), tables.game_info(staged, REPORTED_INFO)


def _pitchers(staged: DataFrame, rosters: DataFrame) -> DataFrame:
    """The pitcher at each play, dealt out to meet the plays by their ``record_id``."""
    events = tables.game_events(staged)
    return spread(reports.pitcher_at_each_play(events, rosters, keep=("record_id",)), events.count(), "record_id")


def season_pitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitching line of every player and season."""
    staged, plays, rosters, info = _with_rosters(spark, data_dir, "data")
    pitchers = _pitchers(staged, rosters)
    return pitching.season_pitching(replay.replay(plays), pitchers, pitching.earned_runs(staged), info)


def pitcher_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitches and days of rest for every pitcher's game."""
    staged, plays, rosters, info = _with_rosters(spark, data_dir)
    pitchers = _pitchers(staged, rosters)
    return pitching.pitcher_workload(plays, pitchers, info)


def game_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose records contradict each other, written beside the tables as ``game_audit``."""
    staged, plays, rosters, info = _with_rosters(spark, data_dir, "data")
    lineups = reports.lineup_at_each_play(tables.game_events(staged), rosters, keep=("record_id",))
    replayed = settings.checkpoint(replay.replay(plays))
    lineups = spread(lineups, replayed.count(), "record_id")
    return _publish(spark, audit.game_audit(replayed, lineups, rosters, pitching.earned_runs(staged), info), "game_audit")


def win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The home team's chance to win, for each inning, side, number of outs, occupied bases and lead."""
    replayed = settings.checkpoint(replay.replay(replay.plays_by_game(_replayable(spark, data_dir))))
    return seasons.win_probability(spread(replayed, replayed.count(), "game_start"))


def _season_results(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    staged = _replayable(spark, data_dir, "info")
    return replay.replay(replay.plays_by_game(staged)), tables.game_info(staged, REPORTED_INFO)


def team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's teams by strength, which allows for the strength of their opponents."""
    return seasons.team_strength(*_season_results(spark, data_dir))


def winning_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest winning streak of every team in each season."""
    return seasons.winning_streaks(*_season_results(spark, data_dir))


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, register every table twice (the second replaces the first), read back by name."""
    root = _run_root(spark)
    locations = build_plan.build_tables(spark, _lines(spark, data_dir), root, lenient=True)
    for name, location in locations.items():
        register_view(spark, name, location)
    parts = []
    for name in locations:
        view = spark.table(name)
        parts.append(
            view.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("view_name"),
                "row_count",
                F.array(*[F.lit(c) for c in view.columns]).alias("column_names"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_row_counts(settings.checkpoint(_staged(spark, data_dir)))


def game_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.game_count(_staged(spark, data_dir))


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """First staged records in file and line order; also written as CSV for a quick look."""
    first = preview(_staged(spark, data_dir), ["source_file", "line_no"], PREVIEW_ROWS)
    location = f"{_run_root(spark)}/preview_records_csv"
    first.write.mode("overwrite").option("header", True).csv(location)
    return first.select(*STAGED_COLUMNS)


# ------------------------------------------------------------------ general operators on other data


def forward_fill_last_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user event tagged with the user's latest signup event id so far."""
    events = landed.read_table(spark, data_dir, "events").select("event_id", "user_id", "event_type")
    filled = forward_fill(
        events,
        partition_cols=["user_id"],
        order_col="event_id",
        is_header=F.col("event_type") == "signup",
        value=F.col("event_id"),
        out_col="last_signup_id",
        null_safe_keys=True,
    )
    return filled.select("event_id", "user_id", "event_type", "last_signup_id")


def pivot_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    events = landed.read_table(spark, data_dir, "events")
    return pivot_first(events, ["user_id"], "event_type", "value", "event_id", EVENT_PIVOT_KEYS)


def split_part_name(spark: SparkSession, data_dir: str) -> DataFrame:
    part = landed.read_table(spark, data_dir, "part").select("p_partkey", "p_name")
    return split_column(part, "p_name", width=3, delimiter=" ", prefix="piece")


def rename_and_cast_part(spark: SparkSession, data_dir: str) -> DataFrame:
    part = landed.read_table(spark, data_dir, "part").select(
        "p_partkey", "p_name", "p_brand", "p_type", "p_size", "p_retailprice"
    )
    swapped = rename_columns(part, {"p_brand": "p_type", "p_type": "p_brand"})
    return cast_columns(swapped, {"smallint": ["p_size"], "int": ["p_retailprice"]})


# ------------------------------------------------------------------ archives


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    arch = landed.read_table(spark, data_dir, "event_archives")
    return archives.expand_archives(arch).select("archive_name", "member_path", "size", "content")


def land_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.land_archive_lines(landed.read_table(spark, data_dir, "event_archives"))


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_plan(land_archive_lines(spark, data_dir), lenient=True)


def archive_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole refresh from downloaded archives into ``<output root>/from_archives``."""
    root = f"{_run_root(spark)}/from_archives"
    return build_plan.full_build(spark, land_archive_lines(spark, data_dir), root, lenient=True)


# ------------------------------------------------------------------ re-issues


def reissue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return reissue.newest_versions(_lines(spark, data_dir), landed.file_reissues(spark, data_dir))


def reissue_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The play table of the landed files with re-issues merged in, which replaces only the plays of
    re-issued files."""
    published = PublishedPlays(spark, f"{_run_root(spark)}/reissued_game_events")
    lines, reissues = _lines(spark, data_dir), landed.file_reissues(spark, data_dir)
    published.load(lines)
    published.apply_reissues(lines, reissues)
    return published.read()


def reissue_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven tables of the landed files, with the rows of re-issued files replaced; all rows in one list."""
    published = PublishedTables(spark, f"{_run_root(spark)}/reissued")
    lines, reissues = _lines(spark, data_dir), landed.file_reissues(spark, data_dir)
    published.load(lines)
    published.apply_reissues(lines, reissues)
    return published.rows()


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that re-issues added, removed or repeated differently, by game."""
    return reissue.record_changes(_lines(spark, data_dir), landed.file_reissues(spark, data_dir))


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every file version with the time it was in force, written as ``record_history``."""
    return _publish(spark, reissue.record_history(_lines(spark, data_dir), landed.file_reissues(spark, data_dir)), "record_history")


# ------------------------------------------------------------------ streaming


def _source_key(data_dir: str) -> str:
    """Short stable name for a landing folder, so state of two landings never mixes."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def _stream_state(spark: SparkSession, name: str, data_dir: str) -> str:
    """State folder of one streaming job for one landing folder."""
    return f"{settings.output_root(spark)}/streams/{name}/{_source_key(data_dir)}"


def _run_staging_stream(spark: SparkSession, data_dir: str, name: str, **derived) -> IncrementalStaging:
    state = _stream_state(spark, name, data_dir)
    staging = IncrementalStaging(spark, state, **derived)
    run_until_caught_up(line_stream(spark, data_dir, "event_lines*.parquet"), staging.process, f"{state}/_progress")
    return staging


def stream_stage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landed lines as they arrive; returns the staged records once caught up."""
    return _run_staging_stream(spark, data_dir, "stage_records").staged()


def stream_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play records per game, kept current as lines arrive."""
    return _run_staging_stream(spark, data_dir, "play_counts", play_counts=True).play_counts()


def stream_game_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game, upserted as info records arrive (the lowest record wins)."""
    return _run_staging_stream(spark, data_dir, "game_info", game_facts=True).game_info()


def stream_game_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of each file belong to which game; late ``id`` lines send corrections only."""
    state = _stream_state(spark, "game_spans", data_dir)
    return follow_game_spans(spark, data_dir, "event_lines*.parquet", state)


def stream_reissue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of every file as originals and re-issues arrive in any order."""
    state = _stream_state(spark, "reissue_upsert", data_dir)
    newest = NewestVersions(spark, state)
    stream = line_stream(spark, data_dir, "{event_lines,file_reissues}*.parquet")
    run_until_caught_up(stream, newest.process, f"{state}/_progress")
    return newest.lines()


def reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return reissue.reissued_files(_lines(spark, data_dir), landed.file_reissues(spark, data_dir))


# ------------------------------------------------------------------ export


def export_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven tables and copy them into a relational database over JDBC."""
    root = _run_root(spark)
    locations = build_plan.build_tables(spark, _lines(spark, data_dir), root, lenient=True)
    url = jdbc.database_url(spark)
    for name, location in locations.items():
        jdbc.write_table(spark.read.parquet(location), url, name)
    return jdbc.row_counts(spark, url, list(locations))


# ------------------------------------------------------------------ data quality


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without a game, written beside the staging table as ``orphan_records``."""
    return _publish(spark, orphan_plan(_lines(spark, data_dir)), "orphan_records")


def unrouted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unrouted_records(_staged(spark, data_dir))


def com_routing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.com_routing_check(_staged(spark, data_dir))


def duplicate_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_game_ids(_staged(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_lines(_lines(spark, data_dir))


def info_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.info_key_conflicts(_staged(spark, data_dir))


def cast_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values the typed tables turn into NULL, written beside them as ``cast_quarantine``."""
    return _publish(spark, quality.cast_quarantine(_staged(spark, data_dir)), "cast_quarantine")


def malformed_play_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.malformed_play_records(tag_records(_lines(spark, data_dir)))


def replacement_char_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.replacement_char_records(_staged(spark, data_dir))


def file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    return quality.file_summary(lines, tag_records(lines))


# ------------------------------------------------------------------ reports


def plays_by_inning_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_inning_side(tables.game_events(_staged(spark, data_dir)))


def plays_with_game_info(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "game_events", "game_info")
    return reports.plays_with_game_info(t.game_events, t.game_info)


def plays_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "game_events", "game_info")
    return reports.plays_per_season(t.game_events, t.game_info)


def games_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.games_per_day(_tables(spark, data_dir, "game_info").game_info)


def attendance_by_team_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attendance_by_team_season(_tables(spark, data_dir, "game_info").game_info)


def attendance_rank_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.attendance_rank_by_season(reports.attendance_by_team_season(_tables(spark, data_dir, "game_info").game_info))


def player_game_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.player_game_appearances(tables.game_rosters(_staged(spark, data_dir)))


def starting_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.starting_lineups(tables.game_rosters(_staged(spark, data_dir)))


def substitutions_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.substitutions_per_game(tables.game_rosters(_staged(spark, data_dir)))


def count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_distribution(tables.game_events(_staged(spark, data_dir)))


def games_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.games_by_site(_tables(spark, data_dir, "game_info").game_info)


def night_day_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.night_day_split(_tables(spark, data_dir, "game_info").game_info)


def player_teams_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "game_info", "game_rosters")
    return reports.player_teams_per_season(t.game_rosters, t.game_info)


def first_last_game_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "game_info", "game_rosters")
    return reports.first_last_game_per_player(t.game_rosters, t.game_info)


def lineup_at_each_play(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "game_events", "game_rosters")
    return reports.lineup_at_each_play(t.game_events, t.game_rosters)


def pitcher_at_each_play(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "game_events", "game_rosters")
    return reports.pitcher_at_each_play(t.game_events, t.game_rosters)


def game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "game_events", "game_info", "game_rosters", "umpire_change_events", "comments")
    return reports.game_summary(t.game_info, t.game_events, t.game_rosters, t.comments, t.umpire_change_events)


def game_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "game_events", "game_rosters", "umpire_change_events", "comments", "adjustments")
    return reports.game_timeline(t.game_events, t.game_rosters, t.comments, t.umpire_change_events, t.adjustments)


def game_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.game_duration_quantiles(_tables(spark, data_dir, "game_info").game_info)


def distinct_players_per_season_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "game_info", "game_rosters")
    return reports.distinct_players_per_season_approx(t.game_rosters, t.game_info)


def umpire_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "game_info", "umpire_change_events")
    return reports.umpire_assignments(t.game_info, t.umpire_change_events)


def umpire_changes_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.umpire_changes_by_position(tables.umpire_change_events(_staged_for(spark, data_dir, "umpire_change_events")))


def earned_runs_by_pitcher_season(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "game_info", "game_data")
    return reports.earned_runs_by_pitcher_season(t.game_data, t.game_info)


def top_batters_by_plate_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "game_events", "game_info")
    return reports.top_batters_by_plate_appearances(t.game_events, t.game_info)


def batter_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.batter_play_counts(tables.game_events(_staged(spark, data_dir)))


def comments_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.comments_search(tables.comments(_staged(spark, data_dir)), SEARCH_WORD)


def adjustments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.adjustments_summary(tables.adjustments(_staged(spark, data_dir)))


def adjustment_map_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.adjustment_map_flat(tables.adjustments(_staged(spark, data_dir)))


def info_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.info_null_profile(tables.game_info(settings.checkpoint(_staged(spark, data_dir, ("info",)))))


def doubleheaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.doubleheaders(_tables(spark, data_dir, "game_info").game_info)


def pitch_data_coverage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "game_events", "game_info")
    return reports.pitch_data_coverage_by_season(t.game_events, t.game_info)


def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.player_name_variants(tables.game_rosters(_staged(spark, data_dir)))


def same_player_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of player ids that may be one person, by their names."""
    return players.same_player_candidates(settings.checkpoint(tables.game_rosters(_staged(spark, data_dir, ("start", "sub")))))


def player_counts_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many players each season, team and position had, with every subtotal, from stored summaries."""
    t = _tables(spark, data_dir, "game_info", "game_rosters")
    location = f"{_run_root(spark)}/player_summaries"
    players.write_player_summaries(t.game_rosters, t.game_info, location)
    return players.player_counts(spark, location)


def ranked_comment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments on rain, delays and tarps, the most telling first."""
    staged = settings.checkpoint(_staged(spark, data_dir, ("com",)))
    comments = tables.comments(staged, keep=("source_file", "line_no")).drop("record_id")
    return search.ranked_comments(comments, RANKED_SEARCH)


# ------------------------------------------------------------------ reference SQL (DuckDB dialect)
# Reference queries for the general-operator jobs above, over views named after the tables.

LAST_SIGNUP_SQL = """
SELECT event_id, user_id, event_type,
       CASE WHEN event_id IS NOT NULL THEN
         max(CASE WHEN event_type = 'signup' THEN event_id END)
           OVER (PARTITION BY user_id ORDER BY event_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       END AS last_signup_id
FROM events
"""

EVENT_VALUE_PIVOT_SQL = "SELECT user_id, " + ", ".join(
    f"min(struct_pack(n := event_id IS NULL, o := event_id, v := value)) "
    f"FILTER (WHERE event_type = '{k}' AND value IS NOT NULL).v AS \"{k}\""
    for k in EVENT_PIVOT_KEYS
) + " FROM events GROUP BY user_id"

PART_NAME_PIECES_SQL = """
SELECT p_partkey, p_name, string_split(p_name, ' ')[1] AS piece0, string_split(p_name, ' ')[2] AS piece1,
       string_split(p_name, ' ')[3] AS piece2
FROM part
"""

PART_RENAMED_AND_CAST_SQL = """
SELECT p_partkey, p_name, p_brand AS p_type, p_type AS p_brand, TRY_CAST(p_size AS SMALLINT) AS p_size,
       TRY_CAST(trunc(p_retailprice) AS INTEGER) AS p_retailprice
FROM part
"""
