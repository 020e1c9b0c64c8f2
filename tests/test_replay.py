"""Games replayed by hand. The plays are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from scorebook.plans import replay, tables
from scorebook.plans.staging import stage_records
from tests.conftest import lines_df


def game(game_id, date, home, visitor, *plays):
    """Lines of a game; each play is (inning, side, player, description)."""
    facts = [("date", date), ("hometeam", home), ("visteam", visitor)]
    return [
        f"id,{game_id}",
        *[f"info,{key},{value}" for key, value in facts if value],
        *[f"play,{inning},{side},{player},00,,{text}" for inning, side, player, text in plays],
    ]


FIRST = game(
    "G1", "1999/04/05", "HOM", "VIS",
    (1, 0, "a", "S7"),
    (1, 0, "b", "W"),  # pushes a to second
    (1, 0, "c", "D8.1-3"),  # b to third, a stays ahead and scores
    (1, 0, "", "K"),
    (1, 0, "d", "NP"),
    ("", 0, "e", "HR"),  # no inning: skipped
    (1, 0, "e", "S8.3-H;2XH"),
    (1, 1, "x", "HR"),
    (1, 1, "y", "??"),
    (1, 1, "", "S7"),
    (1, 1, "z", "9/SF.3-H"),  # nobody on third
    (2, 0, "a", "31"),
    (2, 0, "b", "63"),
)
STATES = [  # outs, runners on first, second and third, visitor's and home score
    (0, "a", None, None, 0, 0),
    (0, "b", "a", None, 0, 0),
    (0, None, "c", "b", 1, 0),
    (1, None, "c", "b", 1, 0),
    (1, None, "c", "b", 1, 0),
    (1, None, "c", "b", 1, 0),
    (2, "e", None, None, 2, 0),
    (0, None, None, None, 2, 1),
    (0, None, None, None, 2, 1),
    (0, "", None, None, 2, 1),
    (1, "", None, None, 2, 1),
    (1, None, None, None, 2, 1),
    (2, None, None, None, 2, 1),
]


@pytest.fixture(scope="module")
def staged(spark):
    files = {
        "a.EVN": ["play,1,0,q,00,,HR", *FIRST, "id,", "play,1,0,q,00,,HR"],  # plays without a game around it
        "b.EVN": [
            *FIRST,
            *game("G2", "1999/04/06", "VIS", "HOM", (1, 0, "a", "HR"), (1, 1, "b", "HR")),
            *game("G3", None, "HOM", "VIS", (1, 0, "a", "HR")),
        ],
    }
    return stage_records(lines_df(spark, files), lenient=True).cache()


def test_states_of_both_copies(staged):
    rows = replay.game_states(replay.replay(replay.plays_by_game(staged))).orderBy("source_file", "line_no").collect()
    found = {}
    for row in rows:
        found.setdefault((row.source_file, row.game_id, row.game_copy), []).append(tuple(row)[6:])
    assert found.pop(("a.EVN", "G1", 1)) == STATES
    assert found.pop(("b.EVN", "G1", 2)) == STATES
    assert found == {
        ("b.EVN", "G2", 1): [(0, None, None, None, 1, 0), (0, None, None, None, 1, 1)],
        ("b.EVN", "G3", 1): [(0, None, None, None, 1, 0)],
    }


def test_a_long_half_inning_and_plays_without_one(spark):
    plays = [(1, 0, "a", "HR")] * 700 + [("", 0, "a", "HR")] * 5
    staged = stage_records(lines_df(spark, {"a.EVN": game("G1", None, "H", "V", *plays[::-1])}), lenient=True)
    rows = replay.replay(replay.plays_by_game(staged)).orderBy("line_no").collect()
    assert [row.visitor_score for row in rows] == [0] * 5 + list(range(1, 701))
    assert [row.half_inning for row in rows] == [None] * 5 + [1] * 700


@pytest.mark.parametrize(
    "bases, start, to, after, runs",
    [
        ({0: "b", 1: "r"}, 0, 1, {1: "b", 2: "r"}, 0),
        ({0: "b", 2: "r"}, 0, 1, {1: "b", 2: "r"}, 0),
        ({0: "b", 1: "r", 2: "s", 3: "t"}, 0, 1, {1: "b", 2: "r", 3: "s"}, 1),
        ({0: "b", 1: "r", 3: "t"}, 0, 2, {2: "b", 3: "r"}, 1),
        ({0: "b", 1: "r", 2: "s"}, 1, 4, {0: "b"}, 2),
    ],
)
def test_runners_ahead_stay_ahead(bases, start, to, after, runs):
    assert (replay.advance(bases, start, to), bases) == (runs, after)


def test_standings_count_a_repeated_game_once(staged):
    replayed = replay.replay(replay.plays_by_game(staged))
    rows = replay.season_standings(replayed, tables.game_info(staged)).orderBy("season_rank").collect()
    assert [tuple(row) for row in rows] == [(1999, "VIS", 2, 1, 0, 1, 3, 2, 1), (1999, "HOM", 2, 0, 1, 1, 2, 3, 2)]


def test_batting_lines(staged):
    lines = replay.season_batting(replay.plays_by_game(staged), tables.game_info(staged))
    found = {row.player_id: tuple(row)[1:] for row in lines.collect()}
    assert found["a"] == (1999, 2, 3, 3, 2, 0, 0, 1, 0, 0, 2 / 3, 5 / 3)
    assert found["b"] == (1999, 2, 3, 2, 1, 0, 0, 1, 1, 0, 0.5, 2.0)
    assert found["z"] == (1999, 1, 1, 0, 0, 0, 0, 0, 0, 0, None, None)  # a sacrifice is no at-bat
    assert set(found) == {"a", "b", "c", "e", "x", "z"}


def test_run_expectancy(staged):
    replayed = replay.replay(replay.plays_by_game(staged.where(F.col("source_file") == "a.EVN")))
    found = {tuple(row)[:4]: tuple(row)[4:] for row in replay.run_expectancy(replayed).collect()}
    assert found == {
        (0, False, False, False): (4, 3 / 4),  # a (2 runs), x (1), the unknown batter (0), a again (0)
        (0, True, False, False): (2, 1.0),  # b (2), z (0)
        (0, True, True, False): (1, 2.0),
        (0, False, True, True): (1, 1.0),
        (1, False, True, True): (1, 1.0),
        (1, False, False, False): (1, 0.0),
    }
