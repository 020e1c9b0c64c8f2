"""Strengths, streaks and chances of small seasons, worked by hand or solved exactly. All games are made up."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorebook.plans import replay, seasons, tables
from scorebook.plans.staging import stage_records
from tests.conftest import lines_df

INFO = ("hometeam", "visteam", "number")


def game(name, date, home, visitor, score, number=""):
    """A game that ends home:visitor, by home runs."""
    facts = {"date": date, "hometeam": home, "visteam": visitor, "number": number}
    runs = [f"play,{inning},{side},p,00,,HR" for side, count in ((0, score[1]), (1, score[0])) for inning in range(1, count + 1)]
    return [f"id,{name}", *[f"info,{key},{value}" for key, value in facts.items() if value], "play,1,0,p,00,,NP", *runs]


def results(spark, games):
    staged = stage_records(lines_df(spark, {"a.EVN": [line for g in games for line in g]}), lenient=True).cache()
    return replay.replay(replay.plays_by_game(staged)), tables.game_info(staged, INFO)


def test_streaks(spark):
    games = [
        game("G1", "1999/04/05", "A", "B", (1, 0)),
        game("G2", "1999/04/06", "A", "B", (1, 1)),  # a tie ends nothing
        game("G4", "1999/04/07", "A", "B", (0, 1), "2"),
        game("G5", "1999/04/07", "B", "A", (0, 1), "1"),  # the first of the day, though its id is later
        game("G6", "1999/04/08", "A", "B", (1, 0)),
        game("G7", "1999/04/09", "A", "B", (2, 0)),  # as long as the first streak
        game("G8", "2000/04/01", "A", "C", (1, 0)),  # another season
        game("G9", "2000/04/02", "C", "C", (1, 0)),
        game("GX", "", "C", "A", (1, 0)),
    ]
    found = {tuple(row)[:2]: tuple(row)[2:] for row in seasons.winning_streaks(*results(spark, games)).collect()}
    day = lambda month, number, year=1999: datetime.date(year, month, number)
    assert found == {
        (1999, "A"): (2, day(4, 5), day(4, 7)), (1999, "B"): (1, day(4, 7), day(4, 7)),
        (2000, "A"): (1, day(4, 1, 2000), day(4, 1, 2000)), (2000, "C"): (0, None, None),
    }


def test_strengths_meet_their_equations(spark):
    games = [game(f"G{n}", "1999/04/05", "A", "B", score) for n, score in enumerate([(1, 0), (1, 0), (0, 1), (1, 1)])]
    games += [game("H1", "1999/04/05", "B", "C", (3, 0)), game("I1", "1999/04/05", "X", "Y", (1, 0))]
    games += [game("J1", "2001/04/05", "A", "B", (0, 1))]
    found = {tuple(row)[:2]: row for row in seasons.team_strength(*results(spark, games)).collect()}
    strength = {key: row.strength for key, row in found.items()}
    a, b, c = (strength[1999, team] for team in "ABC")
    assert a / (a + b) * 4 + 2 * a / (a + 1) == pytest.approx(3.5)
    assert b / (a + b) * 4 + b / (b + c) + 2 * b / (b + 1) == pytest.approx(3.5)
    assert strength[1999, "X"] == pytest.approx(1 / strength[1999, "Y"]) and strength[1999, "X"] > 1
    assert found[1999, "B"].games == 5 and strength[2001, "B"] > 1 > strength[2001, "A"]


def test_unbeaten_teams_stay_finite():
    played = np.array([[0, 1000, 0], [1000, 0, 1], [0, 1, 0]])
    strength = seasons.fitted_strengths(played, np.array([1000, 1, 0]))
    expected = (played * strength[:, None] / (strength[:, None] + strength)).sum(axis=1) + 2 * strength / (strength + 1)
    assert expected == pytest.approx([1001, 2, 1])


def test_chances_by_hand(spark):
    games = [
        game("G1", "1999/04/05", "A", "B", (0, 1)),
        game("G2", "1999/04/05", "A", "B", (1, 0)),
        game("G3", "", "", "", (1, 1)),
        [*game("G4", "", "", "", (0, 1)), "play,1,0,p,00,,K", "play,1,0,p,00,,??"],
    ]
    rows = seasons.win_probability(results(spark, games)[0]).collect()
    found = {(row.is_home_team, row.outs, row.home_lead): (row.plays, row.home_win_probability) for row in rows}
    # one visitor's home run: twice it ends the game, once a tie follows, and once another play
    assert found == {
        (False, 0, 0): (3, pytest.approx(0.5 / 3)), (False, 0, -1): (1, 0.0),
        (True, 0, -1): (1, 0.5), (True, 0, 0): (1, 1.0),
    }


def test_chances_of_situations_that_come_back():
    """From 5, half of the plays lead back to 5, a quarter each to 7 and to a win; from 7, all lose."""
    moves = np.array([[5, 5, np.nan, 2], [5, 7, np.nan, 1], [5, 0, 1, 1], [7, 0, 0, 3]])
    keys, chances = seasons.solved_chances(moves[:, 0].astype(int), moves[:, 1].astype(int), moves[:, 2], moves[:, 3].astype(int))
    assert keys.tolist() == [5, 7] and chances[0] == pytest.approx(0.5) and chances[1] == 0
    nothing = np.array([], dtype=int)
    assert len(seasons.solved_chances(nothing, nothing, nothing.astype(float), nothing)[0]) == 0
