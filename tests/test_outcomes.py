"""Play notation decoded by hand."""

import pytest

from scorebook.plans.outcomes import play_outcomes

PLAYS = {
    "S7/L.1-3;2-H": ("S", "1", "3", "H", None),
    "K": ("K", "X", None, None, None),
    "K+WP.B-1": ("K", "1", None, None, None),
    "W+SB3": ("W", "1", None, "3", None),
    "SBH;SB2": ("SB", None, "2", None, "H"),
    "CS2(26)": ("CS", None, "X", None, None),
    "POCS3(2E5).2-3": ("POCS", None, None, "3", None),
    "PO1(E3).1-2": ("PO", None, "2", None, None),
    "PO2(14)": ("PO", None, None, "X", None),
    "64(1)3/GDP.3-H": ("OUT", "X", "X", None, "H"),
    "64(1)/FO": ("OUT", "1", "X", None, None),
    "8(B)84(2)/LDP": ("OUT", "X", None, "X", None),
    "6E3.1-2": ("OUT", "1", "2", None, None),
    "D8!/L#.1XH(862)?": ("D", "2", "X", None, None),
    "S9.1XH(9E2)": ("S", "1", "H", None, None),
    "HR/F7.1-H": ("HR", "H", "H", None, None),
    "NP": ("NP", None, None, None, None),
    "FLE5": ("FLE", None, None, None, None),
    "QQ7.1-2": (None, None, None, None, None),
    "S7.1~2": (None, None, None, None, None),
    "": (None, None, None, None, None),
    None: (None, None, None, None, None),
}


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [("f", n, "G", "p", play) for n, play in enumerate(PLAYS)]
    plays = spark.createDataFrame(rows, "source_file string, line_no long, game_id string, player_id string, play_description string")
    return {play: tuple(row)[4:] for play, row in zip(PLAYS, play_outcomes(plays).orderBy("line_no").collect())}


@pytest.mark.parametrize("play", PLAYS)
def test_play(decoded, play):
    assert decoded[play] == PLAYS[play]
