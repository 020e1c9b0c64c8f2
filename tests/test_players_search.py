"""Similar names, player counts and ranked comments against direct computation. All names and comments are made up."""

import math
import random
import re
from itertools import combinations, product

import pytest

from scorebook.plans import players, search


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_all_pairs_of_similar_texts(spark):
    rng = random.Random(2)
    texts = {"".join(rng.choices("abñ ", k=rng.randrange(1, 9))) for _ in range(150)} | {"a", "b", "ab", "Öa", "😀b", "b😀"}
    table = spark.createDataFrame([(text,) for text in texts], "t string")
    for limit in (1, 2):
        found = sorted((*sorted((row.a, row.b)), row.edits) for row in players.similar_texts(table, "t", limit).collect())
        assert found == sorted((*sorted(pair), edits(*pair)) for pair in combinations(texts, 2) if edits(*pair) <= limit)


def test_same_player_candidates(spark):
    rows = [
        ("p1", "Ann Ash", "G1"), ("p1", "ANN ASH ", "G2"), ("p1", None, "G3"), ("p2", " ann ash", "G1"), ("p2", "x", "G2"),
        ("p3", "Än Ash", "G3"), ("p4", "Bob Birch", None), ("p5", "", "G1"), ("p6", " ", "G1"), (None, "Ann Ash", "G1"),
    ]
    rosters = spark.createDataFrame(rows, "player_id string, player_name string, game_id string")
    found = sorted(map(tuple, players.same_player_candidates(rosters).collect()))
    assert found == [("p1", "p2", 0, 2), ("p1", "p3", 2, 1), ("p2", "p3", 2, 0)]


def test_player_counts_at_every_level(spark, scratch_dir):
    rng = random.Random(3)
    games = [(f"G{n}", f"{1990 + n % 2}-05-01" if n else None, f"T{n % 3}", "V" if n % 5 else None) for n in range(30)]
    info = spark.createDataFrame(games, "game_id string, date string, hometeam string, visteam string")
    rows = [(f"G{rng.randrange(31)}", rng.choice([f"p{rng.randrange(900)}", None]), rng.choice([True, False, None]), rng.choice([1, 2, None])) for _ in range(9000)]
    rosters = spark.createDataFrame(rows, "game_id string, player_id string, is_home_team boolean, fielding_position short")
    players.write_player_summaries(rosters, info.withColumn("date", info.date.cast("date")), f"{scratch_dir}/s")
    facts, exact = {game[0]: game for game in games}, {}
    for game, player, home, position in rows:
        _, date, *teams = facts.get(game, (None,) * 4)
        team = None if home is None else teams[not home]
        if None in (date, team, player, position):
            continue
        for shown in product((True, False), repeat=3):
            level = tuple(v if show else None for v, show in zip((int(date[:4]), team, position), shown))
            exact.setdefault(level, []).append(player)
    found = {tuple(row)[:3]: row for row in players.player_counts(spark, f"{scratch_dir}/s").collect()}
    assert found.keys() == exact.keys()
    for level, listed in exact.items():
        assert found[level].roster_rows == len(listed)
        assert found[level].players == pytest.approx(len(set(listed)), rel=0.03)


def test_ranked_comments(spark):
    texts = ["Rain delay, rain!", "rainy day", "RAIN", "tarp on; delay of 2 hours", "", "nothing here at all", "Délai d'été", "rain", "rain"]
    rows = [("a", n, text, "x") for n, text in enumerate(texts)]
    comments = spark.createDataFrame(rows, "source_file string, line_no long, comment string, game_id string")
    held = [re.findall(r"\w+", text.lower()) for text in texts]
    mean = sum(map(len, held)) / len(held)

    def score(words):
        total = 0
        for word in ("rain", "delay", "tarp"):
            n, times = sum(word in other for other in held), words.count(word)
            total += math.log(1 + (len(held) - n + 0.5) / (n + 0.5)) * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * len(words) / mean))
        return total

    expected = sorted(((-score(words), n) for n, words in enumerate(held) if score(words)))
    found = search.ranked_comments(comments, "tarp RAIN delay rain").collect()
    assert [row.line_no for row in found] == [n for _, n in expected]
    assert [row.score for row in found] == pytest.approx([-score for score, _ in expected])
    assert search.ranked_comments(comments, "?!").count() == search.ranked_comments(comments.limit(0), "rain").count() == 0
