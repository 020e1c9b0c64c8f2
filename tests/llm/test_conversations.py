"""Conversation repair against a search of all edits. The turns are made up for the tests."""

import heapq
import random

import pytest

from scorebook.llm import conversations

FOLLOWS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}


def cheapest(rows):
    """The least cost and the first of its audits, for ``(role initial, must go, truncated)`` rows."""
    ways, done = [(0, "", 0, 0)], set()
    while ways:
        cost, audit, row, state = heapq.heappop(ways)
        if row == len(rows) and state in (0, 3):
            return cost, audit
        if (row, state) in done:
            continue
        done.add((row, state))
        steps = [("I", 5, row, new) for new in "ua"]
        if row < len(rows):
            initial, must_go, truncated = rows[row]
            heapq.heappush(ways, (cost + 2, audit + "D", row + 1, state))
            if not must_go:
                steps += [("K", 5 * truncated, row + 1, initial), *(("R", 1 + 5 * truncated, row + 1, new) for new in "ua")]
        for letter, price, following, new in steps:
            if state in FOLLOWS.get(new, {}):
                heapq.heappush(ways, (cost + price, audit + letter, following, FOLLOWS[new][state]))


def made_up(seed, size):
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "and then", "", None, " \t", "A?  "]
    return [(turn if turn % 9 else None, rng.choice(roles), rng.choice([*texts, f"{turn}.", f"{turn}?", f"{turn}"])) for turn in range(size)]


@pytest.mark.parametrize("chunk_turns", [4096, 3])
def test_repairs_match_a_search(spark, monkeypatch, chunk_turns):
    monkeypatch.setattr(conversations, "CHUNK_TURNS", chunk_turns)
    talks = {seed: made_up(seed, size) for seed, size in enumerate([1, 2, 3, 5, 8, 20, 60, 61, 62])}
    rows = [(seed, *row, "x") for seed, talk in talks.items() for row in talk]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, seen string").repartition(3)
    found = {row.conv_id: row for row in conversations.repairs(table).collect()}
    left = conversations.repaired_turns(table).orderBy("conv_id", "place").collect()
    for seed, talk in talks.items():
        talk = sorted(((t is not None, t or 0), r if r is not None else " ", x if x is not None else " ") for t, r, x in talk)
        classes, seen = [], set()
        for _, role, text in talk:
            must_go = not text.strip() or (role, text) in seen
            classes.append((role[:1], must_go, not must_go and text.strip()[-1] not in ".!?"))
            seen.add((role, text))
        row = found[seed]
        assert (row.cost, row.audit) == cheapest(classes)
        assert (row.blank + row.duplicate, row.truncated) == (sum(c[1] for c in classes), sum(c[2] for c in classes))
        turns = [(turn.edit, turn.role[0]) for turn in left if turn.conv_id == seed]
        assert "".join(edit for edit, _ in turns) == row.audit.replace("D", "")
        assert "".join(role for _, role in turns).lstrip("s").replace("ua", "") == ""


def test_costs_settle_where_the_guess_was_wrong():
    rng = random.Random(1)
    for _ in range(300):
        rows = rng.choices("uasoUASO-=", k=rng.randrange(12))
        guess, actual = conversations.END_COSTS, conversations.costs_before(rng.choices("uaU", k=3), (0, 9, 4, 1))[0]
        again = conversations.fix_up(rows, guess, conversations.costs_before(rows, guess)[0], actual)
        assert conversations.alike(again, conversations.costs_before(rows, actual)[0])


def test_empty_table(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repairs(rows).count() == conversations.repaired_turns(rows).count() == 0
