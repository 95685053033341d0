"""Conversation repair against all possible edits, on made-up turns."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from starloom.llm.conversation_repair import Turn, cheapest_edits, examined, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_cheapest(turns: list[Turn]) -> tuple[int, str]:
    """Tries all edits, with up to two turns put in at each place."""
    inserts = [("I" * n, 3 * n, "".join(roles)) for n in range(3) for roles in itertools.product("ua", repeat=n)]
    steps = [inserts]
    for turn in turns:
        left = 3 if turn.fault == "truncated" else 0
        edits = [("D", 4, "")]
        if turn.fault not in ("blank", "duplicate"):
            edits += [("K", left, turn.role or "?"), ("R", 3 + left, "u"), ("R", 3 + left, "a")]
        steps += [edits, inserts]
    found = []
    for way in itertools.product(*steps):
        if re.fullmatch("(s?(ua)+)?", "".join(part[2] for part in way)):
            found.append((sum(part[1] for part in way), "".join(part[0] for part in way)))
    return min(found)


def test_equals_search_over_all_edits():
    chance = random.Random(4)
    kinds = [Turn(role, fault) for role in ("s", "u", "a", "t", "") for fault in ("", "", "blank", "duplicate", "truncated")]
    for _ in range(60):
        turns = chance.choices(kinds, k=chance.randint(0, 3))
        assert cheapest_edits(turns) == plain_cheapest(turns), turns


def test_long_conversations_take_linear_work():
    chance = random.Random(5)
    turns = [Turn(chance.choice("uuas"), chance.choice(["", "", "truncated", "blank"])) for _ in range(20_000)]
    cost, audit = cheapest_edits(turns)
    assert cost > 0
    assert len(audit) - audit.count("I") == len(turns)


def test_faults_are_counted_once_and_in_order():
    rows = [("user", "Hi."), ("user", "Hi."), ("user", " \n"), ("user", "cut"), ("user", "cut"), ("user", "ends!  "), ("user", "\u2003")]
    assert [turn.fault for turn in examined(rows)] == ["", "duplicate", "blank", "truncated", "duplicate", "", "truncated"]


@pytest.mark.parametrize("rows, expected", [
    # sound as it is
    ([(0, "user", "Why?"), (1, "assistant", "So.")], (0, 0, 0, 0, 0, 0, "KK")),
    # an answer is missing in between: cheapest is to relabel, put in or keep, whatever comes first in ASCII order
    ([(0, "system", "Be kind."), (1, "user", "Why?")], (0, 0, 0, 0, 0, 3, "KKI")),
    ([(0, "user", "Why?"), (0, "user", "Why?"), (3, "assistant", "So.")], (2, 0, 1, 0, 1, 4, "KDK")),
    # null role and text, no number
    ([(None, None, None), (None, "user", None)], (0, 2, 0, 0, 1, 8, "DD")),
    ([(5, None, "Yes.")], (0, 0, 0, 0, 0, 4, "D")),
])
def test_hand_made_conversations(spark, rows, expected):
    found = repair_conversations(spark.createDataFrame([(1, *row) for row in rows], SCHEMA)).first()
    assert tuple(found)[1:8] == expected


def test_repaired_turns_and_odd_tables(spark):
    rows = spark.createDataFrame([(1, 1, "user", "And?"), (1, 0, "assistant", "Yes."), (1, 2, "assistant", "No."), (2, 0, "user", "")], SCHEMA)
    extra = rows.selectExpr("*", "1 AS cost", "2 AS rows")
    found = {r["conv_id"]: r for r in repair_conversations(extra, spark.createDataFrame([(3,), (3,), (1,), (2,)], "conv_id long")).collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [("user", ""), ("assistant", "Yes."), ("user", "And?"), ("assistant", "No.")]
    assert (found[1]["cost"], found[1]["audit"], found[2]["turns"], found[3]["turns"]) == (3, "IKKK", [], [])
    assert (found[3]["cost"], found[3]["audit"], found[3]["gaps"]) == (0, "", 0)
    assert repair_report(rows.limit(0)).collect() == []
