"""Repair of conversations: the cheapest edits that restore the order of turns.

Lost, emptied, repeated and mislabelled turns leave conversations in which two
users follow each other or an answer is missing.  A sound conversation is an
optional system turn, then user and assistant in turn, ending with the
assistant.  Turns may be kept, given another role, deleted, or put in without text.

The edits are found by a depth-first branch-and-bound search over one
conversation.  A branch is a prefix of the turns with the edits made so far;
what the rest must cost at least bounds it from below.  A branch is given up if
it can't beat the best complete repair, or if another prefix led to the same
place at less cost.  When no branch is left, the repair is proved to be cheapest.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import read_table

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

#: Costs of the edits, and of leaving a turn that breaks off.
RELABEL, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3

ROLES = {"u": "user", "a": "assistant"}
#: The role that must follow each; "" is the beginning.  A system turn may only come first.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")


class Turn(NamedTuple):
    """What the search knows of a turn: its role's first letter and its fault."""

    role: str
    fault: str


class Trail(NamedTuple):
    """Initials of the edits so far, as a chain that prefixes share."""

    before: Trail | None
    letter: str
    length: int


START = Trail(None, "", 0)


def spells_less(a: Trail, b: Trail) -> bool:
    """Whether the initials of ``a`` come before those of ``b`` in ASCII order."""
    less = a.length < b.length
    while a is not b:
        if a.length > b.length:
            a = a.before
        elif a.length < b.length:
            b = b.before
        else:
            if a.letter != b.letter:
                less = a.letter < b.letter
            a, b = a.before, b.before
    return less


def edits(turn: Turn, state: str) -> list[tuple[str, int, str]]:
    """(initial, cost, next state) of what can be done with a turn after ``state``."""
    found = [("D", DELETE, state)]
    if turn.fault in ("blank", "duplicate"):
        return found
    left = BROKEN_OFF if turn.fault == "truncated" else 0
    if turn.role == NEXT[state] or turn.role == "s" and state == "":
        found.append(("K", left, turn.role))
    found.append(("R", RELABEL + left, NEXT[state]))
    return found


def suffix_bounds(turns: list[Turn]) -> list[dict[str, int]]:
    """For each turn and state, the least that the turns from there on cost."""
    def with_inserts(plain: dict[str, float]) -> dict[str, int]:
        once = {state: min(plain[state], INSERT + plain[NEXT[state]]) for state in NEXT}
        return {state: int(min(once[state], INSERT + once[NEXT[state]])) for state in NEXT}

    bounds = [with_inserts({state: 0 if state in ENDS else float("inf") for state in NEXT})]
    for turn in reversed(turns):
        rest = bounds[-1]
        bounds.append(with_inserts({state: min(cost + rest[after] for _, cost, after in edits(turn, state)) for state in NEXT}))
    return bounds[::-1]


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and initials of the cheapest repair; of equally cheap ones the ASCII-least initials."""
    bounds = suffix_bounds(turns)
    best_cost: float = float("inf")
    best_trail: list[Trail] = []
    reached: dict[tuple[int, str], tuple[int, Trail]] = {}
    stack = [(0, START, 0, "")]
    while stack:
        cost, trail, at, state = stack.pop()
        least = cost + bounds[at][state]
        if least > best_cost or least == best_cost and not _leaves_below(trail, best_trail):
            continue
        known = reached.get((at, state))
        if known and (known[0] < cost or known[0] == cost and not spells_less(trail, known[1])):
            continue
        reached[at, state] = cost, trail
        if at == len(turns) and state in ENDS:
            best_cost, best_trail = cost, _chain(trail)
            continue
        branches = [("I", INSERT, at, NEXT[state])]
        if at < len(turns):
            branches += [(letter, price, at + 1, after) for letter, price, after in edits(turns[at], state)]
        # the most promising branch is taken first, so it goes on the stack last
        branches.sort(key=lambda b: (b[1] + bounds[b[2]][b[3]], b[0]), reverse=True)
        stack += [(cost + price, Trail(trail, letter, trail.length + 1), there, after) for letter, price, there, after in branches]
    return int(best_cost), "".join(part.letter for part in best_trail)


def _chain(trail: Trail | None) -> list[Trail]:
    """The trail's prefixes by length."""
    found = []
    while trail is not None:
        found.append(trail)
        trail = trail.before
    return found[::-1]


def _leaves_below(trail: Trail, best: list[Trail]) -> bool:
    """Whether ``trail`` can still spell less than the trail with the prefixes ``best``."""
    letter = ""
    while trail.length >= len(best) or best[trail.length] is not trail:
        letter, trail = trail.letter, trail.before
    return letter == "" or trail.length + 1 < len(best) and letter <= best[trail.length + 1].letter


def examined(rows: list[tuple[str, str]]) -> list[Turn]:
    """The first fault of each (role, text): blank, duplicate of an earlier one, truncated, or none."""
    seen: set[tuple[str, str]] = set()
    turns = []
    for role, text in rows:
        end = text.rstrip(WHITE_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in SENTENCE_ENDS else "truncated"
        seen.add((role, text))
        turns.append(Turn(role[:1], fault))
    return turns


def repaired(rows: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The rows after the edits whose initials ``audit`` gives."""
    left = iter(rows)
    state, out = "", []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter != "D":
            state = role[:1] if letter == "K" else NEXT[state]
            out.append((role if letter == "K" else ROLES[state], text))
    return out


REPAIR = """gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
    turns array<struct<role string, text string>>"""


def repair(rows: Column) -> Column:
    """Faults and cheapest repair of a conversation, given as a sorted array of (turn, role, text).

    ``gaps`` counts turn numbers that are missing between the first and the
    last one, ``illegal`` neighbours whose roles can't follow each other; the
    faults are counted by turn.  ``audit`` has the initial of each edit: Keep,
    Relabel, Delete or Insert.  ``turns`` is the repaired conversation.
    """
    def measure(found: list | None) -> tuple:
        spoken = [(" " if row["role"] is None else row["role"], " " if row["text"] is None else row["text"]) for row in found or ()]
        numbers = {row["turn"] for row in found or ()} - {None}
        turns = examined(spoken)
        cost, audit = cheapest_edits(turns)
        faults = [turn.fault for turn in turns]
        illegal = sum(a.role + b.role not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, repaired(spoken, audit))

    return F.udf(measure, REPAIR)(rows)


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conv_id: its faults, the edits and the repaired turns, as :func:`repair` gives them.

    ``rows`` has conv_id, turn, role and text; other columns are ignored.
    Turns go by number, those without one first; equal numbers by role and
    text.  A null role or text counts as one space, so it is relabelled or
    deleted.  ``conversations`` may list further conv_ids; one without rows
    has no faults and an empty repair.  One conversation is held in memory at a time.
    """
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"))
    if conversations is not None:
        gathered = conversations.select("conv_id").distinct().join(gathered, "conv_id", "left")
    return gathered.select("conv_id", repair(F.col("rows")).alias("r")).select("conv_id", "r.*")


def repair_report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """As :func:`repair_conversations`, with a digest of the repaired turns in place of them."""
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(rows, conversations).select("*", F.sha2(told, 256).alias("repaired_sha256")).drop("turns")


def repair_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Faults and repair of every stored conversation."""
    return repair_report(read_table(spark, root, "conversations"))
