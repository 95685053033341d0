"""Periodic runs against a search over all periods, on made-up texts."""

from __future__ import annotations

import hashlib
import random

from starloom.llm.periodic_runs import collapse_runs, runs_report


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period): compares the words at every distance."""
    spans: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                end = i + period
                if end - start >= max(24, 3 * period):
                    spans.setdefault((start, end), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in spans.items())


def plain_collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    return " ".join(word for i, word in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def looping_texts(count: int) -> list[str]:
    chance = random.Random(7)
    texts = []
    for _ in range(count):
        words: list[str] = []
        for _ in range(chance.randint(1, 5)):
            kinds = chance.choice([2, 2, 3, 50])
            cycle = [str(chance.randrange(kinds)) for _ in range(chance.choice([1, 2, 5, 7, 8, 9, 16, 17, 31, 33, 70, 130]))]
            length = int(len(cycle) * chance.choice([0.5, 2, 2.9, 3, 3.1, 5, 9])) + chance.randint(0, 3)
            words += (cycle * 10)[:length]
        texts.append(chance.choice([" ", "\n", " \t"]).join(words))
    return texts


def test_equals_search_over_all_periods(spark):
    texts = looping_texts(400)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert sum(len(r["runs"]) for r in found.values()) > 300
    for i, text in enumerate(texts):
        expected = plain_runs(text.split())
        assert sorted(map(tuple, found[i]["runs"])) == expected, text
        assert found[i]["collapsed"] == plain_collapsed(text.split(), expected)


def test_report_and_odd_rows(spark):
    loop = "no way out " * 8
    tie = "a " * 24 + "x " + "b " * 24
    rows = [(1, loop), (2, None), (3, ""), (4, " one two  three\n"), (5, tie), (5, tie), (6, "a b " * 20_000), (None, loop)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS runs", "1 AS start", "2 AS doc")
    found = sorted(runs_report(docs).collect(), key=lambda r: r["doc_id"] or 0)

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert [tuple(r) for r in found] == [
        (None, 1, 0, 24, 3, 8000, digest("0,24,3\n"), digest("no way out")),
        (1, 1, 0, 24, 3, 8000, digest("0,24,3\n"), digest("no way out")),
        (2, 0, None, None, None, None, digest(""), digest("")),
        (3, 0, None, None, None, None, digest(""), digest("")),
        (4, 0, None, None, None, None, digest(""), digest("one two three")),
        (5, 2, 0, 24, 1, 24000, digest("0,24,1\n25,24,1\n"), digest("a x b")),
        (5, 2, 0, 24, 1, 24000, digest("0,24,1\n25,24,1\n"), digest("a x b")),
        (6, 1, 0, 40_000, 2, 20_000_000, digest("0,40000,2\n"), digest("a b")),
    ]
    assert runs_report(docs.limit(0)).collect() == []
