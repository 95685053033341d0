"""Fuzzy line deduplication and connected groups, against brute force."""

import random

import pytest

from starloom.llm import line_dedup
from starloom.llm.links import connected_groups


def test_connected_groups_equal_union_find(spark):
    rnd = random.Random(3)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(500, 500 + i) for i in range(1, 80)]  # a chain and a star
    pairs += [(rnd.randrange(1000, 1300), rnd.randrange(1000, 1300)) for _ in range(160)] + [(7, 7), (500, 501)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    got = {r.id: r.group for r in connected_groups(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {x: root(x) for x in parent}


def test_near_lines_keep_one(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    line = rnd.choices(words, k=80)
    changed = " ".join([*line[:40], "other", *line[41:]])
    line = " ".join(line)
    unlike = " ".join(rnd.choices(words, k=80))
    docs = [
        (5, f"{line}\nshort one\n{unlike}", "a"), (3, f"Intro stays here, of course.\n{line.upper()}!\n\nend", "b"),
        (9, changed, "c"), (9, changed, "c"), (11, None, "d"), (12, "", "e"), (13, "short one\nshort one", None),
        (None, "only once said in here", "f"),
    ]
    df = spark.createDataFrame(docs, "doc_id long, text string, lines string")
    got = line_dedup.drop_repeated_lines(df, count="dropped")
    assert got.columns == ["doc_id", "text", "lines", "dropped"]
    rows = {(r.doc_id, r.text, r.lines, r.dropped) for r in got.collect()}
    assert rows == {
        (5, f"short one\n{unlike}", "a", 1), (3, docs[1][1], "b", 0), (9, "", "c", 1),
        (11, None, "d", 0), (12, "", "e", 0), (13, "", None, 2),
        (None, "only once said in here", "f", 0),
    }
    assert got.count() == len(docs)
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0


@pytest.mark.parametrize("length", [5, 8, 10, 15, 20, 30, 50, 120])
def test_recall_by_line_length(spark, length):
    """Lines with one changed word, and with as many as may change, are found at every length."""
    rnd = random.Random(length)
    words = ["".join(rnd.choices("abcdefghijklmnop", k=rnd.randrange(2, 12))) for _ in range(5000)]
    lines = []
    for _ in range(150):
        line = rnd.choices(words, k=length)
        for changes in (1, length // 5):
            copy = list(line)
            for at in rnd.sample(range(length), changes):
                copy[at] = rnd.choice(words)
            lines.append((" ".join(line), " ".join(copy)))
            line = rnd.choices(words, k=length)
    docs = [(2 * i + k, text) for i, pair in enumerate(lines) for k, text in enumerate(pair)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), count="n").filter("n > 0")
    found = {r.doc_id for r in got.collect()}
    assert all(i % 2 for i in found)
    single, most = (sum(2 * i + 1 in found for i in range(k, 300, 2)) / 150 for k in (0, 1))
    assert single >= 0.99 and most >= 0.95, (single, most)


def test_short_and_unspaced_lines(spark):
    chinese = "委员会星期二开会讨论新的图书馆多数成员赞成这个计划"
    tabs = "one\ttwo\tthree\tfour\tfive\tsix"
    docs = [(1, f"Yes\n{chinese}\n{tabs}\n...\n"), (2, f"yes!\n{chinese.replace('二', '三')}\n{tabs.replace('two', '2')}\n...\n!!!\n\nno")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: docs[0][1], 2: "!!!\n\nno"}


def test_links_behind_common_words(spark):
    """Near copies are found among many unlike lines that have their longest words in common."""
    rnd = random.Random(8)
    common = [c * 14 for c in "abcdefghi"]
    words = ["".join(rnd.choices("abcdefghijklmnop", k=6)) for _ in range(5000)]
    docs = []
    for i in range(300):
        line = common + rnd.choices(words, k=16)
        docs += [(2 * i, " ".join(line)), (2 * i + 1, " ".join([*line[:12], "other", *line[13:]]))]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), count="n").filter("n > 0")
    found = {r.doc_id for r in got.collect()}
    assert all(i % 2 for i in found) and len(found) >= 297


def test_similar_lines_with_other_longest_words(spark):
    common = [f"w{i:02}" for i in range(52)]
    longest = [c * (20 - i) for i, c in enumerate("abcdefgh")]
    line, changed = [*common, *longest], [*common, *longest[:2], *"uvwxyz"]  # 6 of 60 words differ, all among the longest
    df = spark.createDataFrame([(1, " ".join(line)), (2, " ".join(changed))], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(df).collect()}
    assert got == {1: " ".join(line), 2: ""}


def test_chains_of_lines_in_a_large_group(spark):
    """A line goes if a chain of similar lines leads to an earlier one, however many unlike lines have the same longest words."""
    rnd = random.Random(10)
    common = [c * 14 for c in "abcdefghi"]
    words = ["".join(rnd.choices("abcdefghijklmnop", k=6)) for _ in range(5000)]
    lines = []
    for _ in range(40):
        line = common + rnd.sample(words, 16)
        for step in range(4):
            line = [*line[:9 + 4 * step], *rnd.sample(words, 4), *line[13 + 4 * step:]]
            lines.append((" ".join(line), step))
    rnd.shuffle(lines)
    docs = [(i, line) for i, (line, _) in enumerate(lines)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), count="n").filter("n = 0")
    assert got.count() == 40
