"""Order MinHash classes and the banded alignment, against brute force."""

import random

import numpy as np

from starloom.llm import near_dedup
from starloom.llm.links import connected_groups, maybe_listed, saved


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_band_equals_full_alignment():
    rnd = random.Random(2)
    for _ in range(6000):
        a = rnd.choices(range(rnd.choice((2, 5, 30))), k=rnd.randrange(0, 30))
        b = list(a) if rnd.random() < 0.7 else rnd.choices(range(5), k=rnd.randrange(0, 30))
        for _ in range(rnd.randrange(0, 6)):
            at = rnd.randrange(len(b) + 1)
            b[at:at + rnd.randrange(2)] = rnd.choices(range(5), k=rnd.randrange(2))
        allowed = rnd.randrange(0, 9)
        assert near_dedup.within_distance(a, b, allowed) == (edit_distance(a, b) <= allowed), (a, b, allowed)


def test_sketches_tell_order_and_repeats():
    words = [f"w{i}" for i in range(200)]
    text = " ".join(words)
    swapped = " ".join(words[100:] + words[:100])
    same = np.equal(near_dedup.sketches(text), near_dedup.sketches(swapped)).mean()
    assert same < 0.9
    assert not set(near_dedup.sketches("a " * 10)) & set(near_dedup.sketches("a " * 50))
    assert near_dedup.sketches(None) == near_dedup.sketches(" ")


def test_classes_equal_brute_force(spark):
    rnd = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        base = rnd.choices(vocabulary, k=rnd.choice((70, 150, 400)))
        texts.append(" ".join(base))
        for _ in range(rnd.randrange(0, 5)):
            copy = list(base)
            for _ in range(rnd.randrange(0, max(1, len(base) // 70) + 1)):
                copy[rnd.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += ["", None, "short one", "short one", "other one"]
    docs = [(100 + i, t, "x") for i, t in enumerate(texts)] + [(101, texts[1], "x"), (None, "no id here", "x")]
    split = [(t or "").split() for _, t, _ in docs]
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            longest = max(len(split[i]), len(split[j]))
            if group[i] != group[j] and edit_distance(split[i], split[j]) <= 0.2 * longest:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {}
    for (doc_id, _, _), g in zip(docs, group):
        ids.setdefault(g, []).append(doc_id)
    expected = sorted((d or 0, min(filter(None, ids[g]), default=0), len(ids[g])) for (d, _, _), g in zip(docs, group))
    df = spark.createDataFrame(docs, "doc_id long, text string, id string")
    got = sorted((r[0] or 0, r[1] or 0, r[2]) for r in near_dedup.near_duplicates(df).collect())
    assert got == expected
    kept = near_dedup.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == sorted({r[1] for r in expected})
    assert near_dedup.near_duplicates(df.limit(0)).count() == 0


def test_copies_behind_a_common_passage(spark):
    """Near copies are found among unlike texts that share most of their words, even if no group starts with one."""
    rnd = random.Random(6)
    vocabulary = [f"w{i}" for i in range(5000)]
    passage = rnd.choices(vocabulary, k=150)
    docs = []
    for i in range(600):
        text = [*passage, *rnd.choices(vocabulary, k=50)]
        copy = list(text)
        for at in rnd.sample(range(200), 8):
            copy[at] = rnd.choice(vocabulary)
        docs += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(copy))]
    classes = near_dedup.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert all(r.class_id // 2 == r.doc_id // 2 for r in classes)
    assert sum(r.n_documents == 2 for r in classes) >= 0.99 * len(classes)


def test_chains_in_a_large_group(spark):
    """Texts are connected through any other one of a large group, not only through its first."""
    rnd = random.Random(9)
    texts = []
    for _ in range(6):
        text = [f"w{rnd.randrange(5000)}" for _ in range(100)]
        for step in range(12):
            text = [*text[:8 * step], *[f"v{rnd.randrange(10**6)}" for _ in range(16)], *text[8 * step + 16:]][:100]
            texts.append(text)
    order = list(range(len(texts)))
    rnd.shuffle(order)
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and edit_distance(texts[order[i]], texts[order[j]]) <= 20:
                group = [group[j] if g == group[i] else g for g in group]
    df = spark.createDataFrame([(i, " ".join(texts[at])) for i, at in enumerate(order)], "id long, text string")
    links = near_dedup.text_links(df, df.selectExpr("0L AS group", "id"))
    found = {r.id: r.group for r in connected_groups(links).collect()}
    least = {g: min(i for i in range(len(texts)) if group[i] == g) for g in set(group)}
    assert max(map(group.count, group)) > 8
    assert [found.get(i, i) for i in range(len(texts))] == [least[g] for g in group]


def test_listed_keys_are_never_missed(spark):
    """All listed keys are told as such, and few others, so that few rows are moved to look for them."""
    listed = saved(spark.range(0, 40_000, 10))
    found = maybe_listed(spark.range(40_000).selectExpr("id AS key", "'x' AS text"), "key", listed)
    assert found.columns == ["key", "text", "maybe"]
    counts = {(r["listed"], r["maybe"]): r["count"] for r in found.groupBy((found["key"] % 10 == 0).alias("listed"), "maybe").count().collect()}
    assert counts[True, True] == 4_000 and (True, False) not in counts
    assert counts[False, True] < 0.15 * 36_000
    assert not maybe_listed(spark.range(5), "id", saved(spark.range(0))).filter("maybe").count()
