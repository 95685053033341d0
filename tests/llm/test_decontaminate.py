"""Greedy string tiling against a plain version, and reordered passages."""

import random

from starloom.llm import decontaminate


def plain_coverage(item, doc, run=decontaminate.RUN):
    """Words marked by always taking the longest common passage, found by trying all."""
    used_item, used = [False] * len(item), [False] * len(doc)
    total = 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while (i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]
                       and not used_item[i + n] and not used[j + n]):
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < run:
            return total
        used_item[i:i + n] = used[j:j + n] = [True] * n
        total += n


def test_tiles_are_common_and_close_to_the_plain_version():
    rnd = random.Random(1)
    same = 0
    for _ in range(400):
        item = rnd.choices(range(rnd.choice((4, 50))), k=rnd.randrange(5, 40))
        cuts = sorted(rnd.sample(range(len(item) + 1), 2))
        doc = item[cuts[1]:] + [99] + item[cuts[0]:cuts[1]] + rnd.choices(range(50), k=5) + item[:cuts[0]]
        tiles = decontaminate.greedy_tiles(item, [doc])
        marked = [i for at, size in tiles for i in range(at, at + size)]
        assert len(marked) == len(set(marked)) and all(size >= decontaminate.RUN for _, size in tiles)
        assert all(any(doc[j:j + n] == item[i:i + n] for j in range(len(doc))) for i, n in tiles)
        same += len(marked) == plain_coverage(item, doc)
    assert same >= 380  # equal but for the order in which matches of one round are taken


def test_finds_whole_and_reordered_items_only(spark):
    rnd = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    items = [rnd.choices(words, k=40) for _ in range(6)]
    fill = [rnd.choices(words, k=200) for _ in range(6)]
    docs = [
        (1, " ".join(fill[0] + items[0] + fill[1])),
        (2, " ".join(items[1][20:] + fill[2] + items[1][:20]).upper()),
        (3, " ".join(fill[3] + items[2][:20])), (4, " ".join(fill[4])), (5, None), (6, ""),
        (1, " ".join(fill[0] + items[0] + fill[1])), (None, ", ".join(items[3])),
    ]
    bench = [(i, " ".join(item)) for i, item in enumerate(items)] + [(77, None), (78, ""), (79, "w1 w2"), (0, " ".join(items[0]))]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(*b, 0) for b in bench], "item_id long, text string, doc_id int")
    got = sorted(((r.doc_id or 0), r.item_id, r.coverage) for r in decontaminate.contamination_report(df, benchmark).collect())
    assert got == [(0, 3, 1.0), (1, 0, 1.0), (1, 0, 1.0), (2, 1, 1.0)]
    kept = decontaminate.drop_contaminated(df, benchmark)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert decontaminate.contamination_report(df, benchmark.limit(0)).count() == 0
    assert decontaminate.contamination_report(df.limit(0), benchmark).count() == 0


def test_phrases_of_all_items_pair_nothing_by_themselves(spark):
    """Items with a long opening in common are found by what is their own, at the least coverage too."""
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    opening = "answer the question below in one word and say why it is so".split()
    items = [(i, opening[:9] + rnd.choices(words, k=41)) for i in range(60)]
    docs = [(i, " ".join(opening + rnd.choices(words, k=30))) for i in range(100, 160)]
    for i, item in items:
        # exactly four fifths are left, in the shortest passages that count
        parts = [item[at:at + 5] for at in range(0, 50, 5)]
        rnd.shuffle(parts)
        docs.append((i, " x ".join(" ".join(part) for part in parts[:8])))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items], "item_id long, text string")
    found = decontaminate.contamination_report(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(60)]
    table = spark.createDataFrame([(i, [hash(w) for w in item]) for i, item in items], "item_id long, item array<long>")
    runs = [(i, hash(tuple(item[at:at + 5])), 1) for i, item in items for at in range(46)]
    rare = decontaminate.rare_seeds(table, spark.createDataFrame(runs, "item_id long, seed long, places long"), 0.8)
    assert rare.groupBy("seed").count().filter("count > 1").isEmpty()
    assert {r["count"] for r in rare.groupBy("item_id").count().collect()} == {46 - 7}
