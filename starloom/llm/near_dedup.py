"""Near-duplicate documents by Order MinHash and banded alignment.

A document's sketch takes, for each of several hash functions, the runs of
five words with the least hash values and keeps them in text order.  Runs that
recur carry their number of occurrence, so length and order count, and two
documents share a sketch more often the fewer edits part them.

Documents that share a sketch, or two neighbouring ones, form a group and are
compared by an alignment in a band round the diagonal: each with each in small
groups, and with the first one in larger groups.  Where many documents have a
passage in common, those unlike the first are grouped anew by runs that it
lacks, so near copies find each other however common their passages are.
Members of a group that no chain of copies connects by then are all held against each other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.links import changes_allowed, connected_groups, document_key, few_changes, maybe_listed, saved, similar_links
from starloom.llm.words import mixed, run_hashes, word_hashes
from starloom.sources.tables import read_table

RUN = 5
SIMILARITY = 0.8

#: Sketches per document, and runs in each.
SKETCHES = 12
ORDERED = 2
#: Keys by which a document that is unlike the first of a large group looks for others.
FURTHER_KEYS = 3
#: Numbers of 64 bits that mark the words of a text: coarse marks, which settle most pairs, and fine ones.
COARSE_MARKS = 8
FINE_MARKS = 32


def sketches(text: str | None) -> list[int]:
    """One number per hash function: its least runs, in text order.

    A text of fewer than five words is one run.
    """
    words = word_hashes((text or "").split())
    runs = run_hashes(words, min(RUN, max(1, len(words))))
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]][:len(runs)]
    if not new.all():
        places = np.arange(len(runs))
        occurrence = np.empty(len(runs), np.uint64)
        occurrence[order] = places - np.maximum.accumulate(np.where(new, places, 0))
        runs = mixed(runs + occurrence)
    out = []
    for i in range(SKETCHES):
        values = mixed(runs ^ np.uint64(0xA0761D6478BD642F * (i + 1) % 2**64))
        least = np.arange(len(runs)) if len(runs) <= ORDERED else np.argpartition(values, ORDERED)[:ORDERED]
        sketch = np.array([i], np.uint64)
        for run in runs[np.sort(least)]:
            sketch = mixed(sketch + run)
        out.append(int(sketch.view(np.int64)[0]))
    return out


def group_keys(text: str | None) -> list[int]:
    """The sketches of a text, and a key for each two neighbouring ones."""
    single = np.array(sketches(text), np.int64).view(np.uint64)
    return np.r_[single, mixed(single + mixed(np.roll(single, 1)))].view(np.int64).tolist()


def within_distance(a: list[int], b: list[int], allowed: int) -> bool:
    """Whether at most ``allowed`` words must be put in, taken out or changed to turn ``a`` into ``b``.

    Only cells at most ``allowed`` off the diagonal can matter.  Each column of
    that band is held as bits for steps up and down between neighbouring
    cells, and the next one follows by a few operations on whole columns.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > allowed:
        return False
    if not allowed:
        return a == b
    allowed = min(allowed, len(a))
    places: dict[int, list[int]] = {word: [] for word in b}
    for i, word in enumerate(a):
        if word in places:
            places[word].append(i)
    where = {word: _bits(found) for word, found in places.items()}
    width = 2 * allowed + 1
    full = (1 << width) - 1
    up, down = full ^ ((1 << allowed) - 1), 0
    distance, last_row = allowed, width - 2
    for j, word in enumerate(b):
        match = where[word]
        match = (match >> (j - allowed) if j >= allowed else match << (allowed - j)) & full
        diagonal = (((match & up) + up) ^ up | match | down) & full
        right_up = down | full ^ (diagonal | up)
        right_down = diagonal & up
        if j < len(a) - allowed:
            distance += not diagonal >> (width - 1)
        else:
            distance += (right_up >> last_row & 1) - (right_down >> last_row & 1)
            last_row -= 1
        up = right_down | full ^ (diagonal >> 1 | right_up)
        down = diagonal >> 1 & right_up
    return distance <= allowed


def _bits(places: list[int]) -> int:
    """An integer with the bits at ``places`` set, which are in ascending order."""
    if len(places) < 20:
        return sum(1 << i for i in places)
    marks = np.zeros(places[-1] + 1, np.uint8)
    marks[places] = 1
    return int.from_bytes(np.packbits(marks, bitorder="little").tobytes(), "little")


def similar_texts(a: bytes, b: bytes) -> bool:
    """Whether two texts, as packed 32-bit word hashes, are alike by edit similarity.

    Words that only one text has bound the distance from below, which settles
    most unlike pairs at once.
    """
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    longest = max(len(x), len(y))
    allowed = int((1 - SIMILARITY) * longest + 1e-9)
    values, place = np.unique(np.r_[x, y], return_inverse=True)
    size = len(values)
    common = np.minimum(np.bincount(place[:len(x)], minlength=size), np.bincount(place[len(x):], minlength=size)).sum()
    return bool(longest - common <= allowed) and within_distance(x.tolist(), y.tolist(), allowed)


def parting_runs(a: bytes, b: bytes) -> list[int] | None:
    """None for similar texts, else keys of runs that only ``b`` has.

    If nearly all of its runs are in ``a``, runs of all of ``b`` are keys as well.
    """
    if similar_texts(a, b):
        return None
    x, y = (np.frombuffer(words, np.uint32).astype(np.uint64) for words in (a, b))
    length = min(RUN, max(1, len(y)))
    runs = np.unique(run_hashes(y, length))
    own = np.setdiff1d(runs, run_hashes(x, length), assume_unique=True)
    salt = mixed(x.sum(keepdims=True, dtype=np.uint64))
    sets = [own, runs] if len(own) <= (1 - SIMILARITY) * len(runs) else [own]
    return np.unique(np.concatenate([np.sort(mixed(found ^ salt))[:FURTHER_KEYS] for found in sets])).view(np.int64).tolist()


def packed_words(text: Column) -> Column:
    return F.udf(lambda value: word_hashes((value or "").split()).astype(np.uint32).tobytes(), "binary")(text)


def word_marks(words: bytes, size: int) -> list[int]:
    """One bit for each remainder of the word hashes: whether an odd number of words has it."""
    counts = np.bincount(np.frombuffer(words, np.uint32) % (64 * size), minlength=64 * size)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64).tolist()


def may_match(a: Column, b: Column) -> Column:
    """Whether the marks of two texts leave open that they are similar."""
    flipped = F.aggregate(F.zip_with(a["fine"], b["fine"], lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, more: n + more)
    return few_changes(a, b, COARSE_MARKS, SIMILARITY) & (flipped <= 2 * changes_allowed(a["length"], b["length"], SIMILARITY))


def _text_id(docs: DataFrame) -> Column:
    return F.xxhash64(F.coalesce(docs["text"], F.lit("")))


def text_groups(docs: DataFrame) -> DataFrame:
    """(id, group) of the texts that are near copies of another text; ids are hashes of texts."""
    texts = docs.select(_text_id(docs).alias("id"), docs["text"])
    members = saved(
        texts.select("id", F.explode(F.udf(group_keys, "array<long>")("text")).alias("group")).distinct())
    return connected_groups(text_links(texts, members))


def text_links(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect all similar texts of a group; ``texts`` has id and text, ``members`` group and id."""
    def contents(ids: DataFrame) -> DataFrame:
        likely = maybe_listed(texts, "id", ids).filter("maybe")
        found = likely.join(ids, "id", "left_semi").select("id", packed_words(F.col("text")).alias("content"))
        return found.dropDuplicates(["id"])

    def marks(content: Column) -> Column:
        bits = F.udf(lambda words, size: word_marks(bytes(words), size), "array<long>")
        return F.struct((F.length(content) / 4).cast("int").alias("length"), bits(content, F.lit(COARSE_MARKS)).alias("bits"),
                        bits(content, F.lit(FINE_MARKS)).alias("fine"))

    parting = F.udf(lambda a, b: parting_runs(bytes(a), bytes(b)), "array<long>")
    return similar_links(members, contents, lambda a, b, _: parting(a, b), may_match, marks)


def _classes(docs: DataFrame) -> DataFrame:
    """(doc_id, doc, class): every row with a hash of its id and text, and its group of copies."""
    rows = docs.select(docs["doc_id"], document_key(docs).alias("doc"), _text_id(docs).alias("id"))
    return rows.join(text_groups(docs), "id", "left").select("doc_id", "doc", F.coalesce("group", "id").alias("class"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_documents) for every row of ``docs``.

    ``class_id`` is the least id among all copies and near copies of the
    document.  Documents are in one class if a chain of similar ones joins
    them.  Null text counts as empty, and empty texts are copies of each other.
    """
    classes = saved(_classes(docs))
    named = classes.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n_documents"))
    return classes.join(named, "class").select("doc_id", "class_id", "n_documents")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of copies and near copies: that with the least id."""
    rows = saved(_classes(docs).groupBy("class", "doc").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")))
    several = saved(rows.groupBy("class").agg(F.min(F.struct("doc_id", "doc", "n")).alias("kept"), F.sum("n").alias("rows"))
                    .filter("rows > 1").select("class", F.col("kept.doc").alias("kept")))
    # most documents are alone in their class and stay where they are
    copies = saved(rows.join(several, "class").select(F.col("doc").alias("__doc"), (F.col("doc") == F.col("kept")).alias("stays"), "n"))
    keyed = maybe_listed(docs.withColumn("__doc", document_key(docs)), "__doc", copies.select("__doc"))
    likely = keyed.filter("maybe")
    alone = keyed.filter("NOT maybe").unionByName(likely.join(copies.filter("NOT stays OR n > 1"), "__doc", "left_anti"))
    repeated = likely.join(copies.filter("stays AND n > 1"), "__doc", "left_semi").dropDuplicates(["__doc"])
    return alone.unionByName(repeated).select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The class of copies and near copies of every document."""
    return near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
