"""Benchmark decontamination by greedy string tiling.

Runs of five words that a document shares with a benchmark item are seeds.
From them the longest common passages are marked, longest first and never
overlapping, until none of five words is left.  The share of the item's words
that is marked doesn't depend on the order of the passages, so an item counts
as leaked even where its sentences were moved about.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.links import document_key, saved
from starloom.llm.words import run_hashes, word_hashes
from starloom.sources.tables import read_table

RUN = 5
COVERAGE = 0.8

#: Bits of the seed filter: 16 MB, whatever the size of the benchmark.
FILTER_BITS = 1 << 27

_WORDS = re.compile(r"\w+").findall


def text_words(text: str | None) -> np.ndarray:
    """Hashes of the words, regardless of case and punctuation."""
    return word_hashes(_WORDS((text or "").lower()))


def greedy_tiles(item: list[int], passages: list[list[int]], run: int = RUN) -> list[tuple[int, int]]:
    """Start and length, in ``item``, of the tiles it shares with ``passages``.

    Rounds look for common passages of at least a length that starts near the
    longest possible and falls to ``run``.  A rolling (Karp-Rabin) hash finds
    equal unmarked windows of that length; each is checked, grown as far as it
    goes and marked, longest first.
    """
    free_item = [True] * len(item)
    free = [[True] * len(p) for p in passages]
    tiles: list[tuple[int, int]] = []
    length = max(run, min(len(item), max(map(len, passages), default=0)))
    while True:
        windows = defaultdict(list)
        for p, passage in enumerate(passages):
            for at, value in _rolling(passage, free[p], length):
                windows[value].append((p, at))
        matches = []
        for i, value in _rolling(item, free_item, length):
            for p, at in windows.get(value, ()):
                if i and at and free_item[i - 1] and free[p][at - 1] and item[i - 1] == passages[p][at - 1]:
                    continue  # part of a match that starts earlier
                size = 0
                while (i + size < len(item) and at + size < len(passages[p]) and free_item[i + size]
                       and free[p][at + size] and item[i + size] == passages[p][at + size]):
                    size += 1
                if size >= length:
                    matches.append((-size, i, p, at))
        again = False
        for size, i, p, at in sorted(matches):
            size = -size
            if all(free_item[i:i + size]) and all(free[p][at:at + size]):
                free_item[i:i + size] = free[p][at:at + size] = [False] * size
                tiles.append((i, size))
            else:
                again = True  # what is left of it may still be long enough
        if not again:
            if length == run:
                return sorted(tiles)
            length = max(run, length // 2)


def _rolling(words: list[int], free: list[bool], length: int):
    """(start, hash) of each window of ``length`` unmarked words."""
    base, modulus = 1_000_003, (1 << 61) - 1
    lead = pow(base, length - 1, modulus)
    value = count = 0
    for i, word in enumerate(words):
        if not free[i]:
            value = count = 0
            continue
        if count == length:
            value -= words[i - length] * lead
            count -= 1
        value = (value * base + word) % modulus
        count += 1
        if count == length:
            yield i - length + 1, value


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bit for each hash of a seed: what lacks it isn't a seed.

    Spark puts the bits together, so only the filter of fixed size is brought
    to the driver.  A benchmark that fills it lets more other runs pass, which
    the join on seeds then drops.
    """
    place = F.pmod("seed", F.lit(FILTER_BITS))
    parts = (seeds.groupBy(F.shiftright(place, 15).alias("part"))
             .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("bits")))
    marks = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
    for part in parts.toLocalIterator():
        marks[part.part] = np.frombuffer(part.bits, np.uint8)
    return marks.ravel()


def rare_seeds(items: DataFrame, seeds: DataFrame, coverage: float) -> DataFrame:
    """(item_id, seed): seeds of which a document with enough coverage must have one, without each item's most common ones.

    Passages of five words or more that cover a share of an item hold at least a fifth of
    its covered words as seeds.  So fewer than that can be left out, and nothing is lost.
    """
    common = seeds.groupBy("seed").agg(F.count_distinct("item_id").alias("items"))
    needed = items.select("item_id", "item", F.ceil(coverage * F.size("item") / RUN - 1e-9).alias("needed"))
    by_rarity = Window.partitionBy("item_id", "item").orderBy(F.desc("items"), "seed")
    placed = (needed.join(seeds, "item_id").join(common, "seed")
              .withColumn("left_out", F.sum("places").over(by_rarity.rowsBetween(Window.unboundedPreceding, 0))))
    return placed.filter(F.col("left_out") >= F.col("needed")).select("item_id", "seed").distinct()


PASSAGES = "array<struct<seeds array<long>, words array<long>>>"


def shared_items(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc, item_id, coverage): the benchmark items that each document gives away.

    ``docs`` has doc and text, ``benchmark`` item_id and text.  Repeated rows
    of either count once.  An item of fewer than five words can't be found.
    """
    spark = docs.sparkSession
    words = F.udf(lambda text: text_words(text).view(np.int64).tolist(), "array<long>")
    runs = F.udf(lambda w: run_hashes(np.array(w, np.int64).view(np.uint64), RUN).view(np.int64).tolist(), "array<long>")
    items = saved(benchmark.select("item_id", words("text").alias("item")).distinct())
    seeds = saved(items.select("item_id", F.explode(runs("item")).alias("seed")).groupBy("item_id", "seed").agg(F.count("*").alias("places")))
    marks = spark.sparkContext.broadcast(seed_filter(seeds.select("seed")))

    def passages(text: str | None) -> list[tuple[list[int], list[int]]]:
        """The stretches of a text whose runs may all be seeds."""
        hashes = text_words(text)
        found = run_hashes(hashes, RUN)
        place = found % np.uint64(FILTER_BITS)
        hits = np.flatnonzero(marks.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
        if not len(hits):
            return []
        signed, seeds_of = hashes.view(np.int64), found.view(np.int64)
        return [(seeds_of[s[0]:s[-1] + 1].tolist(), signed[s[0]:s[-1] + RUN].tolist())
                for s in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1)]

    found = saved(docs.select("doc", F.udf(passages, PASSAGES)("text").alias("passages"))
                  .filter(F.size("passages") > 0))
    pairs = (found.select("doc", F.explode(F.array_distinct(F.flatten("passages.seeds"))).alias("seed"))
             .join(rare_seeds(items, seeds, coverage), "seed").select("doc", "item_id").distinct())

    def covered(item: list[int], stretches: list[list[int]]) -> float:
        return sum(size for _, size in greedy_tiles(item, stretches)) / len(item)

    share = F.udf(covered, "double")(F.col("item"), F.col("words"))
    texts = found.select("doc", F.col("passages.words").alias("words")).dropDuplicates(["doc"])
    return (pairs.join(items, "item_id").join(texts, "doc")
            .select("doc", "item_id", share.alias("coverage")).filter(F.col("coverage") >= coverage))


def contamination_report(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage) for every document that holds most of a benchmark item.

    ``coverage`` is the least share of an item's words that the document must
    have in common passages.  Null and empty texts hold nothing.
    """
    keyed = docs.select("doc_id", document_key(docs).alias("doc"), docs["text"])
    found = shared_items(keyed, benchmark, coverage)
    return keyed.select("doc_id", "doc").join(found, "doc").select("doc_id", "item_id", "coverage")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the documents that hold most of a benchmark item."""
    leaks = shared_items(docs.select(document_key(docs).alias("doc"), docs["text"]), benchmark, coverage)
    keyed = docs.withColumn("__doc", document_key(docs))
    return keyed.join(leaks.select(F.col("doc").alias("__doc")), "__doc", "left_anti").drop("__doc")


def contamination_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents give away, and how much of each."""
    return contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
