"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period q, at least three periods
and 24 words long, that can't be extended.  Periods are searched by octave
(up to 8, 16, 32 ... words).  For each octave a document is cut into overlapping
tiles round boundaries one octave apart, so every run of the octave crosses a
boundary and reaches far into its tile.  How far each period holds to both
sides of the boundary is read from two Z-functions.  Tiles are solved apart
from each other, on any executor; the fragments that they find are then
stitched together by document and period.

Tiles that can't cross a run are never made: within a run, each phrase as long as
the octave returns after exactly one period, and sorted hashes of phrases show where that happens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.links import document_key
from starloom.llm.words import mixed, word_numbers
from starloom.sources.tables import read_table

MIN_WORDS = 24
MIN_PERIODS = 3
FIRST_OCTAVE = 8
#: A phrase of so many words recurs in every run.
PHRASE = 16
#: Words to each side of a tile's boundary, in octaves: what reaches further is at least three periods long.
REACH = 3

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def returns(phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases stand that occur again later, and after how many words."""
    order = np.argsort(phrases, kind="stable")
    again = phrases[order[1:]] == phrases[order[:-1]]
    return order[:-1][again], (order[1:] - order[:-1])[again]


def tiles(text: str | None) -> list[tuple[int, int, int, bytes]]:
    """(octave, start, boundary, words) of each tile that a run may cross; words are packed numbers."""
    numbers = word_numbers((text or "").encode().split())
    found = []
    phrases, length = mixed(numbers.astype(np.uint64) + np.uint64(1)), 1
    octave = FIRST_OCTAVE
    while MIN_PERIODS * (octave // 2 + 1 if octave > FIRST_OCTAVE else MIN_WORDS // MIN_PERIODS) <= len(numbers):
        while length < max(PHRASE, octave):
            phrases, length = mixed(phrases[:-length] + mixed(phrases[length:])), 2 * length
        places, after = returns(phrases)
        if not len(places):
            break
        places = places[(after <= octave) & (after > (octave // 2 if octave > FIRST_OCTAVE else 0))]
        first = -(-places // octave)
        boundaries = np.unique(np.concatenate([first + i for i in range(length // octave + 1)])) * octave
        for boundary in boundaries[boundaries < len(numbers)].tolist():
            start = max(0, boundary - REACH * octave)
            found.append((octave, start, boundary, numbers[start:boundary + REACH * octave].tobytes()))
        octave *= 2
    return found


def z_function(words: list[int], count: int) -> list[int]:
    """For each of the first ``count`` places, how many words from there on equal the beginning."""
    size = len(words)
    z = [size] + [0] * (count - 1)
    left = right = 0
    for i in range(1, count):
        same = min(right - i, z[i - left]) if i < right else 0
        while i + same < size and words[same] == words[i + same]:
            same += 1
        z[i] = same
        if i + same > right:
            left, right = i, i + same
    return z


def fragments(octave: int, start: int, boundary: int, packed: bytes) -> list[tuple[int, int, int]]:
    """(period, start, end) of the parts of runs that cross a tile's boundary, with periods of its octave."""
    words = np.frombuffer(packed, np.int32).tolist()
    middle = boundary - start
    before, after = words[:middle][::-1], words[middle:]
    longest = min(octave, len(after) - 1)
    forward = z_function(after, longest + 1)
    back = words[:middle + longest][::-1]
    backward = z_function([*before, -1, *back], middle + 1 + longest)
    found = []
    for period in range(octave // 2 + 1 if octave > FIRST_OCTAVE else 1, longest + 1):
        reach = backward[middle + 1 + longest - period] if middle else 0
        first, end = middle - reach, middle + period + forward[period]
        if end - first >= max(MIN_WORDS, MIN_PERIODS * period) and is_smallest(words[first:first + period]):
            found.append((period, start + first, start + end))
    return found


def is_smallest(cycle: list[int]) -> bool:
    """Whether the words aren't a shorter cycle gone through several times."""
    size = len(cycle)
    return not any(size % part == 0 and cycle[part:] == cycle[:-part] for part in range(1, size // 2 + 1))


def runs(docs: DataFrame) -> DataFrame:
    """(doc, start, length, period) of each run, by :func:`~starloom.llm.links.document_key`; words count from 0."""
    packed = "array<struct<octave int, start int, boundary int, words binary>>"
    cut = docs.select(document_key(docs).alias("doc"), F.explode(F.udf(tiles, packed)(docs["text"])).alias("tile"))
    # a long text's tiles are dealt out to many tasks
    dealt = cut.select("doc", "tile.*").repartition("doc", "octave", "start")
    solved = F.udf(lambda *tile: fragments(*tile[:3], bytes(tile[3])), "array<struct<period int, start int, end int>>")
    parts = dealt.select("doc", F.explode(solved("octave", "start", "boundary", "words")).alias("part")).select("doc", "part.*")
    in_order = Window.partitionBy("doc", "period").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # two runs of one period share less than a period
    opens = F.coalesce(reached - F.col("start") < F.col("period"), F.lit(True)).cast("int")
    numbered = parts.withColumn("opens", opens).withColumn("run", F.sum("opens").over(in_order))
    return (numbered.groupBy("doc", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .selectExpr("doc", "start", "end - start AS length", "period"))


def collapsed(text: Column, found: Column) -> Column:
    """The words of a text, joined by spaces, with the first cycle of each run only.

    ``found`` has the text's runs as structs of start, length and period; null stands for none.
    """
    def collapse(value: str | None, spans: list | None) -> str | None:
        if spans is None:
            return None
        words = (value or "").encode().split()
        change = np.zeros(len(words) + 1, np.int64)
        for span in spans:
            change[span["start"] + span["period"]] += 1
            change[span["start"] + span["length"]] -= 1
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()
        return b" ".join(map(words.__getitem__, kept)).decode()

    plain = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), "^ | $", "")
    return F.when(found.isNull(), plain).otherwise(F.udf(collapse, "string")(F.when(found.isNotNull(), text), found))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with two more columns: ``runs`` (sorted structs of start, length and period) and ``collapsed``, the text without repeats.

    Null text counts as empty.  Texts without runs have an empty array and keep
    all words.  Rows alike in id and text have the same result.
    """
    out = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    ordered = F.sort_array(F.collect_list(F.struct("start", "period", "length")))
    by_doc = runs(docs).groupBy(F.col("doc").alias("__doc")).agg(ordered.alias("__runs"))
    joined = docs.withColumn("__doc", document_key(docs)).join(by_doc, "__doc", "left")
    told = F.transform("__runs", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    return joined.select(*out, F.coalesce(told, F.array()).alias("runs"), collapsed(F.col("text"), F.col("__runs")).alias("collapsed"))


def runs_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the one with most repeats, and digests of all runs and of the collapsed text, for each document.

    Of runs with equally many periods the first counts, then the one of
    the shortest period.  Documents without runs have nulls there.
    """
    def more(best: Column, run: Column) -> Column:
        """Compares length / period exactly."""
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    spans = F.transform("runs", lambda r: F.struct(*(r[c].cast("long").alias(c) for c in ("start", "length", "period"))))
    measured = collapse_runs(docs).select("doc_id", spans.alias("spans"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    told = F.array_join(F.transform("spans", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    best = measured.withColumn("best", F.aggregate("spans", none, more))
    return best.select(
        "doc_id", F.size("spans").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(told, 256).alias("runs_sha256"), "collapsed_sha256")


def runs_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Periodic runs of every stored document."""
    return runs_report(read_table(spark, root, "documents").select("doc_id", "text"))
