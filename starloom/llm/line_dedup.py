"""Line deduplication: of lines that say nearly the same, one stays in the corpus.

Lines are compared by their words in lower case; white space and punctuation
marks only part words.  Equal ones are found whatever their length.  The longest words
of a line are the rarest as a rule, and a few changed words seldom touch all of
them.  So lines are grouped by each two neighbours among their longest words, in order of length.
Lines of a group are compared word by word, unless their lengths or longest words already rule
out an edit similarity of 0.8; those that reach it are linked.  Of all lines that are
equal or connected by links, the one in the document with the least id stays.

All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.links import changes_allowed, connected_groups, document_key, few_changes, saved, similar_links
from starloom.sources.tables import read_table

#: Shorter lines have no near copies: one changed word is more than a fifth.
MIN_WORDS = 4
#: Characters of scripts without spaces between words; each counts as a word.
UNSPACED = r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\x{20000}-\x{3ffff}]"
#: What parts words: white space and punctuation marks.
SEPARATORS = r"[ \t\n\x0b\f\r\x85\xa0.,;:!?]+"
#: White space that is seldom seen, and all characters from the first of it or of unspaced scripts on.
RARE_SPACES = r"[\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
MAY_NEED_SPACES = r"[\u0e00-\x{10ffff}]"
SIMILARITY = 0.8

#: Of how many of its longest words a line's keys are made.
LONGEST_WORDS = 8
#: Keys by which a line that is unlike the first of a large group looks for others.
FURTHER_KEYS = 3
#: Numbers of 64 bits that mark the words of a line.
MARKS = 4


def split_words(line: Column) -> Column:
    """The words of a line in lower case, parted by white space and punctuation marks."""
    spaced = F.regexp_replace(F.regexp_replace(line, UNSPACED, "$0 "), RARE_SPACES, " ")
    spaced = F.when(line.rlike(MAY_NEED_SPACES), spaced).otherwise(line)
    return F.array_remove(F.split(F.lower(spaced), SEPARATORS), "")


def text_lines(docs: DataFrame) -> DataFrame:
    """(doc, doc_id, at, line): every line that isn't blank."""
    lines = docs.select(document_key(docs).alias("doc"), docs["doc_id"], F.posexplode(F.split(docs["text"], "\n")).alias("at", "line"))
    return lines.filter(F.col("line").rlike(r"(?U)\S"))


def sketched(lines: DataFrame) -> DataFrame:
    """(id, place, sketch) of every line: a hash of its words, where it stands, their number and hashes of the longest.

    The id of a line of punctuation marks only is a hash of its text.  Lines
    of few words have no sketch.
    """
    def ranked(word: Column) -> Column:
        """A number that is less for longer words, and differs between words of one length."""
        shortness = F.shiftleft((63 - F.least(F.length(word), F.lit(63))).cast("long"), 57)
        return shortness.bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 7))

    place = F.struct("doc_id", "doc", "at").alias("place")
    split = lines.select(place, "line", split_words(F.col("line")).alias("words"))
    longest = F.slice(F.sort_array(F.array_distinct(F.transform("words", ranked))), 1, LONGEST_WORDS)
    sketch = F.struct(F.size("words").alias("length"), F.transform(longest, lambda w: w.bitwiseAND(0x7FFFFFFF).cast("int")).alias("longest"))
    return split.select(
        F.when(F.size("words") == 0, F.xxhash64("line")).otherwise(F.xxhash64("words")).alias("id"), "place",
        F.when(F.size("words") >= MIN_WORDS, sketch).alias("sketch"))


def group_keys(longest: Column) -> Column:
    """A key for each two neighbours among the longest words."""
    pairs = F.greatest(F.size(longest) - 1, F.lit(1))
    return F.array_distinct(F.zip_with(F.slice(longest, 1, pairs), F.slice(longest, 2, pairs), lambda a, b: F.xxhash64(a, b)))


def parting_sketches(a: Column, b: Column, wanted: Column) -> Column:
    """Null if the lines may be similar, else keys of the longest words that only ``b`` has.

    Each changed word alters the length by one at most, and takes at most one
    of the longest words from those in common.  Where keys are ``wanted``, lines
    with half of these words in common are left to :func:`parting_words`, which has more words to choose from.
    """
    shared = F.size(F.array_intersect(a["longest"], b["longest"]))
    fewest = F.least(F.size(a["longest"]), F.size(b["longest"]))
    allowed = changes_allowed(a["length"], b["length"], SIMILARITY)
    unlike = (F.abs(a["length"] - b["length"]) > allowed) | (shared < fewest - allowed)
    own = F.slice(F.array_except(b["longest"], a["longest"]), 1, FURTHER_KEYS)
    return F.when(unlike & (~wanted | (2 * shared < fewest - 1)), own.cast("array<long>"))


def word_codes(line: Column) -> Column:
    """One character per word, so that edit distance counts words.

    Two different words share a character once in 50,000 times.
    """
    code = F.transform(split_words(line), lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(50_000)) + 256), 4, "0"))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-16BE")


def word_marks(codes: Column) -> Column:
    """The number of words, and one bit for each remainder of their codes: whether an odd number of words has it."""
    def bits(part: int) -> Column:
        own = F.filter(F.transform(F.split(codes, ""), lambda c: F.pmod(F.ascii(c), F.lit(64 * MARKS))), lambda c: F.floor(c / 64) == part)
        return F.aggregate(own, F.lit(0).cast("long"), lambda all_, c: all_.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), c % 64)))

    return F.struct(F.length(codes).alias("length"), F.array(*[bits(part) for part in range(MARKS)]).alias("bits"))


def similar_words(a: Column, b: Column) -> Column:
    """Whether at most a fifth of the longer line's words must change to give the other."""
    return F.call_function("levenshtein", a, b, changes_allowed(F.length(a), F.length(b), SIMILARITY)) >= 0


def parting_words(a: Column, b: Column, wanted: Column) -> Column:
    """Null for similar lines, else keys of words that only ``b`` has, where they are ``wanted``.

    If nearly all of its words are in ``a``, words of all of ``b`` are keys as well.
    """
    def least(words: Column) -> Column:
        return F.slice(F.sort_array(F.transform(words, lambda w: F.xxhash64(w, a))), 1, FURTHER_KEYS)

    words = F.array_distinct(F.split(b, ""))
    own = F.array_except(words, F.split(a, ""))
    within = F.size(own) <= (1 - SIMILARITY) * F.size(words)
    keys = F.when(within, F.array_union(least(own), least(words))).otherwise(least(own))
    return F.when(~similar_words(a, b), F.when(wanted, keys).otherwise(F.array().cast("array<long>")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc, lines): positions of the lines to drop, by :func:`document_key`."""
    lines = text_lines(docs)
    every = saved(sketched(lines))
    places = every.select("id", "place")
    sketches = saved(every.filter("sketch IS NOT NULL").groupBy("id").agg(F.first("sketch").alias("sketch")))

    def contents(ids: DataFrame) -> DataFrame:
        """Each line's words, read where it first stands."""
        first = saved(places.join(ids, "id", "left_semi").groupBy("id").agg(F.min("place").alias("place"))
                      .select("id", "place.doc", "place.at"))
        return lines.join(first, ["doc", "at"]).select("id", word_codes(F.col("line")).alias("content"))

    members = sketches.select("id", F.explode(group_keys(F.col("sketch.longest"))).alias("group"))
    links = similar_links(members, contents, parting_words, lambda a, b: few_changes(a, b, MARKS, SIMILARITY), word_marks,
                          sketches, parting_sketches)
    named = places.join(saved(connected_groups(links)), "id", "left").select(F.coalesce("group", "id").alias("group"), "place")
    several = saved(named.groupBy("group").count().filter("count > 1").select("group"))
    repeated = saved(named.join(several, "group", "left_semi"))
    kept = saved(repeated.groupBy("group").agg(F.min("place").alias("kept")))
    dropped = repeated.join(kept, "group").filter("place != kept")
    return dropped.groupBy(F.col("place.doc").alias("doc")).agg(F.collect_set("place.at").alias("lines"))


def drop_repeated_lines(docs: DataFrame, count: str | None = None) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; its other columns stay.

    Blank lines stay.  Null text stays null, and a document may
    end up empty.  Rows alike in id and text count as one document.  ``count``
    names an extra column for the number of lines dropped.
    """
    out = docs.columns
    keyed = docs.withColumn("__doc", document_key(docs))
    found = saved(repeated_lines(docs).select(F.col("doc").alias("__doc"), F.col("lines").alias("__lines")))
    joined = keyed.join(found, "__doc", "left")
    left = F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("__lines", at))
    text = F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    extra = [F.coalesce(F.size("__lines"), F.lit(0)).cast("long").alias(count)] if count else []
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in out], *extra)


def deduplicated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without repeated lines, and how many lines went."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, count="n_dropped_lines")
