"""Links between similar items, and the connected groups that they form.

Similar items are looked for within groups that share a key.  A group may hold
a large part of all items, so its pairs are never all made: each member is
compared with the group's first one, and what matches it is connected through
it.  Members that don't match are split into new groups by what parts them from it.
In the end, members that are still unconnected are held against each other by
small marks of their words, which rule out nearly all unlike pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import work_dir

#: In groups of up to so many items each is compared with each: in the first
#: round, and at most.  It grows fourfold each round, as fewer items are left.
SMALL_GROUP = 8
LARGEST_SMALL_GROUP = 1024
#: Members of a large group that meet as many others in one task.
BLOCK = 500


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder as Parquet, so later steps don't compute it again.

    Spark knows the size of the result, and so sends it whole to the tasks of a join only if it is small.
    """
    path = work_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key(docs: DataFrame) -> Column:
    """Names a row by its id and text, whatever is null; repeated rows share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def maybe_listed(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """``rows`` with a column ``maybe``: false only where ``key`` is not in the single column of ``listed`` (saved), true for one in eight of these.

    A byte per listed key tells this, as bits in numbers of 64.  So small a table is sent to the rows where
    the keys themselves would be too many, and only rows that may be listed need to be moved for an exact join.
    """
    size = 8 * max(listed.count(), 8)

    def place(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(size))

    at = place(listed[listed.columns[0]])
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(at, F.lit(64)).cast("int"))
    bits = saved(listed.select(F.floor(at / 64).cast("int").alias("__number"), bit.alias("bit")).groupBy("__number").agg(F.bit_or("bit").alias("__bits")))
    found = F.getbit(F.col("__bits"), F.pmod(place(F.col(key)), F.lit(64)).cast("int")) == 1
    joined = rows.withColumn("__number", F.floor(place(F.col(key)) / 64).cast("int")).join(bits, "__number", "left")
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns], F.coalesce(found, F.lit(False)).alias("maybe"))


def with_both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """``pairs`` with the value ``name`` of both sides, as a_<name> and b_<name>."""
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("id").alias(side), F.col(name).alias(f"{side}_{name}")), side)
    return pairs


def similar_links(members: DataFrame, contents: Callable[[DataFrame], DataFrame],
                  parting: Callable[[Column, Column, Column], Column], may_match: Callable[[Column, Column], Column],
                  marks: Callable[[Column], Column], sketches: DataFrame | None = None,
                  parting_sketches: Callable[[Column, Column, Column], Column] | None = None) -> DataFrame:
    """Pairs (a, b) of similar items that share a group, enough of them to connect all.

    ``members`` has group and id, each id once per group.  ``contents`` takes a
    table of ids (saved) and returns them with their ``content``.  ``parting``
    compares two contents: null says that they are similar, else it gives keys,
    as an array of long, of what the second has and the first lacks.  Its third
    argument says whether the keys are of use; if not, any array will do.
    ``marks`` makes something small of a content, and ``may_match`` tells from
    two of these whether the contents can be similar.

    ``sketches``, if given, has a small ``sketch`` for every id, and
    ``parting_sketches`` compares two of them in the same way.  Contents are
    then fetched and compared only where the sketches don't settle it.

    In small groups all pairs are compared.  Members of larger ones are
    compared with the first; those unlike it form new groups by the keys
    of what parts them from it, until none is left.  So what a large group has
    in common, such as a passage found everywhere, doesn't hide who else is alike.
    That connects most of them; :func:`links_between_parts` finds what it missed.
    """
    known = large = None
    links = []
    while True:
        small_group = min(SMALL_GROUP * 4 ** len(links), LARGEST_SMALL_GROUP)
        shared = saved(members.groupBy("group").agg(F.count("*").alias("n"), F.min("id").alias("least"), F.max("id").alias("last"))
                       .filter("n > 1"))
        couples = shared.filter("n = 2").select(F.col("least").alias("a"), F.col("last").alias("b"), F.lit(False).alias("open"))
        larger = saved(shared.filter("n > 2").select("group", "n", "least"))
        together = saved(members.join(larger, "group"))
        with_first = together.filter((F.col("n") > small_group) & (F.col("id") != F.col("least")))
        small = together.filter(F.col("n") <= small_group).select("group", "id")
        within = small.withColumnRenamed("id", "a").join(small.withColumnRenamed("id", "b"), "group").filter("a < b")
        pairs = saved(
            couples.union(with_first.select("least", "id", F.lit(True))).union(within.select("a", "b", F.lit(False)))
            .groupBy("a", "b").agg(F.max("open").alias("open")))
        if sketches is None:
            likely, unlikely = pairs, None
        else:
            tested = saved(with_both(pairs, sketches, "sketch").withColumn("keys", parting_sketches(F.col("a_sketch"), F.col("b_sketch"), F.col("open")))
                           .filter("open OR keys IS NULL").select("a", "b", "open", "keys"))
            likely, unlikely = tested.filter("keys IS NULL").drop("keys"), tested.filter("keys IS NOT NULL")
        if known is None:
            met = likely if unlikely is None else likely.select("a", "b").union(unlikely.select("a", "b"))
            known = saved(contents(saved(met.select(F.explode(F.array("a", "b")).alias("id")).distinct())))
            large = together.filter(F.col("n") > small_group).select("group", "id")
        compared = saved(with_both(likely, known, "content")
                         .select("a", "b", "open", parting(F.col("a_content"), F.col("b_content"), F.col("open")).alias("keys")))
        links.append(compared.filter("keys IS NULL").select("a", "b"))
        unlike = compared.filter("open AND keys IS NOT NULL")
        if unlikely is not None:
            unlike = unlike.union(unlikely)
        unlike = unlike.select("a", F.col("b").alias("id"), F.explode("keys").alias("key"))
        if unlike.isEmpty():
            break
        members = unlike.select(F.xxhash64("a", "key").alias("group"), "id")

    found = reduce(DataFrame.union, links)
    if large.isEmpty():
        return found
    parts = saved(connected_groups(found).withColumnRenamed("group", "part"))
    pairs = saved(links_between_parts(large, parts, known, may_match, marks))
    missed = with_both(pairs, known, "content").filter(parting(F.col("a_content"), F.col("b_content"), F.lit(False)).isNull())
    return parts.select(F.col("part").alias("a"), F.col("id").alias("b")).union(missed.select("a", "b"))


def links_between_parts(members: DataFrame, parts: DataFrame, known: DataFrame,
                        may_match: Callable[[Column, Column], Column], marks: Callable[[Column], Column]) -> DataFrame:
    """Pairs (a, b) that share a group, may be similar and aren't connected: ``parts`` has the ``part`` of every connected id.

    No pair of a group is left out.  Its members are dealt into blocks, and each
    two blocks meet in a task of their own, so no task holds a whole group.
    """
    placed = saved(members.join(parts, "id", "left").select("group", "id", F.coalesce("part", "id").alias("part")))
    apart = (placed.groupBy("group").agg(F.min("part").alias("least"), F.max("part").alias("last"), F.count("*").alias("n"), F.bit_xor("id").alias("ids"))
             .filter("least != last")
             .groupBy("least", "last", "n", "ids").agg(F.min("group").alias("group")))  # groups of the same members count once
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    open_members = placed.join(apart.select("group", blocks.alias("blocks")), "group")
    open_members = saved(open_members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    marked = saved(known.join(open_members.select("id").distinct(), "id", "left_semi").select("id", marks(F.col("content")).alias("marks")))
    dealt = open_members.join(marked, "id")
    item = F.struct("id", "part", "marks")
    rows = dealt.select("group", F.col("block").alias("row"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("column"), item.alias("a"))
    columns = dealt.select("group", F.explode(F.sequence(F.lit(0), "block")).alias("row"), F.col("block").alias("column"), item.alias("b"))
    a, b = F.col("a"), F.col("b")
    # few bytes make many pairs: with a fixed number of partitions, Spark doesn't put them together by size
    tasks, meeting = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), ["group", "row", "column"]
    met = rows.repartition(tasks, *meeting).join(columns.repartition(tasks, *meeting), meeting).filter(
        (a["part"] != b["part"]) & ((F.col("row") < F.col("column")) | (a["id"] < b["id"])) & may_match(a["marks"], b["marks"]))
    return met.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def few_changes(a: Column, b: Column, size: int, similarity: float) -> Column:
    """Whether two items can reach an edit similarity, by their marks.

    Marks have the ``length`` in words and ``bits``, ``size`` numbers of 64
    bits each.  Every word flips one bit, so a changed word alters two at most.
    """
    flipped = reduce(Column.__add__, [F.bit_count(a["bits"][i].bitwiseXOR(b["bits"][i])) for i in range(size)])
    allowed = changes_allowed(a["length"], b["length"], similarity)
    return (F.abs(a["length"] - b["length"]) <= allowed) & (flipped <= 2 * allowed)


def changes_allowed(a: Column, b: Column, similarity: float) -> Column:
    """How many words may differ between similar items of ``a`` and ``b`` words."""
    return F.floor((1 - similarity + 1e-9) * F.greatest(a, b)).cast("int")


def connected_groups(links: DataFrame) -> DataFrame:
    """The connected group of every linked item: (id, group), named by its least id.

    In each round every item that has a lesser neighbour moves to the least
    one and takes its links along, so a star is done in one round.  From the
    second round on, "less" follows a hash that changes by round, which
    shortens long chains by a constant share each time.
    """
    edges = saved(links.select(F.col("a").alias("u"), F.col("b").alias("v")).filter("u != v").distinct())
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        turn = len(rounds)

        def place(c: str, turn: int = turn) -> Column:
            rank = F.col(c) if turn == 0 else F.xxhash64(c, F.lit(turn))
            return F.struct(rank.alias("rank"), F.col(c).alias("id"))

        both = edges.union(edges.select("v", "u"))
        goal = saved(both.groupBy("u").agg(F.min(place("v")).alias("least"))
                     .select("u", F.least("least", place("u"))["id"].alias("to")))
        rounds.append(goal)
        edges = saved(
            edges.join(goal, "u").select(F.col("to").alias("u"), "v")
            .join(goal.select(F.col("u").alias("v"), F.col("to").alias("w")), "v").select("u", F.col("w").alias("v"))
            .filter("u != v").distinct())
    if not rounds:
        return edges.select(F.col("u").alias("id"), F.col("v").alias("group"))
    at = rounds[-1]
    for goal in reversed(rounds[:-1]):
        later = at.select(F.col("u").alias("to"), F.col("to").alias("last"))
        at = goal.join(later, "to", "left").select("u", F.coalesce("last", "to").alias("to"))
    at = saved(at)
    least = at.groupBy("to").agg(F.least(F.min("u"), F.col("to")).alias("group"))
    return at.join(least, "to").select(F.col("u").alias("id"), "group")
