"""Near-duplicate embeddings: exact links by cosine, found with 8-bit products.

Vectors are dealt into groups by a hash of their id, never by what they hold,
so no common vector makes a group larger than others.  Each two groups meet in
one task.  There each vector is scaled to unit length and rounded to 8-bit
integers, and the products of whole tiles of vectors are taken.  What rounding
did to a vector is known exactly, which bounds how far a product can be off.
Only pairs that may reach the threshold within that bound are computed again
in double precision.

A task reports the number of links of each vector and links enough to connect
what belongs together, so many copies of one vector never lead to all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.links import connected_groups, saved
from starloom.sources.tables import read_table

THRESHOLD = 0.95
#: Vectors of a group at most, on average; two groups are held in memory at a time.
GROUP_ROWS = 50_000
#: Groups at least, so that small tables occupy several tasks.
MIN_GROUPS = 4
#: Vectors on each side of a tile.
TILE = 2048
LEVELS = 127


class Vectors:
    """Unit vectors with their 8-bit form and the length of what rounding took away."""

    def __init__(self, values: np.ndarray):
        # scaled by the greatest component first, so that squares stay in range
        values = values / np.abs(values).max(axis=1, keepdims=True)
        self.exact = values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]
        self.scale = np.abs(self.exact).max(axis=1) / LEVELS
        self.rounded = np.rint(self.exact / self.scale[:, None]).astype(np.int8)
        restored = self.rounded * self.scale[:, None]
        # a little more than measured covers the last bits of the arithmetic itself
        self.error = np.sqrt(((self.exact - restored) ** 2).sum(axis=1)) + 1e-9
        self.length = np.sqrt((restored ** 2).sum(axis=1)) + 1e-9


def tile_links(a: Vectors, b: Vectors, rows: slice, columns: slice, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row numbers, column numbers, links between them as a boolean matrix) of one tile."""
    width = a.rounded.shape[1]
    # float32 holds these sums of integers exactly, and multiplies faster than integers do
    number = np.float32 if width * LEVELS**2 < 2**24 else np.float64
    product = a.rounded[rows].astype(number) @ b.rounded[columns].astype(number).T
    slack = a.error[rows] * b.length[columns].max() + b.error[columns].max()
    least = (threshold - slack) / (a.scale[rows] * b.scale[columns].max())
    if threshold - slack.max() > 0:
        maybe = product >= (least * (1 - 1e-6)).astype(number)[:, None]
        hit = np.flatnonzero(maybe.any(axis=1))
        across = np.flatnonzero(maybe[hit].any(axis=0))
    else:
        hit, across = np.arange(product.shape[0]), np.arange(product.shape[1])
    i, j = hit + rows.start, across + columns.start
    if not len(i):
        return i, j, np.zeros((0, 0), bool)
    bound = a.error[i][:, None] * b.length[j] + b.error[j]
    possible = product[np.ix_(hit, across)] * (a.scale[i][:, None] * b.scale[j]) + bound >= threshold
    i, j, possible = i[some := possible.any(axis=1)], j[other := possible.any(axis=0)], possible[np.ix_(some, other)]
    return i, j, possible & (a.exact[i] @ b.exact[j].T >= threshold)


class Forest:
    """Connected sets of numbered items; the least number stands for its set."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, items: np.ndarray) -> np.ndarray:
        found = self.parent[items]
        while not np.array_equal(found, above := self.parent[found]):
            found = above
        self.parent[items] = found
        return found

    def connect(self, items: np.ndarray) -> None:
        roots = np.unique(self.roots(items))
        self.parent[roots] = roots[0]


def pair_links(ids: np.ndarray, sides: np.ndarray, values: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, least connected id, number of links) of the linked vectors of one task.

    ``sides`` tells two groups apart, whose members are compared across;
    with one side only, all are compared with each other.
    """
    # ids in order, repeated ones told apart by their values: the least vector stands for its id
    order = np.lexsort((*values.T[::-1], ids))
    order = order[np.r_[True, ids[order][1:] != ids[order][:-1]]]
    ids, sides, values = ids[order], sides[order], values[order]
    first, second = np.flatnonzero(sides == sides.min()), np.flatnonzero(sides == sides.max())
    within = sides.min() == sides.max()
    a = Vectors(values[first])
    b = a if within else Vectors(values[second])
    forest, count = Forest(len(ids)), np.zeros(len(ids), np.int64)
    for top in range(0, len(first), TILE):
        for left in range(top if within else 0, len(second), TILE):
            i, j, linked = tile_links(a, b, slice(top, top + TILE), slice(left, left + TILE), threshold)
            if within and top == left:
                linked &= i[:, None] < j
            i, j = first[i], second[j]
            count[i] += linked.sum(axis=1)
            count[j] += linked.sum(axis=0)
            for row in np.flatnonzero(linked.any(axis=1)).tolist():
                forest.connect(np.r_[i[row], j[linked[row]]])
    found = np.flatnonzero(count)
    return ids[found], ids[forest.roots(found)], count[found]


def _sound(vector: Column) -> Column:
    """Whether a vector has a direction: numbers only, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_links(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, least, n_links): links that each vector has in one task, and the least vector connected with it there."""
    sound = vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & _sound(F.col("embedding")))
    groups = max(MIN_GROUPS, -(-vectors.count() // GROUP_ROWS))
    own = sound.withColumns({"side": F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"), "width": F.size("embedding")})
    meets = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("other")
    dealt = own.select("*", meets).withColumns({"a": F.least("side", "other"), "b": F.greatest("side", "other")})

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        values = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        ids, sides = table["vec_id"].to_numpy(), table["side"].to_numpy()
        a, b = table["a"][0].as_py(), table["b"][0].as_py()
        if a == b or len(np.unique(sides)) == 2:
            found = pair_links(ids, sides, values.reshape(len(ids), -1), threshold)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], ["vec_id", "least", "n_links"])

    return dealt.groupBy("width", "a", "b").applyInArrow(solve, "vec_id long, least long, n_links long")


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vec_id: links, least connected id, and whether it is the one to keep.

    ``vectors`` has vec_id (long) and embedding (array of numbers); other columns are
    ignored.  All pairs with a cosine of at least ``threshold`` are linked.
    Null and zero vectors and those that hold null or non-finite numbers link
    with nothing, nor do vectors of different lengths.  An id that occurs
    several times is one vector, the least of them.
    """
    found = saved(vector_links(vectors, threshold))
    groups = connected_groups(found.filter("vec_id != least").select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    counted = found.groupBy("vec_id").agg(F.sum("n_links").alias("n"))
    named = vectors.select("vec_id").distinct().join(counted, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    least = F.coalesce("group", "vec_id")
    return named.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), least.alias("component_id"),
                        F.col("vec_id").eqNullSafe(least).alias("kept"))


def near_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Links and connected groups of all stored embeddings."""
    return near_vectors(read_table(spark, root, "embeddings"))
