"""Links between vectors against all pairs in double precision, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from starloom.llm import near_vectors as operator
from starloom.llm.near_vectors import near_vectors, pair_links

SCHEMA = "vec_id long, embedding array<float>"


def plain_links(values: np.ndarray, threshold: float = 0.95) -> tuple[np.ndarray, np.ndarray]:
    """Number of links and least connected vector of each."""
    unit = values / np.linalg.norm(values, axis=1)[:, None]
    linked = unit @ unit.T >= threshold
    least = np.arange(len(values))
    while True:
        lower = np.where(linked, least, len(values)).min(axis=1)
        if (lower == least).all():
            return linked.sum(axis=1) - 1, least
        least = lower


def clustered(count: int, width: int, seed: int) -> np.ndarray:
    """Vectors round a few centres, many of them with a cosine near the threshold."""
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(20, width))
    spread = chance.choice([0.0, 0.1, 0.22, 0.24, 1.0], size=(count, 1))
    return ((centres[chance.integers(0, 20, count)] + spread * chance.normal(size=(count, width)))
            * chance.choice([1e-12, 1, 1e12], size=(count, 1))).astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("width", [1, 3, 64, 1100])
def test_tiles_equal_all_pairs(monkeypatch, width):
    monkeypatch.setattr(operator, "TILE", 100)
    values = clustered(330, width, width)
    n_links, least = plain_links(values)
    ids, found, count = pair_links(np.arange(330), np.zeros(330, int), values, 0.95)
    assert ids.tolist() == np.flatnonzero(n_links).tolist()
    assert count.tolist() == n_links[ids].tolist()
    assert found.tolist() == least[ids].tolist()


def test_equals_all_pairs(spark):
    values = clustered(700, 32, 1)
    n_links, least = plain_links(values)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values.tolist())], SCHEMA)
    found = sorted(near_vectors(rows).collect())
    assert [tuple(r) for r in found] == [(i, n_links[i], least[i], least[i] == i) for i in range(700)]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(9, [1.0, 0.0]), (4, [2.0, 0.1]), (4, [2.0, 0.1]), (5, None), (6, [0.0, 0.0]), (7, [1.0, None]), (8, [nan, 1.0]),
            (10, [inf, 1.0]), (11, []), (12, [1.0]), (13, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (14, [-1.0, 0.0]), (15, [3e38, 3e38]), (16, [1e-44, 1e-44])]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS n", "2 AS `group`", "3 AS side")
    found = {r["vec_id"]: tuple(r)[1:] for r in near_vectors(table).collect()}
    assert found.pop(9) == (1, 4, False)
    assert found.pop(4) == (1, 4, True)
    assert found.pop(16) == (1, 15, False)
    assert found.pop(15) == (1, 15, True)
    assert found == {i: (0, i, True) for i in (5, 6, 7, 8, 10, 11, 12, 13, 14, None)}
    assert near_vectors(table.limit(0)).collect() == []
