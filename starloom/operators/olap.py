"""Multi-level aggregation in one pass (Spark's Expand operator)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cube_with_level(df: DataFrame, dims: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Every subset of ``dims`` with a ``level`` bit mask (``grouping_id``).

    ``level`` tells a subtotal row from a NULL data value: bit i is set when
    the i-th dimension (counted from the last) is rolled up.
    """
    return df.cube(*dims).agg(*measures, F.grouping_id().cast("int").alias("level"))


def grouping_sets_with_level(
    df: DataFrame,
    sets: Sequence[Sequence[str]],
    dims: Sequence[str],
    measures: Sequence[Column],
) -> DataFrame:
    """Aggregate over the listed grouping sets in one pass, with ``level``."""
    gsets = [[F.col(c) for c in s] for s in sets]
    return df.groupingSets(gsets, *dims).agg(
        *measures, F.grouping_id().cast("int").alias("level")
    )
