"""Top-k with an explicit, total order and a ``position`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    position: str = "position",
) -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    small merge, so no full sort of the input happens.  Numbering runs over
    at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    numbered = head.withColumn(
        position, F.row_number().over(Window.orderBy(*order)).cast("int")
    )
    return numbered.select(position, *[c for c in df.columns])
