"""Exact decimal aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(c: Column | str, scale: int, type_: str) -> Column:
    """Mean of a decimal column rounded half up to ``scale`` decimals.

    The sum is exact; dividing by the count keeps at least 14 decimals before
    the single rounding step, unlike ``avg`` followed by ``round``, which
    rounds twice.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(F.sum(c) / F.count(c), scale).cast(type_)
