"""Join building blocks.

Broadcast hints are reserved for tables whose size is bounded by
construction (fixed catalogues, one-row aggregates, top-k results).  Every
other join is left to adaptive execution, which broadcasts a side only after
measuring it under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` and
otherwise shuffles both sides on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded(df: DataFrame) -> DataFrame:
    """Mark a side of fixed, small size for a broadcast hash join."""
    return F.broadcast(df)


def first_match(
    right: DataFrame,
    keys: Sequence[str],
    pick: Sequence[str],
) -> DataFrame:
    """Reduce ``right`` to one row per key: the row with the smallest ``pick``.

    ``min`` over a struct compares field by field, so the result is the row
    with the lowest first pick column, ties broken by the next.  The
    aggregate is partial (map-side), so hot keys are combined before the
    shuffle.  A left join against the result never fans out.
    """
    best = F.min(F.struct(*[F.col(c) for c in pick])).alias("_best")
    reduced = right.groupBy(*keys).agg(best)
    return reduced.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in pick])


def strict_lookup(
    df: DataFrame,
    key: str,
    lookup: DataFrame,
    lookup_key: str,
    value: str,
    alias: str,
    lookup_is_bounded: bool = False,
) -> DataFrame:
    """Map ``key`` through ``lookup``; any key without an entry fails the job.

    NULL keys have no entry either, so they fail too.
    """
    right = lookup.select(
        F.col(lookup_key).alias("_lk"), F.col(value).alias("_lv"), F.lit(True).alias("_hit")
    )
    if lookup_is_bounded:
        right = bounded(right)
    joined = df.join(right, df[key] == right["_lk"], "left")
    # a filter stays in the plan even where the looked-up column isn't used
    known = F.when(joined["_hit"].isNotNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"no {lookup_key} in lookup for {key} = "),
                               F.coalesce(df[key].cast("string"), F.lit("NULL")))).cast("boolean"))
    return joined.filter(known).select(*[df[c] for c in df.columns], joined["_lv"].alias(alias))
