"""Running counts of marker events, newest first, split by time bucket.

"How many of this user's marker rows are at or after this row" is a running
sum over a per-user window.  A plain ``Window.partitionBy(user)`` puts every
row of a user in one task, and one user can hold a large share of all rows.
Here the window runs per (user, time bucket) instead, and a small table of
marker counts per (user, bucket) supplies the markers of all later buckets.
The answer is the same; the largest task holds one user-bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def markers_at_or_after(
    df: DataFrame,
    partition: Sequence[str],
    ts: str,
    is_marker: Column,
    bucket: Column,
    out: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: markers in the row's partition at or after the row.

    Without ``tie_breakers`` rows tied on ``ts`` see each other (a range
    frame): a marker counts for every row with the same ``ts``.  With
    ``tie_breakers`` rows are ordered by ``ts`` then each tie breaker, all
    descending, and a marker counts only for itself and rows after it in
    that order (a row frame).
    """
    keys = list(partition) + ["_bkt"]
    tagged = df.withColumn("_bkt", bucket).withColumn("_mk", is_marker.cast("long"))
    per_bucket = tagged.groupBy(*keys).agg(F.sum("_mk").alias("_bm"))
    later_w = (
        Window.partitionBy(*partition)
        .orderBy(F.col("_bkt").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later = per_bucket.select(
        *keys, F.coalesce(F.sum("_bm").over(later_w), F.lit(0)).alias("_later")
    )
    if tie_breakers:
        order = [F.col(ts).desc()] + [F.col(c).desc() for c in tie_breakers]
        frame = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    else:
        frame = Window.partitionBy(*keys).orderBy(F.col(ts).desc()).rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    within = tagged.withColumn("_within", F.sum("_mk").over(frame))
    joined = within.join(later, keys)
    return joined.withColumn(out, (F.col("_later") + F.col("_within")).cast("bigint")).drop(
        "_bkt", "_mk", "_later", "_within"
    )
