"""Surrogate keys: dense sequential, unique with gaps, and hashed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(
    df: DataFrame,
    order: Sequence[Column],
    bucket: Column,
    id_col: str,
    start: int = 1,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without a global sort.

    ``bucket`` must be a coarse, order-preserving function of the leading
    order column (for example the hour of a timestamp).  Rows are counted per
    bucket, the small table of counts gives each bucket its offset, and rows
    are numbered inside their bucket only.  Work is spread over all buckets
    instead of one task holding every row.
    """
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, subset=["_offset"])
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    numbered = tagged.withColumn("_rn", within).join(offsets, "_bucket")
    return numbered.withColumn(
        id_col, (F.col("_offset") + F.col("_rn") + F.lit(start - 1)).cast("bigint")
    ).drop("_bucket", "_rn", "_offset")


def unique_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Unique 64-bit ids with gaps; values depend on partitioning."""
    return df.withColumn(id_col, F.monotonically_increasing_id())


def md5_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the concatenated text of ``parts``."""
    return F.md5(F.concat(*[p.cast("string") for p in parts]))
