"""Keyed table loads on plain Parquet: insert-if-absent, column upserts,
last-write-wins, and replace.

The merge functions are pure (target DataFrame, batch DataFrame) ->
DataFrame.  :func:`merge_ranges` applies one to a Parquet table that has a
folder for each range of keys, and rewrites only the ranges that the batch
touches.  :func:`append_absent` only adds files.  Spark puts new files in place once all
are written, so a load that fails leaves the table as it was.  One writer per
target is assumed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the smallest ``order`` per key, via a partial aggregate."""
    row = F.min_by(F.struct(*[F.col(c) for c in df.columns]), F.struct(*order))
    return df.groupBy(*keys).agg(row.alias("_r")).select("_r.*")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the greatest ``order`` per key, via a partial aggregate."""
    row = F.max_by(F.struct(*[F.col(c) for c in df.columns]), F.struct(*order))
    return df.groupBy(*keys).agg(row.alias("_r")).select("_r.*")


def absent_rows(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key that the target lacks."""
    firsts = first_per_key(batch, keys, order)
    return firsts if target is None else firsts.join(target.select(*keys), list(keys), "left_anti")


def upsert_columns(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """``update`` columns take the batch's last value; the others keep the first.

    Within the batch, "first" and "last" follow ``order``.  Against the
    target, an existing row keeps its non-update columns and takes the
    update columns from the batch, NULLs included.
    """
    keep = [c for c in batch.columns if c not in keys and c not in update]
    firsts = F.min_by(F.struct(*[F.col(c) for c in keep]), F.struct(*order)) if keep else None
    lasts = F.max_by(F.struct(*[F.col(c) for c in update]), F.struct(*order))
    aggs = [lasts.alias("_u")] + ([firsts.alias("_k")] if keep else [])
    reduced = batch.groupBy(*keys).agg(*aggs).select(
        *keys, *[F.col(f"_k.{c}").alias(c) for c in keep], *[F.col(f"_u.{c}").alias(c) for c in update]
    )
    if target is None:
        return reduced.select(*batch.columns)
    t = target.withColumn("_in_t", F.lit(True))
    b = reduced.withColumn("_in_b", F.lit(True))
    joined = t.alias("t").join(b.alias("b"), list(keys), "full_outer")
    out = [F.col(k) for k in keys]
    out += [F.when(F.col("t._in_t"), F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in keep]
    out += [F.when(F.col("b._in_b"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in update]
    return joined.select(*out).select(*batch.columns)


def last_write_wins(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """A repeated key replaces the row; within the batch the last row wins."""
    lasts = last_per_key(batch, keys, order)
    if target is None:
        return lasts
    kept = target.join(lasts.select(*keys), list(keys), "left_anti")
    return kept.unionByName(lasts)


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Shape ``df`` to ``schema``: cast present columns, fill absent ones.

    Absent columns take the default that a catalog table declares for them
    (``spark.table(name).schema`` carries it), or NULL; a NULL that is present
    stays NULL.  Column names match without regard to case.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        value = F.col(f"`{src}`") if src is not None else F.expr(f.metadata.get("CURRENT_DEFAULT", "NULL"))
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def key_lookup(table: DataFrame, keys: dict[str, object], order: Sequence[str] = ()) -> DataFrame:
    """Rows of a keyed table for a partition key and clustering prefix, in
    clustering order; the equality filters reach the Parquet scan."""
    cond = None
    for c, v in keys.items():
        term = F.col(c) == F.lit(v)
        cond = term if cond is None else cond & term
    rows = table.filter(cond) if cond is not None else table
    return rows.orderBy(*order) if order else rows


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there are no files yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], dynamic: bool = False, gathered: bool = False) -> None:
    """Overwrite a folder-partitioned Parquet table.

    With ``dynamic`` only the folder values present in ``df`` are replaced;
    otherwise the whole table is, whatever the session's overwrite mode.  Rows
    are gathered by folder value, and adaptive execution gives a large value as
    many tasks as its size needs.  ``gathered`` says that each folder's rows already lie in one task.
    """
    ((df if gathered else df.hint("rebalance", *partition_by)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
     .partitionBy(*partition_by).parquet(path))


def write_folders(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite a Parquet table of many small folders, such as one per artist and year.

    Here the time goes into making files rather than into rows.  So the folders are dealt over all
    tasks, however few bytes they hold; each is written by one task, as one file.
    """
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.sparkSession.sparkContext.defaultParallelism)
    (df.repartition(tasks, *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(path))


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet table; with ``partition_by``, one folder per value."""
    if partition_by:
        write_partitioned(df, path, partition_by)
    else:
        df.write.mode("overwrite").parquet(path)


#: The folder column of tables that :func:`merge_ranges` keeps.
KEY_RANGE = "key_range"


def number_range(key: str, width: int) -> Column:
    """The range of a whole-number key, for ranges of ``width`` numbers; rows without a key share range 0."""
    return F.coalesce(F.floor(F.col(key) / width), F.lit(0)).alias(KEY_RANGE)


def merge_ranges(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    key_range: Column,
    gathered: bool = False,
) -> DataFrame:
    """Apply a keyed merge to the Parquet table at ``path`` and return the table.

    ``key_range`` names the folder of a row by its key, for example
    :func:`number_range`, and must be the same in each load.  Only the ranges with
    keys of the batch are read and written; the files of all others stay.  With ``gathered``,
    all rows of a range are merged by one task, which writes them as well: this moves rows once
    instead of twice, and suits tables whose ranges have few rows to merge per key.
    """
    touched = [row[0] for row in batch.select(key_range).distinct().collect()]
    stored = read_if_exists(spark, path)
    current = None if stored is None else stored.filter(F.col(KEY_RANGE).isin(touched)).drop(KEY_RANGE)
    merged = merge(current, batch).withColumn(KEY_RANGE, key_range)
    write_partitioned(merged, path, [KEY_RANGE], dynamic=True, gathered=gathered)
    return spark.read.schema(merged.schema).parquet(path).drop(KEY_RANGE)


def append_absent(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add the batch's first row of each key that the Parquet table at ``path`` lacks, and return the table."""
    fresh = absent_rows(read_if_exists(spark, path), batch, keys, order)
    fresh.write.mode("append").parquet(path)
    return spark.read.schema(fresh.schema).parquet(path)
