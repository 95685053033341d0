"""Streams of arriving files that are merged into keyed tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.loads import KEY_RANGE, last_per_key, merge_ranges


def read_files(spark: SparkSession, landing: str, schema: str, file_format: str = "parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The files under ``landing`` as a stream; ``max_files_per_trigger`` bounds a batch."""
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def run_available(stream: DataFrame, write: Callable[[DataFrame], None], checkpoint: str) -> None:
    """Hand all rows not seen yet to ``write``, batch by batch, and stop.

    A batch that failed comes again, so ``write`` must give the same result when repeated.
    """
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: write(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def merge_latest(path: str, batch: DataFrame, keys: Sequence[str], order: Sequence[str], key_range: Column,
                 gathered: bool = False) -> DataFrame:
    """Merge a batch into the table at ``path``, which keeps the row with the greatest ``order`` for each key.

    Repeated, late and reordered batches all lead to the same table.  The batch may hold a key
    several times.  ``gathered`` is as for :func:`merge_ranges`.
    """
    def latest(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
        both = rows if stored is None else stored.unionByName(rows)
        if not gathered:
            return last_per_key(both, keys, [F.col(c) for c in order])
        by_range = both.withColumn(KEY_RANGE, key_range).repartition(KEY_RANGE)
        return last_per_key(by_range, [KEY_RANGE, *keys], [F.col(c) for c in order]).drop(KEY_RANGE)

    return merge_ranges(batch.sparkSession, path, batch, latest, key_range, gathered)
