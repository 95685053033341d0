"""Relational databases over JDBC: parallel writes and partitioned reads.

Writes go out from every task in batches; reads split the key range of a
numeric column into ``partitions`` queries run in parallel.  The database
must be reachable from every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append", batch_size: int = 10_000) -> None:
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)


def key_bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Smallest and largest value of ``column`` (one small aggregate)."""
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    return int(lo or 0), int(hi or 0)


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                          partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` as ``partitions`` range queries on ``column``.

    Rows outside [lower, upper] still load (into the first and last ranges).
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def query_jdbc(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Run a query in the database and read its result."""
    return spark.read.jdbc(url, f"({sql}) q", properties=properties or {})
