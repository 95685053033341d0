"""SQL over named DataFrames.

Register DataFrames as temporary views and run parameterized Spark SQL
against them; named parameters (``:name``) are bound as typed literals, so
values are never pasted into the query text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import read_table


def register_views(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_table_views(spark: SparkSession, root: str, *names: str) -> None:
    register_views({n: read_table(spark, root, n) for n in names})


def sql_over(spark: SparkSession, tables: Mapping[str, DataFrame], query: str, **args: object) -> DataFrame:
    """Run ``query`` with ``tables`` visible as views and ``args`` bound."""
    register_views(tables)
    return spark.sql(query, args=args or None)
