"""Facts tables: the greatest, least and mean value of any measure per group of any table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.numeric import exact_mean
from starloom.operators.loads import replace_table
from starloom.session import ensure_utc, run_concurrently, work_dir
from starloom.sources.tables import read_table

#: (table, measure column, group column) of each facts table.
FACTS = (
    ("trips", "tripduration", "from_station_id"),
    ("payment", "amount", "customer_id"),
    ("temperature", "avg_temperature", "city"),
)
FACT_TYPE = "decimal(18,3)"


def _exact(df: DataFrame, measure: str) -> Column:
    """The measure as a decimal, so that sums and means don't depend on the order of rows."""
    type_ = df.schema[measure].dataType
    if isinstance(type_, T.DecimalType):
        return F.col(measure)
    return F.col(measure).cast("decimal(20,0)" if isinstance(type_, T.IntegralType) else "decimal(28,9)")


def measure_facts(df: DataFrame, measure: str, group: str) -> DataFrame:
    """(group_value, max_value, min_value, average_value) for each value of ``group``; nulls are a group of their own."""
    rows = df.select(F.col(group).cast("string").alias("group_value"), _exact(df, measure).alias("measure"))
    return rows.groupBy("group_value").agg(
        F.max("measure").cast(FACT_TYPE).alias("max_value"), F.min("measure").cast(FACT_TYPE).alias("min_value"),
        exact_mean("measure", 3, FACT_TYPE).alias("average_value"))


def measure_summary_report_job(spark: SparkSession, root: str, facts: Sequence[tuple[str, str, str]] = FACTS) -> DataFrame:
    """Write one facts table for each entry of ``facts``; return them all as one."""
    ensure_utc(spark)
    out = work_dir(spark, "facts")
    paths = {entry: f"{out}/{'-'.join(entry)}" for entry in facts}
    run_concurrently(*[
        lambda entry=entry, path=path: replace_table(measure_facts(read_table(spark, root, entry[0]), *entry[1:]), path)
        for entry, path in paths.items()])
    named = [
        spark.read.parquet(path).select(F.lit(table).alias("table"), F.lit(measure).alias("measure"),
                                        F.lit(group).alias("group_column"), "group_value", "max_value", "min_value", "average_value")
        for (table, measure, group), path in paths.items()]
    return reduce(DataFrame.unionByName, named)


MEASURE_SUMMARY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS "table", '{measure}' AS measure, '{group}' AS group_column, CAST({group} AS VARCHAR) AS group_value,
CAST(max({measure}) AS DECIMAL(18,3)) AS max_value, CAST(min({measure}) AS DECIMAL(18,3)) AS min_value,
CAST(sign(sum({measure})) * ((2 * abs(sum(CAST({measure} * 1000 AS HUGEINT))) + count({measure})) // (2 * count({measure}))) / 1000.0
     AS DECIMAL(18,3)) AS average_value
FROM {table} GROUP BY {group}"""
    for table, measure, group in FACTS)
