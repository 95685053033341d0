"""Data-quality checks.

Each check returns report rows; the counting runs on the executors and only
the report, one row per check, ever reaches the Spark driver.  :func:`gate`
runs every check before deciding and names all failures in one error.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

class QualityCheckError(ValueError):
    """Raised by :func:`gate` with every failed check in the message."""


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _report(check: str, table: str, observed: Column, passed: Column) -> list[Column]:
    return [
        F.lit(check).alias("check"),
        F.lit(table).alias("table"),
        observed.cast("bigint").alias("observed"),
        F.lit(0).cast("bigint").alias("expected"),
        passed.alias("passed"),
    ]


def has_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: observed row count; passes when above zero."""
    frames = []
    for name, df in tables.items():
        n = F.count(F.lit(1))
        frames.append(df.agg(*_report("has_rows", name, n, n > 0)))
    return _union(frames)


def null_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per table: rows with a NULL in any listed key column."""
    frames = []
    for name, (df, key_cols) in tables.items():
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_cols])
        n = F.count_if(any_null)
        frames.append(df.agg(*_report("not_null", name, n, n == 0)))
    return _union(frames)


def rows_and_null_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """``has_rows`` and ``not_null`` rows for every table, one scan per table."""
    frames = []
    for name, (df, key_cols) in tables.items():
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_cols])
        counts = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(any_null).alias("nulls"))
        rows = F.array(
            F.struct(F.lit("has_rows").alias("check"), F.col("n").alias("observed"),
                     (F.col("n") > 0).alias("passed")),
            F.struct(F.lit("not_null").alias("check"), F.col("nulls").alias("observed"),
                     (F.col("nulls") == 0).alias("passed")),
        )
        frames.append(counts.select(F.inline(rows)).select(
            "check", F.lit(name).alias("table"), F.col("observed").cast("bigint").alias("observed"),
            F.lit(0).cast("bigint").alias("expected"), "passed"))
    return _union(frames)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs per column of every table, one aggregate pass per table."""
    frames = []
    for name, df in tables.items():
        counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
        pairs = F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("bigint").alias("nulls"))
            for c in df.columns
        ])
        frames.append(
            counts.select(F.lit(name).alias("table"), F.inline(pairs))
        )
    return _union(frames)


def duplicate_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Key values held by two or more rows, keys rendered as text joined by '|'."""
    frames = []
    for name, (df, key_cols) in tables.items():
        key_text = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])
        grouped = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("rows"))
        frames.append(
            grouped.filter(F.col("rows") > 1).select(
                F.lit(name).alias("table"), key_text.alias("key_value"), F.col("rows").cast("bigint")
            )
        )
    return _union(frames)


def orphan_rows(
    relationships: Sequence[tuple[str, DataFrame, str, DataFrame, str]],
) -> DataFrame:
    """Per (check, child, column, parent, parent column): non-NULL orphan keys."""
    frames = []
    for check, child, col, parent, pcol in relationships:
        keys = child.select(F.col(col).alias("_k")).filter(F.col("_k").isNotNull())
        parents = parent.select(F.col(pcol).alias("_k")).distinct()
        orphans = keys.join(parents, "_k", "left_anti")
        n = F.count(F.lit(1))
        frames.append(orphans.agg(
            F.lit(check).alias("check"),
            n.cast("bigint").alias("observed"),
            F.lit(0).cast("bigint").alias("expected"),
            (n == 0).alias("passed"),
        ))
    return _union(frames)


def domain_violations(checks: Sequence[tuple[str, DataFrame, Column]]) -> DataFrame:
    """Per (check, table, allowed-condition): rows whose condition is false.

    A condition that evaluates to NULL (a NULL value) passes.
    """
    frames = []
    for check, df, allowed in checks:
        n = F.count_if(~F.coalesce(allowed, F.lit(True)))
        frames.append(df.agg(
            F.lit(check).alias("check"),
            n.cast("bigint").alias("observed"),
            F.lit(0).cast("bigint").alias("expected"),
            (n == 0).alias("passed"),
        ))
    return _union(frames)


def expected_values(spark: SparkSession, checks: Sequence[tuple[str, str, object]]) -> DataFrame:
    """Per (name, SQL query, expected value): the query's first cell, compared
    NULL-safely as text with the expected value.

    Meant for aggregate queries (one row); every query runs in one job.
    """
    frames = []
    for name, query, expected in checks:
        result = spark.sql(query)
        first = result.select(F.col(f"`{result.columns[0]}`").cast("string").alias("observed")).limit(1)
        row = spark.range(1).select(F.lit(name).alias("check")).join(first, how="left")
        frames.append(row.select(
            "check", "observed", F.lit(None if expected is None else str(expected)).cast("string").alias("expected"),
        ))
    report = _union(frames)
    return report.withColumn("passed", F.col("observed").eqNullSafe(F.col("expected")))


def schema_diff(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    model: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Compare tables' column names (case-insensitive) and types to a model.

    Works on schemas only, so nothing is scanned.
    """
    actual = {}
    for name, df in tables.items():
        for f in df.schema.fields:
            actual[(name.lower(), f.name.lower())] = (name, f.name, f.dataType.simpleString())
    expected = {(t.lower(), c.lower()): (t, c, ty) for t, c, ty in model}
    rows = []
    for key in sorted(set(actual) | set(expected)):
        a = actual.get(key)
        e = expected.get(key)
        table = (e or a)[0]
        column = (e or a)[1]
        exp_type = e[2] if e else None
        act_type = a[2] if a else None
        rows.append((table, column, exp_type, act_type,
                     bool(e and a and exp_type.lower() == act_type.lower())))
    schema = "table string, column string, expected_type string, actual_type string, passed boolean"
    return spark.createDataFrame(rows, schema)


def gate(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityCheckError` naming every failed check.

    The report is small (one row per check), so it is collected once.
    """
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(
            f"{r['check']}({r['table'] if 'table' in r.asDict() else ''})"
            f"={r['observed']}" for r in failed
        )
        raise QualityCheckError(f"{len(failed)} data-quality check(s) failed: {names}")
    return report.sparkSession.createDataFrame(rows, report.schema)
