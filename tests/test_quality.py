"""Quality reports against equivalent SQL, and gate behaviour."""

from __future__ import annotations

import pytest

from starloom.operators import quality
from starloom.plans import quality as reports
from tests.oracle import assert_same, duckdb_over

CASES = [
    (reports.duplicate_keys_report_job, reports.DUPLICATE_KEYS_REPORT_SQL),
    (reports.orphan_rows_report_job, reports.ORPHAN_ROWS_REPORT_SQL),
    (reports.domain_violations_report_job, reports.DOMAIN_VIOLATIONS_REPORT_SQL),
    (reports.null_counts_report_job, reports.NULL_COUNTS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, sf001, odd, job, sql, which):
    root = sf001 if which == "sf0.01" else odd
    assert_same(job(spark, root), duckdb_over(root), sql)


def test_schema_check_passes_on_source_tables(spark, sf001):
    rows = reports.schema_check_report_job(spark, sf001).collect()
    assert rows and all(r.passed for r in rows), [r for r in rows if not r.passed]


def test_schema_check_reports_drift(spark):
    df = spark.createDataFrame([(1, "x")], "ID bigint, extra string")
    model = [("t", "id", "int"), ("t", "name", "string")]
    got = {(r.column.lower(), r.expected_type, r.actual_type, r.passed)
           for r in quality.schema_diff(spark, {"t": df}, model).collect()}
    assert got == {("id", "int", "bigint", False), ("name", "string", None, False),
                   ("extra", None, "string", False)}


def test_gate_runs_every_check_and_names_failures(spark):
    empty = spark.createDataFrame([], "k int")
    full = spark.createDataFrame([(1,), (None,)], "k int")
    report = quality.has_rows({"a": empty, "b": full}).unionByName(
        quality.null_keys({"a": (empty, ["k"]), "b": (full, ["k"])}))
    with pytest.raises(quality.QualityCheckError) as err:
        quality.gate(report)
    assert "has_rows(a)" in str(err.value) and "not_null(b)" in str(err.value)
