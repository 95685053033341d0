"""Compare a Spark result with equivalent SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    return repr(tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in row))


def normalize(rows, columns=None):
    out = []
    for r in rows:
        vals = [r[c] for c in columns] if columns else list(r)
        out.append(tuple(_norm(x) for x in vals))
    return sorted(out, key=_sort_key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return normalize([tuple(r) for r in df.collect()])


def sql_rows(con, sql):
    return normalize(con.execute(sql).fetchall())


def assert_same(df, con, sql, ignore=()):
    """Same multiset of rows; columns in ``ignore`` are dropped from both."""
    cols = [c for c in df.columns if c not in ignore]
    got = spark_rows(df.select(*cols))
    rel = con.sql(sql)
    names = [c for c in rel.columns if c not in ignore]
    want = normalize(rel.fetchall(), None) if not ignore else normalize(
        [dict(zip(rel.columns, r)) for r in rel.fetchall()], names
    )
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert _same(a, b), f"first difference:\n spark  {a}\n oracle {b}"


def plan_text(df, mode: str = "formatted") -> str:
    """The text of ``df.explain(mode)``."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
