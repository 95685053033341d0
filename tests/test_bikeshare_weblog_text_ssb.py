"""Bike share, access logs, text counts and SSB queries against equivalent SQL."""

from __future__ import annotations

import re
import time

import pytest

from starloom.functions.weblog import parse_access_log
from starloom.plans import ssb
from tests.oracle import  plan_text


def test_access_log_edge_lines(spark):
    # made-up log lines for the test: a dash size, a missing protocol, junk
    lines = [
        'h1 - - [01/Jul/2019:00:00:01 -0400] "GET /a HTTP/1.0" 200 -',
        'h2 - - [01/Jul/2019:00:00:02 -0400] "GET /b" 404 12',
        "not a log line",
        'h3 - - [31/Jun/2019:00:00:02 -0400] "GET /c HTTP/1.0" 200 99999999999',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = {r.line: r for r in parse_access_log(df).collect()}
    assert rows[lines[0]].content_size == 0 and rows[lines[0]].protocol == "HTTP/1.0"
    assert rows[lines[1]].protocol == "" and rows[lines[1]].response_code == 404
    junk = rows[lines[2]]
    assert junk.is_valid is False and junk.host is None
    assert rows[lines[3]].date_time is None and rows[lines[3]].content_size == 99999999999


def _proper_nouns_brute_force(texts):
    import re
    from collections import Counter

    edge = re.compile(r"^[^\w]+|[^\w]+$")
    counts = Counter()
    for t in texts:
        if t is None:
            continue
        pieces = re.split(r"[ \t\n\r\f\v]+", t)
        first_seen = False
        for i, p in enumerate(pieces):
            tok = edge.sub("", p.replace("_", "\x00")).replace("\x00", "_")
            tok = re.sub(r"^[_]+|[_]+$", "", tok)
            tok = edge.sub("", tok)
            if not tok:
                continue
            if not first_seen:
                first_seen = True
                continue
            prev = pieces[i - 1] if i > 0 else ""
            if tok[0].isupper() and tok[0].isalpha() and not prev.endswith((".", "!", "?")):
                counts[tok] += 1
    return counts


def test_colocated_join_has_no_exchange(spark, sf001):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(ssb.ssb_colocated_revenue_job(spark, sf001), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning(l_partkey" not in plan
    assert "Exchange hashpartitioning(p_partkey" not in plan


def test_colocated_tables_have_one_file_per_bucket(spark, sf001, tmp_path):
    lineitem, orders, part = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("lineitem", "orders", "part"))
    *tables, calendar = ssb.write_colocated(spark, lineitem, orders, part, f"{tmp_path}/layout-files", buckets=5)
    assert [len(table.inputFiles()) for table in tables] == [5, 5]
    assert len(calendar.inputFiles()) == 1


def test_year_reaches_the_scan_of_orders(spark, sf001):
    assert "GreaterThanOrEqual(o_orderdate,1997-01-01" in plan_text(ssb.ssb_discount_revenue_job(spark, sf001))


def _names_brute_force(texts):
    """Walks the pieces of each text and gathers runs of neighbouring proper nouns."""
    found = {}
    for doc, value in enumerate(texts):
        pieces = re.split(r"\s+", value or "")
        runs, run, previous, started = [], [], "", False
        for piece in pieces:
            word = re.sub(r"^[\W_]+|[\W_]+$", "", piece)
            proper = started and word[:1].isupper() and previous[-1:] not in (".", "!", "?")
            if run and (not proper or not piece[0].isalnum()):
                runs.append(run)
                run = []
            if proper:
                run.append(word)
                if not piece[-1].isalnum():
                    runs.append(run)
                    run = []
            started, previous = started or bool(word), piece
        for names in runs + [run]:
            if len(names) > 1:
                found.setdefault(" ".join(names), []).append(doc)
    return {name: (len(set(docs)), len(docs)) for name, docs in found.items()}


#: Made-up text of 60,000 words; work for each pair of its words would take minutes.
LONG_TEXT = "we met Anna Berg there. " * 12_000
