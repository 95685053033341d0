"""Property checks against brute-force Python versions, on random made-up rows."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.text import array_to_text, text_to_array
from starloom.operators.windows import markers_at_or_after

ELEMENT = st.text(alphabet=st.sampled_from(list('ab ,{}"\\xé中')), max_size=6)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(ELEMENT, max_size=4)), min_size=1, max_size=6))
def test_list_text_round_trip(spark, lists):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "id int, f array<string>")
    back = {r.id: r.f for r in df.select("id", text_to_array(array_to_text("f")).alias("f")).collect()}
    assert back == dict(enumerate(lists))


def _brute_force(rows, tie_breakers):
    out = {}
    for r in rows:
        same_user = [m for m in rows if m[0] == r[0] and m[3] == "mark"]
        if tie_breakers:
            key = (r[1], r[2])
            out[r[4]] = sum(1 for m in same_user if (m[1], m[2]) >= key)
        else:
            out[r[4]] = sum(1 for m in same_user if m[1] >= r[1])
    return out


def test_running_counts_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice("uvw"), rng.randrange(0, 60), i, rng.choice(["mark", "play", "play"]), i)
            for i in range(300)]
    df = spark.createDataFrame(rows, "u string, ts long, seq long, page string, id long")
    mark = F.col("page") == "mark"
    for width in (1, 7, 1000):
        bucket = F.expr(f"ts div {width}")
        ranged = {r.id: r.n for r in markers_at_or_after(df, ["u"], "ts", mark, bucket, "n").collect()}
        by_row = {r.id: r.n for r in markers_at_or_after(df, ["u"], "ts", mark, bucket, "n",
                                                         tie_breakers=["seq"]).collect()}
        assert ranged == _brute_force(rows, False)
        assert by_row == _brute_force(rows, True)


def test_search_terms_match_brute_force(spark, sf001):
    import regex

    from starloom.functions.text import DEFAULT_STOP_WORDS
    from starloom.plans import rentals

    film = spark.read.parquet(f"{sf001}/film.parquet")
    got = {r.film_id: r.terms for r in rentals.film_search_terms(film).collect()}
    for r in film.select("film_id", "title", "description").collect():
        text = (r.title + " " + (r.description or "")).lower()
        want = sorted(set(regex.findall(r"[\p{L}\p{Nd}]+", text)) - set(DEFAULT_STOP_WORDS))
        assert got[r.film_id] == want


def test_access_log_parse_matches_brute_force(spark, sf001):
    import datetime as dt
    import re

    from starloom.functions.weblog import ACCESS_LOG_PATTERN, parse_access_log

    # made-up lines that hold the white space which parts fields inside the parser
    odd = ['a - - [01/Jul/2019:00:00:01 -0400] "GET /\x0b" 200 5\x0bmore\n\x0bmore', "\x0ba\x0bb\x0bc", "a\x0b$1", ""]
    lines = spark.read.parquet(f"{sf001}/access_log.parquet").union(spark.createDataFrame([(line,) for line in odd], "line string"))
    pattern = re.compile(ACCESS_LOG_PATTERN, re.ASCII)
    parsed = parse_access_log(lines).collect()
    assert len(parsed) == lines.count()
    for r in parsed:
        m = pattern.match(r.line)
        assert r.is_valid == bool(m)
        if not m:
            assert r.host is None and r.content_size is None
            continue
        host, _, _, stamp, method, endpoint, protocol, status, size = m.groups()
        assert (r.host, r.method, r.endpoint, r.protocol, r.response_code) == (
            host, method, endpoint, protocol, int(status))
        want_size = 0 if size == "-" else (int(size) if size.isdigit() and int(size) < 2 ** 63 else None)
        assert r.content_size == want_size
        try:
            when = dt.datetime.strptime(stamp, "%d/%b/%Y:%H:%M:%S %z").astimezone(dt.timezone.utc)
        except ValueError:
            when = None
        got = r.date_time.replace(tzinfo=dt.timezone.utc) if r.date_time else None
        assert got == (when.replace(tzinfo=dt.timezone.utc) if when else None)
