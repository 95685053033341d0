"""Listening questions, web visits, facts tables and business rules, against SQL and small rows with known results."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from starloom.operators.quality import QualityCheckError
from starloom.plans import facts, listening, quality, weblog
from tests.oracle import assert_same, duckdb_over, spark_rows

CASES = [
    (listening.playlist_lookup_job, listening.PLAYLIST_LOOKUP_SQL, ()),
    (listening.user_level_history_job, listening.USER_LEVEL_HISTORY_SQL, ()),
    (listening.song_title_search_job, listening.SONG_TITLE_SEARCH_SQL, ()),
    (listening.session_header_split_job, listening.SESSION_HEADER_SPLIT_SQL, ("header_id",)),
    (facts.measure_summary_report_job, facts.MEASURE_SUMMARY_REPORT_SQL, ()),
    (quality.rental_expectations_gate_job, quality.RENTAL_EXPECTATIONS_GATE_SQL, ()),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, sf001, odd, which, job, sql, ignore):
    root = sf001 if which == "sf0.01" else odd
    assert_same(job(spark, root), duckdb_over(root), sql, ignore)


def test_headers_and_events_restore_the_log(spark, odd, tmp_path):
    log = spark.read.parquet(f"{odd}/log_data.parquet")
    headers, events = listening.split_session_headers(log, str(tmp_path))
    assert spark_rows(listening.restore_log(headers, events).select(*log.columns)) == spark_rows(log)
    assert headers.select("header_id").distinct().count() == headers.count()


def test_catalog_keeps_every_name_and_song_once(spark, tmp_path):
    # made-up songs for the test; the second one was delivered twice
    songs = [("s2", "B \u00e9 \"x\" ", "a", " Ann", 1.5, 0, "f1"), ("s1", "A", "a", "ann", 2.12345, 1999, "f2"),
             ("s1", "A", "a", "ann", 2.12345, 1999, "f3")]
    spark.createDataFrame(songs, "song_id string, title string, artist_id string, artist_name string, duration double, "
                                 "year bigint, file_path string").write.parquet(f"{tmp_path}/song_data.parquet")
    (row,) = listening.artist_catalog_documents_job(spark, str(tmp_path)).collect()
    assert row.names == [" Ann", "ann"]
    assert [tuple(s) for s in row.songs] == [
        ("s1", "A", 1999, Decimal("2.12345")), ("s2", "B \u00e9 \"x\" ", 0, Decimal("1.50000"))]


def test_visits_match_a_pass_over_sorted_requests(spark, sf001):
    parsed = weblog.parse_access_log_job(spark, sf001)
    rows = parsed.filter("is_valid AND date_time IS NOT NULL").select("host", "date_time", "content_size").collect()
    for pause in (timedelta(minutes=30), timedelta(0), timedelta(days=2)):
        want, last = {}, {}
        for host, at, size in sorted((r.host, r.date_time, r.content_size or 0) for r in rows):
            number, ended = last.get(host, (0, datetime.min))
            number += ended == datetime.min or at - ended > pause
            last[host] = number, at
            started, _, n, total = want.get((host, number), (at, at, 0, 0))
            want[host, number] = started, at, n + 1, total + size
        got = {(r.host, r.visit): (r.started, r.ended, r.requests, r.bytes) for r in weblog.visits(parsed, pause).collect()}
        assert got == want


def test_strict_expectations_name_all_that_differ(spark, odd):
    checks = [("one", "SELECT 1", 2), ("two", "SELECT 2", 2), ("three", "SELECT 3", 4)]
    with pytest.raises(QualityCheckError, match="one.*three"):
        quality.rental_expectations_gate_job(spark, odd, strict=True, checks=checks)
