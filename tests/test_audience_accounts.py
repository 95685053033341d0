"""Audience and account questions against equivalent SQL, and on small made-up tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans import accounts, audience
from starloom.plans.rentals import RECORD_COLUMNS
from starloom.streaming.incremental import LOG_DDL
from tests.oracle import assert_same, duckdb_over

CASES = [
    (audience.listener_retention_job, audience.LISTENER_RETENTION_SQL),
    (audience.upgrade_funnel_job, audience.UPGRADE_FUNNEL_SQL),
    (audience.songs_played_together_job, audience.SONGS_PLAYED_TOGETHER_SQL),
    (accounts.renter_history_job, accounts.RENTER_HISTORY_SQL),
    (accounts.rental_payment_reconciliation_job, accounts.RENTAL_PAYMENT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, sf001, odd, job, sql, which):
    root = sf001 if which == "sf0.01" else odd
    assert_same(job(spark, root), duckdb_over(root), sql)


def _log(spark, rows):
    """Made-up log lines of (user, ts, page)."""
    columns = [c.split()[0] for c in LOG_DDL.split(", ")]
    lines = [{"userId": user, "ts": ts, "page": page, "sessionId": 1} for user, ts, page in rows]
    return spark.createDataFrame([tuple(line.get(c) for c in columns) for line in lines], LOG_DDL)


def test_funnel_takes_later_visits_of_recurring_pages(spark):
    log = _log(spark, [("1", 5, "A"), ("1", 5, "B"), ("1", 9, "A"), ("1", 10, "B"), ("1", 10, "A"), ("1", 11, "A"),
                       ("2", 1, "B"), ("2", 2, "A"), ("3", 1, "A"), ("3", 2, "B"), ("3", 3, "A"), ("", 1, "A")])
    assert [tuple(r) for r in audience.page_funnel(log.union(log), ["A", "B", "A", "C"]).collect()] == [
        (1, "A", 3), (2, "B", 2), (3, "A", 2), (4, "C", 0)]
    assert [r["users"] for r in audience.page_funnel(log.limit(0)).collect()] == [0, 0, 0]


def test_weeks_begin_on_monday(spark):
    day = 86_400_000
    log = _log(spark, [("1", 3 * day, "NextSong"), ("1", 4 * day - 1, "NextSong"), ("1", 4 * day, "NextSong"), ("2", 18 * day, "NextSong"), ("2", 4 * day, "NextSong")])
    found = sorted((str(r[0]), *r[1:]) for r in audience.listener_retention(log).collect())
    assert found == [("1969-12-29", 0, 1, 1), ("1969-12-29", 1, 1, 1), ("1970-01-05", 0, 1, 1), ("1970-01-05", 2, 1, 1)]


def test_history_of_records(spark, tmp_path):
    def records(*rows):
        """Made-up records that differ in the e-mail address."""
        columns = [F.col("email") if c == "email" else F.lit(None).cast("string" if c != "store_id" else "long").alias(c) for c in RECORD_COLUMNS]
        return spark.createDataFrame(rows, "customer_id long, from_change long, email string").select("customer_id", "from_change", *columns)

    path = f"{tmp_path}/history"
    accounts.apply_records(spark, path, records((1, None, "a"), (2, None, None)))
    changes = records((1, 3, "a"), (1, 4, "b"), (1, 5, "b"), (1, 7, "a"), (2, 6, ""), (3, 8, None))
    for batch in (changes, changes, changes.limit(0), records((1, 9, "a"))):
        found = accounts.apply_records(spark, path, batch)
        assert sorted((r["customer_id"], r["version"], r["email"], r["from_change"], r["to_change"], r["is_current"]) for r in found.collect()) == [
            (1, 1, "a", None, 4, False), (1, 2, "b", 4, 7, False), (1, 3, "a", 7, None, True),
            (2, 1, None, None, 6, False), (2, 2, "", 6, None, True), (3, 1, None, 8, None, True)]


def test_song_pairs_are_not_sent_whole(spark, tmp_path):
    """Pairs far outnumber plays, so no join may gather them to send them to every task."""
    _log(spark, [("1", 1, "NextSong")]).write.parquet(f"{tmp_path}/log")
    plan = audience.songs_played_together(spark.read.parquet(f"{tmp_path}/log"))._jdf.queryExecution().executedPlan().toString()
    sent = None
    for line in plan.splitlines():
        depth = line.find("- ")
        if sent is not None and depth <= sent:
            sent = None
        if "BroadcastExchange" in line:
            sent = depth if sent is None else sent
        assert sent is None or "Generate" not in line, plan
