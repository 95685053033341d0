"""Physical plans: pushdown, pruning, broadcast placement, no Python in the hot path."""

from __future__ import annotations

import pytest

from starloom.operators import quality
from starloom.plans import music, sales, ssb, weblog
from tests.oracle import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_text(sales.revenue_by_title_month_city_job(spark, sf001))
    payment_scan = [blk for blk in plan.split("\n\n") if "payment.parquet" in blk][0]
    assert "PushedFilters: [IsNotNull(rental_id)" in payment_scan
    assert "staff_id" not in payment_scan and "payment_id" not in payment_scan
    plan = plan_text(music.plays_by_hour_job(spark, sf001))
    assert "EqualTo(page,NextSong)" in plan
    assert "ReadSchema: struct<page:string,ts:bigint>" in plan


def test_fixed_catalogue_is_broadcast(spark, sf001):
    plan = plan_text(sales.olap_base_cube_job(spark, sf001), "simple")
    assert "BroadcastExchange" in plan


def test_phase_window_is_split_by_time_bucket(spark, sf001):
    plan = plan_text(music.listening_phases_range_job(spark, sf001), "simple")
    window_lines = [ln for ln in plan.splitlines() if "Window [sum(_mk" in ln]
    assert window_lines and "_bkt" in window_lines[0]


def test_expected_values_check(spark, sf001):
    spark.read.parquet(f"{sf001}/film.parquet").createOrReplaceTempView("film_check")
    report = quality.expected_values(spark, [
        ("films", "SELECT count(*) FROM film_check", spark.table("film_check").count()),
        ("no_films", "SELECT film_id FROM film_check WHERE film_id < 0", None),
        ("wrong", "SELECT count(*) FROM film_check", -1),
    ])
    got = {r.check: r.passed for r in report.collect()}
    assert got == {"films": True, "no_films": True, "wrong": False}


def test_access_log_lines_are_matched_once(spark, sf001):
    plan = plan_text(weblog.parse_access_log_job(spark, sf001), "simple")
    assert plan.count("regexp_replace(") == 1 and "regexp_extract" not in plan


def test_buckets_follow_the_size_of_the_input(spark, sf001):
    lineitem = spark.read.parquet(f"{sf001}/lineitem.parquet")
    assert ssb.bucket_count(lineitem) == 8
    assert 100 < ssb.bucket_count(lineitem, 5_000) < ssb.bucket_count(lineitem, 500) <= ssb.MAX_BUCKETS
