"""Sales star and OLAP reports against their equivalent SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans import sales
from starloom.sources.tables import read_table
from tests.oracle import assert_same, duckdb_over, plan_text

CASES = [
    (sales.revenue_by_title_month_city_job, sales.REVENUE_BY_TITLE_MONTH_CITY_SQL, ()),
    (sales.revenue_by_title_month_city_star_job, sales.REVENUE_BY_TITLE_MONTH_CITY_SQL, ()),
    (sales.sales_star_fact_job, sales.SALES_FACT_SQL, ()),
    (sales.sales_star_dim_date_job, sales.SALES_DIM_DATE_SQL, ()),
    (sales.sales_star_dim_customer_job, sales.SALES_DIM_CUSTOMER_SQL, ()),
    (sales.sales_star_dim_movie_job, sales.SALES_DIM_MOVIE_SQL, ()),
    (sales.sales_star_dim_store_job, sales.SALES_DIM_STORE_SQL, ()),
    (sales.top_grossing_films_job, sales.TOP_GROSSING_FILMS_SQL, ()),
    (sales.top_grossing_cities_job, sales.TOP_GROSSING_CITIES_SQL, ()),
    (sales.olap_base_cube_job, sales.OLAP_BASE_CUBE_SQL, ()),
    (sales.olap_slice_job, sales.OLAP_SLICE_SQL, ()),
    (sales.olap_dice_job, sales.OLAP_DICE_SQL, ()),
    (sales.olap_roll_up_job, sales.OLAP_ROLL_UP_SQL, ()),
    (sales.olap_drill_down_job, sales.OLAP_DRILL_DOWN_SQL, ()),
    (sales.olap_grouping_sets_job, sales.OLAP_GROUPING_SETS_SQL, ()),
    (sales.olap_cube_job, sales.OLAP_CUBE_SQL, ()),
    (sales.olap_union_all_job, sales.OLAP_UNION_ALL_SQL, ()),
]


@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, sf001, odd, job, sql, ignore, which):
    root = sf001 if which == "sf0.01" else odd
    assert_same(job(spark, root), duckdb_over(root), sql, ignore)


def test_star_equals_normalized(spark, sf001):
    tables = [read_table(spark, sf001, n) for n in ("payment", "rental", "inventory", "film", "renter")]
    normalized = sales.revenue_by_title_month_city(*tables)
    star = sales.revenue_by_title_month_city_star_job(spark, sf001)
    assert normalized.exceptAll(star).count() == 0
    assert star.exceptAll(normalized).count() == 0


def test_cube_equals_grouping_sets_and_union(spark, sf001):
    cube = sales.olap_cube_job(spark, sf001)
    sets = sales.olap_grouping_sets_job(spark, sf001)
    assert cube.exceptAll(sets).count() == 0 and sets.exceptAll(cube).count() == 0
    union = sales.olap_union_all_job(spark, sf001)
    as_text = cube.select(F.col("month").cast("string").alias("month"), "country", "revenue")
    assert union.exceptAll(as_text).count() == 0 and as_text.exceptAll(union).count() == 0


def test_fact_keys_unique(spark, sf001):
    fact = sales.sales_star_fact_job(spark, sf001)
    assert fact.select("sales_key").distinct().count() == fact.count()


def test_cube_plan_is_one_pass(spark, sf001):
    plan = plan_text(sales.olap_cube_job(spark, sf001))
    assert "Expand" in plan
