"""Rental-database reports against their equivalent SQL, plus edge cases."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from starloom.plans import rentals
from tests.oracle import assert_same, duckdb_over

CASES = [
    (rentals.customer_list_job, rentals.CUSTOMER_LIST_SQL),
    (rentals.film_list_job, rentals.FILM_LIST_SQL),
    (rentals.film_list_capitalized_job, rentals.FILM_LIST_CAPITALIZED_SQL),
    (rentals.actor_info_job, rentals.ACTOR_INFO_SQL),
    (rentals.sales_by_category_job, rentals.SALES_BY_CATEGORY_SQL),
    (rentals.sales_by_store_job, rentals.SALES_BY_STORE_SQL),
    (rentals.renters_per_district_job, rentals.RENTERS_PER_DISTRICT_SQL),
    (rentals.inventory_in_stock_job, rentals.INVENTORY_IN_STOCK_SQL),
    (rentals.film_stock_job, rentals.FILM_STOCK_SQL),
    (rentals.inventory_holder_job, rentals.INVENTORY_HOLDER_SQL),
    (rentals.customer_balance_job, rentals.CUSTOMER_BALANCE_SQL),
    (rentals.rewards_report_job, rentals.REWARDS_REPORT_SQL),
    (rentals.avg_payment_by_title_in_range_job, rentals.AVG_PAYMENT_BY_TITLE_IN_RANGE_SQL),
    (rentals.film_search_terms_job, rentals.FILM_SEARCH_TERMS_SQL),
    (rentals.rental_denormalized_job, rentals.RENTAL_DENORMALIZED_SQL),
    (rentals.film_features_1nf_job, rentals.FILM_FEATURES_1NF_SQL),
    (rentals.staff_list_job, rentals.STAFF_LIST_SQL),
    (rentals.large_purchases_job, rentals.LARGE_PURCHASES_SQL),
    (rentals.cascade_customer_merge_job, rentals.CASCADE_CUSTOMER_MERGE_SQL),
    (rentals.film_copies_job, rentals.FILM_COPIES_SQL),
    (rentals.rental_suggestions_job, rentals.RENTAL_SUGGESTIONS_SQL),
    (rentals.renter_upsert_stamped_job, rentals.RENTER_UPSERT_STAMPED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, sf001, odd, job, sql, which):
    root = sf001 if which == "sf0.01" else odd
    assert_same(job(spark, root), duckdb_over(root), sql)


def test_store_city_lookup(spark, sf001):
    assert_same(rentals.store_city_lookup_job(spark, sf001), duckdb_over(sf001),
                rentals.STORE_CITY_LOOKUP_SQL)


def test_store_city_lookup_fails_on_unknown_store(spark):
    # made-up copies and stores for the test
    inventory = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "inventory_id bigint, store_id bigint")
    store = spark.createDataFrame([(10, "Aville")], "store_id bigint, city string")
    with pytest.raises(Exception, match="no store_id in lookup"):
        rentals.store_city_lookup(inventory, store).collect()


def test_stock_states(spark):
    # made-up copies and rentals for the test
    inventory = spark.createDataFrame([(1, 7, 1), (2, 7, 1), (3, 7, 1)],
                                      "inventory_id bigint, film_id bigint, store_id bigint")
    t = dt.datetime(2022, 1, 1)
    rental = spark.createDataFrame(
        [(10, 2, 5, t, t), (11, 3, 6, t, None), (12, 3, 4, t, None)],
        "rental_id bigint, inventory_id bigint, customer_id bigint, rental_date timestamp_ntz, "
        "return_date timestamp_ntz")
    stock = {r.inventory_id: r.in_stock for r in rentals.inventory_in_stock(inventory, rental).collect()}
    assert stock == {1: True, 2: True, 3: False}
    holders = {r.inventory_id: r.customer_id for r in rentals.inventory_holder(inventory, rental).collect()}
    assert holders == {1: None, 2: None, 3: 6}
    (row,) = rentals.film_stock(inventory, rental).collect()
    assert (row.in_stock, row.out_of_stock) == (2, 1)


def test_rewards_threshold_zero_raises(spark, sf001):
    payment = spark.read.parquet(f"{sf001}/payment.parquet")
    renter = spark.read.parquet(f"{sf001}/renter.parquet")
    with pytest.raises(ValueError):
        rentals.rewards_report(payment, renter, 0, decimal.Decimal("1"), dt.date(2022, 10, 15))


def test_rewards_at_threshold_excluded(spark):
    # made-up payments and customers for the test
    payment = spark.createDataFrame(
        [(1, decimal.Decimal("3.00"), dt.datetime(2022, 7, 3, tzinfo=dt.timezone.utc)),
         (1, decimal.Decimal("2.00"), dt.datetime(2022, 7, 9, tzinfo=dt.timezone.utc)),
         (2, decimal.Decimal("4.00"), dt.datetime(2022, 7, 3, tzinfo=dt.timezone.utc)),
         (2, decimal.Decimal("4.00"), dt.datetime(2022, 7, 30, tzinfo=dt.timezone.utc))],
        "customer_id bigint, amount decimal(5,2), payment_date timestamp")
    renter = spark.createDataFrame([(1, "A", "B", None), (2, "C", "D", "c@d")],
                                   "customer_id bigint, first_name string, last_name string, email string")
    got = rentals.rewards_report(payment, renter, 1, decimal.Decimal("5.00"), dt.date(2022, 10, 15)).collect()
    assert [r.customer_id for r in got] == [2]


def test_feature_lists_restore(spark, sf001):
    film = spark.read.parquet(f"{sf001}/film.parquet")
    _, lookup, normalized = rentals.film_features_1nf(film)
    restored = rentals.restore_feature_lists(normalized, lookup)
    original = film.filter(F.size("special_features") > 0).select("film_id", "special_features")
    assert restored.exceptAll(original).count() == 0 and original.exceptAll(restored).count() == 0


def test_people_match_without_spaces_and_case(spark):
    # made-up customers for the test
    renter = spark.createDataFrame([(1, "MaryAnn", "Lee", "a@b"), (3, " mary ANN", "L ee", "A@ b"), (4, "Mary Ann", "Lee", None),
                                    (5, "Mary\tAnn", "Lee", "a@b")], "customer_id long, first_name string, last_name string, email string")
    assert [tuple(r) for r in rentals.duplicate_customer_map(renter).collect()] == [(3, 1)]


def test_customer_merge_cascades(spark, sf001):
    report = rentals.cascade_customer_merge_job(spark, sf001)
    renter, rental, payment = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("renter", "rental", "payment"))
    _, new_renter, new_rental, new_payment = rentals.merge_duplicate_customers(renter, rental, payment)
    assert new_rental.count() == rental.count() and new_payment.count() == payment.count()
    old_ids = report.select(F.col("old_customer_id").alias("customer_id"))
    assert new_rental.join(old_ids, "customer_id", "left_semi").count() == 0
    assert new_renter.count() == renter.count() - report.count()


def test_referenced_parent_delete_is_refused(spark):
    parents = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    child = spark.createDataFrame([(2,), (3,)], "customer_id bigint")
    with pytest.raises(ValueError, match="still referenced"):
        rentals.refuse_referenced_deletes(parents, "customer_id", [(child, "customer_id")])
    rentals.refuse_referenced_deletes(parents.filter("customer_id = 1"), "customer_id", [(child, "customer_id")])


def test_refused_deletes_list_every_row(spark):
    parents = spark.createDataFrame([(i,) for i in range(30)], "customer_id long")
    children = spark.createDataFrame([(i % 15,) for i in range(60)], "payer long")
    with pytest.raises(ValueError, match="cannot delete 15 rows") as error:
        rentals.refuse_referenced_deletes(parents, "customer_id", [(children, "payer")])
    listed = spark.read.parquet(str(error.value).rsplit(" ", 1)[1])
    assert sorted(r.customer_id for r in listed.collect()) == list(range(15))
    rentals.refuse_referenced_deletes(parents.filter("customer_id >= 15"), "customer_id", [(children, "payer")])


def test_copies_of_wanted_films_only(spark, sf001):
    inventory, rental = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("inventory", "rental"))
    busiest = rentals.film_stock(inventory, rental).orderBy(F.desc("out_of_stock"), F.desc("in_stock")).first()
    wanted = spark.createDataFrame([(busiest["film_id"], busiest["store_id"]), (-1, -1), (None, 1)], "film_id long, store_id long")
    copies = rentals.copies_of(spark, wanted, inventory, rental)
    assert copies.filter("in_stock").count() == busiest["in_stock"]
    assert copies.filter("NOT in_stock").count() == busiest["out_of_stock"] > 0
