"""Customers' records over time, and rentals set against what was paid for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.joins import bounded
from starloom.operators.loads import merge_ranges, number_range
from starloom.plans.rentals import CUSTOMERS_PER_RANGE, RECORD_COLUMNS, late_fee
from starloom.plans.sales import MONEY
from starloom.session import ensure_utc, work_dir
from starloom.sources.tables import read_table


def _load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_table(spark, root, name) for name in names]


def record_versions(records: DataFrame) -> DataFrame:
    """One row per version of each customer's record, from all known records in order of ``from_change``.

    A record opens a version if any of its values differs from the one before; NULL equals
    NULL only.  The record without a change comes first.
    """
    by_change = Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("from_change"))
    values = F.struct(*RECORD_COLUMNS)
    marked = records.select("customer_id", "from_change", *RECORD_COLUMNS, F.lag(values).over(by_change).alias("before"))
    opened = marked.filter(F.col("before").isNull() | ~F.col("before").eqNullSafe(values))
    following = F.lead("from_change").over(by_change)
    return opened.select(
        "customer_id", F.row_number().over(by_change).cast("int").alias("version"), *RECORD_COLUMNS, "from_change",
        following.alias("to_change"), following.isNull().alias("is_current"))


def apply_records(spark: SparkSession, path: str, records: DataFrame) -> DataFrame:
    """Add customer records (customer_id, from_change and the record's columns) to the history table at ``path``.

    Records that are known already add no version.  Batches must come in order of their changes.
    """
    def merge(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
        return record_versions(batch if stored is None else stored.select(batch.columns).unionByName(batch))

    return merge_ranges(spark, path, records, merge, number_range("customer_id", CUSTOMERS_PER_RANGE))


def reconcile_payments(rental: DataFrame, payment: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """What each rental should have cost against what was paid for it.

    Payments for unknown rentals have a row of their own, and those without a
    rental share one, so no payment is lost.  ``by_others`` counts payments by
    customers other than the rental's.
    """
    prices = bounded(film.select("film_id", "rental_rate", "rental_duration"))
    known = (rental.select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date")
             .join(inventory.select("inventory_id", "film_id"), "inventory_id", "left").join(prices, "film_id", "left")
             .select("rental_id", "customer_id", (F.col("rental_rate") + late_fee()).cast(MONEY).alias("due")))
    by_payer = payment.groupBy("rental_id", F.col("customer_id").alias("payer")).agg(F.sum("amount").alias("paid"), F.count("*").alias("payments"))
    joined = known.join(by_payer, "rental_id", "full_outer")
    others = F.when(F.col("payer") != F.col("customer_id"), F.col("payments"))
    rows = joined.groupBy("rental_id", "customer_id", "due").agg(
        F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("paid"), F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
        F.coalesce(F.sum(others), F.lit(0)).alias("by_others"))
    return rows.select("rental_id", "customer_id", "due", "paid", (F.col("paid") - F.col("due")).cast(MONEY).alias("balance"), "payments", "by_others")


def renter_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of all customer records: those stored first, then their changes."""
    renter, changes = _load(spark, root, "renter", "renter_change")
    path = work_dir(spark, "renter_history") + "/renter_history"
    apply_records(spark, path, renter.select("customer_id", F.lit(None).cast("long").alias("from_change"), *RECORD_COLUMNS))
    return apply_records(spark, path, changes.select("customer_id", F.col("change_id").alias("from_change"), *RECORD_COLUMNS))


def rental_payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_payments(*_load(spark, root, "rental", "payment", "inventory", "film"))


# ---------------------------------------------------------------- equivalent SQL

RENTER_HISTORY_SQL = f"""
WITH records AS (
  SELECT customer_id, NULL::BIGINT AS from_change, {", ".join(RECORD_COLUMNS)} FROM renter
  UNION ALL SELECT customer_id, change_id, {", ".join(RECORD_COLUMNS)} FROM renter_change),
told AS (SELECT *, concat_ws('|', {", ".join(f"coalesce('+' || {c}, '-')" for c in RECORD_COLUMNS)}) AS content FROM records),
opened AS (
  SELECT * FROM told
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id ORDER BY from_change NULLS FIRST))
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, {", ".join(RECORD_COLUMNS)}, from_change,
       lead(from_change) OVER w AS to_change, lead(from_change) OVER w IS NULL AS is_current
FROM opened WINDOW w AS (PARTITION BY customer_id ORDER BY from_change NULLS FIRST)
"""

RENTAL_PAYMENT_RECONCILIATION_SQL = """
WITH due AS (
  SELECT r.rental_id, r.customer_id, CAST(f.rental_rate + CASE WHEN r.return_date IS NOT NULL THEN GREATEST(
             floor((epoch(r.return_date) - epoch(r.rental_date)) / 86400 - f.rental_duration), 0) ELSE 0 END AS DECIMAL(18,2)) AS due
  FROM rental r LEFT JOIN inventory i USING (inventory_id) LEFT JOIN film f USING (film_id)),
paid AS (
  SELECT p.rental_id, sum(p.amount) AS paid, count(*) AS payments, count(*) FILTER (p.customer_id <> r.customer_id) AS by_others
  FROM payment p LEFT JOIN rental r USING (rental_id) GROUP BY p.rental_id)
SELECT coalesce(due.rental_id, paid.rental_id) AS rental_id, customer_id, due, CAST(coalesce(paid, 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(paid, 0) - due AS DECIMAL(18,2)) AS balance, coalesce(payments, 0) AS payments, coalesce(by_others, 0) AS by_others
FROM due FULL JOIN paid ON due.rental_id = paid.rental_id
"""
