"""Film-rental sales star schema and the OLAP reports over it.

The normalized store database (payment, rental, inventory, film, renter,
store) becomes a star: ``factSales`` (one row per payment tied to a
rental) with date, customer, movie and store dimensions whose keys reuse the
source ids.  Reports either join the star or the normalized tables; both give
the same answer.

Scale notes: payment and rental are the large tables and meet in a
shuffle join on ``rental_id``; inventory and renter grow with the data and
are left to adaptive execution (broadcast only when measured small); film
and store are fixed catalogues and are broadcast.  Every aggregate is partial
before its shuffle, and top-k reports never sort the full input.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import array_to_text
from starloom.functions.time import date_key, is_weekend
from starloom.operators.joins import bounded
from starloom.operators.loads import replace_table
from starloom.operators.olap import cube_with_level, grouping_sets_with_level
from starloom.operators.topk import top_k
from starloom.session import ensure_utc, work_dir
from starloom.sources.tables import read_table

MONEY = "decimal(15,2)"


# ---------------------------------------------------------------- sales rows

def paid_rentals(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments linked by rental_id to a rental and by inventory_id to a copy.

    Payments without a rental, or whose rental or copy is missing, drop out.
    Columns: payment_id, customer_id (the payment's), amount, payment_date,
    rental_id, inventory_id, film_id, store_id.
    """
    p = payment.select("payment_id", "customer_id", "rental_id", "amount", "payment_date")
    r = rental.select("rental_id", "inventory_id")
    i = inventory.select("inventory_id", "film_id", "store_id")
    return p.join(r, "rental_id").join(i, "inventory_id")


def revenue_per_copy(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payment sums per copy, then the copy's film and store.

    Summing right after the rental join combines a popular copy's payments
    map-side, so the inventory join sees one row per copy instead of one
    per payment.  Decimal sums are exact, so summing again later gives the
    same totals.
    """
    p = payment.select("rental_id", "amount")
    r = rental.select("rental_id", "inventory_id")
    per_copy = p.join(r, "rental_id").groupBy("inventory_id").agg(F.sum("amount").alias("amount"))
    i = inventory.select("inventory_id", "film_id", "store_id")
    return per_copy.join(i, "inventory_id")


def sales_detail(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame, renter: DataFrame
) -> DataFrame:
    """Sales rows with film and renter attributes (the base cube's input)."""
    f = bounded(film.select("film_id", "title", "rating"))
    c = renter.select("customer_id", "city", "country", "district")
    rows = paid_rentals(payment, rental, inventory).join(f, "film_id").join(c, "customer_id")
    return rows.withColumns({
        "day": F.dayofmonth("payment_date").cast("int"),
        "month": F.month("payment_date").cast("int"),
    })


def store_sales(payment: DataFrame, rental: DataFrame, inventory: DataFrame, store: DataFrame) -> DataFrame:
    """Sales rows with the selling store's country and payment month.

    Unlike the per-title totals, summing per copy and month first would not
    shrink the rows (a copy is paid for about once a month), so the payment
    rows meet the store directly.
    """
    s = bounded(store.select("store_id", "country"))
    rows = paid_rentals(payment, rental, inventory).join(s, "store_id")
    return rows.withColumn("month", F.month("payment_date").cast("int"))


def _revenue() -> F.Column:
    return F.sum("amount").cast(MONEY).alias("revenue")


# ---------------------------------------------------------------- star schema

def dim_date(payment: DataFrame) -> DataFrame:
    """One row per distinct UTC payment date, with calendar parts."""
    d = payment.select(F.to_date("payment_date").alias("date")).distinct()
    return d.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").cast("int").alias("year"),
        F.quarter("date").cast("int").alias("quarter"),
        F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day"),
        F.weekofyear("date").cast("int").alias("week"),
        is_weekend("date").alias("is_weekend"),
    )


def dim_customer(renter: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Customers with their address flattened in, stamped with the load date."""
    stamp = F.lit(as_of) if as_of else F.current_date()
    return renter.select(
        F.col("customer_id").alias("customer_key"),
        "customer_id", "first_name", "last_name", "email", "address", "address2",
        "district", "city", "country", "postal_code", "phone",
        F.col("active").cast("int").alias("active"),
        F.col("create_date").cast("timestamp_ntz").alias("create_date"),
        stamp.alias("start_date"),
        stamp.alias("end_date"),
    )


def dim_movie(film: DataFrame) -> DataFrame:
    """Films with language names and the feature list rendered as array text."""
    return film.select(
        F.col("film_id").alias("movie_key"),
        "film_id", "title", "description",
        F.col("release_year").cast("int").alias("release_year"),
        "language", "original_language",
        F.col("rental_duration").cast("int").alias("rental_duration"),
        F.col("length").cast("int").alias("length"),
        "rating",
        array_to_text("special_features").alias("special_features"),
    )


def dim_store(store: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    stamp = F.lit(as_of) if as_of else F.current_date()
    return store.select(
        F.col("store_id").alias("store_key"),
        "store_id", "address", "address2", "district", "city", "country", "postal_code",
        "manager_first_name", "manager_last_name",
        stamp.alias("start_date"),
        stamp.alias("end_date"),
    )


def fact_sales(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per payment tied to a rental.

    The fact's grain is the payment, so the payment id serves as the sales
    key: unique per row, stable across reruns and retries.
    """
    rows = paid_rentals(payment, rental, inventory)
    return rows.select(
        F.col("payment_id").alias("sales_key"),
        date_key(F.to_date("payment_date")).alias("date_key"),
        F.col("customer_id").alias("customer_key"),
        F.col("film_id").alias("movie_key"),
        F.col("store_id").alias("store_key"),
        F.col("amount").alias("sales_amount"),
    )


def sales_star(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
    renter: DataFrame, store: DataFrame, as_of: _dt.date | None = None,
) -> dict[str, DataFrame]:
    return {
        "dimDate": dim_date(payment),
        "dimCustomer": dim_customer(renter, as_of),
        "dimMovie": dim_movie(film),
        "dimStore": dim_store(store, as_of),
        "factSales": fact_sales(payment, rental, inventory),
    }


def write_star(star: dict[str, DataFrame], out: str) -> dict[str, str]:
    """Write each star table as Parquet under ``out``; returns the paths."""
    paths = {}
    for name, df in star.items():
        paths[name] = f"{out.rstrip('/')}/{name}"
        replace_table(df, paths[name])
    return paths


# ---------------------------------------------------------------- reports

def revenue_by_title_month_city_star(star: dict[str, DataFrame]) -> DataFrame:
    """Revenue by title, payment month and customer city from the star."""
    fact = star["factSales"]
    movie = star["dimMovie"].select("movie_key", "title")
    cust = star["dimCustomer"].select("customer_key", "city")
    dates = star["dimDate"].select("date_key", "month")
    rows = fact.join(bounded(movie), "movie_key").join(cust, "customer_key").join(dates, "date_key")
    return rows.groupBy("title", "month", "city").agg(
        F.sum("sales_amount").cast(MONEY).alias("revenue")
    )


def revenue_by_title_month_city(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame, renter: DataFrame
) -> DataFrame:
    """The same report straight from the normalized tables."""
    rows = sales_detail(payment, rental, inventory, film, renter)
    return rows.groupBy("title", "month", "city").agg(_revenue())


def top_grossing_films(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame, k: int = 10
) -> DataFrame:
    f = bounded(film.select("film_id", "title"))
    per_title = revenue_per_copy(payment, rental, inventory).join(f, "film_id").groupBy("title").agg(_revenue())
    return top_k(per_title, [F.col("revenue").desc(), F.col("title").asc()], k)


def top_grossing_cities(payment: DataFrame, renter: DataFrame, k: int = 10) -> DataFrame:
    p = payment.select("customer_id", "amount")
    c = renter.select("customer_id", "city")
    per_city = p.join(c, "customer_id").groupBy("city").agg(_revenue())
    return top_k(per_city, [F.col("revenue").desc(), F.col("city").asc()], k)


def olap_base_cube(detail: DataFrame, k: int = 20) -> DataFrame:
    cells = detail.groupBy("day", "rating", "city").agg(_revenue())
    return top_k(cells, [F.col("revenue").desc(), F.col("day"), F.col("rating"), F.col("city")], k)


def olap_slice(detail: DataFrame, rating: str = "PG-13", k: int = 20) -> DataFrame:
    cells = detail.filter(F.col("rating") == rating).groupBy("day", "rating", "city").agg(_revenue())
    return top_k(cells, [F.col("revenue").desc(), F.col("day"), F.col("city")], k)


def olap_dice(
    detail: DataFrame,
    cities: Iterable[str] | DataFrame,
    ratings: Iterable[str] = ("PG-13", "PG"),
    days: Iterable[int] = (1, 15, 30),
    k: int = 20,
) -> DataFrame:
    """Restrict rating, day and city to sets; ``cities`` may be a one-column
    DataFrame of names (applied as a semi-join) or a literal set."""
    rows = detail.filter(F.col("rating").isin(list(ratings)) & F.col("day").isin(list(days)))
    if isinstance(cities, DataFrame):
        rows = rows.join(cities.select(F.col(cities.columns[0]).alias("city")), "city", "left_semi")
    else:
        rows = rows.filter(F.col("city").isin(list(cities)))
    cells = rows.groupBy("day", "city", "rating").agg(_revenue())
    return top_k(cells, [F.col("revenue").desc(), F.col("day"), F.col("city"), F.col("rating")], k)


def busiest_cities(renter: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` renter cities with the most customers (ties by name)."""
    counts = renter.groupBy("city").agg(F.count(F.lit(1)).alias("n")).filter(F.col("city").isNotNull())
    return counts.orderBy(F.col("n").desc(), F.col("city")).limit(n).select("city")


def olap_roll_up(detail: DataFrame, k: int = 20) -> DataFrame:
    cells = detail.groupBy("day", "rating", "country").agg(_revenue())
    return top_k(cells, [F.col("revenue").desc(), F.col("day"), F.col("rating"), F.col("country")], k)


def olap_drill_down(detail: DataFrame, k: int = 20) -> DataFrame:
    cells = detail.groupBy("day", "district", "rating").agg(_revenue())
    return top_k(cells, [F.col("revenue").desc(), F.col("day"), F.col("district"), F.col("rating")], k)


def olap_grouping_sets(rows: DataFrame) -> DataFrame:
    out = grouping_sets_with_level(
        rows, [[], ["month"], ["country"], ["month", "country"]], ["month", "country"], [_revenue()]
    )
    return out.select("month", "country", "level", "revenue")


def olap_cube(rows: DataFrame) -> DataFrame:
    return cube_with_level(rows, ["month", "country"], [_revenue()]).select(
        "month", "country", "level", "revenue"
    )


def olap_union_all(rows: DataFrame) -> DataFrame:
    """The cube as four stacked aggregates; a union is not fused into one pass."""
    m = F.col("month").cast("string")
    total = rows.agg(_revenue()).select(F.lit(None).cast("string").alias("month"),
                                        F.lit(None).cast("string").alias("country"), "revenue")
    by_country = rows.groupBy("country").agg(_revenue()).select(
        F.lit(None).cast("string").alias("month"), "country", "revenue")
    by_month = rows.groupBy("month").agg(_revenue()).select(
        m.alias("month"), F.lit(None).cast("string").alias("country"), "revenue")
    both = rows.groupBy("month", "country").agg(_revenue()).select(m.alias("month"), "country", "revenue")
    return total.unionByName(by_country).unionByName(by_month).unionByName(both)


# ---------------------------------------------------------------- jobs

def _load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_table(spark, root, n) for n in names]


def _detail(spark: SparkSession, root: str) -> DataFrame:
    return sales_detail(*_load(spark, root, "payment", "rental", "inventory", "film", "renter"))


def _store_rows(spark: SparkSession, root: str) -> DataFrame:
    return store_sales(*_load(spark, root, "payment", "rental", "inventory", "store"))


def _star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    tables = _load(spark, root, "payment", "rental", "inventory", "film", "renter", "store")
    return sales_star(*tables)


def sales_star_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the whole star; return the written fact table."""
    paths = write_star(_star(spark, root), work_dir(spark, "sales_star"))
    return spark.read.parquet(paths["factSales"])


def sales_star_dim_date_job(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root)["dimDate"]


def sales_star_dim_customer_job(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root)["dimCustomer"]


def sales_star_dim_movie_job(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root)["dimMovie"]


def sales_star_dim_store_job(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root)["dimStore"]


def revenue_by_title_month_city_job(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report from the normalized tables: one scan per table, with
    film and renter attributes joined once."""
    return revenue_by_title_month_city(*_load(spark, root, "payment", "rental", "inventory", "film", "renter"))


def revenue_by_title_month_city_star_job(spark: SparkSession, root: str) -> DataFrame:
    """The same report answered from a freshly built star schema."""
    return revenue_by_title_month_city_star(_star(spark, root))


def top_grossing_films_job(spark: SparkSession, root: str) -> DataFrame:
    return top_grossing_films(*_load(spark, root, "payment", "rental", "inventory", "film"))


def top_grossing_cities_job(spark: SparkSession, root: str) -> DataFrame:
    return top_grossing_cities(*_load(spark, root, "payment", "renter"))


def olap_base_cube_job(spark: SparkSession, root: str) -> DataFrame:
    return olap_base_cube(_detail(spark, root))


def olap_slice_job(spark: SparkSession, root: str) -> DataFrame:
    return olap_slice(_detail(spark, root))


def olap_dice_job(spark: SparkSession, root: str) -> DataFrame:
    """Dice on the default ratings and days and the two busiest renter cities."""
    cities = busiest_cities(read_table(spark, root, "renter"))
    return olap_dice(_detail(spark, root), cities)


def olap_roll_up_job(spark: SparkSession, root: str) -> DataFrame:
    return olap_roll_up(_detail(spark, root))


def olap_drill_down_job(spark: SparkSession, root: str) -> DataFrame:
    return olap_drill_down(_detail(spark, root))


def olap_grouping_sets_job(spark: SparkSession, root: str) -> DataFrame:
    return olap_grouping_sets(_store_rows(spark, root))


def olap_cube_job(spark: SparkSession, root: str) -> DataFrame:
    return olap_cube(_store_rows(spark, root))


def olap_union_all_job(spark: SparkSession, root: str) -> DataFrame:
    """Payments are joined and summed up by month and country once; the four levels add up these sums."""
    path = work_dir(spark, "month_country_sums")
    replace_table(_store_rows(spark, root).groupBy("month", "country").agg(F.sum("amount").alias("amount")), path)
    return olap_union_all(spark.read.parquet(path))


# ---------------------------------------------------------------- equivalent SQL
# Independent formulations over the normalized tables, used by the tests to
# check the Spark plans (DuckDB dialect, tables registered under their names).

_SALES_ROWS_SQL = """
    SELECT p.payment_id, p.amount, p.customer_id, (p.payment_date AT TIME ZONE 'UTC') AS paid_at,
           i.film_id, i.store_id
    FROM payment p JOIN rental r ON p.rental_id = r.rental_id
    JOIN inventory i ON r.inventory_id = i.inventory_id
"""

REVENUE_BY_TITLE_MONTH_CITY_SQL = f"""
SELECT f.title, CAST(month(s.paid_at) AS INTEGER) AS month, c.city,
       CAST(SUM(s.amount) AS DECIMAL(15,2)) AS revenue
FROM ({_SALES_ROWS_SQL}) s JOIN film f ON s.film_id = f.film_id
JOIN renter c ON s.customer_id = c.customer_id
GROUP BY f.title, month(s.paid_at), c.city
"""

SALES_FACT_SQL = f"""
SELECT s.payment_id AS sales_key, CAST(strftime(s.paid_at, '%Y%m%d') AS INTEGER) AS date_key,
       s.customer_id AS customer_key,
       s.film_id AS movie_key, s.store_id AS store_key, s.amount AS sales_amount
FROM ({_SALES_ROWS_SQL}) s
"""

SALES_DIM_DATE_SQL = """
SELECT DISTINCT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(weekofyear(d) AS INTEGER) AS week, isodow(d) >= 6 AS is_weekend
FROM (SELECT CAST(payment_date AT TIME ZONE 'UTC' AS DATE) AS d FROM payment)
"""

SALES_DIM_CUSTOMER_SQL = """
SELECT customer_id AS customer_key, customer_id, first_name, last_name, email, address, address2,
       district, city, country, postal_code, phone, CAST(active AS INTEGER) AS active,
       CAST(create_date AS TIMESTAMP) AS create_date,
       current_date AS start_date, current_date AS end_date
FROM renter
"""

SALES_DIM_MOVIE_SQL = """
SELECT film_id AS movie_key, film_id, title, description, release_year, language, original_language,
       rental_duration, length, rating,
       CASE WHEN special_features IS NULL THEN NULL
            ELSE '{' || array_to_string(list_transform(special_features, lambda e:
                 CASE WHEN e IS NULL THEN 'NULL'
                      WHEN regexp_matches(e, '^$|[ ,{}"\\\\]')
                      THEN '"' || replace(replace(e, '\\', '\\\\'), '"', '\\"') || '"'
                      ELSE e END), ',') || '}' END AS special_features
FROM film
"""

SALES_DIM_STORE_SQL = """
SELECT store_id AS store_key, store_id, address, address2, district, city, country, postal_code,
       manager_first_name, manager_last_name, current_date AS start_date, current_date AS end_date
FROM store
"""

TOP_GROSSING_FILMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, title) AS INTEGER) AS position, title, revenue
FROM (SELECT f.title, CAST(SUM(s.amount) AS DECIMAL(15,2)) AS revenue
      FROM ({_SALES_ROWS_SQL}) s JOIN film f ON s.film_id = f.film_id GROUP BY f.title)
ORDER BY revenue DESC, title LIMIT 10
"""

TOP_GROSSING_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, city) AS INTEGER) AS position, city, revenue
FROM (SELECT c.city, CAST(SUM(p.amount) AS DECIMAL(15,2)) AS revenue
      FROM payment p JOIN renter c ON p.customer_id = c.customer_id GROUP BY c.city)
ORDER BY revenue DESC, city LIMIT 10
"""

_DETAIL_SQL = f"""
    SELECT s.amount, CAST(day(s.paid_at) AS INTEGER) AS day, f.rating, c.city, c.country, c.district
    FROM ({_SALES_ROWS_SQL}) s JOIN film f ON s.film_id = f.film_id
    JOIN renter c ON s.customer_id = c.customer_id
"""

OLAP_BASE_CUBE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, day, rating, city) AS INTEGER) AS position,
       day, rating, city, revenue
FROM (SELECT day, rating, city, CAST(SUM(amount) AS DECIMAL(15,2)) AS revenue
      FROM ({_DETAIL_SQL}) GROUP BY day, rating, city)
ORDER BY position LIMIT 20
"""

OLAP_SLICE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, day, city) AS INTEGER) AS position,
       day, rating, city, revenue
FROM (SELECT day, rating, city, CAST(SUM(amount) AS DECIMAL(15,2)) AS revenue
      FROM ({_DETAIL_SQL}) WHERE rating = 'PG-13' GROUP BY day, rating, city)
ORDER BY position LIMIT 20
"""

OLAP_DICE_SQL = f"""
WITH busiest AS (
  SELECT city FROM renter WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 2)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, day, city, rating) AS INTEGER) AS position,
       day, city, rating, revenue
FROM (SELECT day, city, rating, CAST(SUM(amount) AS DECIMAL(15,2)) AS revenue
      FROM ({_DETAIL_SQL}) WHERE rating IN ('PG-13', 'PG') AND day IN (1, 15, 30)
        AND city IN (SELECT city FROM busiest)
      GROUP BY day, city, rating)
ORDER BY position LIMIT 20
"""

OLAP_ROLL_UP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, day, rating, country) AS INTEGER) AS position,
       day, rating, country, revenue
FROM (SELECT day, rating, country, CAST(SUM(amount) AS DECIMAL(15,2)) AS revenue
      FROM ({_DETAIL_SQL}) GROUP BY day, rating, country)
ORDER BY position LIMIT 20
"""

OLAP_DRILL_DOWN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, day, district, rating) AS INTEGER) AS position,
       day, district, rating, revenue
FROM (SELECT day, district, rating, CAST(SUM(amount) AS DECIMAL(15,2)) AS revenue
      FROM ({_DETAIL_SQL}) GROUP BY day, district, rating)
ORDER BY position LIMIT 20
"""

_STORE_ROWS_SQL = f"""
    SELECT s.amount, CAST(month(s.paid_at) AS INTEGER) AS month, st.country
    FROM ({_SALES_ROWS_SQL}) s JOIN store st ON s.store_id = st.store_id
"""

OLAP_GROUPING_SETS_SQL = f"""
SELECT month, country, CAST(GROUPING(month, country) AS INTEGER) AS level,
       CAST(SUM(amount) AS DECIMAL(15,2)) AS revenue
FROM ({_STORE_ROWS_SQL})
GROUP BY GROUPING SETS ((), (month), (country), (month, country))
"""

OLAP_CUBE_SQL = OLAP_GROUPING_SETS_SQL

OLAP_UNION_ALL_SQL = f"""
WITH rows AS ({_STORE_ROWS_SQL})
SELECT CAST(NULL AS VARCHAR) AS month, CAST(NULL AS VARCHAR) AS country,
       CAST(SUM(amount) AS DECIMAL(15,2)) AS revenue FROM rows
UNION ALL SELECT NULL, country, CAST(SUM(amount) AS DECIMAL(15,2)) FROM rows GROUP BY country
UNION ALL SELECT CAST(month AS VARCHAR), NULL, CAST(SUM(amount) AS DECIMAL(15,2)) FROM rows GROUP BY month
UNION ALL SELECT CAST(month AS VARCHAR), country, CAST(SUM(amount) AS DECIMAL(15,2))
          FROM rows GROUP BY month, country
"""
