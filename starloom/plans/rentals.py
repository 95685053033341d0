"""Reports and maintenance jobs on the normalized film-rental database.

Views (contact lists, film lists, sales per category and store), stock and
holder lookups, customer balances, the monthly rewards report, search terms,
the pre-joined rental table, feature-list normalization, keyed customer
upserts and customer merges.

Scale notes: film, actor, film_actor and store are fixed catalogues and are
broadcast.  inventory, renter, rental and payment grow with the data and
meet in shuffle joins (adaptive execution may broadcast a side it measured
small).  Per-key aggregates run before joins so a hot customer or copy is
combined map-side.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.numeric import exact_mean
from starloom.functions.text import DEFAULT_STOP_WORDS, capitalize_word, search_terms
from starloom.functions.time import months_back_window
from starloom.functions.udfs import register_stock_functions
from starloom.operators.joins import bounded, first_match, strict_lookup
from starloom.operators.loads import last_per_key, merge_ranges, number_range, replace_table
from starloom.plans.sales import MONEY, paid_rentals, revenue_per_copy
from starloom.session import ensure_utc, work_dir
from starloom.sources.tables import read_table


def _load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_table(spark, root, n) for n in names]


def _sorted_join(values: Column, sep: str = ", ") -> Column:
    return F.array_join(F.array_sort(values), sep)


# ---------------------------------------------------------------- views

def customer_list(renter: DataFrame) -> DataFrame:
    return renter.select(
        F.col("customer_id").alias("id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone", "city", "country",
        F.when(F.col("active") == 1, F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("sid"),
    )


def _film_cast(film: DataFrame, film_actor: DataFrame, actor: DataFrame, name: Column) -> DataFrame:
    cast = film_actor.select("film_id", "actor_id").join(
        bounded(actor.select("actor_id", name.alias("_name"))), "actor_id"
    )
    names = cast.groupBy("film_id").agg(_sorted_join(F.collect_list("_name")).alias("actors"))
    f = film.select(
        F.col("film_id").alias("fid"), "title", "description", "category",
        F.col("rental_rate").alias("price"), F.col("length").cast("int").alias("length"), "rating",
        "film_id",
    )
    return f.join(names, "film_id").drop("film_id")


def staff_list(store: DataFrame) -> DataFrame:
    """Contact list of store managers with their store's address."""
    return store.select(
        F.col("manager_staff_id").alias("id"),
        F.concat(F.col("manager_first_name"), F.lit(" "), F.col("manager_last_name")).alias("name"),
        "address", F.col("postal_code").alias("zip_code"), "phone", "city", "country",
        F.col("store_id").alias("sid"),
    )


def large_purchases(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, renter: DataFrame,
    min_spent: decimal.Decimal = decimal.Decimal("30.00"),
) -> DataFrame:
    """Customers whose payments for rentals at one store exceed ``min_spent``.

    Spend is summed per (customer, store) before the renter join, so each
    customer's rows are combined map-side.
    """
    spent = paid_rentals(payment, rental, inventory).groupBy("customer_id", "store_id").agg(
        F.sum("amount").cast(MONEY).alias("spent"), F.count(F.lit(1)).alias("payments"))
    big = spent.filter(F.col("spent") > F.lit(min_spent))
    people = renter.select("customer_id", "first_name", "last_name")
    return big.join(people, "customer_id").select(
        "customer_id", "first_name", "last_name", "store_id", "spent", "payments")


def film_list(film: DataFrame, film_actor: DataFrame, actor: DataFrame) -> DataFrame:
    """Films with at least one existing cast member; cast names sorted."""
    name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    return _film_cast(film, film_actor, actor, name)


def film_list_capitalized(film: DataFrame, film_actor: DataFrame, actor: DataFrame) -> DataFrame:
    """As :func:`film_list`, names capitalized and run together."""
    name = F.concat(capitalize_word("first_name"), capitalize_word("last_name"))
    return _film_cast(film, film_actor, actor, name)


def actor_info(actor: DataFrame, film_actor: DataFrame, film: DataFrame) -> DataFrame:
    """Per actor: ``category: titles`` entries, sorted and joined; NULL without films."""
    f = bounded(film.select("film_id", "title", "category").filter(F.col("category").isNotNull()))
    per_cat = (
        film_actor.select("actor_id", "film_id").join(f, "film_id")
        .groupBy("actor_id", "category")
        .agg(F.concat(F.col("category"), F.lit(": "), _sorted_join(F.collect_list("title"))).alias("entry"))
    )
    info = per_cat.groupBy("actor_id").agg(_sorted_join(F.collect_set("entry")).alias("film_info"))
    return actor.select("actor_id", "first_name", "last_name").join(info, "actor_id", "left")


def sales_by_category(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    f = bounded(film.select("film_id", "category").filter(F.col("category").isNotNull()))
    rows = revenue_per_copy(payment, rental, inventory).join(f, "film_id")
    return rows.groupBy("category").agg(F.sum("amount").cast(MONEY).alias("total_sales"))


def sales_by_store(payment: DataFrame, rental: DataFrame, inventory: DataFrame, store: DataFrame) -> DataFrame:
    per_store = revenue_per_copy(payment, rental, inventory).groupBy("store_id").agg(
        F.sum("amount").cast(MONEY).alias("total_sales")
    )
    s = bounded(store.select(
        "store_id",
        F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
        F.concat(F.col("manager_first_name"), F.lit(" "), F.col("manager_last_name")).alias("manager"),
    ))
    return per_store.join(s, "store_id").select("store_id", "store", "manager", "total_sales")


def renters_per_district(renter: DataFrame) -> DataFrame:
    return renter.groupBy("district").agg(F.count(F.lit(1)).alias("customers"))


# ---------------------------------------------------------------- stock

def open_rentals(rental: DataFrame) -> DataFrame:
    return rental.filter(F.col("return_date").isNull())


def inventory_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """A copy is in stock unless some rental of it is unreturned."""
    out = open_rentals(rental).select("inventory_id").distinct().withColumn("_out", F.lit(True))
    return inventory.select("inventory_id").join(out, "inventory_id", "left").select(
        "inventory_id", F.col("_out").isNull().alias("in_stock")
    )


def film_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Copies in and out of stock per (film, store)."""
    out = open_rentals(rental).select("inventory_id").distinct().withColumn("_out", F.lit(1))
    copies = inventory.select("inventory_id", "film_id", "store_id").join(out, "inventory_id", "left")
    return copies.groupBy("film_id", "store_id").agg(
        F.count_if(F.col("_out").isNull()).alias("in_stock"),
        F.count_if(F.col("_out").isNotNull()).alias("out_of_stock"),
    )


def copies_of(spark: SparkSession, wanted: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """(film_id, store_id, inventory_id, in_stock): every copy that the wanted stores have of the wanted films.

    ``wanted`` has film_id and store_id.  The stock functions are called for
    each of its rows through a lateral join, which Spark turns into plain joins.
    """
    in_stock, out_of_stock = register_stock_functions(spark, inventory, rental)
    pairs = wanted.select("film_id", "store_id").distinct()
    return functools.reduce(DataFrame.unionAll, [
        spark.sql(f"SELECT w.film_id, w.store_id, c.inventory_id, {found} AS in_stock "
                  f"FROM {{pairs}} w JOIN LATERAL {name}(w.film_id, w.store_id) c", pairs=pairs)
        for name, found in ((in_stock, "true"), (out_of_stock, "false"))])


def rental_suggestions(renter: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` most rented films of each customer's favourite category that are new to them and in stock at their store.

    The favourite category is that of most rentals, then the first by name.
    Each store has one ranked list per category, no longer than the catalogue,
    and each customer drops the films they know from theirs.
    """
    rented = rental.join(inventory.select("inventory_id", "film_id"), "inventory_id").groupBy("customer_id", "film_id").agg(
        F.count("*").alias("times"))
    popular = rented.groupBy("film_id").agg(F.sum("times").alias("rentals"))
    stocked = film_stock(inventory, rental).filter("in_stock > 0").join(bounded(film.select("film_id", "title", "category")), "film_id")
    ranked = F.sort_array(F.collect_list(F.struct((-F.coalesce("rentals", F.lit(0))).alias("rank"), "film_id", "title", F.col("in_stock").alias("copies"))))
    lists = stocked.join(popular, "film_id", "left").groupBy("store_id", "category").agg(ranked.alias("films"))
    by_category = rented.join(bounded(film.select("film_id", "category")), "film_id", "left").groupBy("customer_id", "category").agg(
        F.sum("times").alias("times"), F.collect_list("film_id").alias("known"))
    favourite = by_category.filter("category IS NOT NULL").groupBy("customer_id").agg(
        F.min(F.struct((-F.col("times")).alias("rank"), "category", "known")).alias("best"))
    likes = renter.select("customer_id", "store_id").join(favourite, "customer_id").select("customer_id", "store_id", "best.category", "best.known")
    fresh = F.filter("films", lambda f: ~F.array_contains("known", f["film_id"]))
    found = likes.join(lists, ["store_id", "category"]).select("customer_id", "category", F.posexplode(F.slice(fresh, 1, count)).alias("at", "film"))
    return found.select("customer_id", (F.col("at") + 1).alias("position"), "film.film_id", "film.title", "category", "film.copies")


def inventory_holder(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """The customer of the open rental with the smallest id, or NULL."""
    holder = first_match(open_rentals(rental), ["inventory_id"], ["rental_id", "customer_id"])
    return inventory.select("inventory_id").join(
        holder.select("inventory_id", "customer_id"), "inventory_id", "left"
    )


def store_city_lookup(inventory: DataFrame, store: DataFrame) -> DataFrame:
    """Store city per copy; an unknown store id fails the job."""
    copies = inventory.select("inventory_id", "store_id")
    return strict_lookup(copies, "store_id", store, "store_id", "city", "store_city",
                         lookup_is_bounded=True)


# ---------------------------------------------------------------- balances

def late_fee() -> Column:
    """1.00 for each whole day that a returned rental was kept beyond the film's rental duration."""
    kept = F.unix_seconds(F.col("return_date").cast("timestamp")) - F.unix_seconds(F.col("rental_date").cast("timestamp"))
    overdue_days = F.floor((kept - F.col("rental_duration") * 86400) / 86400)
    return F.when(F.col("return_date").isNotNull() & (overdue_days > 0), overdue_days).otherwise(0)


def customer_balance(
    renter: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
    payment: DataFrame, as_of: _dt.datetime | None = None,
) -> DataFrame:
    """Rental fees plus late fees minus payments, up to ``as_of``.

    A late fee is 1.00 per whole day a returned rental was kept beyond the
    film's rental duration; an unreturned rental owes no late fee.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz") if as_of else F.current_timestamp().cast("timestamp_ntz")
    f = bounded(film.select("film_id", "rental_rate", "rental_duration"))
    rentals = (
        rental.filter(F.col("rental_date") <= cutoff)
        .select("customer_id", "inventory_id", "rental_date", "return_date")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(f, "film_id")
    )
    fees = rentals.groupBy("customer_id").agg(
        (F.sum("rental_rate") + F.sum(late_fee()).cast("decimal(18,2)")).alias("_fees")
    )
    paid = (
        payment.filter(F.col("payment_date").cast("timestamp_ntz") <= cutoff)
        .groupBy("customer_id").agg(F.sum("amount").alias("_paid"))
    )
    zero = F.lit(0).cast("decimal(18,2)")
    return (
        renter.select("customer_id")
        .join(fees, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select(
            "customer_id",
            (F.coalesce(F.col("_fees"), zero) - F.coalesce(F.col("_paid"), zero))
            .cast("decimal(18,2)").alias("balance"),
        )
    )


def rewards_report(
    payment: DataFrame, renter: DataFrame, min_purchases: int, min_amount: decimal.Decimal | float,
    as_of: _dt.date,
) -> DataFrame:
    """Customers strictly above both thresholds in the month three months back."""
    if not min_purchases or not min_amount:
        raise ValueError("rewards thresholds must be non-zero")
    first, last = months_back_window(as_of, 3)
    day = F.to_date("payment_date")
    monthly = (
        payment.filter((day >= F.lit(first)) & (day <= F.lit(last)))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").cast(MONEY).alias("total"))
        .filter((F.col("purchases") > min_purchases) & (F.col("total") > F.lit(min_amount)))
    )
    people = renter.select("customer_id", "first_name", "last_name", "email")
    return monthly.join(people, "customer_id").select(
        "customer_id", "first_name", "last_name", "email", "purchases", "total"
    )


def avg_payment_by_title_in_range(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
    start: _dt.date, end: _dt.date,
) -> DataFrame:
    """Mean payment per film title for payments dated in [start, end] (UTC)."""
    day = F.to_date("payment_date")
    p = payment.filter((day >= F.lit(start)) & (day <= F.lit(end)))
    f = bounded(film.select("film_id", "title"))
    rows = paid_rentals(p, rental, inventory).join(f, "film_id")
    return rows.groupBy("title").agg(
        exact_mean("amount", 4, "decimal(9,4)").alias("avg_amount"),
        F.count(F.lit(1)).alias("payments"),
    )


def film_search_terms(film: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    return film.select("film_id", search_terms("title", "description", stop_words).alias("terms"))


# ---------------------------------------------------------------- pre-joins

def rental_denormalized(
    rental: DataFrame, inventory: DataFrame, film: DataFrame, renter: DataFrame,
    store: DataFrame, payment: DataFrame,
) -> DataFrame:
    """Each rental with its film, customer and store, and the amount paid."""
    paid = payment.filter(F.col("rental_id").isNotNull()).groupBy("rental_id").agg(
        F.sum("amount").alias("_paid"))
    r = rental.select("rental_id", "rental_date", "return_date", "customer_id", "inventory_id")
    i = inventory.select("inventory_id", "film_id", "store_id")
    f = bounded(film.select("film_id", "title", "category", "rating"))
    c = renter.select("customer_id", "first_name", "last_name",
                      F.col("city").alias("customer_city"), F.col("country").alias("customer_country"))
    s = bounded(store.select("store_id", F.col("city").alias("store_city")))
    rows = r.join(i, "inventory_id").join(f, "film_id").join(c, "customer_id").join(s, "store_id")
    rows = rows.join(paid, "rental_id", "left")
    return rows.select(
        "rental_id", "rental_date", "return_date", "customer_id", "first_name", "last_name",
        "customer_city", "customer_country", "film_id", "title", "category", "rating",
        "store_id", "store_city",
        F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY).alias("amount_paid"),
    )


def film_features_1nf(film: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split feature lists into (film_id, position, feature) rows.

    Returns the rows, a lookup of distinct features with dense ids, and the
    normalized table (film_id, position, feature_id) that joins back to the
    lookup to restore every non-empty list in order.
    """
    rows = film.select("film_id", F.posexplode("special_features").alias("_pos", "feature")).select(
        "film_id", (F.col("_pos") + 1).cast("int").alias("position"), "feature"
    )
    features = rows.select("feature").distinct()
    lookup = features.select(
        F.dense_rank().over(Window.orderBy("feature")).cast("int").alias("feature_id"), "feature"
    )
    normalized = rows.join(bounded(lookup), "feature", "left").select("film_id", "position", "feature_id")
    return rows, lookup, normalized


def restore_feature_lists(normalized: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join the normalized feature table back into one ordered list per film."""
    joined = normalized.join(bounded(lookup), "feature_id")
    return joined.groupBy("film_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "feature"))),
                    lambda s: s["feature"]).alias("special_features")
    )


# ---------------------------------------------------------------- keyed maintenance

#: The columns that a changed customer record brings.
RECORD_COLUMNS = ["store_id", "first_name", "last_name", "email", "address", "address2", "district", "city",
                  "country", "postal_code", "phone"]
#: Customer ids in one folder of the keyed customer table.
CUSTOMERS_PER_RANGE = 1_000_000


def latest_changes(changes: DataFrame) -> DataFrame:
    """The last change of each customer."""
    return last_per_key(changes, ["customer_id"], [F.col("change_id")]).select("customer_id", *RECORD_COLUMNS)


def upsert_stamped(target: DataFrame | None, batch: DataFrame, keys: list[str], stamp: str, as_of: Column,
                   new: dict[str, Column]) -> DataFrame:
    """Upsert ``batch`` on ``keys``; ``stamp`` moves only on rows whose values thereby change.

    NULL equals NULL and text compares exactly.  Columns that the batch lacks
    stay; new rows take them from ``new``.
    """
    values = [c for c in batch.columns if c not in keys]
    fresh = batch.withColumns(new | {stamp: as_of})
    if target is None:
        return fresh
    t, b = target.withColumn("_in", F.lit(True)).alias("t"), fresh.withColumn("_in", F.lit(True)).alias("b")
    known, given = F.col("t._in").isNotNull(), F.col("b._in").isNotNull()
    same = functools.reduce(operator.and_, [F.col(f"t.{c}").eqNullSafe(F.col(f"b.{c}")) for c in values])

    def merged(column: str) -> Column:
        if column in keys:
            return F.col(column)
        replace = given & (~known | ~same) if column == stamp else given if column in values else ~known
        return F.when(replace, F.col(f"b.{column}")).otherwise(F.col(f"t.{column}")).alias(column)

    return t.join(b, keys, "full_outer").select(*map(merged, target.columns))


def upsert_renters(spark: SparkSession, path: str, changes: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Apply changed customer records to the keyed customer table at ``path``; applying them again changes nothing."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    new = {"activebool": F.lit(True), "create_date": moment.cast("date"), "active": F.lit(None).cast("int")}
    return merge_ranges(spark, path, latest_changes(changes),
                        lambda t, b: upsert_stamped(t, b, ["customer_id"], "last_update", moment, new),
                        number_range("customer_id", CUSTOMERS_PER_RANGE))


def _letters(column: str) -> Column:
    """Text without any spaces, in lower case."""
    return F.lower(F.replace(column, F.lit(" "), F.lit("")))


def duplicate_customer_map(renter: DataFrame) -> DataFrame:
    """Map each customer registered twice to the smallest id of that person.

    A person is identified by e-mail and name, compared without case and
    spaces; customers without an e-mail are never merged.
    """
    person = [_letters("email").alias("_e"), _letters("first_name").alias("_f"), _letters("last_name").alias("_l")]
    keyed = renter.filter(F.col("email").isNotNull()).select("customer_id", *person)
    keep = keyed.groupBy("_e", "_f", "_l").agg(F.min("customer_id").alias("new_customer_id"))
    return keyed.join(keep, ["_e", "_f", "_l"]).filter(
        F.col("customer_id") != F.col("new_customer_id")
    ).select(F.col("customer_id").alias("old_customer_id"), "new_customer_id")


def cascade_keys(child: DataFrame, column: str, key_map: DataFrame) -> DataFrame:
    """Replace old parent keys in ``child.column`` by the new ones."""
    m = key_map.select(F.col("old_customer_id").alias("_old"), F.col("new_customer_id").alias("_new"))
    joined = child.join(m, child[column] == m["_old"], "left")
    return joined.select(
        *[F.coalesce(F.col("_new"), child[c]).alias(c) if c == column else child[c] for c in child.columns]
    )


def blocked_deletes(parents: DataFrame, key: str, children: list[tuple[DataFrame, str]]) -> DataFrame:
    """Parents to delete that some child row still references."""
    blocked = None
    for child, col in children:
        hit = parents.join(child.select(F.col(col).alias(key)).distinct(), key, "left_semi")
        blocked = hit if blocked is None else blocked.unionByName(hit)
    return blocked.distinct()


def refuse_referenced_deletes(parents: DataFrame, key: str, children: list[tuple[DataFrame, str]]) -> None:
    """Raise if any parent about to be deleted is still referenced by a child; a table lists them all."""
    path = work_dir(parents.sparkSession, "blocked_deletes")
    blocked_deletes(parents, key, children).write.parquet(path)
    count = parents.sparkSession.read.schema(parents.schema).parquet(path).count()
    if count:
        raise ValueError(f"cannot delete {count} rows whose {key} is still referenced; they are listed in {path}")


def merge_duplicate_customers(
    renter: DataFrame, rental: DataFrame, payment: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Cascade key changes into rentals and payments, then drop merged customers.

    Returns (key map with moved row counts, renter, rental, payment).  The
    deletion is refused with an error if a merged-away customer is still
    referenced after the cascade.
    """
    key_map = duplicate_customer_map(renter)
    new_rental = cascade_keys(rental, "customer_id", key_map)
    new_payment = cascade_keys(payment, "customer_id", key_map)
    doomed = key_map.select(F.col("old_customer_id").alias("customer_id"))
    refuse_referenced_deletes(doomed, "customer_id", [(new_rental, "customer_id"), (new_payment, "customer_id")])
    new_renter = renter.join(doomed, "customer_id", "left_anti")
    moved_r = rental.groupBy(F.col("customer_id").alias("old_customer_id")).agg(
        F.count(F.lit(1)).alias("rentals_moved"))
    moved_p = payment.groupBy(F.col("customer_id").alias("old_customer_id")).agg(
        F.count(F.lit(1)).alias("payments_moved"))
    report = (
        key_map.join(moved_r, "old_customer_id", "left").join(moved_p, "old_customer_id", "left")
        .fillna(0, subset=["rentals_moved", "payments_moved"])
    )
    return report, new_renter, new_rental, new_payment


# ---------------------------------------------------------------- jobs

def customer_list_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_list(*_load(spark, root, "renter"))


def staff_list_job(spark: SparkSession, root: str) -> DataFrame:
    return staff_list(*_load(spark, root, "store"))


def large_purchases_job(spark: SparkSession, root: str) -> DataFrame:
    return large_purchases(*_load(spark, root, "payment", "rental", "inventory", "renter"))


def film_list_job(spark: SparkSession, root: str) -> DataFrame:
    return film_list(*_load(spark, root, "film", "film_actor", "actor"))


def film_list_capitalized_job(spark: SparkSession, root: str) -> DataFrame:
    return film_list_capitalized(*_load(spark, root, "film", "film_actor", "actor"))


def actor_info_job(spark: SparkSession, root: str) -> DataFrame:
    return actor_info(*_load(spark, root, "actor", "film_actor", "film"))


def sales_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_category(*_load(spark, root, "payment", "rental", "inventory", "film"))


def sales_by_store_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_store(*_load(spark, root, "payment", "rental", "inventory", "store"))


def renters_per_district_job(spark: SparkSession, root: str) -> DataFrame:
    return renters_per_district(*_load(spark, root, "renter"))


def inventory_in_stock_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory_in_stock(*_load(spark, root, "inventory", "rental"))


def film_stock_job(spark: SparkSession, root: str) -> DataFrame:
    return film_stock(*_load(spark, root, "inventory", "rental"))


def film_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Every copy that any store has of any film, and whether it is in stock."""
    inventory, rental = _load(spark, root, "inventory", "rental")
    return copies_of(spark, inventory, inventory, rental)


def rental_suggestions_job(spark: SparkSession, root: str) -> DataFrame:
    return rental_suggestions(*_load(spark, root, "renter", "rental", "inventory", "film"))


def inventory_holder_job(spark: SparkSession, root: str) -> DataFrame:
    return inventory_holder(*_load(spark, root, "inventory", "rental"))


def store_city_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return store_city_lookup(*_load(spark, root, "inventory", "store"))


def customer_balance_job(spark: SparkSession, root: str) -> DataFrame:
    """Balances as of now: every rental and payment so far counts."""
    return customer_balance(*_load(spark, root, "renter", "rental", "inventory", "film", "payment"))


def _latest_payment_date(payment: DataFrame) -> _dt.date:
    """The day of the last payment; without payments, one day that has none."""
    return payment.agg(F.max(F.to_date("payment_date"))).first()[0] or _dt.date(1970, 1, 1)


# Default thresholds of the rewards report: more than one purchase and more
# than 5.00 in the month.
REWARDS_MIN_PURCHASES = 1
REWARDS_MIN_AMOUNT = decimal.Decimal("5.00")


def rewards_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Rewards for the month three months before the latest payment's month."""
    payment, renter = _load(spark, root, "payment", "renter")
    as_of = _latest_payment_date(payment)
    return rewards_report(payment, renter, REWARDS_MIN_PURCHASES, REWARDS_MIN_AMOUNT, as_of)


def avg_payment_by_title_in_range_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean payment per title over the 90 days up to the latest payment date."""
    payment, rental, inventory, film = _load(spark, root, "payment", "rental", "inventory", "film")
    end = _latest_payment_date(payment)
    return avg_payment_by_title_in_range(payment, rental, inventory, film,
                                         end - _dt.timedelta(days=89), end)


def film_search_terms_job(spark: SparkSession, root: str) -> DataFrame:
    return film_search_terms(*_load(spark, root, "film"))


def rental_denormalized_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace the pre-joined rental table and return it."""
    tables = _load(spark, root, "rental", "inventory", "film", "renter", "store", "payment")
    path = work_dir(spark, "rental_denormalized")
    replace_table(rental_denormalized(*tables), path)
    return spark.read.parquet(path)


def film_features_1nf_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the feature lookup and normalized table; return the rows rebuilt
    from the two written tables."""
    (film,) = _load(spark, root, "film")
    _, lookup, normalized = film_features_1nf(film)
    out = work_dir(spark, "film_features_1nf")
    replace_table(lookup, f"{out}/feature")
    replace_table(normalized, f"{out}/film_feature")
    lk = spark.read.parquet(f"{out}/feature")
    nf = spark.read.parquet(f"{out}/film_feature")
    return nf.join(bounded(lk), "feature_id").select("film_id", "position", "feature")


def renter_upsert_stamped_job(spark: SparkSession, root: str, as_of: _dt.datetime = _dt.datetime(2023, 1, 1)) -> DataFrame:
    """Load customers into a keyed table, apply their changed records as of ``as_of``, and return the table."""
    renter, changes = _load(spark, root, "renter", "renter_change")
    path = work_dir(spark, "renter_upsert") + "/renter"
    merge_ranges(spark, path, renter, lambda _, rows: rows, number_range("customer_id", CUSTOMERS_PER_RANGE))
    return upsert_renters(spark, path, changes, as_of)


def cascade_customer_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge customers registered twice; write the cascaded tables and return
    the key map with the rental and payment rows moved per old id."""
    renter, rental, payment = _load(spark, root, "renter", "rental", "payment")
    report, new_renter, new_rental, new_payment = merge_duplicate_customers(renter, rental, payment)
    out = work_dir(spark, "customer_merge")
    for name, df in (("renter", new_renter), ("rental", new_rental), ("payment", new_payment)):
        replace_table(df, f"{out}/{name}")
    return report


# ---------------------------------------------------------------- equivalent SQL
# Independent DuckDB formulations over the source tables, used by the tests.

_PAID_ROWS_SQL = """
    SELECT p.amount, p.customer_id, (p.payment_date AT TIME ZONE 'UTC') AS paid_at,
           i.film_id, i.store_id
    FROM payment p JOIN rental r ON p.rental_id = r.rental_id
    JOIN inventory i ON r.inventory_id = i.inventory_id
"""

CUSTOMER_LIST_SQL = """
SELECT customer_id AS id, first_name || ' ' || last_name AS name, address, postal_code AS zip_code,
       phone, city, country, CASE WHEN active = 1 THEN 'active' ELSE '' END AS notes, store_id AS sid
FROM renter
"""

_FILM_CAST_SQL = """
SELECT f.film_id AS fid, f.title, f.description, f.category, f.rental_rate AS price,
       CAST(f.length AS INTEGER) AS length, f.rating,
       array_to_string(list_sort(list({name})), ', ') AS actors
FROM film f JOIN film_actor fa ON f.film_id = fa.film_id JOIN actor a ON fa.actor_id = a.actor_id
GROUP BY ALL
"""

FILM_LIST_SQL = _FILM_CAST_SQL.format(name="a.first_name || ' ' || a.last_name")

FILM_LIST_CAPITALIZED_SQL = _FILM_CAST_SQL.format(
    name="upper(a.first_name[1]) || lower(a.first_name[2:]) || upper(a.last_name[1]) || lower(a.last_name[2:])"
)

ACTOR_INFO_SQL = """
WITH per_cat AS (
  SELECT fa.actor_id, f.category || ': ' || array_to_string(list_sort(list(f.title)), ', ') AS entry
  FROM film_actor fa JOIN film f ON fa.film_id = f.film_id
  WHERE f.category IS NOT NULL GROUP BY fa.actor_id, f.category),
per_actor AS (
  SELECT actor_id, array_to_string(list_sort(list(DISTINCT entry)), ', ') AS film_info
  FROM per_cat GROUP BY actor_id)
SELECT a.actor_id, a.first_name, a.last_name, p.film_info
FROM actor a LEFT JOIN per_actor p ON a.actor_id = p.actor_id
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT f.category, CAST(SUM(s.amount) AS DECIMAL(15,2)) AS total_sales
FROM ({_PAID_ROWS_SQL}) s JOIN film f ON s.film_id = f.film_id
WHERE f.category IS NOT NULL GROUP BY f.category
"""

SALES_BY_STORE_SQL = f"""
SELECT st.store_id, st.city || ',' || st.country AS store,
       st.manager_first_name || ' ' || st.manager_last_name AS manager,
       CAST(SUM(s.amount) AS DECIMAL(15,2)) AS total_sales
FROM ({_PAID_ROWS_SQL}) s JOIN store st ON s.store_id = st.store_id
GROUP BY ALL
"""

RENTERS_PER_DISTRICT_SQL = "SELECT district, count(*) AS customers FROM renter GROUP BY district"

INVENTORY_IN_STOCK_SQL = """
SELECT i.inventory_id,
       NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
       AS in_stock
FROM inventory i
"""

FILM_STOCK_SQL = f"""
SELECT film_id, store_id, count(*) FILTER (WHERE in_stock) AS in_stock,
       count(*) FILTER (WHERE NOT in_stock) AS out_of_stock
FROM ({INVENTORY_IN_STOCK_SQL}) s JOIN inventory USING (inventory_id)
GROUP BY film_id, store_id
"""

INVENTORY_HOLDER_SQL = """
SELECT i.inventory_id, h.customer_id
FROM inventory i LEFT JOIN (
  SELECT inventory_id, arg_min(customer_id, rental_id) AS customer_id
  FROM rental WHERE return_date IS NULL GROUP BY inventory_id) h ON i.inventory_id = h.inventory_id
"""

STORE_CITY_LOOKUP_SQL = """
SELECT i.inventory_id, i.store_id, s.city AS store_city
FROM inventory i JOIN store s ON i.store_id = s.store_id
"""

CUSTOMER_BALANCE_SQL = """
WITH cutoff AS (SELECT current_timestamp AT TIME ZONE 'UTC' AS t),
fees AS (
  SELECT r.customer_id,
         SUM(f.rental_rate) + SUM(CASE WHEN r.return_date IS NOT NULL THEN GREATEST(
             floor((epoch(r.return_date) - epoch(r.rental_date) - f.rental_duration * 86400) / 86400), 0)
             ELSE 0 END) AS fees
  FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN film f ON i.film_id = f.film_id, cutoff
  WHERE r.rental_date <= cutoff.t GROUP BY r.customer_id),
paid AS (
  SELECT customer_id, SUM(amount) AS paid FROM payment, cutoff
  WHERE (payment_date AT TIME ZONE 'UTC') <= cutoff.t GROUP BY customer_id)
SELECT c.customer_id, CAST(COALESCE(fees.fees, 0) - COALESCE(paid.paid, 0) AS DECIMAL(18,2)) AS balance
FROM renter c LEFT JOIN fees ON c.customer_id = fees.customer_id
LEFT JOIN paid ON c.customer_id = paid.customer_id
"""

REWARDS_REPORT_SQL = """
WITH bounds AS (
  SELECT date_trunc('month', max(CAST(payment_date AT TIME ZONE 'UTC' AS DATE))) - INTERVAL 3 MONTH AS lo
  FROM payment),
monthly AS (
  SELECT customer_id, count(*) AS purchases, CAST(SUM(amount) AS DECIMAL(15,2)) AS total
  FROM payment, bounds
  WHERE CAST(payment_date AT TIME ZONE 'UTC' AS DATE) >= bounds.lo
    AND CAST(payment_date AT TIME ZONE 'UTC' AS DATE) < bounds.lo + INTERVAL 1 MONTH
  GROUP BY customer_id HAVING count(*) > 1 AND SUM(amount) > 5.00)
SELECT m.customer_id, c.first_name, c.last_name, c.email, m.purchases, m.total
FROM monthly m JOIN renter c ON m.customer_id = c.customer_id
"""

AVG_PAYMENT_BY_TITLE_IN_RANGE_SQL = """
WITH bounds AS (SELECT max(CAST(payment_date AT TIME ZONE 'UTC' AS DATE)) AS hi FROM payment),
rows AS (
  SELECT f.title, CAST(p.amount * 100 AS BIGINT) AS cents
  FROM payment p JOIN rental r ON p.rental_id = r.rental_id
  JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id, bounds
  WHERE CAST(p.payment_date AT TIME ZONE 'UTC' AS DATE) BETWEEN bounds.hi - INTERVAL 89 DAY AND bounds.hi)
SELECT title,
       CAST(sign(SUM(cents)) * floor((abs(SUM(cents)) * 200 + count(*)) / (2 * count(*))) / 10000
            AS DECIMAL(9,4)) AS avg_amount,
       count(*) AS payments
FROM rows GROUP BY title
"""

FILM_SEARCH_TERMS_SQL = """
SELECT film_id, list_sort(list_distinct(list_filter(
         regexp_extract_all(lower(title || ' ' || coalesce(description, '')), '[\\p{L}\\p{Nd}]+'),
         lambda t: t NOT IN ('a', 'an', 'and', 'the', 'of', 'in', 'to', 'who', 'must', 'for', 'with',
                             'by', 'on', 'at')))) AS terms
FROM film
"""

RENTAL_DENORMALIZED_SQL = """
SELECT r.rental_id, r.rental_date, r.return_date, r.customer_id, c.first_name, c.last_name,
       c.city AS customer_city, c.country AS customer_country, f.film_id, f.title, f.category, f.rating,
       s.store_id, s.city AS store_city,
       CAST(COALESCE((SELECT SUM(amount) FROM payment p WHERE p.rental_id = r.rental_id), 0)
            AS DECIMAL(15,2)) AS amount_paid
FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film f ON i.film_id = f.film_id JOIN renter c ON r.customer_id = c.customer_id
JOIN store s ON i.store_id = s.store_id
"""

FILM_FEATURES_1NF_SQL = """
SELECT film_id, CAST(generate_subscripts(special_features, 1) AS INTEGER) AS position,
       unnest(special_features) AS feature
FROM film
"""

STAFF_LIST_SQL = """
SELECT manager_staff_id AS id, manager_first_name || ' ' || manager_last_name AS name, address,
       postal_code AS zip_code, phone, city, country, store_id AS sid
FROM store
"""

LARGE_PURCHASES_SQL = f"""
SELECT s.customer_id, c.first_name, c.last_name, s.store_id, s.spent, s.payments
FROM (SELECT customer_id, store_id, CAST(SUM(amount) AS DECIMAL(15,2)) AS spent, count(*) AS payments
      FROM ({_PAID_ROWS_SQL}) GROUP BY customer_id, store_id HAVING SUM(amount) > 30.00) s
JOIN renter c ON s.customer_id = c.customer_id
"""

CASCADE_CUSTOMER_MERGE_SQL = """
WITH k AS (
  SELECT customer_id, lower(replace(email, ' ', '')) AS e, lower(replace(first_name, ' ', '')) AS f,
         lower(replace(last_name, ' ', '')) AS l
  FROM renter WHERE email IS NOT NULL),
keep AS (SELECT e, f, l, min(customer_id) AS new_customer_id FROM k GROUP BY e, f, l),
m AS (
  SELECT k.customer_id AS old_customer_id, keep.new_customer_id
  FROM k JOIN keep ON k.e = keep.e AND k.f = keep.f AND k.l = keep.l
  WHERE k.customer_id <> keep.new_customer_id)
SELECT m.old_customer_id, m.new_customer_id,
       (SELECT count(*) FROM rental r WHERE r.customer_id = m.old_customer_id) AS rentals_moved,
       (SELECT count(*) FROM payment p WHERE p.customer_id = m.old_customer_id) AS payments_moved
FROM m
"""

RENTER_UPSERT_STAMPED_SQL = """
WITH last AS (
  SELECT * EXCLUDE (change_id) FROM renter_change
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_id DESC) = 1),
applied AS (
  SELECT r.customer_id, c.* EXCLUDE (customer_id), r.activebool, r.create_date, r.active,
         CASE WHEN row(r.store_id, r.first_name, r.last_name, r.email, r.address, r.address2, r.district, r.city,
                       r.country, r.postal_code, r.phone)
                   IS DISTINCT FROM
                   row(c.store_id, c.first_name, c.last_name, c.email, c.address, c.address2, c.district, c.city,
                       c.country, c.postal_code, c.phone)
              THEN TIMESTAMP '2023-01-01' ELSE r.last_update END AS last_update
  FROM renter r JOIN last c ON r.customer_id = c.customer_id)
SELECT * FROM applied
UNION ALL
SELECT * FROM renter WHERE customer_id NOT IN (SELECT customer_id FROM last)
UNION ALL
SELECT *, true, DATE '2023-01-01', NULL, TIMESTAMP '2023-01-01' FROM last
WHERE customer_id NOT IN (SELECT customer_id FROM renter)
"""

FILM_COPIES_SQL = """
SELECT film_id, store_id, inventory_id,
       inventory_id NOT IN (SELECT inventory_id FROM rental WHERE return_date IS NULL) AS in_stock
FROM inventory
"""

RENTAL_SUGGESTIONS_SQL = """
WITH rented AS (SELECT r.customer_id, i.film_id, f.category
                FROM rental r JOIN inventory i USING (inventory_id) LEFT JOIN film f USING (film_id)),
favourite AS (
  SELECT customer_id, category FROM rented WHERE category IS NOT NULL GROUP BY customer_id, category
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1),
stock AS (
  SELECT film_id, store_id, count(*) AS copies FROM inventory
  WHERE inventory_id NOT IN (SELECT inventory_id FROM rental WHERE return_date IS NULL) GROUP BY ALL)
SELECT c.customer_id,
       CAST(row_number() OVER (PARTITION BY c.customer_id ORDER BY
              (SELECT count(*) FROM rented p WHERE p.film_id = f.film_id) DESC, f.film_id) AS INTEGER) AS position,
       f.film_id, f.title, f.category, s.copies
FROM renter c JOIN favourite USING (customer_id) JOIN film f USING (category)
JOIN stock s ON s.film_id = f.film_id AND s.store_id = c.store_id
WHERE NOT EXISTS (SELECT 1 FROM rented k WHERE k.customer_id = c.customer_id AND k.film_id = f.film_id)
QUALIFY position <= 5
"""
