"""Table-wide data-quality reports over the source tables.

Each report is a small DataFrame of one row per check (or per offending key)
computed on the executors: duplicate keys, orphan foreign keys, values
outside their domain, NULL counts per column, and schema drift against a
declared model.  Checks on one table share a single scan of it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import quality
from starloom.plans.sql import register_table_views
from starloom.session import ensure_utc
from starloom.sources.tables import read_table

# Declared column names and types of the source tables (Spark type names).
MODEL_DDL = {
    "log_data": "artist string, auth string, firstName string, gender string, itemInSession bigint, "
                "lastName string, length double, level string, location string, method string, page string, "
                "registration double, sessionId bigint, song string, status bigint, ts bigint, "
                "userAgent string, userId string, file_path string",
    "song_data": "song_id string, title string, artist_id string, artist_name string, artist_location string, "
                 "artist_latitude double, artist_longitude double, duration double, year bigint, "
                 "num_songs bigint, file_path string",
    "film": "film_id bigint, title string, description string, release_year int, language string, "
            "original_language string, rental_duration int, rental_rate decimal(4,2), length int, "
            "replacement_cost decimal(5,2), rating string, special_features array<string>, category string, "
            "last_update timestamp_ntz",
    "actor": "actor_id bigint, first_name string, last_name string, last_update timestamp_ntz",
    "film_actor": "actor_id bigint, film_id bigint, last_update timestamp_ntz",
    "store": "store_id bigint, manager_staff_id bigint, manager_first_name string, manager_last_name string, "
             "address string, address2 string, district string, city string, country string, "
             "postal_code string, phone string, last_update timestamp_ntz",
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz",
    "renter": "customer_id bigint, store_id bigint, first_name string, last_name string, email string, "
              "address string, address2 string, district string, city string, country string, "
              "postal_code string, phone string, activebool boolean, create_date date, active int, "
              "last_update timestamp_ntz",
    "rental": "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
              "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz",
    "payment": "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
               "amount decimal(5,2), payment_date timestamp",
    "trips": "trip_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, bikeid bigint, "
             "tripduration decimal(16,2), from_station_id bigint, from_station_name string, "
             "to_station_id bigint, to_station_name string, usertype string, gender string, birthyear int",
    "access_log": "line string",
}

# A comma that separates columns (not one inside decimal(p,s) or array<...>).
_COLUMN_SEP = re.compile(r",\s*(?![^()<>]*[)>])")


def model_columns(ddl: Mapping[str, str] = MODEL_DDL) -> list[tuple[str, str, str]]:
    """(table, column, type) triples of a name-to-DDL mapping."""
    out = []
    for table, text in ddl.items():
        for part in _COLUMN_SEP.split(text):
            name, type_ = part.strip().split(" ", 1)
            out.append((table, name, type_.strip()))
    return out


TABLES = list(MODEL_DDL)

KEYS = {
    "song_data": ["song_id"], "log_data": ["sessionId", "itemInSession"], "film": ["film_id"],
    "actor": ["actor_id"], "film_actor": ["actor_id", "film_id"], "store": ["store_id"],
    "inventory": ["inventory_id"], "renter": ["customer_id"], "rental": ["rental_id"],
    "payment": ["payment_id"], "trips": ["trip_id"],
}

RELATIONSHIPS = [
    ("inventory.film_id", "inventory", "film_id", "film", "film_id"),
    ("inventory.store_id", "inventory", "store_id", "store", "store_id"),
    ("film_actor.film_id", "film_actor", "film_id", "film", "film_id"),
    ("film_actor.actor_id", "film_actor", "actor_id", "actor", "actor_id"),
    ("renter.store_id", "renter", "store_id", "store", "store_id"),
    ("rental.inventory_id", "rental", "inventory_id", "inventory", "inventory_id"),
    ("rental.customer_id", "rental", "customer_id", "renter", "customer_id"),
    ("payment.rental_id", "payment", "rental_id", "rental", "rental_id"),
    ("payment.customer_id", "payment", "customer_id", "renter", "customer_id"),
]

# Allowed film ratings, trip user types and subscription levels.
FILM_RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
USER_TYPES = ("Subscriber", "Customer", "Dependent")
LEVELS = ("free", "paid")


def domain_rules() -> dict[str, list[tuple[str, Column]]]:
    """Per table: (check name, condition that allowed rows satisfy)."""
    return {
        "film": [("film.rating", F.col("rating").isin(*FILM_RATINGS)),
                 ("film.release_year", F.col("release_year").between(1901, 2155))],
        "rental": [("rental.return_date", F.col("return_date") >= F.col("rental_date"))],
        "payment": [("payment.amount", F.col("amount") >= 0)],
        "renter": [("renter.active", F.col("active").isin(0, 1))],
        "trips": [("trips.end_time", F.col("end_time") >= F.col("start_time")),
                  ("trips.usertype", F.col("usertype").isin(*USER_TYPES))],
        "log_data": [("log_data.level", F.col("level").isin(*LEVELS))],
    }


def domain_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violating rows per check; all checks of a table in one scan; NULLs pass."""
    frames = []
    for table, rules in domain_rules().items():
        counts = tables[table].agg(*[
            F.count_if(~F.coalesce(cond, F.lit(True))).alias(f"c{i}") for i, (_, cond) in enumerate(rules)
        ])
        rows = F.array(*[
            F.struct(F.lit(name).alias("check"), F.col(f"c{i}").cast("bigint").alias("observed"))
            for i, (name, _) in enumerate(rules)
        ])
        frames.append(counts.select(F.inline(rows)))
    report = reduce(DataFrame.unionByName, frames)
    return report.select("check", "observed", F.lit(0).cast("bigint").alias("expected"),
                         (F.col("observed") == 0).alias("passed"))


def _read(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    ensure_utc(spark)
    return {n: read_table(spark, root, n) for n in names}


def duplicate_keys_report_job(spark: SparkSession, root: str) -> DataFrame:
    tables = _read(spark, root, list(KEYS))
    return quality.duplicate_keys({n: (tables[n], KEYS[n]) for n in KEYS})


def orphan_rows_report_job(spark: SparkSession, root: str) -> DataFrame:
    names = sorted({r[1] for r in RELATIONSHIPS} | {r[3] for r in RELATIONSHIPS})
    tables = _read(spark, root, names)
    rels = [(check, tables[c], col, tables[p], pcol) for check, c, col, p, pcol in RELATIONSHIPS]
    return quality.orphan_rows(rels)


def domain_violations_report_job(spark: SparkSession, root: str) -> DataFrame:
    return domain_violations(_read(spark, root, list(domain_rules())))


def null_counts_report_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_counts(_read(spark, root, TABLES))


def schema_check_report_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.schema_diff(spark, _read(spark, root, TABLES), model_columns())


#: Rules of the rental business: a name, a question that one value answers, and the value expected.
RENTAL_EXPECTATIONS = (
    ("copies_rented_twice", """
        SELECT count(*) FROM (SELECT inventory_id FROM rental WHERE return_date IS NULL
                              GROUP BY inventory_id HAVING count(*) > 1)""", 0),
    ("payments_of_others", """
        SELECT count(*) FROM payment p LEFT SEMI JOIN rental r
        ON p.rental_id = r.rental_id AND p.customer_id != r.customer_id""", 0),
    ("returned_unpaid", """
        SELECT count(*) FROM rental r LEFT ANTI JOIN payment p ON r.rental_id = p.rental_id
        WHERE r.return_date IS NOT NULL""", 0),
    ("active_flags", "SELECT count_if(activebool != (active <=> 1)) FROM renter", 0),
)


def rental_expectations_gate_job(spark: SparkSession, root: str, strict: bool = False,
                                 checks: Sequence[tuple[str, str, int]] = RENTAL_EXPECTATIONS) -> DataFrame:
    """What each check found and expected; ``strict`` raises an error that names all that differ."""
    ensure_utc(spark)
    register_table_views(spark, root, "rental", "payment", "renter")
    found = quality.expected_values(spark, checks)
    report = found.withColumns({c: F.col(c).cast("bigint") for c in ("observed", "expected")})
    return quality.gate(report) if strict else report


# ---------------------------------------------------------------- equivalent SQL

RENTAL_EXPECTATIONS_GATE_SQL = """
SELECT "check", observed, CAST(0 AS BIGINT) AS expected, observed = 0 AS passed FROM (
  SELECT 'copies_rented_twice' AS "check", (SELECT count(*) FROM (
    SELECT inventory_id FROM rental WHERE return_date IS NULL GROUP BY 1 HAVING count(*) > 1)) AS observed
  UNION ALL SELECT 'payments_of_others', (SELECT count(*) FROM payment JOIN rental USING (rental_id)
    WHERE payment.customer_id <> rental.customer_id)
  UNION ALL SELECT 'returned_unpaid', (SELECT count(*) FROM rental WHERE return_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM payment WHERE payment.rental_id = rental.rental_id))
  UNION ALL SELECT 'active_flags', (SELECT count(*) FROM renter WHERE activebool <> (active IS NOT DISTINCT FROM 1)))
"""

DUPLICATE_KEYS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", concat_ws('|', {', '.join(f'CAST({k} AS VARCHAR)' for k in ks)}) "
    f"AS key_value, count(*) AS rows FROM {t} GROUP BY {', '.join(ks)} HAVING count(*) > 1"
    for t, ks in KEYS.items()
)

ORPHAN_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{check}' AS \"check\", count(*) AS observed, CAST(0 AS BIGINT) AS expected, "
    f"count(*) = 0 AS passed FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {p} "
    f"WHERE {pcol} IS NOT NULL)"
    for check, c, col, p, pcol in RELATIONSHIPS
)

DOMAIN_VIOLATIONS_REPORT_SQL = """
WITH c AS (
  SELECT 'film.rating' AS "check", count(*) FILTER (WHERE rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17'))
         AS observed FROM film
  UNION ALL SELECT 'film.release_year', count(*) FILTER (WHERE NOT release_year BETWEEN 1901 AND 2155) FROM film
  UNION ALL SELECT 'rental.return_date', count(*) FILTER (WHERE return_date < rental_date) FROM rental
  UNION ALL SELECT 'payment.amount', count(*) FILTER (WHERE amount < 0) FROM payment
  UNION ALL SELECT 'renter.active', count(*) FILTER (WHERE active NOT IN (0, 1)) FROM renter
  UNION ALL SELECT 'trips.end_time', count(*) FILTER (WHERE end_time < start_time) FROM trips
  UNION ALL SELECT 'trips.usertype', count(*) FILTER (WHERE usertype NOT IN ('Subscriber', 'Customer',
         'Dependent')) FROM trips
  UNION ALL SELECT 'log_data.level', count(*) FILTER (WHERE level NOT IN ('free', 'paid')) FROM log_data)
SELECT "check", CAST(observed AS BIGINT) AS observed, CAST(0 AS BIGINT) AS expected, observed = 0 AS passed
FROM c
"""

NULL_COUNTS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls FROM {t}"
    for t, c, _ in model_columns()
)
