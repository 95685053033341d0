"""UDF and SQL-function extension points, and the loading helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from starloom.functions import udfs
from starloom.functions.weblog import parse_access_log
from starloom.operators.loads import key_lookup
from starloom.plans import rentals, sql


def test_pandas_udf_matches_builtin_hour(spark, sf001):
    log = spark.read.parquet(f"{sf001}/log_data.parquet")
    diff = log.select(udfs.hour_of_epoch_ms("ts").alias("a"), F.hour(F.timestamp_millis("ts")).alias("b"))
    assert diff.filter(F.col("a") != F.col("b")).count() == 0


def test_map_udf_matches_regex_columns(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/access_log.parquet")
    via_map = udfs.map_to_columns(lines.withColumn("m", udfs.log_line_to_map("line")), "m")
    expected = parse_access_log(lines).filter("is_valid").select("line", "host", "endpoint", "method")
    got = via_map.filter(F.size("m") > 0).select("line", "host", "endpoint", "method")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_sql_functions(spark, sf001):
    udfs.register_sql_functions(spark)
    udfs.register_python_functions(spark)
    row = spark.sql("SELECT month_end(DATE'2024-02-10') AS e, month_start(DATE'2024-02-10') AS s, "
                    "capitalized('mARY') AS c, hour_of_epoch_ms(3600000L) AS h").first()
    assert (str(row.e), str(row.s), row.c, row.h) == ("2024-02-29", "2024-02-01", "Mary", 1)
    inventory = spark.read.parquet(f"{sf001}/inventory.parquet")
    rental = spark.read.parquet(f"{sf001}/rental.parquet")
    in_fn, out_fn = udfs.register_stock_functions(spark, inventory, rental)
    stock = rentals.film_stock(inventory, rental).orderBy(F.col("out_of_stock").desc()).first()
    n_in = spark.sql(f"SELECT count(*) FROM {in_fn}({stock.film_id}, {stock.store_id})").first()[0]
    n_out = spark.sql(f"SELECT count(*) FROM {out_fn}({stock.film_id}, {stock.store_id})").first()[0]
    assert (n_in, n_out) == (stock.in_stock, stock.out_of_stock)


def test_sql_over_views_with_parameters(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    got = sql.sql_over(spark, {"trips": trips},
                       "SELECT count(*) AS n FROM trips WHERE birthyear > :year", year=2000).first().n
    assert got == trips.filter(F.col("birthyear") > 2000).count()


def test_key_lookup_orders_by_clustering(spark):
    table = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (2, 1, "x"), (1, 2, "b")], "s long, i long, v string")
    assert [r.v for r in key_lookup(table, {"s": 1}, ["i"]).collect()] == ["a", "b", "c"]
    assert [r.v for r in key_lookup(table, {"s": 1, "i": 2}).collect()] == ["b"]
