"""Star-schema-benchmark style queries over line orders.

Line orders are lineitem rows joined to their order; parts, suppliers,
customers, nations and regions are the dimensions.  Dimension filters
(category, region, city) are applied before the joins, so the big side only
meets the surviving keys; nation and region are tiny fixed lists and are
broadcast, the rest is left to adaptive execution.

The co-located variant writes line orders and parts bucketed and sorted on
the part key with the same bucket count, so their join reads matching
buckets with no shuffle of either side.  Its calendar, which grows with the
days covered only, is written whole and sent to every executor.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import date_key
from starloom.operators.joins import bounded
from starloom.session import MB, ensure_utc, work_dir
from starloom.sources.tables import read_table


def _load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_table(spark, root, n) for n in names]


def discount_pct(c: str = "l_discount") -> F.Column:
    """Discount in whole percent, rounded half up."""
    return F.round(F.col(c) * 100, 0)


def in_years(date: str, years: Iterable[int]) -> F.Column:
    """Whether a date is in one of the years, as ranges that the scan can check."""
    return reduce(or_, [(F.col(date) >= F.lit(datetime(y, 1, 1)).cast("timestamp_ntz"))
                        & (F.col(date) < F.lit(datetime(y + 1, 1, 1)).cast("timestamp_ntz")) for y in years], F.lit(False))


def line_orders(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderdate", "o_custkey")
    return lineitem.join(o, "l_orderkey")


def ssb_discount_revenue(lineitem: DataFrame, orders: DataFrame, year: int = 1997) -> DataFrame:
    cheap = lineitem.filter((F.col("l_quantity") < 24) & discount_pct().between(1, 3))
    rows = line_orders(cheap, orders.filter(in_years("o_orderdate", [year])))
    return rows.agg(F.sum(F.col("l_extendedprice") * discount_pct()).cast("double").alias("revenue"))


def ssb_brand_revenue(
    lineitem: DataFrame, orders: DataFrame, part: DataFrame, supplier: DataFrame,
    nation: DataFrame, region: DataFrame, category: str = "PROMO", region_name: str = "AMERICA",
) -> DataFrame:
    parts = part.filter(F.col("p_type") == category).select(
        F.col("p_partkey").alias("l_partkey"), F.col("p_brand").alias("brand"))
    regions = bounded(region.filter(F.col("r_name") == region_name).select(
        F.col("r_regionkey").alias("n_regionkey")))
    nations = bounded(nation.select(F.col("n_nationkey").alias("s_nationkey"), "n_regionkey")).join(
        regions, "n_regionkey")
    supps = supplier.select(F.col("s_suppkey").alias("l_suppkey"), "s_nationkey").join(
        bounded(nations), "s_nationkey")
    rows = line_orders(lineitem, orders).join(parts, "l_partkey").join(supps, "l_suppkey")
    return rows.groupBy(F.year("o_orderdate").cast("int").alias("year"), "brand").agg(
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("double").alias("revenue"))


def ssb_city_drill(
    lineitem: DataFrame, orders: DataFrame, customer: DataFrame, supplier: DataFrame,
    nation: DataFrame, cities: Iterable[str] = ("NATION_1", "NATION_5"), years: Iterable[int] = (1997,),
) -> DataFrame:
    cities, years = list(cities), list(years)
    names = bounded(nation.filter(F.col("n_name").isin(cities)).select("n_nationkey", "n_name"))
    cust = customer.select("c_custkey", F.col("c_nationkey").alias("n_nationkey")).join(names, "n_nationkey")
    cust = cust.select(F.col("c_custkey").alias("o_custkey"), F.col("n_name").alias("customer_city"))
    supp = supplier.select("s_suppkey", F.col("s_nationkey").alias("n_nationkey")).join(names, "n_nationkey")
    supp = supp.select(F.col("s_suppkey").alias("l_suppkey"), F.col("n_name").alias("supplier_city"))
    o = orders.filter(in_years("o_orderdate", years)).select(
        F.col("o_orderkey").alias("l_orderkey"), "o_orderdate", "o_custkey")
    rows = lineitem.join(o, "l_orderkey").join(cust, "o_custkey").join(supp, "l_suppkey")
    cells = rows.groupBy("customer_city", "supplier_city", F.year("o_orderdate").cast("int").alias("year")).agg(
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).cast("double").alias("revenue"))
    order = Window.orderBy(F.col("year"), F.col("revenue").desc(), "customer_city", "supplier_city")
    return cells.select(F.row_number().over(order).cast("int").alias("position"),
                        "customer_city", "supplier_city", "year", "revenue")


def colocated_revenue(line_orders_by_part: DataFrame, parts_by_key: DataFrame, calendar: DataFrame) -> DataFrame:
    rows = line_orders_by_part.join(parts_by_key, line_orders_by_part["l_partkey"] == parts_by_key["p_partkey"])
    by_day = rows.groupBy("day_key").agg(F.sum(F.col("l_extendedprice") * discount_pct()).cast("double").alias("revenue"))
    return by_day.join(bounded(calendar), "day_key", "left").select("order_date", "revenue")


def write_colocated(
    spark: SparkSession, lineitem: DataFrame, orders: DataFrame, part: DataFrame, out: str, buckets: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write line orders and parts bucketed and sorted on the part key, and the calendar of order dates whole.

    Both tables get the same bucket count, so a later join on the part key
    reads bucket i of one side with bucket i of the other and needs no
    exchange.  Each bucket is written by one task to one file.  Tables are
    external, stored under ``out``.
    """
    suffix = out.rsplit("-", 1)[-1]
    lo_name, p_name = f"ssb_lineorder_{suffix}", f"ssb_part_{suffix}"
    lo = line_orders(lineitem, orders).select(
        "l_partkey", date_key("o_orderdate").alias("day_key"), "l_extendedprice", "l_discount")
    (lo.repartition(buckets, "l_partkey").write.mode("overwrite").bucketBy(buckets, "l_partkey").sortBy("l_partkey")
     .option("path", f"{out}/lineorder").saveAsTable(lo_name))
    (part.select("p_partkey", "p_brand", "p_type").repartition(buckets, "p_partkey").write.mode("overwrite")
     .bucketBy(buckets, "p_partkey").sortBy("p_partkey")
     .option("path", f"{out}/part").saveAsTable(p_name))
    days = orders.select(F.to_date("o_orderdate").alias("order_date")).filter("order_date IS NOT NULL").distinct()
    days.select(date_key("order_date").alias("day_key"), "order_date").repartition(1).write.mode("overwrite").parquet(f"{out}/calendar")
    return spark.table(lo_name), spark.table(p_name), spark.read.parquet(f"{out}/calendar")


def ssb_discount_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return ssb_discount_revenue(*_load(spark, root, "lineitem", "orders"))


def ssb_brand_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return ssb_brand_revenue(*_load(spark, root, "lineitem", "orders", "part", "supplier", "nation", "region"))


def ssb_city_drill_job(spark: SparkSession, root: str) -> DataFrame:
    return ssb_city_drill(*_load(spark, root, "lineitem", "orders", "customer", "supplier", "nation"))


#: Bytes of input behind one bucket, and the most buckets that Spark allows by default.
BUCKET_BYTES = 256 * MB
MAX_BUCKETS = 100_000


def bucket_count(table: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets for a table read from files: as many as its size needs, a few at least."""
    files = table.inputFiles()
    size = table.sparkSession.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] if files else 0
    return min(MAX_BUCKETS, max(8, -(-(size or 0) // bucket_bytes)))


def ssb_colocated_revenue_job(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Revenue by order date over bucketed tables; the number of buckets follows the size of the line items."""
    lineitem, orders, part = _load(spark, root, "lineitem", "orders", "part")
    buckets = buckets or bucket_count(lineitem)
    return colocated_revenue(*write_colocated(spark, lineitem, orders, part, work_dir(spark, "ssb_colocated"), buckets))


# ---------------------------------------------------------------- equivalent SQL

_LO_SQL = "lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey"

SSB_DISCOUNT_REVENUE_SQL = f"""
SELECT CAST(sum(l.l_extendedprice * round(l.l_discount * 100)) AS DOUBLE) AS revenue
FROM {_LO_SQL}
WHERE year(o.o_orderdate) = 1997 AND round(l.l_discount * 100) BETWEEN 1 AND 3 AND l.l_quantity < 24
"""

SSB_BRAND_REVENUE_SQL = f"""
SELECT CAST(year(o.o_orderdate) AS INTEGER) AS year, p.p_brand AS brand,
       CAST(sum(l.l_extendedprice * (1 - l.l_discount)) AS DOUBLE) AS revenue
FROM {_LO_SQL} JOIN part p ON l.l_partkey = p.p_partkey JOIN supplier s ON l.l_suppkey = s.s_suppkey
JOIN nation n ON s.s_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE p.p_type = 'PROMO' AND r.r_name = 'AMERICA'
GROUP BY 1, 2
"""

SSB_CITY_DRILL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY year, revenue DESC, customer_city, supplier_city) AS INTEGER)
         AS position, customer_city, supplier_city, year, revenue
FROM (SELECT cn.n_name AS customer_city, sn.n_name AS supplier_city,
             CAST(year(o.o_orderdate) AS INTEGER) AS year,
             CAST(sum(l.l_extendedprice * (1 - l.l_discount)) AS DOUBLE) AS revenue
      FROM {_LO_SQL} JOIN customer c ON o.o_custkey = c.c_custkey
      JOIN supplier s ON l.l_suppkey = s.s_suppkey
      JOIN nation cn ON c.c_nationkey = cn.n_nationkey JOIN nation sn ON s.s_nationkey = sn.n_nationkey
      WHERE cn.n_name IN ('NATION_1', 'NATION_5') AND sn.n_name IN ('NATION_1', 'NATION_5')
        AND year(o.o_orderdate) IN (1997)
      GROUP BY 1, 2, 3)
"""

SSB_COLOCATED_REVENUE_SQL = f"""
SELECT CAST(o.o_orderdate AS DATE) AS order_date,
       CAST(sum(l.l_extendedprice * round(l.l_discount * 100)) AS DOUBLE) AS revenue
FROM {_LO_SQL} JOIN part p ON l.l_partkey = p.p_partkey
GROUP BY 1
"""
