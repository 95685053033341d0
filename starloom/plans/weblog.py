"""Web-server access logs: schema-on-read parsing and top-k reports.

Raw lines are matched once with a regular expression; malformed lines stay in the table flagged ``is_valid =
false`` so no input is silently lost.  The reports are partial aggregates
followed by a per-partition top-k, so only ten rows per partition are
merged at the end.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.weblog import parse_access_log
from starloom.operators.topk import top_k
from starloom.session import ensure_utc
from starloom.sources.tables import read_table


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return parse_access_log(read_table(spark, root, "access_log"))


def valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("is_valid"))


def top_hosts(parsed: DataFrame, k: int = 10) -> DataFrame:
    hits = valid(parsed).groupBy("host").agg(F.count(F.lit(1)).alias("hits"))
    return top_k(hits, [F.col("hits").desc(), F.col("host")], k)


def top_endpoints(parsed: DataFrame, k: int = 10) -> DataFrame:
    hits = valid(parsed).groupBy("endpoint").agg(F.count(F.lit(1)).alias("hits"))
    return top_k(hits, [F.col("hits").desc(), F.col("endpoint")], k)


def largest_responses(parsed: DataFrame, k: int = 10) -> DataFrame:
    rows = valid(parsed).filter(F.col("content_size").isNotNull()).select(
        "host", "endpoint", "content_size", "line")
    return top_k(rows, [F.col("content_size").desc(), F.col("line")], k)


def visits(parsed: DataFrame, pause: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Each host's requests as visits, which end where no request follows within ``pause``.

    Requests in one slot as long as the pause belong to one visit, so they are
    summed up first.  A host then has one row per slot, however busy it is.
    """
    seconds = max(1, int(pause.total_seconds()))
    slots = (valid(parsed).filter(F.col("date_time").isNotNull())
             .groupBy("host", F.floor(F.unix_seconds("date_time") / seconds).alias("slot"))
             .agg(F.min("date_time").alias("started"), F.max("date_time").alias("ended"), F.count("*").alias("requests"),
                  F.sum(F.coalesce("content_size", F.lit(0))).alias("bytes")))
    by_time = Window.partitionBy("host").orderBy("slot")
    silence = F.unix_seconds("started") - F.lag(F.unix_seconds("ended")).over(by_time)
    starts = F.coalesce(silence > int(pause.total_seconds()), F.lit(True)).cast("int")
    numbered = slots.withColumn("starts", starts).withColumn("visit", F.sum("starts").over(by_time).cast("int"))
    return numbered.groupBy("host", "visit").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))


def access_log_visits_job(spark: SparkSession, root: str) -> DataFrame:
    return visits(_parsed(spark, root))


def parse_access_log_job(spark: SparkSession, root: str) -> DataFrame:
    return _parsed(spark, root)


def access_log_top_hosts_job(spark: SparkSession, root: str) -> DataFrame:
    return top_hosts(_parsed(spark, root))


def access_log_top_endpoints_job(spark: SparkSession, root: str) -> DataFrame:
    return top_endpoints(_parsed(spark, root))


def access_log_largest_responses_job(spark: SparkSession, root: str) -> DataFrame:
    return largest_responses(_parsed(spark, root))


# ---------------------------------------------------------------- equivalent SQL

_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" (\d{3}) (\S+)'

PARSE_ACCESS_LOG_SQL = f"""
WITH m AS (SELECT line, regexp_extract(line, '{_PATTERN}',
                  ['host', 'identd', 'usr', 'stamp', 'method', 'endpoint', 'protocol', 'status', 'size'])
                  AS f,
                  coalesce(regexp_matches(line, '{_PATTERN}'), false) AS ok
           FROM access_log)
SELECT line, ok AS is_valid,
       CASE WHEN ok THEN f.host END AS host, CASE WHEN ok THEN f.identd END AS client_identd,
       CASE WHEN ok THEN f.usr END AS user_id,
       CASE WHEN ok THEN try_strptime(f.stamp, '%d/%b/%Y:%H:%M:%S %z') END AS date_time,
       CASE WHEN ok THEN f.method END AS method, CASE WHEN ok THEN f.endpoint END AS endpoint,
       CASE WHEN ok THEN f.protocol END AS protocol,
       CASE WHEN ok THEN TRY_CAST(f.status AS INTEGER) END AS response_code,
       CASE WHEN NOT ok THEN NULL WHEN f.size = '-' THEN 0
            WHEN regexp_matches(f.size, '^[0-9]+$') THEN TRY_CAST(f.size AS BIGINT) END AS content_size
FROM m
"""

ACCESS_LOG_TOP_HOSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hits DESC, host) AS INTEGER) AS position, host, hits
FROM (SELECT host, count(*) AS hits FROM ({PARSE_ACCESS_LOG_SQL}) WHERE is_valid GROUP BY host)
ORDER BY position LIMIT 10
"""

ACCESS_LOG_TOP_ENDPOINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hits DESC, endpoint) AS INTEGER) AS position, endpoint, hits
FROM (SELECT endpoint, count(*) AS hits FROM ({PARSE_ACCESS_LOG_SQL}) WHERE is_valid GROUP BY endpoint)
ORDER BY position LIMIT 10
"""

ACCESS_LOG_LARGEST_RESPONSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY content_size DESC, line) AS INTEGER) AS position,
       host, endpoint, content_size, line
FROM ({PARSE_ACCESS_LOG_SQL}) WHERE is_valid AND content_size IS NOT NULL
ORDER BY position LIMIT 10
"""
