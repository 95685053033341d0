"""Questions about listeners over time: who comes back, who upgrades, and what is heard together.

Every question first reduces the log to distinct facts per listener, so lines
delivered twice or late change nothing and busy listeners are combined where
they are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import millis_to_timestamp
from starloom.operators.loads import replace_table
from starloom.plans.music import known_user_plays, plays
from starloom.session import ensure_utc, work_dir
from starloom.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "log_data")


def listener_retention(log: DataFrame) -> DataFrame:
    """How many of the listeners who began in one week play in each week after; weeks begin on Monday."""
    week = F.to_date(F.date_trunc("week", millis_to_timestamp("ts")))
    active = known_user_plays(log).groupBy("userId").agg(F.collect_set(week).alias("weeks"))
    by_week = active.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    after = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after")
    cells = by_week.groupBy("cohort_week", after).agg(F.count("*").alias("listeners"))
    # everyone plays in their first week, so its count is the largest
    return cells.withColumn("cohort_size", F.max("listeners").over(Window.partitionBy("cohort_week")))


UPGRADE_PAGES = ("Home", "Upgrade", "Submit Upgrade")


def page_funnel(log: DataFrame, pages: Sequence[str] = UPGRADE_PAGES) -> DataFrame:
    """How many users visit the first n pages in this order, for each n; other visits may lie between.

    A user's earliest visit to a page after reaching the one before decides,
    so one time per user and step is kept.
    """
    visits = log.filter((F.col("userId") != "") & F.col("page").isin(*pages)).select("userId", "page", "ts")
    reached = visits.filter(F.col("page") == pages[0]).groupBy("userId").agg(F.min("ts").alias("t1"))
    for step, page in enumerate(pages[1:], 2):
        there = visits.filter(F.col("page") == page).select(F.col("userId").alias("_user"), "ts")
        later = (F.col("userId") == F.col("_user")) & (F.col("ts") > F.col(f"t{step - 1}"))
        before = [f"t{i}" for i in range(1, step)]
        reached = reached.join(there, later, "left").groupBy("userId", *before).agg(F.min("ts").alias(f"t{step}"))
    counts = reached.agg(*[F.count(f"t{step}").alias(f"n{step}") for step in range(1, len(pages) + 1)])
    rows = [F.struct(F.lit(step).alias("step"), F.lit(page).alias("page"), F.col(f"n{step}").alias("users"))
            for step, page in enumerate(pages, 1)]
    return counts.select(F.inline(F.array(*rows)))


def songs_played_together(log: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` songs that share most sessions with each song; ties by name, then artist.

    Songs are numbered in the order of their names, so pairs are counted and ranked by
    numbers alone.  There are far more pairs than plays, and more than Spark expects when it plans;
    the left joins keep it from sending them whole to every task.
    """
    spark = log.sparkSession
    heard = plays(log).filter("song IS NOT NULL AND artist IS NOT NULL").select("userId", "sessionId", "song", "artist")
    by_name = heard.distinct().groupBy("song", "artist").agg(F.count("*").alias("sessions")).orderBy("song", "artist")
    path = work_dir(spark, "songs_in_order")
    replace_table(by_name.select(F.monotonically_increasing_id().alias("id"), "*"), path)
    songs = spark.read.parquet(path)
    sessions = heard.join(songs, ["song", "artist"], "left").groupBy("userId", "sessionId").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    counted = (sessions.select("ids", F.posexplode("ids").alias("at", "a"))
               .select("a", F.explode(F.slice("ids", F.col("at") + 2, F.size("ids"))).alias("b"))
               .groupBy("a", "b").agg(F.count("*").alias("shared")))
    pairs = counted.select("shared", F.inline(F.array(*[F.struct(F.col(x).alias("id"), F.col(y).alias("other")) for x, y in ("ab", "ba")])))
    best = Window.partitionBy("id").orderBy(F.desc("shared"), "other")
    ranked = pairs.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= count)
    others = songs.select(F.col("id").alias("other"), F.col("song").alias("other_song"), F.col("artist").alias("other_artist"))
    return ranked.join(songs, "id", "left").join(others, "other", "left").select(
        "song", "artist", "position", "other_song", "other_artist", "shared", "sessions")


def listener_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return listener_retention(_log(spark, root))


def upgrade_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    return page_funnel(_log(spark, root))


def songs_played_together_job(spark: SparkSession, root: str) -> DataFrame:
    return songs_played_together(_log(spark, root))


# ---------------------------------------------------------------- equivalent SQL

LISTENER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week
                FROM log_data WHERE page = 'NextSong' AND userId <> ''),
first AS (SELECT userId, min(week) AS cohort_week FROM active GROUP BY userId)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_after, count(*) AS listeners,
       (SELECT count(*) FROM first f WHERE f.cohort_week = first.cohort_week) AS cohort_size
FROM active JOIN first USING (userId) GROUP BY 1, 2
"""

UPGRADE_FUNNEL_SQL = """
WITH e AS (SELECT userId, page, ts FROM log_data WHERE userId <> ''),
a AS (SELECT DISTINCT userId, ts FROM e WHERE page = 'Home'),
b AS (SELECT DISTINCT e.userId, e.ts FROM e JOIN a ON e.userId = a.userId AND e.ts > a.ts WHERE page = 'Upgrade'),
c AS (SELECT DISTINCT e.userId, e.ts FROM e JOIN b ON e.userId = b.userId AND e.ts > b.ts WHERE page = 'Submit Upgrade')
SELECT 1 AS step, 'Home' AS page, count(DISTINCT userId) AS users FROM a
UNION ALL SELECT 2, 'Upgrade', count(DISTINCT userId) FROM b
UNION ALL SELECT 3, 'Submit Upgrade', count(DISTINCT userId) FROM c
"""

SONGS_PLAYED_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT userId, sessionId, song, artist FROM log_data
           WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
pairs AS (
  SELECT a.song, a.artist, b.song AS other_song, b.artist AS other_artist, count(*) AS shared
  FROM s a JOIN s b ON a.userId = b.userId AND a.sessionId = b.sessionId AND (a.song, a.artist) <> (b.song, b.artist)
  GROUP BY ALL)
SELECT song, artist, CAST(position AS INTEGER) AS position, other_song, other_artist, shared, sessions
FROM (SELECT *, row_number() OVER (PARTITION BY song, artist ORDER BY shared DESC, other_song, other_artist) AS position FROM pairs)
JOIN (SELECT song, artist, count(*) AS sessions FROM s GROUP BY ALL) USING (song, artist)
WHERE position <= 10
"""
