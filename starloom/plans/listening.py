"""Questions about listeners and artists: playlists, levels over time, title search, session headers and catalogue documents.

Histories are reduced hour by hour before each listener's hours are put
together, so a listener with a large part of all plays is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import id_as_number
from starloom.functions.time import millis_to_timestamp
from starloom.operators.keys import unique_ids
from starloom.operators.loads import key_lookup, replace_table
from starloom.plans.music import HOUR_MS, plays, session_playlist, time_bucket, write_clustered
from starloom.session import ensure_utc, work_dir
from starloom.sources.files import read_json_lines
from starloom.sources.tables import read_table

#: What a session says about its listener and device, and the names of these columns among the headers.
HEADER_COLUMNS = {
    "sessionId": "session_id", "userId": "user_id", "firstName": "first_name", "lastName": "last_name",
    "gender": "gender", "location": "location", "userAgent": "user_agent", "registration": "registration",
}

CATALOG_DDL = (
    "artist_id STRING, names ARRAY<STRING>, "
    "songs ARRAY<STRUCT<song_id: STRING, title: STRING, year: INT, duration: DECIMAL(18,5)>>"
)


def _load(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


def playlist(stored: DataFrame, user_id: int, session_id: int | None = None) -> DataFrame:
    """The songs of one session of a user in play order, from the stored playlist table.

    Without ``session_id`` it is the user's greatest one.  Both keys reach the
    scan, which skips files and row groups of other users.
    """
    if session_id is None:
        session_id = key_lookup(stored, {"user_id": user_id}).agg(F.max("session_id")).first()[0]
    songs = key_lookup(stored, {"user_id": user_id, "session_id": session_id}, ["item_in_session"])
    position = F.row_number().over(Window.partitionBy("user_id", "session_id").orderBy("item_in_session"))
    return songs.select(position.cast("int").alias("position"), "item_in_session", "artist", "song", "first_name", "last_name")


def user_level_history(log: DataFrame) -> DataFrame:
    """One row per unbroken period of a listener on one level, numbered from 1."""
    order = ["ts", "sessionId", "itemInSession", "level"]
    rows = plays(log).select(id_as_number("userId").alias("user_id"), *order).filter("user_id IS NOT NULL")

    def changes(df: DataFrame, *keys: str | Column) -> DataFrame:
        """The rows whose level differs from that of the row before, and the first of each key."""
        before = F.lag("level").over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("before", before).filter(~F.col("before").eqNullSafe(F.col("level"))).drop("before")

    hourly = changes(rows.withColumn("hour", time_bucket("ts", HOUR_MS)), "user_id", "hour")
    periods = Window.partitionBy("user_id").orderBy(*order)
    start = millis_to_timestamp("ts")
    return changes(hourly, "user_id").select(
        "user_id", F.row_number().over(periods).cast("int").alias("version"), "level",
        start.alias("valid_from"), F.lead(start).over(periods).alias("valid_to"))


def song_title_search(log: DataFrame, text: str = "Dream", first: dt.date = dt.date(2018, 1, 1),
                      last: dt.date = dt.date(2018, 12, 31)) -> DataFrame:
    """Plays and listeners of the songs with ``text`` in their title, from ``first`` to ``last`` date.

    Case counts and no character is a wildcard.  Events delivered in several files count once.
    """
    def midnight(day: dt.date) -> int:
        return (day - dt.date(1970, 1, 1)).days * 24 * HOUR_MS

    found = plays(log).filter(F.col("song").contains(F.lit(text)) & (F.col("ts") >= midnight(first))
                              & (F.col("ts") < midnight(last + dt.timedelta(days=1))))
    listener = F.when(F.col("userId") != "", F.col("userId"))
    return found.drop("file_path").distinct().groupBy("song", "artist").agg(
        F.count("*").alias("plays"), F.count_distinct(listener).alias("listeners"))


def split_session_headers(log: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write session headers and events as two tables: (headers, events).

    An event has the ``header_id`` of its header in place of the header's
    columns; :func:`restore_log` puts them together again.
    """
    spark = log.sparkSession
    counted = log.groupBy(*HEADER_COLUMNS).agg(F.count("*").alias("events"))
    named = counted.select(*[F.col(c).alias(name) for c, name in HEADER_COLUMNS.items()], "events")
    whole = named.withColumn("registration", F.col("registration").cast("bigint"))
    replace_table(unique_ids(whole, "header_id").select("header_id", *whole.columns), f"{out}/headers")
    headers = spark.read.parquet(f"{out}/headers")
    same = [log[c].cast(headers.schema[name].dataType).eqNullSafe(headers[name]) for c, name in HEADER_COLUMNS.items()]
    events = log.join(headers, same).select("header_id", *[log[c] for c in log.columns if c not in HEADER_COLUMNS])
    replace_table(events, f"{out}/events")
    return headers, spark.read.parquet(f"{out}/events")


def restore_log(headers: DataFrame, events: DataFrame) -> DataFrame:
    """The event log as it was before the split, but for the order of its columns."""
    back = headers.select("header_id", *[F.col(name).alias(c) for c, name in HEADER_COLUMNS.items()])
    return events.join(back, "header_id").drop("header_id").withColumn("registration", F.col("registration").cast("double"))


def artist_catalog(song_data: DataFrame) -> DataFrame:
    """One nested row per artist with all names and songs, each once and in order."""
    song = F.struct("song_id", "title", F.col("year").cast("int").alias("year"),
                    F.col("duration").cast("decimal(18,5)").alias("duration"))
    return song_data.groupBy("artist_id").agg(
        F.sort_array(F.collect_set("artist_name")).alias("names"), F.sort_array(F.collect_set(song)).alias("songs"))


# ---------------------------------------------------------------- jobs

def playlist_lookup_job(spark: SparkSession, root: str, user_id: int = 26, session_id: int | None = None) -> DataFrame:
    """Store the playlist table, then answer from it."""
    path = work_dir(spark, "playlists")
    write_clustered(session_playlist(_load(spark, root, "log_data")), path, ["user_id", "session_id"], ["item_in_session"])
    return playlist(spark.read.parquet(path), user_id, session_id)


def user_level_history_job(spark: SparkSession, root: str) -> DataFrame:
    return user_level_history(_load(spark, root, "log_data"))


def song_title_search_job(spark: SparkSession, root: str) -> DataFrame:
    return song_title_search(_load(spark, root, "log_data"))


def session_header_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Write headers and events; return the headers."""
    headers, _ = split_session_headers(_load(spark, root, "log_data"), work_dir(spark, "session_headers"))
    return headers


def artist_catalog_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON document per artist; return what the files hold."""
    path = work_dir(spark, "artist_catalog")
    artist_catalog(_load(spark, root, "song_data")).write.json(path)
    return read_json_lines(spark, path, CATALOG_DDL)


# ---------------------------------------------------------------- equivalent SQL

PLAYLIST_LOOKUP_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession
    ORDER BY ts DESC, file_path DESC, artist DESC, song DESC NULLS LAST, firstName DESC NULLS LAST, lastName DESC NULLS LAST) AS n
  FROM log_data WHERE artist IS NOT NULL AND userId = '26')
SELECT CAST(row_number() OVER (ORDER BY itemInSession) AS INTEGER) AS position, itemInSession AS item_in_session,
       artist, song, firstName AS first_name, lastName AS last_name
FROM latest WHERE n = 1 AND sessionId = (SELECT max(sessionId) FROM latest)
"""

USER_LEVEL_HISTORY_SQL = """
WITH plays AS (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, ts, sessionId, itemInSession, level FROM log_data
  WHERE page = 'NextSong' AND TRY_CAST(userId AS BIGINT) IS NOT NULL),
marked AS (SELECT *, lag(level) OVER w AS before FROM plays
           WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, level))
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER w * 1000) AS valid_to
FROM marked WHERE before IS DISTINCT FROM level
WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, level)
"""

SONG_TITLE_SEARCH_SQL = """
SELECT song, artist, count(*) AS plays, count(DISTINCT nullif(userId, '')) AS listeners
FROM (SELECT DISTINCT * EXCLUDE (file_path) FROM log_data)
WHERE page = 'NextSong' AND contains(song, 'Dream') AND year(make_timestamp(ts * 1000)) = 2018
GROUP BY ALL
"""

SESSION_HEADER_SPLIT_SQL = """
SELECT sessionId AS session_id, userId AS user_id, firstName AS first_name, lastName AS last_name, gender, location,
       userAgent AS user_agent, CAST(registration AS BIGINT) AS registration, count(*) AS events
FROM log_data GROUP BY ALL
"""
