"""Incremental, restartable refresh of songplays and users from arriving log files.

New log files are read as a file stream (only files not yet seen, tracked in
the checkpoint), and each micro-batch is merged into keyed tables.  The row
with the greatest event time wins for each play (user, session, item) and each
user, so:

* a re-delivered line or a replayed file changes nothing;
* a late file cannot undo a newer level, because each user row stores the
  event order of the play it came from;
* a batch retried after a failure (``foreachBatch`` is at-least-once)
  gives the same rows again;
* a batch rewrites only the ranges of keys that it touches, and new sessions
  have new numbers, so its cost follows its size rather than the table's.

The result equals one deduplicated batch load over all files, whatever order
the files arrive in and however often the stream is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import id_as_number
from starloom.functions.time import millis_to_timestamp
from starloom.operators.joins import first_match
from starloom.operators.loads import last_per_key, number_range, read_if_exists
from starloom.streaming.files import merge_latest, read_files, run_available

LOG_DDL = (
    "artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession BIGINT, lastName STRING, "
    "length DOUBLE, level STRING, location STRING, method STRING, page STRING, registration DOUBLE, "
    "sessionId BIGINT, song STRING, status BIGINT, ts BIGINT, userAgent STRING, userId STRING, file_path STRING"
)

PLAY_KEY = ["userId", "sessionId", "itemInSession"]
# Order deciding which row of one play wins: newest event, then fixed tie-breakers.
PLAY_ORDER = ["ts", "level", "location", "userAgent", "artist", "song", "length"]
USER_ORDER = ["ts", "sessionId", "itemInSession", "level", "firstName", "lastName", "gender"]


def best_songs(song_data: DataFrame) -> DataFrame:
    """One song per (title, artist name, duration): the smallest song_id."""
    return first_match(
        song_data.select("title", "artist_name", "duration", "song_id", "artist_id"),
        ["title", "artist_name", "duration"], ["song_id", "artist_id"],
    )


def batch_plays(batch: DataFrame, songs: DataFrame) -> DataFrame:
    """The plays of a batch with their song matches; a play may come several times."""
    plays = batch.filter(F.col("page") == "NextSong").select(*PLAY_KEY, *[c for c in PLAY_ORDER if c not in PLAY_KEY])
    cond = (
        (plays["song"] == songs["title"])
        & (plays["artist"] == songs["artist_name"])
        & (plays["length"] == songs["duration"])
    )
    return plays.join(songs, cond, "left").select(*plays.columns, "song_id", "artist_id")


def batch_users(batch: DataFrame) -> DataFrame:
    rows = batch.filter((F.col("page") == "NextSong") & (F.col("userId") != "")).select(
        "userId", *[c for c in USER_ORDER if c != "userId"])
    return last_per_key(rows, ["userId"], [F.col(c) for c in USER_ORDER])


#: Keys in one folder of the refreshed tables.
SESSIONS_PER_RANGE = 10_000
USERS_PER_RANGE = 100_000


def merge_batch(batch: DataFrame, songs: DataFrame, out: str) -> None:
    """Merge one micro-batch into the songplays and users tables under ``out``.

    Each step reads the columns that it needs from the batch's files; no copy of the batch is kept.
    """
    if batch.isEmpty():
        return
    merge_latest(f"{out}/songplays", batch_plays(batch, songs), PLAY_KEY, PLAY_ORDER,
                 number_range("sessionId", SESSIONS_PER_RANGE), gathered=True)
    numbered = F.coalesce(id_as_number("userId"), F.lit(0)).alias("number")
    merge_latest(f"{out}/users", batch_users(batch).select("*", numbered), ["userId"], USER_ORDER,
                 number_range("number", USERS_PER_RANGE))


def refresh(
    spark: SparkSession,
    landing: str,
    song_data: DataFrame,
    out: str,
    checkpoint: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every new file under ``landing`` and stop (one scheduled run)."""
    songs = best_songs(song_data)
    run_available(read_files(spark, landing, LOG_DDL, file_format, max_files_per_trigger),
                  lambda batch: merge_batch(batch, songs, out), checkpoint)


def songplays(spark: SparkSession, out: str) -> DataFrame | None:
    """The refreshed songplays in their published shape."""
    table = read_if_exists(spark, f"{out}/songplays")
    if table is None:
        return None
    return table.select(
        id_as_number("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        millis_to_timestamp("ts").alias("start_time"),
        "level", "song_id", "artist_id", "location",
        F.col("userAgent").alias("user_agent"),
    )


def users(spark: SparkSession, out: str) -> DataFrame | None:
    table = read_if_exists(spark, f"{out}/users")
    if table is None:
        return None
    return table.select(
        id_as_number("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    )


# ---------------------------------------------------------------- equivalent SQL

MUSIC_INCREMENTAL_REFRESH_SQL = """
WITH p AS (
  SELECT * FROM log_data WHERE page = 'NextSong'
  QUALIFY row_number() OVER (PARTITION BY userId, sessionId, itemInSession
            ORDER BY ts DESC, level DESC, location DESC, userAgent DESC, artist DESC, song DESC,
                     length DESC) = 1),
best AS (SELECT title, artist_name, duration, min(song_id) AS song_id,
                arg_min(artist_id, song_id) AS artist_id
         FROM song_data GROUP BY title, artist_name, duration)
SELECT TRY_CAST(p.userId AS BIGINT) AS user_id, p.sessionId AS session_id, p.itemInSession AS item_in_session,
       epoch_ms(p.ts) AS start_time, p.level, b.song_id, b.artist_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN best b ON p.song = b.title AND p.artist = b.artist_name AND p.length = b.duration
"""
