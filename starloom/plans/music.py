"""Music-streaming star schema and listening analytics.

The raw input is the event log (``log_data``: one row per user action, as the
JSON reader gives it) and song metadata (``song_data``: one row per song
file).  Four load styles build the same five tables (songplays, users,
songs, artists, time) with different, deliberate semantics:

============  ====================  ===================  ==================  =============
option        upsert                warehouse            lake                checked
============  ====================  ===================  ==================  =============
song match    title+artist+length   title+artist         title; artist name  title+artist+length
unmatched     kept, NULL ids        dropped              dropped             kept, NULL ids
many matches  smallest song_id      fan out, distinct    fan out             fan out
play key      1, 2, 3 in time order unique               unique              md5(session, second)
start_time    milliseconds          milliseconds         milliseconds        whole seconds
users         one row, last level   one per level        one per level       one per level
============  ====================  ===================  ==================  =============

Scale notes: plays are filtered at the scan (``page`` pushed down).  Song
matching shuffles plays and songs on the match key; the one-match style
first reduces songs to one row per key with a partial aggregate.  Per-user
reductions use ``max_by``/``min_by`` aggregates, which combine map-side, so
the hot user id (about a tenth of the log) never lands whole in one task.
Running counts per user use the bucketed windows of
:mod:`starloom.operators.windows` for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import id_as_number
from starloom.functions.time import (
    calendar_parts,
    millis_to_timestamp,
    millis_to_whole_seconds,
    weekday_monday0,
    weekday_sunday0,
    weekday_sunday1,
)
from starloom.operators import quality
from starloom.operators.joins import bounded, first_match
from starloom.operators.keys import dense_ids, md5_key, unique_ids
from starloom.operators.loads import (
    append_absent,
    first_per_key,
    last_per_key,
    merge_ranges,
    number_range,
    read_if_exists,
    replace_table,
    upsert_columns,
    write_folders,
    write_partitioned,
)
from starloom.operators.windows import markers_at_or_after
from starloom.plans.quality import MODEL_DDL
from starloom.session import ensure_utc, run_concurrently, work_dir
from starloom.sources.catalog import append, reset_tables, truncate_insert
from starloom.sources.files import read_json_lines, read_json_tree, read_row_copy, write_row_copy
from starloom.sources.intake import MAPPING_DDL, stage_json_lines
from starloom.sources.tables import read_table

PLAY = "NextSong"
HOME = "Home"
DOWNGRADE = "Submit Downgrade"
HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def time_bucket(ts: str, width_ms: int) -> Column:
    """Integer bucket of an epoch-millisecond column (order-preserving)."""
    return F.expr(f"`{ts}` div {width_ms}")

SONGPLAY_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                    "session_id", "location", "user_agent"]


def _load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_table(spark, root, n) for n in names]


def plays(log: DataFrame) -> DataFrame:
    return log.filter(F.col("page") == PLAY)


def known_user_plays(log: DataFrame) -> DataFrame:
    return plays(log).filter(F.col("userId") != "")


def without_file(log: DataFrame) -> DataFrame:
    """One row per event: rows equal in all but ``file_path`` collapse."""
    return log.drop("file_path").distinct()


def _play_columns(start_time: Column) -> list[Column]:
    return [
        start_time.alias("start_time"),
        id_as_number("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


# ---------------------------------------------------------------- dimensions

def songs_dim(song_data: DataFrame) -> DataFrame:
    """Distinct song records; a song delivered in two files gives one row."""
    return song_data.select(
        "song_id", "title", "artist_id",
        F.col("year").cast("int").alias("year"),
        F.col("duration").cast("decimal(18,5)").alias("duration"),
    ).distinct()


def artists_dim(song_data: DataFrame) -> DataFrame:
    """Distinct artist records, NULLs equal for distinctness."""
    return song_data.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def artists_first(song_data: DataFrame) -> DataFrame:
    """Artists loaded insert-if-absent in file order: the first file wins."""
    batch = song_data.select(
        "artist_id", "file_path",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    return first_per_key(batch, ["artist_id"], [F.col("file_path")]).drop("file_path")


USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
#: The place of a play in time, which decides whose attributes are the latest.
EVENT_ORDER = ["ts", "sessionId", "itemInSession"]


def users_with_event(log: DataFrame) -> DataFrame:
    """One row per user with the attributes of their latest play, and that play's place in time."""
    rows = known_user_plays(log).select(
        "userId", *EVENT_ORDER,
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level",
    )
    latest = last_per_key(rows, ["userId"], [F.col(c) for c in EVENT_ORDER])
    return latest.select(id_as_number("userId").alias("user_id"), *USER_COLUMNS[1:], *EVENT_ORDER)


def users_latest(log: DataFrame) -> DataFrame:
    """One row per user with the attributes of their latest play."""
    return users_with_event(log).select(*USER_COLUMNS)


def merge_latest_users(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Users of both tables, each as of their latest play, so late files can't bring an old level back."""
    both = batch if stored is None else stored.unionByName(batch)
    return last_per_key(both, ["user_id"], [F.col(c) for c in EVENT_ORDER])


def users_by_level(log: DataFrame) -> DataFrame:
    """One row per user and level seen in plays."""
    return known_user_plays(log).select(
        "userId", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level",
    ).distinct().select(id_as_number("userId").alias("user_id"), "first_name", "last_name", "gender", "level")


def user_level_upsert(log: DataFrame) -> DataFrame:
    """Users upserted in file order: level from the last play, the rest from the first."""
    rows = known_user_plays(log).select(
        id_as_number("userId").alias("user_id"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level", "file_path", "ts", "sessionId", "itemInSession", "userId",
    )
    order = [F.col("file_path"), F.col("ts"), F.col("sessionId"), F.col("itemInSession")]
    batch = rows.select("userId", "user_id", "first_name", "last_name", "gender", "level", *order)
    return upsert_columns(None, batch, ["userId"], ["level"], order).select(*USER_COLUMNS)


def merge_levels(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Stored users take the batch's level and keep the rest."""
    return batch if stored is None else upsert_columns(stored, batch, ["user_id"], ["level"], [F.lit(0)])


def time_dim(start_times: DataFrame, weekday=weekday_monday0, distinct: bool = True) -> DataFrame:
    """Calendar parts of each play timestamp (column ``start_time``)."""
    t = start_times.select("start_time")
    if distinct:
        t = t.distinct()
    return t.select("start_time", *calendar_parts("start_time", weekday(F.col("start_time"))))


# ---------------------------------------------------------------- facts

def event_hash(log: DataFrame) -> Column:
    """Tells apart events of one time that differ in any column but ``file_path``; NULL differs from all values."""
    columns = [F.col(c) for c in log.columns if c != "file_path"]
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def songplays_upsert(log: DataFrame, song_data: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per play event that isn't ``stored`` yet; one song match or NULLs; ids go on in time order."""
    events = without_file(plays(log)).withColumn("event", event_hash(log))
    start = 1
    if stored is not None:
        known = stored.select(F.col("start_time").alias("_time"), F.col("event").alias("_event"))
        events = events.join(known, (F.col("_time") == millis_to_timestamp("ts")) & (F.col("_event") == F.col("event")), "left_anti")
        start += stored.agg(F.max("songplay_id")).first()[0] or 0
    order = [F.col(c) for c in ("ts", "sessionId", "itemInSession")] + [id_as_number("userId")]
    order += [F.col(c) for c in ("level", "location", "userAgent", "artist", "song", "length", "event")]
    # numbered before songs are looked up, so that counting the plays of each minute doesn't join them too
    numbered = dense_ids(events, order, time_bucket("ts", MINUTE_MS), "songplay_id", start=start)
    best = first_match(
        song_data.select("title", "artist_name", "duration", "song_id", "artist_id"),
        ["title", "artist_name", "duration"], ["song_id", "artist_id"],
    )
    cond = (
        (numbered["song"] == best["title"])
        & (numbered["artist"] == best["artist_name"])
        & (numbered["length"] == best["duration"])
    )
    return numbered.join(best, cond, "left").select("songplay_id", *_play_columns(millis_to_timestamp("ts")), "event")


def songplays_warehouse(log: DataFrame, song_data: DataFrame) -> DataFrame:
    """Plays matched on title and artist; fan out; distinct rows; unique ids."""
    p = plays(log)
    s = song_data.select("title", "artist_name", "song_id", "artist_id")
    joined = p.join(s, (p["song"] == s["title"]) & (p["artist"] == s["artist_name"]))
    rows = joined.select(*_play_columns(millis_to_timestamp("ts"))).distinct()
    return unique_ids(rows, "songplay_id").select(*SONGPLAY_COLUMNS)


def songplays_lake(log: DataFrame, song_data: DataFrame) -> DataFrame:
    """Plays joined to songs by title and, independently, to artists by name."""
    p = plays(log)
    songs = songs_dim(song_data).select(F.col("title").alias("_title"), "song_id")
    artists = artists_dim(song_data).select(F.col("name").alias("_name"), F.col("artist_id").alias("_aid"))
    joined = p.join(songs, p["song"] == songs["_title"]).join(artists, p["artist"] == artists["_name"])
    joined = joined.withColumn("artist_id", F.col("_aid"))
    rows = joined.select(*_play_columns(millis_to_timestamp("ts")))
    rows = rows.withColumns({
        "year": F.year("start_time").cast("int"),
        "month": F.month("start_time").cast("int"),
    })
    return unique_ids(rows, "songplay_id").select(*SONGPLAY_COLUMNS, "year", "month")


def checked_key(session: Column, start_time: Column) -> Column:
    """md5 of the decimal session id followed by the second-resolution time."""
    return md5_key(session.cast("string"), F.date_format(start_time, "yyyy-MM-dd HH:mm:ss"))


def songplays_checked(log: DataFrame, song_data: DataFrame) -> DataFrame:
    """Every play, left-joined to every exact song match; hashed keys."""
    p = plays(log)
    s = song_data.select("title", "artist_name", "duration", "song_id", "artist_id")
    cond = (p["song"] == s["title"]) & (p["artist"] == s["artist_name"]) & (p["length"] == s["duration"])
    rows = p.join(s, cond, "left").select(*_play_columns(millis_to_whole_seconds("ts")))
    return rows.withColumn("songplay_id", checked_key(F.col("session_id"), F.col("start_time"))).select(
        *SONGPLAY_COLUMNS)


def songplay_key_collisions(log: DataFrame) -> DataFrame:
    p = plays(log).select(F.col("sessionId").alias("session_id"), millis_to_whole_seconds("ts").alias("t"))
    keyed = p.withColumn("songplay_id", checked_key(F.col("session_id"), F.col("t")))
    counted = keyed.groupBy("songplay_id", "session_id").agg(F.count(F.lit(1)).alias("rows"))
    return counted.filter(F.col("rows") > 1).select("songplay_id", "session_id", "rows")


# ---------------------------------------------------------------- staging

def stage_events(log: DataFrame) -> DataFrame:
    """Typed, snake_case staging rows; a blank user id becomes NULL, never an error."""
    return log.select(
        "artist", "auth",
        F.col("firstName").alias("first_name"), "gender",
        F.col("itemInSession").cast("int").alias("item_in_session"),
        F.col("lastName").alias("last_name"), F.col("length").cast("double").alias("length"),
        "level", "location", "method", "page",
        F.col("registration").try_cast("decimal(20,3)").cast("bigint").alias("registration"),
        F.col("sessionId").cast("bigint").alias("session_id"),
        "song", F.col("status").cast("int").alias("status"), F.col("ts").cast("bigint").alias("ts"),
        F.col("userAgent").alias("user_agent"),
        id_as_number(F.col("userId").cast("string")).alias("user_id"),
    )


def stage_songs(song_data: DataFrame) -> DataFrame:
    return song_data.select(
        "song_id", "title", "artist_id", "artist_name", "artist_location",
        F.col("artist_latitude").cast("double").alias("artist_latitude"),
        F.col("artist_longitude").cast("double").alias("artist_longitude"),
        F.col("duration").cast("decimal(18,5)").alias("duration"),
        F.col("year").cast("int").alias("year"),
        F.col("num_songs").cast("int").alias("num_songs"),
        "file_path",
    )


def staged_log(events: DataFrame) -> DataFrame:
    """Staged events under the column names of the raw log, for the functions that build facts and dimensions."""
    names = {"first_name": "firstName", "item_in_session": "itemInSession", "last_name": "lastName",
             "session_id": "sessionId", "user_agent": "userAgent"}
    return events.withColumnsRenamed(names).withColumn("userId", F.coalesce(F.col("user_id").cast("string"), F.lit(""))).drop("user_id")


def staged_song_data(songs: DataFrame) -> DataFrame:
    """Staged songs with their duration as the log gives it."""
    return songs.withColumn("duration", F.col("duration").cast("double"))


def event_extract(log: DataFrame) -> DataFrame:
    """Plays with an artist, eleven columns, user id as an integer."""
    rows = log.filter(F.col("artist").isNotNull() & (F.col("artist") != ""))
    return rows.select(
        "artist", "firstName", "gender", F.col("itemInSession").cast("bigint").alias("itemInSession"),
        "lastName", "length", "level", "location", F.col("sessionId").cast("bigint").alias("sessionId"),
        "song", id_as_number("userId").alias("userId"),
    )


# ---------------------------------------------------------------- keyed tables

def song_in_session(log: DataFrame) -> DataFrame:
    rows = log.filter(F.col("artist").isNotNull()).select(
        "sessionId", "itemInSession", "artist", "song", "length", "ts", "file_path")
    order = [F.col(c) for c in ("ts", "file_path", "artist", "song", "length")]
    latest = last_per_key(rows, ["sessionId", "itemInSession"], order)
    return latest.select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        "artist", "song", "length",
    )


def session_playlist(log: DataFrame) -> DataFrame:
    rows = log.filter(F.col("artist").isNotNull()).select(
        "userId", "sessionId", "itemInSession", "artist", "song",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "ts", "file_path")
    order = [F.col(c) for c in ("ts", "file_path", "artist", "song", "first_name", "last_name")]
    latest = last_per_key(rows, ["userId", "sessionId", "itemInSession"], order)
    keyed = latest.select(
        id_as_number("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "artist", "song", "first_name", "last_name",
    )
    w = Window.partitionBy("user_id", "session_id").orderBy("item_in_session")
    return keyed.withColumn("position", F.row_number().over(w).cast("int"))


def song_listeners(log: DataFrame) -> DataFrame:
    rows = log.filter(F.col("song").isNotNull() & (F.col("userId") != "")).select(
        "song", "userId", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "ts", "sessionId", "itemInSession")
    order = [F.col(c) for c in ("ts", "sessionId", "itemInSession", "first_name", "last_name")]
    latest = last_per_key(rows, ["song", "userId"], order)
    return latest.select("song", id_as_number("userId").alias("user_id"), "first_name", "last_name")


def write_clustered(df: DataFrame, path: str, keys: list[str], order: list[str], looked_up: Sequence[str] = ()) -> None:
    """Write a table so that a key's rows lie together, in ``order``.

    Each file holds a range of keys, so a lookup by key reads the files and row
    groups whose ranges contain it and skips the rest.  Columns ``looked_up`` in no
    such order have Bloom filters, which tell row groups without a value apart.
    """
    writer = df.repartitionByRange(*keys).sortWithinPartitions(*keys, *order).write.mode("overwrite")
    for column in looked_up:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
    writer.parquet(path)


def song_list_audience(listeners: DataFrame, titles: Sequence[str]) -> DataFrame:
    """Who has heard songs with these titles, how many of them, and whether all.

    ``listeners`` is the table of :func:`song_listeners`; its files are filtered by title.
    """
    wanted = sorted(set(titles))
    heard = listeners.filter(F.col("song").isin(wanted) & F.col("user_id").isNotNull())
    by_user = heard.groupBy("user_id").agg(
        F.min(F.struct("song", "first_name", "last_name")).alias("first"), F.count_distinct("song").cast("int").alias("songs_heard"))
    return by_user.select("user_id", "first.first_name", "first.last_name", "songs_heard",
                          (F.col("songs_heard") == len(wanted)).alias("heard_all"))


# ---------------------------------------------------------------- analytics

def plays_by_hour(log: DataFrame) -> DataFrame:
    hour = F.hour(millis_to_timestamp("ts")).cast("int")
    return plays(log).groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("plays"))


def _avg_songs_per_period(log: DataFrame, tie_breakers: list[str]) -> DataFrame:
    rows = log.filter(F.col("page").isin(PLAY, HOME)).select(
        "userId", "ts", "page", "sessionId", "itemInSession")
    phased = markers_at_or_after(
        rows, ["userId"], "ts", F.col("page") == HOME, time_bucket("ts", HOUR_MS), "period",
        tie_breakers=tie_breakers,
    )
    per_period = phased.filter(F.col("page") == PLAY).groupBy("userId", "period").agg(
        F.count(F.lit(1)).alias("songs"))
    return per_period.agg(F.avg("songs").cast("double").alias("avg_songs"))


def songs_between_home_visits(log: DataFrame) -> DataFrame:
    """Mean plays per period between home visits; tied timestamps share a period."""
    return _avg_songs_per_period(log, [])


def songs_between_home_visits_rows(log: DataFrame) -> DataFrame:
    """The same, periods counted row by row with a fixed order for ties."""
    return _avg_songs_per_period(log, ["sessionId", "itemInSession"])


def listening_phases(log: DataFrame) -> DataFrame:
    rows = log.filter((F.col("userId") != "") & F.col("sessionId").isNotNull()).select(
        "userId", "sessionId", "itemInSession", "ts", "page")
    phased = markers_at_or_after(
        rows, ["userId"], "ts", F.col("page") == DOWNGRADE, time_bucket("ts", HOUR_MS), "phase")
    return phased.select(
        F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "ts", "page", "phase",
    )


def pages_never_visited_by_guest(log: DataFrame) -> DataFrame:
    pages = log.select("page")
    guest = log.filter(F.col("userId") == "").select("page")
    return pages.subtract(guest)


def distinct_users_by_gender(log: DataFrame) -> DataFrame:
    return log.groupBy("gender").agg(F.count_distinct("userId").alias("users"))


def most_played_artist(log: DataFrame) -> DataFrame:
    """All artists whose play count equals the maximum (ties kept)."""
    counts = plays(log).filter(F.col("artist").isNotNull()).groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"))
    top = counts.agg(F.max("plays").alias("plays"))
    return counts.join(bounded(top), "plays").select("artist", "plays")


def play_length_summary(log: DataFrame) -> DataFrame:
    lengths = plays(log).filter(F.col("length").isNotNull())
    stats = lengths.agg(
        F.count("length").cast("double").alias("count"),
        F.avg("length").alias("mean"),
        F.stddev_samp("length").alias("stddev"),
        F.min("length").alias("min"),
        F.max("length").alias("max"),
    )
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value"))
        for s in ("count", "mean", "stddev", "min", "max")
    ])))


# ---------------------------------------------------------------- loads

#: User ids in one folder of a users table.
USERS_PER_RANGE = 1_000_000


def load_upsert_star(spark: SparkSession, log: DataFrame, song_data: DataFrame, out: str) -> dict[str, str]:
    """Keyed load of the five tables; rerunning it leaves every table unchanged.

    Plays not stored yet are added and numbered from the greatest id on, users take
    the attributes of their latest play, whatever order files are loaded in, and
    songs, artists and times insert only absent keys.  Returns each table's folder.
    """
    paths = {n: f"{out}/{n}" for n in ("songplays", "users", "songs", "artists", "time")}
    stored = read_if_exists(spark, paths["songplays"])
    run_concurrently(
        lambda: append_absent(spark, paths["songs"], songs_dim(song_data), ["song_id"], [F.col("title"), F.col("artist_id")]),
        lambda: append_absent(spark, paths["artists"], artists_first(song_data), ["artist_id"], [F.col("name")]),
        lambda: songplays_upsert(log, song_data, stored).write.mode("append").parquet(paths["songplays"]),
        lambda: merge_ranges(spark, paths["users"], users_with_event(log), merge_latest_users,
                             number_range("user_id", USERS_PER_RANGE)),
    )
    times = time_dim(spark.read.parquet(paths["songplays"]), weekday_monday0)
    append_absent(spark, paths["time"], times, ["start_time"], [F.col("hour")])
    return paths


def load_warehouse_star(log: DataFrame, song_data: DataFrame, out: str) -> dict[str, str]:
    """Staging tables, then the five tables replaced from them."""
    spark = log.sparkSession
    run_concurrently(
        lambda: replace_table(stage_events(log), f"{out}/staging_events"),
        lambda: replace_table(stage_songs(song_data), f"{out}/staging_songs"),
    )
    events = staged_log(spark.read.parquet(f"{out}/staging_events"))
    songs = staged_song_data(spark.read.parquet(f"{out}/staging_songs"))
    run_concurrently(
        lambda: replace_table(songplays_warehouse(events, songs), f"{out}/songplays"),
        lambda: replace_table(users_by_level(events), f"{out}/users"),
        lambda: replace_table(songs_dim(songs), f"{out}/songs"),
        lambda: replace_table(artists_dim(songs), f"{out}/artists"),
    )
    replace_table(time_dim(spark.read.parquet(f"{out}/songplays"), weekday_sunday0), f"{out}/time")
    return {n: f"{out}/{n}" for n in ("songplays", "users", "songs", "artists", "time")}


def load_lake_star(log: DataFrame, song_data: DataFrame, out: str) -> dict[str, str]:
    """Parquet lake: songs by year and artist, time and plays by year and month."""
    times = time_dim(plays(log).select(millis_to_timestamp("ts").alias("start_time")), weekday_sunday1)
    run_concurrently(
        lambda: write_folders(songs_dim(song_data), f"{out}/songs", ["year", "artist_id"]),
        lambda: replace_table(artists_dim(song_data), f"{out}/artists"),
        lambda: replace_table(users_by_level(log), f"{out}/users"),
        lambda: write_partitioned(times, f"{out}/time", ["year", "month"]),
        lambda: write_partitioned(songplays_lake(log, song_data), f"{out}/songplays", ["year", "month"]),
    )
    return {n: f"{out}/{n}" for n in ("songs", "artists", "users", "time", "songplays")}


def checked_tables(log: DataFrame, song_data: DataFrame) -> dict[str, DataFrame]:
    facts = songplays_checked(log, song_data)
    return {
        "songplays": facts,
        "users": users_by_level(log),
        "songs": songs_dim(song_data),
        "artists": artists_dim(song_data),
        "time": time_dim(facts, weekday_sunday0, distinct=False),
    }


CHECKED_KEYS = {"songplays": ["songplay_id"], "users": ["user_id"], "songs": ["song_id"],
                "artists": ["artist_id"], "time": ["start_time"]}


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """has_rows and not_null for each table of the checked star (ten rows),
    both checks of a table in one scan."""
    return quality.rows_and_null_keys({n: (df, CHECKED_KEYS[n]) for n, df in tables.items()})


# Column DDL of the checked star's catalog tables, in load order.
CHECKED_DDL = {
    "staging_events": (
        "artist STRING, auth STRING, first_name STRING, gender STRING, item_in_session INT, last_name STRING, "
        "length DOUBLE, level STRING, location STRING, method STRING, page STRING, registration BIGINT, "
        "session_id BIGINT, song STRING, status INT, ts BIGINT, user_agent STRING, user_id BIGINT"),
    "staging_songs": (
        "song_id STRING, title STRING, artist_id STRING, artist_name STRING, artist_location STRING, "
        "artist_latitude DOUBLE, artist_longitude DOUBLE, duration DECIMAL(18,5), year INT, num_songs INT, "
        "file_path STRING"),
    "songplays": (
        "songplay_id STRING, start_time TIMESTAMP_NTZ, user_id BIGINT, level STRING, song_id STRING, "
        "artist_id STRING, session_id BIGINT, location STRING, user_agent STRING"),
    "users": "user_id BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING",
    "songs": "song_id STRING, title STRING, artist_id STRING, year INT, duration DECIMAL(18,5)",
    "artists": "artist_id STRING, name STRING, location STRING, latitude DOUBLE, longitude DOUBLE",
    "time": "start_time TIMESTAMP_NTZ, hour INT, day INT, week INT, month INT, year INT, weekday INT",
}


def load_checked_star(spark: SparkSession, log: DataFrame, song_data: DataFrame, out: str) -> dict[str, str]:
    """Create the tables, stage (clearing first), append the fact, truncate and
    insert the dimensions, then gate every table; any failed check raises
    naming all failures.  Returns the catalog table names."""
    suffix = out.rstrip("/").rsplit("-", 1)[-1]
    names = {t: f"{t}_{suffix}" for t in CHECKED_DDL}
    reset_tables(spark, {names[t]: (ddl, f"{out}/{t}") for t, ddl in CHECKED_DDL.items()})
    run_concurrently(
        lambda: truncate_insert(stage_events(log), names["staging_events"]),
        lambda: truncate_insert(stage_songs(song_data), names["staging_songs"]),
    )
    tables = checked_tables(staged_log(spark.table(names["staging_events"])), staged_song_data(spark.table(names["staging_songs"])))
    run_concurrently(
        lambda: append(tables["songplays"], names["songplays"]),
        *[(lambda n=n: truncate_insert(tables[n], names[n])) for n in ("users", "songs", "artists")],
    )
    tables["time"] = time_dim(spark.table(names["songplays"]), weekday_sunday0, distinct=False)
    truncate_insert(tables["time"], names["time"])
    written = {n: spark.table(names[n]) for n in tables}
    quality.gate(quality_report(written))
    return names


# ---------------------------------------------------------------- jobs

def music_upsert_songplays_job(spark: SparkSession, root: str) -> DataFrame:
    log, song_data = _load(spark, root, "log_data", "song_data")
    paths = load_upsert_star(spark, log, song_data, work_dir(spark, "music_upsert"))
    return spark.read.parquet(paths["songplays"]).select(*SONGPLAY_COLUMNS)


def music_warehouse_songplays_job(spark: SparkSession, root: str) -> DataFrame:
    log, song_data = _load(spark, root, "log_data", "song_data")
    paths = load_warehouse_star(log, song_data, work_dir(spark, "music_warehouse"))
    return spark.read.parquet(paths["songplays"])


def music_lake_songplays_job(spark: SparkSession, root: str) -> DataFrame:
    log, song_data = _load(spark, root, "log_data", "song_data")
    paths = load_lake_star(log, song_data, work_dir(spark, "music_lake"))
    return spark.read.parquet(paths["songplays"]).select(*SONGPLAY_COLUMNS, "year", "month")


def music_checked_songplays_job(spark: SparkSession, root: str) -> DataFrame:
    log, song_data = _load(spark, root, "log_data", "song_data")
    names = load_checked_star(spark, log, song_data, work_dir(spark, "music_checked"))
    return spark.table(names["songplays"])


def quality_gate_music_job(spark: SparkSession, root: str) -> DataFrame:
    """The checked star's report; raises when any check fails."""
    log, song_data = _load(spark, root, "log_data", "song_data")
    return quality.gate(quality_report(checked_tables(log, song_data)))


def music_users_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return users_latest(*_load(spark, root, "log_data"))


def music_users_by_level_job(spark: SparkSession, root: str) -> DataFrame:
    return users_by_level(*_load(spark, root, "log_data"))


def music_songs_dim_job(spark: SparkSession, root: str) -> DataFrame:
    """Write songs partitioned by year and artist; return the distinct rows."""
    (song_data,) = _load(spark, root, "song_data")
    songs = songs_dim(song_data)
    path = work_dir(spark, "music_songs")
    write_folders(songs, path, ["year", "artist_id"])
    return songs


def music_artists_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return artists_dim(*_load(spark, root, "song_data"))


def music_time_dim_job(spark: SparkSession, root: str) -> DataFrame:
    (log,) = _load(spark, root, "log_data")
    return time_dim(plays(log).select(millis_to_timestamp("ts").alias("start_time")), weekday_monday0)


def music_artists_first_job(spark: SparkSession, root: str) -> DataFrame:
    """Insert-if-absent twice over the same files; the second load changes nothing."""
    (song_data,) = _load(spark, root, "song_data")
    path = work_dir(spark, "artists_first") + "/artists"
    for _ in range(2):
        artists = append_absent(spark, path, artists_first(song_data), ["artist_id"], [F.col("name")])
    return artists


def user_level_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    (log,) = _load(spark, root, "log_data")
    path = work_dir(spark, "user_level") + "/users"
    return merge_ranges(spark, path, user_level_upsert(log), merge_levels, number_range("user_id", USERS_PER_RANGE))


def songplay_key_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return songplay_key_collisions(*_load(spark, root, "log_data"))


def stage_log_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Replace the staging table at ``out`` by the events of a folder of JSON lines, whose keys name the columns."""
    ensure_utc(spark)
    replace_table(stage_events(read_json_lines(spark, folder, MODEL_DDL["log_data"])), out)
    return spark.read.parquet(out)


def stage_song_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Replace the staging table at ``out`` by the songs of all JSON files under a folder, at any depth."""
    ensure_utc(spark)
    replace_table(stage_songs(read_json_tree(spark, folder, MODEL_DDL["song_data"])), out)
    return spark.read.parquet(out)


#: Where raw event lines hold the columns of their staging table: position, name, JSON path, type.
RAW_EVENT_MAPPING = [
    (1, "ts", "$.ts", "bigint"),
    (2, "page", "$.page", "string"),
    (3, "status", "$.status", "bigint"),
    (4, "user_id", "$.user.id", "string"),
    (5, "level", "$.user.level", "string"),
    (6, "session_id", "$.session.id", "bigint"),
    (7, "item_in_session", "$.session.item", "bigint"),
    (8, "song", "$.play.song", "string"),
    (9, "artist", "$.play.artist", "string"),
    (10, "length", "$.play.length", "double"),
]


def stage_raw_events(spark: SparkSession, folder: str, out: str, mapping: DataFrame | None = None) -> DataFrame:
    """Replace the staging table at ``out`` by a folder's raw event lines; unreadable ones are set aside.

    ``mapping`` says where the lines hold each column, by default ``RAW_EVENT_MAPPING``.
    """
    return stage_json_lines(spark, folder, mapping or spark.createDataFrame(RAW_EVENT_MAPPING, MAPPING_DDL), out)


def event_extract_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the plays extract as quoted CSV with a header; return what the files hold."""
    (log,) = _load(spark, root, "log_data")
    extract = event_extract(log)
    path = work_dir(spark, "event_extract")
    write_row_copy(extract, path, quote_all=True)
    return read_row_copy(spark, path, extract.schema)


def song_in_session_job(spark: SparkSession, root: str) -> DataFrame:
    (log,) = _load(spark, root, "log_data")
    path = work_dir(spark, "song_in_session")
    write_clustered(song_in_session(log), path, ["session_id"], ["item_in_session"])
    return spark.read.parquet(path)


def session_playlist_job(spark: SparkSession, root: str) -> DataFrame:
    (log,) = _load(spark, root, "log_data")
    path = work_dir(spark, "session_playlist")
    write_clustered(session_playlist(log), path, ["user_id", "session_id"], ["item_in_session"])
    return spark.read.parquet(path)


def song_listeners_job(spark: SparkSession, root: str) -> DataFrame:
    (log,) = _load(spark, root, "log_data")
    path = work_dir(spark, "song_listeners")
    write_clustered(song_listeners(log), path, ["song"], ["user_id"])
    return spark.read.parquet(path)


def song_list_audience_job(spark: SparkSession, root: str, titles: Sequence[str] | None = None) -> DataFrame:
    """Audience of the given titles, by default the three with most listeners, from the stored table.

    The table is kept in order of users, who are looked up as often.
    """
    (log,) = _load(spark, root, "log_data")
    path = work_dir(spark, "listened_songs")
    write_clustered(song_listeners(log), path, ["user_id"], ["song"], looked_up=["song"])
    listeners = spark.read.parquet(path)
    if titles is None:
        titles = [r["song"] for r in listeners.groupBy("song").count().orderBy(F.desc("count"), "song").limit(3).collect()]
    return song_list_audience(listeners, titles)


def plays_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_hour(*_load(spark, root, "log_data"))


def songs_between_home_visits_job(spark: SparkSession, root: str) -> DataFrame:
    return songs_between_home_visits(*_load(spark, root, "log_data"))


def songs_between_home_visits_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return songs_between_home_visits_rows(*_load(spark, root, "log_data"))


def listening_phases_range_job(spark: SparkSession, root: str) -> DataFrame:
    return listening_phases(*_load(spark, root, "log_data"))


def pages_never_visited_by_guest_job(spark: SparkSession, root: str) -> DataFrame:
    return pages_never_visited_by_guest(*_load(spark, root, "log_data"))


def distinct_users_by_gender_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_users_by_gender(*_load(spark, root, "log_data"))


def most_played_artist_job(spark: SparkSession, root: str) -> DataFrame:
    return most_played_artist(*_load(spark, root, "log_data"))


def play_length_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return play_length_summary(*_load(spark, root, "log_data"))


# ---------------------------------------------------------------- equivalent SQL
# Independent DuckDB formulations over log_data and song_data, used by the tests.

_UID = "TRY_CAST(userId AS BIGINT)"

MUSIC_UPSERT_SONGPLAYS_SQL = f"""
WITH events AS (SELECT DISTINCT * EXCLUDE (file_path) FROM log_data WHERE page = 'NextSong'),
best AS (SELECT title, artist_name, duration, min(song_id) AS song_id,
                arg_min(artist_id, song_id) AS artist_id
         FROM song_data GROUP BY title, artist_name, duration),
rows AS (
  SELECT epoch_ms(e.ts) AS start_time, {_UID} AS user_id, e.level, b.song_id, b.artist_id,
         e.sessionId AS session_id, e.location, e.userAgent AS user_agent, e.itemInSession,
         e.artist, e.song, e.length
  FROM events e LEFT JOIN best b
    ON e.song = b.title AND e.artist = b.artist_name AND e.length = b.duration)
SELECT row_number() OVER (ORDER BY start_time NULLS FIRST, session_id NULLS FIRST,
         itemInSession NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST, location NULLS FIRST,
         user_agent NULLS FIRST, artist NULLS FIRST, song NULLS FIRST, length NULLS FIRST) AS songplay_id,
       start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM rows
"""

MUSIC_WAREHOUSE_SONGPLAYS_SQL = f"""
SELECT DISTINCT epoch_ms(e.ts) AS start_time, {_UID} AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM log_data e JOIN song_data s ON e.song = s.title AND e.artist = s.artist_name
WHERE e.page = 'NextSong'
"""

MUSIC_LAKE_SONGPLAYS_SQL = f"""
WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_data),
artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
            FROM song_data)
SELECT epoch_ms(e.ts) AS start_time, {_UID} AS user_id, e.level, s.song_id, a.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent,
       CAST(year(epoch_ms(e.ts)) AS INTEGER) AS year, CAST(month(epoch_ms(e.ts)) AS INTEGER) AS month
FROM log_data e JOIN songs s ON e.song = s.title JOIN artists a ON e.artist = a.artist_name
WHERE e.page = 'NextSong'
"""

_SECOND = "make_timestamp((e.ts // 1000) * 1000000)"

MUSIC_CHECKED_SONGPLAYS_SQL = f"""
SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime({_SECOND}, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       {_SECOND} AS start_time, {_UID} AS user_id, e.level, s.song_id, s.artist_id,
       e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM log_data e LEFT JOIN song_data s
  ON e.song = s.title AND e.artist = s.artist_name AND e.length = s.duration
WHERE e.page = 'NextSong'
"""

SONGPLAY_KEY_COLLISIONS_SQL = f"""
SELECT md5(CAST(e.sessionId AS VARCHAR) || strftime({_SECOND}, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       e.sessionId AS session_id, count(*) AS rows
FROM log_data e WHERE e.page = 'NextSong'
GROUP BY 1, 2 HAVING count(*) > 1
"""

MUSIC_USERS_LATEST_SQL = f"""
SELECT {_UID} AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM log_data WHERE page = 'NextSong' AND userId <> ''
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC) = 1
"""

MUSIC_USERS_BY_LEVEL_SQL = f"""
SELECT {_UID} AS user_id, first_name, last_name, gender, level FROM (
  SELECT DISTINCT userId, firstName AS first_name, lastName AS last_name, gender, level
  FROM log_data WHERE page = 'NextSong' AND userId <> '')
"""

MUSIC_SONGS_DIM_SQL = """
SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
       CAST(duration AS DECIMAL(18,5)) AS duration
FROM song_data
"""

MUSIC_ARTISTS_DIM_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_data
"""

MUSIC_TIME_DIM_SQL = """
SELECT t AS start_time, CAST(hour(t) AS INTEGER) AS hour, CAST(day(t) AS INTEGER) AS day,
       CAST(weekofyear(t) AS INTEGER) AS week, CAST(month(t) AS INTEGER) AS month,
       CAST(year(t) AS INTEGER) AS year, CAST(isodow(t) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT epoch_ms(ts) AS t FROM log_data WHERE page = 'NextSong')
"""

MUSIC_ARTISTS_FIRST_SQL = """
SELECT artist_id, arg_min(artist_name, file_path) AS name, arg_min(artist_location, file_path) AS location,
       arg_min(artist_latitude, file_path) AS latitude, arg_min(artist_longitude, file_path) AS longitude
FROM song_data GROUP BY artist_id
"""

USER_LEVEL_UPSERT_SQL = f"""
WITH p AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY file_path, ts, sessionId, itemInSession) AS fst,
            row_number() OVER (PARTITION BY userId ORDER BY file_path DESC, ts DESC, sessionId DESC,
                               itemInSession DESC) AS lst
  FROM log_data WHERE page = 'NextSong' AND userId <> '')
SELECT {_UID} AS user_id, max(firstName) FILTER (WHERE fst = 1) AS first_name,
       max(lastName) FILTER (WHERE fst = 1) AS last_name, max(gender) FILTER (WHERE fst = 1) AS gender,
       max(level) FILTER (WHERE lst = 1) AS level
FROM p GROUP BY userId
"""

STAGE_LOG_EVENTS_SQL = f"""
SELECT artist, auth, firstName AS first_name, gender, CAST(itemInSession AS INTEGER) AS item_in_session,
       lastName AS last_name, length, level, location, method, page,
       CAST(CAST(registration AS DECIMAL(20,3)) AS BIGINT) AS registration,
       CAST(sessionId AS BIGINT) AS session_id, song, CAST(status AS INTEGER) AS status,
       CAST(ts AS BIGINT) AS ts, userAgent AS user_agent, {_UID} AS user_id
FROM log_data
"""

STAGE_SONG_FILES_SQL = """
SELECT song_id, title, artist_id, artist_name, artist_location, artist_latitude, artist_longitude,
       CAST(duration AS DECIMAL(18,5)) AS duration, CAST(year AS INTEGER) AS year,
       CAST(num_songs AS INTEGER) AS num_songs, file_path
FROM song_data
"""

EVENT_EXTRACT_CSV_SQL = f"""
SELECT artist, firstName, gender, CAST(itemInSession AS BIGINT) AS itemInSession, lastName, length,
       level, location, CAST(sessionId AS BIGINT) AS sessionId, song, {_UID} AS userId
FROM log_data WHERE artist IS NOT NULL AND artist <> ''
"""

SONG_IN_SESSION_SQL = """
SELECT sessionId AS session_id, itemInSession AS item_in_session, artist, song, length
FROM log_data WHERE artist IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sessionId, itemInSession
                           ORDER BY ts DESC, file_path DESC, artist DESC, song DESC, length DESC) = 1
"""

SESSION_PLAYLIST_SQL = f"""
WITH k AS (
  SELECT {_UID} AS user_id, sessionId AS session_id, itemInSession AS item_in_session, artist, song,
         firstName AS first_name, lastName AS last_name
  FROM log_data WHERE artist IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY userId, sessionId, itemInSession
                             ORDER BY ts DESC, file_path DESC, artist DESC, song DESC,
                                      firstName DESC, lastName DESC) = 1)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id, session_id ORDER BY item_in_session) AS INTEGER)
          AS position
FROM k
"""

SONG_LIST_AUDIENCE_SQL = """
WITH listeners AS (
  SELECT song, TRY_CAST(userId AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name
  FROM log_data WHERE song IS NOT NULL AND userId <> ''
  QUALIFY row_number() OVER (PARTITION BY song, userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                             firstName DESC NULLS LAST, lastName DESC NULLS LAST) = 1),
titles AS (SELECT song FROM listeners GROUP BY song ORDER BY count(*) DESC, song LIMIT 3)
SELECT user_id, arg_min(row(first_name, last_name), song)[1] AS first_name,
       arg_min(row(first_name, last_name), song)[2] AS last_name,
       CAST(count(DISTINCT song) AS INTEGER) AS songs_heard, count(DISTINCT song) = (SELECT count(*) FROM titles) AS heard_all
FROM listeners WHERE song IN (SELECT song FROM titles) AND user_id IS NOT NULL GROUP BY user_id
"""

SONG_LISTENERS_SQL = f"""
SELECT song, {_UID} AS user_id, firstName AS first_name, lastName AS last_name
FROM log_data WHERE song IS NOT NULL AND userId <> ''
QUALIFY row_number() OVER (PARTITION BY song, userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                                                           firstName DESC, lastName DESC) = 1
"""

PLAYS_BY_HOUR_SQL = """
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, count(*) AS plays
FROM log_data WHERE page = 'NextSong' GROUP BY 1
"""

_PERIODS_SQL = """
WITH r AS (
  SELECT userId, page, sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId ORDER BY {order} {frame} BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS period
  FROM log_data WHERE page IN ('NextSong', 'Home'))
SELECT CAST(avg(n) AS DOUBLE) AS avg_songs
FROM (SELECT userId, period, count(*) AS n FROM r WHERE page = 'NextSong' GROUP BY userId, period)
"""

SONGS_BETWEEN_HOME_VISITS_SQL = _PERIODS_SQL.format(order="ts DESC", frame="RANGE")

SONGS_BETWEEN_HOME_VISITS_ROWS_SQL = _PERIODS_SQL.format(
    order="ts DESC, sessionId DESC, itemInSession DESC", frame="ROWS")

LISTENING_PHASES_RANGE_SQL = """
SELECT userId AS user_id, sessionId AS session_id, itemInSession AS item_in_session, ts, page,
       CAST(sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END)
            OVER (PARTITION BY userId ORDER BY ts DESC
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS phase
FROM log_data WHERE userId <> '' AND sessionId IS NOT NULL
"""

PAGES_NEVER_VISITED_BY_GUEST_SQL = """
SELECT DISTINCT page FROM log_data EXCEPT SELECT page FROM log_data WHERE userId = ''
"""

DISTINCT_USERS_BY_GENDER_SQL = "SELECT gender, count(DISTINCT userId) AS users FROM log_data GROUP BY gender"

MOST_PLAYED_ARTIST_SQL = """
WITH c AS (SELECT artist, count(*) AS plays FROM log_data
           WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist)
SELECT artist, plays FROM c WHERE plays = (SELECT max(plays) FROM c)
"""

PLAY_LENGTH_SUMMARY_SQL = """
WITH l AS (SELECT length FROM log_data WHERE page = 'NextSong' AND length IS NOT NULL)
SELECT 'count' AS statistic, CAST(count(*) AS DOUBLE) AS value FROM l
UNION ALL SELECT 'mean', avg(length) FROM l
UNION ALL SELECT 'stddev', stddev_samp(length) FROM l
UNION ALL SELECT 'min', min(length) FROM l
UNION ALL SELECT 'max', max(length) FROM l
"""

_CHECKED_FACT_SQL = MUSIC_CHECKED_SONGPLAYS_SQL

QUALITY_GATE_MUSIC_SQL = f"""
WITH sp AS ({_CHECKED_FACT_SQL}), u AS ({MUSIC_USERS_BY_LEVEL_SQL}), s AS ({MUSIC_SONGS_DIM_SQL}),
a AS ({MUSIC_ARTISTS_DIM_SQL}),
checks AS (
  SELECT 'has_rows' AS "check", 'songplays' AS "table", count(*) AS observed FROM sp
  UNION ALL SELECT 'has_rows', 'users', count(*) FROM u
  UNION ALL SELECT 'has_rows', 'songs', count(*) FROM s
  UNION ALL SELECT 'has_rows', 'artists', count(*) FROM a
  UNION ALL SELECT 'has_rows', 'time', count(*) FROM sp
  UNION ALL SELECT 'not_null', 'songplays', count(*) FILTER (WHERE songplay_id IS NULL) FROM sp
  UNION ALL SELECT 'not_null', 'users', count(*) FILTER (WHERE user_id IS NULL) FROM u
  UNION ALL SELECT 'not_null', 'songs', count(*) FILTER (WHERE song_id IS NULL) FROM s
  UNION ALL SELECT 'not_null', 'artists', count(*) FILTER (WHERE artist_id IS NULL) FROM a
  UNION ALL SELECT 'not_null', 'time', count(*) FILTER (WHERE start_time IS NULL) FROM sp)
SELECT "check", "table", CAST(observed AS BIGINT) AS observed, CAST(0 AS BIGINT) AS expected,
       CASE WHEN "check" = 'has_rows' THEN observed > 0 ELSE observed = 0 END AS passed
FROM checks
"""
