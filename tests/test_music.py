"""Music star loads and listening analytics against their equivalent SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators.loads import last_write_wins, merge_ranges, number_range
from starloom.plans import music
from tests.oracle import assert_same, duckdb_over

CASES = [
    (music.music_upsert_songplays_job, music.MUSIC_UPSERT_SONGPLAYS_SQL, ()),
    (music.music_warehouse_songplays_job, music.MUSIC_WAREHOUSE_SONGPLAYS_SQL, ("songplay_id",)),
    (music.music_lake_songplays_job, music.MUSIC_LAKE_SONGPLAYS_SQL, ("songplay_id",)),
    (music.music_checked_songplays_job, music.MUSIC_CHECKED_SONGPLAYS_SQL, ()),
    (music.songplay_key_collisions_job, music.SONGPLAY_KEY_COLLISIONS_SQL, ()),
    (music.music_users_latest_job, music.MUSIC_USERS_LATEST_SQL, ()),
    (music.music_users_by_level_job, music.MUSIC_USERS_BY_LEVEL_SQL, ()),
    (music.music_songs_dim_job, music.MUSIC_SONGS_DIM_SQL, ()),
    (music.music_artists_dim_job, music.MUSIC_ARTISTS_DIM_SQL, ()),
    (music.music_time_dim_job, music.MUSIC_TIME_DIM_SQL, ()),
    (music.music_artists_first_job, music.MUSIC_ARTISTS_FIRST_SQL, ()),
    (music.user_level_upsert_job, music.USER_LEVEL_UPSERT_SQL, ()),
    (music.event_extract_csv_job, music.EVENT_EXTRACT_CSV_SQL, ()),
    (music.song_in_session_job, music.SONG_IN_SESSION_SQL, ()),
    (music.session_playlist_job, music.SESSION_PLAYLIST_SQL, ()),
    (music.song_listeners_job, music.SONG_LISTENERS_SQL, ()),
    (music.song_list_audience_job, music.SONG_LIST_AUDIENCE_SQL, ()),
    (music.plays_by_hour_job, music.PLAYS_BY_HOUR_SQL, ()),
    (music.songs_between_home_visits_job, music.SONGS_BETWEEN_HOME_VISITS_SQL, ()),
    (music.songs_between_home_visits_rows_job, music.SONGS_BETWEEN_HOME_VISITS_ROWS_SQL, ()),
    (music.listening_phases_range_job, music.LISTENING_PHASES_RANGE_SQL, ()),
    (music.pages_never_visited_by_guest_job, music.PAGES_NEVER_VISITED_BY_GUEST_SQL, ()),
    (music.distinct_users_by_gender_job, music.DISTINCT_USERS_BY_GENDER_SQL, ()),
    (music.most_played_artist_job, music.MOST_PLAYED_ARTIST_SQL, ()),
    (music.play_length_summary_job, music.PLAY_LENGTH_SUMMARY_SQL, ()),
    (music.quality_gate_music_job, music.QUALITY_GATE_MUSIC_SQL, ()),
]


@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, sf001, odd, job, sql, ignore, which):
    root = sf001 if which == "sf0.01" else odd
    assert_same(job(spark, root), duckdb_over(root), sql, ignore)


def test_upsert_star_rerun_changes_nothing(spark, sf001):
    import tempfile

    log = spark.read.parquet(f"{sf001}/log_data.parquet")
    songs = spark.read.parquet(f"{sf001}/song_data.parquet")
    out = tempfile.mkdtemp(prefix="upsert-star-")
    paths = music.load_upsert_star(spark, log, songs, out)
    first = {n: spark.read.parquet(p).collect() for n, p in paths.items()}
    paths = music.load_upsert_star(spark, log, songs, out)
    for name, path in paths.items():
        again = spark.read.parquet(path).collect()
        assert sorted(map(repr, again)) == sorted(map(repr, first[name])), name


def test_upsert_star_keeps_plays_and_levels_of_all_loads(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/log_data.parquet")
    songs = spark.read.parquet(f"{sf001}/song_data.parquet")
    early = log.filter("file_path < 'log_data/2018/11'")
    late = log.filter("file_path >= 'log_data/2018/11'")
    assert not early.isEmpty() and not late.isEmpty()
    music.load_upsert_star(spark, late, songs, f"{tmp_path}/two")
    two = music.load_upsert_star(spark, early, songs, f"{tmp_path}/two")
    one = music.load_upsert_star(spark, log, songs, f"{tmp_path}/one")
    for name in ("songplays", "users"):
        a, b = (spark.read.parquet(paths[name]).drop("songplay_id") for paths in (one, two))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    plays = spark.read.parquet(two["songplays"])
    ids = sorted(r[0] for r in plays.select("songplay_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_second_load_tells_plays_apart_by_all_columns(spark, sf001, tmp_path):
    song_data = spark.read.parquet(f"{sf001}/song_data.parquet")
    play = spark.read.parquet(f"{sf001}/log_data.parquet").filter("page = 'NextSong' AND userId != ''").limit(1).drop("song")
    # made up: plays of one user at one moment that differ in the song only
    one, other = (play.selectExpr("*", f"{song} AS song") for song in ("'A'", "CAST(NULL AS STRING)"))
    together = music.load_upsert_star(spark, one.union(other), song_data, f"{tmp_path}/together")
    for rows in (one, other, one.withColumn("file_path", F.lit("again"))):
        apart = music.load_upsert_star(spark, rows, song_data, f"{tmp_path}/apart")
    for paths in (together, apart):
        assert [r[0] for r in spark.read.parquet(paths["songplays"]).select("songplay_id").sort("songplay_id").collect()] == [1, 2]


def files_by_range(path) -> dict[str, set[str]]:
    return {folder.name: {file.name for file in folder.glob("*.parquet")} for folder in path.glob("key_range=*")}


def test_merge_rewrites_only_the_ranges_it_touches(spark, tmp_path):
    path = tmp_path / "t"

    def load(rows):
        batch = spark.createDataFrame(rows, "k long, v string")
        return merge_ranges(spark, str(path), batch, lambda t, b: last_write_wins(t, b, ["k"], [F.col("v")]), number_range("k", 10))

    load([(1, "a"), (2, "b"), (15, "c"), (-3, "d"), (31, "e")])
    before = files_by_range(path)
    merged = load([(2, "z"), (2, "y"), (9, "new"), (31, None)])
    assert sorted(map(tuple, merged.collect())) == [(-3, "d"), (1, "a"), (2, "z"), (9, "new"), (15, "c"), (31, None)]
    after = files_by_range(path)
    assert {name for name in before if before[name] != after[name]} == {"key_range=0", "key_range=3"}
    assert load([]).count() == 6


def test_failed_merge_leaves_the_table_as_it_was(spark, tmp_path):
    def both(stored, batch):
        return batch if stored is None else stored.union(batch)

    def load(batch):
        return merge_ranges(spark, f"{tmp_path}/t", batch, both, number_range("id", 4))

    load(spark.range(5))
    with pytest.raises(Exception, match="made up"):
        load(spark.range(3, 9).selectExpr("id", "if(id = 8, raise_error('made up'), 1) AS v").select("id", "v").selectExpr("id + 0 * v AS id"))
    assert spark.read.parquet(f"{tmp_path}/t").count() == 5
    assert load(spark.range(5, 6)).count() == 6


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_json_files_are_staged_with_types(spark, sf001, odd, which, tmp_path):
    root = sf001 if which == "sf0.01" else odd
    spark.read.parquet(f"{root}/log_data.parquet").write.json(f"{tmp_path}/log")
    spark.read.parquet(f"{root}/song_data.parquet").write.json(f"{tmp_path}/songs/some/depth")
    events = music.stage_log_files(spark, f"{tmp_path}/log", f"{tmp_path}/events")
    assert_same(events, duckdb_over(root), music.STAGE_LOG_EVENTS_SQL)
    songs = music.stage_song_files(spark, f"{tmp_path}/songs", f"{tmp_path}/staged")
    assert_same(songs, duckdb_over(root), music.STAGE_SONG_FILES_SQL)


def test_song_lookup_skips_row_groups(spark, tmp_path):
    # made-up listeners; each song occurs in few places of a table in order of users
    rows = spark.range(200_000).selectExpr("uuid() AS song", "id AS user_id", "'a' AS first_name", "'b' AS last_name")
    music.write_clustered(rows, f"{tmp_path}/t", ["user_id"], ["song"], looked_up=["song"])
    table = spark.read.parquet(f"{tmp_path}/t")
    song = table.filter("user_id = 77777").first()["song"]
    found = music.song_list_audience(table, [song, song])
    assert [tuple(r) for r in found.collect()] == [(77777, "a", "b", 1, True)]
    lookup = table.filter(F.col("song") == song)
    assert lookup.rdd.getNumPartitions() > 1
    lookup.collect()
    scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 60_000
    assert [tuple(r) for r in music.song_list_audience(table, [song, "never heard"]).collect()] == [(77777, "a", "b", 1, False)]
