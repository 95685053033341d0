"""Hand-built edge cases for the load styles, calendar helpers and windows.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators.loads import write_folders, write_partitioned
from starloom.functions import time as T
from starloom.operators.keys import dense_ids
from starloom.operators.joins import strict_lookup
from starloom.operators.loads import absent_rows, last_write_wins, upsert_columns
from starloom.operators.olap import cube_with_level
from starloom.operators.windows import markers_at_or_after
from starloom.plans import music
from starloom.streaming.incremental import LOG_DDL

SONGS_DDL = ("song_id string, title string, artist_id string, artist_name string, artist_location string, "
             "artist_latitude double, artist_longitude double, duration double, year bigint, num_songs bigint, "
             "file_path string")


def _log(spark, rows):
    """rows: (userId, sessionId, item, ts, level, page, song, artist, length, file)."""
    data = [(artist, "Logged In", "Ann", "F", item, "Lee", length, level, "Town", "PUT", page, 1.0, sid, song,
             200, ts, "agent", uid, f) for uid, sid, item, ts, level, page, song, artist, length, f in rows]
    return spark.createDataFrame(data, LOG_DDL)


def _songs(spark, rows):
    data = [(sid, title, aid, artist, "", None, None, dur, 0, 1, f"f{sid}") for sid, title, aid, artist, dur in rows]
    return spark.createDataFrame(data, SONGS_DDL)


def test_weekday_numberings_and_keys(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 11, 4, 12, 0),)], "t timestamp_ntz")
    r = df.select(T.weekday_monday0("t").alias("a"), T.weekday_sunday0("t").alias("b"),
                  T.weekday_sunday1("t").alias("c"), T.weekday_iso("t").alias("d"),
                  T.date_key(F.lit(dt.date(2017, 2, 14))).alias("k")).first()
    assert (r.a, r.b, r.c, r.b, r.d) == (6, 0, 1, 0, 7)
    assert r.k == 20170214


def test_sas_day_counts(spark):
    df = spark.createDataFrame([(20566.0,), (None,)], "n double")
    assert [r.d for r in df.select(T.sas_date("n").alias("d")).collect()] == [dt.date(2016, 4, 22), None]


def test_months_back_window():
    assert T.months_back_window(dt.date(2022, 10, 15), 3) == (dt.date(2022, 7, 1), dt.date(2022, 7, 31))
    assert T.months_back_window(dt.date(2023, 2, 1), 3) == (dt.date(2022, 11, 1), dt.date(2022, 11, 30))


def test_range_frame_counts_tied_marker_row_frame_does_not(spark):
    # the play (item 3) ties the marker's ts and comes before it in the
    # newest-first order (ts, session, item all descending)
    rows = spark.createDataFrame([("u", 1, 3, 100, "play"), ("u", 1, 2, 100, "mark"), ("u", 1, 1, 50, "play")],
                                 "u string, s long, i long, ts long, page string")
    mark = F.col("page") == "mark"
    ranged = {r.i: r.n for r in markers_at_or_after(rows, ["u"], "ts", mark, F.lit(0), "n").collect()}
    by_row = {r.i: r.n for r in markers_at_or_after(rows, ["u"], "ts", mark, F.lit(0), "n",
                                                    tie_breakers=["s", "i"]).collect()}
    assert ranged == {1: 1, 2: 1, 3: 1}
    assert by_row == {3: 0, 2: 1, 1: 1}


def test_buckets_do_not_change_running_counts(spark):
    rows = spark.createDataFrame([("u", t, "mark" if t % 3 == 0 else "play") for t in range(0, 40)],
                                 "u string, ts long, page string")
    mark = F.col("page") == "mark"
    one = {r.ts: r.n for r in markers_at_or_after(rows, ["u"], "ts", mark, F.lit(0), "n").collect()}
    many = {r.ts: r.n for r in markers_at_or_after(rows, ["u"], "ts", mark, F.expr("ts div 7"), "n").collect()}
    assert one == many


def test_dense_ids_follow_order_across_buckets(spark):
    rows = spark.createDataFrame([(t,) for t in (5, 1, 9, 3, 7, 2)], "t long")
    got = {r.t: r.id for r in dense_ids(rows, [F.col("t")], F.expr("t div 4"), "id").collect()}
    assert got == {1: 1, 2: 2, 3: 3, 5: 4, 7: 5, 9: 6}


def test_keyed_loads_first_and_last(spark):
    batch = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 1)], "k int, v string, o int")
    first = {r.k: r.v for r in absent_rows(None, batch, ["k"], [F.col("o")]).collect()}
    last = {r.k: r.v for r in last_write_wins(None, batch, ["k"], [F.col("o")]).collect()}
    assert first == {1: "a", 2: "c"} and last == {1: "b", 2: "c"}
    target = spark.createDataFrame([(2, "old", 0)], "k int, v string, o int")
    fresh = {r.k: r.v for r in absent_rows(target, batch, ["k"], [F.col("o")]).collect()}
    replaced = {r.k: r.v for r in last_write_wins(target, batch, ["k"], [F.col("o")]).collect()}
    assert fresh == {1: "a"} and replaced == {1: "b", 2: "c"}


def test_upsert_columns_keeps_first_and_takes_last_level(spark):
    target = spark.createDataFrame([(1, "Ann", "free")], "k int, name string, level string")
    batch = spark.createDataFrame([(1, "Anne", "paid"), (2, "Bo", "free"), (2, "Bob", None)],
                                  "k int, name string, level string")
    order = [F.col("name")]
    got = {r.k: (r.name, r.level) for r in upsert_columns(target, batch, ["k"], ["level"], order).collect()}
    assert got == {1: ("Ann", "paid"), 2: ("Bo", None)}


def test_user_level_presets(spark):
    log = _log(spark, [("5", 1, 1, 1000, "free", "NextSong", "S", "A", 1.0, "d1"),
                       ("5", 2, 1, 2000, "paid", "NextSong", "S", "A", 1.0, "d2")])
    latest = music.users_latest(log).collect()
    assert [(r.user_id, r.level) for r in latest] == [(5, "paid")]
    assert sorted(r.level for r in music.users_by_level(log).collect()) == ["free", "paid"]


def test_song_match_presets(spark):
    log = _log(spark, [("5", 1, 1, 1000, "free", "NextSong", "Lost", "Nobody", 2.0, "d1"),
                       ("5", 1, 2, 2000, "free", "NextSong", "Twice", "Duo", 3.0, "d1")])
    songs = _songs(spark, [("S2", "Twice", "A1", "Duo", 3.0), ("S1", "Twice", "A1", "Duo", 3.0)])
    upsert = music.songplays_upsert(log, songs).orderBy("songplay_id").collect()
    assert [(r.songplay_id, r.song_id) for r in upsert] == [(1, None), (2, "S1")]
    checked = music.songplays_checked(log, songs).collect()
    assert sorted((r.song_id or "") for r in checked) == ["", "S1", "S2"]


def test_lake_preset_pairs_shared_titles_independently(spark):
    log = _log(spark, [("5", 1, 1, 1000, "free", "NextSong", "Echo", "Ana", 2.0, "d1")])
    songs = _songs(spark, [("S1", "Echo", "A1", "Ana", 2.0), ("S2", "Echo", "A2", "Bo", 5.0)])
    rows = music.songplays_lake(log, songs).collect()
    assert sorted(r.song_id for r in rows) == ["S1", "S2"]
    assert {r.artist_id for r in rows} == {"A1"}


def test_checked_keys_collide_within_a_second(spark):
    log = _log(spark, [("5", 9, 1, 1_541_000_000_100, "free", "NextSong", "S", "A", 1.0, "d1"),
                       ("5", 9, 2, 1_541_000_000_900, "free", "NextSong", "S", "A", 1.0, "d1")])
    (row,) = music.songplay_key_collisions(log).collect()
    assert row.rows == 2 and row.session_id == 9


def test_cube_level_separates_null_dimension_from_subtotal(spark):
    rows = spark.createDataFrame([(1, None, decimal.Decimal("2.00")), (1, "X", decimal.Decimal("3.00"))],
                                 "month int, country string, amount decimal(5,2)")
    got = {(r.month, r.country, r.level): r.revenue for r in
           cube_with_level(rows, ["month", "country"], [F.sum("amount").alias("revenue")]).collect()}
    assert got[(1, None, 0)] == decimal.Decimal("2.00")
    assert got[(1, None, 1)] == decimal.Decimal("5.00")


def test_checked_load_gate_names_every_failure(spark):
    import tempfile

    import pytest

    from starloom.operators.quality import QualityCheckError

    log = _log(spark, [("5", 1, 1, 1000, "free", "Home", None, None, None, "d1")])
    songs = _songs(spark, [("S1", "Echo", "A1", "Ana", 2.0)])
    with pytest.raises(QualityCheckError) as err:
        music.load_checked_star(spark, log, songs, tempfile.mkdtemp(prefix="checked-") + "/run-abc")
    message = str(err.value)
    assert "has_rows(songplays)" in message and "has_rows(users)" in message and "has_rows(time)" in message
    assert "has_rows(songs)" not in message


def test_cluster_conf_sizes_partitions():
    from starloom.session import cluster_conf

    conf = cluster_conf(100 * 1024 ** 4, executor_cores=8, executors=1000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    small = cluster_conf(1024, executor_cores=8, executors=2)
    assert int(small["spark.sql.shuffle.partitions"]) == 48


def test_partitioned_write_replaces_stale_folders(spark, tmp_path):
    out = str(tmp_path / "t")
    rows = spark.range(10).selectExpr("id", "2020 + id % 2 AS year")
    write_partitioned(rows, out, ["year"])
    write_partitioned(rows.filter("year = 2020"), out, ["year"], dynamic=True)
    assert spark.read.parquet(out).count() == 10
    write_partitioned(rows.filter("year = 2020"), out, ["year"])
    assert [r.year for r in spark.read.parquet(out).select("year").distinct().collect()] == [2020]


def test_unknown_lookup_key_fails_even_a_count(spark):
    rows, stores = spark.createDataFrame([(1,), (9,)], "s int"), spark.createDataFrame([(1, "x")], "id int, city string")
    with pytest.raises(Exception, match="no id in lookup"):
        strict_lookup(rows, "s", stores, "id", "city", "city").count()


def test_small_folders_are_dealt_over_all_tasks(spark, tmp_path):
    rows = spark.range(120).select((F.col("id") % 3).alias("year"), (F.col("id") % 40).alias("artist"), "id")
    for _ in range(2):
        write_folders(rows, f"{tmp_path}/songs", ["year", "artist"])
    files = [p for p in (tmp_path / "songs").rglob("*.parquet")]
    assert len(files) == len({p.parent for p in files}) == 120
    assert len({p.name.split("-")[1] for p in files}) == 8
    assert spark.read.parquet(f"{tmp_path}/songs").count() == 120
