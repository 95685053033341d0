"""Streaming refresh: out-of-order files, replays and restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
from starloom.streaming import incremental, positions

# made-up log rows for the test (user, session, item, ts, level, file)
ROWS = [
    ("7", 1, 1, 1000, "free", "d1"),
    ("7", 1, 2, 2000, "free", "d1"),
    ("7", 2, 1, 9000, "paid", "d3"),
    ("8", 3, 1, 5000, "free", "d2"),
]


def _frame(spark, rows):
    data = [(None, "Logged In", "F", "x", item, "L", 200.0, level, "Town", "PUT", "NextSong", 1.0, sid,
             "Song", 200, ts, "agent", uid, f) for uid, sid, item, ts, level, f in rows]
    return spark.createDataFrame(data, incremental.LOG_DDL)


def test_late_file_and_replay_do_not_change_result(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{run}/landing", f"{run}/out", f"{run}/ckpt"
    songs = spark.createDataFrame([], "title string, artist_name string, duration double, song_id string, "
                                      "artist_id string")
    _frame(spark, [ROWS[2]]).write.mode("append").parquet(landing)
    incremental.refresh(spark, landing, songs, out, ckpt)
    _frame(spark, ROWS[:2] + [ROWS[3]]).write.mode("append").parquet(landing)
    incremental.refresh(spark, landing, songs, out, ckpt)
    _frame(spark, ROWS).write.mode("append").parquet(landing)
    incremental.refresh(spark, landing, songs, out, ckpt)
    plays = incremental.songplays(spark, out)
    assert plays.count() == 4
    levels = {r.user_id: r.level for r in incremental.users(spark, out).collect()}
    assert levels == {7: "paid", 8: "free"}
    # the same play with a time on another date replaces the earlier row
    _frame(spark, [("8", 3, 1, 5000 + 86_400_000, "free", "d4")]).write.mode("append").parquet(landing)
    incremental.refresh(spark, landing, songs, out, ckpt)
    assert incremental.songplays(spark, out).count() == 4


def test_plays_of_a_batch_are_reduced_only_where_they_are_merged(spark, tmp_path):
    songs = spark.createDataFrame([("Song", None, 200.0, "s", "a")], "title string, artist_name string, duration double, song_id string, artist_id string")
    # made-up: one play three times in a batch, with different times and levels
    batch = _frame(spark, [("7", 1, 1, 1000, "free", "d1"), ("7", 1, 1, 3000, "paid", "d2"), ("7", 1, 1, 2000, "free", "d3"), ("7", 20_001, 1, 5, "free", "d3")])
    assert "max_by" not in incremental.batch_plays(batch, songs)._jdf.queryExecution().optimizedPlan().toString()
    for _ in range(2):
        incremental.merge_batch(batch, songs, str(tmp_path))
        found = sorted((r.session_id, r.level) for r in incremental.songplays(spark, str(tmp_path)).collect())
        assert found == [(1, "paid"), (20_001, "free")]
