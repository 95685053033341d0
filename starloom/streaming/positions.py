"""Where each bike stands, kept up to date as trips arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.loads import last_per_key, number_range, read_if_exists
from starloom.plans.bikeshare import TRIPS_DDL
from starloom.streaming.files import merge_latest, read_files, run_available

#: What decides which trip of a bike is the newest; the station only parts copies of a trip that differ.
NEWEST = ["arrived_at", "started_at", "trip_id", "station_id", "station_name"]
BIKES_PER_RANGE = 1_000


def arrivals(trips: DataFrame) -> DataFrame:
    """The newest trip of each bike and where it ended."""
    ends = trips.select("bikeid", "trip_id", F.col("to_station_id").alias("station_id"), F.col("to_station_name").alias("station_name"),
                        F.col("end_time").alias("arrived_at"), F.col("start_time").alias("started_at"))
    return last_per_key(ends, ["bikeid"], [F.col(c) for c in NEWEST])


def refresh_positions(spark: SparkSession, landing: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Merge the trips of every new file under ``landing`` into the positions table at ``out`` and stop."""
    def merge(batch: DataFrame) -> None:
        merge_latest(out, arrivals(batch), ["bikeid"], NEWEST, number_range("bikeid", BIKES_PER_RANGE))

    run_available(read_files(spark, landing, TRIPS_DDL, max_files_per_trigger=max_files_per_trigger), merge, checkpoint)


def positions(spark: SparkSession, out: str) -> DataFrame | None:
    """One row per bike: its newest trip, where that ended, and when; None before the first trip."""
    table = read_if_exists(spark, out)
    return None if table is None else table.select("bikeid", "trip_id", "station_id", "station_name", "arrived_at")


BIKE_POSITIONS_SQL = """
SELECT bikeid, trip_id, to_station_id AS station_id, to_station_name AS station_name, end_time AS arrived_at
FROM trips
QUALIFY row_number() OVER (PARTITION BY bikeid ORDER BY end_time DESC, start_time DESC, trip_id DESC,
                           to_station_id DESC, to_station_name DESC) = 1
"""
