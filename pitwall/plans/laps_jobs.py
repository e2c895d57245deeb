"""Lap jobs: durations, validity, ghost laps, rankings and per-circuit views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.config import fresh_table_dir
from pitwall.operators import laps
from pitwall.sources.warehouse import read_sessions, upsert_sessions
from pitwall.plans.preparation import prepare
from pitwall.sources.tables import read_raw_readings, read_table


def _laps(spark: SparkSession, root: str) -> DataFrame:
    return laps.lap_times(prepare(read_raw_readings(spark, root)))


def lap_times_job(spark: SparkSession, root: str) -> DataFrame:
    """Duration, sample count and validity of every car lap."""
    return _laps(spark, root)


def valid_laps_job(spark: SparkSession, root: str) -> DataFrame:
    return laps.valid_laps(_laps(spark, root))


def fastest_lap_per_session(spark: SparkSession, root: str) -> DataFrame:
    """Each session's ghost lap: the fastest valid lap."""
    return laps.fastest_laps(laps.valid_laps(_laps(spark, root)))


def ghost_lap_table(spark: SparkSession, root: str) -> DataFrame:
    """Find the ghost laps and keep them as a session-partitioned table."""
    path = fresh_table_dir(spark, "ghost_laps")
    fastest = fastest_lap_per_session(spark, root)
    upsert_sessions(fastest, path, ["vehicle_id"], read_raw_readings(spark, root))
    return read_sessions(spark, path, fastest.schema).select("session_id", "vehicle_id", "lap", "duration_s")


def session_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    return laps.session_leaderboard(laps.valid_laps(_laps(spark, root)),
                                    read_table(spark, root, "cars"))


def circuit_lap_records_job(spark: SparkSession, root: str) -> DataFrame:
    return laps.circuit_lap_records(laps.valid_laps(_laps(spark, root)),
                                    read_table(spark, root, "race_sessions"),
                                    read_table(spark, root, "circuits"))


def approx_lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return laps.lap_time_quantiles(laps.valid_laps(_laps(spark, root)),
                                   read_table(spark, root, "race_sessions"))


def session_vehicles_job(spark: SparkSession, root: str) -> DataFrame:
    return laps.session_vehicles(prepare(read_raw_readings(spark, root)),
                                 read_table(spark, root, "cars"))


def lap_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    """How evenly each car lapped: spread of its valid lap times."""
    return laps.lap_consistency(laps.valid_laps(_laps(spark, root)))
