"""Explicit schemas for the project's tables, and readers that apply them.

Every table is read with a declared schema (no inference), so a file whose
columns drift fails loudly at the scan instead of silently changing types.
Only the columns a query selects are read: Parquet column pruning and filter
pushdown apply as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.config import table_path

TELEMETRY_READINGS = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("telemetry_name", T.StringType()),
    T.StructField("telemetry_value", T.StringType()),
    T.StructField("logger_lap", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

RACE_SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType()),
    T.StructField("circuit_id", T.LongType()),
    T.StructField("session_type", T.StringType()),
    T.StructField("round_no", T.IntegerType()),
    T.StructField("scheduled_start", T.TimestampType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("notes", T.StringType()),
])

CIRCUITS = T.StructType([
    T.StructField("circuit_id", T.LongType()),
    T.StructField("circuit_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("length_m", T.DoubleType()),
    T.StructField("turns", T.IntegerType()),
    T.StructField("center_lat", T.DoubleType()),
    T.StructField("center_lon", T.DoubleType()),
])

CARS = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("car_number", T.IntegerType()),
    T.StructField("chassis_no", T.IntegerType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("logger_model", T.StringType()),
    T.StructField("first_season", T.IntegerType()),
])

BATTLE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("hero_id", T.StringType()),
    T.StructField("rival_id", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("sim_step", T.IntegerType()),
    T.StructField("speed_multiplier", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

RAW_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS = {
    "telemetry_readings": TELEMETRY_READINGS,
    "test_day_readings": TELEMETRY_READINGS,
    "race_sessions": RACE_SESSIONS,
    "circuits": CIRCUITS,
    "cars": CARS,
    "battle_requests": BATTLE_REQUESTS,
    "raw_files": RAW_FILES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry_readings")


def read_battle_requests(spark: SparkSession, root: str) -> DataFrame:
    """Battle requests with double submits collapsed (copies share every column)."""
    return read_table(spark, root, "battle_requests").dropDuplicates()
