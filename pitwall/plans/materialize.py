"""Reusable tables: prepared telemetry and battle scores, upserted by session,
and the per-upload refresh job that maintains them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.config import fresh_table_dir, materialize
from pitwall.operators.align import ghost_rows
from pitwall.operators.channels import CHANNELS
from pitwall.operators.laps import fastest_laps, lap_times, valid_laps
from pitwall.operators.sectors import ghost_sector_comparison
from pitwall.plans.battles import LIVE_REPORT_COLUMNS, live_battle_scores
from pitwall.plans.preparation import PREPARED_COLUMNS, prepare
from pitwall.plans.quality_jobs import check_telemetry
from pitwall.sources.tables import read_raw_readings, read_table
from pitwall.sources.warehouse import read_sessions, upsert_sessions

log = logging.getLogger("pitwall.refresh")

PREPARED_TABLE = T.StructType(
    [T.StructField("session_id", T.LongType()), T.StructField("circuit_id", T.LongType()),
     T.StructField("vehicle_id", T.StringType()), T.StructField("ts", T.TimestampType()),
     T.StructField("lap", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in CHANNELS])

SCORES_TABLE = T.StructType([
    T.StructField("session_id", T.LongType()), T.StructField("hero_id", T.StringType()),
    T.StructField("hero_ts", T.TimestampType()), T.StructField("rival_id", T.StringType()),
    T.StructField("probability", T.DoubleType()), T.StructField("decision", T.BooleanType()),
    T.StructField("pct", T.DoubleType()), T.StructField("smoothed", T.DoubleType()),
    T.StructField("band", T.StringType())])


def with_circuit(prepared: DataFrame, sessions: DataFrame) -> DataFrame:
    return prepared.join(sessions.select("session_id", "circuit_id"), "session_id", "left")


def write_prepared(prepared: DataFrame, sessions: DataFrame, path: str,
                   covered: DataFrame | None = None) -> None:
    upsert_sessions(with_circuit(prepared, sessions).select(*PREPARED_TABLE.fieldNames()),
                    path, ["vehicle_id", "ts"], covered)


def write_scores(report: DataFrame, path: str, covered: DataFrame | None = None) -> None:
    """Store live battle scores where they were made: a task scores whole laps of a few sessions."""
    upsert_sessions(report.select(*SCORES_TABLE.fieldNames()), path,
                    ["hero_id", "rival_id", "hero_ts"], covered, clustered=True)


def materialize_prepared_telemetry_to(spark: SparkSession, root: str, path: str) -> DataFrame:
    raw = read_raw_readings(spark, root)
    write_prepared(prepare(raw), read_table(spark, root, "race_sessions"), path, raw)
    return read_sessions(spark, path, PREPARED_TABLE)


def materialize_prepared_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return materialize_prepared_telemetry_to(spark, root, fresh_table_dir(spark, "prepared"))


def materialize_battle_scores_to(spark: SparkSession, root: str, path: str) -> DataFrame:
    raw = read_raw_readings(spark, root)
    write_scores(live_battle_scores(materialize(prepare(raw))), path, raw)
    return read_sessions(spark, path, SCORES_TABLE)


def materialize_battle_scores(spark: SparkSession, root: str) -> DataFrame:
    return materialize_battle_scores_to(spark, root, fresh_table_dir(spark, "battle_scores"))


def refresh_sessions(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Per-upload job: prepare the uploaded sessions, store them, find ghost
    laps, write live scores and ghost sector reports, validate, and return
    one summary row per refreshed session.

    Each stage reads the stored prepared table back (only the refreshed
    sessions, by partition pruning), so lineage is cut after preparation and
    a lost executor never re-runs it.
    """
    raw = read_raw_readings(spark, root)
    sessions = read_table(spark, root, "race_sessions")
    covered = materialize(raw.select("session_id").distinct(), "covered-sessions")
    write_prepared(prepare(raw), sessions, f"{warehouse}/prepared_telemetry", covered)
    stored = read_sessions(spark, f"{warehouse}/prepared_telemetry", PREPARED_TABLE)
    prepared = stored.join(covered, "session_id", "left_semi").drop("circuit_id")

    fastest = fastest_laps(valid_laps(lap_times(prepared)))
    upsert_sessions(fastest, f"{warehouse}/ghost_laps", ["vehicle_id"], covered)
    fastest = read_sessions(spark, f"{warehouse}/ghost_laps", fastest.schema).join(
        covered, "session_id", "left_semi")

    report = live_battle_scores(prepared)
    write_scores(report.select(*LIVE_REPORT_COLUMNS), f"{warehouse}/battle_scores", covered)
    sectors = ghost_sector_comparison(prepared, ghost_rows(prepared, fastest))
    upsert_sessions(sectors, f"{warehouse}/ghost_sectors", ["vehicle_id", "lap", "sector"], covered)
    checks = check_telemetry(prepared)
    upsert_sessions(checks, f"{warehouse}/telemetry_checks", ["check"], covered)

    scores = read_sessions(spark, f"{warehouse}/battle_scores", SCORES_TABLE)
    summary = (prepared.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("samples"), F.count_distinct("vehicle_id").alias("cars"))
        .join(fastest.select("session_id", F.col("vehicle_id").alias("ghost_vehicle_id"),
                             F.col("lap").alias("ghost_lap"),
                             F.col("duration_s").alias("ghost_s")), "session_id", "left")
        .join(scores.groupBy("session_id").agg(F.count(F.lit(1)).alias("score_rows"),
                                               F.count(F.when(F.col("decision"), 1)).alias("feasible")),
              "session_id", "left")
        .join(checks.groupBy("session_id").agg(F.min("passed").alias("checks_passed")),
              "session_id", "left"))
    return summary


def session_refresh_entry(spark: SparkSession, root: str) -> DataFrame:
    return refresh_sessions(spark, root, fresh_table_dir(spark, "warehouse"))
