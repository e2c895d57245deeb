"""Data-quality jobs over raw readings and prepared telemetry."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import materialize
from pitwall.operators import quality
from pitwall.operators.channels import pivot_channels, select_channels
from pitwall.operators.readings import valid_readings
from pitwall.plans.preparation import prepare
from pitwall.sources.tables import read_raw_readings, read_table

log = logging.getLogger("pitwall.quality")


def parse_reading_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return quality.timestamp_forms(read_raw_readings(spark, root))


def coerce_channel_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.value_coercion(read_raw_readings(spark, root))


def duplicate_cell_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_cells(select_channels(valid_readings(read_raw_readings(spark, root))))


def late_reading_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_readings(valid_readings(read_raw_readings(spark, root)))


def channel_coverage(spark: SparkSession, root: str) -> DataFrame:
    selected = select_channels(valid_readings(read_raw_readings(spark, root)))
    return quality.channel_coverage(pivot_channels(selected))


def check_telemetry(prepared: DataFrame) -> DataFrame:
    """Checks per session; failures are reported loudly in the job log."""
    checks = materialize(quality.telemetry_checks(prepared))
    failed = checks.where(~F.col("passed"))
    n_failed = failed.count()
    if n_failed:
        sample = [f"{r.session_id}:{r.check}" for r in failed.limit(20).collect()]
        log.error("telemetry validation failed for %d session checks, e.g. %s",
                  n_failed, ", ".join(sample))
    return checks


def validate_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return check_telemetry(prepare(read_raw_readings(spark, root)))


def approx_channel_quantiles(spark: SparkSession, root: str) -> DataFrame:
    selected = select_channels(valid_readings(read_raw_readings(spark, root)))
    return quality.channel_quantiles(selected)


def approx_distinct_cars_per_circuit(spark: SparkSession, root: str) -> DataFrame:
    return quality.distinct_cars_per_circuit(valid_readings(read_raw_readings(spark, root)),
                                             read_table(spark, root, "race_sessions"))
