"""Validation of raw long readings: every row is either valid or quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.parsing import parse_finite_double, parse_reading_timestamp, trim_blanks

RAW_COLUMNS = ["ingest_seq", "session_id", "vehicle_id", "timestamp",
               "telemetry_name", "telemetry_value"]


def with_validation(raw: DataFrame) -> DataFrame:
    """Add ``ts`` (parsed instant), ``value`` (finite number) and ``reason``.

    ``reason`` is NULL for a usable reading; otherwise the first failing rule:
    missing_vehicle, missing_timestamp, bad_timestamp.  A bad value alone does
    not make a reading unusable: it becomes a NULL value.
    """
    reason = (F.when(F.col("vehicle_id").isNull(), F.lit("missing_vehicle"))
              .when(F.col("timestamp").isNull() | (trim_blanks(F.col("timestamp")) == ""),
                    F.lit("missing_timestamp"))
              .when(F.col("ts").isNull(), F.lit("bad_timestamp")))
    return (raw.withColumn("ts", parse_reading_timestamp(F.col("timestamp")))
               .withColumn("value", parse_finite_double(F.col("telemetry_value")))
               .withColumn("reason", reason))


def valid_readings(raw: DataFrame) -> DataFrame:
    """Usable readings with parsed time and value, repeats kept."""
    return (with_validation(raw).where(F.col("reason").isNull())
            .select("ingest_seq", "session_id", "vehicle_id", "ts", "telemetry_name",
                    "value", "received_at"))


def quarantined_readings(raw: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Unusable readings, raw columns unchanged, with the reason."""
    return (with_validation(raw).where(F.col("reason").isNotNull())
            .select(*RAW_COLUMNS, *extra_columns, "reason"))
