"""The telemetry preparation job and the steps it is built from.

raw readings --validate--> valid readings --select/alias--> channel readings
--pivot (first value in file order)--> sparse samples --fill, laps--> prepared

Physical plan: one Parquet scan (only the needed columns, the channel-name
filter pushed into the scan) and a partial aggregation that folds each sample's
readings before the shuffle; the pivoted samples are written, then follows the
block-parallel fill and lap scan of
:func:`pitwall.operators.fill.fill_and_number_laps`: one shuffle of the wide
rows on (session, car, time block), with only small per-block summaries
shuffled on (session, car).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import fresh_table_dir
from pitwall.operators.channels import CHANNELS, pivot_channels, select_channels, speed_sources
from pitwall.operators.fill import fill_and_number_laps
from pitwall.operators.readings import quarantined_readings, valid_readings
from pitwall.sources.tables import read_raw_readings

PREPARED_COLUMNS = ["session_id", "vehicle_id", "ts", "lap", *CHANNELS]


def prepare(raw: DataFrame) -> DataFrame:
    """Raw long readings to the dense, lap-numbered per-car time series."""
    wide = pivot_channels(select_channels(valid_readings(raw)))
    return prepare_from_pivoted(wide)


def prepare_from_pivoted(wide: DataFrame) -> DataFrame:
    return fill_and_number_laps(wide).select(*PREPARED_COLUMNS)


# ----------------------------------------------------------------- jobs


def read_telemetry_readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings with parsed instant and value, in delivery order."""
    return valid_readings(read_raw_readings(spark, root))


def quarantine_bad_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that cannot be used, with the reason.

    Writes the quarantine table beside a table of the valid readings (one
    pass over the raw input each) and returns the quarantine as stored.
    """
    out = split_readings_to(spark, root, fresh_table_dir(spark, "ingest"))
    return spark.read.parquet(f"{out}/quarantine")


def split_readings_to(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write ``valid`` and ``quarantine`` reading tables under ``out_dir``."""
    raw = read_raw_readings(spark, root)
    valid_readings(raw).write.partitionBy("session_id").parquet(f"{out_dir}/valid")
    quarantined_readings(raw).write.parquet(f"{out_dir}/quarantine")
    return out_dir


def channel_readings(spark: SparkSession, root: str) -> DataFrame:
    """Wanted channels only, longitude alias applied."""
    return select_channels(read_telemetry_readings(spark, root))


def normalize_speed_alias(spark: SparkSession, root: str) -> DataFrame:
    """Per session, which speed spelling feeds the speed column."""
    return speed_sources(read_telemetry_readings(spark, root))


def pivoted_samples(spark: SparkSession, root: str) -> DataFrame:
    """One sparse row per car sample, first non-NULL value per channel."""
    return pivot_channels(channel_readings(spark, root))


def filled_samples(spark: SparkSession, root: str) -> DataFrame:
    """Pivoted samples with every channel gap-filled per car."""
    return fill_and_number_laps(pivoted_samples(spark, root)).select(
        "session_id", "vehicle_id", "ts", *CHANNELS)


def distance_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Distance travelled since each car's previous sample."""
    return fill_and_number_laps(pivoted_samples(spark, root)).select(
        "session_id", "vehicle_id", "ts", "dist", "dist_delta", "is_reset")


def prepared_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """The whole preparation job over the folder's raw readings."""
    return prepare(read_raw_readings(spark, root))


def prepare_telemetry_job(spark: SparkSession, root: str) -> DataFrame:
    """Preparation as run on an upload: the unusable readings are written to a
    quarantine table first, then the prepared rows are returned."""
    quarantined_readings(read_raw_readings(spark, root)).write.parquet(
        fresh_table_dir(spark, "quarantine"))
    return prepared_telemetry(spark, root)


def lap_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every prepared sample's key and lap number."""
    return prepared_telemetry(spark, root).select("session_id", "vehicle_id", "ts", "lap")

