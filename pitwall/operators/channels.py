"""Channel selection, the speed-name choice and the long-to-wide pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import materialize

# The twelve logger channel names kept for analysis (case-sensitive), in the
# order the loggers document them; both spellings of speed and of longitude.
WANTED_CHANNELS = [
    "Speed", "speed", "accx_can", "accy_can", "aps", "pbrake_f", "pbrake_r",
    "Steering_Angle", "Laptrigger_lapdist_dls",
    "VBOX_Long_Minutes", "VBOX_Lat_Min", "VBOX_Long_Min",
]

# Alternative logger spellings mapped onto one name before the pivot.
CHANNEL_ALIASES = {"VBOX_Long_Minutes": "VBOX_Long_Min"}

# Wide column for each logger channel (speed is chosen per session).
CHANNEL_COLUMNS = {
    "accx_can": "accx",
    "accy_can": "accy",
    "aps": "throttle",
    "pbrake_f": "brake_f",
    "pbrake_r": "brake_r",
    "Steering_Angle": "steering",
    "Laptrigger_lapdist_dls": "dist",
    "VBOX_Lat_Min": "lat",
    "VBOX_Long_Min": "lon",
}

# The ten wide channel columns in table order.
CHANNELS = ["speed", "accx", "accy", "throttle", "brake_f", "brake_r", "steering",
            "dist", "lat", "lon"]

SAMPLE_KEY = ["session_id", "vehicle_id", "ts"]
CAR_KEY = ["session_id", "vehicle_id"]


def select_channels(valid: DataFrame) -> DataFrame:
    """Keep wanted channel names and apply the aliases; repeats stay."""
    channel = F.col("telemetry_name")
    for alias, name in CHANNEL_ALIASES.items():
        channel = F.when(F.col("telemetry_name") == alias, F.lit(name)).otherwise(channel)
    return (valid.where(F.col("telemetry_name").isin(WANTED_CHANNELS))
            .select("ingest_seq", "session_id", "vehicle_id", "ts",
                    channel.alias("channel"), "value"))


def speed_sources(valid: DataFrame) -> DataFrame:
    """Per session, which speed spelling feeds the speed column.

    ``Speed`` wins whenever the session has any non-NULL ``Speed`` reading;
    the choice is made for the whole session, never per row.
    """
    has_value = F.col("value").isNotNull()
    agg = valid.groupBy("session_id").agg(
        F.count(F.when(has_value & (F.col("telemetry_name") == "Speed"), 1)).alias("has_upper"),
        F.count(F.when(has_value & (F.col("telemetry_name") == "speed"), 1)).alias("has_lower"),
    )
    return agg.withColumn(
        "speed_source",
        F.when(F.col("has_upper") > 0, F.lit("Speed"))
         .when(F.col("has_lower") > 0, F.lit("speed")))


def _first_in_file_order(name: str) -> F.Column:
    """Value of the earliest-delivered non-NULL reading of channel ``name``."""
    order = F.when((F.col("channel") == name) & F.col("value").isNotNull(), F.col("ingest_seq"))
    return F.min_by(F.col("value"), order)


def pivot_readings(selected: DataFrame) -> DataFrame:
    """One row per car sample with the first non-NULL value of each channel.

    Both speed spellings keep a column, ``speed_upper`` and ``speed_lower``.
    Readings with a NULL value never contribute, so they are dropped before
    the shuffle; the partial (map-side) aggregation then folds the ~10
    readings of a sample into one row before anything crosses the network.
    """
    columns = {"Speed": "speed_upper", "speed": "speed_lower", **CHANNEL_COLUMNS}
    return (selected.where(F.col("value").isNotNull()).groupBy(*SAMPLE_KEY)
            .agg(*[_first_in_file_order(raw).alias(col) for raw, col in columns.items()]))


def with_session_speed(pivoted: DataFrame, choice: DataFrame) -> DataFrame:
    """``speed`` from the spelling that ``choice`` names for the session.

    Samples that reported nothing but the unused spelling are left out.
    """
    speed = F.when(F.col("has_upper"), F.col("speed_upper")).otherwise(F.col("speed_lower"))
    return (pivoted.join(choice, "session_id", "left").withColumn("speed", speed)
            .where(F.coalesce(*CHANNELS).isNotNull()).select(*SAMPLE_KEY, *CHANNELS))


def pivot_channels(selected: DataFrame) -> DataFrame:
    """Long selected readings to one sparse wide row per (session, car, ts).

    Every row has at least one non-NULL channel.  The pivoted samples are
    written once, so the readings are scanned and shuffled once however many
    branches follow.  The speed choice, one row per session, is written too:
    its size is then known when the join is planned, and Spark broadcasts it
    if it is small instead of gathering a session's samples in one task.
    """
    pivoted = materialize(pivot_readings(selected), "pivoted-samples")
    choice = pivoted.groupBy("session_id").agg(
        F.max(F.col("speed_upper").isNotNull()).alias("has_upper"))
    return with_session_speed(pivoted, materialize(choice, "speed-choice"))
