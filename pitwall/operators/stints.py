"""Stints: a car's running between the stops of a session, with its laps and fade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.channels import CAR_KEY
from pitwall.operators.laps import VALID_LAP_MAX_S, VALID_LAP_MIN_S, lap_times
from pitwall.operators.positions import with_neighbours

# A car stands if it stays below this speed (km/h) for at least this time (seconds).
STANDING_KMH = 5.0
LEAST_STOP_S = 60.0


def stops(prepared: DataFrame, below_kmh: float = STANDING_KMH, least_s: float = LEAST_STOP_S) -> DataFrame:
    """Every stop: its first and last ts, and the ts of the samples before and after it."""
    slow = F.coalesce(F.col("speed") < below_kmh, F.lit(False))
    rows = with_neighbours(prepared.select(*CAR_KEY, "ts", slow.alias("slow")), "slow").where("slow")
    begins = ~F.coalesce("prev.slow", F.lit(False))
    ends = ~F.coalesce("next.slow", F.lit(False))
    # Only the samples at the ends of slow stretches come together by car.
    edge = rows.where(begins | ends).select(
        *CAR_KEY, "ts", begins.alias("begins"), F.col("prev.ts").alias("before"),
        F.when(ends, F.struct("ts", F.col("next.ts").alias("after"))).alias("end"))
    end = F.coalesce("end", F.lead("end").over(Window.partitionBy(*CAR_KEY).orderBy("ts")))
    found = edge.withColumn("end", end).where("begins").select(
        *CAR_KEY, F.col("ts").alias("first_ts"), F.col("end.ts").alias("last_ts"), "before", "end.after")
    return found.where(F.unix_micros("last_ts") - F.unix_micros("first_ts") >= int(least_s * 1_000_000))


def stints(prepared: DataFrame, below_kmh: float = STANDING_KMH, least_s: float = LEAST_STOP_S) -> DataFrame:
    """First and last sample of every stint, numbered from 1; a car that never stops has one."""
    stopped = stops(prepared, below_kmh, least_s).groupBy(*CAR_KEY).agg(
        F.array_sort(F.collect_list(F.struct("first_ts", "before", "after"))).alias("stops"))
    spans = prepared.groupBy(*CAR_KEY).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    here = F.coalesce("stops", F.array().cast("array<struct<first_ts: timestamp, before: timestamp, after: timestamp>>"))
    begins = F.concat(F.array("first"), F.transform(here, lambda stop: stop["after"]))
    ends = F.concat(F.transform(here, lambda stop: stop["before"]), F.array("last"))
    # A car that stands at its first or last sample has no stint before or after.
    between = F.filter(F.arrays_zip(begins.alias("start_ts"), ends.alias("end_ts")),
                       lambda s: s["start_ts"].isNotNull() & s["end_ts"].isNotNull())
    return (spans.join(stopped, CAR_KEY, "left").select(*CAR_KEY, F.posexplode(between).alias("i", "s"))
            .select(*CAR_KEY, (F.col("i") + 1).alias("stint"), "s.start_ts", "s.end_ts"))


def stint_report(prepared: DataFrame, below_kmh: float = STANDING_KMH, least_s: float = LEAST_STOP_S,
                 min_s: float = VALID_LAP_MIN_S, max_s: float = VALID_LAP_MAX_S) -> DataFrame:
    """Laps, mean valid lap time and fade (last valid lap less the first) of every stint.

    Only complete laps count: those within one stint that are neither the
    car's first nor its last of the session.
    """
    spans = prepared.groupBy(*CAR_KEY, "lap").agg(F.min("ts").alias("lap_start"), F.max("ts").alias("lap_end"))
    ends = spans.groupBy(*CAR_KEY).agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"))
    laps = (lap_times(prepared, min_s, max_s).join(spans, [*CAR_KEY, "lap"]).join(ends, CAR_KEY)
            .where("lap > first_lap and lap < last_lap"))
    found = stints(prepared, below_kmh, least_s)
    inside = found.join(laps, CAR_KEY).where("lap_start >= start_ts and lap_end <= end_ts")
    valid = F.when(F.col("valid"), F.col("duration_s"))
    totals = inside.groupBy(*CAR_KEY, "stint").agg(
        F.count(F.lit(1)).alias("laps"), F.count(valid).alias("valid_laps"), F.avg(valid).alias("mean_valid_s"),
        (F.max_by("duration_s", F.when(F.col("valid"), F.col("lap")))
         - F.min_by("duration_s", F.when(F.col("valid"), F.col("lap")))).alias("fade_s"))
    none = F.lit(0).cast("long")
    return found.join(totals, [*CAR_KEY, "stint"], "left").select(
        *CAR_KEY, "stint", "start_ts", "end_ts", F.coalesce("laps", none).alias("laps"),
        F.coalesce("valid_laps", none).alias("valid_laps"), "mean_valid_s",
        F.when(F.col("valid_laps") > 1, F.col("fade_s")).alias("fade_s"))
