"""Lap-level aggregates: durations, validity, the fastest (ghost) lap, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.config import materialize
from pitwall.functions.parsing import seconds_between

LAP_KEY = ["session_id", "vehicle_id", "lap"]

# A lap counts as a real lap when its duration in seconds lies strictly
# between these bounds; shorter or longer runs are partial laps or stops.
VALID_LAP_MIN_S = 60.0
VALID_LAP_MAX_S = 300.0


def lap_times(prepared: DataFrame, min_s: float = VALID_LAP_MIN_S,
              max_s: float = VALID_LAP_MAX_S) -> DataFrame:
    """Duration (last minus first sample, in seconds) and sample count of every lap."""
    laps = prepared.groupBy(*LAP_KEY).agg(
        seconds_between(F.max("ts"), F.min("ts")).alias("duration_s"),
        F.count(F.lit(1)).alias("samples"))
    valid = (F.col("duration_s") > F.lit(min_s)) & (F.col("duration_s") < F.lit(max_s))
    return laps.withColumn("valid", valid)


def valid_laps(laps: DataFrame) -> DataFrame:
    return laps.where(F.col("valid")).select(*LAP_KEY, "duration_s")


def fastest_laps(valid: DataFrame) -> DataFrame:
    """Each session's fastest valid lap; ties to the smallest car id, then lap."""
    best = F.min(F.struct("duration_s", "vehicle_id", "lap")).alias("best")
    return (valid.groupBy("session_id").agg(best)
            .select("session_id", "best.vehicle_id", "best.lap", "best.duration_s"))


def stored_fastest_laps(prepared: DataFrame) -> DataFrame:
    """Each session's fastest valid lap, as a written table.

    Joins with all samples of a session can then be planned with the table's
    real size, so Spark broadcasts it if it is small.
    """
    return materialize(fastest_laps(valid_laps(lap_times(prepared))), "fastest-laps")


def session_leaderboard(valid: DataFrame, cars: DataFrame) -> DataFrame:
    """Rank the cars of each session by their best valid lap.

    Only the per-car summaries (a handful of rows per session) go through the
    per-session window, never the samples.
    """
    per_car = (valid.groupBy("session_id", "vehicle_id")
               .agg(F.min(F.struct("duration_s", "lap")).alias("best"),
                    F.count(F.lit(1)).alias("valid_laps"))
               .select("session_id", "vehicle_id", F.col("best.lap").alias("best_lap"),
                       F.col("best.duration_s").alias("best_s"), "valid_laps"))
    w = Window.partitionBy("session_id")
    ranked = (per_car
              .withColumn("position", F.row_number().over(w.orderBy("best_s", "vehicle_id")))
              .withColumn("gap_s", F.col("best_s") - F.min("best_s").over(w)))
    numbers = cars.select("vehicle_id", "car_number")
    return (ranked.join(numbers, "vehicle_id", "left")
            .select("session_id", "vehicle_id", "car_number", F.col("position").cast("int"),
                    F.col("best_lap").cast("int"), "best_s", "gap_s", "valid_laps"))


def circuit_lap_records(valid: DataFrame, sessions: DataFrame, circuits: DataFrame) -> DataFrame:
    """Fastest valid lap ever run at each circuit, and how many sessions had one."""
    laps = valid.join(sessions.select("session_id", "circuit_id"), "session_id")
    best = F.min(F.struct("duration_s", "session_id", "vehicle_id", "lap")).alias("best")
    per_circuit = laps.groupBy("circuit_id").agg(
        best, F.countDistinct("session_id").alias("sessions"))
    names = circuits.select("circuit_id", "circuit_name")
    return (per_circuit.join(names, "circuit_id", "left")
            .select("circuit_id", "circuit_name", "best.session_id", "best.vehicle_id",
                    "best.lap", "best.duration_s", "sessions"))


def lap_time_quantiles(valid: DataFrame, sessions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate lap-time distribution per circuit (rank error about 1/accuracy)."""
    laps = valid.join(sessions.select("session_id", "circuit_id"), "session_id")
    q = F.percentile_approx("duration_s", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = laps.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps"), F.min("duration_s").alias("min_s"), q.alias("q"),
        F.max("duration_s").alias("max_s"))
    return out.select("circuit_id", "laps", "min_s", F.col("q")[0].alias("p25_s"),
                      F.col("q")[1].alias("p50_s"), F.col("q")[2].alias("p75_s"),
                      F.col("q")[3].alias("p90_s"), "max_s")


def session_vehicles(prepared: DataFrame, cars: DataFrame) -> DataFrame:
    """Cars with prepared telemetry per session, their sample span and lap count."""
    per_car = prepared.groupBy("session_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("samples"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.max("lap").alias("laps"))
    known = cars.select("vehicle_id").distinct().withColumn("known", F.lit(True))
    return (per_car.join(known, "vehicle_id", "left")
            .select("session_id", "vehicle_id", "samples", "first_ts", "last_ts",
                    F.col("laps").cast("int"), F.coalesce("known", F.lit(False)).alias("known")))


def vehicle_pairs(prepared: DataFrame) -> DataFrame:
    """Every ordered (hero, rival) pair of different cars sharing a session.

    Built from the distinct cars per session (a few rows per session), so the
    self-join is small regardless of how many samples each car has.
    """
    cars = prepared.select("session_id", "vehicle_id").distinct()
    heroes = cars.withColumnRenamed("vehicle_id", "hero_id")
    rivals = cars.withColumnRenamed("vehicle_id", "rival_id")
    return (heroes.join(rivals, "session_id")
            .where(F.col("hero_id") != F.col("rival_id"))
            .select("session_id", "hero_id", "rival_id"))


def lap_consistency(valid: DataFrame) -> DataFrame:
    """Per session and car: valid lap count, mean and sample deviation of lap time."""
    return valid.groupBy("session_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("valid_laps"), F.min("duration_s").alias("best_s"),
        F.avg("duration_s").alias("mean_s"), F.stddev_samp("duration_s").alias("stddev_s"))
