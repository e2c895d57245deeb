"""Jobs on where cars are on track: gaps, overtakes, time lost by distance, and stints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import materialize
from pitwall.operators import positions, stints
from pitwall.operators.channels import CHANNELS, pivot_channels, select_channels
from pitwall.operators.fill import fill_and_number_laps
from pitwall.operators.laps import stored_fastest_laps
from pitwall.operators.readings import valid_readings
from pitwall.plans.battles import live_battle_scores
from pitwall.plans.preparation import PREPARED_COLUMNS, pivoted_samples, prepare_from_pivoted
from pitwall.sources.tables import read_raw_readings, read_table


def total_distances(spark: SparkSession, root: str) -> DataFrame:
    """Every usable sample's distance since the car's first lap began."""
    return positions.total_distances(pivoted_samples(spark, root), read_table(spark, root, "race_sessions"),
                                     read_table(spark, root, "circuits"))


def gap_to_leader_trace(spark: SparkSession, root: str) -> DataFrame:
    """At every sample, the car leading the session and the gap to it in seconds."""
    return positions.gap_to_leader(total_distances(spark, root))


def overtakes_made(spark: SparkSession, root: str) -> DataFrame:
    """Every overtake for position that happened on track."""
    return positions.overtakes(positions.track_order(total_distances(spark, root)))


def overtake_backtest(spark: SparkSession, root: str, within_s: float = 60.0) -> DataFrame:
    """How often an overtake followed within ``within_s``, for each level of the live gauge's chance."""
    pivoted = pivoted_samples(spark, root)
    totals = positions.total_distances(pivoted, read_table(spark, root, "race_sessions"),
                                       read_table(spark, root, "circuits"))
    order = materialize(positions.track_order(totals), "track-order")
    chances = live_battle_scores(materialize(prepare_from_pivoted(pivoted))).where("matched").select(
        "session_id", "hero_id", "rival_id", "hero_ts", "smoothed")
    return positions.backtest(chances, positions.came_true(order, positions.overtakes(order), within_s))


def ghost_delta_trace(spark: SparkSession, root: str) -> DataFrame:
    """Each lap's running time difference to its session's fastest lap, where the car reported its distance."""
    own = pivoted_samples(spark, root).withColumn("own_dist", F.col("dist"))
    prepared = materialize(fill_and_number_laps(own).select(*PREPARED_COLUMNS, "own_dist"))
    rows = prepared.where("own_dist is not null and own_dist != 0").select(
        "session_id", "vehicle_id", "ts", "lap", F.col("own_dist").alias("dist"))
    return positions.ghost_delta(rows, stored_fastest_laps(prepared))


def stint_report(spark: SparkSession, root: str) -> DataFrame:
    """Stints of all sessions and test days, with laps, mean lap time and fade."""
    readings = read_raw_readings(spark, root).unionByName(read_table(spark, root, "test_day_readings"))
    wide = pivot_channels(select_channels(valid_readings(readings)))
    # A distance of 0 is a logger glitch; it would end a lap.
    placed = wide.withColumn("dist", F.when(F.col("dist") != 0, F.col("dist"))).select("session_id", "vehicle_id", "ts", *CHANNELS)
    return stints.stint_report(materialize(prepare_from_pivoted(placed)))
