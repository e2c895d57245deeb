"""Battle jobs: alignment, overtake scoring, explanations and smoothing.

The flagship job, :func:`live_battle_report`, answers for every session,
ordered pair of cars and hero sample at once: raw readings are prepared,
each hero sample is aligned with every rival on the same lap by distance,
scored with the fixed heuristic, explained, and smoothed per pair in time.

Shuffles: preparation (on car and time block) and the live alignment (on
session and lap, before samples multiply by their rivals).  See
:mod:`pitwall.operators.live`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import materialize
from pitwall.functions.scoring import DEFAULT_PARAMS, OvertakeParams, probability_band, readout_texts
from pitwall.operators import live
from pitwall.operators.align import align_all_laps, align_ghost, explain_scores, score_metrics, unpack_match
from pitwall.operators.laps import stored_fastest_laps, vehicle_pairs
from pitwall.operators.smoothing import exponential_smooth, time_block
from pitwall.plans.preparation import prepare
from pitwall.sources.tables import read_raw_readings

PAIR_KEY = ["session_id", "hero_id", "rival_id"]
SAMPLE_PAIR_KEY = ["session_id", "hero_id", "hero_ts", "rival_id"]
SMOOTHING_ALPHA = 0.15

METRICS_OUT = ["gap", "closing_speed", "time_to_close", "time_before_brake", "space_ok",
               "speed_score", "gap_score", "probability", "decision"]


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    """Prepared telemetry, computed once and checkpointed: every battle job
    reads it in several branches (hero probes, rival candidates, pair list)."""
    return materialize(prepare(read_raw_readings(spark, root)))


def _scored(pair_samples: DataFrame, params: OvertakeParams) -> DataFrame:
    aligned = unpack_match(pair_samples).withColumn("matched", F.col("rival_ts").isNotNull())
    return score_metrics(aligned, params)


def live_battle_metrics(prepared: DataFrame, pairs: DataFrame | None = None,
                        params: OvertakeParams = DEFAULT_PARAMS) -> DataFrame:
    """Aligned and scored rows for every pair sample."""
    cars = live.cars_with_rivals(prepared, vehicle_pairs(prepared) if pairs is None else pairs)
    return _scored(live.pair_samples(prepared, cars), params)


def live_battle_scores(prepared: DataFrame, pairs: DataFrame | None = None,
                       alpha: float = SMOOTHING_ALPHA,
                       params: OvertakeParams = DEFAULT_PARAMS) -> DataFrame:
    """Aligned, scored, explained and smoothed rows for every pair sample.

    Pairs are aligned twice, first for what the smoothing carries from lap to lap:
    that costs less than writing every pair row.
    """
    cars = live.cars_with_rivals(prepared, vehicle_pairs(prepared) if pairs is None else pairs)
    chunk = live.chunk_length(alpha)
    carried = live.carry_over(_scored(live.pair_samples(prepared, cars, chunk), params), alpha)
    smoothed = live.smooth_chunks(_scored(live.pair_samples(prepared, cars, chunk, carried), params), alpha)
    return explain_scores(smoothed, params).withColumn("band", probability_band(F.col("smoothed")))


def ghost_battle_scores(prepared: DataFrame, fastest: DataFrame | None = None,
                        alpha: float = SMOOTHING_ALPHA,
                        params: OvertakeParams = DEFAULT_PARAMS) -> DataFrame:
    """Every car sample scored against its session's fastest lap, smoothed per car."""
    if fastest is None:
        fastest = stored_fastest_laps(prepared)
    aligned = (align_ghost(prepared, fastest)
               .withColumn("matched", F.col("rival_ts").isNotNull()))
    scored = score_metrics(aligned, params)
    smoothed = exponential_smooth(scored, ["session_id", "vehicle_id"], "ts", "pct", alpha,
                                  block=time_block("ts"))
    return explain_scores(smoothed, params).withColumn("band",
                                                       probability_band(F.col("smoothed")))


# ----------------------------------------------------------------- jobs


def session_vehicle_pairs(spark: SparkSession, root: str) -> DataFrame:
    cars = prepare(read_raw_readings(spark, root)).select("session_id", "vehicle_id").distinct()
    return vehicle_pairs(materialize(cars, "session-cars"))


def nearest_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Each hero sample's nearest rival sample over all of the rival's laps."""
    prepared = _prepared(spark, root)
    aligned = align_all_laps(prepared, vehicle_pairs(prepared), channels=[])
    return aligned.select("session_id", "hero_id", "hero_ts", "rival_id", "rival_ts",
                          "rival_lap", "rival_dist")


def align_live_battle(spark: SparkSession, root: str) -> DataFrame:
    """Each hero sample's nearest rival sample on the same lap number."""
    prepared = _prepared(spark, root)
    cars = live.cars_with_rivals(prepared, vehicle_pairs(prepared))
    return unpack_match(live.pair_samples(prepared, cars)).select(
        "session_id", "hero_id", "hero_ts", "lap", "rival_id", "rival_ts", "rival_dist")


def align_ghost_lap(spark: SparkSession, root: str) -> DataFrame:
    """Each car sample's nearest sample on its session's fastest lap."""
    prepared = _prepared(spark, root)
    fastest = stored_fastest_laps(prepared)
    return align_ghost(prepared, fastest).select(
        "session_id", "vehicle_id", "ts", "lap", "ghost_vehicle_id", "ghost_lap",
        F.col("rival_ts").alias("ghost_ts"), F.col("rival_dist").alias("ghost_dist"))


def _live(spark: SparkSession, root: str) -> DataFrame:
    return live_battle_scores(_prepared(spark, root))


def overtake_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Heuristic metrics for every matched live-battle pair sample."""
    scored = live_battle_metrics(_prepared(spark, root))
    return scored.where("matched").select(*SAMPLE_PAIR_KEY, *METRICS_OUT)


def overtake_feedback(spark: SparkSession, root: str) -> DataFrame:
    scored = live_battle_metrics(_prepared(spark, root))
    return explain_scores(scored).where("matched").select(*SAMPLE_PAIR_KEY, "feedback")


def overtake_reasons(spark: SparkSession, root: str) -> DataFrame:
    scored = live_battle_metrics(_prepared(spark, root))
    return explain_scores(scored).select(*SAMPLE_PAIR_KEY, "pct", "reasons")


def smooth_probability(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root).select(*SAMPLE_PAIR_KEY, "pct", "smoothed")


def probability_bands(spark: SparkSession, root: str) -> DataFrame:
    return _live(spark, root).select(*SAMPLE_PAIR_KEY, "smoothed", "band")


def battle_readout(spark: SparkSession, root: str) -> DataFrame:
    """Display strings for every matched, smoothed live-battle sample."""
    scores = _live(spark, root).where("matched")
    return scores.select(*SAMPLE_PAIR_KEY, *[e.alias(n) for n, e in readout_texts().items()])


LIVE_REPORT_COLUMNS = ["session_id", "hero_id", "hero_ts", "rival_id", "lap", "rival_ts", "gap",
                       "closing_speed", "time_to_close", "time_before_brake", "space_ok",
                       "probability", "decision", "pct", "smoothed", "band", "reasons",
                       "feedback"]


def live_battle_report(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: the full overtake assessment for every session, pair and hero sample."""
    return _live(spark, root).select(*LIVE_REPORT_COLUMNS)


def ghost_battle_report(spark: SparkSession, root: str) -> DataFrame:
    """Every car sample assessed against its session's fastest lap."""
    return ghost_battle_scores(_prepared(spark, root)).select(
        "session_id", "vehicle_id", "ts", "ghost_vehicle_id", "ghost_lap", "gap",
        "closing_speed", "probability", "decision", "pct", "smoothed", "band", "reasons",
        "feedback")


def opportunity_summary(report: DataFrame) -> DataFrame:
    return report.groupBy(*PAIR_KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("rival_ts").alias("matched_samples"),
        F.count(F.when(F.col("decision"), 1)).alias("feasible_samples"),
        F.max("pct").alias("max_pct"), F.max("smoothed").alias("max_smoothed"),
        F.min(F.when(F.col("decision"), F.col("hero_ts"))).alias("first_feasible_ts"))


def overtake_opportunity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session and pair: how often an overtake was feasible and the peak chance."""
    return opportunity_summary(_live(spark, root))
