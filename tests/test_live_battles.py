"""Live battles of made-up cars: pair rows stay where they are made, and smoothing runs over whole sessions."""

import re

import pytest
from pyspark.sql import functions as F

from pitwall.operators.align import align_all_laps
from pitwall.operators.channels import CHANNELS
from pitwall.operators.laps import vehicle_pairs
from pitwall.plans.battles import live_battle_metrics, live_battle_scores


@pytest.fixture(scope="module")
def prepared(spark):
    """Three cars on laps of 130 samples; car C never reports a distance."""
    rows = spark.range(400).select(
        F.lit(1).cast("long").alias("session_id"), F.explode(F.array(*map(F.lit, "ABC"))).alias("vehicle_id"), "id")
    rows = rows.withColumn("ts", F.timestamp_seconds(F.col("id") * 2 + F.ascii("vehicle_id") % 2))
    placed = F.col("vehicle_id") != "C"
    values = {c: F.lit(None).cast("double") for c in CHANNELS} | {
        "speed": 100.0 + F.col("id") * F.ascii("vehicle_id") % 37, "dist": F.when(placed, F.col("id") % 130 * 30.0)}
    lap = F.when(placed, F.floor(F.col("id") / 130) + 1).otherwise(1).cast("int")
    return rows.withColumn("lap", lap).withColumns(values).drop("id").localCheckpoint()


def test_samples_are_shuffled_once_before_they_multiply(prepared):
    plan = live_battle_scores(prepared)._jdf.queryExecution().executedPlan().toString()
    steps = re.findall(r"(Generate|(?<!Broadcast)Exchange) ", plan)
    assert steps == ["Generate", "Exchange"]


@pytest.mark.parametrize("alpha", [0.15, 0.95])
def test_smoothing_runs_over_laps_and_time_blocks(prepared, alpha):
    # With an alpha of 0.95 a lap is worked out in several chunks.
    scored = live_battle_metrics(prepared).select("hero_id", "rival_id", "hero_ts", "pct").collect()
    got = {(r.hero_id, r.rival_id, r.hero_ts): r.smoothed for r in live_battle_scores(prepared, alpha=alpha).collect()}
    assert len(got) == len(scored) == 3 * 2 * 400
    state = {}
    for r in sorted(scored):
        pair = r.hero_id, r.rival_id
        state[pair] = alpha * r.pct + (1 - alpha) * state.get(pair, 0.0)
        assert got[*pair, r.hero_ts] == pytest.approx(state[pair], rel=1e-9, abs=1e-300)
    assert {r.pct for r in scored if "C" in (r.hero_id, r.rival_id)} == {0.0}


def test_search_over_all_laps_deals_candidates_once_for_all_heroes(prepared):
    found = align_all_laps(prepared, vehicle_pairs(prepared), channels=[])
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", found._jdf.queryExecution().executedPlan().toString())
    assert any("rival_id" in key and "_bin" in key for key in keys)
    assert not any("rival_id" in key and "hero_id" in key for key in keys)
    assert not {"h_speed", "r_speed"} & set(found.columns)
