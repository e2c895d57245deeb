"""The overtake heuristic on situations worked out by hand."""

import pytest
from pyspark.sql import functions as F

from pitwall.functions.scoring import readout_texts
from pitwall.operators.align import explain_scores, score_metrics
from pitwall.operators.channels import CHANNELS


def scored(spark, hero, rival):
    """One aligned pair, scored and explained; channels not given were never reported."""
    values = {f"{car}_{c}": given.get(c) for car, given in (("h", hero), ("r", rival)) for c in CHANNELS}
    pair = spark.createDataFrame([(True, *values.values())],
                                 ", ".join(["matched boolean", *(f"{c} double" for c in values)]))
    texts = [text.alias(name) for name, text in readout_texts().items()]
    return explain_scores(score_metrics(pair)).withColumn("smoothed", F.col("pct")).select("*", *texts).first()


def test_faster_car_on_a_straight(spark):
    # 50 against 40 m/s, 20 m apart: 2 s to close, and 50 / (2 * 5) = 5 s until the hero must brake.
    row = scored(spark, {"speed": 180.0, "dist": 500.0}, {"speed": 144.0, "dist": 520.0})
    assert (row["gap"], row["space_ok"], row["decision"]) == (20.0, True, True)
    assert row["closing_speed"] == pytest.approx(10)
    assert row["time_to_close"] == pytest.approx(2)
    assert row["time_before_brake"] == pytest.approx(5)
    assert row["probability"] == pytest.approx(0.5 * 0.9999546 + 0.35 * 0.6 + 0.15)
    assert row["reasons"] == ["Overtake Feasible", "High Closing Speed (10.0 m/s)", "Space Available",
                              "Time Window Open"]
    assert row["feedback"] == ["You are 36 km/h FASTER"]
    assert (row["chance_text"], row["gap_text"], row["closing_text"], row["ttc_text"]) == (
        "86%", "20.0 m", "10.0 m/s", "2.0s")


def test_rival_brakes_for_a_corner(spark):
    # The rival loses 2 s * 9.81 m/s^2; the hero needs 60 / 19.62 s to close but must brake in half that.
    row = scored(spark, {"speed": 108.0, "dist": 500.0, "steering": 30.0},
                 {"speed": 108.0, "dist": 560.0, "accx": -1.0, "brake_f": 50.0})
    assert (row["space_ok"], row["decision"], row["gap_score"]) == (False, False, 0.0)
    assert row["time_to_close"] == pytest.approx(2 * row["time_before_brake"])
    assert row["probability"] == pytest.approx(0.5)
    assert row["reasons"] == ["High Closing Speed (19.6 m/s)", "No Space / Cornering", "Braking Zone Too Close"]
    assert row["feedback"] == ["Rival is BRAKING earlier"]


def test_slower_car_never_closes(spark):
    row = scored(spark, {"speed": 100.0}, {"speed": 136.0})
    assert (row["gap"], row["time_to_close"], row["decision"]) == (100.0, float("inf"), False)
    assert (row["ttc_text"], row["feedback"]) == ("∞", ["Rival is 36 km/h FASTER"])
