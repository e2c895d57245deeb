"""Smoothing equals a plain loop over the whole series."""

import random

import pytest
from pyspark.sql import functions as F

from pitwall.operators.smoothing import exponential_smooth, time_block


def _series():
    """Made-up values by key: one row, random ones with gaps, and thousands of zeros after high values."""
    rnd = random.Random(7)
    noisy = [rnd.choice([0.0, 100.0, rnd.random() * 100, None]) for _ in range(3000)]
    return {0: [40.0], 1: noisy, 2: [100.0] * 50 + [0.0] * 4000 + [1.0]}


@pytest.mark.parametrize("seconds", [None, 1, 30, 3000])
@pytest.mark.parametrize("alpha", [0.15, 0.9])
def test_equals_loop(spark, seconds, alpha):
    rnd, rows, expected = random.Random(3), [], {}
    for key, values in _series().items():
        t, state = 0, 0.0
        for value in values:
            t += rnd.choice([1, 1, 1, 2, 45])
            state = alpha * (value or 0.0) + (1 - alpha) * state
            rows.append((key, t, value))
            expected[key, t] = state
    df = spark.createDataFrame(rows, "k int, t int, pct double").withColumn("ts", F.timestamp_seconds("t"))
    block = None if seconds is None else time_block("ts", seconds)
    got = {(r.k, r.t): r.smoothed for r in exponential_smooth(df, ["k"], "ts", alpha=alpha, block=block).collect()}
    assert got.keys() == expected.keys()
    for at, value in expected.items():
        assert got[at] == pytest.approx(value, rel=1e-9, abs=1e-300)


def test_alpha_one_keeps_values(spark):
    df = spark.createDataFrame([(1, 1, 5.0), (1, 2, None)], "k int, t int, pct double")
    got = exponential_smooth(df, ["k"], "t", alpha=1.0).orderBy("t").collect()
    assert [r.smoothed for r in got] == [5.0, 0.0]
