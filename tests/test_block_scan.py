"""The block-parallel fill and lap scan equals the plain per-car window version."""

import pytest
from pyspark.sql import functions as F

from pitwall.operators.channels import CHANNELS
from pitwall.operators.fill import fill_and_number_laps, forward_fill, with_lap_numbers
from pitwall.plans.preparation import pivoted_samples

COLS = ["session_id", "vehicle_id", "ts", "lap", *CHANNELS]


@pytest.mark.parametrize("block_s", [1, 7, 60, 100000])
@pytest.mark.parametrize("backfill", [True, False])
def test_block_scan_equals_windows(spark, odd_root, block_s, backfill):
    wide = pivoted_samples(spark, odd_root).cache()
    plain = with_lap_numbers(forward_fill(wide, backfill=backfill)).select(*COLS)
    blocks = fill_and_number_laps(wide, block_s=block_s, backfill=backfill).select(*COLS)
    assert blocks.count() == plain.count()
    assert blocks.exceptAll(plain).count() == 0


def test_block_scan_small_cases(spark):
    # made up for the test: two cars, gaps, a reset, a glitch to 0, a car without distance
    rows = [
        (1, "a", 0, None, 2000.0), (1, "a", 5, 3.0, None), (1, "a", 9, None, 1000.0),
        (1, "a", 11, 8.0, 3000.0), (1, "a", 15, None, 1999.0), (1, "a", 22, None, 0.0),
        (1, "a", 23, None, 1500.0), (1, "b", 3, None, None), (1, "b", 8, 1.0, None),
    ]
    df = spark.createDataFrame(rows, "session_id long, vehicle_id string, t int, speed double, "
                                     "dist double").withColumn("ts", F.timestamp_seconds("t"))
    for c in CHANNELS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("double"))
    out = {(r.vehicle_id, r.t): r for r in fill_and_number_laps(df, block_s=4).collect()}
    assert [out[("a", t)].speed for t in (0, 5, 9, 11, 15, 22, 23)] == [3.0, 3.0, 3.0, 8.0, 8.0, 8.0, 8.0]
    assert [out[("a", t)].lap for t in (0, 5, 9, 11, 15, 22, 23)] == [1, 1, 1, 1, 2, 3, 3]
    assert [out[("b", t)].speed for t in (3, 8)] == [1.0, 1.0]
    assert [out[("b", t)].lap for t in (3, 8)] == [1, 1]
