"""Per-car time-series steps: gap filling, distance deltas and lap numbers.

All three run over one window specification -- partitioned by car and session,
ordered by time -- so Spark shuffles and sorts the wide rows once and then
evaluates the fill, the delta and the running lap count in consecutive window
operators over the same sorted partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.channels import CAR_KEY, CHANNELS

# A drop in lap distance larger than this (metres) between consecutive samples
# marks a finish-line crossing.
LAP_RESET_DROP_M = 1000.0


def car_window(keys=CAR_KEY, order: str = "ts"):
    return Window.partitionBy(*keys).orderBy(order)


def forward_fill(wide: DataFrame, columns=CHANNELS, keys=CAR_KEY, order: str = "ts",
                 backfill: bool = True) -> DataFrame:
    """Fill each column from the latest earlier non-NULL value of the same car.

    With ``backfill`` the remaining leading gaps take the car's first non-NULL
    value; a channel the car never reports stays NULL.  There is no age limit.
    """
    w = car_window(keys, order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = {}
    for c in columns:
        value: Column = F.last(F.col(c), ignorenulls=True).over(running)
        if backfill:
            value = F.coalesce(value, F.first(F.col(c), ignorenulls=True).over(whole))
        filled[c] = value
    return wide.withColumns(filled)


def with_distance_delta(filled: DataFrame, keys=CAR_KEY, order: str = "ts",
                        drop_m: float = LAP_RESET_DROP_M) -> DataFrame:
    """Add ``dist_delta`` (change since the car's previous sample) and ``is_reset``."""
    delta = F.col("dist") - F.lag("dist").over(car_window(keys, order))
    return (filled.withColumn("dist_delta", delta)
                  .withColumn("is_reset", F.coalesce(F.col("dist_delta") < -drop_m, F.lit(False))))


def with_lap_numbers(filled: DataFrame, keys=CAR_KEY, order: str = "ts",
                     drop_m: float = LAP_RESET_DROP_M) -> DataFrame:
    """Add ``lap``: 1 plus the number of finish-line resets up to this sample.

    The reset sample opens the new lap.  Samples without a distance never
    count, so a car that never reports distance stays on lap 1.
    """
    w = car_window(keys, order)
    with_delta = with_distance_delta(filled, keys, order, drop_m)
    lap = 1 + F.sum(F.col("is_reset").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return with_delta.withColumn("lap", lap.cast("int")).drop("dist_delta", "is_reset")


# Length in seconds of the time blocks used by the block-parallel scan.
SCAN_BLOCK_S = 300


def fill_and_number_laps(wide: DataFrame, columns=CHANNELS, keys=CAR_KEY,
                         block_s: float = SCAN_BLOCK_S, backfill: bool = True,
                         drop_m: float = LAP_RESET_DROP_M) -> DataFrame:
    """Forward fill, leading back-fill, distance delta and lap numbers, block-parallel.

    Same result as :func:`forward_fill` followed by :func:`with_lap_numbers`,
    but no window ever spans a whole car: rows are grouped into
    (car, time-block) partitions and every per-car quantity that crosses a
    block boundary comes from a per-block summary (one row per car and
    block): the last and first non-NULL value of each channel, and the lap
    resets inside the block's own sequence of reported distances.  Windows
    over these summaries give each block its carried-in values, the car's
    first values (for leading gaps) and the resets of all earlier blocks.

    A block's resets are those between consecutive reported distances inside
    it, plus one at its first reported distance if that drops by more than
    ``drop_m`` from the last distance reported before the block; filling
    repeats values, so no other consecutive pair can differ.

    Both branches read one shuffle of the rows on (car, block), so one car
    holding a large share of the data spreads over as many tasks as it has
    blocks.  Adds ``dist_delta``, ``is_reset`` and ``lap``.
    """
    block = F.floor(F.unix_micros("ts") / F.lit(int(block_s * 1_000_000))).cast("long")
    bkey = [*keys, "_blk"]
    rows = wide.withColumn("_blk", block)
    in_block = Window.partitionBy(*bkey).orderBy("ts")
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_rows = in_block.rowsBetween(Window.unboundedPreceding, -1)

    def last_in(c):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("ts")))

    def first_in(c):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("ts")))

    prev_reported = F.last(F.col("dist"), ignorenulls=True).over(earlier_rows)
    inner_reset = (F.col("dist") - prev_reported) < -drop_m
    summary = (rows.withColumn("_inner_reset", F.coalesce(inner_reset, F.lit(False)))
               .groupBy(*bkey).agg(
                   F.sum(F.col("_inner_reset").cast("int")).alias("_inner_resets"),
                   *[last_in(c).alias(f"_l_{c}") for c in columns],
                   *[first_in(c).alias(f"_f_{c}") for c in columns]))
    per_car = Window.partitionBy(*keys).orderBy("_blk")
    before = per_car.rowsBetween(Window.unboundedPreceding, -1)
    whole = per_car.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried_dist = F.last("_l_dist", ignorenulls=True).over(before)
    boundary_reset = F.coalesce((F.col("_f_dist") - carried_dist) < -drop_m, F.lit(False))
    resets_here = F.col("_inner_resets") + boundary_reset.cast("int")
    carry = summary.select(
        *bkey, F.lag("_blk").over(per_car).isNotNull().alias("_has_prev"),
        F.coalesce(F.sum(resets_here).over(before), F.lit(0)).alias("_resets_before"),
        *[F.last(f"_l_{c}", ignorenulls=True).over(before).alias(f"_in_{c}") for c in columns],
        *[F.first(f"_f_{c}", ignorenulls=True).over(whole).alias(f"_car_{c}") for c in columns])

    joined = rows.join(carry, bkey)
    filled = {}
    for c in columns:
        parts = [F.last(F.col(c), ignorenulls=True).over(running), F.col(f"_in_{c}")]
        if backfill:
            parts.append(F.col(f"_car_{c}"))
        filled[c] = F.coalesce(*parts)
    joined = joined.withColumns(filled)
    dist_before_block = F.col("_in_dist")
    if backfill:
        dist_before_block = F.coalesce(dist_before_block, F.col("_car_dist"))
    first_row = F.lag("ts").over(in_block).isNull()
    prev = F.when(first_row, F.when(F.col("_has_prev"), dist_before_block)) \
            .otherwise(F.lag("dist").over(in_block))
    out = (joined.withColumn("dist_delta", F.col("dist") - prev)
           .withColumn("is_reset", F.coalesce(F.col("dist_delta") < -drop_m, F.lit(False))))
    out = out.withColumn(
        "lap", (1 + F.col("_resets_before")
                + F.sum(F.col("is_reset").cast("int")).over(running)).cast("int"))
    helper = [c for c in out.columns if c.startswith(("_in_", "_car_"))]
    return out.drop(*helper, "_has_prev", "_resets_before", "_blk")
