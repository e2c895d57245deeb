"""Live battle alignment: every hero sample beside each rival's nearest sample on the same lap.

A sample is needed once for each rival, so rows multiply by the number of
cars.  Samples are therefore shuffled once, by session and lap, before they
multiply; matching, scoring and smoothing of the pair rows then stay in the
tasks that made them, and no pair row is shuffled or written.

A lap's samples of one car follow each other in time, so a lap is also a
stretch of its pairs' smoothing.  What each stretch inherits from those before
it is worked out first, from one summary per stretch, and comes with its
first sample.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.config import materialize
from pitwall.functions.scoring import reported
from pitwall.operators.channels import CAR_KEY, CHANNELS
from pitwall.operators.smoothing import carried_values, chunk_length, time_block

PAYLOAD = [c for c in CHANNELS if c != "dist"] + ["lap"]
PAIR_KEY = ["session_id", "hero_id", "rival_id"]
# Samples that meet in one task.  Cars that never report a distance match nothing; their
# samples, all on lap 1, are split by time.
_GROUP = ["session_id", "lap", "_part"]
_BEFORE = Window.unboundedPreceding

# Pair rows for each task to make, on average.
PAIR_ROWS_A_TASK = 150_000


def cars_with_rivals(prepared: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per car and session: ``samples``, whether it is ``placed`` by any distance, and its ``rivals``.

    Once written, its size is known when joins are planned, and Spark broadcasts it.
    """
    cars = prepared.groupBy(*CAR_KEY).agg(F.count(F.lit(1)).alias("samples"), F.max(F.col("dist").isNotNull()).alias("placed"))
    rivals = pairs.groupBy("session_id", F.col("hero_id").alias("vehicle_id")).agg(F.collect_set("rival_id").alias("rivals"))
    return materialize(cars.join(rivals, CAR_KEY), "session-cars")


def pair_samples(prepared: DataFrame, cars: DataFrame, chunk: int = 1, carried: DataFrame | None = None) -> DataFrame:
    """Each hero sample (``h_*``) and ``match``, the rival's nearest sample on that lap, or NULL.

    Ties in distance go to the earlier sample.  ``_m`` is the sample's place in its ``_chunk`` of
    the car's lap, and ``_carry`` what ``carried`` (see :func:`carry_over`) has for it, or else 0.
    """
    tasks = cars.agg(F.sum(F.col("samples") * F.size("rivals"))).first()[0] or 0
    rows = prepared.select(*CAR_KEY, "ts", "lap", *CHANNELS)
    if carried is None:
        rows = rows.withColumn("carries", F.lit(None).cast("map<string,double>"))
    else:
        rows = rows.unionByName(carried, allowMissingColumns=True)
    rows = (rows.join(cars.select(*CAR_KEY, "placed"), CAR_KEY)
            .withColumn("_part", F.when(F.col("placed"), F.lit(0).cast("long")).otherwise(time_block("ts"))).drop("placed")
            .repartition(tasks // PAIR_ROWS_A_TASK + 1, *_GROUP))

    in_time = Window.partitionBy(*_GROUP, "vehicle_id").orderBy("ts", F.col("carries").isNull())
    place = F.count_if(F.col("carries").isNull()).over(in_time.rowsBetween(_BEFORE, 0)) - 1
    # From far to near, and from late to early where the distance is equal.
    falling = Window.partitionBy(*_GROUP, "vehicle_id").orderBy(F.desc_nulls_last("dist"), F.desc("ts"))
    nearer = F.lead("dist").over(falling)
    own = F.struct("dist", "ts", *PAYLOAD)
    rows = (rows.withColumns({"_place": place, "_carries": F.lag("carries").over(in_time)}).where("carries is null")
            .withColumn("_nearer", nearer)
            .withColumn("_first", F.col("dist").isNotNull() & (F.col("_nearer").isNull() | (F.col("_nearer") != F.col("dist"))))
            .withColumn("_next", F.last(F.when(F.col("_first"), own), ignorenulls=True).over(falling.rowsBetween(_BEFORE, -1))))

    # The first sample at each distance is also a candidate, under the car's own id.
    itself = F.when(F.col("_first"), F.array("vehicle_id")).otherwise(F.array().cast("array<string>"))
    both = (rows.join(cars.select(*CAR_KEY, "rivals"), CAR_KEY)
            .withColumn("rival_id", F.explode(F.concat(itself, "rivals"))))
    candidate = F.col("rival_id") == F.col("vehicle_id")
    both = both.select(
        "session_id", F.col("vehicle_id").alias("hero_id"), F.col("ts").alias("hero_ts"), "lap", "_part", "rival_id",
        F.col("dist").alias("d"), *[reported(F.col(c), c).alias(f"h_{c}") for c in CHANNELS],
        (F.col("_place") % chunk).alias("_m"), F.floor(F.col("_place") / chunk).alias("_chunk"),
        F.coalesce(F.try_element_at("_carries", "rival_id"), F.lit(0.0)).alias("_carry"),
        # The nearest candidate also serves all places before it.
        F.when(candidate & F.col("_nearer").isNull(), F.lit(-math.inf)).otherwise(F.col("dist")).alias("_at"),
        F.when(candidate, F.struct(own.alias("lo"), F.col("_next").alias("hi"))).alias("_bracket"))
    up = Window.partitionBy(*_GROUP, "rival_id").orderBy(F.asc_nulls_first("_at"), F.col("_bracket").isNull())
    found = (both.withColumn("_found", F.last("_bracket", ignorenulls=True).over(up.rowsBetween(_BEFORE, 0)))
             .where("hero_id != rival_id"))
    lo, hi, d = F.col("_found.lo"), F.col("_found.hi"), F.col("d")
    below, above = F.abs(d - lo["dist"]), F.abs(hi["dist"] - d)
    later = hi.isNotNull() & (d > lo["dist"]) & ((above < below) | ((above == below) & (hi["ts"] < lo["ts"])))
    return found.withColumn("match", F.when(d.isNotNull(), F.when(later, hi).otherwise(lo))).drop("_at", "_bracket", "_found")


def carry_over(scored: DataFrame, alpha: float, value: str = "pct") -> DataFrame:
    """For the first sample of each chunk, the sums that its pairs inherit from all earlier samples.

    One row per car and chunk: CAR_KEY, lap, ts and ``carries`` (rival to sum).
    """
    ln_decay = math.log(1.0 - alpha)
    chunks = scored.groupBy(*PAIR_KEY, "lap", "_part", "_chunk").agg(
        F.min("hero_ts").alias("ts"), F.count(F.lit(1)).alias("n"),
        F.sum(F.col(value) * F.exp(-F.col("_m") * ln_decay)).alias("end"))
    chunks = chunks.withColumn("end", F.col("end") * F.exp((F.col("n") - 1) * ln_decay))
    carried = carried_values(chunks, PAIR_KEY, ["ts", "lap"], ln_decay).where("_carry != 0")
    return materialize(carried.groupBy("session_id", F.col("hero_id").alias("vehicle_id"), "lap", "ts").agg(
        F.map_from_entries(F.collect_list(F.struct("rival_id", "_carry"))).alias("carries")), "smoothing-carries")


def smooth_chunks(scored: DataFrame, alpha: float, value: str = "pct", out: str = "smoothed") -> DataFrame:
    """Add ``out``: ``value`` smoothed over each pair's samples, given ``_carry`` at the first one of each chunk."""
    decay = math.log(1.0 - alpha)
    running = Window.partitionBy(*PAIR_KEY, "lap", "_part", "_chunk").orderBy("_m").rowsBetween(_BEFORE, 0)
    total = F.sum(F.col(value) * F.exp(-F.col("_m") * decay) + F.col("_carry") * (1.0 - alpha)).over(running)
    return scored.withColumn(out, F.lit(alpha) * F.exp(F.col("_m") * decay) * total)
