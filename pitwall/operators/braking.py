"""Where drivers brake: the first braking point of each sector, against the fastest lap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.channels import CAR_KEY
from pitwall.operators.sectors import LAP_KEY, N_SECTORS, sector_of
from pitwall.operators.smoothing import time_block

# Brake pressure in bar above which a car counts as braking.
BRAKING_BAR = 1.0


def with_brake_starts(prepared: DataFrame, bar: float = BRAKING_BAR) -> DataFrame:
    """Add ``starts``: the car brakes at this sample and did not at its previous one.

    Windows span one time block of a car; what a block's first sample needs
    comes from the last sample of the car's block before it.
    """
    block = [*CAR_KEY, "_block"]
    pressed = F.coalesce(F.greatest("brake_f", "brake_r") > bar, F.lit(False))
    rows = prepared.withColumns({"_block": time_block("ts"), "_brakes": pressed})
    ends = rows.groupBy(*block).agg(F.max_by("_brakes", "ts").alias("_end"))
    before = ends.select(*block, F.lag("_end").over(
        Window.partitionBy(*CAR_KEY).orderBy("_block")).alias("_before"))
    previous = F.coalesce(F.lag("_brakes").over(Window.partitionBy(*block).orderBy("ts")),
                          F.col("_before"), F.lit(False))
    return (rows.join(before, block).withColumn("starts", F.col("_brakes") & ~previous)
            .drop("_block", "_brakes", "_before"))


def first_in_sector(starts: str, length: Column, n: int) -> Column:
    """Distance of the first of a lap's time-ordered brake starts in column ``sector``'s sector."""
    inside = F.filter(starts, lambda s: sector_of(s["dist"], length, n) == F.col("sector"))
    return F.get(inside, F.lit(0))["dist"]


def braking_points(prepared: DataFrame, fastest: DataFrame, bar: float = BRAKING_BAR,
                   n: int = N_SECTORS) -> DataFrame:
    """First braking point of every lap and sector, and the fastest lap's under the same bounds.

    ``later_m`` is positive where the driver brakes later than on the
    session's fastest lap.  Only laps that report a distance have rows.
    """
    start = F.when(F.col("starts") & F.col("dist").isNotNull(), F.struct("ts", "dist"))
    laps = (with_brake_starts(prepared, bar).groupBy(*LAP_KEY)
            .agg((F.max("dist") / float(n)).alias("sector_len"),
                 F.sort_array(F.collect_list(start)).alias("own"))
            .where(F.col("sector_len").isNotNull()))
    ghosts = (laps.join(fastest.select(*LAP_KEY), LAP_KEY)
              .select("session_id", F.col("own").alias("ghost")))
    length = F.col("sector_len")
    return (laps.join(ghosts, "session_id", "left")
            .withColumn("sector", F.explode(F.sequence(F.lit(1), F.lit(n))))
            .select(*LAP_KEY, "sector", first_in_sector("own", length, n).alias("brake_m"),
                    first_in_sector("ghost", length, n).alias("ghost_brake_m"))
            .withColumn("later_m", F.col("brake_m") - F.col("ghost_brake_m")))
