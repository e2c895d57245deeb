"""Sector timing: three equal-distance sectors per lap, bounds from one lap.

A lap of length ``len = max(dist) / 3`` has sector k holding the rows with
``(k-1)*len <= dist < k*len``, evaluated in that order in double arithmetic,
so the furthest sample of the lap falls outside every sector.  Sector time
is last minus first timestamp inside the sector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.parsing import seconds_between

LAP_KEY = ["session_id", "vehicle_id", "lap"]
N_SECTORS = 3


def sector_of(dist: Column, length: Column, n: int = N_SECTORS) -> Column:
    """Sector number (1..n) of ``dist`` for sector length ``length``, else NULL."""
    expr = None
    for k in range(1, n + 1):
        inside = (F.lit(float(k - 1)) * length <= dist) & (dist < F.lit(float(k)) * length)
        expr = F.when(inside, F.lit(k)) if expr is None else expr.when(inside, F.lit(k))
    return expr


def lap_lengths(prepared: DataFrame, n: int = N_SECTORS) -> DataFrame:
    """Sector length of every lap that reports a distance."""
    return (prepared.groupBy(*LAP_KEY).agg((F.max("dist") / float(n)).alias("sector_len"))
            .where(F.col("sector_len").isNotNull()))


def sector_times(prepared: DataFrame, n: int = N_SECTORS) -> DataFrame:
    """Time and sample count of each sector of each lap, bounds from the lap itself."""
    w = Window.partitionBy(*LAP_KEY)
    length = F.max("dist").over(w) / float(n)
    tagged = (prepared.select(*LAP_KEY, "ts", "dist")
              .withColumn("sector", sector_of(F.col("dist"), length, n))
              .where(F.col("sector").isNotNull()))
    return (tagged.groupBy(*LAP_KEY, "sector").agg(
        seconds_between(F.max("ts"), F.min("ts")).alias("time_s"),
        F.count(F.lit(1)).alias("samples"))
        .select(*LAP_KEY, F.col("sector").cast("int"), "time_s", "samples"))


def timed_with_bounds(rows: DataFrame, bounds: DataFrame, join_on: list[str],
                      group: list[str], out: str, n: int = N_SECTORS) -> DataFrame:
    """Sector times of ``rows`` under another lap's bounds (``sector_len``)."""
    tagged = (rows.join(bounds, join_on)
              .withColumn("sector", sector_of(F.col("dist"), F.col("sector_len"), n))
              .where(F.col("sector").isNotNull()))
    return tagged.groupBy(*group, "sector").agg(
        seconds_between(F.max("ts"), F.min("ts")).alias(out))


def compare_sectors_live(prepared: DataFrame, n: int = N_SECTORS) -> DataFrame:
    """Hero against rival, sector by sector, for every lap number both drove.

    The rival's rows are timed under the hero's bounds.  Hero and rival laps
    are paired first, a few rows per lap number; the rival's samples then
    meet the bounds in one equi-join on the rival's own lap, so a task holds
    single laps and the replication is the number of cars.
    """
    lengths = lap_lengths(prepared, n)
    hero_bounds = (lengths.withColumnRenamed("vehicle_id", "hero_id")
                   .join(lengths.select("session_id", "lap", F.col("vehicle_id").alias("rival_id")),
                         ["session_id", "lap"])
                   .where(F.col("hero_id") != F.col("rival_id")))
    hero = (sector_times(prepared, n)
            .select("session_id", F.col("vehicle_id").alias("hero_id"), "lap", "sector",
                    F.col("time_s").alias("hero_s")))
    rival_rows = prepared.select("session_id", F.col("vehicle_id").alias("rival_id"), "lap",
                                 "ts", "dist").where(F.col("dist").isNotNull())
    rival = timed_with_bounds(rival_rows, hero_bounds, ["session_id", "rival_id", "lap"],
                              ["session_id", "hero_id", "rival_id", "lap"], "rival_s", n)
    return (hero.join(rival, ["session_id", "hero_id", "lap", "sector"])
            .select("session_id", "hero_id", "rival_id", "lap", F.col("sector").cast("int"),
                    "hero_s", "rival_s", (F.col("hero_s") - F.col("rival_s")).alias("delta_s")))


# Hero laps of one session are spread over this many join buckets, each
# receiving one copy of the session's ghost lap.
GHOST_SALT_BUCKETS = 16


def ghost_sector_comparison(prepared: DataFrame, ghost_rows: DataFrame,
                            n: int = N_SECTORS, buckets: int = GHOST_SALT_BUCKETS) -> DataFrame:
    """Every car lap against its session's fastest lap, under the car lap's bounds.

    The ghost lap must meet every lap of its session.  Joining on the session
    alone would put a whole session's laps in one task, so the hero laps are
    salted into ``buckets`` buckets and the (one-lap) ghost is copied into
    each bucket: the session's work spreads over ``buckets`` tasks for the
    price of ``buckets`` copies of one lap.
    """
    salt = F.pmod(F.hash("vehicle_id", "lap"), F.lit(buckets))
    bounds = lap_lengths(prepared, n).withColumn("_salt", salt)
    hero = sector_times(prepared, n).select(*LAP_KEY, "sector", F.col("time_s").alias("hero_s"))
    ghost = (ghost_rows.select("session_id", "ghost_vehicle_id", "ghost_lap", "ts", "dist")
             .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))))
    ghost_t = timed_with_bounds(ghost, bounds, ["session_id", "_salt"],
                                [*LAP_KEY, "ghost_vehicle_id", "ghost_lap"], "ghost_s", n)
    joined = hero.join(ghost_t, [*LAP_KEY, "sector"])
    return (joined.withColumn("delta_s", F.col("hero_s") - F.col("ghost_s"))
            .select(*LAP_KEY, "ghost_vehicle_id", "ghost_lap", F.col("sector").cast("int"),
                    "hero_s", "ghost_s", "delta_s", *winner_columns()))


def winner_columns(delta: str = "delta_s") -> list[Column]:
    """Sector winner ('HERO' only when strictly faster) and a signed delta label."""
    d = F.col(delta)
    rounded = F.rint(d * 1000.0) / 1000.0
    label = F.concat(F.format_string("%+.3f", rounded), F.lit("s"))
    return [F.when(d < 0, F.lit("HERO")).otherwise(F.lit("RIVAL")).alias("winner"),
            label.alias("delta_label")]


def ideal_laps(sectors: DataFrame, valid_laps: DataFrame, n: int = N_SECTORS) -> DataFrame:
    """Per session, the best time of each sector over all valid laps, and their sum.

    The sum is the theoretical best lap; ``ideal_gap_s`` is how far the
    session's fastest valid lap is from it.  Only sessions whose valid laps
    cover every sector get an ideal lap.
    """
    timed = sectors.join(valid_laps.select(*LAP_KEY), LAP_KEY, "left_semi")
    best = timed.groupBy("session_id", "sector").agg(F.min("time_s").alias("best_s"))
    per_session = best.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("_sectors"),
        *[F.max(F.when(F.col("sector") == k, F.col("best_s"))).alias(f"sector{k}_s")
          for k in range(1, n + 1)])
    fastest = valid_laps.groupBy("session_id").agg(F.min("duration_s").alias("fastest_s"))
    ideal = sum((F.col(f"sector{k}_s") for k in range(2, n + 1)), F.col("sector1_s"))
    return (per_session.where(F.col("_sectors") == n).drop("_sectors")
            .withColumn("ideal_s", ideal)
            .join(fastest, "session_id", "left")
            .withColumn("ideal_gap_s", F.col("fastest_s") - F.col("ideal_s")))
