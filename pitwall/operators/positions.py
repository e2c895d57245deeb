"""Who is where on track: total distances, the gap to the leader, and overtakes.

A car's total distance is its distance into the lap plus the circuit's length
for every finish line crossed.  Cars report at different moments, so each row
is compared with the latest row of every other car, and with the one after it.

Rows are partitioned by car and time block.  What a block needs from outside
(each car's last row before it and first row after it) comes from a table with one
row per car and block, so no task holds a whole session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.config import materialize
from pitwall.operators.channels import CAR_KEY
from pitwall.operators.fill import fill_and_number_laps
from pitwall.operators.live import PAIR_ROWS_A_TASK
from pitwall.operators.smoothing import time_block

_BLOCK = [*CAR_KEY, "block"]
_BEFORE = Window.unboundedPreceding

# Metres of total distance that share a search bin when looking for the moment a car reached a place.
REACH_BIN_M = 100.0


def total_distances(pivoted: DataFrame, sessions: DataFrame, circuits: DataFrame) -> DataFrame:
    """session_id, vehicle_id, ts, dist and total_m of every sample with a usable distance.

    A distance of 0 is a logger glitch.  Sessions without a known circuit have no rows.
    """
    placed = pivoted.where("dist is not null and dist != 0").select(*CAR_KEY, "ts", "dist")
    lengths = sessions.join(circuits, "circuit_id").select("session_id", "length_m")
    laps = fill_and_number_laps(placed, columns=["dist"])
    return laps.join(lengths, "session_id").select(
        *CAR_KEY, "ts", "dist", (F.col("dist") + F.col("length_m") * (F.col("lap") - 1)).alias("total_m"))


def with_neighbours(rows: DataFrame, value: str) -> DataFrame:
    """Add ``block``, and ``prev`` and ``next``: ts and ``value`` of the car's rows before and after."""
    rows = rows.withColumns({"block": time_block("ts"), "_own": F.struct("ts", value)})
    car, block = Window.partitionBy(*CAR_KEY).orderBy("block"), Window.partitionBy(*_BLOCK).orderBy("ts")
    edges = rows.groupBy(*_BLOCK).agg(F.min_by("_own", "ts").alias("first"), F.max_by("_own", "ts").alias("last"))
    edges = edges.select(*_BLOCK, F.lag("last").over(car).alias("_prev"), F.lead("first").over(car).alias("_next"))
    return rows.join(edges, _BLOCK).withColumns({
        "prev": F.coalesce(F.lag("_own").over(block), "_prev"), "next": F.coalesce(F.lead("_own").over(block), "_next"),
    }).drop("_prev", "_next", "_own")


def new_ground(rows: DataFrame, bin_m: float) -> DataFrame:
    """The rows of :func:`with_neighbours` at which a car got further than ever before, for each bin newly reached.

    ``from_m`` is how far it had got, ``to`` the row and ``prev`` the one before it.
    """
    car, block = Window.partitionBy(*CAR_KEY).orderBy("block"), Window.partitionBy(*_BLOCK).orderBy("ts")
    best = rows.groupBy(*_BLOCK).agg(F.max("total_m").alias("best")).select(
        *_BLOCK, F.max("best").over(car.rowsBetween(_BEFORE, -1)).alias("best"))
    before = F.greatest(F.max("total_m").over(block.rowsBetween(_BEFORE, -1)), "best")
    further = rows.join(best, _BLOCK).withColumn("before", before).where("before is null or total_m > before").select(
        *CAR_KEY, F.coalesce("before", "total_m").alias("from_m"), _seconds(F.struct("ts", "total_m")).alias("to"),
        F.when(F.col("prev").isNotNull(), _seconds(F.col("prev"))).alias("prev"))
    return further.withColumn("bin", F.explode(F.sequence(
        F.floor(F.col("from_m") / bin_m), F.floor(F.col("to.total_m") / bin_m))))


def when_reached(places: DataFrame, ground: DataFrame, key: list[str], bin_m: float) -> DataFrame:
    """``places`` with ``reached_s``: when :func:`new_ground`'s car of the same ``key`` first got as far as total_m.

    That is its earliest row at that place, or else a moment between the rows around it.
    Places that it never reached, or began beyond, are left out.
    """
    place = F.col("total_m")
    moment = F.when(place == F.col("to.total_m"), F.col("to.s")).otherwise(
        _at(place, F.col("prev"), F.col("to"), "total_m", "s"))
    within = (place == F.col("to.total_m")) | (place > F.col("from_m")) & (place < F.col("to.total_m"))
    return (places.withColumn("bin", F.floor(place / bin_m)).join(ground, [*key, "bin"]).where(within)
            .select(*places.columns, moment.alias("reached_s")))


def against_rivals(rows: DataFrame) -> DataFrame:
    """Every row of :func:`with_neighbours` beside each other car of its session: ``rival_id`` and ``rival``.

    ``rival`` is that car's latest row at or before ts, with the ``next`` one
    (NULL after its last).  Rivals that have not reported yet are left out.
    Rows are shuffled by session and block before they multiply by their rivals.
    """
    own = rows.select(*CAR_KEY, "block", "ts", "dist", "total_m", F.struct("ts", "total_m", "next").alias("own"))
    known = own.groupBy(*CAR_KEY).agg(F.count(F.lit(1)).alias("samples"))
    # Once written, its size is known when the join is planned, and Spark broadcasts it.
    sessions = materialize(known.groupBy("session_id").agg(
        F.collect_set("vehicle_id").alias("cars"), F.sum("samples").alias("samples")), "track-cars")
    pairs = sessions.agg(F.sum(F.col("samples") * F.size("cars"))).first()[0] or 0

    ends = own.groupBy(*_BLOCK).agg(F.max_by("own", "ts").alias("own"))
    earlier = Window.partitionBy(*CAR_KEY).orderBy("block").rowsBetween(_BEFORE, -1)
    carried = (own.select("session_id", "block").distinct().join(known.select(*CAR_KEY), "session_id").join(ends, _BLOCK, "left")
               .withColumn("own", F.last("own", ignorenulls=True).over(earlier)).where("own is not null"))
    shared = (own.withColumn("carried", F.lit(False))
              .unionByName(carried.withColumns({"carried": F.lit(True), "ts": F.col("own.ts")}), allowMissingColumns=True)
              .repartition(pairs // PAIR_ROWS_A_TASK + 1, "session_id", "block"))
    beside = shared.join(sessions.select("session_id", "cars"), "session_id").withColumn(
        "rival_id", F.explode(F.when(F.col("carried"), F.array("vehicle_id")).otherwise(F.col("cars"))))
    itself = F.col("rival_id") == F.col("vehicle_id")
    order = Window.partitionBy("session_id", "rival_id", "block").orderBy("ts", F.col("hero_id") != F.col("rival_id"))
    return (beside.select("session_id", F.col("vehicle_id").alias("hero_id"), "rival_id", "block", "ts", "dist", "total_m",
                          F.when(itself, F.col("own")).alias("rival"))
            .withColumn("rival", F.last("rival", ignorenulls=True).over(order.rowsBetween(_BEFORE, 0)))
            .where("hero_id != rival_id and rival is not null"))


def _at(place: Column, before: Column, after: Column, by: str, of: str) -> Column:
    """``of`` where ``by`` is ``place``, on the line between two rows."""
    return before[of] + (place - before[by]) / (after[by] - before[by]) * (after[of] - before[of])


def _seconds(row: Column) -> Column:
    """A row's total_m, and its time as ``s`` in seconds."""
    return F.struct((F.unix_micros(row["ts"]) / 1e6).alias("s"), row["total_m"].alias("total_m"))


def gap_to_leader(totals: DataFrame, bin_m: float = REACH_BIN_M) -> DataFrame:
    """Each row's leader on total distance, and how many seconds earlier it was at this car's place.

    A car that stopped reporting keeps its last place.  Ties lead by the
    smallest car id.  ``gap_s`` is NULL if the leader's rows begin beyond the place.
    """
    rows = materialize(with_neighbours(totals, "total_m"), "track-positions")
    row_key = [*CAR_KEY, "ts", "total_m"]
    seen = against_rivals(rows).select("session_id", F.col("hero_id").alias("vehicle_id"), "ts", "total_m",
                                       F.col("rival.total_m").alias("at"), F.col("rival_id").alias("car"))
    everyone = seen.unionByName(rows.select(*row_key, F.col("total_m").alias("at"), F.col("vehicle_id").alias("car")))
    # Written once: it is both searched and returned.
    led = materialize(everyone.groupBy(*row_key).agg(F.min(F.struct(-F.col("at"), F.col("car")))["car"].alias("leader_id")), "leaders")
    ground = new_ground(rows, bin_m).withColumnRenamed("vehicle_id", "leader_id")
    found = when_reached(led.where("vehicle_id != leader_id"), ground, ["session_id", "leader_id"], bin_m).select(
        *CAR_KEY, "ts", F.greatest(F.unix_micros("ts") / 1e6 - F.col("reached_s"), F.lit(0.0)).alias("gap_s"))
    return led.join(found, [*CAR_KEY, "ts"], "left").select(
        *row_key, "leader_id", F.when(F.col("vehicle_id") == F.col("leader_id"), 0.0).otherwise(F.col("gap_s")).alias("gap_s"))


def ghost_delta(rows: DataFrame, fastest: DataFrame, bin_m: float = REACH_BIN_M) -> DataFrame:
    """Each lap's running time difference to its session's fastest lap, by distance.

    ``rows`` has CAR_KEY, ts, lap and dist.  ``ghost_s`` is how many seconds
    into its lap the ghost first reached this dist; ``delta_s`` is the time
    since this lap's first row with a ghost_s, less the growth of ghost_s.
    """
    rows = rows.withColumn("total_m", F.col("dist"))
    ghost = rows.join(fastest.select(*CAR_KEY, "lap"), [*CAR_KEY, "lap"])
    starts = ghost.groupBy("session_id").agg((F.unix_micros(F.min("ts")) / 1e6).alias("_start"))
    ground = new_ground(with_neighbours(ghost, "total_m"), bin_m).drop("vehicle_id").join(starts, "session_id")
    # One lap for each session; once written, its size is known when the join is planned.
    ground = materialize(ground, "ghost-ground")
    timed = when_reached(rows.join(starts, "session_id"), ground.drop("_start"), ["session_id"], bin_m)
    timed = materialize(timed.select(*CAR_KEY, "ts", "lap", (F.col("reached_s") - F.col("_start")).alias("ghost_s")), "ghost-times")
    first = timed.groupBy(*CAR_KEY, "lap").agg(F.min(F.struct("ts", "ghost_s")).alias("_first"))
    taken = (F.unix_micros("ts") - F.unix_micros("_first.ts")) / 1e6
    return (rows.join(starts, "session_id", "left_semi").join(timed.drop("lap"), [*CAR_KEY, "ts"], "left")
            .join(first, [*CAR_KEY, "lap"], "left")
            .select(*CAR_KEY, "ts", "lap", "dist", "ghost_s", (taken - (F.col("ghost_s") - F.col("_first.ghost_s"))).alias("delta_s")))


def track_order(totals: DataFrame) -> DataFrame:
    """Each row beside every rival comparable at its ts: ``order`` is 1 ahead of it, -1 behind, 0 level.

    Between a rival's rows its total_m is interpolated in time.  Before its first
    row and after its last there is no comparison.
    """
    pairs = against_rivals(materialize(with_neighbours(totals, "total_m"), "track-positions"))
    rival = F.col("rival")
    between = _at(F.unix_micros("ts") / 1e6, _seconds(rival), _seconds(rival["next"]), "s", "total_m")
    rival_m = F.when(rival["ts"] == F.col("ts"), rival["total_m"]).otherwise(between)
    return pairs.select("session_id", "hero_id", "rival_id", "block", "ts", "dist",
                        F.signum(F.col("total_m") - rival_m).cast("int").alias("order")).where("order is not null")


def overtakes(order: DataFrame) -> DataFrame:
    """The rows of :func:`track_order` at which the hero is ahead of a rival that it was last behind."""
    pair = ["session_id", "hero_id", "rival_id"]
    apart = order.where("order != 0")
    ends = apart.groupBy(*pair, "block").agg(F.max_by("order", "ts").alias("_end"))
    ends = ends.withColumn("_end", F.lag("_end").over(Window.partitionBy(*pair).orderBy("block")))
    last = F.coalesce(F.lag("order").over(Window.partitionBy(*pair, "block").orderBy("ts")), "_end")
    return apart.join(ends, [*pair, "block"]).withColumn("last", last).where("order = 1 and last = -1").select(
        *pair, "ts", "dist")


def came_true(order: DataFrame, passes: DataFrame, within_s: float = 60.0) -> DataFrame:
    """The rows of ``order`` with the hero behind, and ``came_true``: whether it passed that rival within the time.

    The pass counts if it is later than ts by at most ``within_s``.
    """
    pair = ["session_id", "hero_id", "rival_id"]
    span = int(within_s * 1_000_000)
    behind = order.where("order = -1").select(*pair, "ts", F.floor(F.unix_micros("ts") / span).alias("bin"))
    at = F.unix_micros("ts")
    later = passes.select(*pair, at.alias("passed"), F.explode(F.sequence(
        F.floor((at - span) / span), F.floor(at / span))).alias("bin"))
    wait = F.col("passed") - at
    hits = behind.join(later, [*pair, "bin"]).where((wait > 0) & (wait <= span)).select(*pair, "ts").distinct()
    return behind.drop("bin").join(hits.withColumn("hit", F.lit(True)), [*pair, "ts"], "left").select(
        *pair, "ts", F.coalesce("hit", F.lit(False)).alias("came_true"))


def backtest(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How often an overtake followed, for each tenth of the smoothed chance (in percent).

    ``predictions`` has session_id, hero_id, rival_id, hero_ts and smoothed;
    ``outcomes`` comes from :func:`came_true`.
    """
    tenth = F.least(F.floor(F.col("smoothed") / 10) * 10, F.lit(90)).cast("int")
    return (predictions.join(outcomes.withColumnRenamed("ts", "hero_ts"), ["session_id", "hero_id", "rival_id", "hero_ts"])
            .groupBy(tenth.alias("chance_from"))
            .agg(F.count(F.lit(1)).alias("samples"), F.count_if("came_true").alias("came_true"),
                 F.avg(F.col("came_true").cast("double")).alias("share"), F.avg("smoothed").alias("mean_chance")))
