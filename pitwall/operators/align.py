"""Alignment of cars by distance along the lap, and scoring of aligned pairs.

Live battles are aligned by :mod:`pitwall.operators.live`.  The others are
:mod:`pitwall.operators.nearest` joins with a partition key chosen to keep
each task's work bounded:

* all laps     -- key (session, rival, distance bin): each bin gets the
  rival's candidates in it plus its nearest ones below and above;
* ghost        -- key (session, car, distance bin), as for all laps, with
  the session's ghost lap as the candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.scoring import (DEFAULT_PARAMS, METRIC_COLUMNS, MISSING_DATA, OvertakeParams,
                                       feedback, overtake_metrics, reasons)
from pitwall.operators.channels import CHANNELS
from pitwall.operators.live import PAYLOAD
from pitwall.operators.nearest import match_nearest_binned


def hero_samples(prepared: DataFrame, id_col: str = "hero_id", ts_col: str = "hero_ts",
                 channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Prepared rows as probes: key columns, ``d`` and the hero's ``channels`` as ``h_*``."""
    return prepared.select(
        "session_id", F.col("vehicle_id").alias(id_col), F.col("ts").alias(ts_col), "lap",
        F.col("dist").alias("d"), *[F.col(c).alias(f"h_{c}") for c in channels])


def unpack_match(df: DataFrame, match: str = "match", channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Turn the matched candidate struct into ``rival_ts``, ``rival_lap`` and ``r_*``."""
    m = F.col(match)
    cols = [m["ts"].alias("rival_ts"), m["lap"].alias("rival_lap"),
            m["dist"].alias("rival_dist")]
    cols += [(m["dist"] if c == "dist" else m[c]).alias(f"r_{c}") for c in channels]
    return df.select("*", *cols).drop(match)


# Width in metres of the distance bins that split the all-laps search.
ALL_LAPS_BIN_M = 50.0


def align_all_laps(prepared: DataFrame, pairs: DataFrame, bin_m: float = ALL_LAPS_BIN_M,
                   channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Each hero sample against each rival's nearest sample over all its laps.

    Split by distance bin (see :func:`match_nearest_binned`): a partition
    holds one rival's candidates in one bin and its nearest ones just outside,
    once for all heroes there, never a whole car-session.  Rows carry both cars'
    ``channels``; the fewer, the less is shuffled.
    """
    rivals = prepared.withColumnRenamed("vehicle_id", "rival_id")
    probes = hero_samples(prepared, channels=channels).join(pairs, ["session_id", "hero_id"])
    payload = [c for c in PAYLOAD if c == "lap" or c in channels]
    matched = match_nearest_binned(probes, rivals, ["session_id", "rival_id"], [], bin_m, payload)
    return unpack_match(matched, channels=channels)


def ghost_rows(prepared: DataFrame, fastest: DataFrame) -> DataFrame:
    """Prepared rows of each session's fastest lap, tagged with the ghost ids."""
    ghosts = fastest.select("session_id", F.col("vehicle_id").alias("ghost_vehicle_id"),
                            F.col("lap").alias("ghost_lap"))
    return prepared.join(
        ghosts, (prepared.session_id == ghosts.session_id)
        & (prepared.vehicle_id == ghosts.ghost_vehicle_id) & (prepared.lap == ghosts.ghost_lap)
    ).drop(ghosts.session_id)


def align_ghost(prepared: DataFrame, fastest: DataFrame, bin_m: float = ALL_LAPS_BIN_M) -> DataFrame:
    """Every car sample against the nearest sample of its session's fastest lap."""
    ghosts = fastest.select("session_id", F.col("vehicle_id").alias("ghost_vehicle_id"),
                            F.col("lap").alias("ghost_lap"))
    return align_to_laps(prepared, ghosts, ghost_rows(prepared, fastest), bin_m)


def align_to_laps(samples: DataFrame, ghosts: DataFrame, rows: DataFrame, bin_m: float = ALL_LAPS_BIN_M) -> DataFrame:
    """Every sample against the nearest of ``rows``, the samples of its session's lap in ``ghosts``.

    Split by car and distance bin: each partition holds one car's samples in
    one bin and the ghost lap's samples there plus its nearest ones just
    outside.
    """
    probes = hero_samples(samples, "vehicle_id", "ts").join(ghosts, "session_id")
    matched = match_nearest_binned(probes, rows.drop("vehicle_id", "ghost_vehicle_id", "ghost_lap"), ["session_id"],
                                   ["vehicle_id"], bin_m, PAYLOAD)
    return unpack_match(matched)


# Channel columns the explanations still need after scoring.
EXPLAIN_INPUTS = ["h_brake_f", "h_throttle", "r_throttle"]


def score_metrics(aligned: DataFrame, params: OvertakeParams = DEFAULT_PARAMS,
                  matched: str = "matched") -> DataFrame:
    """Add the heuristic's metrics and ``pct`` to aligned pair rows.

    Metrics are computed for every row (absent channels take their
    defaults) and blanked in one final step where ``matched`` is false, so
    the optimizer can share common sub-expressions.  Unmatched rows keep
    NULL metrics, decision false and pct 0: an unmatched rival is never
    scored as a parked car.  The per-channel columns are dropped except
    those the explanations need.
    """
    ok = F.col(matched)
    df = aligned
    for name, expr in overtake_metrics(params).items():
        df = df.withColumn(name, expr)
    blank = {c: F.when(ok, F.col(c)) for c in METRIC_COLUMNS if c != "decision"}
    blank["decision"] = ok & F.col("decision")
    blank["pct"] = F.when(ok, F.col("probability") * 100.0).otherwise(F.lit(0.0))
    channel_cols = [c for c in df.columns
                    if (c.startswith("h_") or c.startswith("r_")) and c not in EXPLAIN_INPUTS]
    return df.withColumns(blank).drop(*channel_cols, "decel")


def explain_scores(scored: DataFrame, params: OvertakeParams = DEFAULT_PARAMS,
                   matched: str = "matched") -> DataFrame:
    """Add ``reasons`` and ``feedback``: ['Missing Data'] and no feedback when unmatched."""
    ok = F.col(matched)
    return (scored.withColumn("reasons", F.when(ok, reasons())
                              .otherwise(F.array(F.lit(MISSING_DATA))))
                  .withColumn("feedback", F.when(ok, feedback(params))
                              .otherwise(F.array().cast("array<string>")))
                  .drop(*EXPLAIN_INPUTS, "speed_delta", "is_braking"))


def score_aligned(aligned: DataFrame, params: OvertakeParams = DEFAULT_PARAMS,
                  matched: str = "matched") -> DataFrame:
    """Metrics, ``pct``, ``reasons`` and ``feedback`` for aligned pair rows."""
    return explain_scores(score_metrics(aligned, params, matched), params, matched)
