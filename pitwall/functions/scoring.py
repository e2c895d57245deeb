"""The fixed overtake heuristic as native column expressions.

An aligned pair row carries the hero's channels as ``h_<channel>`` and the
rival's as ``r_<channel>``.  :func:`overtake_metrics` adds the metric columns;
everything stays inside whole-stage code generation.

The heuristic, in SI units: predict both speeds two seconds ahead from the
longitudinal acceleration, measure the gap (lap distance, else GPS), derive
the closing speed and the time to close it, estimate how long until the hero
must brake for the rival's deceleration, check that both cars run straight,
and blend a sigmoid speed score, a time-window score and the space flag.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.geo import haversine_m


@dataclass(frozen=True)
class OvertakeParams:
    """Constants of the heuristic."""
    gravity: float = 9.81                  # m/s^2 per g
    horizon_s: float = 2.0                 # speed prediction horizon
    braking_g: float = -0.25               # longitudinal g that counts as braking
    brake_pressure_bar: float = 1.0        # brake pressure that counts as braking
    cornering_decel: float = 5.0           # m/s^2 assumed when the rival is not braking
    decel_min: float = 2.0                 # clamp of the rival's measured deceleration
    decel_max: float = 15.0
    min_closing_speed: float = 0.1         # m/s below which the gap never closes
    max_dist_gap_m: float = 2000.0         # lap-distance gaps beyond this use GPS
    fallback_gap_m: float = 100.0          # gap when neither distance nor GPS helps
    max_lateral_g: float = 0.3             # hero lateral g for "space available"
    max_hero_steer_deg: float = 20.0
    max_rival_steer_deg: float = 30.0
    sigmoid_clip: float = 20.0
    weight_speed: float = 0.5
    weight_gap: float = 0.35
    weight_space: float = 0.15
    decision_threshold: float = 0.65


DEFAULT_PARAMS = OvertakeParams()
INF = float("inf")


def reported(value: Column, ch: str) -> Column:
    """A channel's value, or what the heuristic takes for it if the car never reported it."""
    return F.coalesce(value, F.lit(-1.0 if ch == "dist" else 0.0))


def _v(prefix: str, ch: str) -> Column:
    return reported(F.col(f"{prefix}_{ch}"), ch)


def fixed(x: Column, decimals: int) -> Column:
    """``x`` as text with ``decimals`` places, exact halves rounded to even.

    Rounding happens on the number first (``rint``), so an exactly
    representable half such as 84.5 or 2.25 rounds the same way as
    C-style formatting rather than Java's half-up formatter.
    """
    scale = 10 ** decimals
    rounded = F.rint(x * float(scale))
    n = rounded.cast("long")
    digits = n.cast("string") if decimals == 0 else F.concat(
        F.floor(n / scale).cast("string"), F.lit("."), F.lpad((n % scale).cast("string"), decimals, "0"))
    # The general formatter takes several times as long.
    return F.when((x > 0) & (x < 1e12), digits).otherwise(F.format_string(f"%.{decimals}f", rounded / float(scale)))


def _clamp(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(lo)), F.lit(hi))


def overtake_metrics(p: OvertakeParams = DEFAULT_PARAMS) -> dict[str, Column]:
    """Metric columns, in dependency order, for use with ``withColumns`` step by step."""
    h_v = _v("h", "speed") / 3.6
    r_v = _v("r", "speed") / 3.6
    h_ax = _v("h", "accx") * p.gravity
    r_ax = _v("r", "accx") * p.gravity
    h_vf = F.greatest(F.lit(0.0), h_v + h_ax * p.horizon_s)
    r_vf = F.greatest(F.lit(0.0), r_v + r_ax * p.horizon_s)
    h_d, r_d = _v("h", "dist"), _v("r", "dist")
    h_lat, r_lat = _v("h", "lat"), _v("r", "lat")
    dist_gap = F.abs(h_d - r_d)
    gap = (F.when((h_d >= 0) & (r_d >= 0) & (dist_gap < p.max_dist_gap_m), dist_gap)
            .when((h_lat != 0) & (r_lat != 0),
                  haversine_m(h_lat, _v("h", "lon"), r_lat, _v("r", "lon")))
            .otherwise(F.lit(p.fallback_gap_m)))
    closing = h_vf - r_vf
    braking = ((_v("r", "brake_f") > p.brake_pressure_bar)
               | (_v("r", "brake_r") > p.brake_pressure_bar)
               | (_v("r", "accx") < p.braking_g))
    decel = F.when(F.col("is_braking"), _clamp(F.abs(r_ax), p.decel_min, p.decel_max)) \
             .otherwise(F.lit(p.cornering_decel))
    tbb = (h_v * h_v / (2 * F.col("decel"))) / F.greatest(h_v, F.lit(1.0))
    ttc = F.when(F.col("closing_speed") > p.min_closing_speed,
                 F.col("gap") / F.col("closing_speed")).otherwise(F.lit(INF))
    space = ((F.abs(_v("h", "accy")) < p.max_lateral_g)
             & (F.abs(_v("h", "steering")) < p.max_hero_steer_deg)
             & (F.abs(_v("r", "steering")) < p.max_rival_steer_deg))
    speed_score = 1.0 / (1.0 + F.exp(-_clamp(F.col("closing_speed"), -p.sigmoid_clip,
                                            p.sigmoid_clip)))
    gap_score = F.when(F.col("time_before_brake") > 0,
                       1.0 - _clamp(F.col("time_to_close") / F.col("time_before_brake"),
                                    0.0, 1.0)).otherwise(F.lit(0.0))
    probability = (p.weight_speed * F.col("speed_score") + p.weight_gap * F.col("gap_score")
                   + p.weight_space * F.col("space_ok").cast("double"))
    decision = ((F.col("probability") >= p.decision_threshold)
                & (F.col("time_to_close") < F.col("time_before_brake")) & F.col("space_ok"))
    return {
        "speed_delta": h_v - r_v,
        "gap": gap,
        "closing_speed": closing,
        "is_braking": braking,
        "decel": decel,
        "time_before_brake": tbb,
        "time_to_close": ttc,
        "space_ok": space,
        "speed_score": speed_score,
        "gap_score": gap_score,
        "probability": probability,
        "decision": decision,
    }


METRIC_COLUMNS = ["gap", "closing_speed", "time_to_close", "time_before_brake", "space_ok",
                  "speed_score", "gap_score", "probability", "decision"]


def _texts(*given: Column) -> Column:
    """The texts that are not NULL, as an array."""
    return F.concat(*[F.when(text.isNotNull(), F.array(text)).otherwise(F.array().cast("array<string>")) for text in given])


def feedback(p: OvertakeParams = DEFAULT_PARAMS) -> Column:
    """Coaching messages (0-3, in order); needs the metric columns."""
    d = F.col("speed_delta")
    kmh = fixed(F.abs(d) * 3.6, 0)
    speed_msg = (F.when(d > 2, F.concat(F.lit("You are "), kmh, F.lit(" km/h FASTER")))
                  .when(d < -2, F.concat(F.lit("Rival is "), kmh, F.lit(" km/h FASTER"))))
    brake_msg = F.when(F.col("is_braking") & (_v("h", "brake_f") < 5.0),
                       F.lit("Rival is BRAKING earlier"))
    throttle_msg = F.when(_v("r", "throttle") > _v("h", "throttle") + 20,
                          F.lit("Rival is on THROTTLE earlier"))
    return _texts(speed_msg, brake_msg, throttle_msg)


def reasons() -> Column:
    """Ordered reason labels for a scored pair; needs the metric columns."""
    cs = F.col("closing_speed")
    named = F.when(cs > 0.5, F.lit("High Closing Speed (")).otherwise(F.lit("Closing ("))
    closing = F.when(cs > 0, F.concat(named, fixed(cs, 1), F.lit(" m/s)"))).otherwise(F.lit("Not Closing"))
    space = F.when(F.col("space_ok"), F.lit("Space Available")).otherwise(
        F.lit("No Space / Cornering"))
    window = F.when(F.col("time_to_close") < F.col("time_before_brake"),
                    F.lit("Time Window Open")).otherwise(F.lit("Braking Zone Too Close"))
    return F.concat(_texts(F.when(F.col("decision"), F.lit("Overtake Feasible"))), F.array(closing, space, window))


MISSING_DATA = "Missing Data"


def probability_band(smoothed: Column) -> Column:
    """Gauge colour of the smoothed percentage."""
    return (F.when(smoothed > 60, F.lit("green")).when(smoothed > 30, F.lit("yellow"))
             .otherwise(F.lit("red")))


def readout_texts() -> dict[str, Column]:
    """Display strings for chance, gap, closing speed and time to close."""
    ttc = F.col("time_to_close")
    return {
        "chance_text": F.concat(fixed(F.col("smoothed"), 0), F.lit("%")),
        "gap_text": F.concat(fixed(F.col("gap"), 1), F.lit(" m")),
        "closing_text": F.concat(fixed(F.col("closing_speed"), 1), F.lit(" m/s")),
        "ttc_text": F.when(ttc == F.lit(INF), F.lit("∞")).otherwise(
            F.concat(fixed(ttc, 1), F.lit("s"))),
    }
