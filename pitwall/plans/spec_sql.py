"""Specification SQL (DuckDB dialect) stating what the jobs compute.

Each constant is a standalone query over the stored tables registered as
views under their table names.  The test suite runs them in DuckDB on small
tables and compares with the Spark jobs; they are a specification, not an
execution path.  Shared steps are written once as CTE bodies and composed.
"""

_CHANNEL_LIST = ("'Speed', 'speed', 'accx_can', 'accy_can', 'aps', 'pbrake_f', 'pbrake_r', "
                 "'Steering_Angle', 'Laptrigger_lapdist_dls', 'VBOX_Long_Minutes', "
                 "'VBOX_Lat_Min', 'VBOX_Long_Min'")

# Raw readings with trimmed text, parsed instant, numeric value and reason.
CLASSIFIED_READINGS = r"""
  SELECT r.*,
         CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
                THEN try_strptime(t, '%Y-%m-%dT%H:%M:%S.%gZ')
              WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
                THEN try_strptime(t, '%Y-%m-%d %H:%M:%S.%g') END AS ts,
         CASE WHEN regexp_full_match(vt, '[+-]?\d+(\.\d*)?([eE][+-]?\d+)?')
               AND isfinite(TRY_CAST(vt AS DOUBLE)) THEN TRY_CAST(vt AS DOUBLE) END AS value
  FROM (SELECT *, regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS t,
               regexp_replace(telemetry_value, '^\s+|\s+$', '', 'g') AS vt
        FROM telemetry_readings) r
"""

VALID_READINGS_CTE = f"""
  classified AS ({CLASSIFIED_READINGS}),
  valid AS (
    SELECT ingest_seq, session_id, vehicle_id, ts, telemetry_name, value, received_at
    FROM classified WHERE vehicle_id IS NOT NULL AND ts IS NOT NULL)
"""

SELECTED_CTE = VALID_READINGS_CTE + f""",
  selected AS (
    SELECT ingest_seq, session_id, vehicle_id, ts,
           CASE WHEN telemetry_name = 'VBOX_Long_Minutes' THEN 'VBOX_Long_Min'
                ELSE telemetry_name END AS channel, value
    FROM valid WHERE telemetry_name IN ({_CHANNEL_LIST}))
"""


def _first(name: str, col: str) -> str:
    return (f"arg_min(value, ingest_seq) FILTER (WHERE channel = '{name}' "
            f"AND value IS NOT NULL) AS {col}")


PIVOTED_CTE = SELECTED_CTE + f""",
  piv AS (
    SELECT session_id, vehicle_id, ts,
           {_first('Speed', 'speed_upper')}, {_first('speed', 'speed_lower')},
           {_first('accx_can', 'accx')}, {_first('accy_can', 'accy')},
           {_first('aps', 'throttle')}, {_first('pbrake_f', 'brake_f')},
           {_first('pbrake_r', 'brake_r')}, {_first('Steering_Angle', 'steering')},
           {_first('Laptrigger_lapdist_dls', 'dist')}, {_first('VBOX_Lat_Min', 'lat')},
           {_first('VBOX_Long_Min', 'lon')}
    FROM selected GROUP BY session_id, vehicle_id, ts),
  speed_src AS (SELECT session_id, count(speed_upper) > 0 AS use_upper FROM piv GROUP BY 1),
  pivoted AS (
    SELECT * FROM (
      SELECT p.session_id, p.vehicle_id, p.ts,
             CASE WHEN s.use_upper THEN speed_upper ELSE speed_lower END AS speed,
             accx, accy, throttle, brake_f, brake_r, steering, dist, lat, lon
      FROM piv p JOIN speed_src s USING (session_id)) x
    WHERE coalesce(speed, accx, accy, throttle, brake_f, brake_r, steering, dist, lat, lon)
          IS NOT NULL)
"""

_CH = ["speed", "accx", "accy", "throttle", "brake_f", "brake_r", "steering", "dist", "lat", "lon"]
_FILL = ",\n           ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER run, first_value({c} IGNORE NULLS) OVER whole) AS {c}"
    for c in _CH)

FILLED_CTE = PIVOTED_CTE + f""",
  filled AS (
    SELECT session_id, vehicle_id, ts,
           {_FILL}
    FROM pivoted
    WINDOW run AS (PARTITION BY session_id, vehicle_id ORDER BY ts
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           whole AS (PARTITION BY session_id, vehicle_id ORDER BY ts
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
  deltas AS (
    SELECT *, dist - lag(dist) OVER (PARTITION BY session_id, vehicle_id ORDER BY ts) AS dist_delta
    FROM filled)
"""

PREPARED_CTE = FILLED_CTE + """,
  prepared AS (
    SELECT session_id, vehicle_id, ts,
           CAST(1 + sum(CASE WHEN dist_delta < -1000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY session_id, vehicle_id ORDER BY ts
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS lap,
           speed, accx, accy, throttle, brake_f, brake_r, steering, dist, lat, lon
    FROM deltas)
"""

READ_TELEMETRY_READINGS = f"WITH {VALID_READINGS_CTE} SELECT * FROM valid"

QUARANTINE_BAD_READINGS = f"""
WITH classified AS ({CLASSIFIED_READINGS})
SELECT ingest_seq, session_id, vehicle_id, timestamp, telemetry_name, telemetry_value,
       CASE WHEN vehicle_id IS NULL THEN 'missing_vehicle'
            WHEN timestamp IS NULL OR t = '' THEN 'missing_timestamp'
            ELSE 'bad_timestamp' END AS reason
FROM classified WHERE vehicle_id IS NULL OR ts IS NULL
"""

SELECT_CHANNELS = f"WITH {SELECTED_CTE} SELECT * FROM selected"

NORMALIZE_SPEED_ALIAS = f"""
WITH {VALID_READINGS_CTE}
SELECT session_id, has_upper, has_lower,
       CASE WHEN has_upper > 0 THEN 'Speed' WHEN has_lower > 0 THEN 'speed' END AS speed_source
FROM (SELECT session_id,
             count(*) FILTER (WHERE telemetry_name = 'Speed' AND value IS NOT NULL) AS has_upper,
             count(*) FILTER (WHERE telemetry_name = 'speed' AND value IS NOT NULL) AS has_lower
      FROM valid GROUP BY session_id)
"""

PIVOT_CHANNELS = f"WITH {PIVOTED_CTE} SELECT * FROM pivoted"

FORWARD_FILL_CHANNELS = f"""WITH {FILLED_CTE}
SELECT session_id, vehicle_id, ts, {', '.join(_CH)} FROM filled"""

DISTANCE_DELTA = f"""WITH {FILLED_CTE}
SELECT session_id, vehicle_id, ts, dist, dist_delta, coalesce(dist_delta < -1000, false) AS is_reset
FROM deltas"""

PREPARE_TELEMETRY = f"WITH {PREPARED_CTE} SELECT * FROM prepared"

NUMBER_LAPS = f"WITH {PREPARED_CTE} SELECT session_id, vehicle_id, ts, lap FROM prepared"

LAPS_CTE = PREPARED_CTE + """,
  laps AS (
    SELECT session_id, vehicle_id, lap,
           (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s, count(*) AS samples
    FROM prepared GROUP BY ALL),
  valid_laps AS (
    SELECT session_id, vehicle_id, lap, duration_s FROM laps
    WHERE duration_s > 60 AND duration_s < 300),
  fastest AS (
    SELECT session_id, vehicle_id, lap, duration_s FROM (
      SELECT *, row_number() OVER (PARTITION BY session_id
                                   ORDER BY duration_s, vehicle_id, lap) AS rn
      FROM valid_laps) WHERE rn = 1)
"""

LAP_TIMES = f"""WITH {LAPS_CTE}
SELECT *, duration_s > 60 AND duration_s < 300 AS valid FROM laps"""

VALID_LAPS = f"WITH {LAPS_CTE} SELECT * FROM valid_laps"

FASTEST_LAP_PER_SESSION = f"WITH {LAPS_CTE} SELECT * FROM fastest"

SESSION_LEADERBOARD = f"""WITH {LAPS_CTE},
  per_car AS (
    SELECT session_id, vehicle_id, arg_min(lap, (duration_s, lap)) AS best_lap,
           min(duration_s) AS best_s, count(*) AS valid_laps
    FROM valid_laps GROUP BY ALL)
SELECT p.session_id, p.vehicle_id, c.car_number,
       CAST(row_number() OVER (PARTITION BY p.session_id ORDER BY best_s, p.vehicle_id) AS INTEGER)
         AS position,
       best_lap, best_s, best_s - min(best_s) OVER (PARTITION BY p.session_id) AS gap_s, valid_laps
FROM per_car p LEFT JOIN cars c USING (vehicle_id)"""

CIRCUIT_LAP_RECORDS = f"""WITH {LAPS_CTE},
  at_circuit AS (SELECT v.*, s.circuit_id FROM valid_laps v JOIN race_sessions s USING (session_id)),
  ranked AS (
    SELECT *, row_number() OVER (PARTITION BY circuit_id
                                 ORDER BY duration_s, session_id, vehicle_id, lap) AS rn,
           count(DISTINCT session_id) OVER (PARTITION BY circuit_id) AS sessions
    FROM at_circuit)
SELECT r.circuit_id, c.circuit_name, r.session_id, r.vehicle_id, r.lap, r.duration_s, r.sessions
FROM ranked r LEFT JOIN circuits c USING (circuit_id) WHERE rn = 1"""

SESSION_VEHICLES = f"""WITH {PREPARED_CTE}
SELECT session_id, vehicle_id, count(*) AS samples, min(ts) AS first_ts, max(ts) AS last_ts,
       max(lap) AS laps,
       vehicle_id IN (SELECT vehicle_id FROM cars) AS known
FROM prepared GROUP BY ALL"""

PAIRS_CTE = LAPS_CTE + """,
  cars_in AS (SELECT DISTINCT session_id, vehicle_id FROM prepared),
  pairs AS (
    SELECT a.session_id, a.vehicle_id AS hero_id, b.vehicle_id AS rival_id
    FROM cars_in a JOIN cars_in b ON a.session_id = b.session_id AND a.vehicle_id <> b.vehicle_id)
"""

VEHICLE_PAIRS = f"WITH {PAIRS_CTE} SELECT * FROM pairs"

# Brute force: every probe against every candidate of its key.
NEAREST_ALL_LAPS_CTE = PAIRS_CTE + """,
  nearest_all AS (
    SELECT h.session_id, h.vehicle_id AS hero_id, h.ts AS hero_ts, p.rival_id,
           arg_min(r.ts, (abs(r.dist - h.dist), r.ts)) AS rival_ts,
           arg_min(r.lap, (abs(r.dist - h.dist), r.ts)) AS rival_lap,
           arg_min(r.dist, (abs(r.dist - h.dist), r.ts)) AS rival_dist
    FROM prepared h JOIN pairs p ON p.session_id = h.session_id AND p.hero_id = h.vehicle_id
    LEFT JOIN prepared r ON r.session_id = h.session_id AND r.vehicle_id = p.rival_id
                        AND r.dist IS NOT NULL AND h.dist IS NOT NULL
    GROUP BY ALL)
"""

NEAREST_BY_DISTANCE = f"WITH {NEAREST_ALL_LAPS_CTE} SELECT * FROM nearest_all"

_H = ", ".join(f"h.{c} AS h_{c}" for c in _CH)
_R = ", ".join(f"r.{c} AS r_{c}" for c in _CH)

LIVE_ALIGNED_CTE = PAIRS_CTE + f""",
  live_match AS (
    SELECT h.session_id, h.vehicle_id AS hero_id, h.ts AS hero_ts, h.lap, p.rival_id,
           arg_min(r.ts, (abs(r.dist - h.dist), r.ts)) AS rival_ts
    FROM prepared h JOIN pairs p ON p.session_id = h.session_id AND p.hero_id = h.vehicle_id
    LEFT JOIN prepared r ON r.session_id = h.session_id AND r.vehicle_id = p.rival_id
                        AND r.lap = h.lap AND r.dist IS NOT NULL AND h.dist IS NOT NULL
    GROUP BY ALL),
  live_aligned AS (
    SELECT m.*, r.dist AS rival_dist, {_H}, {_R}, m.rival_ts IS NOT NULL AS matched
    FROM live_match m
    JOIN prepared h ON h.session_id = m.session_id AND h.vehicle_id = m.hero_id AND h.ts = m.hero_ts
    LEFT JOIN prepared r ON r.session_id = m.session_id AND r.vehicle_id = m.rival_id
                        AND r.ts = m.rival_ts)
"""

ALIGN_LIVE_BATTLE = f"""WITH {LIVE_ALIGNED_CTE}
SELECT session_id, hero_id, hero_ts, lap, rival_id, rival_ts, rival_dist FROM live_aligned"""

ALIGN_GHOST = f"""WITH {LAPS_CTE},
  probe AS (SELECT p.*, f.vehicle_id AS ghost_vehicle_id, f.lap AS ghost_lap
            FROM prepared p JOIN fastest f USING (session_id)),
  m AS (
    SELECT p.session_id, p.vehicle_id, p.ts, p.lap, p.ghost_vehicle_id, p.ghost_lap,
           arg_min(g.ts, (abs(g.dist - p.dist), g.ts)) AS ghost_ts,
           arg_min(g.dist, (abs(g.dist - p.dist), g.ts)) AS ghost_dist
    FROM probe p LEFT JOIN prepared g
      ON g.session_id = p.session_id AND g.vehicle_id = p.ghost_vehicle_id AND g.lap = p.ghost_lap
     AND g.dist IS NOT NULL AND p.dist IS NOT NULL
    GROUP BY ALL)
SELECT * FROM m"""


def _metrics_sql(src: str) -> str:
    """Heuristic metrics over a relation with h_* / r_* columns and ``matched``."""
    return f"""
  s0 AS (
    SELECT *, coalesce(h_speed, 0) / 3.6 AS hv, coalesce(r_speed, 0) / 3.6 AS rv,
           coalesce(h_accx, 0) * 9.81 AS hax, coalesce(r_accx, 0) * 9.81 AS rax,
           coalesce(h_dist, -1) AS hd, coalesce(r_dist, -1) AS rd,
           coalesce(h_lat, 0) AS hlat, coalesce(r_lat, 0) AS rlat,
           coalesce(h_lon, 0) AS hlon, coalesce(r_lon, 0) AS rlon
    FROM {src}),
  s1 AS (
    SELECT *, greatest(0.0, hv + hax * 2.0) - greatest(0.0, rv + rax * 2.0) AS closing_speed,
           CASE WHEN hd >= 0 AND rd >= 0 AND abs(hd - rd) < 2000 THEN abs(hd - rd)
                WHEN hlat <> 0 AND rlat <> 0 THEN 6371000.0 * (2 * atan2(
                   sqrt(least(1.0, sin(radians(rlat - hlat) / 2.0) ^ 2 + cos(radians(hlat)) * cos(radians(rlat)) * sin(radians(rlon - hlon) / 2.0) ^ 2)),
                   sqrt(1 - least(1.0, sin(radians(rlat - hlat) / 2.0) ^ 2 + cos(radians(hlat)) * cos(radians(rlat)) * sin(radians(rlon - hlon) / 2.0) ^ 2))))
                ELSE 100.0 END AS gap,
           coalesce(r_brake_f, 0) > 1 OR coalesce(r_brake_r, 0) > 1 OR coalesce(r_accx, 0) < -0.25
             AS is_braking,
           abs(coalesce(h_accy, 0)) < 0.3 AND abs(coalesce(h_steering, 0)) < 20
             AND abs(coalesce(r_steering, 0)) < 30 AS space_ok
    FROM s0),
  s2 AS (
    SELECT *, CASE WHEN closing_speed > 0.1 THEN gap / closing_speed ELSE 'inf'::DOUBLE END
                AS time_to_close,
           (hv * hv / (2 * CASE WHEN is_braking THEN least(greatest(abs(rax), 2.0), 15.0) ELSE 5.0 END))
             / greatest(hv, 1.0) AS time_before_brake,
           1.0 / (1.0 + exp(-least(greatest(closing_speed, -20.0), 20.0))) AS speed_score
    FROM s1),
  s3 AS (
    SELECT *, CASE WHEN time_before_brake > 0
                   THEN 1.0 - least(greatest(time_to_close / time_before_brake, 0.0), 1.0)
                   ELSE 0.0 END AS gap_score
    FROM s2),
  s4 AS (
    SELECT *, 0.5 * speed_score + 0.35 * gap_score + 0.15 * CAST(space_ok AS DOUBLE) AS probability
    FROM s3),
  scored AS (
    SELECT *, probability >= 0.65 AND time_to_close < time_before_brake AND space_ok AS decision,
           list_filter([
             CASE WHEN hv - rv > 2 THEN 'You are ' || printf('%.0f', abs(hv - rv) * 3.6) || ' km/h FASTER'
                  WHEN hv - rv < -2 THEN 'Rival is ' || printf('%.0f', abs(hv - rv) * 3.6) || ' km/h FASTER' END,
             CASE WHEN is_braking AND coalesce(h_brake_f, 0) < 5 THEN 'Rival is BRAKING earlier' END,
             CASE WHEN coalesce(r_throttle, 0) > coalesce(h_throttle, 0) + 20
                  THEN 'Rival is on THROTTLE earlier' END], lambda x: x IS NOT NULL) AS fb
    FROM s4),
  explained AS (
    SELECT *,
      CASE WHEN matched THEN 100 * probability ELSE 0.0 END AS pct,
      CASE WHEN NOT matched THEN ['Missing Data'] ELSE list_filter([
        CASE WHEN decision THEN 'Overtake Feasible' END,
        CASE WHEN closing_speed > 0.5 THEN 'High Closing Speed (' || printf('%.1f', closing_speed) || ' m/s)'
             WHEN closing_speed > 0 THEN 'Closing (' || printf('%.1f', closing_speed) || ' m/s)'
             ELSE 'Not Closing' END,
        CASE WHEN space_ok THEN 'Space Available' ELSE 'No Space / Cornering' END,
        CASE WHEN time_to_close < time_before_brake THEN 'Time Window Open'
             ELSE 'Braking Zone Too Close' END], lambda x: x IS NOT NULL) END AS reasons,
      CASE WHEN matched THEN fb ELSE []::VARCHAR[] END AS feedback
    FROM scored)
"""


def _smoothed_sql(src: str, key: str, order: str) -> str:
    """Exact sequential smoothing by a recursive query (alpha 0.15)."""
    nkey = "n." + key.replace(", ", ", n.")
    return f"""
  numbered AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS _sk
               FROM {src}),
  rec AS (
    SELECT {key}, _sk, 0.15 * pct AS smoothed FROM numbered WHERE _sk = 1
    UNION ALL
    SELECT {nkey}, n._sk, 0.15 * n.pct + 0.85 * rec.smoothed
    FROM rec JOIN numbered n USING ({key}) WHERE n._sk = rec._sk + 1),
  smoothed AS (SELECT n.*, rec.smoothed FROM numbered n JOIN rec USING ({key}, _sk))
"""


LIVE_SCORED_CTE = LIVE_ALIGNED_CTE + "," + _metrics_sql("live_aligned")

OVERTAKE_METRICS = f"""WITH {LIVE_SCORED_CTE}
SELECT session_id, hero_id, hero_ts, rival_id, gap, closing_speed, time_to_close,
       time_before_brake, space_ok, speed_score, gap_score, probability, decision
FROM explained WHERE matched"""

OVERTAKE_FEEDBACK = f"""WITH {LIVE_SCORED_CTE}
SELECT session_id, hero_id, hero_ts, rival_id, feedback FROM explained WHERE matched"""

OVERTAKE_REASONS = f"""WITH {LIVE_SCORED_CTE}
SELECT session_id, hero_id, hero_ts, rival_id, pct, reasons FROM explained"""

LIVE_SMOOTHED_CTE = LIVE_SCORED_CTE + "," + _smoothed_sql(
    "explained", "session_id, hero_id, rival_id", "hero_ts")

SMOOTH_PROBABILITY = f"""WITH RECURSIVE {LIVE_SMOOTHED_CTE}
SELECT session_id, hero_id, hero_ts, rival_id, pct, smoothed FROM smoothed"""

_BAND = "CASE WHEN smoothed > 60 THEN 'green' WHEN smoothed > 30 THEN 'yellow' ELSE 'red' END"

PROBABILITY_BAND = f"""WITH RECURSIVE {LIVE_SMOOTHED_CTE}
SELECT session_id, hero_id, hero_ts, rival_id, smoothed, {_BAND} AS band FROM smoothed"""

LIVE_BATTLE_REPORT = f"""WITH RECURSIVE {LIVE_SMOOTHED_CTE}
SELECT session_id, hero_id, hero_ts, rival_id, lap, rival_ts,
       CASE WHEN matched THEN gap END AS gap,
       CASE WHEN matched THEN closing_speed END AS closing_speed,
       CASE WHEN matched THEN time_to_close END AS time_to_close,
       CASE WHEN matched THEN time_before_brake END AS time_before_brake,
       CASE WHEN matched THEN space_ok END AS space_ok,
       CASE WHEN matched THEN probability END AS probability,
       matched AND decision AS decision, pct, smoothed, {_BAND} AS band, reasons, feedback
FROM smoothed"""

OVERTAKE_OPPORTUNITY_SUMMARY = f"""WITH RECURSIVE {LIVE_SMOOTHED_CTE}
SELECT session_id, hero_id, rival_id, count(*) AS samples, count(rival_ts) AS matched_samples,
       count(*) FILTER (WHERE matched AND decision) AS feasible_samples,
       max(pct) AS max_pct, max(smoothed) AS max_smoothed,
       min(hero_ts) FILTER (WHERE matched AND decision) AS first_feasible_ts
FROM smoothed GROUP BY ALL"""

_SECTOR = ("CASE WHEN 0.0 * {l} <= {d} AND {d} < 1.0 * {l} THEN 1 "
           "WHEN 1.0 * {l} <= {d} AND {d} < 2.0 * {l} THEN 2 "
           "WHEN 2.0 * {l} <= {d} AND {d} < 3.0 * {l} THEN 3 END")
_DUR = "(epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6"

SECTORS_CTE = LAPS_CTE + f""",
  lap_len AS (SELECT session_id, vehicle_id, lap, max(dist) / 3.0 AS len FROM prepared
              GROUP BY ALL HAVING max(dist) IS NOT NULL),
  own_sectors AS (
    SELECT session_id, vehicle_id, lap, CAST(sector AS INTEGER) AS sector, {_DUR} AS time_s,
           count(*) AS samples
    FROM (SELECT p.*, {_SECTOR.format(l='l.len', d='p.dist')} AS sector
          FROM prepared p JOIN lap_len l USING (session_id, vehicle_id, lap))
    WHERE sector IS NOT NULL GROUP BY ALL),
  rival_sectors AS (
    SELECT session_id, hero_id, rival_id, lap, sector, {_DUR} AS rival_s
    FROM (SELECT p.session_id, l.vehicle_id AS hero_id, p.vehicle_id AS rival_id, p.lap, p.ts,
                 {_SECTOR.format(l='l.len', d='p.dist')} AS sector
          FROM prepared p JOIN lap_len l ON p.session_id = l.session_id AND p.lap = l.lap
                                        AND p.vehicle_id <> l.vehicle_id)
    WHERE sector IS NOT NULL GROUP BY ALL),
  live_sectors AS (
    SELECT h.session_id, h.vehicle_id AS hero_id, r.rival_id, h.lap, h.sector, h.time_s AS hero_s,
           r.rival_s, h.time_s - r.rival_s AS delta_s
    FROM own_sectors h JOIN rival_sectors r
      ON r.session_id = h.session_id AND r.hero_id = h.vehicle_id AND r.lap = h.lap
     AND r.sector = h.sector)
"""

SECTOR_TIMES = f"WITH {SECTORS_CTE} SELECT * FROM own_sectors"

COMPARE_SECTORS_LIVE = f"WITH {SECTORS_CTE} SELECT * FROM live_sectors"

_WINNER = ("CASE WHEN delta_s < 0 THEN 'HERO' ELSE 'RIVAL' END AS winner, "
           "printf('%+.3f', delta_s) || 's' AS delta_label")

SECTOR_WINNER_LABELS = f"""WITH {SECTORS_CTE}
SELECT session_id, hero_id, rival_id, lap, sector, {_WINNER} FROM live_sectors"""

GHOST_SECTOR_REPORT = f"""WITH {SECTORS_CTE},
  ghost_t AS (
    SELECT session_id, vehicle_id, lap, ghost_vehicle_id, ghost_lap, sector, {_DUR} AS ghost_s
    FROM (SELECT l.session_id, l.vehicle_id, l.lap, f.vehicle_id AS ghost_vehicle_id,
                 f.lap AS ghost_lap, g.ts, {_SECTOR.format(l='l.len', d='g.dist')} AS sector
          FROM lap_len l JOIN fastest f USING (session_id)
          JOIN prepared g ON g.session_id = f.session_id AND g.vehicle_id = f.vehicle_id
                         AND g.lap = f.lap)
    WHERE sector IS NOT NULL GROUP BY ALL)
SELECT h.session_id, h.vehicle_id, h.lap, g.ghost_vehicle_id, g.ghost_lap, h.sector,
       h.time_s AS hero_s, g.ghost_s, h.time_s - g.ghost_s AS delta_s,
       CASE WHEN h.time_s - g.ghost_s < 0 THEN 'HERO' ELSE 'RIVAL' END AS winner,
       printf('%+.3f', h.time_s - g.ghost_s) || 's' AS delta_label
FROM own_sectors h JOIN ghost_t g USING (session_id, vehicle_id, lap, sector)"""

COMPARISON_TRACE = f"""WITH {SECTORS_CTE},
  k AS (SELECT DISTINCT session_id, hero_id, rival_id, lap FROM live_sectors)
SELECT k.session_id, k.hero_id, k.rival_id, k.lap, 'Hero' AS car, p.ts, p.dist, p.speed,
       p.throttle, p.brake_f, p.accx, p.accy
FROM k JOIN prepared p ON p.session_id = k.session_id AND p.vehicle_id = k.hero_id AND p.lap = k.lap
UNION ALL
SELECT k.session_id, k.hero_id, k.rival_id, k.lap, 'Rival' AS car, p.ts, p.dist, p.speed,
       p.throttle, p.brake_f, p.accx, p.accy
FROM k JOIN prepared p ON p.session_id = k.session_id AND p.vehicle_id = k.rival_id AND p.lap = k.lap"""

LAP_TRACE_BY_DISTANCE = f"""WITH {PREPARED_CTE}
SELECT session_id, vehicle_id, lap,
       CAST(row_number() OVER (PARTITION BY session_id, vehicle_id, lap ORDER BY dist, ts) AS INTEGER)
         AS seq, dist, ts, speed, throttle, brake_f
FROM prepared WHERE dist IS NOT NULL"""

TRACK_OUTLINE = f"""WITH {PREPARED_CTE}
SELECT DISTINCT session_id, lon, lat FROM (
  SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY vehicle_id, ts) - 1 AS pos
  FROM prepared) WHERE pos % 50 = 0"""

REQUESTS_CTE = LAPS_CTE + """,
  req AS (SELECT DISTINCT * FROM battle_requests),
  num AS (SELECT *, row_number() OVER (PARTITION BY session_id, vehicle_id ORDER BY ts) - 1 AS k,
                 count(*) OVER (PARTITION BY session_id, vehicle_id) AS n
          FROM prepared),
  counts AS (SELECT DISTINCT session_id, vehicle_id, n FROM num),
  st AS (
    SELECT r.*, CAST(least(r.sim_step, c.n - 1) AS INTEGER) AS position
    FROM req r LEFT JOIN counts c ON c.session_id = r.session_id AND c.vehicle_id = r.hero_id),
  st2 AS (
    SELECT st.*, num.ts AS hero_ts, num.lap AS hero_lap, num.dist AS hero_dist
    FROM st LEFT JOIN num ON num.session_id = st.session_id AND num.vehicle_id = st.hero_id
                         AND num.k = st.position),
  res AS (
    SELECT st2.*, f.vehicle_id AS gcar, f.lap AS glap,
           CASE WHEN mode = 'Ghost (Session Best)' AND f.vehicle_id IS NOT NULL THEN f.vehicle_id
                ELSE rival_id END AS rival_id_used,
           CAST(CASE WHEN mode = 'Ghost (Session Best)' AND f.vehicle_id IS NOT NULL THEN f.lap
                     WHEN mode = 'Ghost (Session Best)' THEN NULL ELSE hero_lap END AS INTEGER)
             AS target_lap
    FROM st2 LEFT JOIN fastest f USING (session_id))
"""

STATE_AT_STEP = f"""WITH {REQUESTS_CTE}
SELECT request_id, session_id, hero_id, position, hero_ts, hero_lap AS lap, hero_dist AS dist
FROM st2"""

REQUESTED_BATTLE_STATE = f"""WITH {REQUESTS_CTE},
  m AS (
    SELECT res.request_id, arg_min(p.ts, (abs(p.dist - res.hero_dist), p.ts)) AS rival_ts,
           arg_min(p.lap, (abs(p.dist - res.hero_dist), p.ts)) AS rival_lap
    FROM res LEFT JOIN prepared p
      ON p.session_id = res.session_id AND p.vehicle_id = res.rival_id_used
     AND res.rival_id_used <> res.hero_id AND (res.target_lap IS NULL OR p.lap = res.target_lap)
     AND p.dist IS NOT NULL AND res.hero_dist IS NOT NULL
    GROUP BY res.request_id)
SELECT res.request_id, mode, hero_ts, hero_lap, rival_id_used, target_lap, rival_ts, rival_lap,
       hero_ts IS NOT NULL AND rival_ts IS NOT NULL AS matched
FROM res JOIN m USING (request_id)"""

_TRAIL_CTE = REQUESTS_CTE + """,
  asks AS (
    SELECT request_id, session_id, 'Hero' AS car, hero_id AS vid, hero_lap AS lap_rule,
           hero_dist AS d FROM res WHERE hero_ts IS NOT NULL AND hero_dist IS NOT NULL
    UNION ALL
    SELECT request_id, session_id, 'Rival', rival_id_used, target_lap, hero_dist
    FROM res WHERE hero_ts IS NOT NULL AND hero_dist IS NOT NULL AND rival_id_used IS NOT NULL),
  trail AS (
    SELECT request_id, car,
           CAST(row_number() OVER (PARTITION BY request_id, car ORDER BY p.ts) - 1 AS INTEGER) AS seq,
           a.vid AS vehicle_id, p.ts, p.lap, p.dist, p.speed, p.throttle, p.brake_f, p.accx, p.accy
    FROM asks a JOIN prepared p
      ON p.session_id = a.session_id AND p.vehicle_id = a.vid
     AND (a.lap_rule IS NULL OR p.lap = a.lap_rule) AND p.dist > a.d - 500 AND p.dist <= a.d)
"""

TRAILING_TRACE = f"WITH {_TRAIL_CTE} SELECT * FROM trail"

DOWNSAMPLE_TRACE = f"""WITH {_TRAIL_CTE}
SELECT request_id, car, seq, vehicle_id, ts, dist, speed, throttle, brake_f, accx, accy
FROM trail WHERE seq % 5 = 0"""

_HP = ", ".join(f"n.{c} AS h_{c}" for c in _CH)

_REPORT_CTE = REQUESTS_CTE + f""",
  probes AS (
    SELECT res.request_id, res.session_id, res.position, n.k, {_HP},
           CASE WHEN res.mode <> 'Ghost (Session Best)' THEN n.lap
                WHEN res.gcar IS NOT NULL THEN res.glap END AS want_lap,
           CASE WHEN res.rival_id_used <> res.hero_id THEN res.rival_id_used END AS want_car
    FROM res JOIN num n ON n.session_id = res.session_id AND n.vehicle_id = res.hero_id
                       AND n.k <= res.position),
  pm AS (
    SELECT pr.request_id, pr.k, arg_min(p.ts, (abs(p.dist - pr.h_dist), p.ts)) AS rts
    FROM probes pr LEFT JOIN prepared p
      ON p.session_id = pr.session_id AND p.vehicle_id = pr.want_car
     AND (pr.want_lap IS NULL OR p.lap = pr.want_lap) AND p.dist IS NOT NULL AND pr.h_dist IS NOT NULL
    GROUP BY ALL),
  req_aligned AS (
    SELECT pr.*, {_R}, pm.rts IS NOT NULL AS matched
    FROM probes pr JOIN pm USING (request_id, k)
    LEFT JOIN prepared r ON r.session_id = pr.session_id AND r.vehicle_id = pr.want_car AND r.ts = pm.rts)
"""

REQUESTED_BATTLE_REPORT = f"""WITH RECURSIVE {_REPORT_CTE}, {_metrics_sql('req_aligned')},
  {_smoothed_sql('explained', 'request_id', 'k').strip()}
SELECT req.request_id, coalesce(s.matched, false) AS matched,
       CASE WHEN s.matched THEN s.gap END AS gap,
       CASE WHEN s.matched THEN s.closing_speed END AS closing_speed,
       CASE WHEN s.matched THEN s.probability END AS probability,
       coalesce(s.matched AND s.decision, false) AS decision, coalesce(s.pct, 0.0) AS pct,
       coalesce(s.smoothed, 0.0) AS smoothed, coalesce(s.reasons, ['Missing Data']) AS reasons,
       coalesce(s.feedback, []::VARCHAR[]) AS feedback
FROM (SELECT DISTINCT request_id FROM req) req
LEFT JOIN (SELECT * FROM smoothed WHERE k = position) s USING (request_id)"""

_FORM = r"""CASE WHEN timestamp IS NULL OR t = '' THEN 'null'
            WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') AND ts IS NOT NULL
              THEN 'iso_z'
            WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}') AND ts IS NOT NULL
              THEN 'space_utc'
            ELSE 'bad' END"""

PARSE_READING_TIMESTAMPS = f"""WITH classified AS ({CLASSIFIED_READINGS})
SELECT session_id, {_FORM} AS form, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM classified GROUP BY ALL"""

COERCE_CHANNEL_VALUES = f"""WITH classified AS ({CLASSIFIED_READINGS})
SELECT session_id, telemetry_name, count(*) AS readings,
       count(*) FILTER (WHERE telemetry_value IS NULL) AS null_values,
       count(*) FILTER (WHERE telemetry_value IS NOT NULL AND value IS NULL) AS junk_values,
       count(value) AS numeric_values, min(value) AS min_value, max(value) AS max_value
FROM classified GROUP BY ALL"""

DUPLICATE_CELL_REPORT = f"""WITH {SELECTED_CTE}
SELECT session_id, vehicle_id, ts, channel, count(*) AS readings,
       count(DISTINCT value) AS distinct_values,
       arg_min(value, ingest_seq) FILTER (WHERE value IS NOT NULL) AS first_value,
       count(DISTINCT value) > 1 AS conflicting
FROM selected GROUP BY ALL HAVING count(*) >= 2"""

LATE_READING_REPORT = f"""WITH {VALID_READINGS_CTE}
SELECT session_id, vehicle_id, count(*) AS readings,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 120) AS late_readings,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 120) / count(*)
         AS late_share
FROM valid GROUP BY ALL"""

CHANNEL_COVERAGE = f"""WITH {PIVOTED_CTE},
  per_car AS (SELECT session_id, vehicle_id, count(*) AS samples,
                     {', '.join(f'count({c}) AS {c}' for c in _CH)}
              FROM pivoted GROUP BY ALL)
SELECT session_id, vehicle_id, channel, samples, reported, reported / samples AS coverage
FROM per_car UNPIVOT (reported FOR channel IN ({', '.join(_CH)}))"""

VALIDATE_TELEMETRY = f"""WITH {PREPARED_CTE},
  per_car AS (SELECT session_id, vehicle_id, count(lat) > 0 AS has_lat, count(lon) > 0 AS has_lon,
                     count(dist) > 0 AS has_dist FROM prepared GROUP BY ALL),
  s AS (SELECT session_id, count(*) AS cars, count(*) FILTER (WHERE NOT has_lat) AS no_lat,
               count(*) FILTER (WHERE NOT has_lon) AS no_lon,
               count(*) FILTER (WHERE NOT has_dist) AS no_dist FROM per_car GROUP BY ALL)
SELECT session_id, 'lat_present' AS "check", no_lat < cars AS passed,
       CASE WHEN no_lat < cars THEN 0 ELSE no_lat END AS failing_vehicles FROM s
UNION ALL SELECT session_id, 'lon_present', no_lon < cars, CASE WHEN no_lon < cars THEN 0 ELSE no_lon END FROM s
UNION ALL SELECT session_id, 'lon_numeric', no_lon < cars, CASE WHEN no_lon < cars THEN 0 ELSE no_lon END FROM s
UNION ALL SELECT session_id, 'dist_present', no_dist = 0, no_dist FROM s"""

LAP_CONSISTENCY = f"""WITH {LAPS_CTE}
SELECT session_id, vehicle_id, count(*) AS valid_laps, min(duration_s) AS best_s,
       avg(duration_s) AS mean_s, stddev_samp(duration_s) AS stddev_s
FROM valid_laps GROUP BY ALL"""

SESSION_IDEAL_LAP = f"""WITH {SECTORS_CTE},
  best AS (SELECT o.session_id, o.sector, min(o.time_s) AS best_s
           FROM own_sectors o JOIN valid_laps v USING (session_id, vehicle_id, lap)
           GROUP BY ALL),
  per AS (SELECT session_id, count(*) AS n,
                 max(best_s) FILTER (WHERE sector = 1) AS sector1_s,
                 max(best_s) FILTER (WHERE sector = 2) AS sector2_s,
                 max(best_s) FILTER (WHERE sector = 3) AS sector3_s
          FROM best GROUP BY ALL),
  fastest_s AS (SELECT session_id, min(duration_s) AS fastest_s FROM valid_laps GROUP BY ALL)
SELECT p.session_id, sector1_s, sector2_s, sector3_s, sector1_s + sector2_s + sector3_s AS ideal_s,
       f.fastest_s, f.fastest_s - (sector1_s + sector2_s + sector3_s) AS ideal_gap_s
FROM per p LEFT JOIN fastest_s f USING (session_id) WHERE n = 3"""

MATERIALIZE_PREPARED_TELEMETRY = f"""WITH {PREPARED_CTE}
SELECT p.session_id, s.circuit_id, p.vehicle_id, p.ts, p.lap, p.speed, p.accx, p.accy,
       p.throttle, p.brake_f, p.brake_r, p.steering, p.dist, p.lat, p.lon
FROM prepared p LEFT JOIN race_sessions s USING (session_id)"""

MATERIALIZE_BATTLE_SCORES = f"""WITH RECURSIVE {LIVE_SMOOTHED_CTE}
SELECT session_id, hero_id, hero_ts, rival_id,
       CASE WHEN matched THEN probability END AS probability, matched AND decision AS decision,
       pct, smoothed, {_BAND} AS band
FROM smoothed"""

STREAM_BAD_READINGS = f"""
WITH classified AS ({CLASSIFIED_READINGS})
SELECT ingest_seq, session_id, vehicle_id, timestamp, telemetry_name, telemetry_value,
       received_at,
       CASE WHEN vehicle_id IS NULL THEN 'missing_vehicle'
            WHEN timestamp IS NULL OR t = '' THEN 'missing_timestamp'
            WHEN ts IS NULL THEN 'bad_timestamp'
            ELSE 'late' END AS reason
FROM classified
WHERE vehicle_id IS NULL OR ts IS NULL
   OR (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 120"""
