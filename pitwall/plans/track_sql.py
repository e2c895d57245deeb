"""The track jobs stated in SQL (DuckDB dialect) over the stored tables."""

from pitwall.plans.spec_sql import LAPS_CTE, LIVE_BATTLE_REPORT, PIVOTED_CTE

TOTALS_CTE = PIVOTED_CTE + """,
  falls AS (
    SELECT session_id, vehicle_id, ts, dist,
           dist - lag(dist) OVER (PARTITION BY session_id, vehicle_id ORDER BY ts) < -1000 AS fell
    FROM pivoted WHERE dist <> 0),
  totals AS (
    SELECT session_id, vehicle_id, ts, dist,
           dist + length_m * count(*) FILTER (fell) OVER (PARTITION BY session_id, vehicle_id ORDER BY ts) AS total_m
    FROM falls JOIN race_sessions USING (session_id) JOIN circuits USING (circuit_id)),
  tracks AS (
    SELECT *, epoch_us(ts) / 1e6 AS s, lag(epoch_us(ts) / 1e6) OVER car AS prev_s, lag(total_m) OVER car AS prev_m,
           lead(epoch_us(ts) / 1e6) OVER car AS next_s, lead(total_m) OVER car AS next_m,
           max(total_m) OVER (PARTITION BY session_id, vehicle_id ORDER BY ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
    FROM totals WINDOW car AS (PARTITION BY session_id, vehicle_id ORDER BY ts)),
  pairs AS (
    SELECT h.session_id, h.vehicle_id AS hero_id, h.ts, h.s, h.dist, h.total_m, h.rival_id,
           r.s AS rival_s, r.total_m AS rival_m, r.next_s, r.next_m
    FROM (SELECT t.*, c.rival_id FROM tracks t
          JOIN (SELECT DISTINCT session_id, vehicle_id AS rival_id FROM tracks) c USING (session_id)) h
    ASOF JOIN tracks r ON h.session_id = r.session_id AND h.rival_id = r.vehicle_id AND h.ts >= r.ts)
"""

GAP_TO_LEADER_TRACE = f"""WITH {TOTALS_CTE},
  led AS (
    SELECT session_id, hero_id AS vehicle_id, ts, s, total_m, rival_id AS leader_id FROM pairs
    QUALIFY row_number() OVER (PARTITION BY session_id, hero_id, ts ORDER BY rival_m DESC, rival_id) = 1)
SELECT led.session_id, led.vehicle_id, led.ts, led.total_m, leader_id,
       CASE WHEN leader_id = led.vehicle_id THEN 0
            WHEN r.total_m = led.total_m THEN led.s - r.s
            ELSE led.s - (prev_s + (led.total_m - prev_m) / (r.total_m - prev_m) * (r.s - prev_s)) END AS gap_s
FROM led ASOF LEFT JOIN (FROM tracks WHERE best_before IS NULL OR total_m > best_before) r
  ON led.session_id = r.session_id AND leader_id = r.vehicle_id AND led.total_m <= r.total_m
"""

ORDER_CTE = TOTALS_CTE + """,
  compared AS (
    SELECT *, sign(total_m - CASE WHEN rival_s = s THEN rival_m
                             ELSE rival_m + (s - rival_s) / (next_s - rival_s) * (next_m - rival_m) END) AS sign
    FROM pairs WHERE hero_id <> rival_id),
  overtakes AS (
    SELECT * FROM compared WHERE sign <> 0
    QUALIFY sign = 1 AND lag(sign) OVER (PARTITION BY session_id, hero_id, rival_id ORDER BY ts) = -1)
"""

OVERTAKES_MADE = f"WITH {ORDER_CTE} SELECT session_id, hero_id, rival_id, ts, dist FROM overtakes"

OVERTAKE_BACKTEST = f"""WITH {ORDER_CTE},
  report AS ({LIVE_BATTLE_REPORT}),
  judged AS (
    SELECT smoothed, EXISTS (
             SELECT 1 FROM overtakes o WHERE o.session_id = c.session_id AND o.hero_id = c.hero_id
             AND o.rival_id = c.rival_id AND o.ts > c.ts AND o.ts <= c.ts + INTERVAL 60 SECONDS) AS hit
    FROM compared c JOIN report r ON r.session_id = c.session_id AND r.hero_id = c.hero_id
      AND r.rival_id = c.rival_id AND r.hero_ts = c.ts
    WHERE sign = -1 AND rival_ts IS NOT NULL)
SELECT CAST(least(floor(smoothed / 10) * 10, 90) AS INTEGER) AS chance_from, count(*) AS samples,
       count(*) FILTER (hit) AS came_true, avg(hit::INTEGER) AS share, avg(smoothed) AS mean_chance
FROM judged GROUP BY 1
"""

GHOST_DELTA_TRACE = f"""WITH {LAPS_CTE},
  ghost_lap AS (
    SELECT * FROM valid_laps
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY duration_s, vehicle_id, lap) = 1),
  placed AS (
    SELECT session_id, vehicle_id, ts, epoch_us(ts) / 1e6 AS s, lap, pivoted.dist
    FROM prepared JOIN pivoted USING (session_id, vehicle_id, ts)
    WHERE pivoted.dist <> 0 AND session_id IN (SELECT session_id FROM ghost_lap)),
  ghost AS (
    SELECT session_id, s, dist, lag(s) OVER run AS prev_s, lag(dist) OVER run AS prev_m, min(s) OVER run AS start_s,
           max(dist) OVER (PARTITION BY session_id ORDER BY ts
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
    FROM placed JOIN ghost_lap USING (session_id, vehicle_id, lap) WINDOW run AS (PARTITION BY session_id ORDER BY ts)),
  timed AS (
    SELECT p.*, CASE WHEN g.dist = p.dist THEN g.s ELSE prev_s + (p.dist - prev_m) / (g.dist - prev_m) * (g.s - prev_s) END
                - start_s AS ghost_s
    FROM placed p ASOF LEFT JOIN (FROM ghost WHERE best_before IS NULL OR dist > best_before) g
      ON p.session_id = g.session_id AND p.dist <= g.dist)
SELECT session_id, vehicle_id, ts, lap, dist, ghost_s,
       s - min(s) FILTER (ghost_s IS NOT NULL) OVER whole
       - (ghost_s - arg_min(ghost_s, s) FILTER (ghost_s IS NOT NULL) OVER whole) AS delta_s
FROM timed WINDOW whole AS (PARTITION BY session_id, vehicle_id, lap)
"""

_ALL_DAYS = (LAPS_CTE.replace("FROM telemetry_readings", "FROM (FROM telemetry_readings UNION ALL BY NAME FROM test_day_readings)")
             .replace("FROM pivoted", "FROM (SELECT * REPLACE (nullif(dist, 0) AS dist) FROM pivoted)"))

STINT_REPORT = f"""WITH {_ALL_DAYS},
  marked AS (
    SELECT *, coalesce(speed < 5, false) AS slow,
           row_number() OVER car - row_number() OVER (PARTITION BY session_id, vehicle_id, coalesce(speed < 5, false) ORDER BY ts) AS run
    FROM prepared WINDOW car AS (PARTITION BY session_id, vehicle_id ORDER BY ts)),
  runs AS (
    SELECT session_id, vehicle_id, slow, run, min(ts) AS first_ts, slow AND max(ts) - min(ts) >= INTERVAL 60 SECONDS AS stop
    FROM marked GROUP BY session_id, vehicle_id, slow, run),
  counted AS (
    SELECT m.*, stop, count(*) FILTER (stop AND r.first_ts = m.ts) OVER (PARTITION BY m.session_id, m.vehicle_id ORDER BY m.ts) AS stops
    FROM marked m JOIN runs r USING (session_id, vehicle_id, slow, run)),
  numbered AS (
    SELECT *, CASE WHEN NOT stop THEN stops END AS part, min(lap) OVER car AS first_lap, max(lap) OVER car AS last_lap
    FROM counted WINDOW car AS (PARTITION BY session_id, vehicle_id)),
  stints AS (
    SELECT session_id, vehicle_id, part, min(ts) AS start_ts, max(ts) AS end_ts FROM numbered WHERE part IS NOT NULL GROUP BY ALL),
  whole_laps AS (
    SELECT session_id, vehicle_id, lap, min(part) AS part FROM numbered WHERE lap > first_lap AND lap < last_lap
    GROUP BY ALL HAVING count(part) = count(*) AND min(part) = max(part)),
  timed AS (
    SELECT w.*, v.duration_s FROM whole_laps w LEFT JOIN valid_laps v USING (session_id, vehicle_id, lap))
SELECT session_id, vehicle_id, CAST(row_number() OVER (PARTITION BY session_id, vehicle_id ORDER BY part) AS INTEGER) AS stint,
       any_value(start_ts) AS start_ts, any_value(end_ts) AS end_ts, count(lap) AS laps, count(duration_s) AS valid_laps,
       avg(duration_s) AS mean_valid_s,
       CASE WHEN count(duration_s) > 1 THEN arg_max(duration_s, lap) FILTER (duration_s IS NOT NULL)
            - arg_min(duration_s, lap) FILTER (duration_s IS NOT NULL) END AS fade_s
FROM stints LEFT JOIN timed USING (session_id, vehicle_id, part) GROUP BY session_id, vehicle_id, part
"""
