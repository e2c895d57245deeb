import pytest

from pitwall.plans import battles, laps_jobs
from pitwall.plans import spec_sql as spec
from tests.compare import assert_matches, duck

SAMPLE = ["session_id", "vehicle_id", "ts"]
PAIR_SAMPLE = ["session_id", "hero_id", "hero_ts", "rival_id"]

CASES = [
    (laps_jobs.lap_times_job, spec.LAP_TIMES, ["session_id", "vehicle_id", "lap"]),
    (laps_jobs.valid_laps_job, spec.VALID_LAPS, ["session_id", "vehicle_id", "lap"]),
    (laps_jobs.fastest_lap_per_session, spec.FASTEST_LAP_PER_SESSION, ["session_id"]),
    (laps_jobs.session_leaderboard_job, spec.SESSION_LEADERBOARD, ["session_id", "vehicle_id"]),
    (laps_jobs.circuit_lap_records_job, spec.CIRCUIT_LAP_RECORDS, ["circuit_id"]),
    (laps_jobs.session_vehicles_job, spec.SESSION_VEHICLES, ["session_id", "vehicle_id"]),
    (battles.session_vehicle_pairs, spec.VEHICLE_PAIRS, ["session_id", "hero_id", "rival_id"]),
    (battles.nearest_by_distance, spec.NEAREST_BY_DISTANCE, PAIR_SAMPLE),
    (battles.align_live_battle, spec.ALIGN_LIVE_BATTLE, PAIR_SAMPLE),
    (battles.align_ghost_lap, spec.ALIGN_GHOST, SAMPLE),
    (battles.overtake_metrics, spec.OVERTAKE_METRICS, PAIR_SAMPLE),
    (battles.overtake_feedback, spec.OVERTAKE_FEEDBACK, PAIR_SAMPLE),
    (battles.overtake_reasons, spec.OVERTAKE_REASONS, PAIR_SAMPLE),
    (battles.smooth_probability, spec.SMOOTH_PROBABILITY, PAIR_SAMPLE),
    (battles.probability_bands, spec.PROBABILITY_BAND, PAIR_SAMPLE),
    (battles.live_battle_report, spec.LIVE_BATTLE_REPORT, PAIR_SAMPLE),
    (battles.overtake_opportunity_summary, spec.OVERTAKE_OPPORTUNITY_SUMMARY,
     ["session_id", "hero_id", "rival_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_spec_sql(spark, small_root, job, sql, key):
    assert_matches(job(spark, small_root), duck(small_root), sql, key, tol=1e-9)


@pytest.mark.parametrize("job,sql,key", [CASES[7], CASES[9], CASES[15]],
                         ids=["nearest_odd", "ghost_odd", "report_odd"])
def test_matches_spec_sql_on_odd_rows(spark, odd_root, job, sql, key):
    assert_matches(job(spark, odd_root), duck(odd_root), sql, key, tol=1e-9)
