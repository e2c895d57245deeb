from pitwall.plans import laps_jobs, sectors
from pitwall.plans import spec_sql as spec
from tests.compare import assert_matches, duck


def test_lap_consistency(spark, odd_root):
    assert_matches(laps_jobs.lap_consistency_job(spark, odd_root), duck(odd_root),
                   spec.LAP_CONSISTENCY, ["session_id", "vehicle_id"])


def test_session_ideal_lap(spark, small_root):
    n = assert_matches(sectors.session_ideal_lap(spark, small_root), duck(small_root),
                       spec.SESSION_IDEAL_LAP, ["session_id"])
    assert n > 0
