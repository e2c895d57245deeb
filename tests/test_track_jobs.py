import pytest

from pitwall.plans import track, track_sql
from tests.compare import assert_matches, duck
from tests.conftest import data_root

CAR = ["session_id", "vehicle_id"]
PAIR = ["session_id", "hero_id", "rival_id"]


@pytest.mark.parametrize("job, sql, key", [
    (track.gap_to_leader_trace, track_sql.GAP_TO_LEADER_TRACE, [*CAR, "ts"]),
    (track.overtakes_made, track_sql.OVERTAKES_MADE, [*PAIR, "ts"]),
    (track.ghost_delta_trace, track_sql.GHOST_DELTA_TRACE, [*CAR, "ts"]),
    (track.stint_report, track_sql.STINT_REPORT, [*CAR, "stint"]),
    (track.overtake_backtest, track_sql.OVERTAKE_BACKTEST, ["chance_from"]),
])
def test_job_equals_sql(spark, job, sql, key):
    # The smallest tables hold no overtake.
    root = data_root("sf0.01" if job is track.overtakes_made else "sf0.001")
    # Times are seconds since 1970, so differences are exact to about a microsecond.
    assert assert_matches(job(spark, root), duck(root), sql, key, tol=1e-5) > 0
