import duckdb
import pytest

from pitwall.plans import quality_jobs as q
from pitwall.plans import spec_sql as spec
from tests.compare import assert_matches, duck

CASES = [
    (q.parse_reading_timestamps, spec.PARSE_READING_TIMESTAMPS, ["session_id", "form"]),
    (q.coerce_channel_values, spec.COERCE_CHANNEL_VALUES, ["session_id", "telemetry_name"]),
    (q.duplicate_cell_report, spec.DUPLICATE_CELL_REPORT,
     ["session_id", "vehicle_id", "ts", "channel"]),
    (q.late_reading_report, spec.LATE_READING_REPORT, ["session_id", "vehicle_id"]),
    (q.channel_coverage, spec.CHANNEL_COVERAGE, ["session_id", "vehicle_id", "channel"]),
    (q.validate_telemetry, spec.VALIDATE_TELEMETRY, ["session_id", "check"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_spec_sql(spark, odd_root, job, sql, key):
    assert_matches(job(spark, odd_root), duck(odd_root), sql, key)


def test_channel_quantiles_rank_error(spark, small_root):
    """Approximate percentiles are values of the group within 1% of the exact rank."""
    got = q.approx_channel_quantiles(spark, small_root).toPandas()
    con = duck(small_root)
    exact = con.execute(f"WITH {spec.SELECTED_CTE} SELECT session_id, vehicle_id, channel, value "
                        "FROM selected WHERE value IS NOT NULL").df()
    assert len(got) == exact.groupby(["session_id", "vehicle_id", "channel"]).ngroups
    for row in got.itertuples():
        vals = sorted(exact[(exact.session_id == row.session_id) & (exact.vehicle_id == row.vehicle_id)
                            & (exact.channel == row.channel)].value)
        n = len(vals)
        assert row.readings == n and row.min_value == vals[0] and row.max_value == vals[-1]
        for p, v in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            assert v in vals
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_distinct_cars_estimate(spark, small_root):
    got = {r.circuit_id: r for r in q.approx_distinct_cars_per_circuit(spark, small_root).collect()}
    con = duck(small_root)
    exact = con.execute(f"WITH {spec.VALID_READINGS_CTE} SELECT s.circuit_id, "
                        "count(DISTINCT v.session_id), count(DISTINCT v.vehicle_id) "
                        "FROM valid v JOIN race_sessions s USING (session_id) GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for cid, sessions, cars in exact:
        assert got[cid].sessions == sessions
        assert abs(got[cid].cars_estimate - cars) <= 0.05 * cars
