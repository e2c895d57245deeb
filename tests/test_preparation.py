import re

import pytest

from pitwall.plans import preparation as prep
from pitwall.plans import spec_sql as spec
from tests.compare import assert_matches, duck

CASES = [
    (prep.read_telemetry_readings, spec.READ_TELEMETRY_READINGS, ["ingest_seq"]),
    (prep.quarantine_bad_readings, spec.QUARANTINE_BAD_READINGS, ["ingest_seq"]),
    (prep.channel_readings, spec.SELECT_CHANNELS, ["ingest_seq"]),
    (prep.normalize_speed_alias, spec.NORMALIZE_SPEED_ALIAS, ["session_id"]),
    (prep.pivoted_samples, spec.PIVOT_CHANNELS, ["session_id", "vehicle_id", "ts"]),
    (prep.filled_samples, spec.FORWARD_FILL_CHANNELS, ["session_id", "vehicle_id", "ts"]),
    (prep.distance_deltas, spec.DISTANCE_DELTA, ["session_id", "vehicle_id", "ts"]),
    (prep.prepared_telemetry, spec.PREPARE_TELEMETRY, ["session_id", "vehicle_id", "ts"]),
    (prep.lap_numbers, spec.NUMBER_LAPS, ["session_id", "vehicle_id", "ts"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_spec_sql(spark, small_root, job, sql, key):
    n = assert_matches(job(spark, small_root), duck(small_root), sql, key)
    assert n > 0


@pytest.mark.parametrize("job,sql,key", CASES[-2:], ids=["prepared_odd", "laps_odd"])
def test_matches_spec_sql_on_odd_rows(spark, odd_root, job, sql, key):
    assert_matches(job(spark, odd_root), duck(odd_root), sql, key)


def test_no_shuffle_gathers_a_session(spark, small_root):
    """A hot session must not land in one task: samples are never shuffled on the session alone."""
    prepared = prep.prepared_telemetry(spark, small_root)
    prepared.collect()
    plan = prepared._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(session_id" in plan
    assert not re.search(r"hashpartitioning\(session_id#\d+L?, \d+\)", plan)
