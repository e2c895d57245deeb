import os
import tempfile

from pyspark.sql import functions as F

from pitwall.plans import materialize as m
from pitwall.plans.preparation import prepared_telemetry
from pitwall.sources.tables import read_raw_readings, read_table


def test_prepared_table_upsert_is_idempotent(spark, small_root):
    path = os.path.join(tempfile.mkdtemp(prefix="pitwall-test-"), "prepared")
    prepared = prepared_telemetry(spark, small_root)
    sessions = read_table(spark, small_root, "race_sessions")
    m.write_prepared(prepared, sessions, path)
    first = m.read_sessions(spark, path, m.PREPARED_TABLE)
    n = first.count()
    assert n == prepared.count()
    # an unrelated session already in the table must survive a rerun
    other = prepared.withColumn("session_id", F.col("session_id") + 1_000_000)
    m.write_prepared(other, sessions, path)
    m.write_prepared(prepared, sessions, path)
    m.write_prepared(prepared, sessions, path)
    table = m.read_sessions(spark, path, m.PREPARED_TABLE)
    assert table.count() == 2 * n
    assert table.select("session_id", "vehicle_id", "ts").distinct().count() == 2 * n
    original = table.where(F.col("session_id") < 1_000_000).drop("circuit_id")
    assert original.exceptAll(prepared.select(*original.columns)).count() == 0


def test_refresh_writes_every_table(spark, small_root):
    warehouse = tempfile.mkdtemp(prefix="pitwall-test-")
    summary = m.refresh_sessions(spark, small_root, warehouse).collect()
    sessions = read_raw_readings(spark, small_root).select("session_id").distinct().count()
    assert len(summary) == sessions
    for name in ("prepared_telemetry", "ghost_laps", "battle_scores", "ghost_sectors",
                 "telemetry_checks"):
        assert os.path.isdir(os.path.join(warehouse, name))
    again = m.refresh_sessions(spark, small_root, warehouse).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, summary))


def test_side_tables(spark, small_root):
    from tests.compare import assert_matches, duck
    from pitwall.plans import laps_jobs, profiling, spec_sql as spec
    from pitwall.plans.preparation import prepare_telemetry_job, quarantine_bad_readings
    con = duck(small_root)
    assert_matches(quarantine_bad_readings(spark, small_root), con, spec.QUARANTINE_BAD_READINGS,
                   ["ingest_seq"])
    assert_matches(laps_jobs.ghost_lap_table(spark, small_root), con,
                   spec.FASTEST_LAP_PER_SESSION, ["session_id"])
    assert_matches(prepare_telemetry_job(spark, small_root), con, spec.PREPARE_TELEMETRY,
                   ["session_id", "vehicle_id", "ts"])
    a = profiling.read_csv_tolerant_job(spark, small_root)
    b = profiling.read_csv_tolerant(spark, small_root)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_tables_match_spec(spark, small_root):
    from pitwall.plans import spec_sql as spec
    from tests.compare import assert_matches, duck
    con = duck(small_root)
    assert_matches(m.materialize_prepared_telemetry(spark, small_root), con,
                   spec.MATERIALIZE_PREPARED_TELEMETRY, ["session_id", "vehicle_id", "ts"])
    assert_matches(m.materialize_battle_scores(spark, small_root), con,
                   spec.MATERIALIZE_BATTLE_SCORES, ["session_id", "hero_id", "hero_ts", "rival_id"])


def test_scores_are_written_by_the_tasks_that_made_them(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="pitwall-test-"), "scores")
    scores = spark.range(8, numPartitions=2).select(*[
        F.lit(7 if field.name == "session_id" else None).cast(field.dataType).alias(field.name)
        for field in m.SCORES_TABLE if field.name not in ("hero_id", "pct")], F.lit("a").alias("hero_id"),
        F.col("id").cast("double").alias("pct"))
    m.write_scores(scores, path)
    stored = m.read_sessions(spark, path, m.SCORES_TABLE).withColumn("file", F.input_file_name())
    files = stored.groupBy("file").agg(F.sort_array(F.collect_list("pct")).alias("pct")).collect()
    assert sorted(row["pct"] for row in files) == [[0, 1, 2, 3], [4, 5, 6, 7]]
