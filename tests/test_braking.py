from datetime import datetime, timedelta

from pitwall.operators.braking import braking_points

START = datetime(2024, 5, 1, 12, 4, 50)  # the second lap runs over a block's end at 12:05


def samples(session, car, lap, rows):
    """Rows of (seconds, dist, front pressure, rear pressure)."""
    return [(session, car, START + timedelta(seconds=s), lap, d, f, r) for s, d, f, r in rows]


def test_first_braking_point_of_each_sector(spark):
    rows = samples(1, "a", 1, [(0, 0.0, 0.0, 0.0), (1, 100.0, 5.0, 0.0), (2, 150.0, 5.0, 0.0), (3, 200.0, 0.0, None),
                               (4, 250.0, None, 2.0), (5, 450.0, 1.0, 1.0), (6, 900.0, 9.0, 9.0)])
    # Still braking from lap 1 and over the block's end, so neither of the first two samples starts.
    rows += samples(1, "a", 2, [(7, 0.0, 9.0, 9.0), (11, 120.0, 9.0, 9.0), (12, 310.0, 0.0, 0.0),
                                (13, 500.0, 3.0, 0.0), (14, 900.0, 0.0, 0.0)])
    rows += samples(2, "b", 1, [(0, 0.0, 5.0, 0.0), (1, 300.0, 0.0, 0.0)])
    rows += samples(2, "c", 1, [(0, None, 5.0, 0.0)])
    prepared = spark.createDataFrame(
        rows, "session_id long, vehicle_id string, ts timestamp, lap int, dist double, brake_f double, brake_r double")
    fastest = spark.createDataFrame([(1, "a", 1)], "session_id long, vehicle_id string, lap int")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in braking_points(prepared, fastest).collect()}
    assert found == {
        (1, "a", 1, 1): (100.0, 100.0, 0.0), (1, "a", 1, 2): (None, None, None), (1, "a", 1, 3): (None, None, None),
        (1, "a", 2, 1): (None, 100.0, None), (1, "a", 2, 2): (500.0, None, None), (1, "a", 2, 3): (None, None, None),
        (2, "b", 1, 1): (0.0, None, None), (2, "b", 1, 2): (None, None, None), (2, "b", 1, 3): (None, None, None)}
