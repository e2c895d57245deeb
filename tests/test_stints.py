from datetime import datetime, timedelta

from pitwall.operators.stints import stint_report

START = datetime(2024, 5, 1, 12, 4)


def test_stints_between_stops(spark):
    # Made-up running of (lap, speed, until second); time blocks end at 60, 360, 660, ... seconds.
    plans = {
        "a": [(1, 90, 50), (2, 90, 150), (3, 90, 260), (4, 90, 330), (4, 1, 400), (4, 90, 480), (5, 90, 560), (6, 90, 660),
              (7, 90, 730), (7, 0, 740), (7, 90, 800), (8, 90, 820)],
        "b": [(1, 0, 700), (1, 90, 790), (1, 3, 850)], "c": [(1, None, 100)], "d": [(1, 4, 61)], "e": [(1, 4, 60), (1, 5, 70)]}
    rows = []
    for car, plan in plans.items():
        at = 0
        for lap, speed, until in plan:
            for at in range(at, until, 1):
                rows.append((1, car, START + timedelta(seconds=at), lap, None if speed is None else float(speed)))
            at = until
    prepared = spark.createDataFrame(rows, "session_id long, vehicle_id string, ts timestamp, lap int, speed double")
    found = {}
    for row in stint_report(prepared).collect():
        start, end = ((row[c] - START).total_seconds() for c in ("start_ts", "end_ts"))
        found[row["vehicle_id"], row["stint"]] = (start, end, *tuple(row)[5:])
    assert found == {
        # The stop from 330 to 399 runs over a block's end and splits lap 4; ten slow seconds in lap 7 are no stop.
        ("a", 1): (0, 329, 2, 2, 104.0, 10.0), ("a", 2): (400, 819, 3, 3, (79 + 99 + 139) / 3, 60.0),
        ("b", 1): (700, 849, 0, 0, None, None), ("c", 1): (0, 99, 0, 0, None, None), ("e", 1): (0, 69, 0, 0, None, None)}
