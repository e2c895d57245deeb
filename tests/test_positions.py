import random
import re
from datetime import datetime, timedelta

import pytest

from pitwall.operators.positions import (backtest, came_true, gap_to_leader, ghost_delta, overtakes, total_distances,
                                         track_order)

START = datetime(2024, 5, 1, 12, 4)
LENGTH = 2000.0


def laps_of(rng, cars=4, seconds=700):
    """Made-up rows (car, second, dist) at irregular times; some cars stop, stand, or jump back a little."""
    for car in "abcdefgh"[:cars]:
        at, place, pace = rng.uniform(0, 30), rng.uniform(1, 300), rng.uniform(30, 40)
        while at < seconds * rng.choice((1, 1, 1, 0.999)):
            yield car, round(at, 3), round(place % LENGTH, 1) or 0.1
            step = rng.choice((1.0, 1.0, 0.7, 4.0))
            at, place = at + step, max(1.0, place + step * rng.choice((pace, pace + 9, pace - 9, 0.0, -2.0)))


def plain_totals(rows):
    found = {}
    for car, at, dist in sorted(rows):
        own = found.setdefault(car, [])
        laps = own[-1][3] + (dist - own[-1][2] < -1000) if own else 0
        own.append((at, dist + LENGTH * laps, dist, laps))
    return {car: [(at, total, dist) for at, total, dist, _ in own] for car, own in found.items()}


def plain_gaps(cars):
    for car, own in cars.items():
        for at, total, _ in own:
            latest = [(-[t for s, t, _ in other if s <= at][-1], name) for name, other in cars.items() if other[0][0] <= at]
            leader = min(latest)[1]
            i = next(i for i, row in enumerate(cars[leader]) if row[1] >= total)
            (s1, t1, _), (s0, t0, _) = cars[leader][i], cars[leader][i - 1]
            moment = s1 if t1 == total else s0 + (total - t0) / (t1 - t0) * (s1 - s0) if i else None
            yield (car, at), (leader, 0.0 if leader == car else None if moment is None else at - moment)


def plain_overtakes(cars):
    for hero, own in cars.items():
        for rival, other in cars.items():
            last = 0
            for at, total, _ in own if rival != hero else ():
                i = max((i for i, row in enumerate(other) if row[0] <= at), default=None)
                if i is None or other[i][0] < at and i + 1 == len(other):
                    continue
                there = other[i][1]
                if other[i][0] < at:
                    (s0, t0, _), (s1, t1, _) = other[i], other[i + 1]
                    there = t0 + (at - s0) / (s1 - s0) * (t1 - t0)
                order = (total > there) - (total < there)
                if order == 1 and last == -1:
                    yield hero, rival, at
                last = order or last


def frame(spark, rows):
    pivoted = spark.createDataFrame([(1, car, START + timedelta(seconds=at), dist) for car, at, dist in rows]
                                    + [(2, "a", START, 5.0)], "session_id long, vehicle_id string, ts timestamp, dist double")
    sessions = spark.createDataFrame([(1, 7), (2, 8)], "session_id long, circuit_id long")
    return total_distances(pivoted, sessions, spark.createDataFrame([(7, LENGTH)], "circuit_id long, length_m double"))


def second(row):
    return round((row["ts"] - START).total_seconds(), 3)


def test_equals_plain_loops(spark):
    rows = list(laps_of(random.Random(8)))
    cars = plain_totals(rows)
    totals = frame(spark, rows + [("a", 3.0001, None), ("b", 333.3333, 0.0)])
    assert totals.count() == len(rows)
    found = {(row["vehicle_id"], second(row)): (row["leader_id"], row["gap_s"]) for row in gap_to_leader(totals).collect()}
    want = dict(plain_gaps(cars))
    assert found.keys() == want.keys() and {leader for leader, _ in want.values()} > {"a"}
    for key, (leader, gap) in want.items():
        assert found[key][0] == leader and found[key][1] == (None if gap is None else pytest.approx(gap, abs=1e-4)), key
    passes = sorted((row["hero_id"], row["rival_id"], second(row)) for row in overtakes(track_order(totals)).collect())
    assert passes == sorted(plain_overtakes(cars)) and len(passes) > 10


def test_rows_are_shuffled_before_they_multiply_by_rivals(spark):
    order = track_order(frame(spark, list(laps_of(random.Random(3), seconds=60))))
    steps = re.findall(r"(Generate|(?<!Broadcast)Exchange) ", order._jdf.queryExecution().executedPlan().toString())
    assert steps[0] == "Generate" and steps.count("Generate") == 1 and "Exchange" in steps


def test_leaders_are_worked_out_once(spark):
    found = gap_to_leader(frame(spark, list(laps_of(random.Random(3), seconds=60))))
    assert "rival_id" not in found._jdf.queryExecution().executedPlan().toString()


def test_swaps_lapping_and_stopped_cars(spark):
    # a is passed by b and passes it back; c is a lap down from the start; d stops reporting and is passed.
    rows = [("a", t, 100.0 + 10 * t) for t in range(0, 10)] + [("b", t, float([90, 105, 121, 131, 139, 149][t])) for t in range(6)]
    rows += [("d", 0, 120.0), ("d", 1, 121.0)]
    found = sorted((row["hero_id"], row["rival_id"], second(row)) for row in overtakes(track_order(frame(spark, rows))).collect())
    assert found == [("a", "b", 4.0), ("b", "a", 2.0)]
    lapped = [("a", t, 1900.0 + 50 * t if t < 2 else 50.0 * t - 90) for t in range(6)] + [("c", t, 20.0 + t) for t in range(6)]
    assert [tuple(row)[1:3] for row in overtakes(track_order(frame(spark, lapped))).collect()] == []


def test_ghost_delta(spark):
    # The ghost's distance only rises; b stands still, then reaches places between the ghost's samples.
    rows = [("a", 2, t, 10.0 + 40 * t) for t in range(5)]
    rows += [("b", 1, t, d) for t, d in enumerate([5.0, 10.0, 10.0, 30.0, 90.0, 170.0, 171.0])]
    frame = spark.createDataFrame([(1, car, START + timedelta(seconds=58 + t), lap, d) for car, lap, t, d in rows]
                                  + [(2, "x", START, 1, 3.0)],
                                  "session_id long, vehicle_id string, ts timestamp, lap int, dist double")
    fastest = spark.createDataFrame([(1, "a", 2, 4.0)], "session_id long, vehicle_id string, lap int, duration_s double")
    found = {(row["vehicle_id"], second(row) - 58): (row["ghost_s"], row["delta_s"])
             for row in ghost_delta(frame, fastest).collect()}
    want = {("a", t): (t, 0) for t in range(5)}
    want |= {("b", t): pair for t, pair in enumerate([(None, None), (0, 0), (0, 1), (0.5, 1.5), (2, 1), (4, 0), (None, None)])}
    assert found.keys() == want.keys()
    for key, pair in want.items():
        assert found[key] == tuple(None if v is None else pytest.approx(v, abs=1e-5) for v in pair), key


def test_backtest_counts_passes_within_the_limit(spark):
    def at(seconds):
        return START + timedelta(seconds=seconds)

    order = spark.createDataFrame([(1, "a", "b", at(t), o) for t, o in ((0, -1), (39, -1), (40, -1), (99, -1), (100, 1), (130, -1))],
                                  "session_id long, hero_id string, rival_id string, ts timestamp, order int")
    passes = spark.createDataFrame([(1, "a", "b", at(100)), (1, "b", "a", at(131))],
                                   "session_id long, hero_id string, rival_id string, ts timestamp")
    chances = spark.createDataFrame([(1, "a", "b", at(t), s) for t, s in ((0, 5.0), (39, 10.0), (40, 19.9), (99, 100.0), (100, 50.0), (130, 95.0))],
                                    "session_id long, hero_id string, rival_id string, hero_ts timestamp, smoothed double")
    found = {row["chance_from"]: tuple(row)[1:] for row in backtest(chances, came_true(order, passes)).collect()}
    assert found == {0: (1, 0, 0.0, 5.0), 10: (2, 1, 0.5, 14.95), 90: (2, 1, 0.5, 97.5)}
    longer = backtest(chances, came_true(order, passes, 100.0)).collect()
    assert {row["chance_from"]: row["came_true"] for row in longer} == {0: 1, 10: 2, 90: 1}
