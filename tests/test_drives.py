"""Driving segments, sensor dropouts and gate thresholds against plain loops over small made-up drives."""

import math
import random
from itertools import groupby

from drivelog.operators import drives, gate
from drivelog.plans.common import frames_of

from tests.builders import BASE, camera, gear, gps, messages_df, steering

SECOND = 1_000_000_000


def test_segments(spark):
    rng = random.Random(3)
    rows = [(d, BASE + t * SECOND, rng.random() < 0.7, rng.randint(1, 3), rng.uniform(0, 9), rng.uniform(-1, 1))
            for d in "ab" for t in sorted(rng.sample(range(200), 60))] + [("idle", BASE, False, 1, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "dataset string, ts_ns long, kept boolean, frames long, speed double, angle double")
    want = {}
    for d in "ab":
        number = 0
        for kept, run in groupby([r for r in rows if r[0] == d], key=lambda r: r[2]):
            run = list(run)
            if kept:
                number += 1
                metres = sum((p[4] + q[4]) / 2 * (q[1] - p[1]) / 1e9 for p, q in zip(run, run[1:]))
                want[d, number] = (run[0][1], run[-1][1], sum(r[3] for r in run), metres, min(r[5] for r in run), max(r[5] for r in run))
    for seconds in (7, 60, 10_000):
        got = {(r[0], r[1]): tuple(r[2:]) for r in drives.drive_segments(df, seconds * SECOND).collect()}
        assert got.keys() == want.keys()
        for k, v in want.items():
            assert got[k][:3] == v[:3] and all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got[k][3:], v[3:]))


def test_dropouts(spark):
    rng = random.Random(5)
    rows, n = [], 0
    for d in ("a", "b", "blind"):
        for t in rng.sample(range(0, 60), 25):
            n += 1
            rows.append(camera(d, n, t * SECOND))
        for t in ([] if d == "blind" else [rng.randrange(10, 50) for _ in range(12)]):
            n += 2
            rows += [steering(d, n, t * SECOND, angle=rng.choice([0.1, 0.1, math.nan, None])), gps(d, n + 1, t * SECOND)]
    rows.append(steering("no frames", 1, 0))
    want = set()
    for d in ("a", "b", "blind"):
        frames = sorted(r[4] for r in rows if r[0] == d and r[7])
        for sensor in ("steering", "gps"):
            values = [(r[4], r[8][0] if sensor == "steering" else r[9][1]) for r in rows if r[0] == d and r[8 if sensor == "steering" else 9]]
            marks = {t for t, v in values if v is not None and not math.isnan(v)}
            marks |= {t for t, outside in ((frames[0], all(frames[0] < m for m in marks)), (frames[-1], all(frames[-1] > m for m in marks))) if outside}
            marks = sorted(marks)
            want |= {(d, sensor, a, b, sum(a <= t <= b for t in frames)) for a, b in zip(marks, marks[1:]) if b - a > 1.5e9}
    assert len(want) > 20
    for seconds in (3, 60):
        got = [tuple(r) for r in drives.sensor_dropouts(messages_df(spark, rows), bucket_ns=seconds * SECOND).collect()]
        assert len(got) == len(want) and set(got) == want


def test_gate_thresholds(spark):
    rng = random.Random(7)
    rows, n = [], 0
    for t in range(0, 300):
        n += 1
        rows.append(steering("a", n, t * SECOND // 10, speed=rng.choice([3.0, 3.0, 3.0, 3.0, 3.0, 1.0, 0.2, None, math.nan])))
        if t % 5 == 2:
            rows.append(camera("a", n + 1000, t * SECOND // 10 + 1))
        if t % 40 == 7:
            rows.append(gear("a", n + 2000, t * SECOND // 10, rng.choice([1, 4, 4, None])))
    rows.append(camera("still", 1, 0))
    m = messages_df(spark, rows)
    frames = sorted(r[4] for r in rows if r[0] == "a" and r[7])
    gears = sorted((r[4], r[11][0][0]) for r in rows if r[11])
    samples = sorted((r[4], r[8][2]) for r in rows if r[8])
    want = {("still", s, k): (1, 0) for s in (0.5, 2.0) for k in (1, 4)}
    for least in (0.5, 2.0):
        runs = []
        for frame in frames:
            run = 0
            for ts, speed in samples:
                if ts >= frame:
                    break
                owner = next(f for f in frames if f > ts)
                state = [g for t, g in gears if t < owner][-1:]
                bad = (speed is not None and speed < least) or (state and state[0] is not None and state[0] <= 2)
                run = 0 if bad else run + 1
            runs.append(run)
        want |= {("a", least, k): (len(frames), sum(r >= k for r in runs)) for k in (1, 4)}
    for seconds in (2, 60):
        got = gate.gate_sensitivity(frames_of(m), m, (0.5, 2.0), (1, 4), bucket_ns=seconds * SECOND).collect()
        assert {(r.dataset, r.min_speed, r.run_length): (r.frames, r.kept) for r in got} == want and len(got) == len(want)
