import math
import random

from pyspark.sql import functions as F

from drivelog.llm import negatives
from drivelog.llm.negatives import mine

SCHEMA = "vec_id long, embedding array<float>, label int, row string, anchor boolean"


def brute_force(rows, is_anchor):
    known = [(i, [math.floor(256 * c) for c in v], label) for i, v, label, *_ in rows
             if i is not None and label is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)]
    found = []
    for a, (i, v, label) in enumerate(known):
        if not is_anchor(i):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, b) for b, (j, w, _) in enumerate(known) if b != a)
        for score, j, _ in [s for s in scored if known[s[2]][2] == label][:5]:
            fits = [s for s in scored if known[s[2]][2] != label and -50 * score <= -100 * s[0] <= -95 * score]
            found += [(i, j, n + 1, s[1], -score, -s[0]) for n, s in enumerate(fits[:3])]
    return sorted(found)


def table(spark, rows, **conf):
    return spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    centre = [[rng.gauss(0, 0.3) for _ in range(40)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.2) for c in centre[i % 4]], i % 4 if i % 9 else 1) for i in range(300)]
    rows += [(1000 + i, rows[3][1], i % 3) for i in range(40)]  # equal vectors, so ids decide
    rows += [(60, rows[7][1], 2), (5, rows[5][1], 1)]
    rows += [(10, None, 1), (20, [float("nan")] * 40, 1), (30, [None] + [0.5] * 39, 2), (40, [float("inf")] * 40, 0),
             (50, rows[1][1], None), (None, rows[1][1], 1), (70, [0.5, 0.25], 1), (80, [], 1), (90, [0.0] * 40, 1)]
    rng.shuffle(rows)
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(want) > 200
    df = table(spark, rows).repartition(5)
    for group in (negatives.GROUP, 40 * 15):  # all anchors at once, and in several groups
        monkeypatch.setattr(negatives, "GROUP", group)
        assert sorted(tuple(r) for r in mine(df, F.col("vec_id") % 10 == 0).collect()) == want


def test_large_components_stay_exact(spark):
    rows = [(i, [3e6 + i, -2e6 * (i % 3), 1.0 + i], i % 2) for i in range(40)]
    got = sorted(tuple(r) for r in mine(table(spark, rows), F.col("vec_id") == 10, high=100).collect())
    known = [[math.floor(256 * c) for c in spark_float(v)] for _, v, _ in rows]
    assert got and all(s == sum(x * y for x, y in zip(known[10], known[j])) for _, j, _, _, s, _ in got)


def spark_float(v):
    import numpy as np

    return np.array(v, np.float32).astype(float)


def test_tables_without_pairs(spark):
    rows = [(i, [1.0, 2.0], 1) for i in range(5)]
    for df in (table(spark, rows), table(spark, rows).limit(0), table(spark, rows[:1])):
        assert mine(df, F.col("vec_id") == 0).collect() == []
