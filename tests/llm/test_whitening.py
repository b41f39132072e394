import math
import random

import numpy as np
import pytest

from drivelog.llm import whitening
from drivelog.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, index string, x string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, "a", None) for i, v in rows], SCHEMA)


def test_equals_a_local_decomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 32)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0.1 * j, 0.05 + 0.03 * j) for j in range(7)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # copies count once
    rows += [(1, rows[1][1]), (2000, None), (2001, [None] * 7), (2002, [math.nan] * 7), (2003, [math.inf] * 7), (2004, [0.5, 0.5]), (2005, [])]
    known = [(i, np.floor(256 * np.array(v + [0.0] * (7 - len(v)), np.float32).astype(float)).astype(np.int64))
             for i, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.unique([x for _, x in known], axis=0)
    n, total = len(fit), fit.sum(0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    got = whiten(table(spark, rows).repartition(4)).collect()
    assert len(got) == 4 * len(known)
    signs = {}
    want = {}
    for i, x in known:
        for k in range(4):
            want.setdefault((i, k + 1), []).append(
                (int(((n * x - total) ** 2).sum()), (x - total / n) @ vectors[:, k] / math.sqrt(values[k])))
    for r in got:
        deviation, whitened = want[r.vec_id, r.component][0]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.explained - values[r.component - 1] / np.trace(covariance)) < 1e-9 and r.identity_error < 1e-9
        sign = signs.setdefault(r.component, 1 if (whitened > 0) == (r.whitened > 0) else -1)
        assert abs(sign * r.whitened - whitened) < 1e-6


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.2])], [(1, [0.5, 0.2])] * 5, [(1, [])]])
def test_tables_without_variance(spark, rows):
    assert whiten(table(spark, rows)).collect() == []


def test_directions_without_variance_are_left_out(spark):
    got = whiten(table(spark, [(i, [i / 10, 0.5, 2 * i / 10]) for i in range(10)])).collect()
    assert len(got) == 10 * 2 or {r.component for r in got} == {1}
    assert abs(sum(r.explained for r in got) / 10 - 1) < 1e-9
