"""The bucketed as-of operator equals a brute-force search on random small inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from drivelog.operators import align, asof
from drivelog.operators.asof import Nearest, asof_attach, bucketed_ordinal
from tests import builders as b

stamps = st.integers(min_value=-30, max_value=30)
rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), stamps), min_size=0, max_size=25)


def brute(lefts, samples, direction, inclusive):
    out = {}
    for i, (k, t) in enumerate(lefts):
        cands = [(ts, s) for s, (kk, ts) in enumerate(samples) if kk == k and (
            (ts < t or (inclusive and ts == t)) if direction == "backward" else (ts > t or (inclusive and ts == t)))]
        if not cands:
            out[i] = None
        elif direction == "backward":
            out[i] = max(cands)
        else:
            out[i] = min(cands)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lefts=rows, samples=rows, width=st.integers(min_value=1, max_value=40))
def test_asof_matches_brute_force(spark, lefts, samples, width):
    left = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(lefts)], "k string, ts long, id long")
    right = spark.createDataFrame([(k, t, "p", s) for s, (k, t) in enumerate(samples)],
                                  "k string, ts long, path string, seq long")
    right = right.withColumn("_c", F.struct(F.col("ts"), F.col("path"), F.col("seq")))
    specs = [Nearest(f"{d}_{int(i)}", "_c", d, i) for d in ("backward", "forward") for i in (False, True)]
    got = {r["id"]: r for r in asof_attach(left, right, ["k"], "ts", ["_c"], specs, bucket_ns=width).collect()}
    assert len(got) == len(lefts)
    for s in specs:
        want = brute(lefts, samples, s.direction, s.inclusive)
        for i, w in want.items():
            v = got[i][s.out]
            assert (None if v is None else (v["ts"], v["seq"])) == w, (s, i)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=rows, width=st.integers(min_value=1, max_value=40))
def test_ordinal_matches_sort(spark, items, width):
    df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(items)], "k string, ts long, id long")
    got = {r["id"]: r["n"] for r in bucketed_ordinal(df, ["k"], "ts", ["ts", "id"], width, "n", start=1).collect()}
    for key in {k for k, _ in items}:
        order = sorted((t, i) for i, (k, t) in enumerate(items) if k == key)
        assert [got[i] for _, i in order] == list(range(1, len(order) + 1))


def test_sorting_tasks_grow_with_the_samples(spark, monkeypatch):
    second = 1_000_000_000
    messages = b.messages_df(spark, [b.steering("a", i, 10 * i * second, angle=float(i)) for i in range(300)])
    stamps = messages.select("dataset", (F.col("ts_ns") + 5 * second).alias("ts_ns"))
    expected = sorted(align.interpolate_at(stamps, messages, 0.0).collect())
    monkeypatch.setattr(asof, "ROWS_PER_TASK", 10)
    spread = align.interpolate_at(stamps, messages, 0.0)
    assert spread.rdd.getNumPartitions() == 30
    assert sorted(spread.collect()) == expected
    assert [r.angle for r in expected][:2] == [0.5, 1.5]
