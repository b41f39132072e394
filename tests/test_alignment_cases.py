"""Hand-derived alignment, gate and bracketing cases, at several bucket widths."""

import math

import pytest
from pyspark.sql import functions as F

from drivelog.operators import align, gate
from drivelog.operators.align import bracket_arrays
from drivelog.plans.common import frames_of

from tests.builders import BASE, camera, gear, gps, messages_df, steering

WIDTHS = [7, 1_000, 60_000_000_000]


def _by_ts(rows, col):
    return {r["ts_ns"] - BASE: r[col] for r in rows}


@pytest.mark.parametrize("width", WIDTHS)
def test_interpolation_and_brackets(spark, width):
    rows = [steering("d", 1, 10, angle=1.0), steering("d", 2, 20, angle=3.0), steering("d", 3, 40, angle=-1.0)]
    rows += [camera("d", 10 + i, t) for i, t in enumerate([5, 10, 15, 20, 30, 50])]
    m = messages_df(spark, rows)
    frames = frames_of(m)
    inter = align.interpolate_frames(frames, m, width).collect()
    assert _by_ts(inter, "angle") == {5: 0.0, 10: 1.0, 15: 2.0, 20: 3.0, 30: 1.0, 50: -1.0}
    samples, chans = align.bracket_channels(m, with_gear=False)
    br = bracket_arrays(align.attach_neighbours(frames, samples, chans, align.bracket_specs(), width)).collect()
    got = {k: [t - BASE for t in v] for k, v in _by_ts(br, "steer_timestamp").items()}
    assert got == {5: [10, 10], 10: [10, 10], 15: [10, 20], 20: [10, 20], 30: [20, 40], 50: [40, 40]}


@pytest.mark.parametrize("width", WIDTHS)
def test_interpolation_takes_the_latest_of_tied_samples(spark, width):
    rows = [steering("d", 1, 10, angle=0.0), steering("d", 2, 30, angle=2.0), steering("d", 3, 30, angle=10.0)]
    rows += [camera("d", 10, 20), camera("d", 11, 30), camera("d", 12, 40)]
    m = messages_df(spark, rows)
    assert _by_ts(align.interpolate_frames(frames_of(m), m, width).collect(), "angle") == {20: 5.0, 30: 10.0, 40: 10.0}


@pytest.mark.parametrize("width", WIDTHS)
def test_gate_threshold(spark, width):
    rows = [steering("d", t, t, speed=0.5 if t == 13 else 1.0) for t in range(1, 31)]
    rows += [camera("d", 100 + t, t) for t in (11, 12, 13, 14, 24, 25)]
    m = messages_df(spark, rows)
    out = gate.gate_and_bracket(frames_of(m), m, bucket_ns=width).collect()
    assert _by_ts(out, "run") == {11: 10, 12: 11, 13: 12, 14: 0, 24: 10, 25: 11}
    assert {t for t, k in _by_ts(out, "kept").items() if k} == {12, 13, 25}


@pytest.mark.parametrize("gears,frames,kept", [
    ([(125, 2), (128, 4)], [115, 135], {115, 135}),
    ([(125, 2), (128, 4)], [115, 126, 135], {115}),
    ([(116, 2)], [115, 118, 125], {115, 118}),
])
@pytest.mark.parametrize("width", WIDTHS)
def test_gear_judged_at_frame(spark, gears, frames, kept, width):
    rows = [steering("d", t, t, speed=5.0) for t in range(10, 301, 10)]
    rows += [gear("d", 1000 + i, t, s) for i, (t, s) in enumerate(gears)]
    rows += [camera("d", 2000 + i, t) for i, t in enumerate(frames)]
    m = messages_df(spark, rows)
    out = gate.gate_and_bracket(frames_of(m), m, bucket_ns=width).collect()
    assert {t for t, k in _by_ts(out, "kept").items() if k} == kept


def test_ties_gaps_and_missing_gps(spark):
    rows = [camera("d", 1, 20, "left"), camera("d", 2, 20, "center"), camera("d", 3, 20, "right"),
            gps("d", 4, 10, alt=1.0), gps("d", 5, 20, alt=float("nan")), gps("d", 6, 30, alt=3.0),
            camera("e", 7, 20), steering("e", 8, 5, angle=0.5)]
    m = messages_df(spark, rows)
    frames = frames_of(m)
    inter = align.interpolate_frames(frames, m).collect()
    assert len(inter) == 4
    assert sorted(r["alt"] for r in inter if r["dataset"] == "d") == [2.0, 2.0, 2.0]
    e = [r for r in inter if r["dataset"] == "e"][0]
    assert e["lat"] == 0.0 and e["alt"] == 0.0 and e["angle"] == 0.5
    samples, chans = align.bracket_channels(m, with_gear=False)
    br = bracket_arrays(align.attach_neighbours(frames, samples, chans, align.bracket_specs())).collect()
    e = [r for r in br if r["dataset"] == "e"][0]
    assert e["gps_timestamp"] == [0, 0] and e["gps_lat"] == [0.0, 0.0]
    d = [r for r in br if r["dataset"] == "d"][0]
    # The NaN altitude at the exact stamp is the next sample, taken whole.
    assert d["gps_timestamp"] == [BASE + 10, BASE + 20] and math.isnan(d["gps_alt"][1])


def test_null_speed_is_bad_and_nan_speed_is_good(spark):
    rows = [steering("d", t, t, speed=float("nan")) for t in range(1, 12)]
    rows += [camera("d", 100, 12)]
    rows += [steering("d", 12, 13, speed=None), camera("d", 101, 14)]
    m = messages_df(spark, rows)
    out = gate.gate_and_bracket(frames_of(m), m).collect()
    assert _by_ts(out, "run") == {12: 11, 14: 0}


def test_row_count_kept_with_copies(spark):
    rows = [camera("d", 1, 20), camera("d", 1, 20), steering("d", 2, 10)]
    m = messages_df(spark, rows).distinct()
    assert align.interpolate_frames(frames_of(m), m).count() == 1


def test_samples_are_sorted_without_the_names_of_their_files(spark):
    m = messages_df(spark, [steering("d", 1, 10), gps("d", 2, 20)])
    samples = align.value_channels(m, {"speed": F.col("steering.speed")})
    assert samples.schema["_ch_speed"].dataType.fieldNames() == ["ts", "v"]
    for channel in align.bracket_channels(m)[1]:
        assert not {"path", "seq"} & set(align.bracket_channels(m)[0].schema[channel].dataType.fieldNames())
