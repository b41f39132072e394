"""What a recording is worth: the stretches of driving that the gate keeps, and sensor dropouts.

Both are runs over a drive's stamps. Neighbouring stamps find each other by the bucketed as-of
attachment, so no task holds a whole drive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelog.operators.align import valid_value
from drivelog.operators.asof import DEFAULT_BUCKET_NS, Nearest, asof_attach, bucketed_ordinal
from drivelog.operators.messages import topic_of_kind

MAX_GAP_NS = 1_500_000_000


def _latest(left: DataFrame, marks: DataFrame, by: Sequence[str], values: Column, out: str, inclusive: bool,
            bucket_ns: int) -> DataFrame:
    """Adds ``out``: ``values`` (a struct led by the stamp as ``ts``) of the latest of ``marks`` before each row."""
    samples = marks.select(*by, "ts_ns", values.alias("_mark"))
    return asof_attach(left, samples, by, "ts_ns", ["_mark"], [Nearest(out, "_mark", "backward", inclusive)], order=(),
                       bucket_ns=bucket_ns)


def drive_segments(stamps: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """The longest runs of neighbouring stamps whose frames are kept, one row each.

    ``stamps`` has one row per ``dataset`` and ``ts_ns`` with ``kept``, ``frames`` (their number), ``speed`` in metres a
    second and ``angle``. ``segment`` counts from 1 in time order; the distance between two stamps is their mean speed
    times the time between them.
    """
    stamps = _latest(stamps, stamps, ["dataset"], F.struct(F.col("ts_ns").alias("ts"), "kept", "speed"), "before", False, bucket_ns)
    goes_on = F.coalesce("before.kept", F.lit(False))
    seconds = (F.col("ts_ns") - F.col("before.ts")) / 1e9
    kept = stamps.filter("kept").select(
        "dataset", "ts_ns", "frames", "angle", (~goes_on).alias("starts"),
        F.when(goes_on, (F.col("speed") + F.col("before.speed")) / 2 * seconds).otherwise(0.0).alias("metres"))
    starts = bucketed_ordinal(kept.filter("starts").select("dataset", "ts_ns"), ["dataset"], "ts_ns", ["ts_ns"], bucket_ns,
                              "segment", start=1)
    owned = _latest(kept, starts, ["dataset"], F.struct(F.col("ts_ns").alias("ts"), "segment"), "own", True, bucket_ns)
    return owned.groupBy("dataset", F.col("own.segment").alias("segment")).agg(
        F.min("ts_ns").alias("start_ns"), F.max("ts_ns").alias("end_ns"), F.sum("frames").alias("frames"),
        F.sum("metres").alias("distance_m"), F.min("angle").alias("min_angle"), F.max("angle").alias("max_angle"))


def sensor_dropouts(messages: DataFrame, max_gap_ns: int = MAX_GAP_NS, bucket_ns: int = DEFAULT_BUCKET_NS,
                    stage=lambda df, label: df) -> DataFrame:
    """Silences of steering or GPS longer than ``max_gap_ns``, with the frames from their start to their end.

    Only samples with a steering angle or a latitude count. A silence may also begin at a drive's first frame or end
    at its last one. ``stage`` materializes what is read more than once.
    """
    frames = stage(messages.filter(topic_of_kind("camera")).groupBy("dataset", "ts_ns").agg(F.count(F.lit(1)).alias("n")),
                   "frame-stamps")
    sensors = F.explode(F.array(F.lit("steering"), F.lit("gps"))).alias("sensor")
    by = ["dataset", "sensor"]
    value = F.when(topic_of_kind("steering"), F.col("steering.steering_wheel_angle")).when(topic_of_kind("gps"), F.col("gps.latitude"))
    samples = stage(messages.filter(valid_value(value)).select(
        "dataset", F.when(topic_of_kind("gps"), "gps").otherwise("steering").alias("sensor"), "ts_ns").distinct(), "sample-stamps")
    drives = frames.groupBy("dataset").agg(F.min("ts_ns").alias("first"), F.max("ts_ns").alias("last"))
    heard = samples.groupBy(*by).agg(F.min("ts_ns").alias("lo"), F.max("ts_ns").alias("hi"))
    ends = drives.select("dataset", "first", "last", sensors).join(heard, by, "left").select(*by, F.explode(F.array(
        F.when(F.col("lo").isNull() | (F.col("first") < F.col("lo")), F.col("first")),
        F.when(F.col("hi").isNull() | (F.col("last") > F.col("hi")), F.col("last")))).alias("ts_ns")).filter("ts_ns is not null")
    marks = samples.join(drives, "dataset", "left_semi").unionByName(ends.distinct())
    gaps = _latest(marks, marks, by, F.struct(F.col("ts_ns").alias("ts")), "before", False, bucket_ns)
    gaps = stage(gaps.filter(F.col("ts_ns") - F.col("before.ts") > max_gap_ns)
                 .select(*by, F.col("before.ts").alias("ts_ns"), F.col("ts_ns").alias("end_ns")), "gaps")
    # A frame on a mark between two silences belongs to both: to one by its start, to the other by its end.
    inside = (_latest(frames.select("*", sensors), gaps, by, F.struct(F.col("ts_ns").alias("ts"), "end_ns"), "gap", True, bucket_ns)
              .filter(F.col("ts_ns") < F.col("gap.end_ns")).select(*by, F.col("gap.ts").alias("ts_ns"), "n"))
    at_end = (gaps.join(frames.select("dataset", F.col("ts_ns").alias("end_ns"), "n"), ["dataset", "end_ns"])
              .select(*by, "ts_ns", "n"))
    counts = inside.unionByName(at_end).groupBy(*by, "ts_ns").agg(F.sum("n").alias("frames"))
    return gaps.join(counts, [*by, "ts_ns"], "left").select(
        *by, F.col("ts_ns").alias("start_ns"), "end_ns", F.coalesce("frames", F.lit(0).cast("long")).alias("frames"))
