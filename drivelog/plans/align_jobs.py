"""Alignment jobs over the raw message table: exact-stamp alignment, interpolation, nearest
samples, the motion gate and its transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelog.operators import align, gate
from drivelog.operators.asof import DEFAULT_BUCKET_NS, Nearest, asof_attach
from drivelog.plans.common import distinct_messages, frames_of
from drivelog.plans.staging import stage

SENSOR_COLUMNS = ["dataset", "path", "topic", "seq", "ts_ns", "frame_id", "steering", "gps", "gear"]


def _sensor_messages(spark: SparkSession, root: str, staged: bool = False) -> DataFrame:
    m = distinct_messages(spark, root, SENSOR_COLUMNS)
    return stage(m, "sensor-messages") if staged else m


def outer_align(spark: SparkSession, root: str) -> DataFrame:
    """Frames, steering and GPS counted per exact stamp, with the latest angle and latitude."""
    return align.outer_align(_sensor_messages(spark, root))


def interpolate_gaps(spark: SparkSession, root: str, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Steering and GPS values interpolated at every stamp of the merged timeline."""
    return align.interpolate_gaps(_sensor_messages(spark, root, staged=True), bucket_ns)


def interpolate_frames(spark: SparkSession, root: str, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Steering angle, torque, speed and GPS position interpolated to every camera frame."""
    m = _sensor_messages(spark, root, staged=True)
    frames = frames_of(m).select("dataset", "path", "seq", "ts_ns", "frame_id")
    return align.interpolate_frames(frames, m, bucket_ns).select(
        "dataset", "path", "seq", "ts_ns", "frame_id", "angle", "torque", "speed", "lat", "long", "alt")


def asof_backward(spark: SparkSession, root: str, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Latest steering, gear and GPS sample strictly before each frame."""
    m = _sensor_messages(spark, root)
    frames = frames_of(m).select("dataset", "path", "seq", "ts_ns")
    samples, chans = align.bracket_channels(m, with_gear=True)
    specs = [Nearest("s", "_steer", "backward", False), Nearest("g", "_gear", "backward", False),
             Nearest("p", "_gps", "backward", False)]
    out = asof_attach(frames, samples, ["dataset"], "ts_ns", chans, specs, bucket_ns=bucket_ns)
    return out.select("dataset", "path", "seq", "ts_ns",
                      F.col("s.ts").alias("steer_ts_ns"), F.col("s.angle").alias("steer_angle"),
                      F.col("g.ts").alias("gear_ts_ns"), F.col("g.state").alias("gear_state"),
                      F.col("p.ts").alias("gps_ts_ns"), F.col("p.lat").alias("gps_lat"))


def asof_forward(spark: SparkSession, root: str, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Earliest steering and GPS sample at or after each frame."""
    m = _sensor_messages(spark, root)
    frames = frames_of(m).select("dataset", "path", "seq", "ts_ns")
    samples, chans = align.bracket_channels(m, with_gear=False)
    specs = [Nearest("s", "_steer", "forward", True), Nearest("p", "_gps", "forward", True)]
    out = asof_attach(frames, samples, ["dataset"], "ts_ns", chans, specs, bucket_ns=bucket_ns)
    return out.select("dataset", "path", "seq", "ts_ns",
                      F.col("s.ts").alias("steer_ts_ns"), F.col("s.angle").alias("steer_angle"),
                      F.col("p.ts").alias("gps_ts_ns"), F.col("p.lat").alias("gps_lat"))


BRACKET_COLUMNS = ["steer_timestamp", "steer_angle", "steer_torque", "steer_speed",
                   "gps_timestamp", "gps_lat", "gps_long", "gps_alt"]


def bracket_samples(spark: SparkSession, root: str, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Steering and GPS samples just before and at-or-after each frame, as padded pairs."""
    m = _sensor_messages(spark, root)
    frames = frames_of(m).select("dataset", "path", "seq", "ts_ns")
    samples, chans = align.bracket_channels(m, with_gear=False)
    out = asof_attach(frames, samples, ["dataset"], "ts_ns", chans, align.bracket_specs(), bucket_ns=bucket_ns)
    return align.bracket_arrays(out).select("dataset", "path", "seq", "ts_ns", *BRACKET_COLUMNS)


def gated_frames(messages: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS, **gate_params) -> DataFrame:
    """Frames of ``messages`` with run, kept and their neighbouring samples."""
    frames = frames_of(messages)
    return gate.gate_and_bracket(frames, messages, bucket_ns=bucket_ns, stage=stage, **gate_params)


def motion_gate(spark: SparkSession, root: str, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Run of good steering samples before each frame, and whether the gate keeps it."""
    return gated_frames(_sensor_messages(spark, root, staged=True), bucket_ns).select(
        "dataset", "path", "seq", "ts_ns", "run", "kept")


def gate_transitions(spark: SparkSession, root: str, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Every opening and closing of the motion gate."""
    m = _sensor_messages(spark, root, staged=True)
    runs = gate.sample_runs(gate.judged_samples(frames_of(m), m, bucket_ns=bucket_ns, stage=stage), bucket_ns)
    return gate.gate_transitions(runs)


def alignment_gaps(spark: SparkSession, root: str, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Per dataset, gated-in frames lacking a previous or next steering or GPS sample."""
    m = _sensor_messages(spark, root, staged=True)
    gated = gated_frames(m, bucket_ns)
    return gate.alignment_gaps(gated, frames_of(m))
