"""Jobs that judge recordings and exports: driving segments, sensor dropouts, gate thresholds, shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelog.functions.images import register_codec
from drivelog.operators import align, drives, gate, shards
from drivelog.operators.asof import DEFAULT_BUCKET_NS
from drivelog.plans.common import clean_messages, distinct_messages, frames_of, load
from drivelog.plans.staging import stage


def drive_segments(spark: SparkSession, root: str, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """The stretches of driving that the motion gate keeps, with length, distance and steering range."""
    m = stage(clean_messages(spark, root, columns=["steering", "gps", "gear"]), "clean-messages")
    gated = gate.gate_and_bracket(frames_of(m), m, bucket_ns=bucket_ns, stage=stage)
    stamps = gated.groupBy("dataset", "ts_ns").agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("frames"))
    valued = align.interpolate_at(stamps, m, 0.0, bucket_ns).select("dataset", "ts_ns", "kept", "frames", "speed", "angle")
    return drives.drive_segments(stage(valued, "frame-stamps"), bucket_ns)


def sensor_dropouts(spark: SparkSession, root: str, max_gap_ns: int = drives.MAX_GAP_NS,
                    bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Where steering or GPS fell silent during a drive, and the frames that would be interpolated across it."""
    m = stage(clean_messages(spark, root, columns=["steering", "gps"]), "clean-messages")
    return drives.sensor_dropouts(m, max_gap_ns, bucket_ns, stage)


def gate_sensitivity(spark: SparkSession, root: str, min_speeds: Sequence[float] = (0.5, 1.0, 2.0, 5.0),
                     run_lengths: Sequence[int] = (1, 11, 51, 251), bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Frames the motion gate would keep in each dataset under each pair of thresholds."""
    m = stage(distinct_messages(spark, root, ["dataset", "path", "topic", "seq", "ts_ns", "frame_id", "steering", "gear"]),
              "sensor-messages")
    return gate.gate_sensitivity(frames_of(m), m, min_speeds, run_lengths, bucket_ns=bucket_ns, stage=stage)


def shard_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Every written or planned shard with its sound records and faults."""
    register_codec(spark)
    return shards.shard_integrity(*load(spark, root, "shard_files", "shard_plans"))
