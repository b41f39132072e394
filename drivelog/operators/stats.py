"""Counts and statistics: per-dataset handling counts, per-kind stream summaries, export
outcomes, reconciliation with metadata, label and channel statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.operators.messages import topic_of_kind


def dump_counts(messages: DataFrame) -> DataFrame:
    """Images and non-image messages per dataset; wheel speed reports count in neither."""
    vehicle = (topic_of_kind("steering") | topic_of_kind("gps") | topic_of_kind("imu") | topic_of_kind("gear")
               | topic_of_kind("throttle") | topic_of_kind("brake"))
    return messages.groupBy("dataset").agg(
        F.count_if(topic_of_kind("camera")).alias("images"),
        F.count_if(vehicle).alias("messages"))


def union_logs(routed: DataFrame) -> DataFrame:
    """One row per ``(dataset, kind)``: messages, contributing files, first and last stamps."""
    return (routed.filter(F.col("kind").isNotNull())
            .groupBy("dataset", "kind")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("path").alias("files"),
                 F.min("ts_ns").alias("first_ts_ns"), F.max("ts_ns").alias("last_ts_ns")))


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("frames"))


def reconcile_counts(expected: DataFrame, read: DataFrame, handled: DataFrame) -> DataFrame:
    """Expected vs actual message and image counts per dataset with an admitted log."""
    out = (expected.select("dataset", F.col("export_messages").alias("expected_messages"),
                           F.col("images").alias("expected_images"))
           .join(read, "dataset", "left").join(handled, "dataset", "left"))
    rm = F.coalesce(F.col("read_messages"), F.lit(0)).cast("long")
    hi = F.coalesce(F.col("handled_images"), F.lit(0)).cast("long")
    return out.select("dataset", "expected_messages", rm.alias("read_messages"),
                      (F.col("expected_messages") == rm).alias("messages_match"),
                      "expected_images", hi.alias("handled_images"),
                      (F.col("expected_images") == hi).alias("images_match"))


def label_stats(written: DataFrame) -> DataFrame:
    """Mean, population std, min and max of steering angle, latitude and longitude over the
    samples attached to written examples, before padding; NaN values are excluded.
    A measure without values has a row with ``n`` 0.

    ``written`` carries the ``steer_prev/next`` and ``gps_prev/next`` sample structs.
    """
    vals = written.select(
        F.explode(F.array(
            F.struct(F.lit("angle").alias("measure"), F.col("steer_prev.angle").alias("v")),
            F.struct(F.lit("angle").alias("measure"), F.col("steer_next.angle").alias("v")),
            F.struct(F.lit("lat").alias("measure"), F.col("gps_prev.lat").alias("v")),
            F.struct(F.lit("lat").alias("measure"), F.col("gps_next.lat").alias("v")),
            F.struct(F.lit("long").alias("measure"), F.col("gps_prev.long").alias("v")),
            F.struct(F.lit("long").alias("measure"), F.col("gps_next.long").alias("v")),
        )).alias("x")).select("x.*")
    vals = vals.select("measure", F.when(~F.isnan("v"), F.col("v")).alias("v"))
    return vals.groupBy("measure").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))


def channel_stats(probed: DataFrame) -> DataFrame:
    """Per RGB channel: images, mean of per-image means, root of the mean per-image variance.

    ``probed`` has a ``probe`` struct per decoded image (see ``drivelog.functions.images``).
    """
    p = F.col("probe")
    ok = probed.filter(p.isNotNull())
    agg = ok.agg(F.count(F.lit(1)).alias("images"),
                 F.avg(p["mean_r"]).alias("mr"), F.avg(p["mean_g"]).alias("mg"), F.avg(p["mean_b"]).alias("mb"),
                 F.avg(p["var_r"]).alias("vr"), F.avg(p["var_g"]).alias("vg"), F.avg(p["var_b"]).alias("vb"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("R").alias("channel"), F.col("images"), F.col("mr").alias("mean"), F.sqrt("vr").alias("std")),
        F.struct(F.lit("G").alias("channel"), F.col("images"), F.col("mg").alias("mean"), F.sqrt("vg").alias("std")),
        F.struct(F.lit("B").alias("channel"), F.col("images"), F.col("mb").alias("mean"), F.sqrt("vb").alias("std")),
    )).alias("c")).select("c.*").filter(F.col("images") > 0)


def arrival_delays(routed: DataFrame, buffer_ns: int) -> DataFrame:
    """Per ``(dataset, kind)``: how long after its header stamp each message was received.

    ``delay = record_ns - ts_ns``; ``over_buffer`` counts messages delayed by more than
    ``buffer_ns`` (a streamed frame this late arrives after the reorder buffer released its
    neighbours) and ``negative`` those received before their stamp (clock skew).
    """
    delay = (F.col("record_ns") - F.col("ts_ns")).alias("delay")
    d = routed.filter(F.col("kind").isNotNull()).select("dataset", "kind", delay)
    return d.groupBy("dataset", "kind").agg(
        F.count(F.lit(1)).alias("messages"), F.min("delay").alias("min_delay_ns"),
        F.max("delay").alias("max_delay_ns"), F.avg("delay").alias("mean_delay_ns"),
        F.count_if(F.col("delay") > F.lit(buffer_ns)).alias("over_buffer"),
        F.count_if(F.col("delay") < 0).alias("negative"))
