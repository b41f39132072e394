"""Message-level operators: dedupe, routing, topic profiles, remapping, GPS topic preference,
sensor tables, clock shifts and ordering.

All of them are narrow projections or filters, plus at most one shuffle on the message key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelog import schemas
from drivelog.functions.paths import frame_filename, side_of_topic, side_rank

MESSAGE_KEY = ("path", "seq")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(path, seq)``; rows equal in that key are copies of one message.

    Copies are whole-row equal, so a hash ``distinct`` over the projected columns removes
    them without the sort that a keyed first-row dedupe needs. ``validate_messages`` checks
    that no two rows with one key differ.
    """
    return messages.distinct()


def every_field(rows: DataFrame) -> list[Column]:
    """All fields of ``rows`` at every level, each with whether it is null.

    A hash of them differs where a value stands in another column; one of the columns alone skips nulls.
    """
    def fields(column: Column, kind: T.DataType) -> list[Column]:
        inner = [x for f in kind for x in fields(column[f.name], f.dataType)] if isinstance(kind, T.StructType) else [column]
        return [column.isNull(), *inner]

    return [x for f in rows.schema for x in fields(F.col(f.name), f.dataType)]


def kind_of_topic(topic: Column) -> Column:
    """Sensor kind of a topic: camera, steering, gps, imu, gear, throttle, brake, wheel_speed."""
    expr = F.when(topic.startswith("/left_camera") | topic.startswith("/center_camera")
                  | topic.startswith("/right_camera"), F.lit("camera"))
    for t, kind in schemas.VEHICLE_KINDS.items():
        expr = expr.when(topic == t, F.lit(kind))
    return expr


def route_messages(messages: DataFrame) -> DataFrame:
    """Adds ``kind`` and, for cameras, ``side``."""
    return messages.withColumn("kind", kind_of_topic(F.col("topic"))).withColumn(
        "side", F.when(F.col("kind") == "camera", side_of_topic(F.col("topic"))))


def filter_topics(messages: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    """Keeps the listed topics; an empty or missing list keeps all."""
    topics = list(topics or [])
    return messages if not topics else messages.filter(F.col("topic").isin(*topics))


def swap_cameras(messages: DataFrame, flag: Column, swap: dict[str, str] | None = None) -> DataFrame:
    """Swaps camera sides of the rows where ``flag`` is true.

    Topics swap their ``/<side>_camera/`` prefix and frame ids ``<side>_camera``; other topics,
    other sides and unknown frame ids stay, so swapping twice restores the input.
    """
    swap = swap or schemas.CAMERA_SWAP
    topic = F.col("topic")
    frame = F.col("frame_id")
    new_topic = topic
    new_frame = frame
    for a, b in swap.items():
        prefix = f"/{a}_camera"
        new_topic = F.when(topic.startswith(prefix + "/") | (topic == prefix),
                           F.concat(F.lit(f"/{b}_camera"), F.substr(topic, F.lit(len(prefix) + 1)))
                           ).otherwise(new_topic)
        new_frame = F.when(frame == f"{a}_camera", F.lit(f"{b}_camera")).otherwise(new_frame)
    on = F.coalesce(flag, F.lit(False))
    return (messages.withColumn("topic", F.when(on, new_topic).otherwise(topic))
            .withColumn("frame_id", F.when(on, new_frame).otherwise(frame)))


def remap_cameras(messages: DataFrame, remap: DataFrame, swap: dict[str, str] | None = None) -> DataFrame:
    """Swaps camera sides of every message in datasets flagged by ``remap`` (``dataset, remap``).

    ``remapped`` tells whether the dataset was swapped. The flag table has one row per dataset.
    """
    flagged = messages.join(remap.select("dataset", "remap"), "dataset", "left")
    on = F.coalesce(F.col("remap"), F.lit(False))
    return swap_cameras(flagged, on, swap).withColumn("remapped", on).drop("remap")


def drop_old_gps(messages: DataFrame, prefer_new: Column) -> DataFrame:
    """Drops old-topic GPS messages of rows whose file also carries the new GPS topic."""
    old = F.coalesce(F.col("topic") == schemas.GPS_OLD_TOPIC, F.lit(False))
    return messages.filter(~(old & F.coalesce(prefer_new, F.lit(False))))


def prefer_gps_topic(messages: DataFrame, preferring_paths: DataFrame) -> DataFrame:
    """Drops old-topic GPS messages of files that also carry the new GPS topic.

    ``preferring_paths`` has one row per such file; the
    decision is per file, never per dataset.
    """
    flags = preferring_paths.select("path").distinct().withColumn("_prefer_new", F.lit(True))
    return drop_old_gps(messages.join(flags, "path", "left"), F.col("_prefer_new")).drop("_prefer_new")


def topic_of_kind(kind: str) -> Column:
    if kind == "camera":
        return F.col("topic").isin(*schemas.CAMERA_TOPICS)
    if kind == "gps":
        return F.col("topic").isin(*schemas.GPS_TOPICS)
    topics = [t for t, k in schemas.VEHICLE_KINDS.items() if k == kind]
    return F.col("topic").isin(*topics)


def camera_frames(messages: DataFrame) -> DataFrame:
    """Camera messages with ``side`` and the sort rank of the side."""
    return (messages.filter(topic_of_kind("camera"))
            .withColumn("side", side_of_topic(F.col("topic")))
            .withColumn("side_rank", side_rank(F.col("side"))))


# Sensor tables: every table starts with the stamp, then the flat fields of one message kind.
SENSOR_TABLES = {
    "steering": [("angle", "steering.steering_wheel_angle"), ("torque", "steering.steering_wheel_torque"),
                 ("speed", "steering.speed")],
    "gps": [("status", "gps.status.status"), ("service", "gps.status.service"), ("lat", "gps.latitude"),
            ("long", "gps.longitude"), ("alt", "gps.altitude")],
    "imu": [("ax", "imu.linear_acceleration.x"), ("ay", "imu.linear_acceleration.y"),
            ("az", "imu.linear_acceleration.z")],
    "gear": [("gear_state", "gear.state.gear"), ("gear_cmd", "gear.cmd.gear")],
    "throttle": [("throttle_input", "throttle.pedal_input")],
    "brake": [("brake_input", "brake.pedal_input")],
}


def sensor_table(messages: DataFrame, kind: str, keep_topic: bool = False) -> DataFrame:
    """``dataset, path, seq, [topic,] timestamp, <fields>`` of one non-camera kind."""
    fields = [F.col(src).alias(name) for name, src in SENSOR_TABLES[kind]]
    cols = [F.col("dataset"), F.col("path"), F.col("seq")]
    if keep_topic:
        cols.append(F.col("topic"))
    return messages.filter(topic_of_kind(kind)).select(*cols, F.col("ts_ns").alias("timestamp"), *fields)


def camera_table(frames: DataFrame, fmt: str = "jpg") -> DataFrame:
    """``dataset, path, seq, timestamp, width, height, frame_id, filename`` per frame.

    ``frames`` carries ``width`` and ``height`` already resolved (decoded for compressed
    payloads, declared for raw ones), see ``drivelog.functions.images.inspect_frames``.
    """
    return frames.select(
        "dataset", "path", "seq", F.col("ts_ns").alias("timestamp"), "width", "height", "frame_id",
        frame_filename(side_of_topic(F.col("topic")), F.col("ts_ns"), fmt).alias("filename"))


def shift_clocks(messages: DataFrame, steering_offset_ns: int = 0, gps_offset_ns: int = 0) -> DataFrame:
    """Adds one offset to steering and gear stamps and another to GPS stamps (64-bit)."""
    kind = kind_of_topic(F.col("topic"))
    offset = (F.when(kind.isin("steering", "gear"), F.lit(steering_offset_ns))
              .when(kind == "gps", F.lit(gps_offset_ns)).otherwise(F.lit(0)).cast("long"))
    return messages.withColumn("ts_ns", F.col("ts_ns") + offset)


def order_rank(messages: DataFrame, bucket_ns: int) -> DataFrame:
    """Ranks rows from 1 within ``(dataset, kind)`` by stamp, camera side, path and seq.

    Ranking per kind over a whole drive would put the drive on one task, so rows are ranked
    within time buckets and offset by the prefix sum of earlier buckets' counts.
    """
    from drivelog.operators.asof import bucketed_ordinal

    ordered = messages.withColumn("_side_rank", F.coalesce(side_rank(F.col("side")), F.lit(0)))
    return bucketed_ordinal(ordered, ["dataset", "kind"], "ts_ns",
                            ["ts_ns", "_side_rank", "path", "seq"], bucket_ns, "rank", start=1).drop("_side_rank")
