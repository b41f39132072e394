"""Declared schemas and topic constants of driving recordings.

Every input is read with one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Camera topics: three sides, each raw and compressed.
CAMERA_SIDES = ("left", "center", "right")
RAW_CAMERA_TOPICS = tuple(f"/{s}_camera/image_color" for s in CAMERA_SIDES)
COMPRESSED_CAMERA_TOPICS = tuple(f"{t}/compressed" for t in RAW_CAMERA_TOPICS)
CAMERA_TOPICS = RAW_CAMERA_TOPICS + COMPRESSED_CAMERA_TOPICS
CENTER_CAMERA_TOPICS = ("/center_camera/image_color", "/center_camera/image_color/compressed")

# Vehicle topics.
STEERING_TOPIC = "/vehicle/steering_report"
GPS_OLD_TOPIC = "/vehicle/gps/fix"
GPS_NEW_TOPIC = "/fix"
GPS_TOPICS = (GPS_OLD_TOPIC, GPS_NEW_TOPIC)
WHEEL_SPEED_TOPIC = "/vehicle/wheel_speed_report"
THROTTLE_TOPIC = "/vehicle/throttle_report"
BRAKE_TOPIC = "/vehicle/brake_report"
GEAR_TOPIC = "/vehicle/gear_report"
IMU_TOPIC = "/vehicle/imu/data_raw"

ALL_TOPICS = CAMERA_TOPICS + (
    STEERING_TOPIC, GPS_OLD_TOPIC, GPS_NEW_TOPIC, WHEEL_SPEED_TOPIC,
    THROTTLE_TOPIC, BRAKE_TOPIC, GEAR_TOPIC, IMU_TOPIC,
)

# Sensor kind of each non-camera topic, and the payload column each kind fills.
VEHICLE_KINDS = {
    STEERING_TOPIC: "steering",
    GPS_OLD_TOPIC: "gps",
    GPS_NEW_TOPIC: "gps",
    IMU_TOPIC: "imu",
    GEAR_TOPIC: "gear",
    THROTTLE_TOPIC: "throttle",
    BRAKE_TOPIC: "brake",
    WHEEL_SPEED_TOPIC: "wheel_speed",
}
PAYLOAD_OF_KIND = {
    "camera": "image",
    "steering": "steering",
    "gps": "gps",
    "imu": "imu",
    "gear": "gear",
    "throttle": "throttle",
    "brake": "brake",
    "wheel_speed": "wheel_speed",
}
PAYLOAD_COLUMNS = ("image", "steering", "gps", "imu", "gear", "throttle", "brake", "wheel_speed")

# Topic profiles of the jobs: the dump reads everything, the messages-only dump skips cameras,
# the export reads steering, both GPS topics, gear and cameras (optionally center only).
PROFILES = {
    "dump": ALL_TOPICS,
    "messages_only": tuple(t for t in ALL_TOPICS if t not in CAMERA_TOPICS),
    "export": (STEERING_TOPIC, GPS_NEW_TOPIC, GPS_OLD_TOPIC, GEAR_TOPIC) + CAMERA_TOPICS,
    "export_center": (STEERING_TOPIC, GPS_NEW_TOPIC, GPS_OLD_TOPIC, GEAR_TOPIC) + CENTER_CAMERA_TOPICS,
}

# File names of logs recorded on this date have their left and center cameras swapped.
REMAP_GLOB = "2016-10-25*.bag"
CAMERA_SWAP = {"left": "center", "center": "left"}

BAG_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.TimestampNTZType()),
])

TOPIC_INFO = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("messages", T.LongType()),
    T.StructField("frequency", T.DoubleType()),
])

BAG_INFOS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("start", T.DoubleType()),
    T.StructField("end", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("messages", T.LongType()),
    T.StructField("compression", T.StringType()),
    T.StructField("indexed", T.BooleanType()),
    T.StructField("topics", T.ArrayType(TOPIC_INFO)),
])

IMAGE = T.StructType([
    T.StructField("format", T.StringType()),
    T.StructField("encoding", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])
STEERING = T.StructType([
    T.StructField("steering_wheel_angle", T.DoubleType()),
    T.StructField("steering_wheel_torque", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
])
GPS = T.StructType([
    T.StructField("status", T.StructType([
        T.StructField("status", T.IntegerType()),
        T.StructField("service", T.IntegerType()),
    ])),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("altitude", T.DoubleType()),
])
IMU = T.StructType([
    T.StructField("linear_acceleration", T.StructType([
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ])),
])
GEAR = T.StructType([
    T.StructField("state", T.StructType([T.StructField("gear", T.IntegerType())])),
    T.StructField("cmd", T.StructType([T.StructField("gear", T.IntegerType())])),
])
PEDAL = T.StructType([T.StructField("pedal_input", T.DoubleType())])
WHEEL_SPEED = T.StructType([
    T.StructField("front_left", T.DoubleType()),
    T.StructField("front_right", T.DoubleType()),
    T.StructField("rear_left", T.DoubleType()),
    T.StructField("rear_right", T.DoubleType()),
])

MESSAGES = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ns", T.LongType()),
    T.StructField("record_ns", T.LongType()),
    T.StructField("frame_id", T.StringType()),
    T.StructField("image", IMAGE),
    T.StructField("steering", STEERING),
    T.StructField("gps", GPS),
    T.StructField("imu", IMU),
    T.StructField("gear", GEAR),
    T.StructField("throttle", PEDAL),
    T.StructField("brake", PEDAL),
    T.StructField("wheel_speed", WHEEL_SPEED),
])

EXAMPLE_RECORDS = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("image_timestamp", T.LongType()),
    T.StructField("image_height", T.LongType()),
    T.StructField("image_width", T.LongType()),
    T.StructField("image_channels", T.LongType()),
    T.StructField("image_dataset_id", T.LongType()),
    T.StructField("image_frame_id", T.StringType()),
    T.StructField("image_colorspace", T.StringType()),
    T.StructField("image_format", T.StringType()),
    T.StructField("image_encoded", T.BinaryType()),
    T.StructField("steer_timestamp", T.ArrayType(T.LongType())),
    T.StructField("steer_angle", T.ArrayType(T.FloatType())),
    T.StructField("steer_torque", T.ArrayType(T.FloatType())),
    T.StructField("steer_speed", T.ArrayType(T.FloatType())),
    T.StructField("gps_timestamp", T.ArrayType(T.LongType())),
    T.StructField("gps_lat", T.ArrayType(T.FloatType())),
    T.StructField("gps_long", T.ArrayType(T.FloatType())),
    T.StructField("gps_alt", T.ArrayType(T.FloatType())),
])

SHARD_FILES = T.StructType([*BAG_FILES.fields, T.StructField("content", T.BinaryType())])
SHARD_PLANS = T.StructType([
    T.StructField("shard", T.StringType()),
    T.StructField("records", T.LongType()),
])

TABLES = {
    "bag_files": BAG_FILES,
    "bag_infos": BAG_INFOS,
    "messages": MESSAGES,
    "example_records": EXAMPLE_RECORDS,
    "shard_files": SHARD_FILES,
    "shard_plans": SHARD_PLANS,
}
