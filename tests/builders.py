"""Small hand-made message tables for edge-case tests (all rows are made up)."""

from __future__ import annotations

from drivelog import schemas

BASE = 1_477_000_000_000_000_000


def message(dataset, path, seq, topic, ts, frame_id="", image=None, steering=None, gps=None, gear=None):
    return (dataset, path, topic, seq, BASE + ts, BASE + ts, frame_id, image, steering, gps, None, gear,
            None, None, None)


def camera(dataset, seq, ts, side="center", path="a.bag"):
    return message(dataset, path, seq, f"/{side}_camera/image_color", ts, f"{side}_camera",
                   image=(None, "bgr8", 2, 2, 6, bytes(12)))


def steering(dataset, seq, ts, angle=0.0, speed=5.0, torque=0.0, path="a.bag"):
    return message(dataset, path, seq, schemas.STEERING_TOPIC, ts, steering=(angle, torque, speed))


def gps(dataset, seq, ts, lat=37.0, lon=-122.0, alt=1.0, path="a.bag"):
    return message(dataset, path, seq, schemas.GPS_NEW_TOPIC, ts, "gps", gps=((0, 1), lat, lon, alt))


def gear(dataset, seq, ts, state, path="a.bag"):
    return message(dataset, path, seq, schemas.GEAR_TOPIC, ts, gear=((state,), (state,)))


def messages_df(spark, rows):
    return spark.createDataFrame(rows, schemas.MESSAGES)
