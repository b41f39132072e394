"""Image inspection, passthrough, transcoding and statistics on generated payloads.

All images here are generated by the test: PNGs are built with zlib, JPEGs by the codec.
"""

import struct
import zlib

import pytest
from pyspark.sql import functions as F

from drivelog.functions.images import encoded_image, inspect_frames, probe, register_codec
from drivelog.operators import stats


def png(width, height, channels, value):
    color = {1: 0, 3: 2, 4: 6}[channels]
    raw = b"".join(b"\x00" + bytes([value]) * (width * channels) for _ in range(height))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", width, height, 8, color, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


IMG = "struct<format:string,encoding:string,width:int,height:int,step:int,data:binary>"


@pytest.fixture(scope="module")
def jpeg(spark):
    register_codec(spark)
    raw = spark.createDataFrame([((None, "bgr8", 8, 8, 24, bytes(range(192))),)], f"image {IMG}")
    return raw.select(F.call_function("drivelog_image_encode_raw", F.col("image.data"), F.col("image.encoding"),
                                      F.col("image.width"), F.col("image.height"), F.col("image.step"),
                                      F.lit("jpg"))["data"].alias("d")).first()["d"]


def test_inspection_and_passthrough(spark, jpeg):
    rows = [
        (1, ("rgb8; jpeg compressed bgr8", None, None, None, None, bytes(jpeg))),
        (2, ("bgr8; png compressed bgr8", None, None, None, None, png(4, 3, 3, 200))),
        (3, ("bgr8; png compressed bgr8", None, None, None, None, png(4, 3, 1, 10))),
        (4, ("bgr8; png compressed bgr8", None, None, None, None, png(4, 3, 4, 10))),
        (5, ("rgb8; jpeg compressed bgr8", None, None, None, None, bytes(jpeg)[: len(jpeg) // 2])),
        (6, (None, "bgr8", 4, 2, 12, bytes(24))),
        (7, (None, "rgb8", 4, 2, 16, bytes(32))),
        (8, (None, "mono8", 4, 2, 4, bytes(8))),
        (9, (None, "bgr8", 4, 2, 12, bytes(20))),
        (10, (None, "yuv422", 4, 2, 8, bytes(16))),
        (11, (None, "bgr8", 4, 2, 12, png(4, 2, 3, 1))),
        (12, (None, "bgr8", 4, 2, 12, bytes([255, 216, 255]) + bytes(21))),  # pixels that begin like a JPEG
    ]
    df = spark.createDataFrame(rows, f"seq long, image {IMG}")
    out = inspect_frames(df)
    data, passthrough = encoded_image("jpg")
    got = {r["seq"]: r for r in out.select("seq", "valid", "width", "height", "channels", "reason",
                                           passthrough.alias("pass"), data.alias("data")).collect()}
    assert [s for s, r in sorted(got.items()) if r["valid"]] == [1, 2, 6, 7, 8, 12]
    assert got[1]["pass"] and bytes(got[1]["data"]) == bytes(jpeg)
    assert (got[2]["width"], got[2]["height"], got[2]["channels"]) == (4, 3, 3) and not got[2]["pass"]
    assert got[3]["channels"] == 1 and got[4]["channels"] == 4
    assert got[5]["width"] is None
    assert all(got[s]["reason"] for s in (3, 4, 5, 9, 10, 11))
    decoded = spark.createDataFrame([(bytes(got[2]["data"]),)], "d binary").select(probe(F.col("d")).alias("p")).first()
    assert (decoded["p"]["width"], decoded["p"]["height"], decoded["p"]["format"]) == (4, 3, "jpg")


def test_png_round_trip_is_exact(spark):
    register_codec(spark)
    src = png(5, 4, 3, 77)
    out = spark.createDataFrame([(src,)], "d binary").select(
        probe(F.call_function("drivelog_image_transcode", F.col("d"), F.lit("png"))).alias("p")).first()["p"]
    assert (out["mean_r"], out["mean_g"], out["mean_b"], out["var_r"]) == (77.0, 77.0, 77.0, 0.0)


def test_channel_stats(spark):
    register_codec(spark)
    df = spark.createDataFrame([(png(3, 3, 3, 0),), (png(3, 3, 3, 255),)], "d binary")
    out = {r["channel"]: r for r in stats.channel_stats(df.select(probe(F.col("d")).alias("probe"))).collect()}
    assert list(out) == ["R", "G", "B"]
    assert all(r["mean"] == 127.5 and r["std"] == 0.0 and r["images"] == 2 for r in out.values())
