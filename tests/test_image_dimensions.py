"""Decoded dimensions agree with the dimensions written in the image headers (parsed here
directly: PNG IHDR, JPEG start-of-frame) for every payload that decodes."""

import struct

from pyspark.sql import functions as F

from drivelog.plans import message_jobs


def header_dims(data: bytes):
    if data is None:
        return None
    if data[:8] == b"\x89PNG\r\n\x1a\n" and len(data) >= 24:
        w, h = struct.unpack(">II", data[16:24])
        return w, h
    if data[:3] == b"\xff\xd8\xff":
        i = 2
        while i + 4 <= len(data):
            if data[i] != 0xFF:
                return None
            marker = data[i + 1]
            (n,) = struct.unpack(">H", data[i + 2:i + 4])
            if marker in (0xC0, 0xC1, 0xC2) and i + 9 <= len(data):
                h, w = struct.unpack(">HH", data[i + 5:i + 9])
                return w, h
            i += 2 + n
    return None


def test_camera_table_dimensions(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    table = {(r["path"], r["seq"]): (r["width"], r["height"]) for r in message_jobs.camera_table(spark, root).collect()}
    m = spark.read.parquet(f"{root}/messages.parquet").filter(F.col("topic").contains("_camera"))
    checked = 0
    for r in m.select("path", "seq", "image").collect():
        img = r["image"]
        key = (r["path"], r["seq"])
        if img["format"] and "compressed" in img["format"]:
            got = table[key]
            if got[0] is not None:
                assert got == header_dims(bytes(img["data"])), key
                checked += 1
        else:
            assert table[key] == (img["width"], img["height"]), key
    assert checked > 0
