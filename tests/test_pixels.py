"""Pixel batches read back from shard files.

The images, stamps and steering here are made up for the test.
"""

import json
import struct
import zlib

import numpy as np
from pyspark.sql import functions as F

from drivelog import schemas
from drivelog.plans import read_jobs
from drivelog.sources.tfrecord import masked_crc32c, parse_example, read_records


def png(pixels):
    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    h, w, _ = pixels.shape
    raw = b"".join(b"\0" + row.tobytes() for row in pixels)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def part(number, data):
    size, out = len(data), b""
    while size > 127:
        out, size = out + bytes([size & 127 | 128]), size >> 7
    return bytes([number << 3 | 2]) + out + bytes([size]) + data


def varint(value):
    value, out = value & (1 << 64) - 1, b""
    while value > 127:
        out, value = out + bytes([value & 127 | 128]), value >> 7
    return out + bytes([value])


def example(image=None, stamp=None, stamps=None, angles=None):
    features = {"image/encoded": image and part(1, part(1, image)), "image/timestamp": stamp is not None and part(3, part(1, varint(stamp))),
                "steer/timestamp": stamps and part(3, part(1, b"".join(map(varint, stamps)))),
                "steer/angle": angles and part(2, part(1, struct.pack(f"<{len(angles)}f", *angles)))}
    return part(1, b"".join(part(1, part(1, k.encode()) + part(2, v)) for k, v in features.items() if v))


def frame(record, damage=0):
    size = struct.pack("<Q", len(record))
    return size + struct.pack("<I", masked_crc32c(size)) + record + struct.pack("<I", masked_crc32c(record) ^ damage)


def test_batches_of_exact_pixels(spark, tmp_path):
    rng = np.random.default_rng(1)
    images = [rng.integers(0, 256, (4, 5, 3), np.uint8) for _ in range(9)]
    good = [frame(example(png(p), i, [i, -i - 1], [0.5 * i, 1.0])) for i, p in enumerate(images)]
    other = frame(example(png(images[0][:3]), 7, [1, 2], [1.0, 2.0]))  # not the wanted shape
    short = frame(example(png(images[0]), 7, [1], [1.0, 2.0]))
    bare = frame(example(png(images[8])))  # absent features take defaults
    files = {"run/records/train-00001-of-00002": good[3] + other + good[4] + frame(b"", 1) + short + good[5] + good[5],
             "run/records/train-00000-of-00002": good[0] + good[1] + good[2], "run/records/train-00002-of-00002": bare + good[6] + good[7][:-9],
             "run/records/train-00003-of-00002": b"", "run/records/validation-00000-of-00001": good[8], "run/records/train-00009.tmp-1": good[8]}
    rows = [(p, len(c), None, c) for p, c in files.items()]
    table = spark.createDataFrame(rows, "path string, length long, modification_time timestamp_ntz, content binary")
    table.write.parquet(f"{tmp_path}/shard_files.parquet")
    got = read_jobs.pixel_batches(spark, str(tmp_path), f"{tmp_path}/report", height=4, width=5, batch_size=3).orderBy("batch").collect()
    order = [[0, 1, 2], [3, 4, 5], [5, 8, 6]]
    assert [r.batch for r in got] == [0, 1, 2]
    assert [[bytes(x) for x in r.images] for r in got] == [[images[i].tobytes() for i in batch] for batch in order]
    assert [r.image_timestamp for r in got] == [[0, 1, 2], [3, 4, 5], [5, -1, 6]]
    assert got[2].steer_timestamp == [[5, -6], [-1, -1], [6, -7]] and got[2].steer_angle == [[2.5, 1.0], [0.0, 0.0], [3.0, 1.0]]
    report = spark.read.json(f"{tmp_path}/report").first().asDict()
    assert report == {"records": 11, "valid": 9, "invalid": 2, "damaged": 1, "truncated": 1}


def test_all_written_shards(spark, data_dir):
    got = read_jobs.pixel_batches(spark, f"{data_dir}/sf0.001")
    assert got.filter(F.exists("images", lambda x: F.length(x) != 2304) | (F.size("images") != 10)).count() == 0
    files = spark.read.parquet(f"{data_dir}/sf0.001/shard_files.parquet").filter(F.col("path").rlike(r"/train-[0-9]{5}-of-[0-9]{5}$")).orderBy("path").collect()
    stamps = []
    for f in files:
        for record in read_records(bytes(f.content), True):
            if record:
                stamps.append(parse_example(record).get("image/timestamp", [-1])[0])
    flat = [t for r in got.orderBy("batch").collect() for t in r.image_timestamp]
    assert len(flat) > 0.8 * len(stamps)
