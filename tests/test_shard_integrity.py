"""Shard checks on files built by hand; damaged ones are made up for the test."""

import struct

from drivelog.functions.images import register_codec
from drivelog.operators.shards import shard_integrity


def checksum(data: bytes) -> bytes:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def record(data: bytes) -> bytes:
    size = struct.pack("<Q", len(data))
    return size + checksum(size) + data + checksum(data)


def test_shards_against_plan(spark):
    register_codec(spark)
    a, b = record(b"one"), record(b"")
    damaged = a[:12] + b"two" + a[15:]
    wrong_size = a[:8] + bytes(4) + a[12:]
    files = {"sound": a + b, "short": a, "damaged": damaged + b, "wrong-size": b + wrong_size + b, "cut-data": a + a[:-5],
             "cut-size": a + a[:7], "empty": b"", "unplanned": a, "none-planned": b""}
    rows = [(f"r/{n}-00000-of-00001", c) for n, c in files.items()] + [("r/sound-00000-of-00001.tmp-1", a), ("r/_SUCCESS", b"")]
    planned = [(f"r/{n}-00000-of-00001", 0 if n == "none-planned" else 2) for n in [*files, "absent"] if n != "unplanned"]
    out = shard_integrity(spark.createDataFrame(rows, "path string, content binary"), spark.createDataFrame(planned, "shard string, records long"))
    got = {r.shard[2:].split("-0000")[0]: tuple(r)[1:] for r in out.collect()}
    assert got == {
        "sound": (True, 2, 2, 0, False, True), "short": (True, 2, 1, 0, False, False), "damaged": (True, 2, 1, 1, False, False),
        "wrong-size": (True, 2, 1, 1, False, False), "cut-data": (True, 2, 1, 0, True, False), "cut-size": (True, 2, 1, 0, True, False),
        "empty": (True, 2, 0, 0, False, False), "unplanned": (True, None, 1, 0, False, False),
        "none-planned": (True, 0, 0, 0, False, True), "absent": (False, 2, 0, 0, False, False)}
