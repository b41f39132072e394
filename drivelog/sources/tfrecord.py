"""Reads TFRecord example shards as a DataFrame: one partition per shard file.

``spark.read.format("drivelog_tfrecord").option("path", folder).option("name", "train").load()``
lists the files of ``folder`` whose name starts with ``<name>-`` (all files without a name) in
name order, and yields one row per record with its shard, offset and the example features in
the columns of the ``example_records`` table, plus ``corrupt`` for a record whose framing or
checksum fails (its features are NULL, and reading that file stops there).
"""

from __future__ import annotations

import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from drivelog import schemas

SCHEMA = T.StructType(schemas.EXAMPLE_RECORDS.fields + [T.StructField("corrupt", T.BooleanType())])
SCALAR_INTS = ("image_timestamp", "image_height", "image_width", "image_channels", "image_dataset_id")
SCALAR_TEXT = ("image_frame_id", "image_colorspace", "image_format")


def _crc_table() -> list[int]:
    # CRC-32C (Castagnoli), reflected polynomial 0x82F63B78.
    table = []
    for n in range(256):
        c = n
        for _ in range(8):
            c = (c >> 1) ^ 0x82F63B78 if c & 1 else c >> 1
        table.append(c)
    return table


_TABLE = _crc_table()


def masked_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for b in data:
        crc = _TABLE[(crc ^ b) & 0xFF] ^ (crc >> 8)
    crc ^= 0xFFFFFFFF
    return ((((crc >> 15) | (crc << 17)) & 0xFFFFFFFF) + 0xA282EAD8) & 0xFFFFFFFF


def _varint(b: bytes, i: int) -> tuple[int, int]:
    result = shift = 0
    while True:
        x = b[i]
        i += 1
        result |= (x & 0x7F) << shift
        if x < 0x80:
            return result, i
        shift += 7


def _fields(b: bytes):
    i = 0
    while i < len(b):
        key, i = _varint(b, i)
        number, wire = key >> 3, key & 7
        if wire == 2:
            n, i = _varint(b, i)
            yield number, wire, b[i:i + n]
            i += n
        elif wire == 0:
            v, i = _varint(b, i)
            yield number, wire, v
        elif wire == 5:
            yield number, wire, b[i:i + 4]
            i += 4
        elif wire == 1:
            yield number, wire, b[i:i + 8]
            i += 8
        else:
            raise ValueError(f"unsupported wire type {wire}")


def _signed(v: int) -> int:
    return v - (1 << 64) if v >= 1 << 63 else v


def _feature(b: bytes):
    for kind, _, body in _fields(b):
        if kind == 1:
            return [v for n, _, v in _fields(body) if n == 1]
        if kind == 2:
            out = []
            for n, wire, v in _fields(body):
                if n == 1:
                    out.extend(struct.unpack(f"<{len(v) // 4}f", v) if wire == 2 else struct.unpack("<f", v))
            return out
        if kind == 3:
            out = []
            for n, wire, v in _fields(body):
                if n == 1 and wire == 2:
                    j = 0
                    while j < len(v):
                        x, j = _varint(v, j)
                        out.append(_signed(x))
                elif n == 1:
                    out.append(_signed(v))
            return out
    return []


def parse_example(data: bytes) -> dict[str, list]:
    """Feature name -> values of a serialized tf.train.Example."""
    out = {}
    for n, _, features in _fields(data):
        if n != 1:
            continue
        for m, _, entry in _fields(features):
            if m != 1:
                continue
            key = value = None
            for k, _, v in _fields(entry):
                if k == 1:
                    key = v.decode()
                elif k == 2:
                    value = v
            if key is not None and value is not None:
                out[key] = _feature(value)
    return out


def example_row(shard: str, offset: int, feats: dict[str, list]) -> tuple:
    def get(col):
        return feats.get(col.replace("_", "/", 1))

    row = [shard, offset]
    for f in schemas.EXAMPLE_RECORDS.fields[2:]:
        v = get(f.name)
        if v is None:
            row.append(None)
        elif f.name in SCALAR_INTS:
            row.append(int(v[0]) if v else None)
        elif f.name in SCALAR_TEXT:
            row.append(v[0].decode() if v else None)
        elif f.name == "image_encoded":
            row.append(bytes(v[0]) if v else None)
        else:
            row.append(list(v))
    return tuple(row) + (False,)


def read_records(data: bytes, verify: bool):
    """Yields ``(payload or None)`` per framed record; None marks a corrupt or truncated one."""
    i = 0
    while i < len(data):
        if i + 12 > len(data):
            yield None
            return
        header = data[i:i + 8]
        (n,) = struct.unpack("<Q", header)
        (hcrc,) = struct.unpack("<I", data[i + 8:i + 12])
        if masked_crc32c(header) != hcrc or i + 12 + n + 4 > len(data):
            yield None
            return
        payload = data[i + 12:i + 12 + n]
        if verify and masked_crc32c(payload) != struct.unpack("<I", data[i + 12 + n:i + 16 + n])[0]:
            yield None
            return
        yield payload
        i += 16 + n


class ShardPartition(InputPartition):
    def __init__(self, path: str, shard: str):
        super().__init__(path)
        self.path = path
        self.shard = shard


class TFRecordReader(DataSourceReader):
    def __init__(self, options):
        self.root = options["path"].rstrip("/")
        self.name = options.get("name")
        self.verify = options.get("verify_crc", "false").lower() == "true"

    def partitions(self):
        from pyarrow import fs

        from drivelog.sinks.files import _filesystem

        filesystem, base = _filesystem(self.root)
        if filesystem.get_file_info(base).type != fs.FileType.Directory:
            return []
        infos = filesystem.get_file_info(fs.FileSelector(base, recursive=False))
        names = sorted(i.base_name for i in infos if i.type == fs.FileType.File and ".tmp-" not in i.base_name)
        if self.name:
            names = [n for n in names if n.startswith(f"{self.name}-")]
        return [ShardPartition(f"{self.root}/{n}", n) for n in names]

    def read(self, partition):
        from drivelog.sinks.files import _filesystem

        filesystem, p = _filesystem(partition.path)
        with filesystem.open_input_stream(p) as f:
            data = f.read()
        for offset, payload in enumerate(read_records(data, self.verify)):
            if payload is None:
                yield (partition.shard, offset) + (None,) * (len(SCHEMA.fields) - 3) + (True,)
                return
            yield example_row(partition.shard, offset, parse_example(payload))


class TFRecordSource(DataSource):
    @classmethod
    def name(cls):
        return "drivelog_tfrecord"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return TFRecordReader(self.options)


def read_tfrecord_shards(spark: SparkSession, path: str, name: str | None = None,
                         verify_crc: bool = False) -> DataFrame:
    """Records of the TFRecord shards in ``path`` (optionally only ``<name>-*``)."""
    from drivelog.session import ship_package

    ship_package(spark)
    spark.dataSource.register(TFRecordSource)
    reader = spark.read.format("drivelog_tfrecord").option("path", path).option("verify_crc", str(verify_crc).lower())
    if name:
        reader = reader.option("name", name)
    return reader.load()
