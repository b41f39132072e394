"""Example shards as TFRecord files ``<path>/<shard>``.

Records are built in the JVM (``drivelog_example_record``: a serialized tf.train.Example with
CRC32C framing). Rows are shuffled by shard and sorted by offset, and each task streams its
shards to disk one after another, so no shard is ever held in memory; a shard is written under
a unique temporary name and renamed when complete, so a retried task leaves neither a partial
nor a doubled file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelog.functions.images import EXAMPLE_RECORD, register_codec
from drivelog.session import ship_package
from drivelog.sinks.files import _filesystem, discard

WRITTEN = T.StructType([T.StructField("shard", T.StringType()), T.StructField("records", T.LongType()),
                        T.StructField("bytes", T.LongType()), T.StructField("first_ts_ns", T.LongType()),
                        T.StructField("last_ts_ns", T.LongType())])


def write_tfrecord_shards(examples: DataFrame, path: str, features: list[str]) -> DataFrame:
    """Writes ``examples`` (``shard``, ``offset`` and the ``features`` columns) as one TFRecord
    file per shard; returns ``shard, records, bytes`` and the first and last image stamp per file written (lazily)."""
    spark = examples.sparkSession
    register_codec(spark)
    ship_package(spark)
    root = path.rstrip("/")
    filesystem, base = _filesystem(root)
    filesystem.create_dir(base, recursive=True)
    framed = (examples.repartition("shard").sortWithinPartitions("shard", "offset")
              .select("shard", "image_timestamp", F.call_function(EXAMPLE_RECORD, F.struct(*features)).alias("record")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = []
        current = None
        state = {}

        def finish():
            if current is None:
                return
            state["out"].close()
            state["fs"].move(state["tmp"], state["final"])
            done.append((current, state["records"], state["bytes"], state["first"], state["last"]))

        try:
            for pdf in batches:
                for shard, ts, record in zip(pdf["shard"], pdf["image_timestamp"], pdf["record"]):
                    if shard != current:
                        finish()
                        current = shard
                        fs, final = _filesystem(f"{root}/{shard}")
                        fs.create_dir(final.rsplit("/", 1)[0], recursive=True)
                        tmp = f"{final}.tmp-{uuid.uuid4().hex}"
                        state.update(fs=fs, final=final, tmp=tmp, out=fs.open_output_stream(tmp), records=0, bytes=0, first=ts, last=ts)
                    data = bytes(record)
                    state["out"].write(data)
                    state["records"] += 1
                    state["bytes"] += len(data)
                    state["first"], state["last"] = min(state["first"], ts), max(state["last"], ts)
            finish()
        except BaseException:
            if state:
                discard(state["fs"], state["tmp"])
            raise
        columns = WRITTEN.fieldNames()
        yield pd.DataFrame(done, columns=columns).astype({c: "int64" for c in columns[1:]})

    return framed.mapInPandas(write, WRITTEN)
