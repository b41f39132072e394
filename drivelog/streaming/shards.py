"""TFRecord shards of training examples, written while a stream releases their frames.

A dataset's examples are numbered in the order in which their frames are released, and every ``per_shard`` of them
make a file. A file is written once its last example is there or its dataset has ended. Until then only the
examples' keys and sensor values wait, without images, in a table that one micro-batch hands to the next. So
files do not depend on how messages fall into micro-batches, and a micro-batch that is tried again writes
the same files anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelog.functions.images import SHARD_STAMPS, encoded_image, register_codec
from drivelog.operators import examples as ex
from drivelog.operators.asof import DEFAULT_BUCKET_NS, bucketed_ordinal
from drivelog.operators.payloads import inspected, with_images
from drivelog.plans.export_jobs import FEATURES
from drivelog.sinks.files import _filesystem, path_below
from drivelog.sinks.tfrecord import write_tfrecord_shards
from drivelog.streaming.align import OUTPUT, conform
from drivelog.streaming.batches import Batch, run_batches
from drivelog.streaming.examples import nearby

PER_SHARD = 6000

#: Examples whose shard is not full yet: aligned frames, what their images' inspection found, and their number.
WAITING = T.StructType([*OUTPUT, T.StructField("width", T.IntegerType()), T.StructField("height", T.IntegerType()),
                        T.StructField("compressed", T.BooleanType()), T.StructField("detected", T.StringType()),
                        T.StructField("number", T.LongType())])
#: The number of each dataset's next example. Datasets that have ended stay, since more of them may arrive one day.
NUMBERS = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("next", T.LongType())])


def write_full_shards(batch: Batch, messages: DataFrame, out_dir: str, per_shard: int = PER_SHARD, fmt: str = "jpg") -> None:
    """Takes in the kept frames of a micro-batch, and writes the shards that it completes below ``<out_dir>/shards``.

    Frames without a usable image get no number; they are listed, with the reason, below ``<out_dir>/quarantine``.
    """
    kept = batch.stage(batch.released.filter("kept"), "kept")
    checked = batch.stage(inspected(kept, nearby(kept, messages)), "inspected")
    checked.filter("NOT valid").select("dataset", "path", "seq", "topic", "ts_ns", "reason").write.parquet(
        f"{out_dir}/quarantine/{batch.folder}")

    numbers = batch.table("numbers", NUMBERS)
    new = bucketed_ordinal(checked.filter("valid"), ["dataset"], "ts_ns", ["ts_ns", "release_order"], DEFAULT_BUCKET_NS, "_place")
    new = new.join(numbers, "dataset", "left").withColumn("number", F.coalesce("next", F.lit(0)) + F.col("_place"))
    waiting = batch.stage(batch.table("waiting", WAITING).unionByName(conform(new, WAITING)), "examples")

    going_on = batch.marks.select("dataset", F.lit(True).alias("_open"))
    reached = waiting.groupBy("dataset").agg((F.max("number") + 1).alias("_reached")).join(numbers, "dataset", "full_outer")
    reached = batch.stage(reached.join(going_on, "dataset", "left").select(
        "dataset", F.greatest("_reached", "next").alias("reached"), F.col("_open").isNull().alias("ended")), "reached")
    index = F.floor(F.col("number") / per_shard)
    placed = waiting.join(reached, "dataset").withColumn("full", F.col("ended") | ((index + 1) * per_shard <= F.col("reached")))
    batch.stage(placed.filter("NOT full").select(*WAITING.fieldNames()), "waiting")
    # After its end a dataset would go on with a new shard.
    batch.stage(reached.select("dataset", F.when(F.col("ended"), F.ceil(F.col("reached") / per_shard) * per_shard)
                               .otherwise(F.col("reached")).alias("next")), "numbers")

    folder = F.when(F.col("dataset") == ".", "").otherwise(F.concat("dataset", F.lit("/")))
    full = batch.stage(placed.filter("full").select(
        *WAITING.fieldNames(), F.concat(folder, F.format_string("records/train-%05d", index)).alias("shard"),
        F.pmod("number", F.lit(per_shard)).alias("offset")), "full")
    if full.isEmpty():
        return
    data, _ = encoded_image(fmt)
    examples = ex.example_features(with_images(full, nearby(full, messages), "frame_id"), data, fmt, keep=("shard", "offset"))
    batch.stage(write_tfrecord_shards(examples, f"{out_dir}/shards", FEATURES), "written")


def read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per shard file below ``path``, read back: its sound records, and their lowest and highest image stamp."""
    register_codec(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "train-[0-9][0-9][0-9][0-9][0-9]")
    found = files.load(path).select(path_below(path).alias("file"), F.call_function(SHARD_STAMPS, F.col("content")).alias("found"))
    dataset = F.regexp_extract("file", "^(.*)/records/[^/]*$", 1)
    dataset = F.when(dataset == "", ".").otherwise(dataset)
    return found.select(dataset.alias("dataset"), F.concat(dataset, F.lit("/records/"), F.substring_index("file", "/", -1)).alias("shard"),
                        "found.records", "found.first_ts_ns", "found.last_ts_ns")


def export_shards(spark: SparkSession, source: str, messages: DataFrame, out_dir: str, files_per_trigger: int = 1,
                  **options) -> DataFrame:
    """Runs the stream over the arrival files in ``source`` until they are consumed, and accounts for every shard file.

    ``messages`` holds the images; ``options`` are those of ``write_full_shards``. A run on the folders of an earlier
    one goes on where that stopped.
    """
    register_codec(spark)
    filesystem, folder = _filesystem(f"{out_dir}/shards")
    filesystem.create_dir(folder, recursive=True)
    run_batches(spark, source, out_dir, files_per_trigger, sink=lambda batch: write_full_shards(batch, messages, out_dir, **options))
    return read_shard_files(spark, f"{out_dir}/shards")
