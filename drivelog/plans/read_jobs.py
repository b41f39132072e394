"""Read-back jobs over example shards: selection by split name, projection with defaults,
batching, limits, and the validated read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelog.functions.images import probe, register_codec
from drivelog.operators import examples as ex
from drivelog.operators import pixels
from drivelog.plans.common import load
from drivelog.plans.staging import stage
from drivelog.session import new_output_dir


def scan_examples(spark: SparkSession, root: str, name: str = "train") -> DataFrame:
    """Records of the shards named ``<name>-*``, numbered in shard name and offset order."""
    (records,) = load(spark, root, "example_records")
    chosen = ex.select_shards(records, name)
    return ex.number_records(chosen).select("shard", "offset", "ordinal", "image_timestamp",
                                            "image_frame_id", "image_encoded")


def project_examples(spark: SparkSession, root: str) -> DataFrame:
    """Image bytes and stamp, steering angles and stamps, absent features defaulted."""
    (records,) = load(spark, root, "example_records")
    return ex.project_examples(records)


def _batched(spark: SparkSession, root: str, name: str, batch_size: int) -> DataFrame:
    (records,) = load(spark, root, "example_records")
    chosen = stage(ex.number_records(ex.select_shards(records.select("shard", "offset"), name)),
                   "numbered-records")
    return ex.batch_records(chosen, chosen.count(), batch_size)


def batch_examples(spark: SparkSession, root: str, name: str = "train", batch_size: int = ex.BATCH_SIZE) -> DataFrame:
    """Training records in batches of ten in read order, a final partial batch dropped."""
    return _batched(spark, root, name, batch_size).select("shard", "offset", "batch", "position")


def limit_examples(spark: SparkSession, root: str, limit: int = 95, name: str = "train",
                   batch_size: int = ex.BATCH_SIZE) -> DataFrame:
    """Whole batches of training records until at least ``limit`` have been read."""
    return ex.limit_batches(_batched(spark, root, name, batch_size), limit, batch_size).select(
        "shard", "offset", "batch")


def validated_batches(records: DataFrame, name: str = "train", height: int = 24, width: int = 32,
                      channels: int = 3, batch_size: int = ex.BATCH_SIZE) -> tuple[DataFrame, DataFrame]:
    """Reads records of ``<name>-*`` shards into decoded, shape-checked batches.

    ``records`` has the ``example_records`` columns: the table, or TFRecord shards read with
    ``drivelog.sources.tfrecord.read_tfrecord_shards``. Absent features take defaults; a
    record is valid when its image decodes to exactly the shape and both steering arrays have
    length 2. Returns the batched valid records and a one-row report of records, valid and
    invalid counts.
    """
    spark = records.sparkSession
    register_codec(spark)
    chosen = ex.project_examples(ex.select_shards(records, name))
    p = probe(F.col("image_encoded"))
    shape_ok = F.coalesce((p["height"] == height) & (p["width"] == width) & (p["channels"] == channels),
                          F.lit(False))
    checked = stage(chosen.withColumn("valid", shape_ok & F.col("sizes_ok")).drop("image_encoded"), "read-checked")
    numbered = stage(ex.number_records(checked.filter("valid")), "read-numbered")
    total = numbered.count()
    batched = ex.batch_records(numbered, total, batch_size)
    report = (checked.agg(F.count(F.lit(1)).alias("records"), F.count_if("valid").alias("valid"),
                          F.count_if(~F.col("valid")).alias("invalid"))
              .withColumn("batched", F.lit(total // batch_size * batch_size)))
    return batched, report


def read_examples(spark: SparkSession, root: str, out_dir: str | None = None, name: str = "train",
                  height: int = 24, width: int = 32, channels: int = 3,
                  batch_size: int = ex.BATCH_SIZE) -> DataFrame:
    """Shards read back into decoded, shape-checked batches; counts of read and invalid records
    are written as a report."""
    out_dir = out_dir or new_output_dir(spark, "read-back")
    (records,) = load(spark, root, "example_records")
    batched, report = validated_batches(records, name, height, width, channels, batch_size)
    report.write.mode("overwrite").json(out_dir)
    return batched.select("shard", "offset", "batch", "image_timestamp", "steer_timestamp", "steer_angle")


def pixel_batches(spark: SparkSession, root: str, out_dir: str | None = None, name: str = "train",
                  height: int = 24, width: int = 32, channels: int = 3, batch_size: int = ex.BATCH_SIZE) -> DataFrame:
    """Shard files read back as batches of pixel arrays with their stamps and steering, ready for training.

    The numbers of records read, invalid and damaged are written to ``out_dir``.
    """
    out_dir = out_dir or new_output_dir(spark, "pixels")
    register_codec(spark)
    (files,) = load(spark, root, "shard_files")
    examples = stage(pixels.read_shards(files, name, height, width, channels), "shard-examples")
    pixels.shard_report(examples).write.mode("overwrite").json(out_dir)
    return pixels.pixel_batches(examples, batch_size)
