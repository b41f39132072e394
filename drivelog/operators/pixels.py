"""Training batches of decoded images, read from example shard files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelog.functions.images import SHARD_EXAMPLES, pixels, probe
from drivelog.operators.examples import BATCH_SIZE
from drivelog.operators.shards import SHARD_NAME

NO_STAMPS = (-1, -1)
NO_ANGLES = (0.0, 0.0)


def _with_defaults(example: Column) -> Column:
    """The features that training reads; absent ones take defaults."""
    stamps, angles = (F.array(*map(F.lit, v)).cast(t) for v, t in ((NO_STAMPS, "array<bigint>"), (NO_ANGLES, "array<float>")))
    return F.struct(F.coalesce(example["image_timestamp"], F.lit(-1).cast("long")).alias("image_timestamp"),
                    F.coalesce(example["steer_timestamp"], stamps).alias("steer_timestamp"),
                    F.coalesce(example["steer_angle"], angles).alias("steer_angle"),
                    example["image_encoded"].alias("image_encoded"), probe(example["image_encoded"]).alias("shape"))


def read_shards(files: DataFrame, name: str, height: int, width: int, channels: int) -> DataFrame:
    """The valid examples of the shard files named ``<name>-*``: ``shard``, ``place`` among those of the file, and ``example``.

    An example is valid if its image has the given shape and it has two steering samples. ``records`` (sound
    ones), ``valid``, ``damaged`` and ``truncated`` describe the whole file; a file without valid examples has one row with a
    null ``place``. The codec must be registered.
    """
    base = F.regexp_extract("path", r"([^/]*)$", 1)
    found = files.filter(F.col("path").rlike(SHARD_NAME) & F.startswith(base, F.lit(f"{name}-"))).select(
        F.col("path").alias("shard"), F.call_function(SHARD_EXAMPLES, F.col("content")).alias("found"))
    found = found.select("shard", F.col("found.crc_failures").alias("damaged"), "found.truncated", "found.records",
                         F.transform("found.examples", _with_defaults).alias("examples"))

    def valid(e: Column) -> Column:
        shape = e["shape"]
        right = (shape["height"] == height) & (shape["width"] == width) & (shape["channels"] == channels)
        return right & (F.size(e["steer_timestamp"]) == 2) & (F.size(e["steer_angle"]) == 2)

    kept = found.withColumn("examples", F.filter("examples", valid))
    return kept.select("shard", "records", F.size("examples").alias("valid"), "damaged", "truncated",
                       F.posexplode_outer("examples").alias("place", "example"))


def shard_report(examples: DataFrame) -> DataFrame:
    """One row for all of ``read_shards``: ``records`` read, ``valid`` and ``invalid`` ones, ``damaged`` ones and ``truncated`` files."""
    files = examples.filter(F.coalesce("place", F.lit(0)) == 0).withColumn("truncated", F.col("truncated").cast("int"))
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("records", "valid", "damaged", "truncated")]
    return files.agg(*counts).withColumn("invalid", F.col("records") - F.col("valid"))


def pixel_batches(examples: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The examples of ``read_shards`` in batches of decoded images, in order of shard and place; a last partial batch is dropped.

    Images travel encoded to where their batch is decoded, so a task holds the pixels of one batch at a time.
    """
    files = examples.filter("place = 0").select("shard", F.col("valid").cast("long").alias("n"))
    # One row for each file.
    starts = files.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("start"))
    ordinal = F.col("start") + F.col("place")
    rows = examples.filter("place IS NOT NULL").join(starts, "shard").select(
        F.floor(ordinal / batch_size).alias("batch"), F.struct(ordinal.alias("ordinal"), "example.*").alias("member"))
    batches = rows.groupBy("batch").agg(F.collect_list("member").alias("members")).filter(F.size("members") == batch_size)
    batches = batches.select("batch", F.array_sort("members", lambda a, b: F.signum(a["ordinal"] - b["ordinal"]).cast("int")).alias("members"))
    return batches.select(
        "batch", F.transform("members", lambda m: pixels(m["image_encoded"])).alias("images"),
        *[F.col(f"members.{c}").alias(c) for c in ("image_timestamp", "steer_timestamp", "steer_angle")])
