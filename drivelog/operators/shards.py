"""Soundness of written example shards, compared with the plan they were written by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.functions.images import SHARD_CHECK

SHARD_NAME = r"-[0-9]{5}-of-[0-9]{5}\z"


def shard_integrity(files: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per shard that is written, planned or both.

    Every file is read and checked where it lies; only counts are joined with the plan. ``complete`` means that the
    file holds exactly the planned records, without a checksum failure or a cut. The codec must be registered.
    """
    found = files.filter(F.col("path").rlike(SHARD_NAME)).select(
        F.col("path").alias("shard"), F.call_function(SHARD_CHECK, F.col("content")).alias("check"))
    found = found.select("shard", F.lit(True).alias("written"), "check.*")
    both = found.join(plans.select("shard", F.col("records").alias("planned")), "shard", "full_outer")
    rows = both.select("shard", F.coalesce("written", F.lit(False)).alias("written"), "planned",
                       *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("records", "crc_failures")],
                       F.coalesce("truncated", F.lit(False)).alias("truncated"))
    whole = F.col("written") & (F.col("records") == F.col("planned")) & (F.col("crc_failures") == 0) & ~F.col("truncated")
    return rows.withColumn("complete", F.coalesce(whole, F.lit(False)))
