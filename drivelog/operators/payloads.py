"""Images fetched for the frames that need them, and nothing else moved.

Camera images make up nearly all bytes of a recording, so they are filtered where they lie. The keys ``(path, seq)``
of the wanted frames become one bit per message, in buckets of 32,768 messages of a file. This table is so
small that every task can have it. Its size is checked: for very many buckets only the first and last wanted
message of each are sent, and beyond that no filter. The exact join that follows then does all the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.functions.images import inspect_frames
from drivelog.operators.messages import topic_of_kind
from drivelog.plans.staging import stage

#: Buckets of which all bits are sent, 4 KiB each, and of which the ends are sent.
MOST_BITMAPS = 1 << 14
MOST_RANGES = 1 << 20
KEY = ["path", "seq"]


def with_marks(messages: DataFrame, keys: DataFrame) -> DataFrame:
    """Adds ``marked``, which is true for all messages among ``keys`` and, beyond ``MOST_BITMAPS`` buckets, for some others."""
    bucket = F.bitmap_bucket_number(F.col("seq") + 1)
    place = F.bitmap_bit_position(F.col("seq") + 1)
    marks = stage(keys.groupBy("path", bucket.alias("_bucket")).agg(
        F.bitmap_construct_agg(place).alias("_bits"), F.min("seq").alias("_first"), F.max("seq").alias("_last")), "marks")
    buckets = marks.count()
    if buckets > MOST_RANGES:
        return messages.withColumn("marked", F.lit(True))
    inside = F.col("seq").between(F.col("_first"), F.col("_last"))
    if buckets > MOST_BITMAPS:
        marks = marks.drop("_bits")
    else:
        byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        inside = inside & (F.getbit(byte, F.pmod(place, F.lit(8)).cast("int")) == 1)
    joined = messages.withColumn("_bucket", bucket).join(F.broadcast(marks), ["path", "_bucket"], "left")
    return joined.select(*messages.columns, F.coalesce(inside, F.lit(False)).alias("marked"))


def _images(frames: DataFrame, messages: DataFrame, *more: str) -> DataFrame:
    images = messages.filter(topic_of_kind("camera")).select(*KEY, "image", *more)
    return with_marks(images, frames.select(*KEY)).filter("marked").drop("marked")


def with_images(frames: DataFrame, messages: DataFrame, *more: str) -> DataFrame:
    """``frames``, unique in ``(path, seq)``, with their ``image`` (and the columns ``more``) from ``messages``.

    Only the images of ``frames`` are shuffled, and copies are removed where the join has put them side by side.
    ``frames`` is read twice, so it should be a written table.
    """
    return frames.join(_images(frames, messages, *more), KEY).dropDuplicates(KEY)


def inspected(frames: DataFrame, messages: DataFrame) -> DataFrame:
    """``frames`` with the inspection results of their images in ``messages``.

    Images are decoded where they lie; only the small results are shuffled, once for copies and the join.
    """
    results = inspect_frames(_images(frames, messages)).drop("image", "_probe")
    return frames.join(results.dropDuplicates(KEY), KEY)


def without_copies(messages: DataFrame) -> DataFrame:
    """One row per ``(path, seq)``. Messages that were landed once stay where they are; only the others are shuffled."""
    repeated = messages.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    marked = with_marks(messages, repeated)
    copies = marked.filter("marked").dropDuplicates(KEY)
    return marked.filter("NOT marked").unionByName(copies).drop("marked")
