"""Training examples: split assignment, side-camera filtering for validation, the example
features, shard planning and numbering, and read-back projection and batching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelog.operators.asof import DEFAULT_BUCKET_NS, bucket_of, prefix_ordinal

PER_SHARD = 6000
BATCH_SIZE = 10


def split_weights(split: str | float = "train", keep: float = 1.0) -> list[tuple[str, float]]:
    """Cumulative-draw weights of each split, train first; the rest is discarded.

    ``keep`` of 0 or above 1 means 1; a negative ``keep`` is an error. ``split`` is
    ``train``, ``validation`` (or 1.0), or a validation fraction strictly between 0 and 1.
    """
    if keep < 0:
        raise ValueError(f"keep must not be negative: {keep}")
    if keep == 0 or keep > 1:
        keep = 1.0
    if split == "train":
        return [("train", keep)]
    if split == "validation":
        return [("validation", keep)]
    try:
        v = float(split)
    except (TypeError, ValueError):
        raise ValueError(f"split must be train, validation or a fraction, not {split!r}") from None
    if v == 1.0:
        return [("validation", keep)]
    if not 0.0 < v < 1.0:
        raise ValueError(f"split fraction must be in (0, 1]: {split!r}")
    return [("train", keep * (1.0 - v)), ("validation", keep * v)]


def split_draw(seed: int, dataset: Column, side: Column, ts_ns: Column) -> Column:
    """Uniform draw in [0, 1): the first 8 hex digits of ``md5('<seed>|<dataset>|<side>|<ts_ns>')``
    read as an unsigned integer, divided by 2^32. Equal dataset, side and stamp share a draw."""
    text = F.concat_ws("|", F.lit(str(seed)), dataset, side, ts_ns.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long").cast("double") / F.lit(4294967296.0)


def assign_split(frames: DataFrame, split: str | float = "train", keep: float = 1.0, seed: int = 0) -> DataFrame:
    """Adds ``draw`` and ``split_name`` (a split, or ``discarded``) to frames with ``side``."""
    weights = split_weights(split, keep)
    draw = split_draw(seed, F.col("dataset"), F.col("side"), F.col("ts_ns"))
    name = None
    acc = 0.0
    for split_name, w in weights:
        acc += w
        cond = F.col("draw") < F.lit(acc)
        name = F.when(cond, F.lit(split_name)) if name is None else name.when(cond, F.lit(split_name))
    return frames.withColumn("draw", draw).withColumn("split_name", name.otherwise(F.lit("discarded")))


def filter_validation_cameras(frames: DataFrame) -> DataFrame:
    """Adds ``outcome``: the split name, except that side-camera frames drawn for validation
    are ``discarded`` (they do not return to train)."""
    side_val = (F.col("split_name") == "validation") & F.col("side").isin("left", "right")
    return frames.withColumn("outcome", F.when(side_val, F.lit("discarded")).otherwise(F.col("split_name")))


def example_features(frames: DataFrame, data: Column, fmt: str = "jpg", dataset_id: int = 0,
                     channels: int = 3, colorspace: str = "RGB", keep: tuple[str, ...] = ()) -> DataFrame:
    """The 17 example features from inspected, bracketed frames.

    Sample pairs are narrowed to 32-bit floats here, at the example boundary; stamps stay
    64-bit. ``data`` is the encoded image column; ``keep`` names further columns to carry.
    """
    def f32(c: str) -> Column:
        return F.col(c).cast("array<float>")

    return frames.select(
        "dataset", "path", "seq",
        F.col("ts_ns").alias("image_timestamp"),
        F.col("height").cast("long").alias("image_height"),
        F.col("width").cast("long").alias("image_width"),
        F.lit(channels).cast("long").alias("image_channels"),
        F.lit(dataset_id).cast("long").alias("image_dataset_id"),
        F.col("frame_id").alias("image_frame_id"),
        F.lit(colorspace).alias("image_colorspace"),
        F.lit(fmt).alias("image_format"),
        data.alias("image_encoded"),
        F.col("steer_timestamp"), f32("steer_angle").alias("steer_angle"),
        f32("steer_torque").alias("steer_torque"), f32("steer_speed").alias("steer_speed"),
        F.col("gps_timestamp"), f32("gps_lat").alias("gps_lat"), f32("gps_long").alias("gps_long"),
        f32("gps_alt").alias("gps_alt"),
        *keep,
    )


def plan_shards(examples: DataFrame, per_shard: int = PER_SHARD) -> DataFrame:
    """Per split with examples: ``examples, shards, last_index, suffix`` from the real count."""
    counts = examples.groupBy("split").agg(F.count(F.lit(1)).alias("examples"))
    shards = F.greatest(F.lit(1).cast("long"), F.call_function("div", F.col("examples"), F.lit(per_shard).cast("long")))
    return (counts.withColumn("shards", shards)
            .withColumn("last_index", F.col("shards") - 1)
            .withColumn("suffix", F.format_string("-of-%05d", F.col("last_index"))))


def assign_shards(examples: DataFrame, per_shard: int = PER_SHARD, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Numbers each split's examples in ``(dataset, ts_ns, topic, path, seq)`` order and cuts
    them into contiguous shards ``<split>-NNNNN-of-MMMMM`` (MMMMM the last index).

    ``shard_index = ordinal * shards div n`` keeps shard sizes within one of each other. The
    ordinal is a prefix sum over ``(dataset, time bucket)`` groups, so no task sorts a split.
    """
    plan = plan_shards(examples, per_shard).select("split", F.col("examples").alias("_n"), "shards", "last_index")
    numbered = prefix_ordinal(examples, ["split"], [F.col("dataset"), bucket_of("ts_ns", bucket_ns)],
                              [F.col(c).asc() for c in ("dataset", "ts_ns", "topic", "path", "seq")], "ordinal")
    with_plan = numbered.join(F.broadcast(plan), "split")
    idx = F.call_function("div", F.col("ordinal") * F.col("shards"), F.col("_n"))
    # First ordinal of shard i is ceil(i * n / shards); the offset is the distance from it.
    first = F.call_function("div", F.col("shard_index") * F.col("_n") + F.col("shards") - 1, F.col("shards"))
    return (with_plan.withColumn("shard_index", idx)
            .withColumn("shard", F.format_string("%s-%05d-of-%05d", F.col("split"), F.col("shard_index"),
                                                 F.col("last_index")))
            .withColumn("offset", F.col("ordinal") - first)
            .drop("_n", "shards", "last_index"))


def project_examples(records: DataFrame) -> DataFrame:
    """Image bytes and stamp, steering angles and stamps, with defaults for absent features."""
    angle = F.coalesce(F.col("steer_angle"), F.array(F.lit(0.0).cast("float"), F.lit(0.0).cast("float")))
    stamps = F.coalesce(F.col("steer_timestamp"), F.array(F.lit(-1).cast("long"), F.lit(-1).cast("long")))
    return records.select(
        "shard", "offset",
        F.coalesce(F.col("image_timestamp"), F.lit(-1).cast("long")).alias("image_timestamp"),
        F.coalesce(F.col("image_encoded"), F.lit(b"")).alias("image_encoded"),
        angle.alias("steer_angle"), stamps.alias("steer_timestamp"),
        ((F.size(angle) == 2) & (F.size(stamps) == 2)).alias("sizes_ok"))


def select_shards(records: DataFrame, name: str = "train") -> DataFrame:
    """Records of shards whose file name (after the last ``/``) starts with ``<name>-``."""
    base = F.regexp_extract(F.col("shard"), r"([^/]*)$", 1)
    return records.filter(base.startswith(f"{name}-"))


def number_records(records: DataFrame, out: str = "ordinal") -> DataFrame:
    """Numbers records from 0 in ``(shard, offset)`` order; shards are the coarse groups, so
    only one shard's records are sorted together."""
    return prefix_ordinal(records, [], [F.col("shard")], [F.col("offset").asc()], out)


def batch_records(numbered: DataFrame, total: int, batch_size: int = BATCH_SIZE,
                  ordinal: str = "ordinal") -> DataFrame:
    """Adds ``batch`` and ``position``; records of a final partial batch are dropped.

    ``total`` is the number of numbered records (a count, known before batching).
    """
    b = F.call_function("div", F.col(ordinal), F.lit(batch_size).cast("long"))
    return (numbered.withColumn("batch", b)
            .withColumn("position", F.pmod(F.col(ordinal), F.lit(batch_size).cast("long")))
            .filter(F.col("batch") < F.lit(total // batch_size)))


def limit_batches(batched: DataFrame, limit: int, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Whole batches in order until at least ``limit`` records are read."""
    batches = -(-limit // batch_size)
    return batched.filter(F.col("batch") < F.lit(batches))
