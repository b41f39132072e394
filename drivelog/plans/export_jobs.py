"""Export jobs: gated, bracketed, split training examples in shards, with counts,
reconciliation and statistics.

The plan follows the data: gate, bracket and split run on frame keys and small sensor
values. Images of frames that survive them are inspected where they lie, and only the results join
the keys, which are then numbered. At last each written image is fetched once and goes to its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelog import schemas
from drivelog.functions.images import encoded_image, probe, register_codec
from drivelog.operators import catalog as cat
from drivelog.operators import examples as ex
from drivelog.operators import stats
from drivelog.operators.align import bracket_arrays
from drivelog.operators.asof import DEFAULT_BUCKET_NS
from drivelog.operators.gate import gate_and_bracket
from drivelog.operators.messages import camera_frames, shift_clocks, topic_of_kind
from drivelog.operators.payloads import inspected, with_images
from drivelog.plans.common import clean_messages, distinct_messages, file_table, frames_of, load
from drivelog.plans.staging import stage
from drivelog.session import new_output_dir
from drivelog.sinks.files import write_shards
from drivelog.sinks.tfrecord import write_tfrecord_shards

EXAMPLE_INDEX = ["dataset", "path", "seq", "side", "ts_ns", "split", "shard", "offset"]
FEATURES = ["image_timestamp", "image_height", "image_width", "image_channels", "image_dataset_id",
            "image_frame_id", "image_colorspace", "image_format", "image_encoded", "steer_timestamp",
            "steer_angle", "steer_torque", "steer_speed", "gps_timestamp", "gps_lat", "gps_long", "gps_alt"]


def export_outcomes(spark: SparkSession, root: str, split: str | float = "train", keep: float = 1.0,
                    seed: int = 0, center_only: bool = False, bucket_ns: int = DEFAULT_BUCKET_NS,
                    steering_offset_ns: int = 0, gps_offset_ns: int = 0) -> DataFrame:
    return _outcomes_and_messages(spark, root, split, keep, seed, center_only, bucket_ns,
                                  steering_offset_ns, gps_offset_ns)[0]


def _outcomes_and_messages(spark: SparkSession, root: str, split, keep, seed, center_only,
                           bucket_ns: int = DEFAULT_BUCKET_NS, steering_offset_ns: int = 0,
                           gps_offset_ns: int = 0) -> tuple[DataFrame, DataFrame]:
    """Every frame of the exported messages with its gate, brackets, split and one outcome.

    ``outcome`` is ``discarded`` (gate closed, split draw discarded, or a side camera drawn
    for validation), else ``invalid`` (image fails inspection), else the split name. Frames
    reaching inspection carry its results, and none carries an image. Clock offsets shift steering
    and gear stamps (``steering_offset_ns``) and GPS stamps (``gps_offset_ns``) before the gate,
    so examples carry the shifted stamps. A pure validation export reads only the center camera.
    """
    m = clean_messages(spark, root, topics=schemas.PROFILES["export"], columns=["steering", "gps", "gear"])
    if center_only or split == "validation":
        m = m.filter(~topic_of_kind("camera") | F.col("topic").isin(*schemas.CENTER_CAMERA_TOPICS))
    if steering_offset_ns or gps_offset_ns:
        m = shift_clocks(m, steering_offset_ns, gps_offset_ns)
    m = stage(m, "export-messages")
    gated = gate_and_bracket(frames_of(m), m, bucket_ns=bucket_ns, stage=stage)
    drawn = ex.filter_validation_cameras(ex.assign_split(gated, split, keep, seed))
    drawn = stage(drawn, "export-drawn")
    passing = F.col("kept") & F.col("outcome").isin("train", "validation")
    candidates = drawn.filter(passing)
    (raw,) = load(spark, root, "messages")
    checked = inspected(candidates, raw).withColumn(
        "outcome", F.when(~F.col("valid"), F.lit("invalid")).otherwise(F.col("outcome")))
    rest = drawn.filter(~passing).withColumn("outcome", F.lit("discarded"))
    return checked.unionByName(rest, allowMissingColumns=True), m


def written_examples(numbered: DataFrame, messages: DataFrame, fmt: str = "jpg") -> DataFrame:
    """Frames that are numbered into shards, with their example features."""
    data, _ = encoded_image(fmt)
    return ex.example_features(bracket_arrays(with_images(numbered, messages)), data, fmt,
                               keep=("side", "ts_ns", "split", "shard", "offset"))


def assign_split(spark: SparkSession, root: str, split: str | float = 0.2, keep: float = 1.0,
                 seed: int = 0) -> DataFrame:
    """Each frame's uniform draw and split (train, validation or discarded)."""
    m = distinct_messages(spark, root, ["dataset", "path", "seq", "topic", "ts_ns"])
    return ex.assign_split(camera_frames(m), split, keep, seed).select(
        "dataset", "path", "seq", "side", "ts_ns", "draw", "split_name")


def filter_validation_cameras(spark: SparkSession, root: str, split: str | float = 0.2, keep: float = 1.0,
                              seed: int = 0) -> DataFrame:
    """Each frame's outcome after side-camera frames drawn for validation are discarded."""
    m = distinct_messages(spark, root, ["dataset", "path", "seq", "topic", "ts_ns"])
    out = ex.filter_validation_cameras(ex.assign_split(camera_frames(m), split, keep, seed))
    return out.select("dataset", "path", "seq", "side", "ts_ns", "outcome")


def build_examples(spark: SparkSession, root: str, fmt: str = "jpg",
                   bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """The seventeen example features of every frame with a valid image."""
    from drivelog.operators.align import bracket_channels, bracket_specs
    from drivelog.operators.asof import asof_attach

    m = stage(distinct_messages(spark, root, ["dataset", "path", "seq", "topic", "ts_ns", "frame_id",
                                              "steering", "gps"]), "example-messages")
    frames = frames_of(m)
    samples, chans = bracket_channels(m, with_gear=False)
    bracketed = stage(bracket_arrays(asof_attach(frames, samples, ["dataset"], "ts_ns", chans, bracket_specs(),
                                                 bucket_ns=bucket_ns)), "example-frames")
    (raw,) = load(spark, root, "messages")
    usable = stage(inspected(bracketed, raw).filter("valid"), "usable-frames")
    data, _ = encoded_image(fmt)
    return ex.example_features(with_images(usable, raw), data, fmt).select("dataset", "path", "seq", *FEATURES)


def export_counts(spark: SparkSession, root: str, split: str | float = 0.2, keep: float = 1.0,
                  seed: int = 0) -> DataFrame:
    """Frames per outcome (train, validation, discarded, invalid) of one export."""
    return stats.outcome_counts(export_outcomes(spark, root, split, keep, seed))


def _expected(spark: SparkSession, root: str, center_only: bool) -> DataFrame:
    """What the metadata promises to an export that reads all cameras, or only the center one."""
    (bag_infos,) = load(spark, root, "bag_infos")
    counts = cat.expected_profile(file_table(spark, root), bag_infos, "export_center" if center_only else "export")
    return counts.select("dataset", F.col("expected_messages").alias("export_messages"), F.col("expected_images").alias("images"))


def _read_counts(spark: SparkSession, root: str) -> DataFrame:
    m = clean_messages(spark, root, topics=schemas.PROFILES["export"], columns=[])
    return m.groupBy("dataset").agg(F.count(F.lit(1)).alias("read_messages"))


def reconcile_counts(spark: SparkSession, root: str, split: str | float = 0.2, keep: float = 1.0,
                     seed: int = 0) -> DataFrame:
    """Messages and images handled vs. what the metadata promised, per dataset."""
    (bag_infos,) = load(spark, root, "bag_infos")
    expected = cat.expected_counts(bag_infos, cat.admit_logs(cat.log_catalog(bag_infos)))
    outcomes = export_outcomes(spark, root, split, keep, seed)
    handled = (outcomes.filter(F.col("outcome").isin("train", "validation", "discarded"))
               .groupBy("dataset").agg(F.count(F.lit(1)).alias("handled_images")))
    return stats.reconcile_counts(expected, _read_counts(spark, root), handled)


def label_stats(spark: SparkSession, root: str, split: str | float = "train", keep: float = 1.0,
                seed: int = 0) -> DataFrame:
    """Steering angle, latitude and longitude statistics over samples of written examples."""
    outcomes = export_outcomes(spark, root, split, keep, seed)
    return stats.label_stats(outcomes.filter(F.col("outcome").isin("train", "validation")))


def plan_shards(spark: SparkSession, root: str, per_shard: int = 100, split: str | float = 0.2,
                keep: float = 1.0, seed: int = 0) -> DataFrame:
    """Shard count, last index and name suffix per split, from the real example count."""
    outcomes = export_outcomes(spark, root, split, keep, seed)
    written = outcomes.filter(F.col("outcome").isin("train", "validation")).withColumn("split", F.col("outcome"))
    return ex.plan_shards(written, per_shard)


def assign_shards(spark: SparkSession, root: str, per_shard: int = 100, split: str | float = 0.2,
                  keep: float = 1.0, seed: int = 0, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Each written example's ordinal in its split, shard name and offset in the shard."""
    outcomes = export_outcomes(spark, root, split, keep, seed, bucket_ns=bucket_ns)
    written = outcomes.filter(F.col("outcome").isin("train", "validation")).withColumn("split", F.col("outcome"))
    return ex.assign_shards(written, per_shard, bucket_ns).select("path", "seq", "split", "ordinal", "shard", "offset")


def _export(spark: SparkSession, root: str, out_dir: str, split, keep, seed, per_shard, center_only,
            fmt: str = "jpg", shard_format: str = "tfrecord", steering_offset_ns: int = 0,
            gps_offset_ns: int = 0) -> tuple[DataFrame, DataFrame | None]:
    """Runs one export into ``out_dir``; returns the index of the written examples and the shard files written.

    Shards are ``records/<split>-NNNNN-of-MMMMM`` TFRecord files, or with ``shard_format`` set
    to ``parquet`` one Parquet folder per shard. Images are encoded once, for the files.
    """
    register_codec(spark)
    outcomes, messages = _outcomes_and_messages(spark, root, split, keep, seed, center_only,
                                                steering_offset_ns=steering_offset_ns, gps_offset_ns=gps_offset_ns)
    outcomes = stage(outcomes, "export-outcomes")
    outcomes.filter(F.col("outcome") == "invalid").select(
        "dataset", "path", "seq", "topic", "ts_ns", "reason").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    written = outcomes.filter(F.col("outcome").isin("train", "validation")).withColumn("split", F.col("outcome"))
    numbered = stage(ex.assign_shards(written, per_shard), "numbered-examples")
    (raw,) = load(spark, root, "messages")
    examples = written_examples(numbered, raw, fmt).select(*EXAMPLE_INDEX, *FEATURES)
    files = None
    if shard_format == "tfrecord":
        files = stage(write_tfrecord_shards(examples, f"{out_dir}/records", FEATURES), "shards-written")
    elif shard_format == "parquet":
        write_shards(examples, f"{out_dir}/records")
    else:
        raise ValueError(f"shard_format must be tfrecord or parquet, not {shard_format!r}")
    stats.outcome_counts(outcomes).write.mode("overwrite").json(f"{out_dir}/counts")
    stats.label_stats(written).write.mode("overwrite").json(f"{out_dir}/label_stats")
    expected = _expected(spark, root, center_only or split == "validation")
    handled = (outcomes.filter(F.col("outcome") != "invalid").groupBy("dataset")
               .agg(F.count(F.lit(1)).alias("handled_images")))
    read = messages.groupBy("dataset").agg(F.count(F.lit(1)).alias("read_messages"))
    stats.reconcile_counts(expected, read, handled).write.mode("overwrite").json(f"{out_dir}/reconcile")
    return numbered.select(*EXAMPLE_INDEX), files


def export_examples(spark: SparkSession, root: str, out_dir: str | None = None, split: str | float = "train",
                    keep: float = 1.0, seed: int = 0, per_shard: int = ex.PER_SHARD, fmt: str = "jpg",
                    center_only: bool = False, steering_offset_ns: int = 0, gps_offset_ns: int = 0,
                    shard_format: str = "tfrecord") -> DataFrame:
    """Exports gated, bracketed, split examples from all datasets into shard files.

    ``fmt`` is the image encoding (``jpg`` or ``png``), ``center_only`` reads only the center
    camera (after remapping), and the offsets shift sensor clocks before alignment.
    """
    out_dir = out_dir or new_output_dir(spark, "export")
    return _export(spark, root, out_dir, split, keep, seed, per_shard, center_only, fmt, shard_format,
                   steering_offset_ns, gps_offset_ns)[0]


def export_center_only(spark: SparkSession, root: str, out_dir: str | None = None, split: str | float = 0.2,
                       keep: float = 1.0, seed: int = 0, per_shard: int = 100) -> DataFrame:
    """The export with only the center camera read (after remapping)."""
    out_dir = out_dir or new_output_dir(spark, "export-center")
    return _export(spark, root, out_dir, split, keep, seed, per_shard, True)[0]


def export_validation(spark: SparkSession, root: str, out_dir: str | None = None, keep: float = 1.0, seed: int = 0,
                      per_shard: int = 100) -> DataFrame:
    """A validation set of all recordings, from center cameras alone."""
    out_dir = out_dir or new_output_dir(spark, "export-validation")
    return _export(spark, root, out_dir, "validation", keep, seed, per_shard, True)[0].select(
        "dataset", "path", "seq", "ts_ns", "shard", "offset")


def write_examples(spark: SparkSession, root: str, out_dir: str | None = None, per_shard: int = 100,
                   split: str | float = 0.2, keep: float = 1.0, seed: int = 0) -> DataFrame:
    """Writes each split's examples into numbered shard files; one row per file written."""
    out_dir = out_dir or new_output_dir(spark, "examples")
    files = _export(spark, root, out_dir, split, keep, seed, per_shard, False)[1]
    return files.select("shard", "records", "first_ts_ns", "last_ts_ns")


def channel_stats(spark: SparkSession, root: str, split: str | float = "train", keep: float = 1.0, seed: int = 0,
                  fmt: str = "jpg") -> DataFrame:
    """Per-channel RGB mean and standard deviation over the images an export writes."""
    register_codec(spark)
    written = export_outcomes(spark, root, split, keep, seed).filter(F.col("outcome").isin("train", "validation"))
    (raw,) = load(spark, root, "messages")
    data, _ = encoded_image(fmt)
    return stats.channel_stats(with_images(stage(written, "written-frames"), raw).select(probe(data).alias("probe")))
