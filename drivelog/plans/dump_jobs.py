"""Dump jobs: sensor-table CSVs, the interpolated frame table, frame image files and
manifests per dataset, and the per-dataset health report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelog import schemas
from drivelog.functions import timecols
from drivelog.functions.paths import frame_filename
from drivelog.operators import align, catalog as cat, gate, messages as msg, stats
from drivelog.operators.asof import DEFAULT_BUCKET_NS
from drivelog.operators.payloads import inspected
from drivelog.plans.catalog_jobs import _write_manifests
from drivelog.plans.common import clean_messages, distinct_messages, frames_of, load
from drivelog.plans.image_jobs import named_frames, write_images
from drivelog.plans.message_jobs import camera_rows
from drivelog.plans.staging import stage
from drivelog.session import new_output_dir
from drivelog.sinks.files import read_csv_counts, write_csv_files

SENSOR_KINDS = ("steering", "gps", "imu", "throttle", "brake", "gear")
INTERPOLATED = ["dataset", "ts_ns", "width", "height", "frame_id", "filename", "angle", "torque", "speed",
                "lat", "long", "alt"]


def _write_tables(spark: SparkSession, m: DataFrame, datasets: DataFrame, out_dir: str, kinds, camera: DataFrame | None) -> DataFrame:
    """Writes one CSV file per table and dataset, also where it has no rows, and reads the row counts back."""
    tables = {k: msg.sensor_table(m, k) for k in kinds}
    if camera is not None:
        tables = {"camera": camera, **tables}
    counts = []
    for name, t in tables.items():
        # Rows are ordered by (timestamp, path, seq); the files hold the table's own columns.
        ordered = t.select("dataset", *[c for c in t.columns if c not in ("dataset", "path", "seq")],
                           F.col("path").alias("_path"), F.col("seq").alias("_seq"))
        write_csv_files(ordered, datasets, f"{out_dir}/{name}", ["timestamp", "_path", "_seq"], drop=("_path", "_seq"))
        counts.append(read_csv_counts(spark, f"{out_dir}/{name}").withColumn("table", F.lit(name)))
    return reduce(DataFrame.unionByName, counts)


def _report(datasets: DataFrame, counts: DataFrame, names) -> DataFrame:
    grid = datasets.select("dataset").distinct().withColumn("table", F.explode(F.array(*[F.lit(n) for n in names])))
    return (grid.join(counts, ["dataset", "table"], "left")
            .select("dataset", "table", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def write_sensor_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the seven sensor tables of every dataset as CSV and reports rows written."""
    out_dir = out_dir or new_output_dir(spark, "tables")
    m = stage(distinct_messages(spark, root, ["dataset", "path", "seq", "topic", "ts_ns", "frame_id", *[
        c for c in schemas.PAYLOAD_COLUMNS if c not in ("image", "wheel_speed")]]), "table-messages")
    (raw,) = load(spark, root, "messages")
    counts = _write_tables(spark, m, m, out_dir, SENSOR_KINDS, stage(camera_rows(raw), "table-frames"))
    return _report(m, counts, ("camera",) + SENSOR_KINDS)


def dump_messages_only(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The dump without cameras: six sensor CSVs per dataset and one manifest per admitted log."""
    out_dir = out_dir or new_output_dir(spark, "dump-messages")
    bag_files, bag_infos = load(spark, root, "bag_files", "bag_infos")
    m = stage(clean_messages(spark, root, topics=schemas.PROFILES["messages_only"],
                             columns=[c for c in schemas.PAYLOAD_COLUMNS if c not in ("image", "wheel_speed")]),
              "messages-only")
    admitted = stage(cat.catalog(bag_files, bag_infos).filter(F.col("status") == "admitted"), "admitted")
    counts = _write_tables(spark, m, admitted, out_dir, SENSOR_KINDS, None)
    _write_manifests(bag_infos, bag_files, f"{out_dir}/manifests")
    return _report(admitted, counts, SENSOR_KINDS)


def _interpolated_frames(m: DataFrame, frames: DataFrame, bucket_ns: int, fmt: str = "jpg") -> DataFrame:
    inter = align.interpolate_frames(frames, m, bucket_ns)
    return inter.withColumn("filename", frame_filename(F.col("side"), F.col("ts_ns"), fmt))


def _write_interpolated_csv(rows: DataFrame, path: str) -> None:
    out = rows.select("dataset", timecols.ns_to_text(F.col("ts_ns"), " ").alias("index"),
                      F.col("ts_ns").alias("timestamp"), "width", "height", "frame_id", "filename",
                      "angle", "torque", "speed", "lat", "long", "alt",
                      F.col("path").alias("_path"), F.col("seq").alias("_seq"))
    write_csv_files(out, rows, path, ["timestamp", "_path", "_seq"], drop=("_path", "_seq"))


def write_interpolated(spark: SparkSession, root: str, out_dir: str | None = None,
                       bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Writes each dataset's interpolated frame table as CSV led by a datetime index."""
    out_dir = out_dir or new_output_dir(spark, "interpolated")
    m = stage(distinct_messages(spark, root, ["dataset", "path", "seq", "topic", "ts_ns", "frame_id",
                                              "steering", "gps"]), "interp-messages")
    (raw,) = load(spark, root, "messages")
    sizes = camera_rows(raw).select("path", "seq", "width", "height")
    frames = msg.camera_frames(m).join(sizes, ["path", "seq"]).select(
        "dataset", "path", "seq", "ts_ns", "frame_id", "side", "width", "height")
    rows = stage(_interpolated_frames(m, frames, bucket_ns), "interpolated")
    _write_interpolated_csv(rows, out_dir)
    counts = read_csv_counts(spark, out_dir)
    bounds = rows.groupBy("dataset").agg(F.min("ts_ns").alias("first_ts_ns"), F.max("ts_ns").alias("last_ts_ns"))
    return counts.join(bounds, "dataset").select("dataset", "rows", "first_ts_ns", "last_ts_ns")


def dump_dataset(spark: SparkSession, root: str, out_dir: str | None = None, fmt: str = "jpg",
                 bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Dumps every dataset: frame images, seven sensor CSVs, manifests, the interpolated table
    (returned, one row per image file), a quarantine of unusable frames, and counts."""
    out_dir = out_dir or new_output_dir(spark, "dump")
    bag_files, bag_infos, raw = load(spark, root, "bag_files", "bag_infos", "messages")
    m = stage(clean_messages(spark, root, columns=[c for c in schemas.PAYLOAD_COLUMNS
                                                  if c not in ("image", "wheel_speed")]), "dump-messages")
    frames = stage(inspected(frames_of(m), raw), "dump-inspected")
    frames.filter(~F.col("valid")).select("dataset", "path", "seq", "topic", "ts_ns", "reason").write.mode(
        "overwrite").parquet(f"{out_dir}/quarantine")
    owned = stage(named_frames(frames.filter("valid"), fmt), "dump-named")
    write_images(owned, raw, f"{out_dir}/frames", fmt)
    # Sensor tables and manifests.
    camera = msg.camera_table(frames, fmt)
    _write_tables(spark, m, m, f"{out_dir}/tables", SENSOR_KINDS, camera)
    _write_manifests(bag_infos, bag_files, f"{out_dir}/manifests")
    # Interpolated table of the usable frames, one row per image file.
    keys = owned.select("dataset", "path", "seq", "ts_ns", "frame_id", "side", "width", "height")
    rows = stage(_interpolated_frames(m, keys, bucket_ns, fmt), "dump-interpolated")
    _write_interpolated_csv(rows, f"{out_dir}/interpolated")
    stats.dump_counts(m).write.mode("overwrite").json(f"{out_dir}/counts")
    return rows.select(*INTERPOLATED)


def dataset_report(spark: SparkSession, root: str, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """One health row per dataset: logs by status, extent, counts, kept frames and gaps."""
    bag_files, bag_infos, raw = load(spark, root, "bag_files", "bag_infos", "messages")
    catalog = stage(cat.catalog(bag_files, bag_infos), "report-catalog")
    logs = catalog.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("logs"), F.count_if(F.col("status") == "admitted").alias("admitted"),
        F.count_if(F.col("status") == "orphan").alias("orphans"), F.count_if(F.col("status") == "empty").alias("empty"))
    extent = cat.dataset_extent(cat.admit_logs(cat.log_catalog(bag_infos))).select("dataset", "start_ns", "end_ns")
    admitted = catalog.filter(F.col("status") == "admitted").select("path")
    counted = stats.dump_counts(msg.distinct_messages(
        raw.select("dataset", "path", "seq", "topic").join(admitted, "path", "left_semi")))
    m = stage(clean_messages(spark, root, topics=schemas.PROFILES["export"], columns=["steering", "gps", "gear"]),
              "report-messages")
    gated = gate.gate_and_bracket(frames_of(m), m, bucket_ns=bucket_ns, stage=stage)
    kept = gated.filter("kept").groupBy("dataset").agg(
        F.count(F.lit(1)).alias("kept"), F.count_if(F.col("steer_prev").isNull()).alias("no_prev_steering"),
        F.count_if(F.col("gps_next").isNull()).alias("no_next_gps"))
    out = logs.join(extent, "dataset", "left").join(counted, "dataset", "left").join(kept, "dataset", "left")
    zero = F.lit(0).cast("long")
    return out.select("dataset", "logs", "admitted", "orphans", "empty", "start_ns", "end_ns",
                      *[F.coalesce(F.col(c), zero).cast("long").alias(c)
                        for c in ("images", "messages", "kept", "no_prev_steering", "no_next_gps")])
