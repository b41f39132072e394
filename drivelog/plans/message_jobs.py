"""Message jobs: the landed message table, validation, scans with topic profiles, routing,
unions, ordering, clock shifts, time columns, frame names and the sensor tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivelog import schemas
from drivelog.functions import timecols
from drivelog.functions.images import inspect_frames
from drivelog.functions.paths import frame_filename
from drivelog.operators import messages as msg
from drivelog.operators import stats
from drivelog.operators.asof import DEFAULT_BUCKET_NS, bucketed_ordinal
from drivelog.operators.payloads import without_copies
from drivelog.plans.common import clean_messages, distinct_messages, load
from drivelog.session import new_output_dir

INGEST_COLUMNS = ["dataset", "path", "seq", "topic", "kind", "side", "ts_ns", "frame_id"]


def ingest_messages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Lands the messages of admitted logs, one per ``(path, seq)``, GPS topic preferred and
    cameras remapped, as Parquet partitioned by dataset and kind, payloads included.

    The write goes through Spark's commit protocol in overwrite mode, so a run stopped midway
    and started again ends with neither missing nor doubled rows.
    """
    out_dir = out_dir or new_output_dir(spark, "messages")
    clean = clean_messages(spark, root, distinct=without_copies)
    camera = F.coalesce(F.col("kind") == "camera", F.lit(False))
    # Images are written by the tasks that read them; other messages are gathered first, for few and large files.
    others = clean_messages(spark, root, columns=[c for c in schemas.PAYLOAD_COLUMNS if c != "image"]).filter(~camera)
    rows = clean.filter(camera).unionByName(others.hint("rebalance", "dataset", "kind"), allowMissingColumns=True)
    rows.write.mode("overwrite").partitionBy("dataset", "kind").parquet(out_dir)
    landed = spark.read.schema(clean.schema).parquet(out_dir)
    return landed.select(*INGEST_COLUMNS)


def validate_messages(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Counts rule violations in the message table and quarantines the violating rows.

    Rules: unknown_topic, payload_mismatch, duplicate_rows (rows beyond the first of a key),
    conflicting_duplicates (keys whose rows differ), unknown_file (paths without metadata).
    The rows beyond the first of exact duplicates are quarantined under ``duplicate_rows``; elsewhere
    the first of exact duplicates stands for all.
    """
    out_dir = out_dir or new_output_dir(spark, "quarantine")
    bag_infos, messages = load(spark, root, "bag_infos", "messages")
    routed = messages.withColumn("_kind", msg.kind_of_topic(F.col("topic")))
    nonnull = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in schemas.PAYLOAD_COLUMNS)
    implied = None
    for kind, col in schemas.PAYLOAD_OF_KIND.items():
        cond = F.col("_kind") == kind
        hit = F.col(col).isNotNull()
        implied = F.when(cond, hit) if implied is None else implied.when(cond, hit)
    unknown_topic = ~F.coalesce(F.col("topic").isin(*schemas.ALL_TOPICS), F.lit(False))
    mismatch = (nonnull != 1) | ~F.coalesce(implied, F.lit(False))
    known = bag_infos.select("path").distinct().withColumn("_known", F.lit(True))
    flagged = (routed.join(known, "path", "left")
               .withColumn("unknown_topic", unknown_topic)
               .withColumn("payload_mismatch", mismatch)
               .withColumn("unknown_file", F.col("_known").isNull())
               .withColumn("_content", F.xxhash64(*msg.every_field(messages)))
               .drop("_known", "_kind"))
    keyed = flagged.groupBy("path", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_content").alias("versions"))

    def rules(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("violations"))
            for r in names])).alias("x")).select("x.*")

    row_rules = rules(flagged.agg(F.count_if("unknown_topic").alias("unknown_topic"),
                                  F.count_if("payload_mismatch").alias("payload_mismatch")),
                      ["unknown_topic", "payload_mismatch"])
    key_rules = rules(keyed.agg(F.sum(F.col("copies") - 1).alias("duplicate_rows"),
                                F.count_if(F.col("versions") > 1).alias("conflicting_duplicates")),
                      ["duplicate_rows", "conflicting_duplicates"])
    file_rules = rules(flagged.filter("unknown_file").agg(F.count_distinct("path").alias("unknown_file")),
                       ["unknown_file"])
    bad = flagged.filter(F.col("unknown_topic") | F.col("payload_mismatch") | F.col("unknown_file"))
    bad.drop("_content").distinct().write.mode("overwrite").parquet(f"{out_dir}/violations")
    # All copies of a row beyond its first; copies of one message are few.
    copy = F.row_number().over(Window.partitionBy("path", "seq", "_content").orderBy("topic"))
    repeated = flagged.join(keyed.filter(F.col("copies") > F.col("versions")).select("path", "seq"), ["path", "seq"], "left_semi")
    repeated.withColumn("_copy", copy).filter("_copy > 1").drop("_copy", "_content").write.mode("overwrite").parquet(
        f"{out_dir}/duplicate_rows")
    conflicts = keyed.filter(F.col("versions") > 1).select("path", "seq")
    flagged.join(conflicts, ["path", "seq"], "left_semi").drop("_content").distinct().write.mode("overwrite").parquet(
        f"{out_dir}/conflicting_duplicates")
    return row_rules.unionByName(key_rules).unionByName(file_rules)


def scan_messages(spark: SparkSession, root: str) -> DataFrame:
    """Export-profile messages of admitted logs, header-stamped, cameras remapped."""
    m = clean_messages(spark, root, topics=schemas.PROFILES["export"], columns=[], one_gps_topic=False)
    return m.select("dataset", "path", "seq", "topic", "ts_ns", "frame_id")


def filter_topics(spark: SparkSession, root: str) -> DataFrame:
    """Messages kept per topic by each standard topic profile."""
    m = distinct_messages(spark, root, ["path", "seq", "topic"])
    names = F.array(*[F.when(F.col("topic").isin(*topics), F.lit(name)) for name, topics in schemas.PROFILES.items()])
    return (m.select("topic", F.explode(F.array_compact(names)).alias("profile"))
            .groupBy("profile", "topic").agg(F.count(F.lit(1)).alias("messages"))
            .select("profile", "topic", "messages"))


def route_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its sensor kind and, for frames, camera side."""
    m = distinct_messages(spark, root, ["dataset", "path", "seq", "topic"])
    return msg.route_messages(m).select("dataset", "path", "seq", "topic", "kind", "side")


def union_logs(spark: SparkSession, root: str) -> DataFrame:
    """One stream per dataset and sensor kind across split files, cameras and GPS topics."""
    m = distinct_messages(spark, root, ["dataset", "path", "seq", "topic", "ts_ns"])
    return stats.union_logs(msg.route_messages(m))


def union_datasets(spark: SparkSession, root: str, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Frames of all datasets in one stream, numbered per dataset in stamp order."""
    m = distinct_messages(spark, root, ["dataset", "path", "seq", "topic", "ts_ns"])
    frames = msg.camera_frames(m)
    out = bucketed_ordinal(frames, ["dataset"], "ts_ns", ["ts_ns", "side_rank", "path", "seq"], bucket_ns,
                           "ordinal", start=1)
    return out.select("dataset", "path", "seq", "side", "ts_ns", "ordinal")


def order_events(spark: SparkSession, root: str, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Export-profile messages ranked per dataset and kind by stamp, cameras center-left-right."""
    m = distinct_messages(spark, root, ["dataset", "path", "seq", "topic", "ts_ns"])
    m = msg.route_messages(msg.filter_topics(m, schemas.PROFILES["export"]))
    return msg.order_rank(m, bucket_ns).select("dataset", "kind", "path", "seq", "ts_ns", "rank")


def shift_clocks(spark: SparkSession, root: str, steering_offset_ns: int = -20_000_000,
                 gps_offset_ns: int = 150_000_000) -> DataFrame:
    """Steering, gear and GPS messages with clock offsets applied (64-bit stamps)."""
    m = distinct_messages(spark, root, ["dataset", "path", "seq", "topic", "ts_ns"])
    m = m.filter(msg.topic_of_kind("steering") | msg.topic_of_kind("gear") | msg.topic_of_kind("gps"))
    out = msg.shift_clocks(m, steering_offset_ns, gps_offset_ns)
    return out.select("dataset", "path", "seq", msg.kind_of_topic(F.col("topic")).alias("kind"), "ts_ns")


def time_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each stamp as a timestamp, ISO text with microseconds, whole seconds and nanosecond digits."""
    m = distinct_messages(spark, root, ["path", "seq", "ts_ns"])
    t = F.col("ts_ns")
    return m.select("path", "seq", "ts_ns", timecols.ns_to_timestamp(t).alias("event_time"),
                    timecols.ns_to_text(t).alias("event_text"), timecols.ns_to_seconds(t).alias("seconds"),
                    timecols.ns_fraction(t).alias("nanos"))


def frame_paths(spark: SparkSession, root: str, fmt: str = "jpg") -> DataFrame:
    """Each frame's image file name within its dataset, and whether it owns that name."""
    m = distinct_messages(spark, root, ["dataset", "path", "seq", "topic", "ts_ns"])
    frames = msg.camera_frames(m).withColumn("filename", frame_filename(F.col("side"), F.col("ts_ns"), fmt))
    return owners(frames).select("dataset", "path", "seq", "filename", "owner")


def owners(frames: DataFrame) -> DataFrame:
    """Adds ``owner``: true for the frame latest in ``(path, seq)`` among frames of one dataset
    sharing a file name. Groups are frames of one stamp and side, so they stay small."""
    last = (frames.groupBy("dataset", "filename")
            .agg(F.max(F.struct("path", "seq")).alias("_own")))
    return (frames.join(last, ["dataset", "filename"], "left")
            .withColumn("owner", (F.col("_own.path") == F.col("path")) & (F.col("_own.seq") == F.col("seq")))
            .drop("_own"))


def camera_table(spark: SparkSession, root: str, fmt: str = "jpg") -> DataFrame:
    """Per frame: stamp, decoded (compressed) or declared (raw) dimensions, frame id, file name."""
    (messages,) = load(spark, root, "messages")
    return camera_rows(messages, fmt)


def camera_rows(messages: DataFrame, fmt: str = "jpg") -> DataFrame:
    """The camera table of ``messages``. Images are read where they lie; only the table's small
    columns are shuffled to remove copies."""
    frames = msg.camera_frames(messages.select("dataset", "path", "seq", "topic", "ts_ns", "frame_id", "image"))
    return msg.camera_table(inspect_frames(frames), fmt).dropDuplicates(["path", "seq"])


def _sensor(spark: SparkSession, root: str, kind: str, keep_topic: bool = False) -> DataFrame:
    payload = "steering" if kind == "steering" else kind
    m = distinct_messages(spark, root, ["dataset", "path", "seq", "topic", "ts_ns", payload])
    return msg.sensor_table(m, kind, keep_topic)


def steering_table(spark: SparkSession, root: str) -> DataFrame:
    """Per steering report: stamp, wheel angle, torque and speed."""
    return _sensor(spark, root, "steering")


def gps_table(spark: SparkSession, root: str) -> DataFrame:
    """Per fix of either GPS topic: stamp, status, service, latitude, longitude, altitude."""
    return _sensor(spark, root, "gps", keep_topic=True).select(
        "dataset", "path", "seq", "topic", "timestamp", "status", "service", "lat", "long", "alt")


def imu_table(spark: SparkSession, root: str) -> DataFrame:
    """Per IMU report: stamp and linear acceleration on three axes."""
    return _sensor(spark, root, "imu")


def gear_table(spark: SparkSession, root: str) -> DataFrame:
    """Per gear report: stamp, reported state and commanded gear."""
    return _sensor(spark, root, "gear")


def throttle_table(spark: SparkSession, root: str) -> DataFrame:
    """Per throttle report: stamp and pedal input."""
    return _sensor(spark, root, "throttle")


def brake_table(spark: SparkSession, root: str) -> DataFrame:
    """Per brake report: stamp and pedal input."""
    return _sensor(spark, root, "brake")


def dump_counts(spark: SparkSession, root: str) -> DataFrame:
    """Images and non-image messages per dataset, as the dump handles them."""
    return stats.dump_counts(distinct_messages(spark, root, ["dataset", "path", "seq", "topic"]))


def arrival_delays(spark: SparkSession, root: str, buffer_ns: int = 240_000_000_000) -> DataFrame:
    """Receive delay of messages per dataset and sensor kind, against the reorder buffer."""
    m = distinct_messages(spark, root, ["dataset", "path", "seq", "topic", "ts_ns", "record_ns"])
    return stats.arrival_delays(msg.route_messages(m), buffer_ns)
