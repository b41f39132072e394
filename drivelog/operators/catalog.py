"""Log catalog: discovery, time ranges, admission of logs into datasets, metadata counts.

A dataset is the directory that directly holds ``*.bag`` files. Within a dataset, logs are
admitted in file-name order when they fall within a slack (ten minutes) of the range admitted
so far; the others are orphans. The catalog is metadata, one row per file, so the per-dataset
fold over file names runs on lists of file metadata, never on messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Column
from pyspark.sql import functions as F

from drivelog import schemas
from drivelog.functions.paths import dataset_of, file_name, name_matches
from drivelog.operators.messages import drop_old_gps, swap_cameras

ADMIT_SLACK_NS = 600_000_000_000


def seconds_to_ns(seconds: Column) -> Column:
    """Seconds as a double times 1e9 in double precision, truncated toward zero to a long."""
    return F.when(~F.isnan(seconds), (seconds * F.lit(1e9)).cast("long"))


def discover_datasets(bag_files: DataFrame, pattern: str = "*.bag") -> DataFrame:
    """Log files of a directory listing and the dataset (directory) each belongs to.

    ``pattern`` is a glob matched case-sensitively against the last path segment only.
    """
    return (bag_files
            .filter(name_matches(F.col("path"), pattern))
            .select(dataset_of(F.col("path")).alias("dataset"), "path", "length"))


def log_catalog(bag_infos: DataFrame) -> DataFrame:
    """One row per log with its time range in nanoseconds and message counts per topic."""
    topics = F.array_sort(F.transform(
        F.coalesce(F.col("topics"), F.array()),
        lambda t: F.struct(t["topic"].alias("topic"), t["messages"].alias("messages"))))
    return bag_infos.select(
        dataset_of(F.col("path")).alias("dataset"),
        "path",
        seconds_to_ns(F.col("start")).alias("start_ns"),
        seconds_to_ns(F.col("end")).alias("end_ns"),
        seconds_to_ns(F.col("duration")).alias("duration_ns"),
        F.col("messages"),
        topics.alias("topics"),
    )


def drop_empty_logs(logs: DataFrame) -> DataFrame:
    """Keeps logs that have both a start and an end time."""
    return logs.dropna(subset=["start_ns", "end_ns"])


def admission_fold(logs: Column, slack_ns: int = ADMIT_SLACK_NS) -> Column:
    """Folds a path-sorted array of ``struct(path, start_ns, end_ns)`` into the same entries
    with ``admitted``: the first sets ``[lo, hi]``; a later one is admitted, widening the range,
    when ``start - slack <= hi`` and ``lo <= end + slack``; an orphan is never reconsidered."""
    slack = F.lit(slack_ns)
    init = F.struct(
        F.lit(None).cast("long").alias("lo"),
        F.lit(None).cast("long").alias("hi"),
        F.array().cast("array<struct<path:string,start_ns:long,end_ns:long,admitted:boolean>>").alias("out"),
    )

    def step(acc, x):
        fits = acc["lo"].isNull() | (((x["start_ns"] - slack) <= acc["hi"]) & (acc["lo"] <= (x["end_ns"] + slack)))
        entry = F.struct(x["path"].alias("path"), x["start_ns"].alias("start_ns"),
                         x["end_ns"].alias("end_ns"), fits.alias("admitted"))
        return F.struct(
            F.when(fits, F.least(F.coalesce(acc["lo"], x["start_ns"]), x["start_ns"])).otherwise(acc["lo"]).alias("lo"),
            F.when(fits, F.greatest(F.coalesce(acc["hi"], x["end_ns"]), x["end_ns"])).otherwise(acc["hi"]).alias("hi"),
            F.array_append(acc["out"], entry).alias("out"),
        )

    return F.aggregate(logs, init, step)["out"]


def admit_logs(logs: DataFrame, slack_ns: int = ADMIT_SLACK_NS) -> DataFrame:
    """Admits each dataset's non-empty logs in path (byte) order; the rest are orphans.

    The result depends on name order, not time order. Input: ``dataset, path, start_ns,
    end_ns``. The fold runs per dataset over its list of log metadata (one entry per file).
    """
    ranged = drop_empty_logs(logs.select("dataset", "path", "start_ns", "end_ns"))
    grouped = ranged.groupBy("dataset").agg(
        F.array_sort(F.collect_list(F.struct("path", "start_ns", "end_ns"))).alias("logs"))
    folded = grouped.select("dataset", admission_fold(F.col("logs"), slack_ns).alias("out"))
    return folded.select("dataset", F.inline("out")).select("dataset", "path", "start_ns", "end_ns", "admitted")


def dataset_extent(admission: DataFrame) -> DataFrame:
    """Earliest start, latest end and number of admitted logs per dataset."""
    return (admission.filter("admitted")
            .groupBy("dataset")
            .agg(F.min("start_ns").alias("start_ns"), F.max("end_ns").alias("end_ns"),
                 F.count(F.lit(1)).alias("logs")))


def remapped_datasets(paths: DataFrame, pattern: str = schemas.REMAP_GLOB) -> DataFrame:
    """``dataset, remap``: true when any file of the dataset has a name matching ``pattern``."""
    return (paths.select(dataset_of(F.col("path")).alias("dataset"),
                         name_matches(F.col("path"), pattern).alias("hit"))
            .groupBy("dataset").agg(F.bool_or("hit").alias("remap")))


def files_preferring_new_gps(bag_infos: DataFrame) -> DataFrame:
    """Paths whose metadata lists both GPS topics; their old GPS topic is dropped."""
    names = F.transform(F.coalesce(F.col("topics"), F.array()), lambda t: t["topic"])
    return (bag_infos
            .filter(F.array_contains(names, schemas.GPS_NEW_TOPIC) & F.array_contains(names, schemas.GPS_OLD_TOPIC))
            .select("path"))


def admitted_topic_rows(bag_infos: DataFrame, admission: DataFrame) -> DataFrame:
    """``dataset, path, start_ns, topic, messages`` per admitted log and listed topic; a log that lists
    none has one row with a NULL topic.

    The old GPS topic is left out of logs that also list the new one.
    """
    names = F.transform(F.coalesce(F.col("topics"), F.array()), lambda t: t["topic"])
    infos = bag_infos.select(
        "path",
        F.coalesce(F.col("topics"), F.array()).alias("topics"),
        F.array_contains(names, schemas.GPS_NEW_TOPIC).alias("has_new_gps"))
    rows = (admission.filter("admitted").select("dataset", "path", "start_ns")
            .join(infos, "path")
            .select("dataset", "path", "start_ns", "has_new_gps", F.explode_outer("topics").alias("t")))
    old = F.coalesce(F.col("t.topic") == schemas.GPS_OLD_TOPIC, F.lit(False))
    return (rows.filter(~(old & F.col("has_new_gps")))
            .select("dataset", "path", "start_ns", F.col("t.topic").alias("topic"),
                    F.col("t.messages").alias("messages")))


def topic_file_index(bag_infos: DataFrame, admission: DataFrame) -> DataFrame:
    """For each dataset and topic, the admitted files holding it ordered by ``(start, path)``."""
    rows = admitted_topic_rows(bag_infos, admission).filter(F.col("topic").isNotNull())
    return (rows.groupBy("dataset", "topic")
            .agg(F.array_sort(F.collect_list(F.struct("start_ns", "path"))).alias("files"))
            .select("dataset", "topic", F.transform("files", lambda f: f["path"]).alias("files")))


def expected_counts(bag_infos: DataFrame, admission: DataFrame) -> DataFrame:
    """Message and image totals each dataset should yield, from metadata alone."""
    rows = admitted_topic_rows(bag_infos, admission)
    t = F.col("topic")
    n = F.coalesce(F.col("messages"), F.lit(0))
    return rows.groupBy("dataset").agg(
        F.sum(F.when(t.isin(*schemas.PROFILES["dump"]), n).otherwise(0)).cast("long").alias("dump_messages"),
        F.sum(F.when(t.isin(*schemas.PROFILES["export"]), n).otherwise(0)).cast("long").alias("export_messages"),
        F.sum(F.when(t.isin(*schemas.CAMERA_TOPICS), n).otherwise(0)).cast("long").alias("images"),
    )


def profile_counts(files: DataFrame, bag_infos: DataFrame, messages: DataFrame) -> DataFrame:
    """What the metadata promises and what the messages hold, per dataset with an admitted log and reading profile.

    ``files`` is the catalog. Both sides go through the same steps: the old GPS topic is skipped in logs that also list
    the new one, and cameras are swapped where they must be before a profile selects its topics.
    """
    admitted = files.filter(F.col("status") == "admitted").select("path", "dataset", "remap", "prefer_new_gps")
    zero = F.lit(0).cast("long")
    listed = (bag_infos.select("path", F.explode_outer("topics").alias("t"))
              .select("path", F.col("t.topic").alias("topic"), F.coalesce("t.messages", zero).alias("expected"), zero.alias("read")))
    held = (messages.select("path", "seq", "topic").distinct().groupBy("path", "topic")
            .agg(F.count(F.lit(1)).alias("read")).select("path", "topic", zero.alias("expected"), "read"))
    counts = drop_old_gps(listed.unionByName(held).join(admitted, "path"), F.col("prefer_new_gps"))
    counts = swap_cameras(counts.withColumn("frame_id", F.lit("")), F.col("remap"))
    topic = F.col("topic")

    def totals(name: str, topics: tuple[str, ...]) -> Column:
        def total(column: str, chosen) -> Column:
            return F.sum(F.when(topic.isin(*chosen), F.col(column)).otherwise(0))

        images = [t for t in topics if t in schemas.CAMERA_TOPICS]
        none = F.sum(zero)
        return F.struct(F.lit(name).alias("profile"), total("expected", topics).alias("expected_messages"),
                        total("read", topics).alias("read_messages"),
                        (total("expected", images) if images else none).alias("expected_images"),
                        (total("read", images) if images else none).alias("read_images"))

    out = counts.groupBy("dataset").agg(F.array(*[totals(n, t) for n, t in schemas.PROFILES.items()]).alias("profiles"))
    return out.select("dataset", F.inline("profiles")).withColumn(
        "matches", (F.col("expected_messages") == F.col("read_messages")) & (F.col("expected_images") == F.col("read_images")))


def expected_profile(files: DataFrame, bag_infos: DataFrame, profile: str) -> DataFrame:
    """``expected_messages`` and ``expected_images`` of one reading profile per dataset, from metadata alone."""
    none = bag_infos.select("path", F.lit(0).cast("long").alias("seq"), F.lit("").alias("topic")).filter(F.lit(False))
    return profile_counts(files, bag_infos, none).filter(F.col("profile") == profile).select(
        "dataset", "expected_messages", "expected_images")


def catalog(bag_files: DataFrame, bag_infos: DataFrame, pattern: str = "*.bag",
            remap_pattern: str = schemas.REMAP_GLOB, slack_ns: int = ADMIT_SLACK_NS) -> DataFrame:
    """One row per log file with its range, message count, status, remap and GPS preference.

    ``status`` is ``empty`` (no time range, or no metadata), ``admitted`` or ``orphan``;
    ``remap`` is true for every log of a dataset in which any log name matches the remap glob;
    ``prefer_new_gps`` is true when the file's metadata lists both GPS topics. Admission and
    remap come from one aggregate per dataset, joined back once.
    """
    files = discover_datasets(bag_files, pattern)
    names = F.transform(F.coalesce(F.col("topics"), F.array()), lambda t: t["topic"])
    infos = bag_infos.select(
        "path", seconds_to_ns(F.col("start")).alias("start_ns"), seconds_to_ns(F.col("end")).alias("end_ns"),
        seconds_to_ns(F.col("duration")).alias("duration_ns"), "messages",
        (F.array_contains(names, schemas.GPS_NEW_TOPIC) & F.array_contains(names, schemas.GPS_OLD_TOPIC))
        .alias("prefer_new_gps"))
    logs = files.join(infos, "path", "left")
    ranged = F.col("start_ns").isNotNull() & F.col("end_ns").isNotNull()
    per_dataset = logs.groupBy("dataset").agg(
        F.array_sort(F.collect_list(F.when(ranged, F.struct("path", "start_ns", "end_ns")))).alias("logs"),
        F.bool_or(name_matches(F.col("path"), remap_pattern)).alias("remap"))
    folded = per_dataset.select(F.explode(admission_fold(F.col("logs"), slack_ns)).alias("x")).select(
        F.col("x.path").alias("path"), F.col("x.admitted").alias("_admitted"))
    return (logs.join(folded, "path", "left").join(per_dataset.select("dataset", "remap"), "dataset", "left")
            .select(
                "dataset", "path", "start_ns", "end_ns", "duration_ns",
                F.coalesce(F.col("messages"), F.lit(0)).alias("messages"),
                F.when(~ranged, F.lit("empty"))
                 .when(F.col("_admitted"), F.lit("admitted"))
                 .otherwise(F.lit("orphan")).alias("status"),
                F.coalesce(F.col("remap"), F.lit(False)).alias("remap"),
                F.coalesce(F.col("prefer_new_gps"), F.lit(False)).alias("prefer_new_gps")))


def manifest_rows(bag_infos: DataFrame, bag_files: DataFrame, slack_ns: int = ADMIT_SLACK_NS,
                  remap_pattern: str = schemas.REMAP_GLOB) -> DataFrame:
    """One manifest per admitted log: where it goes (``dataset, file``) and the log's whole metadata.

    ``file`` is the log's file name with its extension replaced by ``.yaml``, under the
    dataset's directory. Topics stay as they are listed.
    """
    logs = log_catalog(bag_infos).select("dataset", "path", "start_ns", "end_ns", "duration_ns").join(
        bag_infos.select("path", "version", "size", "messages", "compression", "indexed", "topics"), "path")
    admission = admit_logs(logs, slack_ns).filter("admitted").select("path")
    remap = remapped_datasets(bag_files.filter(name_matches(F.col("path"), "*.bag")).select("path"), remap_pattern)
    stem = F.regexp_replace(file_name(F.col("path")), r"\.[^.]*$", "")
    return (logs.join(admission, "path")
            .join(remap, "dataset", "left")
            .select("dataset", "path",
                    F.when(F.col("dataset") == ".", F.concat(stem, F.lit(".yaml")))
                     .otherwise(F.concat_ws("/", F.col("dataset"), F.concat(stem, F.lit(".yaml")))).alias("file"),
                    "version", "start_ns", "end_ns", "duration_ns", "size", "messages", "compression", "indexed", "topics",
                    F.coalesce(F.col("remap"), F.lit(False)).alias("remap")))
