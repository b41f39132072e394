"""Shared steps of the jobs: loading, the catalog, and the cleaned message table."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelog import schemas
from drivelog.operators import catalog as cat
from drivelog.operators import messages as msg
from drivelog.sources import tables

def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [tables.read_table(spark, root, n) for n in names]


def file_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per log file: ``path, dataset, status, remap, prefer_new_gps``, staged.

    This is the catalog (one row per file) with the per-file GPS topic preference; every
    message-level job joins it once, by path.
    """
    from drivelog.plans.staging import stage

    bag_files, bag_infos = load(spark, root, "bag_files", "bag_infos")
    files = cat.catalog(bag_files, bag_infos).select("path", "dataset", "status", "remap", "prefer_new_gps")
    return stage(files, "files")


def clean_messages(spark: SparkSession, root: str, topics: Iterable[str] | None = None,
                   select_after_remap: bool = False, columns: Iterable[str] | None = None,
                   one_gps_topic: bool = True,
                   distinct: Callable[[DataFrame], DataFrame] = msg.distinct_messages) -> DataFrame:
    """Messages of admitted logs, one per ``(path, seq)``, old GPS dropped where a file has
    both GPS topics, cameras remapped, with ``kind`` and ``side``.

    ``topics`` selects topics before remapping (the scan's topic filter) unless
    ``select_after_remap`` is set. ``columns`` limits the payload columns read, so alignment
    plans never scan image bytes. The per-file table is joined once. Without ``one_gps_topic``
    the messages of both GPS topics stay. ``distinct`` removes copies; where images are read,
    ``payloads.without_copies`` does so without moving them.
    """
    (messages,) = load(spark, root, "messages")
    files = file_table(spark, root).filter(F.col("status") == "admitted").select("path", "remap", "prefer_new_gps")
    base = ["dataset", "path", "topic", "seq", "ts_ns", "frame_id"]
    keep = base + [c for c in (columns if columns is not None else schemas.PAYLOAD_COLUMNS) if c not in base]
    m = messages.select(*keep)
    topics = list(topics or [])
    if topics and not select_after_remap:
        m = msg.filter_topics(m, topics)
    m = m.join(files, "path")
    if one_gps_topic:
        m = msg.drop_old_gps(m, F.col("prefer_new_gps"))
    m = distinct(m)
    m = msg.swap_cameras(m, F.col("remap")).drop("remap", "prefer_new_gps")
    if topics and select_after_remap:
        m = msg.filter_topics(m, topics)
    return msg.route_messages(m)


def distinct_messages(spark: SparkSession, root: str, columns: Iterable[str] | None = None) -> DataFrame:
    """The raw message table, one row per ``(path, seq)``, limited to ``columns``."""
    (messages,) = load(spark, root, "messages")
    if columns is not None:
        messages = messages.select(*columns)
    return msg.distinct_messages(messages)


def frames_of(messages: DataFrame) -> DataFrame:
    """Camera messages as frame keys: ``dataset, path, seq, ts_ns, topic, side, frame_id``."""
    return msg.camera_frames(messages).select("dataset", "path", "seq", "ts_ns", "topic", "side", "frame_id")
