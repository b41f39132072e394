"""Path and file-name columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def dataset_of(path: Column) -> Column:
    """The directory part of a ``/``-separated path, or ``.`` for a file at the root."""
    return F.when(F.instr(path, "/") > 0, F.regexp_extract(path, r"^(.*)/[^/]*$", 1)).otherwise(F.lit("."))


def file_name(path: Column) -> Column:
    """The last segment of a ``/``-separated path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def glob_regex(pattern: str) -> str:
    """A case-sensitive regular expression for a shell glob over one path segment."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def name_matches(path: Column, pattern: str) -> Column:
    """True when the last path segment matches the glob ``pattern`` (case-sensitive)."""
    return file_name(path).rlike(glob_regex(pattern))


def side_of_topic(topic: Column) -> Column:
    """Camera side from the topic prefix: ``/l`` left, ``/c`` center, ``/r`` right."""
    return (F.when(topic.startswith("/left_camera"), F.lit("left"))
            .when(topic.startswith("/center_camera"), F.lit("center"))
            .when(topic.startswith("/right_camera"), F.lit("right")))


def side_rank(side: Column) -> Column:
    """Tie-break rank of camera sides at equal stamps: center, left, right."""
    return F.when(side == "center", 0).when(side == "left", 1).when(side == "right", 2)


def frame_filename(side: Column, ts_ns: Column, fmt: str = "jpg") -> Column:
    """Dataset-relative image file name ``<side>/<ts_ns>.<fmt>``."""
    return F.format_string(f"%s/%d.{fmt}", side, ts_ns)
