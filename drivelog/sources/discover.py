"""Directory listings of recording folders, in the shape of the ``bag_files`` table.

Spark lists the files (``binaryFile`` with recursive lookup) and only path, size and time are
selected, so file contents are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """``path, length, modification_time`` of every file under ``root``, paths relative to it.

    ``glob`` filters file names (Spark's ``pathGlobFilter``); discovery of logs applies its own
    case-sensitive pattern afterwards, see ``drivelog.operators.catalog.discover_datasets``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listed = reader.load(root).select("path", "length", "modificationTime")
    base = _escape_sql(root.rstrip("/").split("://", 1)[-1])
    # Listed paths are URIs (file:/..., s3a://bucket/...); keep what follows the root folder.
    relative = F.expr(f"substring(path, length(regexp_extract(path, '^(.*?{base})/', 1)) + 2)")
    return listed.select(
        relative.alias("path"),
        F.col("length").cast("long").alias("length"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
    )


def _escape_tail(path: str) -> str:
    import re

    return re.escape(path.split("://", 1)[-1])


def _escape_sql(path: str) -> str:
    return _escape_tail(path).replace("\\", "\\\\").replace("'", "\\'")
