"""Shared row handling of the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelog.plans.staging import stage


def quoted(name: str) -> str:
    """A column name that Spark reads literally, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def whole(df: DataFrame, name: str) -> Column:
    """All columns of ``df`` as one struct, so that no working column can clash with them."""
    return F.struct(*[F.col(quoted(c)) for c in df.columns]).alias(name)


def stage_rows(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` with a unique ``row`` number and reads it back.

    The numbers are fixed once written, so they identify rows even where keys repeat or are null.
    """
    return stage(df.select(F.monotonically_increasing_id().alias("row"), "*"), label)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_mark() -> Column:
    """A hash that tells apart rows which share a ``doc_id``."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def without(docs: DataFrame, flagged: DataFrame) -> DataFrame:
    """Rows of ``docs`` that are not among ``flagged``, which has ``doc_id`` and ``mark``.

    A null ``doc_id`` equals a null one. Rows equal in both values go together.
    """
    f = flagged.select(F.col("doc_id").alias("_flag_id"), F.col("mark").alias("_flag_mark"))
    d = docs.select(whole(docs, "document"), F.col("doc_id").alias("_id"), text_mark().alias("_mark"))
    left = d.join(f, F.col("_id").eqNullSafe(F.col("_flag_id")) & (F.col("_mark") == F.col("_flag_mark")),
                  "left_anti")
    return left.select("document.*")
