"""Rendezvous hashing of records over weighted shards.

Every shard draws a score for every record key, and the highest score wins. A shard's share follows
its weight, and a new shard takes records only into itself. All of it is column arithmetic; the
places within shards come from counts per shard and key range, so no task numbers a whole shard.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelog.llm.rows import quoted, shuffle_partitions, stage_rows, whole
from drivelog.operators.asof import prefix_ordinal

SHARDS = 8


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of a record key among ``weights``, by shard number; each weight is positive.

    The hash of key and shard gives a uniform draw u in (0, 1), and ``-weight / ln(u)`` is the score. A
    null key is a key like any other; a tie goes to the higher shard number.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("at least one shard is needed, and only positive weights")

    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.coalesce(key.cast("string"), F.lit("\0")), F.lit(shard)), 12)
        return -F.lit(float(weight)) / F.log((bits.cast("double") + 0.5) / float(1 << 52))

    return F.array_max(F.array(*[F.struct(score(s, w).alias("score"), F.lit(s).alias("shard"))
                                 for s, w in sorted(weights.items())]))["shard"]


def assign_shards(records: DataFrame, key: str, weights: Mapping[int, float]) -> DataFrame:
    """Adds ``shard`` and ``slot``, a gapless number from 0 within the shard, to all ``records``.

    Records with equal keys, null ones too, share a shard and take slots of their own. Columns named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    rows = stage_rows(records.select(whole(records, "record")), "shard-records")
    part = F.pmod(F.xxhash64("row"), F.lit(shuffle_partitions(records.sparkSession)))
    placed = rows.withColumn("shard", shard_of(F.col(f"record.{quoted(key)}"), weights))
    kept = [F.col(f"record.{quoted(c)}").alias(c) for c in records.columns if c not in ("shard", "slot")]
    return prefix_ordinal(placed, ["shard"], [part], [F.col("row")], "slot").select(*kept, "shard", "slot")
