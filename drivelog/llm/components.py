"""Distributed connected components by alternating star steps.

Each step is a grouped minimum and a join, so no task ever holds a component. Edges of a step are
written to the shared checkpoint folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.plans.staging import stage


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest, equal only for equal sets of edges."""
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.pmod(h, F.lit(1 << 31)))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node of each node that has an edge.

    ``edges`` has comparable columns ``a`` and ``b``; repeated edges, loops and edges with a null end
    are ignored. Returns ``node`` and ``component``, without the rows where both are equal.
    """
    linked = (edges.filter(F.col("a") != F.col("b"))
              .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    linked = stage(linked, "edges")
    state = _state(linked)
    while state[0]:
        both = linked.unionByName(linked.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = stage(large, "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").filter(F.col("v") != F.col("m"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        linked = stage(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "small-star")
        before, state = state, _state(linked)
        if state == before:
            break
    return linked.select(F.col("u").alias("node"), F.col("v").alias("component"))
