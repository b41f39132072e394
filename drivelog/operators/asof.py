"""Bucketed as-of attachment and ordinals for keyed time series with few, long keys.

A recording corpus has a handful of long datasets, so a window partitioned by dataset alone
would put a whole drive on one task. Every operator here partitions by ``(keys, ts div
bucket_ns)`` instead:

1. Frames (left rows) and samples are unioned and sorted within each bucket; a running
   ``last(..., ignorenulls)`` gives the nearest sample inside the bucket.
2. A per-bucket summary (last or first sample of each channel, map-side aggregated) is
   carried across buckets, including buckets without samples, by a window over that small
   table ordered by bucket.
3. The carry is joined back on ``(keys, bucket)`` and coalesced in.

Looking forward sorts in descending order, because Spark recomputes an unbounded-following
frame for every row. No inequality join is used, so the cost stays linear per bucket and the
result does not depend on the bucket width.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_NS = 60_000_000_000
#: Sorting so many samples with a dozen channels takes a task about 400 MB.
ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class Nearest:
    """One attached column: the nearest ``channel`` sample in ``direction``.

    ``direction`` is ``backward`` (sample stamp before the left stamp) or ``forward`` (after);
    ``inclusive`` admits a sample at exactly the left stamp. At equal sample stamps, backward
    takes the sample latest in the channel's order fields and forward the earliest, or with
    ``latest`` also the latest.
    """

    out: str
    channel: str
    direction: str
    inclusive: bool
    latest: bool = False


def bucket_of(ts_col: str, bucket_ns: int) -> Column:
    """``floor(ts / bucket_ns)`` in exact integer arithmetic."""
    b = int(bucket_ns)
    return F.expr(f"CASE WHEN {ts_col} >= 0 THEN {ts_col} div {b} ELSE ({ts_col} - {b - 1}) div {b} END")


def sorting_tasks(samples: DataFrame) -> int | None:
    """The ``tasks`` for ``asof_attach`` where Spark's setting would leave more than ``ROWS_PER_TASK`` to each, else None.

    It counts ``samples``, which should come from a written table.
    """
    tasks = -(-samples.count() // ROWS_PER_TASK)
    return tasks if tasks > int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def asof_attach(left: DataFrame, samples: DataFrame, by: Sequence[str], ts: str,
                channels: Sequence[str], specs: Sequence[Nearest], order: Sequence[str] = ("path", "seq"),
                bucket_ns: int = DEFAULT_BUCKET_NS, tasks: int | None = None) -> DataFrame:
    """Attaches to every ``left`` row the nearest samples described by ``specs``.

    ``left`` has ``by`` columns and the stamp ``ts``; all its columns are kept, and no row is
    added or dropped. ``samples`` has ``by``, ``ts``, the tie-break columns ``order`` and one
    nullable struct column per channel; a row contributes to a channel when its struct is
    non-null. Rows are sorted with all structs attached so far, so these should hold only what is needed.
    ``tasks`` share the sorting, by default as many as Spark's setting for shuffles says.
    """
    by = list(by)
    order = list(order)
    left_type = F.struct(*left.columns)
    left_struct_type = left.select(left_type.alias("x")).schema["x"].dataType
    chan_types = {c: samples.schema[c].dataType for c in channels}
    order_types = {o: samples.schema[o].dataType for o in order}

    lrows = left.select(
        *[F.col(k) for k in by], F.col(ts).cast("long").alias("_t"), F.lit(0).alias("_is_sample"),
        *[F.lit(None).cast(order_types[o]).alias(f"_o_{o}") for o in order],
        left_type.alias("_left"),
        *[F.lit(None).cast(chan_types[c]).alias(c) for c in channels])
    srows = samples.select(
        *[F.col(k) for k in by], F.col(ts).cast("long").alias("_t"), F.lit(1).alias("_is_sample"),
        *[F.col(o).alias(f"_o_{o}") for o in order],
        F.lit(None).cast(left_struct_type).alias("_left"),
        *[F.col(c) for c in channels])
    union = lrows.unionByName(srows).withColumn("_b", bucket_of("_t", bucket_ns))
    part = by + ["_b"]

    groups: dict[tuple[str, bool, bool], list[Nearest]] = {}
    for s in specs:
        if s.direction not in ("backward", "forward"):
            raise ValueError(f"direction must be backward or forward, not {s.direction!r}")
        groups.setdefault((s.direction, s.inclusive, s.latest), []).append(s)

    windowed = union.repartition(tasks, *part) if tasks else union
    for i, ((direction, inclusive, latest), group) in enumerate(groups.items()):
        # At equal stamps a sample is visible to the left row only when it sorts first.
        tag = F.col("_is_sample") if not inclusive else (1 - F.col("_is_sample"))
        if direction == "backward":
            keys = [F.col("_t").asc(), tag.asc()] + [F.col(f"_o_{o}").asc() for o in order]
        else:
            keys = [F.col("_t").desc(), tag.asc()] + [F.col(f"_o_{o}").asc() if latest else F.col(f"_o_{o}").desc() for o in order]
        w = Window.partitionBy(*part).orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # Samples need no neighbours, and the next sort holds all rows, so only left rows keep them.
        found = F.struct(*[F.last(s.channel, ignorenulls=True).over(w).alias(s.out) for s in group])
        windowed = windowed.select("*", F.when(F.col("_is_sample") == 0, found).alias(f"_in_{i}"))
    within = {s.out: F.col(f"_in_{i}")[s.out] for i, group in enumerate(groups.values()) for s in group}

    # Per-bucket last (backward) or first (forward) sample of each channel, carried across buckets.
    # Tasks summarize what they read, so only the summaries are shuffled.
    aggs = []
    for s in specs:
        stamp = -F.col("_t") if s.direction == "forward" and s.latest else F.col("_t")
        sample = F.when(F.col(s.channel).isNotNull(), F.struct(stamp.alias("t"), *[f"_o_{o}" for o in order], F.col(s.channel).alias("c")))
        edge = F.min(sample) if s.direction == "forward" and not s.latest else F.max(sample)
        aggs.append(edge["c"].alias(f"_edge_{s.out}"))
    summary = union.groupBy(*part).agg(*aggs)
    carry_cols = []
    for s in specs:
        b = F.col("_b").asc() if s.direction == "backward" else F.col("_b").desc()
        w = Window.partitionBy(*by).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
        carry_cols.append(F.last(f"_edge_{s.out}", ignorenulls=True).over(w).alias(f"_carry_{s.out}"))
    summary = summary.select(*part, *carry_cols)
    carry = summary.select(*part, *[f"_carry_{s.out}" for s in specs])

    lefts = windowed.filter(F.col("_is_sample") == 0).select(*part, "_left", *[within[s.out].alias(f"_in_{s.out}") for s in specs])
    joined = lefts.join(carry, part, "left")
    return joined.select(
        "_left.*",
        *[F.coalesce(F.col(f"_in_{s.out}"), F.col(f"_carry_{s.out}")).alias(s.out) for s in specs])


def prefix_ordinal(df: DataFrame, by: Sequence[str], coarse: Sequence[Column], order: Sequence[Column],
                   out: str, start: int = 0) -> DataFrame:
    """Numbers rows within ``by`` in ``order``, from ``start``, without a per-key sort.

    ``coarse`` is a coarsening of ``order`` (for example the dataset and a time bucket): rows
    are numbered inside each coarse group, and each group is offset by the running count of
    the groups before it, computed over the small table of group counts.
    """
    by = list(by)
    coarse_names = [f"_c{i}" for i in range(len(coarse))]
    tagged = df.select("*", *[c.alias(n) for c, n in zip(coarse, coarse_names)])
    part = by + coarse_names
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    counts = tagged.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy(*[F.col(n).asc() for n in coarse_names]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("long")).drop("_n")
    return (local.join(offsets, part, "left")
            .withColumn(out, (F.col("_offset") + F.col("_local") - 1 + F.lit(start)).cast("long"))
            .drop("_local", "_offset", *coarse_names))


def bucketed_ordinal(df: DataFrame, by: Sequence[str], ts: str, order: Sequence[str], bucket_ns: int,
                     out: str, start: int = 0) -> DataFrame:
    """``prefix_ordinal`` within ``by`` where ``order`` starts with the stamp ``ts``."""
    return prefix_ordinal(df, by, [bucket_of(ts, bucket_ns)], [F.col(o).asc() for o in order], out, start)
