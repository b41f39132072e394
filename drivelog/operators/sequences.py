"""Examples of several frames: three cameras at one moment, and clips of one camera."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelog.operators.asof import DEFAULT_BUCKET_NS, Nearest, asof_attach, bucketed_ordinal

APART_NS = 50_000_000
CLIP = 10
LONGEST_GAP_NS = 150_000_000


def surround(centers: DataFrame, frames: DataFrame, apart_ns: int = APART_NS, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Adds ``left`` and ``right`` (``ts``, ``path``, ``seq``), the nearest frames of the side cameras, NULL if over ``apart_ns`` away.

    Of two equally near frames the earlier is taken, at equal stamps the latest in ``(path, seq)``.
    """
    frame = F.struct(F.col("ts_ns").alias("ts"), "path", "seq")
    sides = ("left", "right")
    samples = frames.filter(F.col("side").isin(*sides)).select(
        "dataset", "ts_ns", "path", "seq", *[F.when(F.col("side") == s, frame).alias(f"_on_{s}") for s in sides])
    specs = [spec for s in sides for spec in (Nearest(f"{s}_before", f"_on_{s}", "backward", True),
                                              Nearest(f"{s}_after", f"_on_{s}", "forward", False, latest=True))]
    found = asof_attach(centers, samples, ["dataset"], "ts_ns", [f"_on_{s}" for s in sides], specs, bucket_ns=bucket_ns)
    columns = []
    for s in sides:
        before, after = F.col(f"{s}_before"), F.col(f"{s}_after")
        sooner = after.isNull() | (F.col("ts_ns") - before["ts"] <= after["ts"] - F.col("ts_ns"))
        nearest = F.when(before.isNotNull() & sooner, before).otherwise(after)
        columns.append(F.when(F.abs(nearest["ts"] - F.col("ts_ns")) <= apart_ns, nearest).alias(s))
    return found.select(*centers.columns, *columns)


def clips(frames: DataFrame, size: int = CLIP, longest_gap_ns: int = LONGEST_GAP_NS, bucket_ns: int = DEFAULT_BUCKET_NS,
          stage=lambda df, label: df) -> DataFrame:
    """The frames that are in a clip of ``size`` consecutive ones, with ``run_ns`` (where their run starts), ``clip`` and ``place``.

    A run is a camera's longest series of frames with gaps of at most ``longest_gap_ns``; it is cut into clips from its start,
    and what is left at its end is dropped. Of frames with equal stamps the latest in ``(path, seq)`` counts.
    """
    by = ["dataset", "side"]
    one = frames.groupBy(*by, "ts_ns").agg(F.max_by(F.struct(*frames.columns), F.struct("path", "seq")).alias("f")).select("f.*")
    numbered = stage(bucketed_ordinal(one, by, "ts_ns", ["ts_ns"], bucket_ns, "_n"), "camera-frames")
    mark = F.struct(F.col("ts_ns").alias("ts"), F.col("_n").alias("n"))

    def latest(left: DataFrame, marks: DataFrame, out: str, inclusive: bool) -> DataFrame:
        return asof_attach(left, marks.select(*by, "ts_ns", mark.alias("_mark")), by, "ts_ns", ["_mark"],
                           [Nearest(out, "_mark", "backward", inclusive)], order=(), bucket_ns=bucket_ns)

    keys = latest(numbered.select(*by, "ts_ns", "_n"), numbered, "_before", False)
    goes_on = F.coalesce(F.col("ts_ns") - F.col("_before.ts") <= longest_gap_ns, F.lit(False))
    starts = keys.filter(~goes_on)
    placed = latest(numbered, starts, "_start", True)
    place = F.col("_n") - F.col("_start.n")
    placed = placed.select(*frames.columns, F.col("_start.ts").alias("run_ns"), F.floor(place / size).alias("clip"), F.pmod(place, F.lit(size)).alias("place"))
    whole = placed.groupBy(*by, "run_ns", "clip").agg(F.count(F.lit(1)).alias("_size")).filter(F.col("_size") == size).drop("_size")
    return placed.join(whole, [*by, "run_ns", "clip"])
