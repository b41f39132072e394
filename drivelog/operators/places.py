"""Training and validation frames split by place, so that validation roads are new to a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells in a degree.
CELLS = 1000
SHARE = 0.2


def is_held_out(lat_cell: Column, long_cell: Column, share: float = SHARE, seed: int = 0) -> Column:
    """Whether a cell is kept for validation, by a draw that depends on the cell alone."""
    digits = F.substring(F.md5(F.concat_ws("|", F.lit(str(seed)), lat_cell, long_cell).cast("binary")), 1, 8)
    return F.conv(digits, 16, 10).cast("double") / 2 ** 32 < share


def hold_out_places(frames: DataFrame, share: float = SHARE, seed: int = 0) -> DataFrame:
    """Adds ``lat_cell``, ``long_cell`` and ``split_name`` to frames with ``lat``, ``long`` (NULL if unknown) and ``side``.

    In held-out cells center frames are for validation and side frames discarded. Elsewhere frames are for training, but
    those next to a held-out cell that has frames are discarded. Frames without a position are, too.
    """
    cells = [F.floor(F.coalesce(c, F.lit(0.0)) * CELLS).cast("long").alias(f"{c}_cell") for c in ("lat", "long")]
    placed = frames.select("*", *cells, (F.col("lat").isNotNull() & F.col("long").isNotNull()).alias("_known"))
    placed = placed.withColumn("_held", is_held_out(F.col("lat_cell"), F.col("long_cell"), share, seed))
    around = F.explode(F.array(*[F.struct((F.col("lat_cell") + i).alias("lat_cell"), (F.col("long_cell") + j).alias("long_cell"))
                                 for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j])).alias("c")
    near = (placed.filter("_known AND _held").select("lat_cell", "long_cell").distinct().select(around).select("c.*").distinct()
            .withColumn("_near", F.lit(True)))
    split = (F.when(~F.col("_known"), "discarded")
             .when(F.col("_held"), F.when(F.col("side") == "center", "validation").otherwise("discarded"))
             .when(F.col("_near"), "discarded").otherwise("train"))
    return placed.join(near, ["lat_cell", "long_cell"], "left").select(*frames.columns, "lat_cell", "long_cell", split.alias("split_name"))
