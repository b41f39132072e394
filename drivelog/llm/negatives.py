"""Hard negatives for training embeddings, found by a vertical scan of the vectors.

An anchor's positives are the rows of its label that lie nearest to it. A hard negative for such a pair is
a row of another label whose inner product with the anchor comes close to the positive's: within a
window of shares of that score.

Rows are scanned in blocks, column by column, and each anchor reads the columns in the order of its own
largest components. After some columns, the smallest and largest values that the block has in the
others bound what each row can still gain. Rows that can't reach the wanted scores leave the bitmap of
candidates, and those left at the end have exact scores. What a task has found so far narrows the search in
its next blocks.

Blocks are read where they lie, without a shuffle. Anchors come in groups of a fixed number of
components, each of which all rows are scanned for.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelog.llm.rows import stage_rows
from drivelog.llm.vectors import whole_components
from drivelog.plans.staging import stage
from drivelog.session import ship_package

#: Components of the anchors that tasks get at a time.
GROUP = 1 << 20
#: Columns read between two looks at the bounds.
STEP = 16
BEST = "anchor long, nth int, row long, id long, score long"


class Block:
    """Vectors as columns, with the range of each column."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        column = batch.column("vector")
        sizes = np.diff(column.offsets.to_numpy())
        values = column.flatten().to_numpy(zero_copy_only=False)
        self.rows, self.ids, self.labels = (batch.column(c).to_numpy() for c in ("row", "vec_id", "label"))
        # Sums of whole numbers are exact in doubles up to 2 ** 53.
        largest = float(np.abs(values.astype(float)).max(initial=0))
        self.columns = np.zeros((width, len(sizes)), float if largest ** 2 * width < 2 ** 53 else np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        self.columns[np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes), owner] = values
        self.least, self.most = (f(self.columns, 1, initial=0) for f in (np.min, np.max))

    def scores(self, anchor: np.ndarray, candidates: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """The numbers and exact scores of the ``candidates`` that score from ``low`` to ``high``."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        a = anchor[order].astype(self.columns.dtype)
        ends = np.sort(np.stack([a * self.least[order], a * self.most[order]]), 0)
        # What the columns from a place on can add at least and at most.
        least, most = np.concatenate([np.cumsum(ends[:, ::-1], 1)[:, ::-1], np.zeros((2, 1), ends.dtype)], 1)
        live = np.flatnonzero(candidates)
        sums = np.zeros(len(live), self.columns.dtype)
        for at in range(0, len(a), STEP):
            dims = order[at:at + STEP]
            part = self.columns[dims] if len(live) == len(candidates) else self.columns[np.ix_(dims, live)]
            sums += a[at:at + STEP] @ part
            after = min(at + STEP, len(a))
            within = (sums + most[after] >= low) & (sums + least[after] <= high)
            if not within.all():
                live, sums = live[within], sums[within]
            if not len(live):
                break
        return live, sums.astype(np.int64)


def _scan(anchors: dict[str, np.ndarray], windows: np.ndarray, same_label: bool, keep: int):
    """Finds, for each anchor and each of its ``windows`` of scores, the ``keep`` first rows of a task.

    Higher scores come first, then smaller ids. An empty window has its lower end above its upper one.
    """
    count, most = windows.shape[:2]
    width = anchors["vector"].shape[1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((count, most), object)
        low, high = windows[:, :, 0].copy(), windows[:, :, 1]
        for batch in batches:
            if not batch.num_rows:
                continue
            block = Block(batch, width)
            for i in range(count):
                open_ones = np.flatnonzero(low[i] <= high[i])
                if not len(open_ones):
                    continue
                candidates = (block.labels == anchors["label"][i]) == same_label
                if same_label:
                    candidates &= block.rows != anchors["row"][i]
                live, scores = block.scores(anchors["vector"][i], candidates, low[i][open_ones].min(), high[i][open_ones].max())
                for w in open_ones:
                    fits = (scores >= low[i, w]) & (scores <= high[i, w])
                    if fits.any():
                        found = np.stack([scores[fits], block.ids[live[fits]], block.rows[live[fits]]])
                        if len(found[0]) > keep:
                            # Rows with the last score that counts all stay, so that their ids decide.
                            found = found[:, found[0] >= np.partition(found[0], -keep)[-keep]]
                        if best[i, w] is not None:
                            found = np.concatenate([best[i, w], found], 1)
                        found = found[:, np.lexsort((found[2], found[1], -found[0]))[:keep]]
                        best[i, w] = found
                        if len(found[0]) == keep:
                            low[i, w] = found[0, -1]
        for i in range(count):
            for w in np.flatnonzero([b is not None for b in best[i]]):
                scores, ids, rows = best[i, w]
                n = len(scores)
                yield pa.record_batch([pa.array(np.full(n, anchors["row"][i])), pa.array(np.full(n, w), pa.int32()), pa.array(rows),
                                       pa.array(ids), pa.array(scores)], ["anchor", "nth", "row", "id", "score"])
    return scan


def _first(found: DataFrame, keep: int) -> DataFrame:
    """The first ``keep`` rows of each anchor and window over all tasks, numbered in ``rank``."""
    order = Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def _windows(anchors: dict[str, np.ndarray], near: dict[str, np.ndarray], positives: int, low: int, high: int) -> np.ndarray:
    """The lowest and highest negative score of each anchor's pairs; for missing ones an empty window."""
    out = np.tile(np.array([1, 0], np.int64), (len(anchors["row"]), positives, 1))
    where = np.searchsorted(anchors["row"], near["anchor"])
    score = near["score"]
    # Scores may use all 64 bits, so they are divided before they are multiplied.
    percent = lambda s, p: s // 100 * p + s % 100 * p // 100
    out[where, near["rank"] - 1] = np.stack([-percent(-score, low), percent(score, high)], 1)
    return out


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest rows of the same label.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``. Vectors are compared by the inner product of their
    components in 256ths, rounded down; higher scores come first, then smaller ids. Returns, for each row where
    ``is_anchor`` holds and each of its first ``positives`` other rows of the same label, the first ``negatives``
    rows of other labels that score from ``low`` to ``high`` percent of the positive: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without label or vector, or with a null or non-finite component, take no part. A vector shorter than others
    has zeros at its end. Rows that repeat an id are rows of their own. A pair without negatives has no
    row, and an empty table gives an empty result. Scores must fit into 64 bits.
    """
    spark = rows.sparkSession
    ship_package(spark)
    known = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                        whole_components(F.col("embedding")).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    known = stage_rows(known.filter("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"), "whole-vectors")
    blocks = known.select("row", "vec_id", "label", "vector")
    size = known.agg(F.max(F.size("vector")).alias("width"), F.count_if("is_anchor").alias("anchors")).first()
    width, each = max(1, size.width or 0), max(1, GROUP // max(1, size.width or 0))
    groups = -(-size.anchors // each)
    numbered = stage(known.filter("is_anchor").select(
        "row", "label", "vector", F.pmod(F.xxhash64("row"), F.lit(max(1, groups))).cast("int").alias("group")), "anchors", "group")
    mined = []
    for group in range(groups):
        # About so many components as GROUP says, whatever the table's size.
        table = numbered.filter(F.col("group") == group).orderBy("row").toArrow()
        if not len(table):
            continue
        anchors = {c: table[c].to_numpy() for c in ("row", "label")}
        anchors["vector"] = np.stack([np.pad(v, (0, width - len(v))) for v in table["vector"].to_numpy()])
        all_scores = np.tile(np.array([np.iinfo(np.int64).min, np.iinfo(np.int64).max]), (len(table), 1, 1))
        near = stage(_first(blocks.mapInArrow(_scan(anchors, all_scores, True, positives), BEST), positives), "positives")
        scores = {c: v.to_numpy() for c, v in zip(("anchor", "rank", "score"), near.select("anchor", "rank", "score").toArrow().columns)}
        windows = _windows(anchors, scores, positives, low, high)
        found = _first(blocks.mapInArrow(_scan(anchors, windows, False, negatives), BEST), negatives)
        pairs = near.select("anchor", (F.col("rank") - 1).alias("nth"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        mined.append(stage(found.join(pairs, ["anchor", "nth"]).select(
            "anchor", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")),
            "hard-negatives"))
    if not mined:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    ids = known.filter("is_anchor").select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return reduce(DataFrame.unionAll, mined).join(ids, "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
