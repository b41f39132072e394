"""Whitening of embeddings with MLlib's distributed block matrices.

Centred rows are put into blocks of a matrix that is spread over the cluster. The matrix times its own
transpose gives the scatter, which has one row and column per dimension and is decomposed on Spark's driver.
The whitening matrix then multiplies the blocks, which projects all rows at once.

Components are whole 256ths, so counts and sums are exact. Each distinct vector counts once in the fit,
and every row is projected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.mllib.util import MLUtils
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from drivelog.llm.rows import shuffle_partitions, stage_rows
from drivelog.llm.vectors import whole_components
from drivelog.plans.staging import stage
from drivelog.session import ship_package

BLOCK_ROWS = 1024
#: Directions with less than this share of the largest variance have none but rounding errors.
FLAT = 1e-12


def _indexed(rows: DataFrame) -> DataFrame:
    """``rows`` of ``stage_rows`` with gapless numbers in ``index``: where a task's rows begin, and their place there."""
    task, place = F.shiftright("row", 33), F.col("row").bitwiseAND((1 << 33) - 1)
    counts = rows.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n")).orderBy("task").collect()
    # One row for each task that wrote the table.
    starts = rows.sparkSession.createDataFrame(
        [(r.task, sum_before) for r, sum_before in zip(counts, np.cumsum([0, *[r.n for r in counts]]).tolist())], "task long, begin long")
    return rows.withColumn("task", task).join(F.broadcast(starts), "task").withColumn("index", F.col("begin") + place).drop("task", "begin")


def _centre(n: int, totals: list[int], height: int):
    def block(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        """One block of the matrix, column by column, and which of its rows are in the fit."""
        values, fitted = np.zeros((height, len(totals))), np.zeros(height, bool)
        place = rows["index"].to_numpy() % height
        x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(totals))
        values[place] = (x * n - np.array(totals)) / n
        fitted[place] = rows["fitted"].to_numpy()
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "centred": [values.tobytes("F")], "fitted": [fitted.tobytes()]})
    return block


def _matrix(blocks: DataFrame, width: int, fitted: bool) -> BlockMatrix:
    """The matrix of all centred rows, or the one in which rows outside the fit are zero."""
    def read(row: Row) -> tuple[tuple[int, int], DenseMatrix]:
        values = np.frombuffer(row.centred).reshape(width, -1)
        if fitted:
            values = values * np.frombuffer(row.fitted, bool)
        return (row.block, 0), DenseMatrix(values.shape[1], width, values.ravel())
    return BlockMatrix(blocks.rdd.map(read), BLOCK_ROWS, width)


def _multiply(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """The product, with the sums over blocks split into ``splits`` tasks.

    MLlib's Python classes leave out that argument, without which one task gets all blocks of a tall matrix.
    """
    java = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(java, left.rowsPerBlock, right.colsPerBlock)


def whiten(rows: DataFrame, components: int = 4) -> DataFrame:
    """Projects every vector on the first principal directions, scaled to unit variance.

    ``rows`` has ``vec_id`` and ``embedding``. The fit takes each distinct vector of whole 256ths once. Returns one row
    per row and component (from 1, by falling variance): ``vec_id``, ``component``, ``n`` (vectors in the fit),
    ``deviation`` (the exact squared distance from the mean, times ``n * n``), ``whitened``, ``explained`` (the share of all
    variance) and ``identity_error`` (how far the whitened fit's covariance is from the identity).

    Rows without vector, or with a null or non-finite component, are left out. A shorter vector than others has
    zeros at its end. Repeated rows are projected alike. Directions without variance have no component, so one
    distinct vector alone gives an empty result, as does an empty table. ``deviation`` is null beyond 64 bits.
    """
    spark = rows.sparkSession
    ship_package(spark)
    known = rows.select("vec_id", whole_components(F.col("embedding")).alias("x")).filter("x IS NOT NULL")
    width = known.agg(F.max(F.size("x")).alias("width")).first().width or 0
    zeros = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))
    known = stage_rows(known.select("vec_id", F.concat("x", zeros).alias("x")), "whole-vectors")
    first = known.groupBy("x").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("fitted"))
    known = stage(_indexed(known.join(first, "row", "left").withColumn("fitted", F.coalesce("fitted", F.lit(False)))), "indexed-vectors")
    sums = known.filter("fitted").select(F.posexplode("x").alias("dimension", "value")).groupBy("dimension").agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("n")).orderBy("dimension").collect()
    result = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    nothing = spark.createDataFrame([], result.format(rows.schema["vec_id"].dataType.simpleString()))
    if not sums:
        return nothing
    n, totals = sums[0].n, [r.total for r in sums]

    blocks = stage(known.groupBy(F.floor(F.col("index") / BLOCK_ROWS).cast("int").alias("block")).applyInArrow(
        _centre(n, totals, BLOCK_ROWS), "block int, centred binary, fitted binary"), "centred-blocks")
    splits = shuffle_partitions(spark)
    fitted = _matrix(blocks, width, True)
    covariance = _multiply(fitted.transpose(), fitted, splits).toLocalMatrix().toArray() / n
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > FLAT * variances.max()]
    if not kept:
        return nothing
    whitening = directions[:, kept] / np.sqrt(variances[kept])
    right = spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, len(kept), whitening.ravel("F")))], 1)
    projected = _multiply(_matrix(blocks, width, False), BlockMatrix(right, width, len(kept)), splits)
    # The rows stay in the JVM; `toIndexedRowMatrix().rows` would turn each into a Python object.
    vectors = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    projected = MLUtils.convertVectorColumnsToML(vectors, "vector").select("index", vector_to_array("vector").alias("z"))
    rows = stage(known.join(projected, "index"), "whitened-vectors")

    pairs = [(i, j) for i in range(len(kept)) for j in range(i, len(kept))]
    found = rows.filter("fitted").agg(*[F.covar_pop(F.col("z")[i], F.col("z")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
    shares = F.array(*[F.lit(float(variances[i] / covariance.trace())) for i in kept])
    # Sums of squares and products of the row are exact longs; their multiples by n need more digits.
    wide = lambda c: c.cast("decimal(38,0)")
    add = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, v: a + v)
    total = F.array(*[F.lit(t) for t in totals])
    squares, products = add(F.transform("x", lambda v: v * v)), add(F.zip_with("x", total, lambda v, s: v * s))
    deviation = (wide(squares) * F.lit(n).cast("decimal(18,0)")
                 - wide(products) * F.lit(2).cast("decimal(1,0)")) * F.lit(n).cast("decimal(18,0)") + F.lit(sum(t * t for t in totals)).cast("decimal(38,0)")
    return rows.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("z").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("place")].alias("explained"), F.lit(float(error)).alias("identity_error"))
