"""Whitening of vectors: decorrelated directions of equal variance, largest variance first.

Vectors are held as a distributed block matrix of centred rows. Its transpose
times itself is the scatter matrix, as small as the vectors are long; its
eigenvectors, scaled to unit variance, form the matrix that projects all rows,
again by block multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

BLOCK_ROWS = 1024
# Variances below this part of the largest one are rounding errors.
_RANK_TOLERANCE = 1e-12


@dataclass
class Whitened:
    """Rows with their projections, and what was learned from them."""

    rows: DataFrame          # the rows, with an array of projections in column ``whitened``
    count: int
    sums: list               # per dimension, over all rows
    explained: list[float]   # part of the total variance, per component
    identity_error: float    # largest absolute entry of the projections' covariance minus the identity


def finite(vector: str) -> Column:
    """True for an array of at least one entry, all of them finite numbers."""
    numbers = F.forall(F.col(vector), lambda v: F.coalesce(F.abs(v.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(numbers & (F.size(vector) > 0), F.lit(False))


def _indexed(rows: DataFrame) -> DataFrame:
    """Stores the rows numbered from 0 without gaps in ``_index``.

    Spark's own row ids hold the task above bit 33 and the place in it below.
    The table of places that each task's rows start at has one row per task.
    """
    kept = stored(rows.withColumn("_index", F.monotonically_increasing_id()), "vectors")
    task = F.shiftright("_index", 33)
    starts, before = {}, 0
    for number, count in sorted(kept.groupBy(task).count().collect()):
        starts[number], before = before, before + count
    offsets = rows.sparkSession.createDataFrame(list(starts.items()), "_task long, _start long")
    dense = F.col("_start") + F.col("_index") - F.shiftleft("_task", 33)
    return kept.withColumn("_task", task).join(F.broadcast(offsets), "_task").withColumn("_index", dense).drop("_task", "_start")


def _scatter(blocks: BlockMatrix, splits: int) -> np.ndarray:
    """Transpose times matrix.

    The product is one small block that every row block adds to, so the sum is
    split over ``splits`` tasks first; Python's ``multiply`` lacks that argument.
    """
    other = blocks._java_matrix_wrapper._java_model
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", other, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def whiten(rows: DataFrame, vector: str, components: int = 8) -> Whitened:
    """Projects the vectors onto their ``components`` directions of largest variance, scaled to variance one.

    ``vector`` is an array of longs or doubles without nulls; see ``finite``.
    Vectors must have the same length, or an error is raised. Other columns stay,
    and equal rows stay apart. Directions without variance are left out, so there
    may be fewer components, and none for a single row or an empty table.
    """
    numbered = _indexed(rows)
    shape = numbered.agg(F.count("*"), F.min(F.size(vector)), F.max(F.size(vector))).first()
    count, size = shape[0], shape[1] or 0
    if shape[1] != shape[2]:
        raise ValueError(f"vectors have {shape[1]} to {shape[2]} entries")
    nothing = F.array().cast("array<double>")
    if not count:
        return Whitened(numbered.drop("_index").withColumn("whitened", nothing), 0, [], [], 0.0)
    whole = numbered.schema[vector].dataType.elementType.simpleString() != "double"
    sums = list(numbered.agg(*[F.sum(F.col(vector)[k]) for k in range(size)]).first())

    # for whole numbers n*x - S is exact, so centring loses nothing to a large common offset
    total = F.array(*[F.lit(s) for s in sums])
    centred = F.zip_with(vector, total, lambda x, s: (x * F.lit(count) - s).cast("double") / count if whole else x - s / count)
    vectors = MLUtils.convertVectorColumnsFromML(numbered.select("_index", array_to_vector(centred).alias("vector")), "vector")
    blocks = IndexedRowMatrix(vectors, count, size).toBlockMatrix(BLOCK_ROWS, size)
    splits = min(-(-count // BLOCK_ROWS), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    values, directions = np.linalg.eigh(_scatter(blocks, splits) / count)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(_RANK_TOLERANCE * values.max(), 0)]
    if not len(order):
        return Whitened(numbered.drop("_index").withColumn("whitened", nothing), count, sums, [], 0.0)

    scaled = directions[:, order] / np.sqrt(values[order])
    one_block = rows.sparkSession.sparkContext.parallelize([((0, 0), Matrices.dense(size, len(order), scaled.ravel(order="F").tolist()))], 1)
    projected = blocks.multiply(BlockMatrix(one_block, size, len(order))).toIndexedRowMatrix().rows
    projections = stored(rows.sparkSession.createDataFrame(
        projected.map(lambda row: (row.index, row.vector.toArray().tolist())), "_index long, whitened array<double>"), "whitened")
    pairs = [(a, b) for a in range(len(order)) for b in range(a + 1)]
    covariance = projections.agg(*[F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) for a, b in pairs]).first()
    error = max(abs(value - (a == b)) for value, (a, b) in zip(covariance, pairs))
    return Whitened(numbered.join(projections, "_index").drop("_index"), count, sums, (values[order] / values.sum()).tolist(), float(error))


def whitening_report(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """Projections of whole-number vectors, one row per vector and component.

    Vectors that are null, empty or hold null entries are left out. ``deviation`` is
    the exact sum of squares of n * x - sum over a vector's entries x, with n vectors
    in all, or null where that exceeds a long.
    """
    found = whiten(vectors.where(finite(vector)).select(key, F.col(vector).cast("array<long>").alias("x")), "x", components)
    whole = "decimal(38,0)"
    sums = F.array(*[F.lit(s) for s in found.sums]).cast("array<long>")
    squares = F.aggregate(F.zip_with("x", sums, lambda x, s: x * F.lit(found.count) - s), F.lit(0).cast(whole),
                          lambda total, d: (total + (d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast(whole)).cast(whole))
    per_component = found.rows.select(key, squares.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(e) for e in found.explained]).cast("array<double>")
    return per_component.select(key, (F.col("at") + 1).cast("int").alias("component"), F.lit(found.count).cast("long").alias("n"), "deviation", "whitened",
                                F.get(explained, F.col("at")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))
