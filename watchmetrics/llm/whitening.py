"""Whiten embeddings: remove the correlations between their dimensions.

Vectors become whole numbers, so sums are exact. The model is fitted on every
distinct vector once. Its centred rows lie in the blocks of a distributed
BlockMatrix; the transpose times the matrix gives the scatter matrix, whose
eigenvectors are found locally, and a second product with the whitening matrix
projects all rows.

A product of one tall matrix would run in few tasks. For the scatter matrix, the
rows are therefore split into parts whose products are added; for the projection,
the blocks lie in a square with the whitening matrix on its diagonal.

Defined cases: a vector that is null or holds null or non-finite entries takes no
part, nor does one of another length than most. Dimensions or directions without
variance give no component, so equal vectors or an empty table give no rows.
Repeated rows are all returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchmetrics.llm.tables import stored
from watchmetrics.sources.storage import target_partitions

#: Rows of a block.
ROWS = 1024
#: Added to every entry, so that whole numbers are positive.
SHIFT = 1_000_000


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: float) -> DataFrame:
    """``id`` and ``x``, the entries as floor(scale * entry) + SHIFT, of vectors with finite entries only."""
    entries = F.col(vector_col).cast("array<double>")
    finite = F.forall(entries, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return (vectors.filter(entries.isNotNull() & (F.size(entries) > 0) & finite)
            .select(F.col(id_col).cast("long").alias("id"), F.transform(entries, lambda e: F.floor(scale * e) + SHIFT).alias("x")))


def blocks(rows: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """Rows minus their mean in blocks of ROWS, filled up with zeros: ``block`` from 0, ids, deviations, values."""
    dims = len(sums)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            off = n * batch.column(1).flatten().to_numpy().reshape(-1, dims) - sums
            exact = np.where((off.astype(np.float64) ** 2).sum(1) < 2.0**63, (off ** 2).sum(1), -1)
            for k in range(0, len(ids), ROWS):
                part = off[k:k + ROWS]
                values = np.zeros((ROWS, dims))
                values[:len(part)] = part / n
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (
                    ids[k:k + ROWS], exact[k:k + ROWS], values)], ["ids", "deviations", "block_values"])

    packed = stored(rows.mapInArrow(pack, "ids binary, deviations binary, block_values binary"), "centred-blocks")
    numbered = packed.rdd.zipWithIndex().map(lambda r: (r[1], *r[0]))
    return stored(numbered.toDF("block long, ids binary, deviations binary, block_values binary"), "numbered-blocks")


def matrix(found: DataFrame, dims: int, side: int = 1) -> BlockMatrix:
    """The blocks below each other, or row by row in a square with ``side`` columns of blocks."""
    cells = found.select("block", "block_values").rdd.map(lambda r: (
        (r[0] // side, r[0] % side), DenseMatrix(ROWS, dims, np.frombuffer(r[1], np.float64), isTransposed=True)))
    return BlockMatrix(cells, ROWS, dims, numCols=side * dims)


def scatter(tall: BlockMatrix, parts: int) -> np.ndarray:
    """The transpose of a tall matrix times itself, added up from ``parts`` products."""
    # PySpark's own multiply() does not take the number of parts.
    product = tall.transpose()._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, tall.colsPerBlock, tall.colsPerBlock).toLocalMatrix().toArray()


def projected(found: DataFrame, weights: np.ndarray) -> DataFrame:
    """Every block times the matrix ``weights``: ``at`` and the values row by row."""
    dims, k = weights.shape
    side = max(2, ceil(sqrt(found.count())))
    diagonal = found.sparkSession.sparkContext.parallelize(range(side), min(side, 64)).map(
        lambda i: ((i, i), DenseMatrix(dims, k, weights.ravel(order="F"))))
    product = matrix(found, dims, side).multiply(BlockMatrix(diagonal, dims, k))
    return product.blocks.map(lambda b: (b[0][0] * side + b[0][1], bytearray(np.ascontiguousarray(b[1].toArray()).tobytes()))).toDF(
        "at long, white binary")


def whiten(vectors: DataFrame, id_col: str, vector_col: str, components: int = 16, scale: float = 64.0) -> DataFrame:
    """Every vector's coordinates along the first ``components`` principal directions, each with variance 1.

    Returns the id, ``component`` from 1, ``n`` distinct vectors, ``deviation`` (the exact squared
    distance n * x - sums; null beyond 64 bits), ``whitened``, ``explained`` (the direction's share of the
    variance) and ``identity_error``, by how much the covariance of the whitened fit rows differs from the
    identity matrix.
    """
    spark = vectors.sparkSession
    rows = stored(whole_vectors(vectors, id_col, vector_col, scale), "whole-vectors")
    widths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    empty = spark.createDataFrame([], f"{id_col} long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if widths is None:
        return empty
    dims = widths["dims"]
    rows = rows.filter(F.size("x") == dims)
    fit = stored(rows.groupBy("x").agg(F.min("id").alias("id")).select("id", "x"), "distinct-vectors")
    sums = np.array([r[1] for r in fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()], np.int64)
    n = fit.count()
    fit_blocks = blocks(fit, n, sums)
    parts = target_partitions(spark)
    covariance = scatter(matrix(fit_blocks, dims), parts) / n
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    k = int((values[:components] > values[0] * dims * np.finfo(float).eps).sum())
    if not k:
        return empty
    weights = directions[:, :k] / np.sqrt(values[:k])

    white_fit = stored(projected(fit_blocks, weights), "white-distinct-vectors").toDF("block", "block_values")
    error = float(np.abs(scatter(matrix(white_fit, k), parts) / n - np.eye(k)).max())
    explained = values[:k] / np.trace(covariance)

    names = empty.columns

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, deviations, white in zip(*[c.to_pylist() for c in batch.columns]):
                ids, off = np.frombuffer(ids, np.int64), np.frombuffer(deviations, np.int64)
                white = np.frombuffer(white, np.float64)[:len(ids) * k]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, k)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(ids))),
                     pa.array(np.full(len(white), n)), pa.array(np.repeat(off, k), mask=np.repeat(off < 0, k)), pa.array(white),
                     pa.array(np.tile(explained, len(ids))), pa.array(np.full(len(white), error))], names)

    row_blocks = blocks(rows.select("id", "x"), n, sums)
    return (row_blocks.join(projected(row_blocks, weights), F.col("block") == F.col("at"))
            .select("ids", "deviations", "white").mapInArrow(unpack, empty.schema))
