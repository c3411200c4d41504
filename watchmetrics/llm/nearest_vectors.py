"""Exact top-k search by inner product: columnar branch and bound.

Vectors lie in blocks with one column per dimension. For a query, partial
products grow one block of dimensions at a time. What the remaining dimensions
can add is at most the product of both vectors' remaining lengths, so a
candidate whose upper bound lies below the k-th best lower bound is dropped, and
the columns are read on for the survivors only. Every block of queries meets
every block of candidates in a task of its own.

Components are whole numbers: floor(scale * x). Scores are exact while they stay
below 2**53.

Defined cases: a vector that is null, or holds a null or non-finite component,
takes no part; vectors of different lengths are not compared; a query never finds
rows with its own id; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchmetrics.llm.tables import stored

#: Vectors in a block of candidates and of queries.
CANDIDATES, QUERIES = 4096, 512
#: Dimensions that are added between two bounds.
STEP = 16
_BLOCK = "ids binary, width int, columns binary"


def blocks(vectors: DataFrame, id_col: str, vector_col: str, scale: float, size: int) -> DataFrame:
    """Whole-number vectors in blocks of ``size``, column by column."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype(np.float64)
            width = np.diff(ends)
            for w in np.unique(width[width > 0]):
                at = np.flatnonzero(width == w)
                rows = values[ends[at][:, None] + np.arange(w)]
                sound = np.isfinite(rows).all(1)
                at, rows = at[sound], np.floor(scale * rows[sound])
                for k in range(0, len(at), size):
                    part = rows[k:k + size].T
                    kind = np.int16 if np.abs(part).max() < 1 << 15 else np.int64
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[at[k:k + size]].astype(np.int64).tobytes()], pa.binary()), pa.array([w], pa.int32()),
                         pa.array([np.ascontiguousarray(part, kind).tobytes()], pa.binary())], ["ids", "width", "columns"])

    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .dropna().mapInArrow(pack, _BLOCK))


def unpacked(ids: bytes, width: int, columns: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and columns of a block."""
    found = np.frombuffer(ids, np.int64)
    kind = np.int16 if len(columns) == 2 * width * len(found) else np.int64
    return found, np.frombuffer(columns, kind).reshape(width, -1).astype(np.float64)


def remaining(columns: np.ndarray) -> np.ndarray:
    """For each block of dimensions, every vector's length over the dimensions after it."""
    squares = np.add.reduceat(columns ** 2, np.arange(0, len(columns), STEP), axis=0)
    return np.sqrt(np.maximum(squares[::-1].cumsum(0)[::-1] - squares, 0)) * (1 + 1e-12)


def best_of_block(query: np.ndarray, query_left: np.ndarray, columns: np.ndarray, left: np.ndarray, allowed: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of all candidates that may be among the k best."""
    alive, score = allowed, np.zeros(len(allowed))
    for b, start in enumerate(range(0, len(query), STEP)):
        part = columns[start:start + STEP]
        score += query[start:start + STEP] @ (part if len(alive) == columns.shape[1] else part[:, alive])
        if len(alive) > k:
            more = query_left[b] * left[b][alive]
            least = np.partition(score - more, len(alive) - k)[len(alive) - k]
            keep = score + more >= least
            alive, score = alive[keep], score[keep]
    return alive, score


def search(vectors: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int, scale: float = 64.0) -> DataFrame:
    """The ``k`` highest inner products of every query: query_id, rank from 1, vec_id, score."""
    asked = stored(blocks(queries, id_col, vector_col, scale, QUERIES), "query-blocks").toDF("q_ids", "q_width", "q_columns")
    pairs = asked.crossJoin(stored(blocks(vectors, id_col, vector_col, scale, CANDIDATES), "vector-blocks"))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = [c[row].as_py() for c in batch.columns]
                if block[1] != block[4]:
                    continue
                (q_ids, asked), (ids, columns) = unpacked(*block[:3]), unpacked(*block[3:])
                asked_left, left, found = remaining(asked), remaining(columns), []
                for i, q in enumerate(q_ids):
                    at, score = best_of_block(asked[:, i], asked_left[:, i], columns, left, np.flatnonzero(ids != q), k)
                    top = np.lexsort((ids[at], -score))[:k]
                    found.append((np.full(len(top), q), ids[at[top]], score[top].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (pairs.mapInArrow(best, "query_id long, vec_id long, score long").withColumn("rank", place)
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
