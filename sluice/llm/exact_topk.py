"""Exact top-k search by inner product with a vector-approximation file.

The file holds a cell of a few bits for each component of each vector. A scan of
it bounds every score from below and above, and the exact vectors are read only
where the upper bound reaches the kth best lower bound of the query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import stored

#: Approximate scores computed at once in a task.
_SCORES_AT_ONCE = 1 << 22

_CANDIDATE = "query_id long, vec_id long, low double, high double"
_SCORED = "query_id long, vec_id long, score long"


def scaled(embedding: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component x, taken as double."""
    return F.transform(embedding, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def usable(embedding: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embedding.isNotNull() & F.coalesce(finite, F.lit(False))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; floating point only where it is exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return queries.astype(np.float64) @ vectors.astype(np.float64).T
    return queries @ vectors.T


def write_approximation(vectors: DataFrame, bits: int = 6) -> tuple[DataFrame, int]:
    """The vectors (vec_id, v) with their ``cells``, and the bits that a cell leaves out.

    A cell is a component without its last bits, so that all components' cells
    take about ``bits`` bits. Parquet reads the column of cells on its own.
    """
    largest = vectors.agg(F.max(F.array_max(F.transform("v", F.abs)))).first()[0] or 0
    dropped = max(0, int(largest).bit_length() + 1 - bits)
    cells = F.transform("v", lambda x: F.shiftright(x, dropped).cast("int"))
    return stored(vectors.withColumn("cells", cells), "vector-file"), dropped


def _scan(file: DataFrame, queries: np.ndarray, query_ids: np.ndarray, dropped: int, k: int) -> DataFrame:
    """Per query the vectors of each task that may be among the k best, with bounds of their scores."""
    shared = file.sparkSession.sparkContext.broadcast((queries, query_ids))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact, ids = shared.value
        spread = float((1 << dropped) - 1)
        below, above = spread * np.minimum(exact, 0).sum(axis=1), spread * np.maximum(exact, 0).sum(axis=1)
        least = np.full((len(exact), k), -np.inf)  # the k best lower bounds so far
        for batch in batches:
            vec_ids = batch.column(0).to_numpy()
            cells = _matrix(batch.column(1), exact.shape[1]).astype(np.int64) << dropped
            step = max(1, _SCORES_AT_ONCE // len(exact))
            for at in range(0, len(cells), step):
                low = _products(exact, cells[at:at + step]) + below[:, None]
                own = vec_ids[at:at + step]
                low[ids[:, None] == own] = -np.inf
                best = np.concatenate([least, low], axis=1)
                least = -np.partition(-best, k - 1, axis=1)[:, :k]
                query, vector = np.nonzero((low - below[:, None] + above[:, None] >= least.min(axis=1)[:, None])
                                           & (low > -np.inf))
                if len(query):
                    bound = low[query, vector]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[query]), pa.array(own[vector]), pa.array(bound),
                         pa.array(bound - below[query] + above[query])], ["query_id", "vec_id", "low", "high"])

    return file.select("vec_id", "cells").mapInArrow(scan, _CANDIDATE)


def _score(candidates: DataFrame) -> DataFrame:
    """Exact scores of the candidates (query_id, vec_id, q, v)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                width = len(batch.column(2)[0])
                products = _matrix(batch.column(2), width) * _matrix(batch.column(3), width)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(products.sum(axis=1))],
                                                 ["query_id", "vec_id", "score"])

    return candidates.select("query_id", "vec_id", "q", "v").mapInArrow(score, _SCORED)


def _best(scores: DataFrame, order: list[Column], k: int) -> DataFrame:
    return scores.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(
        F.col("rank") <= k)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, query_bytes: int = 1 << 26) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row that is a query.

    ``vectors`` has vec_id and embedding. Components are taken as ``floor(256 * x)``
    and scores are exact integers. Returns ``query_id, rank`` (from 1), ``vec_id,
    score``, ties to the smaller vec_id, fewer than ``k`` rows where there are fewer
    other vectors of the query's length. A query is not its own neighbour.
    Vectors that are null, empty or hold a null or non-finite component take no
    part, nor do rows without vec_id; of rows that repeat a vec_id one counts.

    Of equal vectors only the ``k + 1`` with the smallest ids can be returned, and
    only those are searched. Queries are sent to all executors in blocks of at most
    ``query_bytes``, and the approximation is scanned once for each.
    """
    rows = stored(vectors.where(usable(F.col("embedding")) & (F.size("embedding") > 0) & F.col("vec_id").isNotNull())
                  .select(F.col("vec_id").cast("long").alias("vec_id"), scaled(F.col("embedding")).alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
                  .dropDuplicates(["vec_id"]), "vectors")
    copies = Window.partitionBy("v").orderBy("vec_id")
    searched = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    found = None
    for width, queries in sorted(map(tuple, rows.where("is_query").groupBy(F.size("v")).count().collect())):
        file, dropped = write_approximation(searched.where(F.size("v") == width).select("vec_id", "v"))
        blocks = -(-queries * width * 8 // query_bytes)
        own = rows.where(F.col("is_query") & (F.size("v") == width))
        for block in range(blocks):
            asked = own.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select(
                F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
            local = asked.toPandas()
            if len(local):
                candidates = stored(_scan(file, np.stack(local["q"].to_numpy()).astype(np.int64),
                                          local["query_id"].to_numpy(np.int64), dropped, k), "candidates")
                certain = (_best(candidates, [F.desc("low")], k).groupBy("query_id").agg(
                    F.min("low").alias("least"), F.count("*").alias("n")))
                needed = candidates.join(certain, "query_id").where((F.col("high") >= F.col("least")) | (F.col("n") < k))
                scores = _score(needed.join(asked, "query_id").join(file.select("vec_id", "v"), "vec_id"))
                top = _best(scores, [F.desc("score"), F.asc("vec_id")], k).select("query_id", "rank", "vec_id", "score")
                found = top if found is None else found.union(top)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return found
