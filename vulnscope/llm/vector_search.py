"""Exact nearest vectors by inner product, one term at a time.

Queries and candidates are cut into blocks; every query block meets every
candidate block in a task of its own.  There each dimension is a term: its
postings are the candidates with a weight in it, and the queries that use it
scatter their weighted postings into an array of scores.  The best of each
block are selected by partition and merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 512
QUERIES_PER_BLOCK = 2048
FOUND_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``terms``: each component as ``floor(scale * x)``.

    Null vectors and those that hold a null or non-finite component are left
    out.  Rows that repeat a ``vec_id`` count once, as the greatest of them.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (
        vectors.where(F.col("embedding").isNotNull() & finite)
        .select(F.col("vec_id").cast("bigint"), F.transform(x, lambda v: F.floor(v * scale)).alias("terms"))
        .groupBy("vec_id")
        .agg(F.max("terms").alias("terms"))
    )


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of ``column``, shorter ones filled up with zeros."""
    sizes = np.asarray(column.combine_chunks().value_lengths(), np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return out


def block_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products, gathered term by term."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for term in range(queries.shape[1]):
        users, postings = np.flatnonzero(queries[:, term]), np.flatnonzero(candidates[:, term])
        scores[np.ix_(users, postings)] += np.outer(queries[users, term], candidates[postings, term])
    return scores


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best other rows for each row whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal
    scores are ranked by ``vec_id``.  A query with fewer others gets them all.
    """
    whole = whole_vectors(vectors)
    sizes = whole.agg(F.count("*"), F.count_if(F.col("vec_id") % every == 0)).first()
    n_blocks, n_query_blocks = -(-sizes[0] // CANDIDATES_PER_BLOCK) or 1, -(-sizes[1] // QUERIES_PER_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )

    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not held.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        width = max(max(np.asarray(t["terms"].combine_chunks().value_lengths()).max() for t in (asked, held)), 1)
        queries, ids = (t["vec_id"].to_numpy() for t in (asked, held))
        scores = block_scores(_matrix(asked["terms"], width), _matrix(held["terms"], width))
        own = queries[:, None] == ids
        scores[own] = np.iinfo(np.int64).min
        least = np.partition(scores, max(len(ids) - k, 0), axis=1)[:, max(len(ids) - k, 0)]
        row, at = np.nonzero((scores >= least[:, None]) & ~own)
        order = np.lexsort((ids[at], -scores[row, at], row))
        row, at = row[order], at[order]
        first = np.searchsorted(row, row)
        kept = np.arange(len(row)) - first < k
        row, at = row[kept], at[kept]
        return pa.table([queries[row], ids[at], scores[row, at]], names)

    asked = dealt(whole.where(F.col("vec_id") % every == 0), "query_block", n_query_blocks, "block", n_blocks)
    held = dealt(whole, "block", n_blocks, "query_block", n_query_blocks)
    keys = ["block", "query_block"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(best, FOUND_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
