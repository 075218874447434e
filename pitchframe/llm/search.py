"""Exact top-k search by inner product, with branch-and-bound over blocks of dimensions.

Each task stores its vectors in dimension-major order. After each block, the remaining dimensions
can add at most the product of the two residual norms to a score. Candidates that cannot reach
a query's k-th best score are pruned, and the rest are compacted. See de Vries et al.,
"Efficient k-NN search on vertically decomposed data" (2002).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.arrays import expand_run_lengths
from pitchframe.operators.relational import first_per_key, get_shuffle_partitions

_DIMENSION_BLOCKS = 8
_QUERIES_PER_BATCH = 64
# Until only this fraction of pairs remains, a dense matrix product is cheaper than gathering them.
_COMPACTION_THRESHOLD = 0.05
_SEEDS_PER_RESULT = 8
_HITS_SCHEMA = "query_id long, variant long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(scale * x)))


def _to_dimension_major(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Return a zero-padded matrix with one row per dimension and one column per vector."""
    vector_idx, dim_idx = expand_run_lengths(vectors.value_lengths().to_numpy())
    matrix = np.zeros((n_dims, len(vectors)), np.int64)
    matrix[dim_idx, vector_idx] = vectors.flatten().to_numpy()
    return matrix


class _BlockedVectors:
    """Vectors split into blocks of dimensions. ``mass[b]`` is their norm from block b onwards."""

    def __init__(self, matrix: np.ndarray, exact_dtype: type) -> None:
        self.whole = matrix.astype(exact_dtype)
        self.blocks = np.array_split(self.whole, _DIMENSION_BLOCKS)
        squared_norms = [
            np.square(block.astype(float)).sum(axis=0) for block in self.blocks
        ]
        suffix_sums = np.cumsum(
            [np.zeros(matrix.shape[1]), *reversed(squared_norms)], axis=0
        )[::-1]
        # Add a margin so that rounding errors never make a bound too small.
        self.mass = np.sqrt(suffix_sums + 1e-12 * suffix_sums[0])


def _prune_candidates(
    queries: _BlockedVectors, corpus: _BlockedVectors, allowed: np.ndarray, k: int
) -> tuple:
    """Return query indices, vector indices and scores for a superset of the allowed top-k pairs."""
    scores = queries.blocks[0].T @ corpus.blocks[0]
    lower_bound = np.full(len(scores), -np.inf)
    next_block = 1
    while True:
        if next_block in (1, _DIMENSION_BLOCKS // 2):
            lower_bound = np.maximum(
                lower_bound, _kth_score_lower_bound(queries, corpus, scores, allowed, k)
            )
        upper_bound = scores + np.outer(
            queries.mass[next_block], corpus.mass[next_block]
        )
        active = (upper_bound >= lower_bound[:, None]) & allowed
        if (
            next_block == _DIMENSION_BLOCKS
            or np.count_nonzero(active) < _COMPACTION_THRESHOLD * active.size
        ):
            break
        scores += queries.blocks[next_block].T @ corpus.blocks[next_block]
        next_block += 1

    query_idx, vector_idx = np.nonzero(active)
    scores = scores[query_idx, vector_idx]
    for block in range(next_block, _DIMENSION_BLOCKS):
        for query_dim, corpus_dim in zip(
            queries.blocks[block], corpus.blocks[block], strict=True
        ):
            scores += query_dim[query_idx] * corpus_dim[vector_idx]
        upper_bound = (
            scores
            + queries.mass[block + 1][query_idx] * corpus.mass[block + 1][vector_idx]
        )
        active = np.flatnonzero(upper_bound >= lower_bound[query_idx])
        query_idx = query_idx[active]
        vector_idx = vector_idx[active]
        scores = scores[active]
    return query_idx, vector_idx, scores


def _kth_score_lower_bound(
    queries: _BlockedVectors,
    corpus: _BlockedVectors,
    partial_scores: np.ndarray,
    allowed: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a lower bound on each query's k-th best score by fully scoring a few candidates."""
    n_seeds = min(_SEEDS_PER_RESULT * k, partial_scores.shape[1])
    if n_seeds < k:
        return np.full(len(partial_scores), -np.inf)
    seed_idx = np.argpartition(
        partial_scores.astype(float, copy=False), -n_seeds, axis=1
    )[:, -n_seeds:]
    full_scores = (queries.whole[:, :, None] * corpus.whole[:, seed_idx]).sum(axis=0)
    return np.sort(
        np.where(np.take_along_axis(allowed, seed_idx, 1), full_scores, -np.inf), axis=1
    )[:, -k]


def _search_tile(
    query_table: pa.Table, corpus_table: pa.Table, k: int
) -> Iterator[np.ndarray]:
    """Yield each query's top k in one block of vectors, with one row per ``_HITS_SCHEMA`` field."""
    if not len(query_table) or not len(corpus_table):
        return
    sides = [table["vector"].combine_chunks() for table in (query_table, corpus_table)]
    n_dims = max(side.value_lengths().to_numpy().max() for side in sides)
    queries, vectors = (_to_dimension_major(side, n_dims) for side in sides)
    max_score = math.prod(
        np.linalg.norm(side, axis=0).max() for side in (queries, vectors)
    )
    # Doubles represent integers exactly up to 2 ** 53; use Python integers for larger scores.
    exact_dtype = float if max_score < 2**52 else object
    corpus = _BlockedVectors(vectors, exact_dtype)
    query_ids = query_table["id"].to_numpy()
    variants = query_table["variant"].to_numpy()
    vector_ids = corpus_table["id"].to_numpy()
    limits = np.iinfo(np.int64)
    for start in range(0, len(query_table), _QUERIES_PER_BATCH):
        batch_slice = slice(start, start + _QUERIES_PER_BATCH)
        batch = _BlockedVectors(queries[:, batch_slice], exact_dtype)
        allowed = query_ids[batch_slice, None] != vector_ids
        query_idx, vector_idx, scores = _prune_candidates(batch, corpus, allowed, k)
        order = np.lexsort([vector_ids[vector_idx], -scores, query_idx])
        top_k = order[
            np.arange(len(order)) - query_idx.searchsorted(query_idx[order]) < k
        ]
        scores = np.clip(scores[top_k], limits.min, limits.max).astype(np.int64)
        query_idx = start + query_idx[top_k]
        yield np.stack(
            [
                query_ids[query_idx],
                variants[query_idx],
                vector_ids[vector_idx[top_k]],
                scores,
            ]
        )


def top_k_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return each query's top k as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers; other columns are ignored. A
    query never matches its own id, and ties go to the smaller id. Rows with a null id, vector or
    component are dropped, and shorter vectors are zero-padded. Queries are deduplicated, but
    different vectors with the same id are separate queries. Duplicate candidates are each ranked.
    Scores are clamped to the int64 range.

    Nothing is broadcast. Each block of about ``block_rows`` queries is cogrouped with every block
    of vectors.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def select_valid(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long").alias("id"), "vector")
        return df.filter(
            F.col("id").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
        )

    def partition_by_tile(df: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        return (
            df.withColumn(
                hash_col, F.pmod(F.hash("id", "vector"), F.lit(block_counts[hash_col]))
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.lit(block_counts[replica_col] - 1))),
            )
            .repartition(get_shuffle_partitions(df), *block_counts)
        )

    def search(query_table: pa.Table, corpus_table: pa.Table) -> pa.Table:
        hits = np.concatenate(
            [np.empty((4, 0), np.int64), *_search_tile(query_table, corpus_table, k)],
            axis=1,
        )
        return pa.table(list(hits), names=["query_id", "variant", "vec_id", "score"])

    row_counts = {"query_block": queries.count(), "vector_block": vectors.count()}
    block_counts = {
        name: n_rows // block_rows + 1 for name, n_rows in row_counts.items()
    }
    query_side = (
        select_valid(queries).distinct().withColumn("variant", F.xxhash64("vector"))
    )
    query_side = partition_by_tile(query_side, "query_block", "vector_block").groupBy(
        *block_counts
    )
    corpus_side = partition_by_tile(
        select_valid(vectors), "vector_block", "query_block"
    ).groupBy(*block_counts)
    hits = query_side.cogroup(corpus_side).applyInArrow(search, _HITS_SCHEMA)
    top_k = first_per_key(
        hits, ["query_id", "variant"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")
