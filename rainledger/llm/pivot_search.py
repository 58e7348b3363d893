"""Exact top-k inner product search with pivot-based pruning.

By the triangle inequality, the largest difference between two vectors' distances to the same pivot
is a lower bound on the distance between them. Since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, this
gives an upper bound on their inner product. Each query scores candidates in descending order of
that bound and stops once all remaining bounds are below its k-th best score.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from rainledger.workspace import materialize

# Number of vectors sampled for pivot selection. Pivot choice affects runtime, never the result.
PIVOT_SAMPLE_SIZE = 4096
# Relative tolerance that loosens the bounds enough to absorb floating-point rounding error.
_BOUND_TOLERANCE = 1e-6


class _VectorBlock(NamedTuple):
    """A block of vectors with their squared norms and pivot distances (one row per pivot)."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    num_pivots: int = 32,
    queries_per_block: int = 512,
    candidates_per_block: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have an integer ``vec_id`` and an integer array ``vector``. The score is the exact
    inner product and must fit in 64 bits. Ranks start at 1, ties go to the smaller id, and
    candidates with the query's own id are excluded. Each pair of query and candidate blocks is
    searched independently, so neither input has to fit in memory.

    Rows with a null id, vector or vector component are dropped. Duplicate ids are resolved by
    keeping the lexicographically smallest vector. Shorter vectors, including empty ones, are
    zero-padded. A query with fewer than ``k`` candidates returns all of them, and the result is
    empty if either input is empty. Other columns are ignored.
    """
    if k < 1 or num_pivots < 1:
        raise ValueError("k and pivots must be at least 1")
    candidates = _clean_vectors(candidates)
    pivots = _choose_pivots(candidates, num_pivots)
    query_df, num_query_blocks = _compute_pivot_distances(
        _clean_vectors(queries), pivots, queries_per_block
    )
    candidate_df, num_candidate_blocks = _compute_pivot_distances(
        candidates, pivots, candidates_per_block
    )

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_col: str, num_other_blocks: int
    ):
        other_block_ids = explode(sequence(lit(0), lit(num_other_blocks - 1)))
        replicated = df.withColumnRenamed("block", block_col).withColumn(
            other_col, other_block_ids
        )
        return replicated.groupBy("query_block", "candidate_block")

    block_top_k = (
        group_by_block_pair(
            query_df, "query_block", "candidate_block", num_candidate_blocks
        )
        .cogroup(
            group_by_block_pair(
                candidate_df, "candidate_block", "query_block", num_query_blocks
            )
        )
        .applyInArrow(
            partial(_search_block, k=k), "query_id long, vec_id long, score long"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = block_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid = typed.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _choose_pivots(candidates: DataFrame, num_pivots: int) -> np.ndarray:
    """Select pivots from a sample by farthest-first traversal, starting at the origin."""
    sample = candidates.orderBy(xxhash64("vec_id")).limit(PIVOT_SAMPLE_SIZE).toArrow()
    points = _to_padded_matrix(sample["vector"].combine_chunks()).astype(np.float64)
    pivots = [np.zeros(points.shape[1])]
    min_distances = np.full(len(points), np.inf)
    for _ in range(min(num_pivots - 1, len(points))):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - pivots[-1], axis=1)
        )
        pivots.append(points[min_distances.argmax()])
    return np.array(pivots)


def _compute_pivot_distances(
    df: DataFrame, pivots: np.ndarray, block_size: int
) -> tuple[DataFrame, int]:
    """Add pivot ``distances`` and a ``block`` id, returning the DataFrame and the block count."""

    @arrow_udf("array<float>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        points = _to_padded_matrix(vectors, pivots.shape[1]).astype(np.float64)
        padded = np.pad(pivots, [(0, 0), (0, points.shape[1] - pivots.shape[1])])
        distances = np.column_stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in padded]
        )
        offsets = np.arange(len(points) + 1, dtype=np.int32) * len(pivots)
        return pa.ListArray.from_arrays(offsets, distances.astype(np.float32).ravel())

    indexed = materialize(df.withColumn("distances", compute_distances("vector")))
    num_blocks = max(1, math.ceil(indexed.count() / block_size))
    return (
        indexed.withColumn("block", pmod(xxhash64("vec_id"), num_blocks).cast("int")),
        num_blocks,
    )


def _to_padded_matrix(lists: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _to_vector_block(table: pa.Table) -> _VectorBlock:
    vectors = _to_padded_matrix(table["vector"].combine_chunks())
    squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
    distances = _to_padded_matrix(table["distances"].combine_chunks()).T.copy()
    return _VectorBlock(table["vec_id"].to_numpy(), vectors, squared_norms, distances)


def _search_block(asking: pa.Table, offered: pa.Table, *, k: int) -> pa.Table:
    """Return the top ``k`` candidates in block ``offered`` for each query in block ``asking``."""
    results = [np.zeros((3, 0), np.int64)]
    if asking.num_rows and offered.num_rows:
        queries = _to_vector_block(asking)
        candidates = _to_vector_block(offered)
        # Floating point is faster, and is exact as long as every partial sum fits in the mantissa.
        max_score = math.sqrt(queries.squares.max() * candidates.squares.max())
        dtype = (
            np.float32
            if max_score < 2**23
            else np.float64 if max_score < 2**52 else np.int64
        )
        width = min(queries.vectors.shape[1], candidates.vectors.shape[1])
        vectors = candidates.vectors[:, :width].astype(dtype)
        tolerance = _BOUND_TOLERANCE * max(
            queries.distances.max(), candidates.distances.max()
        )
        for query_index, query_id in enumerate(queries.ids):
            bounds = _score_upper_bounds(queries, query_index, candidates, tolerance)
            query = queries.vectors[query_index, :width].astype(dtype)
            order = np.argsort(-bounds)
            order = order[candidates.ids[order] != query_id]
            scores = score_with_early_stopping(query, vectors, order, bounds, k)
            shortlist = np.flatnonzero(scores >= _kth_best(scores, k))
            ids = candidates.ids[order[shortlist]]
            scores = scores[shortlist].astype(np.int64)
            top_k = np.lexsort((ids, -scores))[:k]
            results.append(
                np.stack([np.full(len(top_k), query_id), ids[top_k], scores[top_k]])
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _score_upper_bounds(
    queries: _VectorBlock, query_index: int, candidates: _VectorBlock, tolerance: float
) -> np.ndarray:
    """Compute an upper bound on each candidate's score from the pivot distances."""
    lower_bounds = np.zeros(len(candidates.ids), np.float32)
    for candidate_dists, query_dist in zip(
        candidates.distances, queries.distances[:, query_index], strict=True
    ):
        np.maximum(lower_bounds, np.abs(candidate_dists - query_dist), out=lower_bounds)
    min_sq_dists = np.square(np.maximum(lower_bounds - tolerance, 0), dtype=np.float64)
    return (
        (candidates.squares + queries.squares[query_index]) * (1 + _BOUND_TOLERANCE)
        - min_sq_dists
    ) / 2


def score_with_early_stopping(
    query: np.ndarray,
    vectors: np.ndarray,
    order: np.ndarray,
    bounds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Score candidates in ``order``, stopping once no remaining candidate can enter the top k."""
    scores = vectors.take(order[: 4 * k], axis=0) @ query
    while (offset := len(scores)) < len(order) and bounds[order[offset]] >= _kth_best(
        scores, k
    ):
        scores = np.append(
            scores, vectors.take(order[offset : 4 * offset], axis=0) @ query
        )
    return scores


def _kth_best(scores: np.ndarray, k: int):
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
