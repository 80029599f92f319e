"""Exact top-k inner product search, pruned using segment means and standard deviations.

Based on Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding"
(CVPR 2012). For two vectors split into segments of n components, the squared distance is at least
the sum of n * ((mean - mean')^2 + (std - std')^2), and finer segments give a tighter bound. Since
2 * <q, x> = |q|^2 + |x|^2 - |q - x|^2, this gives an upper bound on the inner product. Pairs whose
upper bound is below the query's current k-th best score are pruned; only pairs that pass the finest
level are scored exactly.

Each (query block, candidate block) pair is processed in one task, which emits its top k per query.
"""

import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from subtrail.llm import arrays

# Components per segment, from coarse to fine. Each size divides the previous one.
SEGMENT_SIZES = (32, 8, 2)

# Squared norms must be below this limit so that every score fits in 64 bits.
_MAX_SQUARED_NORM = 2.0**62

# Upper bounds are padded by this fraction of |q| * |x| to absorb floating-point rounding error.
_SLACK = 1e-9

_PAIRS_AT_ONCE = 1 << 19
_COMPONENTS_AT_ONCE = 1 << 18

# If more than this fraction of a batch's pairs remains, a dense matmul is cheaper than a gather.
_DENSE_SHARE = 1 / 32

_NO_SCORE = np.iinfo(np.int64).min + 1


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or return null if any is null or non-finite.

    Also returns null if the vector's norm is large enough that a score could overflow 64 bits.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm < _MAX_SQUARED_NORM, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    queries_per_block: int = 2048,
    candidates_per_block: int = 8192,
) -> DataFrame:
    """Return the exact top ``k`` candidates by inner product for each query.

    Both inputs need a ``vec_id`` and an integer ``vector``, as produced by ``quantize``. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Candidates with the query's own id
    are excluded and ties go to the smaller id. If there are fewer than ``k``, all are returned.

    Rows with a null id or vector are dropped, and exact duplicate rows count once. Shorter vectors,
    including empty ones, are zero-padded. If either input is empty, no rows are returned.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    query_side, query_blocks = _assign_blocks(queries, "query_block", queries_per_block)
    candidate_side, candidate_blocks = _assign_blocks(
        candidates, "candidate_block", candidates_per_block
    )
    keys = ["query_block", "candidate_block"]
    query_side = query_side.withColumn(
        "candidate_block", _explode_block_ids(candidate_blocks)
    ).groupBy(*keys)
    candidate_side = candidate_side.withColumn(
        "query_block", _explode_block_ids(query_blocks)
    ).groupBy(*keys)
    scores_df = query_side.cogroup(candidate_side).applyInArrow(
        lambda left, right: _search_cell(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_blocks(
    vectors_df: DataFrame, name: str, size: int
) -> tuple[DataFrame, int]:
    df = vectors_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    df = df.dropna()
    num_blocks = math.ceil(max(df.count(), 1) / size)
    block_id = pmod(xxhash64("vec_id", "vector"), lit(num_blocks))
    return (
        df.select("vec_id", "vector", block_id).toDF("vec_id", "vector", name),
        num_blocks,
    )


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))


class _Vectors(NamedTuple):
    """Deduplicated vectors sorted by id, with their segment statistics at each resolution."""

    ids: np.ndarray
    values: np.ndarray
    summaries: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> Self:
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        matrix = np.zeros((len(rows), 1 + width), np.int64)
        matrix[:, 0] = rows["vec_id"]
        matrix[:, 1:][np.arange(width) < lengths[:, None]] = pc.list_flatten(
            rows["vector"]
        )
        matrix = matrix[np.argsort(matrix[:, 0])]
        if (matrix[1:, 0] == matrix[:-1, 0]).any():
            matrix = np.unique(matrix, axis=0)
        values = np.ascontiguousarray(matrix[:, 1:])
        return cls(
            matrix[:, 0],
            values,
            [_compute_segment_stats(values, size) for size in SEGMENT_SIZES],
        )


def _compute_segment_stats(values: np.ndarray, size: int) -> np.ndarray:
    """Return segment means and stds, scaled so two rows' dot product upper-bounds their score."""
    segments = values.reshape(len(values), -1, size).astype(float)
    statistics = np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(
        size
    )
    return np.column_stack(
        [statistics, math.sqrt(_SLACK) * np.linalg.norm(statistics, axis=1)]
    )


def _search_cell(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    if not len(query_rows) or not len(candidate_rows):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
        )
    lengths = (
        pc.list_value_length(rows["vector"]) for rows in (query_rows, candidate_rows)
    )
    max_dim = max(pc.max(dims).as_py() for dims in lengths)
    width = math.ceil(max(max_dim, 1) / SEGMENT_SIZES[0]) * SEGMENT_SIZES[0]
    queries = _Vectors.of(query_rows, width)
    candidates = _Vectors.of(candidate_rows, width)
    scores = np.full((len(queries.ids), k), _NO_SCORE)
    indices = np.zeros_like(scores)

    # Start with small batches to quickly establish a k-th best score as the pruning threshold.
    start = 0
    max_batch_size = max(1, _PAIRS_AT_ONCE // len(queries.ids))
    while start < len(candidates.ids):
        batch = slice(start, start + min(max_batch_size, start + 2 * k))
        rows, cols = _survivors(queries, candidates, batch, scores[:, -1])
        exact_scores = _pair_products(queries.values, candidates.values, rows, cols)
        is_better = exact_scores > scores[rows, -1]
        scores, indices = _merge_top_k(
            scores, indices, rows[is_better], exact_scores[is_better], cols[is_better]
        )
        start = batch.stop
    rows, ranks = np.nonzero(scores > _NO_SCORE)
    vec_ids = candidates.ids[indices[rows, ranks]]
    return pa.table(
        {"query_id": queries.ids[rows], "vec_id": vec_ids, "score": scores[rows, ranks]}
    )


def _survivors(
    queries: _Vectors, candidates: _Vectors, slab: slice, to_beat: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of unpruned pairs in the candidate batch ``slab``.

    A pair is retained if its upper bound is at least ``to_beat`` at every resolution.
    """
    mask = queries.ids[:, None] != candidates.ids[slab]
    for query_stats, candidate_stats in zip(queries.summaries, candidates.summaries):
        if np.count_nonzero(mask) > _DENSE_SHARE * mask.size:
            mask &= query_stats @ candidate_stats[slab].T >= to_beat[:, None].astype(
                float
            )
        else:
            rows, cols = np.nonzero(mask)
            mask[rows, cols] = (
                _pair_products(query_stats, candidate_stats[slab], rows, cols)
                >= to_beat[rows]
            )
    rows, cols = np.nonzero(mask)
    return rows, cols + slab.start


def _pair_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.zeros(len(left_rows), left.dtype)
    chunk_size = max(1, _COMPONENTS_AT_ONCE // left.shape[1])
    for chunk in (
        slice(i, i + chunk_size) for i in range(0, len(left_rows), chunk_size)
    ):
        products[chunk] = np.einsum(
            "ij,ij->i", left[left_rows[chunk]], right[right_rows[chunk]]
        )
    return products


def _merge_top_k(
    scores: np.ndarray,
    indices: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new scores into each query's top k. The sort is stable, so smaller ids win ties."""
    num_queries, k = scores.shape
    rows = np.concatenate([np.repeat(np.arange(num_queries), k), rows])
    all_scores = np.append(scores, new_scores)
    all_indices = np.append(indices, new_indices)
    order = np.lexsort((-all_scores, rows))
    top_k = order[arrays.find_run_offsets(rows[order])[:-1, None] + np.arange(k)]
    return all_scores[top_k], all_indices[top_k]
