"""Exact top-k search by inner product, with columnar branch-and-bound (de Vries et al., 2002).

Queries and candidates are partitioned into blocks of bounded size, and each pair of blocks is processed as one tile. A
tile stores its candidates in columnar layout, one row per dimension, and accumulates scores a few dimensions at a time.
The product of two vectors' remaining norms is an upper bound on what the remaining dimensions can add, so pairs that
can no longer reach a query's k-th best score are pruned, and the rest are compacted.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.parsing import evaluate_once
from tallyfold.operators.ranking import top_n_per_group
from tallyfold.sources.storage import materialize

_DIMENSIONS_PER_STEP = 16
_QUERIES_PER_SCAN = 64
_FIRST_STRIP, _WIDEST_STRIP = 256, 2048
# Below this fraction of unpruned pairs, scoring them individually is cheaper than a dense matrix multiplication.
_SPARSE_FRACTION = 0.05


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x). Null, non-finite and long-overflowing values become null."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_values: int = 2**21
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as (query_id, rank, vec_id, score).

    Both inputs are (vec_id, vector) with integer components; other columns are ignored. Ties go to the smaller id, and
    candidates with the query's own id are excluded. Neither input is deduplicated. Shorter vectors are zero-padded. A
    row is dropped if its id, its vector or any component is null, or if the vector's norm is 2**31 or more, since
    scores could then overflow a long. If either input is empty, so is the result. Each block holds about
    `block_values` components.
    """
    queries = _with_row_ids(queries)
    candidates = _with_row_ids(candidates)
    (num_queries, query_dims), (num_candidates, candidate_dims) = _get_matrix_shape(
        queries
    ), _get_matrix_shape(candidates)
    num_dims = max(min(query_dims, candidate_dims), 1)
    query_blocks = max(math.ceil(num_queries * num_dims / block_values), 1)
    candidate_blocks = max(math.ceil(num_candidates * num_dims / block_values), 1)

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        query_ids = query_table["vec_id"].to_numpy()
        candidate_ids = candidate_table["vec_id"].to_numpy()
        rows, ids, scores = search_tile(
            _to_matrix(query_table, num_dims),
            query_ids,
            _to_matrix(candidate_table, num_dims),
            candidate_ids,
            k,
        )
        return pa.table(
            {
                "query": query_table["number"].to_numpy()[rows],
                "query_id": query_ids[rows],
                "vec_id": ids,
                "score": scores,
            }
        )

    tiled_queries = _replicate_to_tiles(
        queries, ("query_block", query_blocks), ("candidate_block", candidate_blocks)
    )
    tiled_candidates = _replicate_to_tiles(
        candidates, ("candidate_block", candidate_blocks), ("query_block", query_blocks)
    )
    tile_key = ("query_block", "candidate_block")
    tile_results = tiled_queries.groupBy(*tile_key).cogroup(
        tiled_candidates.groupBy(*tile_key)
    )
    tile_results = tile_results.applyInArrow(
        search, "query long, query_id long, vec_id long, score long"
    )
    top_k = top_n_per_group(
        tile_results, "query", [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def search_tile(
    queries: np.ndarray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    candidate_ids: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the top `k` candidates per query as an array with three rows: query index, candidate id and score.

    Candidates are scanned in strips that start small, to establish a pruning threshold early. They are scanned in id
    order, so later candidates that only tie are pruned too, and a large group of duplicate vectors adds no extra cost.
    """
    id_order = np.argsort(candidate_ids)
    candidates, candidate_ids = candidates[id_order], candidate_ids[id_order]
    score_bound = math.prod(
        np.linalg.norm(vectors, axis=1).max(initial=0)
        for vectors in (queries, candidates)
    )
    exact_dtype = np.float64 if score_bound < 2.0**52 else np.int64
    queries, candidates = (
        np.ascontiguousarray(vectors.T, exact_dtype)
        for vectors in (queries, candidates)
    )
    query_norms = _remaining_norms(queries)
    candidate_norms = _remaining_norms(candidates)

    results = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, len(query_ids), _QUERIES_PER_SCAN):
        batch = slice(batch_start, batch_start + _QUERIES_PER_SCAN)
        top_k = results[0]
        thresholds = np.full(len(query_ids[batch]), np.iinfo(np.int64).min, exact_dtype)
        strip = slice(0, _FIRST_STRIP)
        while strip.start < len(candidate_ids):
            rows, columns, scores = _prune_and_score_pairs(
                queries[:, batch],
                query_norms[:, batch],
                candidates[:, strip],
                candidate_norms[:, strip],
                thresholds,
            )
            ids = candidate_ids[strip][columns]
            top_k = np.hstack(
                [
                    top_k,
                    np.stack([rows, ids, scores.astype(np.int64)])[
                        :, ids != query_ids[batch][rows]
                    ],
                ]
            )
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1] + 1
            top_k = top_k[:, ranks < k]
            strip = slice(strip.stop, strip.stop + min(strip.stop, _WIDEST_STRIP))
        results.append(top_k + [[batch_start], [0], [0]])
    return np.hstack(results)


def _prune_and_score_pairs(
    queries: np.ndarray,
    query_norms: np.ndarray,
    candidates: np.ndarray,
    candidate_norms: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and scores of the pairs that reach their query's threshold.

    Vectors are stored as columns, and the norms come from `_remaining_norms`.
    """
    starts = range(0, len(queries), _DIMENSIONS_PER_STEP)
    steps = enumerate(slice(start, start + _DIMENSIONS_PER_STEP) for start in starts)

    partial_scores = np.zeros((queries.shape[1], candidates.shape[1]), queries.dtype)
    for step, dimensions in steps:
        partial_scores += queries[dimensions].T @ candidates[dimensions]
        keep_mask = (
            partial_scores + np.outer(query_norms[step], candidate_norms[step])
            >= thresholds[:, None]
        )
        if np.count_nonzero(keep_mask) < _SPARSE_FRACTION * keep_mask.size:
            break

    rows, columns = np.nonzero(keep_mask)
    scores = partial_scores[rows, columns]
    for step, dimensions in steps:
        scores += np.einsum(
            "dp,dp->p", queries[dimensions, rows], candidates[dimensions, columns]
        )
        keep_mask = (
            scores + query_norms[step, rows] * candidate_norms[step, columns]
            >= thresholds[rows]
        )
        rows = rows[keep_mask]
        columns = columns[keep_mask]
        scores = scores[keep_mask]
    return rows, columns, scores


def _remaining_norms(vectors: np.ndarray) -> np.ndarray:
    """Return, for each step, an integer upper bound on each column's norm over the dimensions after that step."""
    squared_norms = np.add.reduceat(
        np.square(vectors, dtype=np.float64),
        range(0, len(vectors), _DIMENSIONS_PER_STEP),
    )
    suffix_sums = np.zeros_like(squared_norms)
    suffix_sums[:-1] = np.cumsum(squared_norms[:0:-1], axis=0)[::-1]
    return np.ceil(np.sqrt(suffix_sums) * (1 + 1e-9)).astype(vectors.dtype)


def _with_row_ids(vectors: DataFrame) -> DataFrame:
    """Materialize the valid rows with a unique row id, which distributes them evenly over blocks, duplicates included."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return materialize(
        vectors.select(
            F.col("vec_id").cast("long"),
            evaluate_once(F.col("vector").cast("array<long>")).alias("vector"),
        )
        .filter(F.col("vec_id").isNotNull() & (squared_norm < 2.0**62))
        .withColumn("number", F.monotonically_increasing_id() + F.spark_partition_id())
    )


def _get_matrix_shape(vectors: DataFrame) -> tuple[int, int]:
    return vectors.agg(F.count("*"), F.zeroifnull(F.max(F.size("vector")))).first()


def _replicate_to_tiles(
    vectors: DataFrame, split_axis: tuple[str, int], replica_axis: tuple[str, int]
) -> DataFrame:
    """Assign each row to one block of `split_axis` and replicate it to every block of `replica_axis`.

    Each axis is a (column name, block count) pair.
    """
    return vectors.select(
        "*",
        (F.col("number") % split_axis[1]).cast("int").alias(split_axis[0]),
        F.explode(F.sequence(F.lit(0), F.lit(replica_axis[1] - 1))).alias(
            replica_axis[0]
        ),
    )


def _to_matrix(table: pa.Table, num_dims: int) -> np.ndarray:
    """Convert the vectors to matrix rows, zero-padded or truncated to `num_dims` components.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    vectors = pc.list_slice(table["vector"], 0, num_dims)
    matrix = np.zeros((len(table), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
