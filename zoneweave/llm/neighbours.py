"""Exact k-nearest-neighbour search using a block matrix join on int8-quantized vectors.

Queries and candidates are hash-partitioned into blocks, and each (query block, candidate block)
pair is processed in one task, which quantizes the vectors and multiplies them tile by tile. By the
triangle inequality, the error in a quantized distance is at most the sum of the two vectors'
quantization errors. Only pairs that this bound cannot prune are rescored in double precision and
pushed onto the query's top-k heap. True neighbours are never pruned, so recall is 1.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneweave.scaling.ordering import top_n_per_group

# Target number of vector components per block.
BLOCK_COMPONENTS = 4 << 20
# Number of (queries, candidates) per matrix multiplication.
TILE_SHAPE = (256, 4096)

# Per-row memory overhead, measured in vector components. Mostly covers a query's heap.
_ROW_COMPONENTS = 64
# Maximum dimension at which int8 dot products are exact in float32, which has a fast matmul.
_EXACT_IN_FLOAT32 = (1 << 24) // 127**2
# Floating-point tolerance for the error bounds, relative to the vector norm.
_SLACK = 1e-6
_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` nearest candidates for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the Euclidean distance in double
    precision. Ties go to the smaller id. Candidates with the query's own id or a different
    dimension are excluded. If fewer than ``k`` remain, all of them are returned.

    Rows are dropped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Queries are deduplicated by id, keeping the lexicographically smallest
    vector. Duplicate candidate rows count as separate neighbours. An empty input gives no rows.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    candidates = _filter_valid_vectors(candidates)
    n_query_blocks = _count_blocks(queries)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_candidate_blocks = max(
        _count_blocks(candidates), math.ceil(parallelism / n_query_blocks)
    )
    left = _replicate_across_blocks(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    )
    right = _replicate_across_blocks(
        candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    )

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_blocks(query_block, candidate_block, k)

    cogroup_keys = ["query_block", "candidate_block", "dimensions"]
    block_neighbours = (
        left.groupBy(cogroup_keys)
        .cogroup(right.groupBy(cogroup_keys))
        .applyInArrow(search_block_pair, "query_id bigint, vec_id bigint, score double")
    )
    nearest = top_n_per_group(block_neighbours, ["query_id"], ["score", "vec_id"], k)
    return nearest.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
    )


def _count_blocks(vectors: DataFrame) -> int:
    n_components = vectors.agg(F.sum(F.size("embedding") + _ROW_COMPONENTS)).first()[0]
    return (n_components or 0) // BLOCK_COMPONENTS + 1


def _replicate_across_blocks(
    vectors: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
) -> DataFrame:
    """Hash each row to a block and replicate it for every block on the other side of the join."""
    return vectors.selectExpr(
        "*",
        "size(embedding) AS dimensions",
        f"int(pmod(xxhash64(vec_id, embedding), {n_blocks})) AS {block_col}",
        f"explode(sequence(0, {n_other_blocks - 1})) AS {other_block_col}",
    )


class _Quantized(NamedTuple):
    """Vectors and their int8 codes. ``errors`` bounds the L2 error of ``codes * scales``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squared_norms: np.ndarray
    errors: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, vectors: np.ndarray) -> "_Quantized":
        exact = vectors.astype(np.float64)
        scales = np.abs(exact).max(axis=1) / 127
        codes = np.rint(exact / scales[:, None]).astype(np.int8)
        dequantized = codes * scales[:, None]
        errors = np.linalg.norm(exact - dequantized, axis=1) + _SLACK * np.linalg.norm(
            exact, axis=1
        )
        return _Quantized(
            ids, vectors, codes, scales, (dequantized**2).sum(axis=1), errors
        )


def _search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not (len(queries) and len(candidates)):
        return _FOUND.empty_table()
    candidate_tiles = _build_quantized_tiles(
        *_drop_excess_duplicates(*_unpack_block(candidates), k), TILE_SHAPE[1]
    )
    results = []
    for query_tile in _build_quantized_tiles(*_unpack_block(queries), TILE_SHAPE[0]):
        # Entries are negated to form a max-heap, so the farthest neighbour is evicted first.
        heaps = [[] for _ in query_tile.ids]
        for candidate_tile in candidate_tiles:
            kth_distances = np.array(
                [-heap[0][0] if len(heap) == k else np.inf for heap in heaps]
            )
            pair_mask = _candidate_pair_mask(
                query_tile, candidate_tile, kth_distances, k
            )
            for query_idx in np.flatnonzero(pair_mask.any(axis=1)):
                _update_top_k(
                    heaps[query_idx],
                    query_tile.vectors[query_idx],
                    candidate_tile,
                    pair_mask[query_idx],
                    k,
                )
        rows = [
            {"query_id": query_id, "vec_id": -negated_id, "score": -negated_distance}
            for query_id, heap in zip(query_tile.ids.tolist(), heaps)
            for negated_distance, negated_id in heap
        ]
        results.append(pa.Table.from_pylist(rows, _FOUND))
    return pa.concat_tables(results)


def _unpack_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = pc.list_flatten(block["embedding"]).to_numpy().reshape(len(block), -1)
    return block["vec_id"].to_numpy(), vectors


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the k + 1 smallest ids per distinct vector; the rest cannot be in any query's top k."""
    vector_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    group_ids = group_ids[order]
    id_ranks = np.cumsum(np.diff(ids[order], prepend=ids[order[0]]) != 0)
    keep_indices = order[
        id_ranks - id_ranks[np.searchsorted(group_ids, group_ids)] <= k
    ]
    return ids[keep_indices], vectors[keep_indices]


def _build_quantized_tiles(
    ids: np.ndarray, vectors: np.ndarray, size: int
) -> list[_Quantized]:
    starts = range(0, len(ids), size)
    return [_Quantized.of(ids[i : i + size], vectors[i : i + size]) for i in starts]


def _candidate_pair_mask(
    queries: _Quantized, candidates: _Quantized, kth_distances: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of pairs that may be within the query's current k-th nearest distance."""
    exact_dtype = (
        np.float32 if queries.codes.shape[1] <= _EXACT_IN_FLOAT32 else np.float64
    )
    sq_distances = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    )
    sq_distances = sq_distances * (-2 * candidates.scales)
    sq_distances *= queries.scales[:, None]
    sq_distances += candidates.squared_norms
    sq_distances += queries.squared_norms[:, None]
    approx_distances = np.sqrt(
        np.maximum(sq_distances, 0, out=sq_distances), out=sq_distances
    )
    ids_differ = queries.ids[:, None] != candidates.ids
    if len(candidates.ids) >= k and np.isinf(kth_distances).any():
        upper_bounds = np.where(
            ids_differ, approx_distances + candidates.errors, np.inf
        )
        kth_distances = np.minimum(
            kth_distances,
            np.partition(upper_bounds, k - 1, axis=1)[:, k - 1] + queries.errors,
        )
    approx_distances -= candidates.errors
    return ids_differ & ~(approx_distances > (kth_distances + queries.errors)[:, None])


def _update_top_k(
    heap: list, query: np.ndarray, candidates: _Quantized, mask: np.ndarray, k: int
) -> None:
    """Compute exact distances to the candidates in ``mask`` and keep the top ``k`` in the heap."""
    differences = candidates.vectors[mask].astype(np.float64) - query
    distances = np.sqrt((differences**2).sum(axis=1))
    for distance, vec_id in zip(distances.tolist(), candidates.ids[mask].tolist()):
        push = heapq.heappush if len(heap) < k else heapq.heappushpop
        push(heap, (-distance, -vec_id))
