"""Exact top-k inner product search, using branch and bound over vertically decomposed vectors.

The method follows de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002). Queries
and candidates are hash-partitioned into bounded blocks, and each pair of blocks is one unit of work. Scores
are accumulated a few dimensions at a time. By the Cauchy-Schwarz inequality the remaining dimensions add at
most the product of the two residual norms, so candidates that cannot reach the k-th best score are pruned.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    raise_error,
    sequence,
    transform,
    when,
    xxhash64,
)

from hirelake.functions.common import ColumnOrName
from hirelake.llm.buffers import enumerate_items, flatten_lists, make_cogroup_task
from hirelake.operators.ranking import top_per_group
from hirelake.storage import pin

# The mean number of vectors per query or candidate block.
BLOCK_ROWS = 16_384

# The number of dimensions accumulated between pruning steps.
DIMENSION_BLOCK = 16

# Below this squared norm, no score or bound overflows a bigint. Larger vectors are scored with arbitrary precision.
MAX_SQUARED_NORM = 2.0**60


def quantize(embedding: ColumnOrName, scale: int) -> Column:
    """Quantize each component x to floor(`scale` * x).

    Returns null if the vector is null or has a null or non-finite component. Raises if a finite component
    overflows a bigint after scaling.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return when(in_range, floor(scaled)).otherwise(
            raise_error(lit("a component does not fit a bigint"))
        )

    is_finite = forall(embedding, lambda component: F.abs(component) < float("inf"))
    return when(is_finite, transform(embedding, quantize_component))


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`. Ties go to the smaller id. Self-matches are excluded
    by id, and a query gets fewer rows if there are fewer candidates. Shorter vectors are zero-padded. Rows
    with a null id, vector or component are dropped. Inputs are deduplicated by id, keeping the
    lexicographically smallest vector. Raises if a top-k score overflows a bigint.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = pin(_prepare_vectors(queries)), pin(
        _prepare_vectors(candidates)
    )
    query_blocks, candidate_blocks = (
        max(1, ceil(df.count() / BLOCK_ROWS)) for df in (queries, candidates)
    )
    query_grid = queries.withColumns(
        {
            "row": _assign_block(query_blocks),
            "column": _explode_block_ids(candidate_blocks),
        }
    )
    candidate_grid = candidates.withColumns(
        {
            "row": _explode_block_ids(query_blocks),
            "column": _assign_block(candidate_blocks),
        }
    )
    cogrouped = query_grid.groupBy("row", "column").cogroup(
        candidate_grid.groupBy("row", "column")
    )
    local_top_k = cogrouped.applyInArrow(
        make_cogroup_task(_search_block, k=k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    top_k = top_per_group(local_top_k, ["query_id"], [desc("score"), "vec_id"], k)
    score = coalesce("score", raise_error(lit("a score does not fit a bigint")))
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


class VerticalBlock:
    """Vectors in dimension-major layout, with their residual norms after each block of dimensions."""

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        self.stops = range(
            DIMENSION_BLOCK, len(columns) + DIMENSION_BLOCK, DIMENSION_BLOCK
        )
        # Round the norms up to integers so that every bound is computed exactly.
        norms = [
            np.floor(np.linalg.norm(columns[stop:], axis=0)) + (stop < len(columns))
            for stop in self.stops
        ]
        self.remaining = np.array(norms, columns.dtype)

    def survivors(
        self, query: np.ndarray, residual_norms: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the unpruned vectors, which include the top `k` and all their ties."""
        indices = np.arange(self.columns.shape[1])
        scores = np.zeros(len(indices), self.columns.dtype)
        threshold = -(2**62)
        for step, stop in enumerate(self.stops):
            dimensions = slice(stop - DIMENSION_BLOCK, stop)
            block = self.columns[dimensions]
            scores += query[dimensions] @ (
                block if len(indices) == block.shape[1] else block.take(indices, axis=1)
            )
            if len(indices) <= k:
                continue
            top_indices = indices[np.argpartition(scores, -k)[-k:]]
            threshold = max(threshold, (query @ self.columns[:, top_indices]).min())
            keep_mask = (
                scores + residual_norms[step] * self.remaining[step, indices]
                >= threshold
            )
            # Non-contiguous reads only pay off once most candidates can be pruned.
            if 2 * np.count_nonzero(keep_mask) < len(indices):
                indices = indices[keep_mask]
                scores = scores[keep_mask]
        return indices, scores


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    valid = typed.filter(isnotnull("vec_id") & forall("vector", isnotnull))
    return valid.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _assign_block(num_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    (small_queries, large_queries), (small, large) = _split_by_squared_norm(
        queries
    ), _split_by_squared_norm(candidates)
    results = _search_with_pruning(small_queries, small, k)
    fallback = [
        *_search_arbitrary_precision(small_queries, large, k),
        *_search_arbitrary_precision(large_queries, candidates, k),
    ]
    return (
        pa.concat_tables([results, pa.Table.from_pylist(fallback, results.schema)])
        if fallback
        else results
    )


def _split_by_squared_norm(vectors: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split vectors into those with a squared norm below `MAX_SQUARED_NORM` and the rest."""
    if not len(vectors):
        return vectors, vectors
    components, lengths = flatten_lists(vectors["vector"])
    squared_norms = np.bincount(
        enumerate_items(lengths)[0], components.astype(np.float64) ** 2, len(lengths)
    )
    return vectors.filter(squared_norms < MAX_SQUARED_NORM), vectors.filter(
        squared_norms >= MAX_SQUARED_NORM
    )


def _search_arbitrary_precision(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[dict]:
    """Find the top `k` by brute force with Python integers. Scores below the bigint range become null to rank last."""
    if not len(queries) or not len(candidates):
        return
    query_matrix, candidate_matrix = (
        matrix.astype(object) for matrix in _to_padded_matrices(queries, candidates)
    )
    ids = candidates["vec_id"].to_pylist()
    for query_id, query in zip(
        queries["vec_id"].to_pylist(), query_matrix.T, strict=True
    ):
        scored = (
            (vec_id, score)
            for vec_id, score in zip(ids, query @ candidate_matrix, strict=True)
            if vec_id != query_id
        )
        for vec_id, score in sorted(scored, key=lambda pair: (-pair[1], pair[0]))[:k]:
            if score >= 2**63:
                raise OverflowError(
                    f"the score of vectors {query_id} and {vec_id} does not fit a bigint"
                )
            yield {
                "query_id": query_id,
                "vec_id": vec_id,
                "score": score if score >= -(2**63) else None,
            }


def _search_with_pruning(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        query_block, candidate_block = _to_vertical_blocks(queries, candidates)
        ids = candidates["vec_id"].to_numpy()
        for i, query_id in enumerate(queries["vec_id"].to_numpy()):
            # Request k + 1 results because one may be a self-match.
            indices, scores = candidate_block.survivors(
                query_block.columns[:, i].copy(), query_block.remaining[:, i], k + 1
            )
            order = np.lexsort((ids[indices], -scores))
            top_k = order[ids[indices[order]] != query_id][:k]
            results.append(
                np.stack(
                    [
                        np.full(len(top_k), query_id),
                        ids[indices[top_k]],
                        scores[top_k].astype(np.int64),
                    ]
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_padded_matrices(queries: pa.Table, candidates: pa.Table) -> list[np.ndarray]:
    """Convert both tables to matrices with one column per vector, zero-padded to the same dimensionality."""
    flattened = [flatten_lists(table["vector"]) for table in (queries, candidates)]
    num_dimensions = max(1, *(lengths.max() for _, lengths in flattened))
    matrices = [
        np.zeros((num_dimensions, len(lengths)), np.int64) for _, lengths in flattened
    ]
    for matrix, (components, lengths) in zip(matrices, flattened, strict=True):
        matrix.T[enumerate_items(lengths)] = components
    return matrices


def _to_vertical_blocks(queries: pa.Table, candidates: pa.Table) -> list[VerticalBlock]:
    """Convert both tables to vertical blocks with a shared dimension order, largest score contribution first."""
    matrices = _to_padded_matrices(queries, candidates)
    order = np.argsort(
        -np.prod([np.linalg.norm(matrix, axis=1) for matrix in matrices], axis=0)
    )
    # Floating point is much faster, and exact while all sums stay below 2**53.
    fits_float64 = (
        np.prod([np.linalg.norm(matrix, axis=0).max() + 1 for matrix in matrices])
        < 2.0**51
    )
    return [
        VerticalBlock(matrix[order].astype(np.float64 if fits_float64 else np.int64))
        for matrix in matrices
    ]
