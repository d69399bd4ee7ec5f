"""Exact top-k inner-product search with impact-ordered, score-at-a-time indexes.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each task indexes
one shard and runs one block of queries against it; the partial results are then merged per query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.batches import concat_ranges, distribute_library
from labtally.operators.ordering import top_n_per_group
from labtally.scratch import materialize_with_count

IMPACT_LEVELS = 64
# Fractions of postings processed at which the search checks for early termination.
EARLY_TERMINATION_POINTS = (0.5, 0.62, 0.74, 0.86)
# The search stops once at most this fraction of the rows remain top-k candidates.
RESCORE_SHARE = 0.1
_SCORE_LIMIT = 2**60


def quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Return distinct (`vec_id`, `vector`) pairs, quantizing each component x to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    components = F.col(vector_column).cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    quantized = F.transform(components, lambda x: F.floor(x * scale))
    return (
        df.filter(all_finite & F.col(id_column).isNotNull())
        .select(
            F.col(id_column).cast("long").alias("vec_id"), quantized.alias("vector")
        )
        .distinct()
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantize_vectors`. Ties go to the smaller
    `vec_id`, and rows with the query's own id are excluded. Shorter vectors are zero-padded. A
    query with fewer than `k` candidates returns fewer rows, and an empty input yields no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distribute_library(vectors.sparkSession)
    vectors, vector_count = materialize_with_count(vectors.select("vec_id", "vector"))
    queries, query_count = materialize_with_count(queries.select("vec_id", "vector"))
    grid_shape = {
        "shard": vector_count // shard_rows + 1,
        "block": query_count // block_rows + 1,
    }

    def group_by_grid_cell(df: DataFrame, hash_axis: str, replica_axis: str):
        return (
            df.withColumn(
                hash_axis,
                F.pmod(F.hash("vec_id", "vector"), F.lit(grid_shape[hash_axis])),
            )
            .withColumn(
                replica_axis,
                F.explode(F.sequence(F.lit(0), F.lit(grid_shape[replica_axis] - 1))),
            )
            .groupBy(*grid_shape)
        )

    shard_results = (
        group_by_grid_cell(vectors, "shard", "block")
        .cogroup(group_by_grid_cell(queries, "block", "shard"))
        .applyInArrow(
            partial(_search_shard, k), "query_id long, vec_id long, score long"
        )
    )
    top_k = top_n_per_group(shard_results, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


class ImpactIndex:
    """An inverted index with one posting list per dimension, segmented by quantized value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        num_rows, num_dimensions = vectors.shape
        values = vectors.T.ravel()
        step = np.abs(values).max() // IMPACT_LEVELS + 1
        dimension_ids = np.repeat(np.arange(num_dimensions), num_rows)
        segment_ids = dimension_ids * 2 * IMPACT_LEVELS + values // step + IMPACT_LEVELS
        order = np.argsort(segment_ids, kind="stable")
        self.postings = (order % num_rows).astype(np.min_scalar_type(num_rows))
        self.starts = np.flatnonzero(np.diff(segment_ids[order], prepend=-1))
        self.lengths = np.diff(self.starts, append=len(order))
        self.lowest = np.minimum.reduceat(values[order], self.starts)
        self.highest = np.maximum.reduceat(values[order], self.starts)
        self.dimension = dimension_ids[self.starts]
        self.first_segments = np.searchsorted(self.dimension, np.arange(num_dimensions))

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top `k` rows, in descending score order."""
        candidates = self.possible_members(
            query, k, np.flatnonzero(self.ids != query_id)
        )
        ids = self.ids[candidates]
        scores = self.vectors[candidates] @ query
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def possible_members(
        self, query: np.ndarray, k: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune candidates that provably cannot reach the top `k`, and return the rest.

        A segment's impact is its maximum contribution to any of its rows, and may be negative.
        Impacts are accumulated by descending magnitude. A row's score is then bounded above by its
        accumulator plus the largest remaining impact of each dimension, while exact scores of the
        top candidates give a lower bound on the k-th best score.
        """
        if len(candidates) <= k:
            return candidates
        weights = query[self.dimension]
        impacts = np.maximum(weights * self.lowest, weights * self.highest)
        remaining_impacts = np.maximum(impacts, 0)
        order = np.argsort(-np.abs(impacts))
        progress = np.cumsum(self.lengths[order]) / len(self.postings)
        accumulators = np.zeros(len(self.ids), np.int64)
        for segments in np.split(
            order, np.searchsorted(progress, EARLY_TERMINATION_POINTS)
        ):
            lengths = self.lengths[segments]
            row_indices = self.postings.take(
                concat_ranges(self.starts[segments], lengths)
            )
            np.add.at(accumulators, row_indices, np.repeat(impacts[segments], lengths))
            remaining_impacts[segments] = 0

            max_remaining_score = np.maximum.reduceat(
                remaining_impacts, self.first_segments
            ).sum()
            upper_bounds = accumulators[candidates] + max_remaining_score
            num_top = min(4 * k, len(candidates))
            top_candidates = candidates[
                np.argpartition(upper_bounds, -num_top)[-num_top:]
            ]
            threshold = np.sort(self.vectors[top_candidates] @ query)[-k]
            candidates = candidates[upper_bounds >= threshold]
            if len(candidates) <= max(k, RESCORE_SHARE * len(self.ids)):
                break
        return candidates


def _search_shard(k: int, shard: pa.Table, block: pa.Table) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if shard.num_rows and block.num_rows:
        matrix = _to_matrix(
            pa.concat_arrays([*shard["vector"].chunks, *block["vector"].chunks])
        )
        index = ImpactIndex(shard["vec_id"].to_numpy(), matrix[: shard.num_rows])
        for query_id, query in zip(
            block["vec_id"].to_numpy(), matrix[shard.num_rows :]
        ):
            ids, scores = index.search(query_id, query, k)
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    width = max(int(lengths.max()), 1)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    if max(int(matrix.max()), -int(matrix.min())) ** 2 * width >= _SCORE_LIMIT:
        raise OverflowError(
            "Inner products of these vectors may exceed 64 bits; lower the scale"
        )
    return matrix
