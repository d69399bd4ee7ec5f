import math

import numpy as np
import pytest

from labtally.llm.impact_search import ImpactIndex, quantize_vectors, top_k_search
from labtally.llm.queries import nearest_vectors
from labtally.sources.tables import read_table
from tests.comparison import rows_of
from tests.llm.corpus import table

VECTORS_SCHEMA = "id long, embedding array<double>"


def brute_force(rows, is_query, k):
    valid_vectors = {
        (vec_id, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for query_id, query in (row for row in valid_vectors if is_query(row[0])):
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in valid_vectors
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def test_nearest_vectors_matches_brute_force(spark, medium_data):
    rows = (
        read_table(spark, medium_data, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force(rows, lambda vec_id: vec_id % 50 == 0, 5)
    assert rows_of(nearest_vectors(spark, medium_data)) == expected


@pytest.mark.parametrize("count", [0, 3, 150])
def test_sharded_search_handles_ties_and_edge_case_vectors(spark, count):
    values = np.random.default_rng(1).integers(-2, 3, (count, 4)) / 3
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0],
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [-9e3] * 6,
    ]
    rows = list(enumerate(values.tolist() + edge_cases[:count]))
    rows += rows[:2] + [(None, [1.0] * 4)] * bool(count)
    vectors_df = quantize_vectors(
        table(spark, rows, VECTORS_SCHEMA), "id", "embedding", 256
    )
    result_df = top_k_search(vectors_df, vectors_df, 5, shard_rows=40, block_rows=50)
    assert rows_of(result_df) == brute_force(rows, lambda vec_id: True, 5)


@pytest.mark.parametrize("largest", [1, 100, 1_000_000])
def test_index_prunes_most_rows_but_retains_top_k(largest):
    vectors = np.random.default_rng(largest).integers(-largest, largest + 1, (3000, 32))
    all_ids = np.arange(len(vectors))
    index = ImpactIndex(all_ids, vectors)
    for query in vectors[:40]:
        candidates = index.possible_members(query, 5, all_ids)
        scores = vectors @ query
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(candidates)
        assert len(candidates) <= 300


def test_rejects_scores_that_overflow_int64(spark):
    large_values_df = table(spark, [(1, [1e9]), (2, [1e9])], VECTORS_SCHEMA)
    vectors_df = quantize_vectors(large_values_df, "id", "embedding", 256)
    with pytest.raises(Exception, match="lower the scale"):
        top_k_search(vectors_df, vectors_df, 1).collect()
