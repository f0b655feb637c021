"""Test vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from snapwake.llm import jobs, jobs_sql
from snapwake.llm.vector_search import ApproximationFile, VectorIndex, to_fixed_point
from tests.support import assert_matches_sql, bag

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def test_job_matches_reference_sql(spark, data_dir):
    neighbors_df = jobs.nearest_embeddings(spark, data_dir)
    assert_matches_sql(neighbors_df, jobs_sql.NEAREST_EMBEDDINGS, data_dir)


@pytest.mark.parametrize("bits, largest", [(1, 3), (6, 2**29)])
def test_multi_block_search_handles_ties_and_duplicate_vectors(table, bits, largest):
    matrix = np.random.default_rng(0).integers(-largest, largest, (600, 8))
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    index = VectorIndex.build(table(VECTORS_SCHEMA, vectors), bits, block_values=400)
    neighbors_df = index.search(
        table(VECTORS_SCHEMA, vectors[::7]), 5, block_values=200
    )
    assert bag(neighbors_df) == bag(list(brute_force_top_k(vectors[::7], vectors, 5)))


def test_score_bounds_hold_and_prune_most_vectors():
    matrix = np.floor(np.random.default_rng(0).normal(0, 32, (5000, 64))).astype(
        np.int64
    )
    approximation = ApproximationFile.of(np.arange(5000), matrix, bits=6)
    for query, (lower, upper) in zip(matrix[:20], approximation.bounds(matrix[:20])):
        scores = matrix @ query
        assert (lower <= scores).all() and (scores <= upper).all()
        assert (upper >= np.sort(scores)[-6]).mean() < 0.05


def test_handles_edge_case_rows(table, with_clashes):
    valid_rows = [(0, [1.0, -0.001]), (1, [2.0]), (2, []), (3, [0.5, 3.0, 7.0])]
    invalid = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0], [1e30, 1.0]]
    rows = [
        *valid_rows,
        valid_rows[1],
        (1, [9.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid, 4),
    ]
    vectors_df = with_clashes(table("vec_id long, embedding array<float>", rows))
    vectors_df = vectors_df.withColumn("vector", to_fixed_point("embedding", 4))
    scaled = [
        (vec_id, [math.floor(4 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    neighbors_df = VectorIndex.build(vectors_df).search(vectors_df, 5)
    assert bag(neighbors_df) == bag(list(brute_force_top_k(scaled, scaled, 5)))


def test_handles_empty_index_or_queries(table):
    empty_df = table(VECTORS_SCHEMA, [])
    single_vector_df = table(VECTORS_SCHEMA, [(1, [1])])
    assert VectorIndex.build(empty_df).search(single_vector_df, 5).collect() == []
    assert VectorIndex.build(single_vector_df).search(empty_df, 5).collect() == []
