"""Tests for exact and approximate vector search against a brute-force reference."""

import math
from itertools import zip_longest

import duckdb
import numpy as np
import pytest

from chartlake.llm import queries
from chartlake.llm.exact_search import quantize, find_top_inner_products
from chartlake.llm.permutation_index import InvertedFiles, PermutationIndex
from chartlake.statements import get_query_sql
from tests.llm.samples import (
    create_df,
    collect_sorted_rows,
    table_rows,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<float>"
MAX_INT64 = 2**63 - 1

INVALID_ROWS = [
    (1, None),
    (2, [None, 1.0]),
    (3, [math.nan, 1.0]),
    (4, [-math.inf, 1.0]),
    (None, [1.0]),
]
EDGE_CASE_ROWS = [
    *[(vec_id, [0.5, -0.25, 1.0]) for vec_id in range(10, 25)],
    *[(30, [0.5, -0.25, 1.5])] * 12,
    (31, [1.0, 1.0, 1.0]),
    (31, [-1.0, -1.0, 0.0]),
    (32, [0.75]),
    (33, [0.5, -0.25, 1.0, 2.0]),
    (34, [2.0**40, -(2.0**30), 0.0]),
    (35, [2.0**40, 2.0**50, 1.0]),
    (-7, [-(2.0**-20), 0.0, 0.0]),
]
ZERO_VECTOR_ROWS = [(40, [0.0, -0.0, 0.0]), (41, [])]


def brute_force_top_k(cost_fn, query_rows, rows, k=10):
    """Return (query_id, rank, vec_id, cost) for each query's `k` lowest-cost IDs, excluding its own."""
    costs_by_query = {}
    for query_id, query in query_rows:
        for vec_id, vector in rows:
            if vec_id != query_id:
                min_costs = costs_by_query.setdefault(query_id, {})
                cost = cost_fn(zip_longest(query, vector, fillvalue=0))
                min_costs[vec_id] = min(min_costs.get(vec_id, math.inf), cost)
    return [
        (query_id, rank, vec_id, min_costs[vec_id])
        for query_id, min_costs in costs_by_query.items()
        for rank, vec_id in enumerate(
            sorted(min_costs, key=lambda vec_id: (min_costs[vec_id], vec_id))[:k], 1
        )
    ]


def negated_product(pairs):
    inner_product = sum(math.floor(1024 * a) * math.floor(1024 * b) for a, b in pairs)
    return -max(min(inner_product, MAX_INT64), -MAX_INT64)


def distance(pairs):
    squared_distance = 0.0
    for a, b in pairs:
        squared_distance += (a - b) * (a - b)
    return math.sqrt(squared_distance)


@pytest.mark.parametrize("tile_rows", [4, 1000])
def test_exact_search_matches_brute_force_on_edge_cases(spark, tile_rows):
    quantized_df = quantize(
        with_conflicting_columns(
            create_df(spark, INVALID_ROWS + EDGE_CASE_ROWS + ZERO_VECTOR_ROWS, SCHEMA)
        )
    )
    expected = [
        (*row[:3], -row[3])
        for row in brute_force_top_k(
            negated_product,
            EDGE_CASE_ROWS + ZERO_VECTOR_ROWS,
            EDGE_CASE_ROWS + ZERO_VECTOR_ROWS,
        )
    ]
    matches_df = find_top_inner_products(
        quantized_df, quantized_df, tile_rows=tile_rows
    )
    assert collect_sorted_rows(matches_df) == sorted(expected, key=repr)


def test_exact_query_matches_reference_sql(spark, large_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{large_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(get_query_sql(queries.exact_top_matches)).fetchall()
    assert collect_sorted_rows(queries.exact_top_matches(spark, large_dir)) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("tile_rows", [4, 1000])
def test_approximate_search_matches_brute_force_on_edge_cases(spark, tile_rows):
    vectors_df = with_conflicting_columns(
        create_df(spark, INVALID_ROWS + EDGE_CASE_ROWS + ZERO_VECTOR_ROWS, SCHEMA)
    )
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df, tile_rows=tile_rows
    )
    assert collect_sorted_rows(neighbours_df) == sorted(
        brute_force_top_k(distance, EDGE_CASE_ROWS, EDGE_CASE_ROWS), key=repr
    )


@pytest.mark.parametrize(
    "rows", [[], INVALID_ROWS, EDGE_CASE_ROWS[:1], EDGE_CASE_ROWS[:3]]
)
def test_handles_fewer_than_k_rows(spark, rows):
    vectors_df = create_df(spark, rows, SCHEMA)
    pairs = 6 if len(rows) == 3 else 0
    assert (
        len(
            find_top_inner_products(
                quantize(vectors_df), quantize(vectors_df)
            ).collect()
        )
        == pairs
    )
    assert len(PermutationIndex.build(vectors_df).search(vectors_df).collect()) == pairs


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(20)[:6] for _ in range(50)])
    ranks = np.full((50, 20), 6)
    np.put_along_axis(ranks, permutations, np.arange(6), axis=1)
    distances = InvertedFiles(permutations, 20).footrule(permutations[0])
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


def compute_recall(neighbours_df, ids: np.ndarray, vectors: np.ndarray) -> float:
    ground_truth = set()
    for query_index in np.flatnonzero(ids % 100 == 0):
        distances = np.linalg.norm(vectors - vectors[query_index], axis=1)
        distances[query_index] = np.inf
        ground_truth |= {
            (ids[query_index], ids[neighbour_index])
            for neighbour_index in np.argsort(distances)[:10]
        }
    return len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbours_df.collect()}
    ) / len(ground_truth)


def test_nearest_neighbours_query_recall(spark, large_dir):
    ids, vectors = zip(*table_rows(large_dir, "embeddings", "vec_id", "embedding"))
    neighbours_df = queries.nearest_neighbours(spark, large_dir)
    assert compute_recall(neighbours_df, np.array(ids), np.array(vectors)) >= 0.95


def test_recall_with_full_shards_and_skewed_data(spark):
    vectors = np.random.default_rng(1).normal(size=(16_000, 64)).astype(np.float32)
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 100 = 0")
    )
    assert compute_recall(neighbours_df, np.arange(len(vectors)), vectors) >= 0.95
