"""Tests for top-k inner-product search against a brute-force comparison of all query-vector pairs."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from marketvane.llm import jobs, jobs_sql
from marketvane.llm.cover_tree import NO_SCORE, CoverTree, dual_tree_search, lengths
from marketvane.llm.top_k import quantize, top_inner_products
from tests.llm.support import run_duckdb_query, create_documents_df, to_multiset

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def make_clustered_vectors(count, spread=30):
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (25, 6))
    return centres[rng.integers(0, 25, count)] + rng.integers(
        -spread, spread + 1, (count, 6)
    )


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in data if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:k], 1)
        )


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_duckdb_query(jobs_sql.NEAREST_EMBEDDINGS, medium_dir, "embeddings")
    assert to_multiset(jobs.nearest_embeddings(spark, medium_dir)) == expected


def test_matches_brute_force_with_many_blocks_and_duplicate_vectors(spark):
    vectors = make_clustered_vectors(900)
    vectors[::3] = vectors[1] * 2
    rows = list(enumerate(vectors.tolist()))
    queries_df, data_df = (
        create_documents_df(spark, subset, VECTORS_SCHEMA)
        for subset in (rows[::7], rows)
    )
    result_df = top_inner_products(queries_df, data_df, k=5, block_rows=100)
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows[::7], rows, 5))


def test_edge_case_rows_are_dropped_padded_or_deduplicated(spark):
    valid_rows = list(
        enumerate([[1, 2], [3], [], [-1, 0, 5], [2**31 + 1, 3], [2**31 - 1]])
    )
    ignored_rows = [
        (0, [1, 2]),
        (1, [2, 9]),
        (None, [9, 9]),
        (6, None),
        (7, [1, None]),
        (8, [2**40]),
    ]
    data_df = create_documents_df(spark, valid_rows + ignored_rows, VECTORS_SCHEMA)
    assert to_multiset(top_inner_products(data_df, data_df)) == to_multiset(
        brute_force_top_k(valid_rows, valid_rows, 10)
    )
    assert top_inner_products(data_df.limit(0), data_df).collect() == []
    empty_result_df = top_inner_products(data_df, data_df.limit(0))
    assert empty_result_df.columns == ["query_id", "rank", "vec_id", "score"]


def test_quantize_floors_values_and_rejects_invalid_vectors(spark):
    vectors = [[0.5, -0.0001], [1.0, None], [float("nan")], [float("-inf")], None]
    vectors_df = create_documents_df(
        spark, [(vector,) for vector in vectors], "v array<float>"
    )
    assert [v for (v,) in vectors_df.select(quantize(col("v"))).collect() if v] == [
        [512, -1]
    ]


@pytest.mark.parametrize("spread", [0, 30])
def test_cover_tree_children_partition_parent_and_radii_cover_members(spread):
    tree = CoverTree(np.arange(3000), make_clustered_vectors(3000, spread))
    for node, members in enumerate(tree.members):
        assert (
            lengths(tree.vectors[members] - tree.centres[node]).max()
            <= tree.radii[node]
        )
        if not tree.is_leaf[node]:
            child_members = np.concatenate(
                [tree.members[child] for child in tree.children[node]]
            )
            assert child_members[0] == members[0] and sorted(child_members) == sorted(
                members
            )


def test_dual_tree_search_prunes_most_comparisons_on_clustered_data():
    vectors = make_clustered_vectors(5000)
    query_tree = CoverTree(np.arange(300), vectors[:300])
    data_tree = CoverTree(np.arange(5000), vectors)
    result = dual_tree_search(query_tree, data_tree, 10, np.full(300, NO_SCORE))
    scores = vectors[:300] @ vectors.T
    np.fill_diagonal(scores, NO_SCORE)
    assert (result.scores == np.sort(scores)[:, :-11:-1]).all()
    assert result.comparisons < 0.4 * scores.size
