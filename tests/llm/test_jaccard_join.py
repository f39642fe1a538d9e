"""Tests for the Jaccard similarity join against a brute-force comparison of all shingle sets."""

import numpy as np
import pyarrow as pa
import pytest

from marketvane.llm import jaccard_join, jobs, minhash, sparse_joins
from marketvane.llm.components import connected_components
from marketvane.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from marketvane.llm.minhash import SimilarityConfig, prune_candidate_pairs
from tests.llm.support import (
    create_documents_df,
    replace_words,
    to_multiset,
    generate_text,
    read_sample_rows,
)


def brute_force_jaccard_join(rows, threshold=0.8, shingle_size=5):
    """Return each row's ID, the minimum ID in its cluster and its number of near-duplicate links."""
    tokenized = [(text or "").lower().encode().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(w[n : n + shingle_size])
            for n in range(max(len(w) - shingle_size + 1, 1))
        }
        for w in tokenized
    ]
    clusters = [{n} for n in range(len(rows))]
    link_counts = [0] * len(rows)
    for n, a in enumerate(shingle_sets):
        for m, b in enumerate(shingle_sets[:n]):
            if (overlap := len(a & b)) / (len(a) + len(b) - overlap) >= threshold:
                link_counts[n], link_counts[m] = link_counts[n] + 1, link_counts[m] + 1
                for member in (
                    (merged := clusters[n] | clusters[m])
                    if m not in clusters[n]
                    else ()
                ):
                    clusters[member] = merged
    member_ids = [
        [rows[m][0] for m in members if rows[m][0] is not None] for members in clusters
    ]
    return [
        (row[0], min(ids, default=None), count)
        for row, ids, count in zip(rows, member_ids, link_counts)
    ]


def make_edge_case_rows():
    words = [f"n{n}" for n in range(200)]
    long_text = generate_text(9, 60_000)
    chain = [(20 + n, " ".join(words[5 * n : 5 * n + 60])) for n in range(12)]
    at_threshold = [(40 + n, " ".join(words[150 : 164 - 2 * n])) for n in range(3)]
    return [
        *[
            *chain,
            *at_threshold,
            *[(1, generate_text(1, 80))] * 2,
            (1, generate_text(2, 80)),
        ],
        *[
            (None, generate_text(2, 80).upper()),
            (None, generate_text(3, 80)),
            (None, generate_text(4, 80)),
        ],
        *[
            (2, None),
            (3, ""),
            (4, " \n"),
            (5, "one two"),
            (6, "One  two"),
            (7, "one two three"),
        ],
        *[(8, long_text), (9, replace_words(long_text, 100))],
    ]


def test_job_matches_brute_force_on_sample(spark, medium_dir):
    expected = brute_force_jaccard_join(
        read_sample_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert to_multiset(jobs.near_duplicates(spark, medium_dir)) == to_multiset(expected)


@pytest.mark.parametrize("threshold, size", [(0.8, 5), (0.5, 2)])
def test_edge_case_rows_match_brute_force(spark, threshold, size):
    rows = make_edge_case_rows()
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, rows), SimilarityConfig(threshold, size)
    )
    assert to_multiset(clusters_df.drop("text")) == to_multiset(
        brute_force_jaccard_join(rows, threshold, size)
    )


@pytest.mark.parametrize("max_bytes", [sparse_joins.MAX_BROADCAST_BYTES, -1])
def test_keeps_one_row_per_cluster(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(sparse_joins, "MAX_BROADCAST_BYTES", max_bytes)
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, make_edge_case_rows())
    ).select("doc_id")
    assert to_multiset(deduplicated_df) == to_multiset(
        (n,) for n in (20, 40, 42, 1, 1, None, None, 2, 5, 7, 8)
    )


def test_tiling_hot_bucket_preserves_all_links_with_broadcast_disabled(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 32)
    monkeypatch.setattr(jaccard_join, "CROWD_TEXTS", 20)
    monkeypatch.setattr(jaccard_join, "PAIRS_AT_ONCE", 500)
    monkeypatch.setattr(sparse_joins, "MAX_BROADCAST_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    base_text = generate_text(1, 120)
    rows = [
        (n, replace_words(base_text, 35 + n % 70, f"e{n}-", n % 90)) for n in range(200)
    ]
    rows += [(200 + n, base_text) for n in range(100)]
    clusters_df = cluster_near_duplicates(create_documents_df(spark, rows)).drop("text")
    assert to_multiset(clusters_df) == to_multiset(brute_force_jaccard_join(rows))


@pytest.fixture
def tiled(monkeypatch):
    """Record the number of tiled rows for each similarity join that the test runs."""
    row_counts = []
    original_prune = jaccard_join._prune

    def spy_prune(tiles, similarity):
        row_counts.append(tiles.count())
        return original_prune(tiles, similarity)

    monkeypatch.setattr(jaccard_join, "_prune", spy_prune)
    return row_counts


def test_dense_cluster_is_linked_without_tiling(spark, tiled):
    base_text = generate_text(1, 200)
    rows = [(n, replace_words(base_text, 200, f"e{n}-", n % 200)) for n in range(5000)]
    counts_df = (
        cluster_near_duplicates(create_documents_df(spark, rows))
        .groupBy("class_id", "n_links")
        .count()
    )
    assert counts_df.collect() == [(0, 4999, 5000)] and tiled == [0]


def test_copies_similar_only_to_original_are_dropped_without_tiling(spark, tiled):
    base_text = generate_text(1, 200)
    rows = [
        (n, replace_words(base_text, 67, f"e{n}-", n % 60)) for n in range(2000)
    ] + [(2000, base_text)]
    assert brute_force_jaccard_join([rows[10], rows[30]]) == [(10, 10, 0), (30, 30, 0)]
    assert drop_near_duplicates(create_documents_df(spark, rows)).collect() == rows[
        :1
    ] and tiled == [0]


def test_keeps_unlinked_rows_in_hot_bucket(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 32)
    monkeypatch.setattr(jaccard_join, "CROWD_TEXTS", 20)
    base_text = generate_text(1, 120)
    rows = [
        (n, replace_words(base_text, 25 + n % 70, f"e{n}-", n % 40)) for n in range(200)
    ]
    rows += [(200 + n, f"{text} and more") for n, text in rows[::7]]
    cluster_ids = {cluster_id for _, cluster_id, _ in brute_force_jaccard_join(rows)}
    retained_ids = [
        row.doc_id
        for row in drop_near_duplicates(create_documents_df(spark, rows)).collect()
    ]
    assert 1 < len(cluster_ids) < 200 and sorted(retained_ids) == sorted(cluster_ids)


def test_batched_verification_matches_unbatched(monkeypatch):
    texts = pa.array(
        [
            replace_words(generate_text(1, 400), interval)
            for interval in (20, 70, 90, 400)
        ]
    )
    left, right = np.triu_indices(4, 1)
    unbatched = SimilarityConfig().reached(texts, left, right)
    monkeypatch.setattr(minhash, "SHINGLES_AT_ONCE", 100)
    monkeypatch.setattr(minhash, "MATRIX_CELLS", 20)
    assert unbatched.tolist() == [False, False, False, False, True, True]
    assert (SimilarityConfig().reached(texts, left, right) == unbatched).all()


def test_posterior_matches_numerical_integration():
    grid = (np.arange(100_000) + 0.5) / 100_000
    density = grid**22 * (1 - grid) ** 10
    assert SimilarityConfig().chance(22, 32) == pytest.approx(
        density[grid > 0.8].sum() / density.sum()
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs():
    config = SimilarityConfig()
    base_text = generate_text(1, 500)
    signatures = config.signatures(
        pa.array(
            [base_text, replace_words(base_text, 46), replace_words(base_text, 12)]
        )
    )
    pairs = np.array([0, 0]), np.array([1, 2])
    _, retained_indices = prune_candidate_pairs(
        signatures, *pairs, config.least_agreements()
    )
    assert retained_indices.tolist() == [1]


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(999, n) for n in range(500, 560)]
        + [(7000, 7000)]
    )
    components = dict(
        connected_components(
            create_documents_df(spark, edges, "a long, b long")
        ).collect()
    )
    assert {n for n in components if components[n] == components[0]} == set(range(101))
    assert {n for n in components if components[n] != components[0]} == {
        999,
        *range(500, 560),
    }
    assert len(set(components.values())) == 2
