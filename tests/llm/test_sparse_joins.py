"""Tests that Bloom-filtered joins match regular joins and prune unmatched rows before the shuffle."""

import pytest

from marketvane.llm import sparse_joins
from marketvane.llm.sparse_joins import split_by_bloom_filter, sparse_join
from tests.llm.support import create_documents_df, to_multiset

NOTES_SCHEMA = "doc_id long, note string"


@pytest.fixture
def nothing_is_small(monkeypatch, settings):
    monkeypatch.setattr(sparse_joins, "MAX_BROADCAST_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
@pytest.mark.parametrize(
    "notes", [[], [(1, "a"), (1, "b"), (7, None), (None, "c"), (999, "d")]]
)
def test_sparse_join_matches_regular_join(spark, nothing_is_small, how, notes):
    docs_df = create_documents_df(
        spark, [*((n, f"text {n}") for n in range(50)), (1, "text 1"), (None, None)]
    )
    notes_df = create_documents_df(spark, notes, NOTES_SCHEMA)
    actual_df = sparse_join(docs_df, notes_df, ["doc_id"], how)
    expected_df = docs_df.join(notes_df, "doc_id", how)
    assert actual_df.columns == expected_df.columns and to_multiset(
        actual_df
    ) == to_multiset(expected_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    left_df = spark.range(200_000)
    right_df = spark.range(0, 160_000, 10)
    candidates_df, unmatched_df = split_by_bloom_filter(
        left_df, right_df, ["id"], 16_000
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(0, 160_000, 10))
    assert len(candidate_ids) - 16_000 < 0.01 * 184_000
    assert len(candidate_ids) + unmatched_df.count() == 200_000


def test_saturated_bloom_filter_does_not_change_result(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(sparse_joins, "MAX_ADDRESS_BITS", sparse_joins.PAGE_BITS)
    odd_ids_df = sparse_join(spark.range(4000), spark.range(0, 4000, 2), ["id"], "anti")
    assert to_multiset(odd_ids_df) == to_multiset((n,) for n in range(1, 4000, 2))


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(ValueError, match="types"):
        sparse_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"])
