"""Tests that source mixing meets its targets with exponentially tilted rates and integer copy counts."""

import math
from collections import Counter, defaultdict

import pytest

from marketvane.llm import jobs, mixing
from marketvane.llm.mixing import allocate_capped_shares, mix_sources, build_mixing_plan
from tests.llm.support import (
    DOCUMENT_WITH_SOURCE_SCHEMA,
    create_documents_df,
    generate_text,
)


def count_planned_ids(plan):
    return Counter(row.doc_id for row in plan for _ in range(row.copies))


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_excess_over_caps_is_fully_redistributed():
    weights = {"a": 1, "b": 2, "c": 3, "d": 2}
    caps = {"a": 99, "b": 30, "c": 6, "d": 99, "e": 9}
    expected = {"a": 64 / 3, "b": 30, "c": 6, "d": 128 / 3, "e": 0}
    assert allocate_capped_shares(100, weights, caps) == pytest.approx(expected)


def test_job_meets_each_source_target(spark, medium_dir):
    groups = group_by_source(jobs.source_mix(spark, medium_dir).collect())
    total_size = sum(row.size for rows in groups.values() for row in rows)
    for source_index, source in enumerate(sorted(groups)):
        rows, target = groups[source], groups[source][0].target
        assert target == pytest.approx(total_size * (source_index % 3 + 1) / 39)
        assert rows[0].source_size == sum(row.size for row in rows)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-5
        )
        tilts = [
            math.log(row.rate) / row.size for row in rows if row.size and row.rate < 3
        ]
        assert tilts == pytest.approx([tilts[0]] * len(tilts))
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_handles_edge_case_rows_and_skewed_source(spark):
    rows = [(n, generate_text(n, 5 + n % 90), "hot") for n in range(600)]
    rows += [(600, "a\u00a0b\x0bc", "é"), (601, None, "silent"), (602, " \t", None)]
    rows += [*[(None, "x y z", None)] * 2, (603, generate_text(1, 50_000), "Long")]
    plan, repartitioned_plan = (
        build_mixing_plan(
            create_documents_df(
                spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA, num_partitions
            ),
            jobs.rotating_weights,
        ).collect()
        for num_partitions in (1, 5)
    )
    assert count_planned_ids(plan) == count_planned_ids(repartitioned_plan)
    groups = group_by_source(plan)
    assert [(row.size, row.target, row.copies) for row in groups["é"]] == [(2, 6, 3)]
    assert [(row.size, row.target, row.copies) for row in groups["silent"]] == [
        (0, 0, 1)
    ]
    assert sorted((row.size, row.copies) for row in groups[None]) == [
        (0, 1),
        (3, 3),
        (3, 3),
    ]
    assert groups["hot"][0].target == pytest.approx(2 * groups["Long"][0].target)
    sampled_size = sum(row.size * row.copies for row in groups["hot"])
    assert sampled_size == pytest.approx(groups["hot"][0].target, abs=95)

    mixed_rows = mix_sources(
        create_documents_df(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA),
        jobs.rotating_weights,
    ).collect()
    assert Counter(row.doc_id for row in mixed_rows) == count_planned_ids(plan)


def test_duplicate_rows_are_sampled_individually_to_meet_target(spark, many_slices):
    rows = [(1, "a b c d", None)] * 500 + [(2, "e f", "grown")] * 500
    weights = {None: 2, "grown": 3}
    expected = {1: 300, 2: 900}
    for num_partitions in (1, 6):
        plan = build_mixing_plan(
            create_documents_df(
                spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA, num_partitions
            ),
            weights,
        ).collect()
        assert len(plan) == len(rows) and count_planned_ids(plan) == expected
    mixed_rows = mix_sources(
        create_documents_df(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA), weights
    ).collect()
    assert Counter(row.doc_id for row in mixed_rows) == expected


def test_source_without_weight_is_excluded_from_reduced_budget(spark):
    docs_df = create_documents_df(
        spark,
        [(n, "one two", "ab"[n % 2]) for n in range(200)],
        DOCUMENT_WITH_SOURCE_SCHEMA,
    )
    assert [
        row.source for row in mix_sources(docs_df, {"a": 1}, budget=0.1).collect()
    ] == ["a"] * 20


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        build_mixing_plan(
            create_documents_df(
                spark, [(1, "a", "x"), (2, "b", "y")], DOCUMENT_WITH_SOURCE_SCHEMA
            ),
            {},
        )
