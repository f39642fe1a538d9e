"""Tests for repeated substring removal against a brute-force sliding-window scan."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketvane.llm import jobs, repeated_text
from marketvane.llm.repeated_text import RepeatIndex, remove_spans, remove_repeats
from marketvane.llm.suffix_arrays import (
    EntryLayout,
    TieredSuffixArrays,
    merge_suffix_arrays,
)
from tests.llm.support import (
    create_documents_df,
    replace_words,
    to_multiset,
    generate_text,
    read_sample_rows,
)


def brute_force_remove_repeats(rows, min_match):
    """Return each row's ID, removed byte spans and remaining bytes."""
    keyed_rows = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    seen_windows, results = set(), {}
    for key, data in sorted(
        set(keyed_rows), key=lambda row: (row[0], zlib.crc32(row[1]))
    ):
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_match + 1):
            if data[start : start + min_match] in seen_windows:
                removed_mask[start : start + min_match] = True
            seen_windows.add(data[start : start + min_match])
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results[key, data] = (
            tuple(map(tuple, spans)),
            np.frombuffer(data, "u1")[~removed_mask].tobytes(),
        )
    return [(row[0], *results[key]) for row, key in zip(rows, keyed_rows)]


def collect_results(result_df):
    rows = result_df.collect()
    return to_multiset(
        (r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


def make_edge_case_rows():
    passage = generate_text(1, 60)
    base_text = generate_text(2, 400)
    return [
        (5, f"{generate_text(3, 50)} {passage} {generate_text(4, 30)}"),
        (-7, f"{passage} {generate_text(5, 40)} {passage}"),
        *[(8, base_text)] * 2,
        (9, replace_words(base_text, 40)),
        (9, "ä€" * 90),
        (10, "a" * 100),
        (11, "a" * 101),
        (12, passage[:99]),
        (13, passage[99:198]),
        (14, "\0" * 150 + passage[:100] + "\0" * 20),
        (15, generate_text(6, 30_000) + "ab" * 40_000),
        (16, None),
        (17, ""),
        (None, base_text),
        (None, generate_text(7, 50)),
    ]


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows()
    assert collect_results(
        remove_repeats(create_documents_df(spark, rows))
    ) == to_multiset(brute_force_remove_repeats(rows, 100))


def test_job_matches_brute_force_on_sample(spark, medium_dir):
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (doc_id, spans, remaining), (_, text) in zip(
            brute_force_remove_repeats(rows, 100), rows
        )
        for num_bytes in [len(text.encode())]
    ]
    assert to_multiset(jobs.repeated_bytes(spark, medium_dir)) == to_multiset(expected)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.text("ab\0", max_size=120), min_size=1, max_size=8), st.integers(8, 14)
)
def test_tiered_suffix_arrays_find_all_repeats_in_any_insertion_order(texts, min_match):
    layout = EntryLayout(min_match)
    removed_masks = [np.zeros(len(text), bool) for text in texts]
    suffix_arrays = TieredSuffixArrays(layout)
    for doc_id in random.Random(min_match).sample(range(len(texts)), len(texts)):
        data = np.frombuffer(texts[doc_id].encode(), "u1")
        offsets = np.array([0, len(data)])
        for entries in layout.entries(data, offsets, np.array([doc_id]), np.zeros(1)):
            for key, _, start, end in suffix_arrays.scan(
                merge_suffix_arrays([entries])
            ):
                removed_masks[key][start:end] = True
            suffix_arrays.insert(merge_suffix_arrays([entries]))
    remaining = [
        np.frombuffer(t.encode(), "u1")[~mask].tobytes()
        for t, mask in zip(texts, removed_masks)
    ]
    assert remaining == [
        row[2] for row in brute_force_remove_repeats(list(enumerate(texts)), min_match)
    ]
    assert all(
        len(a) > 2 * len(b)
        for a, b in zip(suffix_arrays.arrays, suffix_arrays.arrays[1:])
    )


def test_splitting_skewed_anchors_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUCKET_BYTES", 50_000)
    monkeypatch.setattr(repeated_text, "BATCH_BYTES", 20_000)
    shared_text = generate_text(1, 16)
    rows = [
        (
            n,
            f"{generate_text(n % 700, 4)} {shared_text} {generate_text(n % 900 + 1, 4)}",
        )
        for n in range(3000)
    ]
    docs_df = create_documents_df(spark, rows)
    assert len(
        repeated_text._Plan.fitting(
            EntryLayout(100), repeated_text._sort_by_doc_key(docs_df)
        ).crowded.value
    )
    assert collect_results(remove_repeats(docs_df)) == to_multiset(
        brute_force_remove_repeats(rows, 100)
    )


def test_small_batch_selects_few_suffixes_from_large_level(spark, tmp_path):
    old_rows = [(n, generate_text(n, 200)) for n in range(300)]
    new_rows = [
        (-1, f"{generate_text(500, 99)} {old_rows[7][1]}"),
        (300, f"{old_rows[8][1][:150]} {generate_text(501, 99)}"),
    ]
    index = RepeatIndex(spark, str(tmp_path))
    spans_df = index.add(create_documents_df(spark, old_rows)).union(
        index.add(create_documents_df(spark, new_rows))
    )
    assert list(index.levels()) == [1, 2]
    result_df = remove_spans(create_documents_df(spark, old_rows + new_rows), spans_df)
    assert collect_results(result_df) == to_multiset(
        brute_force_remove_repeats(old_rows + new_rows, 100)
    )

    texts_df = repeated_text._sort_by_doc_key(create_documents_df(spark, new_rows))
    plan = repeated_text._Plan.fitting(EntryLayout(100), texts_df)
    level_df = spark.read.parquet(f"{tmp_path}/batch-1").filter("run IS NOT NULL")
    total_bytes, filtered_bytes = (
        plan.deal(level_df, anchor_filter).selectExpr("sum(length(run))").first()[0]
        for anchor_filter in (None, plan.anchors_of(texts_df))
    )
    assert filtered_bytes < total_bytes / 8


def test_incremental_index_merges_levels_and_matches_brute_force(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n, 40)} {generate_text(1000 + n % 7, 40)}")
        for n in range(50)
    ]
    spans_df, level_counts = None, []
    for batch in (rows[10:20], rows[20:30], rows[:10], rows[30:40], rows[40:], []):
        index = RepeatIndex(spark, str(tmp_path))
        batch_spans_df = index.add(create_documents_df(spark, batch))
        spans_df = (
            batch_spans_df if spans_df is None else spans_df.union(batch_spans_df)
        )
        level_counts.append(len(index.levels()))
    assert max(level_counts) <= 3 and level_counts[1] == 1
    assert collect_results(
        remove_spans(create_documents_df(spark, rows), spans_df)
    ) == to_multiset(brute_force_remove_repeats(rows, 100))
    with pytest.raises(ValueError, match="built for matches of 100"):
        RepeatIndex(spark, str(tmp_path), min_match=50).levels()
