"""Tests for toxicity feature extraction and classifier performance on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from marketvane.llm import jobs
from marketvane.llm.toxicity import fit_toxicity_model
from marketvane.llm.toxicity_features import Lexicon, extract_features
from tests.llm.support import (
    LABEL_SCHEMA,
    create_documents_df,
    to_multiset,
    generate_text,
    read_sample_rows,
)
from tests.support import get_sample_dir


def test_features_match_hand_computed_values():
    # The abusive texts are synthetic test data.
    texts = [
        "You are an 1d1ot!",
        "moron a b c d e f you",
        "STOP THAT",
        "f**k it",
        "you",
        None,
        "",
    ]
    features = extract_features(
        pa.array(texts), Lexicon(np.empty(0, np.int64), np.empty(0))
    )
    assert features["insult"].tolist() == [1 / 4, 1 / 8, 0, 0, 0, 0, 0]
    assert features["abuse_near_second_person"].tolist() == [1 / 4, 0, 0, 0, 0, 0, 0]
    assert features["second_person_closeness"].tolist() == [1 / 4, 1 / 8, 0, 0, 0, 0, 0]
    assert features["shouting"].tolist() == [0, 0, 6 / 9, 0, 0, 0, 0]
    assert features["obfuscation"].tolist() == [1 / 17, 0, 0, 1 / 7, 0, 0, 0]
    assert features["outcries"].tolist() == [1 / 17, 0, 0, 0, 0, 0, 0]
    assert not any(values[-2:].any() for values in features.values())


def test_predicts_held_out_labels_with_calibrated_scores(spark):
    sample_dir = get_sample_dir("sf0.1")
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    labelled_predictions = [
        (labels[row.doc_id], row.predicted, row.score) for row in held_out_rows
    ]
    actual, predicted, scores = np.array(labelled_predictions).T
    assert actual @ predicted > 0.9 * max(actual.sum(), predicted.sum())
    assert scores.mean() == pytest.approx(actual.mean(), abs=0.015)


def test_learns_unknown_slang_regardless_of_partitioning_and_edge_case_rows(spark):
    # "grobnik" is an insult made up for the test.
    rows = [(n, generate_text(n, 40) + " grobnik" * (n % 4 == 0)) for n in range(200)]
    rows += [
        (200, None),
        (201, ""),
        (None, "what a grobnik"),
        rows[0],
        (202, generate_text(1, 60_000)),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(150)] + [
        (0, 1),
        (None, 1),
        (200, 0),
        (201, None),
    ]

    def fit_and_score(num_partitions):
        docs_df = create_documents_df(spark, rows, partitions=num_partitions)
        return (
            fit_toxicity_model(
                docs_df, create_documents_df(spark, labels, LABEL_SCHEMA), trees=4
            )
            .score(docs_df)
            .collect()
        )

    scored_rows = fit_and_score(1)
    assert len(scored_rows) == len(rows)
    assert all(
        (row.score >= 0.5) == ("grobnik" in (row.text or "")) for row in scored_rows
    )
    assert to_multiset(scored_rows) == to_multiset(fit_and_score(5))


@pytest.mark.parametrize(
    "labels, expected", [([], 0), ([(1, 0)], 0), ([(1, 1), (9, 0)], 1)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, expected):
    docs_df = create_documents_df(spark, [(1, "a"), (2, None)])
    model = fit_toxicity_model(
        docs_df, create_documents_df(spark, labels, LABEL_SCHEMA)
    )
    assert [row.score for row in model.score(docs_df).collect()] == [expected] * 2
