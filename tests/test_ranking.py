"""Tests for AUC and ROC curves, especially when a model's scores span several partitions."""

import numpy as np
import pyarrow as pa
import pytest

from marketvane.functions.decisions import SIGNAL_THRESHOLD, Threshold
from marketvane.operators import ranking
from marketvane.plans import score_reports, score_reports_sql
from tests.support import assert_same_rows, compute_auc, run_sql

SCORE_DISTRIBUTIONS = {
    "spread": lambda x: 1 / (1 + np.exp(-x)),
    "crowded": lambda x: 0.5 + x * 1e-12,
    "tied": lambda x: np.clip(np.round(x) / 4, 0, 1),
    "one_heavy_tie": lambda x: np.where(np.abs(x) < 0.6, 0.5, 1 / (1 + np.exp(-x))),
}


def make_scores_df(spark, labels, probabilities):
    columns = {
        "model": ["m"] * len(labels),
        "actual": labels,
        "probability": probabilities,
    }
    return spark.createDataFrame(pa.table(columns)).repartition(8)


def make_random_scores(distribution, size):
    rng = np.random.default_rng(3)
    labels = (rng.random(size) < 0.3).astype(np.int32)
    return labels, SCORE_DISTRIBUTIONS[distribution](rng.normal(size=size) + labels)


def test_score_metrics_match_known_values(spark):
    scores_df = make_scores_df(
        spark, [1, 1, 0, 1, 0, 0], [0.9, 0.7, 0.7, 0.4, 0.3, 0.1]
    )
    row = ranking.compute_score_metrics(scores_df, ["model"], SIGNAL_THRESHOLD).first()
    assert (row.tp, row.fp, row.fn, row.tn) == (3, 1, 0, 2)
    assert (row.roc_auc, row.precision, row.recall, row.f1) == pytest.approx(
        (5 / 6, 0.75, 1, 6 / 7)
    )
    row = ranking.compute_score_metrics(scores_df, ["model"], Threshold(0.95)).first()
    assert (row.precision, row.recall, row.f1) == (0, 0, 0)


@pytest.mark.parametrize("shape", SCORE_DISTRIBUTIONS)
def test_exact_auc_matches_pairwise_computation(spark, many_slices, shape):
    labels, probabilities = make_random_scores(shape, 3000)
    row = ranking.compute_score_metrics(
        make_scores_df(spark, labels, probabilities), ["model"]
    ).first()
    assert row.roc_auc == pytest.approx(compute_auc(labels, probabilities), abs=1e-12)


@pytest.mark.parametrize("shape", SCORE_DISTRIBUTIONS)
def test_approx_auc_is_within_tolerance(spark, shape):
    scores_df = make_scores_df(spark, *make_random_scores(shape, 200_000))
    exact = ranking.compute_score_metrics(scores_df, ["model"]).first()
    approx = ranking.compute_approx_auc(scores_df, ["model"]).first()
    assert (approx.positives, approx.negatives) == (exact.positives, exact.negatives)
    assert approx.roc_auc == pytest.approx(exact.roc_auc, abs=0.001)


def test_approx_auc_matches_sql_on_edge_cases(spark, odd_dir):
    exact_rows = (
        run_sql(score_reports_sql.MODEL_AUC, odd_dir).sort_by("model_name").to_pylist()
    )
    approx_rows = [
        row.asDict()
        for row in sorted(score_reports.approx_roc_auc(spark, odd_dir).collect())
    ]
    assert approx_rows == [pytest.approx(row, abs=0.001) for row in exact_rows]


def test_roc_curve_matches_sql_across_partitions(spark, odd_dir, many_slices):
    expected = run_sql(score_reports_sql.ROC_CURVE, odd_dir)
    assert_same_rows(score_reports.roc_curve(spark, odd_dir), expected)


@pytest.mark.parametrize("data", ["odd_dir", "medium_dir"])
def test_compact_roc_curve_approximates_full_curve(spark, request, many_slices, data):
    data_dir = request.getfixturevalue(data)
    full_pdf = (
        run_sql(score_reports_sql.ROC_CURVE, data_dir)
        .to_pandas()
        .dropna(subset=["fpr", "tpr"])
    )
    compact_pdf = (
        score_reports.compact_roc_curve(spark, data_dir).orderBy("point_no").toPandas()
    )
    assert set(compact_pdf["model_name"]) == set(full_pdf["model_name"])
    assert len(
        compact_pdf.merge(full_pdf, on=["model_name", "threshold", "fpr", "tpr"])
    ) == len(compact_pdf)
    for model_name, model_pdf in compact_pdf.groupby("model_name"):
        compact_points = model_pdf[["fpr", "tpr"]].to_numpy()
        full_points = full_pdf.loc[
            full_pdf["model_name"] == model_name, ["fpr", "tpr"]
        ].to_numpy()
        assert model_pdf["point_no"].tolist() == list(range(len(model_pdf)))
        assert 2 <= len(model_pdf) <= 500
        assert (compact_points[0].tolist(), compact_points[-1].tolist()) == (
            [0, 0],
            [1, 1],
        )
        assert (np.diff(model_pdf["threshold"][1:]) < 0).all()
        assert (
            np.abs(full_points[:, None] - compact_points).max(axis=2).min(axis=1).max()
            <= 0.01
        )
