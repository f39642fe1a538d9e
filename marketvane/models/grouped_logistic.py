"""Fit one logistic regression baseline per key in parallel, using the same objective as `logistic`."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from marketvane.columns import FEATURE_COLUMNS, STUDY_KEYS, TARGET_COL
from marketvane.models.logistic import NEWTON_STEPS, NEWTON_TOLERANCE
from marketvane.operators.scaling import compute_matrix_moments


def fit_per_key(
    split_df: DataFrame,
    keys: Sequence[str] = STUDY_KEYS,
    feature_cols: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Fit and evaluate one baseline for each key whose training rows contain both classes.

    `split_df` has complete, labelled rows, one per key and day of the train and test periods. This
    limits a key to a few thousand rows, so each model is fitted in one task and keys run in parallel.
    """
    keys, feature_cols = list(keys), list(feature_cols)
    schema = (
        f"{split_df.select(keys).schema.toDDL()}, train_rows long, test_rows long, objective double,"
        " test_auc double, intercept double, features array<struct<feature: string,"
        " center: double, spread: double, coefficient: double>>"
    )

    def fit_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["split"] == "train"]
        test = pdf[pdf["split"] == "test"]
        if train[TARGET_COL].nunique() < 2:
            return pd.DataFrame()
        features = train[feature_cols].to_numpy().T
        labels = train[TARGET_COL].to_numpy()
        scaling = compute_matrix_moments(features, labels, feature_cols).scaling()
        weights, objective = _minimize_log_loss(scaling.of_matrix(features).T, labels)
        margins = (
            scaling.of_matrix(test[feature_cols].to_numpy().T) * weights[:-1, None]
        ).sum(axis=0)
        auc = _compute_auc(margins, test[TARGET_COL].to_numpy())
        feature_params = list(
            zip(feature_cols, scaling.center, scaling.spread, weights[:-1])
        )
        return pd.DataFrame(
            [(*key, len(train), len(test), objective, auc, weights[-1], feature_params)]
        )

    return (
        split_df.select(*keys, "split", TARGET_COL, *feature_cols)
        .groupBy(*keys)
        .applyInPandas(fit_group, schema)
    )


def _minimize_log_loss(
    scaled_features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimize the class-balanced, L2-regularized log loss with damped Newton steps.

    Returns the coefficients (intercept last) and the final objective value.
    """
    design_matrix = np.column_stack([scaled_features, np.ones(len(labels))])
    sample_weight = (len(labels) / (2 * np.bincount(labels)))[labels]
    l2_mask = np.append(np.ones(scaled_features.shape[1]), 0.0)

    def objective(weights: np.ndarray) -> float:
        margin = design_matrix @ weights
        return (
            sample_weight @ (np.logaddexp(0, margin) - labels * margin)
            + l2_mask @ weights**2 / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = (
            design_matrix.T @ (sample_weight * (probs - labels)) + l2_mask * weights
        )
        hessian = (
            design_matrix.T * (sample_weight * probs * (1 - probs))
        ) @ design_matrix + np.diag(l2_mask)
        step = np.linalg.solve(hessian, gradient)
        current_loss = objective(weights)
        while objective(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < NEWTON_TOLERANCE:
            break
    return weights, objective(weights)


def _compute_auc(scores: np.ndarray, labels: np.ndarray) -> float | None:
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    if not len(positives) or not len(negatives):
        return None
    mean_rank_sum = sum(
        np.searchsorted(negatives, positives, side).mean() for side in ("left", "right")
    )
    return mean_rank_sum / (2 * len(negatives))
