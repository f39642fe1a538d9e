"""Check Shapley values against a brute-force computation of their definition."""

from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col

from marketvane.columns import FEATURE_COLUMNS, STUDY_DAY_KEYS
from marketvane.models.explanation import shapley_values
from marketvane.models.forest import Forest, Trees
from marketvane.operators.scaling import FeatureScaler
from marketvane.plans import predictions, predictions_sql
from marketvane.sources.tables import create_small_table
from tests.support import assert_same_rows, load_history_df, run_sql


def make_random_forest(rng, num_trees=3, depth=6):
    """Build full trees that split on the first four of five features, so every path repeats some."""
    nodes_per_tree = 2 ** (depth + 1) - 1
    node_indices = np.tile(np.arange(nodes_per_tree), num_trees)[:, None]
    child_indices = np.where(
        node_indices < nodes_per_tree // 2, 2 * node_indices + [1, 2], node_indices
    )
    roots = nodes_per_tree * np.arange(num_trees)
    trees = Trees(
        roots=roots,
        feature=rng.integers(0, 4, len(node_indices)),
        threshold=rng.normal(size=len(node_indices)).round(),
        children=child_indices + roots.repeat(nodes_per_tree)[:, None],
        probability=rng.random(len(node_indices)),
    )
    return Forest(FeatureScaler(tuple("abcde"), np.arange(5.0), np.full(5, 2.0)), trees)


def test_shapley_values_equal_mean_marginal_contribution_over_all_permutations(spark):
    rng = np.random.default_rng(1)
    forest = make_random_forest(rng)
    rows = rng.normal(2, 3, (20, 5)).round()
    rows[::4, 1] = np.nan
    features_df = create_small_table(
        spark, [(row,) for row in rows.tolist()], "x array<double>"
    )
    actual = np.array(features_df.select(shapley_values(forest, col("x"))).collect())[
        :, 0
    ]

    def predict_subset(feature_indices):
        return forest.predict(
            np.where(np.isin(range(5), feature_indices), rows, np.nan).T
        )

    expected = np.zeros(rows.shape)
    for order in permutations(range(5)):
        for n, feature in enumerate(order):
            expected[:, feature] += (
                predict_subset(order[: n + 1]) - predict_subset(order[:n])
            ) / 120
    assert actual == pytest.approx(
        np.column_stack([expected, predict_subset(range(5))]), abs=1e-12
    )


def test_explanations_match_deployed_model_scores(spark, odd_dir, tmp_path):
    explanations_df = predictions.explain_predictions(spark, odd_dir, tmp_path)
    expected_scores = run_sql(predictions_sql.FEATURE_ROW_SCORES, odd_dir)
    assert_same_rows(
        *(
            table.select([*STUDY_DAY_KEYS, "p_gold"])
            for table in (explanations_df, expected_scores)
        )
    )

    pdf = explanations_df.orderBy(*STUDY_DAY_KEYS).toPandas()
    contributions = pdf[list(FEATURE_COLUMNS)].to_numpy()
    assert contributions.sum(axis=1) == pytest.approx(
        pdf["p_gold"] - pdf["base_probability"], abs=1e-12
    )
    assert not contributions[
        load_history_df(odd_dir)[list(FEATURE_COLUMNS)].isna()
    ].any()
    ranking = spark.read.parquet(f"{tmp_path}/ranking").orderBy("rank").collect()
    assert (
        ranking[0].feature
        == FEATURE_COLUMNS[np.abs(contributions).mean(axis=0).argmax()]
    )
