"""Score scenarios and feature rows with a forest model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from marketvane.functions.decisions import (
    DEFAULT_THRESHOLD,
    prediction_display_columns,
    confidence_columns,
    predicted_winner,
)
from marketvane.functions.features import feature_array
from marketvane.models.forest import Forest
from marketvane.operators import scenarios

PREDICTION_SCHEMA = (
    "request_id bigint, p_gold double, prediction string, probability_gold string,"
    " probability_stocks string, winner string"
)


def p_gold(forest: Forest, fill: float | None = 0.0) -> Column:
    """Predict the probability that gold wins from a row's eight input levels.

    The remaining features are imputed with `fill`.
    """
    return forest.probability(scenarios.build_feature_vector(forest.names, fill))


def answers(scenarios_df: DataFrame, forest: Forest, keys: Sequence[str]) -> DataFrame:
    """Return the probability and the human-readable prediction for each scenario."""
    scored_df = scenarios_df.select(*keys, p_gold(forest).alias("p_gold"))
    return scored_df.select("*", *prediction_display_columns(col("p_gold")))


def request_answers(requests_df: DataFrame, forest: Forest) -> DataFrame:
    """Apply `answers` to the valid rows returned by `scenarios.check_requests`."""
    return answers(requests_df.filter(scenarios.is_valid()), forest, ["request_id"])


def compare_imputation_strategies(
    scenarios_df: DataFrame, forest: Forest, keys: Sequence[str]
) -> DataFrame:
    """Score each scenario with both mean and zero imputation of the missing features."""
    p_mean_fill = col("p_mean_fill")
    p_zero_fill = col("p_zero_fill")
    scored_df = scenarios_df.select(
        *keys,
        p_gold(forest, fill=None).alias("p_mean_fill"),
        p_gold(forest).alias("p_zero_fill")
    )
    is_flipped = DEFAULT_THRESHOLD.flags(p_mean_fill) != DEFAULT_THRESHOLD.flags(
        p_zero_fill
    )
    return scored_df.withColumns(
        {"prediction": predicted_winner(p_mean_fill), "flipped": is_flipped}
    )


def score_features(
    features_df: DataFrame, forest: Forest, keys: Sequence[str]
) -> DataFrame:
    """Return the probability, class and confidence for rows that have one column per feature."""
    scored_df = features_df.select(
        *keys, forest.probability(feature_array(forest.names)).alias("p_gold")
    )
    return scored_df.select("*", *confidence_columns(col("p_gold")))


def summarize_uploads(scored_df: DataFrame) -> DataFrame:
    """Aggregate the output of `scenarios.check_uploads`, with `p_gold` added, to one row per upload."""
    n_scored = count_if(scenarios.is_scorable())
    status = when(col("missing_columns") == "", "completed").otherwise("failed")
    group_cols = (
        "upload_id",
        "path",
        status.alias("status"),
        "missing_columns",
        "n_rows",
    )
    return scored_df.groupBy(*group_cols).agg(
        n_scored.alias("scored"),
        (col("n_rows") - n_scored).alias("rejected"),
        count_if(
            scenarios.is_scorable() & DEFAULT_THRESHOLD.flags(col("p_gold"))
        ).alias("gold_wins"),
    )
