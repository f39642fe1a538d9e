"""Classification metrics at one or more decision thresholds.

A *scores* DataFrame has `actual` (0 or 1), `probability` (of class 1) and any grouping keys.
All metrics derive from sums, so partial aggregation handles skew: even a model with a third of
all scores shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    stddev_pop,
    when,
    year,
)

from marketvane.columns import DATE_COL, MODEL_KEYS, STUDY_DAY_KEYS, TARGET_COL
from marketvane.functions.decisions import (
    DEFAULT_THRESHOLD,
    Threshold,
    confidence_band,
    vix_regime,
)
from marketvane.functions.features import has_valid_label, feature_or_default
from marketvane.functions.metrics import (
    CONFUSION_COUNT_EXPRS,
    METRIC_EXPRS,
    METRIC_COLUMNS,
)
from marketvane.operators.relational import left_join_skewed

SWEEP_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8)


def has_valid_probability() -> Column:
    """Check whether a logged probability is in [0, 1]. NaN fails the check."""
    return expr("probability BETWEEN 0 AND 1")


def is_valid_score() -> Column:
    """Check whether a logged score has a binary label and a valid probability."""
    return expr("actual IN (0, 1)") & has_valid_probability()


def deduplicate_scores(score_log_df: DataFrame) -> DataFrame:
    """Drop duplicate scores from the log."""
    # The model name is redundant with the id, but using it as a key lets Spark use a hash
    # aggregate instead of a sort.
    return score_log_df.dropDuplicates(["score_id", *MODEL_KEYS])


def get_valid_scores(score_log_df: DataFrame) -> DataFrame:
    """Return the deduplicated logged scores that are valid for evaluation."""
    return deduplicate_scores(score_log_df.filter(is_valid_score()))


def threshold_metrics(
    scores_df: DataFrame, keys: Sequence[str], threshold: Threshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix counts and the metrics derived from them for each key."""
    return _compute_confusion_metrics(
        scores_df, keys, threshold.flags(col("probability"))
    )


def confusion_matrix_cells(
    scores_df: DataFrame, keys: Sequence[str], threshold: Threshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return four rows per key, one per (actual, predicted) pair, including zero counts."""
    cells = expr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)"
    )
    return threshold_metrics(scores_df, keys, threshold).select(*keys, cells)


def sweep_thresholds(
    scores_df: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute precision, recall, F1 and the predicted positive count at each inclusive threshold."""
    exploded_df = scores_df.withColumn("threshold", explode(lit(list(thresholds))))
    predicted_positives = col("tp") + col("fp")
    metrics_df = _compute_confusion_metrics(
        exploded_df, [*keys, "threshold"], col("probability") >= col("threshold")
    )
    return metrics_df.select(
        *keys,
        "threshold",
        "precision",
        "recall",
        "f1",
        predicted_positives.alias("positives"),
        (100 * predicted_positives / col("n")).alias("positive_pct"),
    )


def with_error_types(
    scores_df: DataFrame, threshold: Threshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add `predicted`, `correct` and `error_type` to each score."""
    predicted = threshold.predict(col("probability"))
    is_correct = predicted == col("actual")
    error_type = (
        when(is_correct, "Correct")
        .when(predicted == 0, "False Negative")
        .otherwise("False Positive")
    )
    return scores_df.withColumns(
        {"predicted": predicted, "correct": is_correct, "error_type": error_type}
    )


def count_error_types(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count and percentage of each error type per key."""
    counts_df = (
        with_error_types(scores_df)
        .groupBy(*keys, "error_type")
        .agg(count("*").alias("n"))
    )
    return counts_df.withColumn("share_pct", _percent_of_total(keys))


def summarize_errors(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count errors by type and average the class 1 probability of correct and incorrect predictions."""
    probability = col("probability")
    is_correct = col("correct")
    is_higher_when_correct = col("mean_when_correct") > col("mean_when_wrong")
    return (
        with_error_types(scores_df)
        .groupBy(*keys)
        .agg(
            count_if(is_correct).alias("correct"),
            count_if(~is_correct & (col("actual") == 1)).alias("false_negatives"),
            count_if(~is_correct & (col("actual") == 0)).alias("false_positives"),
            avg(when(is_correct, probability)).alias("mean_when_correct"),
            avg(when(~is_correct, probability)).alias("mean_when_wrong"),
        )
        .withColumn("higher_when_correct", is_higher_when_correct.eqNullSafe(True))
    )


def compute_confidence_band_metrics(
    scores_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the frequency, mean probability, gold win rate and accuracy of each confidence band."""
    return (
        with_error_types(scores_df)
        .groupBy(*keys, confidence_band(col("probability")).alias("band"))
        .agg(
            count("*").alias("n"),
            avg("probability").alias("mean_probability"),
            avg("actual").alias("gold_rate"),
            avg(col("correct").cast("int")).alias("accuracy"),
        )
        .withColumn("share_pct", _percent_of_total(keys))
        .select(
            *keys, "band", "n", "share_pct", "mean_probability", "gold_rate", "accuracy"
        )
    )


def summarize_fold_metrics(
    fold_metrics_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each metric's mean and population standard deviation across folds, ignoring nulls."""
    return (
        fold_metrics_df.unpivot(
            list(keys), [*METRIC_COLUMNS, "roc_auc"], "metric", "value"
        )
        .groupBy(*keys, "metric")
        .agg(
            count("value").alias("folds"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("std"),
        )
    )


def join_outcomes(
    scores_df: DataFrame,
    features_df: DataFrame,
    join_keys: Sequence[str] = STUDY_DAY_KEYS,
) -> DataFrame:
    """Join each score to its day's label in the feature table, adding `status`, `outcome` and `correct`."""
    labels_df = features_df.select(*join_keys, TARGET_COL, lit(True).alias("matched"))
    outcome = when(has_valid_label(), col(TARGET_COL))
    status = when(has_valid_label(), "settled").when(col("matched"), "pending")
    is_correct = outcome == DEFAULT_THRESHOLD.predict(col("probability"))
    return left_join_skewed(scores_df, labels_df, join_keys).select(
        *scores_df.columns,
        status.otherwise("unmatched").alias("status"),
        outcome.alias("outcome"),
        when(has_valid_probability(), is_correct).alias("correct"),
    )


def aggregate_errors_by_regime(
    scores_df: DataFrame,
    features_df: DataFrame,
    keys: Sequence[str],
    join_keys: Sequence[str] = STUDY_DAY_KEYS,
) -> DataFrame:
    """Aggregate errors by key, year and market regime. Scores are pre-aggregated by day before the join."""
    daily_metrics_df = threshold_metrics(scores_df, [*keys, *join_keys])
    vix_df = features_df.select(
        *join_keys, feature_or_default("vix_value").alias("vix")
    )
    return (
        daily_metrics_df.join(vix_df, list(join_keys), "left")
        .groupBy(
            *keys, year(DATE_COL).alias("year"), vix_regime(col("vix")).alias("regime")
        )
        .agg(
            F.sum("n").alias("n"),
            F.sum("fp").alias("false_positives"),
            F.sum("fn").alias("false_negatives"),
            ((F.sum("fp") + F.sum("fn")) / F.sum("n")).alias("error_rate"),
        )
    )


def _compute_confusion_metrics(
    scores_df: DataFrame, keys: Sequence[str], is_predicted_positive: Column
) -> DataFrame:
    grouped = scores_df.withColumn("flagged", is_predicted_positive).groupBy(*keys)
    return grouped.agg(*map(expr, CONFUSION_COUNT_EXPRS)).selectExpr("*", *METRIC_EXPRS)


def _percent_of_total(keys: Sequence[str]) -> Column:
    return 100 * col("n") / F.sum("n").over(Window.partitionBy(*keys))
