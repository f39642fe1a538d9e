"""Model evaluation jobs based on logged scores.

Unless stated otherwise, jobs use deduplicated scores that have both an outcome and a probability.
The predicted class is gold when probability > 0.5, or >= `threshold` in jobs that accept one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from marketvane.columns import MODEL_KEYS, STUDY_KEYS, STUDY_DAY_KEYS
from marketvane.functions.decisions import SIGNAL_THRESHOLD, Threshold
from marketvane.functions.metrics import CONFUSION_COLUMNS, METRIC_COLUMNS
from marketvane.operators import evaluation, ranking
from marketvane.plans import inputs
from marketvane.sources.tables import read_table

MODEL_STUDY_KEYS = (*MODEL_KEYS, *STUDY_KEYS)
SCORE_KEYS = ("score_id", *MODEL_KEYS, *STUDY_DAY_KEYS)


def confusion_matrix(
    spark: SparkSession, data_dir: str, *, threshold: float = SIGNAL_THRESHOLD.value
) -> DataFrame:
    """Return the four confusion matrix cells per model at the given threshold."""
    scores_df = inputs.scores(spark, data_dir)
    return evaluation.confusion_matrix_cells(
        scores_df, MODEL_KEYS, Threshold(threshold, inclusive=True)
    )


def classification_metrics(
    spark: SparkSession, data_dir: str, *, threshold: float = SIGNAL_THRESHOLD.value
) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per model and study at the given threshold.

    Gold is the positive class.
    """
    scores_df = inputs.scores(spark, data_dir)
    metrics_df = evaluation.threshold_metrics(
        scores_df, MODEL_STUDY_KEYS, Threshold(threshold, inclusive=True)
    )
    return metrics_df.select(
        *MODEL_STUDY_KEYS, "n", *CONFUSION_COLUMNS, *METRIC_COLUMNS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and signal count per model for tuning the threshold (0.3-0.8)."""
    return evaluation.sweep_thresholds(inputs.scores(spark, data_dir), MODEL_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and study.

    Tied pairs count as 0.5. The AUC is null when only one class is present.
    """
    metrics_df = ranking.compute_score_metrics(
        inputs.scores(spark, data_dir), MODEL_STUDY_KEYS
    )
    return metrics_df.select(*MODEL_STUDY_KEYS, *ranking.CLASS_COUNT_COLS, "roc_auc")


def approx_roc_auc(
    spark: SparkSession, data_dir: str, *, error: float = 0.001
) -> DataFrame:
    """Approximate each model's overall ROC AUC to within `error`, for logs too costly to sort."""
    return ranking.compute_approx_auc(inputs.scores(spark, data_dir), MODEL_KEYS, error)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's TPR and FPR at every distinct score, starting from the origin."""
    return ranking.compute_roc_points(_load_curve_points(spark, data_dir), MODEL_KEYS)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision and recall at every distinct score."""
    return ranking.compute_precision_recall_points(
        _load_curve_points(spark, data_dir), MODEL_KEYS
    )


def compact_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to at most 402 exact points for plotting.

    Every dropped point is within 0.005 of a retained one. Models with only one class are omitted.
    """
    return ranking.downsample_roc_points(
        _load_curve_points(spark, data_dir), MODEL_KEYS
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's metrics across CV folds."""
    cv_scores_df = inputs.scores(spark, data_dir).filter(isnotnull("fold"))
    return evaluation.summarize_fold_metrics(
        ranking.compute_score_metrics(cv_scores_df, [*MODEL_KEYS, "fold"]), MODEL_KEYS
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by ROC AUC on their holdout scores (rows with a null `fold`)."""
    holdout_df = inputs.scores(spark, data_dir).filter(isnull("fold"))
    rank_col = ranking.rank_by_auc("model_name").alias("rank")
    return ranking.compute_score_metrics(holdout_df, MODEL_KEYS).select(
        *MODEL_KEYS, "n", *METRIC_COLUMNS, "roc_auc", rank_col
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each study's best model by ROC AUC and compare it to the majority-class baseline.

    A model is excluded from any study in which its scores cover only one class.
    """
    return (
        ranking.compute_score_metrics(inputs.scores(spark, data_dir), MODEL_STUDY_KEYS)
        .filter(isnotnull("roc_auc"))
        .withColumn("rank", ranking.rank_by_auc("model_name", within=STUDY_KEYS))
        .filter(col("rank") == 1)
        .select(
            *STUDY_KEYS,
            *MODEL_KEYS,
            "n",
            "roc_auc",
            "accuracy",
            "baseline_accuracy",
            "lead_points"
        )
    )


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each score as correct, a false negative or a false positive."""
    classified_df = evaluation.with_error_types(inputs.scores(spark, data_dir))
    return classified_df.select(
        *SCORE_KEYS, "actual", "predicted", "probability", "correct", "error_type"
    )


def error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each `classify_errors` error type per model and study."""
    return evaluation.count_error_types(
        inputs.scores(spark, data_dir), MODEL_STUDY_KEYS
    )


def failure_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's errors by type and compare its mean probability when correct vs. wrong."""
    return evaluation.summarize_errors(inputs.scores(spark, data_dir), MODEL_KEYS)


def confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frequency and accuracy per model and confidence band, to check calibration."""
    return evaluation.compute_confidence_band_metrics(
        inputs.scores(spark, data_dir), MODEL_KEYS
    )


def errors_by_vix_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error rate by year and VIX regime, to show when it is unreliable.

    The VIX value comes from the feature row for the scored date; if it is missing, the regime is
    `unknown`.
    """
    scores_df = inputs.scores(spark, data_dir)
    history_df = inputs.read_history(spark, data_dir)
    return evaluation.aggregate_errors_by_regime(scores_df, history_df, MODEL_KEYS)


def attach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join scores that were logged without an outcome to the labels now available.

    The status is `settled` if the matching feature row has a label, `pending` if it has none yet,
    or `unmatched` if there is no feature row for that study and date.
    """
    unlabeled_df = read_table(spark, data_dir, "score_log").filter(isnull("actual"))
    scores_df = evaluation.deduplicate_scores(unlabeled_df)
    joined_df = evaluation.join_outcomes(
        scores_df, inputs.read_history(spark, data_dir)
    )
    return joined_df.select(*SCORE_KEYS, "status", "outcome", "correct")


def _load_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.compute_curve_points(inputs.scores(spark, data_dir), MODEL_KEYS)
