"""SQL select expressions for classification metrics, with class 1 as the positive class."""

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRIC_COLUMNS = ("accuracy", "precision", "recall", "f1")

# Confusion matrix aggregates over the label `actual` and the boolean prediction `flagged`.
CONFUSION_COUNT_EXPRS = (
    "count_if(actual = 1 AND flagged) AS tp",
    "count_if(actual = 0 AND flagged) AS fp",
    "count_if(actual = 1 AND NOT flagged) AS fn",
    "count_if(actual = 0 AND NOT flagged) AS tn",
)

# Metrics derived from the confusion matrix. The baseline always predicts the majority class, and
# `lead_points` is the accuracy gain over it in percentage points.
METRIC_EXPRS = (
    "tp + fp + fn + tn AS n",
    "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
    "coalesce(try_divide(tp, tp + fp), 0) AS precision",
    "coalesce(try_divide(tp, tp + fn), 0) AS recall",
    "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
    "try_divide(greatest(tp + fn, fp + tn), tp + fp + fn + tn) AS baseline_accuracy",
    "try_divide(100 * (tp + tn - greatest(tp + fn, fp + tn)), tp + fp + fn + tn) AS lead_points",
)
