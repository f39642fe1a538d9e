"""DuckDB reference queries for the jobs in `score_reports`."""

from marketvane.plans.inputs_sql import (
    HISTORY_CTE,
    SCORES_CTE,
    VIX_REGIME_EXPR,
    build_confusion_aggs,
    build_query,
)

_IS_CORRECT_EXPR = "(CAST(probability > 0.5 AS INT) = actual)"

_CURVE_CTES = f"""
    {SCORES_CTE},
    points AS (
        SELECT DISTINCT model_name, dense_rank() OVER w AS point_no, probability AS threshold,
            count(*) FILTER (actual = 1) OVER w AS tp, count(*) FILTER (actual = 0) OVER w AS fp
        FROM scores WINDOW w AS (PARTITION BY model_name ORDER BY probability DESC)
        UNION SELECT model_name, 0, NULL, 0, 0 FROM scores),
    curve AS (
        SELECT *, fp / nullif(max(fp) OVER m, 0) AS fpr, tp / nullif(max(tp) OVER m, 0) AS tpr
        FROM points WINDOW m AS (PARTITION BY model_name))"""


def _build_metrics_ctes(group_keys: str, condition: str = "true") -> str:
    """Build the CTEs for `measured`: per-group metrics at threshold 0.5 and rank-sum ROC AUC."""
    return f"""
    {SCORES_CTE},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY probability)
            + (count(*) OVER (PARTITION BY {group_keys}, probability) - 1) / 2 AS midrank
        FROM scores WHERE {condition}),
    measured AS (
        SELECT {group_keys}, {build_confusion_aggs("probability > 0.5")},
            tp + fn AS positives, fp + tn AS negatives,
            (sum(midrank * actual) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS roc_auc
        FROM ranked GROUP BY {group_keys})"""


CONFUSION_MATRIX = build_query(
    SCORES_CTE,
    """cells AS (
        SELECT DISTINCT model_name, unnest([0, 0, 1, 1]) AS actual,
            unnest([0, 1, 0, 1]) AS predicted
        FROM scores)""",
    """SELECT model_name, actual, predicted, count(score_id) AS n
    FROM cells LEFT JOIN (SELECT *, CAST(probability >= 0.4 AS INT) AS predicted FROM scores)
        USING (model_name, actual, predicted)
    GROUP BY ALL""",
)

SIGNAL_METRICS = build_query(
    SCORES_CTE,
    f"""SELECT model_name, study_id, {build_confusion_aggs("probability >= 0.4")}
    FROM scores GROUP BY 1, 2""",
)

THRESHOLD_SWEEP = build_query(
    SCORES_CTE,
    f"""swept AS (
        SELECT model_name, threshold, {build_confusion_aggs("probability >= threshold")}
        FROM (SELECT *, unnest(range(3, 9)) / 10 AS threshold FROM scores) GROUP BY 1, 2)""",
    """SELECT model_name, threshold, precision, recall, f1, tp + fp AS positives,
        100 * positives / n AS positive_pct
    FROM swept""",
)

STUDY_AUC = build_query(
    _build_metrics_ctes("model_name, study_id"),
    "SELECT model_name, study_id, positives, negatives, roc_auc FROM measured",
)

MODEL_AUC = build_query(
    _build_metrics_ctes("model_name"),
    "SELECT model_name, positives, negatives, roc_auc FROM measured",
)

ROC_CURVE = build_query(_CURVE_CTES, "SELECT * FROM curve")

PRECISION_RECALL_CURVE = build_query(
    _CURVE_CTES,
    """SELECT model_name, point_no, threshold, if(point_no = 0, 1, tp / (tp + fp)) AS precision,
        if(point_no = 0, 0, tpr) AS recall
    FROM curve""",
)

FOLD_SUMMARY = build_query(
    _build_metrics_ctes("model_name, fold", "fold IS NOT NULL"),
    """SELECT model_name, metric, count(value) AS folds, avg(value) AS mean,
        stddev_pop(value) AS std
    FROM measured
    UNPIVOT INCLUDE NULLS (value FOR metric IN (accuracy, precision, recall, f1, roc_auc))
    GROUP BY ALL""",
)

MODEL_COMPARISON = build_query(
    _build_metrics_ctes("model_name", "fold IS NULL"),
    """SELECT model_name, n, accuracy, precision, recall, f1, roc_auc, CAST(row_number() OVER (
        ORDER BY round(roc_auc, 9) DESC NULLS LAST, model_name) AS INT) AS rank
    FROM measured""",
)

BEST_MODELS = build_query(
    _build_metrics_ctes("study_id, model_name"),
    """SELECT study_id, model_name, n, roc_auc, accuracy,
        greatest(positives, negatives) / n AS baseline_accuracy,
        100 * (tp + tn - greatest(positives, negatives)) / n AS lead_points
    FROM measured WHERE roc_auc IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY study_id ORDER BY round(roc_auc, 9) DESC, model_name)""",
)

ERROR_TYPES = build_query(
    SCORES_CTE,
    f"""SELECT score_id, model_name, study_id, trade_date, actual,
        CAST(probability > 0.5 AS INT) AS predicted, probability, {_IS_CORRECT_EXPR} AS correct,
        CASE predicted - actual WHEN 0 THEN 'Correct' WHEN 1 THEN 'False Positive'
            ELSE 'False Negative' END AS error_type
    FROM scores""",
)

ERROR_COUNTS = build_query(
    f"""counted AS (
        SELECT model_name, study_id, error_type, count(*) AS n
        FROM ({ERROR_TYPES}) GROUP BY ALL)""",
    "SELECT *, 100 * n / sum(n) OVER (PARTITION BY model_name, study_id) AS share_pct FROM counted",
)

FAILURE_ANALYSIS = f"""
    SELECT model_name, count(*) FILTER (errors.correct) AS correct,
        count(*) FILTER (error_type = 'False Negative') AS false_negatives,
        count(*) FILTER (error_type = 'False Positive') AS false_positives,
        avg(probability) FILTER (errors.correct) AS mean_when_correct,
        avg(probability) FILTER (NOT errors.correct) AS mean_when_wrong,
        coalesce(mean_when_correct > mean_when_wrong, false) AS higher_when_correct
    FROM ({ERROR_TYPES}) errors GROUP BY model_name"""

CONFIDENCE_BANDS = build_query(
    SCORES_CTE,
    """banded AS (
        SELECT *, count(*) OVER (PARTITION BY model_name) AS total, CASE
            WHEN probability > 0.7 THEN 'strong_gold' WHEN probability > 0.6 THEN 'gold'
            WHEN probability >= 0.4 THEN 'uncertain' ELSE 'stocks' END AS band
        FROM scores)""",
    f"""SELECT model_name, band, count(*) AS n, 100 * n / max(total) AS share_pct,
        avg(probability) AS mean_probability, avg(actual) AS gold_rate,
        count(*) FILTER ({_IS_CORRECT_EXPR}) / n AS accuracy
    FROM banded GROUP BY 1, 2""",
)

REGIME_ERRORS = build_query(
    SCORES_CTE,
    HISTORY_CTE,
    f"""SELECT model_name, CAST(year(trade_date) AS INT) AS year, {VIX_REGIME_EXPR} AS regime,
        count(*) AS n,
        count(*) FILTER (actual = 0 AND probability > 0.5) AS false_positives,
        count(*) FILTER (actual = 1 AND probability <= 0.5) AS false_negatives,
        (false_positives + false_negatives) / n AS error_rate
    FROM scores LEFT JOIN history USING (study_id, trade_date) GROUP BY 1, 2, 3""",
)

LATE_OUTCOMES = build_query(
    HISTORY_CTE,
    """SELECT DISTINCT score_id, model_name, study_id, trade_date,
        CASE WHEN history.study_id IS NULL THEN 'unmatched'
            WHEN target IN (0, 1) THEN 'settled' ELSE 'pending' END AS status,
        CASE WHEN status = 'settled' THEN target END AS outcome,
        CASE WHEN probability BETWEEN 0 AND 1
            THEN outcome = CAST(probability > 0.5 AS INT) END AS correct
    FROM score_log LEFT JOIN history USING (study_id, trade_date) WHERE actual IS NULL""",
)
