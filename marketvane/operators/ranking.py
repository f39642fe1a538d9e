"""Ranking metrics: ROC AUC, ROC curves and precision-recall curves.

These require each model's scores in sorted order, and the data may be heavily skewed toward one
model. Tied scores are therefore aggregated first, and the distinct scores are range-partitioned
with `operators.ordering`.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
)

from marketvane.functions.decisions import DEFAULT_THRESHOLD, Threshold
from marketvane.functions.features import double_array_literal
from marketvane.functions.metrics import METRIC_EXPRS
from marketvane.functions.series import cumulative_window
from marketvane.operators.ordering import (
    RANGE_ID_COL,
    assign_range_partitions,
    add_cumulative_sums,
)
from marketvane.runtime import checkpoint_to_shared_dir

CLASS_COUNT_COLS = ("positives", "negatives")
TIE_DECIMALS = 9

# `wins` counts concordant pairs, where the positive scores higher. Tied pairs count as half.
# Pair counts use doubles because they overflow a long at a few billion scores.
TIED_WINS_EXPR = "double(positives) * negatives / 2 AS wins"
AUC_EXPR = "try_divide(wins, double(positives) * negatives) AS roc_auc"


def compute_score_metrics(
    scores_df: DataFrame, keys: Sequence[str], threshold: Threshold = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the exact `roc_auc` per key, plus the confusion counts and metrics at `threshold`.

    Ties count as half, and the AUC is null for a key with only one class. All metrics are computed
    in a single pass over the scores.
    """
    predicted = threshold.predict(col("probability"))
    counts_df = (
        _count_classes_by_score(scores_df, keys)
        .withColumn("flagged", predicted)
        .selectExpr(
            "*",
            TIED_WINS_EXPR,
            "positives * flagged AS tp",
            "negatives * flagged AS fp",
            "(positives + negatives) * probability AS mass",
        )
    )
    sum_cols = ("tp", "fp", "mass")
    partitioned_df = assign_range_partitions(counts_df, [*keys, "probability"])
    partials_df = _merge_partial_auc(
        partitioned_df, [*keys, RANGE_ID_COL], "probability", sum_cols
    )
    merged_df = _merge_partial_auc(
        partials_df, keys, RANGE_ID_COL, sum_cols
    ).selectExpr(
        "* EXCEPT (wins, mass)",
        "positives - tp AS fn",
        "negatives - fp AS tn",
        "mass / (positives + negatives) AS mean_probability",
        AUC_EXPR,
    )
    return merged_df.selectExpr("*", *METRIC_EXPRS)


def rank_by_auc(tiebreaker: Column | str, within: Sequence[str] = ()) -> Column:
    """Rank per-model summary rows from 1 by descending `roc_auc`, ordering near ties by `tiebreaker`."""
    auc_desc = F.round("roc_auc", TIE_DECIMALS).desc_nulls_last()
    return row_number().over(Window.partitionBy(*within).orderBy(auc_desc, tiebreaker))


def compute_approx_auc(
    scores_df: DataFrame, keys: Sequence[str], max_error: float = 0.001
) -> DataFrame:
    """Compute exact class counts and an AUC within `max_error` per key, without sorting the scores.

    Each class is approximated by evenly spaced quantiles from a mergeable sketch. With k quantiles
    of rank error e, each class's CDF is off by at most 1/2k + e, and the AUC by at most the sum of
    the two errors. The bound holds regardless of ties or clustering in the scores.
    """
    k = math.ceil(2 / max_error)
    quantile_levels = double_array_literal((i + 0.5) / k for i in range(k))
    sketches_df = scores_df.groupBy(*keys, "actual").agg(
        count("*").alias("n"),
        percentile_approx("probability", quantile_levels, 5 * k).alias("points"),
    )
    quantiles_df = sketches_df.select(
        *keys, "actual", "n", posexplode("points").alias("i", "probability")
    )
    exact_count_exprs = [
        "sum(IF(i = 0 AND actual = 1, n, 0)) AS all_positives",
        "sum(IF(i = 0 AND actual = 0, n, 0)) AS all_negatives",
    ]
    counts_df = _count_classes_by_score(
        quantiles_df, keys, exact_count_exprs
    ).selectExpr("*", TIED_WINS_EXPR)
    merged_df = _merge_partial_auc(
        counts_df, keys, "probability", ["all_positives", "all_negatives"]
    )
    return merged_df.selectExpr(
        *keys, "all_positives AS positives", "all_negatives AS negatives", AUC_EXPR
    )


def compute_curve_points(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute one point per key and distinct score, as input to the ROC and precision-recall curves.

    `point_no` starts at the highest `threshold`. `tp` and `fp` are the counts at that threshold.
    """
    counts_df = _count_classes_by_score(scores_df, keys).withColumn("points", lit(1))
    partitioned_df = checkpoint_to_shared_dir(
        assign_range_partitions(counts_df, [*keys, desc("probability")])
    )
    cumulative_df = add_cumulative_sums(
        partitioned_df, keys, [desc("probability")], [*CLASS_COUNT_COLS, "points"]
    )
    return cumulative_df.withColumnsRenamed(
        {
            "probability": "threshold",
            "points_so_far": "point_no",
            "positives_so_far": "tp",
            "negatives_so_far": "fp",
        }
    )


def compute_roc_points(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the full ROC curve, including the origin. A rate is null if its class is absent."""
    return _add_origin_point(points_df, keys).select(
        *keys,
        "point_no",
        "threshold",
        "tp",
        "fp",
        try_divide("fp", "negatives_total").alias("fpr"),
        try_divide("tp", "positives_total").alias("tpr"),
    )


def compute_precision_recall_points(
    points_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the full precision-recall curve. Point 0 is the endpoint, with precision 1 and recall 0."""
    is_endpoint = col("point_no") == 0
    tp = col("tp")
    return _add_origin_point(points_df, keys).select(
        *keys,
        "point_no",
        "threshold",
        when(is_endpoint, 1.0)
        .otherwise(try_divide(tp, tp + col("fp")))
        .alias("precision"),
        when(is_endpoint, 0.0)
        .otherwise(try_divide(tp, "positives_total"))
        .alias("recall"),
    )


def downsample_roc_points(
    points_df: DataFrame, keys: Sequence[str], resolution: int = 200
) -> DataFrame:
    """Downsample the ROC curve to at most 2 * `resolution` + 2 points.

    TPR + FPR increases from 0 to 2 and is split into buckets of width 1/`resolution`. The first
    point in each bucket is kept, so every dropped point is within 1/`resolution` of a kept one.
    The filter needs only each point's own counts.
    """

    def get_bucket(tp: Column, fp: Column) -> Column:
        rate_sum = try_divide(tp, "positives_total") + try_divide(fp, "negatives_total")
        return floor(resolution * rate_sum)

    tp, fp = col("tp"), col("fp")
    sampled_df = points_df.filter(
        get_bucket(tp, fp) > get_bucket(tp - col("positives"), fp - col("negatives"))
    )
    point_no = row_number().over(Window.partitionBy(*keys).orderBy("point_no"))
    return compute_roc_points(sampled_df.withColumn("point_no", point_no), keys).drop(
        "tp", "fp"
    )


def _count_classes_by_score(
    scores_df: DataFrame, keys: Sequence[str], extra_aggs: Sequence[str] = ()
) -> DataFrame:
    agg_exprs = (
        "count_if(actual = 1) AS positives",
        "count_if(actual = 0) AS negatives",
        *extra_aggs,
    )
    return scores_df.groupBy(*keys, "probability").agg(*map(expr, agg_exprs))


def _merge_partial_auc(
    partials_df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    extra_sum_cols: Sequence[str],
) -> DataFrame:
    """Merge partial aggregates whose scores ascend with `order_col`, counting concordant pairs.

    Each partial contributes its own `wins`, plus the pairs its positives form with the negatives
    of all lower-scoring partials.
    """
    window = cumulative_window(Window.partitionBy(*group_cols).orderBy(order_col))
    return (
        partials_df.withColumn("reached", F.sum("negatives").over(window))
        .groupBy(*group_cols)
        .agg(
            expr("sum(wins + double(positives) * (reached - negatives)) AS wins"),
            *(F.sum(name).alias(name) for name in (*CLASS_COUNT_COLS, *extra_sum_cols)),
        )
    )


def _add_origin_point(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepend point 0, which has no predicted positives, to each key's curve."""
    origin_values = {"point_no": 0, "threshold": None, "tp": 0, "fp": 0}
    point = struct(*origin_values)
    origin = struct(*(lit(value).alias(name) for name, value in origin_values.items()))
    point_array = when(col("point_no") == 1, array(origin, point)).otherwise(
        array(point)
    )
    return points_df.select(
        *keys, "positives_total", "negatives_total", inline(point_array)
    )
