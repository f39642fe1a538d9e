"""Exploratory analysis of the assets and the label in a feature table, as chart-ready DataFrames.

Unless noted, the input has one row per key and date, so the calendar bounds every window partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    explode,
    first,
    get,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    nanvl,
    row_number,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from marketvane.columns import DATE_COL, STUDY_KEYS, TARGET_COL
from marketvane.functions.decisions import vix_regime
from marketvane.functions.features import (
    feature_array,
    get_feature_names,
    has_valid_label,
    feature_or_default,
    string_array_literal,
)
from marketvane.functions.series import date_ordered_window, carried, cumulative_window
from marketvane.operators.relational import (
    broadcast_if_small,
    explode_features,
    without_copies,
)

INDEXES = {
    "gold_index": "gold_price",
    "sp500_index": "sp500_price",
    "usd_index": "usd_index_value",
}
INDICATORS = {
    "fedfunds": "fedfunds_fedfunds",
    "unemployment": "unemployment_unrate",
    "vix": "vix_value",
    "cpi": "cpi_cpiaucsl",
}
MIN_PAIRS_EXCLUSIVE = 100
TIE_DECIMALS = 9


def get_earliest_rows(
    features_df: DataFrame, keys: Sequence[str] = STUDY_KEYS, limit: int = 5
) -> DataFrame:
    """Return the earliest `limit` rows per key, numbered from 1. The input may contain duplicates.

    Dates are ranked using only the key and date columns, so only the selected rows are shuffled in full.
    """
    row_no = row_number().over(date_ordered_window(keys))
    ranked_dates_df = (
        features_df.select(*keys, DATE_COL).distinct().withColumn("row_no", row_no)
    )
    earliest_df = features_df.join(
        broadcast_if_small(ranked_dates_df.filter(col("row_no") <= limit)),
        [*keys, DATE_COL],
    )
    return without_copies(earliest_df, [*keys, "row_no", DATE_COL])


def rebase_prices(
    features_df: DataFrame,
    keys: Sequence[str] = STUDY_KEYS,
    indexes: Mapping[str, str] = INDEXES,
) -> DataFrame:
    """Rebase prices to 100 at each key's first row, even if that row's price is null."""
    window = cumulative_window(date_ordered_window(keys))
    rebased_cols = (
        (
            100
            * try_divide(
                feature_or_default(price), first(feature_or_default(price)).over(window)
            )
        ).alias(name)
        for name, price in indexes.items()
    )
    return features_df.select(*keys, DATE_COL, *rebased_cols)


def summarize_performance(
    features_df: DataFrame,
    keys: Sequence[str] = STUDY_KEYS,
    indexes: Mapping[str, str] = INDEXES,
) -> DataFrame:
    """Return the gold and stock win counts and the final value of each `rebase_prices` index per key."""
    prices = {name: feature_or_default(price) for name, price in indexes.items()}
    return features_df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        count_if(col(TARGET_COL) == 1).alias("gold_wins"),
        count_if(col(TARGET_COL) == 0).alias("stock_wins"),
        *(
            (100 * try_divide(max_by(price, DATE_COL), min_by(price, DATE_COL))).alias(
                name
            )
            for name, price in prices.items()
        ),
    )


def compute_signal_runs(
    features_df: DataFrame, keys: Sequence[str] = STUDY_KEYS
) -> DataFrame:
    """Mark each labelled day bullish or bearish and add the start and length of its consecutive run."""
    window = date_ordered_window(keys)
    is_run_start = ~col(TARGET_COL).eqNullSafe(lag(TARGET_COL).over(window))
    return (
        features_df.filter(has_valid_label())
        .withColumn("turn_date", when(is_run_start, col(DATE_COL)))
        .withColumn("run_start", carried("turn_date", window))
        .select(
            *keys,
            DATE_COL,
            feature_or_default("gold_price").alias("gold_price"),
            when(col(TARGET_COL) == 1, "bullish").otherwise("bearish").alias("signal"),
            "run_start",
            count("*").over(Window.partitionBy(*keys, "run_start")).alias("run_rows"),
        )
    )


def unpivot_indicators(
    features_df: DataFrame,
    keys: Sequence[str] = STUDY_KEYS,
    indicators: Mapping[str, str] = INDICATORS,
) -> DataFrame:
    """Unpivot the indicators to long format, with one row per key, date and indicator."""
    value_cols = [
        feature_or_default(column).alias(name) for name, column in indicators.items()
    ]
    return features_df.unpivot([*keys, DATE_COL], value_cols, "indicator", "value")


def count_outcomes_by_regime(
    features_df: DataFrame, keys: Sequence[str] = STUDY_KEYS
) -> DataFrame:
    """Count the labelled days and gold wins in each market regime."""
    day_count = col("days")
    return (
        features_df.filter(has_valid_label())
        .groupBy(*keys, vix_regime(feature_or_default("vix_value")).alias("regime"))
        .agg(count("*").alias("days"), F.sum(TARGET_COL).alias("gold_wins"))
        .withColumns(
            {
                "win_pct": 100 * col("gold_wins") / day_count,
                "share_pct": 100
                * day_count
                / F.sum(day_count).over(Window.partitionBy(*keys)),
            }
        )
    )


def compute_label_correlations(
    features_df: DataFrame,
    keys: Sequence[str] = STUDY_KEYS,
    feature_cols: Sequence[str] | None = None,
    rel_tolerance: float = 0.0,
) -> DataFrame:
    """Compute each feature's Pearson correlation with the label, over rows where both are present.

    Features with too few such rows are dropped. The correlation is null if the feature or label is
    constant. A feature is constant if its range is at most `rel_tolerance * max(magnitude, 1)`.
    """
    feature_cols = feature_cols or get_feature_names(features_df)
    abs_tolerance = rel_tolerance * greatest(F.max("value"), -F.min("value"), lit(1.0))
    # Merging partial standard deviations adds floating-point error, so detect constants by min and max.
    both_vary = (F.min("value") + abs_tolerance < F.max("value")) & (
        F.min(TARGET_COL) < F.max(TARGET_COL)
    )
    stddev_product = when(both_vary, stddev_pop("value") * stddev_pop(TARGET_COL))
    pearson = nanvl(
        try_divide(covar_pop("value", TARGET_COL), stddev_product), lit(None)
    )
    return (
        explode_features(
            features_df.filter(has_valid_label()),
            [*keys, TARGET_COL],
            feature_array(feature_cols),
        )
        .filter(col("value").isNotNull())
        .groupBy(*keys, "place")
        .agg(
            get(string_array_literal(feature_cols), "place").alias("feature"),
            count("*").alias("pairs"),
            when(F.abs(pearson) > 1, signum(pearson))
            .otherwise(pearson)
            .alias("correlation"),
        )
        .filter(col("pairs") > MIN_PAIRS_EXCLUSIVE)
        .drop("place")
    )


def select_extreme_correlations(
    correlations_df: DataFrame, keys: Sequence[str] = STUDY_KEYS, limit: int = 10
) -> DataFrame:
    """Return the `limit` highest and `limit` lowest correlations per key, breaking ties by feature name."""
    correlation = col("correlation")
    sort_direction = when(col("side") == "highest", -1).otherwise(1)
    window = Window.partitionBy(*keys, "side").orderBy(
        sort_direction * F.round(correlation, TIE_DECIMALS), "feature"
    )
    return (
        correlations_df.filter(correlation.isNotNull())
        .withColumn("side", explode(lit(["highest", "lowest"])))
        .select(
            *keys,
            "side",
            row_number().over(window).alias("rank"),
            "feature",
            "correlation",
            when(correlation > 0, "Gold").otherwise("Stocks").alias("favours"),
        )
        .filter(col("rank") <= limit)
    )


def summarize_strongest_correlations(
    extremes_df: DataFrame, keys: Sequence[str] = STUDY_KEYS
) -> DataFrame:
    """Reduce the output of `select_extreme_correlations` to each key's top and bottom feature."""
    agg_exprs = (
        F.max(when(col("side") == side, col(name))).alias(f"{prefix}_{name}")
        for prefix, side in (("top", "highest"), ("bottom", "lowest"))
        for name in ("feature", "correlation")
    )
    return extremes_df.filter(col("rank") == 1).groupBy(*keys).agg(*agg_exprs)
