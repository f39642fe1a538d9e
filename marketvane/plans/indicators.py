"""Jobs that derive indicators and labels from individual time series.

They operate on *readings*: the latest record per market, series and valid date, with a null value
if its text cannot be parsed. Periods are measured in rows of a series, not calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from marketvane.columns import (
    DATE_COL,
    FORECAST_HORIZON,
    MARKET_KEYS,
    RETURN_PERIODS,
    SERIES_KEYS,
    TARGET_COL,
    VOLATILITY_WINDOWS,
)
from marketvane.functions.series import (
    date_ordered_window,
    carried,
    forward_fill_then_backfill,
    yoy_change,
)
from marketvane.operators import alignment, labels, rolling
from marketvane.plans import inputs

HORIZONS = (30, 90, 180, 365)


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null values in the daily readings and record the source date of each filled value.

    `forward_filled` uses only past values; `filled` also backfills leading nulls from the first
    non-null value. No rows are added for missing dates.
    """
    window = date_ordered_window(SERIES_KEYS)
    observed_date = when(isnotnull("value"), col(DATE_COL))
    return inputs.read_daily_readings(spark, data_dir).select(
        *SERIES_KEYS,
        DATE_COL,
        "value",
        carried("value", window).alias("forward_filled"),
        forward_fill_then_backfill("value", window).alias("filled"),
        forward_fill_then_backfill(observed_date, window).alias("source_date"),
    )


def period_returns(
    spark: SparkSession, data_dir: str, *, periods: Sequence[int] = RETURN_PERIODS
) -> DataFrame:
    """Compute each daily series' percentage change (momentum) over each of `periods`, in rows.

    Null values are forward-filled. A return is null if the lagged value is missing or zero.
    """
    features_df = rolling.series_features(
        inputs.read_daily_readings(spark, data_dir), returns=periods
    )
    return features_df.select(
        *SERIES_KEYS, DATE_COL, *(f"return_{period}d" for period in periods)
    )


def moving_average(
    spark: SparkSession, data_dir: str, *, window: int = 20
) -> DataFrame:
    """Compute each daily series' moving average over `window` rows and the value-to-average ratio.

    Null values are not filled, so a single null makes the average null for `window` rows.
    """
    moving_avg_df = rolling.with_average_ratio(
        inputs.read_daily_readings(spark, data_dir), size=window
    )
    return moving_avg_df.select(
        *SERIES_KEYS, DATE_COL, "value", f"ma_{window}", "price_to_ma"
    )


def rolling_volatility(
    spark: SparkSession, data_dir: str, *, windows: Sequence[int] = VOLATILITY_WINDOWS
) -> DataFrame:
    """Compute the annualized standard deviation of daily returns over `windows`, in percent.

    A null value counts as a return of 0. The result is null if the window is missing any return.
    """
    features_df = rolling.series_features(
        inputs.read_daily_readings(spark, data_dir), volatilities=windows
    )
    return features_df.select(
        *SERIES_KEYS, DATE_COL, *(f"vol_{size}d" for size in windows)
    )


def intraday_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, moving average, volatility and forward return per quote update.

    Uses every distinct record with a price, ordered by date and arrival time. Windows span day
    boundaries. Volatility is per update, not annualized.
    """
    features_df = rolling.update_features(inputs.read_daily_lines(spark, data_dir))
    return_cols = ("return_5", "return_20", "return_60")
    volatility_cols = ("vol_20", "vol_60")
    return features_df.select(
        "line_id",
        *SERIES_KEYS,
        "row_no",
        "price",
        *return_cols,
        "ma_20",
        *volatility_cols,
        "forward_return",
    )


def yearly_inflation_real_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year inflation and money supply growth, and the real policy rate.

    Missing values are not filled: the result is null if the same date a year earlier has no value.
    """
    series_columns = {name: name for name in ("cpi", "fedfunds", "m2")}
    monthly_df = alignment.pivot_series_by_date(
        inputs.read_monthly_lines(spark, data_dir), series_columns
    )
    inflation = 100 * yoy_change("cpi", MARKET_KEYS)
    return monthly_df.select(
        *MARKET_KEYS,
        col(DATE_COL).alias("observation_date"),
        inflation.alias("cpi_yoy_change"),
        (col("fedfunds") - inflation).alias("real_interest_rate"),
        (100 * yoy_change("m2", MARKET_KEYS)).alias("m2_yoy_change"),
    )


def yield_curve_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-year minus 2-year yield spread, which is negative when the curve is inverted.

    Returns one row per day on which either yield is quoted, with the other forward-filled.
    """
    yield_columns = {"treasury": "long_yield", "treasury_2y": "short_yield"}
    yields_df = alignment.pivot_series_by_date(
        inputs.read_daily_lines(spark, data_dir), yield_columns
    ).drop("has")
    filled_df = alignment.forward_fill(yields_df, yield_columns.values(), MARKET_KEYS)
    return filled_df.withColumn(
        "yield_curve_slope", col("long_yield") - col("short_yield")
    )


def label_outperform(
    spark: SparkSession, data_dir: str, *, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Build the training label: whether gold outperforms stocks over the next `horizon` rows.

    Ties are labelled 0. Days with an unknown outcome are dropped rather than imputed.
    """
    window = date_ordered_window(MARKET_KEYS)
    returns_df = alignment.build_core_panel(
        inputs.read_daily_lines(spark, data_dir)
    ).select(
        *MARKET_KEYS,
        DATE_COL,
        labels.forward_return("gold_price", window, horizon).alias("gold_forward"),
        labels.forward_return("sp500_price", window, horizon).alias("sp500_forward"),
    )
    label = labels.beats(col("gold_forward"), col("sp500_forward"))
    return returns_df.withColumn(TARGET_COL, label).dropna(subset=[TARGET_COL])


def label_price_increase(
    spark: SparkSession, data_dir: str, *, horizon: int = FORECAST_HORIZON
) -> DataFrame:
    """Label each daily reading by whether its forward return over `horizon` rows is positive.

    All rows are retained, and unknown outcomes are labelled 0.
    """
    forward_return = labels.forward_return(
        "value", date_ordered_window(SERIES_KEYS), horizon
    ).alias("forward_return")
    returns_df = inputs.read_daily_readings(spark, data_dir).select(
        *SERIES_KEYS, DATE_COL, forward_return
    )
    return returns_df.withColumn(
        TARGET_COL, labels.beats(col("forward_return"), lit(0.0), "zero")
    )


def multi_horizon_labels(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Build one gold outperformance label column per horizon, for comparing holding periods.

    All trading days are retained, and unknown outcomes are null.
    """
    window = date_ordered_window(MARKET_KEYS)
    target_cols = (
        labels.gold_label(window, horizon).alias(f"{TARGET_COL}_{horizon}")
        for horizon in horizons
    )
    return alignment.build_core_panel(inputs.read_daily_lines(spark, data_dir)).select(
        *MARKET_KEYS, DATE_COL, *target_cols
    )
