"""Jobs that align series to each market's trading calendar.

A *trading day* is a date on which gold, stocks and silver all have a reading, even a null one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketvane.columns import (
    DAILY_SERIES,
    DATE_COL,
    MACRO_COLUMNS,
    MARKET_KEYS,
    MONTHLY_SERIES,
    OPTIONAL_SERIES,
)
from marketvane.operators import alignment
from marketvane.operators.feature_table import daily_panel
from marketvane.plans import inputs


def align_core_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's trading calendar with the unfilled gold, stock and silver prices."""
    return alignment.build_core_panel(inputs.read_daily_lines(spark, data_dir))


def align_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all eight daily series to the study period's trading days, as in the feature table.

    Optional series are matched on trading days only. Their missing values are forward-filled and
    then backfilled, including from dates outside the period.
    """
    return daily_panel(
        alignment.pivot_series_by_date(
            inputs.read_daily_lines(spark, data_dir), DAILY_SERIES
        )
    )


def align_daily_panel_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all eight daily series to trading days with a backward as-of join.

    Weekend readings carry forward. Each series is null until its first value. No date range
    filter is applied.
    """
    return alignment.join_series(
        inputs.read_daily_lines(spark, data_dir), OPTIONAL_SERIES, "asof"
    )


def align_monthly_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the macro series to trading days on the exact date, as the feature table does.

    A month that starts on a non-trading day is dropped, and the previous month is forward-filled.
    """
    panel_df = alignment.join_series(
        inputs.read_all_lines(spark, data_dir), MONTHLY_SERIES, "exact"
    )
    return panel_df.select(*MARKET_KEYS, DATE_COL, *MACRO_COLUMNS)


def align_monthly_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join the macro series to trading days by observation date, so no month is dropped.

    Uses the final revision of each value and ignores publication lag.
    """
    panel_df = alignment.join_series(
        inputs.read_all_lines(spark, data_dir), MONTHLY_SERIES, "asof"
    )
    return panel_df.select(*MARKET_KEYS, DATE_COL, *MACRO_COLUMNS)


def align_monthly_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join point-in-time macro values to trading days, to avoid look-ahead bias in backtests.

    Each value or revision takes effect on the day it was received. Unparseable records are ignored.
    """
    releases_df = inputs.read_monthly_lines(spark, data_dir)
    calendar_df = align_core_series(spark, data_dir)
    return alignment.join_point_in_time(calendar_df, releases_df, MONTHLY_SERIES)


def lost_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per series that an exact-date join to the trading calendar drops.

    Non-null readings are classified as `matched` on a trading day, `outside` the calendar's date
    range, or otherwise `lost`.
    """
    daily_df = inputs.read_daily_lines(spark, data_dir).withColumn("feed", lit("daily"))
    monthly_df = inputs.read_monthly_lines(spark, data_dir).withColumn(
        "feed", lit("monthly")
    )
    calendar_df = alignment.build_core_panel(daily_df)
    return alignment.count_lost_observations(
        daily_df.union(monthly_df), calendar_df, ["feed", "series"]
    )
