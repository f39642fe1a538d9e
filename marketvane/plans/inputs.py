"""Shared readers that load and prepare the input tables for jobs."""

from pyspark.sql import Column, DataFrame, SparkSession

from marketvane.columns import FORECAST_HORIZON, STUDY_KEYS, STUDY_DAY_KEYS, TARGET_COL
from marketvane.operators import alignment, evaluation, readings, scenarios, splits
from marketvane.operators.relational import without_copies
from marketvane.sources.built_tables import BuiltTable, find_built_table
from marketvane.sources.tables import has_table, read_table


def read_daily_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quote feed records that have a valid date."""
    return readings.parse_quote_lines(read_table(spark, data_dir, "daily_quotes"))


def read_monthly_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the macro feed records that have a valid date."""
    return readings.parse_release_lines(read_table(spark, data_dir, "monthly_releases"))


def read_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the quote and macro feed records that have a valid date."""
    return alignment.union_feeds(
        read_daily_lines(spark, data_dir), read_monthly_lines(spark, data_dir)
    )


def read_daily_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest value per market, daily series and date."""
    return readings.get_latest_readings(read_daily_lines(spark, data_dir))


def read_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `feature_history` as stored, falling back to the table a build wrote to `data_dir`.

    Each market or folder in a built table is treated as one study.
    """
    if built_table := _find_fallback_table(spark, data_dir):
        return built_table.rows.withColumnRenamed(built_table.key, *STUDY_KEYS)
    return read_table(spark, data_dir, "feature_history")


def read_history(spark: SparkSession, data_dir: str, *extra_cols: Column) -> DataFrame:
    """Read the feature history, deduplicated by study and date, with any `extra_cols` appended."""
    history_df = read_raw_history(spark, data_dir).select("*", *extra_cols)
    return (
        history_df
        if _find_fallback_table(spark, data_dir)
        else without_copies(history_df, STUDY_DAY_KEYS)
    )


def read_training_history(
    spark: SparkSession, data_dir: str, *extra_cols: Column
) -> DataFrame:
    """Read the feature history for training, excluding a built table's unresolved labels."""
    if built_table := _find_fallback_table(spark, data_dir):
        return (
            built_table.settled()
            .withColumnRenamed(built_table.key, *STUDY_KEYS)
            .select("*", *extra_cols)
        )
    return read_history(spark, data_dir, *extra_cols)


def read_history_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training history with a `usable` flag instead of features, to avoid shuffling them."""
    is_usable = splits.is_usable(read_raw_history(spark, data_dir)).alias("usable")
    return read_training_history(spark, data_dir, is_usable).select(
        *STUDY_DAY_KEYS, TARGET_COL, "usable"
    )


def horizon(spark: SparkSession, data_dir: str) -> int:
    """Return the forecast horizon of the feature history's labels, in rows."""
    return (
        built_table.horizon
        if (built_table := _find_fallback_table(spark, data_dir))
        else FORECAST_HORIZON
    )


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct logged scores that have a valid outcome and probability."""
    return evaluation.get_valid_scores(read_table(spark, data_dir, "score_log"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated scoring requests with their parsed levels and validation status."""
    requests_df = read_table(spark, data_dir, "predict_requests")
    return scenarios.check_requests(requests_df.dropDuplicates(["request_id"]))


def _find_fallback_table(spark: SparkSession, data_dir: str) -> BuiltTable | None:
    return (
        None
        if has_table(spark, data_dir, "feature_history")
        else find_built_table(spark, data_dir)
    )
