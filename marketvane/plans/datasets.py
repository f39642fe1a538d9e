"""Jobs that prepare training and test sets from the saved feature tables, pooling all studies.

Input rows are deduplicated. A row is *labelled* if its target is 0 or 1, and *complete* if all its
features are finite. The default training period is 2006 to 2016 and the test period 2017 to 2020.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from marketvane.columns import FORECAST_HORIZON, SEED, STUDY_DAY_KEYS, TARGET_COL
from marketvane.functions.features import (
    get_feature_names,
    has_valid_label,
    missing_count,
)
from marketvane.operators import scaling, splits
from marketvane.operators.splits import SplitPeriods
from marketvane.plans import inputs
from marketvane.runtime import checkpoint_to_shared_dir, run_concurrently
from marketvane.sources.model_store import load_feature_names
from marketvane.sources.output import JobOutput


def time_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: SplitPeriods = SplitPeriods(),
) -> DataFrame:
    """Split complete labelled rows by date for out-of-time testing.

    Writes the `sets` table with all features, partitioned into train and test, and `report.json`
    with the number of unusable rows dropped from each set.
    """
    output = JobOutput(spark, output_dir)
    split_df = splits.split_by_date(
        inputs.read_training_history(spark, data_dir), periods
    )
    sets_df, split_counts = run_concurrently(
        spark,
        lambda: output.table(
            "sets", splits.filter_usable_rows(split_df), partition_by=["split"]
        ),
        lambda: splits.count_split_rows(
            inputs.read_history_days(spark, data_dir), periods
        ),
    )
    output.report("report", split_counts)
    return sets_df.select(*STUDY_DAY_KEYS, "split", TARGET_COL)


def purged_time_split(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: SplitPeriods = SplitPeriods(),
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Split by date with a purge gap, so that test data does not leak into training labels.

    Each study's last `horizon` training rows are marked `purged`. Incomplete rows are kept, with
    `usable` set to false.
    """
    split_df = splits.split_with_purge(
        inputs.read_history_days(spark, data_dir), periods, horizon=horizon
    )
    return split_df.select(*STUDY_DAY_KEYS, "split", "usable")


def stratified_split(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random 80/20 split of the labelled rows, exact within each class."""
    split_df = splits.split_stratified(
        inputs.read_training_history(spark, data_dir), seed=seed
    )
    return split_df.select(*STUDY_DAY_KEYS, TARGET_COL, "split")


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = splits.NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign the training rows of `stratified_split` to evenly sized, stratified folds.

    Held-out rows have a null fold.
    """
    split_df = splits.split_stratified(
        inputs.read_training_history(spark, data_dir), folds=folds, seed=seed
    )
    return split_df.select(*STUDY_DAY_KEYS, TARGET_COL, "fold")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble complete labelled rows into unscaled arrays in the deployed model's feature order."""
    feature_vector = array(*load_feature_names(spark, data_dir)).alias("features")
    usable_df = splits.filter_usable_rows(inputs.read_training_history(spark, data_dir))
    return usable_df.select(*STUDY_DAY_KEYS, feature_vector, TARGET_COL)


def standard_scale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: SplitPeriods = SplitPeriods(),
) -> DataFrame:
    """Convert the complete rows of both periods to z-scores, fitting on the training set only.

    Saves each feature's mean and population standard deviation to `scaling.json` for later scoring.
    """
    usable_df = splits.filter_usable_rows(inputs.read_training_history(spark, data_dir))
    split_df = checkpoint_to_shared_dir(splits.split_by_date(usable_df, periods))
    moments = scaling.compute_table_moments(
        split_df.filter(splits.is_training()), get_feature_names(split_df)
    )
    scaler = moments.scaling()
    scaler_params = zip(scaler.names, scaler.center.tolist(), scaler.spread.tolist())
    JobOutput(spark, output_dir).report(
        "scaling",
        {
            name: {"mean": mean, "deviation": stddev}
            for name, mean, stddev in scaler_params
        },
    )
    scaled_df = scaling.standardize(split_df, scaler).select(
        *_get_split_columns(split_df)
    )
    return scaled_df if moments.rows else scaled_df.filter(lit(False))


def mean_impute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    periods: SplitPeriods = SplitPeriods(),
) -> DataFrame:
    """Impute training means into the labelled rows of both periods, so that no row is dropped.

    `n_missing` counts the features that were missing in each row. Saves the means to `means.json`.
    """
    num_missing = missing_count(
        get_feature_names(inputs.read_raw_history(spark, data_dir))
    )
    history_df = inputs.read_training_history(
        spark, data_dir, num_missing.alias("n_missing")
    )
    split_df = checkpoint_to_shared_dir(
        splits.split_by_date(history_df, periods).filter(has_valid_label())
    )
    moments = scaling.compute_table_moments(
        split_df.filter(splits.is_training()), get_feature_names(split_df)
    )
    JobOutput(spark, output_dir).report("means", scaling.get_feature_means(moments))
    return scaling.impute(
        split_df.select(*_get_split_columns(split_df), "n_missing"), moments
    )


def class_weights(
    spark: SparkSession, data_dir: str, *, periods: SplitPeriods = SplitPeriods()
) -> DataFrame:
    """Compute two sample weights for the complete training rows, both offsetting class imbalance."""
    split_df = splits.split_by_date(inputs.read_history_days(spark, data_dir), periods)
    train_df = split_df.filter(splits.is_training() & col("usable")).select(
        *STUDY_DAY_KEYS, TARGET_COL
    )
    return splits.add_class_weights(checkpoint_to_shared_dir(train_df))


def _get_split_columns(split_df: DataFrame) -> tuple[str, ...]:
    return (*STUDY_DAY_KEYS, "split", *get_feature_names(split_df), TARGET_COL)
