"""Date-based and random train/test splits of a feature table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lead,
    lit,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from marketvane.columns import (
    DATE_COL,
    FORECAST_HORIZON,
    SEED,
    STUDY_KEYS,
    STUDY_DAY_KEYS,
    TARGET_COL,
    TEST_START_DATE,
    TEST_END_DATE,
    TRAIN_START_DATE,
)
from marketvane.functions.features import (
    get_feature_names,
    is_complete,
    has_valid_label,
)
from marketvane.functions.series import date_ordered_window
from marketvane.operators.ordering import RANGE_ID_COL, add_cumulative_sums
from marketvane.runtime import get_shuffle_partitions

TRAIN_PERCENT = 80
NUM_FOLDS = 10


@dataclass(frozen=True)
class SplitPeriods:
    """The training period [`train_from`, `test_from`) and test period [`test_from`, `test_until`)."""

    train_from: date = TRAIN_START_DATE
    test_from: date = TEST_START_DATE
    test_until: date = TEST_END_DATE

    @property
    def test_years(self) -> range:
        """The calendar years that overlap the test period."""
        return range(
            self.test_from.year, (self.test_until - timedelta(days=1)).year + 1
        )


def is_usable(df: DataFrame) -> Column:
    """Return whether a feature table row has a valid label and no missing features."""
    return has_valid_label() & is_complete(get_feature_names(df))


def filter_usable_rows(df: DataFrame) -> DataFrame:
    """Filter a feature table to rows with a valid label and no missing features."""
    return df.filter(is_usable(df))


def is_training() -> Column:
    """Return whether a row's `split` column assigns it to the training set."""
    return col("split") == "train"


def split_by_date(df: DataFrame, periods: SplitPeriods = SplitPeriods()) -> DataFrame:
    """Filter to the training and test periods and record each row's period in `split`."""
    row_date = col(DATE_COL)
    in_range_df = df.filter(
        (row_date >= periods.train_from) & (row_date < periods.test_until)
    )
    return in_range_df.withColumn(
        "split", when(row_date < periods.test_from, "train").otherwise("test")
    )


def count_split_rows(
    days_df: DataFrame, periods: SplitPeriods = SplitPeriods()
) -> dict[str, dict[str, int]]:
    """Count the total, removed (not `usable`) and kept rows for `train` and `test`."""
    split_counts = {
        split: {"rows": 0, "removed": 0, "kept": 0} for split in ("train", "test")
    }
    counts_df = (
        split_by_date(days_df, periods)
        .groupBy("split")
        .agg(count("*"), count_if("usable"))
    )
    for split, num_rows, num_usable in counts_df.collect():
        split_counts[split] = {
            "rows": num_rows,
            "removed": num_rows - num_usable,
            "kept": num_usable,
        }
    return split_counts


def outcome_date(
    keys: Sequence[str] = STUDY_KEYS, horizon: int = FORECAST_HORIZON
) -> Column:
    """Return the date on which a row's label becomes known, or null if the history ends first."""
    return lead(DATE_COL, horizon).over(date_ordered_window(keys))


def split_with_purge(
    df: DataFrame,
    periods: SplitPeriods = SplitPeriods(),
    keys: Sequence[str] = STUDY_KEYS,
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Split by date, marking training rows `purged` unless their label is known before testing."""
    is_label_known = outcome_date(keys, horizon) < periods.test_from
    split_col = when(~is_training() | is_label_known, col("split")).otherwise("purged")
    return split_by_date(df, periods).withColumn("split", split_col)


def split_stratified(
    df: DataFrame,
    row_key: Sequence[str] = STUDY_DAY_KEYS,
    train_percent: int = TRAIN_PERCENT,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Assign labelled rows a `split` and training rows a `fold`, with exact per-class proportions.

    Rows are ordered by a hash of their key, so the result does not depend on input order,
    partitioning or task retries. The hash's leading bits divide each class into range buckets,
    because a whole class would not fit in a single task.
    """
    bucket_bits = (8 * get_shuffle_partitions(df.sparkSession)).bit_length()
    row_hash = xxhash64(lit(seed), *row_key)
    bucketed_df = df.filter(has_valid_label()).withColumns(
        {
            "_draw": row_hash,
            RANGE_ID_COL: shiftright(row_hash, 64 - bucket_bits),
            "_rows": lit(1),
        }
    )
    ranked_df = add_cumulative_sums(
        bucketed_df, [TARGET_COL], ["_draw", *row_key], ["_rows"]
    )
    rank = col("_rows_so_far")
    is_train_row = 100 * rank <= train_percent * col("_rows_total")
    return ranked_df.select(
        *df.columns,
        when(is_train_row, "train").otherwise("test").alias("split"),
        when(is_train_row, (rank - 1) % folds).cast("int").alias("fold"),
    )


def balanced_weight(num_negatives: int, num_positives: int) -> Column:
    """Return a sample weight such that each class's weights sum to half the row count."""
    class_count = when(col(TARGET_COL) == 1, num_positives).otherwise(num_negatives)
    return try_divide(lit((num_negatives + num_positives) / 2), class_count)


def boosting_weight(num_negatives: int, num_positives: int) -> Column:
    """Return a sample weight that scales the positives to the total weight of the negatives."""
    positive_weight = try_divide(lit(num_negatives), lit(num_positives))
    return when(col(TARGET_COL) == 1, positive_weight).otherwise(1.0)


def add_class_weights(labelled_df: DataFrame) -> DataFrame:
    """Add `balanced_weight` and `boosting_weight`, computed from the input's class counts."""
    class_counts = labelled_df.agg(
        *(count_if(col(TARGET_COL) == label) for label in (0, 1))
    ).first()
    return labelled_df.withColumns(
        {
            "balanced_weight": balanced_weight(*class_counts),
            "boosting_weight": boosting_weight(*class_counts),
        }
    )
