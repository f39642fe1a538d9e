"""Prepare and split labelled rows for training."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nanvl, transform, when, year

from marketvane.columns import STUDY_DAY_KEYS, TARGET_COL
from marketvane.functions.features import (
    feature_array,
    get_feature_names,
    has_valid_label,
)
from marketvane.operators import splits
from marketvane.operators.scaling import (
    Moments,
    merge_moments,
    compute_moments_by_group,
)
from marketvane.runtime import checkpoint_to_shared_dir

HOLDOUT_PART = -1

# About 130 MB of feature arrays.
MAX_TASK_ROWS = 400_000


@dataclass(frozen=True, eq=False)
class Examples:
    """Labelled feature arrays, split into a few numbered parts such as folds and a holdout set.

    Attributes:
        rows: The row key, `target`, `part`, and `features` with null for missing values.
        names: The feature names, in array order.
        parts: The moments of each part. A model fits its preprocessing only on the moments of its
            training parts, which prevents leakage from other rows.
    """

    rows: DataFrame
    names: tuple[str, ...]
    parts: dict[int, Moments]

    @cached_property
    def moments(self) -> Moments:
        """The moments merged across all parts."""
        return merge_moments(self.parts.values(), self.names)

    @property
    def has_both_classes(self) -> bool:
        """Whether each class has at least one example."""
        return self.moments.smaller_class > 0

    @property
    def row_key(self) -> list[str]:
        """The columns that identify a row."""
        return [
            name
            for name in self.rows.columns
            if name not in (TARGET_COL, "part", "features")
        ]

    @cached_property
    def training(self) -> "Examples":
        """The training set: all parts except the holdout."""
        return self.without(HOLDOUT_PART)

    @cached_property
    def holdout(self) -> "Examples":
        """The holdout set, reserved for the final evaluation."""
        return self.only([HOLDOUT_PART])

    def only(self, parts: Iterable[int]) -> "Examples":
        """Return the examples in the given parts."""
        selected_parts = {
            part: self.parts[part] for part in parts if part in self.parts
        }
        return Examples(
            self.rows.filter(col("part").isin(*selected_parts)),
            self.names,
            selected_parts,
        )

    def without(self, part: int) -> "Examples":
        """Return the examples in all parts except `part`."""
        return self.only(other for other in self.parts if other != part)

    def tasks(self, min_task_rows: int, max_task_rows: int | None = None) -> int:
        """Return the number of tasks to use for a pass over the examples.

        Each task adds overhead to every pass, so small inputs are split no finer than `min_task_rows`.
        Memory-intensive callers can set `max_task_rows`, which adds whole waves of tasks.
        """
        num_rows = self.moments.rows
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            min(num_cores, num_rows // min_task_rows), 1 + num_rows // MAX_TASK_ROWS
        )
        if max_task_rows and num_rows > num_tasks * max_task_rows:
            return num_cores * math.ceil(num_rows / (num_cores * max_task_rows))
        return num_tasks

    def laid_out(
        self, min_task_rows: int, max_task_rows: int | None = None
    ) -> "Examples":
        """Repartition and sort by row key, giving balanced partitions independent of the input layout."""
        num_partitions = self.tasks(min_task_rows, max_task_rows)
        partitioned_df = self.rows.repartition(
            num_partitions, *self.row_key
        ).sortWithinPartitions(*self.row_key)
        return Examples(
            checkpoint_to_shared_dir(partitioned_df), self.names, self.parts
        )


def prepare_examples(
    labelled_df: DataFrame,
    part: Column,
    row_key: Sequence[str] = STUDY_DAY_KEYS,
    feature_names: Sequence[str] | None = None,
) -> Examples:
    """Build examples from labelled rows, checkpointing them because training reads them many times."""
    feature_names = feature_names or get_feature_names(labelled_df)
    features = transform(feature_array(feature_names), lambda x: nanvl(x, lit(None)))
    columns = (*row_key, TARGET_COL, part.alias("part"), features.alias("features"))
    examples_df = checkpoint_to_shared_dir(labelled_df.select(*columns))
    moments = compute_moments_by_group(
        examples_df, col("part"), col("features"), feature_names
    )
    return Examples(examples_df, tuple(feature_names), moments)


def prepare_all_labelled(
    df: DataFrame, row_key: Sequence[str] = STUDY_DAY_KEYS
) -> Examples:
    """Build examples from all labelled rows, with no holdout set."""
    return prepare_examples(df.filter(has_valid_label()), lit(0), row_key)


def split_by_period(
    df: DataFrame,
    periods: splits.SplitPeriods = splits.SplitPeriods(),
    row_key: Sequence[str] = STUDY_DAY_KEYS,
) -> Examples:
    """Split the complete labelled rows by date, using the test period as the holdout set."""
    usable_df = splits.filter_usable_rows(splits.split_by_date(df, periods))
    return prepare_examples(
        usable_df, when(splits.is_training(), 0).otherwise(HOLDOUT_PART), row_key
    )


def split_stratified_folds(
    df: DataFrame,
    folds: int = splits.NUM_FOLDS,
    row_key: Sequence[str] = STUDY_DAY_KEYS,
) -> Examples:
    """Split all labelled rows into stratified folds and a stratified holdout set."""
    split_df = splits.split_stratified(df, row_key, folds=folds)
    return prepare_examples(split_df, coalesce("fold", lit(HOLDOUT_PART)), row_key)


def split_name() -> Column:
    """Return a `split` column that is "test" for the holdout `part` and "train" otherwise."""
    return when(col("part") == HOLDOUT_PART, "test").otherwise("train").alias("split")


def split_by_outcome_year(
    df: DataFrame, periods: splits.SplitPeriods = splits.SplitPeriods()
) -> Examples:
    """Split the usable rows of both periods by the year in which their label became known."""
    outcome_year = coalesce(year(splits.outcome_date()), lit(HOLDOUT_PART))
    split_df = splits.split_by_date(df, periods).withColumn("known_in", outcome_year)
    return prepare_examples(splits.filter_usable_rows(split_df), col("known_in"))
