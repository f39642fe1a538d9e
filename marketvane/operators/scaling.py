"""Mean imputation and standard scaling, fitted on training rows only.

MLlib's scaler uses the sample standard deviation and needs one pass per training set. Here a single
pass computes the moments of every group in a table, and any union of groups is derived by merging.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from marketvane.columns import FEATURE_COLUMNS, TARGET_COL
from marketvane.functions.features import feature_array, feature_or_default
from marketvane.operators.relational import explode_features

# Aggregate expressions for the per-feature fields of `Moments`, in field order.
MOMENT_AGG_EXPRS = (
    "double(count(value))",
    "coalesce(avg(value), 0)",
    "coalesce(var_pop(value) * count(value), 0)",
    "coalesce(min(value), double('inf'))",
    "coalesce(max(value), double('-inf'))",
)


@dataclass(frozen=True, eq=False)
class FeatureScaler:
    """Standardizes each feature as (value - center) / spread, mapping missing values to 0."""

    names: tuple[str, ...]
    center: np.ndarray
    spread: np.ndarray

    def terms(self, features_col: str, weights: np.ndarray | float = 1.0) -> list[str]:
        """Return a SQL expression for each scaled element of `features_col`, times its weight."""
        indexed_params = enumerate(
            zip(self.center.tolist(), (weights / self.spread).tolist())
        )
        return [
            f"((coalesce(get(`{features_col}`, {i}), {center!r}D) - {center!r}D) * {factor!r}D)"
            for i, (center, factor) in indexed_params
        ]

    def of_array(self, features_col: str) -> Column:
        """Scale the array column `features_col`, treating null elements as missing."""
        return expr(f"array({', '.join(self.terms(features_col))})")

    def of_matrix(self, features: np.ndarray) -> np.ndarray:
        """Scale a matrix with one row per feature, treating NaN as missing."""
        scaled = (features - self.center[:, None]) / self.spread[:, None]
        return np.ascontiguousarray(np.where(np.isnan(scaled), 0.0, scaled))

    def to_arrow(self) -> pa.Table:
        """Return an Arrow table with one row per feature, in the `model_features` schema."""
        positions = np.arange(len(self.names), dtype=np.int32)
        return pa.table(
            [self.names, positions, self.center, self.spread],
            names=["feature", "feature_pos", "center", "spread"],
        )


@dataclass(frozen=True, eq=False)
class Moments:
    """Class counts and per-feature statistics of the non-missing values in a set of labelled rows.

    `squares` is the sum of squared deviations from `mean`. For a feature with no values, `mean` is
    0 and the range from `low` to `high` is empty.
    """

    names: tuple[str, ...]
    rows: int
    positives: int
    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def negatives(self) -> int:
        """The number of rows with label 0."""
        return self.rows - self.positives

    @property
    def smaller_class(self) -> int:
        """The number of rows in the minority class."""
        return min(self.negatives, self.positives)

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        other_weight = other.count / np.maximum(count, 1)
        delta = other.mean - self.mean
        return Moments(
            self.names,
            self.rows + other.rows,
            self.positives + other.positives,
            count,
            self.mean + delta * other_weight,
            self.squares + other.squares + self.count * other_weight * delta * delta,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def scaling(self) -> FeatureScaler:
        """Build a scaler from the mean and population standard deviation after imputation.

        A constant feature is divided by 1. A feature whose variance overflows is divided by its
        maximum absolute value.
        """
        is_finite = np.isfinite(self.mean) & np.isfinite(self.squares)
        center = np.where(
            self.low == self.high, self.low, np.where(is_finite, self.mean, 0.0)
        )
        stddev = np.sqrt(self.squares / max(self.rows, 1))
        spread = np.where(is_finite, stddev, np.maximum(-self.low, self.high))
        has_variance = (self.low < self.high) & (spread > 0)
        return FeatureScaler(self.names, center, np.where(has_variance, spread, 1.0))


def merge_moments(
    group_moments: Iterable[Moments], names: Sequence[str] = FEATURE_COLUMNS
) -> Moments:
    """Merge per-group moments into the moments of their union."""
    zeros = np.zeros(len(names))
    infinity = np.full(len(names), np.inf)
    return sum(
        group_moments,
        Moments(tuple(names), 0, 0, zeros, zeros, zeros, infinity, -infinity),
    )


def compute_moments_by_group(
    df: DataFrame,
    group_col: Column,
    features: Column,
    names: Sequence[str] = FEATURE_COLUMNS,
) -> dict[Any, Moments]:
    """Compute the moments of labelled rows by group. Collects one row per group and feature."""
    stats_df = (
        explode_features(df, [group_col.alias("part"), TARGET_COL], features)
        .groupBy("part", "place")
        .agg(
            F.count("*").alias("rows"),
            F.sum(TARGET_COL).alias("positives"),
            expr(f"array({', '.join(MOMENT_AGG_EXPRS)}) AS summary"),
        )
    )
    moments = {}
    for group_key, group in groupby(
        sorted(stats_df.collect()), key=lambda row: row.part
    ):
        feature_rows = list(group)
        stats = np.array([row.summary for row in feature_rows]).T
        moments[group_key] = Moments(
            tuple(names), feature_rows[0].rows, feature_rows[0].positives, *stats
        )
    return moments


def compute_table_moments(
    df: DataFrame, names: Sequence[str] = FEATURE_COLUMNS
) -> Moments:
    """Compute the moments of a labelled DataFrame with one column per feature."""
    return merge_moments(
        compute_moments_by_group(df, lit(0), feature_array(names), names).values(),
        names,
    )


def compute_matrix_moments(
    features: np.ndarray, labels: np.ndarray, names: Sequence[str]
) -> Moments:
    """Compute the moments of a matrix with one row per feature and no missing values."""
    num_samples = len(labels)
    stats = (
        features.mean(1),
        features.var(1) * num_samples,
        features.min(1),
        features.max(1),
    )
    return Moments(
        tuple(names),
        num_samples,
        int(labels.sum()),
        np.full(len(names), num_samples),
        *stats,
    )


def standardize(df: DataFrame, scaler: FeatureScaler) -> DataFrame:
    """Replace each feature column with its scaled value."""
    params = zip(scaler.names, scaler.center.tolist(), scaler.spread.tolist())
    return df.withColumns(
        {
            name: expr(f"(`{name}` - {center!r}D) / {spread!r}D")
            for name, center, spread in params
        }
    )


def get_feature_means(moments: Moments) -> dict[str, float | None]:
    """Return each feature's mean, or None if all its values are missing."""
    feature_stats = zip(moments.names, moments.scaling().center.tolist(), moments.count)
    return {name: center if count else None for name, center, count in feature_stats}


def impute(df: DataFrame, moments: Moments) -> DataFrame:
    """Replace missing values with the feature's mean, or with null if it has no mean."""
    return df.withColumns(
        {
            name: feature_or_default(name, mean)
            for name, mean in get_feature_means(moments).items()
        }
    )
