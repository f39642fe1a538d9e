"""Tests for the column filtering and label correlations used in data profiling."""

import json

import numpy as np
import pytest
from marketvane.operators import exploration
from marketvane.operators.relational import filter_column_names


def test_filters_column_names_by_substring():
    columns = ["Gold_Price", "gold_price_ma_20", "market_price", "vix_value"]
    assert filter_column_names(columns, include=["price"], exclude=["ma"]) == [
        "Gold_Price"
    ]


def test_constant_column_has_null_correlation_across_partitions(spark):
    df = spark.range(0, 1003, 1, 13).selectExpr(
        "0.7D AS flat", "id AS rising", "int(id > 99) AS target"
    )
    correlations = exploration.compute_label_correlations(
        df, (), ["flat", "rising"]
    ).collect()
    expected = np.corrcoef(np.arange(1003), np.arange(1003) > 99)[0, 1]
    assert {r.feature: r.correlation for r in correlations} == {
        "flat": None,
        "rising": pytest.approx(expected),
    }
