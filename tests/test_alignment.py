"""Tests for the trading calendar, null filling and monthly joins against known results."""

from datetime import date

import pytest

from marketvane.columns import CORE_SERIES, MARKET_KEYS
from marketvane.operators import alignment
from tests.support import get_column_values, day, lines

VALUES_WITH_NULLS = [None, 2.0, None, 4.0, None]


def test_core_panel_keeps_days_with_null_values_and_drops_days_with_missing_rows(spark):
    panel_df = alignment.build_core_panel(
        lines(spark, gold=[1, None, 3], sp500=[4, 5, 6], silver=[7, 8])
    )
    assert get_column_values(panel_df, "trade_date") == [day(0), day(1)]
    assert get_column_values(panel_df, "gold_price") == [1, None]


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        (alignment.forward_fill, [None, 2, 2, 4, 4]),
        (alignment.fill_both_ways, [2, 2, 2, 4, 4]),
    ],
)
def test_fills_nulls(spark, fill, expected):
    assert (
        get_column_values(
            fill(lines(spark, vix=VALUES_WITH_NULLS), ["value"], MARKET_KEYS), "value"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("match", "expected"),
    [("exact", [None, 2, 3, 3, 3, 5]), ("asof", [1, 2, 3, 3, 4, 5])],
)
def test_only_asof_join_keeps_month_starting_on_weekend(spark, match, expected):
    days = [
        date(2006, *month_day)
        for month_day in [(1, 31), (2, 1), (3, 1), (3, 31), (4, 3), (5, 1)]
    ]
    core_series = {name: dict.fromkeys(days, 1) for name in CORE_SERIES}
    readings_df = lines(
        spark, cpi={date(2006, month, 1): month for month in range(1, 6)}, **core_series
    )
    assert (
        get_column_values(
            alignment.join_series(readings_df, {"cpi": "cpi"}, match), "cpi"
        )
        == expected
    )


def test_unknown_match_mode_raises(spark):
    with pytest.raises(ValueError, match="nearest"):
        alignment.join_series(lines(spark), {"cpi": "cpi"}, "nearest")
