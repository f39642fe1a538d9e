"""Window expressions over a single time series.

A time series has at most one row per calendar day. Its size is therefore bounded by its date
range, regardless of how many raw rows its key had, so it fits safely in one window partition.
For longer sequences, use `operators.ordering.apply_in_blocks`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    first,
    lag,
    last,
    lead,
    month,
    try_divide,
    year,
)

from marketvane.columns import DATE_COL


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy(DATE_COL)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the entire partition, preserving its ordering."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def carried(value: Column | str, window: WindowSpec) -> Column:
    """Forward-fill nulls with the last non-null value, with no limit on its age."""
    return last(value, ignorenulls=True).over(cumulative_window(window))


def forward_fill_then_backfill(value: Column | str, window: WindowSpec) -> Column:
    """Forward-fill nulls, then backfill leading nulls with the first non-null value."""
    return coalesce(
        carried(value, window),
        first(value, ignorenulls=True).over(unbounded_window(window)),
    )


def relative_change(new_value: Column | str, old_value: Column | str) -> Column:
    """Return the fractional change between two values, or null if `old_value` is zero."""
    return try_divide(new_value, old_value) - 1


def pct_change(value: Column | str, periods: int, window: WindowSpec) -> Column:
    """Return the fractional change from `periods` rows earlier to the current row."""
    return relative_change(value, lag(value, periods).over(window))


def forward_pct_change(value: Column | str, periods: int, window: WindowSpec) -> Column:
    """Return the fractional change from the current row to `periods` rows later."""
    return relative_change(lead(value, periods).over(window), value)


def yoy_change(value: Column | str, keys: Sequence[str]) -> Column:
    """Return the fractional year-over-year change, matched on month and day, not row offset."""
    yoy_window = Window.partitionBy(
        *keys, month(DATE_COL), dayofmonth(DATE_COL)
    ).orderBy(year(DATE_COL))
    return relative_change(value, first(value).over(yoy_window.rangeBetween(-1, -1)))
