"""Align time series to a market's trading calendar.

All series of a market are pivoted in a single aggregation by date instead of one join per series.
The aggregation also resolves corrections and leaves at most one row per market and calendar day.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from marketvane.columns import (
    CORE_SERIES,
    DATE_COL,
    START_DATE,
    END_DATE,
    MARKET_KEYS,
    MONTHLY_SERIES,
    TEST_START_DATE,
    TEST_END_DATE,
)
from marketvane.functions.parsing import quote_date
from marketvane.functions.series import (
    date_ordered_window,
    carried,
    forward_fill_then_backfill,
)
from marketvane.operators.readings import (
    LATEST_LINE_EXPR,
    RECENCY_COLS,
    get_latest_readings,
)
from marketvane.operators.relational import broadcast_if_small, left_join_skewed
from marketvane.runtime import checkpoint_to_shared_dir

MatchMode = Literal["exact", "asof"]


def union_feeds(daily_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Union both feeds, taking macro series from the monthly feed and the rest from the daily feed."""
    is_macro = col("series").isin(*MONTHLY_SERIES)
    return daily_df.filter(~is_macro).unionByName(monthly_df.filter(is_macro))


def pivot_series_by_date(
    lines_df: DataFrame, columns: Mapping[str, str], keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Pivot to one row per key and date, with each series' latest value in its mapped column.

    The `has` struct flags which series have a reading on that date, even if its value is null.
    """
    latest_df = (
        lines_df.filter(col("series").isin(*columns))
        .groupBy(DATE_COL, *keys)
        .agg(
            *(
                expr(f"{LATEST_LINE_EXPR} FILTER (WHERE series = '{s}') AS `{s}`")
                for s in columns
            )
        )
    )
    presence_sql = ", ".join(f"`{name}` IS NOT NULL AS `{name}`" for name in columns)
    value_exprs = (f"`{name}`.value AS `{column}`" for name, column in columns.items())
    return latest_df.selectExpr(
        *keys, DATE_COL, *value_exprs, f"struct({presence_sql}) AS has"
    )


def is_trading_day(core_series: Iterable[str] = CORE_SERIES) -> Column:
    """Check whether a row from `pivot_series_by_date` has a reading for every core series."""
    return expr(" AND ".join(f"has.`{name}`" for name in core_series))


def filter_trading_days(pivoted_df: DataFrame) -> DataFrame:
    """Filter the output of `pivot_series_by_date` to trading days."""
    return pivoted_df.filter(is_trading_day()).drop("has")


def build_core_panel(
    lines_df: DataFrame, keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Build the trading calendar with the core asset prices, leaving nulls unfilled."""
    return filter_trading_days(pivot_series_by_date(lines_df, CORE_SERIES, keys))


def forward_fill(
    rows: DataFrame, columns: Iterable[str], keys: Sequence[str]
) -> DataFrame:
    """Fill nulls with the last non-null value. Leading nulls are left unfilled."""
    window = date_ordered_window(keys)
    return rows.withColumns({name: carried(name, window) for name in columns})


def fill_both_ways(
    rows: DataFrame, columns: Iterable[str], keys: Sequence[str]
) -> DataFrame:
    """Forward-fill, then backfill leading nulls. The backfill leaks later values into early rows."""
    window = date_ordered_window(keys)
    return rows.withColumns(
        {name: forward_fill_then_backfill(name, window) for name in columns}
    )


def join_series(
    lines_df: DataFrame,
    columns: Mapping[str, str],
    match_mode: MatchMode,
    keys: Sequence[str] = MARKET_KEYS,
) -> DataFrame:
    """Build the core panel with additional forward-filled series of any frequency.

    With `exact`, only readings dated on a trading day are used, so a monthly reading is dropped if
    its month starts on a weekend. With `asof`, every reading applies from its date onward.
    """
    pivoted_df = pivot_series_by_date(lines_df, {**CORE_SERIES, **columns}, keys)
    if match_mode == "exact":
        return forward_fill(filter_trading_days(pivoted_df), columns.values(), keys)
    if match_mode == "asof":
        return filter_trading_days(forward_fill(pivoted_df, columns.values(), keys))
    raise ValueError(f"match must be 'exact' or 'asof', not {match_mode!r}")


def join_point_in_time(
    calendar_df: DataFrame,
    lines_df: DataFrame,
    columns: Mapping[str, str],
    keys: Sequence[str] = MARKET_KEYS,
) -> DataFrame:
    """Return the latest value of each series that was available on each date in `calendar_df`.

    A value is available from the later of its observation date and its arrival date. A revision to
    an older period never overrides a newer period.
    """
    observation = struct(DATE_COL, *RECENCY_COLS, "value")
    published_df = (
        lines_df.filter(col("value").isNotNull())
        .groupBy(
            *keys,
            greatest(DATE_COL, col("received_at").cast("date")).alias("known_from"),
        )
        .agg(
            *(
                F.max(when(col("series") == name, observation)).alias(name)
                for name in columns
            )
        )
        .withColumnRenamed("known_from", DATE_COL)
    )
    spine_df = calendar_df.select(*keys, DATE_COL, lit(True).alias("wanted"))
    window = date_ordered_window(keys)
    asof_df = spine_df.unionByName(published_df, allowMissingColumns=True).select(
        *keys,
        DATE_COL,
        "wanted",
        *(
            F.max(name).over(window)["value"].alias(output_col)
            for name, output_col in columns.items()
        ),
    )
    return asof_df.filter("wanted").drop("wanted")


def count_lost_observations(
    lines_df: DataFrame,
    calendar_df: DataFrame,
    series_keys: Sequence[str],
    keys: Sequence[str] = MARKET_KEYS,
) -> DataFrame:
    """Count non-null readings per series: outside the calendar's date range, matched and unmatched."""
    days_df = checkpoint_to_shared_dir(
        calendar_df.select(*keys, DATE_COL, lit(True).alias("on_calendar"))
    )
    bounds_df = days_df.groupBy(*keys).agg(
        F.min(DATE_COL).alias("first_day"), F.max(DATE_COL).alias("last_day")
    )
    readings_df = get_latest_readings(lines_df, [*keys, *series_keys]).filter(
        col("value").isNotNull()
    )
    joined_df = left_join_skewed(
        readings_df.join(days_df, [*keys, DATE_COL], "left"),
        broadcast_if_small(bounds_df),
        keys,
    )
    in_range = col(DATE_COL).between(col("first_day"), col("last_day")).eqNullSafe(True)
    unmatched_date = when(in_range & isnull("on_calendar"), col(DATE_COL))
    return joined_df.groupBy(*keys, *series_keys).agg(
        count("*").alias("observations"),
        count_if(~in_range).alias("outside"),
        count("on_calendar").alias("matched"),
        count(unmatched_date).alias("lost"),
        F.min(unmatched_date).alias("first_lost"),
        F.max(unmatched_date).alias("last_lost"),
    )


def count_rows_by_stage(quotes_df: DataFrame) -> DataFrame:
    """Count the rows remaining per market after each stage, from raw feed to train/test split."""
    date = col(DATE_COL)
    has_date = date.isNotNull()
    series_counts_df = quotes_df.groupBy(
        *MARKET_KEYS, "series", quote_date(col("date_text")).alias(DATE_COL)
    ).agg(count("*").alias("rows"), count_distinct("line_id").alias("lines"))
    presence_flags = (
        bool_or(has_date & (col("series") == name)).alias(name) for name in CORE_SERIES
    )
    daily_counts_df = series_counts_df.groupBy(*MARKET_KEYS, DATE_COL).agg(
        F.sum("rows").alias("rows"),
        F.sum("lines").alias("lines"),
        count(DATE_COL).alias("readings"),
        struct(*presence_flags).alias("has"),
    )
    is_in_scope = is_trading_day() & date.between(START_DATE, END_DATE)
    return daily_counts_df.groupBy(*MARKET_KEYS).agg(
        F.sum("rows").alias("raw_rows"),
        F.sum("lines").alias("distinct_lines"),
        F.sum(when(has_date, 0).otherwise(col("lines"))).alias("undated_lines"),
        F.sum("readings").alias("readings"),
        *(count_if(f"has.{name}").alias(f"{name}_days") for name in CORE_SERIES),
        count_if(is_trading_day()).alias("trading_days"),
        count_if(is_in_scope).alias("kept_days"),
        count_if(is_in_scope & (date < TEST_START_DATE)).alias("train_days"),
        count_if(
            is_in_scope & (date >= TEST_START_DATE) & (date < TEST_END_DATE)
        ).alias("test_days"),
    )
