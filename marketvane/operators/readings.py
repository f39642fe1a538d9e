"""Parse raw feeds into typed lines and reduce those lines to readings.

A *line* is one feed record: `series`, `trade_date`, `value`, `received_at` and `line_id`, plus its
market keys. A *reading* is the latest line for a given series and date.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr, isnull, lit, when

from marketvane.columns import DATE_COL, SERIES_KEYS
from marketvane.functions import parsing
from marketvane.operators.relational import (
    broadcast_if_small,
    add_column_with_barrier,
    left_join_skewed,
)

RECENCY_COLS = ("received_at", "line_id")
LINE_COLS = ("series", DATE_COL, "value", *RECENCY_COLS)
QUOTE_FIELDS = ("price", "open", "high", "low", "volume", "change")

# Use an aggregate instead of a ranking window, so that partial aggregation reduces any number of
# corrections for one day to a single row per task before the shuffle.
LATEST_LINE_EXPR = f"max(struct({', '.join(RECENCY_COLS)}, value))"


def parse_quote_lines(quotes_df: DataFrame) -> DataFrame:
    """Parse the daily feed, dropping rows with an invalid date. Malformed prices become null."""
    value = parsing.parse_grouped_number(col("price_text"))
    return _select_valid_date_lines(
        quotes_df, parsing.quote_date(col("date_text")), value
    )


def parse_release_lines(releases_df: DataFrame) -> DataFrame:
    """Parse the monthly feed, dropping rows with an invalid date. The text is not cleaned first."""
    renamed_df = releases_df.withColumnRenamed("release_id", "line_id")
    value = parsing.number(col("value_text"))
    return _select_valid_date_lines(
        renamed_df, parsing.iso_date(col("observation_date")), value
    )


def get_invalid_date_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return the distinct raw rows rejected by `parse_quote_lines`, with the rejection reason."""
    return _select_invalid_date_rows(quotes_df, parsing.quote_date(col("date_text")))


def get_invalid_date_releases(releases_df: DataFrame) -> DataFrame:
    """Return the distinct raw rows rejected by `parse_release_lines`, with the rejection reason."""
    return _select_invalid_date_rows(
        releases_df, parsing.iso_date(col("observation_date"))
    )


def get_latest_readings(
    lines_df: DataFrame, keys: Sequence[str] = SERIES_KEYS, also: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest line per key and date, even if its value is null, plus the aggregates in `also`."""
    latest_df = lines_df.groupBy(DATE_COL, *keys).agg(
        expr(LATEST_LINE_EXPR).alias("_latest"), *also
    )
    return latest_df.select("*", "_latest.*").drop("_latest")


def deduplicate_lines(
    lines_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Drop duplicate deliveries of the same line."""
    return lines_df.dropDuplicates(["line_id", *keys, DATE_COL])


def split_by_arrival(lines_df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split lines into those received before the `cutoff` timestamp and those received at or after it."""
    is_before_cutoff = col("received_at") < lit(cutoff).cast("timestamp_ntz")
    return lines_df.filter(is_before_cutoff), lines_df.filter(~is_before_cutoff)


def compare_readings(
    current_df: DataFrame, previous_df: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the current readings with `previous_value` and `action` (inserted, updated or unchanged)."""
    previous_values_df = previous_df.select(
        *keys,
        DATE_COL,
        col("value").alias("previous_value"),
        col("line_id").alias("previous_id"),
    )
    action = (
        when(isnull("previous_id"), "inserted")
        .when(col("previous_id") != col("line_id"), "updated")
        .otherwise("unchanged")
    )
    return current_df.join(previous_values_df, [*keys, DATE_COL], "left").select(
        *keys, DATE_COL, "value", "line_id", "previous_value", action.alias("action")
    )


def clean_quote_fields(
    quotes_df: DataFrame, fields: Sequence[str] = QUOTE_FIELDS
) -> DataFrame:
    """Deduplicate quote lines and parse their `<field>_text` columns as numbers.

    If any value in a series' column contains a percent sign, the whole column is parsed as
    percentages for that series, because feeds omit the sign on some lines. `bad_percent` flags
    lines with a malformed value in such a column.
    """
    text_cols = {field: col(f"{field}_text") for field in fields}
    percent_flags_df = quotes_df.groupBy(*SERIES_KEYS).agg(
        *(
            bool_or(text.contains("%")).alias(f"{field}_percent")
            for field, text in text_cols.items()
        )
    )
    deduplicated_df = quotes_df.select(
        "line_id", *SERIES_KEYS, "date_text", *text_cols.values()
    ).distinct()
    cleaned_df = left_join_skewed(
        deduplicated_df, broadcast_if_small(percent_flags_df), SERIES_KEYS
    ).withColumns(
        {
            f: parsing.parse_numeric_cell(text, col(f"{f}_percent"))
            for f, text in text_cols.items()
        }
    )
    malformed_flags = (
        col(f"{f}_percent") & (text != "") & isnull(f) for f, text in text_cols.items()
    )
    return cleaned_df.select(
        "line_id",
        *SERIES_KEYS,
        parsing.quote_date(col("date_text")).alias(DATE_COL),
        *fields,
        reduce(or_, malformed_flags).eqNullSafe(True).alias("bad_percent"),
    )


def _select_valid_date_lines(
    feed_df: DataFrame, parsed_date: Column, value: Column
) -> DataFrame:
    valid_df = add_column_with_barrier(feed_df, DATE_COL, parsed_date).filter(
        col(DATE_COL).isNotNull()
    )
    return valid_df.withColumn("value", value).select("market_id", *LINE_COLS)


def _select_invalid_date_rows(feed_df: DataFrame, parsed_date: Column) -> DataFrame:
    return (
        feed_df.filter(parsed_date.isNull())
        .distinct()
        .withColumn("reason", lit("no_valid_date"))
    )
