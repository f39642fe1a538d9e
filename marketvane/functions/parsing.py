"""Parse strings into numbers and dates. Malformed input returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    replace,
    substring_index,
    trim,
    when,
)

# Spark's casts also accept strings such as "1d", "NaN" and "2012-06", so validate the format first.
NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
ISO_DATE_PATTERN = r"^ *+(?!0000)\d{4}-\d\d-\d\d *+\z"
MONTH_FIRST_DATE_PATTERN = r"^ *+\d\d?/\d\d?/(?!0000)\d{4} *+\z"


def number(text: Column) -> Column:
    """Parse a finite decimal such as `-3`, `.5` or `4.1e2`, allowing surrounding spaces."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def parse_grouped_number(text: Column) -> Column:
    """Parse a number that may have thousands separators, such as `1,642.30`."""
    return number(replace(text, lit(",")))


def parse_percentage_points(text: Column) -> Column:
    """Parse a number with optional thousands separators and percent sign: `5%` and `5` give 5."""
    return parse_grouped_number(replace(text, lit("%")))


def parse_numeric_cell(text: Column, is_percent_column: Column) -> Column:
    """Parse a numeric cell, dividing by 100 if any cell in its column has a percent sign."""
    return parse_percentage_points(text) / when(is_percent_column, 100).otherwise(1)


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def quote_date(text: Column) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` or `M/d/yyyy` format.

    The second format is rearranged and cast, because pattern-based parsing would depend on the
    session's time zone and parser policy.
    """
    trimmed = trim(text)
    year = substring_index(trimmed, "/", -1)
    month_and_day = replace(substring_index(trimmed, "/", 2), lit("/"), lit("-"))
    parsed_date = concat_ws("-", year, month_and_day).try_cast("date")
    return coalesce(
        iso_date(text), when(text.rlike(MONTH_FIRST_DATE_PATTERN), parsed_date)
    )
