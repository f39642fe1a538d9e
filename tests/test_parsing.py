"""Tests for parsing numbers, dates and CSV cells, and for formatting percentages."""

import csv
import random
from datetime import date

from pyspark.sql.functions import col, lit

from marketvane.functions import parsing
from marketvane.functions.decisions import percent_text
from marketvane.sources.tables import create_small_table


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = create_small_table(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_parses_numbers(spark):
    valid = {
        "-3": -3.0,
        ".5": 0.5,
        "5.": 5.0,
        "4.1e2": 410.0,
        "+1E-1": 0.1,
        "  7 ": 7.0,
    }
    invalid = [
        None,
        "",
        ".",
        "-",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "12.5K",
        "1,200",
        "4%",
    ]
    invalid += [
        "1e999",
        "1e",
        "1 2",
        "\t1",
        "1\n",
        "１２",
        "9" * 400,
        "1" * 50_000 + "x",
    ]
    assert apply_to_values(
        spark, parsing.number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_percent_column_scales_every_cell(spark):
    expected = {"5%": 0.05, "10": 0.1, "1,000 %": 10.0, "%": None}
    assert (
        apply_to_values(
            spark, lambda text: parsing.parse_numeric_cell(text, lit(True)), expected
        )
        == expected
    )


def test_parses_dates(spark):
    iso_dates = {"2024-02-29": date(2024, 2, 29), " 2011-12-30 ": date(2011, 12, 30)}
    us_dates = {"3/4/2012": date(2012, 3, 4), " 12/30/2011": date(2011, 12, 30)}
    invalid = [
        None,
        "",
        "2023-02-29",
        "02/30/2015",
        "13/1/2020",
        "0/1/2020",
        "2020-1-5",
        "2012-06",
    ]
    invalid += [
        "20170305",
        "3/4/12",
        "2020-01-01T00",
        "2020-01-01\n",
        "0000-01-01",
        "today",
    ]
    all_null = dict.fromkeys([*iso_dates, *us_dates, *invalid])
    assert apply_to_values(spark, parsing.iso_date, all_null) == all_null | iso_dates
    assert (
        apply_to_values(spark, parsing.quote_date, all_null)
        == all_null | iso_dates | us_dates
    )


def test_percent_text_matches_python_formatting(spark):
    fractions = [n / 20_000 for n in range(20_001)]
    expected = {fraction: f"{fraction:.1%}" for fraction in fractions}
    assert apply_to_values(spark, percent_text, fractions, "double") == expected
    assert (expected[0.0625], expected[0.44], expected[1]) == (
        "6.2%",
        "44.0%",
        "100.0%",
    )
