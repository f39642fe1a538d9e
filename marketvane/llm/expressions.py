"""Column expressions shared by several operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    struct,
    when,
)

INPUT_ROW_COL = "input_row"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def pack_input_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into the `INPUT_ROW_COL` struct to avoid clashes with working columns."""
    return rows.select(
        struct("*").alias(INPUT_ROW_COL),
        *(c.alias(name) for name, c in working_columns.items()),
    )


def unpack_input_columns(rows: DataFrame, *added_columns: str) -> DataFrame:
    """Restore the input columns and append `added_columns`, replacing any with the same name."""
    input_columns = [
        name
        for name in rows.schema[INPUT_ROW_COL].dataType.names
        if name.lower() not in added_columns
    ]
    return rows.select(
        *(col(INPUT_ROW_COL)[name].alias(name) for name in input_columns),
        *added_columns,
    )


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array that appears in the query plan as a single literal, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements less than `value` in an ascending array of size `length` by binary search."""
    steps = constant_array(
        [2**bit for bit in reversed(range(length.bit_length()))], "int"
    )

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
