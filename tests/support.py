"""Helpers for building small inputs and comparing tables."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketvane.plans.inputs_sql import ALL_FEATURES_NOT_NULL, HISTORY_CTE, build_query
from marketvane.sources.stored_readings import READING_SCHEMA
from marketvane.sources.tables import SCHEMAS, create_small_table, table_path


def get_sample_dir(scale: str) -> str:
    """Return the directory of the sample dataset at the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Columns omitted from a row are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_table(data_dir: Path, table_name: str, rows: list[dict] | pa.Table) -> str:
    """Append one Parquet file to an input table in `data_dir`, and return `data_dir`."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )
    return str(data_dir)


def read_sample_table(table_name: str, scale: str = "sf0.001") -> pa.Table:
    """Read one table from a sample dataset."""
    return pq.read_table(table_path(get_sample_dir(scale), table_name))


def day(n: int) -> date:
    """Return the date `n` days after 2010-01-01."""
    return date(2010, 1, 1) + timedelta(days=n)


def lines(
    spark: SparkSession,
    received_at: datetime = datetime(2024, 1, 1),
    **series: list | dict,
) -> DataFrame:
    """Build readings for market 1. Each series is a date-to-value dict or a list of daily values."""
    readings = (
        (name, trade_date, value)
        for name, values in series.items()
        for trade_date, value in (
            values.items() if isinstance(values, dict) else _pair_with_dates(values)
        )
    )
    rows = [(1, *reading, received_at, n) for n, reading in enumerate(readings)]
    return create_small_table(spark, rows, READING_SCHEMA)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the tables in `data_dir` registered as views."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(table_path(data_dir, table_name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def load_history_df(data_dir: str) -> pd.DataFrame:
    """Load the deduplicated, sorted feature history with added `year` and `usable` columns."""
    select_sql = f"""SELECT *, year(trade_date) AS year,
        coalesce(target IN (0, 1), false) AND {ALL_FEATURES_NOT_NULL} AS usable
        FROM history ORDER BY study_id, trade_date"""
    return run_sql(build_query(HISTORY_CTE, select_sql), data_dir).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"{name} is null in other rows"
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        else:
            assert left.to_pylist() == right.to_pylist(), name


def get_column_values(df: DataFrame, column: str, order_by: str = "trade_date") -> list:
    """Collect the values of `column`, sorted by `order_by`."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def compute_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive-negative pair, with ties counting half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


def _pair_with_dates(values: list) -> list[tuple]:
    return [(day(n), value) for n, value in enumerate(values)]


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
