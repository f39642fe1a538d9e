"""Input table schemas and readers. Each table is a file or directory, `<folder>/<name>.parquet`."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketvane.columns import FEATURE_COLUMNS
from marketvane.sources import filesystem


def build_feature_schema(
    id_col: str, feature_cols: Sequence[str] = FEATURE_COLUMNS
) -> str:
    """Return the DDL schema of a feature table in which `id_col` identifies each time series."""
    feature_ddl = ", ".join(f"{name} double" for name in feature_cols)
    return f"{id_col} bigint, trade_date date, {feature_ddl}, target int"


SCHEMAS = {
    "daily_quotes": (
        "line_id bigint, market_id bigint, series string, date_text string, price_text string,"
        " open_text string, high_text string, low_text string, volume_text string,"
        " change_text string, received_at timestamp_ntz"
    ),
    "monthly_releases": (
        "release_id bigint, market_id bigint, series string, observation_date string,"
        " value_text string, received_at timestamp_ntz"
    ),
    "raw_files": (
        "file_id bigint, folder_id bigint, series string, csv_text string,"
        " received_at timestamp_ntz"
    ),
    "feature_history": build_feature_schema("study_id"),
    "score_log": (
        "score_id bigint, model_name string, study_id bigint, trade_date date, fold int,"
        " actual int, probability double, scored_at timestamp_ntz"
    ),
    "predict_requests": (
        "request_id bigint, caller_id bigint, payload string, received_at timestamp_ntz"
    ),
    "scenario_uploads": (
        "upload_id bigint, caller_id bigint, csv_text string, received_at timestamp_ntz"
    ),
    "model_features": "feature string, feature_pos int, center double, spread double",
    "model_trees": (
        "tree_id bigint, nodes array<struct<feature: string, threshold: double,"
        " left_child: int, right_child: int, probability: double>>"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the table `name` in `folder`."""
    return f"{folder}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table `name` exists in `folder`."""
    return filesystem.exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so no files are opened for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream that includes both existing and newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream accepts a single file only as a glob; the braces form a one-alternative glob.
    return reader.parquet(table_path(folder, "{" + name + "}"))


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model coefficients) via Arrow, avoiding Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive per-row work.

    A large input already has enough partitions and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
