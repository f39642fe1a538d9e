"""Jobs that parse downloaded files and raw feeds into typed series.

For files on disk, `file_names` maps full file names to series; see `csv_folders.read_downloads`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from marketvane.columns import DATE_COL, SERIES_KEYS
from marketvane.operators import alignment, readings, series_files
from marketvane.operators.series_files import FILE, is_monthly
from marketvane.runtime import checkpoint_to_shared_dir, run_concurrently
from marketvane.sources.applied_files import unapplied_rows
from marketvane.sources.csv_folders import FILE_NAMES, read_downloads
from marketvane.sources.output import JobOutput
from marketvane.sources.stored_readings import (
    get_readings_to_upsert,
    open_readings_table,
)
from marketvane.sources.tables import read_table

# Incremental jobs treat records received at or after this timestamp as late-arriving.
DEFAULT_CUTOFF = "2024-01-01 00:00:00"


def validate_raw_files(
    spark: SparkSession, data_dir: str, *, file_names: Mapping[str, str] = FILE_NAMES
) -> DataFrame:
    """Validate each downloaded file, to catch malformed files before a build uses them.

    `status` is `accepted` or the first error found: `no_date_column`, `no_value_column`, `bad_date`
    in a monthly file, or `bad_percent` for an unparseable value in a daily file's percent column.
    """
    audit_df = series_files.audit_files(read_downloads(spark, data_dir, file_names))
    return audit_df.select(*FILE, "date_column", "n_rows", "status")


def standardize_file_columns(
    spark: SparkSession, data_dir: str, *, file_names: Mapping[str, str] = FILE_NAMES
) -> DataFrame:
    """Map each file's columns to roles and standard names, to help detect vendor schema drift.

    Returns one row per header column of every file that has a date column. `role` is `date`,
    `value`, `dropped` or `extra`, and the standard name is prefixed with the series name.
    """
    return series_files.describe_columns(read_downloads(spark, data_dir, file_names))


def ingest_daily_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file_names: Mapping[str, str] = FILE_NAMES,
) -> DataFrame:
    """Load all valid daily files into one typed table, regardless of their source schemas.

    Invalid dates and unparseable values become null and their rows are retained, as are duplicate
    dates and downloads. `data_dir` may be a directory of CSV files. Writes the rows to `series` and
    rejected files to `quarantine`.
    """
    files_df = read_downloads(spark, data_dir, file_names).filter(~is_monthly())
    return _ingest_files(files_df, DATE_COL, JobOutput(spark, output_dir))


def ingest_monthly_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file_names: Mapping[str, str] = FILE_NAMES,
) -> DataFrame:
    """Load all valid monthly macro files into one typed table.

    These files are machine-generated, so parsing is strict: one invalid date rejects the file, and
    a value with a comma or percent sign becomes null. `data_dir` may be a directory of CSV files.
    Writes `series` and `quarantine`.
    """
    files_df = read_downloads(spark, data_dir, file_names).filter(is_monthly())
    return _ingest_files(files_df, "observation_date", JobOutput(spark, output_dir))


def load_file_columns(
    spark: SparkSession, data_dir: str, *, file_names: Mapping[str, str] = FILE_NAMES
) -> DataFrame:
    """Load all value columns of the valid files, including extra ones such as a second yield.

    Returns one row per file, column and data row. Percent signs are detected per column.
    """
    return series_files.column_rows(read_downloads(spark, data_dir, file_names))


def clean_quote_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the price, volume and change columns of each distinct quote record as numbers.

    If any value in a column has a percent sign, that column is divided by 100 for the whole series.
    Superseded records and records without a valid date are retained.
    """
    return readings.clean_quote_fields(read_table(spark, data_dir, "daily_quotes"))


def clean_daily_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply corrections by keeping the latest record per market, series and date.

    The latest record is used even if its price is unparseable, and `n_lines` counts the distinct
    records for the key. Writes the result to `series` and records without a valid date to
    `quarantine`.
    """
    quotes_df = read_table(spark, data_dir, "daily_quotes")
    deduplicated_df = readings.deduplicate_lines(readings.parse_quote_lines(quotes_df))
    latest_df = readings.get_latest_readings(
        deduplicated_df, also=[count("*").alias("n_lines")]
    )
    tables = {
        "series": latest_df.select(
            *SERIES_KEYS, DATE_COL, "value", "line_id", "n_lines"
        ),
        "quarantine": readings.get_invalid_date_quotes(quotes_df),
    }
    return JobOutput(spark, output_dir).write(tables)["series"]


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each market's rows at every pipeline stage, from raw feed to train/test split."""
    return alignment.count_rows_by_stage(read_table(spark, data_dir, "daily_quotes"))


def merge_macro_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert new and revised values into the stored macro table and report the changes.

    The first run seeds `macro` with the values received before `cutoff`. Every run then merges all
    unprocessed records, regardless of arrival time, and marks each row as `inserted`, `updated` or
    `unchanged` by that merge. Records without a valid date go to `quarantine`.
    """
    output = JobOutput(spark, output_dir)
    invalid_date_df = readings.get_invalid_date_releases(
        read_table(spark, data_dir, "monthly_releases")
    )
    changes_df, _ = run_concurrently(
        spark,
        lambda: _merge_revisions(data_dir, cutoff, output),
        lambda: output.table("quarantine", invalid_date_df),
    )
    return changes_df.withColumnsRenamed(
        {DATE_COL: "observation_date", "line_id": "release_id"}
    )


def _ingest_files(files_df: DataFrame, date_col: str, output: JobOutput) -> DataFrame:
    audit_df = checkpoint_to_shared_dir(series_files.audit_files(files_df))
    series_df = series_files.file_rows(audit_df).select(
        "file_id",
        "row_no",
        "folder_id",
        "series",
        col(DATE_COL).alias(date_col),
        "value",
    )
    tables = {"series": series_df, "quarantine": series_files.rejected_files(audit_df)}
    return output.write(tables)["series"]


def _merge_revisions(data_dir: str, cutoff: str, output: JobOutput) -> DataFrame:
    macro_table = open_readings_table(output.spark, output.path("macro"))
    with unapplied_rows(output, data_dir, ["monthly_releases"]) as (releases_df,):
        updates_df = readings.parse_release_lines(releases_df)
        if macro_table.next_batch() == 0:
            initial_df, updates_df = readings.split_by_arrival(updates_df, cutoff)
            macro_table.upsert(readings.get_latest_readings(initial_df))
        previous_df = macro_table.read()
        macro_table.upsert(
            get_readings_to_upsert(
                checkpoint_to_shared_dir(readings.get_latest_readings(updates_df)),
                macro_table,
            )
        )
    return readings.compare_readings(macro_table.read(), previous_df)
