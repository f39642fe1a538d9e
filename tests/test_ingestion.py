"""Tests for file ingestion, quarantining, and upserts into the stored macro table."""

from datetime import date

from marketvane.plans import ingestion, ingestion_sql
from tests.support import assert_same_rows, get_column_values, run_sql, write_table

# Synthetic test data, as are the malformed downloads below.
QUOTE_CSV = """Date,Price,Open,High,Low,Vol.,Change %
01/06/2020,"1,210.50","1,200.00","1,215.00","1,198.00",12.5K,0.88%
01/03/2020,"1,200.00","1,205.00","1,207.00","1,190.00",,-0.50%
unknown,-,"1,100.00","1,100.00","1,100.00",1.0M,0.00%
"""


def write_downloads(input_dir):
    input_dir.mkdir()
    (input_dir / "Gold quotes.csv").write_text(QUOTE_CSV)
    (input_dir / "vix.csv").write_text("<html>Download limit reached</html>")
    (input_dir / "silver.csv").write_text(
        "Date,Price,Change %\n1/2/2020,17,1%\n1/3/2020,18,n/a"
    )
    (input_dir / "oil.csv").write_text("")
    (input_dir / "cpi.csv").write_text(
        "observation_date,CPI\n2020-01-01,258.7\n2020-02-01,."
    )
    (input_dir / "m2.csv").write_text("observation_date,M2\n2020-01-01,1\n2020-13-01,2")
    (input_dir / "notes.txt").write_text("not a download")
    return str(input_dir)


def read_quarantine_reasons(spark, output_dir):
    return dict(
        spark.read.parquet(f"{output_dir}/quarantine")
        .select("series", "reason")
        .collect()
    )


def test_ingests_daily_files_from_disk(spark, tmp_path):
    input_dir = write_downloads(tmp_path / "in")
    file_names = {"gold QUOTES": "gold"}
    df = ingestion.ingest_daily_files(
        spark, input_dir, tmp_path / "out", file_names=file_names
    )
    assert get_column_values(df, "trade_date", "row_no") == [
        date(2020, 1, 6),
        date(2020, 1, 3),
        None,
    ]
    assert get_column_values(df, "value", "row_no") == [1210.5, 1200.0, None]
    assert set(get_column_values(df, "series")) == {"gold"}
    expected = {
        "vix": "no_date_column",
        "oil": "no_date_column",
        "silver": "bad_percent",
    }
    assert read_quarantine_reasons(spark, tmp_path / "out") == expected


def test_ingests_monthly_files_from_disk(spark, tmp_path):
    df = ingestion.ingest_monthly_files(
        spark, write_downloads(tmp_path / "in"), tmp_path / "out"
    )
    assert get_column_values(df, "value", "row_no") == [258.7, None]
    assert read_quarantine_reasons(spark, tmp_path / "out") == {"m2": "bad_date"}


def test_every_line_is_either_counted_or_quarantined(spark, odd_dir, tmp_path):
    cleaned_df = ingestion.clean_daily_series(spark, odd_dir, tmp_path)
    quarantined_count = spark.read.parquet(f"{tmp_path}/quarantine").count()
    distinct_line_count = len(
        run_sql("SELECT DISTINCT line_id FROM daily_quotes", odd_dir)
    )
    assert quarantined_count > 0
    assert (
        sum(get_column_values(cleaned_df, "n_lines")) + quarantined_count
        == distinct_line_count
    )


def test_merge_macro_revisions_is_idempotent(spark, odd_dir, tmp_path):
    first_run = ingestion.merge_macro_revisions(spark, odd_dir, tmp_path).toArrow()
    second_run = ingestion.merge_macro_revisions(spark, odd_dir, tmp_path).toArrow()
    assert set(first_run["action"].to_pylist()) == {"inserted", "updated", "unchanged"}
    assert set(second_run["action"].to_pylist()) == {"unchanged"}
    assert_same_rows(
        *(table.drop(["previous_value", "action"]) for table in (second_run, first_run))
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() > 0


def test_merges_late_arriving_market_regardless_of_record_age(spark, odd_dir, tmp_path):
    for market_filter in ("market_id != 2", "market_id = 2"):
        releases = run_sql(
            f"SELECT * FROM monthly_releases WHERE {market_filter}", odd_dir
        )
        data_dir = write_table(tmp_path / "in", "monthly_releases", releases)
        merged_df = ingestion.merge_macro_revisions(spark, data_dir, tmp_path / "out")
    audit_columns = ["previous_value", "action"]
    expected = run_sql(ingestion_sql.MACRO_REVISIONS, odd_dir)
    assert_same_rows(merged_df.drop(*audit_columns), expected.drop(audit_columns))
    actions = merged_df.select("market_id", "action").distinct().collect()
    assert sorted(actions) == [(1, "unchanged"), (2, "inserted"), (9, "unchanged")]
