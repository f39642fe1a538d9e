"""Tests that streams match batch results regardless of order, batch boundaries and restarts."""

from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketvane.columns import DAILY_SERIES
from marketvane.plans.predictions_sql import REQUEST_PREDICTIONS
from marketvane.streaming import final_tables_sql as sql
from marketvane.streaming import quotes, requests, scores
from marketvane.streaming.runner import Pace
from tests.odd_tables import copy_sample_model
from tests.support import assert_same_rows, day, run_sql, write_table

STREAMS = {
    quotes.stream_quote_upsert: ("daily_quotes", sql.CURRENT_READINGS),
    quotes.stream_latest_features: ("daily_quotes", sql.LATEST_FEATURES),
    quotes.stream_live_signals: ("daily_quotes", sql.LIVE_SIGNALS),
    requests.stream_score_requests: ("predict_requests", REQUEST_PREDICTIONS),
    requests.stream_request_summary: ("predict_requests", sql.HOURLY_REQUESTS),
    scores.stream_model_accuracy: ("score_log", sql.MONTHLY_ACCURACY),
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def delete_checkpoint_commit(output_dir, batch_id):
    """Simulate a crash after a micro-batch writes its output but before it commits."""
    for commit_file in (output_dir / "progress/commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


def make_quote_row(line_id, series, day_offset, price):
    row = {
        "line_id": line_id,
        "market_id": 1,
        "series": series,
        "date_text": str(day(day_offset)),
    }
    return row | {"price_text": price, "received_at": datetime(2024, 1, 1)}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_batch_with_out_of_order_input_and_replay(
    spark, odd_dir, tmp_path, job
):
    table_name, expected_sql = STREAMS[job]
    table = run_sql(f"SELECT * FROM {table_name}", odd_dir)
    index_splits = np.array_split(np.random.default_rng(8).permutation(len(table)), 3)
    data_dir = copy_sample_model(tmp_path / "in")
    output_dir = tmp_path / "out"
    for indices in index_splits[:2]:
        write_table(data_dir, table_name, table.take(indices))
    assert_same_rows(
        job(spark, data_dir, output_dir, pace=ONE_FILE_PER_BATCH),
        run_sql(expected_sql, data_dir),
    )

    delete_checkpoint_commit(output_dir, 1)
    write_table(
        data_dir,
        table_name,
        table.take(np.concatenate([index_splits[2], index_splits[0][:20]])),
    )
    assert_same_rows(
        job(spark, data_dir, output_dir, pace=ONE_FILE_PER_BATCH),
        run_sql(expected_sql, odd_dir),
    )


def test_correction_to_invalid_price_falls_back_to_older_history(spark, tmp_path):
    prices = ["10", "20", "40"] + ["."] * 100 + ["50"] * 30
    history = [make_quote_row(n, "gold", n, price) for n, price in enumerate(prices)]
    for rows, expected in [
        (history, 25),
        ([make_quote_row(200, "gold", 133, "60")], 50),
        ([make_quote_row(201, "gold", 2, "junk")], 200),
        (
            [
                make_quote_row(-1, "gold", 1, "junk"),
                make_quote_row(202, "gold", 0, "1"),
            ],
            200,
        ),
    ]:
        data_dir = write_table(tmp_path / "in", "daily_quotes", rows)
        (latest_row,) = quotes.stream_latest_features(
            spark, data_dir, tmp_path / "out"
        ).collect()
        assert latest_row.return_60d == pytest.approx(expected)


def test_batch_reads_only_recent_files_of_updated_markets_despite_old_correction(
    spark, tmp_path
):
    history = [make_quote_row(n, "gold", n, "10") for n in range(1000)]
    other_market_rows = [
        row | {"market_id": 2, "line_id": -1 - row["line_id"]} for row in history
    ]
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_table(data_dir, "daily_quotes", history + other_market_rows)
    quotes.stream_latest_features(spark, data_dir, output_dir)

    # Corrupt the files that should be pruned, so that reading any of them fails.
    for path in output_dir.glob("readings/batch-0/*/*/*.parquet"):
        market_id = pq.ParquetFile(path).read()["market_id"][0].as_py()
        if market_id == 2 or path.parent.name != "year=2012":
            path.write_bytes(b"unreadable")
    new_quote = make_quote_row(1000, "gold", 1000, "12")
    old_correction = make_quote_row(1001, "gold", 3, "9")
    write_table(data_dir, "daily_quotes", [new_quote, old_correction])
    latest_df = quotes.stream_latest_features(spark, data_dir, output_dir).select(
        "market_id", "return_60d"
    )
    assert dict(latest_df.collect()) == pytest.approx({1: 20, 2: 0})


def test_market_signal_is_removed_when_a_series_has_no_valid_price(spark, tmp_path):
    data_dir = copy_sample_model(tmp_path / "in")
    output_dir = tmp_path / "out"
    initial_quotes = [
        make_quote_row(n, series, 5, "20") for n, series in enumerate(DAILY_SERIES)
    ]
    for rows, expected_oldest_dates in [
        ([*initial_quotes, make_quote_row(20, "vix", 1, "35")], [day(5)]),
        ([make_quote_row(21, "vix", 5, "junk")], [day(1)]),
        ([make_quote_row(22, "vix", 1, "junk")], []),
    ]:
        write_table(data_dir, "daily_quotes", rows)
        signals = quotes.stream_live_signals(spark, data_dir, output_dir).collect()
        assert [row.oldest_date for row in signals] == expected_oldest_dates


def test_each_request_is_scored_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    predictions_df = requests.stream_score_requests(spark, odd_dir, tmp_path)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/batch-0")
    assert {"payload", "bad_fields"} < set(quarantine_df.columns)
    processed_df = predictions_df.select("request_id").union(
        quarantine_df.select("request_id")
    )
    assert_same_rows(
        processed_df,
        run_sql("SELECT DISTINCT request_id FROM predict_requests", odd_dir),
    )
