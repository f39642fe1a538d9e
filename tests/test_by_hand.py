"""Tests for ties, nulls and boundaries against hand-computed results. All rows are synthetic."""

from datetime import date, datetime

import pytest

from marketvane.columns import CORE_SERIES
from marketvane.plans import indicators, ingestion, panels, score_reports
from tests.support import write_table


def make_quote_rows(*quotes):
    """Build market 1 quote rows from (series, date, price) tuples; later ones take precedence."""
    return [
        {
            "line_id": n,
            "market_id": 1,
            "series": series,
            "date_text": day,
            "price_text": price,
        }
        | {"received_at": datetime(2024, 1, 1)}
        for n, (series, day, price) in enumerate(quotes)
    ]


def make_core_quotes(*days):
    return [(series, day, "1") for day in days for series in CORE_SERIES]


def make_release_rows(*releases):
    """Build market 1 release rows from (series, period, value[, received_at]) tuples."""
    return [
        {"release_id": n, "market_id": 1, "series": series, "observation_date": period}
        | {
            "value_text": value,
            "received_at": datetime.fromisoformat(*received_at or [period]),
        }
        for n, (series, period, value, *received_at) in enumerate(releases)
    ]


def make_history_rows(columns, *rows):
    """Build study 1 feature history rows for consecutive days in January 2020."""
    return [
        {
            "study_id": 1,
            "trade_date": date(2020, 1, n),
            **dict(zip(columns.split(), row)),
        }
        for n, row in enumerate(rows, start=1)
    ]


def scores(columns, *rows):
    defaults = {"model_name": "m", "study_id": 1, "trade_date": date(2020, 1, 1)}
    return [
        defaults | {"score_id": n, **dict(zip(columns.split(), row))}
        for n, row in enumerate(rows)
    ]


def make_download_rows(series, csv_text):
    return [{"file_id": 1, "folder_id": 1, "series": series, "csv_text": csv_text}]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a job on the given tables and collects selected columns, sorted."""

    def normalize_value(value):
        if isinstance(value, date):
            return str(value)
        return round(value, 9) if isinstance(value, float) else value

    def run_job(job, columns, **tables):
        for table_name, rows in tables.items():
            write_table(tmp_path, table_name, rows)
        result_df = (
            job(spark, str(tmp_path)).select(*columns.split()).orderBy(*columns.split())
        )
        return [tuple(map(normalize_value, row)) for row in result_df.collect()]

    return run_job


PUBLICATION_TABLES = {
    "daily_quotes": make_quote_rows(
        *make_core_quotes(*(f"2020-03-0{n}" for n in range(1, 7)))
    ),
    "monthly_releases": make_release_rows(
        ("cpi", "2019-02-01", "80", "2020-03-02 00:00"),
        ("cpi", "2020-01-01", "99", "2020-03-02 23:59"),
        ("cpi", "2020-02-01", "98", "2020-03-03 12:00"),
        ("cpi", "2020-02-01", "100", "2020-03-03 12:00"),
        ("cpi", "2020-01-01", "500", "2020-03-04 12:00"),
        ("cpi", "2020-02-01", "junk", "2020-03-04 12:00"),
        ("cpi", "2019-02-01", "50", "2020-03-05 12:00"),
        ("cpi", "2020-03-06", "120", "2020-03-01 12:00"),
    ),
}


def test_point_in_time_join_uses_received_date_and_ignores_revisions_to_older_periods(
    result,
):
    actual = result(
        panels.align_monthly_as_published,
        "trade_date cpi_cpiaucsl",
        **PUBLICATION_TABLES,
    )
    assert [cpi for _, cpi in actual] == [None, 99, 100, 100, 100, 120]


def test_counts_non_trading_day_observations_as_lost_and_out_of_range_as_outside(
    result,
):
    vix_quotes = [
        ("vix", f"2020-01-0{n}", "." if n == 5 else "20") for n in range(1, 8)
    ]
    actual = result(
        panels.lost_observations,
        "series observations outside matched lost first_lost last_lost",
        daily_quotes=make_quote_rows(
            *make_core_quotes("2020-01-02", "2020-01-06"),
            ("gold", "1/6/2020", ""),
            *vix_quotes,
        ),
        monthly_releases=make_release_rows(("m2", "2020-01-01", "junk")),
    )
    assert actual[0] == ("gold", 1, 0, 1, 0, None, None)
    assert actual[3:] == [("vix", 6, 2, 2, 2, "2020-01-03", "2020-01-04")]


def test_stage_row_counts_at_period_boundaries(result):
    boundary_dates = "2006-01-02 2006-01-03 2016-12-31 2017-01-01"
    boundary_dates += " 2020-12-31 2021-01-01 2024-04-11 2024-04-12"
    quotes = make_quote_rows(
        *make_core_quotes(*boundary_dates.split()),
        ("gold", "1/3/2006", "2"),
        ("gold", "2010-02-30", "2"),
    )
    columns = "raw_rows distinct_lines undated_lines readings"
    columns += " trading_days kept_days train_days test_days"
    actual = result(
        ingestion.stage_row_counts, columns, daily_quotes=quotes + quotes[-2:]
    )
    assert actual == [(28, 26, 1, 24, 8, 6, 2, 2)]


def test_duplicate_header_is_not_used_as_date_or_value_column(result):
    file_rows = make_download_rows(
        "vix", 'date,Open,DATE,"Close",DATE,Open\n ,1,2020-01-01,,x\n'
    )
    columns = "column_no role standard_name filled_cells"
    assert result(ingestion.standardize_file_columns, columns, raw_files=file_rows) == [
        (1, "value", "vix_date", 1),
        (2, "dropped", None, 1),
        (3, "date", "date", 1),
        (4, "extra", "vix_close", 0),
        (5, "extra", "vix_date", 1),
        (6, "dropped", None, 0),
    ]


def test_percent_sign_scales_only_its_own_column(result):
    file_rows = make_download_rows(
        "treasury", 'DATE,Long,Short,Open\n2020-01-01,4%,"1,200",9\nnever,2,,9'
    )
    columns = "standard_name row_no trade_date value"
    assert result(ingestion.load_file_columns, columns, raw_files=file_rows) == [
        ("treasury_long", 1, "2020-01-01", 0.04),
        ("treasury_long", 2, None, 0.02),
        ("treasury_short", 1, "2020-01-01", 1200),
        ("treasury_short", 2, None, None),
    ]


def test_yoy_change_matches_on_date_and_is_null_on_leap_days(result):
    releases = make_release_rows(
        *[
            ("cpi", "2019-02-28", "100"),
            ("cpi", "2020-02-28", "103"),
            ("cpi", "2020-02-29", "104"),
        ],
        *[
            ("m2", "2019-02-28", "0"),
            ("m2", "2020-02-28", "5"),
            ("fedfunds", "2020-02-28", "1"),
        ],
        ("unemployment", "2020-05-01", "4"),
    )
    columns = "observation_date cpi_yoy_change real_interest_rate m2_yoy_change"
    assert result(
        indicators.yearly_inflation_real_rate, columns, monthly_releases=releases
    ) == [
        ("2019-02-28", None, None, None),
        ("2020-02-28", 3, -2, None),
        ("2020-02-29", None, None, None),
    ]


def test_yield_curve_slope_forward_fills_yields_and_can_be_negative(result):
    quotes = make_quote_rows(
        ("treasury", "2010-01-01", "3"),
        ("treasury_2y", "2020-01-01", "3.5"),
        ("treasury", "2020-01-02", "."),
    )
    columns = "trade_date yield_curve_slope"
    assert result(indicators.yield_curve_spread, columns, daily_quotes=quotes) == [
        ("2010-01-01", None),
        ("2020-01-01", -0.5),
        ("2020-01-02", -0.5),
    ]


def test_single_class_fold_has_zero_precision_recall_f1_and_no_auc(result):
    score_rows = scores(
        "fold actual probability", (0, 1, 0.9), (0, 0, 0.9), (1, 0, 0.5), (None, 1, 0.1)
    )
    assert result(
        score_reports.cv_summary, "metric folds mean std", score_log=score_rows
    ) == [
        ("accuracy", 2, 0.75, 0.25),
        ("f1", 2, round(1 / 3, 9), round(1 / 3, 9)),
        ("precision", 2, 0.25, 0.25),
        ("recall", 2, 0.5, 0.5),
        ("roc_auc", 1, 0.5, 0),
    ]


def test_best_model_breaks_auc_ties_by_name_in_code_point_order(result):
    score_rows = scores(
        "model_name actual probability",
        *[("a", 1, 0.9), ("a", 0, 0.1), ("A", 1, 1.0)],
        *[("Z", 1, 0.5), ("Z", 1, 0.4), ("Z", 1, 0.3), ("Z", 0, 0.2)],
    )
    columns = "model_name n roc_auc accuracy baseline_accuracy lead_points"
    (best,) = result(score_reports.best_model, columns, score_log=score_rows)
    assert best == ("Z", 4, 1, 0.25, 0.75, -50)


def test_outcomes_are_settled_pending_or_unmatched(result):
    day_1, day_2, day_3 = (date(2020, 1, n) for n in (1, 2, 3))
    score_rows = scores(
        "trade_date probability actual",
        *[
            (day_1, 0.5, None),
            (day_1, 1.1, None),
            (day_2, 0.9, None),
            (day_3, 0.9, None),
        ],
        (day_1, 0.9, 1),
    )
    actual = result(
        score_reports.attach_outcomes,
        "score_id status outcome correct",
        score_log=score_rows + score_rows[:1],
        feature_history=make_history_rows("target", [0], [2]) * 2,
    )
    assert actual == [
        (0, "settled", 0, True),
        (1, "settled", 0, None),
        (2, "pending", None, None),
        (3, "unmatched", None, None),
    ]


def test_confidence_band_boundaries(result):
    score_rows = scores(
        "probability actual",
        (0.0, 0),
        (0.4, 1),
        (0.6, 1),
        (0.7, 0),
        (1.0, 1),
        (1.01, 1),
    )
    assert result(
        score_reports.confidence_bands,
        "band n share_pct accuracy",
        score_log=score_rows,
    ) == [
        ("gold", 1, 20, 0),
        ("stocks", 1, 20, 1),
        ("strong_gold", 1, 20, 1),
        ("uncertain", 2, 40, 0.5),
    ]
