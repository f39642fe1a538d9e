"""Column names, window sizes and date ranges shared by all jobs."""

from collections.abc import Sequence
from datetime import date

DATE_COL = "trade_date"
TARGET_COL = "target"

# Key columns that identify a time series or a single row within one.
MARKET_KEYS = ("market_id",)
SERIES_KEYS = ("market_id", "series")
FOLDER_KEYS = ("folder_id",)
STUDY_KEYS = ("study_id",)
STUDY_DAY_KEYS = ("study_id", DATE_COL)
MODEL_KEYS = ("model_name",)

# Mappings from input series name to feature table column.
CORE_SERIES = {"gold": "gold_price", "sp500": "sp500_price", "silver": "silver_price"}
OPTIONAL_SERIES = {
    "usd_index": "usd_index_value",
    "treasury": "treasury_yield",
    "nasdaq": "nasdaq_value",
    "vix": "vix_value",
    "oil": "oil_price",
}
DAILY_SERIES = CORE_SERIES | OPTIONAL_SERIES
MONTHLY_SERIES = {
    "cpi": "cpi_cpiaucsl",
    "unemployment": "unemployment_unrate",
    "fedfunds": "fedfunds_fedfunds",
    "m2": "m2_m2sl",
}

# Periods, windows and the forecast horizon are measured in rows, not calendar days.
RETURN_PERIODS = (5, 20, 60)
MOVING_AVERAGE_WINDOWS = (20,)
VOLATILITY_WINDOWS = (20, 60)
FORECAST_HORIZON = 90
TRADING_DAYS_PER_YEAR = 252

ASSETS = ("gold", "sp500", "silver", "oil")
LEVELS = tuple(DAILY_SERIES.values())
MACRO_COLUMNS = tuple(MONTHLY_SERIES.values())
DERIVED_COLUMNS = (
    "cpi_yoy_change",
    "real_interest_rate",
    "gold_silver_ratio",
    "yield_curve_slope",
)


def build_feature_columns(
    return_periods: Sequence[int], ma_windows: Sequence[int], vol_windows: Sequence[int]
) -> tuple[str, ...]:
    """Return the ordered feature column names for the given periods and windows."""
    return (
        *LEVELS,
        *(f"{asset}_return_{period}d" for asset in ASSETS for period in return_periods),
        *(f"{asset}_ma_{window}" for asset in ASSETS for window in ma_windows),
        *(f"{asset}_vol_{window}d" for asset in ASSETS for window in vol_windows),
        *MACRO_COLUMNS,
        *DERIVED_COLUMNS,
    )


FEATURE_COLUMNS = build_feature_columns(
    RETURN_PERIODS, MOVING_AVERAGE_WINDOWS, VOLATILITY_WINDOWS
)

# Default date range of a feature table, inclusive on both ends.
START_DATE = date(2006, 1, 3)
END_DATE = date(2024, 4, 11)

# Default train/test split boundaries; each period's end date is exclusive.
TRAIN_START_DATE = date(2006, 1, 1)
TEST_START_DATE = date(2017, 1, 1)
TEST_END_DATE = date(2021, 1, 1)

SEED = 42
