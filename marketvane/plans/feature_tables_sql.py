"""DuckDB reference queries for the jobs in `feature_tables`."""

from marketvane.columns import (
    ASSETS,
    FEATURE_COLUMNS,
    LEVELS,
    MACRO_COLUMNS,
    MONTHLY_SERIES,
    OPTIONAL_SERIES,
)
from marketvane.plans.ingestion_sql import FILE_CTES
from marketvane.plans.inputs_sql import (
    CORE_CTE,
    DAILY_CTES,
    MONTHLY_CTES,
    forward_fill,
    pct_change,
    expand_template,
    forward_pct_change,
    build_query,
    rolling_agg,
)
from marketvane.plans.panels_sql import PANEL_CTES, join_series

_MARKET_WINDOW = "WINDOW w AS (PARTITION BY market_id ORDER BY trade_date)"
_GOLD_WINS_EXPR = (
    f"CAST({forward_pct_change('gold', 90)} > {forward_pct_change('sp500', 90)} AS INT)"
)
_ROW_INFLATION_EXPR = f"100 * {pct_change('cpi_cpiaucsl', 12)}"
_ROLLING_FEATURE_EXPRS = ", ".join(
    [
        *(
            f"100 * {pct_change(a, n)} AS {a}_return_{n}d"
            for a in ASSETS
            for n in (5, 20, 60)
        ),
        *(f"{rolling_agg('avg', f'{a}_price', 20)} AS {a}_ma_20" for a in ASSETS),
        *(
            f"100 * sqrt(252) * {rolling_agg('stddev_samp', f'{a}_step', n)} AS {a}_vol_{n}d"
            for a in ASSETS
            for n in (20, 60)
        ),
    ]
)


def _build_features_cte(inflation_expr: str, slope_expr: str, label_expr: str) -> str:
    """Build the CTEs that derive `features` from the level and macro columns in `joined`."""
    return f"""
    padded AS (
        SELECT * REPLACE ({expand_template(forward_fill("{0}") + " AS {0}", MACRO_COLUMNS)}),
            {expand_template(forward_fill("{0}_price") + " AS {0}", ASSETS)}
        FROM joined {_MARKET_WINDOW}),
    stepped AS (
        SELECT *, {expand_template(pct_change("{0}", 1) + " AS {0}_step", ASSETS)} FROM padded {_MARKET_WINDOW}),
    features AS (
        SELECT market_id, trade_date, {", ".join(LEVELS)}, {_ROLLING_FEATURE_EXPRS}, {", ".join(MACRO_COLUMNS)},
            {inflation_expr} AS cpi_yoy_change,
            fedfunds_fedfunds - cpi_yoy_change AS real_interest_rate,
            gold_price / nullif(silver_price, 0) AS gold_silver_ratio,
            {slope_expr} AS yield_curve_slope,
            {label_expr} AS target
        FROM stepped {_MARKET_WINDOW})"""


_DEFAULT_FEATURE_CTES = f"""
    {CORE_CTE}, {PANEL_CTES},
    joined AS ({join_series("panel", "monthly", MONTHLY_SERIES)}),
    {_build_features_cte(_ROW_INFLATION_EXPR, "treasury_yield", f"coalesce({_GOLD_WINS_EXPR}, 0)")}
"""

FEATURE_TABLE = build_query(
    DAILY_CTES, MONTHLY_CTES, _DEFAULT_FEATURE_CTES, "SELECT * FROM features"
)

_STRICT_SERIES = OPTIONAL_SERIES | {"treasury_2y": "short"}
_LATEST_VALUE_TEMPLATE = "arg_max(value, period) FILTER (series = '{0}') AS {1}"

STRICT_FEATURE_TABLE = build_query(
    DAILY_CTES,
    MONTHLY_CTES,
    CORE_CTE,
    "kept AS (SELECT * FROM core WHERE trade_date BETWEEN '2006-01-03' AND '2024-04-11')",
    """known AS (
        SELECT kept.market_id, kept.trade_date, series, line.trade_date AS period,
            arg_max(value, (received_at, release_id)) AS value
        FROM kept JOIN release_lines line ON line.market_id = kept.market_id AND value IS NOT NULL
            AND greatest(line.trade_date, CAST(received_at AS DATE)) <= kept.trade_date
        GROUP BY 1, 2, 3, 4)""",
    f"""macro AS (
        SELECT market_id, trade_date,
            {", ".join(_LATEST_VALUE_TEMPLATE.format(*names) for names in MONTHLY_SERIES.items())}
        FROM known GROUP BY 1, 2)""",
    """yearly AS (
        SELECT market_id, trade_date,
            arg_max(100 * (this.value / past.value - 1), this.period) AS inflation
        FROM known this JOIN known past USING (market_id, trade_date, series)
        WHERE series = 'cpi' AND past.value != 0 AND year(past.period) = year(this.period) - 1
            AND strftime(past.period, '%m-%d') = strftime(this.period, '%m-%d')
        GROUP BY 1, 2)""",
    f"""joined AS (
        SELECT * FROM ({join_series("kept", "daily", _STRICT_SERIES, "ASOF LEFT")})
        LEFT JOIN macro USING (market_id, trade_date)
        LEFT JOIN yearly USING (market_id, trade_date))""",
    _build_features_cte("inflation", "treasury_yield - short", _GOLD_WINS_EXPR),
    "SELECT * FROM features",
)

FOLDER_FEATURE_TABLE = build_query(
    FILE_CTES,
    f"""newest AS (
        SELECT file_id, folder_id FROM files JOIN statuses USING (file_id)
        WHERE status = 'accepted'
            AND series IN {("gold", "sp500", "silver", *OPTIONAL_SERIES, *MONTHLY_SERIES)}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY folder_id, series ORDER BY received_at DESC, file_id DESC))""",
    "used AS (SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY folder_id) = 12)",
    """daily AS (
        SELECT folder_id AS market_id, series, trade_date, value
        FROM file_rows JOIN used USING (file_id) WHERE trade_date IS NOT NULL
        QUALIFY row_no = max(row_no) OVER (PARTITION BY file_id, trade_date))""",
    "monthly AS (SELECT * FROM daily)",
    _DEFAULT_FEATURE_CTES,
    "SELECT * RENAME (market_id AS folder_id) FROM features",
)

_BEFORE_CUTOFF_TEMPLATE = (
    "{0} AS (SELECT * FROM main.{0} WHERE received_at < '2024-01-01')"
)
_BEFORE_CUTOFF_CTES = expand_template(
    _BEFORE_CUTOFF_TEMPLATE, ["daily_quotes", "monthly_releases"]
)

REFRESHED_FEATURE_TABLE = build_query(
    f"refreshed AS ({FEATURE_TABLE})",
    f"stored AS ({build_query(_BEFORE_CUTOFF_CTES, f'SELECT * FROM ({FEATURE_TABLE})')})",
    """SELECT refreshed.*, CASE WHEN stored.target = refreshed.target THEN 'retained'
        WHEN stored.target IS NULL THEN 'inserted' ELSE 'relabelled' END AS change
    FROM refreshed LEFT JOIN stored USING (market_id, trade_date)""",
)

# Compare as text: Parquet statistics ignore NaN, and DuckDB would use them to evaluate `isnan`.
_NAN_TO_NULL_TEMPLATE = (
    "CASE WHEN CAST({0} AS VARCHAR) NOT LIKE '%nan' THEN {0} END AS {0}"
)

HISTORY_WITHOUT_NAN = f"SELECT study_id, trade_date, {expand_template(_NAN_TO_NULL_TEMPLATE, FEATURE_COLUMNS)}, target FROM feature_history"
