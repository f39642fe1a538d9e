"""DuckDB reference queries for the jobs in `indicators`."""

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
from marketvane.plans.panels_sql import join_series

_SERIES_WINDOW = "WINDOW w AS (PARTITION BY market_id, series ORDER BY trade_date)"
_MARKET_WINDOW = "WINDOW w AS (PARTITION BY market_id ORDER BY trade_date)"
_UPDATE_WINDOW = """WINDOW w AS (
    PARTITION BY market_id, series ORDER BY trade_date, received_at, line_id)"""

SERIES_FEATURE_CTES = f"""
    {DAILY_CTES},
    padded AS (SELECT *, {forward_fill("value")} AS p FROM daily {_SERIES_WINDOW}),
    stepped AS (SELECT *, {pct_change("p", 1)} AS step FROM padded {_SERIES_WINDOW}),
    features AS (
        SELECT market_id, series, trade_date, value,
            {expand_template(f"100 * {pct_change('p', '{0}')} AS return_{{0}}d", [5, 20, 60])},
            {rolling_agg("avg", "value", 20)} AS ma_20,
            100 * sqrt(252) * {rolling_agg("stddev_samp", "step", 20)} AS vol_20d,
            100 * sqrt(252) * {rolling_agg("stddev_samp", "step", 60)} AS vol_60d
        FROM stepped {_SERIES_WINDOW})"""

_PRICE_CTES = f"""
    {DAILY_CTES}, {CORE_CTE},
    prices AS (
        SELECT *, {forward_fill("gold_price")} AS gold, {forward_fill("sp500_price")} AS sp500
        FROM core {_MARKET_WINDOW})"""

FILLED_SERIES = build_query(
    DAILY_CTES,
    "known AS (SELECT * FROM daily WHERE value IS NOT NULL)",
    """earliest AS (
        SELECT market_id, series, min(trade_date) AS day, arg_min(value, trade_date) AS value
        FROM known GROUP BY ALL)""",
    """SELECT market_id, series, daily.trade_date, daily.value, known.value AS forward_filled,
        coalesce(known.value, earliest.value) AS filled,
        coalesce(known.trade_date, earliest.day) AS source_date
    FROM daily ASOF LEFT JOIN known USING (market_id, series, trade_date)
    LEFT JOIN earliest USING (market_id, series)""",
)

RETURNS = build_query(
    SERIES_FEATURE_CTES,
    "SELECT market_id, series, trade_date, return_5d, return_20d, return_60d FROM features",
)

MOVING_AVERAGES = build_query(
    SERIES_FEATURE_CTES,
    """SELECT market_id, series, trade_date, value, ma_20,
        CASE WHEN round(ma_20, 14) <> 0 THEN value / ma_20 END AS price_to_ma
    FROM features""",
)

VOLATILITIES = build_query(
    SERIES_FEATURE_CTES,
    "SELECT market_id, series, trade_date, vol_20d, vol_60d FROM features",
)

INTRADAY_FEATURES = build_query(
    DAILY_CTES,
    f"""updates AS (
        SELECT *, {pct_change("value", 1)} AS step FROM quote_lines
        WHERE trade_date IS NOT NULL AND value IS NOT NULL {_UPDATE_WINDOW})""",
    f"""SELECT line_id, market_id, series, row_number() OVER w AS row_no, value AS price,
        {expand_template(f"100 * {pct_change('value', '{0}')} AS return_{{0}}", [5, 20, 60])},
        {rolling_agg("avg", "value", 20)} AS ma_20,
        100 * {rolling_agg("stddev_samp", "step", 20)} AS vol_20,
        100 * {rolling_agg("stddev_samp", "step", 60)} AS vol_60,
        {forward_pct_change("value", 90)} AS forward_return
    FROM updates {_UPDATE_WINDOW}""",
)

YEARLY_INFLATION = build_query(
    MONTHLY_CTES,
    f"""months AS (
        SELECT market_id, trade_date,
            {expand_template("max(value) FILTER (series = '{0}') AS {0}", ["cpi", "fedfunds", "m2"])}
        FROM monthly WHERE series IN ('cpi', 'fedfunds', 'm2') GROUP BY ALL)""",
    """SELECT this.market_id, this.trade_date AS observation_date,
        100 * (this.cpi / nullif(past.cpi, 0) - 1) AS cpi_yoy_change,
        this.fedfunds - cpi_yoy_change AS real_interest_rate,
        100 * (this.m2 / nullif(past.m2, 0) - 1) AS m2_yoy_change
    FROM months this LEFT JOIN months past ON past.market_id = this.market_id
        AND year(past.trade_date) = year(this.trade_date) - 1
        AND strftime(past.trade_date, '%m-%d') = strftime(this.trade_date, '%m-%d')""",
)

_YIELD_COLUMNS = {"treasury": "long_yield", "treasury_2y": "short_yield"}

YIELD_SPREAD = build_query(
    DAILY_CTES,
    f"""quoted AS (
        SELECT DISTINCT market_id, trade_date FROM daily WHERE series IN {tuple(_YIELD_COLUMNS)})""",
    f"""SELECT *, long_yield - short_yield AS yield_curve_slope
    FROM ({join_series("quoted", "daily", _YIELD_COLUMNS, "ASOF LEFT")})""",
)

OUTPERFORMANCE_LABELS = build_query(
    _PRICE_CTES,
    f"""ahead AS (
        SELECT market_id, trade_date, {forward_pct_change("gold", 90)} AS gold_forward,
            {forward_pct_change("sp500", 90)} AS sp500_forward
        FROM prices {_MARKET_WINDOW})""",
    """SELECT *, CAST(gold_forward > sp500_forward AS INT) AS target
    FROM ahead WHERE gold_forward IS NOT NULL AND sp500_forward IS NOT NULL""",
)

INCREASE_LABELS = build_query(
    SERIES_FEATURE_CTES,
    f"""SELECT market_id, series, trade_date, {forward_pct_change("p", 90)} AS forward_return,
        CASE WHEN forward_return > 0 THEN 1 ELSE 0 END AS target
    FROM padded {_SERIES_WINDOW}""",
)

_GOLD_WINS_TEMPLATE = (
    f"{forward_pct_change('gold', '{0}')} > {forward_pct_change('sp500', '{0}')}"
)

HORIZON_LABELS = build_query(
    _PRICE_CTES,
    f"""SELECT market_id, trade_date,
        {expand_template(f"CAST({_GOLD_WINS_TEMPLATE} AS INT) AS target_{{0}}", [30, 90, 180, 365])}
    FROM prices {_MARKET_WINDOW}""",
)
