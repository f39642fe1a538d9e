"""DuckDB reference queries for the jobs in `profiles`."""

from marketvane.columns import CORE_SERIES, DERIVED_COLUMNS, FEATURE_COLUMNS
from marketvane.operators.exploration import INDEXES
from marketvane.plans.inputs_sql import (
    HISTORY_CTE,
    VIX_REGIME_EXPR,
    expand_template,
    build_query,
)

_UNPIVOT_CTES = f"""
    {HISTORY_CTE},
    cells AS (
        SELECT * FROM history
        UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURE_COLUMNS)})))"""

_CLASS_COUNT_EXPRS = "count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives"

_CLASS_BALANCE_EXPRS = """100 * positives / nullif(positives + negatives, 0) AS positive_pct,
    CASE WHEN positive_pct BETWEEN 40 AND 60 THEN 'Good'
        WHEN positive_pct IS NOT NULL THEN 'Acceptable' END AS balance"""

_INDEX_EXPRS = ", ".join(
    f"100 * {price_col} / nullif(first_value({price_col}) OVER w, 0) AS {index_col}"
    for index_col, price_col in INDEXES.items()
)

_REBASED_CTE = f"""
    rebased AS (
        SELECT study_id, trade_date, {_INDEX_EXPRS} FROM history
        WINDOW w AS (PARTITION BY study_id ORDER BY trade_date))"""


def _build_correlations_cte(group_keys: str) -> str:
    return f"""
    correlations AS (
        SELECT {group_keys}, count(*) AS pairs, CASE WHEN min(value) < max(value)
            AND min(target) < max(target) THEN corr(value, target) END AS correlation
        FROM cells WHERE value IS NOT NULL AND target IN (0, 1) GROUP BY ALL HAVING pairs > 100)"""


def _build_ranking_cte(side: str, sort_order: str, partition_clause: str = "") -> str:
    return f"""
    {side} AS (
        SELECT '{side}' AS side, *, CAST(row_number() OVER (
            {partition_clause} ORDER BY round(correlation, 9) {sort_order}, feature) AS INT) AS rank
        FROM correlations WHERE correlation IS NOT NULL)"""


QUALITY_REPORT = build_query(
    HISTORY_CTE,
    f"""SELECT study_id, count(*) AS n_rows, 40 AS n_features,
        min(trade_date) AS first_date, max(trade_date) AS last_date, {_CLASS_COUNT_EXPRS}, {_CLASS_BALANCE_EXPRS},
        {expand_template("CAST(count({0}) < n_rows AS INT)", FEATURE_COLUMNS, " + ")} AS features_with_gaps,
        {expand_template("min({0}_price) AS {0}_min, max({0}_price) AS {0}_max", CORE_SERIES)},
        (last_date - first_date) / CAST(365.25 AS DOUBLE) AS years,
        CAST(floor(years * 252) AS BIGINT) AS expected_days,
        100 * n_rows / nullif(expected_days, 0) AS coverage_pct
    FROM history GROUP BY study_id""",
)

EXPLORATION_REPORT = build_query(
    _UNPIVOT_CTES,
    _REBASED_CTE,
    _build_correlations_cte("study_id, feature"),
    _build_ranking_cte("highest", "DESC", "PARTITION BY study_id"),
    _build_ranking_cte("lowest", "ASC", "PARTITION BY study_id"),
    f"""studies AS (
        SELECT study_id, 1 AS rank, max(trade_date) AS trade_date, count(*) AS n_rows, {_CLASS_COUNT_EXPRS}
        FROM history GROUP BY study_id)""",
    """SELECT study_id, n_rows, positives AS gold_wins, negatives AS stock_wins,
        gold_index, sp500_index, usd_index,
        highest.feature AS top_feature, highest.correlation AS top_correlation,
        lowest.feature AS bottom_feature, lowest.correlation AS bottom_correlation
    FROM studies JOIN rebased USING (study_id, trade_date)
    LEFT JOIN highest USING (study_id, rank) LEFT JOIN lowest USING (study_id, rank)""",
)

YEARLY_BALANCE = build_query(
    HISTORY_CTE,
    f"""SELECT study_id, CAST(year(trade_date) AS INT) AS year, {_CLASS_COUNT_EXPRS},
        count(*) - positives - negatives AS unlabelled, {_CLASS_BALANCE_EXPRS}
    FROM history GROUP BY 1, 2""",
)

MISSING_VALUES = build_query(
    _UNPIVOT_CTES,
    """gaps AS (
        SELECT study_id, feature AS column_name, count(*) - count(value) AS missing,
            100 * missing / count(*) AS missing_pct
        FROM (
            SELECT study_id, feature, value FROM cells
            UNION ALL SELECT study_id, 'target', target FROM history)
        GROUP BY 1, 2)""",
    """SELECT *, CAST(row_number() OVER (
        PARTITION BY study_id ORDER BY missing DESC, column_name) AS INT) AS rank
    FROM gaps WHERE missing > 0""",
)

CATEGORY_COMPLETENESS = build_query(
    _UNPIVOT_CTES,
    f"""categories(category, pattern) AS (VALUES
        ('price', '_price$'), ('return', 'return'), ('average', '_ma_'), ('volatility', '_vol_'),
        ('macro', 'cpi|unemployment|fedfunds|m2|oil|usd|vix|treasury|nasdaq'),
        ('derived', '{"|".join(DERIVED_COLUMNS)}'))""",
    """days AS (
        SELECT study_id, trade_date, category, count(*) AS width, width - count(value) AS gaps
        FROM cells JOIN categories ON regexp_matches(feature, pattern) GROUP BY 1, 2, 3)""",
    """SELECT study_id, category, CAST(max(width) AS INT) AS n_features,
        CAST(sum(gaps) AS BIGINT) AS missing_cells, 100 * sum(gaps) / sum(width) AS missing_pct,
        count(*) FILTER (gaps = 0) AS complete_rows
    FROM days GROUP BY 1, 2""",
)

LABEL_CORRELATIONS = build_query(
    _UNPIVOT_CTES,
    _build_correlations_cte("study_id, feature"),
    "SELECT * FROM correlations",
)

EXTREME_CORRELATIONS = build_query(
    _UNPIVOT_CTES,
    _build_correlations_cte("feature"),
    _build_ranking_cte("highest", "DESC"),
    _build_ranking_cte("lowest", "ASC"),
    """SELECT side, rank, feature, correlation, if(correlation > 0, 'Gold', 'Stocks') AS favours
    FROM (SELECT * FROM highest UNION ALL SELECT * FROM lowest) WHERE rank <= 10""",
)

FIRST_ROWS = """
    SELECT study_id,
        CAST(row_number() OVER (PARTITION BY study_id ORDER BY trade_date) AS INT) AS row_no,
        * EXCLUDE (study_id)
    FROM (SELECT DISTINCT * FROM feature_history) QUALIFY row_no <= 5"""

REBASED_PRICES = build_query(HISTORY_CTE, _REBASED_CTE, "SELECT * FROM rebased")

SIGNAL_RUNS = build_query(
    HISTORY_CTE,
    """islands AS (
        SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY trade_date)
            - row_number() OVER (PARTITION BY study_id, target ORDER BY trade_date) AS island
        FROM history WHERE target IN (0, 1))""",
    """SELECT study_id, trade_date, gold_price, if(target = 1, 'bullish', 'bearish') AS signal,
        min(trade_date) OVER run AS run_start, count(*) OVER run AS run_rows
    FROM islands WINDOW run AS (PARTITION BY study_id, target, island)""",
)

INDICATOR_PANEL = build_query(
    _UNPIVOT_CTES,
    """SELECT study_id, trade_date, split_part(feature, '_', 1) AS indicator, value FROM cells
    WHERE feature IN ('fedfunds_fedfunds', 'unemployment_unrate', 'vix_value', 'cpi_cpiaucsl')""",
)

REGIME_OUTCOMES = build_query(
    HISTORY_CTE,
    f"""regimes AS (
        SELECT study_id, {VIX_REGIME_EXPR} AS regime, count(*) AS days,
            count(*) FILTER (target = 1) AS gold_wins
        FROM history WHERE target IN (0, 1) GROUP BY ALL)""",
    """SELECT *, 100 * gold_wins / days AS win_pct,
        100 * days / sum(days) OVER (PARTITION BY study_id) AS share_pct
    FROM regimes""",
)
