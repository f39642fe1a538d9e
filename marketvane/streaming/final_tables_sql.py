"""DuckDB reference queries for each streaming job's output after all input is processed."""

from marketvane.columns import DAILY_SERIES, LEVELS
from marketvane.plans.indicators_sql import SERIES_FEATURE_CTES
from marketvane.plans.inputs_sql import (
    DAILY_CTES,
    SCORES_CTE,
    build_scoring_cte,
    build_confusion_aggs,
    build_query,
)
from marketvane.plans.predictions_sql import SCORED_REQUEST_CTES

CURRENT_READINGS = build_query(
    DAILY_CTES, "SELECT market_id, series, trade_date, value, line_id FROM daily"
)

LATEST_FEATURES = build_query(
    SERIES_FEATURE_CTES,
    """SELECT * FROM features
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY market_id, series)""",
)

_LEVEL_PIVOT_EXPRS = ", ".join(
    f"max(value) FILTER (series = '{s}') AS {c}" for s, c in DAILY_SERIES.items()
)

LIVE_SIGNALS = build_query(
    DAILY_CTES,
    f"""newest AS (
        SELECT * FROM daily WHERE value IS NOT NULL AND series IN {tuple(DAILY_SERIES)}
        QUALIFY trade_date = max(trade_date) OVER (PARTITION BY market_id, series))""",
    f"""markets AS (
        SELECT market_id, max(trade_date) AS newest_date, min(trade_date) AS oldest_date, {_LEVEL_PIVOT_EXPRS}
        FROM newest GROUP BY market_id HAVING count(*) = 8)""",
    build_scoring_cte("scored", "markets", "market_id", LEVELS, "0"),
    """SELECT market_id, newest_date, oldest_date, p_gold,
        if(p_gold > 0.5, 'Gold', 'Stocks') AS prediction
    FROM markets JOIN scored USING (market_id)""",
)

HOURLY_REQUESTS = build_query(
    SCORED_REQUEST_CTES,
    """SELECT CAST(received_at AS DATE) AS request_date,
        CAST(hour(received_at) AS INT) AS request_hour,
        count(*) AS requests, count(p_gold) AS scored, count(*) - count(p_gold) AS rejected,
        count(*) FILTER (p_gold > 0.5) AS gold_wins, avg(p_gold) AS mean_p_gold
    FROM requests LEFT JOIN scored USING (request_id) GROUP BY 1, 2""",
)

MONTHLY_ACCURACY = build_query(
    SCORES_CTE,
    f"""SELECT model_name, CAST(date_trunc('month', trade_date) AS DATE) AS month_start,
        {build_confusion_aggs("probability >= 0.4")}
    FROM scores GROUP BY 1, 2""",
)
