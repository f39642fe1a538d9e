"""DuckDB reference queries for the jobs in `panels`."""

from collections.abc import Mapping

from marketvane.columns import MONTHLY_SERIES, OPTIONAL_SERIES
from marketvane.plans.inputs_sql import (
    CORE_CTE,
    DAILY_CTES,
    MONTHLY_CTES,
    forward_fill,
    expand_template,
    build_query,
)


def join_series(
    calendar_table: str,
    readings_table: str,
    columns: Mapping[str, str],
    join_type: str = "LEFT",
) -> str:
    """Build a SELECT that adds one column per series to `calendar_table`, using one join each."""
    select_exprs = ", ".join(
        f"{series}.value AS {column}" for series, column in columns.items()
    )
    subquery_template = f"(SELECT * FROM {readings_table} WHERE series = '{{0}}' AND value IS NOT NULL) {{0}}"
    joins = expand_template(
        f"{join_type} JOIN {subquery_template} USING (market_id, trade_date)",
        columns,
        " ",
    )
    return f"SELECT days.*, {select_exprs} FROM {calendar_table} days {joins}"


_FFILL_BFILL_TEMPLATE = (
    f"coalesce({forward_fill('{0}')}, {forward_fill('{0}', 'backward')}) AS {{0}}"
)
_CALENDAR_SUBQUERY = "(SELECT market_id, trade_date FROM core)"

PANEL_CTES = f"""
    filled AS (
        SELECT * REPLACE ({expand_template(_FFILL_BFILL_TEMPLATE, OPTIONAL_SERIES.values())})
        FROM ({join_series("core", "daily", OPTIONAL_SERIES)})
        WINDOW w AS (PARTITION BY market_id ORDER BY trade_date),
            backward AS (PARTITION BY market_id ORDER BY trade_date DESC)),
    panel AS (SELECT * FROM filled WHERE trade_date BETWEEN '2006-01-03' AND '2024-04-11')"""

CORE_PANEL = build_query(DAILY_CTES, CORE_CTE, "SELECT * FROM core")

DAILY_PANEL = build_query(DAILY_CTES, CORE_CTE, PANEL_CTES, "SELECT * FROM panel")

DAILY_PANEL_ASOF = build_query(
    DAILY_CTES, CORE_CTE, join_series("core", "daily", OPTIONAL_SERIES, "ASOF LEFT")
)

MACRO_ASOF = build_query(
    DAILY_CTES,
    MONTHLY_CTES,
    CORE_CTE,
    join_series(_CALENDAR_SUBQUERY, "monthly", MONTHLY_SERIES, "ASOF LEFT"),
)

MACRO_EXACT = build_query(
    DAILY_CTES,
    MONTHLY_CTES,
    CORE_CTE,
    "matched AS (SELECT * FROM monthly SEMI JOIN core USING (market_id, trade_date))",
    join_series(_CALENDAR_SUBQUERY, "matched", MONTHLY_SERIES, "ASOF LEFT"),
)

_LATEST_PUBLISHED_EXPRS = ", ".join(
    f"arg_max(value, (known.trade_date, received_at, release_id)) FILTER (series = '{series}')"
    f" AS {column}"
    for series, column in MONTHLY_SERIES.items()
)

MACRO_AS_PUBLISHED = build_query(
    DAILY_CTES,
    MONTHLY_CTES,
    CORE_CTE,
    f"""SELECT core.market_id, core.trade_date, {_LATEST_PUBLISHED_EXPRS}
    FROM core LEFT JOIN release_lines known ON known.market_id = core.market_id
        AND value IS NOT NULL AND known.trade_date <= core.trade_date
        AND CAST(received_at AS DATE) <= core.trade_date
    GROUP BY ALL""",
)

DROPPED_OBSERVATIONS = build_query(
    DAILY_CTES,
    MONTHLY_CTES,
    CORE_CTE,
    """spans AS (
        SELECT market_id, min(trade_date) AS first_day, max(trade_date) AS last_day
        FROM core GROUP BY market_id)""",
    """fates AS (
        SELECT market_id, feed, series, trade_date, CASE
            WHEN core.trade_date IS NOT NULL THEN 'matched'
            WHEN trade_date BETWEEN first_day AND last_day THEN 'lost' ELSE 'outside' END AS fate
        FROM (SELECT *, 'daily' AS feed FROM daily UNION ALL SELECT *, 'monthly' FROM monthly)
        LEFT JOIN core USING (market_id, trade_date) LEFT JOIN spans USING (market_id)
        WHERE value IS NOT NULL)""",
    f"""SELECT market_id, feed, series, count(*) AS observations,
        {expand_template("count(*) FILTER (fate = '{0}') AS {0}", ["outside", "matched", "lost"])},
        min(trade_date) FILTER (fate = 'lost') AS first_lost,
        max(trade_date) FILTER (fate = 'lost') AS last_lost
    FROM fates GROUP BY ALL""",
)
