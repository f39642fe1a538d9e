"""DuckDB reference queries for the jobs in `ingestion`."""

from marketvane.columns import CORE_SERIES, MONTHLY_SERIES
from marketvane.operators.readings import QUOTE_FIELDS
from marketvane.plans.inputs_sql import (
    CORE_CTE,
    DAILY_CTES,
    MONTHLY_CTES,
    build_csv_ctes,
    expand_template,
    parse_iso_date,
    parse_number,
    build_query,
    parse_quote_date,
)


def _clean_number(text: str) -> str:
    return parse_number(f"translate({text}, ',%', '')")


FILE_CTES = f"""
    {build_csv_ctes("raw_files", "file_id")},
    files AS (SELECT *, series IN {tuple(MONTHLY_SERIES)} AS is_monthly FROM raw_files),
    date_columns AS (
        SELECT file_id, name AS date_column, column_no AS date_no,
            list_position(['Date', 'DATE', 'date', 'observation_date'], name) AS preference
        FROM headers JOIN files USING (file_id)
        WHERE is_first AND preference >= CASE WHEN is_monthly THEN 4 ELSE 1 END
        QUALIFY preference = min(preference) OVER (PARTITION BY file_id)),
    roles AS (
        SELECT file_id, series, is_monthly, column_no, name, is_first, CASE
            WHEN column_no = date_no THEN 'date'
            WHEN is_dropped THEN 'dropped'
            WHEN column_no = min(column_no) FILTER (name <> date_column AND NOT is_dropped)
                OVER (PARTITION BY file_id) THEN 'value'
            ELSE 'extra' END AS role
        FROM (
            SELECT *, NOT is_monthly AND name IN ('Open', 'High', 'Low', 'Vol.', 'Change %')
                AS is_dropped
            FROM headers JOIN files USING (file_id) JOIN date_columns USING (file_id))),
    file_columns AS (
        SELECT roles.*,
            count(*) FILTER (text <> '') AS filled_cells,
            bool_or(contains(text, '%')) AS has_percent,
            bool_or(text <> '' AND {_clean_number("text")} IS NULL) AS has_junk,
            bool_or(text IS NOT NULL AND {parse_iso_date("text")} IS NULL) AS has_bad_date
        FROM roles LEFT JOIN cells USING (file_id, column_no) GROUP BY ALL),
    statuses AS (
        SELECT file_id, CASE
            WHEN NOT bool_or(role = 'value') THEN 'no_value_column'
            WHEN bool_or(is_monthly AND role = 'date' AND has_bad_date) THEN 'bad_date'
            WHEN bool_or(NOT is_monthly AND role <> 'date' AND is_first
                AND has_percent AND has_junk) THEN 'bad_percent'
            ELSE 'accepted' END AS status
        FROM file_columns GROUP BY file_id),
    typed_cells AS (
        SELECT file_id, CAST(row_no AS INT) AS row_no, CAST(column_no AS INT) AS column_no,
            series, is_monthly, role, cells.name,
            max({parse_quote_date("text")}) FILTER (role = 'date')
                OVER (PARTITION BY file_id, row_no) AS trade_date,
            CASE WHEN is_monthly THEN {parse_number("text")}
                WHEN has_percent THEN {_clean_number("text")} / 100
                ELSE {_clean_number("text")} END AS value
        FROM cells JOIN file_columns USING (file_id, column_no) JOIN statuses USING (file_id)
        WHERE status = 'accepted' AND cells.is_first),
    file_rows AS (SELECT * FROM typed_cells WHERE role = 'value')"""

FILE_VALIDATION_RESULTS = build_query(
    FILE_CTES,
    """SELECT file_id, folder_id, series, date_column,
        (SELECT count(*) FROM data_rows WHERE data_rows.file_id = files.file_id) AS n_rows,
        coalesce(status, 'no_date_column') AS status
    FROM files LEFT JOIN date_columns USING (file_id) LEFT JOIN statuses USING (file_id)""",
)

FILE_COLUMNS = build_query(
    FILE_CTES,
    """SELECT file_id, CAST(column_no AS INT) AS column_no, name AS source_name, role,
        CASE role WHEN 'date' THEN 'date' WHEN 'dropped' THEN NULL
            ELSE series || '_' || lower(name) END AS standard_name,
        filled_cells
    FROM file_columns""",
)

DAILY_FILE_ROWS = build_query(
    FILE_CTES,
    """SELECT file_id, row_no, folder_id, series, trade_date, value
    FROM file_rows JOIN raw_files USING (file_id, series) WHERE NOT is_monthly""",
)

MONTHLY_FILE_ROWS = build_query(
    FILE_CTES,
    """SELECT file_id, row_no, folder_id, series, trade_date AS observation_date, value
    FROM file_rows JOIN raw_files USING (file_id, series) WHERE is_monthly""",
)

FILE_COLUMN_VALUES = build_query(
    FILE_CTES,
    """SELECT file_id, folder_id, series, column_no, series || '_' || lower(name) AS standard_name,
        row_no, trade_date, value
    FROM typed_cells JOIN raw_files USING (file_id, series) WHERE role IN ('value', 'extra')""",
)

CLEAN_QUOTES = build_query(
    f"""flagged AS (
        SELECT *, {expand_template("bool_or(contains({0}_text, '%')) OVER s AS {0}_percent", QUOTE_FIELDS)}
        FROM (SELECT DISTINCT * FROM daily_quotes) WINDOW s AS (PARTITION BY market_id, series))""",
    f"""SELECT line_id, market_id, series, {parse_quote_date("date_text")} AS trade_date,
        {expand_template(_clean_number("{0}_text") + " / if({0}_percent, 100, 1) AS {0}", QUOTE_FIELDS)},
        coalesce({expand_template("{0}_percent AND {0}_text <> '' AND {0} IS NULL", QUOTE_FIELDS, " OR ")},
            false) AS bad_percent
    FROM flagged""",
)

DAILY_READINGS = build_query(
    DAILY_CTES,
    """line_counts AS (
        SELECT market_id, series, trade_date, count(*) AS n_lines FROM quote_lines GROUP BY ALL)""",
    """SELECT market_id, series, trade_date, value, line_id, n_lines
    FROM daily JOIN line_counts USING (market_id, series, trade_date)""",
)

STAGE_COUNTS = build_query(
    DAILY_CTES,
    CORE_CTE,
    "kept AS (SELECT * FROM core WHERE trade_date BETWEEN '2006-01-03' AND '2024-04-11')",
    """stages AS (
        SELECT market_id, 'raw_rows' AS stage FROM daily_quotes
        UNION ALL SELECT market_id, 'distinct_lines' FROM quote_lines
        UNION ALL SELECT market_id, 'undated_lines' FROM quote_lines WHERE trade_date IS NULL
        UNION ALL SELECT market_id, 'readings' FROM daily
        UNION ALL SELECT market_id, 'series ' || series FROM daily
        UNION ALL SELECT market_id, 'trading_days' FROM core
        UNION ALL SELECT market_id, 'kept_days' FROM kept
        UNION ALL SELECT market_id, 'train_days' FROM kept WHERE year(trade_date) < 2017
        UNION ALL SELECT market_id, 'test_days' FROM kept
            WHERE year(trade_date) BETWEEN 2017 AND 2020)""",
    f"""SELECT market_id,
        count(*) FILTER (stage = 'raw_rows') AS raw_rows,
        count(*) FILTER (stage = 'distinct_lines') AS distinct_lines,
        count(*) FILTER (stage = 'undated_lines') AS undated_lines,
        count(*) FILTER (stage = 'readings') AS readings,
        {expand_template("count(*) FILTER (stage = 'series {0}') AS {0}_days", CORE_SERIES)},
        count(*) FILTER (stage = 'trading_days') AS trading_days,
        count(*) FILTER (stage = 'kept_days') AS kept_days,
        count(*) FILTER (stage = 'train_days') AS train_days,
        count(*) FILTER (stage = 'test_days') AS test_days
    FROM stages GROUP BY market_id""",
)

MACRO_REVISIONS = build_query(
    MONTHLY_CTES,
    """stored AS (
        SELECT * FROM release_lines WHERE received_at < '2024-01-01'
        QUALIFY 1 = row_number() OVER (
            PARTITION BY market_id, series, trade_date
            ORDER BY received_at DESC, release_id DESC))""",
    """SELECT market_id, series, trade_date AS observation_date, monthly.value, monthly.release_id,
        stored.value AS previous_value,
        CASE WHEN stored.release_id = monthly.release_id THEN 'unchanged'
            WHEN stored.release_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM monthly LEFT JOIN stored USING (market_id, series, trade_date)""",
)
