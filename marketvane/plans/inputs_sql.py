"""Parts that the DuckDB statements of several jobs share.

The statements expect each input table as a view under its name. They are written for plainness,
with joins and whole-table windows, so that they check the jobs by a different route.
"""

from collections.abc import Iterable

from marketvane.columns import FEATURE_COLUMNS, LEVELS


def build_query(*parts: str) -> str:
    """A statement from common table expressions and, last, the final select."""
    return f"WITH {', '.join(parts[:-1])} {parts[-1]}"


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """The template once for each name, which stands wherever the template has `{0}`."""
    return separator.join(template.format(name) for name in names)


def parse_number(text: str) -> str:
    """The finite decimal that `text` spells, or null."""
    shape = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    value = f"TRY_CAST(trim({text}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, {shape}) AND isfinite({value}) THEN {value} END"


def parse_iso_date(text: str) -> str:
    """The day that `text` spells as year, month and day, or null."""
    return _parse_date(text, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d")


def parse_quote_date(text: str) -> str:
    """The day that `text` spells in either form of the daily feed, or null."""
    month_first = _parse_date(text, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")
    return f"coalesce({parse_iso_date(text)}, {month_first})"


def forward_fill(value: str, window: str = "w") -> str:
    """The last non-null value up to the current row."""
    return f"last_value({value} IGNORE NULLS) OVER ({window} ROWS UNBOUNDED PRECEDING)"


def pct_change(value: str, rows: int | str) -> str:
    """The fractional change over earlier rows of the window `w`."""
    return f"({value} / nullif(lag({value}, {rows}) OVER w, 0) - 1)"


def forward_pct_change(value: str, rows: int | str) -> str:
    """The fractional change over later rows of the window `w`."""
    return f"(lead({value}, {rows}) OVER w / nullif({value}, 0) - 1)"


def rolling_agg(aggregate: str, value: str, rows: int) -> str:
    """An aggregate of the last rows of the window `w`, or null unless all have a value."""
    frame = f"OVER (w ROWS {rows - 1} PRECEDING)"
    return f"CASE WHEN count({value}) {frame} = {rows} THEN {aggregate}({value}) {frame} END"


def build_csv_ctes(table: str, key: str) -> str:
    """`headers`, `data_rows`, and `cells` with one row per data row and header cell."""
    return f"""
    csv_lines AS (
        SELECT {key}, unnest(kept) AS line, generate_subscripts(kept, 1) - 1 AS row_no
        FROM (
            SELECT {key}, list_filter(
                regexp_split_to_array(regexp_replace(csv_text, '^\\x{{FEFF}}', ''), '\\r?\\n'),
                lambda line: line <> '') AS kept
            FROM {table})),
    csv_fields AS (
        SELECT {key}, row_no, column_no,
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END AS text
        FROM (
            SELECT {key}, row_no, unnest(fields) AS field,
                generate_subscripts(fields, 1) AS column_no
            FROM (
                SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
                FROM csv_lines))),
    headers AS (
        SELECT {key}, column_no, text AS name,
            column_no = min(column_no) OVER (PARTITION BY {key}, text) AS is_first
        FROM csv_fields WHERE row_no = 0),
    data_rows AS (SELECT {key}, row_no FROM csv_lines WHERE row_no > 0),
    cells AS (
        SELECT {key}, row_no, column_no, name, is_first, coalesce(text, '') AS text
        FROM data_rows JOIN headers USING ({key})
        LEFT JOIN csv_fields USING ({key}, row_no, column_no))"""


def build_scoring_cte(
    name: str, source: str, keys: str, given: Iterable[str], fill: str
) -> str:
    """`name`: the deployed model's `p_gold` per row of `source`, with `fill` for the rest."""
    values = expand_template("WHEN '{0}' THEN {0}", given, " ")
    return f"""
    {name}_inputs AS (
        SELECT {keys}, list(coalesce(
            (CASE feature {values} ELSE {fill} END - center) / spread, 0) ORDER BY feature_pos) AS z
        FROM {source}, model_features GROUP BY ALL),
    {name} AS (
        WITH RECURSIVE nodes AS (
            SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place,
                unnest(nodes, max_depth := 2)
            FROM model_trees),
        walk AS (
            SELECT {keys}, tree_id, 0 AS place FROM {name}_inputs, model_trees
            UNION ALL
            SELECT {keys}, tree_id,
                CASE WHEN z[feature_pos + 1] <= threshold THEN left_child ELSE right_child END
            FROM walk JOIN nodes USING (tree_id, place) JOIN model_features USING (feature)
            JOIN {name}_inputs USING ({keys}))
        SELECT {keys}, avg(probability) AS p_gold
        FROM walk JOIN nodes USING (tree_id, place) GROUP BY ALL)"""


def format_prediction_columns(p_gold: str) -> str:
    """The four texts that users see for a probability."""
    side = f"CASE WHEN {p_gold} > 0.5 THEN 'Gold' ELSE 'Stocks' END"
    return f"""{side} AS prediction,
        printf('%.1f%%', {p_gold} * 100) AS probability_gold,
        printf('%.1f%%', (1 - {p_gold}) * 100) AS probability_stocks,
        {side} || ' will outperform' AS winner"""


def build_confusion_aggs(flagged: str) -> str:
    """Aggregates: `n`, the four outcome counts and the four rates."""
    return f"""count(*) AS n,
        count(*) FILTER (actual = 1 AND {flagged}) AS tp,
        count(*) FILTER (actual = 0 AND {flagged}) AS fp,
        count(*) FILTER (actual = 1 AND NOT {flagged}) AS fn,
        count(*) FILTER (actual = 0 AND NOT {flagged}) AS tn,
        (tp + tn) / n AS accuracy,
        coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""


def _parse_date(text: str, shape: str, layout: str) -> str:
    day = f"CAST(try_strptime(trim({text}, ' '), '{layout}') AS DATE)"
    return f"CASE WHEN regexp_full_match({text}, ' *{shape} *') AND year({day}) > 0 THEN {day} END"


DAILY_CTES = f"""
    quote_lines AS (
        SELECT DISTINCT line_id, market_id, series, received_at,
            {parse_quote_date("date_text")} AS trade_date,
            {parse_number("replace(price_text, ',', '')")} AS value
        FROM daily_quotes),
    daily AS (
        SELECT * FROM quote_lines WHERE trade_date IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY market_id, series, trade_date ORDER BY received_at DESC, line_id DESC))"""

MONTHLY_CTES = f"""
    release_lines AS (
        SELECT DISTINCT release_id, market_id, series, received_at,
            {parse_iso_date("observation_date")} AS trade_date, {parse_number("value_text")} AS value
        FROM monthly_releases),
    monthly AS (
        SELECT * FROM release_lines WHERE trade_date IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY market_id, series, trade_date
            ORDER BY received_at DESC, release_id DESC))"""

CORE_CTE = """
    core AS (
        SELECT market_id, trade_date,
            gold.value AS gold_price, sp500.value AS sp500_price, silver.value AS silver_price
        FROM daily gold
        JOIN daily sp500 USING (market_id, trade_date)
        JOIN daily silver USING (market_id, trade_date)
        WHERE gold.series = 'gold' AND sp500.series = 'sp500' AND silver.series = 'silver')"""

HISTORY_CTE = f"""
    history AS (
        SELECT DISTINCT study_id, trade_date,
            {expand_template("CASE WHEN isfinite({0}) THEN {0} END AS {0}", FEATURE_COLUMNS)}, target
        FROM feature_history)"""

ALL_FEATURES_NOT_NULL = expand_template("{0} IS NOT NULL", FEATURE_COLUMNS, " AND ")

VIX_REGIME_EXPR = """CASE WHEN vix_value > 30 THEN 'crisis' WHEN vix_value >= 15 THEN 'normal'
    WHEN vix_value < 15 THEN 'calm' ELSE 'unknown' END"""

SCORES_CTE = """
    scores AS (
        SELECT DISTINCT * FROM score_log WHERE actual IN (0, 1) AND probability BETWEEN 0 AND 1)"""

REQUEST_CTES = f"""
    payloads AS (
        SELECT DISTINCT request_id, received_at, CASE WHEN json_valid(payload) THEN
            CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object
        FROM predict_requests),
    payload_fields AS (
        SELECT request_id, field.key AS name, {parse_number("(field.value ->> '$')")} AS value
        FROM payloads, json_each(object) field
        QUALIFY 1 = row_number() OVER (PARTITION BY request_id, field.key ORDER BY field.id DESC)),
    request_levels AS (
        SELECT request_id, received_at, object IS NOT NULL AS is_object,
            {expand_template("max(value) FILTER (name = '{0}') AS {0}", LEVELS)}
        FROM payloads LEFT JOIN payload_fields USING (request_id) GROUP BY ALL),
    requests AS (
        SELECT *, CASE WHEN is_object THEN concat_ws(',',
            {expand_template("CASE WHEN {0} IS NULL THEN '{0}' END", LEVELS)}) END AS bad_fields
        FROM request_levels),
    valid_requests AS (SELECT * FROM requests WHERE bad_fields = '')"""
