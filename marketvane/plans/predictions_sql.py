"""DuckDB reference queries for the jobs in `predictions`."""

from marketvane.columns import FEATURE_COLUMNS, LEVELS
from marketvane.plans.inputs_sql import (
    HISTORY_CTE,
    REQUEST_CTES,
    format_prediction_columns,
    build_csv_ctes,
    build_scoring_cte,
    expand_template,
    parse_number,
    build_query,
)

SCORED_REQUEST_CTES = f"""
    {REQUEST_CTES}, {build_scoring_cte("scored", "valid_requests", "request_id", LEVELS, "0")}"""

_UPLOAD_CTES = f"""
    {build_csv_ctes("scenario_uploads", "upload_id")},
    uploads AS (
        SELECT upload_id, concat_ws(',',
            {expand_template("CASE WHEN count(*) FILTER (name = '{0}') = 0 THEN '{0}' END", LEVELS)})
            AS missing_columns
        FROM scenario_uploads LEFT JOIN headers USING (upload_id) GROUP BY upload_id),
    upload_levels AS (
        SELECT upload_id, CAST(row_no AS INT) AS row_no,
            {expand_template("max(value) FILTER (name = '{0}') AS {0}", LEVELS)}
        FROM (SELECT *, {parse_number("text")} AS value FROM cells WHERE is_first)
        JOIN uploads USING (upload_id) WHERE missing_columns = '' GROUP BY ALL),
    upload_rows AS (
        SELECT upload_id, row_no,
            concat_ws(',', {expand_template("CASE WHEN {0} IS NULL THEN '{0}' END", LEVELS)}) AS bad_fields,
            {", ".join(LEVELS)}
        FROM upload_levels),
    scorable AS (SELECT * FROM upload_rows WHERE bad_fields = ''),
    {build_scoring_cte("scored", "scorable", "upload_id, row_no", LEVELS, "0")}"""

REQUEST_VALIDATION_RESULTS = build_query(
    REQUEST_CTES,
    f"""SELECT request_id,
        CASE WHEN bad_fields = '' THEN 'valid' WHEN is_object THEN 'invalid' ELSE 'malformed' END
            AS status,
        bad_fields, {", ".join(LEVELS)}
    FROM requests""",
)

MODEL_INPUTS = build_query(
    REQUEST_CTES,
    f"""SELECT request_id, (
        SELECT list(CASE feature {expand_template("WHEN '{0}' THEN {0}", LEVELS, " ")} ELSE 0 END
            ORDER BY feature_pos)
        FROM model_features) AS features
    FROM valid_requests""",
)

REQUEST_PREDICTIONS = build_query(
    SCORED_REQUEST_CTES, f"SELECT *, {format_prediction_columns('p_gold')} FROM scored"
)

FILL_COMPARISON = build_query(
    SCORED_REQUEST_CTES,
    build_scoring_cte("at_mean", "valid_requests", "request_id", LEVELS, "NULL"),
    """SELECT request_id, at_mean.p_gold AS p_mean_fill, scored.p_gold AS p_zero_fill,
        if(p_mean_fill > 0.5, 'Gold', 'Stocks') AS prediction,
        (p_mean_fill > 0.5) <> (p_zero_fill > 0.5) AS flipped
    FROM at_mean JOIN scored USING (request_id)""",
)

UPLOAD_ROWS = build_query(_UPLOAD_CTES, "SELECT * FROM upload_rows")

UPLOAD_PREDICTIONS = build_query(
    _UPLOAD_CTES, f"SELECT *, {format_prediction_columns('p_gold')} FROM scored"
)

UPLOAD_SUMMARY = build_query(
    _UPLOAD_CTES,
    """SELECT upload_id, if(missing_columns = '', 'completed', 'failed') AS status,
        missing_columns, count(row_no) AS n_rows, count(p_gold) AS scored,
        n_rows - count(p_gold) AS rejected, count(*) FILTER (p_gold > 0.5) AS gold_wins
    FROM uploads LEFT JOIN data_rows USING (upload_id) LEFT JOIN scored USING (upload_id, row_no)
    GROUP BY 1, 2, 3""",
)

FEATURE_ROW_SCORES = build_query(
    HISTORY_CTE,
    build_scoring_cte(
        "scored", "history", "study_id, trade_date", FEATURE_COLUMNS, "NULL"
    ),
    """SELECT *, CAST(p_gold > 0.5 AS INT) AS prediction_label,
        greatest(p_gold, 1 - p_gold) AS prediction_score
    FROM scored""",
)

LOGGED_PREDICTIONS = f"""
    SELECT DISTINCT score_id, {format_prediction_columns("probability")}
    FROM score_log WHERE probability BETWEEN 0 AND 1"""
