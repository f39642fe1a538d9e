"""DuckDB reference queries for the jobs in `datasets`."""

from marketvane.columns import FEATURE_COLUMNS
from marketvane.plans.inputs_sql import (
    ALL_FEATURES_NOT_NULL,
    HISTORY_CTE,
    expand_template,
    build_query,
)

_SPLIT_CTES = f"""
    {HISTORY_CTE},
    split AS (
        SELECT *, if(year(trade_date) < 2017, 'train', 'test') AS split,
            coalesce(target IN (0, 1), false) AND {ALL_FEATURES_NOT_NULL} AS usable
        FROM history WHERE year(trade_date) BETWEEN 2006 AND 2020)"""

_TRAIN_AGG_TEMPLATE = "({0}) FILTER (split = 'train') OVER ()"
_STDDEV_TEMPLATE = f"if(min{_TRAIN_AGG_TEMPLATE} < max{_TRAIN_AGG_TEMPLATE}, stddev_pop{_TRAIN_AGG_TEMPLATE}, 1)"

TIME_SPLIT = build_query(
    _SPLIT_CTES, "SELECT study_id, trade_date, split, target FROM split WHERE usable"
)

PURGED_SPLIT = build_query(
    _SPLIT_CTES,
    """SELECT study_id, trade_date,
        if(split = 'train' AND 90 >= row_number() OVER (
            PARTITION BY study_id, split ORDER BY trade_date DESC), 'purged', split) AS split,
        usable
    FROM split""",
)

FEATURE_VECTORS = build_query(
    HISTORY_CTE,
    f"""cells AS (
        SELECT * FROM (SELECT * FROM history WHERE target IN (0, 1) AND {ALL_FEATURES_NOT_NULL})
        UNPIVOT (value FOR feature IN ({", ".join(FEATURE_COLUMNS)})))""",
    """SELECT study_id, trade_date, list(value ORDER BY feature_pos) AS features, target
    FROM cells JOIN model_features USING (feature) GROUP BY ALL""",
)

SCALED_FEATURES = build_query(
    _SPLIT_CTES,
    f"""SELECT study_id, trade_date, split,
        {expand_template(f"({{0}} - avg{_TRAIN_AGG_TEMPLATE}) / {_STDDEV_TEMPLATE} AS {{0}}", FEATURE_COLUMNS)}, target
    FROM split WHERE usable QUALIFY bool_or(split = 'train') OVER ()""",
)

IMPUTED_FEATURES = build_query(
    _SPLIT_CTES,
    f"""SELECT study_id, trade_date, split,
        {expand_template(f"coalesce({{0}}, avg{_TRAIN_AGG_TEMPLATE}) AS {{0}}", FEATURE_COLUMNS)}, target,
        {expand_template("CAST(split.{0} IS NULL AS INT)", FEATURE_COLUMNS, " + ")} AS n_missing
    FROM split WHERE target IN (0, 1)""",
)

CLASS_WEIGHTS = build_query(
    _SPLIT_CTES,
    """SELECT study_id, trade_date, target,
        count(*) OVER () / (2 * count(*) OVER own) AS balanced_weight,
        count(*) FILTER (target = 0) OVER () / count(*) OVER own AS boosting_weight
    FROM split WHERE usable AND split = 'train' WINDOW own AS (PARTITION BY target)""",
)
