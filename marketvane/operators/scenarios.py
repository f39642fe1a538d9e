"""Parse and validate scenarios (eight market levels each) from JSON requests and CSV uploads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    size,
    transform,
    when,
    xxhash64,
)

from marketvane.columns import LEVELS
from marketvane.functions import csv_text, parsing
from marketvane.operators.relational import add_column_with_barrier, repartition_by_keys

LARGE_UPLOAD_BYTES = 2**20
CHUNK_ROWS = 1000

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# SQL expressions over `_levels`, the array of a scenario's values with null where parsing failed.
LEVEL_NAMES_EXPR = f"array{LEVELS}"
INVALID_LEVELS_EXPR = f"""IF(_levels IS NULL, NULL,
    concat_ws(',', filter({LEVEL_NAMES_EXPR}, (name, i) -> _levels[i] IS NULL)))"""
LEVEL_COLUMN_EXPRS = tuple(f"_levels[{i}] AS {name}" for i, name in enumerate(LEVELS))


def is_valid() -> Column:
    """Return whether a row from `check_requests` can be scored."""
    return col("status") == "valid"


def check_requests(requests_df: DataFrame) -> DataFrame:
    """Parse and validate `payload`, adding the eight level columns, `bad_fields` and `status`.

    The status is `malformed` if the payload is not a single JSON object, `invalid` if any level is
    neither a number nor a numeric string, and `valid` otherwise. Supports streaming DataFrames.
    """
    parsed_df = add_column_with_barrier(
        requests_df, "_parsed", _parse_with_sentinel(col("payload"))
    )
    raw_levels = expr(
        f"array({', '.join(f'_parsed.items[0].{name}' for name in LEVELS)})"
    )
    parsed_levels = when(
        _is_single_json_object(), transform(raw_levels, parsing.number)
    )
    return add_column_with_barrier(parsed_df, "_levels", parsed_levels).selectExpr(
        "* EXCEPT (_parsed, _levels)",
        f"CASE WHEN _levels IS NULL THEN 'malformed' WHEN {INVALID_LEVELS_EXPR} = '' THEN 'valid'"
        " ELSE 'invalid' END AS status",
        f"{INVALID_LEVELS_EXPR} AS bad_fields",
        *LEVEL_COLUMN_EXPRS,
    )


def rejected_requests(checked: DataFrame) -> DataFrame:
    """Return the requests that cannot be scored, with their raw payload and validation errors."""
    return checked.filter(~is_valid()).drop(*LEVELS)


def check_uploads(
    uploads_df: DataFrame, large_upload_bytes: int = LARGE_UPLOAD_BYTES
) -> DataFrame:
    """Parse and validate CSV uploads into one row per data row, with its levels and `bad_fields`.

    An upload with no data rows, or with `missing_columns`, yields one row with a null `row_no`.
    Lines of large uploads are repartitioned across all tasks; other uploads are not shuffled.
    """
    is_large = octet_length("csv_text") > large_upload_bytes
    chunk_id = expr(f"row_no div {CHUNK_ROWS}")
    lines_df = _explode_upload_lines(
        uploads_df.filter(~is_large.eqNullSafe(True))
    ).union(
        repartition_by_keys(
            _explode_upload_lines(uploads_df.filter(is_large)), ["upload_id", chunk_id]
        )
    )
    cells_df = add_column_with_barrier(lines_df, "_cells", csv_text.cells(col("line")))
    parsed_levels = transform(
        "places", lambda pos: parsing.number(csv_text.cell(col("_cells"), pos))
    )
    return add_column_with_barrier(cells_df, "_levels", parsed_levels).selectExpr(
        "* EXCEPT (places, line, _cells, _levels)",
        f"{INVALID_LEVELS_EXPR} AS bad_fields",
        *LEVEL_COLUMN_EXPRS,
    )


def is_scorable() -> Column:
    """Return whether all eight levels in a row from `check_uploads` are numeric."""
    return col("bad_fields") == ""


def get_rejected_upload_rows(checked: DataFrame) -> DataFrame:
    """Return failed uploads (with a null `row_no`) and rejected rows, each with a `reason`."""
    has_missing_columns = col("missing_columns") != ""
    reason = when(
        has_missing_columns, concat(lit("missing columns: "), "missing_columns")
    ).otherwise(concat(lit("not a number: "), "bad_fields"))
    rejected_df = checked.filter(
        has_missing_columns | (col("row_no").isNotNull() & ~is_scorable())
    )
    return rejected_df.withColumn("reason", reason).drop(
        "missing_columns", "bad_fields", *LEVELS
    )


def build_feature_vector(
    feature_names: Sequence[str], fill_value: float | None = 0.0
) -> Column:
    """Build a scenario's array of `feature_names`, using `fill_value` for all but the levels.

    A `fill_value` of None leaves those features null, so the model imputes their training means.
    """
    fill_col = lit(fill_value).cast("double")
    return array(*(name if name in LEVELS else fill_col for name in feature_names))


def _explode_upload_lines(uploads_df: DataFrame) -> DataFrame:
    """Explode uploads that have every level column into one row per data `line`.

    `places` holds the positions of the level columns in the header.
    """
    header = col("_header")
    level_names = expr(LEVEL_NAMES_EXPR)
    lines_df = add_column_with_barrier(
        uploads_df, "_lines", csv_text.lines(col("csv_text"))
    )
    header_cells = coalesce(csv_text.cells(get("_lines", 0)), array())
    files_df = add_column_with_barrier(lines_df, "_header", header_cells).withColumns(
        {
            "places": transform(level_names, lambda name: csv_text.place(header, name)),
            "missing_columns": array_join(array_except(level_names, header), ","),
            "n_rows": expr("greatest(size(_lines) - 1L, 0L)"),
        }
    )
    data_lines_expr = "IF(missing_columns = '', slice(_lines, 2, size(_lines)), NULL)"
    exploded_df = files_df.selectExpr(
        "*", f"posexplode_outer({data_lines_expr}) AS (_place, line)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (csv_text, _lines, _header, _place)", "_place + 1 AS row_no"
    )


def _parse_with_sentinel(payload: Column) -> Column:
    """Parse the payload as the first element of a JSON array, followed by its hash as a sentinel.

    Spark's parser stops after the first value and would ignore trailing text. If the array parses
    through to the sentinel, the payload had no trailing text.
    """
    fields_ddl = ", ".join(f"{name}: string" for name in (*LEVELS, "payload_hash"))
    wrapped_json = concat(
        lit('{"items":['),
        payload,
        lit(',{"payload_hash":"'),
        _hash_payload(payload),
        lit('"}]}'),
    )
    return from_json(
        wrapped_json,
        f"items array<struct<{fields_ddl}>>, damage string",
        STRICT_JSON_OPTIONS,
    )


def _is_single_json_object() -> Column:
    items = col("_parsed.items")
    is_well_formed = (
        isnull("_parsed.damage") & (size(items) == 2) & isnotnull(get(items, 0))
    )
    return is_well_formed & (
        get(items, 1)["payload_hash"] == _hash_payload(col("payload"))
    )


def _hash_payload(payload: Column) -> Column:
    return xxhash64(payload).cast("string")
