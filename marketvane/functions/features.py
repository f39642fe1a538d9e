"""Row-wise expressions over feature columns. A feature is *missing* if null, NaN or infinite.

The checks rely on `0 * x`, which is 0 for finite x and NaN otherwise. Forty conditionals would
make the generated method too large for the JVM to JIT-compile, and higher-order array functions
are interpreted; either alternative is several times slower.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, split

from marketvane.columns import FEATURE_COLUMNS, TARGET_COL


def get_feature_names(df: DataFrame) -> tuple[str, ...]:
    """Return a feature table's feature names, i.e. its columns of type double."""
    return tuple(name for name, dtype in df.dtypes if dtype == "double")


def feature_or_default(name: str, default: float | None = None) -> Column:
    """Return the named feature, or `default` if it is missing."""
    default_sql = "NULL" if default is None else f"double('{default!r}')"
    return expr(f"IF(abs(`{name}`) < double('inf'), `{name}`, {default_sql})")


def feature_array(names: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """Assemble the named features into an array, with null or NaN for missing values."""
    return expr(f"array({', '.join(f'`{name}` + 0D * `{name}`' for name in names)})")


def missing_count(names: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """Count the missing values among the named features."""
    zeroed_sql = ", ".join(f"0D * `{name}`" for name in names)
    return expr(f"size(array_remove(array({zeroed_sql}), 0D))")


def is_complete(names: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """Return true where none of the named features is missing."""
    return expr(f"0D * {' * '.join(f'`{name}`' for name in names)} <=> 0D")


def has_valid_label() -> Column:
    """Return true where the label is 0 or 1."""
    return expr(f"{TARGET_COL} IS NOT NULL AND {TARGET_COL} IN (0, 1)")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal from single-line strings, such as feature names."""
    return split(lit("\n".join(values)), "\n")


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal from finite numbers."""
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")
