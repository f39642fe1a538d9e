"""General-purpose column selection, filter and join helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, posexplode, struct

from marketvane.runtime import checkpoint_to_shared_dir, get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 * 2**20


def add_column_with_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column behind an optimizer barrier so filters and lambdas reuse its value.

    Catalyst inlines a projected expression into every filter that it pushes down. Generator output
    is never inlined, and exploding a one-element array leaves the rows unchanged.
    """
    return df.select("*", explode(array(expr)).alias(name))


def without_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, assuming that rows with the same key are exact duplicates.

    The `max` of identical values is that value. It needs half as much aggregation state per column
    as `dropDuplicates`, and unused columns can still be pruned.
    """
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.expr(f"max(`{name}`) AS `{name}`") for name in value_cols)
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Repartition by `keys` with a fixed partition count ahead of expensive per-row work.

    Adaptive query execution (AQE) would coalesce partitions by their size in bytes, which is a poor
    proxy for the cost of dozens of window functions or of a random forest.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def filter_column_names(
    names: Sequence[str], include: Sequence[str], exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names that, lowercased, contain any `include` substring and no `exclude` one."""

    def contains_any(name: str, substrings: Sequence[str]) -> bool:
        return any(substring in name.lower() for substring in substrings)

    return [
        n for n in names if contains_any(n, include) and not contains_any(n, exclude)
    ]


def explode_features(
    df: DataFrame, passthrough_cols: Sequence[Column | str], features: Column
) -> DataFrame:
    """Explode a feature array into rows of `place` (its index) and `value` (null if missing)."""
    exploded_df = df.select(
        *passthrough_cols, posexplode(features).alias("place", "value")
    )
    return exploded_df.withColumn("value", F.expr("nanvl(value, NULL)"))


def left_join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join `df`, whose join keys may be skewed, to `lookup_df`, which has one row per key.

    AQE only splits skewed partitions when both sides come directly from a shuffle, which is not the
    case after an aggregation on the join keys. Joining on a struct of the keys forces that
    shuffle.
    """
    join_key = struct(*keys)
    keyed_lookup_df = lookup_df.withColumn("_key", join_key).drop(*keys)
    return (
        df.withColumn("_key", join_key)
        .join(keyed_lookup_df, "_key", "left")
        .drop("_key")
    )


def measure_table_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the total size in bytes of the rows serialized as JSON."""
    return df.selectExpr(
        "count(*)", "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if its measured size is at most `max_bytes`.

    AQE would also switch to a broadcast join, but only after shuffling the join's large side.
    """
    checkpointed_df = checkpoint_to_shared_dir(df)
    _, size_bytes = measure_table_size(checkpointed_df)
    return broadcast(checkpointed_df) if size_bytes <= max_bytes else checkpointed_df


def get_changed_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows that are new or changed relative to `existing_df`. Both must have unique keys."""
    values = struct(*(name for name in df.columns if name not in keys))
    joined_df = df.join(
        existing_df.select(*keys, values.alias("_stored")), list(keys), "left"
    )
    return joined_df.filter(~values.eqNullSafe(col("_stored"))).drop("_stored")
