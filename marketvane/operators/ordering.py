"""Cumulative sums, row numbers and sliding windows for groups too large for one task.

Each group is split into contiguous ranges that are processed independently. Combining the results
in global order requires only one summary row per range.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from marketvane.functions.series import unbounded_window, cumulative_window
from marketvane.operators.relational import broadcast_if_small, left_join_skewed
from marketvane.runtime import checkpoint_to_shared_dir

RANGE_ID_COL = "_slice"
BLOCK_ROWS = 20_000


def assign_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by `order_by` into similarly sized partitions and add their ID as `RANGE_ID_COL`.

    Range boundaries are resampled on every evaluation, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_ID_COL, spark_partition_id()
    )


def add_cumulative_sums(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the per-key cumulative sum `<col>_so_far` and total `<col>_total` for each value column.

    `RANGE_ID_COL` must be non-decreasing within each key when rows are sorted by `order_by`.
    """
    join_key = struct(*keys, RANGE_ID_COL).alias("_key")
    offset_window = Window.partitionBy(*keys).orderBy(RANGE_ID_COL)
    offsets_df = (
        partitioned_df.groupBy(*keys, RANGE_ID_COL)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            join_key,
            *(
                (F.sum(c).over(cumulative_window(offset_window)) - col(c)).alias(
                    f"{c}_before"
                )
                for c in value_cols
            ),
            *(
                F.sum(c).over(unbounded_window(offset_window)).alias(f"{c}_total")
                for c in value_cols
            ),
        )
    )
    local_window = cumulative_window(Window.partitionBy("_key").orderBy(*order_by))
    return (
        partitioned_df.select("*", join_key)
        .join(offsets_df, "_key")
        .withColumns(
            {
                f"{c}_so_far": col(f"{c}_before") + F.sum(c).over(local_window)
                for c in value_cols
            }
        )
        .drop("_key", RANGE_ID_COL, *(f"{c}_before" for c in value_cols))
    )


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each key when sorted by `order_by`."""
    indexed_df = checkpoint_to_shared_dir(
        assign_range_partitions(df, [*keys, *order_by])
        .sortWithinPartitions(*keys, *order_by)
        .withColumn("_place", monotonically_increasing_id())
    )
    cumulative_count = F.sum("_rows").over(
        cumulative_window(Window.partitionBy(*keys).orderBy(RANGE_ID_COL))
    )
    offsets_df = (
        indexed_df.groupBy(*keys, RANGE_ID_COL)
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last_place"))
        .select(
            *keys, RANGE_ID_COL, (cumulative_count - col("_last_place")).alias("_shift")
        )
    )
    joined_df = left_join_skewed(
        indexed_df, broadcast_if_small(offsets_df), [*keys, RANGE_ID_COL]
    )
    return joined_df.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def apply_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    transform: Callable[[DataFrame, Sequence[str]], DataFrame],
    *,
    look_back: int,
    look_ahead: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply `transform`, which must use bounded row windows, to overlapping blocks of rows.

    `transform` receives the DataFrame and the partition keys. Rows near a block boundary are
    replicated to the neighbouring blocks and the replicas are dropped afterwards, so the result
    matches a single window over the whole key.
    """

    def get_block_id(offset: int) -> Column:
        return expr(f"greatest(`{row_number_col}` - 1 + {offset}, 0) div {block_rows}")

    block_ids = sequence(get_block_id(-look_ahead), get_block_id(look_back))
    transformed_df = transform(
        df.withColumn("_block", explode(block_ids)), [*keys, "_block"]
    )
    return transformed_df.filter(col("_block") == get_block_id(0)).drop("_block")
