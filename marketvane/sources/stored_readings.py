"""Tables of dated market rows maintained by the refresh and streaming jobs.

The tables are partitioned by market hash bucket and year, so an update opens only the files for
the affected markets and years. Each file is sorted by market, so Parquet statistics can also skip
other markets in the same partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, struct
from pyspark.sql.types import StructType

from marketvane.columns import DATE_COL, SERIES_KEYS
from marketvane.operators.readings import RECENCY_COLS
from marketvane.operators.relational import broadcast_if_small
from marketvane.sources.batched_tables import RowFilter, UpsertTable

READING_SCHEMA = (
    "market_id bigint, series string, trade_date date, value double, received_at timestamp_ntz,"
    " line_id bigint"
)
MARKET_BUCKETS = 16
PARTITION_EXPRS = {
    "bucket": f"pmod(hash(market_id), {MARKET_BUCKETS})",
    "year": f"year({DATE_COL})",
}
MIN_DATE_EXPR = "DATE '0001-01-01'"


def open_readings_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open a readings table that keeps the latest record per key, regardless of upsert order."""
    schema = StructType.fromDDL(READING_SCHEMA)
    return UpsertTable(
        spark,
        path,
        schema,
        (*SERIES_KEYS, DATE_COL),
        RECENCY_COLS,
        partitions=PARTITION_EXPRS,
    )


def make_start_date_filter(starts_df: DataFrame) -> RowFilter:
    """Build an `UpsertTable.read` filter for each given key's rows on or after its `start` date."""
    starts_df = broadcast_if_small(starts_df)
    join_keys = [name for name in starts_df.columns if name != "start"]
    bounds_df = starts_df.groupBy(expr(PARTITION_EXPRS["bucket"])).agg(
        F.year(F.min("start")), F.min("market_id"), F.max("market_id")
    )
    pruning_predicate = " OR ".join(
        f"bucket = {bucket} AND year >= {year} AND market_id >= {min_id}L AND market_id <= {max_id}L"
        for bucket, year, min_id, max_id in bounds_df.collect()
    )

    def apply_filter(df: DataFrame) -> DataFrame:
        joined_df = df.filter(pruning_predicate or "false").join(starts_df, join_keys)
        return joined_df.filter(col(DATE_COL) >= col("start")).drop("start")

    return apply_filter


def get_readings_to_upsert(readings_df: DataFrame, table: UpsertTable) -> DataFrame:
    """Return readings of any date that are missing from `table` or newer than the stored record."""
    starts_df = readings_df.groupBy(*SERIES_KEYS).agg(F.min(DATE_COL).alias("start"))
    stored_df = table.read(only=make_start_date_filter(starts_df)).select(
        *table.keys, struct(*RECENCY_COLS).alias("stored")
    )
    needs_upsert = isnull("stored") | (col("stored") < struct(*RECENCY_COLS))
    return (
        readings_df.join(stored_df, list(table.keys), "left")
        .filter(needs_upsert)
        .drop("stored")
    )
