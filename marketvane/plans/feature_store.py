"""An incrementally updated feature table that recomputes only the dates new lines can affect."""

import json
from dataclasses import asdict
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    date_sub,
    desc,
    expr,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from marketvane.columns import CORE_SERIES, DATE_COL, MARKET_KEYS, OPTIONAL_SERIES
from marketvane.operators import readings
from marketvane.operators.feature_table import (
    FeatureOptions,
    feature_table,
    features_of_days,
    lined_up,
)
from marketvane.operators.relational import get_changed_rows
from marketvane.runtime import checkpoint_to_shared_dir, run_concurrently
from marketvane.sources.batched_tables import UpsertTable
from marketvane.sources.output import JobOutput
from marketvane.sources.stored_readings import (
    MIN_DATE_EXPR,
    PARTITION_EXPRS,
    get_readings_to_upsert,
    open_readings_table,
    make_start_date_filter,
)
from marketvane.sources.tables import build_feature_schema

# Calendar days to scan per lookback row, allowing for weekends and holidays.
DAYS_PER_ROW = 2


class FeatureStore:
    """A feature table and its source readings. The options are fixed when the store is created.

    An input line affects the filled values and features after its date, and the labels of the
    `horizon` rows before it. Each market is therefore recomputed incrementally from the stored rows
    just before its earliest change, which contain the filled values. A full rebuild is only needed
    if there are too few such rows, if a backfilled value may change, or if `options` require values
    that the stored rows do not contain.
    """

    def __init__(
        self, output: JobOutput, options: FeatureOptions = FeatureOptions()
    ) -> None:
        if options.as_published:
            raise ValueError(
                "A store keeps no superseded lines, so it cannot build as published"
            )
        requested_options = json.loads(json.dumps(asdict(options), default=str))
        if (stored_options := output.read_report("options")) is None:
            output.report("options", requested_options)
        elif stored_options != requested_options:
            raise ValueError(
                f"The table in {output.folder} was built with other options: {stored_options}"
            )

        spark = output.spark
        schema = StructType.fromDDL(
            build_feature_schema(*MARKET_KEYS, options.features)
        )
        self.options = options
        self.readings = open_readings_table(spark, output.path("readings"))
        self.features = UpsertTable(
            spark,
            output.path("features"),
            schema,
            (*MARKET_KEYS, DATE_COL),
            partitions=PARTITION_EXPRS,
        )

    def apply(self, lines_df: DataFrame) -> None:
        """Merge input lines into the readings table and upsert the feature rows that they change.

        Each batch of readings is followed by one feature write. If the job stops between the two,
        the next call completes the pending write. Reapplying the same lines is idempotent.
        """
        self._catch_up()
        updates_df = readings.get_latest_readings(lines_df)
        if self.readings.next_batch():
            updates_df = get_readings_to_upsert(
                checkpoint_to_shared_dir(updates_df), self.readings
            )
        self.readings.upsert(updates_df)
        self._catch_up()

    def _catch_up(self) -> None:
        batch_id = self.features.next_batch()
        if batch_id < self.readings.next_batch():
            updates_df = self.readings.read_batch(batch_id)
            features_df = (
                self._changes(updates_df)
                if batch_id
                else feature_table(updates_df, MARKET_KEYS, self.options)
            )
            self.features.upsert(features_df, batch_id)

    def _changes(self, updates_df: DataFrame) -> DataFrame:
        """Return the new or changed feature rows, given that `updates_df` is already stored."""
        first_change_date = least(
            F.min(DATE_COL), date_add(lit(str(self.options.end)), 1)
        )
        affected_df = checkpoint_to_shared_dir(
            updates_df.groupBy(*MARKET_KEYS).agg(first_change_date.alias("start"))
        )
        lookback_df, recent_df = run_concurrently(
            updates_df.sparkSession,
            lambda: checkpoint_to_shared_dir(self._rows_before(affected_df)),
            lambda: checkpoint_to_shared_dir(self._days(affected_df)),
        )
        incremental_df = checkpoint_to_shared_dir(
            self._resumable(lookback_df, recent_df)
        )
        rebuild_df = affected_df.join(
            incremental_df, list(MARKET_KEYS), "anti"
        ).withColumn("start", expr(MIN_DATE_EXPR))

        presence_flags = struct(
            *(lit(True).alias(name) for name in self.options.series)
        )
        combined_df = (
            lookback_df.withColumn("has", presence_flags)
            .select(*recent_df.columns)
            .union(recent_df)
        )
        days_df = combined_df.join(incremental_df, list(MARKET_KEYS), "semi").union(
            self._days(rebuild_df)
        )
        start_dates_df = incremental_df.union(rebuild_df)
        recomputed_df = features_of_days(days_df, MARKET_KEYS, self.options).join(
            start_dates_df, list(MARKET_KEYS)
        )
        return get_changed_rows(
            recomputed_df.filter(col(DATE_COL) >= col("start")).drop("start"),
            self.features.read(only=make_start_date_filter(start_dates_df)),
            self.features.keys,
        )

    def _days(self, start_dates_df: DataFrame) -> DataFrame:
        return lined_up(
            self.readings.read(only=make_start_date_filter(start_dates_df)),
            MARKET_KEYS,
            self.options,
        )

    def _rows_before(self, affected_df: DataFrame) -> DataFrame:
        """Return the stored levels just before each market's `start`, with the row offset `back`."""
        lookback_days = DAYS_PER_ROW * (self.options.horizon + self.options.look_back)
        lookback_filter = make_start_date_filter(
            affected_df.withColumn("start", date_sub("start", lookback_days))
        )
        row_offset = row_number().over(
            Window.partitionBy(*MARKET_KEYS).orderBy(desc(DATE_COL))
        )
        return (
            self.features.read(only=lookback_filter)
            .join(affected_df, list(MARKET_KEYS))
            .filter(col(DATE_COL) < col("start"))
            .select(
                *MARKET_KEYS,
                DATE_COL,
                *self.options.series.values(),
                row_offset.alias("back"),
            )
        )

    def _resumable(self, lookback_df: DataFrame, recent_df: DataFrame) -> DataFrame:
        """Return the markets that can resume from `lookback_df` and the `start` of the recompute."""

        def is_backfill_stable(series: str) -> Column:
            """Return whether the series' backfilled value cannot change.

            This holds if the series varies within the lookback rows, so that its first value
            precedes the update, or if it has no later readings.
            """
            return col(f"{series}_moved") | ~col(f"{series}_comes").eqNullSafe(True)

        row_offset, options = col("back"), self.options
        has_core_prices = reduce(and_, map(isnotnull, CORE_SERIES.values()))
        lookback_stats_df = lookback_df.groupBy(*MARKET_KEYS).agg(
            F.max(when(row_offset == options.horizon, col(DATE_COL))).alias("start"),
            bool_or(
                has_core_prices & (row_offset >= options.horizon + options.look_back)
            ).alias("long_enough"),
            *(
                (F.min(c) < F.max(c)).alias(f"{s}_moved")
                for s, c in OPTIONAL_SERIES.items()
            ),
        )
        recent_stats_df = recent_df.groupBy(*MARKET_KEYS).agg(
            *(
                bool_or(f"has.{series}").alias(f"{series}_comes")
                for series in OPTIONAL_SERIES
            )
        )
        backfilled_series = OPTIONAL_SERIES if options.backfill else ()
        supports_incremental = not (
            options.asof or options.true_inflation or options.true_slope
        )
        can_resume = reduce(
            and_,
            map(is_backfill_stable, backfilled_series),
            col("long_enough") & supports_incremental,
        )
        return (
            lookback_stats_df.join(recent_stats_df, list(MARKET_KEYS), "left")
            .filter(can_resume)
            .select(*MARKET_KEYS, "start")
        )
