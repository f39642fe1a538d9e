"""Incrementally maintain the latest row of a per-series transform without full rescans."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    expr,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    when,
)

from marketvane.columns import DATE_COL, SERIES_KEYS
from marketvane.functions.series import date_ordered_window, carried
from marketvane.sources.batched_tables import UpsertTable, make_key_filter
from marketvane.sources.stored_readings import MIN_DATE_EXPR, make_start_date_filter

Transform = Callable[[DataFrame], DataFrame]


class LatestSeriesTable:
    """A table holding the latest row that `transform` produces for each series in `readings`.

    `transform` may read `look_back` preceding rows and forward-fill their nulls. Each stored row
    records the date of the oldest value it depends on in `needed_from`. Readings are never deleted,
    so older rows cannot affect the result unless that value is corrected to null. A batch therefore
    reads only recent dates of the affected series, however old its corrections are. A series too
    short to have a `needed_from` date is read from its first date.
    """

    def __init__(
        self, readings: UpsertTable, path: str, transform: Transform, look_back: int
    ) -> None:
        self._readings = readings
        self._derive = transform
        self._look_back = look_back
        schema = self._heads(readings.read(before=0)).schema
        self._table = UpsertTable(readings.spark, path, schema, SERIES_KEYS)

    def read(self, only: Transform | None = None) -> DataFrame:
        """Return the latest row of each series, optionally filtered by `only`."""
        return self._table.read(only=only).drop("needed_from", "first_date")

    def update(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Recompute and return the latest row of each series in a batch already in `readings`."""
        if batch_id == 0:
            return self._table.upsert(self._heads(batch_df), batch_id)
        recent_df = self._readings.read(
            only=make_start_date_filter(self._starts(batch_df, batch_id))
        )
        return self._table.upsert(self._heads(recent_df), batch_id)

    def _starts(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return, per series in the batch, the earliest date its new latest row can depend on."""
        null_dates = collect_set(when(isnull("value"), col(DATE_COL))).alias(
            "junk_dates"
        )
        affected_df = batch_df.groupBy(*SERIES_KEYS).agg(
            F.min(DATE_COL).alias("first_arrived"), null_dates
        )
        stored_df = self._table.read(
            before=batch_id, only=make_key_filter(batch_df.select(*SERIES_KEYS))
        )
        start_date = (
            when(isnull("needed_from"), least("first_date", "first_arrived"))
            .when(array_contains("junk_dates", col("needed_from")), expr(MIN_DATE_EXPR))
            .otherwise(col("needed_from"))
        )
        return affected_df.join(stored_df, list(SERIES_KEYS), "left").select(
            *SERIES_KEYS, start_date.alias("start")
        )

    def _heads(self, history_df: DataFrame) -> DataFrame:
        window = date_ordered_window(SERIES_KEYS)
        value_date = carried(when(isnotnull("value"), col(DATE_COL)), window)
        metadata_cols = {
            "needed_from": lag(value_date, self._look_back).over(window),
            "first_date": first(DATE_COL).over(window),
            "is_newest": lead(DATE_COL).over(window).isNull(),
        }
        transformed_df = self._derive(
            history_df.select(*SERIES_KEYS, DATE_COL, "value")
        )
        return (
            transformed_df.withColumns(metadata_cols)
            .filter("is_newest")
            .drop("is_newest")
        )
