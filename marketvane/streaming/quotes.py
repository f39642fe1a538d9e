"""Streaming jobs over quotes, including corrections and duplicates.

A correction can apply to any past date, so these jobs use the stored readings table as their
state. Each maintains it in `readings` and writes rows with an invalid date to `quarantine`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when
from pyspark.sql.types import StructType

from marketvane.columns import DAILY_SERIES, DATE_COL, MARKET_KEYS, SERIES_KEYS
from marketvane.functions.decisions import predicted_winner
from marketvane.functions.series import date_ordered_window, carried
from marketvane.models import scoring
from marketvane.models.forest import Forest
from marketvane.operators import readings, rolling
from marketvane.runtime import run_concurrently
from marketvane.sources.batched_tables import AppendTable, UpsertTable, make_key_filter
from marketvane.sources.model_store import load_forest
from marketvane.sources.output import JobOutput
from marketvane.sources.stored_readings import open_readings_table
from marketvane.streaming.runner import Pace
from marketvane.streaming.series_heads import LatestSeriesTable

SIGNAL_SCHEMA = (
    "market_id bigint, newest_date date, oldest_date date, p_gold double, prediction string,"
    " has_all_levels boolean"
)


def stream_quote_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert quotes into a table of daily values. A stale record never overwrites a newer one."""
    feed = QuoteFeed(JobOutput(spark, output_dir), data_dir, pace)
    feed.run()
    return feed.readings.read().select(*SERIES_KEYS, DATE_COL, "value", "line_id")


def stream_latest_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain momentum, trend and risk features for each series' latest reading.

    Results reflect corrections and are written to `features`.
    """
    output = JobOutput(spark, output_dir)
    feed = QuoteFeed(output, data_dir, pace)
    features_table = LatestSeriesTable(
        feed.readings,
        output.path("features"),
        rolling.series_features,
        rolling.LOOK_BACK,
    )
    feed.run(features_table.update)
    return features_table.read()


def stream_live_signals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a gold-or-stocks prediction for each market that has values for all eight levels.

    Writes each series' latest non-null value to `levels` and the predictions to `signals`.
    """
    output = JobOutput(spark, output_dir)
    forest = load_forest(spark, model_dir or data_dir)
    feed = QuoteFeed(output, data_dir, pace)
    levels_table = LatestSeriesTable(
        feed.readings, output.path("levels"), _forward_fill_levels, look_back=0
    )
    signals_table = UpsertTable(
        spark, output.path("signals"), StructType.fromDDL(SIGNAL_SCHEMA), MARKET_KEYS
    )

    def update_signals(batch_df: DataFrame, batch_id: int) -> None:
        markets_df = levels_table.update(batch_df, batch_id).select(*MARKET_KEYS)
        signals_table.upsert(
            _compute_signals(
                levels_table.read(only=make_key_filter(markets_df)), forest
            ),
            batch_id,
        )

    feed.run(update_signals)
    return signals_table.read().filter("has_all_levels").drop("has_all_levels")


class QuoteFeed:
    """Ingests the quote stream into the readings table and quarantines invalid dates."""

    def __init__(self, output: JobOutput, data_dir: str, pace: Pace) -> None:
        spark = output.spark
        self._output, self._pace = output, pace
        self._quotes = pace.read(spark, data_dir, "daily_quotes")
        quarantine_schema = readings.get_invalid_date_quotes(self._quotes).schema
        self._quarantine = AppendTable(
            spark, output.path("quarantine"), quarantine_schema
        )
        self.readings = open_readings_table(spark, output.path("readings"))

    def run(self, on_batch: Callable[[DataFrame, int], object] | None = None) -> None:
        """Write each micro-batch and pass its latest record per series and date to `on_batch`."""

        def upsert_readings(quotes_df: DataFrame, batch_id: int) -> None:
            latest_df = readings.get_latest_readings(
                readings.parse_quote_lines(quotes_df)
            )
            upserted_df = self.readings.upsert(latest_df, batch_id)
            if on_batch:
                on_batch(upserted_df, batch_id)

        def process_batch(quotes_df: DataFrame, batch_id: int) -> None:
            run_concurrently(
                self._output.spark,
                lambda: upsert_readings(quotes_df, batch_id),
                lambda: self._quarantine.append(
                    readings.get_invalid_date_quotes(quotes_df), batch_id
                ),
            )

        self._pace.run(self._quotes, self._output, process_batch)


def _forward_fill_levels(history: DataFrame) -> DataFrame:
    window = date_ordered_window(SERIES_KEYS)
    value_date = when(isnotnull("value"), col(DATE_COL))
    return history.withColumns(
        {"level": carried("value", window), "level_date": carried(value_date, window)}
    )


def _compute_signals(levels: DataFrame, forest: Forest) -> DataFrame:
    """Return one row per market, even if a level is missing, so stale signals are invalidated."""
    series = col("series")
    markets_df = (
        levels.filter(series.isin(*DAILY_SERIES))
        .groupBy(*MARKET_KEYS)
        .agg(
            F.max("level_date").alias("newest_date"),
            F.min("level_date").alias("oldest_date"),
            (count("level") == len(DAILY_SERIES)).alias("has_all_levels"),
            *(
                F.max(when(series == s, col("level"))).alias(c)
                for s, c in DAILY_SERIES.items()
            ),
        )
    )
    scored_df = markets_df.withColumn("p_gold", scoring.p_gold(forest))
    return scored_df.withColumn("prediction", predicted_winner(col("p_gold")))
