"""Streaming jobs over scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, hour, isnull, when
from pyspark.sql.types import StructType

from marketvane.functions.decisions import DEFAULT_THRESHOLD
from marketvane.models import scoring
from marketvane.operators import scenarios
from marketvane.runtime import cached
from marketvane.sources.batched_tables import AppendTable, UpsertTable
from marketvane.sources.model_store import load_forest
from marketvane.sources.output import JobOutput
from marketvane.streaming.runner import Pace, deduplicate_stream


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score each valid request in the stream once, deduplicating retries.

    Writes predictions to `answers`, and invalid requests with their failing fields to `quarantine`.
    """
    output = JobOutput(spark, output_dir)
    forest = load_forest(spark, model_dir or data_dir)
    requests_df = _stream_unique_requests(spark, data_dir, pace)
    get_rejected = scenarios.rejected_requests
    predictions_table = AppendTable(
        spark, output.path("answers"), StructType.fromDDL(scoring.PREDICTION_SCHEMA)
    )
    quarantine_table = AppendTable(
        spark, output.path("quarantine"), get_rejected(requests_df).schema
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            predictions_table.append(
                scoring.request_answers(batch_df, forest), batch_id
            )
            quarantine_table.append(get_rejected(batch_df), batch_id)

    pace.run(requests_df, output, score_batch)
    return predictions_table.read()


def stream_request_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Aggregate request counts, rejections and prediction statistics by hour of arrival.

    Writes the results to `hours`.
    """
    output = JobOutput(spark, output_dir)
    forest = load_forest(spark, model_dir or data_dir)
    received_at = col("received_at")
    hour_cols = {
        "request_date": received_at.cast("date"),
        "request_hour": hour(received_at),
    }
    summary_df = (
        _stream_unique_requests(spark, data_dir, pace)
        .withColumns(
            {**hour_cols, "p_gold": when(scenarios.is_valid(), scoring.p_gold(forest))}
        )
        .groupBy(*hour_cols)
        .agg(
            count("*").alias("requests"),
            count("p_gold").alias("scored"),
            count_if(isnull("p_gold")).alias("rejected"),
            count_if(DEFAULT_THRESHOLD.flags(col("p_gold"))).alias("gold_wins"),
            avg("p_gold").alias("mean_p_gold"),
        )
    )
    hourly_table = UpsertTable(
        spark, output.path("hours"), summary_df.schema, tuple(hour_cols)
    )
    pace.run(summary_df, output, hourly_table.upsert)
    return hourly_table.read()


def _stream_unique_requests(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    raw_df = pace.read(spark, data_dir, "predict_requests")
    return scenarios.check_requests(deduplicate_stream(raw_df, "request_id"))
