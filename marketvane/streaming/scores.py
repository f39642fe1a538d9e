"""Streaming model evaluation over the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from marketvane.columns import DATE_COL, MODEL_KEYS
from marketvane.functions.decisions import SIGNAL_THRESHOLD
from marketvane.functions.metrics import CONFUSION_COLUMNS, METRIC_COLUMNS
from marketvane.operators import evaluation
from marketvane.sources.batched_tables import UpsertTable
from marketvane.sources.output import JobOutput
from marketvane.streaming.runner import Pace, deduplicate_stream

MODEL_MONTH_KEYS = (*MODEL_KEYS, "month_start")


def stream_model_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace()
) -> DataFrame:
    """Maintain classification metrics per model and trading month at the signal threshold.

    Writes the results to `months`.
    """
    output = JobOutput(spark, output_dir)
    valid_df = pace.read(spark, data_dir, "score_log").filter(
        evaluation.is_valid_score()
    )
    month_start = trunc(DATE_COL, "month").alias("month_start")
    projected_df = valid_df.select(
        "score_id", *MODEL_KEYS, month_start, "actual", "probability"
    )
    scores_df = deduplicate_stream(projected_df, "score_id")
    aggregated_df = evaluation.threshold_metrics(
        scores_df, MODEL_MONTH_KEYS, SIGNAL_THRESHOLD
    )
    metrics_df = aggregated_df.select(
        *MODEL_MONTH_KEYS, "n", *CONFUSION_COLUMNS, *METRIC_COLUMNS
    )
    monthly_table = UpsertTable(
        spark, output.path("months"), metrics_df.schema, MODEL_MONTH_KEYS
    )
    pace.run(metrics_df, output, monthly_table.upsert)
    return monthly_table.read()
