"""Batch inference jobs for scenarios and feature rows.

`model_dir` is the directory of a saved model. It defaults to the deployed model in `data_dir`.
A scenario provides only the eight `LEVELS` inputs; other features are set to 0.0 before scaling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from marketvane.columns import LEVELS, STUDY_DAY_KEYS
from marketvane.functions.decisions import prediction_display_columns
from marketvane.functions.features import feature_array, get_feature_names
from marketvane.models import explanation, scoring
from marketvane.operators import evaluation, scenarios
from marketvane.operators.relational import repartition_by_keys
from marketvane.plans import inputs
from marketvane.runtime import checkpoint_to_shared_dir
from marketvane.sources.csv_folders import read_uploads
from marketvane.sources.model_store import load_feature_names, load_forest
from marketvane.sources.output import JobOutput
from marketvane.sources.tables import read_table, create_small_table


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each request's validation status, invalid fields and eight input levels.

    Retries are deduplicated. Writes `valid` and `rejected`; the latter includes raw payloads.
    """
    requests_df = checkpoint_to_shared_dir(inputs.read_requests(spark, data_dir))
    valid_df = requests_df.filter(scenarios.is_valid()).drop(
        "payload", "status", "bad_fields"
    )
    rejected_df = scenarios.rejected_requests(requests_df)
    JobOutput(spark, output_dir).write({"valid": valid_df, "rejected": rejected_df})
    return requests_df.select("request_id", "status", "bad_fields", *LEVELS)


def align_features(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the unscaled feature vector passed to the model for each valid request."""
    features = scenarios.build_feature_vector(
        load_feature_names(spark, model_dir or data_dir)
    )
    valid_df = inputs.read_requests(spark, data_dir).filter(scenarios.is_valid())
    return valid_df.select("request_id", features.alias("features"))


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all logged requests in one batch, for example to replay them against a new model.

    Writes predictions to `answers` as CSV and invalid requests to `quarantine`.
    """
    forest = load_forest(spark, model_dir or data_dir)
    requests_df = checkpoint_to_shared_dir(inputs.read_requests(spark, data_dir))
    written_tables = JobOutput(spark, output_dir).write(
        {"quarantine": scenarios.rejected_requests(requests_df)},
        csv={"answers": scoring.request_answers(requests_df, forest)},
    )
    return written_tables["answers"]


def score_requests_mean_fill(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compare predictions under zero imputation and mean imputation of missing features."""
    valid_df = inputs.read_requests(spark, data_dir).filter(scenarios.is_valid())
    return scoring.compare_imputation_strategies(
        valid_df, load_forest(spark, model_dir or data_dir), ["request_id"]
    )


def scan_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded scenario files into typed input levels, listing each row's invalid fields."""
    parsed_df = scenarios.check_uploads(read_uploads(spark, data_dir)).filter(
        isnotnull("row_no")
    )
    return parsed_df.select("upload_id", "row_no", "bad_fields", *LEVELS)


def score_scenario_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every uploaded scenario whose eight input fields are numeric.

    `data_dir` may be a directory of CSV files. Writes predictions to `answers` as CSV, a `summary`
    per upload, failed uploads and rejected rows to `quarantine`, and a header-only `template.csv`
    for new uploads.
    """
    output = JobOutput(spark, output_dir)
    output.text("template.csv", ",".join(LEVELS) + "\n")
    scored_df = checkpoint_to_shared_dir(_score_uploads(spark, data_dir, model_dir))
    predictions_df = scored_df.filter(scenarios.is_scorable()).select(
        "upload_id", "row_no", "p_gold", *prediction_display_columns(col("p_gold"))
    )
    tables = {
        "summary": scoring.summarize_uploads(scored_df),
        "quarantine": scenarios.get_rejected_upload_rows(scored_df).drop("p_gold"),
    }
    return output.write(tables, csv={"answers": predictions_df})["answers"]


def upload_summary(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Summarize each upload: missing columns, scored and rejected rows, and gold predictions."""
    return scoring.summarize_uploads(_score_uploads(spark, data_dir, model_dir)).drop(
        "path"
    )


def score_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the saved model's probability, class and confidence for every stored feature row.

    Missing features are imputed with their training mean. Writes `scores`.
    """
    forest = load_forest(spark, model_dir or data_dir)
    scores_df = scoring.score_features(
        inputs.read_history(spark, data_dir), forest, STUDY_DAY_KEYS
    )
    return JobOutput(spark, output_dir).table("scores", scores_df)


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the saved model's per-feature Shapley values for every stored feature row.

    A row's values sum to `p_gold` minus `base_probability`, the prediction with every feature at
    its centering value. Missing features get 0. Writes `explanations` and `ranking`, which ranks
    the features by mean absolute Shapley value.
    """
    output = JobOutput(spark, output_dir)
    forest = load_forest(spark, model_dir or data_dir)
    history_df = inputs.read_history(spark, data_dir)
    feature_names = get_feature_names(history_df)
    feature_index = {name: i for i, name in enumerate(forest.names)}
    shap_col = explanation.shapley_values(forest, feature_array(forest.names)).alias(
        "values"
    )
    shap_df = repartition_by_keys(history_df, STUDY_DAY_KEYS).select(
        *STUDY_DAY_KEYS, shap_col
    )
    explanations_df = output.table(
        "explanations",
        shap_df.selectExpr(
            *STUDY_DAY_KEYS,
            f"values[{len(feature_index)}] AS p_gold",
            f"{explanation.base_probability(forest)!r}D AS base_probability",
            *(
                (
                    f"values[{feature_index[name]}] AS {name}"
                    if name in feature_index
                    else f"0D AS {name}"
                )
                for name in feature_names
            ),
        ),
    )
    importances = explanations_df.selectExpr(
        *(f"coalesce(avg(abs({name})), 0)" for name in feature_names)
    ).first()
    ranked_features = enumerate(
        sorted(zip(feature_names, importances), key=lambda pair: (-pair[1], pair[0])),
        start=1,
    )
    ranking_rows = [
        (name, importance, rank) for rank, (name, importance) in ranked_features
    ]
    schema = "feature string, mean_abs_value double, rank int"
    output.table("ranking", create_small_table(spark, ranking_rows, schema))
    return explanations_df


def format_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Format logged probabilities as user-facing labels and percentages.

    Includes every score with a valid probability, deduplicated by ID. Writes `answers` as CSV.
    """
    valid_df = read_table(spark, data_dir, "score_log").filter(
        evaluation.has_valid_probability()
    )
    scores_df = valid_df.dropDuplicates(["score_id"])
    predictions_df = scores_df.select(
        "score_id", *prediction_display_columns(col("probability"))
    )
    return JobOutput(spark, output_dir).csv("answers", predictions_df)


def _score_uploads(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    forest = load_forest(spark, model_dir or data_dir)
    uploads_df = scenarios.check_uploads(read_uploads(spark, data_dir))
    return uploads_df.withColumn("p_gold", scoring.p_gold(forest)).drop(*LEVELS)
