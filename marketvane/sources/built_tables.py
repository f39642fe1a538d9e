"""Save and load the feature tables that build jobs produce for downstream jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from marketvane.columns import TARGET_COL
from marketvane.functions.features import get_feature_names
from marketvane.operators.splits import outcome_date
from marketvane.sources.output import JobOutput, read_csv, read_json
from marketvane.sources.tables import build_feature_schema


@dataclass(frozen=True)
class BuiltTable:
    """Feature rows, the key column that identifies each time series, and the label horizon."""

    rows: DataFrame
    key: str
    horizon: int

    def settled(self) -> DataFrame:
        """Null out the label in each series' last `horizon` rows, whose outcome is still unknown."""
        has_outcome = outcome_date([self.key], self.horizon).isNotNull()
        return self.rows.withColumn(TARGET_COL, when(has_outcome, col(TARGET_COL)))


def save_built_table(table: BuiltTable, output: JobOutput) -> DataFrame:
    """Write rows to `features` as CSV and metadata to `layout.json`; return the written rows."""
    output.report("layout", {})
    written_df = output.csv("features", table.rows)
    feature_names = get_feature_names(table.rows)
    output.report(
        "layout",
        {"key": table.key, "horizon": table.horizon, "features": feature_names},
    )
    return written_df


def find_built_table(spark: SparkSession, build_dir: str) -> BuiltTable | None:
    """Load the feature table in `build_dir`, or return None if it is missing or incomplete."""
    if not (layout := read_json(spark, f"{build_dir}/layout.json")):
        return None
    features_df = read_csv(
        spark,
        f"{build_dir}/features",
        build_feature_schema(layout["key"], layout["features"]),
    )
    return BuiltTable(features_df, layout["key"], layout["horizon"])
