"""Read and write the tables and reports in a job's output directory."""

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketvane.runtime import run_concurrently, get_shared_dir
from marketvane.sources import filesystem

log = logging.getLogger(__name__)

CSV_OPTIONS = {"header": True, "escape": '"'}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV with an explicit schema, failing on a mismatched header or a malformed row."""
    return spark.read.csv(
        path, schema, enforceSchema=False, mode="FAILFAST", **CSV_OPTIONS
    )


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Parse a small JSON file, returning None if it is missing, truncated or otherwise invalid."""
    if not filesystem.exists(spark, path):
        return None
    try:
        return json.loads(filesystem.read_text(spark, path))
    except json.JSONDecodeError:
        return None


class JobOutput:
    """A job's output directory. Writing to an existing name overwrites it.

    If `folder` is omitted, a unique path under the cluster's shared directory is used. Table writes
    return a DataFrame backed by the written files, so downstream steps avoid recomputing it.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(
            folder or f"{get_shared_dir(spark)}/marketvane-{uuid.uuid4().hex}"
        )
        log.info("Writing to %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of the table or file `name`."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table."""
        rows.write.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by)
        )
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Write CSV files with a header."""
        rows.write.csv(self.path(name), mode="overwrite", **CSV_OPTIONS)
        return read_csv(self.spark, self.path(name), rows.schema)

    def write(
        self,
        tables: Mapping[str, DataFrame],
        csv: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Write several Parquet and CSV tables concurrently and return them by name."""
        writers = {name: partial(self.table, name, df) for name, df in tables.items()}
        writers |= {
            name: partial(self.csv, name, df) for name, df in (csv or {}).items()
        }
        return dict(zip(writers, run_concurrently(self.spark, *writers.values())))

    def text(self, name: str, text: str) -> None:
        """Write a single small text file."""
        filesystem.write_text(self.spark, self.path(name), text)

    def report(self, name: str, metrics: Mapping[str, Any]) -> None:
        """Log summary metrics and save them as `<name>.json`."""
        text = json.dumps(metrics, indent=2, default=str)
        log.info("%s: %s", name, text)
        self.text(f"{name}.json", text + "\n")

    def read_report(self, name: str) -> dict[str, Any] | None:
        """Return the metrics saved by `report`, or None if the file is missing or incomplete."""
        return read_json(self.spark, self.path(f"{name}.json"))
