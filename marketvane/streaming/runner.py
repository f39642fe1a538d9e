"""Run streaming queries in micro-batches, checkpointing to the job's output directory."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketvane.sources.output import JobOutput
from marketvane.sources.tables import stream_table

# Without a watermark, deduplication state is never evicted, so store it off-heap in RocksDB.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch. Defaults to all new files.
        every: Trigger interval, such as `1 minute`. If set, the job runs until it is stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        return stream_table(spark, data_dir, table, self.files_per_batch)

    def run(
        self,
        stream_df: DataFrame,
        output: JobOutput,
        batch_handler: Callable[[DataFrame, int], object],
    ) -> None:
        """Call `batch_handler` with each micro-batch's new or updated rows and its batch ID.

        After a restart, the last batch may be replayed with the same rows and ID.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_handler(batch_df, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        with _use_default_conf(output.spark, STATE_STORE_DEFAULTS):
            query = writer.trigger(**trigger).start(
                checkpointLocation=output.path("progress")
            )
        query.awaitTermination()


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream on `id_col`, however far apart the duplicates arrive.

    Streaming deduplication has no map-side combine, so a retry storm would skew the shuffle onto
    one task. Each Arrow batch is therefore deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_col], return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_col]
    )


@contextmanager
def _use_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset session configs. A query keeps those it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
