"""Parquet tables updated in batches by a streaming query or a refresh job.

Each batch is written to its own directory and is committed once Spark writes the `_SUCCESS` marker.
A job that fails mid-write therefore leaves the table unchanged, and replaying a committed batch is
a no-op. Concurrent writers to the same table are not supported.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from marketvane.sources import filesystem
from marketvane.sources.tables import create_small_table

RowFilter = Callable[[DataFrame], DataFrame]

BATCH_COL = "_batch"

# Some clusters disable the `_SUCCESS` marker, but these tables need it to detect commits.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


@dataclass(frozen=True)
class AppendTable:
    """An append-only table written in batches."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append `rows` under ID `batch` (default: the next ID), unless it is already committed."""
        batch = (
            len(_list_committed_batch_ids(self.spark, self.path))
            if batch is None
            else batch
        )
        _write_batch_idempotent(
            rows.selectExpr(*self.schema.names), f"{self.path}/batch-{batch}"
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        batch_ids = _list_committed_batch_ids(self.spark, self.path)
        return _read_batches(
            self.spark,
            [f"{self.path}/batch-{batch_id}" for batch_id in batch_ids],
            self.schema,
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key.

    An upsert writes only the incoming rows; reads select the row with the greatest `recency` per
    key, which defaults to last-write-wins. Compaction is tiered: every `snapshot_every` batches are
    merged into a snapshot, and that many snapshots are in turn merged into a larger one, so older
    rows are rewritten less and less often. Data covered by a snapshot may be expired once the next
    batch is committed.

    Each directory is partitioned by `partitions`, which maps partition column names to SQL
    expressions over the keys.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    recency: Sequence[str] = (BATCH_COL,)
    snapshot_every: int = 32
    partitions: Mapping[str, str] = field(default_factory=dict)

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        return max(_list_committed_batch_ids(self.spark, self.path), default=-1) + 1

    def upsert(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert `rows`, which must be unique by key, and return the batch as stored."""
        batch = self.next_batch() if batch is None else batch
        self._write(rows, "batch", batch)
        if (span := self._snapshot_span(batch)) > 1:
            self._write(
                self._newest(self._folders(batch + 1 - span, batch)), "snapshot", batch
            )
        return self.read_batch(batch)

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows written by a single committed batch."""
        return self._newest([f"{self.path}/batch-{batch}"])

    def read(
        self, before: int | None = None, only: RowFilter | None = None
    ) -> DataFrame:
        """Read the latest row per key, optionally as of just before batch `before`.

        `only` filters the stored rows on key or partition columns before deduplication, so the rest
        of the table is not shuffled and may be pruned from the scan.
        """
        last_batch = (self.next_batch() if before is None else before) - 1
        return self._newest(self._folders(0, last_batch), only)

    def _newest(self, paths: Sequence[str], only: RowFilter | None = None) -> DataFrame:
        internal_fields = (
            StructField(name, LongType()) for name in (BATCH_COL, *self.partitions)
        )
        storage_schema = StructType([*self.schema, *internal_fields])
        path_groups = (
            [[path] for path in paths] if self.partitions and paths else [paths]
        )
        rows = reduce(
            lambda a, b: a.union(b),
            (_read_batches(self.spark, group, storage_schema) for group in path_groups),
        )
        if only:
            rows = only(rows)
        if len(paths) > 1:
            value_cols = ", ".join(
                name for name in self.schema.names if name not in self.keys
            )
            latest_values = max_by(
                expr(f"struct({value_cols})"), struct(*self.recency)
            ).alias("newest")
            rows = (
                rows.groupBy(*self.keys)
                .agg(latest_values)
                .select(*self.keys, "newest.*")
            )
        return rows.selectExpr(*self.schema.names)

    def _write(self, rows: DataFrame, dir_prefix: str, batch: int) -> None:
        partition_exprs = (
            f"{expression} AS {name}" for name, expression in self.partitions.items()
        )
        rows = rows.selectExpr(
            *self.schema.names, f"{batch}L AS {BATCH_COL}", *partition_exprs
        )
        if self.partitions:
            rows = rows.hint("rebalance", *self.partitions)
            rows = rows.sortWithinPartitions(*self.partitions, *self.keys)
        _write_batch_idempotent(
            rows, f"{self.path}/{dir_prefix}-{batch}", list(self.partitions)
        )

    def _snapshot_span(self, batch: int) -> int:
        """Return the number of batches to compact after `batch`, or 1 if no snapshot is due."""
        span = 1
        while (batch + 1) % (span * self.snapshot_every) == 0:
            span *= self.snapshot_every
        return span

    def _folders(self, first_batch: int, last_batch: int) -> list[str]:
        """Return the fewest committed directories that cover the inclusive batch range."""
        paths = []
        while last_batch >= first_batch:
            span = self._snapshot_span(last_batch)
            snapshot_path = f"{self.path}/snapshot-{last_batch}"
            has_snapshot = span > 1 and _is_committed(self.spark, snapshot_path)
            paths.append(
                snapshot_path if has_snapshot else f"{self.path}/batch-{last_batch}"
            )
            last_batch -= span if has_snapshot else 1
        return paths


def make_key_filter(keys_df: DataFrame) -> RowFilter:
    """Build an `UpsertTable.read` filter that semi-joins to `keys_df` on all of its columns."""
    return lambda rows: rows.join(keys_df.distinct(), keys_df.columns, "left_semi")


def _read_batches(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    if not paths:
        return create_small_table(spark, [], schema.toNullable().toDDL())
    return spark.read.schema(schema).parquet(*paths)


def _write_batch_idempotent(
    rows: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> None:
    if _is_committed(rows.sparkSession, path):
        # A stateful streaming query commits its state only if the batch is fully consumed.
        rows.write.save(format="noop", mode="append")
    else:
        writer = rows.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(
            *partition_cols
        )
        writer.parquet(path, mode="overwrite")


def _is_committed(spark: SparkSession, path: str) -> bool:
    return filesystem.exists(spark, f"{path}/_SUCCESS")


def _list_committed_batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Return batch IDs in ascending order, up to the last committed batch.

    A batch starts only after the previous one commits, so earlier batches need no check.
    """
    matches = (
        re.fullmatch(r"batch-(\d+)", name) for name in filesystem.list_dir(spark, path)
    )
    batch_ids = sorted(int(match[1]) for match in matches if match)
    while batch_ids and not _is_committed(spark, f"{path}/batch-{batch_ids[-1]}"):
        batch_ids.pop()
    return batch_ids
