"""Track processed input files so that updates can read incrementally."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from marketvane.runtime import checkpoint_to_shared_dir
from marketvane.sources.batched_tables import AppendTable
from marketvane.sources.filesystem import FILE_VERSION_COLS, read_binary_files
from marketvane.sources.output import JobOutput
from marketvane.sources.tables import read_table, table_path


@contextmanager
def unapplied_rows(
    output: JobOutput, data_dir: str, names: Sequence[str]
) -> Iterator[list[DataFrame]]:
    """Yield the named tables, skipping files modified before the oldest unprocessed file.

    Files are marked as processed only if the `with` block exits without an error. Previously
    processed rows may be read again (at-least-once), so the block must be idempotent.
    """
    spark = output.spark
    listings = (read_binary_files(spark, table_path(data_dir, name)) for name in names)
    all_files_df = reduce(lambda a, b: a.union(b), listings).select(*FILE_VERSION_COLS)
    applied_files_table = AppendTable(
        spark, output.path("applied_files"), all_files_df.schema
    )
    new_files_df = checkpoint_to_shared_dir(
        all_files_df.subtract(applied_files_table.read())
    )
    (min_mtime_micros,) = new_files_df.agg(
        unix_micros(F.min("modificationTime"))
    ).first()
    # Spark pushes file metadata filters down to the listing, so skipped files are never opened.
    is_recent = unix_micros("_metadata.file_modification_time") >= lit(min_mtime_micros)
    yield [read_table(spark, data_dir, name).filter(is_recent) for name in names]
    applied_files_table.append(new_files_df)
