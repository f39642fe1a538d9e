"""Exact substring deduplication using tiered suffix arrays.

Suffixes are hash-partitioned by their leading bytes (the anchor), so matching text lands in the
same bucket after a single shuffle. Within a bucket, each new batch of suffixes is sorted into an
array, merge-scanned against the existing levels for long matches, and added as a new level. Levels
of similar size are merged (Bentley and Saxe, 1980). `RepeatIndex` persists levels between runs.

Skew is handled in two ways. Duplicates are resolved within each task before the shuffle, and the
windows of a hot anchor (one too frequent for a single bucket) are partitioned by all their bytes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    crc32,
    desc,
    lit,
    octet_length,
    struct,
)

from marketvane.llm.arrays import to_byte_buffer
from marketvane.llm.expressions import (
    INPUT_ROW_COL,
    pack_input_columns,
    unpack_input_columns,
    text_or_empty,
)
from marketvane.llm.sparse_joins import split_by_bloom_filter
from marketvane.llm.suffix_arrays import (
    SPAN_COLUMNS,
    EntryLayout,
    TieredSuffixArrays,
    merge_spans,
    merge_suffix_arrays,
)
from marketvane.operators.relational import left_join_skewed
from marketvane.runtime import checkpoint_to_shared_dir, get_shuffle_partitions
from marketvane.sources import filesystem
from marketvane.sources.output import JobOutput
from marketvane.sources.tables import spread

BUCKET_BYTES = 2**25
BATCH_BYTES = 2**22
SORT_BYTES = 2**26
COMPRESSION_LEVEL = 5
# Hot anchors are estimated by sampling, as in a range partitioner. This only affects load balance.
PROBED_TEXTS, PROBED_ENTRIES = 1 / 16, 1 / 32
MAX_HOT_ANCHORS = 1_000_000
# A batch's anchor bitmap uses 16 bits per anchor, up to MAX_BITMAP_WORDS 64-bit words (32 MB).
ANCHORS_PER_WORD, MAX_BITMAP_WORDS = 4, 2**22

# Each row holds either a compressed suffix array with its bucket and level, or a span.
PARTS_SCHEMA = "bucket int, level int, run binary, doc_key long, variant long, start long, end long"
NEW, FOUND = 2**30, 2**30 + 1
SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def remove_repeats(docs_df: DataFrame, min_match: int = 100) -> DataFrame:
    """Remove repeated substrings, adding the `removed` UTF-8 byte spans and the `kept` bytes.

    A byte is removed if it is part of a `min_match`-byte substring that also starts earlier, either
    in a document with a smaller `doc_id` or in the same document. Matches are evaluated against
    the original input, may overlap and never cross documents. Removing a span can split a
    multi-byte character, so `kept` is binary.

    Null text is treated as empty, and null IDs sort last. Duplicate rows count as one document and
    all get the same result. Different texts with the same ID are ordered by their CRC-32.
    """
    return remove_spans(docs_df, find_repeated_spans(docs_df, min_match))


def find_repeated_spans(docs_df: DataFrame, min_match: int = 100) -> DataFrame:
    """Return the possibly overlapping spans `remove_repeats` removes, as input to `remove_spans`."""
    texts_df = _sort_by_doc_key(docs_df)
    plan = _Plan.fitting(EntryLayout(min_match), texts_df)
    return plan.scan(plan.deal(texts_df)).select(*SPAN_COLUMNS)


def remove_spans(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add `removed`, the merged (`start`, `end`) spans from `spans_df`, and the `kept` bytes.

    A Bloom filter limits the shuffle to texts that may have a span.
    """
    join_keys = list(_doc_key_columns())
    doc_spans_df = spans_df.groupBy(*join_keys).agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    doc_spans_df = checkpoint_to_shared_dir(doc_spans_df)
    candidates_df, unmatched_df = split_by_bloom_filter(
        pack_input_columns(docs_df, **_doc_key_columns()),
        doc_spans_df,
        join_keys,
        doc_spans_df.count(),
    )
    text_bytes = coalesce(col(INPUT_ROW_COL)["text"].cast("binary"), lit(b""))
    unchanged_df = unmatched_df.select(
        INPUT_ROW_COL,
        F.array().cast(SPANS_SCHEMA).alias("removed"),
        text_bytes.alias("kept"),
    )
    return unpack_input_columns(
        _join_and_remove_spans(candidates_df, doc_spans_df).union(unchanged_df),
        "removed",
        "kept",
    )


def _join_and_remove_spans(rows: DataFrame, doc_spans_df: DataFrame) -> DataFrame:
    """Join packed rows to their spans and remove those spans from the text.

    Texts are compressed before the shuffle, making them a third smaller than with Spark's codec.
    """

    @arrow_udf("binary")
    def compress_udf(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(COMPRESSION_LEVEL).compress
        return pa.array(
            [data and compress(data) for data in texts.to_pylist()], pa.binary()
        )

    @arrow_udf("binary")
    def decompress_udf(texts: pa.Array) -> pa.Array:
        return pa.array(_decompress_texts(texts), pa.binary())

    @arrow_udf(f"struct<removed: {SPANS_SCHEMA}, kept: binary>")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        text_idx, (starts, ends) = (
            span_lists.value_parent_indices(),
            span_lists.flatten().flatten(),
        )
        merged_spans = merge_spans(np.column_stack([text_idx, starts, ends]))
        offsets = np.searchsorted(merged_spans[:, 0], np.arange(len(texts) + 1))
        cleaned_texts = []
        for text, low, high in zip(_decompress_texts(texts), offsets, offsets[1:]):
            data, boundaries = text or b"", [
                0,
                *merged_spans[low:high, 1:].ravel().tolist(),
                None,
            ]
            cleaned_texts.append(
                b"".join(data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2]))
            )
        span_structs = pa.StructArray.from_arrays(
            [merged_spans[:, 1], merged_spans[:, 2]], ["start", "end"]
        )
        columns = [
            pa.ListArray.from_arrays(offsets, span_structs),
            pa.array(cleaned_texts, pa.binary()),
        ]
        return pa.StructArray.from_arrays(columns, ["removed", "kept"])

    rows = rows.withColumn(
        "data", compress_udf(col(INPUT_ROW_COL)["text"].cast("binary"))
    )
    compressed_df = rows.withColumn(
        INPUT_ROW_COL, col(INPUT_ROW_COL).withField("text", lit(None).cast("string"))
    )
    restored_df = left_join_skewed(
        compressed_df, doc_spans_df, list(_doc_key_columns())
    ).select(
        col(INPUT_ROW_COL)
        .withField("text", decompress_udf("data").cast("string"))
        .alias(INPUT_ROW_COL),
        remove_spans_udf("data", "spans").alias("cut"),
    )
    return restored_df.select(INPUT_ROW_COL, "cut.*")


class RepeatIndex:
    """An incremental suffix array index of all batches added so far, persisted in `folder`.

    A batch is committed when its manifest is written, so an interrupted batch can be retried.
    Levels superseded by a merge stay on disk until the storage's retention policy expires them.
    """

    def __init__(self, spark: SparkSession, folder: str, min_match: int = 100) -> None:
        self.spark = spark
        self.output = JobOutput(spark, folder)
        self.layout = EntryLayout(min_match)

    def levels(self) -> dict[int, int]:
        """Return the size in bytes of each level's entries, keyed by the batch that wrote it."""
        return dict(self._manifest()["levels"])

    def add(self, docs_df: DataFrame) -> DataFrame:
        """Index a batch and return the newly detected repeated spans, as input to `remove_spans`.

        Across all batches, the spans cover what `find_repeated_spans` finds in the full corpus.
        They can therefore refer to documents from earlier batches if this one has smaller IDs.

        All levels are read, but only those merged with the batch are shuffled in full. The others
        are filtered to suffixes whose anchors may occur in the batch.
        """
        manifest = self._manifest()
        batch_id = manifest["batch"] + 1
        level_sizes = dict(manifest["levels"])
        texts_df = _sort_by_doc_key(docs_df)
        paths = [self.output.path(f"batch-{level}") for level in level_sizes]
        stored_df = (
            self.spark.read.schema(PARTS_SCHEMA)
            .parquet(*paths)
            .filter("run IS NOT NULL")
        )
        plan = _Plan.fitting(
            self.layout,
            texts_df,
            stored_df,
            sum(level_sizes.values()),
            manifest["crowded"],
        )

        merged_size = plan.new_bytes
        levels_to_merge = set()
        while level_sizes and level_sizes[max(level_sizes)] <= 2 * merged_size:
            levels_to_merge.add(max(level_sizes))
            merged_size += level_sizes.pop(max(level_sizes))
        should_merge = col("level").isin(*levels_to_merge)
        runs_df = plan.deal(texts_df).union(plan.deal(stored_df.filter(should_merge)))
        if level_sizes:
            runs_df = runs_df.union(
                plan.deal(
                    stored_df.filter(~should_merge), only=plan.anchors_of(texts_df)
                )
            )
        parts_df = plan.scan(runs_df, batch_id, frozenset(levels_to_merge))
        written_df = self.output.table(f"batch-{batch_id}", parts_df)
        manifest |= {
            "batch": batch_id,
            "levels": [*level_sizes.items(), (batch_id, merged_size)],
            "crowded": plan.crowded.value.tolist(),
        }
        self.output.report(f"manifest-{batch_id:09}", manifest)
        return written_df.filter("run IS NULL").select(*SPAN_COLUMNS)

    def _manifest(self) -> dict:
        filenames = sorted(
            filesystem.list_dir(self.spark, self.output.folder), reverse=True
        )
        manifests = (
            self.output.read_report(name[:-5])
            for name in filenames
            if name.startswith("manifest-")
        )
        empty_manifest = {
            "batch": 0,
            "min_match": self.layout.match,
            "levels": [],
            "crowded": [],
        }
        manifest = next(filter(None, manifests), empty_manifest)
        if manifest["min_match"] != self.layout.match:
            raise ValueError(
                f"The index was built for matches of {manifest['min_match']} bytes"
            )
        return manifest


def _decompress_texts(texts: pa.Array) -> Iterator[bytes | None]:
    decompress = zstandard.ZstdDecompressor().decompress
    return (data and decompress(data) for data in texts.to_pylist())


def _doc_key_columns() -> dict[str, Column]:
    return {
        "doc_key": coalesce(col("doc_id").cast("long"), lit(2**63 - 1)),
        "variant": crc32(text_or_empty().cast("binary")),
    }


def _sort_by_doc_key(docs_df: DataFrame) -> DataFrame:
    """Sort texts by key within partitions so that a retried task resolves the same duplicates."""
    key_cols = (column.alias(name) for name, column in _doc_key_columns().items())
    return spread(
        docs_df.select(*key_cols, text_or_empty().alias("text"))
    ).sortWithinPartitions(*_doc_key_columns())


@dataclass(frozen=True)
class _Plan:
    """Partitioning plan that assigns suffixes to buckets for one execution."""

    layout: EntryLayout
    buckets: int
    crowded: Broadcast
    new_bytes: int

    @classmethod
    def fitting(
        cls,
        layout: EntryLayout,
        texts_df: DataFrame,
        stored_df: DataFrame | None = None,
        stored_bytes: int = 0,
        crowded: Iterable[int] = (),
    ) -> "_Plan":
        """Choose a bucket count for the new and stored entries, and detect hot anchors."""

        def sample_anchors(
            batches: Iterator[pa.RecordBatch], fraction: float
        ) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng(0)
            for _, entries in _iter_entries(layout, batches):
                is_anchored = ~entries.view(layout.fields)["unanchored"]
                sampled = entries[is_anchored & (rng.random(len(entries)) < fraction)]
                yield pa.record_batch(
                    [layout.route(sampled).view(np.int64)], ["anchor"]
                )

        spark = texts_df.sparkSession
        sample_rate = PROBED_TEXTS * PROBED_ENTRIES
        sample_df = texts_df.sample(PROBED_TEXTS, seed=0)
        anchors_df = sample_df.mapInArrow(
            lambda batches: sample_anchors(batches, PROBED_ENTRIES), "anchor long"
        )
        if stored_df is not None:
            anchors_df = anchors_df.union(
                stored_df.mapInArrow(
                    lambda b: sample_anchors(b, sample_rate), "anchor long"
                )
            )
        counts_df = anchors_df.groupBy("anchor").count()
        hot_anchors_df = counts_df.filter(
            col("count") > sample_rate * BUCKET_BYTES / layout.fields.itemsize
        )
        hot_anchor_rows = hot_anchors_df.orderBy(desc("count")).take(MAX_HOT_ANCHORS)
        crowded = np.array(
            sorted({*crowded, *(row["anchor"] for row in hot_anchor_rows)}), np.int64
        )

        (text_bytes,) = texts_df.agg(F.sum(octet_length("text"))).first()
        new_bytes = (text_bytes or 0) * 2 // (layout.reach + 2) * layout.fields.itemsize
        num_partitions = get_shuffle_partitions(spark)
        num_buckets = num_partitions * max(
            1, math.ceil((new_bytes + stored_bytes) / BUCKET_BYTES / num_partitions)
        )
        return cls(
            layout, num_buckets, spark.sparkContext.broadcast(crowded), new_bytes
        )

    def anchors_of(self, texts_df: DataFrame) -> Broadcast:
        """Broadcast a size-bounded bitmap with a bit set for every anchor in `texts_df`."""
        num_entries = self.new_bytes // self.layout.fields.itemsize
        num_words = min(1 + num_entries // ANCHORS_PER_WORD, MAX_BITMAP_WORDS)

        def emit_anchor_bits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, entries in _iter_entries(self.layout, batches):
                for chunk in self._spread_crowds(entries):
                    yield pa.record_batch(
                        [*self._word_and_bit(chunk, num_words)], ["word", "bit"]
                    )

        bits_df = texts_df.mapInArrow(emit_anchor_bits, "word long, bit long")
        word_idx, set_bits = (
            bits_df.groupBy("word").agg(bit_or("bit")).toArrow().columns
        )
        bitmap = np.zeros(num_words, np.int64)
        bitmap[word_idx.to_numpy()] = set_bits.to_numpy()
        return texts_df.sparkSession.sparkContext.broadcast(bitmap)

    def deal(self, rows: DataFrame, only: Broadcast | None = None) -> DataFrame:
        """Partition the entries of texts or stored levels into sorted runs by bucket.

        If `only` is a bitmap from `anchors_of`, entries whose bit is not set are filtered out.
        """

        def filter_by_bitmap(entries: np.ndarray) -> np.ndarray:
            if only is None:
                return entries
            word_idx, bit_mask = self._word_and_bit(entries, len(only.value))
            return entries[(only.value[word_idx] & bit_mask) != 0]

        def build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for level, group in groupby(
                _iter_entries(self.layout, batches), lambda pair: pair[0]
            ):
                chunks = (
                    chunk
                    for _, entries in group
                    for chunk in self._spread_crowds(entries)
                )
                for suffix_array in _iter_suffix_arrays(
                    map(filter_by_bitmap, chunks), SORT_BYTES
                ):
                    suffix_array, duplicate_spans = self.layout.without_copies(
                        suffix_array
                    )
                    yield from self._runs(suffix_array, level)
                    if level == NEW and len(duplicate_spans):
                        merged_spans = merge_spans(duplicate_spans)
                        yield _build_run_batch(
                            int(merged_spans[0, 1]) % self.buckets, FOUND, merged_spans
                        )
                    del suffix_array

        return rows.mapInArrow(build_runs, PARTS_SCHEMA)

    def scan(
        self,
        runs_df: DataFrame,
        output_level: int | None = None,
        levels_to_merge: frozenset[int] = frozenset(),
    ) -> DataFrame:
        """Shuffle runs by bucket and return the spans of all repeats.

        If `output_level` is set, also return the new entries and those of `levels_to_merge`,
        merged into that level.
        """

        def scan_bucket(bucket: int, rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
            levels = TieredSuffixArrays(self.layout)
            read_only_levels = []
            for level, level_rows in groupby(rows, lambda row: row[1]):
                blobs = (zstandard.decompress(run) for *_, run in level_rows)
                arrays = (
                    np.frombuffer(blob, f"S{self.layout.fields.itemsize}")
                    for blob in blobs
                )
                if level == FOUND:
                    for blob in blobs:
                        yield _build_span_batch(
                            np.frombuffer(blob, (np.int64, len(SPAN_COLUMNS)))
                        )
                elif level == NEW:
                    for batch in _iter_suffix_arrays(arrays, BATCH_BYTES):
                        yield _build_span_batch(
                            levels.scan(batch, tuple(read_only_levels))
                        )
                        levels.insert(batch)
                elif level in levels_to_merge:
                    levels.insert(merge_suffix_arrays(list(arrays)))
                else:
                    read_only_levels.append(merge_suffix_arrays(list(arrays)))
            if output_level is not None and levels.arrays:
                yield _build_run_batch(
                    bucket, output_level, merge_suffix_arrays(levels.arrays)
                )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bucket, rows in groupby(_iter_run_tuples(batches), lambda row: row[0]):
                yield from scan_bucket(bucket, rows)

        partitioned_df = runs_df.repartitionById(
            get_shuffle_partitions(runs_df.sparkSession), "bucket"
        )
        return partitioned_df.sortWithinPartitions("bucket", "level").mapInArrow(
            scan_partition, PARTS_SCHEMA
        )

    def _spread_crowds(self, entries: np.ndarray) -> Iterator[np.ndarray]:
        if len(hot_anchors := self.crowded.value):
            anchors = self.layout.route(entries).view(np.int64)
            is_hot = (
                hot_anchors.take(np.searchsorted(hot_anchors, anchors), mode="clip")
                == anchors
            )
            yield self.layout.unanchored(entries[is_hot])
            entries = entries[~is_hot]
        yield entries

    def _word_and_bit(
        self, entries: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        bit_idx = (self.layout.route(entries) % np.uint64(64 * num_words)).view(
            np.int64
        )
        return bit_idx >> 6, 1 << (bit_idx & 63)

    def _runs(self, suffix_array: np.ndarray, level: int) -> Iterator[pa.RecordBatch]:
        entry_buckets = (
            self.layout.route(suffix_array) % np.uint64(self.buckets)
        ).astype(np.int32)
        order = np.argsort(entry_buckets, kind="stable")
        bucket_ids, bucket_starts = np.unique(entry_buckets[order], return_index=True)
        for bucket_id, indices in zip(
            bucket_ids.tolist(), np.split(order, bucket_starts[1:])
        ):
            yield _build_run_batch(bucket_id, level, suffix_array[indices])


def _iter_entries(
    layout: EntryLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (level, entries) for each chunk of texts or each stored run."""
    for batch in batches:
        if "text" in batch.schema.names:
            keys = batch["doc_key"].to_numpy(), batch["variant"].to_numpy()
            yield from (
                (NEW, chunk)
                for chunk in layout.entries(*to_byte_buffer(batch["text"]), *keys)
            )
        else:
            for _, level, run in _iter_run_tuples([batch]):
                yield level, np.frombuffer(
                    zstandard.decompress(run), f"S{layout.fields.itemsize}"
                )


def _iter_run_tuples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        for row in zip(batch["bucket"], batch["level"], batch["run"]):
            yield tuple(value.as_py() for value in row)


def _iter_suffix_arrays(
    chunks: Iterable[np.ndarray], max_bytes: int
) -> Iterator[np.ndarray]:
    """Buffer entries and yield them as sorted suffix arrays of about `max_bytes` each."""
    buffer, buffered_bytes = [], 0

    def flush() -> np.ndarray:
        entries = np.concatenate(buffer)
        buffer.clear()
        return entries[np.argsort(entries, kind="stable")]

    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= max_bytes:
            buffered_bytes = 0
            yield flush()
    if buffered_bytes:
        yield flush()


def _build_run_batch(bucket: int, level: int, array: np.ndarray) -> pa.RecordBatch:
    run = zstandard.compress(array.tobytes(), COMPRESSION_LEVEL)
    run_columns = [
        pa.array([bucket], pa.int32()),
        pa.array([level], pa.int32()),
        pa.array([run]),
    ]
    return _build_parts_batch(
        run_columns, [pa.nulls(1, pa.int64())] * len(SPAN_COLUMNS)
    )


def _build_span_batch(spans: np.ndarray) -> pa.RecordBatch:
    run_columns = [
        pa.nulls(len(spans), dtype) for dtype in (pa.int32(), pa.int32(), pa.binary())
    ]
    return _build_parts_batch(run_columns, [pa.array(column) for column in spans.T])


def _build_parts_batch(
    run_columns: list[pa.Array], span_columns: list[pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch(
        [*run_columns, *span_columns], ["bucket", "level", "run", *SPAN_COLUMNS]
    )
