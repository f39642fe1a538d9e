"""Exact token statistics from a histogram of tokenized document lengths.

Each text is tokenized once and only its length is kept. Suffix sums over the histogram then give
totals, quantiles and the tokens retained under any context limit, without rescanning the corpus.
"""

import base64
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, floor, lit, when

from marketvane.llm.arrays import counts_to_offsets, to_byte_buffer, iter_text_slices
from marketvane.llm.expressions import constant_array, text_or_empty
from marketvane.operators.ordering import RANGE_ID_COL, add_cumulative_sums
from marketvane.runtime import checkpoint_to_shared_dir
from marketvane.sources.tables import spread

TokenCounter = Callable[[pa.Array], np.ndarray]

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LONG_CHUNK_THRESHOLD = 200_000
ENCODE_BATCH_BYTES = 2**24
LENGTHS_PER_SLICE = 4096


def length_histogram(docs_df: DataFrame, vocab_path: str) -> DataFrame:
    """Count the `documents` of each token `length`, excluding special tokens.

    `vocab_path` is a local `.tiktoken` rank file, `.json` tokenizer or SentencePiece `.model`,
    which is broadcast to the executors. Null and empty texts have length 0. Duplicate rows are
    counted, and text that matches a special token is tokenized as ordinary text.
    """
    path = Path(vocab_path)
    if path.suffix not in COUNTER_FACTORIES:
        raise ValueError(
            f"A vocabulary file ends in one of {', '.join(COUNTER_FACTORIES)}"
        )
    make_counter = COUNTER_FACTORIES[path.suffix]
    vocab_broadcast = docs_df.sparkSession.sparkContext.broadcast(path.read_bytes())

    def build_batch_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_tokens = None
        for batch in filter(len, batches):
            count_tokens, texts = (
                count_tokens or make_counter(vocab_broadcast.value),
                batch["text"],
            )
            lengths = [
                count_tokens(texts[text_slice])
                for text_slice in iter_text_slices(texts, ENCODE_BATCH_BYTES)
            ]
            histogram = np.unique(np.concatenate(lengths), return_counts=True)
            yield pa.record_batch(list(histogram), ["length", "documents"])

    texts_df = spread(docs_df.select(text_or_empty().alias("text")))
    partial_counts_df = texts_df.mapInArrow(
        build_batch_histograms, "length long, documents long"
    )
    return partial_counts_df.groupBy("length").agg(
        F.sum("documents").alias("documents")
    )


def with_truncation_stats(histogram_df: DataFrame) -> DataFrame:
    """Add truncation statistics, treating each length as a context limit.

    Adds `longer_documents` and `longer_tokens` (documents over the limit and their tokens),
    `truncated_tokens` (corpus size after truncation), `quantile` (fraction of documents that fit),
    `total_documents` and `total_tokens`.
    """
    length = col("length")
    bucketed_df = checkpoint_to_shared_dir(histogram_df).withColumns(
        {
            "tokens": length * col("documents"),
            RANGE_ID_COL: -floor(length / LENGTHS_PER_SLICE),
        }
    )
    cumulative_df = add_cumulative_sums(
        bucketed_df, [], [length.desc()], ["documents", "tokens"]
    )
    return cumulative_df.selectExpr(
        "length",
        "documents",
        "documents_so_far - documents AS longer_documents",
        "tokens_so_far - tokens AS longer_tokens",
        "tokens_total - tokens_so_far + length * documents_so_far AS truncated_tokens",
        "(documents_total - documents_so_far + documents) / documents_total AS quantile",
        "documents_total AS total_documents",
        "tokens_total AS total_tokens",
    )


def length_quantiles(stats_df: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """For each quantile (`share`, 0 to 1), return the smallest `length` covering that fraction."""
    # Use decimals because 7 percent of 100 documents is slightly more than 7 in floating point.
    decimal_quantiles = array(*(lit(Decimal(str(quantile))) for quantile in quantiles))
    return (
        stats_df.withColumn("share", explode(decimal_quantiles))
        .filter("total_documents - longer_documents >= share * total_documents")
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("length").alias("length"))
    )


def truncated_totals(stats_df: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Return `kept_tokens`, `lost_tokens` and `cut_documents` for each `context_limit`."""
    exceeds_limit = col("length") > col("context_limit")
    docs_over_limit = F.max(
        when(exceeds_limit, expr("longer_documents + documents")).otherwise(0)
    )
    long_doc_tokens = F.max(
        when(exceeds_limit, expr("longer_tokens + length * documents")).otherwise(0)
    )
    lost_tokens = long_doc_tokens - docs_over_limit * col("context_limit")
    return (
        stats_df.withColumn(
            "context_limit", explode(constant_array(context_limits, "long"))
        )
        .groupBy("context_limit")
        .agg(
            (F.max("total_tokens") - lost_tokens).alias("kept_tokens"),
            lost_tokens.alias("lost_tokens"),
            docs_over_limit.alias("cut_documents"),
        )
    )


def _make_tiktoken_counter(contents: bytes) -> TokenCounter:
    """Build a token counter from BPE ranks that encodes each distinct chunk once per batch."""
    import regex
    import tiktoken

    lines = map(bytes.split, contents.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encode = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary

    def count_long_chunk_tokens(chunk: str) -> int:
        # tiktoken's regex engine overflows its stack on very long runs, so split the chunk first.
        piece_encoder = tiktoken.Encoding(
            "pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
        )
        return sum(
            len(piece_encoder.encode_ordinary(p))
            for p in regex.findall(SPLIT_PATTERN, chunk)
        )

    def count_tokens(texts: pa.Array) -> np.ndarray:
        chunks, text_offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        lengths = [
            (
                len(encode(chunk))
                if len(chunk) < LONG_CHUNK_THRESHOLD
                else count_long_chunk_tokens(chunk)
            )
            for chunk in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        return np.diff(
            counts_to_offsets(
                np.array(lengths, np.int32)[dict_encoded.indices.to_numpy()]
            )[text_offsets]
        )

    return count_tokens


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space next to a visible ASCII character, as `SPLIT_PATTERN` also does."""
    data, text_offsets = to_byte_buffer(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-2] |= (data[1:-1] == 0x20) & (
        is_visible[:-2] | is_visible[2:] & ~is_text_start[2:-1]
    )
    chunk_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_string(), len(chunk_offsets) - 1, buffers)
    return chunks, np.searchsorted(chunk_offsets, text_offsets)


def _make_json_counter(contents: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(contents)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return _make_per_text_counter(
        lambda text: tokenizer.encode(text, add_special_tokens=False)
    )


def _make_sentencepiece_counter(contents: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    return _make_per_text_counter(SentencePieceProcessor(model_proto=contents).encode)


def _make_per_text_counter(encode: Callable[[str], Sequence]) -> TokenCounter:
    return lambda texts: np.array(
        [len(encode(text)) for text in texts.to_pylist()], np.int64
    )


COUNTER_FACTORIES = {
    ".tiktoken": _make_tiktoken_counter,
    ".json": _make_json_counter,
    ".model": _make_sentencepiece_counter,
}
