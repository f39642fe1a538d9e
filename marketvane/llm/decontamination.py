"""Detect verbatim and paraphrased benchmark items in a training corpus.

Every passage of every document is embedded in a latent semantic space and compared with the
benchmark's passages by cosine similarity. A short quote of common words can have any similarity,
so every word n-gram is also looked up in an index of the benchmark. The context window around each
candidate is then verified word by word, using its longest common subsequence (LCS) with the item
and, for looser paraphrases, the presence of the answer.

Executors tokenize and embed the benchmark, and search one size-bounded partition of it at a time.
The corpus is scanned once for word frequencies, then twice per benchmark partition: once to fit
the space and once to search. Results for all but the last partition are checkpointed and joined
back on the text digest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from marketvane.llm.arrays import (
    counts_to_offsets,
    lookup_indices,
    concat_ranges,
    is_run_start,
    iter_text_slices,
)
from marketvane.llm.expressions import (
    INPUT_ROW_COL,
    pack_input_columns,
    unpack_input_columns,
    text_or_empty,
)
from marketvane.llm.latent_space import (
    BLOCK_WORDS,
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    deduplicate_buckets,
    fit_latent_space,
    compute_passage_idf,
    to_hash_buckets,
)
from marketvane.llm.run_index import RunIndex
from marketvane.llm.sparse_joins import sparse_join
from marketvane.llm.words import split_on_punctuation
from marketvane.runtime import checkpoint_to_shared_dir
from marketvane.sources.tables import spread

# Each word of an item chunk maps to one bit of a uint64 bitmask.
ITEM_CHUNK_WORDS = 64
SUFFIX_WORDS = 4
PART_BYTES = 2**22
SCORE_BATCH_SIZE = 2**20
VERIFY_BATCH_SIZE = 512
# Passages overlap by half, so one of them covers at least this fraction of any passage-length span.
WORST_CASE_ALIGNMENT = 0.75
LEAKS_SCHEMA = "array<struct<item_id: long, start: long, common_share: double, has_answer: boolean>>"
TOKENIZED_ITEMS_SCHEMA = "item_id long, words array<long>, answer array<long>"


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds for candidate retrieval and leak verification.

    A text containing `min_run` consecutive words of an item is always a leak, regardless of cosine
    similarity. Any other candidate needs a similarity of at least `min_cosine` times that expected
    of a verbatim copy. It must also contain `min_coverage` of the item's words, weighted by IDF,
    and `min_common` of them in order, or only `min_common_with_answer` if the answer is nearby.
    Items shorter than `min_words`, including the answer, are too ambiguous and are ignored.

    The latent space has `rank` dimensions. It is fitted on all benchmark and corpus passages, with
    the two datasets weighted about equally.
    """

    min_cosine: float = 0.4
    min_run: int = 13
    min_coverage: float = 0.5
    min_common: float = 0.6
    min_common_with_answer: float = 0.4
    min_words: int = 8
    rank: int = 160

    def __post_init__(self) -> None:
        if not 1 <= self.min_run <= ITEM_CHUNK_WORDS:
            raise ValueError(
                f"min_run must be from 1 to {ITEM_CHUNK_WORDS}, the length of a piece"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Add a `leaks` array with one struct per benchmark item found in the text, sorted by `item_id`.

    Each struct holds the word offset of the matching passage (`start`), the fraction of the item's
    words that occur there in order (`common_share`), and whether the answer was found
    (`has_answer`). Items longer than `ITEM_CHUNK_WORDS` words are searched in overlapping chunks,
    and the best-matching chunk is reported.

    `benchmark` has `item_id`, `text` and an optional `answer`, which defaults to the item's last
    words. An answer is checked in full regardless of length, and is appended to any item text
    shorter than `min_words`. Case and punctuation are ignored. Null and empty texts have no leaks,
    null item ids become -1, duplicate items are reported once, and duplicate rows are preserved.
    """
    return unpack_input_columns(_with_leaks(docs, benchmark, config), "leaks")


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return the rows in which `find_leaks` detects no leaks."""
    return (
        _with_leaks(docs, benchmark, config)
        .filter(size("leaks") == 0)
        .select(f"{INPUT_ROW_COL}.*")
    )


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakDetectionConfig
) -> DataFrame:
    """Return the packed rows with their `leaks`. The last benchmark partition is searched lazily."""
    texts = spread(docs.select(text_or_empty().alias("text")))
    num_passages, idf = compute_passage_idf(texts)
    corpus = texts.withColumn("weight", lit(1 / max(num_passages, 1)))
    digest = sha2(text_or_empty(), 256)
    empty_leaks = array().cast(LEAKS_SCHEMA)
    leaks = empty_leaks
    index_broadcast = None
    checkpoints = []
    for items in _partition_benchmark(benchmark, config.min_words):
        word_counts = (
            items.select(explode("words").alias("word"))
            .groupBy("word")
            .count()
            .toArrow()
        )
        if not len(word_counts):
            continue
        if index_broadcast is not None:
            hits = texts.select("text", explode(leaks).alias("leak"))
            checkpoints.append(
                checkpoint_to_shared_dir(hits.select(digest.alias("digest"), "leak"))
            )
            index_broadcast.destroy()
        weight = lit(BLOCK_WORDS / pc.sum(word_counts["count"]).as_py()).alias("weight")
        vocabulary = np.unique(to_hash_buckets(word_counts["word"].to_numpy()))
        space = fit_latent_space(
            items.select("text", weight), corpus, idf, vocabulary, config.rank
        )
        index_broadcast = _broadcast_search_index(items, space, config)
        leaks = _search_leaks(index_broadcast, config)

    if not checkpoints:
        return pack_input_columns(spread(docs), leaks=_best_leak_per_item(leaks))
    prior_leaks = reduce(DataFrame.union, checkpoints).groupBy("digest")
    prior_leaks = prior_leaks.agg(collect_set("leak").alias("known"))
    rows = sparse_join(
        pack_input_columns(spread(docs), digest=digest), prior_leaks, ["digest"], "left"
    )
    leaks = _best_leak_per_item(concat(coalesce("known", empty_leaks), leaks))
    return rows.withColumn("text", col(INPUT_ROW_COL)["text"]).select(
        INPUT_ROW_COL, leaks.alias("leaks")
    )


def _partition_benchmark(benchmark: DataFrame, min_words: int) -> list[DataFrame]:
    """Hash-partition the benchmark into tokenized DataFrames of about `PART_BYTES` of text each."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        coalesce(col("item_id").cast("long"), lit(-1)).alias("item_id"),
        text_or_empty().alias("text"),
        coalesce(answer.cast("string"), lit("")).alias("answer"),
    )
    (total_bytes,) = items.agg(
        F.sum(octet_length(concat("text", "answer")) + ITEM_CHUNK_WORDS)
    ).first()
    num_partitions = math.ceil((total_bytes or 0) / PART_BYTES)
    partition_id = pmod(xxhash64(*items.columns), lit(num_partitions))
    return [
        _tokenize_items(items.filter(partition_id == i), min_words)
        for i in range(num_partitions)
    ]


def _tokenize_items(items: DataFrame, min_words: int) -> DataFrame:
    """Return items of at least `min_words` words, with `words` and `answer` as word fingerprints.

    The answer is appended to any `text` that is too short to identify the item on its own.
    """

    def fingerprint_words(texts: pa.Array) -> pa.Array:
        words = split_on_punctuation(texts)
        return pa.ListArray.from_arrays(
            words.bounds, words.fingerprints().view(np.int64)
        )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_id, text, answer = batch.columns
            text_with_answer = pc.binary_join_element_wise(
                text, answer, pa.scalar(" ", text.type)
            )
            text = pc.if_else(
                split_on_punctuation(text).counts < min_words, text_with_answer, text
            )
            columns = [
                item_id,
                fingerprint_words(text),
                fingerprint_words(answer),
                text,
            ]
            yield pa.record_batch(columns, ["item_id", "words", "answer", "text"])

    tokenized = items.mapInArrow(tokenize, f"{TOKENIZED_ITEMS_SCHEMA}, text string")
    return tokenized.filter(size("words") >= max(min_words, 1))


def _best_leak_per_item(leaks: Column) -> Column:
    """Keep the best leak per `item_id`, sorted by id.

    Items that share an id may fall in different benchmark partitions.
    """

    def with_sort_key(leak: Column) -> Column:
        best_first = -leak["common_share"], ~leak["has_answer"]
        return struct(leak["item_id"], *best_first, leak.alias("leak"))

    def append_if_new(acc: Column, leak: Column) -> Column:
        is_duplicate = get(acc, size(acc) - 1)["item_id"] == leak["item_id"]
        return when(is_duplicate, acc).otherwise(array_append(acc, leak))

    sorted_leaks = sort_array(transform(leaks, with_sort_key))["leak"]
    return aggregate(sorted_leaks, array().cast(LEAKS_SCHEMA), append_if_new)


@dataclass(frozen=True)
class _Pieces:
    """Benchmark items split into chunks.

    `item` holds each chunk's item index and `words` its zero-padded word fingerprints. `item_id`
    and `answer_bounds` are indexed by item; `answer_bounds` holds offsets into the flat `answers`.
    """

    item: np.ndarray
    words: np.ndarray
    item_id: np.ndarray
    answers: np.ndarray
    answer_bounds: np.ndarray

    @classmethod
    def of(
        cls, items: pa.Table | pa.RecordBatch, config: LeakDetectionConfig
    ) -> "_Pieces":
        """Split each tokenized item into evenly sized chunks of at most `ITEM_CHUNK_WORDS` words.

        Adjacent chunks overlap so that any `min_run` consecutive words fall within one chunk.
        """
        fingerprints, offsets = _flatten_fingerprints(items["words"])
        overlap = config.min_run - 1
        num_ngrams = np.diff(offsets) - overlap
        num_chunks = np.maximum(-(-num_ngrams // (ITEM_CHUNK_WORDS - overlap)), 1)
        item = np.repeat(np.arange(len(items)), num_chunks)
        chunk_idx = concat_ranges(0, num_chunks)
        start, stop = (
            offsets[item] + num_ngrams[item] * n // num_chunks[item]
            for n in (chunk_idx, chunk_idx + 1)
        )
        words = _padded_slices(fingerprints, start, stop + overlap, ITEM_CHUNK_WORDS)
        return cls(
            item,
            words,
            items["item_id"].to_numpy(),
            *_flatten_fingerprints(items["answer"]),
        )

    def given_answer(self, chunk_idx: int) -> np.ndarray:
        """Return the answer fingerprints for a chunk's item, or an empty array if it has no answer."""
        item = self.item[chunk_idx]
        return self.answers[self.answer_bounds[item] : self.answer_bounds[item + 1]]


def _flatten_fingerprints(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened fingerprints of `lists` and the offsets of each list."""
    counts = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy().view(np.uint64), counts_to_offsets(counts)


def _broadcast_search_index(
    items: DataFrame, space: LatentSpace, config: LeakDetectionConfig
) -> Broadcast:
    """Embed one benchmark partition's chunks on the executors and broadcast its search index."""
    sc = items.sparkSession.sparkContext
    space_broadcast = sc.broadcast(vars(space))

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunks = _Pieces.of(batch, config)
            query_vectors = _build_query_vectors(
                LatentSpace(**space_broadcast.value), chunks, config.min_cosine
            )
            offsets = (
                counts_to_offsets(np.bincount(chunks.item)) * query_vectors.shape[1]
            )
            yield batch.append_column(
                "probes", pa.ListArray.from_arrays(offsets, query_vectors.ravel())
            )

    distinct_items = items.drop("text").distinct()
    embedded = distinct_items.mapInArrow(
        embed, f"{TOKENIZED_ITEMS_SCHEMA}, probes array<float>"
    )
    table = (
        embedded.withColumn("order", xxhash64(*distinct_items.columns))
        .toArrow()
        .sort_by("order")
    )
    space_broadcast.destroy()
    chunks = _Pieces.of(table, config)
    query_vectors = (
        pc.list_flatten(table["probes"]).to_numpy().reshape(len(chunks.item), -1)
    )
    ngram_index = RunIndex.of(chunks.words, config.min_run)
    return sc.broadcast((vars(space), vars(chunks), query_vectors, vars(ngram_index)))


def _search_leaks(index_broadcast: Broadcast, config: LeakDetectionConfig) -> Column:
    """Return a column of each text's leaks from the broadcast benchmark partition."""

    @arrow_udf(LEAKS_SCHEMA)
    def search_texts(texts: pa.Array) -> pa.Array:
        space, chunks, query_vectors, ngram_index = index_broadcast.value
        search_index = (
            LatentSpace(**space),
            _Pieces(**chunks),
            query_vectors,
            RunIndex(**ngram_index),
        )
        return pa.concat_arrays(
            [
                _find_batch_leaks(texts[s], *search_index, config)
                for s in iter_text_slices(texts)
            ]
        )

    return search_texts(text_or_empty())


def _build_query_vectors(
    space: LatentSpace, chunks: _Pieces, min_cosine: float
) -> np.ndarray:
    """Return one latent vector per chunk, scaled so that candidates have a dot product of at least 1.

    Even a verbatim copy has a cosine similarity below 1, since passage and chunk lengths differ.
    """
    buckets = deduplicate_buckets(to_hash_buckets(chunks.words))
    norms = space.lengths(buckets)
    latent = space.project(buckets) / norms[:, None]
    norm_ratio = norms / np.sqrt(
        PASSAGE_WORDS * np.mean(space.idf[buckets[buckets > 0]] ** 2)
    )
    verbatim_cosine = np.minimum(
        np.minimum(norm_ratio, 1 / norm_ratio), WORST_CASE_ALIGNMENT
    )
    latent_sq_norms = np.maximum((latent * latent).sum(axis=1), 1e-12)
    return (latent / (latent_sq_norms * verbatim_cosine * min_cosine)[:, None]).astype(
        np.float32
    )


def _find_batch_leaks(
    texts: pa.Array,
    space: LatentSpace,
    chunks: _Pieces,
    query_vectors: np.ndarray,
    ngram_index: RunIndex,
    config: LeakDetectionConfig,
) -> pa.Array:
    results = [[np.empty(0, dtype) for dtype in (int, int, int, float, bool)]]
    for passages in Passages.of(texts).portions(
        1 + SCORE_BATCH_SIZE // sum(query_vectors.shape)
    ):
        is_candidate = space.embed(passages) @ query_vectors.T >= 1
        is_candidate[_quotes(passages, ngram_index)] = True
        candidates = np.flatnonzero(is_candidate)
        for offset in range(0, len(candidates), VERIFY_BATCH_SIZE):
            passage_idx, chunk_idx = np.divmod(
                candidates[offset : offset + VERIFY_BATCH_SIZE], len(query_vectors)
            )
            results.append(
                _verify_candidates(
                    passages, passage_idx, chunks, chunk_idx, space.idf, config
                )
            )
    text_idx, item_id, start, common_share, has_answer = map(
        np.concatenate, zip(*results)
    )

    order = np.lexsort((start, ~has_answer, -common_share, item_id, text_idx))
    best = order[is_run_start(text_idx[order]) | is_run_start(item_id[order])]
    columns = [column[best] for column in (item_id, start, common_share, has_answer)]
    leaks = pa.StructArray.from_arrays(
        columns, ["item_id", "start", "common_share", "has_answer"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx[best], np.arange(len(texts) + 1)), leaks
    )


def _quotes(passages: Passages, ngram_index: RunIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage and chunk indices of the exact n-gram matches that start in `passages`.

    Each match is assigned to the last passage that contains its first word.
    """
    text_end = passages.bounds[passages.text + 1]
    is_last = passages.start + PASSAGE_WORDS >= text_end
    scan_end = np.where(is_last, text_end, passages.start + BLOCK_WORDS)
    position, chunk_idx = ngram_index.find(
        passages.prints[passages.start[0] : scan_end[-1] + ngram_index.length - 1]
    )
    position += passages.start[0]
    passage_idx = np.searchsorted(passages.start, position, "right") - 1
    within_text = position + ngram_index.length <= text_end[passage_idx]
    return passage_idx[within_text], chunk_idx[within_text]


def _verify_candidates(
    passages: Passages,
    passage_idx: np.ndarray,
    chunks: _Pieces,
    chunk_idx: np.ndarray,
    idf: np.ndarray,
    config: LeakDetectionConfig,
) -> tuple[np.ndarray, ...]:
    """Return the text index, item id, start, common share and answer flag of each confirmed leak."""
    words = chunks.words[chunk_idx]
    text_idx = passages.text[passage_idx]
    num_words = np.count_nonzero(words, axis=1)
    passage_start = passages.start[passage_idx]
    start = np.maximum(passage_start - num_words, passages.bounds[text_idx])
    stop = np.minimum(
        passage_start + PASSAGE_WORDS + num_words, passages.bounds[text_idx + 1]
    )
    windows = _padded_slices(passages.prints, start, stop, (stop - start).max())

    matches = _build_match_bitmasks(windows, words)
    common_share = common_subsequence_lengths(matches) / num_words
    has_coverage = _idf_weighted_coverage(matches, words, idf) >= config.min_coverage
    for _ in range(config.min_run - 1):
        matches = matches[:, 1:] & matches[:, :-1] << np.uint64(1)
    has_ngram = matches.any(axis=1)

    has_answer = np.zeros(len(chunk_idx), bool)
    may_leak = has_ngram | has_coverage & (
        common_share >= min(config.min_common_with_answer, config.min_common)
    )
    for i in np.flatnonzero(may_leak):
        given_answer = chunks.given_answer(chunk_idx[i])
        answer = (
            given_answer
            if len(given_answer)
            else words[i, : num_words[i]][-SUFFIX_WORDS:]
        )
        # An explicit answer lies outside the question, so widen the window by its length.
        lo = max(start[i] - len(given_answer), passages.bounds[text_idx[i]])
        hi = min(stop[i] + len(given_answer), passages.bounds[text_idx[i] + 1])
        has_answer[i] = (
            _idf_weighted_overlap(answer, passages.prints[lo:hi], idf)
            >= WORST_CASE_ALIGNMENT
        )

    min_share = np.where(has_answer, config.min_common_with_answer, config.min_common)
    is_leak = has_ngram | has_coverage & (common_share >= min_share)
    columns = (
        text_idx,
        chunks.item_id[chunks.item[chunk_idx]],
        passage_start - passages.bounds[text_idx],
        common_share,
        has_answer,
    )
    return tuple(column[is_leak] for column in columns)


def _idf_weighted_overlap(
    words: np.ndarray, window: np.ndarray, idf: np.ndarray
) -> float:
    """Return the IDF-weighted fraction of `words` found in `window`, for any number of words."""
    weights = idf[to_hash_buckets(words)].astype(float)
    return weights[lookup_indices(words, window) >= 0].sum() / weights.sum()


def common_subsequence_lengths(matches: np.ndarray) -> np.ndarray:
    """Compute the LCS length for each row of `_build_match_bitmasks` output (Hyyro, 2004)."""
    unmatched = np.full(len(matches), 2**64 - 1, np.uint64)
    for match_mask in np.ascontiguousarray(matches.T):
        available = unmatched & match_mask
        unmatched = (unmatched + available) | (unmatched - available)
    return np.bitwise_count(~unmatched)


def _build_match_bitmasks(windows: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return, for each word in `windows`, a bitmask of its positions in the same row of `words`."""
    is_match = np.zeros((*windows.shape, ITEM_CHUNK_WORDS), bool)
    np.equal(
        windows[:, :, None], words[:, None, :], out=is_match[:, :, : words.shape[1]]
    )
    return np.packbits(is_match, bitorder="little").view("<u8").reshape(
        windows.shape
    ) * (windows != 0)


def _idf_weighted_coverage(
    matches: np.ndarray, words: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Return the IDF-weighted fraction of matched words in each row of `words`."""
    positions = np.arange(words.shape[1], dtype=np.uint64)
    matched = np.bitwise_or.reduce(matches, axis=1)[:, None] >> positions & np.uint64(1)
    weights = idf[to_hash_buckets(words)]
    return (weights * matched).sum(axis=1) / weights.sum(axis=1)


def _padded_slices(
    values: np.ndarray, start: np.ndarray, stop: np.ndarray, width: int
) -> np.ndarray:
    """Return each `values[start:stop]` as a row, zero-padded to `width`."""
    indices = start[:, None] + np.arange(width)
    in_bounds = indices < stop[:, None]
    rows = np.zeros(indices.shape, values.dtype)
    rows[in_bounds] = values[indices[in_bounds]]
    return rows
