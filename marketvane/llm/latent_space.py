"""Latent semantic analysis (LSA) of TF-IDF passage vectors using a distributed randomized SVD.

A passage is two adjacent blocks of words, so consecutive passages overlap by half. Each word is
counted once per block so that heavily repeated words do not dominate. Words are hashed into a
fixed number of buckets, which bounds the size of all results returned by the executors.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketvane.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    to_byte_buffer,
    concat_ranges,
    is_run_start,
    iter_text_slices,
)
from marketvane.llm.words import split_on_punctuation

BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
# Bucket 0 is reserved for padding.
NUM_HASH_BUCKETS = 2**20
MAX_TERMS = 2**15
OVERSAMPLING = 16
POWER_ITERATIONS = 1
ROUNDING_TOLERANCE = 1e-6
PASSAGE_BATCH_SIZE = 2**13
VALUE_BATCH_SIZE = 2**18
CHUNK_VALUES = 2**12


def to_hash_buckets(fingerprints: np.ndarray) -> np.ndarray:
    """Map word fingerprints to hash buckets. Only fingerprint 0 (padding) maps to bucket 0."""
    return np.maximum(
        fingerprints.astype(np.int32) & (NUM_HASH_BUCKETS - 1), fingerprints != 0
    )


def deduplicate_buckets(buckets: np.ndarray) -> np.ndarray:
    """Sort each row of hash buckets and replace duplicates with 0."""
    buckets = np.sort(buckets, axis=1)
    return buckets * _first_occurrence_mask(buckets)


@dataclass(frozen=True)
class Passages:
    """A batch of overlapping passages.

    For each passage, `slots` holds its sorted hash buckets, `text` the index of its source text
    and `start` its offset into the word fingerprints in `prints`.
    """

    slots: np.ndarray
    text: np.ndarray
    start: np.ndarray
    prints: np.ndarray
    bounds: np.ndarray
    blocks: np.ndarray
    first_block: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        """Split `texts` into passages that cover every word. Texts without words produce none."""
        words = split_on_punctuation(texts)
        passage_counts = np.maximum((words.counts - 1) // BLOCK_WORDS, words.counts > 0)
        block_offsets = counts_to_offsets(passage_counts + 1)
        fingerprints = words.fingerprints()
        padded = np.zeros(block_offsets[-1] * BLOCK_WORDS, np.int32)
        padded[concat_ranges(block_offsets[:-1] * BLOCK_WORDS, words.counts)] = (
            to_hash_buckets(fingerprints)
        )
        blocks = deduplicate_buckets(padded.reshape(-1, BLOCK_WORDS))
        first_block = concat_ranges(block_offsets[:-1], passage_counts)
        buckets = np.sort(
            np.hstack([blocks[first_block], blocks[first_block + 1]]), axis=1
        )
        text_idx = np.repeat(np.arange(len(texts)), passage_counts)
        start = words.bounds[text_idx] + BLOCK_WORDS * (
            first_block - block_offsets[text_idx]
        )
        return cls(
            buckets, text_idx, start, fingerprints, words.bounds, blocks, first_block
        )

    def portions(self, batch_size: int = PASSAGE_BATCH_SIZE) -> Iterator["Passages"]:
        """Yield at most `batch_size` passages at a time to bound memory when embedding huge texts."""
        for offset in range(0, len(self.text), batch_size):
            sliced_fields = {
                name: getattr(self, name)[offset : offset + batch_size]
                for name in ("slots", "text", "start")
            }
            first_block = self.first_block[offset : offset + batch_size]
            blocks = self.blocks[first_block[0] : first_block[-1] + 2]
            yield replace(
                self,
                **sliced_fields,
                blocks=blocks,
                first_block=first_block - first_block[0]
            )


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model: each hash bucket's `idf` and `term` index, and IDF-weighted term `vectors`.

    Only words from the query passages are terms. All other words map to term 0, whose vector is
    zero. They cannot affect an inner product with a query passage, but still count toward norms.
    """

    idf: np.ndarray
    term: np.ndarray
    vectors: np.ndarray

    def lengths(self, buckets: np.ndarray) -> np.ndarray:
        """Return each row's TF-IDF L2 norm. Rows must be sorted, with each bucket at most twice."""
        weights = self.idf.take(buckets)
        duplicate_weights = weights[:, 1:] * (buckets[:, 1:] == buckets[:, :-1])
        return np.sqrt(
            np.vecdot(weights, weights)
            + 2 * np.vecdot(duplicate_weights, duplicate_weights)
        )

    def project(self, buckets: np.ndarray) -> np.ndarray:
        """Project the TF-IDF vector of each row of hash buckets into the latent space."""
        return _sum_selected_rows(self.vectors, self.term.take(buckets))

    def embed(self, passages: Passages, power: int = 1) -> np.ndarray:
        """Return each passage's latent vector divided by its TF-IDF norm raised to `power`."""
        block_vectors = self.project(passages.blocks)
        embeddings = (block_vectors[:-1] + block_vectors[1:]).take(
            passages.first_block, axis=0
        )
        embeddings *= self.lengths(passages.slots)[:, None] ** -power
        return embeddings


def compute_passage_idf(texts_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of passages in the `text` column and each hash bucket's IDF over them."""

    def count_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(NUM_HASH_BUCKETS)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                buckets = Passages.of(batch["text"][text_slice]).slots
                np.add.at(
                    counts,
                    buckets[_first_occurrence_mask(buckets) & (buckets > 0)],
                    1.0,
                )
                counts[0] += len(buckets)
        return counts

    counts = _sum_partition_vectors(texts_df, count_frequencies, NUM_HASH_BUCKETS)
    idf = np.log((counts[0] + 2) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    return int(counts[0]), idf


def fit_latent_space(
    targets_df: DataFrame,
    corpus_df: DataFrame,
    idf: np.ndarray,
    vocabulary: np.ndarray,
    rank: int,
) -> LatentSpace:
    """Fit the top `rank` components over the passages of two DataFrames of `text` and `weight`.

    The small `targets_df` is sketched at the full `rank` with power iterations. Only the strongest
    corpus components can compete with those, so `corpus_df` gets a narrower, single-pass sketch.
    If `vocabulary` has more than `MAX_TERMS` hash buckets, some of them share a term.
    """
    bucket_to_term = np.zeros(NUM_HASH_BUCKETS, np.int32)
    bucket_to_term[vocabulary] = 1 + np.arange(len(vocabulary)) % MAX_TERMS
    term_idf = (np.bincount(bucket_to_term, idf) / np.bincount(bucket_to_term))[:, None]
    idf = np.where(bucket_to_term > 0, term_idf[bucket_to_term, 0], idf).astype(
        np.float32
    )

    def build_space(basis: np.ndarray) -> LatentSpace:
        vectors = np.pad(basis, ((1, 0), (0, 0))) * term_idf
        return LatentSpace(idf, bucket_to_term, vectors.astype(np.float32))

    def compute_sketch(
        texts_df: DataFrame, num_components: int, num_passes: int
    ) -> np.ndarray:
        """Approximate V * S, up to a rotation, for the SVD A = U S V' of the passage matrix.

        The executors multiply a random test matrix by A'A. Only that product, which has one row
        per term, is factorized, using the Nystrom method (Halko, Martinsson and Tropp, 2011).
        """
        product = np.random.default_rng(0).standard_normal(
            (len(term_idf) - 1, num_components + OVERSAMPLING)
        )
        for _ in range(num_passes):
            test_matrix = np.linalg.qr(product).Q
            product = (
                _compute_term_sums(texts_df, build_space(test_matrix)) * term_idf
            )[1:]
        eigenvalues, eigenvectors = np.linalg.eigh(test_matrix.T @ product)
        is_significant = eigenvalues > ROUNDING_TOLERANCE * eigenvalues.max()
        return product @ (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        )

    sketches = np.hstack(
        [
            compute_sketch(targets_df, rank, 1 + POWER_ITERATIONS),
            compute_sketch(corpus_df, rank // 5, 1),
        ]
    )
    return build_space(np.linalg.svd(sketches, full_matrices=False).U[:, :rank])


def _compute_term_sums(texts_df: DataFrame, space: LatentSpace) -> np.ndarray:
    """Sum weighted passage embeddings per term, giving A'A times the basis before IDF scaling."""
    broadcast_space = texts_df.sparkSession.sparkContext.broadcast(vars(space))
    shape = space.vectors.shape

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        space = LatentSpace(**broadcast_space.value)
        sums = np.zeros(shape, np.float32)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                weights = batch["weight"][text_slice].to_numpy().astype(np.float32)
                for passages in Passages.of(batch["text"][text_slice]).portions():
                    embeddings = (
                        space.embed(passages, power=2) * weights[passages.text, None]
                    )
                    block_vectors = np.zeros(
                        (1 + len(passages.blocks), shape[1]), np.float32
                    )
                    block_vectors[1 + passages.first_block] = embeddings
                    block_vectors[2 + passages.first_block] += embeddings
                    _accumulate_by_term(
                        sums, space.term.take(passages.blocks).ravel(), block_vectors
                    )
        return sums.ravel()

    sums = _sum_partition_vectors(
        texts_df, multiply_partition, space.vectors.size
    ).reshape(shape)
    broadcast_space.destroy()
    return sums


def _accumulate_by_term(
    sums: np.ndarray, terms: np.ndarray, block_vectors: np.ndarray
) -> None:
    """Add each block's vector to its terms' `sums` in place, `BLOCK_WORDS` blocks at a time."""
    positions = np.flatnonzero(terms)
    positions = positions[np.argsort(terms[positions].astype(np.uint16), kind="stable")]
    term_starts = np.flatnonzero(is_run_start(terms[positions]))
    term_counts = np.diff(term_starts, append=len(positions))
    row_offsets = counts_to_offsets(-(-term_counts // BLOCK_WORDS))
    block_indices = np.zeros(row_offsets[-1] * BLOCK_WORDS, np.int32)
    block_indices[concat_ranges(row_offsets[:-1] * BLOCK_WORDS, term_counts)] = (
        1 + positions // BLOCK_WORDS
    )
    partial_sums = _sum_selected_rows(
        block_vectors, block_indices.reshape(-1, BLOCK_WORDS)
    )
    for i in np.flatnonzero(term_counts > BLOCK_WORDS):
        partial_sums[row_offsets[i]] = partial_sums[
            row_offsets[i] : row_offsets[i + 1]
        ].sum(axis=0)
    sums[terms[positions[term_starts]]] += partial_sums[row_offsets[:-1]]


def _sum_selected_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of `matrix` selected by each row of `indices`. Index 0 is padding.

    Rows with similar amounts of padding are batched together to avoid adding many zeros.
    """
    indices, sums = np.sort(indices, axis=1), np.empty(
        (len(indices), matrix.shape[1]), np.float32
    )
    padding_counts = np.count_nonzero(indices == 0, axis=1)
    order = np.argsort(padding_counts)
    batch_size = max(1, VALUE_BATCH_SIZE // indices.shape[1] // matrix.shape[1])
    for start in range(0, len(order), batch_size):
        rows = order[start : start + batch_size]
        sums[rows] = matrix.take(
            indices[rows, padding_counts[rows[0]] :].T, axis=0
        ).sum(axis=0)
    return sums


def _first_occurrence_mask(buckets: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each hash bucket in each sorted row."""
    is_first = is_run_start(buckets.ravel()).reshape(buckets.shape)
    is_first[:, 0] = True
    return is_first


def _sum_partition_vectors(
    df: DataFrame, partition_fn: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Apply `partition_fn` to each partition's batches and sum the resulting `size`-long vectors."""

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.pad(
            partition_fn(batches).astype(np.float32), (0, -size % CHUNK_VALUES)
        )
        values = to_binary_array(vector.reshape(-1, CHUNK_VALUES))
        yield pa.record_batch([np.arange(len(values)), values], ["chunk", "values"])

    def sum_chunks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (
            to_byte_buffer(batch["values"])[0].view(np.float32) for batch in batches
        )
        total = sum(
            buffer.reshape(-1, CHUNK_VALUES).sum(axis=0, dtype=float)
            for buffer in buffers
        )
        yield pa.record_batch(
            [[key[0].as_py()], [total.tobytes()]], ["chunk", "values"]
        )

    schema = "chunk long, values binary"
    totals_df = (
        df.mapInArrow(emit_chunks, schema)
        .groupBy("chunk")
        .applyInArrow(sum_chunks, schema)
    )
    vector = np.zeros((math.ceil(size / CHUNK_VALUES), CHUNK_VALUES))
    for chunk_id, values in totals_df.collect():
        vector[chunk_id] = np.frombuffer(values)
    return vector.ravel()[:size]
