"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Two signatures match at each position with probability equal to the texts' Jaccard similarity.
Given `m` matches in `n` positions and a uniform prior, the posterior similarity is
Beta(m + 1, n - m + 1). A pair is pruned as soon as its probability of reaching the threshold is
negligible, so dissimilar pairs need few comparisons (Satuluri and Parthasarathy, 2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketvane.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    mix64,
    is_run_start,
    iter_text_slices,
)
from marketvane.llm.words import GOLDEN_RATIO, split_on_whitespace

MAX_SIGNATURE_LENGTH = 288
COMPARISON_STEP_SIZE = 32
SHINGLES_AT_ONCE = 2**21
MATRIX_CELLS = 2**22


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the hashes of all `size`-word shingles, and each text's offsets.

    A text with fewer than `size` words, including an empty one, produces a single shingle.
    """
    words = split_on_whitespace(texts)
    padded_offsets = counts_to_offsets(np.maximum(words.counts, size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.fingerprints()
    hashes = padded[size - 1 :].copy()
    for shift in range(size - 1):
        hashes *= GOLDEN_RATIO
        hashes += padded[shift : shift + len(hashes)]
    shingle_counts = np.diff(padded_offsets) - size + 1
    return mix64(
        hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), counts_to_offsets(shingle_counts)


def iter_shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for text_slice in iter_text_slices(texts):
        hashes, offsets = hash_shingles(texts[text_slice], size)
        for text_hashes in map(np.sort, np.split(hashes, offsets[1:-1])):
            yield text_hashes[is_run_start(text_hashes)]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative tolerance for near-duplicate detection.

    A pair exactly at `threshold` misses all LSH bands with probability at most `tolerance`. A pair
    is pruned only once its posterior probability of reaching the threshold is below `tolerance`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-9

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "Need 0 < threshold <= 1, 0 < tolerance < 1 and at least one word"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """The number of LSH bands and the rows per band.

        Prefers the widest bands that meet `tolerance` within `MAX_SIGNATURE_LENGTH`.
        """
        for rows_per_band in range(8, 0, -1):
            miss_probability = max(1 - self.threshold**rows_per_band, self.tolerance)
            num_bands = math.ceil(math.log(self.tolerance) / math.log(miss_probability))
            if num_bands * rows_per_band <= MAX_SIGNATURE_LENGTH:
                break
        return num_bands, rows_per_band

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return each text's MinHash signature, keeping the low 16 bits of each minimum hash."""
        signature_length = math.prod(self.banding)
        multipliers = (
            mix64(np.arange(1, signature_length + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        result = np.empty((signature_length, len(texts)), np.uint16)
        for text_slice in iter_text_slices(texts):
            hashes, offsets = hash_shingles(texts[text_slice], self.shingle_words)
            hashes32 = hashes.astype(np.uint32)
            for position, multiplier in enumerate(multipliers):
                result[position, text_slice] = np.minimum.reduceat(
                    hashes32 * multiplier, offsets[:-1]
                )
        return result.T

    def chance(self, num_matches: int, num_compared: int) -> float:
        """Return the posterior P(similarity >= threshold), a Beta tail computed as a binomial sum."""
        p, n = self.threshold, num_compared + 1
        if p == 1:
            return float(num_matches == num_compared)
        k = np.arange(num_matches + 1)
        log_binomials = np.cumsum(
            np.log(np.where(k, (n + 1 - k) / np.maximum(k, 1), 1))
        )
        return float(
            np.exp(log_binomials + k * math.log(p) + (n - k) * math.log1p(-p)).sum()
        )

    def least_agreements(self) -> dict[int, int]:
        """Map each number of positions compared to the minimum matches needed to avoid pruning."""
        signature_length = math.prod(self.banding)
        return {
            n: next(
                m for m in range(n + 1) if m == n or self.chance(m, n) >= self.tolerance
            )
            for n in (
                *range(COMPARISON_STEP_SIZE, signature_length, COMPARISON_STEP_SIZE),
                signature_length,
            )
        }

    def reached(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose exact Jaccard similarity is at least the threshold."""
        hashes, text_indices = [], []
        for text_slice in iter_text_slices(texts):
            slice_hashes, offsets = hash_shingles(texts[text_slice], self.shingle_words)
            hashes.append(slice_hashes)
            text_indices.append(
                np.arange(text_slice.start, text_slice.stop, dtype=np.int32).repeat(
                    np.diff(offsets)
                )
            )
        num_shards = np.uint64(math.ceil(sum(map(len, hashes)) / SHINGLES_AT_ONCE))
        set_sizes = np.zeros(len(texts), np.int64)
        shared = np.zeros(len(left), np.int64)
        for shard in range(num_shards):
            masks = [slice_hashes % num_shards == shard for slice_hashes in hashes]
            shard_arrays = (
                np.concatenate([arr[mask] for arr, mask in zip(arrays, masks)])
                for arrays in (hashes, text_indices)
            )
            _accumulate_overlaps(*shard_arrays, left, right, set_sizes, shared)
        return shared / (set_sizes[left] + set_sizes[right] - shared) >= self.threshold


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally and return the pairs that meet `min_matches` at each step."""
    matches, start = np.zeros(len(left), np.int64), 0
    for end, required in min_matches.items():
        values = np.ascontiguousarray(signatures[:, start:end])
        matches += np.count_nonzero(
            values.take(left, 0) == values.take(right, 0), axis=1
        )
        keep = matches >= required
        left = left[keep]
        right = right[keep]
        matches = matches[keep]
        start = end
    return left, right


def _accumulate_overlaps(
    hashes: np.ndarray,
    text_indices: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    set_sizes: np.ndarray,
    shared: np.ndarray,
) -> None:
    """Add each text's distinct shingle count to `set_sizes` and each pair's overlap to `shared`.

    Overlaps come from multiplying the text-shingle incidence matrix by its transpose, excluding
    shingles that occur in only one text.
    """
    num_texts = len(set_sizes)
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    cells = np.sort(codes * np.int64(num_texts) + text_indices)
    shingle_idx, text_idx = np.divmod(cells[is_run_start(cells)], num_texts)
    set_sizes += np.bincount(text_idx, minlength=num_texts)
    is_first = is_run_start(shingle_idx)
    is_shared = ~(is_first & np.roll(is_first, -1))
    column_idx = np.cumsum(is_first[is_shared]) - 1
    text_idx = text_idx[is_shared]
    block_width = max(1, MATRIX_CELLS // num_texts)
    for start in range(0, column_idx.max(initial=-1) + 1, block_width):
        low, high = np.searchsorted(column_idx, [start, start + block_width])
        incidence = np.zeros((num_texts, column_idx[high - 1] + 1 - start), np.float32)
        incidence[text_idx[low:high], column_idx[low:high] - start] = 1
        shared += (incidence @ incidence.T)[left, right].astype(np.int64)
