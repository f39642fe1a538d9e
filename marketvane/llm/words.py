"""Tokenize a batch of texts into lowercase words, each identified by a 64-bit fingerprint."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketvane.llm.arrays import (
    counts_to_offsets,
    to_byte_buffer,
    sliding_uint64,
    concat_ranges,
    mix64,
)

NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts as flat arrays; `bounds` holds each text's word offset."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def fingerprints(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        windows = sliding_uint64(self.data)
        hashes = mix64(windows[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            chunk_counts = (lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, chunk_counts)
            byte_offsets = 8 * concat_ranges(1, chunk_counts)
            tail_chunks = windows[self.starts[word_idx] + byte_offsets]
            tail_chunks &= LOW_BYTE_MASKS[
                np.minimum(lengths[word_idx] - byte_offsets, 8)
            ]
            tail_chunks += byte_offsets.astype(np.uint64) * GOLDEN_RATIO
            hashes[long_words] += np.add.reduceat(
                mix64(tail_chunks), counts_to_offsets(chunk_counts)[:-1]
            )
        return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, keeping punctuation as part of the words."""
    data, offsets = _to_lowercase_buffer(texts)
    return _runs(data, offsets, translate(data, NON_WHITESPACE_TABLE))


def split_on_punctuation(
    texts: pa.Array, translation_table: bytes | None = None
) -> TokenizedTexts:
    """Tokenize into runs of letters and digits, after applying the optional `translation_table`."""
    data, offsets = _to_lowercase_buffer(texts)
    if translation_table:
        data = translate(data, translation_table)
    word_mask = translate(data, ALPHANUMERIC_TABLE)
    # In UTF-8, Latin-1 symbols start with C2, and general and CJK punctuation with E2 80 and E3 80.
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_candidates = np.flatnonzero(data | 1 == 0xE3)
    word_mask[symbol_starts[:, None] + np.arange(2)] = 0
    word_mask[
        punct_candidates[data[punct_candidates + 1] == 0x80, None] + np.arange(3)
    ] = 0
    return _runs(data, offsets, word_mask)


def _to_lowercase_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase bytes and offsets, with a space after each text so no word spans two texts."""
    lowercase = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    return to_byte_buffer(pc.binary_join_element_wise(lowercase, " ", ""))


def _runs(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> TokenizedTexts:
    edges = np.flatnonzero(np.diff(word_mask.view(bool), prepend=False))
    starts = np.ascontiguousarray(edges[::2])
    return TokenizedTexts(
        data, starts, edges[1::2] - starts, np.searchsorted(starts, offsets)
    )
