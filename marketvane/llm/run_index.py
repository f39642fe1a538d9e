"""A word n-gram index that finds every verbatim match of at least n words."""

from dataclasses import dataclass

import numpy as np

from marketvane.llm.arrays import concat_ranges, is_run_start
from marketvane.llm.words import GOLDEN_RATIO

CELLS_PER_RUN = 16


@dataclass(frozen=True)
class RunIndex:
    """Sorted hashes (`keys`) of all n-grams of `length` words, with the source `row` of each.

    `taken` is a bitmap prefilter that lets most non-matching n-grams skip the binary search.
    """

    length: int
    keys: np.ndarray
    row: np.ndarray
    taken: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, length: int) -> "RunIndex":
        """Build an index from rows of word fingerprints, right-padded with zeros."""
        row, position = np.nonzero(fingerprints[:, length - 1 :])
        keys = _hash_ngrams(fingerprints.ravel(), length)[
            row * fingerprints.shape[1] + position
        ]
        order = np.argsort(keys, kind="stable")
        order = order[is_run_start(keys[order]) | is_run_start(row[order])]
        bitmap = np.zeros(2 ** (CELLS_PER_RUN * len(order)).bit_length(), bool)
        bitmap[keys & (len(bitmap) - 1)] = True
        return cls(length, keys[order], row[order], bitmap)

    def find(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in `fingerprints` and the indexed row of each hash match."""
        keys = _hash_ngrams(fingerprints, self.length)
        candidates = np.flatnonzero(self.taken.take(keys & (len(self.taken) - 1)))
        start, end = (
            np.searchsorted(self.keys, keys[candidates], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(candidates, end - start),
            self.row[concat_ranges(start, end - start)],
        )


def _hash_ngrams(fingerprints: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window of `length` fingerprints."""
    keys = np.zeros(max(len(fingerprints) - length + 1, 0), np.uint64)
    for offset in range(length):
        keys *= GOLDEN_RATIO
        keys += fingerprints[offset : offset + len(keys)]
    return keys.view(np.int64)
