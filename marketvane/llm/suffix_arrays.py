"""Sparse suffix arrays and a merge-scan that finds duplicate windows in them.

A window is `match` consecutive bytes of one text. Its anchor (minimizer) is the substring of
`anchor` bytes with the smallest hash, so equal windows have equal anchors at equal offsets. Only
suffixes that start at an anchor are indexed, about one in 45. Each entry stores the bytes of all
windows anchored there, so the source text is not needed and every match compares actual bytes.

A suffix array is a NumPy vector of fixed-width byte strings, each beginning with its suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marketvane.llm.arrays import (
    counts_to_offsets,
    sliding_uint64,
    concat_ranges,
    mix64,
    is_run_start,
)

WINDOW_BATCH_SIZE = 2**16
POSITION_MASK = np.uint64(2**20 - 1)
# Origin fields are unsigned and big-endian so that a bytewise sort puts earlier origins first.
ORIGIN_DTYPE = np.dtype([("doc_key", ">u8"), ("variant", ">u4"), ("position", ">u4")])
SIGN_BIT = np.uint64(2**63)
SPAN_COLUMNS = ("doc_key", "variant", "start", "end")


@dataclass(frozen=True)
class EntryLayout:
    """The binary layout of entries for a given window length, and operations on those entries."""

    match: int

    def __post_init__(self) -> None:
        if not 8 <= self.match <= 4096:
            raise ValueError("The match length must be 8 to 4096 bytes")

    @property
    def anchor(self) -> int:
        """The anchor length. Longer anchors match by chance less often but index more suffixes."""
        return max(8, self.match // 5)

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.match - self.anchor

    @property
    def fields(self) -> np.dtype:
        """The entry dtype. An entry covers windows starting `near` to `far` bytes before its suffix."""
        return np.dtype(
            [
                ("suffix", "u1", (self.match,)),
                ("before", "u1", (self.reach,)),
                ("near", ">u2"),
                ("far", ">u2"),
                ("unanchored", "?"),
                ("origin", ORIGIN_DTYPE),
            ]
        )

    def entries(
        self,
        data: np.ndarray,
        text_offsets: np.ndarray,
        doc_keys: np.ndarray,
        variants: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield entries for the texts concatenated in `data`, one batch of windows at a time."""
        for batch_start in range(0, len(data) - self.match + 1, WINDOW_BATCH_SIZE):
            chunk = data[batch_start : batch_start + WINDOW_BATCH_SIZE + self.match - 1]
            window_anchors = self._anchor_of_each_window(chunk)
            first_doc, last_doc = (
                np.searchsorted(
                    text_offsets,
                    [batch_start, batch_start + len(window_anchors)],
                    "right",
                )
                - 1
            )
            local_offsets = text_offsets[first_doc : last_doc + 2] - batch_start
            doc_starts = np.maximum(local_offsets[:-1], 0)
            window_counts = np.maximum(
                np.minimum(local_offsets[1:] - self.match + 1, len(window_anchors))
                - doc_starts,
                0,
            )
            window_starts = concat_ranges(doc_starts, window_counts)
            if not len(window_starts):
                continue
            run_starts = np.flatnonzero(is_run_start(window_anchors[window_starts]))
            anchor_positions = window_anchors[window_starts[run_starts]]
            doc_indices = (
                np.searchsorted(text_offsets, batch_start + anchor_positions, "right")
                - 1
            )

            records = np.zeros(len(anchor_positions), self.fields)
            records["far"] = anchor_positions - window_starts[run_starts]
            records["near"] = (
                anchor_positions
                - window_starts[np.append(run_starts[1:], len(window_starts)) - 1]
            )
            padded = np.pad(chunk, (self.reach, self.match))
            context = sliding_window_view(padded, self.reach + self.match)[
                anchor_positions
            ]
            context_offsets = np.arange(-self.reach, self.match, dtype=np.int16)
            context *= context_offsets >= -records["far"].astype(np.int16)[:, None]
            context *= (
                context_offsets < self.match - records["near"].astype(np.int16)[:, None]
            )
            records["before"], records["suffix"] = np.hsplit(context, [self.reach])
            records["origin"]["doc_key"] = (
                doc_keys[doc_indices].view(np.uint64) ^ SIGN_BIT
            )
            records["origin"]["variant"] = variants[doc_indices]
            records["origin"]["position"] = (
                batch_start + anchor_positions - text_offsets[doc_indices]
            )
            yield _as_byte_strings(records)

    def unanchored(self, entries: np.ndarray) -> np.ndarray:
        """Expand `entries` to one entry per window, with the whole window as its suffix."""
        records = entries.view(self.fields)
        window_counts = records["far"].astype(int) - records["near"] + 1
        source_indices = np.repeat(np.arange(len(records)), window_counts)
        offsets = concat_ranges(records["near"].astype(int), window_counts)
        context = np.hstack([records["before"], records["suffix"]])
        expanded = np.zeros(len(source_indices), self.fields)
        expanded["suffix"] = sliding_window_view(context, self.match, 1)[
            source_indices, self.reach - offsets
        ]
        expanded["unanchored"] = True
        expanded["origin"] = records["origin"][source_indices]
        expanded["origin"]["position"] = expanded["origin"]["position"] - offsets
        return _as_byte_strings(expanded)

    def route(self, entries: np.ndarray) -> np.ndarray:
        """Hash each entry's anchor, or its whole window if unanchored, to co-locate equal windows."""
        records = entries.view(self.fields)
        hashes = _hash_rows(records["suffix"][:, : self.anchor])
        is_unanchored = records["unanchored"]
        if is_unanchored.any():
            hashes[is_unanchored] = _hash_rows(records["suffix"][is_unanchored])
        return hashes

    def without_copies(self, suffix_array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array without exact duplicates of earlier entries, and their spans."""
        is_first = is_run_start(
            suffix_array.astype(f"S{suffix_array.itemsize - ORIGIN_DTYPE.itemsize}")
        )
        duplicates = suffix_array[~is_first & is_run_start(suffix_array)].view(
            self.fields
        )
        return suffix_array[is_first], self._spans(
            duplicates, duplicates["near"], duplicates["far"]
        )

    def partial_repeats(self, suffix_array: np.ndarray) -> np.ndarray:
        """Return the spans of windows that duplicate an earlier window in the suffix array.

        Two windows anchored at `offset` are equal if their suffixes share `match - offset` leading
        bytes and their `offset` preceding bytes also match. Sorting makes matching entries
        adjacent, so both conditions follow from the longest common prefix (LCP) of neighbours.
        """
        is_first = is_run_start(suffix_array.astype(f"S{self.anchor}"))
        candidates = suffix_array[~(is_first & np.roll(is_first, -1))].view(self.fields)
        reversed_prefixes = np.pad(candidates["before"][:, ::-1], ((0, 0), (0, 1)))
        prefix_order = np.argsort(reversed_prefixes.view(f"S{self.reach + 1}").ravel())
        suffix_lcp = _common_prefix_lengths(candidates["suffix"])
        prefix_lcp = _common_prefix_lengths(reversed_prefixes[prefix_order])
        prefix_ranks = np.argsort(prefix_order)
        origin_ranks = np.unique(
            _as_byte_strings(candidates["origin"].copy()), return_inverse=True
        )[1]
        near = candidates["near"].astype(np.int16)
        far = candidates["far"].astype(np.int16)

        min_offsets = np.full(len(candidates), self.reach)
        max_offsets = np.full(len(candidates), -1)
        for offset in range(self.reach + 1 if len(candidates) else 0):
            active = np.flatnonzero((near <= offset) & (offset <= far))
            suffix_groups = np.cumsum(suffix_lcp < self.match - offset)[active]
            prefix_groups = np.cumsum(prefix_lcp < offset)[prefix_ranks[active]]
            group_keys, group_ids = np.unique(
                suffix_groups << 32 | prefix_groups, return_inverse=True
            )
            earliest_ranks = np.full(len(group_keys), len(candidates))
            np.minimum.at(earliest_ranks, group_ids, origin_ranks[active])
            duplicates = active[origin_ranks[active] > earliest_ranks[group_ids]]
            min_offsets[duplicates] = np.minimum(min_offsets[duplicates], offset)
            max_offsets[duplicates] = offset
        has_duplicate = max_offsets >= 0
        return self._spans(
            candidates[has_duplicate],
            min_offsets[has_duplicate],
            max_offsets[has_duplicate],
        )

    def _anchor_of_each_window(self, chunk: np.ndarray) -> np.ndarray:
        """Return each window's anchor position, preferring open syncmers (Edgar, 2021).

        These are substrings whose smallest 4-gram hash is at their centre. They cannot occur close
        together, so more consecutive windows share an anchor.
        """
        hashes_8gram = mix64(sliding_uint64(chunk))
        num_candidates = len(chunk) - self.anchor + 1
        hashes = hashes_8gram[self.anchor - 8 :][:num_candidates].copy()
        for offset in range(0, self.anchor - 8, 8):
            hashes *= np.uint64(3)
            hashes += hashes_8gram[offset:][:num_candidates]
        hashes_4gram = sliding_uint64(chunk).astype(np.uint32) * np.uint32(0x9E3779B1)
        span = self.anchor - 4
        is_off_centre = (
            _sliding_minima(hashes_4gram, span)[:num_candidates]
            != hashes_4gram[span // 2 :][:num_candidates]
        )
        ranks = is_off_centre.astype(np.uint64) << np.uint64(63)
        ranks |= hashes & ~(SIGN_BIT | POSITION_MASK)
        ranks |= np.arange(num_candidates, dtype=np.uint64)
        return (_sliding_minima(ranks, self.reach) & POSITION_MASK).view(np.int64)

    def _spans(
        self, records: np.ndarray, near: np.ndarray, far: np.ndarray
    ) -> np.ndarray:
        """Return one `SPAN_COLUMNS` row per entry, which suffices because its windows all overlap."""
        origin = records["origin"]
        position = origin["position"].astype(np.int64)
        doc_key = (origin["doc_key"] ^ SIGN_BIT).view(np.int64)
        return np.column_stack(
            [doc_key, origin["variant"], position - far, position - near + self.match]
        )


@dataclass
class TieredSuffixArrays:
    """Size-tiered suffix arrays, with each level more than twice the size of the next."""

    layout: EntryLayout
    arrays: list[np.ndarray] = field(default_factory=list)

    def scan(
        self, batch: np.ndarray, extra_arrays: tuple[np.ndarray, ...] = ()
    ) -> np.ndarray:
        """Merge-scan a suffix array against all levels and `extra_arrays`; return duplicate spans.

        When two windows are equal, the one with the later origin is reported, whichever side it
        comes from.
        """
        anchor_dtype = f"S{self.layout.anchor}"
        anchors = batch.astype(anchor_dtype)
        anchors = anchors[is_run_start(anchors)]
        candidates = []
        for level in (*extra_arrays, *self.arrays):
            level_anchors = level.astype(anchor_dtype)
            low, high = (
                np.searchsorted(level_anchors, anchors, side)
                for side in ("left", "right")
            )
            candidates.append(level[concat_ranges(low, high - low)])
        distinct, duplicate_spans = self.layout.without_copies(
            merge_suffix_arrays([batch, *candidates])
        )
        return np.vstack([duplicate_spans, self.layout.partial_repeats(distinct)])

    def insert(self, batch: np.ndarray) -> None:
        """Add an already scanned array as the smallest level, compacting levels of similar size."""
        while self.arrays and len(self.arrays[-1]) <= 2 * len(batch):
            batch = self.layout.without_copies(
                merge_suffix_arrays([self.arrays.pop(), batch])
            )[0]
        self.arrays.append(batch)


def merge_suffix_arrays(arrays: list[np.ndarray]) -> np.ndarray:
    """Merge all entries into suffix order. Presorted arrays are merged in linear time."""
    entries = np.concatenate(arrays)
    return entries[np.argsort(entries, kind="stable")]


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping spans with equal keys. Each row is (*keys, start, end)."""
    spans = spans[np.lexsort(spans[:, -2::-1].T)]
    key_changed = (spans[1:, :-2] != spans[:-1, :-2]).any(axis=1)
    group_offsets = counts_to_offsets(key_changed)[: len(spans)] << 32
    running_max_end = np.maximum.accumulate(spans[:, -1] + group_offsets)
    is_first = np.ones(len(spans), bool)
    is_first[1:] = (spans[:, -2] + group_offsets)[1:] > running_max_end[:-1]
    return np.column_stack(
        [spans[is_first, :-1], (running_max_end - group_offsets)[np.roll(is_first, -1)]]
    )


def _as_byte_strings(records: np.ndarray) -> np.ndarray:
    return records.view(f"S{records.itemsize}")


def _sliding_minima(values: np.ndarray, span: int) -> np.ndarray:
    """Return the minimum of each sliding window of `span + 1` values."""
    covered = 0
    while step := min(covered + 1, span - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(np.uint64).T:
        hashes = mix64(hashes + column)
    return hashes


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the number of leading bytes each row shares with the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1).astype(np.int16)
