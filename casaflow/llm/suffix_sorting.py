"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

The suffix array is produced one bucket at a time and never fully materialized. Besides the text, only the ranks of a
sample of suffixes (9 in every 64) are stored. For any two positions, some shift below 64 moves both into the sample, so
suffixes with the same first 64 bytes are ordered by a single rank comparison, however long their common prefix is.
"""

from collections.abc import Iterator

import numpy as np

from casaflow.llm.arrays import run_start_mask, find_runs

# A difference cover: every residue modulo the period is the difference of two members.
PERIOD = 64
DIFFERENCE_COVER = np.array([1, 2, 3, 6, 15, 17, 35, 43, 60])

_RESIDUES = np.arange(PERIOD)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)
_COVERED_AFTER = np.isin(np.add.outer(_RESIDUES, _RESIDUES) % PERIOD, DIFFERENCE_COVER)
_COMMON_SHIFT = (_COVERED_AFTER[:, None] & _COVERED_AFTER).argmax(axis=2)


class _SuffixOrdering:
    """A suffix ordering that is refined one sort key at a time.

    `heads` marks the start of each tie group, and `tied` holds the indices of the suffixes that are still tied.
    """

    def __init__(self, suffixes: np.ndarray):
        self.suffixes = suffixes.copy()
        self.tied = np.arange(len(suffixes))
        self.heads = self.tied == 0

    def refine(self, keys: np.ndarray) -> None:
        """Sort within each tie group, given one sort key per tied suffix."""
        is_group_start = self.heads[self.tied]
        key_changed = run_start_mask(keys)
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(group_ids) + 1, bool)
        needs_sort[group_ids[key_changed & ~is_group_start]] = True
        to_sort = np.flatnonzero(needs_sort[group_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        order = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(by_key))) & 0xFFFFFFFF
        ]
        is_group_start[to_sort] |= run_start_mask(keys[order])
        indices = self.tied[to_sort]
        self.suffixes[indices], self.heads[indices] = (
            self.suffixes[self.tied[order]],
            is_group_start[to_sort],
        )
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]


class SuffixSorter:
    """Sorts the suffixes of one text. The end of the text compares as byte 255 followed by zeros."""

    def __init__(self, text: bytes):
        padded = text + b"\xff" + bytes(PERIOD + 8)
        self._two_bytes_at = np.ndarray(len(text), ">u2", padded, strides=1)
        self._eight_bytes_at = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        self._rank_sample(len(text))

    def _by_first_period(self, suffixes: np.ndarray) -> _SuffixOrdering:
        ordering = _SuffixOrdering(suffixes)
        for depth in range(0, PERIOD, 8):
            ordering.refine(
                self._eight_bytes_at[
                    ordering.suffixes[ordering.tied] + depth
                ].byteswap()
            )
        return ordering

    @staticmethod
    def _sample_numbers(positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[positions & (PERIOD - 1)]
        )

    def _ranks_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the 1-based ranks of sampled suffixes, or 0 for positions past the end of the text."""
        return self._ranks.take(self._sample_numbers(positions), mode="clip")

    def _rank_sample(self, length: int) -> None:
        """Rank the sample by prefix doubling, which works because shifts by whole periods stay within the sample."""
        positions = np.add.outer(
            np.arange(0, length + 1, PERIOD), DIFFERENCE_COVER
        ).ravel()
        ordering = self._by_first_period(positions[positions <= length])
        self._ranks = np.zeros(len(ordering.suffixes) + 1, np.int32)
        changed = np.arange(len(ordering.suffixes))
        depth = PERIOD
        while len(changed):
            ranks = np.maximum.accumulate(
                np.where(ordering.heads[changed], changed + 1, 0)
            )
            self._ranks[self._sample_numbers(ordering.suffixes[changed])] = ranks
            changed = ordering.tied
            ordering.refine(self._ranks_at(ordering.suffixes[changed] + depth))
            depth *= 2

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by the first `PERIOD` bytes, then break the remaining ties by vectorized quicksort on sample ranks."""
        ordering = self._by_first_period(suffixes)
        while len(ordering.tied):
            tied = ordering.suffixes[ordering.tied]
            starts, sizes = find_runs(ordering.heads[ordering.tied])
            pivots = np.repeat(tied[starts + sizes // 2], sizes)
            shifts = _COMMON_SHIFT[tied & (PERIOD - 1), pivots & (PERIOD - 1)]
            ordering.refine(
                np.sign(self._ranks_at(tied + shifts) - self._ranks_at(pivots + shifts))
            )
        return ordering.suffixes

    def buckets(
        self, mask: np.ndarray, bucket_suffixes: int = 32_768
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the positions in `mask`, in consecutive buckets of about `bucket_suffixes` each.

        Suffixes with the same two-byte prefix are always in the same bucket.
        """
        counts = np.bincount(self._two_bytes_at[mask], minlength=1 << 16)
        bucket_by_prefix = ((np.cumsum(counts) - counts) // bucket_suffixes).astype(
            np.uint32
        )
        bucket_ids = bucket_by_prefix.astype(np.min_scalar_type(bucket_by_prefix[-1]))[
            self._two_bytes_at
        ]
        for bucket in np.unique(bucket_by_prefix[counts > 0]).tolist():
            yield self._sorted(np.flatnonzero((bucket_ids == bucket) & mask))

    def agree_with_previous(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of suffixes whose first `length` bytes match the previous suffix. Requires `length` >= 8."""
        indices = np.arange(1, len(suffixes))
        current, previous = suffixes[1:], suffixes[:-1]
        for depth in (length - 8, *range(0, length - 8, 8)):
            is_equal = (
                self._eight_bytes_at[depth:][current]
                == self._eight_bytes_at[depth:][previous]
            )
            if not is_equal.all():
                indices = indices[is_equal]
                current = current[is_equal]
                previous = previous[is_equal]
        matches_previous = np.zeros(len(suffixes), bool)
        matches_previous[indices] = True
        return matches_previous
