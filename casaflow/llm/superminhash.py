"""Shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casaflow.llm.arrays import (
    GOLDEN_GAMMA,
    TextBatch,
    run_start_mask,
    mix64,
    rolling_hash,
)

MAX_SLOTS = 192
PARITY_WORDS = 8
_FRACTION_BITS = 40
_EMPTY_SLOT = np.iinfo(np.uint64).max


class Banding(NamedTuple):
    """LSH banding parameters. Documents whose signatures match in all `rows` of any band are candidate pairs."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> "Banding":
        """Return the most selective banding whose false negative rate at `similarity` is at most `miss_rate`."""
        for rows in range(MAX_SLOTS, 0, -1):
            bands = MAX_SLOTS // rows
            if math.pow(1 - similarity**rows, bands) <= miss_rate:
                return cls(bands, rows)
        raise ValueError(
            f"A similarity of {similarity} is too low for signatures of {MAX_SLOTS} values."
        )


def build_shingle_sets(column: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words, ASCII-lowercased, as sorted 64-bit fingerprints.

    A text with fewer words produces a single shingle of all its words, and a text with no words produces none.
    """
    words = TextBatch(pc.ascii_lower(column)).words()
    shingles = rolling_hash(words.fingerprints, shingle_size)
    sets = []
    for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if end - start < shingle_size:
            sets.append(
                rolling_hash(words.fingerprints[start:end], end - start)
                + np.uint64(end - start)
            )
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
    return sets


def _flatten_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sets), np.repeat(
        np.arange(len(sets)), [len(elements) for elements in sets]
    )


def compute_signatures(sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute one signature per set. Two signatures match in a slot with probability equal to the Jaccard similarity.

    Each element generates its own permutation of the slots and a candidate value between r and r + 1 for the slot at
    rank r; each slot keeps its minimum. Since no element can be the minimum in many slots, the slots are negatively
    correlated, which reduces variance. A set stops early once all its slots are filled, as later candidates are larger.
    """
    elements, set_ids = _flatten_sets(sets)
    signatures = np.full((len(sets), n_slots), _EMPTY_SLOT)
    is_incomplete = np.array([len(members) > 0 for members in sets])
    permutations = row_offsets = None
    for rank, seed in enumerate(
        np.arange(1, n_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
    ):
        hashes = mix64(elements + seed)
        swap_indices = rank + (
            (hashes >> _FRACTION_BITS).view(np.int64) * (n_slots - rank)
            >> (64 - _FRACTION_BITS)
        )
        slots = swap_indices
        if rank:
            slots = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        candidates = hashes & ((1 << _FRACTION_BITS) - 1) | (rank << _FRACTION_BITS)
        np.minimum.at(signatures.ravel(), set_ids * n_slots + slots, candidates)
        is_incomplete[is_incomplete] = (
            signatures[is_incomplete].max(axis=1) == _EMPTY_SLOT
        )
        is_active = is_incomplete[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        if not len(elements):
            break
        if rank:
            row_offsets = row_offsets[is_active]
        else:
            # Large sets are complete by now, so permutations are only allocated for the elements of small sets.
            permutations = np.tile(
                np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(elements)
            )
            row_offsets = np.arange(len(elements)) * n_slots
            permutations[row_offsets + swap_indices[is_active]] = 0
    return signatures


def compute_band_keys(sets: list[np.ndarray], banding: Banding) -> np.ndarray:
    """Compute each set's LSH bucket key for every band."""
    n_slots = banding.bands * banding.rows
    slot_hashes = mix64(
        compute_signatures(sets, n_slots)
        + np.arange(n_slots, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return slot_hashes.reshape(len(sets), *banding).sum(axis=2).view(np.int64)


def compute_parity_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Compute a parity bitmap for each set, in which every element flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference, so it can
    prune pairs without false negatives.
    """
    elements, set_ids = _flatten_sets(sets)
    n_bits = 64 * PARITY_WORDS
    flip_counts = np.bincount(
        set_ids * n_bits + (elements % n_bits).view(np.int64),
        minlength=len(sets) * n_bits,
    )
    return np.packbits(flip_counts & 1).view(np.int64).reshape(len(sets), PARITY_WORDS)
