"""Vectorised operations on text batches: byte buffers, word tokenization, and rolling hashes over bytes and words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_FILTER_MASK = (1 << 20) - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def rolling_hash(
    fingerprints: np.ndarray, window_size: int, span: int = 1
) -> np.ndarray:
    """Hash every window of `window_size` symbols by repeated doubling, starting from fingerprints of `span` symbols."""
    while span < window_size:
        step = min(span, window_size - span)
        fingerprints = mix64(fingerprints[:-step] * GOLDEN_GAMMA + fingerprints[step:])
        span += step
    return fingerprints


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from its predecessor."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs marked by `is_run_start`."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `keys` found in `sorted_keys`, and the index of each one's first match."""
    prefilter = np.zeros(_FILTER_MASK + 1, bool)
    prefilter[sorted_keys.view(np.int64) & _FILTER_MASK] = True
    key_indices = np.flatnonzero(prefilter[keys.view(np.int64) & _FILTER_MASK])
    match_indices = np.minimum(
        np.searchsorted(sorted_keys, keys[key_indices]), len(sorted_keys) - 1
    )
    is_match = sorted_keys[match_indices] == keys[key_indices]
    return key_indices[is_match], match_indices[is_match]


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack values into a binary column, with each row holding the raw bytes of the values between two offsets."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    column = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
    return column.cast(pa.binary())


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a `pack_binary` column into a flat array of values and the number of values per row."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return values, pc.binary_length(column).to_numpy() // values.itemsize


class Words(NamedTuple):
    """A tokenized batch: each word's byte span and fingerprint, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    fingerprints: np.ndarray
    offsets: np.ndarray

    def spaced_offsets(self) -> np.ndarray:
        """Return offsets with one word of padding after each text, so spans from adjacent texts cannot merge."""
        return self.offsets + np.arange(len(self.offsets))


class TextBatch:
    """A batch of newline-terminated texts stored in one UTF-8 byte array."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        self.lengths = pc.binary_length(column).to_numpy().astype(np.int64)
        self.offsets = lengths_to_offsets(self.lengths + 1)
        content = b"\n".join([*column.cast(pa.large_binary()).to_pylist(), bytes(8)])
        self.bytes = np.frombuffer(content, np.uint8, self.offsets[-1])
        self.eight_bytes_at = np.ndarray(len(self.bytes), "<u8", content, strides=1)

    def words(self) -> Words:
        """Split the texts on ASCII whitespace."""
        starts, ends = mask_to_spans((self.bytes != 32) & (self.bytes - 9 > 4))
        n_chunks = (ends - starts + 7) >> 3
        chunk_starts = np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
        remaining = np.repeat(ends, n_chunks) - chunk_starts
        chunks = (
            self.eight_bytes_at[chunk_starts]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        fingerprints = np.add.reduceat(
            mix64(mix64(chunks) + remaining.view(np.uint64)),
            lengths_to_offsets(n_chunks)[:-1],
        )
        return Words(starts, ends, fingerprints, np.searchsorted(starts, self.offsets))

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte spans as a binary column."""
        content = self.bytes.tobytes()
        return pa.array(
            [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )

    def first_equal(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each span, return the index of the first span with identical bytes."""
        content, first_indices = self.bytes.tobytes(), {}
        spans = enumerate(zip(starts.data, ends.data))
        return np.fromiter(
            (
                first_indices.setdefault(content[start:end], index)
                for index, (start, end) in spans
            ),
            np.int64,
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts as a binary column with the given spans removed. Spans must be sorted and disjoint."""
        segment_lengths = np.diff(
            np.column_stack((starts, ends)).ravel(), prepend=0, append=len(self.bytes)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        keep_mask[self.offsets[1:] - 1] = False
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return pack_binary(
            self.bytes[keep_mask], lengths_to_offsets(self.lengths) - removed_before
        )
