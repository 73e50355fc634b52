"""Exact substring deduplication at the byte level, using sharded suffix arrays and keeping the first occurrence.

A global suffix array would require a shuffle many times the size of the corpus. Instead, suffixes are partitioned by
anchor (minimizer): the substring of their leading window with the smallest fingerprint. Suffixes with the same leading
window have the same anchor and land in the same shard. Adjacent suffixes usually share an anchor and are shuffled as
one excerpt, while suffixes with a unique anchor skip the shuffle.
Each shard is then sorted one bucket at a time (see `suffix_sorting`), which makes duplicate substrings adjacent.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casaflow.frames import with_columns
from casaflow.llm import arrays
from casaflow.llm.arrays import (
    GOLDEN_GAMMA,
    TextBatch,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from casaflow.llm.bundles import (
    SPAN_SCHEMA,
    Anchored,
    Bundles,
    RecurringFingerprints,
    choose_anchors,
    split_spans_by_text,
)
from casaflow.llm.corpus import MEGABYTE, slice_batches
from casaflow.llm.suffix_sorting import SuffixSorter

# Anchors are selected in chunks of this many bytes so that the fingerprints fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
# Maximum windows per excerpt for a hot anchor. At most 3 * 256**2 distinct windows share a core (their common bytes).
_HOT_KEY_WINDOWS = 3


@dataclass(frozen=True)
class ByteDedupConfig:
    """Byte-level deduplication settings. `length` is the minimum match in bytes; other fields only tune performance.

    An anchor with more than `crowded` occurrences is a hot key and is split across shards.
    `shard_bytes` is the target shard size.
    """

    length: int = 100
    crowded: int = 50_000
    shard_bytes: int = MEGABYTE

    def __post_init__(self):
        if self.length < 10:
            raise ValueError("Repeats must be at least 10 bytes long.")

    @property
    def anchor_bytes(self) -> int:
        """Anchor size, about a third of a window: chance matches are rare, yet many adjacent windows share one."""
        return max(8, self.length // 24 * 8)


def _fingerprints_at(
    batch: TextBatch, positions: np.ndarray, length: int
) -> np.ndarray:
    fingerprints = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        fingerprints = mix64(
            fingerprints + GOLDEN_GAMMA + batch.eight_bytes_at[positions + offset]
        )
    return fingerprints


def _anchor_windows(
    batch: TextBatch, repeats: ByteDedupConfig
) -> tuple[Anchored, np.ndarray]:
    """Return a bundle's windows grouped into runs by anchor, along with the anchor fingerprints."""
    chunk_runs = []
    for chunk_start in range(0, len(batch.bytes), _CHUNK_SIZE):
        chunk = (
            batch.eight_bytes_at[
                chunk_start : chunk_start + _CHUNK_SIZE + repeats.length - 8
            ]
            * GOLDEN_GAMMA
        )
        priorities = arrays.rolling_hash(chunk, repeats.anchor_bytes, span=8)
        run_starts, counts, anchors = choose_anchors(
            priorities, repeats.length - repeats.anchor_bytes + 1
        )
        chunk_runs.append((run_starts + chunk_start, counts, anchors + chunk_start))
    windows = Anchored(*map(np.concatenate, zip(*chunk_runs)))
    windows = windows.within(batch.offsets[:-1], batch.offsets[1:] - 1, repeats.length)
    return windows, _fingerprints_at(batch, windows.anchors, repeats.anchor_bytes)


def _anchor_fingerprints(
    repeats: ByteDedupConfig, docs: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    _, fingerprints = _anchor_windows(TextBatch(docs["text"]), repeats)
    return fingerprints, np.ones(len(fingerprints), bool)


def _split_runs_by_core(
    batch: TextBatch, windows: Anchored, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split runs at fixed offsets from their anchor and key each part by its core, the bytes all its windows share."""
    starts = concat_ranges(windows.firsts, windows.counts)
    anchors = np.repeat(windows.anchors, windows.counts)
    core_starts = starts + (anchors - starts) % _HOT_KEY_WINDOWS
    first_indices, counts = find_runs(
        run_start_mask(core_starts) | run_start_mask(anchors)
    )
    return (
        starts[first_indices],
        counts,
        _fingerprints_at(
            batch, core_starts[first_indices], length - _HOT_KEY_WINDOWS + 1
        ),
    )


def _extract_excerpts(
    repeats: ByteDedupConfig, docs: pa.Table, recurring: RecurringFingerprints
) -> pa.Table:
    """Extract the excerpts around a bundle's recurring anchors.

    Duplicates of earlier excerpts in the bundle are emitted as merged spans with null content.
    """
    batch = TextBatch(docs["text"])
    windows, keys = _anchor_windows(batch, repeats)
    occurrences = recurring.counts(keys)
    is_regular = (occurrences > 0) & (occurrences <= repeats.crowded)
    regular_runs = (
        windows.firsts[is_regular],
        windows.counts[is_regular],
        keys[is_regular],
    )
    hot_key_runs = _split_runs_by_core(
        batch, windows.chosen(occurrences > repeats.crowded), repeats.length
    )
    run_starts, counts, keys = map(np.concatenate, zip(regular_runs, hot_key_runs))
    order = np.argsort(run_starts)
    starts = run_starts[order]
    ends = (run_starts + counts + repeats.length - 1)[order]
    keys = keys[order]
    unique_indices = np.unique(batch.first_equal(starts, ends))
    contents = batch.excerpts(starts[unique_indices], ends[unique_indices])
    duplicate_spans = arrays.merge_spans(
        np.delete(starts, unique_indices), np.delete(ends, unique_indices)
    )
    starts, ends = map(
        np.concatenate,
        zip((starts[unique_indices], ends[unique_indices]), duplicate_spans),
    )
    rows = np.searchsorted(batch.offsets, starts, "right") - 1
    doc_ids = docs["doc_id"].to_numpy()[rows]
    return pa.table(
        {
            "key": np.concatenate(
                (keys[unique_indices].view(np.int64), doc_ids[len(unique_indices) :])
            ),
            "doc_id": doc_ids,
            "start": starts - batch.offsets[rows],
            "end": ends - batch.offsets[rows],
            "content": pa.concat_arrays(
                [contents, pa.nulls(len(rows) - len(contents), pa.binary())]
            ),
        }
    )


def _find_duplicate_spans(
    shard: pa.Table, length: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the spans whose windows occur earlier, and a mask of the excerpts that contain a first occurrence.

    The excerpts must be sorted in corpus order.
    """
    text, sizes = arrays.unpack_binary(shard["content"], np.uint8)
    offsets = lengths_to_offsets(sizes)
    n_windows = sizes - length + 1
    is_window_start = np.zeros(len(text), bool)
    is_duplicate = np.zeros(len(text), bool)
    is_window_start[concat_ranges(offsets[:-1], n_windows)] = True
    sorter = SuffixSorter(text.tobytes())
    for suffixes in sorter.buckets(is_window_start):
        group_starts, group_sizes = find_runs(
            ~sorter.agree_with_previous(suffixes, length)
        )
        is_duplicate[suffixes] = suffixes > np.repeat(
            np.minimum.reduceat(suffixes, group_starts), group_sizes
        )
    starts, ends = arrays.mask_to_spans(is_duplicate)
    rows = np.searchsorted(offsets, starts, "right") - 1
    shifts = shard["start"].to_numpy()[rows] - offsets[rows]
    spans = {
        "doc_id": shard["doc_id"].to_numpy()[rows],
        "start": starts + shifts,
        "end": ends + shifts + length - 1,
    }
    return (
        pa.record_batch(spans),
        np.bincount(rows, ends - starts, len(shard)) < n_windows,
    )


def _sort_shards(
    repeats: ByteDedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort key-ordered excerpts one shard at a time and yield the duplicate spans.

    A shard's last key may continue in the next shard, so its first occurrences are carried over.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, "content", repeats.shard_bytes):
        yield batch.filter(batch["content"].is_null()).select(
            ["doc_id", "start", "end"]
        )
        if len(excerpts := batch.drop_null()):
            shard = pa.Table.from_batches([*carryover, excerpts]).sort_by(
                [("doc_id", "ascending"), ("start", "ascending")]
            )
            spans, has_first_occurrence = _find_duplicate_spans(shard, repeats.length)
            yield spans
            carryover = shard.filter(
                has_first_occurrence
                & (shard["key"].to_numpy() == excerpts["key"][-1].as_py())
            ).to_batches()


def _remove_spans(
    docs: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    batch = TextBatch(docs["text"])
    starts, ends = arrays.merge_spans(
        starts + batch.offsets[rows], ends + batch.offsets[rows]
    )
    spans, n_removed = split_spans_by_text(starts, ends, batch.offsets)
    counts = {
        "doc_id": docs["doc_id"],
        "n_bytes": batch.lengths,
        "n_removed": n_removed,
    }
    return pa.table(counts | {"spans": spans, "kept": batch.without(starts, ends)})


def remove_repeated_bytes(
    docs: DataFrame, repeats: ByteDedupConfig = ByteDedupConfig()
) -> DataFrame:
    """Remove every substring of `repeats.length` UTF-8 bytes that also starts earlier in the corpus.

    Corpus order is by `doc_id`, then by byte offset. Returns one row per document with `doc_id`, `n_bytes`,
    `n_removed`, the maximal removed `spans`, the `kept` bytes, and those bytes decoded as `text`, where partially
    removed characters are replaced with U+FFFD.

    Rows with a null id are dropped and the rest are deduplicated by id (see `deduplicate_by_doc_id`). Empty input
    produces empty output. Null text is treated as empty, and texts shorter than `repeats.length` are unchanged. Long
    texts are not truncated. Other columns are ignored.
    """
    bundles = Bundles(docs)
    excerpts = bundles.map_with_recurring(
        partial(_anchor_fingerprints, repeats),
        (repeats.length - repeats.anchor_bytes + 2) // 2,
        partial(_extract_excerpts, repeats),
        f"key bigint, {SPAN_SCHEMA}, content binary",
    )
    spans = (
        excerpts.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_sort_shards, repeats), SPAN_SCHEMA)
    )
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"
    cleaned = bundles.map_with_spans(spans, _remove_spans, f"{schema}, kept binary")
    return with_columns(cleaned, text="make_valid_utf8(string(kept))")
