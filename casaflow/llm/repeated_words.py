"""Word-level deduplication that removes all occurrences of long repeated passages, using a fixed-size block index.

Each document is split into non-overlapping blocks of half a window, so every window contains a full block. The blocks
are indexed, and the index is probed with every block-sized n-gram in the corpus. Hits are shuffled by block along with
their left and right context, then extended word by word while the contexts match. Extensions of adjacent hits overlap
and merge into maximal repeats. A window with several hits is assigned to just one, the same for all its duplicates.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casaflow.llm.arrays import (
    TextBatch,
    Words,
    merge_spans,
    concat_ranges,
    rolling_hash,
)
from casaflow.llm.bundles import (
    SPAN_SCHEMA,
    Anchored,
    Bundles,
    RecurringFingerprints,
    choose_anchors,
    split_spans_by_text,
)

# Each row is either a hit or a known duplicate span from `position` to `end`.
_HIT_SCHEMA = "key bigint, doc_id bigint, position bigint, indexed boolean, before binary, after binary, end bigint"
_BYTES_PER_WORD = 6
_NO_HIT = np.iinfo(np.uint64).max

Span = tuple[int, int, int]


@dataclass(frozen=True)
class WordDedupConfig:
    """Word-level deduplication settings. `length` is the minimum match in words.

    A block with more than `crowded` hits is a hot key and is split across tasks.
    """

    length: int = 35
    crowded: int = 10_000

    @property
    def block(self) -> int:
        """The largest block size, in words, for which every window contains a full block."""
        return (self.length + 1) // 2


class Hit(NamedTuple):
    """An occurrence of a block at a word `position`, with the left and right context covered by its windows."""

    key: int
    doc_id: int
    position: int
    before: bytes
    after: bytes
    end: int | None = None


def _build_probes(
    words: Words, block_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions and fingerprints of all block-sized n-grams, and a mask of the indexed blocks."""
    n_probes = np.maximum(np.diff(words.offsets) - block_size + 1, 0)
    positions = concat_ranges(words.offsets[:-1], n_probes)
    return (
        positions,
        rolling_hash(words.fingerprints, block_size)[positions],
        concat_ranges(0, n_probes) % block_size == 0,
    )


def _probe_fingerprints(
    repeats: WordDedupConfig, docs: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    return _build_probes(TextBatch(docs["text"]).words(), repeats.block)[1:]


def _group_windows_by_hit(
    repeats: WordDedupConfig, words: Words, recurring: RecurringFingerprints
) -> tuple[Anchored, np.ndarray]:
    """Return the windows that contain a hit, grouped into runs by assigned hit, and each run's shuffle key."""
    positions, fingerprints, _ = _build_probes(words, repeats.block)
    keys = np.zeros(len(words.starts), np.uint64)
    occurrences = np.zeros(len(words.starts), np.uint32)
    keys[positions], occurrences[positions] = fingerprints, recurring.counts(
        fingerprints
    )
    windows = choose_anchors(
        np.where(occurrences > 0, keys >> 1, _NO_HIT),
        repeats.length - repeats.block + 1,
    )
    windows = windows.chosen(occurrences[windows.anchors] > 0)
    run_starts, counts, anchors = windows.within(
        words.offsets[:-1], words.offsets[1:], repeats.length
    )

    # To limit skew, each window of a hot block is shuffled separately, keyed by its own fingerprint.
    is_hot_key = occurrences[anchors] > repeats.crowded
    n_parts = np.where(is_hot_key, counts, 1)
    windows = Anchored(
        concat_ranges(run_starts, n_parts),
        np.repeat(counts // n_parts, n_parts),
        np.repeat(anchors, n_parts),
    )
    keys = keys[windows.anchors]
    if is_hot_key.any():
        keys = np.where(
            np.repeat(is_hot_key, n_parts),
            rolling_hash(words.fingerprints, repeats.length)[windows.firsts],
            keys,
        )
    return windows, keys.view(np.int64)


def _find_hits(
    repeats: WordDedupConfig, docs: pa.Table, recurring: RecurringFingerprints
) -> pa.Table:
    """Find a bundle's hits, deduplicating them before the shuffle.

    Hits with the same block and context are emitted as known duplicate spans, and only one is retained as a hit.
    """
    batch = TextBatch(docs["text"])
    words = batch.words()
    (run_starts, counts, anchors), keys = _group_windows_by_hit(
        repeats, words, recurring
    )
    ends = run_starts + counts + repeats.length - 1
    rows = np.searchsorted(words.offsets, anchors, "right") - 1
    doc_ids = docs["doc_id"].to_numpy()
    first_matches = batch.first_equal(words.starts[run_starts], words.ends[ends - 1])

    unique_indices = np.unique(first_matches)
    positions = (anchors - words.offsets[rows])[unique_indices]
    hits = {
        "key": keys[unique_indices],
        "doc_id": doc_ids[rows[unique_indices]],
        "position": positions,
        "indexed": positions % repeats.block == 0,
        "before": batch.excerpts(
            words.starts[run_starts[unique_indices]],
            words.starts[anchors[unique_indices]],
        ),
        "after": batch.excerpts(
            words.ends[anchors[unique_indices] + repeats.block - 1],
            words.ends[ends[unique_indices] - 1],
        ),
    }
    is_duplicate = np.bincount(first_matches)[first_matches] > 1
    doc_offsets = words.spaced_offsets()
    starts, ends = merge_spans(
        (run_starts + rows)[is_duplicate], (ends + rows)[is_duplicate]
    )
    rows = np.searchsorted(doc_offsets, starts, "right") - 1
    known_spans = {
        "doc_id": doc_ids[rows],
        "position": starts - doc_offsets[rows],
        "end": ends - doc_offsets[rows],
    }
    return pa.concat_tables(
        [pa.table(hits), pa.table(known_spans | {"key": known_spans["doc_id"]})],
        promote_options="default",
    )


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    """Return the length of the longest common prefix of two word lists."""
    if left == right:
        return len(left)
    mismatches = (
        i
        for i, (left_word, right_word) in enumerate(zip(left, right))
        if left_word != right_word
    )
    return next(mismatches, min(len(left), len(right)))


def _get_context_words(hit: Hit) -> tuple[list[bytes], list[bytes]]:
    return hit.before.split()[::-1], hit.after.split()


def extend_hits(repeats: WordDedupConfig, hits: Iterator[Hit]) -> Iterator[Span]:
    """Yield the duplicate spans around all hits of one block in a single pass.

    Each hit is extended against the first. Windows outside that extension may still match those of other hits, so they
    are tracked in a hash table to avoid pairwise comparisons.
    """

    def make_span(hit: Hit, n_before: int, n_after: int) -> Span:
        return (
            hit.doc_id,
            hit.position - n_before,
            hit.position + repeats.block + n_after,
        )

    min_context = repeats.length - repeats.block
    first_hit = next(hits)
    first_before, first_after = _get_context_words(first_hit)
    extensions: set[tuple[int, int]] = set()
    seen_windows: dict[tuple[bytes, bytes], Span | None] = {}
    for hit in hits:
        before, after = _get_context_words(hit)
        left, right = _common_prefix_length(
            before, first_before
        ), _common_prefix_length(after, first_after)
        if left + right >= min_context:
            extensions.add((left, right))
            yield make_span(hit, left, right)
        if (left, right) == (len(before), len(after)):
            continue
        for n_before in range(min_context - len(after), len(before) + 1):
            n_after = min_context - n_before
            if n_before > left or n_after > right:
                window = (b" ".join(before[:n_before]), b" ".join(after[:n_after]))
                span = make_span(hit, n_before, n_after)
                if (previous_span := seen_windows.setdefault(window, span)) is not span:
                    yield from filter(None, (previous_span, span))
                    seen_windows[window] = None
    yield from (make_span(first_hit, left, right) for left, right in extensions)


def _extend_hit_batches(
    repeats: WordDedupConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        map(Hit, *(batch[name].to_pylist() for name in Hit._fields))
        for batch in batches
    )
    spans = chain.from_iterable(
        (
            extend_hits(repeats, group)
            if end is None
            else map(attrgetter("doc_id", "position", "end"), group)
        )
        for (_, end), group in groupby(rows, attrgetter("key", "end"))
    )
    while span_batch := list(islice(spans, 50_000)):
        yield pa.record_batch(
            list(np.array(span_batch, np.int64).T), ["doc_id", "start", "end"]
        )


def _remove_spans(
    docs: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    batch = TextBatch(docs["text"])
    words = batch.words()
    doc_offsets = words.spaced_offsets()
    starts, ends = merge_spans(starts + doc_offsets[rows], ends + doc_offsets[rows])
    spans, n_removed = split_spans_by_text(starts, ends, doc_offsets)
    byte_offsets = np.insert(words.starts, words.offsets[1:], batch.offsets[1:] - 1)
    counts = {
        "doc_id": docs["doc_id"],
        "n_words": np.diff(words.offsets),
        "n_removed": n_removed,
    }
    return pa.table(
        counts
        | {
            "spans": spans,
            "text": batch.without(byte_offsets[starts], byte_offsets[ends]).cast(
                pa.string()
            ),
        }
    )


def remove_repeated_words(
    docs: DataFrame, repeats: WordDedupConfig = WordDedupConfig()
) -> DataFrame:
    """Remove every passage of `repeats.length` words that also starts at another position in the corpus.

    Returns one row per document with `doc_id`, `n_words`, `n_removed`, the maximal removed `spans` as word offsets, and
    the `text` without those words and their trailing whitespace.

    Rows with a null id are dropped and the rest are deduplicated by id (see `deduplicate_by_doc_id`). Empty input
    produces empty output. Null text is treated as empty, and texts shorter than `repeats.length` are unchanged. All
    occurrences are removed, including the first. Long texts are not truncated. Other columns are ignored.
    """
    bundles = Bundles(docs)
    hits = bundles.map_with_recurring(
        partial(_probe_fingerprints, repeats),
        _BYTES_PER_WORD,
        partial(_find_hits, repeats),
        _HIT_SCHEMA,
    )
    hits_by_block = hits.repartition("key").sortWithinPartitions(
        "key", "end", hits["indexed"].desc()
    )
    spans = hits_by_block.mapInArrow(partial(_extend_hit_batches, repeats), SPAN_SCHEMA)
    schema = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"
    return bundles.map_with_spans(spans, _remove_spans, f"{schema}, text string")
