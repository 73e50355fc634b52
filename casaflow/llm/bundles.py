"""What the searches for repeated bytes and repeated words share: bundles of documents, and anchors for windows.

Documents are dealt into bundles of a few megabytes by their id. They are shuffled only once, and every later step
brings its rows to their bundle. Equal windows choose equal anchors, so a window whose anchor occurs nowhere else is
unique, and any other needs to meet only the windows of its anchor.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casaflow.frames import with_columns
from casaflow.llm.arrays import (
    run_start_mask,
    find,
    lengths_to_offsets,
    pack_binary,
    find_runs,
    unpack_binary,
)
from casaflow.llm.corpus import MEGABYTE, deduplicate_by_doc_id, texts
from casaflow.shipping import ship_package

BUNDLE_BYTES = 2 * MEGABYTE
# Target number of fingerprints per cell (a hash bucket whose counts are aggregated together).
CELL_FINGERPRINTS = 1_000_000

SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"
_COUNTS_SCHEMA = "bundle bigint, cell bigint, remainders binary, counts binary"
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


class Anchored(NamedTuple):
    """Runs of consecutive windows that share an anchor: first window index, window count and anchor position."""

    firsts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    def chosen(self, selector: np.ndarray) -> "Anchored":
        """Select runs by boolean mask or index array."""
        return Anchored(*(column[selector] for column in self))

    def within(
        self, starts: np.ndarray, ends: np.ndarray, window_size: int
    ) -> "Anchored":
        """Keep only windows fully contained in one of the given sorted text spans."""
        text_indices = np.searchsorted(starts, self.anchors, "right") - 1
        run_starts = np.maximum(self.firsts, starts[text_indices])
        counts = (
            np.minimum(self.firsts + self.counts, ends[text_indices] - window_size + 1)
            - run_starts
        )
        return Anchored(run_starts, counts, self.anchors).chosen(counts > 0)


def choose_anchors(priorities: np.ndarray, window_size: int) -> Anchored:
    """Select each sliding window's minimizer by the upper 32 bits of its priorities, taking the leftmost on ties."""
    minima = priorities & ~_LOW_32_MASK | np.arange(len(priorities), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    run_starts, counts = find_runs(run_start_mask(minima))
    return Anchored(
        run_starts, counts, (minima[run_starts] & _LOW_32_MASK).view(np.int64)
    )


def split_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Group a bundle's sorted spans by text, returning text-relative spans and the total span length per text."""
    bounds = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(bounds.astype(np.int32), spans), np.diff(
        lengths_to_offsets(ends - starts)[bounds]
    )


def _to_cell_keys(fingerprints: np.ndarray, n_cells: int) -> np.ndarray:
    """Build keys with the cell id in the upper 32 bits, then 31 fingerprint bits, and a low bit reserved for a flag."""
    return (fingerprints >> 32) * np.uint64(n_cells) & ~_LOW_32_MASK | fingerprints & (
        _LOW_32_MASK - 1
    )


def _build_counts_batch(
    bundle_ids: np.ndarray, cells: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Pack keys and counts into one row per run of the same (bundle, cell) pair, for shuffling in either direction."""
    starts, lengths = find_runs(run_start_mask(bundle_ids) | run_start_mask(cells))
    return pa.record_batch(
        {
            "bundle": bundle_ids[starts],
            "cell": cells[starts],
            "remainders": pack_binary(
                keys.astype(np.uint32), lengths_to_offsets(lengths)
            ),
            "counts": pack_binary(
                np.minimum(counts, 0xFFFFFFFF).astype(np.uint32),
                lengths_to_offsets(lengths),
            ),
        }
    )


def _count_bundle_keys(fingerprint: Callable, n_cells: int, docs: pa.Table) -> pa.Table:
    fingerprints, is_indexed = fingerprint(docs)
    keys = np.sort(_to_cell_keys(fingerprints, n_cells) | is_indexed)
    starts, counts = find_runs(run_start_mask(keys >> 1))
    keys = keys[starts + counts - 1]
    bundle_ids = np.full(len(keys), docs["bundle"][0].as_py())
    return pa.Table.from_batches(
        [_build_counts_batch(bundle_ids, (keys >> 32).view(np.int64), keys, counts)]
    )


class _CellCounter:
    """Accumulates counts per key within one cell. A key's low bit is set if any occurrence was indexed."""

    def __init__(self):
        self._entries = np.empty(0, np.uint64)
        self._waiting: list[np.ndarray] = []

    def add(self, counts_batch: pa.RecordBatch) -> None:
        keys, counts = (
            unpack_binary(counts_batch[name], np.uint32)[0]
            for name in ("remainders", "counts")
        )
        self._waiting.append(keys.astype(np.uint64) << 32 | counts)
        if sum(map(len, self._waiting)) > CELL_FINGERPRINTS:
            self._sum_up()

    def _sum_up(self) -> None:
        entries = np.sort(np.concatenate([self._entries, *self._waiting]))
        starts, lengths = find_runs(run_start_mask(entries >> 33))
        totals = np.minimum(
            np.add.reduceat(entries & _LOW_32_MASK, starts), _LOW_32_MASK
        )
        keys = entries[starts + lengths - 1] >> 32
        self._entries, self._waiting = keys << 32 | totals, []
        is_recurring = (totals > 1) & (keys & 1 == 1)
        self._recurring, self._totals = keys[is_recurring] >> 1, totals[is_recurring]

    def answer(self, counts_batch: pa.RecordBatch) -> pa.RecordBatch:
        if self._waiting:
            self._sum_up()
        keys, lengths = unpack_binary(counts_batch["remainders"], np.uint32)
        key_indices, match_indices = find(self._recurring, keys.astype(np.uint64) >> 1)
        row_indices = (
            np.searchsorted(lengths_to_offsets(lengths), key_indices, "right") - 1
        )
        bundle_ids, cells = (
            counts_batch[name].to_numpy()[row_indices] for name in ("bundle", "cell")
        )
        return _build_counts_batch(
            bundle_ids, cells, keys[key_indices], self._totals[match_indices]
        )


def _aggregate_cell_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream each cell twice, to sum partial counts and then look up totals. Only its distinct keys stay in memory."""
    current_cell, counter = None, _CellCounter()
    for batch in batches:
        pass_ids = 2 * batch["cell"].to_numpy() + batch["is_question"].to_numpy()
        for start, length in zip(*find_runs(run_start_mask(pass_ids))):
            if pass_ids[start] // 2 != current_cell:
                current_cell = pass_ids[start] // 2
                counter = _CellCounter()
            if pass_ids[start] % 2:
                yield counter.answer(batch.slice(start, length))
            else:
                counter.add(batch.slice(start, length))


class RecurringFingerprints:
    """Lookup table of corpus-wide counts for one bundle's recurring fingerprints."""

    def __init__(self, counts_table: pa.Table, n_cells: int):
        counts_table = counts_table.sort_by("cell")
        remainders, lengths = unpack_binary(counts_table["remainders"], np.uint32)
        self._keys = (
            np.repeat(counts_table["cell"].to_numpy().astype(np.uint64), lengths) << 32
            | remainders
        ) >> 1
        self._counts, _ = unpack_binary(counts_table["counts"], np.uint32)
        self._n_cells = n_cells

    def counts(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's count, or 0 if it doesn't recur. Rare collisions overcount but never undercount."""
        key_indices, match_indices = find(
            self._keys, _to_cell_keys(fingerprints, self._n_cells) >> 1
        )
        counts = np.zeros(len(fingerprints), np.uint32)
        counts[key_indices] = self._counts[match_indices]
        return counts


class Bundles:
    """Documents deduplicated and hash-partitioned by id. Callbacks get one bundle as a table sorted by `doc_id`."""

    def __init__(self, docs: DataFrame):
        ship_package(docs.sparkSession)
        docs = deduplicate_by_doc_id(texts(docs))
        self._n_bytes = docs.selectExpr(
            "coalesce(sum(octet_length(text) + 16L), 0)"
        ).first()[0]
        n_bundles = max(
            self._n_bytes // BUNDLE_BYTES,
            2 * docs.sparkSession.sparkContext.defaultParallelism,
        )
        self._bundle = f"pmod(xxhash64(doc_id), {n_bundles})"
        self._docs = docs

    def _grouped(self, df: DataFrame):
        return with_columns(df, bundle=self._bundle).groupBy("bundle")

    def map_with_recurring(
        self,
        fingerprint: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        bytes_per_fingerprint: int,
        func: Callable[[pa.Table, RecurringFingerprints], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count fingerprints across the corpus, then apply `func` to each bundle and its recurring fingerprints.

        `fingerprint` returns a bundle's fingerprints and a mask of those that are indexed. A fingerprint is recurring
        if it occurs at least twice and is indexed at least once. Counts are pre-aggregated per bundle and packed into
        one row per cell before the shuffle.
        """
        n_cells = self._n_bytes // (bytes_per_fingerprint * CELL_FINGERPRINTS) + 1
        count_keys = partial(_count_bundle_keys, fingerprint, n_cells)
        partial_counts_df = self._grouped(self._docs).applyInArrow(
            lambda docs: count_keys(docs), _COUNTS_SCHEMA
        )
        two_pass_df = partial_counts_df.repartition("cell").selectExpr(
            "*", "explode(array(0, 1)) AS is_question"
        )
        totals_by_bundle = (
            two_pass_df.sortWithinPartitions("cell", "is_question")
            .mapInArrow(_aggregate_cell_counts, _COUNTS_SCHEMA)
            .groupBy("bundle")
        )
        return (
            self._grouped(self._docs)
            .cogroup(totals_by_bundle)
            .applyInArrow(
                lambda docs, counts_table: func(
                    docs.sort_by("doc_id"), RecurringFingerprints(counts_table, n_cells)
                ),
                schema,
            )
        )

    def map_with_spans(
        self,
        spans: DataFrame,
        func: Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each bundle and its spans (`SPAN_SCHEMA`), passed as bundle row indices, starts and ends."""

        def process_bundle(docs: pa.Table, bundle_spans: pa.Table) -> pa.Table:
            docs = docs.sort_by("doc_id")
            row_indices = np.searchsorted(
                docs["doc_id"].to_numpy(), bundle_spans["doc_id"].to_numpy()
            )
            return func(
                docs,
                row_indices,
                bundle_spans["start"].to_numpy(),
                bundle_spans["end"].to_numpy(),
            )

        return (
            self._grouped(self._docs)
            .cogroup(self._grouped(spans))
            .applyInArrow(process_bundle, schema)
        )
