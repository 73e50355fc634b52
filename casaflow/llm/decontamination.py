"""Detect benchmark contamination in documents, allowing for word substitutions, insertions and deletions.

If an item occurs with at most k edits, at least one of its k + 1 pieces matches exactly. Documents are therefore
searched for exact pieces first, and only the words around each hit are verified against the item, using Myers'
bit-parallel edit distance (1999).
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from casaflow.frames import aggregate, union_all
from casaflow.llm.arrays import (
    TextBatch,
    Words,
    run_start_mask,
    find,
    merge_spans,
    concat_ranges,
    rolling_hash,
)
from casaflow.llm.corpus import MEGABYTE, deduplicate_by_doc_id, map_batches, texts
from casaflow.scratch import materialised

_LEAK_SCHEMA = "doc_id bigint, item_id bigint, n_edits bigint, end_word bigint"
_ASCII_TO_WORDS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
_UNSPACED_LETTER = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching benchmark items against documents.

    An item has leaked if it occurs with edits to at most `error_percent` of its words. A match on a single line of at
    least `min_line_words` words also counts, e.g. a question without its answer. Items shorter than `min_words` words
    are ignored because they occur in clean text by chance. A benchmark larger than `index_bytes` is searched in chunks
    of about that size to bound the broadcast size.
    """

    error_percent: int = 20
    min_words: int = 5
    min_line_words: int = 8
    index_bytes: int = 16 * MEGABYTE


def _normalize_words(raw_texts: Iterable[str]) -> Words:
    """Tokenize texts, ignoring case, punctuation and Unicode form. In scripts without spaces, each letter is a word."""
    casefolded = (unicodedata.normalize("NFKC", text).casefold() for text in raw_texts)
    cleaned = pa.array(
        [text.encode().translate(_ASCII_TO_WORDS) for text in casefolded],
        pa.large_string(),
    )
    cleaned = pc.replace_substring_regex(cleaned, _OTHER_PUNCTUATION, " ")
    return TextBatch(
        pc.replace_substring_regex(cleaned, _UNSPACED_LETTER, r" \0 ")
    ).words()


def find_best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any substring of `text`, and the end of the first such match.

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vertical_pos = all_rows_mask
    vertical_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        if horizontal_pos & last_row_mask:
            distance += 1
        elif horizontal_neg & last_row_mask:
            distance -= 1
            best = min(best, (distance, end))
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & all_rows_mask
        vertical_neg = horizontal_pos << 1 & diagonal_zero & all_rows_mask
    return best


def _iter_patterns(
    items: pa.Table, config: MatchConfig
) -> Iterator[tuple[int, str, int]]:
    """Yield (item index, pattern text, minimum word count) for each item's full text and for each of its lines."""
    for item_idx, text in enumerate(items["text"].to_pylist()):
        yield item_idx, text, config.min_words
        yield from (
            (item_idx, line, config.min_line_words)
            for line in text.splitlines()
            if line != text
        )


class PieceIndex:
    """Index of benchmark item pieces, keyed by word count and fingerprint."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        patterns = list(_iter_patterns(items, config))
        words = _normalize_words(text for _, text, _ in patterns)
        self._items = [item_idx for item_idx, _, _ in patterns]
        self.item_ids = items["item_id"].combine_chunks()
        self._words = words.fingerprints
        self._offsets = words.offsets
        self._lengths = np.diff(words.offsets)
        self._budgets = np.minimum(
            self._lengths * config.error_percent // 100, self._lengths - 1
        )
        n_pieces = np.where(
            self._lengths >= [min_words for _, _, min_words in patterns],
            self._budgets + 1,
            0,
        )
        pattern_ids = np.repeat(np.arange(len(patterns)), n_pieces)
        piece_indices = concat_ranges(0, n_pieces)
        starts, ends = (
            (piece_indices + step) * self._lengths[pattern_ids] // n_pieces[pattern_ids]
            for step in (0, 1)
        )
        self._pieces = {}
        for width in np.unique(ends - starts).tolist():
            selected = np.flatnonzero(ends - starts == width)
            keys = rolling_hash(self._words, width)[
                self._offsets[pattern_ids[selected]] + starts[selected]
            ]
            order = np.argsort(keys)
            self._pieces[width] = (
                keys[order],
                pattern_ids[selected[order]],
                starts[selected[order]],
            )

    def _regions(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Return (pattern index, text index, start, end) for each maximal candidate span around exact piece matches."""
        # Give each pattern its own offset range, with a gap after each text, so all spans can be merged in one pass.
        stride = len(words.fingerprints) + len(words.offsets)
        starts = [np.empty(0, np.int64)]
        ends = [np.empty(0, np.int64)]
        for width, (keys, piece_pattern_ids, piece_starts) in self._pieces.items():
            positions, key_indices = find(keys, rolling_hash(words.fingerprints, width))
            n_matches = np.searchsorted(keys, keys[key_indices], "right") - key_indices
            positions = np.repeat(positions, n_matches)
            key_indices = concat_ranges(key_indices, n_matches)
            pattern_ids = piece_pattern_ids[key_indices]
            aligned = positions - piece_starts[key_indices]
            rows = np.searchsorted(words.offsets, positions, "right") - 1
            shift = pattern_ids * stride + rows
            max_edits = self._budgets[pattern_ids]
            starts.append(shift + np.maximum(aligned - max_edits, words.offsets[rows]))
            ends.append(
                shift
                + np.minimum(
                    aligned + self._lengths[pattern_ids] + max_edits,
                    words.offsets[rows + 1],
                )
            )
        starts, ends = merge_spans(np.concatenate(starts), np.concatenate(ends))
        rows = np.searchsorted(words.spaced_offsets(), starts % stride, "right") - 1
        return zip(starts // stride, rows, starts % stride - rows, ends % stride - rows)

    def occurrences(self, words: Words) -> np.ndarray:
        """Return each item's best match in each text, as rows of (text index, item index, edit count, end word)."""
        matches = []
        for pattern_id, row, start, end in self._regions(words):
            pattern = self._words[
                self._offsets[pattern_id] : self._offsets[pattern_id + 1]
            ]
            n_edits, match_end = find_best_match(
                pattern.tolist(), words.fingerprints[start:end].tolist()
            )
            if n_edits <= self._budgets[pattern_id]:
                matches.append(
                    (
                        row,
                        self._items[pattern_id],
                        n_edits,
                        start + match_end - words.offsets[row],
                    )
                )
        matches = np.array(sorted(matches), np.int64).reshape(-1, 4)
        return matches[run_start_mask(matches[:, 0]) | run_start_mask(matches[:, 1])]


def _search_batch(index: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    rows, items, n_edits, end_words = index.value.occurrences(
        _normalize_words(batch["text"].to_pylist())
    ).T
    id_columns = {
        "doc_id": batch["doc_id"].take(rows),
        "item_id": index.value.item_ids.take(items),
    }
    return pa.record_batch(id_columns | {"n_edits": n_edits, "end_word": end_words})


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = (
        benchmark.selectExpr("bigint(item_id) AS item_id", "string(text) AS text")
        .dropna(subset="text")
        .distinct()
    )
    n_bytes = items.selectExpr("coalesce(sum(octet_length(text) + 8), 0)").first()[0]
    n_chunks = n_bytes // config.index_bytes + 1
    chunk_leaks = []
    for chunk_idx in range(n_chunks):
        chunk_items = items.filter(
            f"pmod(xxhash64(item_id, text), {n_chunks}) = {chunk_idx}"
        )
        index = docs.sparkSession.sparkContext.broadcast(
            PieceIndex(chunk_items.toArrow(), config)
        )
        chunk_leaks.append(
            materialised(
                map_batches(texts(docs), partial(_search_batch, index), _LEAK_SCHEMA),
                "leaks",
            )
        )
        index.destroy()
    return union_all(chunk_leaks)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag documents that contain items from a benchmark with columns `item_id` and `text`.

    Returns `doc_id`, `contaminated` and `leaks` for each document. A leak describes an item's best match: `item_id`,
    `n_edits` and `end_word` (exclusive). Ties go to the earliest match.

    Rows with a null `doc_id` are dropped and the rest are deduplicated (see `deduplicate_by_doc_id`). Empty input gives
    empty output. Null and empty texts are uncontaminated, and long texts are not truncated. Duplicate items count once,
    and items with a null id are still matched. Items without text and empty benchmarks match nothing. Other columns
    are ignored.
    """
    docs = deduplicate_by_doc_id(texts(docs))
    sorted_leaks_expr = "sort_array(collect_list(struct(item_id, n_edits, end_word)))"
    leaks = aggregate(
        _find_leaks(docs, benchmark, config), ["doc_id"], leaks=sorted_leaks_expr
    )
    joined = docs.select("doc_id").join(leaks, "doc_id", "left")
    return joined.selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that `find_contamination` flags, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    leaks = _find_leaks(docs, benchmark, config)
    return docs.join(leaks, docs["doc_id"] == leaks["doc_id"], "left_anti")
