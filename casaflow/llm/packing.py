"""Pack documents into as few training sequences as possible, splitting only those longer than one sequence.

Spark aggregates the pieces into a length histogram, `linear_grouping` builds a bin-packing plan from it, and each piece
is assigned to a slot by its rank among pieces of the same length.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from casaflow.frames import aggregate, with_columns
from casaflow.llm.arrays import lengths_to_offsets, pack_binary, concat_ranges
from casaflow.llm.corpus import map_batches, texts
from casaflow.llm.linear_grouping import Bins, plan_bins
from casaflow.llm.token_ids import BATCH_BYTES, encoder
from casaflow.scratch import materialised

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "copies",
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity in tokens, large-piece thresholds as fractions of it, and the number of large-piece groups.

    One plan is built per threshold in `large_shares`, and the first with the fewest sequences is used.
    """

    capacity: int = 4096
    large_shares: tuple[float, ...] = (1 / 4, 1 / 3)
    n_groups: int = 256


def _tokenize_and_split(
    tokenizer_path: str, end_id: int, capacity: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    ids, n_tokens = encoder(tokenizer_path).encode(batch["text"], end_id)
    n_pieces = -(-n_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    lengths = np.minimum(n_tokens[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": pack_binary(ids, lengths_to_offsets(lengths)),
        }
    )


def _rank_pieces(pieces: DataFrame) -> DataFrame:
    """Add a zero-based rank within each length. The window is salted to avoid skew on frequent lengths."""
    n_slices = 4 * pieces.sparkSession.sparkContext.defaultParallelism
    pieces = with_columns(
        pieces, slice=f"pmod(xxhash64(doc_id, piece, ids_crc32), {n_slices})"
    )
    slice_offsets = aggregate(
        pieces, ["length", "slice"], n_pieces="count(*)"
    ).selectExpr(
        "length",
        "slice",
        "sum(n_pieces) OVER (PARTITION BY length ORDER BY slice) - n_pieces AS n_before",
    )
    rank = "n_before + row_number() OVER (PARTITION BY length, slice ORDER BY doc_id, piece, ids_crc32) - 1"
    return with_columns(pieces.join(slice_offsets, ["length", "slice"]), rank=rank)


def _build_slot_table(plan: list[Bins]) -> pa.Table:
    """Build a lookup table of the rank range and first slot for each piece length in each run of sequences."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for run in plan:
        offset = 0
        for length, copies in run.contents:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + run.count * copies,
                    sequence_id,
                    offset,
                    copies,
                )
            )
            next_rank[length] += run.count * copies
            offset += length * copies
        sequence_id += run.count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output columns are `doc_id`, `piece`, `start` (within the document), `length`, `ids_crc32`, `sequence_id`,
    `offset` and `ids` (little-endian 32-bit token ids). `end_id` is appended to each document. The tokenizer file must
    be readable from every executor.

    Rows with null or duplicate ids are packed too, and empty input gives empty output. Null or empty text yields only
    `end_id`. Long documents are split into full sequences and a remainder. The slot order of equal-length pieces
    depends only on their ids and the cluster size. Other input columns are ignored.
    """
    pieces = map_batches(
        texts(docs),
        partial(_tokenize_and_split, tokenizer_path, end_id, config.capacity),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
        max_bytes=BATCH_BYTES,
    )
    pieces = materialised(with_columns(pieces, ids_crc32="crc32(ids)"), "pieces")
    # Safe to collect: the histogram has at most `capacity` rows, and the plan size depends on nothing else.
    histogram = dict(pieces.groupBy("length").count().collect())
    plans = (
        plan_bins(histogram, config.capacity, threshold, config.n_groups)
        for threshold in config.large_shares
    )
    plan = min(plans, key=lambda bins: sum(run.count for run in bins))
    slots = broadcast(docs.sparkSession.createDataFrame(_build_slot_table(plan)))
    assigned_pieces = (
        _rank_pieces(pieces)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return assigned_pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
        "ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group `pack_documents` output by sequence, concatenating `ids` and listing the pieces' `doc_ids` and `offsets`."""
    sequences = aggregate(
        pieces,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, binary(''), (earlier, ids) -> concat(earlier, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
