"""Chunked token counting with a compiled tokenizer.

Texts are split into fixed-size byte chunks, ignoring word and character boundaries. Each chunk is reduced to a state
map independently, so the chunks of a long text can be distributed across tasks. A prefix scan over a document's state
maps then gives its running token counts.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

from casaflow.frames import aggregate, repartition_small_input
from casaflow.llm.corpus import MEGABYTE, deduplicate_by_doc_id, map_batches, texts
from casaflow.llm.transducers import TokenCounter, compiled, read_tokenizer_definition

Item = TypeVar("Item")

# A restart point is whitespace after a complete non-whitespace character: a pre-token ends and the transducers reset.
_RESTART_PATTERN = r"(?<=[^\s\u180e\udc80-\udcff])(?=[ \t\n\r])"
_FIRST_RESTART = re.compile(_RESTART_PATTERN)
_LAST_RESTART = re.compile(f"(?s).*{_RESTART_PATTERN}")


class StateMap(NamedTuple):
    """A chunk's state transition for any entry state, where a state is the text read since the last restart point.

    The entry state and `head` are counted together, then `n_tokens` more tokens are emitted, leaving `exit_state`.
    A chunk with no restart point has no exit state and only appends its `head` to the entry state.
    """

    head: bytes
    n_tokens: int
    exit_state: bytes | None


def compose(counter: TokenCounter, earlier: StateMap, later: StateMap) -> StateMap:
    """Compose the state maps of two consecutive chunks. The operation is associative."""
    if earlier.exit_state is None:
        return later._replace(head=earlier.head + later.head)
    boundary_text = earlier.exit_state + later.head
    if later.exit_state is None:
        return earlier._replace(exit_state=boundary_text)
    return StateMap(
        earlier.head,
        earlier.n_tokens + int(counter.count([boundary_text])[0]) + later.n_tokens,
        later.exit_state,
    )


def prefix_scan(
    items: Sequence[Item], combine: Callable[[Item, Item], Item]
) -> list[Item]:
    """Compute an inclusive prefix scan by recursively combining pairs, with linear work and logarithmic depth."""
    prefixes = list(items)
    if len(items) > 1:
        prefixes[1::2] = prefix_scan(
            list(map(combine, items[0::2], items[1::2])), combine
        )
        prefixes[2::2] = list(map(combine, prefixes[1::2], items[2::2]))
    return prefixes


def _split_at_restarts(
    chunk: bytes, is_first: bool, is_last: bool
) -> tuple[bytes, bytes, bytes | None]:
    """Split a chunk into head, body and tail at its first and last restart points, including document boundaries."""
    if is_first and is_last:
        return b"", chunk, b""
    text = chunk.decode(errors="surrogateescape")
    inner_restarts = [
        match.end()
        for match in (_FIRST_RESTART.search(text), _LAST_RESTART.match(text))
        if match
    ]
    restarts = [0] * is_first + inner_restarts + [len(text)] * is_last
    if not restarts:
        return chunk, b"", None
    body_start, body_end = (
        len(text[:end].encode(errors="surrogateescape"))
        for end in (restarts[0], restarts[-1])
    )
    return chunk[:body_start], chunk[body_start:body_end], chunk[body_end:]


def _build_state_maps(tokenizer_path: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    is_first = [chunk_no == 0 for chunk_no in batch["chunk_no"].to_pylist()]
    heads, bodies, tails = zip(
        *map(
            _split_at_restarts,
            batch["chunk"].to_pylist(),
            is_first,
            batch["is_last"].to_pylist(),
        )
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "chunk_no": batch["chunk_no"],
            "head": pa.array(heads, pa.binary()),
            "n_tokens": compiled(tokenizer_path).count(bodies),
            "exit_state": pa.array(tails, pa.binary()),
        }
    )


def _scan_state_maps(tokenizer_path: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    combine = partial(compose, compiled(tokenizer_path))
    running_tokens = [
        [
            prefix.n_tokens
            for prefix in prefix_scan(
                [StateMap(**fields) for fields in state_maps], combine
            )
        ]
        for state_maps in batch["maps"].to_pylist()
    ]
    return batch.drop_columns("maps").append_column(
        "running_tokens", pa.array(running_tokens, pa.list_(pa.int64()))
    )


def _split_into_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split texts into chunks. Only the remaining chunks of long texts are rebalanced; first chunks skip that shuffle."""
    contents = docs.selectExpr(
        "doc_id", "bigint(octet_length(text)) AS n_bytes", "binary(text) AS content"
    )
    chunk_no_expr = (
        f"explode(sequence(1, int((n_bytes - 1) DIV {chunk_bytes}))) AS chunk_no"
    )
    columns = (
        "doc_id",
        "n_bytes",
        "chunk_no",
        f"substring(content, chunk_no * {chunk_bytes} + 1, {chunk_bytes}) AS chunk",
        f"(chunk_no + 1L) * {chunk_bytes} >= n_bytes AS is_last",
    )
    first_chunks = (
        repartition_small_input(contents, "doc_id")
        .selectExpr("*", "0 AS chunk_no")
        .selectExpr(*columns)
    )
    remaining_chunks = (
        contents.filter(f"n_bytes > {chunk_bytes}")
        .selectExpr("*", chunk_no_expr)
        .selectExpr(*columns)
    )
    return first_chunks.unionByName(
        remaining_chunks.hint("rebalance", "doc_id", "chunk_no")
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = 32 * 1024
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, `n_tokens` and `running_tokens` (tokens finalized after each chunk).

    Counts use the byte-level BPE tokenizer at `tokenizer_path`, which must be readable from every executor. No special
    tokens are added. Rows with a null id are dropped and the rest are deduplicated by id (see `deduplicate_by_doc_id`).
    Empty input produces empty output. Null or empty text has zero tokens. Long texts are not truncated. Other columns
    are ignored.
    """
    read_tokenizer_definition(tokenizer_path)
    state_maps = map_batches(
        _split_into_chunks(deduplicate_by_doc_id(texts(docs)), chunk_bytes),
        partial(_build_state_maps, tokenizer_path),
        "doc_id bigint, n_bytes bigint, chunk_no int, head binary, n_tokens bigint, exit_state binary",
        column="chunk",
        max_bytes=2 * MEGABYTE,
    )
    sorted_maps_expr = "sort_array(collect_list(struct(chunk_no, struct(head, n_tokens, exit_state) AS map))).map"
    token_counts = aggregate(
        state_maps, ["doc_id", "n_bytes"], maps=sorted_maps_expr
    ).mapInArrow(
        lambda batches: (_scan_state_maps(tokenizer_path, batch) for batch in batches),
        "doc_id bigint, n_bytes bigint, running_tokens array<bigint>",
    )
    return token_counts.selectExpr(
        "doc_id",
        "n_bytes",
        "element_at(running_tokens, -1) AS n_tokens",
        "running_tokens",
    )
