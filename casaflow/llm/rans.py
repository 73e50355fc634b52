"""Token file format: token ids compressed with a static range asymmetric numeral system (rANS).

File layout (all numbers are little-endian):

    header       magic, format version, and the counts of documents, distinct ids and blocks
    frequencies  each distinct id and its frequency, normalized to sum to 2**20; shared by all blocks in the file
    documents    each document's id and token count
    blocks       each block's 32-bit word count, the CRC-32 of its ids, and its checkpoint
    checksum     the CRC-32 of all the above
    words        the blocks' code words

A block contains 16,384 tokens, assigned round-robin to 16 coders that interleave their words in one stream. Its
checkpoint stores the coder states at its first token, so blocks can be decoded independently and in parallel.
"""

import struct
import zlib

import numpy as np

from casaflow.llm.arrays import lengths_to_offsets

LANES = 16
BLOCK_TOKENS = LANES * 1024

_MAGIC, _VERSION = b"RANSTOK", 1
_HEADER = struct.Struct("<7sBIII")
_CHECKSUM = struct.Struct("<I")
_FREQUENCY_DTYPE = np.dtype([("id", "<u4"), ("share", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4")])
_BLOCK_DTYPE = np.dtype(
    [("n_words", "<u4"), ("crc32", "<u4"), ("checkpoint", "<u8", LANES)]
)

_SCALE_BITS = 20
_SCALE = 1 << _SCALE_BITS
# Renormalization keeps each coder's state in [_MIN_STATE, _MIN_STATE * 2**32).
_MIN_STATE = 1 << 31


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated, corrupt or in an unsupported format."""


def _normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to `_SCALE`, keeping every frequency at least 1."""
    if len(counts) > _SCALE:
        raise ValueError(f"A file holds at most {_SCALE} distinct ids.")
    frequencies = 1 + counts * (_SCALE - len(counts)) // counts.sum()
    frequencies[frequencies.argmax()] += _SCALE - frequencies.sum()
    return frequencies


def _block_shape(n_tokens: int) -> tuple[int, int, int]:
    """Return the (blocks, steps, lanes) shape needed to store `n_tokens` tokens."""
    return -(-n_tokens // BLOCK_TOKENS), -(-min(n_tokens, BLOCK_TOKENS) // LANES), LANES


def _block_checksums(ids: np.ndarray) -> list[int]:
    return [
        zlib.crc32(ids[start : start + BLOCK_TOKENS])
        for start in range(0, len(ids), BLOCK_TOKENS)
    ]


def _encode_blocks(
    symbols: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all blocks' checkpoints, word counts and code words. Encoding runs in reverse so decoding runs forwards."""
    n_blocks, n_steps, _ = shape = _block_shape(len(symbols))
    # Pad the last block with a symbol of frequency `_SCALE`, which leaves the coder state unchanged.
    freqs = np.append(frequencies, _SCALE).astype(np.uint64)
    cum_freqs = lengths_to_offsets(frequencies).astype(np.uint64) % _SCALE
    padded = np.pad(
        symbols, (0, np.prod(shape) - len(symbols)), constant_values=len(frequencies)
    )
    symbols_by_step = np.ascontiguousarray(padded.reshape(shape).swapaxes(0, 1))
    states = np.full((n_blocks, LANES), _MIN_STATE, np.uint64)
    words = np.empty(symbols_by_step.shape, "<u4")
    emitted = np.empty(symbols_by_step.shape, bool)
    for step in reversed(range(n_steps)):
        freq = freqs.take(symbols_by_step[step])
        words[step], emitted[step] = states, states >= freq << (63 - _SCALE_BITS)
        quotient, remainder = np.divmod(
            np.where(emitted[step], states >> 32, states), freq
        )
        states = (
            (quotient << _SCALE_BITS)
            + remainder
            + cum_freqs.take(symbols_by_step[step])
        )
    return (
        states,
        emitted.sum(axis=(0, 2)),
        words.swapaxes(0, 1)[emitted.swapaxes(0, 1)],
    )


def encode_file(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """Encode a token file from document ids, token counts and concatenated token ids. `ids` must not be empty."""
    ids = np.ascontiguousarray(ids, "<u4")
    counts = np.bincount(ids)
    distinct_ids = np.flatnonzero(counts)
    frequencies = _normalize_frequencies(counts[distinct_ids])
    checkpoints, n_words, words = _encode_blocks(
        (np.cumsum(counts > 0, dtype=np.int32) - 1).take(ids), frequencies
    )
    sections = (
        np.rec.fromarrays([distinct_ids, frequencies], _FREQUENCY_DTYPE),
        np.rec.fromarrays([doc_ids, lengths], _DOCUMENT_DTYPE),
        np.rec.fromarrays([n_words, _block_checksums(ids), checkpoints], _BLOCK_DTYPE),
    )
    header = _HEADER.pack(
        _MAGIC, _VERSION, len(doc_ids), len(distinct_ids), len(n_words)
    )
    metadata = b"".join([header, *(section.tobytes() for section in sections)])
    return metadata + _CHECKSUM.pack(zlib.crc32(metadata)) + words.tobytes()


class TokenFile:
    """Token file reader that exposes `doc_ids` and their token `offsets`, and decodes ranges of token ids on demand."""

    def __init__(self, content: bytes):
        try:
            magic, version, n_documents, n_ids, n_blocks = _HEADER.unpack_from(content)
            position, sections = _HEADER.size, []
            for dtype, count in (
                (_FREQUENCY_DTYPE, n_ids),
                (_DOCUMENT_DTYPE, n_documents),
                (_BLOCK_DTYPE, n_blocks),
            ):
                sections.append(np.frombuffer(content, dtype, count, position))
                position += sections[-1].nbytes
            (checksum,) = _CHECKSUM.unpack_from(content, position)
            self._words = np.frombuffer(
                content, "<u4", offset=position + _CHECKSUM.size
            )
        except (struct.error, ValueError) as error:
            raise CorruptTokenFileError("The file is cut short.") from error
        if (magic, version, checksum) != (
            _MAGIC,
            _VERSION,
            zlib.crc32(content[:position]),
        ):
            raise CorruptTokenFileError(
                "The file's head is damaged or of another format."
            )
        self._frequencies, documents, self._blocks = sections
        self.doc_ids = np.ascontiguousarray(documents["doc_id"])
        self.offsets = lengths_to_offsets(documents["n_tokens"])

    def _decode_blocks(self, start_block: int, end_block: int) -> np.ndarray:
        n_tokens = (
            min(end_block * BLOCK_TOKENS, self.offsets[-1]) - start_block * BLOCK_TOKENS
        )
        n_blocks, n_steps, _ = _block_shape(n_tokens)
        frequencies = self._frequencies["share"]
        freqs = frequencies.astype(np.uint64)
        cum_freqs = lengths_to_offsets(frequencies).astype(np.uint64)
        slot_to_symbol = np.repeat(
            np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies))),
            frequencies,
        )
        words = np.append(self._words, np.uint32(0))
        states = self._blocks["checkpoint"][start_block:end_block]
        last_read = (
            lengths_to_offsets(self._blocks["n_words"])[start_block:end_block, None] - 1
        )
        symbols = np.empty((n_steps, n_blocks, LANES), slot_to_symbol.dtype)
        # Lanes past the last token decode garbage, but only after every code word in the file has been read.
        for step in range(n_steps):
            slots = states & (_SCALE - 1)
            symbols[step] = symbol = slot_to_symbol.take(slots.view(np.int64))
            states = (
                freqs.take(symbol) * (states >> _SCALE_BITS)
                + slots
                - cum_freqs.take(symbol)
            )
            needs_renorm = states < _MIN_STATE
            positions = last_read + needs_renorm.cumsum(axis=1)
            states = np.where(
                needs_renorm, states << 32 | words.take(positions, mode="clip"), states
            )
            last_read = positions[:, -1:]
        ids = self._frequencies["id"].take(symbols.swapaxes(0, 1).ravel()[:n_tokens])
        if (
            _block_checksums(ids)
            != self._blocks["crc32"][start_block:end_block].tolist()
        ):
            raise CorruptTokenFileError("A block doesn't match its checksum.")
        return ids

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return the token ids at positions [`start`, `end`). Only overlapping blocks are decoded and verified."""
        end = self.offsets[-1] if end is None else min(end, self.offsets[-1])
        if start >= end:
            return np.empty(0, "<u4")
        start_block, offset = divmod(start, BLOCK_TOKENS)
        return self._decode_blocks(start_block, -(-end // BLOCK_TOKENS))[
            offset : offset + end - start
        ]
