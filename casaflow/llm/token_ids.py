"""Batch text encoding with a Hugging Face `tokenizers` file, tokenizing each distinct word only once."""

import json
import os
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from casaflow.llm.arrays import lengths_to_offsets
from casaflow.llm.corpus import MEGABYTE

ID_DTYPE = np.dtype("<u4")
BATCH_BYTES = 4 * MEGABYTE

# Normalizers and pre-tokenizers that never cross a whitespace boundary. The pre-tokenizers also discard whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WHITE_SPACE_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encodes_word_by_word(definition: dict) -> bool:
    normalizer = definition["normalizer"] or {"normalizers": []}
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
        in _WHITE_SPACE_SPLITTERS
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
    )


class Encoder:
    """Produces the same token ids as the `tokenizers` library, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, texts are encoded word by word using an LRU cache of up to `max_words` words.
    Otherwise, full texts are passed to the tokenizer.
    """

    def __init__(self, path: str, max_words: int = 1_000_000):
        definition = Path(path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = _encodes_word_by_word(json.loads(definition))
        self._max_words = max_words
        self._known = self._asked(pa.array([], pa.string()))

    def _asked(self, strings: pa.Array) -> pa.Table:
        """Return a table of strings and their token ids. Encodings use a lot of memory, so batches are kept small."""
        id_lists = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(strings), 4096):
            batch = strings.slice(start, 4096).to_pylist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            offsets = lengths_to_offsets(list(map(len, ids))).astype(np.int32)
            id_lists.append(
                pa.ListArray.from_arrays(
                    offsets, np.fromiter(chain.from_iterable(ids), ID_DTYPE)
                )
            )
        return pa.table({"string": strings, "ids": pa.concat_arrays(id_lists)})

    def _ids_of_words(self, words: pa.Array) -> pa.ChunkedArray:
        """Return the token ids of each word and update the LRU cache. The words must be distinct."""
        word_indices = pc.index_in(self._known["string"], value_set=words)
        cache_hits = word_indices.drop_null().to_numpy()
        cache_misses = np.setdiff1d(
            np.arange(len(words)), cache_hits, assume_unique=True
        )
        entries = pa.concat_tables(
            [
                self._known.filter(word_indices.is_valid()),
                self._asked(words.take(cache_misses)),
            ]
        )
        cacheable = entries.filter(
            pc.less_equal(pc.binary_length(entries["string"]), 32)
        )
        updated_cache = pa.concat_tables(
            [cacheable, self._known.filter(word_indices.is_null())]
        )
        self._known = updated_cache.slice(0, self._max_words).combine_chunks()
        return entries["ids"].take(
            np.argsort(np.concatenate((cache_hits, cache_misses)))
        )

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the token count per text."""
        # Arrow's memory pool would otherwise retain the memory freed by many earlier batches.
        pa.default_memory_pool().release_unused()
        column = column.cast(pa.string())
        if self._word_by_word:
            word_lists = pc.ascii_split_whitespace(column)
            words = word_lists.flatten().dictionary_encode()
            id_lists = self._ids_of_words(words.dictionary).take(words.indices)
            text_bounds = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        else:
            id_lists = self._asked(column)["ids"]
            text_bounds = np.arange(len(column) + 1)
        offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())[
            text_bounds
        ]
        return (
            np.insert(pc.list_flatten(id_lists).to_numpy(), offsets[1:], end_id),
            np.diff(offsets) + 1,
        )


@cache
def encoder(path: str) -> Encoder:
    """Return the encoder for a tokenizer file, cached for the worker's lifetime so that tasks share its word cache."""
    # Disable tokenizer parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
