"""Token counting with a byte-level BPE tokenizer compiled into two deterministic transducers.

The first replaces the pre-tokenization regex: it reads character classes and emits pre-token (piece) boundaries.
The second replaces the BPE merges: it reads a piece's bytes, and each transition emits the number of finalised tokens.
"""

import json
import re
from collections.abc import Sequence
from enum import IntEnum
from functools import cache, lru_cache
from itertools import accumulate, product
from pathlib import Path

import numpy as np
from tokenizers import pre_tokenizers

from casaflow.llm.arrays import lengths_to_offsets, pack_binary

# Letters in the contractions 's 't 'm 'd 're 've 'll have dedicated classes. END terminates every text.
Char = IntEnum(
    "Char", "END SPACE BLANK APOSTROPHE STMD RV E L LETTER DIGIT SYMBOL", start=0
)
State = IntEnum(
    "State",
    "START LETTERS DIGITS SYMBOLS SPACE BLANK APOSTROPHE AWAITS_E AWAITS_L",
    start=0,
)

_NAMED_CHARS = {
    Char.SPACE: " ",
    Char.APOSTROPHE: "'",
    Char.STMD: "stmd",
    Char.RV: "rv",
    Char.E: "e",
    Char.L: "l",
}
_LETTERS = (Char.STMD, Char.RV, Char.E, Char.L, Char.LETTER)
_WHITESPACE = (Char.SPACE, Char.BLANK)
_START_TRANSITIONS = dict.fromkeys(_LETTERS, State.LETTERS) | {
    Char.END: State.START,
    Char.SPACE: State.SPACE,
    Char.BLANK: State.BLANK,
    Char.APOSTROPHE: State.APOSTROPHE,
    Char.DIGIT: State.DIGITS,
    Char.SYMBOL: State.SYMBOLS,
}
_CONTINUE_TRANSITIONS = {
    **{(State.LETTERS, char): State.LETTERS for char in _LETTERS},
    **dict.fromkeys(
        product((State.SYMBOLS, State.APOSTROPHE), (Char.SYMBOL, Char.APOSTROPHE)),
        State.SYMBOLS,
    ),
    **{
        (state, char): _START_TRANSITIONS[char]
        for state, char in product((State.SPACE, State.BLANK), _WHITESPACE)
    },
    (State.DIGITS, Char.DIGIT): State.DIGITS,
    (State.APOSTROPHE, Char.STMD): State.START,
    (State.APOSTROPHE, Char.RV): State.AWAITS_E,
    (State.APOSTROPHE, Char.L): State.AWAITS_L,
    (State.AWAITS_E, Char.E): State.START,
    (State.AWAITS_L, Char.L): State.START,
}
# Bit flags: a piece starts at the current character, or at the previous one.
_CUT_HERE, _CUT_BEFORE = 1, 2
_UNKNOWN = 255


def _split_step(state: State, char: Char) -> tuple[State, int]:
    """Return the pre-tokenizer's next state and the boundary flags it emits."""
    if (state, char) in _CONTINUE_TRANSITIONS:
        return _CONTINUE_TRANSITIONS[state, char], 0
    if state in (State.AWAITS_E, State.AWAITS_L):
        next_state, flags = _split_step(State.LETTERS, char)
        return next_state, flags | _CUT_BEFORE
    if state is State.SPACE and char is not Char.END:
        return (
            State.SYMBOLS if char is Char.APOSTROPHE else _START_TRANSITIONS[char]
        ), _CUT_BEFORE
    if state is State.BLANK and char is not Char.END:
        return _START_TRANSITIONS[char], _CUT_BEFORE | _CUT_HERE
    return _START_TRANSITIONS[char], _CUT_HERE


class PreTokenizer:
    """Vectorised pre-tokenizer that splits text into pieces.

    Each chunk of text maps entry states to exit states. Only 17 such maps exist, so each gets an ID,
    composition is a table lookup, and a parallel prefix scan gives the state before every character.
    """

    def __init__(self):
        transitions = np.array(
            [[_split_step(state, char) for state in State] for char in Char], np.uint8
        )
        maps = [tuple(row) for row in transitions[:, :, 0].tolist()]
        for first in maps:
            extended = (
                tuple(second[state] for state in first) for second in maps[: len(Char)]
            )
            maps.extend(
                state_map
                for state_map in dict.fromkeys(extended)
                if state_map not in maps
            )
        map_ids = {state_map: map_id for map_id, state_map in enumerate(maps)}
        composed = [
            [map_ids[tuple(second[state] for state in first)] for second in maps]
            for first in maps
        ]
        self._composed = np.array(composed, np.uint8)
        self._maps = np.array(maps, np.uint8)
        self._cuts = np.ascontiguousarray(transitions[:, :, 1])
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)
        for char_class, chars in _NAMED_CHARS.items():
            self._classes[list(map(ord, chars))] = char_class

    def classes_of(self, text: str) -> np.ndarray:
        """Classify each character, probing `tokenizers` once per new code point because Unicode versions differ."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = self._classes.take(code_points)
        if not (unclassified := np.unique(code_points[classes == _UNKNOWN]).tolist()):
            return classes
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in unclassified:
            probes = {"a": Char.LETTER, "1": Char.DIGIT, "!": Char.SYMBOL}
            matches = (
                char_class
                for probe, char_class in probes.items()
                if len(split(probe + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, Char.BLANK)
        return self._classes.take(code_points)

    def _entry_states(self, map_ids: np.ndarray) -> np.ndarray:
        """Compute each chunk's entry state: compose adjacent pairs, scan them recursively, then fill odd positions."""
        states = np.full(len(map_ids), State.START, np.uint8)
        if len(map_ids) > 1:
            left_ids = map_ids[:-1:2]
            right_ids = map_ids[1::2]
            pair_ids = np.concatenate(
                (
                    _entries(self._composed, left_ids, right_ids),
                    map_ids[2 * len(left_ids) :],
                )
            )
            states[0::2] = self._entry_states(pair_ids)
            states[1::2] = _entries(self._maps, left_ids, states[:-1:2])
        return states

    def piece_starts(self, classes: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a piece. A character class is also its state map's ID."""
        flags = _entries(self._cuts, classes, self._entry_states(classes))
        is_start = flags & _CUT_HERE != 0
        is_start[:-1] |= flags[1:] & _CUT_BEFORE != 0
        return is_start


def _entries(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.ravel().take(rows.astype(np.uint16) * table.shape[1] + columns)


class BpeTransducer:
    """Transducer that counts the tokens in a piece with one transition per byte.

    A state represents the pending bytes whose tokenization still depends on later input. The token containing the next
    byte must start at an offset where the remaining pending bytes form a token prefix, and the bytes before that offset
    are encoded independently. Tokens shared by all these candidate encodings are final, so the transition emits them.

    The full automaton is too large to build, so transitions are compiled lazily and the cache is cleared when it
    exceeds `max_transitions`. A transition is stored as `next state + emitted tokens` under the key `state + byte`.
    """

    _STATE_STEP = 1 << 16

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], max_transitions: int = 600_000
    ):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._token_starts = {
            token[:end] for token in tokens for end in range(len(token))
        } | {b""}
        self._max_transitions = max_transitions
        self._token_ends = lru_cache(1 << 16)(self._merge)
        self._forget()

    def _forget(self) -> None:
        self._transitions: dict[int, int] = {}
        self._states = {b"": 0}
        self._pending = [b""]
        self._final_tokens = [0]

    def _merge(self, content: bytes) -> tuple[int, ...]:
        """Apply BPE merges to `content` in isolation and return the token end offsets, preceded by 0."""
        parts = [content[i : i + 1] for i in range(len(content))]
        no_merge_rank = len(self._ranks)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(pair, no_merge_rank) for pair in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == no_merge_rank:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(accumulate(map(len, parts), initial=0))

    def _compile(self, state: int, byte: int) -> int:
        content = self._pending[state // self._STATE_STEP] + bytes([byte])
        ends = self._token_ends(content)
        prefix_ends = (
            self._token_ends(content[:i])
            for i in range(len(content))
            if content[i:] in self._token_starts
        )
        finalised_end = max(set(ends).intersection(*prefix_ends))
        pending = content[finalised_end:]
        num_emitted = ends.index(finalised_end)
        transitions = self._transitions
        if len(transitions) >= self._max_transitions:
            self._forget()
        if pending not in self._states:
            self._states[pending] = len(self._pending) * self._STATE_STEP
            self._pending.append(pending)
            self._final_tokens.append(len(ends) - 1 - num_emitted)
        transitions[state + byte] = self._states[pending] + num_emitted
        return transitions[state + byte]

    def count(self, piece: bytes) -> int:
        """Return the number of tokens in one piece."""
        state = total = 0
        state_step = self._STATE_STEP
        for byte in piece:
            transition = self._transitions.get(state + byte) or self._compile(
                state, byte
            )
            num_emitted = transition % state_step
            total += num_emitted
            state = transition - num_emitted
        return total + self._final_tokens[state // state_step]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the byte-level alphabet to bytes. Visible Latin-1 characters map to themselves; the rest start at U+0100."""
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    visible_bytes = [ord(char) for char in alphabet if ord(char) < 256]
    return dict(
        zip(
            alphabet,
            visible_bytes + [byte for byte in range(256) if byte not in visible_bytes],
        )
    )


def read_tokenizer_definition(path: str) -> dict:
    """Load a tokenizer JSON file, raising `ValueError` if its configuration is unsupported."""
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or re.search(r"\s", token["content"])
            for token in definition["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return definition


class TokenCounter:
    """Token counter that chains both transducers. Each special token ends a text segment and counts as one token."""

    def __init__(self, definition: dict):
        char_to_byte = _build_char_to_byte_map()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in definition["model"]["merges"]
        )
        self._merger = BpeTransducer(
            [
                tuple(bytes(map(char_to_byte.get, part)) for part in pair)
                for pair in pairs
            ]
        )
        self._splitter = PreTokenizer()
        special_tokens = sorted(
            (token["content"].encode() for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the token count of each UTF-8 encoded text."""
        split_texts = [self._special.split(text) for text in texts]
        segments = [segment for split_text in split_texts for segment in split_text]
        content = b"\0".join([*segments, b""])
        data = np.frombuffer(content, np.uint8)
        segment_ends = lengths_to_offsets([len(segment) + 1 for segment in segments])
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        classes = self._splitter.classes_of(content.decode())
        classes[np.searchsorted(char_starts, segment_ends[1:] - 1)] = Char.END
        offsets = np.append(
            char_starts[self._splitter.piece_starts(classes)], len(data)
        )
        pieces = pack_binary(data, offsets).dictionary_encode()
        counts = np.fromiter(
            map(self._merger.count, pieces.dictionary.to_pylist()), np.int64
        )
        text_ends = segment_ends[
            lengths_to_offsets([len(split_text) for split_text in split_texts])
        ]
        # Each segment's separator byte counts as one special token. Subtract the extra one after a text's last segment.
        return (
            np.diff(
                lengths_to_offsets(counts[pieces.indices.to_numpy()])[
                    np.searchsorted(offsets, text_ends)
                ]
            )
            - 1
        )


@cache
def compiled(path: str) -> TokenCounter:
    """Return the `TokenCounter` for a tokenizer file, cached per worker so that tasks share compiled transitions."""
    return TokenCounter(read_tokenizer_definition(path))
