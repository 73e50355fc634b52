"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import combinations, groupby

from tokenizers import Tokenizer

from casaflow.llm.token_ids import resolve_tokenizer_path


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def sliding_windows(symbols: Sequence, width: int) -> list[tuple]:
    return [
        tuple(symbols[start : start + width])
        for start in range(len(symbols) - width + 1)
    ]


def shingles(text: str, width: int) -> set[tuple]:
    lowercase_words = words(text.encode().lower().decode())
    return (
        set(sliding_windows(lowercase_words, min(width, len(lowercase_words))))
        if lowercase_words
        else set()
    )


def find_near_duplicate_groups(
    texts: Mapping[int, str], width: int, threshold_pct: int
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the smallest document ID in its connected component."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    component_ids = {doc_id: doc_id for doc_id in texts}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if (
            left
            and component_ids[a] != component_ids[b]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if component == high else component
                for doc_id, component in component_ids.items()
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id in texts
    }


def _to_spans(removed: Sequence[bool]) -> list[dict[str, int]]:
    runs = (
        list(group)
        for is_removed, group in groupby(range(len(removed)), removed.__getitem__)
        if is_removed
    )
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def without_repeated_bytes(
    texts: Mapping[int, str], length: int
) -> dict[int, tuple[list, bytes]]:
    """Return each document's removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        content = texts[doc_id].encode()
        removed = [False] * len(content)
        for start in range(len(content) - length + 1):
            if (window := content[start : start + length]) in seen:
                removed[start : start + length] = [True] * length
            seen.add(window)
        results[doc_id] = (
            _to_spans(removed),
            bytes(byte for byte, is_removed in zip(content, removed) if not is_removed),
        )
    return results


def without_repeated_words(
    texts: Mapping[int, str], length: int
) -> dict[int, tuple[list, list[str]]]:
    """Return each document's removed spans and remaining words."""
    counts = Counter(
        window
        for text in texts.values()
        for window in sliding_windows(words(text), length)
    )
    results = {}
    for doc_id, text in texts.items():
        removed = [False] * len(words(text))
        for start, window in enumerate(sliding_windows(words(text), length)):
            if counts[window] > 1:
                removed[start : start + length] = [True] * length
        results[doc_id] = (
            _to_spans(removed),
            [word for word, is_removed in zip(words(text), removed) if not is_removed],
        )
    return results


def compute_quality_counts(text: str) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    lines = [line for line in text.split("\n") if words(line)]
    n_words, n_symbols = len(words(text)), sum(char in "#*$%&|<>" for char in text)
    _, remaining_words = without_repeated_words({0: text}, 8)[0]
    return (
        n_words,
        len("".join(words(text))),
        n_symbols,
        len(lines) - len(set(lines)),
        n_words - len(remaining_words),
    )


def find_closest_substring(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance to any substring of `text`, and the earliest end offset of such a match."""
    column = list(range(len(pattern) + 1))
    best = (column[-1], 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_symbol != symbol),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def encode_with_reference_tokenizer(
    tokenizer: str, texts: Mapping[int, str]
) -> dict[int, list[int]]:
    encodings = Tokenizer.from_file(resolve_tokenizer_path(tokenizer)).encode_batch(
        [*texts.values()], add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}
