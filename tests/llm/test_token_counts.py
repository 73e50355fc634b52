import json
import operator
import random
from functools import cache
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casaflow.llm import queries, transducers
from casaflow.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from casaflow.llm.token_counts import count_tokens, prefix_scan
from casaflow.llm.token_ids import resolve_tokenizer_path
from tests.llm.brute_force import encode_with_reference_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    index_texts,
    make_random_text,
    read_texts,
)

_FRAGMENTS = [
    *"'stmdrvel aS1٣é漢!-=.\n\t\r\0\x1c\x85\xa0\u180e\u2003\u0301😀",
    "  ",
    "the",
    "ing",
    "<|endoftext|>",
    "<|",
]


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_transducer_counts_match_reference_tokenizer(texts):
    counts = transducers.compiled(resolve_tokenizer_path(BYTE_TOKENIZER)).count(
        [text.encode() for text in texts]
    )
    assert counts.tolist() == [
        len(library().encode(text, add_special_tokens=False)) for text in texts
    ]


def test_transition_cache_eviction_preserves_counts():
    merges = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )["model"]["merges"]
    ascii_merges = [
        (left.encode(), right.encode())
        for left, right in merges
        if (left + right).isascii()
    ]
    transducer = transducers.BpeTransducer(ascii_merges, max_transitions=7)
    rng = random.Random(1)
    pieces = ["".join(rng.choices("etaoinshr", k=200)) for _ in range(20)] + [
        "a" * 999,
        "-" * 777,
        "0" * 501,
    ]
    assert [transducer.count(piece.encode()) for piece in pieces] == [
        len(library().encode(piece)) for piece in pieces
    ]


@pytest.mark.parametrize("length", range(10))
def test_prefix_scan_matches_sequential_accumulate(length):
    assert prefix_scan(list("abcdefghi"[:length]), operator.add) == list(
        accumulate("abcdefghi"[:length])
    )


@pytest.mark.parametrize("chunk_bytes", [3, 64, 32768])
def test_counts_are_independent_of_chunk_boundaries(spark, chunk_bytes):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        make_random_text(rng, 200),
        "x" * 500,
        " " * 300,
        "漢字" * 100,
    ]
    texts += ["".join(rng.choices(_FRAGMENTS, k=80)) for _ in range(20)]
    counts_df = count_tokens(
        make_documents(spark, texts),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        chunk_bytes,
    )
    reference_ids = encode_with_reference_tokenizer(BYTE_TOKENIZER, index_texts(texts))
    expected = {
        doc_id: (len(text.encode()), len(reference_ids[doc_id]))
        for doc_id, text in index_texts(texts).items()
    }
    assert collect_by_id(counts_df, "n_bytes", "n_tokens") == expected


def test_document_token_counts_match_reference_tokenizer(spark, sample_dir):
    reference_ids = encode_with_reference_tokenizer(
        BYTE_TOKENIZER, read_texts(sample_dir)
    )
    actual = collect_by_id(
        queries.document_token_counts(spark, sample_dir), "n_tokens", "over_limit"
    )
    assert actual == {
        doc_id: (len(tokens), len(tokens) > 512)
        for doc_id, tokens in reference_ids.items()
    }


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents(spark, ["text"]), resolve_tokenizer_path(WORD_TOKENIZER)
        )
