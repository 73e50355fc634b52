import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casaflow.llm import bundles, queries
from casaflow.llm.repeated_bytes import ByteDedupConfig, remove_repeated_bytes
from casaflow.llm.repeated_words import (
    Hit,
    WordDedupConfig,
    extend_hits,
    remove_repeated_words,
)
from casaflow.llm.suffix_sorting import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    index_texts,
    make_random_text,
    make_repetitive_corpus,
    read_texts,
)
from tests.support import get_physical_plan

_PERIODIC_BYTES = st.lists(
    st.tuples(
        st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abc" * 7]), st.integers(1, 150)
    ),
    max_size=6,
).map(lambda runs: b"".join(pattern * n_repeats for pattern, n_repeats in runs))


def test_difference_cover_generates_all_residues():
    assert set(
        (np.subtract.outer(DIFFERENCE_COVER, DIFFERENCE_COVER) % PERIOD).ravel()
    ) == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(_PERIODIC_BYTES | st.binary(max_size=300), st.integers(1, 3))
def test_concatenated_buckets_equal_suffix_array(text, step):
    suffix_mask = np.arange(len(text)) % step == 0
    actual = [
        suffix
        for bucket in SuffixSorter(text).buckets(suffix_mask, bucket_suffixes=40)
        for suffix in bucket
    ]
    assert actual == sorted(
        range(0, len(text), step), key=lambda start: text[start:] + b"\xff"
    )


@pytest.mark.parametrize(
    "repeats",
    [
        ByteDedupConfig(),
        ByteDedupConfig(crowded=4, shard_bytes=3000),
        ByteDedupConfig(length=17),
    ],
)
def test_byte_dedup_matches_brute_force(spark, monkeypatch, repeats):
    monkeypatch.setattr(bundles, "CELL_FINGERPRINTS", 500)
    texts = make_repetitive_corpus(1)
    cleaned_df = remove_repeated_bytes(
        make_documents(spark, texts).repartition(3), repeats
    )
    assert collect_by_id(
        cleaned_df, "spans", "kept"
    ) == brute_force.without_repeated_bytes(index_texts(texts), repeats.length)


def test_byte_dedup_respects_document_boundaries_and_replaces_split_characters(spark):
    first = "".join(map(chr, range(40, 100)))
    second = "".join(map(chr, range(60, 120)))
    texts = [
        first,
        second,
        first + second,
        first + "\n" + second,
        "-" * 20 + first * 2 + "é",
        first * 2 + "è!",
    ]
    actual = collect_by_id(
        remove_repeated_bytes(make_documents(spark, texts)), "n_removed", "text"
    )
    assert actual == {doc_id: (0, texts[doc_id]) for doc_id in range(5)} | {
        5: (121, "\ufffd!")
    }


def test_byte_dedup_matches_brute_force_on_sample_documents(spark, sample_dir):
    texts = read_texts(sample_dir)
    expected = {
        doc_id: (
            len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in brute_force.without_repeated_bytes(
            texts, 100
        ).items()
    }
    cleaned_df = queries.repeated_byte_removal(spark, sample_dir)
    assert (
        collect_by_id(cleaned_df, "n_bytes - n_removed", "n_spans", "kept_sha256")
        == expected
    )


@pytest.mark.parametrize(
    "repeats",
    [
        WordDedupConfig(),
        WordDedupConfig(crowded=4),
        WordDedupConfig(length=6),
        WordDedupConfig(length=1),
    ],
)
def test_word_dedup_matches_brute_force(spark, monkeypatch, repeats):
    monkeypatch.setattr(bundles, "CELL_FINGERPRINTS", 3000)
    texts = make_repetitive_corpus(2)
    results_by_id = collect_by_id(
        remove_repeated_words(make_documents(spark, texts).repartition(3), repeats),
        "spans",
        "text",
    )
    actual = {
        doc_id: (spans, brute_force.words(text))
        for doc_id, (spans, text) in results_by_id.items()
    }
    assert actual == brute_force.without_repeated_words(
        index_texts(texts), repeats.length
    )


def test_removes_passage_at_every_alignment_and_preserves_surrounding_whitespace(spark):
    rng, texts, expected = random.Random(3), [], []
    for offset in range(19):
        passage = make_random_text(rng, 35)
        for n_prefix_words in (offset, 7):
            prefix = "".join(
                f"w{len(texts)}.{index}\t" for index in range(n_prefix_words)
            )
            expected.append((35, f"{prefix}end{len(texts)}\n"))
            texts.append(f"{prefix}{passage} \nend{len(texts)}\n")
    assert collect_by_id(
        remove_repeated_words(make_documents(spark, texts)), "n_removed", "text"
    ) == dict(enumerate(expected))


def test_extend_hits_matches_pairs_that_differ_from_first_hit():
    hits = [
        Hit(0, 1, 10, b"a b ", b" c d"),
        Hit(0, 2, 20, b"x y ", b" c z"),
        Hit(0, 3, 30, b"q y ", b" c w"),
    ]
    assert sorted(extend_hits(WordDedupConfig(length=5), iter(hits))) == [
        (2, 19, 24),
        (3, 29, 34),
    ]


def test_deduplicates_passage_exceeding_default_skew_threshold(spark):
    passage = " ".join(f"w{index}" for index in range(36))
    n_docs = ByteDedupConfig.crowded + 1000
    docs = spark.range(n_docs).selectExpr(
        "id AS doc_id", f"concat('{passage} ', id) AS text"
    )
    word_residual_df = remove_repeated_words(docs).filter("text != string(doc_id)")
    # Every proper prefix of a doc ID is a smaller doc ID, so only the last digit survives deduplication.
    byte_residual_df = remove_repeated_bytes(docs).filter("text != string(doc_id % 10)")
    assert word_residual_df.isEmpty() and collect_by_id(byte_residual_df, "text") == {
        0: (f"{passage} 0",)
    }


@pytest.mark.parametrize(
    "query", [queries.repeated_byte_removal, queries.repeated_passage_removal]
)
def test_texts_are_shuffled_only_once(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    result_df.collect()
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )
