import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casaflow.llm import queries
from casaflow.llm.linear_grouping import (
    best_fit_decreasing,
    split_equal_groups,
    solve_configuration_lp,
    plan_bins,
)
from casaflow.llm.packing import PackingConfig, assemble_sequences, pack_documents
from casaflow.llm.queries import WORD_TOKENIZER
from casaflow.llm.token_ids import ID_DTYPE, resolve_tokenizer_path
from tests.llm.brute_force import encode_with_reference_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    index_texts,
    make_random_text,
    read_texts,
)
from tests.support import records

_HISTOGRAMS = st.dictionaries(st.integers(1, 100), st.integers(1, 40), max_size=25)


def count_bins(plan) -> int:
    return sum(run.count for run in plan)


def assert_packed(pieces: list[dict], texts: dict[int, str], capacity: int) -> int:
    """Assert that the pieces match the tokenized texts and are packed contiguously. Return the number of sequences."""
    expected = []
    for doc_id, tokens in encode_with_reference_tokenizer(
        WORD_TOKENIZER, texts
    ).items():
        token_ids = np.array([*tokens, 1], ID_DTYPE)
        chunks = np.split(token_ids, range(capacity, len(token_ids), capacity))
        expected += [
            (doc_id, index, index * capacity, len(chunk), zlib.crc32(chunk))
            for index, chunk in enumerate(chunks)
        ]
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")
    assert (
        sorted(tuple(piece[column] for column in columns) for piece in pieces)
        == expected
    )
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_groups_have_equal_cardinality():
    groups = split_equal_groups({9: 3, 7: 1, 5: 6}, n_groups=3)
    assert list(map(list, groups)) == [[[9, 3], [7, 1]], [[5, 4]], [[5, 2]]]


def test_configuration_lp_solution_is_optimal():
    configurations, bin_counts = solve_configuration_lp(
        np.array([51, 27, 26, 23]), np.array([60, 60, 60, 120]), 100
    )
    assert bin_counts.sum() == pytest.approx(90, abs=0.01)
    assert bin_counts @ configurations == pytest.approx([60, 60, 60, 120], abs=0.01)


@settings(deadline=None)
@given(_HISTOGRAMS, st.sampled_from([0.05, 0.25, 0.5]), st.sampled_from([1, 4, 64]))
def test_plan_assigns_every_item_exactly_once(histogram, large_fraction, n_groups):
    assigned_counts = Counter()
    for run in plan_bins(histogram, 100, large_fraction, n_groups):
        assert (
            0
            < sum(length * copies for length, copies in run.contents)
            == 100 - run.free
            <= 100
        )
        for length, copies in run.contents:
            assigned_counts[length] += run.count * copies
    assert assigned_counts == histogram


@settings(deadline=None)
@given(_HISTOGRAMS)
def test_run_length_best_fit_matches_per_item_best_fit(histogram):
    free_capacities = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if (
            free := min(
                (free for free in free_capacities if free >= length), default=100
            )
        ) < 100:
            free_capacities.remove(free)
        free_capacities.append(free - length)
    assert [
        run.free
        for run in best_fit_decreasing([], histogram, 100)
        for _ in range(run.count)
    ] == sorted(free_capacities)


def test_configuration_lp_uses_fewer_bins_than_best_fit_at_scale():
    histogram = {40: 10**12, 30: 2 * 10**12}
    assert count_bins(plan_bins(histogram, 100, 0.25, 64)) <= 1.01 * 10**12
    assert count_bins(best_fit_decreasing([], histogram, 100)) > 1.16 * 10**12


def test_sequences_concatenate_pieces_in_offset_order(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "a " * 63,
        "a " * 64,
        "a " * 127,
        *["a hot length"] * 150,
    ]
    texts += [make_random_text(rng, rng.randint(1, 60)) for _ in range(150)]
    packed_df = pack_documents(
        make_documents(spark, texts),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        PackingConfig(capacity=64),
    )
    pieces = records(packed_df)
    assert_packed(pieces, index_texts(texts), 64)
    expected = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        expected[piece["sequence_id"]] += piece["ids"]
    assert {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed_df))
    } == expected


def test_sample_documents_pack_into_near_minimum_sequence_count(spark, sample_dir):
    pieces = records(queries.packed_pieces(spark, sample_dir))
    n_sequences = assert_packed(pieces, read_texts(sample_dir), 4096)
    assert n_sequences <= 1.005 * sum(piece["length"] for piece in pieces) / 4096 + 1
