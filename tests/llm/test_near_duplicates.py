import random

import numpy as np
import pytest

from casaflow.llm import near_duplicates
from casaflow.llm.arrays import GOLDEN_GAMMA, mix64
from casaflow.llm.near_duplicates import Similarity, group_near_duplicates
from casaflow.llm.superminhash import (
    Banding,
    compute_parity_bitmaps,
    compute_signatures,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    index_texts,
    make_random_text,
)


def make_random_elements(rng: np.random.Generator, count: int) -> np.ndarray:
    return rng.integers(0, 1 << 64, count, np.uint64)


def signature_without_early_stop(elements: np.ndarray, n_slots: int) -> list[int]:
    signature = [(1 << 64) - 1] * n_slots
    for element in elements:
        slots = list(range(n_slots))
        for rank, hash_value in enumerate(
            mix64(
                element + np.arange(1, n_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).tolist()
        ):
            swap_index = rank + ((hash_value >> 40) * (n_slots - rank) >> 24)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 40 | hash_value % (1 << 40)
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    rng = np.random.default_rng(1)
    sets = [make_random_elements(rng, count) for count in (1, 0, 2, 30, 700)]
    assert compute_signatures(sets, 48).tolist() == [
        signature_without_early_stop(elements, 48) for elements in sets
    ]


def test_signatures_estimate_jaccard_with_lower_variance_than_minhash():
    rng = np.random.default_rng(2)
    unions = [make_random_elements(rng, 60) for _ in range(1500)]
    left, right = (
        compute_signatures([union[subset] for union in unions], 128)
        for subset in (slice(45), slice(15, None))
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_banding_meets_target_false_negative_rate():
    for similarity in (0.3, 0.8, 0.85, 1.0):
        bands, rows = Banding.for_similarity(similarity, 1e-6)
        assert (1 - similarity**rows) ** bands <= 1e-6


def test_parity_bitmap_distance_is_lower_bound_on_symmetric_difference():
    rng = np.random.default_rng(3)
    for n_common, n_exclusive in ((5, 1), (300, 40), (5000, 900)):
        elements = make_random_elements(rng, n_common + 2 * n_exclusive)
        left, right = compute_parity_bitmaps(
            [elements[n_exclusive:], elements[:-n_exclusive]]
        )
        assert 0 < np.unpackbits((left ^ right).view(np.uint8)).sum() <= 2 * n_exclusive


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(shingle_words=3, percent=85)]
)
def test_near_duplicate_groups_match_brute_force(spark, similarity):
    rng = random.Random(4)
    article = make_random_text(rng, 120)
    passage = make_random_text(rng, 80)
    revisions = [make_random_text(rng, 150)]
    for _ in range(30):
        revisions.append(apply_random_edits(rng, revisions[-1], 2))
    texts = [
        *revisions,
        *[article] * 5,
        *(apply_random_edits(rng, article, rng.randint(1, 6)) for _ in range(200)),
    ]
    texts += [
        f"{passage} {make_random_text(rng, rng.randint(4, 40))}" for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        None,
        None,
        "TWO\n\nWords",
        "É b c",
        "é b c",
        "a " * 9,
        "a " * 50,
        "a a",
    ]
    rng.shuffle(texts)
    actual = collect_by_id(
        group_near_duplicates(make_documents(spark, texts), similarity),
        "n_shingles",
        "component_id",
    )
    assert actual == brute_force.find_near_duplicate_groups(
        index_texts(texts), similarity.shingle_words, similarity.percent
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{index}" for index in range(n_shingles + 2))

    docs = make_documents(
        spark,
        [
            make_text("a", 100),
            make_text("a", 85),
            make_text("b", 100),
            make_text("b", 84),
        ],
    )
    actual = collect_by_id(
        group_near_duplicates(docs, Similarity(3, 85)), "component_id", "kept"
    )
    assert actual == {0: (0, True), 1: (0, False), 2: (2, True), 3: (3, True)}


@pytest.fixture
def comparisons(monkeypatch) -> list[int]:
    """Record the number of comparisons between probes and members of their buckets in each pass."""
    original_probed_pairs = near_duplicates._probed_pairs
    counts = []

    def probed_pairs_spy(members, probes, percent):
        counts.append(members.join(probes.select("bucket"), "bucket").count())
        return original_probed_pairs(members, probes, percent)

    monkeypatch.setattr(near_duplicates, "_probed_pairs", probed_pairs_spy)
    return counts


def test_comparison_count_is_linear_for_skewed_groups(spark, comparisons):
    rng = random.Random(5)
    article = make_random_text(rng, 200)
    passage = make_random_text(rng, 100)
    texts = [apply_random_edits(rng, article, 2) for _ in range(1000)] + [article] * 500
    texts += [f"{passage} {make_random_text(rng, 40)}" for _ in range(1000)]
    actual = collect_by_id(
        group_near_duplicates(make_documents(spark, texts)), "component_id"
    )
    assert actual == {
        doc_id: (0 if doc_id < 1500 else doc_id,) for doc_id in range(2500)
    }
    assert sum(comparisons) <= Banding.for_similarity(0.8, 1e-6).bands * 2001


def test_two_large_groups_just_below_similarity_threshold_skip_pairwise_comparison(
    spark, comparisons
):
    rng = random.Random(6)
    passage = make_random_text(rng, 175)
    suffixes = (make_random_text(rng, 25), make_random_text(rng, 25))
    texts = [f"{passage} {suffixes[doc_id % 2]} {doc_id}" for doc_id in range(2000)]
    actual = collect_by_id(
        group_near_duplicates(make_documents(spark, texts)), "component_id"
    )
    assert actual == {doc_id: (doc_id % 2,) for doc_id in range(2000)}
    assert len(comparisons) == 1
