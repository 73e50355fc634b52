import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from casaflow.llm import queries
from casaflow.llm.corpus import TABLE_SCHEMAS
from casaflow.llm.decontamination import (
    MatchConfig,
    find_best_match,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    make_random_text,
    read_texts,
)
from tests.support import create_dataframe


def make_benchmark(spark, items):
    return create_dataframe(
        spark,
        TABLE_SCHEMAS["benchmark"],
        [{"item_id": item_id, "text": text} for item_id, text in items],
    )


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match(pattern, text) == brute_force.find_closest_substring(
        pattern, text
    )


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(index_bytes=600), MatchConfig(error_percent=0)],
)
def test_detected_leaks_match_brute_force(spark, matching):
    rng = random.Random(1)
    items = [make_random_text(rng, n_words) for n_words in (5, 9, 10, 24, 70)] + [
        " ".join(rng.choices("ab", k=20))
    ]
    items.append(items[3] + " " + make_random_text(rng, 3))
    texts = [" ".join(rng.choices("ab", k=60)) for _ in range(10)]
    for item in items * 12:
        leaks = [
            apply_random_edits(rng, item, rng.randint(0, len(item.split()) // 3))
            for _ in range(rng.randint(1, 2))
        ]
        texts.append(
            " ".join(
                f"{make_random_text(rng, rng.randint(0, 9))} {leak}" for leak in leaks
            )
        )
    expected = {}
    for doc_id, text in enumerate(texts):
        best_matches = [
            brute_force.find_closest_substring(item.split(), text.split())
            for item in items
        ]
        leaks = [
            dict(zip(("item_id", "n_edits", "end_word"), (item_id, *best_match)))
            for item_id, best_match in enumerate(best_matches)
        ]
        edit_limits = [
            len(item.split()) * matching.error_percent // 100 for item in items
        ]
        expected[doc_id] = (
            [
                leak
                for leak, max_edits in zip(leaks, edit_limits)
                if leak["n_edits"] <= max_edits
            ],
        )
    result_df = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items)), matching
    )
    assert collect_by_id(result_df, "leaks") == expected


def test_ignores_formatting_and_handles_edge_case_items(spark):
    # Synthetic benchmark questions.
    question = "Which river doesn't reach the sea, said the café owner?"
    chinese_question = "这条河流最后流到哪里去了"
    items = [
        (1, question),
        (1, question),
        (None, chinese_question),
        (3, None),
        (4, ""),
        (5, "two words"),
        (6, "?!"),
    ]
    contaminated_texts = [
        "…WHICH river\ndoesn’t  reach the sea—said the cafe\u0301 owner",
        f"请问，{chinese_question}吗",
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        None,
        "Which river doesn't reach",
        "the sea, said the café owner?",
    ]
    actual = collect_by_id(
        find_contamination(
            make_documents(spark, contaminated_texts + clean_texts),
            make_benchmark(spark, items),
        ),
        "leaks.n_edits",
    )
    assert actual == {
        doc_id: ([0] if doc_id < 2 else [],)
        for doc_id in range(len(contaminated_texts + clean_texts))
    }
    assert collect_by_id(
        find_contamination(
            make_documents(spark, contaminated_texts), make_benchmark(spark, [])
        ),
        "contaminated",
    )[0] == (False,)


def test_long_line_of_benchmark_item_is_matched_independently(spark):
    rng = random.Random(2)
    question = make_random_text(rng, 8)
    answer = make_random_text(rng, 7)
    docs = make_documents(
        spark,
        [
            f"{make_random_text(rng, 5)} {line} {make_random_text(rng, 5)}"
            for line in (apply_random_edits(rng, question, 1), answer)
        ],
    )
    result_df = find_contamination(
        docs, make_benchmark(spark, [(7, f"{question}\n{answer}")])
    )
    assert collect_by_id(result_df, "leaks.item_id") == {0: ([7],), 1: ([],)}


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        " ".join(text.split())
        for text in pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    ]
    texts = {
        doc_id: " ".join(text.split())
        for doc_id, text in read_texts(sample_dir).items()
    }
    actual = collect_by_id(
        queries.benchmark_contamination(spark, sample_dir), "contaminated"
    )
    for doc_id, text in texts.items():
        if any(item in text for item in items):
            assert actual[doc_id] == (True,)
        elif not any(
            fragment.lower() in text.lower()
            for item in items
            for fragment in (item[:40], item[-40:])
        ):
            assert actual[doc_id] == (False,)
