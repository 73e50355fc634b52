import random

import numpy as np
import pytest

from casaflow.llm.corpus import TABLE_SCHEMAS
from casaflow.llm.quality import fit_prior, judge_documents, compute_quality_metrics
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    index_texts,
    make_random_text,
    make_repetitive_corpus,
)
from tests.support import create_dataframe, get_physical_plan, collect_sorted_tuples

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_HOST_STATS_SCHEMA = "n_docs bigint, n_failed bigint"


def test_quality_metrics_match_brute_force_without_python_udfs(spark):
    texts = [
        *make_repetitive_corpus(1),
        "a\n\na\n \n \na \na",
        "#*$%&|<> @!",
        "x " * 8,
        "x " * 9,
        "\u2028\n\u2028",
    ]
    metrics_df = compute_quality_metrics(make_documents(spark, texts))
    assert collect_by_id(metrics_df, *_COUNT_COLUMNS) == {
        doc_id: brute_force.compute_quality_counts(text)
        for doc_id, text in index_texts(texts).items()
    }
    assert "Python" not in get_physical_plan(metrics_df)


def test_quality_thresholds_are_inclusive(spark):
    def make_unique_words(n_words: int) -> str:
        return " ".join(f"u{index}" for index in range(n_words))

    repeated_passage = " ".join(f"r{index}" for index in [*range(15), *range(15)])
    texts = [
        make_unique_words(19),
        make_unique_words(20),
        f"{repeated_passage} {make_unique_words(70)}",
        f"{repeated_passage} {make_unique_words(69)}",
    ]
    actual = collect_sorted_tuples(
        judge_documents(make_documents(spark, texts)),
        "doc_id",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert actual == [
        (0, 0, True, False),
        (1, 0, False, True),
        (2, 30, False, True),
        (3, 30, True, False),
    ]


def test_fit_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(2)
    doc_counts = rng.integers(1, 60, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    host_stats_df = create_dataframe(
        spark,
        _HOST_STATS_SCHEMA,
        [
            {"n_docs": n, "n_failed": k}
            for n, k in zip(doc_counts.tolist(), failure_counts.tolist())
        ],
    )
    assert fit_prior(host_stats_df) == pytest.approx((2, 8), rel=0.15)


@pytest.mark.parametrize(
    "counts",
    [
        [],
        [(9, 3)],
        [(1, 0), (1, 1)],
        [(5, 0), (7, 0)],
        [(5, 5), (7, 7)],
        [(4, 1), (8, 2)],
    ],
)
def test_fit_prior_handles_degenerate_host_stats(spark, counts):
    prior = fit_prior(
        create_dataframe(
            spark, _HOST_STATS_SCHEMA, [{"n_docs": n, "n_failed": k} for n, k in counts]
        )
    )
    assert min(prior) >= 0 and 2 <= sum(prior) <= 1000


def test_host_filter_drops_passing_documents_only_with_sufficient_evidence(spark):
    rng = random.Random(3)
    spam = "".join(f"{word}$$$ " for word in make_random_text(rng, 30).split())
    counts_by_source = {f"good{index}": (index % 7 + 1, 40) for index in range(40)}
    counts_by_source |= {
        "https://WWW.Spam.example/a": (45, 2),
        "spam.example": (45, 2),
        "tiny": (2, 1),
        None: (50, 3),
    }
    rows = [
        {"source": source, "text": text}
        for source, (n_bad, n_good) in counts_by_source.items()
        for text in [spam] * n_bad + [make_random_text(rng, 30) for _ in range(n_good)]
    ]
    result_df = judge_documents(
        create_dataframe(spark, TABLE_SCHEMAS["documents"], rows)
    )
    assert collect_sorted_tuples(
        result_df.filter("NOT kept").groupBy("host").count()
    ) == [("spam.example", 94)]
