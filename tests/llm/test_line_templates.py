import random
import time
from pathlib import Path

from casaflow.llm import line_templates, queries
from casaflow.llm.line_templates import (
    drop_template_lines,
    recurring_templates,
    without_template_lines,
)
from casaflow.scratch import materialised
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    make_random_text,
    read_texts,
)
from tests.support import get_physical_plan, collect_sorted_tuples


def test_drops_lines_with_variable_fields_and_preserves_prose(spark):
    # Synthetic boilerplate, names and addresses.
    rng, texts, expected = random.Random(1), [], {}
    notice = make_random_text(rng, 60)
    sections = ("arts", "sports", "news", "cars", "food")
    for doc_id in range(60):
        content_lines = [
            f"Posted by {make_random_text(rng, 7)}",
            "",
            make_random_text(rng, 40),
            f"{1900 + doc_id}",
        ]
        lines = [
            f"Page {doc_id} of 60",
            content_lines[0],
            f"Posted by {make_random_text(rng, 1)} in the section {rng.choice(sections)} this week",
            *content_lines[1:],
            f"Write to  user{doc_id}@mail.example or see https://site.example/{make_random_text(rng, 1)}\r",
            f"{notice} {make_random_text(rng, 1)} {notice}",
        ]
        texts.append("\n".join(lines))
        expected[doc_id] = ("\n".join(content_lines), [0, 2, 6, 7])
    docs = make_documents(spark, texts).repartition(3)
    assert collect_by_id(drop_template_lines(docs), "text", "dropped_lines") == expected
    assert collect_sorted_tuples(
        recurring_templates(docs).filter("length(pattern) < 100")
    ) == [
        ("Page <*> of <*>", 60),
        ("Posted by <*> in the section <*> this week", 60),
        ("Write to <*> or see <*>", 60),
    ]


def test_template_requires_minimum_number_of_distinct_texts(spark):
    rng = random.Random(2)
    unchanged_texts = [
        f"only four have this\n{make_random_text(rng, 9)}" for _ in range(4)
    ]
    unchanged_texts += [
        "said in one text only\n" * 50,
        *[make_random_text(rng, 30)] * 20,
    ]
    unique_texts = [make_random_text(rng, 9) for _ in range(5)]
    docs = make_documents(
        spark,
        [*unchanged_texts, *(f"{text}\nbut five have this" for text in unique_texts)],
    )
    assert collect_by_id(drop_template_lines(docs), "text") == {
        doc_id: (text,) for doc_id, text in enumerate(unchanged_texts + unique_texts)
    }


def test_lines_with_different_length_or_prefix_use_separate_leaves(spark):
    suffix = "all rights are reserved by the makers of this site"
    texts = [f"Please note {suffix}\n{letter}" for letter in "abcde"] + [
        f"Kindly note {suffix}",
        f"Please note {suffix} now",
    ]
    actual = collect_by_id(
        drop_template_lines(make_documents(spark, texts)), "size(dropped_lines)"
    )
    assert actual == {doc_id: (int(doc_id < 5),) for doc_id in range(7)}


def test_keep_first_preserves_first_occurrence_and_drops_emptied_documents(spark):
    texts = [f"Accept all cookies\n{letter}" for letter in "abcde"] + [
        "Accept all cookies\n \n",
        None,
        "",
    ]
    cleaned_df = without_template_lines(
        make_documents(spark, texts, lang="en", n_chars=-1), keep_first=True
    )
    assert collect_by_id(cleaned_df, "text", "n_chars", "lang") == {
        0: (texts[0], -1, "en"),
        **{doc_id: (letter, 1, "en") for doc_id, letter in enumerate("bcde", 1)},
        6: (None, -1, "en"),
        7: ("", -1, "en"),
    }


def test_drops_frequent_lines_from_sample_documents_with_few_false_positives(
    spark, sample_dir
):
    texts, doc_frequency = read_texts(sample_dir), {}
    for text in set(texts.values()):
        for line in set(text.split("\n")):
            doc_frequency[line] = doc_frequency.get(line, 0) + 1
    cleaned_df = queries.template_line_removal(spark, sample_dir)
    n_rare_dropped = 0
    for doc_id, (text, dropped_indices) in collect_by_id(
        cleaned_df, "text", "dropped_lines"
    ).items():
        lines = texts[doc_id].split("\n")
        retained_lines = [
            line for index, line in enumerate(lines) if index not in dropped_indices
        ]
        assert text == "\n".join(retained_lines)
        assert all(doc_frequency[line] < 5 for line in retained_lines if line.strip())
        n_rare_dropped += sum(
            doc_frequency[lines[index]] < 5 for index in dropped_indices
        )
    assert n_rare_dropped <= 0.005 * len(doc_frequency)


def test_line_with_one_changed_word_matches_recurring_template(spark):
    line = "all rights are reserved by the makers of this site"
    texts = [
        line.replace("makers", "owners"),
        *(f"{line}\n{letter}" for letter in "abcde"),
    ]
    docs = make_documents(
        spark, [*texts, "all rights are reserved by law for those who ask"]
    )
    assert collect_by_id(drop_template_lines(docs), "size(dropped_lines)") == {
        doc_id: (int(doc_id < 6),) for doc_id in range(7)
    }
    actual = collect_by_id(
        drop_template_lines(docs, keep_first=True), "size(dropped_lines)"
    )
    assert actual == {doc_id: (int(0 < doc_id < 6),) for doc_id in range(7)}
    assert collect_sorted_tuples(recurring_templates(docs)) == [(line, 6)]


def test_keep_first_deduplicates_lines_in_large_near_duplicate_group(spark):
    rng, texts = random.Random(3), []
    article_lines = [make_random_text(rng, n_words) for n_words in (14, 40, 90, 254)]
    for _ in range(2000):
        lines = [line.split() for line in article_lines]
        for words in rng.choices(lines, k=4):
            words[rng.randrange(2, len(words))] = make_random_text(rng, 1)
        texts.append("\n".join(map(" ".join, lines)))
    actual = collect_by_id(
        drop_template_lines(make_documents(spark, texts), keep_first=True),
        "size(dropped_lines)",
    )
    assert actual == {doc_id: (4 if doc_id else 0,) for doc_id in range(2000)}


def test_line_matches_rarer_template_when_frequent_one_is_too_dissimilar(spark):
    frequent_line = "a b c d e k l m n o"
    other_line = "a b p q r f g h s t"
    rarer_line = "a b c d e f g h i j"
    lines = (
        [frequent_line] * 7
        + [other_line] * 7
        + [rarer_line] * 6
        + ["a b c d e f g u v w"]
    )
    docs = make_documents(
        spark, [f"{line}\n{doc_id}" for doc_id, line in enumerate(lines)]
    )
    actual = collect_by_id(drop_template_lines(docs, keep_first=True), "dropped_lines")
    assert sorted(
        doc_id for doc_id, (dropped_indices,) in actual.items() if not dropped_indices
    ) == [0, 7, 14]


def test_each_token_of_a_long_line_is_a_field(spark):
    rng = random.Random(4)
    pattern = [
        "<*>" if position % 6 == 0 and position else word
        for position, word in enumerate(make_random_text(rng, 48).split())
    ]
    texts = [
        " ".join(
            make_random_text(rng, 1) if word == "<*>" else word for word in pattern
        )
        for _ in range(8)
    ]
    docs = make_documents(spark, texts)
    assert collect_by_id(drop_template_lines(docs), "text") == dict.fromkeys(
        range(8), ("",)
    )
    assert collect_sorted_tuples(recurring_templates(docs)) == [(" ".join(pattern), 8)]


def test_drops_fully_masked_lines_only_if_original_tokens_recur(spark):
    # Synthetic addresses.
    unique_texts = [
        f"1 2 3 4 5 6 {doc_id}\n \nuser{doc_id}@mail.example" for doc_id in range(5)
    ]
    docs = make_documents(
        spark,
        [
            f"https://site.example/terms\n{text}\ninfo@mail.example"
            for text in unique_texts
        ],
    )
    assert collect_by_id(drop_template_lines(docs), "text") == {
        doc_id: (text,) for doc_id, text in enumerate(unique_texts)
    }
    assert collect_sorted_tuples(recurring_templates(docs)) == [
        ("https://site.example/terms", 5),
        ("info@mail.example", 5),
    ]


def count_shuffled_rows(plan) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    n_child_rows = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return n_child_rows + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_unrelated_lines_in_same_leaf_avoid_per_token_shuffle_and_sort_merge_join(
    spark, monkeypatch, settings
):
    rng, shuffled_row_counts = random.Random(5), []

    def materialise_spy(df, label):
        df.collect()
        shuffled_row_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return materialised(df, label)

    monkeypatch.setattr(line_templates, "materialised", materialise_spy)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [f"In the {make_random_text(rng, 100)}" for _ in range(200)]
    cleaned_df = drop_template_lines(make_documents(spark, texts))
    assert len(texts) <= sum(shuffled_row_counts) < 10 * len(texts)
    assert "SortMergeJoin" not in get_physical_plan(cleaned_df)
    assert collect_by_id(cleaned_df, "text") == {
        doc_id: (text,) for doc_id, text in enumerate(texts)
    }


def test_dropped_lines_are_independent_of_large_leaf_threshold(spark, monkeypatch):
    line = "all rights are reserved by the makers of this site"
    texts = [
        line.replace("makers", "owners"),
        *(f"{line}\n{letter}\nAccept all cookies" for letter in "abcde"),
    ]
    docs = make_documents(
        spark, [*texts, *["all rights are reserved by law for those who ask"] * 6]
    )
    expected = (
        {0: ([0],)}
        | dict.fromkeys(range(1, 6), ([0, 2],))
        | dict.fromkeys(range(6, 12), ([],))
    )
    for threshold in (0, 50, 1000):
        monkeypatch.setattr(line_templates, "LARGE_LEAF_FIELDS", threshold)
        assert collect_by_id(drop_template_lines(docs), "dropped_lines") == expected


def test_template_mining_cleans_up_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    docs = make_documents(
        spark, [f"Accept all cookies\n{letter}" for letter in "abcde"]
    )
    existing_files = list_shuffle_files()
    drop_template_lines(docs)
    deadline = time.monotonic() + 3
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
