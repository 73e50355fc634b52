"""Test every document operator on nulls, empty and very long texts, duplicate rows, conflicting columns and empty input."""

import random

import pytest

from casaflow.llm.corpus import TABLE_SCHEMAS, deduplicate_by_doc_id
from casaflow.llm.decontamination import find_contamination
from casaflow.llm.line_templates import drop_template_lines
from casaflow.llm.near_duplicates import group_near_duplicates
from casaflow.llm.packing import pack_documents
from casaflow.llm.quality import judge_documents
from casaflow.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from casaflow.llm.repeated_bytes import remove_repeated_bytes
from casaflow.llm.repeated_words import remove_repeated_words
from casaflow.llm.token_counts import count_tokens
from casaflow.llm.token_files import read_token_files, write_token_files
from casaflow.llm.token_ids import resolve_tokenizer_path
from casaflow.scratch import new_scratch_path
from tests.llm.corpora import with_conflicting_columns
from tests.support import create_dataframe, collect_sorted_tuples

# Each of these words is one token for both tokenizers.
_WORDS = "the cat dog sun red run big old new man day way use out top low yes two ten sea air car job art".split()
LONG_TEXT_WORD_COUNT = 200_000
LONG_TEXT = " ".join(random.Random(0).choices(_WORDS, k=LONG_TEXT_WORD_COUNT))
ROWS = [
    {"text": "no id"},
    {},
    {"doc_id": -(2**63)},
    {"doc_id": 1, "text": "", "source": ""},
    *[{"doc_id": 2, "text": "red cat", "lang": "en", "source": "s", "n_chars": 7}] * 2,
    {"doc_id": 3, "text": "an old big dog"},
    {"doc_id": 3, "text": "the sun"},
    {"doc_id": 4, "text": LONG_TEXT},
    {"doc_id": 2**63 - 1, "text": LONG_TEXT},
]
IDS = (-(2**63), 1, 2, 3, 4, 2**63 - 1)
ROW_IDS = (None, None, IDS[0], 1, 2, 2, 3, 3, *IDS[-2:])


def token_files(docs):
    output_dir = new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    return read_token_files(docs.sparkSession, output_dir)


def last_pieces(docs):
    return pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    ).filter("length < 4096")


def contamination(docs):
    benchmark_df = create_dataframe(
        docs.sparkSession,
        TABLE_SCHEMAS["benchmark"],
        [{"item_id": 1, "text": LONG_TEXT[-119:]}],
    )
    return find_contamination(docs, with_conflicting_columns(benchmark_df))


# Each case is (operator, SQL expression over its output, expected doc IDs, expected expression values).
CASES = {
    "near duplicates": (group_near_duplicates, "component_id", IDS, (*IDS[:-1], 4)),
    "token counts": (
        lambda docs: count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER)),
        "n_tokens",
        IDS,
        (0, 0, 2, 2, LONG_TEXT_WORD_COUNT, LONG_TEXT_WORD_COUNT),
    ),
    "token files": (
        token_files,
        "start + n_tokens",
        IDS,
        (1, 2, 5, 8, LONG_TEXT_WORD_COUNT + 9, 2 * LONG_TEXT_WORD_COUNT + 10),
    ),
    "quality": (
        judge_documents,
        "n_words",
        ROW_IDS,
        (0, 2, 0, 0, 2, 2, 2, 4, LONG_TEXT_WORD_COUNT, LONG_TEXT_WORD_COUNT),
    ),
    "packing": (
        last_pieces,
        "start + length",
        ROW_IDS,
        (1, 3, 1, 1, 3, 3, 3, 5, LONG_TEXT_WORD_COUNT + 1, LONG_TEXT_WORD_COUNT + 1),
    ),
    "repeated bytes": (
        remove_repeated_bytes,
        "length(kept)",
        IDS,
        (0, 0, 7, 7, len(LONG_TEXT), 0),
    ),
    "template lines": (
        drop_template_lines,
        "length(text)",
        IDS,
        (0, 0, 7, 7, len(LONG_TEXT), len(LONG_TEXT)),
    ),
    "contamination": (
        contamination,
        "get(leaks, 0).end_word",
        IDS,
        (None, None, None, None, LONG_TEXT_WORD_COUNT, LONG_TEXT_WORD_COUNT),
    ),
    "repeated words": (
        remove_repeated_words,
        "n_words - n_removed",
        IDS,
        (0, 0, 2, 2, 0, 0),
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_operators_handle_edge_case_rows(spark, name):
    operator, expression, expected_ids, expected_values = CASES[name]
    result_df = operator(
        with_conflicting_columns(
            create_dataframe(spark, TABLE_SCHEMAS["documents"], ROWS)
        )
    )
    assert collect_sorted_tuples(result_df, "doc_id", expression) == list(
        zip(expected_ids, expected_values)
    )


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("rows", [[], [{"doc_id": 1}]], ids=["no rows", "no text"])
def test_input_without_text_returns_one_row_per_document(spark, name, rows):
    result_df = CASES[name][0](
        create_dataframe(spark, TABLE_SCHEMAS["documents"], rows)
    )
    assert [row[0] for row in collect_sorted_tuples(result_df)] == [
        row["doc_id"] for row in rows
    ]


def test_deduplicate_by_doc_id_is_independent_of_row_order(spark):
    rows = [
        {"doc_id": 1, "text": "same", "lang": lang} for lang in ("de", "fr", "en")
    ] + [{"doc_id": 1, "lang": "zu"}]
    for ordered_rows in (rows, rows[::-1]):
        docs = create_dataframe(
            spark, TABLE_SCHEMAS["documents"], ordered_rows
        ).selectExpr("*", "map('key', lang) AS tags")
        assert collect_sorted_tuples(
            deduplicate_by_doc_id(docs), "text", "tags.key"
        ) == [("same", "fr")]
