"""Test the pipeline stages individually and end to end. All texts and the benchmark are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from casaflow.llm.corpus import TABLE_SCHEMAS
from tests.llm.corpora import (
    apply_random_edits,
    make_random_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_packed
from tests.support import (
    create_arrow_table,
    create_dataframe,
    records,
    collect_sorted_tuples,
)

STAGES = dict(corpus_pipeline.STAGES)
QUESTION = make_random_text(random.Random(0), 25)


def write_data_folder(data_dir, docs: list[dict]) -> str:
    for table_name, rows in {
        "documents": docs,
        "benchmark": [{"item_id": 1, "text": QUESTION}],
    }.items():
        pq.write_table(
            create_arrow_table(TABLE_SCHEMAS[table_name], rows),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {
        doc_id: make_random_text(rng, 300 + doc_id) for doc_id in range(8)
    } | {8: make_random_text(rng, 3000)}
    texts = clean_texts | {
        doc_id: f"{clean_texts[doc_id]}\nThis page was served in {doc_id} ms"
        for doc_id in range(6)
    }
    texts |= {
        20: "too short",
        21: "buy now " * 40,
        22: apply_random_edits(rng, clean_texts[3], 2),
        23: clean_texts[7],
    }
    texts |= {
        24: f"{make_random_text(rng, 200)} {apply_random_edits(rng, QUESTION, 3).upper()}"
    }
    docs = [
        {"doc_id": doc_id, "text": text, "source": "site"}
        for doc_id, text in texts.items()
    ]
    assert_packed(
        records(corpus_pipeline.run(spark, write_data_folder(tmp_path, docs))),
        clean_texts | {0: texts[0]},
        4096,
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path, [])).isEmpty()


@pytest.mark.parametrize("name", STAGES)
def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path, name):
    rng = random.Random(2)
    rows = [
        {"text": make_random_text(rng, 30)},
        {"doc_id": 1},
        {"doc_id": 2, "text": ""},
    ]
    rows += [{"doc_id": 3, "text": make_random_text(rng, 30)}] * 2 + [
        {"doc_id": 4, "text": make_random_text(rng, 50_000)}
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, TABLE_SCHEMAS["documents"], rows)
    )
    result_df = STAGES[name](spark, docs, write_data_folder(tmp_path, []))
    if name == "packing":
        assert collect_sorted_tuples(result_df.filter("piece = 0"), "doc_id") == [
            (None,),
            (1,),
            (2,),
            (3,),
            (3,),
            (4,),
        ]
    else:
        assert result_df.dtypes == docs.dtypes
        min_retained_id = 3 if name == "quality_rules" else 1
        assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
            docs.filter(f"doc_id >= {min_retained_id}").distinct()
        )
