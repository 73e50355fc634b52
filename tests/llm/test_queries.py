"""Test the CLI and check queries that have reference SQL against its results in DuckDB."""

import duckdb
import pytest

from casaflow.llm import queries
from casaflow.llm.__main__ import main
from tests.support import assert_same_rows, collect_sorted_tuples


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.quality_verdicts,
        queries.repeated_passage_removal,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.load_reference_sql(query))
        assert result_df.columns == expected.columns
        assert_same_rows(collect_sorted_tuples(result_df), expected.fetchall())


def test_cli_writes_query_output(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("casaflow.llm.__main__.build_session", lambda name: spark)
    main(["quality_verdicts", "--data", sample_dir, "--output", f"{tmp_path}/verdicts"])
    output_df = spark.read.parquet(f"{tmp_path}/verdicts")
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert collect_sorted_tuples(output_df, "doc_id") == collect_sorted_tuples(
        docs, "doc_id"
    )
