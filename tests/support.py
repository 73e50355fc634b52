"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from casaflow import schemas
from casaflow.plans.catalog import build_reference_sql

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = [
        (name, ARROW_TYPES[data_type])
        for name, data_type in schemas.parse_column_types(schema).items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def create_dataframe(spark, schema: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def evaluate(spark, expression: str, texts: Iterable[str | None]) -> dict:
    """Evaluate a SQL expression over the `text` column and map each input to its result."""
    df = create_dataframe(spark, "text string", [{"text": text} for text in texts])
    return dict(df.selectExpr("text", expression).collect())


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    selected_df = df.selectExpr(*columns) if columns else df
    return sort_rows(tuple(row.values()) for row in records(selected_df))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.8g}"))
        return (0, 0) if value is None else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in schemas.INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, nan_ok=True) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that a result matches the query's brute-force reference SQL, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(build_reference_sql(query_name))
        assert result_df.columns == expected.columns
        expected_rows = expected.fetchall()
    assert_same_rows(collect_sorted_tuples(result_df), expected_rows)
    return len(expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
