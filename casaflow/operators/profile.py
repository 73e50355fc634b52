"""Column-level data profiling, for inspecting an export before loading it."""

from pyspark.sql import DataFrame

from casaflow.frames import aggregate
from casaflow.functions.sql import array_literal, literal, named_struct

_DIGEST_LENGTH = 64


def _build_cell_struct(column: str, sql_type: str) -> str:
    value = f"string({column})"
    length = "int(NULL)"
    is_blank = "false"
    if sql_type == "string":
        value = f"if(octet_length({column}) > {_DIGEST_LENGTH}, concat('#', sha2({column}, 256)), {column})"
        length = f"length({column})"
        is_blank = f"trim({column}) = ''"
    elif sql_type in ("double", "float"):
        value = f"if({column} = 0, '0', string({column}))"
        is_blank = f"isnan({column})"
    return named_struct(
        column_name=literal(column),
        value=value,
        length=length,
        blank=is_blank,
        copies="1",
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its row, null, blank/NaN and exact distinct counts and maximum string length.

    All columns share one scan and one shuffle by value. Long strings are hashed with SHA-256 before the shuffle.
    """
    unpivoted = df.selectExpr(
        f"inline(array({', '.join(_build_cell_struct(*column) for column in df.dtypes)}))"
    )
    placeholder_rows = df.sparkSession.sql(
        f"SELECT explode({array_literal(df.columns)}) AS column_name, 0 AS copies"
    )
    value_counts = aggregate(
        unpivoted.unionByName(placeholder_rows, allowMissingColumns=True),
        ["column_name", "value", "length", "blank"],
        copies="sum(copies)",
    )
    return aggregate(
        value_counts,
        ["column_name"],
        total="sum(copies)",
        null_count="sum(if(value IS NULL, copies, 0))",
        blank_count="sum(if(blank, copies, 0))",
        distinct_count="count(value)",
        max_length="max(length)",
    )
