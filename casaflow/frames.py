"""DataFrame helpers shared across operators, designed to tolerate data skew."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casaflow.functions.sql import is_in, named_struct, struct_of

# Thresholds in compressed bytes per task. Below the minimum, a shuffle costs more than it saves. At or above
# the maximum, Spark's own file splitting already keeps every core busy.
REPARTITION_MIN_BYTES = 64 * 1024
REPARTITION_MAX_BYTES = 32 * 1024 * 1024


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Like `with_columns`, but block predicate pushdown. Use for expensive expressions that are filtered on later.

    Catalyst inlines a projected expression into every filter it pushes below the projection, so the same text
    gets parsed repeatedly. It never pushes a filter below a generator that the filter depends on.
    """
    passthrough_cols = [column for column in rows.columns if column not in expressions]
    return rows.selectExpr(
        *passthrough_cols, f"inline(array({named_struct(**expressions)}))"
    )


def aggregate(rows: DataFrame, keys: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group by columns or aliased expressions and compute named SQL aggregates."""
    agg_cols = [
        expr(f"{expression} AS {name}") for name, expression in aggregates.items()
    ]
    return rows.groupBy(*map(expr, keys)).agg(*agg_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Return the first row per key, ascending by `order_by`, along with any additional aggregates.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_struct = struct_of(
        column
        for column in rows.columns
        if column not in keys and column not in aggregates
    )
    first_df = aggregate(
        rows,
        keys,
        _first=f"min_by({value_struct}, {struct_of(order_by)})",
        **aggregates,
    )
    return first_df.selectExpr(*keys, "_first.*", *aggregates)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `hit_no`.

    Spark applies the limit in every task before the shuffle, so a hot key sends at most `limit` rows per task.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return with_columns(rows, hit_no=rank).filter(f"hit_no <= {limit}")


def filter_by_values(
    rows: DataFrame, values_df: DataFrame, max_in_values: int
) -> DataFrame:
    """Keep rows that match the single-column `values_df` on the column of the same name.

    Up to `max_in_values` values become an IN filter, which lets the scan skip files and row groups. Larger sets
    use a semi join.
    """
    (column,) = values_df.columns
    values = [value for (value,) in values_df.limit(max_in_values + 1).collect()]
    return (
        rows.filter(is_in(column, values))
        if len(values) <= max_in_values
        else rows.join(values_df, column, "left_semi")
    )


def null_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup with few rows per key, treating null join keys as equal.

    The null-safe condition also gives each side its own shuffle, even when `lookup_df` was just grouped by the
    same keys. Adaptive query execution (AQE) needs that to split a hot key in `rows` across tasks, and it still
    broadcasts `lookup_df` if its runtime size allows. As a side effect, this forces skew join optimisation for
    the session, however it was created, even where that adds an extra shuffle downstream.
    """
    rows.sparkSession.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    renamed_df = lookup_df.toDF(
        *(f"_{column}" if column in keys else column for column in lookup_df.columns)
    )
    joined_df = rows.join(
        renamed_df, expr(" AND ".join(f"{key} <=> _{key}" for key in keys)), how
    )
    return joined_df.drop(*(f"_{key}" for key in keys))


def expand_wildcard_keys(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Explode each row into every combination of its key values and null wildcards.

    This turns "argument is null or equal" conditions into equi-join conditions, which Spark can hash-join.
    Each key can double the row count, so reduce the input first.
    """
    for name, expression in expressions.items():
        rows = rows.selectExpr(
            "*",
            f"explode(if({expression} IS NULL, array(NULL), array({expression}, NULL))) AS {name}",
        )
    return rows


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate. It is exact for files, but barely reflects filters or aggregations."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_input(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a few small files across cores before expensive parsing. Other inputs are returned unchanged."""
    if rows.isStreaming:
        return rows
    size_bytes = estimate_size_bytes(rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, size_bytes // REPARTITION_MIN_BYTES)
    if size_bytes >= parallelism * REPARTITION_MAX_BYTES or num_partitions <= max(
        1, len(rows.inputFiles())
    ):
        return rows
    return rows.repartition(num_partitions, *keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
