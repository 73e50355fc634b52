"""Exact medians for groups of any size.

Spark's built-in `median` holds all distinct values of a group in one task's memory. This module finds each
group's median bucket with a coarse histogram, refines it with a finer one, and sorts only the remaining values.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from casaflow.frames import aggregate, null_safe_join, with_columns
from casaflow.scratch import materialised

# On this log scale, a coarse bucket has a relative width of about 0.05 percent and contains 2^16 fine buckets.
_SIGNED_LOG_EXPR = "signum(value) * log1p(abs(value))"
_BUCKETS = {
    "coarse": f"floor({2**11} * {_SIGNED_LOG_EXPR})",
    "fine": f"floor({2**27} * {_SIGNED_LOG_EXPR})",
}

# True if a bucket of `copies` values, preceded by `before` values, contains one of the middle ranks.
_CONTAINS_MEDIAN = "2 * before <= known AND known <= 2 * (before + copies)"


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_expr: str, /, **extra_sums: str
) -> DataFrame:
    """Compute the non-null count (`known`) and `median` per key, averaging the two middle values for even counts.

    `extra_sums` are additional sums per key, expressed over each distinct `value` and its frequency, `copies`.
    """
    value_counts = materialised(
        aggregate(df, [*keys, f"double({value_expr}) AS value"], copies="count(*)"),
        "value-counts",
    )
    value_counts = with_columns(value_counts, **_BUCKETS)

    partition_by = f"PARTITION BY {', '.join(keys)}"
    summary_columns = [*keys, "known", *extra_sums]
    median_buckets = with_columns(
        aggregate(
            value_counts,
            [*keys, "coarse"],
            **extra_sums,
            copies="sum(if(value IS NULL, 0, copies))",
        ),
        known=f"sum(copies) OVER ({partition_by})",
        before=f"sum(copies) OVER ({partition_by} ORDER BY coarse) - copies",
        **{name: f"sum({name}) OVER ({partition_by})" for name in extra_sums},
    ).filter(_CONTAINS_MEDIAN)
    for parent_level, child_level in pairwise([*_BUCKETS, "value"]):
        candidates = null_safe_join(
            value_counts,
            median_buckets.select(*summary_columns, parent_level, "before"),
            [*keys, parent_level],
        )
        histogram = aggregate(
            candidates,
            [*summary_columns, parent_level, "before", child_level],
            copies="sum(copies)",
        )
        rank_offset = f"before + sum(copies) OVER ({partition_by}, {parent_level} ORDER BY {child_level}) - copies"
        median_buckets = with_columns(histogram, before=rank_offset).filter(
            _CONTAINS_MEDIAN
        )
    return aggregate(
        median_buckets, summary_columns, median="(min(value) + max(value)) / 2"
    )
