"""Compute the running k-th smallest value in a single pass."""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json

from casaflow.shipping import ship_package


def _scan_kth_smallest(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_key, max_heap = None, []
    for batch in batches:
        kth_values = []
        for key, value in zip(batch["_key"].to_pylist(), batch["_value"].to_pylist()):
            if key != current_key:
                current_key, max_heap = key, []
            if len(max_heap) < k:
                kth_values.append(None)
                heapq.heappush(max_heap, -value)
            else:
                kth_values.append(-max_heap[0])
                heapq.heappushpop(max_heap, -value)
        yield batch.drop_columns(["_key", "_value"]).append_column(
            "kth_least", pa.array(kth_values, pa.int64())
        )


def with_running_kth_smallest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_column: str,
    k: int,
) -> DataFrame:
    """Add `kth_least`: the k-th smallest integer in `value_column` over the key's preceding rows (null if fewer than k).

    Window functions would need k passes. This scans each key's rows once and keeps only k values in a heap.
    """
    ship_package(df.sparkSession)
    keyed_df = df.withColumns(
        {"_key": to_json(struct(*keys)), "_value": col(value_column)}
    )
    sorted_df = keyed_df.repartition("_key").sortWithinPartitions("_key", *order_by)
    return sorted_df.mapInArrow(
        partial(_scan_kth_smallest, k), f"{df.schema.toDDL()}, kth_least bigint"
    )
