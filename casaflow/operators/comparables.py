"""Find comparable sale listings for a batch of properties without joining to individual listings.

The history is pre-aggregated into *cells* by neighborhood, rooms, type, currency and size. `size` is the surface
area in half square metres (floor plus ceiling), which is exact for range checks with integer bounds. A tolerance
range covers 41 sizes, so each request joins to a bounded number of cells regardless of the listing count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from casaflow.frames import (
    aggregate,
    null_safe_join,
    with_columns,
    expand_wildcard_keys,
)

SURFACE_TOLERANCE = 10
SALE_FILTER = "operation_type = 'Venta'"

# Valuation argument columns in parsed requests. All but the first may be null to match any value.
ARGUMENTS = ("ubicacion", "ambientes", "tipo", "superficie")

# Clamp NaN, infinite and extreme surface areas to a size outside every tolerance range.
_CLAMPED_SURFACE = "least(greatest(double(surface_total), -1e10), 1e10)"
SURFACE_BUCKET = f"floor({_CLAMPED_SURFACE}) + ceil({_CLAMPED_SURFACE})"

_BUCKET_TOLERANCE = 2 * SURFACE_TOLERANCE


def select_valuation_requests(requests: DataFrame) -> DataFrame:
    """Filter `schemas.BATCH_REQUESTS_SCHEMA` rows to valuation requests."""
    return requests.filter("command = 'tasar'")


def aggregate_sale_cells(history: DataFrame, /, **agg_exprs: str) -> DataFrame:
    """Group historical sale listings into cells and compute the given aggregates."""
    cell_keys = [
        "neighborhood",
        "rooms",
        "property_type",
        "currency",
        f"{SURFACE_BUCKET} AS size",
    ]
    return aggregate(history.filter(SALE_FILTER), cell_keys, **agg_exprs)


def join_on_surface_range(
    properties: DataFrame, cells: DataFrame, keys: Sequence[str], surface: str
) -> DataFrame:
    """Join distinct properties to cells with equal keys and a size within `SURFACE_TOLERANCE` of the integer `surface`.

    A null surface matches cells with a null size. Sizes are bucketed so that the range is part of the join key.
    """
    middle_bucket = f"floor({surface} / {SURFACE_TOLERANCE})"
    buckets = (
        f"explode_outer(sequence({middle_bucket} - 1, {middle_bucket} + 1)) AS bucket"
    )
    bucketed_cells = with_columns(cells, bucket=f"floor(size / {_BUCKET_TOLERANCE})")
    joined = null_safe_join(
        properties.selectExpr("*", buckets), bucketed_cells, [*keys, "bucket"]
    )
    return joined.filter(
        f"size IS NULL OR abs(size - 2L * {surface}) <= {_BUCKET_TOLERANCE}"
    )


def aggregate_comparables(
    requests: DataFrame, cells: DataFrame, merge_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate comparable cells for each distinct combination of request `ARGUMENTS` and currency.

    `merge_exprs` maps each column name to the aggregate expression that merges it across cells.
    """
    distinct_requests = requests.select(*ARGUMENTS).distinct()
    join_keys = ARGUMENTS[:-1]
    expanded_cells = expand_wildcard_keys(
        cells.withColumnRenamed("neighborhood", "ubicacion"),
        ambientes="rooms",
        tipo="property_type",
    )
    matched_cells = null_safe_join(
        expanded_cells,
        distinct_requests.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    expanded_by_size = expand_wildcard_keys(
        matched_cells.withColumnRenamed("size", "own_size"), size="own_size"
    )
    rolled_up = aggregate(
        expanded_by_size, [*join_keys, "currency", "size"], **merge_exprs
    )
    return aggregate(
        join_on_surface_range(distinct_requests, rolled_up, join_keys, "superficie"),
        [*ARGUMENTS, "currency"],
        **merge_exprs,
    )
