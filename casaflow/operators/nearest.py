"""Nearest-neighbour search for comparable sale ads by surface area, with no distance limit.

Ads and requests are scanned by surface area in both descending and ascending order. In each direction, a request
takes the nearest preceding ads as candidates, and the closest candidates overall are returned. Each window
partition has at most five ads and one request per whole square metre, regardless of input size.
"""

from pyspark.sql import DataFrame

from casaflow.frames import (
    null_safe_join,
    top_n_per_key,
    with_columns,
    expand_wildcard_keys,
)
from casaflow.functions.numbers import is_finite
from casaflow.functions.sql import struct_of
from casaflow.operators.comparables import ARGUMENTS, SALE_FILTER, SURFACE_BUCKET

NUM_NEIGHBOURS = 5

_MATCH_KEYS = ARGUMENTS[:-1]
_AD_COLUMNS = ("created_on", "surface_total", "price", "currency")
_TIE_BREAKERS = ("created_on DESC", "price", "currency", "surface_total")
_DIRECTIONS_EXPR = "explode(array(1, -1)) AS direction"


def _select_candidate_ads(
    history: DataFrame, distinct_requests: DataFrame
) -> DataFrame:
    """Select the top `NUM_NEIGHBOURS` ads per requested match key, direction and one-square-metre bucket.

    Requested surface areas are integers, so only the ads nearest to a bucket boundary can be neighbours.
    """
    ads = (
        history.filter(f"{SALE_FILTER} AND {is_finite('surface_total')}")
        .selectExpr(
            "neighborhood AS ubicacion",
            "rooms",
            "property_type",
            *_AD_COLUMNS,
            _DIRECTIONS_EXPR,
        )
        .selectExpr(
            "*",
            f"shiftright({SURFACE_BUCKET}, 1) AS metre",
            "direction * double(surface_total) AS place",
        )
    )
    order_by = ["place", *_TIE_BREAKERS]
    candidates = top_n_per_key(
        ads,
        ["ubicacion", "rooms", "property_type", "direction", "metre"],
        order_by,
        NUM_NEIGHBOURS,
    )
    expanded = expand_wildcard_keys(candidates, ambientes="rooms", tipo="property_type")
    matched = null_safe_join(
        expanded,
        distinct_requests.select(*_MATCH_KEYS).distinct(),
        _MATCH_KEYS,
        "left_semi",
    )
    return top_n_per_key(
        matched, [*_MATCH_KEYS, "direction", "metre"], order_by, NUM_NEIGHBOURS
    )


def nearest_comparables(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Join each request with a location and surface area to its `NUM_NEIGHBOURS` nearest ads, ranked in `hit_no`."""
    requests = requests.filter("ubicacion IS NOT NULL AND superficie IS NOT NULL")
    distinct_requests = requests.select(*ARGUMENTS).distinct()
    scan_window = f"PARTITION BY {', '.join(_MATCH_KEYS)}, direction ORDER BY direction * metre DESC, ad DESC NULLS LAST"
    ad_sort_key = struct_of(
        [
            "place",
            "-unix_date(created_on) AS age",
            "price",
            "currency",
            "surface_total",
            "created_on",
        ]
    )
    ads = _select_candidate_ads(history, distinct_requests).selectExpr(
        *_MATCH_KEYS, "direction", "metre", f"{ad_sort_key} AS ad"
    )
    ads = with_columns(
        ads,
        passed=f"collect_list(ad) OVER ({scan_window} ROWS {NUM_NEIGHBOURS - 1} PRECEDING)",
    )
    # Direction 1 covers the request's own bucket and those above it; direction -1 covers those below it.
    probes = distinct_requests.selectExpr("*", _DIRECTIONS_EXPR).selectExpr(
        "*", "superficie - if(direction = 1, 0L, 1L) AS metre"
    )
    combined = ads.unionByName(probes, allowMissingColumns=True)
    forward_filled = with_columns(
        combined,
        nearest=f"last(passed, true) OVER ({scan_window} ROWS UNBOUNDED PRECEDING)",
    )
    candidates = forward_filled.filter("superficie IS NOT NULL").selectExpr(
        *ARGUMENTS, "inline(nearest)"
    )
    neighbours = top_n_per_key(
        candidates,
        ARGUMENTS,
        ["abs(double(surface_total) - superficie)", *_TIE_BREAKERS],
        NUM_NEIGHBOURS,
    )
    return null_safe_join(requests, neighbours, ARGUMENTS)
