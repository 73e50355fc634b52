"""Batch search over the live listings table, with optional filters.

A search is a row with the `SEARCH_KEYS` columns, where null is a wildcard. Requests are never joined to all of
their matches. Instead, listings are pre-aggregated (to a count or the top ten) per combination of values and
rolled up to the requested filters, and each request is joined to the precomputed result for its filter.
The cost is O(listings + requests) rather than O(listings * requests), even when many requests share a filter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from casaflow.frames import (
    aggregate,
    first_per_key,
    null_safe_join,
    top_n_per_key,
    with_columns,
    expand_wildcard_keys,
)
from casaflow.functions.sql import array_literal, case_when, literal, struct_of
from casaflow.functions.vocabulary import parse_operation
from casaflow.schemas import AD_KEYS
from casaflow.scratch import materialise_for_size_stats

MAX_HITS = 10
FILTER_COLUMNS = ("neighborhood", "rooms", "price", "currency", "property_type")
SEARCH_KEYS = ("want_operation", *(f"want_{column}" for column in FILTER_COLUMNS))
HIT_COLUMNS = (*FILTER_COLUMNS, "url")
PRICE_ORDER = ("price", "url")
HIT_ORDER = (*PRICE_ORDER, "neighborhood", "rooms", "currency", "property_type")

# Listings with equal values for these keys form a cell and match exactly the same searches.
_CELL_KEYS = (
    "operation",
    "neighborhood",
    "rooms",
    "want_price",
    "currency",
    "property_type",
)


def with_search_keys(requests: DataFrame) -> DataFrame:
    """Add the `SEARCH_KEYS` columns to typed requests. An unknown operation becomes null and matches nothing."""
    return requests.selectExpr(
        "*",
        f"{parse_operation('operacion')} AS want_operation",
        "ubicacion AS want_neighborhood",
        "ambientes AS want_rooms",
        "precio AS want_price",
        "upper(moneda) AS want_currency",
        "upper(tipo) AS want_property_type",
    )


def select_search_requests(requests: DataFrame) -> DataFrame:
    """Filter `schemas.BATCH_REQUESTS_SCHEMA` rows to search requests and add their search keys."""
    return with_search_keys(requests.filter("command = 'buscar'"))


def _expand_by_price_filter(listings: DataFrame, searches: DataFrame) -> DataFrame:
    """Emit each listing with a null `want_price`, and again with its own price if any search filters on it.

    Price is the only high-cardinality filter, so using only requested prices keeps the number of cells small.
    """
    prices = (
        searches.filter("want_price IS NOT NULL")
        .selectExpr("want_price AS price")
        .distinct()
    )
    requested_prices = materialise_for_size_stats(prices, "asked-prices").selectExpr(
        "price", "price AS asked_price"
    )
    return expand_wildcard_keys(
        null_safe_join(listings, requested_prices, ["price"], "left"),
        want_price="asked_price",
    )


def _expand_by_matching_filter(cells: DataFrame, searches: DataFrame) -> DataFrame:
    """Emit each row once for every distinct requested filter that it matches."""
    wildcard_keys = {
        f"want_{column}": column for column in FILTER_COLUMNS if column != "price"
    }
    expanded = expand_wildcard_keys(
        cells.selectExpr("*", "operation AS want_operation"), **wildcard_keys
    )
    return null_safe_join(
        expanded, searches.select(*SEARCH_KEYS).distinct(), SEARCH_KEYS, "left_semi"
    )


def find_top_matches_per_filter(
    searches: DataFrame,
    listings: DataFrame,
    order_by: Sequence[str] = HIT_ORDER,
    **extra_columns: str,
) -> DataFrame:
    """Return the top `MAX_HITS` listings per distinct filter, with the `SEARCH_KEYS` columns and `hit_no`.

    `order_by` must start with price and url. Listings in a cell that tie on both are equivalent, so any
    `extra_columns` needed by the remaining sort keys are computed only for each cell's top listings.
    """
    candidates = with_columns(
        top_n_per_key(
            _expand_by_price_filter(listings, searches),
            _CELL_KEYS,
            PRICE_ORDER,
            MAX_HITS,
        ),
        **extra_columns,
    )
    return top_n_per_key(
        _expand_by_matching_filter(candidates, searches),
        SEARCH_KEYS,
        order_by,
        MAX_HITS,
    )


def find_top_hits(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each search to its top `MAX_HITS` matches, ranked by ascending listed price."""
    return null_safe_join(
        searches,
        find_top_matches_per_filter(searches, listings).select(
            *SEARCH_KEYS, "hit_no", *HIT_COLUMNS
        ),
        SEARCH_KEYS,
    )


def search(
    listings: DataFrame,
    operation: str,
    limit: int = MAX_HITS,
    **filters: str | int | None,
) -> DataFrame:
    """Run one search with predicate pushdown, e.g. `search(live, "sale", neighborhood="Miraluz", rooms=2)`."""
    if unknown_filters := filters.keys() - set(FILTER_COLUMNS):
        raise ValueError(
            f"Unknown filters {sorted(unknown_filters)}; choose from {FILTER_COLUMNS}"
        )
    for column, value in {"operation": operation, **filters}.items():
        if value is not None:
            filter_value = (
                value.upper() if column in ("currency", "property_type") else value
            )
            listings = listings.filter(f"{column} = {literal(filter_value)}")
    return listings.select(*HIT_COLUMNS).orderBy(*HIT_ORDER).limit(limit)


def with_match_counts(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `matches`, the total number of matching listings, to each search."""
    cell_counts = aggregate(
        _expand_by_price_filter(listings, searches), _CELL_KEYS, matches="count(*)"
    )
    match_counts = aggregate(
        _expand_by_matching_filter(cell_counts, searches),
        SEARCH_KEYS,
        matches="sum(matches)",
    )
    return with_columns(
        null_safe_join(searches, match_counts, SEARCH_KEYS, "left"),
        matches="coalesce(matches, 0)",
    )


def with_outcomes(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Add `matches` and an `outcome`, which is either "found" or the reason the search has no results."""
    known_locations = listings.selectExpr(
        "neighborhood AS want_neighborhood", "true AS is_known"
    ).distinct()
    outcome_expr = case_when(
        {
            "no_operation": "operacion IS NULL",
            "unknown_operation": "want_operation IS NULL",
            "unknown_location": "want_neighborhood IS NOT NULL AND is_known IS NULL",
            "no_match": "matches = 0",
        },
        "found",
    )
    enriched = null_safe_join(
        with_match_counts(searches, listings),
        known_locations,
        ["want_neighborhood"],
        "left",
    )
    return with_columns(enriched, outcome=outcome_expr).drop("is_known")


def suggest_filter_relaxations(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """For each search with no results, find the single `dropped_filter` whose removal yields the most `matches`.

    Searches are omitted if no single removal yields a match. Ties are broken alphabetically by filter name.
    """
    variants = (
        searches.select(*SEARCH_KEYS)
        .distinct()
        .selectExpr(
            "*", f"explode({array_literal([None, *FILTER_COLUMNS])}) AS dropped_filter"
        )
        .selectExpr(
            f"{struct_of(SEARCH_KEYS)} AS asked",
            "dropped_filter",
            "want_operation",
            *(
                f"if(dropped_filter = '{column}', NULL, want_{column}) AS want_{column}"
                for column in FILTER_COLUMNS
            ),
        )
    )
    matched_variants = with_match_counts(variants, listings).filter("matches > 0")
    best_variants = first_per_key(
        matched_variants,
        ["asked"],
        ["dropped_filter IS NOT NULL", "-matches", "dropped_filter"],
    )
    relaxations = best_variants.filter("dropped_filter IS NOT NULL").selectExpr(
        "asked.*", "dropped_filter", "matches"
    )
    return null_safe_join(searches, relaxations, SEARCH_KEYS)


def compare_demand_and_supply(searches: DataFrame, listings: DataFrame) -> DataFrame:
    """Count searches, searches with no results, and distinct ads per operation and neighborhood."""
    location_searches = searches.filter(
        "want_operation IS NOT NULL AND want_neighborhood != ''"
    )
    demand = aggregate(
        with_match_counts(
            aggregate(location_searches, SEARCH_KEYS, requests="count(*)"), listings
        ),
        ["want_operation AS operation", "want_neighborhood AS neighborhood"],
        searches="sum(requests)",
        empty_searches="sum(if(matches = 0, requests, 0))",
    )
    join_keys = ["operation", "neighborhood"]
    supply = aggregate(
        listings.filter("neighborhood != ''"), join_keys, listings="count(DISTINCT url)"
    )
    joined = demand.join(supply, join_keys, "full").fillna(0)
    return joined.selectExpr(
        "*", "try_divide(searches, listings) AS searches_per_listing"
    )


def build_alerts(searches: DataFrame, postings: DataFrame) -> DataFrame:
    """Count the new matching ads and select the lowest-priced one, per saved search and subsequent crawl date."""
    observations = postings.selectExpr(
        *AD_KEYS, *FILTER_COLUMNS, "crawl_date", "fetch_id", "pos"
    )
    new_ads = first_per_key(observations, AD_KEYS, ["crawl_date", "fetch_id", "pos"])
    cells = aggregate(
        _expand_by_price_filter(new_ads, searches),
        [*_CELL_KEYS, "crawl_date"],
        new_ads="count(*)",
        best="min(struct(price = 0 AS is_unpriced, price, url))",
    )
    new_matches = aggregate(
        _expand_by_matching_filter(cells, searches),
        [*SEARCH_KEYS, "crawl_date"],
        new_ads="sum(new_ads)",
        best="min(best)",
    )
    return (
        null_safe_join(searches, new_matches, SEARCH_KEYS)
        .filter("crawl_date > date(requested_at)")
        .selectExpr(
            "request_id",
            "crawl_date",
            "new_ads",
            "best.url AS best_url",
            "best.price AS best_price",
        )
    )
