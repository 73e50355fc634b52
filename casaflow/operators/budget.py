"""Find the largest properties within budget for a batch of requests.

For a given filter, a listing is in the top ten exactly when the budget is at least its price and below the
tenth-lowest price among higher-ranked listings. Each budget falls in at most ten such ranges, so
a range join avoids joining requests to every affordable listing.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from casaflow.frames import (
    aggregate,
    null_safe_join,
    top_n_per_key,
    with_columns,
    expand_wildcard_keys,
)
from casaflow.operators.rates import convert_to_ars
from casaflow.operators.running import with_running_kth_smallest
from casaflow.operators.search import MAX_HITS

# Cell width grows by a factor of 2^4 at each level of the budget grid.
_BITS_PER_GRID = 4

_OPTIONAL_FILTERS = ("neighborhood", "rooms", "property_type")
_FILTER_KEYS = ("want_operation", *(f"want_{column}" for column in _OPTIONAL_FILTERS))
_PRICE_ORDER = ("price_ars", "url")
_SURFACE_DESC_ORDER = ("total_surf DESC", "hit_no")


def _select_candidates(listings: DataFrame, budgets: DataFrame) -> DataFrame:
    """Select the ten cheapest listings per requested filter and surface area; no others can reach the top ten."""
    budget_bounds = aggregate(
        budgets, _FILTER_KEYS, lowest_budget="min(budget)", highest_budget="max(budget)"
    )
    cheapest = top_n_per_key(
        listings,
        ["want_operation", *_OPTIONAL_FILTERS, "total_surf"],
        _PRICE_ORDER,
        MAX_HITS,
    )
    expanded = expand_wildcard_keys(
        cheapest, **{f"want_{column}": column for column in _OPTIONAL_FILTERS}
    )
    affordable = (
        null_safe_join(expanded, budget_bounds, _FILTER_KEYS)
        .filter("price_ars <= highest_budget")
        .drop(*_OPTIONAL_FILTERS)
    )
    return top_n_per_key(
        affordable, [*_FILTER_KEYS, "total_surf"], _PRICE_ORDER, MAX_HITS
    )


def _with_budget_ranges(candidates: DataFrame) -> DataFrame:
    """Add `from_budget` and `to_budget`, the range of requested budgets for which each candidate is in the top ten.

    Each filter scans at most ten candidates per distinct surface area, regardless of how many listings it matches.
    """
    return with_columns(
        with_running_kth_smallest(
            candidates,
            _FILTER_KEYS,
            [desc("total_surf"), asc("hit_no")],
            "price_ars",
            MAX_HITS,
        ),
        from_budget="greatest(price_ars, lowest_budget)",
        to_budget="least(kth_least - 1, highest_budget)",
    ).filter("from_budget <= to_budget")


def _join_budgets_to_ranges(budgets: DataFrame, ranges: DataFrame) -> DataFrame:
    """Join each budget to the ranges that contain it and have the same filter keys.

    Each range is bucketed on the coarsest grid whose cells are no wider than the range, so it covers an endpoint of
    every cell it overlaps. This limits a cell to twenty ranges, even when prices and budgets are heavily skewed.
    """
    grid = f"int((length(bin(to_budget - from_budget + 1)) - 1) div {_BITS_PER_GRID} * {_BITS_PER_GRID})"
    bucketed_ranges = with_columns(ranges, grid=grid).selectExpr(
        "*",
        "explode(sequence(shiftright(from_budget, grid), shiftright(to_budget, grid))) AS cell",
    )
    probes = budgets.selectExpr(
        "*", f"explode(sequence(0, 63, {_BITS_PER_GRID})) AS grid"
    ).selectExpr("*", "shiftright(budget, grid) AS cell")
    return null_safe_join(
        probes, bucketed_ranges, [*_FILTER_KEYS, "grid", "cell"]
    ).filter("budget BETWEEN from_budget AND to_budget")


def find_largest_affordable(
    searches: DataFrame, listings: DataFrame, rate: float | None
) -> DataFrame:
    """Return the ten largest matching listings within budget for each search with a price, comparing in ARS."""
    budget = convert_to_ars(
        "want_price", "if(want_currency = 'USD', 'USD', 'ARS')", rate
    )
    requests = with_columns(searches, budget=budget).filter(
        "budget >= 0" if rate else "false"
    )
    budgets = requests.select(*_FILTER_KEYS, "budget").distinct()
    priced_listings = listings.filter("price > 0").selectExpr(
        "operation AS want_operation",
        *_OPTIONAL_FILTERS,
        "url",
        "total_surf",
        f"{convert_to_ars('price', 'currency', rate)} AS price_ars",
    )
    ranges = _with_budget_ranges(_select_candidates(priced_listings, budgets))
    hits = _join_budgets_to_ranges(budgets, ranges)
    join_keys = [*_FILTER_KEYS, "budget"]
    top_hits = top_n_per_key(hits, join_keys, _SURFACE_DESC_ORDER, MAX_HITS).select(
        *join_keys, "hit_no", "url", "total_surf", "price_ars"
    )
    return null_safe_join(requests, top_hits, join_keys)
