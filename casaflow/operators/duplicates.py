"""Detect duplicate listings of the same property across portals.

Listings with identical match attributes form a *group*. Matching compares groups, and only a few groups can be
within the surface tolerance of each other, which avoids pairwise comparison of similar units in one building.
"""

from pyspark.sql import DataFrame

from casaflow.frames import (
    aggregate,
    with_columns_no_pushdown,
    null_safe_join,
    with_columns,
)
from casaflow.functions.text import match_key
from casaflow.operators.components import connected_components
from casaflow.operators.rates import usd_price_expr
from casaflow.scratch import materialised

SURFACE_TOLERANCE = 2

# Large groups are salted into slices of about this many URLs to spread pair generation across tasks.
URLS_PER_SLICE = 256

_GROUP_KEYS = ("home", "total_surf", "page")


def _get_group_members(listings: DataFrame) -> DataFrame:
    """Return the distinct matchable URLs per group. `home` is the blocking key that matching listings must share."""
    keyed = with_columns_no_pushdown(
        listings.filter("rooms > 0 AND total_surf > 0"),
        place=match_key("neighborhood"),
        street=match_key("address"),
    )
    matchable = keyed.filter("place != '' AND street RLIKE '[0-9]'")
    members = matchable.selectExpr(
        "struct(operation, place, street, rooms) AS home", "total_surf", "page", "url"
    )
    return materialised(members.distinct(), "matchable-ads")


def _join_matching_groups(members: DataFrame) -> DataFrame:
    """Join each group, with its `urls` count and `first_url`, to every matching `partner` group on another portal."""
    groups = aggregate(members, _GROUP_KEYS, urls="count(*)", first_url="min(url)")
    surface_range = f"explode(sequence(total_surf - {SURFACE_TOLERANCE}L, total_surf + {SURFACE_TOLERANCE}L)) AS total_surf"
    partners = groups.selectExpr(
        "home", "struct(total_surf, page, urls, first_url) AS partner", surface_range
    )
    return groups.join(partners, ["home", "total_surf"]).filter("page != partner.page")


def find_duplicate_pairs(
    listings: DataFrame, urls_per_slice: int = URLS_PER_SLICE
) -> DataFrame:
    """Return the distinct matching URL pairs per operation, with their minimum surface area difference.

    Only pairs in the result are generated. To group listings without generating pairs, use `find_duplicate_clusters`.
    """
    members = _get_group_members(listings)
    matches = with_columns(
        _join_matching_groups(members).filter("page < partner.page"),
        slices=f"ceil(partner.urls / {urls_per_slice})",
    )
    partner_keys = ("home", "partner.total_surf", "partner.page")
    replicated = null_safe_join(members, matches, _GROUP_KEYS).selectExpr(
        *partner_keys,
        "url AS other_url",
        "abs(total_surf - partner.total_surf) AS gap",
        "explode(sequence(0, slices - 1)) AS slice",
    )
    salted = with_columns(
        null_safe_join(
            members, matches.selectExpr(*partner_keys, "slices").distinct(), _GROUP_KEYS
        ),
        slice="pmod(xxhash64(url), slices)",
    )
    return aggregate(
        replicated.join(salted, [*_GROUP_KEYS, "slice"]).filter("url != other_url"),
        [
            "home.operation AS operation",
            "least(url, other_url) AS url_a",
            "greatest(url, other_url) AS url_b",
        ],
        surface_gap="min(gap)",
    )


def find_duplicate_clusters(listings: DataFrame) -> DataFrame:
    """Label each (operation, URL) with the minimum URL and size of its cluster of transitively matching listings.

    All URLs in two matching groups are connected, so one edge from each to their minimum URL is enough.
    """
    members = _get_group_members(listings)
    edges = null_safe_join(
        members, _join_matching_groups(members), _GROUP_KEYS
    ).selectExpr(
        "struct(home.operation, url) AS node",
        "struct(home.operation, least(first_url, partner.first_url) AS url) AS other",
    )
    roots = connected_components(edges).selectExpr("node.*", "root.url AS cluster_url")
    cluster_sizes = aggregate(
        roots, ["operation", "cluster_url"], cluster_size="count(*) + 1"
    )
    urls_with_roots = null_safe_join(
        listings.select("operation", "url").distinct(),
        roots,
        ["operation", "url"],
        "left",
    )
    labelled = with_columns(urls_with_roots, cluster_url="coalesce(cluster_url, url)")
    return null_safe_join(
        labelled, cluster_sizes, ["operation", "cluster_url"], "left"
    ).fillna({"cluster_size": 1})


def compute_price_spreads(listings: DataFrame, rate: float | None) -> DataFrame:
    """Return the cheapest URL, USD price range and max/min price ratio for each cluster with multiple priced URLs."""
    priced = with_columns(listings, usd=usd_price_expr(rate)).filter("usd IS NOT NULL")
    cluster_prices = aggregate(
        null_safe_join(
            priced,
            find_duplicate_clusters(listings).filter("cluster_size > 1"),
            ["operation", "url"],
        ),
        ["operation", "cluster_url"],
        priced_ads="count(DISTINCT url)",
        cheapest_url="min((usd, url)).url",
        lowest_usd="min(usd)",
        highest_usd="max(usd)",
    )
    return cluster_prices.filter("priced_ads > 1").selectExpr(
        "*", "highest_usd / lowest_usd AS price_ratio"
    )
