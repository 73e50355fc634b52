"""Track the lifecycle of each ad across crawls.

All inputs contain each ad at most once per crawl, so a window over one ad has at most one row per crawl date.
"""

from pyspark.sql import DataFrame

from casaflow.frames import aggregate, first_per_key, null_safe_join, with_columns
from casaflow.functions.features import bedrooms_for
from casaflow.functions.sql import map_values
from casaflow.functions.vocabulary import HISTORY_TYPES
from casaflow.schemas import AD_KEYS, CRAWL_KEYS, SOURCE_KEYS
from casaflow.scratch import materialised, materialise_for_size_stats

MIN_DROP_PERCENT = 5

AD_WINDOW = f"PARTITION BY {', '.join(AD_KEYS)} ORDER BY crawl_date"


def select_price_observations(distinct_postings: DataFrame) -> DataFrame:
    """Select the ad keys, crawl date, price and currency of postings with a positive price."""
    return distinct_postings.filter("price > 0").selectExpr(
        *AD_KEYS, "crawl_date", "price", "currency"
    )


def build_price_versions(observations: DataFrame) -> DataFrame:
    """Build SCD Type 2 price versions for each ad. `seen_on` lists the crawl dates that a version covers."""
    flagged = with_columns(
        observations,
        starts=f"NOT ((price, currency) <=> lag((price, currency)) OVER ({AD_WINDOW}))",
    )
    with_valid_from = with_columns(
        flagged, valid_from=f"max(if(starts, crawl_date, NULL)) OVER ({AD_WINDOW})"
    )
    versions = aggregate(
        with_valid_from,
        [*AD_KEYS, "valid_from", "price", "currency"],
        seen_on="sort_array(collect_list(crawl_date))",
    )
    return versions.selectExpr(
        *AD_KEYS,
        "valid_from",
        f"lead(valid_from) OVER (PARTITION BY {', '.join(AD_KEYS)} ORDER BY valid_from) AS valid_to",
        "price",
        "currency",
        "bigint(size(seen_on)) AS sightings",
        "seen_on",
    )


def merged_versions(versions: DataFrame, new_observations: DataFrame) -> DataFrame:
    """Upsert observations by ad and crawl date, then rebuild the price versions. Supports late-arriving data."""
    existing = versions.selectExpr(
        *AD_KEYS,
        "explode(seen_on) AS crawl_date",
        "price",
        "currency",
        "true AS is_stored",
    )
    combined = existing.unionByName(
        new_observations.selectExpr("*", "false AS is_stored")
    )
    return build_price_versions(
        first_per_key(combined, [*AD_KEYS, "crawl_date"], ["is_stored"])
    )


def price_drops(observations: DataFrame) -> DataFrame:
    """Return observations priced at least `MIN_DROP_PERCENT` below the ad's previous one, in the same currency."""
    return (
        with_columns(
            observations,
            previous=f"lag((crawl_date, price, currency)) OVER ({AD_WINDOW})",
        )
        .filter(
            f"currency = previous.currency AND 100L * price <= {100 - MIN_DROP_PERCENT}L * previous.price"
        )
        .selectExpr(
            *AD_KEYS,
            "crawl_date",
            "previous.crawl_date AS previous_date",
            "previous.price AS old_price",
            "price AS new_price",
            "currency",
        )
    )


def collect_crawl_dates(postings: DataFrame) -> DataFrame:
    """Collect each source's sorted dates with postings into `crawled_on`, which is bounded at one entry per day."""
    return materialise_for_size_stats(
        aggregate(
            postings, SOURCE_KEYS, crawled_on="sort_array(collect_set(crawl_date))"
        ),
        "good-crawls",
    )


def next_crawl_date(date_expr: str) -> str:
    """Return SQL for the date that follows `date_expr` in the row's `crawled_on` array, or null after the last."""
    return f"get(crawled_on, int(array_position(crawled_on, {date_expr})))"


def time_on_market(postings: DataFrame) -> DataFrame:
    """Compute each ad's first seen, last seen and delisting dates, and how many successful crawls missed it."""
    ads_per_crawl = materialised(
        postings.select(*CRAWL_KEYS, "url").distinct(), "ads-per-crawl"
    )
    ads = aggregate(
        ads_per_crawl,
        AD_KEYS,
        first_seen="min(crawl_date)",
        last_seen="max(crawl_date)",
        crawls_seen="int(count(*))",
    )
    crawls_spanned = "array_position(crawled_on, last_seen) - array_position(crawled_on, first_seen) + 1"
    delisted_on = next_crawl_date("last_seen")
    return null_safe_join(
        ads, collect_crawl_dates(ads_per_crawl), SOURCE_KEYS
    ).selectExpr(
        *ads.columns,
        f"int({crawls_spanned} - crawls_seen) AS crawls_missed",
        f"{delisted_on} AS gone_on",
        f"datediff(coalesce({delisted_on}, last_seen), first_seen) AS days_listed",
    )


def to_history_rows(distinct_postings: DataFrame) -> DataFrame:
    """Map each ad's earliest complete posting to the history schema, preceded by the ad key columns."""
    complete_postings = distinct_postings.filter(
        "least(price, rooms, bathrooms, total_surf, covered_surf) > 0 AND neighborhood != ''"
    )
    history_rows = complete_postings.selectExpr(
        *AD_KEYS,
        "crawl_date AS created_on",
        "neighborhood",
        "rooms",
        f"if(bedrooms = 0, {bedrooms_for('rooms')}, bedrooms) AS bedrooms",
        "float(covered_surf) AS surface_covered",
        "bathrooms",
        "float(total_surf) AS surface_total",
        "price",
        "currency",
        f"{map_values('property_type', HISTORY_TYPES)} AS property_type",
        "if(operation = 'sale', 'Venta', 'Alquiler') AS operation_type",
    )
    return first_per_key(history_rows, AD_KEYS, ["created_on"])
