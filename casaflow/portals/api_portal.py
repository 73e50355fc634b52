"""Parser for the API portal, whose search endpoint returns ids and whose item endpoint returns their details."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from casaflow.frames import aggregate, null_safe_join, repartition_small_input
from casaflow.functions.json_text import parse_json
from casaflow.functions.numbers import digits_to_int
from casaflow.functions.sql import literal, is_in, named_struct
from casaflow.functions.vocabulary import CURRENCIES, PROPERTY_TYPES
from casaflow.portals.api_searches import parse_search_results
from casaflow.portals.base import Crawl, Portal
from casaflow.scratch import materialise_for_size_stats

OPERATION = "rent"

ITEM_RESPONSE_SCHEMA = """array<struct<
    code: double,
    body: struct<
        id: string, title: string, permalink: string, price: double, currency_id: string,
        location: struct<address_line: string, neighborhood: struct<name: string>>,
        attributes: array<struct<id: string, value_name: string>>>
>>"""


def parse_successful_items(body: str) -> str:
    """Build a SQL expression for the array of status 200 elements with their `pos` and `item`; null if parsing fails."""
    item_struct = named_struct(
        pos="index + 1", code="element.code", item="element.body"
    )
    elements = f"transform({parse_json(body, ITEM_RESPONSE_SCHEMA)}, (element, index) -> {item_struct})"
    return f"filter({elements}, element -> element.code = 200)"


def extract_item_titles(items: DataFrame) -> DataFrame:
    """Extract the `title` of every status 200 item, even from responses rejected because of an invalid posting."""
    return repartition_small_input(items, "fetch_id").selectExpr(
        f"explode({parse_successful_items('body')}.item.title) AS title"
    )


@dataclass(frozen=True)
class ApiPortal(Portal):
    """Saved search responses (`schemas.API_SEARCHES_SCHEMA`) and item responses (`schemas.API_ITEMS_SCHEMA`).

    The portal lists only rentals and does not provide a property type.
    """

    searches: DataFrame
    items: DataFrame

    page = 2
    input_tables = ("api_searches", "api_items")
    # Maps feature columns to the portal's attribute ids.
    feature_codes = {
        "expenses": "MAINTENANCE_FEE",
        "total_surf": "TOTAL_AREA",
        "covered_surf": "COVERED_AREA",
        "rooms": "ROOMS",
        "bedrooms": "BEDROOMS",
        "bathrooms": "FULL_BATHROOMS",
        "garage": "PARKING_LOTS",
    }

    def crawls(self) -> DataFrame:
        return self.searches.selectExpr(
            f"{self.page} AS page", f"'{OPERATION}' AS operation", "crawl_date"
        ).distinct()

    def only(self, crawls: Sequence[Crawl]) -> Self:
        crawl_dates = [crawl.crawl_date for crawl in crawls if crawl.page == self.page]
        searches = self.searches.filter(is_in("crawl_date", crawl_dates))
        search_ids = materialise_for_size_stats(
            searches.select("search_id"), "search-ids"
        )
        return type(self)(
            searches, self.items.join(search_ids, "search_id", "left_semi")
        )

    def responses(self) -> DataFrame:
        """Parse item responses into fetch rows with a `search_id` but no `crawl_date` yet. Supports streaming input."""
        # Unlike on the other portals, a feature value that overflows is treated as unknown rather than as an error.
        feature_struct = named_struct(
            code="entry.id", value=f"coalesce({digits_to_int('entry.value_name')}, 0)"
        )
        posting_struct = named_struct(
            pos="ad.pos",
            item_id="ad.item.id",
            url="ad.item.permalink",
            property_type=literal(PROPERTY_TYPES.default),
            price="try_cast(ad.item.price AS INT)",
            currency=CURRENCIES.normalised("ad.item.currency_id"),
            address="coalesce(ad.item.location.address_line, '')",
            neighborhood="coalesce(ad.item.location.neighborhood.name, '')",
            features=f"transform(filter(ad.item.attributes, entry -> entry.id IS NOT NULL), entry -> {feature_struct})",
            is_complete="ad.item.currency_id IS NOT NULL",
        )
        raw_responses = repartition_small_input(self.items, "fetch_id").selectExpr(
            "fetch_id", "search_id", f"'{OPERATION}' AS operation", "body AS raw_text"
        )
        return self._judge(
            raw_responses,
            f"transform({parse_successful_items('raw_text')}, ad -> {posting_struct})",
        )

    def fetches(self) -> DataFrame:
        """Return item responses and failed searches. Only responses whose search was saved have a `crawl_date`."""
        responses = null_safe_join(
            self.responses(),
            self.searches.select("search_id", "crawl_date"),
            ["search_id"],
            "left",
        )
        failed_searches = (
            parse_search_results(self.searches)
            .filter("ids IS NULL")
            .selectExpr(
                "'api_searches' AS source_table",
                f"{self.page} AS page",
                f"'{OPERATION}' AS operation",
                "search_id AS fetch_id",
                "if(body IS NULL, 'no_body', 'unreadable') AS reason",
                "body AS raw_text",
            )
        )
        return responses.unionByName(failed_searches, allowMissingColumns=True)

    def unfetched_ids(self) -> DataFrame:
        """Return the ids that appear in a crawl's search results but in none of its valid item responses."""
        listed_ids = parse_search_results(self.searches).selectExpr(
            "crawl_date", "explode(ids) AS item_id", "search_id"
        )
        valid_fetches = self.fetches().filter(
            "reason IS NULL AND crawl_date IS NOT NULL"
        )
        fetched_ids = valid_fetches.selectExpr(
            "crawl_date", "explode(postings.item_id) AS item_id"
        )
        item_status = aggregate(
            listed_ids.unionByName(fetched_ids, allowMissingColumns=True).filter(
                "item_id IS NOT NULL"
            ),
            ["crawl_date", "item_id"],
            search_id="min(search_id)",
            times_listed="count(search_id)",
            arrived="bool_or(search_id IS NULL)",
        )
        return item_status.filter("NOT arrived").drop("arrived")
