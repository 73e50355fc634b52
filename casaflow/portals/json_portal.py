"""Parser for the portal that embeds postings in each page as JSON."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from casaflow.frames import aggregate, with_columns_no_pushdown
from casaflow.functions import markup
from casaflow.functions.json_text import parse_json
from casaflow.functions.numbers import digits_to_int
from casaflow.functions.sql import let, literal, named_struct
from casaflow.functions.vocabulary import CURRENCIES, OPERATIONS, PROPERTY_TYPES
from casaflow.html_tree import Page
from casaflow.portals.base import PagePortal

POSTINGS_PER_PAGE = 20

# The id of the script element containing the postings, and the markers that delimit their array.
SCRIPT_ID = "preloadedData"
ARRAY_START_MARKER = '{"listPostings":'
ARRAY_END_MARKER = ',"listCondominium"'

RAW_POSTINGS_SCHEMA = """array<struct<
    url: string,
    priceOperationTypes: array<struct<
        operationType: struct<name: string>, prices: array<struct<amount: double, currency: string>>>>,
    expenses: struct<amount: double>,
    mainFeatures: map<string, string>,
    realEstateType: struct<name: string>,
    postingLocation: struct<
        address: struct<name: string>,
        location: struct<label: string, name: string, parent: struct<name: string>>>
>>"""


def _extract_postings_json(html: str) -> str:
    script = markup.extract_script_text(html, SCRIPT_ID)
    after_start = (
        f"get(split({script}, {literal(re.escape(ARRAY_START_MARKER))}, 2), 1)"
    )
    return f"try_element_at(split({after_start}, {literal(re.escape(ARRAY_END_MARKER))}, 2), -2)"


def _cast_amount(amount: str) -> str:
    return f"try_cast(coalesce({amount}, 0) AS INT)"


@dataclass(frozen=True)
class JsonPortal(PagePortal):
    """Parses saved pages with `schemas.RESULT_PAGES_SCHEMA`, prepending `site` to each posting's relative link."""

    site: str = "https://portal-a.example"

    page = 0
    input_tables = ("json_pages",)
    page_url_suffix = ".html"
    # The portal's keys in `mainFeatures`.
    feature_codes = {
        "total_surf": "CFT100",
        "covered_surf": "CFT101",
        "rooms": "CFT1",
        "bedrooms": "CFT2",
        "bathrooms": "CFT3",
        "garage": "CFT7",
    }

    def fetches(self) -> DataFrame:
        # An ad may have prices for several operations; use the last entry that matches the page's operation.
        matches_operation = (
            f"{OPERATIONS.normalised('entry.operationType.name')} = operation"
        )
        offer = f"get(try_element_at(filter(ad.priceOperationTypes, entry -> {matches_operation}), -1).prices, 0)"
        location = "ad.postingLocation.location"
        # Parse each feature separately so that a malformed one doesn't affect the others.
        feature = named_struct(
            code="entry.key",
            value=digits_to_int("from_json(entry.value, 'value string').value"),
        )
        draft_posting = named_struct(
            pos="index + 1",
            item_id="string(NULL)",
            url=f"concat({literal(self.site)}, ad.url)",
            property_type=PROPERTY_TYPES.normalised("ad.realEstateType.name"),
            price=_cast_amount("offer.amount"),
            currency=CURRENCIES.normalised("offer.currency"),
            expenses=_cast_amount("ad.expenses.amount"),
            address="coalesce(ad.postingLocation.address.name, '')",
            neighborhood=f"coalesce(if({location}.label = 'BARRIO', {location}.name, {location}.parent.name), '')",
            features=f"coalesce(transform(map_entries(ad.mainFeatures), entry -> {feature}), array())",
            is_complete=f"""
                ad.priceOperationTypes IS NOT NULL AND ad.realEstateType.name IS NOT NULL AND {location}.label IS NOT NULL
            """,
        )
        elements = let(
            "block",
            _extract_postings_json("raw_text"),
            parse_json("block", RAW_POSTINGS_SCHEMA),
        )
        parsed_df = with_columns_no_pushdown(self._texts(), elements=elements)
        return self._judge(
            parsed_df,
            f"transform(elements, (ad, index) -> {let('offer', offer, draft_posting)})",
        )

    def value_audit(self) -> DataFrame:
        """Count each raw operation, currency and property type in valid pages and report its normalised value."""
        fields = {
            "operation": (OPERATIONS, "ad.priceOperationTypes.operationType.name"),
            "currency": (
                CURRENCIES,
                "flatten(array_compact(ad.priceOperationTypes.prices)).currency",
            ),
            "property_type": (PROPERTY_TYPES, "array(ad.realEstateType.name)"),
        }
        field_structs = ", ".join(
            named_struct(field_name=literal(name), raw=raw)
            for name, (_, raw) in fields.items()
        )
        raw_values_df = (
            self.fetches()
            .filter("reason IS NULL")
            .selectExpr("explode(elements) AS ad")
            .selectExpr(f"inline(array({field_structs}))")
            .selectExpr("field_name", "explode(raw) AS raw_value")
            .filter("raw_value IS NOT NULL")
        )
        when_clauses = " ".join(
            f"WHEN {literal(name)} THEN "
            + named_struct(
                mapped_to=vocabulary.normalised("raw_value"),
                by_default=f"NOT {vocabulary.knows('raw_value')}",
            )
            for name, (vocabulary, _) in fields.items()
        )
        return (
            aggregate(
                raw_values_df, ["field_name", "raw_value"], occurrences="count(*)"
            )
            .selectExpr("*", f"CASE field_name {when_clauses} END AS verdict")
            .selectExpr("field_name", "raw_value", "verdict.*", "occurrences")
        )

    @staticmethod
    def _announcement(page: Page) -> str | None:
        heading = page.first("h1")
        return heading and page.text(heading)

    def _last_page(self, count_expr: str) -> str:
        return f"int({count_expr} div {POSTINGS_PER_PAGE}) + 1"
