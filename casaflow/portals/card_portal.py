"""Parser for the portal that renders postings as HTML cards."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from casaflow.functions.markup import with_parsed_html
from casaflow.functions.numbers import digits_to_int
from casaflow.functions.sql import literal, named_struct
from casaflow.functions.vocabulary import CURRENCIES, PROPERTY_TYPES
from casaflow.html_tree import Element, Page
from casaflow.portals.base import PagePortal

# The portal's pagination limit.
MAX_PAGES = 99

# Raw card fields. A text field is null if its element is missing.
_CARD_STRUCT = pa.struct(
    dict.fromkeys(
        ("link", "price", "currency", "expenses", "address", "title"), pa.string()
    )
    | {
        "on_request": pa.bool_(),
        "features": pa.list_(pa.struct({"icon": pa.string(), "text": pa.string()})),
    }
)


def property_type_from_url(url: str) -> str:
    """Extract the property type from the start of an absolute URL's path, as in `https://host/casa-en-venta--7`."""
    return PROPERTY_TYPES.normalised(
        f"regexp_extract({url}, '^(?:[^/]*+/){{3}}([^/-]*+)')"
    )


def _extract_card_fields(page: Page, card: Element, end: int) -> dict:
    def find_first(selector: str, parent: Element | None = card) -> Element | None:
        return parent and page.first(selector, parent.number + 1, min(parent.end, end))

    def get_text(element: Element | None, own_text_only: bool = False) -> str | None:
        return element and page.text(element, own_text_only)

    link = find_first("a")
    price = find_first("p.card__price")
    titles = page.select(".card__title--primary", card.number + 1, end)
    features = [
        (find_first("i", item), item)
        for item in page.select(".card__main-features>li", card.number + 1, end)
    ]
    return {
        "link": link and link.attribute("href"),
        "price": get_text(price, own_text_only=True),
        "currency": get_text(find_first(".card__currency", price)),
        "expenses": get_text(find_first(".card__expenses")),
        "address": get_text(find_first(".card__address")),
        "title": get_text(titles[-1]) if titles else None,
        "on_request": find_first(".card__noprice", price) is not None,
        "features": [
            {"icon": icon and (icon.attribute("class") or ""), "text": get_text(item)}
            for icon, item in features
        ],
    }


def _parse_cards(page: Page) -> list[dict]:
    """Extract each card's fields. An unclosed card ends where the next begins, so it doesn't include later cards."""
    cards = page.select("div.listing__item")
    end_positions = [card.end for card in cards]
    if "div" in page.unclosed:
        end_positions[:-1] = map(
            min, end_positions, [card.number for card in cards[1:]]
        )
    return [
        _extract_card_fields(page, card, end) for card, end in zip(cards, end_positions)
    ]


@dataclass(frozen=True)
class CardPortal(PagePortal):
    """Parses saved pages with `schemas.RESULT_PAGES_SCHEMA`, prepending `site` to each card's relative link.

    Cards have no property type field, so all get the default; `property_type_from_url` recovers the actual type.
    """

    site: str = "https://portal-b.example"

    page = 1
    input_tables = ("card_pages",)
    # CSS classes of the portal's feature icons.
    feature_codes = {
        "total_surf": "icono-superficie_total",
        "covered_surf": "icono-superficie_cubierta",
        "rooms": "icono-cantidad_ambientes",
        "bedrooms": "icono-cantidad_dormitorios",
        "bathrooms": "icono-cantidad_banos",
        "garage": "icono-ambiente_cochera",
    }

    def fetches(self) -> DataFrame:
        currency = f"""CASE
            WHEN card.on_request THEN {literal(CURRENCIES.default)}
            WHEN card.currency IS NOT NULL THEN {CURRENCIES.normalised("card.currency")}
        END"""
        draft_posting = named_struct(
            pos="index + 1",
            item_id="string(NULL)",
            url=f"concat({literal(self.site)}, card.link)",
            property_type=literal(PROPERTY_TYPES.default),
            price=f"if(card.on_request, 0, {digits_to_int('card.price')})",
            currency=currency,
            expenses=digits_to_int("card.expenses"),
            address="card.address",
            neighborhood="substring_index(card.title, ',', 1)",
            features=f"transform(card.features, item -> {named_struct(code='item.icon', value=digits_to_int('item.text'))})",
            is_complete="true",
        )
        parsed_df = with_parsed_html(
            self._texts(), "cards", "raw_text", _parse_cards, pa.list_(_CARD_STRUCT)
        )
        return self._judge(
            parsed_df, f"transform(cards, (card, index) -> {draft_posting})"
        ).drop("cards")

    @staticmethod
    def _announcement(page: Page) -> str | None:
        # The last link is "next"; the one before it holds the last page number.
        links = page.select(".pagination__page>a")
        return page.text(links[-2]) if len(links) > 1 else None

    def _last_page(self, count_expr: str) -> str:
        return f"least(coalesce({count_expr}, 0), {MAX_PAGES})"


class DamagedCardPortal(CardPortal):
    """A `CardPortal` that reads from the table of truncated or incorrectly nested HTML pages."""

    input_tables = ("damaged_card_pages",)
