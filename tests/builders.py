"""Builders for input rows with sensible defaults. All ads, pages and chat updates are synthetic."""

import json
from datetime import date, datetime, timedelta

from casaflow.schemas import RAW_COLUMNS

BASE_DATE = date(2023, 5, 1)
BASE_TIMESTAMP = datetime(2023, 5, 1, 12)


def date_for_week(week_offset: int) -> date:
    return BASE_DATE + timedelta(weeks=week_offset)


def make_raw_listing(**overrides) -> dict:
    return {
        "listing_id": 1,
        "created_on": "2020-03-04",
        "l2": "Capital Federal",
        "l3": "Miraluz",
        "rooms": 3,
        "bedrooms": 2,
        "bathrooms": 1,
        "surface_total": 70.0,
        "surface_covered": 60.0,
        "price": 100000.0,
        "currency": "USD",
        "property_type": "Departamento",
        "operation_type": "Venta",
        "title": "Depto",
        "description": "Luminoso",
    } | overrides


def make_csv_file(
    url: str, listings: list[dict], columns=RAW_COLUMNS, line_end: str = "\n"
) -> dict:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '\\"') + '"' if set(text) & set(',"\n') else text

    lines = [
        ",".join(columns),
        *(
            ",".join(format_field(listing.get(name)) for name in columns)
            for listing in listings
        ),
    ]
    return {"url": url, "csv_text": line_end.join(lines) + line_end}


def make_history_row(**overrides) -> dict:
    return (
        make_raw_listing(
            created_on=date(2020, 3, 4), neighborhood="Miraluz", price=100000
        )
        | overrides
    )


def make_live_row(**overrides) -> dict:
    return {
        "url": "https://portal-a.example/1",
        "property_type": "DEPARTAMENTO",
        "price": 100000,
        "currency": "USD",
        "expenses": 0,
        "total_surf": 50,
        "covered_surf": 45,
        "rooms": 2,
        "bedrooms": 1,
        "bathrooms": 1,
        "address": "Heleril 100",
        "neighborhood": "Miraluz",
        "garage": 0,
        "page": 0,
        "operation": "sale",
    } | overrides


def make_result_page(fetch_id: int, html: str | None, **overrides) -> dict:
    request_fields = {
        "crawl_date": BASE_DATE,
        "operation": "rent",
        "base_url": "https://list.example/a",
        "page_no": 1,
    }
    return {
        "fetch_id": fetch_id,
        **request_fields,
        "fetched_at": BASE_TIMESTAMP,
        "html": html,
    } | overrides


def make_json_ad(
    url: str | None = "/1", amount=1000, currency="USD", **overrides
) -> dict:
    return {
        "url": url,
        "priceOperationTypes": [
            {
                "operationType": {"name": name},
                "prices": [{"amount": amount, "currency": currency}],
            }
            for name in ("Alquiler", "Venta")
        ],
        "expenses": {"amount": 50},
        "mainFeatures": {
            code: {"value": "2"} for code in ("CFT100", "CFT101", "CFT1", "CFT3")
        },
        "realEstateType": {"name": "Casa"},
        "postingLocation": {
            "address": {"name": "Heleril 1"},
            "location": {"label": "BARRIO", "name": "Miraluz"},
        },
    } | overrides


def make_json_html(ads: list | str, heading: str = "3 inmuebles") -> str:
    ads_json = ads if isinstance(ads, str) else json.dumps(ads, ensure_ascii=False)
    state = f'{{"store":{{"listPostings":{ads_json},"listCondominium":[]}}}}'
    return f'<html><body><h1>{heading}</h1><script id="preloadedData">window.state = {state};</script></body></html>'


def make_card(
    href: str = "/casa-en-venta--1",
    price: str = '<span class="card__currency">USD</span> 1.000',
    address: str = "Heleril 1",
    features: str = '<li><i class="icono-cantidad_ambientes"></i><span>2 amb.</span></li>',
) -> str:
    return (
        f'<div class="listing__item"><a href="{href}"><div class="box"><p class="card__price">{price}</p>'
        f'<h2 class="card__address">{address}</h2><p class="card__title--primary">Miraluz, Capital</p>'
        f'<ul class="card__main-features">{features}</ul></div></a></div>'
    )


def make_card_html(
    cards: list[str], links: tuple[str, ...] = ("1", "Siguiente")
) -> str:
    pagination = "".join(
        f'<li class="pagination__page"><a href="/p-7">{link}</a></li>' for link in links
    )
    return f'<html><body><div class="listing__items">{"".join(cards)}</div><ul>{pagination}</ul></body></html>'


def make_api_search(search_id: int, ids=("A",), total: int = 1, **overrides) -> dict:
    body = json.dumps(
        {"paging": {"total": total}, "results": [{"id": item_id} for item_id in ids]}
    )
    request_fields = {"crawl_date": BASE_DATE, "term": "norte", "result_offset": 0}
    return {
        "search_id": search_id,
        **request_fields,
        "fetched_at": BASE_TIMESTAMP,
        "body": body,
    } | overrides


def make_api_item(item_id: str = "A", code: int = 200, **overrides) -> dict:
    item = {
        "id": item_id,
        "title": "Casa con patio",
        "permalink": f"https://portal-c.example/{item_id}",
        "price": 1000,
        "currency_id": "ARS",
        "location": {"address_line": "Heleril 1", "neighborhood": {"name": "Miraluz"}},
        "attributes": [{"id": "ROOMS", "value_name": "2"}],
    }
    return {"code": code, "body": item | overrides}


def make_api_response(fetch_id: int, search_id: int, items: list | str | None) -> dict:
    body = json.dumps(items) if isinstance(items, list) else items
    return {
        "fetch_id": fetch_id,
        "search_id": search_id,
        "fetched_at": BASE_TIMESTAMP,
        "body": body,
    }


def make_update(
    event_id: int, text: str | None, chat: int = 7, minutes: float = 0, update_id=None
) -> dict:
    payload = {
        "update_id": update_id or event_id,
        "message": {"chat": {"id": chat}, "text": text},
    }
    return {
        "event_id": event_id,
        "ts": BASE_TIMESTAMP + timedelta(minutes=minutes),
        "body": json.dumps(payload),
    }


def make_fx_quote(fetched_at: datetime, rate) -> dict:
    return {
        "fetched_at": fetched_at,
        "body": json.dumps({"blue": {"value_sell": rate}}),
    }
