"""Tests for extraction from individual pages and API responses. All inputs, including malformed ones, are synthetic."""

import time

import pytest

from casaflow import schemas
from casaflow.operators import commands, crawls, rates
from casaflow.plans.crawls import extract_card_postings, extract_cards_from_broken_html
from casaflow.portals import ApiPortal, CardPortal, JsonPortal, api_searches
from casaflow.sources.inputs import read_table
from tests import builders as make
from tests.support import create_dataframe, records, collect_sorted_tuples, write_tables


def create_result_pages_df(spark, *html_pages):
    return create_dataframe(
        spark,
        schemas.RESULT_PAGES_SCHEMA,
        [
            make.make_result_page(fetch_id, html)
            for fetch_id, html in enumerate(html_pages)
        ],
    )


def collect_fetch_reasons(portal) -> list:
    return [
        reason
        for _, reason in collect_sorted_tuples(portal.fetches(), "fetch_id", "reason")
    ]


def test_json_posting_uses_last_price_for_operation_and_parent_neighborhood(spark):
    offers = [
        ("Alquiler", [{"amount": 1}]),
        ("Temporal", [{"amount": 20.9, "currency": "u$s"}, {}]),
        ("Venta", []),
    ]
    ad = make.make_json_ad(
        priceOperationTypes=[
            {"operationType": {"name": name}, "prices": prices}
            for name, prices in offers
        ],
        expenses=None,
        mainFeatures={
            "CFT100": {"value": "85,50"},
            "CFT2": {"value": None},
            "CFT3": None,
            "CFT9": {"value": "4"},
        },
        postingLocation={
            "location": {
                "label": "SUBBARRIO",
                "name": "Chico",
                "parent": {"name": " Miraluz"},
            }
        },
    )
    (posting,) = records(
        crawls.extract_postings(
            JsonPortal(
                create_result_pages_df(spark, make.make_json_html([ad])), "https://s"
            ).fetches()
        )
    )
    expected = {
        "url": "https://s/1",
        "property_type": "CASA",
        "price": 20,
        "currency": "USD",
        "expenses": 0,
    }
    expected |= {
        "total_surf": 8550,
        "bedrooms": 0,
        "bathrooms": 0,
        "address": "",
        "neighborhood": " Miraluz",
    }
    assert {column: posting[column] for column in expected} == expected


def test_invalid_json_pages_are_rejected_entirely(spark):
    expected_reasons = {
        None: "no_body",
        "<p>Blocked</p>": "unreadable",
        make.make_json_html('[{"url": "/1"'): "unreadable",
        make.make_json_html('{"url": "/1"}'): "unreadable",
        make.make_json_html([]).replace("preloadedData", "other"): "unreadable",
        make.make_json_html(
            [make.make_json_ad(), make.make_json_ad(realEstateType=None)]
        ): "bad_posting",
        make.make_json_html(
            [make.make_json_ad(mainFeatures={"CFT9": {"value": "111222333444"}})]
        ): "bad_posting",
        make.make_json_html([make.make_json_ad(amount=2**31)]): "bad_posting",
        make.make_json_html([None]): "bad_posting",
        make.make_json_html(
            [make.make_json_ad(priceOperationTypes=[], mainFeatures=[])]
        ): None,
        make.make_json_html([]): None,
    }
    assert collect_fetch_reasons(
        JsonPortal(create_result_pages_df(spark, *expected_reasons))
    ) == list(expected_reasons.values())


def test_card_uses_direct_price_text_and_last_duplicate_feature(spark):
    price = '<b><span class="card__currency"> Dólares </span></b> 12.500<span class="card__expenses">+ $900</span>'
    features = "".join(
        f'<li><i class="icono-superficie_total"></i>{size} m&#178;</li>'
        for size in (1, 64)
    )
    html = make.make_card_html(
        [
            make.make_card(
                price=price, address=" Pe&ntilde;ón <b>12</b>\n", features=features
            )
        ]
    )
    postings_df = crawls.extract_postings(
        CardPortal(create_result_pages_df(spark, html)).fetches()
    )
    assert collect_sorted_tuples(
        postings_df,
        "price",
        "currency",
        "expenses",
        "total_surf",
        "address",
        "neighborhood",
    ) == [(12500, "USD", 900, 64, "Peñón 12", "Miraluz")]


def test_card_ignores_trailing_markup(spark):
    banner = (
        '<div class="listing__item-banner"><span class="card__expenses">77</span></div>'
    )
    postings_df = crawls.extract_postings(
        CardPortal(
            create_result_pages_df(
                spark, make.make_card_html([make.make_card(), banner])
            )
        ).fetches()
    )
    assert collect_sorted_tuples(postings_df, "pos", "expenses") == [(1, 0)]


def test_invalid_card_pages_are_rejected_entirely(spark):
    expected_reasons = {
        make.make_card(price="1.000"): "bad_posting",
        make.make_card(features="<li>2 amb.</li>"): "bad_posting",
        make.make_card(
            features='<li><i class="otro"></i>111.222.333.444</li>'
        ): "bad_posting",
        make.make_card().replace("card__address", "card__place"): "bad_posting",
        make.make_card(
            price='<span class="card__noprice">Consultar</span> 111222333444'
        ): None,
        make.make_card(address="", features=""): None,
        "": None,
    }
    pages_df = create_result_pages_df(
        spark, None, *(make.make_card_html([card]) for card in expected_reasons)
    )
    assert collect_fetch_reasons(CardPortal(pages_df)) == [
        "no_body",
        *expected_reasons.values(),
    ]


def test_api_postings_preserve_position_and_require_matching_search(spark):
    attributes = [
        ("ROOMS", "1"),
        ("ROOMS", "3"),
        ("TOTAL_AREA", "111222333444"),
        ("MAINTENANCE_FEE", "2.500 ARS"),
    ]
    item = make.make_api_item(
        price=9.9,
        location=None,
        attributes=[{"id": k, "value_name": v} for k, v in attributes],
    )
    responses = [
        make.make_api_response(1, 1, [{"code": 404, "body": "gone"}, item]),
        make.make_api_response(2, 99, [item]),
    ]
    portal = ApiPortal(
        create_dataframe(spark, schemas.API_SEARCHES_SCHEMA, [make.make_api_search(1)]),
        create_dataframe(spark, schemas.API_ITEMS_SCHEMA, responses),
    )
    postings_df = crawls.extract_postings(portal.fetches())
    assert collect_sorted_tuples(
        postings_df,
        "fetch_id",
        "pos",
        "price",
        "rooms",
        "total_surf",
        "expenses",
        "address",
    ) == [(1, 2, 9, 3, 0, 2500, "")]


def test_large_result_set_is_paginated_without_gaps(spark):
    planned_df = JsonPortal(
        create_result_pages_df(spark, make.make_json_html([], "500.019 due&#241;os"))
    ).planned_pages()
    assert collect_sorted_tuples(
        planned_df, "count(*)", "count(DISTINCT page_url)", "max(page_no)"
    ) == [(25001, 25001, 25001)]


def test_card_extraction_handles_deep_nesting_long_attributes_and_syntax_variants(
    spark,
):
    features = '<li><i class="icono-cantidad_ambientes"></i>2 amb.</li>'
    features += '<li><i class="icono-superficie_total"></i>50</li>'
    price = '<span class="card__currency">USD</span> 1.000<span class="card__expenses">9.000</span>'
    base_card = make.make_card(
        price=price, address="Av. Heleril 1234", features=features
    )
    cards = [
        base_card,
        base_card.replace("<ul", "<div>" * 200 + "</div>" * 200 + "<ul"),
        base_card.replace("Heleril", "<span>" * 200 + "Heleril" + "</span>" * 200),
        base_card.replace("<div ", f'<div data-image="{"A" * 70_000}" ', 1),
        base_card.replace(" class=", ' data-tip="precio < 100 >" class='),
        base_card.replace("USD", "U&dollar;S").replace("Av.", "Av&period;"),
        base_card.replace("</li>", "").replace("</p>", ""),
        f"<!-- {base_card} --><script>{base_card}</script><textarea>{base_card}</textarea>{base_card}",
    ]
    postings_df = crawls.extract_postings(
        CardPortal(create_result_pages_df(spark, make.make_card_html(cards))).fetches()
    )
    assert collect_sorted_tuples(
        postings_df,
        "pos",
        "price",
        "currency",
        "expenses",
        "rooms",
        "total_surf",
        "address",
    ) == [
        (pos, 1000, "USD", 9000, 2, 50, "Av. Heleril 1234")
        for pos in range(1, len(cards) + 1)
    ]


def test_unclosed_card_ignores_fields_of_next_card(spark):
    next_card = (
        make.make_card("/2").replace("2 amb.", "5 amb.").replace("Miraluz", "Belvarena")
    )
    postings_df = crawls.extract_postings(
        CardPortal(
            create_result_pages_df(
                spark, make.make_card_html([make.make_card()[:-6], next_card])
            )
        ).fetches()
    )
    assert collect_sorted_tuples(postings_df, "pos", "rooms", "neighborhood") == [
        (1, 2, "Miraluz"),
        (2, 5, "Belvarena"),
    ]


def test_repeated_class_name_does_not_slow_down_extraction(spark):
    def time_extraction(filler: str) -> float:
        fetches_df = CardPortal(
            create_result_pages_df(
                spark, make.make_card_html([filler * 20_000, make.make_card()])
            )
        ).fetches()
        start = time.perf_counter()
        assert crawls.extract_postings(fetches_df).count() == 1
        return time.perf_counter() - start

    baseline_seconds = time_extraction("another__word ")
    assert time_extraction("listing__item ") < 3 * baseline_seconds + 1


def test_malformed_feature_does_not_affect_other_features(spark):
    ad = make.make_json_ad(
        mainFeatures={
            "CFT1": {"value": "3"},
            "Z": "si",
            "CFT2": [1],
            "CFT100": {"value": 50},
        }
    )
    postings_df = crawls.extract_postings(
        JsonPortal(create_result_pages_df(spark, make.make_json_html([ad]))).fetches()
    )
    assert collect_sorted_tuples(postings_df, "rooms", "bedrooms", "total_surf") == [
        (3, 0, 50)
    ]


def test_overflow_rejects_page_only_for_selected_price(spark):
    offers = [
        ("Alquiler", [{"amount": 5}, {"amount": 2**40}]),
        ("Venta", [{"amount": 2**40}]),
    ]
    ad = make.make_json_ad(
        priceOperationTypes=[
            {"operationType": {"name": name}, "prices": prices}
            for name, prices in offers
        ]
    )
    pages = [
        make.make_result_page(fetch_id, make.make_json_html([ad]), operation=operation)
        for fetch_id, operation in enumerate(("rent", "sale"))
    ]
    assert collect_fetch_reasons(
        JsonPortal(create_dataframe(spark, schemas.RESULT_PAGES_SCHEMA, pages))
    ) == [None, "bad_posting"]


@pytest.mark.parametrize("ending", [',"x":1', ',"complete":true} garbage'])
def test_all_sources_reject_json_with_trailing_content(spark, ending):
    def create_malformed_df(schema: str, row: dict, *valid_rows: dict):
        return create_dataframe(
            spark, schema, [row | {"body": row["body"] + ending}, *valid_rows]
        )

    searches_df = create_malformed_df(
        schemas.API_SEARCHES_SCHEMA, make.make_api_search(1)
    )
    items_df = create_malformed_df(
        schemas.API_ITEMS_SCHEMA, make.make_api_response(2, 1, [make.make_api_item()])
    )
    assert collect_fetch_reasons(ApiPortal(searches_df, items_df)) == [
        "unreadable",
        "unreadable",
    ]
    assert api_searches.plan_id_batches(searches_df).isEmpty()
    assert collect_fetch_reasons(
        JsonPortal(create_result_pages_df(spark, make.make_json_html(f"[]{ending}")))
    ) == ["unreadable"]
    assert commands.extract_messages(
        create_malformed_df(schemas.BOT_MESSAGES_SCHEMA, make.make_update(1, "/ayuda"))
    ).isEmpty()
    quotes_df = create_malformed_df(
        schemas.FX_QUOTES_SCHEMA,
        make.make_fx_quote(make.BASE_TIMESTAMP, 999),
        make.make_fx_quote(make.BASE_TIMESTAMP.replace(hour=9), 100),
    )
    assert rates.get_latest_rate(quotes_df) == 100


def test_cards_are_extracted_from_truncated_and_misnested_html(spark, tmp_path):
    valid_html = make.make_card_html([make.make_card("/1"), make.make_card("/2")])
    pages = [
        valid_html.replace("</p>", "").replace("</li>", ""),
        valid_html.replace("</div></a>", "</a></div></span>"),
        valid_html[: valid_html.rindex("2 amb.") + 3],
        valid_html[: valid_html.rindex("card__address")],
    ]
    data_dir = write_tables(
        tmp_path,
        card_pages=[
            make.make_result_page(*indexed_page) for indexed_page in enumerate(pages)
        ],
    )
    actual = collect_sorted_tuples(
        extract_cards_from_broken_html(spark, data_dir),
        "fetch_id",
        "pos",
        "price",
        "rooms",
        "address",
    )
    expected_keys = [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 2), (3, 1)]
    assert actual == [(*key, 1000, 2, "Heleril 1") for key in expected_keys]


def test_per_card_validation_matches_per_page_validation_on_valid_pages(
    spark, sample_dir
):
    expected = collect_sorted_tuples(extract_card_postings(spark, sample_dir))
    valid_fetch_ids = {row[0] for row in expected}
    recovered = collect_sorted_tuples(extract_cards_from_broken_html(spark, sample_dir))
    assert [row for row in recovered if row[0] in valid_fetch_ids] == expected


def test_malformed_pages_lose_data_only_when_truncated(spark, sample_dir):
    # Simulate missing, misnested and unmatched end tags, and a download truncated at 90%.
    corruption_expr = """CASE pmod(fetch_id, 4)
        WHEN 0 THEN regexp_replace(html, '</(?:p|li)>', '')
        WHEN 1 THEN replace(html, '</span></li>', '</li></span>')
        WHEN 2 THEN replace(html, '</h2>', '</h3></em></table>')
        ELSE left(html, int(0.9 * length(html)))
    END AS html"""
    malformed_pages_df = read_table(spark, sample_dir, "card_pages").selectExpr(
        "* EXCEPT (html)", corruption_expr
    )
    expected_df = extract_cards_from_broken_html(spark, sample_dir)
    expected = {row[:2]: row for row in collect_sorted_tuples(expected_df)}
    recovered = {
        row[:2]: row
        for row in collect_sorted_tuples(
            crawls.extract_valid_postings(CardPortal(malformed_pages_df).fetches()),
            *expected_df.columns,
        )
    }
    assert len(recovered) > 0.95 * len(expected)
    for (fetch_id, pos), card in expected.items():
        may_be_truncated = fetch_id % 4 == 3 and (fetch_id, pos + 1) not in recovered
        assert may_be_truncated or recovered[fetch_id, pos] == card
