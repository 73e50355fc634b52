"""Test queries against hand-computed results on small synthetic datasets covering boundary values and ties."""

from datetime import date, datetime

import pytest

from casaflow.plans.catalog import QUERIES
from tests import builders as make
from tests.support import assert_same_rows, collect_sorted_tuples, write_tables

BASE_URL = "https://portal-a.example"


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, *columns, **tables: collect_sorted_tuples(
        QUERIES[name](spark, write_tables(tmp_path, **tables)), *columns
    )


def make_weekly_pages(*crawls: list[dict] | None) -> list[dict]:
    """Build one rental result page per weekly crawl, starting May 1. None represents a failed fetch."""
    return [
        make.make_result_page(
            week, ads and make.make_json_html(ads), crawl_date=make.date_for_week(week)
        )
        for week, ads in enumerate(crawls)
    ]


def test_time_on_market_ignores_failed_crawls(run):
    single_crawl_ad, relisted_ad, late_ad = (
        make.make_json_ad(url) for url in ("/once", "/back", "/late")
    )
    pages = make_weekly_pages(
        [single_crawl_ad, single_crawl_ad, relisted_ad],
        None,
        [late_ad],
        [relisted_ad, late_ad],
        [late_ad],
        None,
    )
    pages.append(
        make.make_result_page(
            9,
            make.make_json_html([single_crawl_ad]),
            operation="sale",
            crawl_date=make.date_for_week(1),
        )
    )
    assert run("time_on_market", json_pages=pages) == [
        (
            0,
            "rent",
            f"{BASE_URL}/back",
            make.date_for_week(0),
            make.date_for_week(3),
            2,
            1,
            make.date_for_week(4),
            28,
        ),
        (
            0,
            "rent",
            f"{BASE_URL}/late",
            make.date_for_week(2),
            make.date_for_week(4),
            3,
            0,
            None,
            14,
        ),
        (
            0,
            "rent",
            f"{BASE_URL}/once",
            make.date_for_week(0),
            make.date_for_week(0),
            1,
            0,
            make.date_for_week(2),
            14,
        ),
        (
            0,
            "sale",
            f"{BASE_URL}/once",
            make.date_for_week(1),
            make.date_for_week(1),
            1,
            0,
            None,
            0,
        ),
    ]


def test_valuation_backtest_uses_prior_months_and_inclusive_surface_range(run):
    def make_ad(created_on: date, surface: float, price: int, **overrides) -> dict:
        return make.make_history_row(
            created_on=created_on, surface_total=surface, price=price, **overrides
        )

    january = date(2020, 1, 31)
    february = date(2020, 2, 1)
    # Both comparables for 50.9 m² lie on the surface range bounds; their mean price of 119.5 rounds to 120.
    history = [
        make_ad(january, 40, 100),
        make_ad(january, 60, 139),
        make_ad(january, 39.5, 9000),
        make_ad(january, 60.5, 9000),
    ]
    history += [
        make_ad(january, 50, 9000, rooms=4),
        make_ad(january, 50, 9000, operation_type="Alquiler"),
    ]
    # The relative errors are 0, exactly 1/5, 1/4 and 1/2.
    history += [make_ad(february, 50.9, price) for price in (120, 100, 160, 80)]
    history += [
        make_ad(february, 9.5, 100),
        make_ad(february, 2000.5, 100),
        make_ad(february, 50, 0),
    ]
    history += [
        make_ad(february, surface, 100, currency="ARS") for surface in (10, 2000)
    ]
    expected = [("Miraluz", "ARS", 2, 0, 0, None), ("Miraluz", "USD", 9, 4, 2, 0.225)]
    assert_same_rows(run("valuation_backtest", property_history=history), expected)


def test_saved_searches_alert_once_per_new_ad_only_after_request_date(run):
    pages = make_weekly_pages(
        [make.make_json_ad("/old", 500)],
        [
            make.make_json_ad("/old", 1),
            make.make_json_ad("/a", 70),
            make.make_json_ad("/B", 70, "ARS"),
            make.make_json_ad("/0", 0),
        ],
        [make.make_json_ad("/a", 2), make.make_json_ad("/on-request", 0)],
    )
    timestamps = [
        datetime(2023, 4, 30, 23, 59),
        datetime(2023, 5, 8),
        datetime(2023, 5, 15),
    ]
    searches = [
        {"requested_at": timestamp, "operacion": "Alquiler"} for timestamp in timestamps
    ]
    searches += [searches[0] | {"ambientes": 3}, searches[0] | {"operacion": "venta"}]
    requests = [
        {"request_id": request_id, "command": "buscar", **search}
        for request_id, search in enumerate(searches)
    ]
    assert run("saved_search_alerts", json_pages=pages, batch_requests=requests) == [
        (0, make.date_for_week(0), 1, f"{BASE_URL}/old", 500),
        (0, make.date_for_week(1), 3, f"{BASE_URL}/B", 70),
        (0, make.date_for_week(2), 1, f"{BASE_URL}/on-request", 0),
        (1, make.date_for_week(2), 1, f"{BASE_URL}/on-request", 0),
    ]


def test_rental_yield_uses_median_usd_prices(run):
    rents = [(400, "USD"), (50_000, "ARS"), (600, "USD"), (9000, "USD"), (0, "USD")]
    listings = [
        make.make_live_row(operation="rent", price=price, currency=currency)
        for price, currency in rents
    ]
    listings += [
        make.make_live_row(price=price) for price in (110_000, 110_000, 500_000, -1)
    ]
    for overrides in ({"rooms": 0}, {"neighborhood": ""}):
        listings += [
            make.make_live_row(operation=operation, **overrides)
            for operation in ("rent", "sale")
        ]
    listings += [
        make.make_live_row(rooms=3),
        make.make_live_row(operation="rent", neighborhood="miraluz"),
    ]
    actual = run(
        "rental_yield",
        live_listings=listings,
        fx_quotes=[make.make_fx_quote(make.BASE_TIMESTAMP, 100)],
    )
    assert_same_rows(actual, [("Miraluz", 2, 4, 3, 550.0, 110_000.0, 0.06)])


def test_crawl_plan_includes_all_offsets_for_unsearched_neighborhood(run):
    listings = [
        make.make_live_row(neighborhood=name)
        for name in (" Peñón Ü*~ç ", "Penon U*~ç", " ", "norte")
    ]
    searches = [
        make.make_api_search(1, total=900),
        make.make_api_search(2, total=60, crawl_date=make.date_for_week(1)),
    ]
    actual = run("plan_new_crawl", live_listings=listings, api_searches=searches)
    url_template = (
        "https://portal-c.example/sites/MLA/search?category=MLA1473&q={}&offset={}"
    )
    assert actual[0] == (
        0,
        "rent",
        None,
        None,
        f"{BASE_URL}/casas-departamentos-ph-alquiler-capital-federal.html",
    )
    assert actual[4:] == [
        *(
            (
                2,
                "rent",
                "Penon U*~ç",
                offset,
                url_template.format("Penon%20U%2A~%C3%A7", offset),
            )
            for offset in range(0, 1001, 50)
        ),
        *(
            (2, "rent", "norte", offset, url_template.format("norte", offset))
            for offset in (0, 50)
        ),
    ]
