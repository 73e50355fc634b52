"""A small synthetic test dataset with many ties, duplicates, extreme values and malformed strings."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from casaflow.schemas import RAW_COLUMNS
from tests import builders as make
from tests.support import write_tables

INT_MAX = 2**31 - 1
NEIGHBORHOODS = ["Miraluz"] * 6 + [
    "Peñón",
    "Peñón",
    "penon",
    "Miraluz ",
    "El Sur",
    "Ur",
    "",
]
TEXT_FRAGMENTS = [
    *(
        "Monoambiente",
        "3 amb",
        "3amb",
        "ambos",
        "Ambientes: 4",
        "2 baños",
        "2  baños",
        "BAÑOS:\t3",
        "baño completo",
    ),
    *(
        "a 5 min",
        "45,5 m2",
        "70\nm",
        "8\u00a0m",
        "Superficie total: 90",
        "sup. total:7",
        "supx total: 6 m",
    ),
    *(
        "2 dormitorios",
        "Dormitorios: 5",
        "99999999999 m",
        "99999999999 amb",
        "1 ban\u0303o",
        "007 baños",
        "4\namb",
    ),
]
ARGUMENT_FRAGMENTS = [
    *(
        "operacion=venta",
        "operacion=ALQUILER",
        "operacion=canje",
        "ubicacion=Miraluz",
        "ubicacion=El Sur",
    )
    * 3,
    *(
        "ambientes=2",
        "ambientes=02",
        "ambientes=dos",
        "ambientes=99999999999",
        "precio=1000",
        "precio=1 0",
    ),
    *(
        "moneda=usd",
        "tipo=Casa",
        "tipo=casa",
        "superficie=50",
        "superficie=+5",
        "Tipo=PH",
        "color=rojo",
    ),
    *(
        "tipo=",
        "tipo==",
        "tipo=PH==",
        "tipo=PH =",
        "tipo= =",
        "a=b=c",
        "=x",
        " tipo = PH ",
        "urgente",
        "",
    ),
]


def _generate_raw_listing(rng: Random) -> dict:
    def generate_text() -> str | None:
        return rng.choice(
            [
                None,
                ", ".join(rng.sample(TEXT_FRAGMENTS, rng.randrange(4))),
                'el "Faro" 2 amb',
            ]
        )

    def sample_value(default, *edge_cases):
        return default if rng.random() < 0.85 else rng.choice([None, *edge_cases])

    day = f"2020-{rng.randint(1, 6):02}-1{rng.randrange(3)}"
    return make.make_raw_listing(
        listing_id=rng.choice([1, rng.randrange(60)]),
        created_on=sample_value(
            day,
            "2020-02-30",
            "2020-1-5",
            day + "\n",
            " " + day,
            "0000-01-01",
            "1500-01-01",
            "",
        ),
        l2=sample_value("Capital Federal", "capital federal"),
        l3=sample_value("Miraluz", "", "  "),
        rooms=rng.choice([None, None, 0, 1, 4, -INT_MAX - 1]),
        bedrooms=rng.choice([None, 0]),
        bathrooms=rng.choice([None, 1, 2]),
        surface_total=rng.choice([None, None, 50.0, 61.5, math.nan]),
        surface_covered=sample_value(40.25, math.nan, -0.0, 0.0),
        price=sample_value(
            rng.choice([50000.9, 60000.0]),
            math.nan,
            -0.5,
            INT_MAX + 0.5,
            INT_MAX + 1.0,
            -3e10,
        ),
        currency=sample_value(rng.choice(["USD", "ARS"]), "usd", "UYU"),
        property_type=sample_value("Casa", "PH", "Lote"),
        operation_type=sample_value("Venta", "Alquiler"),
        title=generate_text(),
        description=generate_text(),
    )


def _generate_listing_files(rng: Random) -> list[dict]:
    def generate_csv_file(url: str, columns=RAW_COLUMNS, line_terminator="\n") -> dict:
        return make.make_csv_file(
            url,
            [_generate_raw_listing(rng) for _ in range(40)],
            columns,
            line_terminator,
        )

    numeric_cases = [
        "3.0",
        "-2.9",
        "tres",
        " 3",
        "+3",
        "3.",
        ".5",
        "1e3",
        "NaN",
        "Infinity",
        "9" * 12,
        "9" * 400,
    ]
    malformed_file = generate_csv_file("damaged")
    header, _, body = malformed_file["csv_text"].partition("\n")
    malformed_file["csv_text"] = "\n".join(
        [header, "", "1,2", header, body, "," * 15, '1,"open', body]
    )
    return [
        generate_csv_file("plain"),
        generate_csv_file("plain ", ["extra", *reversed(RAW_COLUMNS)], "\r\n"),
        generate_csv_file("no-id", RAW_COLUMNS[1:]),
        generate_csv_file(
            "no-price", [column for column in RAW_COLUMNS if column != "price"]
        ),
        make.make_csv_file(
            "numbers",
            [
                make.make_raw_listing(rooms=text, price=text, listing_id=text)
                for text in numeric_cases
            ],
        ),
        make.make_csv_file("header-only", []),
        malformed_file,
        {"url": "empty", "csv_text": ""},
        {"url": "unreadable", "csv_text": None},
        generate_csv_file("unlisted"),
        generate_csv_file("unflagged"),
    ]


def _generate_manifest() -> list[dict]:
    pending_urls = "plain plain no-id no-price numbers header-only damaged empty unreadable gone".split()
    other_entries = [
        ("plain", True),
        ("plain ", None),
        ("no-id", None),
        ("no-price", True),
        ("unflagged", None),
    ]
    return [
        {"url": url, "loaded": loaded}
        for url, loaded in [*((url, False) for url in pending_urls), *other_entries]
    ]


def _generate_history_row(rng: Random) -> dict:
    edge_case_surfaces = [0.0, -5.5, 9.99, 10.0, 310.0, 2000.0, 1e9, math.nan, math.inf]
    surface = rng.randrange(38, 64) + rng.choice([0, 0, 0.25, 0.5])
    return make.make_history_row(
        created_on=date(2020, 1, 1) + timedelta(days=31 * rng.randrange(15)),
        neighborhood=rng.choice(NEIGHBORHOODS),
        rooms=rng.randint(1, 3),
        surface_total=surface if rng.random() < 0.9 else rng.choice(edge_case_surfaces),
        price=(
            rng.randrange(50000, 50004)
            if rng.random() < 0.93
            else rng.choice([0, 1, -7, 9999999, INT_MAX])
        ),
        currency=rng.choice(["USD"] * 5 + ["ARS", "EUR"]),
        property_type=rng.choice(["Casa", "PH"]),
        operation_type=rng.choice(["Venta"] * 8 + ["venta", "Alquiler"]),
    )


def _generate_live_row(rng: Random) -> dict:
    slug = rng.choice(["casa-a", "PH", "ph/x", "casas", ""])
    street = rng.choice(["Av. Ñandú", "av nandu", "AV. ÑANDÚ,", "Heleril"])
    return make.make_live_row(
        url=rng.choice(
            [
                f"https://portal-a.example/{slug}{rng.randrange(90)}",
                f"x/{rng.randrange(200)}",
            ]
        ),
        property_type=rng.choice(["CASA", "PH", "DEPARTAMENTO"]),
        price=rng.choice(
            [0, -5, 1000, 1000, 1234567, INT_MAX, *rng.sample(range(1, 3000), 6)]
        ),
        currency=rng.choice(["USD", "ARS"]),
        total_surf=rng.choice([0, INT_MAX, *rng.sample(range(30, 70), 10)]),
        rooms=rng.randrange(3),
        address=rng.choice(["", "Consultar", *[f"{street} {rng.randrange(2)}"] * 6]),
        neighborhood=rng.choice(NEIGHBORHOODS),
        page=rng.choice([0, 1, 2, 2, 5]),
        operation=rng.choice(["sale"] * 6 + ["rent"] * 4 + ["swap / let", ""]),
    )


def _generate_request(rng: Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "requested_at": make.BASE_TIMESTAMP + timedelta(days=rng.choice([-1, 0, 7])),
        "command": rng.choice(["buscar", "buscar", "tasar", "tasar", "Buscar"]),
        "operacion": rng.choice(["venta", "venta", "VENTA", "Alquiler", "canje", None]),
        "ubicacion": rng.choice(
            [
                *NEIGHBORHOODS,
                None,
                None,
                None,
                "Mraluzz",
                "Pen\u0303o\u0301n",
                "l Su",
                " ",
                "Lejos",
            ]
        ),
        "ambientes": rng.choice([None, None, 0, 1, 2]),
        "precio": rng.choice(
            [None, None, None, 1000, 0, -5, INT_MAX, *rng.sample(range(3000), 2)]
        ),
        "moneda": rng.choice([None, None, "usd", "ARS"]),
        "tipo": rng.choice([None, None, None, "Casa", "casa", "PH"]),
        "superficie": rng.choice(
            [None, -20, 0, 5000, INT_MAX, -INT_MAX - 1, *rng.sample(range(26, 76), 10)]
        ),
    }


def _generate_update(rng: Random, event_id: int) -> dict:
    command = rng.choice(
        [
            "/buscar",
            "/buscar",
            "/tasar",
            "/tasar",
            "/ayuda",
            "/Buscar",
            "hola",
            " /buscar",
        ]
    )
    arguments = rng.choice([", ", ",", ",\n"]).join(
        rng.sample(ARGUMENT_FRAGMENTS, rng.randrange(4))
    )
    text = rng.choice(
        [f"{command} {arguments}"] * 8
        + [command, command + "\n", f"{command} ubicacion=Peñón", None]
    )
    minutes = 15 * rng.randrange(400) + rng.choice([0, 0, 0.001])
    row = make.make_update(
        event_id, text, rng.choice([7, 7, -(2**40), 9]), minutes, rng.randrange(1, 20)
    )
    body = row["body"]
    return row | {
        "body": rng.choice(
            [body] * 20 + [None, body[:-1], body + "}", f"[{body}]", "", "{}"]
        )
    }


def _generate_crawl_tables(rng: Random) -> dict[str, list[dict]]:
    def generate_crawl_fields(fetch_id: int) -> dict:
        return {
            "crawl_date": make.date_for_week(fetch_id % 4),
            "operation": rng.choice(["rent", "sale"]),
            "page_no": rng.randint(1, 3),
        }

    def generate_price() -> int:
        return rng.choice([1000, 1000, 950, 951, 0, -5])

    def generate_json_page(fetch_id: int) -> dict:
        ads = [
            make.make_json_ad(
                f"/{rng.randrange(8)}",
                generate_price(),
                rng.choice(["U$S", "USD", "$"]),
            )
            for _ in range(4)
        ]
        html = make.make_json_html(
            ads + rng.choice([[]] * 6 + [[make.make_json_ad(None)]]),
            rng.choice(["41", "sin"]),
        )
        return make.make_result_page(
            fetch_id,
            rng.choice([html] * 8 + [None, html[:300]]),
            **generate_crawl_fields(fetch_id),
        )

    def generate_card_page(fetch_id: int) -> dict:
        price_html = rng.choice(
            [f'<span class="card__currency">$</span>{abs(generate_price())}'] * 9
            + ["5"]
        )
        cards = [
            make.make_card(
                f"/{rng.randrange(8)}", price_html, rng.choice(["Heleril 1", "x" * 256])
            ),
            make.make_card(),
        ]
        html = make.make_card_html(
            cards, rng.choice([("1", "4", "»"), ("150", "»"), ("1",), ("...", "»")])
        )
        return make.make_result_page(
            fetch_id, rng.choice([html] * 9 + [None]), **generate_crawl_fields(fetch_id)
        )

    def generate_api_search(search_id: int) -> dict:
        item_ids = rng.choices(["A", "B", "C", "D", None], k=rng.choice([0, 3, 45]))
        total = rng.choice([-1, 0, 100, 5000])
        offset = rng.choice([0, 0, 50])
        request_fields = {
            "crawl_date": make.date_for_week(search_id % 3),
            "term": rng.choice("xyz"),
            "result_offset": offset,
        }
        body_override = rng.choice([{}] * 6 + [{"body": None}, {"body": "{}"}])
        return (
            make.make_api_search(search_id, item_ids, total, **request_fields)
            | body_override
        )

    def generate_api_response(fetch_id: int) -> dict:
        items = [
            make.make_api_item(
                rng.choice("ABC"), rng.choice([200, 200, 404]), price=generate_price()
            )
            for _ in range(3)
        ]
        bodies = [items] * 6 + [
            [],
            None,
            "{}",
            "[{",
            [*items, make.make_api_item(price=3e9)],
        ]
        return make.make_api_response(fetch_id, rng.randrange(24), rng.choice(bodies))

    blocked_page = make.make_result_page(
        99, "<p>Blocked</p>", operation="sale", crawl_date=make.date_for_week(5)
    )
    blocked_pages = [
        blocked_page,
        blocked_page | {"fetch_id": 98, "crawl_date": make.date_for_week(4)},
    ]
    price_drop_pages = [
        make.make_result_page(
            90 + week,
            make.make_json_html([make.make_json_ad("/falling", price)]),
            crawl_date=make.date_for_week(week),
        )
        for week, price in enumerate([1000, 0, 950, 903])
    ]
    long_pagination_page = make.make_result_page(
        90,
        make.make_card_html([], ("1", "150", "»")),
        base_url="https://list.example/long",
    )
    return {
        "json_pages": [
            *map(generate_json_page, range(40)),
            *price_drop_pages,
            *blocked_pages,
        ],
        "card_pages": [*map(generate_card_page, range(30)), long_pagination_page],
        "api_searches": list(map(generate_api_search, range(20))),
        "api_items": list(map(generate_api_response, range(40))),
    }


def _generate_fx_quotes() -> list[dict]:
    return [
        make.make_fx_quote(datetime(2020, 2, 1, 9), 80),
        make.make_fx_quote(datetime(2020, 2, 1, 23, 59), 81.5),
        make.make_fx_quote(datetime(2020, 6, 5), 120.25),
        make.make_fx_quote(datetime(2020, 9, 1), 3.5),
        make.make_fx_quote(datetime(2020, 9, 2), 0),
        make.make_fx_quote(datetime(2020, 9, 3), None),
        {"fetched_at": datetime(2020, 9, 4), "body": '{"blue": {"value_sell": 999}'},
        {"fetched_at": datetime(2020, 9, 5), "body": None},
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    return write_tables(
        data_dir,
        raw_listings=[_generate_raw_listing(rng) for _ in range(600)],
        listing_files=_generate_listing_files(rng),
        file_manifest=_generate_manifest(),
        property_history=[
            row
            for _ in range(900)
            for row in [_generate_history_row(rng)] * rng.choice([1, 1, 1, 7])
        ],
        live_listings=[
            row
            for _ in range(900)
            for row in [_generate_live_row(rng)] * rng.choice([1] * 9 + [12])
        ],
        batch_requests=[
            _generate_request(rng, request_id) for request_id in range(1000)
        ],
        bot_messages=[_generate_update(rng, event_id) for event_id in range(800)],
        fx_quotes=_generate_fx_quotes(),
        **_generate_crawl_tables(rng),
    )
