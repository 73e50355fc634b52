"""Test batch jobs under reruns, partial failures and out-of-order input."""

from datetime import datetime

import pytest

from casaflow import schemas
from casaflow.jobs import postings
from casaflow.jobs.chat import ChatResponder
from casaflow.operators import crawls
from casaflow.portals import JsonPortal
from tests import builders as make
from tests.support import create_dataframe, collect_sorted_tuples, write_tables


@pytest.fixture
def manifest(spark):
    flags = [
        ("a", False),
        ("a", None),
        ("a ", None),
        ("nothing-left", False),
        ("narrow", False),
        ("gone", False),
    ]
    return create_dataframe(
        spark,
        schemas.FILE_MANIFEST_SCHEMA,
        [{"url": url, "loaded": loaded} for url, loaded in flags],
    )


EXPECTED_LOADED_FLAGS = [
    ("a", True),
    ("a", True),
    ("a ", None),
    ("gone", False),
    ("narrow", False),
    ("nothing-left", True),
]


def portal(spark, *pages: tuple[str, int, list | None]) -> JsonPortal:
    """Build a JsonPortal with one result page per (operation, week, ads) tuple."""
    rows = [
        make.make_result_page(
            fetch_id,
            ads and make.make_json_html(ads),
            operation=operation,
            crawl_date=make.date_for_week(week),
        )
        for fetch_id, (operation, week, ads) in enumerate(pages)
    ]
    return JsonPortal(
        create_dataframe(spark, schemas.RESULT_PAGES_SCHEMA, rows), site=""
    )


def create_crawled_postings(spark, week: int, price: int):
    return crawls.extract_distinct_postings(
        portal(spark, ("rent", week, [make.make_json_ad("/1", price)])).fetches()
    )


def test_price_versions_are_independent_of_merge_order(spark, tmp_path):
    for week, price in [(0, 100), (3, 100), (1, 90), (2, 90), (1, 90)]:
        table = postings.merge_price_versions(
            create_crawled_postings(spark, week, price), str(tmp_path)
        )
    assert collect_sorted_tuples(
        table.read(), "valid_from", "valid_to", "price", "sightings"
    ) == [
        (make.date_for_week(0), make.date_for_week(1), 100, 1),
        (make.date_for_week(1), make.date_for_week(3), 90, 2),
        (make.date_for_week(3), None, 100, 1),
    ]


def test_posting_is_archived_only_once(spark, tmp_path):
    for week, price in [(0, 100), (1, 90)]:
        table = postings.archive(
            create_crawled_postings(spark, week, price), str(tmp_path)
        )
    assert collect_sorted_tuples(table.read(), "created_on", "price", "bedrooms") == [
        (make.date_for_week(0), 100, 1)
    ]


def test_incremental_runs_write_each_reply_exactly_once(spark, tmp_path):
    # The chat messages are synthetic test data.
    texts = [
        "/buscar operacion=Venta",
        "/tasar ambientes=3",
        None,
        "/tasar ubicacion=Miraluz, superficie=80",
    ]
    tables = {
        "live_listings": [
            make.make_live_row(price=1234567, property_type="PH", url="u")
        ],
        "property_history": [
            make.make_history_row(),
            make.make_history_row(price=100001),
            make.make_history_row(currency="ARS"),
        ],
        "fx_quotes": [make.make_fx_quote(datetime(2023, 1, 1), 500.5)],
    }
    for message_count in (2, 4):
        updates = [
            make.make_update(*id_and_text)
            for id_and_text in enumerate(texts[:message_count])
        ]
        data_dir = write_tables(
            tmp_path / str(message_count), bot_messages=updates, **tables
        )
        responder = ChatResponder.for_folders(spark, data_dir, f"{tmp_path}/desk")
        responder.answer_all(f"{data_dir}/bot_messages.parquet")
    assert collect_sorted_tuples(responder.outbox.read(), "event_id", "reply") == [
        (
            0,
            "Resultados de la búsqueda:\n\n- [Ph en venta en Miraluz de 2 ambientes: 1,234,567 USD](u)",
        ),
        (3, "El valor estimado de tu propiedad es 25,075,250 ARS (50,100 USD)"),
    ]
    assert collect_sorted_tuples(
        responder.unanswered.read(), "event_id", "outcome"
    ) == [(1, "bad_args"), (2, "ignored")]
