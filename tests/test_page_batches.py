"""Tests that Arrow batches of HTML pages stay within a few megabytes for any partition size. All pages are synthetic."""

import weakref
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from casaflow.functions.markup import with_parsed_html
from casaflow.plans import crawls
from tests.support import collect_sorted_tuples, write_tables

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
FIRST_DAY = date(2024, 1, 1)
SECOND_DAY = date(2024, 1, 2)


@pytest.fixture
def small_workers(monkeypatch, settings):
    """Use Spark's default batch limit and make Arrow UDFs fail if a batch exceeds 8 MB, excluding its last page."""
    original_arrow_udf = arrow_udf

    def make_size_limited_udf(func, return_type):
        def wrapper(pages: pa.Array) -> pa.Array:
            if pages[:-1].nbytes > 8_000_000:
                raise MemoryError(f"a batch of {pages.nbytes} bytes")
            return func(pages)

        return original_arrow_udf(wrapper, return_type)

    settings({MAX_BATCH_BYTES_KEY: "64m"})
    monkeypatch.setattr(F, "arrow_udf", make_size_limited_udf)


def page(
    fetch_id: int,
    listing_id: int,
    price: int,
    crawl_date: date = FIRST_DAY,
    padding: int = 150_000,
) -> dict:
    html = f"""<!--{"x" * padding}--><div class="listing__item"><a href="/{listing_id}"></a>
        <p class="card__price"><span class="card__currency">USD</span>{price}</p>
        <p class="card__address">Calle 1</p><p class="card__title--primary">Centro</p></div>"""
    return {
        "fetch_id": fetch_id,
        "crawl_date": crawl_date,
        "operation": "sale",
        "html": html,
    }


def test_price_history_is_built_from_small_batches(spark, tmp_path, small_workers):
    pages = [page(i, i, 100) for i in range(200)] + [
        page(200 + i, i, 90, SECOND_DAY) for i in range(200)
    ]
    history_df = crawls.posting_price_history(
        spark, write_tables(tmp_path, card_pages=pages)
    )
    assert collect_sorted_tuples(
        history_df,
        "int(substring_index(url, '/', -1))",
        "valid_from",
        "valid_to",
        "price",
    ) == [
        (i, *version)
        for i in range(200)
        for version in ((FIRST_DAY, SECOND_DAY, 100), (SECOND_DAY, None, 90))
    ]


def test_cards_are_parsed_in_small_batches_without_truncating_oversized_page(
    spark, tmp_path, small_workers
):
    pages = [
        page(i, i, i + 1, padding=9_000_000 if i == 7 else 150_000) for i in range(400)
    ]
    postings_df = crawls.extract_card_postings(
        spark, write_tables(tmp_path, card_pages=pages)
    )
    assert collect_sorted_tuples(postings_df, "fetch_id", "pos", "price") == [
        (i, 1, i + 1) for i in range(400)
    ]


def test_lower_session_batch_limit_is_preserved(spark, tmp_path, settings):
    settings({MAX_BATCH_BYTES_KEY: "1k"})
    postings_df = crawls.extract_card_postings(
        spark, write_tables(tmp_path, card_pages=[page(1, 1, 5), page(2, 2, 6)])
    )
    assert collect_sorted_tuples(postings_df, "fetch_id", "price") == [(1, 5), (2, 6)]
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1k"


def test_parse_results_in_memory_stay_bounded_when_batch_limit_is_raised_later(
    spark, settings
):
    class ParseResult(dict):
        """Dict subclass that supports weak references, unlike a plain dict."""

    result_refs = []

    def parse_page(tree) -> ParseResult:
        result = ParseResult(
            text=tree.text(tree.root),
            held=sum(ref() is not None for ref in result_refs),
        )
        result_refs.append(weakref.ref(result))
        return result

    pages_df = spark.range(1001, numPartitions=1).selectExpr(
        "id", "if(id % 100 < 40, NULL, concat('<p>', id)) AS html"
    )
    parsed_df = with_parsed_html(
        pages_df,
        "reading",
        "html",
        parse_page,
        pa.struct({"text": pa.string(), "held": pa.int64()}),
    )
    settings({MAX_BATCH_BYTES_KEY: "64m"})
    actual = collect_sorted_tuples(
        parsed_df, "id", "reading.text", "coalesce(reading.held, 0)"
    )
    assert [row[:2] for row in actual] == [
        (n, None if n % 100 < 40 else str(n)) for n in range(1001)
    ]
    assert max(retained_count for *_, retained_count in actual) < 20
