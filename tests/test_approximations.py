"""Compare sketch-based results with exact ones on synthetic data large enough to force approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from casaflow.plans.market import approx_price_quantiles
from casaflow.plans.requests import (
    approx_active_chats,
    approx_comparable_median,
    approx_frequent_searches,
)
from tests import builders as make
from tests.support import records, collect_sorted_tuples, write_tables


@pytest.fixture(scope="module")
def tables():
    rng = Random(0)
    history = [
        make.make_history_row(
            neighborhood=rng.choice(["Miraluz"] * 9 + [f"Lejos {rng.randrange(2000)}"]),
            rooms=rng.randint(1, 2),
            surface_total=rng.choice(
                [rng.randrange(80, 140) / 2] * 50 + [float("nan")]
            ),
            price=rng.choice([int(rng.lognormvariate(11, 1))] * 8 + [0, 9999999]),
            currency=rng.choice(["USD", "USD", "ARS"]),
        )
        for _ in range(40_000)
    ]
    valuations = [
        {
            "command": "tasar",
            "ubicacion": neighborhood,
            "ambientes": rooms,
            "superficie": surface,
        }
        for neighborhood in ("Miraluz", "Lejos 7", None)
        for rooms in (None, 1, 9)
        for surface in (None, 30, 55, 500)
    ]
    searches = [
        {
            "command": "buscar",
            "operacion": rng.choice(["venta", "VENTA", None]),
            "ubicacion": rng.choice(
                [None, f"p{int(rng.paretovariate(0.6))}", f"raro {rng.random()}"]
            ),
        }
        for _ in range(60_000)
    ]
    chat_events = [
        (rng.choice([-1, rng.randrange(20_000)]), rng.choice(range(0, 80, 2)))
        for _ in range(60_000)
    ]
    return (
        history,
        [row | {"request_id": i} for i, row in enumerate(valuations + searches)],
        chat_events,
    )


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    history, requests, chat_events = tables
    updates = [
        make.make_update(i, "hola", chat_id, day * 1440)
        for i, (chat_id, day) in enumerate(chat_events)
    ]
    updates.append(make.make_update(-1, None, minutes=1440))
    output_dir = tmp_path_factory.mktemp("many")
    return write_tables(
        output_dir,
        property_history=history,
        batch_requests=requests,
        bot_messages=updates,
    )


def test_price_quantile_rank_error_is_within_one_percent(spark, tables, data_dir):
    prices = defaultdict(list)
    for listing in sorted(tables[0], key=lambda listing: listing["price"]):
        prices[listing["neighborhood"], listing["currency"]].append(listing["price"])
    actual = records(approx_price_quantiles(spark, data_dir))
    assert len(actual) == len(prices)
    for row in actual:
        group = prices[row["neighborhood"], row["currency"]]
        assert row["listings"] == len(group) and row["p10"] <= row["p50"] <= row["p90"]
        for quantile, price in [
            (0.1, row["p10"]),
            (0.5, row["p50"]),
            (0.9, row["p90"]),
        ]:
            lower_rank = bisect_left(group, price)
            upper_rank = bisect_right(group, price)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.01) * len(group) + 1
            )
            assert upper_rank >= (quantile - 0.01) * len(group) - 1


def test_comparable_median_rank_error_is_within_two_percent(spark, tables, data_dir):
    history, requests, _ = tables
    prices = defaultdict(list)
    for request in (row for row in requests if row["command"] == "tasar"):
        for listing in history:
            if listing["neighborhood"] == request["ubicacion"] and request[
                "ambientes"
            ] in (None, listing["rooms"]):
                if (
                    request["superficie"] is None
                    or abs(listing["surface_total"] - request["superficie"]) <= 10
                ):
                    prices[request["request_id"], listing["currency"]].append(
                        listing["price"]
                    )
    actual = collect_sorted_tuples(approx_comparable_median(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in prices.items()
    }
    for request_id, currency, count, median in actual:
        assert (
            sum(price < median for price in prices[request_id, currency])
            <= 0.52 * count
        )
        assert (
            sum(price > median for price in prices[request_id, currency])
            <= 0.52 * count
        )


def test_frequent_searches_include_all_heavy_hitters_and_exclude_rare_items(
    spark, tables, data_dir
):
    searches = [row for row in tables[1] if row["command"] == "buscar"]
    exact_counts = Counter(
        (row["operacion"] and row["operacion"].lower(), row["ubicacion"], None)
        for row in searches
    )
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(approx_frequent_searches(spark, data_dir))
    }
    assert {
        search
        for search, count in exact_counts.items()
        if count >= 0.005 * len(searches)
    } <= approx_counts.keys()
    for search, estimate in approx_counts.items():
        assert exact_counts[search] >= 0.0025 * len(searches)
        assert abs(estimate - exact_counts[search]) <= 0.001 * len(searches) + 1


def test_active_chats_are_within_five_percent(spark, tables, data_dir):
    chats_by_day = defaultdict(list)
    for chat_id, day in tables[2]:
        chats_by_day[make.BASE_DATE + timedelta(days=day)].append(chat_id)
    actual = records(approx_active_chats(spark, data_dir))
    assert {row["active_on"]: row["messages"] for row in actual} == {
        day: len(chat_ids) for day, chat_ids in chats_by_day.items()
    }
    for row in actual:
        for window_days in (1, 7, 30):
            chat_ids = {
                chat_id
                for day in chats_by_day
                if 0 <= (row["active_on"] - day).days < window_days
                for chat_id in chats_by_day[day]
            }
            assert row[f"chats_{window_days}d"] == pytest.approx(
                len(chat_ids), rel=0.05
            )
