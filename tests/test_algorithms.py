"""Check operators that use specialized distributed algorithms against naive reference implementations."""

import math
import statistics
from collections import defaultdict
from datetime import date
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from casaflow import schemas
from casaflow.operators import (
    addresses,
    budget,
    clipping,
    commands,
    duplicates,
    price_index,
    running,
    search,
    valuation,
)
from casaflow.operators.components import connected_components
from casaflow.operators.medians import compute_exact_medians
from casaflow.operators.price_index import compute_repeat_listing_index
from casaflow.sources.inputs import read_table
from tests import builders as make
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    records,
    collect_sorted_tuples,
)


def test_exact_medians(spark):
    rng = Random(0)
    groups = {
        "one": [3.0],
        "far apart": [-1e30, 1e9],
        "ties": [1.0] * 50 + [2.0] * 50,
        "one bucket": [1 + rng.random() / 1e6 for _ in range(400)],
        "one fine bucket": [1 + rng.random() / 1e12 for _ in range(400)],
        "wide": [
            rng.lognormvariate(0, 5) * rng.choice([-1, 1, 1]) for _ in range(1001)
        ],
        "some unknown": [None, None, None, 0.0, 4.0, 5.0],
        "all unknown": [None],
    }
    df = create_dataframe(
        spark,
        "name string, x double",
        [{"name": name, "x": x} for name in groups for x in groups[name]],
    )
    non_null_values = {
        name: [x for x in values if x is not None] for name, values in groups.items()
    }
    assert collect_sorted_tuples(
        compute_exact_medians(df, ["name"], "x", total="sum(copies)")
    ) == sorted(
        (
            name,
            len(values),
            len(groups[name]),
            statistics.median(values) if values else None,
        )
        for name, values in non_null_values.items()
    )


def test_running_kth_smallest_keeps_state_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = Random(0)
    rows = [
        (position, rng.choice(["a", "b", None]), rng.randrange(40) - position // 9)
        for position in range(200)
    ]
    df = create_dataframe(
        spark,
        "turn int, key string, value bigint",
        [dict(zip(("turn", "key", "value"), r)) for r in rows],
    )

    def get_third_smallest_before(position: int, key: str | None) -> int | None:
        return [
            *sorted(value for _, row_key, value in rows[:position] if row_key == key),
            None,
            None,
            None,
        ][2]

    expected = [
        (position, key, value, get_third_smallest_before(position, key))
        for position, key, value in rows
    ]
    assert (
        collect_sorted_tuples(
            running.with_running_kth_smallest(df, ["key"], [df["turn"]], "value", 3)
        )
        == expected
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    nodes = Random(0).sample(range(10_000), 700)
    chain = nodes[:300]
    star = nodes[300:650]
    cycle = nodes[650:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        *pairwise(cycle + cycle[:2]),
    ]
    result_df = connected_components(
        create_dataframe(
            spark, "node int, other int", [{"node": a, "other": b} for a, b in edges]
        )
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    )


def test_large_duplicate_group_is_clustered_without_pairwise_comparison(spark):
    listings = [
        make.make_live_row(url=f"u{i:05}", page=i % 3, total_surf=50 + i % 7)
        for i in range(30_000)
    ]
    clusters_df = duplicates.find_duplicate_clusters(
        create_dataframe(spark, schemas.LIVE_LISTINGS_SCHEMA, listings)
    )
    assert collect_sorted_tuples(
        clusters_df.groupBy("cluster_url", "cluster_size").count()
    ) == [("u00000", 30_000, 30_000)]


def test_clipping_matches_reference_when_all_cutoffs_fall_inside_a_bin(spark, odd_dir):
    clipped_df = clipping.clipped_price_per_m2(
        read_table(spark, odd_dir, "property_history"), bins_per_unit=0
    )
    assert_matches_sql(clipped_df, "clipped_price_per_m2", odd_dir)


@pytest.mark.parametrize("fetched_links", [0, price_index.MAX_FETCHED_LINKS])
def test_repeat_listing_index_matches_regression_on_individual_pairs(
    spark, monkeypatch, fetched_links
):
    monkeypatch.setattr(price_index, "MAX_FETCHED_LINKS", fetched_links)
    rng = Random(0)
    observations = [
        (rng.randrange(40), rng.randint(2, 8), rng.uniform(1e4, 1e6))
        for _ in range(150)
    ]
    disconnected_observations = [(100, 10, 1e5), (100, 11, 2e5), (101, 1, 1e5)]
    listings = [
        make.make_raw_listing(
            listing_id=listing_id, created_on=f"2020-{month:02}-09", price=price
        )
        for listing_id, month, price in observations + disconnected_observations
    ]
    excluded_cases = [
        {"price": math.nan},
        {"price": 9999.0},
        {"created_on": "2020-3-4"},
        {"currency": "ARS"},
        {"l2": None},
    ]
    listings_df = create_dataframe(
        spark,
        schemas.RAW_LISTINGS_SCHEMA,
        listings + [make.make_raw_listing(**overrides) for overrides in excluded_cases],
    )

    log_prices = defaultdict(list)
    for listing_id, month, price in observations:
        log_prices[listing_id, month].append(math.log(price))
    pairs = [
        (before, after)
        for before, after in pairwise(sorted(log_prices))
        if before[0] == after[0]
    ]
    design_matrix = np.array(
        [
            [(month == end[1]) - (month == start[1]) for month in range(2, 9)]
            for start, end in pairs
        ]
    )
    log_price_diffs = [
        np.mean(log_prices[after]) - np.mean(log_prices[before])
        for before, after in pairs
    ]
    month_effects = [0, *np.linalg.lstsq(design_matrix[:, 1:], log_price_diffs)[0]]
    expected = [
        (
            date(2020, 2 + i, 1),
            np.count_nonzero(design_matrix[:, i]),
            100 * math.exp(effect),
        )
        for i, effect in enumerate(month_effects)
    ]
    assert_same_rows(
        collect_sorted_tuples(compute_repeat_listing_index(listings_df)), expected
    )
    assert compute_repeat_listing_index(
        listings_df.filter("listing_id = 101")
    ).isEmpty()


def test_repeat_listing_index_handles_chain_of_twenty_thousand_months(spark):
    months = [
        date(year, month, 1) for year in range(100, 1767) for month in range(1, 13)
    ]
    prices = [100_000.0 + 1000 * (i % 50) for i in range(len(months))]
    listings = [
        make.make_raw_listing(created_on=month.isoformat(), price=price)
        for month, price in zip(months, prices)
    ]
    actual = collect_sorted_tuples(
        compute_repeat_listing_index(
            create_dataframe(spark, schemas.RAW_LISTINGS_SCHEMA, listings)
        )
    )
    assert [row[0] for row in actual] == months
    assert [row[2] for row in actual] == pytest.approx(
        [price / 1000 for price in prices], rel=1e-7
    )


def test_single_search_matches_batch_search(spark, odd_dir):
    listings_df = read_table(spark, odd_dir, "live_listings")
    request = {"operacion": "venta", "ubicacion": "Miraluz", "tipo": "casa"}
    batch_df = search.find_top_hits(
        search.with_search_keys(
            create_dataframe(spark, schemas.BATCH_REQUESTS_SCHEMA, [request])
        ),
        listings_df,
    )
    single_df = search.search(
        listings_df, "sale", neighborhood="Miraluz", property_type="casa", rooms=None
    )
    assert records(single_df) == records(
        batch_df.orderBy("hit_no").select(single_df.columns)
    )
    with pytest.raises(ValueError, match="colour"):
        search.search(listings_df, "sale", colour="red")


def test_sql_function_matches_batch_estimate(spark, odd_dir):
    history_df = read_table(spark, odd_dir, "property_history")
    valuation.register_sql_function(history_df)
    cases = {
        "'Miraluz'": {},
        "'Miraluz', surface => 30": {"superficie": 30},
        "'Miraluz', 2, 'PH', 73": {"ambientes": 2, "tipo": "PH", "superficie": 73},
    }
    requests = [
        {"command": sql_args, "ubicacion": "Miraluz"} | fields
        for sql_args, fields in cases.items()
    ]
    batch_df = valuation.compute_comparable_prices(
        create_dataframe(spark, schemas.BATCH_REQUESTS_SCHEMA, requests),
        valuation.price_cells(history_df),
    )
    sql_rows = [
        (sql_args, *row)
        for sql_args in cases
        for row in spark.sql(f"SELECT * FROM estimate_value({sql_args})").collect()
    ]
    assert sorted(sql_rows) == collect_sorted_tuples(
        batch_df, "command", "currency", "comparables", "estimated_value"
    )


def test_budget_search_avoids_pairwise_comparison_on_dense_prices(spark):
    count, min_price = 30_000, 10**9
    listings = [
        make.make_live_row(total_surf=i, price=min_price + i, currency="ARS")
        for i in range(count)
    ]
    requests = [
        {"request_id": i, "operacion": "venta", "precio": min_price + i}
        for i in range(count)
    ]
    searches_df = search.with_search_keys(
        create_dataframe(spark, schemas.BATCH_REQUESTS_SCHEMA, requests)
    )
    hits_df = budget.find_largest_affordable(
        searches_df,
        create_dataframe(spark, schemas.LIVE_LISTINGS_SCHEMA, listings),
        500.0,
    )
    assert collect_sorted_tuples(
        hits_df, "count(*)", "bool_and(total_surf = request_id + 1 - hit_no)"
    ) == [(10 * count - 45, True)]


def test_missing_exchange_rate_yields_null_valuations_and_no_budget_hits(spark):
    request = {"operacion": "venta", "ubicacion": "Miraluz", "precio": 10**6}
    requests_df = create_dataframe(spark, schemas.BATCH_REQUESTS_SCHEMA, [request])
    cells_df = valuation.price_cells(
        create_dataframe(
            spark,
            schemas.PROPERTY_HISTORY_SCHEMA,
            [make.make_history_row(currency="ARS")],
        )
    )
    valuations_df = valuation.with_valuations(requests_df, cells_df, None)
    assert collect_sorted_tuples(
        valuations_df, "comparables", "value_ars", "value_usd"
    ) == [(1, None, None)]
    listings_df = create_dataframe(
        spark, schemas.LIVE_LISTINGS_SCHEMA, [make.make_live_row(currency="ARS")]
    )
    assert budget.find_largest_affordable(
        search.with_search_keys(requests_df), listings_df, None
    ).isEmpty()


def test_adversarial_commands_are_parsed_in_linear_time(spark):
    # Synthetic chat messages designed to cause catastrophic backtracking or a stack overflow in a regex.
    texts = [
        "/buscar" + " a=b" * 200_000 + "!",
        "/buscar tipo=x" + " " * 1_000_000 + "y=z=",
        "/buscar " + ",".join(f"k{i}=1" for i in range(100_000)) + ",tipo=a,tipo=PH",
    ]
    updates_df = create_dataframe(
        spark,
        schemas.BOT_MESSAGES_SCHEMA,
        [make.make_update(*id_and_text) for id_and_text in enumerate(texts)],
    )
    assert collect_sorted_tuples(
        commands.parse_updates(updates_df), "event_id", "command", "tipo", "other_keys"
    ) == [
        (0, "default", None, 0),
        (1, "buscar", None, 0),
        (2, "buscar", "PH", 100_000),
    ]


ADDRESSES = {
    "Av. Ñandú 1250": ("avenida", "nandu", 1250, 1200, None, "building", "nandu:1250"),
    "AVENIDA NANDU, 1250, Piso 10": (
        "avenida",
        "nandu",
        1250,
        1200,
        10,
        "building",
        "nandu:1250",
    ),
    "Ñandú  Nº 1250 3° B ": (None, "nandu", 1250, 1200, 3, "building", "nandu:1250"),
    "Ñandú 1.250 PB": (None, "nandu", 1250, 1200, 0, "building", "nandu:1250"),
    "Ñandú 1250 Sala con pisos de roble, piso 4 con sol": (
        None,
        "nandu",
        1250,
        1200,
        4,
        "building",
        "nandu:1250",
    ),
    "Pje. D’Orza 7 2do piso": ("pasaje", "d'orza", 7, 0, 2, "building", "dorza:7"),
    "Av. 9 de Julio 1020": (
        "avenida",
        "9 de julio",
        1020,
        1000,
        None,
        "building",
        "9dejulio:1020",
    ),
    "Calle 14 350": ("calle", "14", 350, 300, None, "building", "14:350"),
    "Heleril 100 depto B piso 5": (
        None,
        "heleril",
        100,
        100,
        5,
        "building",
        "heleril:100",
    ),
    "Heleril 100, Torre Norte, piso 5": (
        None,
        "heleril",
        100,
        100,
        5,
        "building",
        "heleril:100",
    ),
    "Piso 3, Heleril 100": (None, "heleril", 100, 100, 3, "building", "heleril:100"),
    "Depto 4, Heleril 100": (
        None,
        "heleril",
        100,
        100,
        None,
        "building",
        "heleril:100",
    ),
    "Heleril 100A": (None, "heleril", 100, 100, None, "building", "heleril:100"),
    "Heleril 12 piso 3": (None, "heleril", 12, 0, 3, "building", "heleril:12"),
    "Ruta 8 1200": (None, "ruta 8", 1200, 1200, None, "building", "ruta8:1200"),
    "Ruta 8": (None, "ruta 8", None, None, None, "street", None),
    "Gral. Paz 100": (
        None,
        "general paz",
        100,
        100,
        None,
        "building",
        "generalpaz:100",
    ),
    "General Paz 100": (
        None,
        "general paz",
        100,
        100,
        None,
        "building",
        "generalpaz:100",
    ),
    "Avalos al 2700": (None, "avalos", None, 2700, None, "block", None),
    "Calle Orzovento s/n": ("calle", "orzovento", None, None, None, "street", None),
    "Consultar dirección": (None, None, None, None, None, "unknown", None),
    "": (None, None, None, None, None, "unknown", None),
}


def test_addresses_are_parsed_into_canonical_components(spark):
    parsed_df = addresses.standardise_addresses(
        create_dataframe(
            spark, "address string", [{"address": text} for text in ADDRESSES]
        )
    )
    assert {row[0]: row[1:] for row in collect_sorted_tuples(parsed_df)} == ADDRESSES
