"""Queries that answer chat messages and batch search and valuation requests."""

from pyspark.sql import DataFrame, SparkSession

from casaflow.jobs.chat import ChatResponder
from casaflow.operators import (
    budget,
    commands,
    comparables,
    crawls,
    nearest,
    search,
    suggestions,
    usage,
    valuation,
)
from casaflow.operators.rates import get_latest_rate
from casaflow.scratch import materialised, new_scratch_path
from casaflow.sources.csv_exports import csv_table
from casaflow.sources.inputs import all_portals, read_table, table_path
from casaflow.warehouse import Warehouse


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.select_search_requests(read_table(spark, data_dir, "batch_requests"))


def _read_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparables.select_valuation_requests(
        read_table(spark, data_dir, "batch_requests")
    )


def parse_bot_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every chat message into its chat id, command, action and arguments."""
    return (
        commands.parse_updates(read_table(spark, data_dir, "bot_messages"))
        .filter("chat_id IS NOT NULL")
        .drop("ts")
    )


def answer_search_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply to every well-formed search message with its top ten live listings by listed price."""
    responder = ChatResponder.for_folders(
        spark, data_dir, new_scratch_path(spark, "chat")
    )
    responder.answer_searches(table_path(data_dir, "bot_messages"))
    return responder.outbox.read().drop("action")


def answer_valuation_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply to every well-formed valuation message with the estimated value in ARS and USD."""
    responder = ChatResponder.for_folders(
        spark, data_dir, new_scratch_path(spark, "chat")
    )
    responder.answer_valuations(table_path(data_dir, "bot_messages"))
    return responder.outbox.read().drop("action")


def answer_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every chat update and return its outcome and reply, if any."""
    responder = ChatResponder.for_folders(
        spark, data_dir, new_scratch_path(spark, "chat")
    )
    responder.answer_all(table_path(data_dir, "bot_messages"))
    return responder.outcomes()


def load_refresh_and_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending exports, refresh all portals, then process every chat update and return its outcome."""
    warehouse = Warehouse(spark, data_dir, new_scratch_path(spark, "warehouse"))
    warehouse.update_and_answer(csv_table(spark, table_path(data_dir, "listing_files")))
    return warehouse.desk().outcomes()


def batch_search_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matches for each search, ranked by listed price."""
    hits = search.find_top_hits(
        _read_searches(spark, data_dir), read_table(spark, data_dir, "live_listings")
    )
    return hits.selectExpr("request_id", "hit_no", *search.HIT_COLUMNS)


def batch_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count for each search, with the reason for any empty result."""
    match_counts = search.with_outcomes(
        _read_searches(spark, data_dir), read_table(spark, data_dir, "live_listings")
    )
    return match_counts.selectExpr("request_id", "matches", "outcome")


def empty_search_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search with no results, suggest the single filter whose removal yields the most matches."""
    hints = search.suggest_filter_relaxations(
        _read_searches(spark, data_dir), read_table(spark, data_dir, "live_listings")
    )
    return hints.selectExpr("request_id", "dropped_filter", "matches")


def budget_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest homes within each search's budget, across both currencies."""
    rate = get_latest_rate(read_table(spark, data_dir, "fx_quotes"))
    hits = budget.find_largest_affordable(
        _read_searches(spark, data_dir),
        read_table(spark, data_dir, "live_listings"),
        rate,
    )
    return hits.selectExpr("request_id", "hit_no", "url", "total_surf", "price_ars")


def saved_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, return the matching listings first seen in each subsequent crawl."""
    postings = crawls.extract_postings(
        crawls.read_fetches(all_portals(spark, data_dir))
    )
    return search.build_alerts(_read_searches(spark, data_dir), postings)


def search_demand_vs_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare search demand with listing supply by operation and neighborhood."""
    return search.compare_demand_and_supply(
        _read_searches(spark, data_dir), read_table(spark, data_dir, "live_listings")
    )


def location_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely neighborhood for each misspelt or unaccented location."""
    requests = read_table(spark, data_dir, "batch_requests")
    return suggestions.suggest_locations(
        requests, read_table(spark, data_dir, "live_listings")
    )


def comparable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean comparable price per request and currency. Also registers the `estimate_value` SQL function."""
    history = read_table(spark, data_dir, "property_history")
    valuation.register_sql_function(history)
    prices = valuation.compute_comparable_prices(
        _read_valuations(spark, data_dir), valuation.price_cells(history)
    )
    return prices.selectExpr("request_id", "currency", "comparables", "estimated_value")


def batch_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each requested home's value in ARS and USD at the latest exchange rate."""
    cells = valuation.price_cells(read_table(spark, data_dir, "property_history"))
    rate = get_latest_rate(read_table(spark, data_dir, "fx_quotes"))
    estimates = valuation.with_valuations(
        _read_valuations(spark, data_dir), cells, rate
    )
    return estimates.selectExpr("request_id", "comparables", "value_ars", "value_usd")


def forgiving_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each requested home's value after correcting the location spelling and property type casing."""
    history = read_table(spark, data_dir, "property_history")
    corrected = suggestions.with_corrected_locations(
        _read_valuations(spark, data_dir), history.filter(comparables.SALE_FILTER)
    )
    normalised = materialised(
        valuation.normalise_property_types(corrected), "corrected-requests"
    )
    rate = get_latest_rate(read_table(spark, data_dir, "fx_quotes"))
    estimates = valuation.with_valuations(
        normalised, valuation.price_cells(history), rate
    )
    return estimates.selectExpr(
        "request_id", "ubicacion", "tipo", "comparables", "value_ars", "value_usd"
    )


def approx_comparable_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median price of each request's comparables, which is robust to placeholder prices."""
    history = read_table(spark, data_dir, "property_history")
    medians = valuation.compute_comparable_medians(
        _read_valuations(spark, data_dir), history
    )
    return medians.selectExpr("request_id", "currency", "comparables", "median_price")


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five historical sale listings closest in size to each home being valued."""
    closest = nearest.nearest_comparables(
        _read_valuations(spark, data_dir),
        read_table(spark, data_dir, "property_history"),
    )
    return closest.selectExpr(
        "request_id", "hit_no", "created_on", "surface_total", "price", "currency"
    )


def approx_active_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of daily, weekly and monthly active chats."""
    return usage.estimate_active_chats(
        commands.extract_messages(read_table(spark, data_dir, "bot_messages"))
    )


def approx_frequent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent searches, whose results are worth caching."""
    return usage.find_frequent_searches(_read_searches(spark, data_dir))
