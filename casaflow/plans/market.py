"""Queries for market-wide price and supply statistics."""

from pyspark.sql import DataFrame, SparkSession

from casaflow.operators import clipping, market, price_index, rates, valuation
from casaflow.scratch import new_scratch_path
from casaflow.sources.inputs import read_table
from casaflow.sources.stored import StoredTable


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "property_history")


def _read_latest_rate(spark: SparkSession, data_dir: str) -> float | None:
    return rates.get_latest_rate(read_table(spark, data_dir, "fx_quotes"))


def history_prices_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every historical price to USD using the exchange rate as of its date."""
    return rates.with_usd_prices(
        _read_history(spark, data_dir), read_table(spark, data_dir, "fx_quotes")
    )


def monthly_price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median asking price per square metre by neighborhood and month."""
    return market.compute_monthly_price_per_m2(_read_history(spark, data_dir))


def clipped_price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each neighborhood's typical price per square metre, excluding placeholder prices and incorrect surfaces."""
    return clipping.clipped_price_per_m2(_read_history(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate asking price quantiles for each market."""
    return market.compute_price_quantiles(_read_history(spark, data_dir))


def repeat_listing_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index from listings that were published more than once."""
    return price_index.compute_repeat_listing_index(
        read_table(spark, data_dir, "raw_listings")
    )


def live_market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current supply and prices, with subtotals by operation, neighborhood and rooms."""
    return market.compute_supply_rollup(
        read_table(spark, data_dir, "live_listings"), _read_latest_rate(spark, data_dir)
    )


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross annual rental yield by neighborhood and rooms."""
    return market.rental_yield(
        read_table(spark, data_dir, "live_listings"), _read_latest_rate(spark, data_dir)
    )


def valuation_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute estimates for every combination of specified and omitted valuation arguments."""
    table = StoredTable(spark, new_scratch_path(spark, "valuation-lookup"))
    table.replace(
        valuation.build_lookup_table(
            valuation.price_cells(_read_history(spark, data_dir))
        )
    )
    return table.read()


def value_live_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value live sale listings against historical comparables to show which are underpriced or overpriced."""
    cells = valuation.price_cells(_read_history(spark, data_dir))
    estimates = valuation.estimate_listing_values(
        read_table(spark, data_dir, "live_listings"), cells
    )
    return estimates.selectExpr(
        "page",
        "url",
        "price",
        "currency",
        "comparables",
        "estimated_value",
        "price_ratio",
    )


def valuation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the valuation rule on historical sale listings, using only data from earlier months."""
    return valuation.backtest(_read_history(spark, data_dir))
