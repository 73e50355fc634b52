"""Summaries of supply and prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from casaflow.frames import aggregate, with_columns
from casaflow.operators.comparables import SALE_FILTER
from casaflow.operators.medians import compute_exact_medians
from casaflow.operators.rates import usd_price_expr
from casaflow.operators.valuation import MEAN_PRICE

USD_SALE_FILTER = f"{SALE_FILTER} AND currency = 'USD'"
PRICE_GROUP_KEYS = ("neighborhood", "rooms", "property_type", "currency")

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def compute_monthly_price_per_m2(history: DataFrame) -> DataFrame:
    """Compute the median USD price per m2 by neighborhood and month, with ratios to 1 and 12 months earlier."""
    ads = history.filter(
        f"{USD_SALE_FILTER} AND price > 0 AND surface_total BETWEEN 10 AND 2000"
    )
    medians = compute_exact_medians(
        with_columns(ads, month_start="trunc(created_on, 'MONTH')"),
        ["neighborhood", "month_start"],
        "price / double(surface_total)",
    )

    def ratio_expr(lag_months: int) -> str:
        return f"""median / max(median) OVER (
            PARTITION BY neighborhood ORDER BY month_no RANGE BETWEEN {lag_months} PRECEDING AND {lag_months} PRECEDING
        )"""

    return with_columns(
        medians, month_no="12 * year(month_start) + month(month_start)"
    ).selectExpr(
        "neighborhood",
        "month_start",
        "known AS listings",
        "median AS median_per_m2",
        f"{ratio_expr(1)} AS month_ratio",
        f"{ratio_expr(12)} AS year_ratio",
    )


def compute_supply_rollup(listings: DataFrame, rate: float | None) -> DataFrame:
    """Roll up row count, distinct ads and mean USD price by operation (`depth` 1), neighborhood (2) and rooms (3)."""
    dimensions = ["operation", "neighborhood", "rooms"]
    grouping_sets = [dimensions[:depth] for depth in (1, 2, 3)]
    measures = (
        "int(3 - bit_count(grouping_id())) AS depth",
        "count(*) AS listings",
        "count(DISTINCT url) AS ads",
        "count(usd) AS priced",
        "avg(usd) AS mean_usd",
    )
    rollup = (
        with_columns(listings, usd=usd_price_expr(rate))
        .groupingSets(grouping_sets, *dimensions)
        .agg(*map(expr, measures))
    )
    return rollup.selectExpr("depth", "* EXCEPT (depth)")


def rental_yield(listings: DataFrame, rate: float | None) -> DataFrame:
    """Divide annualised median rent by median sale price per neighborhood and room count, where both exist."""
    ads = listings.filter("price > 0 AND rooms > 0 AND neighborhood != ''")
    medians = compute_exact_medians(
        ads, ["neighborhood", "rooms", "operation"], usd_price_expr(rate)
    )
    pivoted = aggregate(
        medians,
        ["neighborhood", "rooms"],
        rent_ads="max(known) FILTER (WHERE operation = 'rent')",
        sale_ads="max(known) FILTER (WHERE operation = 'sale')",
        median_rent_usd="max(median) FILTER (WHERE operation = 'rent')",
        median_sale_usd="max(median) FILTER (WHERE operation = 'sale')",
    )
    with_rent_and_sale = pivoted.filter("rent_ads > 0 AND sale_ads > 0")
    return with_rent_and_sale.selectExpr(
        "*", "12 * median_rent_usd / median_sale_usd AS gross_yield"
    )


def compute_price_quantiles(history: DataFrame) -> DataFrame:
    """Compute approximate p10, p50 and p90 prices per neighborhood, operation and currency."""
    group_keys = ["neighborhood", "operation_type", "currency"]
    quantiles_expr = (
        f"percentile_approx(price, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})"
    )
    return aggregate(
        history, group_keys, listings="count(*)", prices=quantiles_expr
    ).selectExpr(
        *group_keys,
        "listings",
        "prices[0] AS p10",
        "prices[1] AS p50",
        "prices[2] AS p90",
    )


def compute_average_prices(history: DataFrame) -> DataFrame:
    """Compute the count, sum and rounded mean of sale prices by `PRICE_GROUP_KEYS`. Supports streaming input."""
    totals = aggregate(
        history.filter(SALE_FILTER),
        PRICE_GROUP_KEYS,
        comparables="count(*)",
        price_sum="sum(price)",
        newest="max(created_on)",
    )
    return totals.selectExpr(
        "* EXCEPT (newest)", f"{MEAN_PRICE} AS estimated_value", "newest"
    )
