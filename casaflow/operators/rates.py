"""Exchange rates (ARS per USD) parsed from saved quote responses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from casaflow.frames import aggregate, with_columns_no_pushdown
from casaflow.functions.json_text import parse_json
from casaflow.functions.sql import literal

QUOTE_SCHEMA = "struct<blue: struct<value_sell: double>>"

# Broadcast the daily rate table if it spans at most this many days (about 2 MB).
MAX_BROADCAST_DAYS = 100_000


def parse_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return `fetched_at` and `rate` for quotes with valid JSON and a positive rate."""
    parsed = with_columns_no_pushdown(
        quotes, rate=f"{parse_json('body', QUOTE_SCHEMA)}.blue.value_sell"
    )
    return parsed.filter("rate > 0").drop("body")


def get_latest_rate(quotes: DataFrame) -> float | None:
    """Return the rate of the latest valid quote, or None if there is none."""
    latest_quote = parse_valid_quotes(quotes).orderBy(desc("fetched_at")).first()
    return latest_quote and latest_quote.rate


def convert_to_ars(amount: str, currency: str, rate: float | None) -> str:
    """Return SQL for an amount in ARS, truncated to whole pesos. Any other currency is treated as USD."""
    return f"if({currency} = 'ARS', bigint({amount}), try_cast({amount} * double({literal(rate)}) AS BIGINT))"


def usd_price_expr(rate: float | None) -> str:
    """Return SQL for a live listing's price in USD, which is null if the price or a required rate is missing."""
    return f"if(price > 0, if(currency = 'ARS', price / double({literal(rate)}), price), NULL)"


def _build_daily_rates(quotes: DataFrame, end_date: date | None) -> DataFrame:
    """Return each `day` from the first valid quote to `end_date`, with its effective `rate` and `rate_date`."""
    closing_rates = aggregate(
        parse_valid_quotes(quotes),
        ["date(fetched_at) AS rate_date"],
        rate="max_by(rate, fetched_at)",
    )
    # The array has at most one entry per day, regardless of how often rates were fetched.
    rate_series = closing_rates.selectExpr(
        "sort_array(collect_list((rate_date, rate))) AS days"
    )
    valid_to = (
        f"coalesce(get(days, index + 1).rate_date - 1, {literal(end_date)}) AS valid_to"
    )
    intervals = rate_series.selectExpr(
        f"inline(transform(days, (quote, index) -> (quote.rate_date, quote.rate, {valid_to})))"
    )
    return intervals.selectExpr(
        "rate_date", "rate", "explode(sequence(rate_date, valid_to)) AS day"
    )


def with_usd_prices(history: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the `rate` in effect on each history row's creation date, its `rate_date`, and `price_usd`.

    Each day's last quote is forward-filled into a daily rate table, which turns the as-of join into an equi-join
    on date. Broadcasting that table avoids shuffling the history.
    """
    start_date, end_date = quotes.selectExpr(
        "date(min(fetched_at))", "date(max(fetched_at))"
    ).first()
    daily_rates = _build_daily_rates(quotes, end_date)
    if end_date and (end_date - start_date).days <= MAX_BROADCAST_DAYS:
        daily_rates = broadcast(daily_rates)
    return history.join(
        daily_rates, expr(f"day = least(created_on, {literal(end_date)})"), "left"
    ).selectExpr(
        *history.columns,
        "rate",
        "rate_date",
        "CASE currency WHEN 'USD' THEN price WHEN 'ARS' THEN price / rate END AS price_usd",
    )
