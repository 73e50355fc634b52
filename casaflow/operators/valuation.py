"""Estimate property values from the asking prices of comparable sale listings."""

from pyspark.sql import DataFrame

from casaflow.frames import (
    aggregate,
    null_safe_join,
    with_columns,
    expand_wildcard_keys,
)
from casaflow.functions.numbers import rounded_mean
from casaflow.functions.sql import array_literal, literal, map_values
from casaflow.functions.vocabulary import HISTORY_TYPES
from casaflow.operators.comparables import (
    ARGUMENTS,
    SALE_FILTER,
    SURFACE_BUCKET,
    SURFACE_TOLERANCE,
    aggregate_comparables,
    aggregate_sale_cells,
    join_on_surface_range,
)
from casaflow.operators.medians import compute_exact_medians
from casaflow.operators.rates import convert_to_ars

LOOKUP_SURFACES = range(20, 301, 10)

# Gives the KLL sketches a rank error of about 0.7 percent; they are exact for fewer prices than this.
SKETCH_SIZE = 400

_PARTIAL_AGGREGATES = {"comparables": "count(*)", "price_sum": "sum(price)"}
_MERGE_AGGREGATES = {"comparables": "sum(comparables)", "price_sum": "sum(price_sum)"}
MEAN_PRICE = rounded_mean("price_sum", "comparables")


def price_cells(history: DataFrame) -> DataFrame:
    """Pre-aggregate the sale history into counts and price sums. The result is small and worth reusing across batches."""
    return aggregate_sale_cells(history, **_PARTIAL_AGGREGATES)


def _compute_estimates(requests: DataFrame, cells: DataFrame) -> DataFrame:
    return with_columns(
        aggregate_comparables(requests, cells, _MERGE_AGGREGATES),
        estimated_value=MEAN_PRICE,
    )


def compute_comparable_prices(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the `comparables` count and their mean price as `estimated_value`, per request and currency."""
    return null_safe_join(requests, _compute_estimates(requests, cells), ARGUMENTS)


def with_valuations(
    requests: DataFrame, cells: DataFrame, rate: float | None
) -> DataFrame:
    """Add `comparables`, `value_ars` and `value_usd`; the values are null without comparables or an exchange rate.

    The per-currency means are weighted equally, regardless of their listing counts.
    """
    value_ars_expr = (
        f"sum({convert_to_ars('estimated_value', 'currency', rate)}) div count(*)"
        if rate
        else "bigint(NULL)"
    )
    values = aggregate(
        _compute_estimates(requests, cells),
        ARGUMENTS,
        comparables="sum(comparables)",
        value_ars=value_ars_expr,
    )
    return with_columns(
        null_safe_join(requests, values, ARGUMENTS, "left"),
        comparables="coalesce(comparables, 0)",
        value_usd=f"try_cast(value_ars / {literal(rate)} AS BIGINT)",
    )


def normalise_property_types(requests: DataFrame) -> DataFrame:
    """Normalise `tipo` to the spelling used in the history, so that "departamento" matches "Departamento"."""
    return with_columns(
        requests, tipo=f"coalesce({map_values('upper(tipo)', HISTORY_TYPES)}, tipo)"
    )


def estimate_home_value(
    history: DataFrame,
    rate: float | None,
    location: str,
    rooms: int | None = None,
    property_type: str | None = None,
    surface: int | None = None,
) -> DataFrame:
    """Return `comparables`, `value_ars` and `value_usd` for one home, reading only its neighborhood's listings."""
    request = history.sparkSession.sql(
        "SELECT string(?) AS ubicacion, int(?) AS ambientes, string(?) AS tipo, int(?) AS superficie",
        args=[location, rooms, property_type, surface],
    )
    cells = price_cells(history.filter(f"neighborhood = {literal(location)}"))
    return with_valuations(normalise_property_types(request), cells, rate).drop(
        *ARGUMENTS
    )


def compute_comparable_medians(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the `comparables` count and their approximate `median_price`, per request and currency."""
    cells = aggregate_sale_cells(
        history, prices=f"kll_sketch_agg_bigint(price, {SKETCH_SIZE})"
    )
    merged_sketches = aggregate_comparables(
        requests, cells, {"prices": f"kll_merge_agg_bigint(prices, {SKETCH_SIZE})"}
    )
    medians = merged_sketches.selectExpr(
        "* EXCEPT (prices)",
        "kll_sketch_get_n_bigint(prices) AS comparables",
        "int(kll_sketch_get_quantile_bigint(prices, 0.5)) AS median_price",
    )
    return null_safe_join(requests, medians, ARGUMENTS)


def build_lookup_table(cells: DataFrame) -> DataFrame:
    """Precompute estimates at the `LOOKUP_SURFACES` for every combination of specified and omitted arguments."""
    surfaces = array_literal([None, *LOOKUP_SURFACES])
    matching_surfaces = f"filter({surfaces}, surface -> surface IS NULL OR abs(size - 2 * surface) <= {2 * SURFACE_TOLERANCE})"
    surface_totals = aggregate(
        cells.selectExpr("*", f"explode({matching_surfaces}) AS superficie"),
        [
            "neighborhood",
            "currency",
            "rooms AS own_rooms",
            "property_type AS own_type",
            "superficie",
        ],
        **_MERGE_AGGREGATES,
    )
    keys = ["neighborhood", "currency", "rooms", "property_type", "superficie"]
    table = aggregate(
        expand_wildcard_keys(
            surface_totals, rooms="own_rooms", property_type="own_type"
        ),
        keys,
        **_MERGE_AGGREGATES,
    )
    return table.selectExpr(*keys, "comparables", f"{MEAN_PRICE} AS estimated_value")


def estimate_listing_values(listings: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute `estimated_value` and `price_ratio` for each live sale listing with known price, rooms and surface.

    Property type is ignored because two of the portals never provide it.
    """
    for_sale = listings.filter(
        "operation = 'sale' AND price > 0 AND rooms > 0 AND total_surf > 0"
    )
    join_keys = ["neighborhood", "currency", "rooms"]
    group_keys = [*join_keys, "total_surf"]
    matched_cells = join_on_surface_range(
        for_sale.select(*group_keys).distinct(), cells, join_keys, "total_surf"
    )
    return null_safe_join(
        for_sale,
        aggregate(matched_cells, group_keys, **_MERGE_AGGREGATES),
        group_keys,
        "left",
    ).selectExpr(
        *listings.columns,
        "coalesce(comparables, 0) AS comparables",
        f"{MEAN_PRICE} AS estimated_value",
        f"if({MEAN_PRICE} > 0, price / {MEAN_PRICE}, NULL) AS price_ratio",
    )


def backtest(history: DataFrame) -> DataFrame:
    """Value each sale listing from earlier months' comparables and report the error per neighborhood and currency."""
    market_keys = ["neighborhood", "currency"]
    join_keys = [*market_keys, "rooms", "property_type"]
    group_keys = [*join_keys, "surface"]
    sales = history.filter(SALE_FILTER).selectExpr(
        "*", "trunc(created_on, 'MONTH') AS month"
    )
    targets = sales.filter(
        "price > 0 AND surface_total BETWEEN 10 AND 2000"
    ).selectExpr(*join_keys, "floor(surface_total) AS surface", "month", "price")
    cells = aggregate(
        sales, [*join_keys, "month", f"{SURFACE_BUCKET} AS size"], **_PARTIAL_AGGREGATES
    )
    # A target falls within its own surface range, so its month has a row here even if it has no other listings.
    monthly_totals = aggregate(
        join_on_surface_range(
            targets.select(*group_keys).distinct(), cells, join_keys, "surface"
        ),
        [*group_keys, "month"],
        **_MERGE_AGGREGATES,
    )
    window = f"OVER (PARTITION BY {', '.join(group_keys)} ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prior_totals = with_columns(
        monthly_totals,
        **{
            name: f"{agg_expr} {window}" for name, agg_expr in _MERGE_AGGREGATES.items()
        },
    )
    estimates = prior_totals.selectExpr(
        *group_keys, "month", f"bigint({MEAN_PRICE}) AS estimate"
    )
    errors = with_columns(
        null_safe_join(targets, estimates, [*group_keys, "month"]),
        error="abs(estimate - price) / price",
    )
    return compute_exact_medians(
        errors,
        market_keys,
        "error",
        targets="sum(copies)",
        within_fifth="sum(if(value <= 0.2D, copies, 0))",
    ).selectExpr(
        *market_keys,
        "targets",
        "known AS valued",
        "within_fifth",
        "median AS median_error",
    )


def register_sql_function(history: DataFrame, name: str = "estimate_value") -> None:
    """Register a session-scoped SQL table function that estimates values from `history`.

    `SELECT * FROM estimate_value('Miraluz', surface => 60)` returns one row per currency.
    """
    history.filter(SALE_FILTER).createOrReplaceTempView(f"{name}_sales")
    history.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(
            location STRING, rooms INT DEFAULT NULL, property_type STRING DEFAULT NULL, surface INT DEFAULT NULL
        )
        RETURNS TABLE (currency STRING, comparables BIGINT, estimated_value INT)
        RETURN
            SELECT ad.currency, count(*), {rounded_mean("sum(ad.price)", "count(*)")}
            FROM {name}_sales AS ad
            WHERE ad.neighborhood = {name}.location
                AND ad.rooms = coalesce({name}.rooms, ad.rooms)
                AND ad.property_type = coalesce({name}.property_type, ad.property_type)
                AND coalesce(abs(double(ad.surface_total) - {name}.surface) <= {SURFACE_TOLERANCE}, true)
            GROUP BY ad.currency
    """)
