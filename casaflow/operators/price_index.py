"""A monthly repeat-sales price index from ads listed more than once (Bailey, Muth and Nourse, 1963).

The index uses only price changes within the same ad, so it is unaffected by changes in the mix of listed homes.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from casaflow.frames import aggregate, null_safe_join
from casaflow.functions.numbers import parse_iso_date
from casaflow.functions.sql import literal
from casaflow.operators.cleaning import CITY
from casaflow.operators.components import connected_components
from casaflow.operators.market import USD_SALE_FILTER
from casaflow.scratch import materialised
from casaflow.shipping import ship_package

# Collect up to this many month pairs (32 MB) to the driver. Larger inputs stay distributed, costing one job per iteration.
MAX_FETCHED_LINKS = 1_000_000

_INDEX_SCHEMA = pa.schema(
    [("month_start", pa.date32()), ("pairs", pa.int64()), ("index_value", pa.float64())]
)


def month_links(listings: DataFrame) -> DataFrame:
    """Count consecutive observations of the same ad and sum their log price changes, per pair of months.

    Months are numbered from January 1970.
    """
    ads = listings.filter(
        f"l2 = {literal(CITY)} AND {USD_SALE_FILTER} AND price BETWEEN 10000 AND 5000000"
    )
    observations = ads.selectExpr(
        "listing_id", f"{parse_iso_date('created_on')} AS day", "price"
    )
    observations = observations.selectExpr(
        "*", "12L * (year(day) - 1970) + month(day) - 1 AS month"
    )
    log_prices = aggregate(
        observations.filter("month IS NOT NULL"),
        ["listing_id", "month"],
        level="avg(ln(price))",
    )
    ad_window = "OVER (PARTITION BY listing_id ORDER BY month)"
    pairs = log_prices.selectExpr(
        f"lag(month) {ad_window} AS earlier",
        "month AS later",
        f"level - lag(level) {ad_window} AS step",
    )
    return aggregate(
        pairs.filter("earlier IS NOT NULL"),
        ["earlier", "later"],
        pairs="count(*)",
        change="sum(step)",
    )


def _find_connected_months(links: DataFrame) -> DataFrame:
    """Return the sorted months connected to the earliest one, with their pair counts and net incoming log change."""
    endpoints = links.selectExpr(
        "pairs", "stack(2, earlier, -change, later, change) AS (month, gain)"
    )
    months = aggregate(endpoints, ["month"], pairs="sum(pairs)", gain="sum(gain)")
    components = connected_components(
        links.selectExpr("earlier AS node", "later AS other")
    ).toDF("month", "root")
    with_components = null_safe_join(months, components, ["month"], "left")
    base_month = links.selectExpr("min(earlier)").scalar()
    return (
        with_components.filter(coalesce("root", "month") == base_month)
        .drop("root")
        .orderBy("month")
    )


def _links_to_arrays(
    months: np.ndarray, links: pa.RecordBatch | pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both endpoints, as indices into `months`, and the pair counts of the links between those months."""
    earlier, later, pairs = (
        links[column].to_numpy() for column in ("earlier", "later", "pairs")
    )
    is_connected = np.isin(earlier, months)
    return (
        np.searchsorted(months, earlier[is_connected]),
        np.searchsorted(months, later[is_connected]),
        pairs[is_connected],
    )


def _apply_laplacian(
    earlier: np.ndarray, later: np.ndarray, pairs: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Multiply the links' weighted graph Laplacian by `effects`, giving each month's predicted net log change."""
    weighted_diffs = pairs * (effects[later] - effects[earlier])
    return np.bincount(later, weighted_diffs, len(effects)) - np.bincount(
        earlier, weighted_diffs, len(effects)
    )


def _apply_laplacian_distributed(
    months: np.ndarray, links: DataFrame, effects: np.ndarray
) -> np.ndarray:
    def sum_partition(batches):
        partial_sum = sum(
            (
                _apply_laplacian(*_links_to_arrays(months, batch), effects)
                for batch in batches
            ),
            np.zeros(len(months)),
        )
        yield pa.record_batch({"month": months, "gain": partial_sum})

    ship_package(links.sparkSession)
    totals = aggregate(
        links.mapInArrow(sum_partition, "month bigint, gain double"),
        ["month"],
        gain="sum(gain)",
    )
    return totals.toArrow().sort_by("month")["gain"].to_numpy()


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
):
    """Solve a symmetric system by matrix-free conjugate gradient with a Jacobi preconditioner.

    The first unknown is fixed at 0; the remaining system must be positive definite.
    """
    preconditioner = np.append(0, 1 / diagonal[1:])
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = preconditioner * rhs
    error = initial_error = np.sum(residual * direction)
    while error > 1e-28 * initial_error:
        product = matvec(direction)
        step_size = error / np.sum(direction * product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        previous_error = error
        error = np.sum(preconditioner * residual**2)
        direction = preconditioner * residual + error / previous_error * direction
    return solution


def compute_repeat_listing_index(listings: DataFrame) -> DataFrame:
    """Compute the monthly price index, with a base of 100 in the earliest month of any pair.

    Spark aggregates the ads into sparse normal equations and finds the connected months. The equations are solved
    iteratively on vectors with one entry per month, so the supported date range limits their length to 120,000.
    """
    links = materialised(month_links(listings), "month-links")
    months, pairs, net_changes = (
        column.to_numpy() for column in _find_connected_months(links).toArrow().columns
    )
    if not len(months):
        return listings.sparkSession.createDataFrame(_INDEX_SCHEMA.empty_table())
    if links.count() <= MAX_FETCHED_LINKS:
        matvec = partial(_apply_laplacian, *_links_to_arrays(months, links.toArrow()))
    else:
        matvec = partial(_apply_laplacian_distributed, months, links)
    index_values = 100 * np.exp(_solve_conjugate_gradient(matvec, pairs, net_changes))
    month_starts = months.astype("datetime64[M]").astype("datetime64[D]")
    return listings.sparkSession.createDataFrame(
        pa.table([month_starts, pairs, index_values], schema=_INDEX_SCHEMA)
    )
