"""Estimate each neighborhood's typical price per square metre with iterative sigma clipping.

Naive sigma clipping scans the data once per round. Here, each pass builds a fine-grained histogram of the
remaining values, and rounds run on the histogram, which is exact while the clipping bounds fall between bins.
Another pass is needed only when a bound splits a bin, and it covers only the unconverged neighborhoods.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from casaflow.frames import aggregate, union_all
from casaflow.functions.numbers import is_finite
from casaflow.operators.market import USD_SALE_FILTER
from casaflow.scratch import materialised

# Pickle `_clip_histogram` by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGMAS = 3
EPSILON = 1e-9

# The log of an int divided by a float lies in [-125, 125], which bounds the histogram size.
BINS_PER_UNIT = 4096

_CLIP_STATE_SCHEMA = """
    neighborhood string, listings bigint, kept bigint, rounds int, mean double, low double, high double, done boolean
"""


def _clip_histogram(bins: pd.DataFrame) -> pd.DataFrame:
    """Sigma-clip one neighborhood's histogram until it converges or a clipping bound splits a bin."""
    neighborhood, num_listings, rounds = bins[
        ["neighborhood", "listings", "rounds"]
    ].iloc[0]
    num_listings = num_listings or bins["copies"].sum()
    remaining = bins[["copies", "mean", "variance", "lowest", "highest"]].to_numpy(
        dtype=float
    )
    while True:
        counts, means, variances, bin_min, bin_max = remaining.T
        mean = np.average(means, weights=counts)
        max_deviation = (
            SIGMAS
            * np.sqrt(np.average(variances + (means - mean) ** 2, weights=counts))
            + EPSILON
        )
        low = max(mean - max_deviation, bin_min.min())
        high = min(mean + max_deviation, bin_max.max())
        in_bounds = (bin_min >= low) & (bin_max <= high)
        out_of_bounds = (bin_max < low) | (bin_min > high)
        converged = in_bounds.all()
        rounds += not converged
        if converged or not (in_bounds | out_of_bounds).all():
            return pd.DataFrame(
                [
                    (
                        neighborhood,
                        num_listings,
                        int(counts.sum()),
                        rounds,
                        mean,
                        low,
                        high,
                        converged,
                    )
                ]
            )
        remaining = remaining[in_bounds]


def clipped_price_per_m2(
    history: DataFrame, bins_per_unit: int = BINS_PER_UNIT
) -> DataFrame:
    """Return total and retained USD sale listing counts, clipping rounds and typical price per m2 by neighborhood.

    Only rounds that remove outliers are counted. `bins_per_unit` affects the number of passes, not the result.
    """
    samples = history.where(
        f"{USD_SALE_FILTER} AND price > 0 AND surface_total > 0 AND {is_finite('surface_total')}"
    )
    samples = samples.selectExpr(
        "neighborhood", "ln(price / double(surface_total)) AS x"
    )
    remaining = samples.selectExpr("*", "0L AS listings", "0 AS rounds")
    converged_dfs = []
    while True:
        histogram = aggregate(
            remaining,
            [
                "neighborhood",
                "listings",
                "rounds",
                f"floor(x * {bins_per_unit}) AS bin",
            ],
            copies="count(*)",
            mean="avg(x)",
            variance="var_pop(x)",
            lowest="min(x)",
            highest="max(x)",
        )
        clip_state = materialised(
            histogram.groupBy("neighborhood").applyInPandas(
                _clip_histogram, _CLIP_STATE_SCHEMA
            ),
            "clipping",
        )
        converged_dfs.append(clip_state.where("done"))
        unconverged = clip_state.where("NOT done")
        if unconverged.isEmpty():
            break
        remaining = samples.join(unconverged, "neighborhood").where(
            "x BETWEEN low AND high"
        )
    return union_all(converged_dfs).selectExpr(
        "neighborhood", "listings", "kept", "rounds", "exp(mean) AS typical_per_m2"
    )
