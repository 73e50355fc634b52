"""Predict a home's USD sale price from its features, so that homes without comparables can also be valued."""

from dataclasses import dataclass
from math import log
from typing import Self

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from casaflow.frames import (
    aggregate,
    null_safe_join,
    repartition_small_input,
    with_columns,
)
from casaflow.functions.sql import literal
from casaflow.functions.text import normalize_name
from casaflow.learning.common import (
    HOLD_OUT_FROM,
    ErrorReport,
    clamp,
    fit_linear,
    is_held_out,
    approx_median,
    with_features,
)
from casaflow.operators.market import USD_SALE_FILTER
from casaflow.scratch import materialised

LOWEST_PRICE, HIGHEST_PRICE = 10_000, 5_000_000

# Smoothing strength: a neighborhood with this many listings has its premium shrunk by half.
_PREMIUM_PRIOR_ADS = 2
# Listings further than this from their neighborhood's log price per square metre likely have a bad price or surface.
_OUTLIER_DISTANCE = 1.0

_LOG_PRICE_PER_M2 = "ln(price / surface_total)"
# The price trend is quadratic over the training period and held constant afterwards.
_YEARS_AGO = clamp(f"datediff({literal(HOLD_OUT_FROM)}, created_on) / 365", 0, 10)
_FEATURES = (
    "premium",
    f"ln({clamp('surface_total', 10, 2000)})",
    f"ln({clamp('surface_covered', 10, 2000)})",
    clamp("rooms", 1, 10),
    clamp("bathrooms", 1, 6),
    "property_type = 'Casa'",
    "property_type = 'PH'",
    _YEARS_AGO,
    f"pow({_YEARS_AGO}, 2)",
)


def examples(history: DataFrame) -> DataFrame:
    """Select USD sale listings with a plausible price and surfaces, and add a `held_out` flag."""
    range_filter = f"""
        price BETWEEN {LOWEST_PRICE} AND {HIGHEST_PRICE}
        AND surface_total BETWEEN 10 AND 2000 AND surface_covered BETWEEN 10 AND 2000
    """
    valid_df = repartition_small_input(
        history.filter(f"{USD_SALE_FILTER} AND {range_filter}"),
        "created_on",
        "surface_total",
        "surface_covered",
    )
    return with_columns(valid_df, held_out=is_held_out("created_on"))


def _with_premium(listings: DataFrame, premiums: DataFrame) -> DataFrame:
    return null_safe_join(
        with_columns(listings, place=normalize_name("neighborhood")),
        premiums,
        ["place"],
        "left",
    )


@dataclass(frozen=True)
class SalePriceModel:
    """Linear regression of log price. Neighborhoods are target-encoded as premiums to support any cardinality."""

    premiums: DataFrame
    regression: LinearRegressionModel

    @classmethod
    def train(cls, examples_df: DataFrame) -> Self:
        """Fit on the training rows from `examples`."""
        train_df = examples_df.filter("NOT held_out")
        median_expr = approx_median(_LOG_PRICE_PER_M2)
        city_median = literal(train_df.selectExpr(median_expr).first()[0])
        premium_expr = f"({median_expr} - {city_median}) * count(*) / (count(*) + {_PREMIUM_PRIOR_ADS})"
        neighborhood_df = aggregate(
            train_df,
            [f"{normalize_name('neighborhood')} AS place"],
            premium=premium_expr,
        )
        premiums = materialised(neighborhood_df, "premiums")
        inliers_df = _with_premium(train_df, premiums).filter(
            f"abs({_LOG_PRICE_PER_M2} - {city_median} - premium) <= {_OUTLIER_DISTANCE}"
        )
        return cls(
            premiums,
            fit_linear(
                inliers_df,
                _FEATURES,
                "ln(price)",
                prior=log(LOWEST_PRICE * HIGHEST_PRICE) / 2,
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls(
            spark.read.parquet(f"{model_dir}/premiums"),
            LinearRegressionModel.load(f"{model_dir}/regression"),
        )

    def save(self, model_dir: str) -> None:
        self.premiums.write.parquet(f"{model_dir}/premiums")
        self.regression.save(f"{model_dir}/regression")

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_price` to rows with the history schema. The `price` column is not required."""
        scored_df = self.regression.transform(
            with_features(_with_premium(listings, self.premiums), _FEATURES)
        )
        price_expr = clamp("exp(prediction)", LOWEST_PRICE, HIGHEST_PRICE)
        return scored_df.selectExpr(
            *listings.columns, f"{price_expr} AS predicted_price"
        )

    def evaluate(self, examples_df: DataFrame) -> ErrorReport:
        """Compare the held-out error with a baseline that predicts each neighborhood's median training price."""
        train_df = examples_df.filter("NOT held_out")
        median_expr = approx_median("price")
        median_prices_df = aggregate(train_df, ["neighborhood"], usual=median_expr)
        holdout_df = null_safe_join(
            self.predict(examples_df.filter("held_out")),
            median_prices_df,
            ["neighborhood"],
            "left",
        )
        metrics_df = holdout_df.withColumn(
            "overall", train_df.selectExpr(median_expr).scalar()
        ).selectExpr(
            "count(*)",
            approx_median("abs(predicted_price - price) / price"),
            approx_median("abs(coalesce(usual, overall) - price) / price"),
        )
        return ErrorReport("median relative error", *metrics_df.first())
