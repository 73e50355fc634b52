"""Impute the covered surface, which no text rule extracts, by predicting its ratio to the total surface."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from casaflow.frames import repartition_small_input, with_columns
from casaflow.functions.numbers import is_known, parse_iso_date
from casaflow.learning.common import (
    ErrorReport,
    clamp,
    fit_linear,
    is_held_out,
    approx_median,
    with_features,
)

_PLAUSIBLE_SURFACE = "surface_total BETWEEN 10 AND 2000"
_HAS_VALID_LABEL = "surface_covered BETWEEN 10 AND surface_total"
_DEFAULT_COVERED_RATIO = 0.9

_TYPE_FEATURES = [
    f"lower(trim(property_type)) = '{name}'" for name in ("departamento", "ph", "casa")
]
# A large surface per room usually indicates a garden or terrace, and the effect varies by property type.
_SIZE_FEATURES = [
    "ln(surface_total)",
    "rooms > 0",
    f"if(rooms > 0, ln(surface_total / {clamp('rooms', 1, 12)}), 0)",
    f"if(rooms > 0, ln({clamp('rooms', 1, 12)}), 0)",
]
_FEATURES = (
    *_TYPE_FEATURES,
    *_SIZE_FEATURES,
    *(
        f"if({is_type}, double({size_feature}), 0)"
        for is_type in _TYPE_FEATURES
        for size_feature in _SIZE_FEATURES
    ),
)


def build_examples(listings: DataFrame) -> DataFrame:
    """Select raw listings with a plausible total surface, drop their free text, and add a `held_out` flag."""
    required_cols = (
        "listing_id",
        "property_type",
        "rooms",
        "surface_total",
        "surface_covered",
    )
    valid_df = repartition_small_input(
        listings.filter(_PLAUSIBLE_SURFACE), *required_cols
    )
    return valid_df.selectExpr(
        *required_cols, f"{is_held_out(parse_iso_date('created_on'))} AS held_out"
    )


@dataclass(frozen=True)
class CoveredSurfaceModel:
    """Linear regression of the covered-to-total surface ratio on property type, size and room count."""

    regression: LinearRegressionModel

    @classmethod
    def train(cls, examples_df: DataFrame) -> Self:
        """Fit on the training rows from `build_examples` that have a plausible covered surface."""
        train_df = examples_df.filter(f"{_HAS_VALID_LABEL} AND NOT held_out")
        return cls(
            fit_linear(
                train_df,
                _FEATURES,
                "surface_covered / surface_total",
                prior=_DEFAULT_COVERED_RATIO,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls(
            LinearRegressionModel.read().session(spark).load(f"{model_dir}/regression")
        )

    def save(self, model_dir: str) -> None:
        self.regression.save(f"{model_dir}/regression")

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_covered` to raw listings, clamped to between 10% and 100% of `surface_total`."""
        scored_df = self.regression.transform(with_features(listings, _FEATURES))
        return scored_df.selectExpr(
            *listings.columns,
            f"surface_total * {clamp('prediction', 0.1, 1)} AS predicted_covered",
        )

    def fill(self, listings: DataFrame) -> DataFrame:
        """Impute missing `surface_covered` in raw listings with a plausible total, flagging them as `is_predicted`."""
        needs_imputation = (
            f"NOT {is_known('surface_covered')} AND ({_PLAUSIBLE_SURFACE}) IS TRUE"
        )
        imputed_expr = f"if({needs_imputation}, predicted_covered, surface_covered)"
        return with_columns(
            self.predict(listings),
            is_predicted=needs_imputation,
            surface_covered=imputed_expr,
        ).drop("predicted_covered")

    def evaluate(self, examples_df: DataFrame) -> ErrorReport:
        """Compare the held-out error with a baseline that assumes the entire surface is covered."""
        metrics_df = self.predict(
            examples_df.filter(f"{_HAS_VALID_LABEL} AND held_out")
        ).selectExpr(
            "count(*)",
            approx_median("abs(predicted_covered - surface_covered)"),
            approx_median("surface_total - surface_covered"),
        )
        return ErrorReport(
            "median absolute error in square metres", *metrics_df.first()
        )
