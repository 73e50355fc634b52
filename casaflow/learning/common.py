"""Shared model utilities: the holdout split, feature vectors and evaluation reports."""

import json
import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple, Protocol, Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from casaflow import storage
from casaflow.frames import cached
from casaflow.functions.sql import array_literal, literal

logger = logging.getLogger(__name__)

# Ads on or after this date are excluded from training, so models are evaluated on later, unseen data.
HOLD_OUT_FROM = date(2021, 7, 1)


class ErrorReport(NamedTuple):
    """Holdout errors for a model and a simple baseline. Both are None if the holdout set is empty."""

    metric: str
    rows: int
    model_error: float | None
    baseline_error: float | None


class Supervised(Protocol):
    """Interface for models trained on labelled examples, where `held_out` flags the holdout set."""

    @classmethod
    def train(cls, ads_df: DataFrame) -> Self: ...

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self: ...

    def save(self, model_dir: str) -> None: ...

    def predict(self, ads_df: DataFrame, /) -> DataFrame: ...

    def evaluate(self, ads_df: DataFrame) -> ErrorReport: ...


def train_and_save(
    model_cls: type[Supervised], examples_df: DataFrame, model_dir: str
) -> Supervised:
    """Train a model and save it to a new directory, with model and baseline holdout errors in `report.json`."""
    with cached(examples_df):
        model = model_cls.train(examples_df)
        report = model.evaluate(examples_df)
    model.save(model_dir)
    logger.info("%s in %s: %s", model_cls.__name__, model_dir, report)
    storage.create_text(
        examples_df.sparkSession,
        f"{model_dir}/report.json",
        json.dumps(report._asdict()),
    )
    return model


def is_held_out(date_expr: str, cutoff_date: date = HOLD_OUT_FROM) -> str:
    """Check whether a date falls in the holdout period. Null dates evaluate to false."""
    return f"({date_expr} >= {literal(cutoff_date)}) IS TRUE"


def approx_median(number: str) -> str:
    """Build an approximate median aggregate with a relative rank error of at most 0.1%."""
    return f"percentile_approx({number}, 0.5, 1000)"


def clamp(number: str, low: float, high: float) -> str:
    """Clamp a number to [low, high]. Null becomes `low`."""
    return f"least(greatest({number}, {literal(float(low))}), {literal(float(high))})"


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble numeric or boolean expressions into a `features` vector column. Nulls become 0."""
    values = ", ".join(f"coalesce(double({feature}), 0)" for feature in features)
    return df.withColumn("features", array_to_vector(expr(f"array({values})")))


def with_prior(
    examples_df: DataFrame, feature_count: int, labels: Sequence[float]
) -> DataFrame:
    """Return the examples' `features`, `label` and `weight`, plus a near-zero-weight row for each of `labels`.

    These synthetic rows determine the fit only when there are no examples, so training never fails on empty input.
    """
    prior_df = examples_df.sparkSession.sql(
        f"SELECT explode({array_literal(labels)}) AS label"
    )
    weighted_df = examples_df.selectExpr("features", "double(label)", "1D AS weight")
    return weighted_df.union(
        with_features(prior_df, ["0"] * feature_count).selectExpr(
            "features", "label", "1e-6"
        )
    )


def fit_linear(
    examples_df: DataFrame, features: Sequence[str], label: str, prior: float
) -> LinearRegressionModel:
    """Fit a lightly regularised least-squares regression in a single pass over the examples."""
    labelled_df = with_features(examples_df, features).selectExpr(
        "features", f"{label} AS label"
    )
    regression = LinearRegression(solver="normal", regParam=1e-4, weightCol="weight")
    return regression.fit(with_prior(labelled_df, len(features), [prior]))
