"""Predict whether an active listing will be delisted by its source's next crawl, to downrank stale search results."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession

from casaflow.frames import aggregate, null_safe_join, with_columns
from casaflow.learning.common import ErrorReport, clamp, with_features, with_prior
from casaflow.operators.lifecycle import AD_WINDOW, collect_crawl_dates, next_crawl_date
from casaflow.schemas import AD_KEYS, CRAWL_KEYS, SOURCE_KEYS
from casaflow.scratch import materialised

_LOG_PRICE_PER_M2 = (
    "if(price > 0 AND total_surf BETWEEN 10 AND 2000, ln(price / total_surf), NULL)"
)
_MARKET_KEY = (*CRAWL_KEYS, "neighborhood", "currency")

# All features are available as of the crawl date.
_FEATURES = (
    "operation = 'sale'",
    "page = 1",
    "page = 2",
    "price <= 0",
    "times_seen = 1",
    "ln(times_seen)",
    "crawls_missed > 0",
    "occurrences > 1",
    "price_step < 0",
    clamp("coalesce(overpricing, 0)", -1, 1),
    clamp("rooms", 0, 6),
)


def examples(distinct_postings: DataFrame) -> DataFrame:
    """Build one example per listing and crawl, with point-in-time features and a delisting label.

    `label` is 1 if the listing is missing from the source's next valid crawl, and null for the latest crawl's active
    listings. The most recent labelled crawl is `held_out`, unless it is also the first crawl.
    """
    selected_df = distinct_postings.selectExpr(
        *_MARKET_KEY,
        "url",
        "price",
        "rooms",
        "occurrences",
        f"{_LOG_PRICE_PER_M2} AS level",
    )
    observations_df = materialised(selected_df, "sightings")
    market_avg_df = aggregate(observations_df, _MARKET_KEY, usual_level="avg(level)")
    enriched_df = with_columns(
        null_safe_join(
            null_safe_join(observations_df, market_avg_df, _MARKET_KEY),
            collect_crawl_dates(observations_df),
            SOURCE_KEYS,
        ),
        crawl_no="array_position(crawled_on, crawl_date)",
        next_crawl=next_crawl_date("crawl_date"),
    )
    examples_df = enriched_df.selectExpr(
        *AD_KEYS,
        "crawl_date",
        "price",
        "currency",
        "rooms",
        "occurrences",
        "level - usual_level AS overpricing",
        f"row_number() OVER ({AD_WINDOW}) AS times_seen",
        f"crawl_no - min(crawl_no) OVER ({AD_WINDOW}) + 1 - row_number() OVER ({AD_WINDOW}) AS crawls_missed",
        f"if(currency = lag(currency) OVER ({AD_WINDOW}), bigint(price) - lag(price) OVER ({AD_WINDOW}), 0) AS price_step",
        f"if(next_crawl IS NULL, NULL, int(NOT (lead(crawl_date) OVER ({AD_WINDOW}) <=> next_crawl))) AS label",
        "crawl_no > 1 AND crawl_no = size(crawled_on) - 1 AS held_out",
    )
    return materialised(examples_df, "delisting-examples")


@dataclass(frozen=True)
class DelistingModel:
    """Logistic regression on a listing's source, age, missed crawls and price."""

    regression: GeneralizedLinearRegressionModel

    @classmethod
    def train(cls, examples_df: DataFrame) -> Self:
        """Fit on the labelled training rows from `examples`.

        Falls back to predicting the base rate if the features do not improve AIC over the intercept-only model.
        """
        train_df = examples_df.filter("label IS NOT NULL AND NOT held_out")
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-3, weightCol="weight"
        )

        def fit(features: Sequence[str]) -> GeneralizedLinearRegressionModel:
            return estimator.fit(
                with_prior(with_features(train_df, features), len(features), [0.0, 1.0])
            )

        regression = fit(_FEATURES)
        improves_aic = (
            regression.summary.nullDeviance - regression.summary.deviance
            > 2 * len(_FEATURES)
        )
        return cls(regression if improves_aic else fit(["0"] * len(_FEATURES)))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls(
            GeneralizedLinearRegressionModel.read()
            .session(spark)
            .load(f"{model_dir}/regression")
        )

    def save(self, model_dir: str) -> None:
        self.regression.save(f"{model_dir}/regression")

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add the predicted probability `delisting_risk` to rows from `examples`."""
        scored_df = self.regression.transform(with_features(examples_df, _FEATURES))
        return scored_df.selectExpr(
            *examples_df.columns, "prediction AS delisting_risk"
        )

    def evaluate(self, examples_df: DataFrame) -> ErrorReport:
        """Compare the held-out Brier score with a baseline that always predicts the training base rate."""
        base_rate = examples_df.filter("NOT held_out").selectExpr("avg(label)").scalar()
        holdout_df = self.predict(examples_df.filter("held_out")).withColumn(
            "usual_risk", base_rate
        )
        metrics_df = holdout_df.selectExpr(
            "count(*)",
            "avg(pow(delisting_risk - label, 2))",
            "avg(pow(usual_risk - label, 2))",
        )
        return ErrorReport("Brier score", *metrics_df.first())
