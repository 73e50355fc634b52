"""Classify a listing's property type from its title, for portals that do not provide the type."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession

from casaflow.frames import aggregate, with_columns
from casaflow.functions.numbers import parse_iso_date
from casaflow.functions.sql import array_literal
from casaflow.functions.vocabulary import HISTORY_TYPES
from casaflow.learning.common import ErrorReport, is_held_out

# Feature hashing keeps the model size independent of the vocabulary size.
NUM_HASH_FEATURES = 2**14

_TYPES = array_literal(HISTORY_TYPES.values())
_WORDS = r"regexp_extract_all(lower(title), '\\p{L}+', 0)"


def examples(listings: DataFrame) -> DataFrame:
    """Group raw listings of a known type by `title`, `label` (type index) and `held_out`, with the count in `ads`."""
    labelled_df = listings.selectExpr(
        "title",
        f"double(array_position({_TYPES}, property_type) - 1) AS label",
        f"{is_held_out(parse_iso_date('created_on'))} AS held_out",
    )
    return aggregate(
        labelled_df.filter("title != '' AND label >= 0"),
        labelled_df.columns,
        ads="count(*)",
    )


def _with_hashed_features(tokenized_df: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(tokenized_df)


@dataclass(frozen=True)
class PropertyTypeModel:
    """Naive Bayes over a title's lower-cased words."""

    classifier: NaiveBayesModel

    @classmethod
    def train(cls, examples_df: DataFrame) -> Self:
        """Fit on the training rows from `examples`, pre-aggregated into one weighted row per label and word list."""
        weighted_df = aggregate(
            examples_df.filter("NOT held_out"),
            ["label", f"{_WORDS} AS words"],
            weight="sum(ads)",
        )
        # Add one empty example per class so label indices stay stable when a class is missing from the training data.
        placeholder_df = examples_df.sparkSession.range(
            0, len(HISTORY_TYPES), 1, 1
        ).selectExpr("double(id)", "array()", "1L")
        return cls(
            NaiveBayes(smoothing=0.01, weightCol="weight").fit(
                _with_hashed_features(weighted_df.union(placeholder_df))
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls(
            NaiveBayesModel.read().session(spark).load(f"{model_dir}/classifier")
        )

    def save(self, model_dir: str) -> None:
        self.classifier.save(f"{model_dir}/classifier")

    def predict(self, titles: DataFrame) -> DataFrame:
        """Add `predicted_type` to rows with a `title`."""
        scored_df = self.classifier.transform(
            _with_hashed_features(
                with_columns(titles, words=f"coalesce({_WORDS}, array())")
            )
        )
        return scored_df.selectExpr(
            *titles.columns, f"{_TYPES}[int(prediction)] AS predicted_type"
        )

    def evaluate(self, examples_df: DataFrame) -> ErrorReport:
        """Compare the held-out error rate with a baseline that always predicts the majority training class."""
        majority_label = int(self.classifier.pi.toArray().argmax())
        metrics_df = self.predict(examples_df.filter("held_out")).selectExpr(
            "coalesce(sum(ads), 0)",
            f"sum(if(predicted_type = {_TYPES}[int(label)], 0, ads)) / sum(ads)",
            f"sum(if(label = {majority_label}, 0, ads)) / sum(ads)",
        )
        return ErrorReport("share of wrong types", *metrics_df.first())
