"""Cluster sale listings into market segments by size and price per square metre."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession

from casaflow import storage
from casaflow.frames import aggregate
from casaflow.functions.sql import literal
from casaflow.learning.common import with_features
from casaflow.operators.market import USD_SALE_FILTER

NUM_SEGMENTS = 8

_FEATURES = ("double(rooms)", "ln(surface_total)", "ln(price / surface_total)")


def aggregate_sale_listings(history: DataFrame) -> DataFrame:
    """Group plausible USD sale listings by rooms, total surface and price, with the count in `listings`."""
    valid_df = history.filter(
        f"{USD_SALE_FILTER} AND price BETWEEN 10000 AND 5000000 AND surface_total BETWEEN 10 AND 2000"
    )
    return aggregate(valid_df, ["rooms", "surface_total", "price"], listings="count(*)")


def _standardize_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[str]:
    return [
        f"({feature} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        for feature, mean, stddev in zip(_FEATURES, means, stddevs, strict=True)
    ]


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters and standardized cluster centres for rooms, log surface and log price per square metre."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def train(
        cls, listings: DataFrame, n_segments: int = NUM_SEGMENTS, seed: int = 0
    ) -> Self:
        """Fit k-means on the output of `aggregate_sale_listings`, weighting each row by its listing count."""

        def weighted_mean(expr: str) -> str:
            return f"sum(listings * {expr}) / sum(listings)"

        variances = (
            f"round({weighted_mean(f'pow({feature}, 2)')} - pow({weighted_mean(feature)}, 2), 10)"
            for feature in _FEATURES
        )
        stats = listings.selectExpr(
            *map(weighted_mean, _FEATURES),
            *(f"sqrt(greatest({v}, 0))" for v in variances),
        ).first()
        means = list(stats[: len(_FEATURES)])
        stddevs = list(stats[len(_FEATURES) :])
        if not any(stddevs):
            return cls(means, stddevs, [[0.0] * len(_FEATURES)])

        # Only the row solver supports having fewer points than clusters.
        k_means = KMeans(
            k=n_segments,
            seed=seed,
            weightCol="listings",
            maxIter=50,
            tol=1e-5,
            solver="row",
        )
        centres = k_means.fit(
            with_features(listings, _standardize_features(means, stddevs))
        ).clusterCenters()
        return cls(means, stddevs, sorted(centre.tolist() for centre in centres))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls(**json.loads(storage.read_text(spark, f"{model_dir}/segments.json")))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        storage.create_text(
            spark, f"{model_dir}/segments.json", json.dumps(asdict(self))
        )

    def assign(self, listings: DataFrame) -> DataFrame:
        """Add `segment`, the index of the nearest cluster centre. Requires `rooms`, `surface_total` and `price`."""
        squared_distances = ", ".join(
            " + ".join(
                f"pow(point[{dim}] - {literal(value)}, 2)"
                for dim, value in enumerate(centre)
            )
            for centre in self.centres
        )
        return (
            listings.selectExpr(
                "*",
                f"array({', '.join(_standardize_features(self.means, self.deviations))}) AS point",
            )
            .selectExpr("*", f"array({squared_distances}) AS distances")
            .selectExpr(
                *listings.columns,
                "int(array_position(distances, array_min(distances))) - 1 AS segment",
            )
        )
