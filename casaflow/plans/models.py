"""Queries that train a model, save it with its evaluation report, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from casaflow.frames import aggregate
from casaflow.functions.features import LABELLED
from casaflow.learning import (
    covered_surface,
    delisting,
    property_type,
    sale_price,
    segments,
)
from casaflow.learning.common import train_and_save
from casaflow.operators import cleaning
from casaflow.operators.crawls import extract_distinct_postings, read_fetches
from casaflow.portals.api_portal import extract_item_titles
from casaflow.schemas import AD_KEYS
from casaflow.scratch import materialised, new_scratch_path
from casaflow.sources.inputs import all_portals, read_table


def learn_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of every plausible USD sale listing with a model trained on earlier listings."""
    examples = sale_price.examples(read_table(spark, data_dir, "property_history"))
    return train_and_save(
        sale_price.SalePriceModel, examples, new_scratch_path(spark, "sale-price-model")
    ).predict(examples)


def learn_covered_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the covered surface of every listing with a plausible total surface."""
    examples = covered_surface.build_examples(
        read_table(spark, data_dir, "raw_listings")
    )
    model = train_and_save(
        covered_surface.CoveredSurfaceModel,
        examples,
        new_scratch_path(spark, "covered-surface-model"),
    )
    return model.predict(examples).select(
        "listing_id",
        "surface_total",
        "surface_covered",
        "held_out",
        "predicted_covered",
    )


def rescue_rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover listings rejected by cleaning, by filling in labelled values and imputing the covered surface."""
    listings = read_table(spark, data_dir, "raw_listings")
    model_dir = new_scratch_path(spark, "covered-surface-model")
    model = train_and_save(
        covered_surface.CoveredSurfaceModel,
        covered_surface.build_examples(listings),
        model_dir,
    )
    rejected = cleaning.rejects(cleaning.spread_ads(listings))
    filled = cleaning.fill_features(rejected, LABELLED).drop(
        *cleaning.ORIGIN_COLUMNS.values()
    )
    imputed = materialised(model.fill(filled), "mended-rejects")
    return cleaning.clean(imputed, keep=["listing_id", "reason", "is_predicted"])


def learn_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the property type for every distinct title from labelled export rows and API items."""
    examples = property_type.examples(read_table(spark, data_dir, "raw_listings"))
    model = train_and_save(
        property_type.PropertyTypeModel,
        examples,
        new_scratch_path(spark, "property-type-model"),
    )
    api_titles = extract_item_titles(
        read_table(spark, data_dir, "api_items")
    ).selectExpr("title", "true AS from_api")
    titles = api_titles.union(examples.selectExpr("title", "false")).filter(
        "title != ''"
    )
    return model.predict(
        aggregate(titles, ["title"], api_items_seen="count_if(from_api)")
    )


def learn_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster homes for sale into eight segments by size and price level."""
    homes = materialised(
        segments.aggregate_sale_listings(
            read_table(spark, data_dir, "property_history")
        ),
        "homes",
    )
    model = segments.SegmentModel.train(homes)
    model.save(spark, new_scratch_path(spark, "segment-model"))
    return model.assign(homes)


def learn_delisting_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each listing in its source's latest successful crawl is absent from the next."""
    examples = delisting.examples(
        extract_distinct_postings(read_fetches(all_portals(spark, data_dir)))
    )
    model = train_and_save(
        delisting.DelistingModel, examples, new_scratch_path(spark, "delisting-model")
    )
    predictions = model.predict(examples.filter("label IS NULL"))
    return predictions.selectExpr(
        *AD_KEYS, "crawl_date", "price", "currency", "times_seen", "delisting_risk"
    )
