"""Tests for the ML models, evaluated on holdout data against simple baselines."""

import json
from datetime import date
from random import Random

import numpy as np
import pytest

from casaflow import schemas
from casaflow.learning import (
    covered_surface,
    delisting,
    property_type,
    sale_price,
    segments,
)
from casaflow.learning.common import train_and_save
from casaflow.operators.crawls import deduplicate_postings
from casaflow.plans import models
from casaflow.plans.catalog import build_reference_sql
from tests import builders as make
from tests.support import (
    connect_duckdb,
    create_dataframe,
    collect_sorted_tuples,
    write_tables,
)


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_sale_price_model_beats_neighborhood_median_baseline(spark, sample_dir):
    predictions = to_pandas(models.learn_sale_price(spark, sample_dir))
    train = predictions[~predictions.held_out]
    holdout = predictions[predictions.held_out]
    baseline = holdout.neighborhood.map(
        train.groupby("neighborhood").price.median()
    ).fillna(train.price.median())
    assert len(holdout) >= 100 and (holdout.created_on >= date(2021, 7, 1)).all()
    assert (
        abs(holdout.predicted_price / holdout.price - 1).median()
        <= 0.6 * abs(baseline / holdout.price - 1).median()
    )


def test_saved_sale_price_model_ignores_holdout_prices_and_handles_unseen_neighborhoods(
    spark, tmp_path
):
    train_rows = [
        make.make_history_row(
            surface_total=size, surface_covered=size, price=2000 * size
        )
        for size in range(30, 90)
    ]
    holdout_rows = [
        make.make_history_row(created_on=date(2021, 7, 1), price=4_000_000)
    ] * 200
    examples_df = sale_price.examples(
        create_dataframe(
            spark, schemas.PROPERTY_HISTORY_SCHEMA, train_rows + holdout_rows
        )
    )
    train_and_save(sale_price.SalePriceModel, examples_df, str(tmp_path))
    assert json.loads((tmp_path / "report.json").read_text())["rows"] == 200

    common_fields = {"surface_total": 50.0, "surface_covered": 50.0, "price": None}
    new_rows = [
        make.make_history_row(neighborhood=neighborhood, **common_fields)
        for neighborhood in ("Miraluz", "Nuevo")
    ]
    model = sale_price.SalePriceModel.load(spark, str(tmp_path))
    predicted_prices = to_pandas(
        model.predict(
            create_dataframe(spark, schemas.PROPERTY_HISTORY_SCHEMA, new_rows)
        )
    ).predicted_price
    assert list(predicted_prices) == pytest.approx([100_000] * 2, rel=0.01)


def test_covered_surface_model_beats_total_surface_baseline(spark, sample_dir):
    predictions = to_pandas(models.learn_covered_surface(spark, sample_dir))
    assert (
        (predictions.predicted_covered > 0)
        & (predictions.predicted_covered <= predictions.surface_total)
    ).all()
    holdout = predictions[
        predictions.held_out
        & (predictions.surface_covered >= 10)
        & (predictions.surface_covered <= predictions.surface_total)
    ]
    baseline_error = (holdout.surface_total - holdout.surface_covered).median()
    assert (
        len(holdout) >= 100
        and abs(holdout.predicted_covered - holdout.surface_covered).median()
        <= 0.7 * baseline_error
    )


def test_covered_surface_model_predicts_without_training_rows(spark, tmp_path):
    examples_df = covered_surface.build_examples(
        create_dataframe(
            spark,
            schemas.RAW_LISTINGS_SCHEMA,
            [{"listing_id": 1, "surface_total": 100.0}],
        )
    )
    train_and_save(covered_surface.CoveredSurfaceModel, examples_df, str(tmp_path))
    predictions_df = covered_surface.CoveredSurfaceModel.load(
        spark, str(tmp_path)
    ).predict(examples_df)
    assert collect_sorted_tuples(
        predictions_df, "held_out", "round(predicted_covered)"
    ) == [(False, 90)]


def test_rejected_listings_are_recovered_by_text_extraction_and_imputation(
    spark, tmp_path
):
    valid_rows = [
        make.make_raw_listing(surface_total=size, surface_covered=0.8 * size)
        for size in range(40, 90)
    ]
    rejected_rows = [
        make.make_raw_listing(listing_id=2, bathrooms=None, description="Baños: 3"),
        make.make_raw_listing(
            listing_id=3,
            surface_total=None,
            surface_covered=None,
            title="Superficie total: 50",
        ),
        make.make_raw_listing(listing_id=4, surface_total=5.0, surface_covered=None),
        make.make_raw_listing(listing_id=5, price=None, surface_covered=None),
    ]
    recovered_df = models.rescue_rejected_listings(
        spark, write_tables(tmp_path, raw_listings=valid_rows + rejected_rows)
    )
    assert collect_sorted_tuples(
        recovered_df,
        "listing_id",
        "reason",
        "is_predicted",
        "bathrooms",
        "round(surface_covered)",
    ) == [
        (2, "bathrooms", False, 3, 60),
        (3, "surface_covered", True, 1, 40),
    ]


def test_property_type_model_beats_majority_class_baseline(spark, sample_dir):
    titles = to_pandas(models.learn_property_type(spark, sample_dir))
    assert titles.title.is_unique and titles.api_items_seen.sum() > 0
    assert titles.groupby(titles.title.str.lower()).predicted_type.nunique().max() == 1
    with connect_duckdb(sample_dir) as connection:
        connection.register("titles", titles)
        row_count, model_errors, baseline_errors = connection.sql("""
            SELECT count(*), count_if(predicted_type != property_type), count_if(property_type != 'Departamento')
            FROM raw_listings JOIN titles USING (title)
            WHERE property_type IN ('Departamento', 'PH', 'Casa') AND try_cast(created_on AS DATE) >= '2021-07-01'
        """).fetchall()[0]
    assert row_count >= 100 and model_errors <= 0.6 * baseline_errors


def test_missing_property_type_does_not_shift_class_labels(spark, tmp_path):
    rows = [
        make.make_raw_listing(title="Chalet", property_type="Casa"),
        make.make_raw_listing(title="Piso"),
    ] * 5
    examples_df = property_type.examples(
        create_dataframe(spark, schemas.RAW_LISTINGS_SCHEMA, rows)
    )
    train_and_save(property_type.PropertyTypeModel, examples_df, str(tmp_path))
    titles_df = create_dataframe(
        spark, "title string", [{"title": "CHALET con jardín nuevo"}, {"title": "piso"}]
    )
    assert collect_sorted_tuples(
        property_type.PropertyTypeModel.load(spark, str(tmp_path)).predict(titles_df),
        "predicted_type",
    ) == [
        ("Casa",),
        ("Departamento",),
    ]


def test_market_segments_are_compact_and_stable(spark, sample_dir):
    assignments = to_pandas(models.learn_market_segments(spark, sample_dir))
    listings = assignments.loc[assignments.index.repeat(assignments.listings)]
    features = np.column_stack(
        [
            listings.rooms,
            np.log(listings.surface_total),
            np.log(listings.price / listings.surface_total),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(listings.segment) == set(range(8))
    centroids = np.array(
        [features[listings.segment == segment].mean(axis=0) for segment in range(8)]
    )
    assert ((features - centroids[listings.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == listings.segment
    ).mean() >= 0.95


def test_all_segments_are_used_when_data_has_two_dense_clusters(spark):
    rows = [
        make.make_history_row(rooms=rooms, price=100_000 * rooms + offset)
        for rooms in (1, 5)
        for offset in range(300)
    ]
    aggregated_df = segments.aggregate_sale_listings(
        create_dataframe(spark, schemas.PROPERTY_HISTORY_SCHEMA, rows)
    )
    assert collect_sorted_tuples(
        segments.SegmentModel.train(aggregated_df).assign(aggregated_df),
        "count(DISTINCT segment)",
    ) == [(8,)]


def test_saved_segment_model_assigns_new_listings_despite_constant_feature(
    spark, tmp_path
):
    rows = [make.make_history_row(price=price) for price in (20_000, 20_000, 900_000)]
    aggregated_df = segments.aggregate_sale_listings(
        create_dataframe(spark, schemas.PROPERTY_HISTORY_SCHEMA, rows)
    )
    segments.SegmentModel.train(aggregated_df).save(spark, str(tmp_path))
    new_listings_df = create_dataframe(
        spark,
        schemas.PROPERTY_HISTORY_SCHEMA,
        [make.make_history_row(price=price) for price in (25_000, 800_000)],
    )
    assignments_df = segments.SegmentModel.load(spark, str(tmp_path)).assign(
        new_listings_df
    )
    assert collect_sorted_tuples(assignments_df, "price", "segment") == [
        (25_000, 0),
        (800_000, 1),
    ]


def test_delisting_model_learns_higher_risk_for_cheaper_listings(spark, tmp_path):
    rng, rows = Random(0), []
    for listing_id in range(800):
        price = rng.choice([50_000, 150_000])
        week = rng.randrange(5)
        while week < 5:
            rows.append(
                make.make_live_row(
                    url=str(listing_id),
                    price=price,
                    crawl_date=make.date_for_week(week),
                    occurrences=1,
                )
            )
            week = 5 if rng.random() < (0.7 if price == 50_000 else 0.1) else week + 1
    examples_df = delisting.examples(
        create_dataframe(
            spark,
            f"{schemas.LIVE_LISTINGS_SCHEMA}, crawl_date date, occurrences bigint",
            rows,
        )
    )
    train_and_save(delisting.DelistingModel, examples_df, str(tmp_path))
    report = json.loads((tmp_path / "report.json").read_text())
    assert (
        report["rows"] >= 100
        and report["model_error"] < 0.75 * report["baseline_error"]
    )

    predictions = to_pandas(
        delisting.DelistingModel.load(spark, str(tmp_path)).predict(
            examples_df.where("label IS NULL")
        )
    )
    assert set(predictions.url) == {
        row["url"] for row in rows if row["crawl_date"] == make.date_for_week(4)
    }
    assert list(predictions.groupby("price").delisting_risk.mean()) == pytest.approx(
        [0.7, 0.1], abs=0.1
    )


def test_delisting_model_predicts_base_rate_for_uninformative_features(spark):
    rng = Random(1)
    first_crawl = [
        make.make_live_row(
            url=str(listing_id), rooms=rng.randint(1, 5), crawl_date=make.BASE_DATE
        )
        for listing_id in range(400)
    ]
    second_crawl = [
        row | {"crawl_date": make.date_for_week(1)} for row in first_crawl[:300]
    ]
    schema = f"{schemas.LIVE_LISTINGS_SCHEMA}, crawl_date date, occurrences bigint"
    examples_df = delisting.examples(
        create_dataframe(spark, schema, first_crawl + second_crawl)
    )
    predictions_df = delisting.DelistingModel.train(examples_df).predict(examples_df)
    assert collect_sorted_tuples(
        predictions_df, "min(delisting_risk)", "max(delisting_risk)"
    ) == [pytest.approx((0.25, 0.25), abs=1e-3)]


def test_delisting_model_beats_base_rate_on_longer_crawl_history(spark, sample_dir):
    postings_df = spark.read.parquet(f"{sample_dir}/later_postings.parquet").selectExpr(
        "*", "0 fetch_id", "price pos"
    )
    examples_df = delisting.examples(deduplicate_postings(postings_df))
    report = delisting.DelistingModel.train(examples_df).evaluate(examples_df)
    assert report.model_error < 0.98 * report.baseline_error
