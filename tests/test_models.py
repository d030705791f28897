"""Test fitted models against a least-squares reference and on held-out listings."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from lotmill import ForestSettings, Settings
from lotmill.errors import MissingInputError, NoTrainingDataError
from lotmill.models import training
from lotmill.models.depreciation import fit_depreciation
from lotmill.models.forest import ForestModel
from lotmill.models.linear import LinearModel
from lotmill.models.store import load_model, read_saved_model, save_model
from lotmill.operators.features import build_model_examples
from lotmill.plans import features_sql, modeling
from lotmill.schemas import MODEL_FEATURES
from lotmill.sources.scratch import materialize
from tests.support import (
    add_parquet_file,
    assert_same_records,
    column,
    frame,
    listing,
    rows,
    run_sql,
    create_partitioned_df,
)

SMALL_FOREST = Settings(forest=ForestSettings(trees=10, max_depth=6))


@pytest.fixture(scope="module")
def featured(odd_dir):
    """Compute reference features for the listings in odd_dir without Spark."""
    return (
        run_sql(odd_dir, features_sql.LISTING_FEATURES)
        .to_pandas()
        .set_index("listing_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def examples(spark, small_dir):
    return materialize(
        build_model_examples(spark.read.parquet(f"{small_dir}/stored_listings.parquet"))
    )


def fit_reference_model(features_pdf, fold=0):
    """Return the fold's actual prices and predictions from a least-squares fit on the other folds."""
    complete_pdf = features_pdf.dropna(subset=list(MODEL_FEATURES))
    design_matrix = np.column_stack(
        [np.ones(len(complete_pdf)), complete_pdf[list(MODEL_FEATURES)]]
    )
    in_fold = complete_pdf.index % 5 == fold
    prices = complete_pdf["selling_price"]
    weights = np.linalg.lstsq(design_matrix[~in_fold], prices[~in_fold], rcond=1e-15)[0]
    return prices[in_fold], design_matrix[in_fold] @ weights


def compute_error_metrics(prices, predictions):
    errors = predictions - prices
    mse = (errors**2).mean()
    return {
        "mae": errors.abs().mean(),
        "rmse": mse**0.5,
        "r2_score": 1 - mse / prices.var(ddof=0),
    }


def round_metrics(metrics):
    return {
        name: round(value, 4 if name == "r2_score" else 2)
        for name, value in metrics.items()
    }


def test_linear_predictions_match_reference(spark, odd_dir, featured):
    prices, predictions = fit_reference_model(featured)
    actual = rows(modeling.linear_price_predictions(spark, odd_dir))
    assert [(row["listing_id"], row["selling_price"]) for row in actual] == list(
        prices.items()
    )
    assert [row["predicted_price"] for row in actual] == pytest.approx(
        predictions, abs=1e-3
    )


def test_collinear_and_constant_features_are_fitted_exactly(spark):
    years = np.arange(2000, 2020)
    train_df = create_partitioned_df(
        spark,
        year=years,
        car_age=2024 - years,
        km_driven=[0.1] * 20,
        selling_price=300.0 * years - 5e5,
    )
    predictions_df = LinearModel.fit(
        train_df, ["year", "car_age", "km_driven"]
    ).predict(train_df)
    assert column(predictions_df, "predicted_price", by="year") == pytest.approx(
        300.0 * years - 5e5
    )


def test_cross_validation_matches_reference_for_each_fold(spark, odd_dir, featured):
    total = featured["log_mileage"].count()
    expected = []
    for fold in range(5):
        prices, predictions = fit_reference_model(featured, fold)
        sizes = {
            "fold": fold,
            "train_samples": total - len(prices),
            "test_samples": len(prices),
        }
        expected.append(
            pytest.approx(sizes | compute_error_metrics(prices, predictions))
        )
    assert rows(modeling.cross_validate_linear_model(spark, odd_dir)) == expected


def test_target_leakage_metrics_match_reference(spark, odd_dir, featured):
    averages = (
        run_sql(odd_dir, features_sql.HOLDOUT_AVERAGES)
        .to_pandas()
        .set_index("listing_id")
    )
    variants = {
        "all_listings": featured,
        "training_listings": featured.assign(**averages),
    }
    expected = [
        {
            "averages_from": name,
            **round_metrics(compute_error_metrics(*fit_reference_model(pdf))),
        }
        for name, pdf in variants.items()
    ]
    assert_same_records(
        rows(modeling.measure_average_leakage(spark, odd_dir)), expected
    )


def test_depreciation_matches_reference_for_each_brand(spark, odd_dir, featured):
    expected = []
    for brand, brand_pdf in (
        featured.dropna(subset="listing_date")
        .query("selling_price > 0")
        .groupby("brand")
    ):
        if len(brand_pdf) >= 30:
            ages = (brand_pdf["listing_year"] - brand_pdf["year"]).clip(lower=0)
            design_matrix = np.column_stack(
                [np.ones(len(brand_pdf)), ages, brand_pdf["km_driven"] / 10_000]
            )
            weights = np.linalg.lstsq(design_matrix, brand_pdf["log_price"])[0]
            r2_score = compute_error_metrics(
                brand_pdf["log_price"], design_matrix @ weights
            )["r2_score"]
            expected.append(pytest.approx((brand, len(brand_pdf), *weights, r2_score)))
    assert [
        tuple(row.values())
        for row in rows(modeling.brand_depreciation_models(spark, odd_dir))
    ] == expected


def test_depreciation_is_null_without_unique_solution(spark):
    overrides_by_brand = {
        "one age": lambda n: {"km_driven": 1000.0 * n, "selling_price": 9000.0 - n},
        "in step": lambda n: {
            "year": 2020 - n,
            "km_driven": 12345.6 * n,
            "selling_price": 9000.0 - n,
        },
        "one price": lambda n: {
            "year": 2020 - n % 7,
            "km_driven": 1000.0 * n,
            "listing_date": date(2024, 1, 1),
        },
    }
    stored_rows = [
        listing(0, brand=brand, **make_overrides(n))
        for brand, make_overrides in overrides_by_brand.items()
        for n in range(30)
    ]
    listings_df = frame(spark, "stored_listings", stored_rows).repartition(3)
    fits = rows(fit_depreciation(listings_df), "brand", "per_year", "r2_score")
    assert fits == [
        ("in step", None, None),
        ("one age", None, None),
        ("one price", pytest.approx(0), None),
    ]


def test_random_split_is_exact_uniform_and_deterministic(spark):
    ids_df = spark.range(0, 100_005, 5).toDF("listing_id")
    split_pdf = pd.DataFrame(rows(training.random_split(ids_df)))
    assert split_pdf[["train_rows", "test_rows"]].drop_duplicates().values.tolist() == [
        [16_000, 4001]
    ]
    is_test = split_pdf["split"] == "test"
    assert is_test.sum() == 4001
    assert is_test.groupby(split_pdf.index // 2001).mean().between(0.17, 0.23).all()
    assert split_pdf.equals(
        pd.DataFrame(rows(training.random_split(ids_df.repartition(7))))
    )
    assert not split_pdf.equals(
        pd.DataFrame(rows(training.random_split(ids_df, Settings(seed=1))))
    )


def test_split_covers_listings_with_non_null_features(
    spark, odd_dir, empty_dir, featured
):
    split_rows = rows(modeling.split_train_test(spark, odd_dir))
    assert [row["listing_id"] for row in split_rows] == featured[
        "log_mileage"
    ].dropna().index.tolist()
    assert sum(row["split"] == "test" for row in split_rows) == math.ceil(
        len(split_rows) / 5
    )
    assert rows(modeling.split_train_test(spark, empty_dir)) == []


def test_forest_outperforms_linear_model_on_holdout(
    spark, medium_dir, output_dir, warehouse
):
    linear, forest = rows(modeling.train_price_models(spark, medium_dir, output_dir))
    features_pdf = (
        run_sql(medium_dir, features_sql.LISTING_FEATURES)
        .to_pandas()
        .set_index("listing_id")
    )
    prices, predictions = fit_reference_model(features_pdf)
    sizes = {
        "train_samples": features_pdf["log_mileage"].count() - len(prices),
        "test_samples": len(prices),
    }
    metrics = round_metrics(compute_error_metrics(prices, predictions))
    assert linear == {
        "model_name": "Linear Regression",
        **metrics,
        "is_best": False,
        **sizes,
    }
    assert forest["is_best"] and forest["r2_score"] > linear["r2_score"]

    report = warehouse.read_report("model_metrics")
    assert (
        report["training_info"].items() >= {**sizes, "target": "selling_price"}.items()
    )
    assert report["training_info"]["features_used"] == list(MODEL_FEATURES)
    saved_model = read_saved_model(spark, medium_dir, trained_in=output_dir)
    assert sum(tree_group.getNumTrees for tree_group in saved_model.groves) == 100
    test_df = spark.createDataFrame(
        features_pdf.loc[prices.index, [*MODEL_FEATURES, "selling_price"]]
    )
    assert report["best_model"] == {
        "model": "Random Forest",
        **training.evaluate_model(saved_model, test_df),
    }


def test_forest_predictions_cover_holdout_and_stay_within_training_range(
    spark, odd_dir, featured
):
    predictions_pdf = pd.DataFrame(
        rows(modeling.forest_price_predictions(spark, odd_dir, SMALL_FOREST))
    ).set_index("listing_id")
    prices, _ = fit_reference_model(featured)
    assert predictions_pdf["selling_price"].equals(prices)
    train_prices = featured.loc[featured.index % 5 != 0, "selling_price"]
    assert (
        predictions_pdf["predicted_price"]
        .between(train_prices.min(), train_prices.max())
        .all()
    )


def test_forest_learns_nonlinear_pattern(spark, tmp_path):
    prices = {"CNG": 9000.0, "Diesel": 1000.0, "Electric": 9000.0}
    fuels = list(prices) * 100
    stored_rows = [
        listing(n, fuel=fuel, selling_price=prices[fuel], km_driven=n - 3.0)
        for n, fuel in enumerate(fuels)
    ]
    data_dir = add_parquet_file(tmp_path, "stored_listings", stored_rows)
    predictions = rows(
        modeling.forest_price_predictions(spark, data_dir, SMALL_FOREST),
        "listing_id",
        "predicted_price",
    )
    assert predictions == [
        (n, pytest.approx(prices[fuels[n]])) for n in range(5, 300, 5)
    ]
    top_feature = rows(
        modeling.forest_feature_importance(spark, data_dir, SMALL_FOREST)
    )[0]
    assert (top_feature["rank"], top_feature["feature"]) == (1, "fuel_type_encoded")
    assert top_feature["importance"] == pytest.approx(1)


def test_feature_importances_are_sorted_and_normalized(spark, small_dir):
    ranking = rows(modeling.forest_feature_importance(spark, small_dir, SMALL_FOREST))
    importances = {row["feature"]: row["importance"] for row in ranking}
    assert sorted(importances) == sorted(MODEL_FEATURES)
    assert list(importances.values()) == sorted(importances.values(), reverse=True)
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["model_average_price"] > importances["seller_type_encoded"]


def test_forest_is_independent_of_partitioning_row_order_and_memory(
    examples, monkeypatch
):
    def fit_and_predict(train_df):
        return rows(ForestModel.fit(train_df, settings=SMALL_FOREST).predict(examples))

    monkeypatch.setattr("lotmill.models.forest._ROWS_PER_TASK", examples.count() // 3)
    expected = fit_and_predict(examples)
    monkeypatch.setattr("lotmill.models.forest.heap_mb", lambda _: 16)
    monkeypatch.setattr("lotmill.models.forest.executor_size", lambda _: (16, 8))
    assert (
        fit_and_predict(examples.repartition(5).sortWithinPartitions("km_driven"))
        == expected
    )


def test_save_overwrites_model_and_round_trip_preserves_predictions(
    examples, warehouse
):
    model_dir = warehouse.model("any")
    with pytest.raises(MissingInputError, match="saved model"):
        load_model(model_dir)
    for model in (
        ForestModel.fit(examples, settings=SMALL_FOREST),
        LinearModel.fit(examples),
    ):
        save_model(model, model_dir)
        loaded = load_model(model_dir)
        assert (loaded.name, loaded.features) == (model.name, MODEL_FEATURES)
        assert rows(loaded.predict(examples)) == rows(model.predict(examples))


def test_repeated_saves_retain_at_most_two_forest_versions(examples, warehouse):
    model_dir = warehouse.model("any")
    model = ForestModel.fit(
        examples, settings=Settings(forest=ForestSettings(trees=1, max_depth=1))
    )
    for _ in range(3):
        save_model(model, model_dir)
    assert sorted(model_dir.child_names()) == ["a", "b", "manifest.json"]


@pytest.mark.parametrize(
    ("linear", "forest", "winner"), [(0.8, 0.8, 0), (0.8, 0.8001, 1), (None, None, 0)]
)
def test_model_selection_prefers_linear_model_on_tie(linear, forest, winner):
    models = (LinearModel(0.0, {}), ForestModel((), (), (0.0, 0.0)))
    metrics = {
        LinearModel.name: {"r2_score": linear},
        ForestModel.name: {"r2_score": forest},
    }
    assert training.ModelComparison(models, metrics, 4, 1).best is models[winner]


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(NoTrainingDataError):
        modeling.train_price_models(spark, empty_dir)
