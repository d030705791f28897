"""Jobs that train and evaluate price models on the stored listings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotmill.config import DEFAULTS, Settings
from lotmill.models import training
from lotmill.models.depreciation import fit_depreciation
from lotmill.models.forest import ForestModel
from lotmill.models.linear import LinearModel
from lotmill.models.store import BEST_MODEL, read_saved_model, save_model
from lotmill.operators.features import (
    examples_from_features,
    build_model_examples,
    filter_complete_features,
)
from lotmill.plans.features import publish_features
from lotmill.session import run_concurrently, create_small_dataframe
from lotmill.sources.scratch import materialize
from lotmill.sources.tables import read_listings
from lotmill.sources.warehouse import Warehouse

METRICS_REPORT = "model_metrics"

_PREDICTION_COLUMNS = ("listing_id", "selling_price", "predicted_price")
_COMPARISON_SCHEMA = (
    "model_name string, mae double, rmse double, r2_score double, is_best boolean, "
    "train_samples bigint, test_samples bigint"
)


def train_price_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train linear and random forest price models, and save the one with the better test score.

    Listings whose ID is divisible by five form the test set. Saves a metrics report and the model with the
    higher test R-squared, preferring the linear model on a tie. Returns one row of metrics per model.
    """
    # Training two models takes enough passes to justify materializing the features; training one does not.
    examples_df = materialize(_load_examples(spark, data_dir, settings))
    comparison = publish_best_model(examples_df, Warehouse(spark, output_dir), settings)
    sample_counts = {
        "train_samples": comparison.train_samples,
        "test_samples": comparison.test_samples,
    }
    records = [
        {
            "model_name": name,
            **metrics,
            "is_best": name == comparison.best.name,
            **sample_counts,
        }
        for name, metrics in comparison.metrics.items()
    ]
    return create_small_dataframe(spark, records, _COMPARISON_SCHEMA)


def train_from_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the feature table, and train both models from it on a seeded random split.

    `settings.test_share` and `settings.seed` determine the split, as in `split_train_test`. Saves the best model
    and a metrics report. Returns one row per usable listing with its split label, its price, both models'
    predictions (test rows only), and the name of the best model.
    """
    warehouse = Warehouse(spark, output_dir)
    examples_df = examples_from_features(
        publish_features(read_listings(spark, data_dir), warehouse, settings)
    )
    comparison = publish_best_model(
        examples_df, warehouse, replace(settings, random_split=True)
    )
    linear_model, forest_model = comparison.models
    forest_predictions_df = forest_model.predict(
        examples_df.filter(comparison.held_out), "forest_price"
    )
    test_df = forest_predictions_df.withColumns(
        {"split": lit("test"), "linear_price": linear_model.prediction()}
    )
    train_df = examples_df.filter(~comparison.held_out).withColumn(
        "split", lit("train")
    )
    return test_df.unionByName(train_df, allowMissingColumns=True).select(
        "listing_id",
        "split",
        "selling_price",
        "linear_price",
        "forest_price",
        lit(comparison.best.name).alias("best_model"),
    )


def publish_best_model(
    examples_df: DataFrame, warehouse: Warehouse, settings: Settings
) -> training.ModelComparison:
    """Compare the models, then save the best model and the metrics report."""
    comparison = training.compare_models(examples_df, settings)
    save_model(comparison.best, warehouse.model(BEST_MODEL))
    warehouse.write_report(METRICS_REPORT, comparison.to_document())
    return comparison


def split_train_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sample exactly 20% of the listings, rounded up, as a test set.

    Returns one row per listing with complete features. The split depends only on the IDs and the seed, and is
    unbiased even if the IDs follow a pattern.
    """
    mileage_df = read_listings(spark, data_dir).select("listing_id", "km_driven")
    return training.random_split(filter_complete_features(mileage_df), settings)


def linear_price_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the linear model on the training set and predict prices for the test set."""
    train_df, test_df = training.holdout_split(
        _load_examples(spark, data_dir, settings), settings
    )
    return LinearModel.fit(train_df).predict(test_df).select(*_PREDICTION_COLUMNS)


def forest_price_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the random forest on the training set and predict prices for the test set."""
    train_df, test_df = training.holdout_split(
        _load_examples(spark, data_dir, settings), settings
    )
    return (
        ForestModel.fit(train_df, settings=settings)
        .predict(test_df)
        .select(*_PREDICTION_COLUMNS)
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank features by random forest importance, measured as their share of the total variance reduction."""
    train_df, _ = training.holdout_split(
        _load_examples(spark, data_dir, settings), settings
    )
    importances = ForestModel.fit(train_df, settings=settings).importances()
    ranked = enumerate(
        sorted(importances, key=lambda feature: (-importances[feature], feature)),
        start=1,
    )
    records = [
        {"rank": rank, "feature": feature, "importance": importances[feature]}
        for rank, feature in ranked
    ]
    return create_small_dataframe(
        spark, records, "rank int, feature string, importance double"
    )


def cross_validate_linear_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run five-fold cross-validation on the linear model.

    Listings are assigned to folds by ID. Returns one row of metrics per fold, from a model fitted on the others.
    """
    return training.cross_validate_linear(
        _load_examples(spark, data_dir, settings), settings
    )


def measure_average_leakage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure target leakage in the linear model's test metrics when price averages include the test set."""

    def evaluate_variant(training_only: bool) -> dict[str, object]:
        variant_settings = replace(settings, training_only_averages=training_only)
        train_df, test_df = training.holdout_split(
            _load_examples(spark, data_dir, variant_settings), variant_settings
        )
        source = "training_listings" if training_only else "all_listings"
        return {
            "averages_from": source,
            **training.evaluate_model(LinearModel.fit(train_df), test_df),
        }

    records = run_concurrently(
        spark,
        lambda: evaluate_variant(training_only=False),
        lambda: evaluate_variant(training_only=True),
    )
    return create_small_dataframe(
        spark, records, "averages_from string, mae double, rmse double, r2_score double"
    )


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    trained_in: str | None = None,
) -> DataFrame:
    """Evaluate the saved model by brand to detect model drift.

    Returns one row per brand plus an overall row, with prediction bias and error metrics on the stored
    listings.
    """
    model = read_saved_model(spark, data_dir, trained_in)
    return training.errors_by_brand(
        build_model_examples(read_listings(spark, data_dir), settings, keep=["brand"]),
        model,
    )


def brand_depreciation_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the depreciation rate of each brand.

    Returns one row per brand with at least 30 dated listings: the change in log price per year of age and per
    10,000 km, and the goodness of fit.
    """
    return fit_depreciation(read_listings(spark, data_dir))


def _load_examples(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return build_model_examples(read_listings(spark, data_dir), settings)
