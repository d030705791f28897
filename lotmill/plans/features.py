"""Jobs that build model features from the stored listings."""

from pyspark.sql import DataFrame, SparkSession

from lotmill.config import DEFAULTS, Settings
from lotmill.functions.listing import is_held_out
from lotmill.models.training import correlations
from lotmill.operators import features
from lotmill.operators.drift import feature_drift
from lotmill.operators.encoding import compare_codes
from lotmill.operators.requests import add_request_features, valid_requests
from lotmill.schemas import AVERAGE_COLUMNS, MODEL_FEATURES
from lotmill.session import run_concurrently
from lotmill.sources.tables import (
    FEATURE_TABLE,
    PRICE_REQUESTS,
    read_listings,
    read_table,
)
from lotmill.sources.warehouse import Warehouse

CATEGORY_CODES = "category_codes"


def engineer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add nineteen features to each stored listing for modeling and reporting.

    The features cover age and usage, price level and segment, encoded categories, and monthly market
    aggregates. Ages are relative to `settings.current_year`. Overwrites and returns `ml_features`, and writes
    a CSV export and the category code table.
    """
    return publish_features(
        read_listings(spark, data_dir), Warehouse(spark, output_dir), settings
    )


def publish_features(
    listings: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Overwrite the feature table, its CSV export and the category code table. Returns the feature table."""
    features_df, category_codes = features.engineer(listings, settings)
    feature_table, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            FEATURE_TABLE, features_df, csv_compression=settings.export_compression
        ),
        lambda: warehouse.replace_table(CATEGORY_CODES, category_codes),
    )
    return feature_table


def category_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect category encoding mismatches between training and scoring.

    Training indexes the values observed in the listings, while scoring indexes the valid values. Returns one row
    per value in the listings or requests, with both codes, whether they match, and occurrence counts.
    """
    return compare_codes(
        read_listings(spark, data_dir), read_table(spark, data_dir, PRICE_REQUESTS)
    )


def holdout_price_averages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each listing's brand and model average prices from the training split only, to avoid leakage.

    A brand or model with no training listings falls back to the global training mean and is flagged as unseen.
    """
    with_averages = features.add_holdout_averages(
        read_listings(spark, data_dir), settings
    )
    is_test = is_held_out(settings).alias("is_test")
    return with_averages.select(
        "listing_id", is_test, *AVERAGE_COLUMNS.values(), "brand_seen", "model_seen"
    )


def feature_price_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations to identify price predictors and redundant features.

    Returns one row per pair among the price and the eleven model features. The Pearson coefficient is null if
    either variable is constant.
    """
    return correlations(
        features.build_model_examples(read_listings(spark, data_dir), settings)
    )


def measure_feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure feature drift between the stored listings and the price requests.

    Returns one row per model feature, with its mean in the listings and in the valid requests, and the
    Kolmogorov-Smirnov statistic: 0 for identical distributions, 1 for disjoint ranges.
    """
    listings = features.build_model_examples(read_listings(spark, data_dir), settings)
    requests = add_request_features(
        valid_requests(read_table(spark, data_dir, PRICE_REQUESTS), settings), settings
    )
    return feature_drift(listings, requests, MODEL_FEATURES)
