"""Jobs that validate and batch-score price requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotmill.config import DEFAULTS, Settings
from lotmill.models import scoring
from lotmill.models.store import PriceModel, read_saved_model
from lotmill.operators import requests
from lotmill.plans.modeling import train_price_models
from lotmill.schemas import MODEL_FEATURES
from lotmill.sources.tables import (
    PRICE_REQUESTS,
    REQUEST_BODIES,
    read_listings,
    read_table,
)
from lotmill.sources.warehouse import Warehouse

PRICE_ANSWERS = "price_answers"
REJECTED_REQUESTS = "rejected_requests"
PARSED_REQUESTS = "parsed_requests"

_ANSWER_COLUMNS = ("predicted_price", "predicted_price_formatted", "model_used")


def score_price_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    trained_in: str | None = None,
) -> DataFrame:
    """Predict a price for each request that has no missing or out-of-range values.

    Writes `price_answers` and `rejected_requests`, both including the request fields, and returns one row per
    request. Raises `MissingInputError` if there is no saved model.
    """
    model = read_saved_model(spark, data_dir, trained_in)
    requests_df = read_table(spark, data_dir, PRICE_REQUESTS)
    predictions_df, rejected_df = _publish_predictions(
        requests_df, model, Warehouse(spark, output_dir), settings
    )
    scored_df = predictions_df.select(
        "request_id", lit("scored").alias("status"), *_ANSWER_COLUMNS
    )
    unscored_df = rejected_df.select("request_id", lit("rejected").alias("status"))
    return scored_df.unionByName(unscored_df, allowMissingColumns=True)


def score_request_bodies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    trained_in: str | None = None,
) -> DataFrame:
    """Score raw JSON request bodies, returning predictions for valid requests and validation errors for the rest."""
    model = read_saved_model(spark, data_dir, trained_in)
    warehouse = Warehouse(spark, output_dir)
    parsed_df = warehouse.replace_table(
        PARSED_REQUESTS, parse_request_bodies(spark, data_dir, settings)
    )
    rejected_df = parsed_df.filter(col("status") != "valid")
    responses_df = scoring.score_valid_requests(parsed_df, model, settings).unionByName(
        rejected_df, allowMissingColumns=True
    )
    return responses_df.select("body_id", "status", "bad_fields", *_ANSWER_COLUMNS)


def train_and_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain the models, then predict a price for each valid request.

    Scoring loads the best model from storage, as a downstream job would. Writes the same outputs as
    `train_price_models` and `score_price_requests`.
    """
    warehouse = Warehouse(spark, output_dir)
    requests_df = read_table(spark, data_dir, PRICE_REQUESTS)
    train_price_models(spark, data_dir, warehouse.root.path, settings)
    model = read_saved_model(spark, data_dir, trained_in=warehouse.root.path)
    predictions_df, _ = _publish_predictions(requests_df, model, warehouse, settings)
    return predictions_df.select("request_id", *_ANSWER_COLUMNS)


def score_with_market_averages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    trained_in: str | None = None,
) -> DataFrame:
    """Compare default predictions with those based on the average prices of each request's brand and car model.

    Returns one row per valid request: the two market averages, the baseline `default_price`, and the
    `market_price` predicted using those averages.
    """
    model = read_saved_model(spark, data_dir, trained_in)
    requests_df = read_table(spark, data_dir, PRICE_REQUESTS)
    return scoring.compare_with_market(
        requests_df, read_listings(spark, data_dir), model, settings
    )


def build_request_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the eleven model input features for each valid request."""
    valid_df = requests.valid_requests(
        read_table(spark, data_dir, PRICE_REQUESTS), settings
    )
    return requests.add_request_features(valid_df, settings).select(
        "request_id", *MODEL_FEATURES
    )


def parse_request_bodies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse JSON request bodies and validate them against the request schema. Bad records never fail the job.

    Returns one row per body: valid with its typed fields, invalid with its `bad_fields`, or malformed if it is
    not exactly one JSON object.
    """
    return requests.parse_bodies(read_table(spark, data_dir, REQUEST_BODIES), settings)


def request_problem_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize validation issues in the price requests.

    Returns one row per field and issue, with the count and share of affected requests. Requests with missing
    or out-of-range values are rejected; unknown categories are encoded as 0 and still scored.
    """
    return requests.count_request_issues(
        read_table(spark, data_dir, PRICE_REQUESTS), settings
    )


def _publish_predictions(
    requests_df: DataFrame, model: PriceModel, warehouse: Warehouse, settings: Settings
) -> list[DataFrame]:
    return warehouse.replace_tables(
        {
            PRICE_ANSWERS: scoring.score_valid_requests(requests_df, model, settings),
            REJECTED_REQUESTS: requests.rejected_requests(requests_df, settings),
        }
    )
