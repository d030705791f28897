"""Score price requests with a trained model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, format_number, lit

from lotmill.config import DEFAULTS, Settings
from lotmill.functions.numbers import clip_lower, round_half_even
from lotmill.functions.text import normalize_for_matching
from lotmill.models.store import PriceModel
from lotmill.operators.features import average_prices
from lotmill.operators.lookups import join_lookups
from lotmill.operators.requests import add_request_features, valid_requests
from lotmill.schemas import AVERAGE_COLUMNS


def score_valid_requests(
    requests_df: DataFrame, model: PriceModel, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid requests with a non-negative predicted price, both numeric and formatted. Supports streaming."""
    predictions_df = model.predict(
        add_request_features(valid_requests(requests_df, settings), settings),
        "_prediction",
    )
    whole_euros = format_number(clip_lower(col("_prediction"), 0.0), 0)
    return predictions_df.select(
        *requests_df.columns,
        _round_predicted_price("_prediction").alias("predicted_price"),
        concat(lit("EUR "), whole_euros).alias("predicted_price_formatted"),
        lit(model.name).alias("model_used"),
    )


def compare_with_market(
    requests_df: DataFrame,
    listings_df: DataFrame,
    model: PriceModel,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each valid request twice: with the default average prices, and with the averages for its brand and model.

    The brand and model join keys ignore case and surrounding whitespace.
    """
    normalized_keys = {key: normalize_for_matching(col(key)) for key in AVERAGE_COLUMNS}
    features_df = add_request_features(
        valid_requests(requests_df.withColumns(normalized_keys), settings), settings
    )
    default_scored_df = model.predict(features_df, "_default").drop(
        *AVERAGE_COLUMNS.values()
    )
    joined_df = join_lookups(
        default_scored_df, *average_prices(listings_df.withColumns(normalized_keys))
    )
    market_features_df = joined_df.fillna(
        settings.default_market_price, list(AVERAGE_COLUMNS.values())
    )
    return model.predict(market_features_df, "_market").select(
        "request_id",
        *AVERAGE_COLUMNS.values(),
        _round_predicted_price("_default").alias("default_price"),
        _round_predicted_price("_market").alias("market_price"),
    )


def _round_predicted_price(prediction_col: str) -> Column:
    return round_half_even(clip_lower(col(prediction_col), 0.0), 2)
