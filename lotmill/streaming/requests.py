"""Streaming jobs for price requests."""

from pyspark.sql import DataFrame, SparkSession

from lotmill.config import DEFAULTS, Settings
from lotmill.models.scoring import score_valid_requests
from lotmill.models.store import read_saved_model
from lotmill.operators.requests import hourly_demand, rejected_requests
from lotmill.schemas import PRICE_REQUEST
from lotmill.sources.batches import last_write_wins
from lotmill.sources.tables import PRICE_REQUESTS
from lotmill.sources.warehouse import Warehouse
from lotmill.streaming.runner import (
    AVAILABLE_NOW,
    LiveTable,
    Pace,
    Sink,
    read_stream,
    run_stream,
)

PREDICTIONS_TABLE = LiveTable("live_price_answers")
REJECTED_REQUESTS_TABLE = LiveTable("live_rejected_requests")
DEMAND_TABLE = LiveTable(
    "live_request_demand", last_write_wins("hour_start", "brand_key")
)

_PREDICTION_COLUMNS = (
    "request_id",
    "requested_at",
    "predicted_price",
    "predicted_price_formatted",
)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
    trained_in: str | None = None,
) -> DataFrame:
    """Append a price prediction for each valid request and quarantine the rest with rejection reasons.

    The model is loaded at startup; the job fails if no saved model exists.
    """
    model = read_saved_model(spark, data_dir, trained_in)
    requests = read_stream(spark, data_dir, PRICE_REQUESTS, PRICE_REQUEST, pace)
    sinks = [
        Sink(
            PREDICTIONS_TABLE,
            lambda batch: score_valid_requests(batch, model, settings).select(
                *_PREDICTION_COLUMNS
            ),
        ),
        Sink(REJECTED_REQUESTS_TABLE, lambda batch: rejected_requests(batch, settings)),
    ]
    return run_stream(requests, Warehouse(spark, output_dir), sinks, pace)


def stream_request_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track live demand by counting total and valid price requests per UTC hour and brand."""
    demand = hourly_demand(
        read_stream(spark, data_dir, PRICE_REQUESTS, PRICE_REQUEST, pace), settings
    )
    return run_stream(demand, Warehouse(spark, output_dir), [Sink(DEMAND_TABLE)], pace)
