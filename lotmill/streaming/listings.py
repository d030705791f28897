"""Streaming jobs for new listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotmill.config import DEFAULTS, Settings
from lotmill.functions.dates import utc_day
from lotmill.operators.cleaners import CleaningStatistics
from lotmill.operators.reposts import collapse_reposts, combine_sightings
from lotmill.operators.series import BRAND_MONTH, price_series
from lotmill.schemas import INCOMING_LISTING, LISTING, LISTING_DETAILS, RAW_LISTING
from lotmill.sources.batches import last_write_wins
from lotmill.sources.tables import INCOMING_LISTINGS, STORED_LISTINGS, read_listings
from lotmill.sources.warehouse import Warehouse
from lotmill.streaming.runner import (
    AVAILABLE_NOW,
    LiveTable,
    Pace,
    Sink,
    read_stream,
    run_stream,
    deduplicate_stream,
)

RAW_LISTINGS_TABLE = LiveTable("live_raw_listings")
DISTINCT_LISTINGS_TABLE = LiveTable("live_distinct_listings", combine_sightings)
CLEANED_LISTINGS_TABLE = LiveTable("live_cleaned_listings")
DROPPED_LISTINGS_TABLE = LiveTable("live_dropped_listings")
BRAND_SERIES_TABLE = LiveTable(
    "live_brand_monthly_series", last_write_wins(*BRAND_MONTH)
)

CLEANING_STATISTICS = "live_cleaning_statistics"

_SERIES_MEASURES = (
    "listing_count",
    "avg_price",
    "min_price",
    "max_price",
    "std_price",
    "avg_mileage",
)


def stream_ingest_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each message to the raw table exactly once, regardless of repeated or late redelivery."""
    received_day = utc_day(col("received_at")).alias("received_day")
    raw_df = _read_deduplicated_messages(spark, data_dir, pace).select(
        "message_id", "received_at", received_day, *RAW_LISTING
    )
    return run_stream(
        raw_df, Warehouse(spark, output_dir), [Sink(RAW_LISTINGS_TABLE)], pace
    )


def stream_drop_reposts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate exact reposts, keeping one row per listing with first-seen and last-seen timestamps.

    The target table merges results across micro-batches, so deduplicating reposts needs no streaming state.
    """
    messages = _read_deduplicated_messages(spark, data_dir, pace)
    return run_stream(
        messages,
        Warehouse(spark, output_dir),
        [Sink(DISTINCT_LISTINGS_TABLE, collapse_reposts)],
        pace,
    )


def stream_clean_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean incoming listings and quarantine invalid ones.

    Cleaning statistics are computed from the stored listings on the first run and saved, so
    cleaning stays consistent across restarts even if that table has changed.
    """
    warehouse = Warehouse(spark, output_dir)
    messages = _read_deduplicated_messages(spark, data_dir, pace)
    if not warehouse.stream_progress(CLEANED_LISTINGS_TABLE.name).exists():
        initial_statistics = CleaningStatistics.of_stored(
            read_listings(spark, data_dir), settings
        )
        warehouse.write_report(CLEANING_STATISTICS, initial_statistics.to_document())
    statistics = CleaningStatistics.from_document(
        warehouse.read_report(CLEANING_STATISTICS)
    )
    sinks = [
        Sink(
            CLEANED_LISTINGS_TABLE,
            lambda batch: statistics.clean(batch, settings).select(
                "message_id", *LISTING_DETAILS
            ),
        ),
        Sink(DROPPED_LISTINGS_TABLE, lambda batch: statistics.dropped(batch, settings)),
    ]
    return run_stream(messages, warehouse, sinks, pace)


def stream_brand_monthly_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert price and demand metrics per brand and month. Late listings update the month they belong to."""
    series = price_series(
        read_stream(spark, data_dir, STORED_LISTINGS, LISTING, pace),
        ["brand"],
        _SERIES_MEASURES,
    )
    return run_stream(
        series, Warehouse(spark, output_dir), [Sink(BRAND_SERIES_TABLE)], pace
    )


def _read_deduplicated_messages(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    return deduplicate_stream(
        read_stream(spark, data_dir, INCOMING_LISTINGS, INCOMING_LISTING, pace),
        "message_id",
    )
