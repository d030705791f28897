"""Streaming jobs for dealer updates."""

from pyspark.sql import DataFrame, SparkSession

from lotmill.config import DEFAULTS, Settings
from lotmill.functions.rules import CRITICAL_COLUMNS
from lotmill.operators import updates
from lotmill.operators.cleaning import filter_valid_ranges
from lotmill.operators.features import Market
from lotmill.operators.quality import daily_violations
from lotmill.schemas import AVERAGE_COLUMNS, ENCODED_COLUMNS, LISTING_UPDATE
from lotmill.sources.batches import last_write_wins
from lotmill.sources.tables import LISTING_UPDATES, read_listings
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

DAILY_QUALITY_TABLE = LiveTable("live_daily_quality", last_write_wins("day"))
LISTING_FEATURES_TABLE = LiveTable("live_listing_features")
LISTING_VERSIONS_TABLE = LiveTable("live_listing_versions", updates.latest_versions)
INVALID_UPDATES_TABLE = LiveTable("live_unusable_updates", last_write_wins("update_id"))

_FEATURE_COLUMNS = (
    "update_id",
    "listing_id",
    "car_age",
    "mileage_per_year",
    "log_mileage",
    "price_segment",
    "mileage_bucket",
    *AVERAGE_COLUMNS.values(),
    *ENCODED_COLUMNS.values(),
)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count violations of each data quality rule per UTC day across deduplicated dealer updates."""
    updates_df = _read_update_stream(spark, data_dir, pace).select(
        "update_id", "changed_at", *CRITICAL_COLUMNS
    )
    violations_df = daily_violations(
        deduplicate_stream(updates_df, "update_id"), settings
    )
    return run_stream(
        violations_df, Warehouse(spark, output_dir), [Sink(DAILY_QUALITY_TABLE)], pace
    )


def stream_listing_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Add model features to dealer updates that pass range checks, using the stored listings as of startup."""
    valid_df = filter_valid_ranges(
        _read_update_stream(spark, data_dir, pace), settings
    ).drop("changed_at", "name", "listing_date")
    market = Market.of(read_listings(spark, data_dir))
    sink = Sink(
        LISTING_FEATURES_TABLE,
        lambda batch: market.add_features(batch, settings).select(*_FEATURE_COLUMNS),
    )
    return run_stream(
        deduplicate_stream(valid_df, "update_id"),
        Warehouse(spark, output_dir),
        [sink],
        pace,
    )


def stream_merge_listing_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest version of each updated listing and quarantine invalid updates.

    The table's merge keeps the newer version, so late and duplicate updates need no streaming state.
    """
    sinks = [
        Sink(
            LISTING_VERSIONS_TABLE,
            lambda batch: updates.get_latest_valid_updates(batch, settings),
        ),
        Sink(
            INVALID_UPDATES_TABLE,
            lambda batch: updates.unusable_updates(batch, settings),
        ),
    ]
    return run_stream(
        _read_update_stream(spark, data_dir, pace),
        Warehouse(spark, output_dir),
        sinks,
        pace,
    )


def _read_update_stream(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return read_stream(spark, data_dir, LISTING_UPDATES, LISTING_UPDATE, pace)
