"""Jobs that apply new listings and dealer updates to the listing table and its time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from lotmill.config import DEFAULTS, Settings
from lotmill.operators import reports, series, updates
from lotmill.operators.cleaners import CleaningStatistics
from lotmill.operators.lookups import Lookup
from lotmill.operators.quality import validate
from lotmill.operators.ranking import number_rows
from lotmill.plans.forecasting import publish_series
from lotmill.plans.quality import VALIDATION_REPORT
from lotmill.plans.reports import WATCHED_BRANDS
from lotmill.schemas import LISTING
from lotmill.session import run_concurrently
from lotmill.sources.batches import AppendTable
from lotmill.sources.files import Location
from lotmill.sources.scratch import checkpoint
from lotmill.sources.tables import (
    BRAND_MONTHLY_TABLE,
    CURRENT_LISTINGS,
    EXTENDED_LISTINGS,
    INCOMING_LISTINGS,
    LISTING_UPDATES,
    MERGED_LISTINGS,
    read_listings,
    read_table,
)
from lotmill.sources.warehouse import Warehouse

UNUSABLE_UPDATES = "unusable_updates"
DROPPED_MESSAGES = "dropped_messages"
REFRESHED_MONTHS = "refreshed_brand_months"
MONTHLY_TREND = "monthly_listing_trend"
BRAND_TREND = "brand_trend_over_time"

_ARRIVAL_ORDER = ("received_at", "message_id")


def append_cleaned_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean new listings using the stored table's statistics, assign sequential IDs, and append them idempotently.

    The first run copies the stored table to the output. Appended rows keep their `message_id`, which
    later runs use for deduplication. Returns the table rows for the input messages, including those
    appended by earlier runs.
    """
    stored_df = _read_baseline_listings(spark, data_dir, output_dir, EXTENDED_LISTINGS)
    incoming_df = read_table(spark, data_dir, INCOMING_LISTINGS)
    table = AppendTable(Warehouse(spark, output_dir).table(EXTENDED_LISTINGS))

    def read_or_create_table() -> DataFrame:
        if not table.exists():
            table.write(
                stored_df.select(
                    lit(None).cast("bigint").alias("message_id"), *LISTING
                ),
                batch=0,
            )
        return table.read()

    current_df, stats = run_concurrently(
        spark,
        read_or_create_table,
        lambda: CleaningStatistics.of_stored(stored_df, settings),
    )
    appended_df = current_df.filter(isnotnull("message_id"))
    valid_df = stats.believable(incoming_df, settings).distinct()
    new_df = valid_df.join(
        Lookup.of(appended_df.select("message_id"), ["message_id"]).join_side(),
        "message_id",
        "anti",
    )
    next_id = (current_df.agg(F.max("listing_id")).first()[0] or 0) + 1
    numbered_df = number_rows(new_df, _ARRIVAL_ORDER, "listing_id", start=next_id)
    existing_df = appended_df.join(
        incoming_df.select("message_id").distinct(), "message_id"
    )
    if numbered_df.isEmpty():
        return existing_df
    batch_id = table.next_batch()
    table.write(stats.clean(numbered_df, settings).select(current_df.columns), batch_id)
    return existing_df.unionByName(table.read(range(batch_id, batch_id + 1)))


def merge_listing_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert dealer updates into a copy of the stored listings.

    The latest valid update for each listing replaces or inserts the entire row, regardless of arrival order.
    Overwrites and returns `merged_listings`. Rejected updates are written to `unusable_updates` with their reasons.
    """
    updates_df = read_table(spark, data_dir, LISTING_UPDATES)
    stored_df = _read_baseline_listings(
        spark, data_dir, output_dir, MERGED_LISTINGS, CURRENT_LISTINGS
    )
    merged_df, _ = Warehouse(spark, output_dir).replace_tables(
        {
            MERGED_LISTINGS: updates.merge(
                stored_df, updates.get_latest_valid_updates(updates_df, settings)
            ),
            UNUSABLE_UPDATES: updates.unusable_updates(updates_df, settings),
        }
    )
    return merged_df


def refresh_brand_monthly_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recompute only the brand series rows affected by dealer updates, and return the changes.

    If the output has no complete series, it is first built from the stored listings. The feed may grow between
    refreshes, so the (brand, month) keys affected by previously applied updates are tracked and recomputed too.
    """
    warehouse = Warehouse(spark, output_dir)
    stored_df = read_listings(spark, data_dir)
    latest_updates_df = updates.get_latest_valid_updates(
        read_table(spark, data_dir, LISTING_UPDATES), settings
    )
    tracking_table = AppendTable(warehouse.table(REFRESHED_MONTHS))
    tracked_keys_df = tracking_table.read() if tracking_table.exists() else None

    def read_or_create_series() -> DataFrame:
        if warehouse.table(BRAND_MONTHLY_TABLE).is_complete():
            return warehouse.read_table(BRAND_MONTHLY_TABLE)
        return warehouse.replace_table(
            BRAND_MONTHLY_TABLE, series.build_brand_monthly_series(stored_df)
        )

    current_df, recomputed_df = run_concurrently(
        spark,
        read_or_create_series,
        lambda: checkpoint(
            updates.recompute_affected_series_rows(
                stored_df, latest_updates_df, tracked_keys_df
            )
        ),
    )
    # Record the keys before updating the series, so a failure between the writes cannot leave a changed row untracked.
    new_keys_df = recomputed_df.select("brand", "month")
    if tracked_keys_df is not None:
        new_keys_df = new_keys_df.subtract(tracked_keys_df)
    if not new_keys_df.isEmpty():
        tracking_table.write(new_keys_df, tracking_table.next_batch())
    # Checkpoint both results first, because they read the table that is about to be overwritten.
    changes_df, refreshed_df = run_concurrently(
        spark,
        lambda: checkpoint(
            updates.series_changes(current_df, recomputed_df.filter("is_touched"))
        ),
        lambda: checkpoint(
            updates.apply_series_changes(
                current_df, updates.series_changes(current_df, recomputed_df)
            )
        ),
    )
    warehouse.replace_table(BRAND_MONTHLY_TABLE, refreshed_df)
    return changes_df


def apply_daily_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the listings, both time series and the trend reports from both feeds in a single run.

    Dealer updates are merged first. New listings are then cleaned using the merged table's statistics and
    assigned IDs following its maximum, producing `current_listings`. That table is validated and used to publish
    the series and trends. Rejected records are saved with their reasons. The job is idempotent.

    Returns the brand series, with `brand_rank` set for the top ten brands by listing count.
    """
    warehouse = Warehouse(spark, output_dir)
    merged_df = merge_listing_updates(
        spark, data_dir, warehouse.root.path, settings
    ).select(*LISTING)
    incoming_df = read_table(spark, data_dir, INCOMING_LISTINGS)
    stats, (max_id,) = run_concurrently(
        spark,
        lambda: CleaningStatistics.of_stored(merged_df, settings),
        merged_df.agg(F.max("listing_id")).first,
    )
    valid_df = stats.believable(incoming_df, settings).distinct()
    new_df = stats.clean(
        number_rows(valid_df, _ARRIVAL_ORDER, "listing_id", start=(max_id or 0) + 1),
        settings,
    )
    current_df, _ = warehouse.replace_tables(
        {
            CURRENT_LISTINGS: merged_df.unionByName(
                new_df.select(*LISTING, "message_id"), allowMissingColumns=True
            ),
            DROPPED_MESSAGES: stats.dropped(incoming_df, settings).distinct(),
        }
    )

    listings_df = current_df.select(*LISTING)
    report, (monthly_df, brand_monthly_df) = run_concurrently(
        spark,
        lambda: validate(listings_df, settings),
        lambda: publish_series(listings_df, warehouse, settings),
    )
    warehouse.write_report(VALIDATION_REPORT, report.to_document())
    trends = {
        MONTHLY_TREND: reports.monthly_trend(monthly_df),
        BRAND_TREND: reports.brand_trend(brand_monthly_df, WATCHED_BRANDS),
    }
    warehouse.replace_tables(trends)
    top_brands_df = reports.top_brands(listings_df).select(
        "brand", col("rank").alias("brand_rank")
    )
    metrics_df = brand_monthly_df.select(
        *series.BRAND_MONTH, "listing_count", "avg_price", "median_price", "avg_mileage"
    )
    return metrics_df.join(broadcast(top_brands_df), "brand", "left")


def _read_baseline_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None, *outputs: str
) -> DataFrame:
    """Read the baseline listings, excluding the job's own `outputs` when it writes to its input directory."""
    in_place = (
        output_dir is not None
        and Location(spark, output_dir).uri() == Location(spark, data_dir).uri()
    )
    return read_listings(spark, data_dir, other_than=outputs if in_place else ())
