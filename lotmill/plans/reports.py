"""Market reports on the stored listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from lotmill.config import DEFAULTS, Settings
from lotmill.operators import outliers, reports
from lotmill.operators.cleaners import DeliveryCleaner
from lotmill.operators.cleaning import NUMERIC_COLUMNS
from lotmill.operators.series import price_series
from lotmill.session import create_small_dataframe
from lotmill.sources.raw import read_raw
from lotmill.sources.tables import (
    BRAND_MONTHLY_TABLE,
    MONTHLY_TABLE,
    read_listings,
    read_table,
    table_location,
)
from lotmill.sources.warehouse import Warehouse

# Default brands for the brand trend report.
WATCHED_BRANDS = ("Velmora", "Korvane", "Tessarro", "Ondrixa", "Halvenn")


def summarize_stored_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics for the stored listings and write them to a JSON report.

    Returns one row per column and statistic: the row count, descriptive statistics for each numeric column,
    and the distinct count and five most frequent values for brand and each categorical column.
    """
    summary = reports.summarize(read_listings(spark, data_dir))
    Warehouse(spark, output_dir).write_report("data_summary", summary)
    records = [
        {
            "column_name": "all",
            "statistic": "total_records",
            "value": summary["total_records"],
        }
    ]
    for name, stats in summary["numeric_stats"].items():
        records += [
            {"column_name": name, "statistic": label, "value": value}
            for label, value in stats.items()
        ]
    for name, stats in summary["categorical_stats"].items():
        records.append(
            {
                "column_name": name,
                "statistic": "unique_values",
                "value": stats["unique_values"],
            }
        )
        for rank, (label, count) in enumerate(stats["top_values"].items(), start=1):
            records.append(
                {
                    "column_name": name,
                    "statistic": f"top_{rank}",
                    "label": label,
                    "value": count,
                }
            )
    return create_small_dataframe(
        spark,
        records,
        "column_name string, statistic string, label string, value double",
    )


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten brands by listing count, with their mean price."""
    return reports.top_brands(read_listings(spark, data_dir))


def top_brands_from_raw(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean the raw listings and rank the top ten brands by listing count, without publishing the cleaned data."""
    raw_df = read_raw(spark, data_dir)
    return reports.top_brands(
        DeliveryCleaner(raw_df, settings, keep=(*NUMERIC_COLUMNS, "brand")).survivors()
    )


def most_expensive_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten car models by mean price, excluding those with fewer than five listings."""
    return reports.most_expensive_models(read_listings(spark, data_dir))


def price_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing count and mean, minimum and maximum price by fuel type, highest mean price first."""
    return reports.by_fuel(read_listings(spark, data_dir))


def price_by_production_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing count, mean price and mean mileage by production year, newest first."""
    return reports.by_production_year(read_listings(spark, data_dir))


def price_by_transmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing count, mean price and mean mileage by transmission type."""
    return reports.by_transmission(read_listings(spark, data_dir))


def price_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing count and mean price by ownership history, highest mean price first."""
    return reports.by_owner(read_listings(spark, data_dir))


def price_by_mileage_bucket(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report listing count, mean price and mean age by mileage bucket, from low to very high."""
    return reports.by_mileage_bucket(read_listings(spark, data_dir), settings)


def price_segment_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report listing count, mean mileage and mean age for each of the four price segments."""
    return reports.by_price_segment(read_listings(spark, data_dir), settings)


def monthly_listing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing count and mean price by month, oldest first."""
    return reports.monthly_trend(
        _read_or_build_series(spark, data_dir, MONTHLY_TABLE, [])
    )


def brand_trend_over_time(
    spark: SparkSession, data_dir: str, brands: Sequence[str] = WATCHED_BRANDS
) -> DataFrame:
    """Report monthly listing count and mean price for the given brands. Brand names must match exactly."""
    return reports.brand_trend(
        _read_or_build_series(spark, data_dir, BRAND_MONTHLY_TABLE, ["brand"]), brands
    )


def price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price and log price histograms with 50 equal-width bins each, including empty bins."""
    measures = {"price": col("selling_price"), "log_price": log1p("selling_price")}
    return reports.histograms(read_listings(spark, data_dir), measures)


def price_box_stats_by_fuel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report price box plot statistics by fuel type: quartiles, whiskers and outlier counts."""
    return outliers.box_statistics(read_listings(spark, data_dir), "fuel", settings)


def find_underpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find underpriced listings, which may be bargains or data errors.

    Returns the ten listings per brand with the lowest ratio of price to the median for the same model and
    production year. Only groups with at least five listings are considered.
    """
    return outliers.find_underpriced(read_listings(spark, data_dir))


def _read_or_build_series(
    spark: SparkSession, data_dir: str, table: str, keys: Sequence[str]
) -> DataFrame:
    """Read the published series from `data_dir`, or build it from the listings if it is missing or incomplete."""
    if table_location(spark, data_dir, table).is_complete():
        return read_table(spark, data_dir, table)
    return price_series(read_listings(spark, data_dir), keys, reports.TREND_MEASURES)
