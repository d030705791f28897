"""Approximate jobs with stated error bounds, for when exact results are too expensive to compute."""

from pyspark.sql import DataFrame, SparkSession

from lotmill.config import DEFAULTS, Settings
from lotmill.operators import sketches
from lotmill.sources.raw import read_raw
from lotmill.sources.tables import read_listings


def approx_price_fences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the IQR outlier fences for a delivery's prices.

    Returns one row: the quartiles of the positive prices (rank error within 0.1%), their fences, and the exact
    count of prices outside the fences.
    """
    return sketches.price_fences(read_raw(spark, data_dir), settings)


def approx_price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to a price segment using approximate boundaries (rank error within 0.1%)."""
    return sketches.price_segments(read_listings(spark, data_dir))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a delivery in one scan, without shuffling it.

    Returns one row per column: the exact null count, the distinct count within 5% and, for numeric columns,
    the approximate median (rank error within 0.5%).
    """
    raw = read_raw(spark, data_dir).drop("row_no")
    return sketches.profile(raw, raw.columns)


def approx_brand_monthly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles and distinct model counts in one scan.

    Returns one row per brand and month, plus an all-brand rollup per month. Quartile rank error is within 1%,
    and model counts are within 10%.
    """
    return sketches.monthly_quartiles(read_listings(spark, data_dir))


def approx_top_listing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names with a frequency of at least 0.5% in a delivery, without counting every rare name.

    Names are trimmed and lowercased. Count error is within 0.1% of the total, and no name below 0.4% is returned.
    """
    return sketches.frequent_names(read_raw(spark, data_dir))
