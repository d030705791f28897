"""Jobs that build monthly time series and forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lotmill.config import DEFAULTS, Settings
from lotmill.models.price_index import mix_adjusted_index
from lotmill.operators import forecasting, series
from lotmill.operators.cleaners import DeliveryCleaner
from lotmill.operators.cleaning import NUMERIC_COLUMNS
from lotmill.session import run_concurrently
from lotmill.sources.raw import read_raw
from lotmill.sources.tables import BRAND_MONTHLY_TABLE, MONTHLY_TABLE, read_listings
from lotmill.sources.warehouse import Warehouse


def prepare_forecast_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish monthly price and demand aggregates at market and brand level.

    Overwrites both tables and their CSV exports. Listings without a date and months without listings are
    excluded. Returns the market-level series with a `brand_rows` count for each month.
    """
    monthly, by_brand = publish_series(
        read_listings(spark, data_dir), Warehouse(spark, output_dir), settings
    )
    return monthly.join(
        by_brand.groupBy("year_month").agg(count("*").alias("brand_rows")), "year_month"
    )


def brand_monthly_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish only the brand-level monthly series.

    Overwrites and returns the table, with one row per brand and month that has listings: listing count, mean and
    median price, and mean mileage.
    """
    by_brand = series.build_brand_monthly_series(read_listings(spark, data_dir))
    return Warehouse(spark, output_dir).replace_table(BRAND_MONTHLY_TABLE, by_brand)


def publish_series(
    listings: DataFrame, warehouse: Warehouse, settings: Settings
) -> list[DataFrame]:
    """Overwrite and return the monthly and brand-monthly tables, exporting each to CSV sorted by key."""
    monthly, by_brand = series.build_monthly_and_brand_series(listings, settings)
    return run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(MONTHLY_TABLE, monthly, csv_order=["year_month"]),
        lambda: warehouse.publish(
            BRAND_MONTHLY_TABLE, by_brand, csv_order=series.BRAND_MONTH
        ),
    )


def monthly_series_from_raw(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview the market-level monthly series for a delivery without publishing it.

    Numeric columns are cleaned as in `clean_listings`. Rows without a valid date are excluded so that imputed
    dates do not distort the monthly aggregates.
    """
    raw = read_raw(spark, data_dir)
    return series.build_monthly_series(
        DeliveryCleaner(
            raw, settings, keep=(*NUMERIC_COLUMNS, "listing_date")
        ).survivors(),
        settings,
    )


def brand_month_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled brand-month panel for forecasting models.

    Returns one row per month from the brand's first to the table's last, with the forward-filled price, demand
    lagged by one and twelve months, and mean demand over the previous three months.
    """
    return forecasting.build_demand_panel(read_listings(spark, data_dir))


def forecast_brand_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each brand's monthly listing count for the next six months.

    Fits a linear trend with month-of-year seasonality and clips forecasts at 0. Brands with fewer than 24
    months of history are excluded.
    """
    return forecasting.forecast_demand(read_listings(spark, data_dir))


def backtest_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a linear trend forecast of each brand's prices against a naive last-value baseline.

    Returns one row per brand and month with listings in at least six of the previous twelve months: the actual
    mean price and both forecasts based on that window.
    """
    return forecasting.backtest_prices(read_listings(spark, data_dir))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that controls for brand, model and age.

    The unadjusted average also rises when the mix shifts toward more expensive cars. Returns one row per month
    with that average and an index that starts at 100.
    """
    return mix_adjusted_index(read_listings(spark, data_dir))
