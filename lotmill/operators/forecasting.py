"""Forecasts per brand.

Listings are first aggregated to one row per brand and month, so each window partition has at most
one row per calendar month regardless of how many listings a brand has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    lag,
    last,
    lead,
    lit,
    pmod,
    posexplode,
    regr_intercept,
    regr_slope,
    regr_sxx,
    regr_sxy,
    sequence,
    try_divide,
    when,
)

from lotmill.functions.dates import month_label
from lotmill.functions.numbers import clip_lower
from lotmill.operators.series import with_month

_MONTHS_PER_YEAR = 12


def _aggregate_brand_months(listings: DataFrame) -> DataFrame:
    by_brand_month = with_month(listings).groupBy("brand", "month")
    return by_brand_month.agg(
        F.count("*").alias("listing_count"), avg("selling_price").alias("avg_price")
    )


def _fill_month_gaps(listings: DataFrame) -> DataFrame:
    """Return every month from a brand's first to the table's last, forward-filling `last_known_price`."""
    end_month = with_month(listings).agg(F.max("month") + 1).scalar()
    next_active_month = lead("month").over(Window.partitionBy("brand").orderBy("month"))
    spans_df = (
        _aggregate_brand_months(listings)
        .withColumn("end", next_active_month)
        .withColumn("end", coalesce("end", end_month))
    )
    months = posexplode(sequence("month", col("end") - 1)).alias("months_idle", "month")
    has_listings = col("months_idle") == 0
    return spans_df.select("brand", "listing_count", "avg_price", months).select(
        "brand",
        "month",
        when(has_listings, col("listing_count")).otherwise(0).alias("listing_count"),
        when(has_listings, col("avg_price")).alias("avg_price"),
        col("avg_price").alias("last_known_price"),
    )


def build_demand_panel(listings: DataFrame) -> DataFrame:
    """Build a gap-free brand-month panel with lagged demand features. No value depends on a later month."""
    brand_window = Window.partitionBy("brand").orderBy("month")
    trailing_window = brand_window.rowsBetween(-3, -1)
    trailing_mean = when(
        F.count("*").over(trailing_window) == 3,
        avg("listing_count").over(trailing_window),
    )
    return _fill_month_gaps(listings).select(
        "brand",
        month_label(col("month")).alias("year_month"),
        "listing_count",
        "avg_price",
        "last_known_price",
        lag("listing_count", 1).over(brand_window).alias("count_1_month_ago"),
        lag("listing_count", _MONTHS_PER_YEAR)
        .over(brand_window)
        .alias("count_12_months_ago"),
        trailing_mean.alias("mean_count_3_months"),
    )


def forecast_demand(
    listings: DataFrame, months_ahead: int = 6, min_history: int = 24
) -> DataFrame:
    """Forecast each brand's monthly listing count with a linear trend plus month-of-year intercepts.

    The least-squares fit has a closed form: twelve parallel lines, each through the centroid of its
    month's observations, with the slope pooled over all twelve.
    """
    month = col("month")
    count = col("listing_count")
    by_month_of_year = _fill_month_gaps(listings).groupBy(
        "brand", pmod(month, lit(_MONTHS_PER_YEAR))
    )
    seasonal_stats_df = by_month_of_year.agg(
        F.count("*").alias("months"),
        F.max(month).alias("latest"),
        avg(month).alias("mean_month"),
        avg(count).alias("mean_count"),
        regr_sxy(count, month).alias("sxy"),
        regr_sxx(count, month).alias("sxx"),
    )
    brand_window = Window.partitionBy("brand")
    pooled_df = seasonal_stats_df.withColumns(
        {
            "history_months": F.sum("months").over(brand_window).cast("int"),
            "last_month": F.max("latest").over(brand_window),
            "slope": try_divide(
                F.sum("sxy").over(brand_window), F.sum("sxx").over(brand_window)
            ),
        }
    )
    target_month = col("last_month") + col("horizon")
    horizons_df = (
        pooled_df.filter(col("history_months") >= min_history)
        .withColumn("horizon", explode(sequence(lit(1), lit(months_ahead))))
        .filter((target_month - col("latest")) % _MONTHS_PER_YEAR == 0)
    )
    forecast = col("mean_count") + col("slope") * (target_month - col("mean_month"))
    return horizons_df.select(
        "brand",
        month_label(target_month).alias("year_month"),
        "horizon",
        "history_months",
        F.round(clip_lower(forecast, 0.0), 6).alias("forecast_count"),
    )


def backtest_prices(
    listings: DataFrame, lookback: int = 12, min_history: int = 6
) -> DataFrame:
    """Return each brand-month's mean price with linear-trend and naive forecasts from the preceding months."""
    lookback_window = (
        Window.partitionBy("brand").orderBy("month").rangeBetween(-lookback, -1)
    )
    month, price = col("month"), col("avg_price")
    trend = (
        regr_intercept(price, month).over(lookback_window)
        + regr_slope(price, month).over(lookback_window) * month
    )
    backtest_df = _aggregate_brand_months(listings).select(
        "brand",
        month_label(month).alias("year_month"),
        F.count("*").over(lookback_window).cast("int").alias("history_months"),
        price.alias("actual_price"),
        trend.alias("forecast_price"),
        last(price).over(lookback_window).alias("naive_price"),
    )
    return backtest_df.filter(col("history_months") >= min_history)
