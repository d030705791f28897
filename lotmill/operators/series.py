"""Monthly price and demand time series. Months without listings and listings without a date are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
)

from lotmill.config import DEFAULTS, Settings
from lotmill.functions.dates import parse_listing_date, month_label, month_number
from lotmill.functions.listing import car_age
from lotmill.functions.numbers import round_half_even
from lotmill.operators.group_quantiles import rollup_medians, value_bucket
from lotmill.schemas import (
    BRAND_MONTHLY_SERIES,
    MONTHLY_SERIES,
    Schema,
    require_columns,
)
from lotmill.sources.scratch import checkpoint

BRAND_MONTH = ["brand", "year_month"]


def with_month(listings: DataFrame) -> DataFrame:
    """Drop listings without a date and add the calendar month's number as `month`."""
    require_columns(listings, ["listing_date"], "a monthly series")
    listing_date = parse_listing_date(listings)
    return listings.filter(listing_date.isNotNull()).withColumn(
        "month", month_number(listing_date)
    )


def price_series(
    listings: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the given measures per key and `year_month`, rounded to two decimals.

    Uses a single aggregation, so it also works on streams. The median is not supported.
    """
    price = col("selling_price")
    aggregates = {
        "avg_price": avg(price),
        "listing_count": F.count(price),
        "avg_mileage": avg("km_driven"),
        "avg_car_age": avg(car_age(settings)),
        "min_price": F.min(price),
        "max_price": F.max(price),
        "std_price": stddev_samp(price),
    }
    series_df = (
        with_month(listings)
        .groupBy(*keys, "month")
        .agg(*(aggregates[name].alias(name) for name in measures))
    )
    return _format_series(series_df, keys, measures)


def build_monthly_series(
    listings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the market-wide monthly series."""
    return _build_series_with_medians(listings, [MONTHLY_SERIES], settings)[0]


def build_brand_monthly_series(listings: DataFrame) -> DataFrame:
    """Build the monthly series for each brand."""
    return _build_series_with_medians(listings, [BRAND_MONTHLY_SERIES], DEFAULTS)[0]


def build_monthly_and_brand_series(
    listings: DataFrame, settings: Settings = DEFAULTS
) -> list[DataFrame]:
    """Build the market-wide and per-brand monthly series from shared scans of the listings."""
    return _build_series_with_medians(
        listings, [BRAND_MONTHLY_SERIES, MONTHLY_SERIES], settings
    )[::-1]


def _build_series_with_medians(
    listings: DataFrame, schemas: Sequence[Schema], settings: Settings
) -> list[DataFrame]:
    """Build one series per schema in two scans in total. `schemas` must list the finest grain first.

    The first scan pre-aggregates listings by group and price bucket, and every measure except the median
    is rolled up from that. The second reads the prices in the buckets that contain a median.
    """
    dated_df = with_month(listings)
    price = col("selling_price")
    groupings = [
        ["brand", "month"] if "brand" in schema else ["month"] for schema in schemas
    ]
    avg_inputs = {
        "avg_price": price,
        "avg_mileage": col("km_driven"),
        "avg_car_age": car_age(settings),
    }
    avg_inputs = {
        name: value
        for name, value in avg_inputs.items()
        if any(name in schema for schema in schemas)
    }
    buckets_df = checkpoint(
        dated_df.groupBy(*groupings[0], value_bucket(price).alias("cell")).agg(
            F.min(price).alias("low"),
            F.max(price).alias("high"),
            F.count(price).alias("size"),
            var_pop(price).alias("variance"),
            *(
                F.sum(value.cast("double")).alias(f"{name}_sum")
                for name, value in avg_inputs.items()
            ),
            *(
                F.count(value).alias(f"{name}_count")
                for name, value in avg_inputs.items()
            ),
        )
    )
    series_dfs = []
    for schema, keys, medians_df in zip(
        schemas,
        groupings,
        rollup_medians(buckets_df, dated_df, groupings, "selling_price"),
    ):
        stats_df = buckets_df.groupBy(*keys).agg(
            F.sum("size").alias("listing_count"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
            _combined_stddev().alias("std_price"),
            *(
                try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
                for name in avg_inputs
            ),
        )
        joined_df = stats_df.join(
            medians_df.withColumnRenamed("median", "median_price"), keys, "left"
        )
        series_dfs.append(
            _format_series(
                joined_df,
                keys[:-1],
                [name for name in schema if name not in BRAND_MONTH],
            )
        )
    return series_dfs


def _combined_stddev() -> Column:
    """Compute a group's sample standard deviation from its within-bucket and between-bucket variance."""
    count = F.sum("size")
    total = F.sum("avg_price_sum")
    between_sum_squares = F.sum(
        try_divide(col("avg_price_sum") ** 2, "size")
    ) - try_divide(total**2, count)
    total_sum_squares = F.sum(col("size") * col("variance")) + greatest(
        between_sum_squares, lit(0.0)
    )
    return sqrt(try_divide(total_sum_squares, count - 1))


def _format_series(
    series_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    rounded = [
        name if name == "listing_count" else round_half_even(col(name), 2).alias(name)
        for name in measures
    ]
    return series_df.select(
        *keys, month_label(col("month")).alias("year_month"), *rounded
    )
