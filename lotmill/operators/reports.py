"""Market reports and summaries of accepted listings. Rounding to whole numbers is half away from zero."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    rint,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lotmill.config import DEFAULTS, Settings
from lotmill.functions import listing
from lotmill.operators.features import segment_edges
from lotmill.operators.profiling import stack_records, value_counts
from lotmill.operators.quantiles import exact_quantiles
from lotmill.operators.ranking import top_n, top_n_per_group
from lotmill.schemas import existing_columns
from lotmill.session import run_concurrently, create_small_dataframe
from lotmill.sources.scratch import checkpoint

TREND_MEASURES = ("listing_count", "avg_price")

_SUMMARY_NUMERIC_COLUMNS = ("selling_price", "km_driven", "year")
_SUMMARY_STRING_COLUMNS = ("brand", "fuel", "transmission", "seller_type", "owner")


def _mean(column: Column | str, output_col: str, decimals: int = 0) -> Column:
    return F.round(avg(column), decimals).alias(output_col)


def _listing_count() -> Column:
    return count("*").alias("listing_count")


def aggregate_prices(
    listings: DataFrame,
    keys: Sequence[Column | str],
    *extra_aggs: Column,
    decimals: int = 0
) -> DataFrame:
    """Compute the listing count, average price and any extra aggregates per group."""
    return listings.groupBy(*keys).agg(
        _listing_count(), _mean("selling_price", "avg_price", decimals), *extra_aggs
    )


def top_brands(listings: DataFrame, limit: int = 10, decimals: int = 0) -> DataFrame:
    """Rank the top brands by listing count, breaking ties by brand name in code point order."""
    return top_n(
        aggregate_prices(listings, ["brand"], decimals=decimals),
        [desc("listing_count"), "brand"],
        limit,
    )


def most_expensive_models(
    listings: DataFrame, limit: int = 10, min_listings: int = 5
) -> DataFrame:
    """Rank the top models by average price, excluding those with too few listings for a reliable average."""
    models_df = aggregate_prices(listings, ["brand", "model"]).filter(
        col("listing_count") >= min_listings
    )
    top_df = top_n(models_df, [desc("avg_price"), "brand", "model"], limit)
    return top_df.select(
        "rank",
        concat_ws(" ", "brand", "model").alias("car"),
        "listing_count",
        "avg_price",
    )


def by_fuel(listings: DataFrame) -> DataFrame:
    """Aggregate average, minimum and maximum price by fuel type, highest average first."""
    min_price = F.round(F.min("selling_price")).alias("min_price")
    max_price = F.round(F.max("selling_price")).alias("max_price")
    return aggregate_prices(listings, ["fuel"], min_price, max_price).orderBy(
        desc("avg_price"), "fuel"
    )


def by_production_year(listings: DataFrame) -> DataFrame:
    """Aggregate price and mileage by production year, newest first."""
    return aggregate_prices(
        listings, ["year"], _mean("km_driven", "avg_mileage")
    ).orderBy(desc("year"))


def by_transmission(listings: DataFrame) -> DataFrame:
    """Aggregate price and mileage by transmission type."""
    return aggregate_prices(listings, ["transmission"], _mean("km_driven", "avg_km"))


def by_owner(listings: DataFrame) -> DataFrame:
    """Aggregate price by ownership history, highest average first."""
    return aggregate_prices(listings, ["owner"]).orderBy(desc("avg_price"), "owner")


def by_mileage_bucket(listings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate price and car age by mileage bucket. Negative mileage maps to a null bucket."""
    avg_age = _mean(listing.car_age(settings), "avg_car_age", decimals=1)
    return aggregate_prices(
        listings, [listing.mileage_bucket().alias("mileage_bucket")], avg_age
    )


def by_price_segment(listings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the listing count, average mileage and average car age per price segment."""
    segment = listing.price_segment(segment_edges(listings)).alias("price_segment")
    avg_age = _mean(listing.car_age(settings), "avg_age", decimals=1)
    return listings.groupBy(segment).agg(
        _listing_count(), _mean("km_driven", "avg_km"), avg_age
    )


def monthly_trend(monthly_series: DataFrame) -> DataFrame:
    """Return the monthly listing count and average price, both as stored and rounded to whole euros."""
    trend_df = monthly_series.select("year_month", *TREND_MEASURES).withColumnRenamed(
        "avg_price", "series_avg_price"
    )
    return trend_df.withColumn("avg_price", F.round("series_avg_price")).orderBy(
        "year_month"
    )


def brand_trend(brand_series: DataFrame, brands: Sequence[str]) -> DataFrame:
    """Return the monthly listing count and average price for the given brands."""
    trend_df = brand_series.filter(col("brand").isin(list(brands))).select(
        "brand", "year_month", *TREND_MEASURES
    )
    return trend_df.withColumn("avg_price", F.round("avg_price")).orderBy(
        "brand", "year_month"
    )


def histograms(
    df: DataFrame, measures: Mapping[str, Column], bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram per measure, including empty bins, in two scans in total.

    Each bin includes its lower edge, and the last bin also includes its upper edge. A constant
    measure uses the range [value - 0.5, value + 0.5].
    """
    values_df = df.select(
        stack_records(
            [{"measure": name, "value": value} for name, value in measures.items()]
        )
    )
    values_df = values_df.dropna(subset="value")
    value = col("value")
    low = col("low")
    high = col("high")
    margin = when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    ranges_df = values_df.groupBy("measure").agg(
        (F.min(value) - margin).alias("low"), (F.max(value) + margin).alias("high")
    )
    records = [row.asDict() for row in ranges_df.collect()]
    bounds_df = create_small_dataframe(
        df.sparkSession, records, "measure string, low double, high double"
    )

    def bin_edge(index: Column) -> Column:
        return when(index == bins, high).otherwise(low + index * ((high - low) / bins))

    # Floating-point division can put a boundary value in the wrong bin, so compare it against the reported edge.
    nearest_edge = rint(try_divide(value - low, high - low) * bins).cast("int")
    joined_df = values_df.join(broadcast(bounds_df), "measure").withColumn(
        "edge", nearest_edge
    )
    bin_index = least(
        col("edge") + (value >= bin_edge(col("edge"))).cast("int"), lit(bins)
    )
    counts_df = joined_df.groupBy("measure", bin_index.alias("bin")).count()
    all_bins_df = bounds_df.withColumn("bin", explode(sequence(lit(1), lit(bins))))
    return all_bins_df.join(broadcast(counts_df), ["measure", "bin"], "left").select(
        "measure",
        "bin",
        bin_edge(col("bin") - 1).alias("lower_edge"),
        bin_edge(col("bin")).alias("upper_edge"),
        zeroifnull("count").alias("listing_count"),
    )


def summarize(listings: DataFrame, top_values: int = 5) -> dict[str, Any]:
    """Return the row count, column names, numeric statistics and most frequent categorical values."""
    numeric_cols = existing_columns(listings, _SUMMARY_NUMERIC_COLUMNS)
    string_cols = existing_columns(listings, _SUMMARY_STRING_COLUMNS)
    agg_funcs = {"mean": avg, "min": F.min, "max": F.max, "std": stddev_samp}
    stats_df = listings.agg(
        count("*").alias("rows"),
        *(
            struct(*(fn(name).alias(label) for label, fn in agg_funcs.items())).alias(
                name
            )
            for name in numeric_cols
        ),
    )
    stats_row, medians, frequencies = run_concurrently(
        listings.sparkSession,
        stats_df.first,
        lambda: exact_quantiles(listings, numeric_cols, [0.5]),
        lambda: _frequencies(listings, string_cols, top_values),
    )

    def describe_column(name: str) -> dict[str, float | None]:
        stats = {**stats_row[name].asDict(), "median": medians[name][0]}
        return {
            label: None if value is None else round(float(value), 2)
            for label, value in stats.items()
        }

    return {
        "total_records": stats_row.rows,
        "columns": listings.columns,
        "numeric_stats": {name: describe_column(name) for name in numeric_cols},
        "categorical_stats": frequencies,
    }


def _frequencies(
    listings: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, dict[str, Any]]:
    stats = {name: {"unique_values": 0, "top_values": {}} for name in columns}
    if columns:
        counts_df = checkpoint(value_counts(listings, columns))
        top_df = top_n_per_group(
            counts_df, ["column_name"], [desc("row_count"), "value"], limit
        )
        top_rows, distinct_counts = run_concurrently(
            listings.sparkSession,
            top_df.collect,
            counts_df.groupBy("column_name").count().collect,
        )
        for name, distinct_count in distinct_counts:
            stats[name]["unique_values"] = distinct_count
        for row in sorted(top_rows, key=lambda row: row.rank):
            stats[row.column_name]["top_values"][row.value] = row.row_count
    return stats
