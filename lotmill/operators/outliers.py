"""Price outlier detection within groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, when

from lotmill.config import DEFAULTS, Settings
from lotmill.functions.fences import iqr_bounds
from lotmill.operators.group_quantiles import grouped_quantiles
from lotmill.operators.lookups import Lookup, join_lookups
from lotmill.operators.quantiles import QUARTILES
from lotmill.operators.ranking import top_n_per_group


def box_statistics(
    listings: DataFrame, key: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute box plot statistics of price per group: quartiles, whiskers and outlier counts."""
    quartiles = Lookup.of(
        grouped_quantiles(listings, [key], "selling_price", QUARTILES), [key]
    )
    price = col("selling_price")
    low, high = iqr_bounds(col("q1"), col("q3"), settings.iqr_multiplier)
    prices_df = join_lookups(listings.select(key, price).dropna(), quartiles)
    return prices_df.groupBy(
        key, col("value_count").alias("listing_count"), *QUARTILES
    ).agg(
        least("q1", F.min(when(price >= low, price))).alias("whisker_low"),
        greatest("q3", F.max(when(price <= high, price))).alias("whisker_high"),
        count_if(price < low).alias("outliers_low"),
        count_if(price > high).alias("outliers_high"),
    )


def find_underpriced(
    listings: DataFrame, per_brand: int = 10, min_comparables: int = 5
) -> DataFrame:
    """Return each brand's listings priced furthest below the median for the same model and production year."""
    group_keys = ["brand", "model", "year"]
    priced_df = listings.filter(col("selling_price") > 0).select(
        *group_keys, "listing_id", "selling_price"
    )
    medians_df = grouped_quantiles(
        priced_df, group_keys, "selling_price", {"median_price": 0.5}
    )
    eligible_medians_df = medians_df.withColumnRenamed(
        "value_count", "comparables"
    ).filter(col("comparables") >= min_comparables)
    underpriced_df = (
        join_lookups(priced_df, Lookup.of(eligible_medians_df, group_keys))
        .withColumn("price_ratio", col("selling_price") / col("median_price"))
        .filter(col("price_ratio") < 1)
    )
    top_n_df = top_n_per_group(
        underpriced_df, ["brand"], ["price_ratio", "listing_id"], per_brand
    )
    return top_n_df.select(
        "brand",
        "rank",
        "listing_id",
        "selling_price",
        "median_price",
        "price_ratio",
        "comparables",
    )
