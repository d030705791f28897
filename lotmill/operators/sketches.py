"""Single-pass approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from lotmill.config import DEFAULTS, Settings
from lotmill.functions.dates import month_label
from lotmill.functions.fences import Fences
from lotmill.functions.listing import price_segment
from lotmill.functions.text import normalize_for_matching, has_text
from lotmill.operators.profiling import stack_records
from lotmill.operators.quantiles import QUARTILES
from lotmill.operators.series import with_month

# Merging adds error, so sketches are sized to be this many times more accurate than the stated error bound.
_SAFETY_FACTOR = 5

# A single task merges all of a table's partial sketches, so cap their number regardless of table size.
_MAX_SKETCHES = 8192


def approx_quantiles(
    column: str, probabilities: float | Sequence[float], rank_error: float
) -> Column:
    """Aggregate a column into approximate quantiles with a relative rank error of at most `rank_error`."""
    return percentile_approx(
        column, probabilities, math.ceil(_SAFETY_FACTOR / rank_error)
    )


def distinct_sketch(column: str, relative_error: float) -> Column:
    """Aggregate a column into a HyperLogLog sketch of its distinct non-null values."""
    log_registers = math.ceil(2 * math.log2(_SAFETY_FACTOR / relative_error))
    # Hash the values first because the sketch does not support doubles and ignores empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), log_registers)


def _aggregate_sketches(df: DataFrame, *aggregates: Column) -> DataFrame:
    return df.coalesce(_MAX_SKETCHES).select(*aggregates)


def _approx_price_quartiles(df: DataFrame, rank_error: float) -> list[float | None]:
    estimates = _aggregate_sketches(
        df, approx_quantiles("selling_price", list(QUARTILES.values()), rank_error)
    ).first()[0]
    return estimates or [None] * len(QUARTILES)


def _literal_columns(
    names: Sequence[str], values: Sequence[float | None]
) -> list[Column]:
    return [lit(value).cast("double").alias(name) for name, value in zip(names, values)]


def price_fences(
    raw_df: DataFrame, settings: Settings = DEFAULTS, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles and IQR fences of positive prices, with an exact count of the resulting outliers."""
    priced_df = raw_df.filter(col("selling_price") > 0)
    q1, median, q3 = _approx_price_quartiles(priced_df, rank_error)
    fences = Fences.around(q1, q3, settings.iqr_multiplier)
    return priced_df.agg(
        count("*").alias("price_count"),
        *_literal_columns(list(QUARTILES), [q1, median, q3]),
        *fences.bound_columns(),
        count_if(fences.excludes(col("selling_price"))).alias("outliers"),
    )


def price_segments(listings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Assign each listing a price segment using approximate quartiles, computed once and included in every row."""
    edges = _approx_price_quartiles(listings, rank_error)
    segment = price_segment(edges).alias("price_segment")
    edge_cols = _literal_columns(["edge_25", "edge_50", "edge_75"], edges)
    return listings.select("listing_id", "selling_price", segment, *edge_cols)


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column: exact null count, distinct count within 5% and, if numeric, median within 0.5% in rank."""

    def approx_median(name: str) -> Column:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        return (
            approx_quantiles(name, 0.5, rank_error=0.005) if is_numeric else lit(None)
        ).cast("double")

    records = [
        {
            "column_name": name,
            "total_rows": count("*"),
            "missing": count_if(isnull(name)),
            "approx_distinct": hll_sketch_estimate(
                distinct_sketch(name, relative_error=0.05)
            ),
            "approx_median": approx_median(name),
        }
        for name in columns
    ]
    return _aggregate_sketches(df, stack_records(records))


def monthly_quartiles(
    listings: DataFrame, rank_error: float = 0.01, cardinality_error: float = 0.1
) -> DataFrame:
    """Estimate price quartiles and distinct model counts per brand-month and per month.

    Each listing is aggregated once: the monthly sketches are merged from the brand-month sketches.
    """
    # A KLL sketch of size k has a rank error of about 2 / k.
    sketch_size = math.ceil(2 * _SAFETY_FACTOR / rank_error)
    brand_months_df = (
        with_month(listings)
        .groupBy("brand", "month")
        .agg(
            count("*").alias("listings"),
            kll_sketch_agg_double("selling_price", sketch_size).alias("prices"),
            distinct_sketch("model", cardinality_error).alias("models"),
        )
    )
    merged_df = brand_months_df.groupingSets(
        [["brand", "month"], ["month"]], "brand", "month"
    ).agg(
        when(grouping("brand") == 0, "brand").otherwise("all").alias("scope"),
        F.sum("listings").alias("listing_count"),
        kll_merge_agg_double("prices", sketch_size).alias("prices"),
        hll_sketch_estimate(hll_union_agg("models")).alias("approx_models"),
    )
    quartiles = zip(["q1", "median_price", "q3"], QUARTILES.values())
    return merged_df.select(
        "scope",
        "brand",
        month_label(col("month")).alias("year_month"),
        "listing_count",
        *(
            kll_sketch_get_quantile_double("prices", lit(p)).alias(name)
            for name, p in quartiles
        ),
        "approx_models",
    )


def frequent_names(
    raw_df: DataFrame, min_share: float = 0.005, share_error: float = 0.001
) -> DataFrame:
    """Return all normalized names with a row share of at least `min_share`, and none short of it by `share_error`.

    A frequent-items sketch evicts rare names within each task, so the long tail is never shuffled.
    """
    names_df = raw_df.filter(has_text(col("name"))).select(
        normalize_for_matching(col("name")).alias("name_key")
    )
    max_candidates = math.ceil(1 / (min_share - share_error))
    # The sketch's count error is at most 3.5 * row count / max_items_tracked, even after merging.
    max_items_tracked = math.ceil(3.5 / (share_error / 2))
    top_k = call_function(
        "approx_top_k", "name_key", lit(max_candidates), lit(max_items_tracked)
    )
    top_k_df = _aggregate_sketches(
        names_df, top_k.alias("leaders"), count("*").alias("total_names")
    )
    estimates_df = top_k_df.select(
        inline("leaders").alias("name_key", "approx_count"), "total_names"
    )
    return estimates_df.filter(
        col("approx_count") >= col("total_names") * (min_share - share_error / 2)
    )
