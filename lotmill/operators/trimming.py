"""Iteratively remove price outliers outside the IQR fences until none remain."""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, broadcast, col, count, expr, when

from lotmill.config import DEFAULTS, Settings
from lotmill.functions.fences import iqr_bounds
from lotmill.functions.numbers import clip_lower
from lotmill.limits import task_max_rows
from lotmill.operators.group_quantiles import grouped_quantiles
from lotmill.session import create_small_dataframe
from lotmill.sources.scratch import materialize

_BOUNDS_SCHEMA = "year bigint, lower_bound double, upper_bound double"
_RESULT_SCHEMA = "year bigint, rounds int, kept bigint, removed bigint, lower_bound double, upper_bound double, avg_price double"


def trim_until_stable(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Trim price outliers per valid production year until convergence.

    Returns the number of rounds that removed rows, the kept and removed counts, and the final fences
    and average price. The listings are scanned once to compute price frequencies. Years whose distinct
    prices fit in one task are trimmed in pandas. The others need a few distributed passes per round.
    """
    year = col("year")
    price = col("selling_price")
    in_scope = (
        year.between(settings.min_year, settings.max_year)
        & (price > 0)
        & (price < float("inf"))
    )
    prices_df = materialize(
        raw_df.where(in_scope).groupBy(year, price).agg(count("*").alias("copies"))
    )
    oversized_df = (
        prices_df.groupBy(year)
        .count()
        .where(col("count") > task_max_rows(raw_df.sparkSession))
    )
    oversized_years = [row.year for row in oversized_df.collect()]
    result_df = _trim_with_pandas(
        prices_df.where(~year.isin(oversized_years)), settings.iqr_multiplier
    )
    if oversized_years:
        result_df = result_df.unionByName(
            _trim_distributed(
                prices_df.where(year.isin(oversized_years)), settings.iqr_multiplier
            )
        )
    return result_df


def _trim_with_pandas(prices_df: DataFrame, multiplier: float) -> DataFrame:
    # The UDF references nothing in this package, so executors don't need the package installed.
    def trim_group(pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = pdf.sort_values("selling_price")
        values, counts = (
            sorted_pdf["selling_price"].to_numpy(),
            sorted_pdf["copies"].to_numpy(),
        )
        for rounds in itertools.count():
            cum_counts = counts.cumsum()
            positions = (cum_counts[-1] - 1) * np.array([0.25, 0.75])
            below, above = (
                values[cum_counts.searchsorted(round_fn(positions), "right")]
                for round_fn in (np.floor, np.ceil)
            )
            q1, q3 = np.where(
                below == above,
                below,
                below * (1 - positions % 1) + above * (positions % 1),
            )
            low = max(0.0, q1 - (q3 - q1) * multiplier)
            high = q3 + (q3 - q1) * multiplier
            in_bounds = (values >= low) & (values <= high)
            if in_bounds.all():
                removed_count = pdf["copies"].sum() - cum_counts[-1]
                mean = np.average(values, weights=counts)
                return pd.DataFrame(
                    [
                        (
                            pdf["year"].iloc[0],
                            rounds,
                            cum_counts[-1],
                            removed_count,
                            low,
                            high,
                            mean,
                        )
                    ]
                )
            values, counts = values[in_bounds], counts[in_bounds]

    return prices_df.groupBy("year").applyInPandas(trim_group, _RESULT_SCHEMA)


def _trim_distributed(prices_df: DataFrame, multiplier: float) -> DataFrame:
    """Trim in distributed passes. The state between passes is one row per year with its remaining price range."""
    spark = prices_df.sparkSession
    totals = dict(prices_df.groupBy("year").agg(F.sum("copies")).collect())
    remaining_df, converged = prices_df, []
    for rounds in itertools.count():
        bounds = []
        for row in _trim_once(remaining_df, multiplier).collect():
            if row.is_stable:
                converged.append(
                    {
                        **row.asDict(),
                        "rounds": rounds,
                        "removed": totals[row.year] - row.kept,
                    }
                )
            else:
                bounds.append(
                    {
                        "year": row.year,
                        "lower_bound": row.lowest,
                        "upper_bound": row.highest,
                    }
                )
        if not bounds:
            return create_small_dataframe(spark, converged, _RESULT_SCHEMA)
        joined_df = prices_df.join(
            broadcast(create_small_dataframe(spark, bounds, _BOUNDS_SCHEMA)), "year"
        )
        remaining_df = joined_df.where(
            "selling_price BETWEEN lower_bound AND upper_bound"
        ).select(prices_df.columns)


def _trim_once(prices_df: DataFrame, multiplier: float) -> DataFrame:
    """Return each year's IQR fences and summary statistics of the prices within them."""
    quartiles_df = grouped_quantiles(
        prices_df, ["year"], "selling_price", {"q1": 0.25, "q3": 0.75}, copies="copies"
    )
    low, high = iqr_bounds(col("q1"), col("q3"), multiplier)
    fences_df = quartiles_df.select(
        "year", clip_lower(low, 0.0).alias("lower_bound"), high.alias("upper_bound")
    )
    in_bounds = expr("selling_price BETWEEN lower_bound AND upper_bound")
    price = when(in_bounds, col("selling_price"))
    frequency = when(in_bounds, col("copies"))
    return (
        prices_df.join(broadcast(fences_df), "year")
        .groupBy(fences_df.columns)
        .agg(
            bool_and(in_bounds).alias("is_stable"),
            F.min(price).alias("lowest"),
            F.max(price).alias("highest"),
            F.sum(frequency).alias("kept"),
            (F.sum(frequency * price) / F.sum(frequency)).alias("avg_price"),
        )
    )
