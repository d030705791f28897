"""Mix-adjusted monthly price index.

Log price is modeled as a car group (brand, model, age) fixed effect plus a month fixed effect.
The number of groups is unbounded, but their effects can be eliminated exactly by demeaning
within each group (the Frisch-Waugh-Lovell theorem). Spark aggregates the listings into
the remaining system of one equation per month.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    log,
    map_from_entries,
    size,
    struct,
    transform,
    try_element_at,
    year,
    zeroifnull,
)

from lotmill.functions.dates import month_label
from lotmill.operators.series import with_month
from lotmill.session import create_small_dataframe

_SCHEMA = (
    "year_month string, listing_count bigint, avg_price double, price_index double"
)


def mix_adjusted_index(listings_df: DataFrame) -> DataFrame:
    """Return each month's index (first month = 100), or null if no chain of car groups connects it to the first."""
    priced_df = with_month(listings_df).filter(col("selling_price") > 0)
    monthly_stats_df = priced_df.groupBy("month").agg(
        count("*").alias("listing_count"), avg("selling_price").alias("avg_price")
    )
    month_rows = sorted(
        monthly_stats_df.withColumn("year_month", month_label(col("month"))).collect()
    )
    effects = (
        _solve_month_effects(
            *_month_equations(priced_df, [row.month for row in month_rows])
        )
        if month_rows
        else {}
    )
    records = [
        {
            **row.asDict(),
            "price_index": (
                100 * float(np.exp(effects[index])) if index in effects else None
            ),
        }
        for index, row in enumerate(month_rows)
    ]
    return create_small_dataframe(listings_df.sparkSession, records, _SCHEMA)


def _month_equations(
    priced_df: DataFrame, months: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the month adjacency matrix, weighted by shared groups, and each month's sum of demeaned log prices."""
    group_cols = ["brand", "model", "age"]
    with_age_df = priced_df.withColumn("age", year("listing_date") - col("year"))
    group_months_df = with_age_df.groupBy(*group_cols, "month").agg(
        count("*").alias("n"), F.sum(log("selling_price")).alias("log_sum")
    )
    # The collected list is bounded: after the first aggregation, a group has at most one row per calendar month.
    groups_df = group_months_df.groupBy(*group_cols).agg(
        F.sum("n").alias("group_n"),
        (F.sum("log_sum") / F.sum("n")).alias("group_mean"),
        map_from_entries(collect_list(struct("month", struct("n", "log_sum")))).alias(
            "cells"
        ),
    )
    group_size = col("group_n")
    month_shares = transform(
        lit(months),
        lambda month: zeroifnull(try_element_at("cells", month).n) / group_size,
    )
    multi_month_df = groups_df.filter(size("cells") > 1).withColumn(
        "shares", array_to_vector(month_shares)
    )
    grouped_by_month = multi_month_df.select(
        "shares", "group_mean", explode("cells").alias("month", "cell")
    ).groupBy("month")
    equations_df = grouped_by_month.agg(
        Summarizer.sum(col("shares"), col("cell.n").cast("double")),
        F.sum(col("cell.log_sum") - col("cell.n") * col("group_mean")),
    )
    adjacency = np.zeros((len(months), len(months)))
    residual_sums = np.zeros(len(months))
    for month, edge_weights, residual_sum in equations_df.collect():
        index = months.index(month)
        adjacency[index], residual_sums[index] = edge_weights.toArray(), residual_sum
    return adjacency, residual_sums


def _solve_month_effects(
    adjacency: np.ndarray, residual_sums: np.ndarray
) -> dict[int, float]:
    """Return the effect of each month connected to the first, keyed by position, with the first fixed at 0."""
    is_connected = np.arange(len(residual_sums)) == 0
    while (frontier := adjacency[is_connected].any(axis=0) & ~is_connected).any():
        is_connected |= frontier
    free_indices = np.flatnonzero(is_connected)[1:]
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects = np.linalg.solve(
        laplacian[np.ix_(free_indices, free_indices)], residual_sums[free_indices]
    )
    return {0: 0.0, **dict(zip(free_indices.tolist(), effects.tolist()))}
