"""Exact quantiles over entire columns of any size.

Spark's `percentile` and `median` buffer all distinct values in the memory of a single task. This module
gets the same results from a few histograms, each narrowing the range that contains the target values.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    lit,
    log1p,
    posexplode,
    rint,
    signum,
    struct,
    when,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# At this width, prices span about 1,000 buckets and the full range of doubles fewer than 200,000.
_BUCKET_WIDTH = 0.008
_BUCKETS_PER_REFINEMENT = 16_384


def log_bucket(value: Column, relative_width: float) -> Column:
    """Return the value's bucket in a log-scale histogram, which needs no prior knowledge of the value range."""
    return signum(value) * rint(log1p(F.abs(value.cast("double"))) / relative_width)


def linear_bucket(value: Column, low: Column | float, high: Column | float) -> Column:
    """Return the value's bucket in an equal-width histogram from `low` to `high`."""
    return floor((value - low) / (high - low) * _BUCKETS_PER_REFINEMENT)


class OrderStatistics(NamedTuple):
    """A column's non-null count and its value at each requested zero-based rank."""

    size: int
    values: dict[int, float]


class _Bucket(NamedTuple):
    """A histogram bucket: `size` values of one column, ranging from `low` to `high`."""

    column: int
    low: float
    high: float
    size: int


def order_statistics(
    df: DataFrame, columns: Sequence[str], select_ranks: Callable[[int], Iterable[int]]
) -> dict[str, OrderStatistics]:
    """Find each column's values at the ranks that `select_ranks` returns for its non-null count.

    The first scan builds a coarse histogram of every column. Each further scan refines the buckets
    that contain a target rank until each holds one distinct value; two scans are almost always
    enough. Only histograms are shuffled and collected. Nulls are skipped.
    """
    values_df = df.select(posexplode(array(*columns)).alias("column", "value")).dropna(
        subset="value"
    )
    coarse_histograms = _build_histograms(
        values_df, col("column"), log_bucket(col("value"), _BUCKET_WIDTH)
    )
    sizes = [
        sum(bucket.size for bucket in coarse_histograms[column])
        for column in range(len(columns))
    ]
    targets = {
        (column, rank): _locate_rank(coarse_histograms[column], rank)
        for column, size in enumerate(sizes)
        if size
        for rank in select_ranks(size)
    }
    while unresolved_buckets := sorted(
        {bucket for bucket, _ in targets.values() if bucket.low < bucket.high}
    ):
        sub_buckets = _refine_buckets(values_df, unresolved_buckets)
        targets = {
            target: (
                _locate_rank(sub_buckets[bucket], rank)
                if bucket in sub_buckets
                else (bucket, rank)
            )
            for target, (bucket, rank) in targets.items()
        }
    stats_by_column = {
        name: OrderStatistics(size, {}) for name, size in zip(columns, sizes)
    }
    for (column, rank), (bucket, _) in targets.items():
        stats_by_column[columns[column]].values[rank] = bucket.low
    return stats_by_column


def _build_histograms(
    values_df: DataFrame, histogram_id: Column, bucket: Column
) -> dict[int, list[_Bucket]]:
    """Return the non-empty buckets for each histogram id, in ascending order."""
    buckets_df = values_df.groupBy(
        histogram_id.alias("histogram"), bucket.alias("cell")
    ).agg(F.min("column"), F.min("value"), F.max("value"), count("*"))
    histograms = defaultdict(list)
    for index, _, *fields in sorted(buckets_df.collect()):
        histograms[index].append(_Bucket(*fields))
    return histograms


def _refine_buckets(
    values_df: DataFrame, buckets: Sequence[_Bucket]
) -> dict[_Bucket, list[_Bucket]]:
    """Split each bucket into equal-width sub-buckets."""
    value = col("value")
    bucket_assignments = [
        when(
            (col("column") == bucket.column) & value.between(bucket.low, bucket.high),
            struct(
                lit(index).alias("histogram"),
                linear_bucket(value, bucket.low, bucket.high).alias("cell"),
            ),
        )
        for index, bucket in enumerate(buckets)
    ]
    candidates_df = values_df.withColumn("place", coalesce(*bucket_assignments)).filter(
        col("place").isNotNull()
    )
    sub_buckets = _build_histograms(
        candidates_df, col("place.histogram"), col("place.cell")
    )
    return {bucket: sub_buckets[index] for index, bucket in enumerate(buckets)}


def _locate_rank(buckets: Sequence[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing `rank` and the rank's offset within that bucket."""
    for bucket in buckets:
        if rank < bucket.size:
            return bucket, rank
        rank -= bucket.size
    raise RuntimeError("the input changed between two scans")


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Iterable[float]
) -> dict[str, list[float | None]]:
    """Compute linearly interpolated quantiles per column. They are None for a column with no non-null values."""
    probabilities = list(probabilities)

    def get_bounding_ranks(size: int) -> set[int]:
        return {
            round_fn((size - 1) * p)
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        }

    def interpolate(stats: OrderStatistics, probability: float) -> float | None:
        if not stats.size:
            return None
        position = (stats.size - 1) * probability
        low = stats.values[math.floor(position)]
        high = stats.values[math.ceil(position)]
        return low if low == high else low * (1 - position % 1) + high * (position % 1)

    if not columns:
        return {}
    doubles_df = df.select([col(name).cast("double") for name in columns])
    stats_by_column = order_statistics(doubles_df, columns, get_bounding_ranks)
    return {
        name: [interpolate(stats, p) for p in probabilities]
        for name, stats in stats_by_column.items()
    }
