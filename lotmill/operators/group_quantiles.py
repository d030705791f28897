"""Exact quantiles per group, for any number of groups of any size.

Uses the same algorithm as `quantiles`, but per-group histograms are too large to collect to the
driver, so the search stays distributed. Its state is one *bracket* per group and probability: a
range from `low` to `high` that contains `size` values, the quantile's zero-based `position` among
them, and the `next_value` above the range, which may be needed for interpolation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit, when

from lotmill.functions.conditions import any_of
from lotmill.limits import task_max_rows
from lotmill.operators.lookups import Lookup, join_lookups
from lotmill.operators.quantiles import log_bucket, linear_bucket
from lotmill.session import run_concurrently
from lotmill.sources.scratch import checkpoint, materialize

# Wider buckets shuffle less in the first scan and more in the second. This gives a few dozen price buckets per group.
_BUCKET_WIDTH = 0.06

_SEARCH_COLUMNS = ("probability", "value_count", "position", "next_value")


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    copies: str | None = None,
) -> DataFrame:
    """Return one row per group with its `value_count` and each named, linearly interpolated quantile.

    The first scan finds the brackets. The second filters to the values inside them, a few percent
    of the input, and sorts only those. A bracket too large for one task is subdivided first. Rows
    with a null key or value are skipped. `copies` names an optional frequency weight column.
    """
    weight = col(copies) if copies else lit(1)
    values = df.select(
        *keys, col(column).cast("double").alias("value"), weight.alias("copies")
    ).dropna()
    brackets = _initial_brackets(
        _aggregate_buckets(values, keys, value_bucket(col("value"))),
        keys,
        set(probabilities.values()),
    )
    return _resolve_quantiles(brackets, values, probabilities)


def value_bucket(value: Column) -> Column:
    """Return the value's bucket in the initial histograms of the quantile search."""
    return log_bucket(value, _BUCKET_WIDTH)


def rollup_medians(
    buckets_df: DataFrame,
    df: DataFrame,
    groupings: Sequence[Sequence[str]],
    column: str,
) -> list[DataFrame]:
    """Compute the `median` per group for several groupings, ordered finest first, in a single scan of `df`.

    `buckets_df` holds the `low`, `high` and `size` of the values per finest group and `value_bucket`.
    """
    finest_keys = list(groupings[0])
    spark = df.sparkSession
    bucket_aggs = [
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("size").alias("size"),
    ]

    def build_brackets(keys: Sequence[str]) -> Lookup:
        valid_df = buckets_df.dropna(subset=[*keys, "cell"]).select(
            *keys, "cell", "low", "high", "size"
        )
        return _initial_brackets(
            (
                valid_df
                if list(keys) == finest_keys
                else valid_df.groupBy(*keys, "cell").agg(*bucket_aggs)
            ),
            keys,
            {0.5},
        )

    brackets = run_concurrently(
        spark, *(partial(build_brackets, keys) for keys in groupings)
    )
    values = df.select(
        *finest_keys, col(column).cast("double").alias("value"), lit(1).alias("copies")
    )
    if len(brackets) > 1:
        grouped_candidates = _filter_to_brackets(values, brackets).groupBy(
            *finest_keys, "value"
        )
        values = checkpoint(grouped_candidates.agg(F.sum("copies").alias("copies")))
    return run_concurrently(
        spark,
        *(
            partial(_resolve_quantiles, lookup, values, {"median": 0.5})
            for lookup in brackets
        ),
    )


def _filter_to_brackets(values: DataFrame, brackets: Sequence[Lookup]) -> DataFrame:
    bounds = [
        replace(
            lookup,
            frame=lookup.frame.select(*lookup.keys, "low", "high").toDF(
                *lookup.keys, f"low_{n}", f"high_{n}"
            ),
        )
        for n, lookup in enumerate(brackets)
    ]
    range_conditions = (
        col("value").between(col(f"low_{n}"), col(f"high_{n}"))
        for n in range(len(brackets))
    )
    return join_lookups(values, *bounds).filter(any_of(range_conditions))


def _resolve_quantiles(
    brackets: Lookup, values: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the quantiles from the initial brackets. `values` must include every value inside them."""
    converged_df = _refine_until_converged(brackets, values)
    keys = brackets.keys
    low = col("low")
    fraction = col("position") - (col("size") - 1)
    quantile = when(fraction <= 0, low).otherwise(
        low * (1 - fraction) + col("next_value") * fraction
    )
    quantile_aggs = [
        F.max(when(col("probability") == p, quantile)).alias(name)
        for name, p in probabilities.items()
    ]
    return converged_df.groupBy(*keys).agg(
        F.max("value_count").alias("value_count"), *quantile_aggs
    )


def _initial_brackets(
    buckets_df: DataFrame, keys: Sequence[str], probabilities: set[float]
) -> Lookup:
    histograms_df = _build_histograms(buckets_df, keys, []).withColumn(
        "probability", explode(lit(sorted(probabilities)))
    )
    search_state_df = histograms_df.withColumns(
        {
            "value_count": col("total"),
            "position": (col("total") - 1) * col("probability"),
            "next_value": lit(None).cast("double"),
        }
    )
    return Lookup.of(_select_target_buckets(search_state_df, keys), keys)


def _refine_until_converged(bracket_lookup: Lookup, values: DataFrame) -> DataFrame:
    """Narrow each bracket to a single distinct value.

    Only the first iteration scans all values. Later ones read a materialized copy of the remaining candidates.
    """
    value, low, high = map(col, ("value", "low", "high"))
    is_oversized = (low < high) & (col("size") > task_max_rows(values.sparkSession))
    keys = bracket_lookup.keys
    while True:
        candidates_df = join_lookups(values, bracket_lookup).filter(
            value.between(low, high)
        )
        if bracket_lookup.frame.filter(is_oversized).isEmpty():
            return _refine_brackets(candidates_df, keys, value)
        candidates_df = materialize(candidates_df)
        brackets = _refine_brackets(
            candidates_df,
            keys,
            when(is_oversized, linear_bucket(value, low, high)).otherwise(value),
        )
        bracket_lookup = Lookup.of(brackets, [*keys, "probability"])
        values = candidates_df.select(*bracket_lookup.keys, "value", "copies")


def _refine_brackets(
    candidates_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Narrow the current brackets by re-bucketing the values inside them."""
    return _select_target_buckets(
        _build_histograms(
            _aggregate_buckets(candidates_df, [*keys, *_SEARCH_COLUMNS], bucket),
            keys,
            _SEARCH_COLUMNS,
        ),
        keys,
    )


def _aggregate_buckets(
    values: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    bucket_aggs = [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("copies").alias("size"),
    ]
    return values.groupBy(*keys, bucket.alias("cell")).agg(*bucket_aggs)


def _build_histograms(
    buckets_df: DataFrame, keys: Sequence[str], search_columns: Sequence[str]
) -> DataFrame:
    """Build a cumulative histogram per group and search. Each window partition has a bounded number of buckets."""
    bucket_window = Window.partitionBy(*keys, *search_columns).orderBy("low")
    running_window, full_window = (
        bucket_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    return buckets_df.repartition(*keys).withColumns(
        {
            "below": F.sum("size").over(running_window) - col("size"),
            "total": F.sum("size").over(full_window),
            "next_low": lead("low").over(bucket_window),
        }
    )


def _select_target_buckets(buckets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bucket containing each quantile's position as its new bracket."""
    position = col("position") - col("below")
    target_buckets_df = buckets_df.filter((position >= 0) & (position < col("size")))
    brackets = target_buckets_df.withColumns(
        {"position": position, "next_value": coalesce("next_low", "next_value")}
    )
    return brackets.select(*keys, *_SEARCH_COLUMNS, "low", "high", "size")
