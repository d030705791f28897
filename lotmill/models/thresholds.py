"""Compute exact candidate split thresholds for tree models using iterative histograms instead of a full sort."""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftright

from lotmill.models import splits
from lotmill.schemas import AVERAGE_COLUMNS
from lotmill.session import create_small_dataframe
from lotmill.sources.scratch import materialize

# Pickle `splits` by value so that executors do not need lotmill installed.
cloudpickle.register_pickle_by_value(splits)

Thresholds = Sequence[Sequence[float]]

# The average price features are the most predictive, so they get as many bins as fit in a byte.
_BINS = 32
_MAX_BINS = splits.LEAF

# Number of low-order sort key bits ignored in each histogram pass. The final pass resolves individual values.
_IGNORED_BITS = (45, 36, 27, 18, 9, 0)


class _ValueRange(NamedTuple):
    """A contiguous range of feature values, with its minimum and maximum sort keys and its row count."""

    low: int
    high: int
    rows: int


def learn_thresholds(examples: DataFrame, features: Sequence[str]) -> Thresholds:
    """Return each feature's split thresholds: between all distinct values, or at quantiles if cardinality is high.

    Each histogram pass refines only the ranges from the previous pass that may contain a threshold.
    """
    bins_per_feature = [
        _MAX_BINS if name in AVERAGE_COLUMNS.values() else _BINS for name in features
    ]
    counts_df = candidates_df = materialize(_count_values(examples, features))
    spans: list[list[_ValueRange]] = [[] for _ in features]
    for bits in _IGNORED_BITS:
        prefix = shiftright("key", bits).alias("prefix")
        histogram_df = candidates_df.groupBy("feature", prefix).agg(
            F.min("key"), F.max("key"), F.sum("rows")
        )
        for feature, _, *span in zip(*histogram_df.toArrow().to_pydict().values()):
            spans[feature].append(_ValueRange(*span))
        prefixes_to_refine = []
        for feature, bins in enumerate(bins_per_feature):
            spans_to_refine = _ranges_to_refine(sorted(spans[feature]), bins)
            spans[feature] = sorted(set(spans[feature]) - spans_to_refine)
            prefixes_to_refine += [
                {"feature": feature, "prefix": span.low >> bits}
                for span in spans_to_refine
            ]
        if not prefixes_to_refine:
            break
        prefixes_df = create_small_dataframe(
            examples.sparkSession, prefixes_to_refine, "feature bigint, prefix bigint"
        )
        candidates_df = counts_df.select("*", prefix).join(
            broadcast(prefixes_df), prefixes_df.columns, "left_semi"
        )
    return list(map(_bin_boundaries, spans, bins_per_feature))


def _count_values(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return partial row counts by feature and sort key, computed separately for each chunk of rows."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in splits.iter_feature_chunks(batch.columns for batch in batches):
            for feature, values in enumerate(chunk):
                keys, counts = np.unique(
                    splits.to_sort_keys(values), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "feature": np.full(len(keys), feature),
                        "key": keys,
                        "rows": counts,
                    }
                )

    features_df = examples.select(*(col(name).cast("double") for name in features))
    return features_df.mapInArrow(
        count_batches, "feature bigint, key bigint, rows bigint"
    )


def _ranges_to_refine(spans: Sequence[_ValueRange], bins: int) -> set[_ValueRange]:
    """Return multi-value ranges that cross a bin boundary, or all of them if each value may still get its own bin."""
    ends = list(accumulate(span.rows for span in spans))
    return {
        span
        for span, end in zip(spans, ends)
        if span.low < span.high
        if len(spans) <= _MAX_BINS
        or _bin_index(end - span.rows, ends[-1], bins)
        < _bin_index(end - 0.5, ends[-1], bins)
    }


def _bin_boundaries(spans: Sequence[_ValueRange], bins: int) -> list[float]:
    """Return the midpoints between adjacent values in different bins. Each value is binned by its midrank."""
    ends = list(accumulate(span.rows for span in spans))
    binned = [
        (span, _bin_index(end - span.rows / 2, ends[-1], bins))
        for span, end in zip(spans, ends)
    ]
    thresholds = []
    for (lower, lower_bin), (upper, upper_bin) in pairwise(binned):
        if len(spans) <= _MAX_BINS or lower_bin < upper_bin:
            lower_value, upper_value = splits.from_sort_keys(
                np.array([lower.high, upper.low])
            ).tolist()
            midpoint = lower_value / 2 + upper_value / 2
            thresholds.append(midpoint if midpoint < upper_value else lower_value)
    return thresholds


def _bin_index(row_offset: float, total_rows: int, bins: int) -> int:
    return math.floor(row_offset * bins / total_rows)
