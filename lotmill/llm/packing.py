"""Pack documents into training batches using length buckets that minimise padding.

Each sequence is padded to the upper boundary of its bucket. Boundaries are computed by dynamic
programming over the length histogram, which has at most `max_length` rows regardless of corpus size.
Each bucket is then shuffled with a fixed seed and split into batches that fit a token budget.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from lotmill.llm.support.numbering import add_shuffled_row_number
from lotmill.sources.scratch import materialize


@dataclass(frozen=True)
class BatchShape:
    """Limits on sequence length, bucket count and tokens per batch (including padding)."""

    max_length: int = 2048
    buckets: int = 16
    token_budget: int = 65_536
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.max_length <= self.token_budget or self.buckets < 1:
            raise ValueError(
                "a batch must hold a longest sequence, and there must be a bucket"
            )


def optimal_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return up to `max_buckets` ascending bucket boundaries that minimise total padding."""
    lengths = np.array(sorted(histogram), np.int64)
    if len(lengths) <= max_buckets:
        return lengths.tolist()
    cumulative_counts = np.concatenate(
        [[0], np.cumsum([histogram[length] for length in lengths.tolist()])]
    )
    costs = np.concatenate([[0], lengths * cumulative_counts[1:]])
    backpointers = []
    for n_buckets in range(1, max_buckets):
        costs, splits = _add_bucket(costs, lengths, cumulative_counts, n_buckets)
        backpointers.append(splits)
    ends = [len(lengths)]
    for splits in reversed(backpointers):
        ends.append(splits[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends)]


def _add_bucket(
    costs: np.ndarray,
    lengths: np.ndarray,
    cumulative_counts: np.ndarray,
    n_buckets: int,
) -> tuple[np.ndarray, ...]:
    """Compute the minimum padded size of each prefix of `lengths` using `n_buckets + 1` buckets.

    `costs` holds the minimums for `n_buckets` buckets. Also returns the start index of each prefix's last bucket.
    That index never decreases as the prefix grows, so it can be found by divide and conquer.
    """
    new_costs = np.zeros_like(costs)
    splits = np.zeros_like(costs)
    stack = [(n_buckets + 1, len(lengths), n_buckets, len(lengths) - 1)]
    while stack:
        low, high, min_start, max_start = stack.pop()
        if low <= high:
            end = (low + high) // 2
            starts = np.arange(min_start, min(max_start, end - 1) + 1)
            candidate_costs = costs[starts] + lengths[end - 1] * (
                cumulative_counts[end] - cumulative_counts[starts]
            )
            new_costs[end], splits[end] = (
                candidate_costs.min(),
                starts[candidate_costs.argmin()],
            )
            stack += [
                (low, end - 1, min_start, splits[end]),
                (end + 1, high, splits[end], max_start),
            ]
    return new_costs, splits


def plan_batches(
    docs: DataFrame, n_tokens: Column, shape: BatchShape = BatchShape()
) -> DataFrame:
    """Plan batch assignments from document token counts, returning one row per sequence.

    A sequence is `length` tokens of document `doc_id` beginning at offset `start`. It is padded to `padded_length`,
    the boundary of its `bucket`, and assigned to position `slot` in batch `batch_id`. Buckets, slots and batch IDs
    are numbered consecutively from 0. Only the last batch in a bucket may be partially filled.

    Documents longer than `max_length` are split into multiple sequences without truncation. A null, zero or negative
    token count produces a row of length 0 with no bucket or batch. Duplicate rows are each packed, null IDs are
    treated like any other ID, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    token_counts = docs.select(
        "doc_id", greatest(n_tokens, lit(0)).cast("bigint").alias("n_tokens")
    )
    return _pack_sequences(
        _split_into_sequences(materialize(token_counts), shape),
        shape,
        struct("doc_id", "start", "length"),
    )


def pack_tokens(
    docs: DataFrame, token_ids: Column, shape: BatchShape = BatchShape()
) -> DataFrame:
    """Like `plan_batches`, but take token IDs and include each sequence's unpadded `token_ids`."""
    tokens = docs.select("doc_id", token_ids.alias("token_ids"))
    sequences = _split_into_sequences(
        tokens.withColumn(
            "n_tokens", zeroifnull(array_size("token_ids")).cast("bigint")
        ),
        shape,
    )
    sequence_token_ids = F.slice(
        "token_ids", (col("start") + 1).cast("int"), col("length")
    )
    materialized = materialize(sequences.withColumn("token_ids", sequence_token_ids))
    return _pack_sequences(materialized, shape, struct("doc_id", "start", "token_ids"))


def padded_batches(sequences: DataFrame, pad_id: int) -> DataFrame:
    """Group `pack_tokens` output into one row per batch, with `doc_ids`, `lengths` and a padded `input_ids` matrix."""
    padding = array_repeat(lit(pad_id), col("padded_length") - col("length"))
    row = struct("slot", "doc_id", "length", concat("token_ids", padding).alias("ids"))
    batches = sequences.filter(isnotnull("batch_id")).groupBy(
        "batch_id", "padded_length"
    )
    aggregated = batches.agg(sort_array(collect_list(row)).alias("rows"))
    field_aliases = {"doc_id": "doc_ids", "length": "lengths", "ids": "input_ids"}
    return aggregated.select(
        "batch_id",
        "padded_length",
        *(col("rows")[field].alias(name) for field, name in field_aliases.items()),
    )


def _split_into_sequences(docs: DataFrame, shape: BatchShape) -> DataFrame:
    starts = sequence(
        lit(0), greatest(col("n_tokens") - 1, lit(0)), lit(shape.max_length)
    )
    length = least(col("n_tokens") - col("start"), lit(shape.max_length)).cast("int")
    return (
        docs.withColumn("start", explode(starts))
        .withColumn("length", length)
        .drop("n_tokens")
    )


def _pack_sequences(
    sequences: DataFrame, shape: BatchShape, tie_breaker: Column
) -> DataFrame:
    non_empty = sequences.filter(col("length") > 0)
    histogram = dict(non_empty.groupBy("length").count().collect())
    boundaries = np.array(optimal_boundaries(histogram, shape.buckets), np.int64)
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        np.array(list(histogram.values()), np.int64),
    )
    batch_sizes = shape.token_budget // boundaries
    batch_counts = -(-bucket_sizes // batch_sizes)

    def to_array_literal(values: np.ndarray) -> Column:
        return lit(values.tolist()).cast("array<bigint>")

    bucket = size(
        F.filter(
            to_array_literal(boundaries), lambda boundary: boundary < col("length")
        )
    )
    sort_hash = xxhash64(lit(shape.seed), "doc_id", "start")
    ranked = add_shuffled_row_number(
        non_empty.withColumn("bucket", bucket), "bucket", sort_hash, tie_breaker, "rank"
    )
    batch_size, first_batch_id = (
        to_array_literal(v)[col("bucket")]
        for v in (batch_sizes, np.cumsum(batch_counts) - batch_counts)
    )
    assigned = ranked.withColumns(
        {
            "padded_length": to_array_literal(boundaries)[col("bucket")].cast("int"),
            "batch_id": first_batch_id + call_function("div", col("rank"), batch_size),
            "slot": (col("rank") % batch_size).cast("int"),
        }
    )
    return assigned.drop("rank").unionByName(
        sequences.filter(col("length") == 0), allowMissingColumns=True
    )
