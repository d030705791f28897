"""Assign row numbers within arbitrarily large groups, in a deterministic pseudorandom order."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, row_number, shiftright

from lotmill.operators.lookups import Lookup
from lotmill.operators.ranking import running_totals
from lotmill.sources.scratch import checkpoint_and_measure

_BUCKETS_PER_TASK = 4


def add_shuffled_row_number(
    df: DataFrame,
    group_col: str,
    sort_hash: Column,
    tie_breaker: Column,
    output_col: str,
) -> DataFrame:
    """Add consecutive zero-based row numbers within each non-null group, ordered by a 64-bit hash.

    Groups are bucketed by the hash's leading bits, using enough bits that a bucket of the largest group is a
    fraction of one task's rows. Two scans of the keys determine each bucket's start offset. The rows are then
    shuffled once, into balanced partitions of consecutive buckets. Row numbers do not depend on the bucketing.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_group_size, total_rows = (
        df.groupBy(group_col).count().agg(F.max("count"), F.sum("count")).first()
    )
    if not total_rows:
        return df.withColumn(output_col, lit(0).cast("bigint"))
    bucket_bits = max(
        1,
        math.ceil(
            math.log2(_BUCKETS_PER_TASK * n_partitions * max_group_size / total_rows)
        ),
    )
    bucketed = df.withColumn("_draw", sort_hash).withColumn(
        "_range", shiftright("_draw", 64 - bucket_bits)
    )

    keys = [group_col, "_range"]
    cumulative_counts = running_totals(
        checkpoint_and_measure(bucketed.groupBy(*keys).count()), [], keys, col("count")
    )
    bucket_offsets = cumulative_counts.select(
        *keys,
        (
            col("weight_before")
            - F.min("weight_before").over(Window.partitionBy(group_col))
        ).alias("_start"),
        floor(col("weight_before") / total_rows * n_partitions)
        .cast("int")
        .alias("_task"),
    )
    partitioned = bucketed.join(
        Lookup.of(bucket_offsets, keys).join_side(), keys
    ).repartitionById(n_partitions, col("_task"))
    position = (
        row_number().over(
            Window.partitionBy("_task", *keys).orderBy("_draw", tie_breaker)
        )
        - 1
    )
    return partitioned.select(*df.columns, (col("_start") + position).alias(output_col))
