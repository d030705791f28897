"""Row numbering and ranking that avoid moving a whole table or a large group into a single task."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    zeroifnull,
)

from lotmill.limits import task_max_rows
from lotmill.operators.lookups import Lookup
from lotmill.session import create_small_dataframe
from lotmill.sources.scratch import (
    SizedFrame,
    checkpoint,
    materialize,
    checkpoint_and_measure,
)

# monotonically_increasing_id stores the row position in the lower 33 bits and the partition ID in the upper bits.
_POSITION_BITS = 33

# Keys that differ only in these lower bits share a block. With unique keys, a block has at most 4096 rows.
_BLOCK_BITS = 12

SortOrder = Sequence[Column | str]


def key_block_id(key: str) -> Column:
    """Return the ID of the contiguous key block that `number_by_key` uses as a window partition."""
    return zeroifnull(shiftright(key, _BLOCK_BITS))


def number_by_key(
    df: DataFrame, key: str, output_col: str, block_sizes: SizedFrame | None = None
) -> DataFrame:
    """Prepend a consecutive row number, starting at 1 and ordered by a unique integer key.

    Block offsets are computed from a scan of the keys, unless `block_sizes` provides the row count for
    every `key_block_id`. The rows are shuffled once, by block, with no intermediate materialization.
    """
    blocks_df = df.withColumn("_block", key_block_id(key))
    sizes = block_sizes or checkpoint_and_measure(blocks_df.groupBy("_block").count())
    sizes = replace(sizes, frame=sizes.frame.toDF("_block", "count"))
    offsets_df = running_totals(sizes, [], ["_block"], col("count")).select(
        "_block", "weight_before"
    )
    joined_df = blocks_df.join(
        Lookup(offsets_df, ["_block"], sizes.size_bytes).join_side(), "_block"
    )
    row_number = col("weight_before") + F.row_number().over(
        Window.partitionBy("_block").orderBy(key)
    )
    return joined_df.select(row_number.alias(output_col), *df.columns)


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a consecutive row number, starting at `start`. The sort order must have no ties.

    A distributed sort range-partitions the rows. Only the row count of each partition is collected,
    to compute the offsets that turn positions within a partition into global row numbers.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_position", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_part", shiftright("_position", _POSITION_BITS))
    offsets = []
    for partition_id, row_count in sorted(sorted_df.groupBy("_part").count().collect()):
        offsets.append(
            {"_part": partition_id, "_shift": start - (partition_id << _POSITION_BITS)}
        )
        start += row_count
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_part bigint, _shift bigint"
    )
    joined_df = sorted_df.join(broadcast(offsets_df), "_part")
    return joined_df.select(
        (col("_position") + col("_shift")).alias(output_col), *df.columns
    )


def running_totals(
    table: SizedFrame, keys: Sequence[str], order_by: SortOrder, weight: Column
) -> DataFrame:
    """Add `weight_before` (the sum over preceding rows in the group) and `group_weight` (the group total).

    Keys must not be null and the sort order must have no ties. If every group fits in a task, this
    uses a plain window. Otherwise the table is range-partitioned to split large groups, and each
    partition's running total is offset by the group's total in the preceding partitions.
    """
    if _groups_fit_in_task(table, keys):
        return _windowed_totals(table.frame, keys, order_by, weight)
    df = checkpoint(
        table.frame.repartitionByRange(*keys, *order_by).withColumn(
            "_piece", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_piece"]
    subtotals_df = df.groupBy(*partition_keys).agg(F.sum(weight).alias("_weight"))
    offsets_df = _windowed_totals(subtotals_df, keys, ["_piece"], col("_weight")).drop(
        "_weight"
    )
    joined_df = df.join(
        Lookup.of(offsets_df, partition_keys).join_side(), partition_keys
    )
    local_weight_before = _weight_before(partition_keys, order_by, weight)
    return joined_df.withColumn(
        "weight_before", col("weight_before") + local_weight_before
    ).drop("_piece")


def rank_within(
    table: SizedFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Number the rows within each group, starting at `start`. Supports groups too large for a single task."""
    totals_df = running_totals(table, keys, order_by, lit(1))
    return totals_df.select(
        *table.frame.columns,
        (col("weight_before") + start).cast("int").alias(output_col)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top `limit` rows per group with their `rank`. Spark pushes the limit below the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def top_n(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows overall, with `rank` as the first column."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def _groups_fit_in_task(table: SizedFrame, keys: Sequence[str]) -> bool:
    max_rows = task_max_rows(table.frame.sparkSession)
    return (
        table.rows <= max_rows
        or table.frame.groupBy(*keys).count().filter(col("count") > max_rows).isEmpty()
    )


def _weight_before(keys: Sequence[str], order_by: SortOrder, weight: Column) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(window) - weight


def _windowed_totals(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, weight: Column
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns(
        {
            "weight_before": _weight_before(keys, order_by, weight),
            "group_weight": F.sum(weight).over(window),
        }
    )
