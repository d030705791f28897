"""Data profiling: null counts, duplicate rows and value frequencies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    desc,
    expr,
    get,
    inline,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lotmill.config import CATEGORIES
from lotmill.functions.rules import normalize_category
from lotmill.functions.text import normalize_for_matching
from lotmill.limits import broadcast_max_bytes
from lotmill.operators.ranking import rank_within
from lotmill.sources.scratch import checkpoint, checkpoint_and_measure

# Upper bound on the size of one 64-bit bitset word in a join's hash table.
_BYTES_PER_WORD = 64


def stack_records(records: Sequence[Mapping[str, object]]) -> Column:
    """Return a generator expression that emits one row per record. Fields may be columns or literals.

    Used to unpivot the single wide row of a one-pass aggregation into report rows.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def flag_duplicate_candidates(df: DataFrame, flag_column: str) -> DataFrame:
    """Add a flag that is true for every duplicate row, with possible false positives.

    Only row hashes are shuffled. Duplicate hashes set a bit in a bitset sized to fit the broadcast limit.
    The false positive rate grows as the bitset fills up.
    """
    num_words = max(broadcast_max_bytes(df.sparkSession) // _BYTES_PER_WORD, 1)
    hashed_df = df.withColumn("_hash", xxhash64(*df.columns))
    word_index = pmod(shiftright("_hash", 6), lit(num_words))
    bit_mask = expr("shiftleft(1L, int(_hash & 63))")
    duplicate_hashes_df = hashed_df.groupBy("_hash").count().filter(col("count") > 1)
    bitset_df = checkpoint(
        duplicate_hashes_df.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    probed_df = hashed_df.withColumn("_word", word_index).join(
        broadcast(bitset_df), "_word", "left"
    )
    return probed_df.select(
        *df.columns, (zeroifnull("_bits").bitwiseAND(bit_mask) != 0).alias(flag_column)
    )


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its type and null count, plus table-level row, null and duplicate counts.

    Only duplicate candidates are shuffled and compared in full. All other rows are counted by null pattern.
    """
    dtypes = dict(df.dtypes)
    row_count = col("_copies")
    is_candidate = col("_may_repeat")
    null_flags = {f"_null_{index}": isnull(name) for index, name in enumerate(columns)}
    flagged_df = flag_duplicate_candidates(
        df.select(*columns), "_may_repeat"
    ).withColumns(null_flags)
    candidate_values = [when(is_candidate, col(name)) for name in columns]
    counts_df = flagged_df.groupBy(is_candidate, *null_flags, *candidate_values).agg(
        count("*").alias("_copies")
    )
    totals_df = counts_df.agg(
        array(
            *(zeroifnull(F.sum(when(col(flag), row_count))) for flag in null_flags)
        ).alias("nulls"),
        zeroifnull(F.sum(row_count)).alias("total_rows"),
        zeroifnull(F.sum(when(is_candidate, row_count - 1))).alias("duplicate_rows"),
    )
    null_counts = {name: get("nulls", index) for index, name in enumerate(columns)}
    records = [
        {"column_name": name, "data_type": dtypes[name], "missing": null_counts[name]}
        for name in columns
    ]
    total_missing = sum(null_counts.values()).alias("total_missing")
    return totals_df.select(
        stack_records(records), "total_rows", total_missing, "duplicate_rows"
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns into `column_name` and non-null `value`, so all can be processed in one pass."""
    return df.unpivot(list(keep), list(columns), "column_name", "value").dropna(
        subset="value"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the `row_count` per `column_name` and non-null `value`, weighted by the `weight` column if given."""
    values_df = unpivot_columns(df, columns, keep=[weight] if weight else [])
    return values_df.groupBy("column_name", "value").agg(
        (F.sum(weight) if weight else count("*")).alias("row_count")
    )


def column_modes(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, str]:
    """Return the mode of each string column that has values, breaking ties by the smallest in code point order.

    Counting first distributes the distinct values across the cluster, whereas `mode` holds them in one task.
    """
    if not columns:
        return {}
    mode_value = F.min(struct(-col("row_count"), "value"))["value"]
    return dict(
        value_counts(df, columns, weight)
        .groupBy("column_name")
        .agg(mode_value)
        .collect()
    )


def invalid_categories(raw_df: DataFrame) -> DataFrame:
    """Return the normalized values that match no valid category, ranked by frequency within each column."""
    invalid_values = {
        name: when(isnull(normalize_category(name)), normalize_for_matching(col(name)))
        for name in CATEGORIES
    }
    counts_df = (
        unpivot_columns(raw_df.withColumns(invalid_values), CATEGORIES, keep=["row_no"])
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"), F.min("row_no").alias("first_row_no"))
    )
    return rank_within(
        checkpoint_and_measure(counts_df),
        ["column_name"],
        [desc("row_count"), "value"],
        "rank",
    )
