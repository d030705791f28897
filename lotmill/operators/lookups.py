"""Lookup joins that handle high-cardinality and heavily skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from lotmill.functions.conditions import all_of, any_of
from lotmill.limits import broadcast_max_bytes
from lotmill.sources.scratch import (
    checkpoint,
    checkpoint_and_measure,
    estimate_row_bytes,
)


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row (or a small fixed number) per key, and an upper bound on its size."""

    frame: DataFrame
    keys: list[str]
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup by checkpointing `df` and measuring its size."""
        table = checkpoint_and_measure(df)
        return cls(table.frame, list(keys), table.size_bytes)

    @property
    def facts(self) -> list[str]:
        return [name for name in self.frame.columns if name not in self.keys]

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= broadcast_max_bytes(self.frame.sparkSession)

    def reduced_to(self, reduced_df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Wrap a filter, projection or rollup of this lookup, remeasuring only if this one is too large to broadcast."""
        return (
            Lookup(reduced_df, list(keys), self.size_bytes)
            if self.fits_broadcast
            else Lookup.of(reduced_df, keys)
        )

    def join_side(self) -> DataFrame:
        """Return the table hinted for a join without key skew: broadcast if it fits, otherwise sort-merge."""
        return (
            broadcast(self.frame) if self.fits_broadcast else self.frame.hint("merge")
        )


def join_lookups(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Left-join the numeric value columns of each lookup onto `df`.

    Small lookups are broadcast in full. For large ones, only the entries for the hot keys of `df` are
    broadcast, so rows are never shuffled on a hot key.
    """
    small_lookups = [lookup for lookup in lookups if lookup.fits_broadcast]
    large_lookups = [lookup for lookup in lookups if not lookup.fits_broadcast]
    joined_df = _join_large_lookups(df, large_lookups) if large_lookups else df
    for lookup in small_lookups:
        joined_df = joined_df.join(broadcast(lookup.frame), lookup.keys, "left")
    return joined_df.select(
        *df.columns, *(name for lookup in lookups for name in lookup.facts)
    )


def semi_join_lookup(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the rows whose key is in the lookup, as a semi-join implemented with `join_lookups`."""
    flag_lookup = replace(
        lookup, frame=lookup.frame.select(*lookup.keys, lit(True).alias("_listed"))
    )
    return join_lookups(df, flag_lookup).filter("_listed").drop("_listed")


def _join_large_lookups(df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Broadcast-join the hot keys of every lookup, then sort-merge join the rows that are still unmatched."""
    lookups_by_column = {
        f"_facts_{index}": lookup for index, lookup in enumerate(lookups)
    }
    hot_joined_df, is_unmatched = df, {}
    for struct_column, lookup in lookups_by_column.items():
        hot_lookup_df = _hot_key_lookup(lookup, df).select(
            *lookup.keys, struct(*lookup.facts).alias(struct_column)
        )
        hot_joined_df = hot_joined_df.join(
            broadcast(hot_lookup_df), lookup.keys, "left"
        )
        is_unmatched[struct_column] = isnull(struct_column) & all_of(
            map(isnotnull, lookup.keys)
        )

    remaining_df = hot_joined_df.filter(any_of(is_unmatched.values()))
    # A row with a rare model may have a hot brand. Salt it with a hash of all its keys so it doesn't skew the brand join.
    salt = xxhash64(*(key for lookup in lookups for key in lookup.keys))
    for struct_column, lookup in lookups_by_column.items():
        key_hash = xxhash64(*lookup.keys)
        lookup_df = lookup.frame.select(
            *lookup.keys,
            key_hash.alias("_route"),
            struct(*lookup.facts).alias("_found"),
        )
        salted_df = remaining_df.withColumn(
            "_route", when(is_unmatched[struct_column], key_hash).otherwise(salt)
        )
        joined_df = salted_df.join(
            lookup_df.hint("merge"), [*lookup.keys, "_route"], "left"
        )
        remaining_df = joined_df.withColumn(
            struct_column, coalesce(struct_column, "_found")
        ).drop("_route", "_found")

    result_df = hot_joined_df.filter(~any_of(is_unmatched.values())).unionByName(
        remaining_df
    )
    return result_df.select(
        *df.columns, *(f"{struct_column}.*" for struct_column in lookups_by_column)
    )


def _hot_key_lookup(lookup: Lookup, df: DataFrame) -> DataFrame:
    """Return the hot keys of `df` with their lookup values, which are null for keys missing from the lookup.

    A key is hot if its share of the rows is at least the share of the broadcast limit that its entry
    uses. The row shares sum to one, so all hot keys together stay within the limit.
    """
    key_counts_df = df.groupBy(*lookup.keys).count()
    byte_budget = (
        col("count")
        / key_counts_df.agg(F.sum("count")).scalar()
        * broadcast_max_bytes(df.sparkSession)
    )
    variable_width_columns = [
        name
        for name, dtype in lookup.frame.select(lookup.facts).dtypes
        if dtype.startswith(("string", "array"))
    ]
    candidates_df = key_counts_df.filter(
        estimate_row_bytes(lookup.frame.drop(*variable_width_columns)) <= byte_budget
    )
    if variable_width_columns:
        # The size of a string or array value is only known after joining with the lookup.
        budgets_df = checkpoint(
            candidates_df.select(*lookup.keys, byte_budget.alias("_allowance"))
        )
        entries_df = lookup.frame.join(broadcast(budgets_df), lookup.keys)
        oversized_df = entries_df.filter(
            estimate_row_bytes(lookup.frame) > col("_allowance")
        ).select(*lookup.keys)
        candidates_df = budgets_df.join(
            broadcast(oversized_df), lookup.keys, "left_anti"
        )
    hot_keys_df = checkpoint(candidates_df.select(*lookup.keys))
    matched_df = lookup.frame.join(broadcast(hot_keys_df), lookup.keys, "left_semi")
    return checkpoint(hot_keys_df.join(broadcast(matched_df), lookup.keys, "left"))
