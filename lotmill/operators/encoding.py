"""Label encoding for the four categorical columns.

Training indexes the values observed in the listings. Scoring indexes the configured valid values, because
a request has no table to derive codes from. The encodings match if the listings contain exactly the valid values.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, equal_null, when, zeroifnull

from lotmill.config import CATEGORIES, VALID_VALUES
from lotmill.functions.text import position_in
from lotmill.operators.lookups import Lookup, join_lookups
from lotmill.operators.profiling import value_counts
from lotmill.operators.ranking import rank_within
from lotmill.schemas import ENCODED_COLUMNS, existing_columns
from lotmill.session import create_small_dataframe
from lotmill.sources.scratch import checkpoint_and_measure

_MAX_INLINE_VALUES = 200


@dataclass(frozen=True)
class InlineCodes:
    """Category codes inlined as column expressions, for the usual low-cardinality case."""

    spark: SparkSession
    sorted_values: dict[str, list[str]]

    def encode(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                ENCODED_COLUMNS[name]: position_in(col(name), values)
                for name, values in self.sorted_values.items()
            }
        )

    def dictionary(self) -> DataFrame:
        records = (
            {"column_name": name, "value": value, "training_code": code}
            for name, values in self.sorted_values.items()
            for code, value in enumerate(values)
        )
        return create_small_dataframe(
            self.spark, records, "column_name string, value string, training_code int"
        ).coalesce(1)


@dataclass(frozen=True)
class JoinedCodes:
    """Category codes in a distributed lookup table, for high-cardinality input such as free text from a faulty feed."""

    categories: list[str]
    codes: Lookup

    def encode(self, df: DataFrame) -> DataFrame:
        return join_lookups(df, *map(self._codes_of, self.categories))

    def dictionary(self) -> DataFrame:
        return self.codes.frame

    def _codes_of(self, name: str) -> Lookup:
        category_df = self.codes.frame.filter(col("column_name") == name)
        codes_df = category_df.select(
            col("value").alias(name), col("training_code").alias(ENCODED_COLUMNS[name])
        )
        return self.codes.reduced_to(codes_df, [name])


Codes = InlineCodes | JoinedCodes


def learn_codes(listings: DataFrame) -> Codes:
    """Fit training codes that can be applied to any DataFrame. Null and unseen values are encoded as null."""
    values_by_column = {
        name: [] for name in existing_columns(listings, ENCODED_COLUMNS)
    }
    if values_by_column:
        counts_df = value_counts(listings, list(values_by_column))
        first_rows = counts_df.orderBy("value").take(_MAX_INLINE_VALUES + 1)
        if len(first_rows) > _MAX_INLINE_VALUES:
            codes_df = _with_training_code(counts_df).drop("row_count")
            return JoinedCodes(
                list(values_by_column), Lookup.of(codes_df, ["column_name", "value"])
            )
        for row in first_rows:
            values_by_column[row.column_name].append(row.value)
    return InlineCodes(listings.sparkSession, values_by_column)


def scoring_code(value: Column, category: str) -> Column:
    """Return the value's index in the category's sorted valid values, or 0 if it is not one of them."""
    return zeroifnull(position_in(value, sorted(VALID_VALUES[category])))


def compare_codes(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the training code, scoring code and per-table counts for every categorical value in either table."""
    listing_counts_df = _with_training_code(
        value_counts(listings, CATEGORIES)
    ).withColumnRenamed("row_count", "listings")
    request_counts_df = value_counts(requests, CATEGORIES).withColumnRenamed(
        "row_count", "requests"
    )
    scoring_exprs = [
        when(col("column_name") == name, scoring_code(col("value"), name))
        for name in CATEGORIES
    ]
    joined_df = listing_counts_df.join(
        request_counts_df, ["column_name", "value"], "full"
    )
    return joined_df.withColumn("scoring_code", coalesce(*scoring_exprs)).select(
        "column_name",
        "value",
        "training_code",
        "scoring_code",
        equal_null("training_code", "scoring_code").alias("codes_agree"),
        zeroifnull("listings").alias("listing_count"),
        zeroifnull("requests").alias("request_count"),
    )


def _with_training_code(counts_df: DataFrame) -> DataFrame:
    return rank_within(
        checkpoint_and_measure(counts_df),
        ["column_name"],
        ["value"],
        "training_code",
        start=0,
    )
