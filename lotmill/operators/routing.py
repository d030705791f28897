"""Split rows into accepted and rejected sets based on validation rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from lotmill.functions.conditions import any_of
from lotmill.functions.text import labels_where


def filter_accepted(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Return the rows that violate no rules."""
    return df.filter(~any_of(violations.values()))


def filter_rejected(
    df: DataFrame, violations: Mapping[str, Column], output_col: str = "reasons"
) -> DataFrame:
    """Return the rows that violate any rule, keeping all columns and adding an array of the violated rule names."""
    return df.filter(any_of(violations.values())).withColumn(
        output_col, labels_where(violations)
    )
