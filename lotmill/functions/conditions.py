"""Null-safe boolean helpers that avoid SQL's three-valued logic."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def is_true(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Return whether all conditions are true; true for empty input."""
    return is_true(reduce(operator.and_, conditions, lit(True)))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true; false for empty input."""
    return is_true(reduce(operator.or_, conditions, lit(False)))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((is_true(condition).cast("int") for condition in conditions), lit(0))
