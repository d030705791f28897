"""Column expressions for words, arrays and column names."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]"


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Literal replacement is much faster than a regex."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return F.filter(split(text, " "), lambda word: octet_length(word) > 0)


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside array functions, Spark would recompute it per reference."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def indexes(items: Column) -> Column:
    """Return the zero-based indices of an array."""
    return when(size(items) > 0, sequence(lit(0), size(items) - 1)).otherwise(
        F.array().cast("array<int>")
    )


def group_consecutive(items: Column, field: str) -> Column:
    """Split an array of structs into runs of consecutive elements with equal `field` values, in linear time."""

    def split_runs(array: Column) -> Column:
        starts = F.filter(
            indexes(array),
            lambda i: (i == 0) | (array[i][field] != get(array, i - 1)[field]),
        )
        return let(starts, lambda run_starts: _split_at(array, run_starts))

    return let(items, split_runs)


def _split_at(array: Column, starts: Column) -> Column:
    return transform(
        starts,
        lambda start, i: F.slice(
            array, start + 1, coalesce(get(starts, i + 1), size(array)) - start
        ),
    )


def row_struct(df: DataFrame, *, without: tuple[str, ...] = ()) -> Column:
    """Pack the input columns into a struct so their names cannot collide with an operator's internal columns."""
    names = [name for name in df.columns if name.lower() not in without]
    return struct(*(col("`" + name.replace("`", "``") + "`") for name in names))
