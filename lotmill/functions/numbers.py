"""Numeric expressions: missing values, rounding and strict parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    nanvl,
    regexp_extract,
    replace,
    reverse,
    rint,
    substring_index,
    trim,
    when,
)

_DIGITS_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT_PATTERN = "(?:[eE][+-]?[0-9]++)"
_DECIMAL_PATTERN = rf"^ *+{_DIGITS_PATTERN}{_EXPONENT_PATTERN}? *+\z"
_SCIENTIFIC_PATTERN = rf"^ *+{_DIGITS_PATTERN}{_EXPONENT_PATTERN} *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++(?:\.0*+)? *+\z"
_BIGINT_LIMIT = 2.0**63


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number and propagates it through averages."""
    return nanvl(value, lit(None).cast("double"))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to `decimals` places by applying half-even rounding to the scaled double."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip values to a lower bound. Unlike `greatest`, this preserves nulls."""
    return when(value <= lower_bound, lower_bound).otherwise(value)


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; null for input such as "7,450" or "88000 km"."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_whole(text: Column) -> Column:
    """Parse an integer such as 2018, 2018.0 or 2.018e3 as a bigint; null if invalid, fractional or out of range."""
    mantissa = substring_index(lower(trim(text)), "e", 1)
    exponent = substring_index(lower(text), "e", -1).try_cast("bigint")
    digits = replace(mantissa, lit("."))
    decimals = length(regexp_extract(mantissa, r"\.([0-9]*)", 1))
    trailing_zeros = length(regexp_extract(reverse(digits), "^0*", 0))
    is_integer = (exponent >= decimals - trailing_zeros) & (
        F.abs(text.try_cast("double")) <= _BIGINT_LIMIT
    )
    scientific_value = when(~mantissa.rlike("[1-9]"), 0).when(
        is_integer, text.try_cast("decimal(38)").try_cast("bigint")
    )
    integer_value = substring_index(text, ".", 1).try_cast("bigint")
    return when(text.rlike(_INTEGER_PATTERN), integer_value).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific_value
    )
