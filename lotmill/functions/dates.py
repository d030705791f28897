"""Date expressions that are independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    date_add,
    date_format,
    date_from_unix_date,
    floor,
    get,
    lit,
    month,
    pmod,
    substring,
    to_date,
    unix_seconds,
    when,
    xxhash64,
    year,
)

from lotmill.config import DEFAULTS, SEASONS
from lotmill.errors import InputError

# Regex for each date format token. The cast validates that the day exists in the month.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
_DATE_TOKENS = ("yyyy", "MM", "dd")
_EPOCH = date(1970, 1, 1)
_SECONDS_PER_DAY = 86_400


def parse_day(text: Column, formats: Sequence[str] = DEFAULTS.date_formats) -> Column:
    """Parse a date or timestamp string to a date; null unless it is valid and exactly matches one of `formats`."""
    return coalesce(*(_parse_date(text, fmt) for fmt in formats))


def _parse_date(text: Column, fmt: str) -> Column:
    parts = re.split(f"({'|'.join(_FORMAT_TOKEN_PATTERNS)})", fmt)
    if any(parts.count(token) != 1 for token in _DATE_TOKENS):
        raise InputError(
            f"the date format {fmt} must have each of {', '.join(_DATE_TOKENS)} once"
        )
    regex = "".join(_FORMAT_TOKEN_PATTERNS.get(part, re.escape(part)) for part in parts)
    iso_date = concat_ws(
        "-",
        *(substring(text, fmt.index(token) + 1, len(token)) for token in _DATE_TOKENS),
    )
    return when(text.rlike(rf"^{regex}\z"), iso_date.try_cast("date"))


def parse_listing_date(
    df: DataFrame, formats: Sequence[str] = DEFAULTS.date_formats
) -> Column:
    """Convert `listing_date` of any type to a date; null if it is unparseable or the column is missing."""
    sql_type = dict(df.dtypes).get("listing_date")
    value = col("listing_date")
    if sql_type is None:
        return lit(None).cast("date")
    if sql_type == "string":
        return parse_day(value, formats)
    return utc_day(value) if sql_type == "timestamp" else to_date(value)


def synthetic_date(key: Column, start_date: date, end_date: date, seed: int) -> Column:
    """Hash the key and seed to a deterministic date, uniform over `start_date` to `end_date` inclusive."""
    offset = pmod(xxhash64(lit(seed), key), lit((end_date - start_date).days + 1))
    return date_add(lit(start_date), offset.cast("int"))


def month_number(day: Column) -> Column:
    """Return months since January 1970, a cheap grouping key in which consecutive months differ by one."""
    return (year(day) - _EPOCH.year) * 12 + month(day) - 1


def month_label(month_index: Column) -> Column:
    """Format a `month_number` as yyyy-MM."""
    return date_format(add_months(lit(_EPOCH), month_index), "yyyy-MM")


def season(day: Column) -> Column:
    """Return the meteorological season of a date."""
    return get(lit(list(SEASONS)), (month(day) % 12 / 3).cast("int"))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
