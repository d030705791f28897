"""Strict RFC 4180 parsing of individual CSV lines.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting.
Ingestion needs per-file headers and must be able to detect malformed lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, preserving quotes; null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a `split_fields` element and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def has_odd_quotes(line: Column) -> Column:
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1
