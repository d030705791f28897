"""DuckDB SQL equivalents of the ingestion jobs."""

from lotmill.plans.shared_sql import (
    DISTINCT_RAW,
    LISTING_COLUMNS,
    RAW_COLUMNS,
    nan_to_null,
)

_COLUMN_NAMES = RAW_COLUMNS.split(", ")
_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_MISSING_MARKERS = (
    "('', 'NA', 'N/A', 'n/a', '#N/A', '<NA>', 'NULL', 'null', 'NaN', 'nan', 'None')"
)

_FILE_CTES = rf"""lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header FROM listing_file_lines),
texts AS (SELECT *, if(is_header, regexp_replace(line, '^\x{{FEFF}}', ''), line) AS text FROM lines),
records AS (
    SELECT *, CASE WHEN text <> '' AND regexp_full_match(text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(text || ',', '({_FIELD_PATTERN}),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) END AS fields
    FROM texts),
headers AS (
    SELECT file_id, fields AS raw_names,
        list_transform(fields, lambda field: trim(regexp_replace(lower(field), '[^a-z0-9]+', '_', 'g'), '_')) AS names
    FROM records WHERE is_header)"""


def _extract_field(name: str) -> str:
    field = f"fields[list_position(names, '{name}')]"
    return f"CASE WHEN {field} NOT IN {_MISSING_MARKERS} THEN {field} END AS {name}"


def _parse_number(name: str) -> str:
    return f"CASE WHEN regexp_full_match({name}, '{_DECIMAL_PATTERN}') THEN try_cast({name} AS DOUBLE) END AS {name}"


INGESTED_LISTINGS = f"""
WITH {_FILE_CTES},
cells AS (
    SELECT file_id, line_no, {", ".join(map(_extract_field, _COLUMN_NAMES))}
    FROM records JOIN headers USING (file_id) WHERE NOT is_header AND len(fields) <= len(names)),
numbers AS (SELECT * REPLACE ({_parse_number("year")}, {_parse_number("selling_price")}, {_parse_number("km_driven")}) FROM cells)
SELECT * REPLACE (CASE WHEN year = floor(year) THEN try_cast(year AS BIGINT) END AS year) FROM numbers"""

FILE_LEDGER = f"""
WITH {_FILE_CTES}
SELECT file_id, count(*) - 1 AS data_lines,
    count(*) FILTER (NOT is_header AND line = '') AS empty_lines,
    count(*) FILTER (NOT is_header AND line <> '' AND (len(fields) <= len(names)) IS NOT TRUE) AS malformed_lines,
    count(*) FILTER (NOT is_header AND len(fields) <= len(names)) AS loaded_rows,
    count(*) FILTER (len(fields) < len(names)) AS short_lines
FROM records JOIN headers USING (file_id) GROUP BY file_id"""

HEADER_AUDIT = f"""
WITH {_FILE_CTES},
positions AS (SELECT *, generate_subscripts(names, 1)::INT AS position FROM headers)
SELECT file_id, position, raw_names[position] AS raw_name, names[position] AS column_name,
    CASE WHEN NOT list_contains({_COLUMN_NAMES}, names[position]) THEN 'unknown'
        WHEN list_contains(names[:position - 1], names[position]) THEN 'repeated' ELSE 'used' END AS status,
    list_filter({sorted(_COLUMN_NAMES)}, lambda name: NOT list_contains(names, name)) AS missing_columns
FROM positions"""

_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, typeof(min({name})) AS kind, count(*) - count({name}) AS missing FROM raw"
    for name in _COLUMN_NAMES
)

RAW_PROFILE = f"""
WITH raw AS {nan_to_null("raw_listings")}
SELECT column_name, replace(lower(kind), 'varchar', 'string') AS data_type, missing,
    (SELECT count(*) FROM raw) AS total_rows, (sum(missing) OVER ())::BIGINT AS total_missing,
    (SELECT count(*) FROM raw) - (SELECT count(*) FROM {DISTINCT_RAW}) AS duplicate_rows
FROM ({_NULL_COUNTS})"""

RELOADED_LISTINGS = f"SELECT {LISTING_COLUMNS} FROM stored_listings"
