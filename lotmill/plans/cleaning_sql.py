"""DuckDB SQL reference queries for the cleaning jobs."""

from lotmill.plans import shared_sql as sql

_RAW_CTE = f"raw AS {sql.nan_to_null('raw_listings')}"
_STRING_COLUMNS = ("brand", "model", *sql.VALID_CATEGORIES)


def _with_normalized_strings(table: str) -> str:
    categories = ", ".join(
        f"{sql.normalize_text(sql.strip(name))} AS {name}"
        for name in sql.VALID_CATEGORIES
    )
    return f"(SELECT * REPLACE ({categories}), {sql.extract_brand_and_model()} FROM {table})"


def _impute_string(name: str, table: str) -> str:
    return f"coalesce({name}, {sql.mode(name, table)}, 'Unknown') AS {name}"


def _category_replacement(name: str, table: str) -> str:
    """Return SQL for the replacement of an invalid category value, or null if no replacement is needed."""
    canonical = sql.canonicalize_category(name)
    return f"CASE WHEN {name} IS NOT NULL AND {canonical} IS NULL THEN {sql.mode(canonical, table)} END"


def _standardize_categories(table: str) -> str:
    return ", ".join(
        f"coalesce({sql.canonicalize_category(name)}, {_category_replacement(name, table)}, {name}) AS {name}"
        for name in sql.VALID_CATEGORIES
    )


# Excludes listing_date because imputed dates use a hash function that DuckDB lacks.
CLEANED_LISTINGS = f"""
WITH {sql.CLEANING_CTES},
texts AS {_with_normalized_strings("distinct_raw")},
complete AS (
    SELECT * REPLACE ({", ".join(_impute_string(name, "texts") for name in _STRING_COLUMNS)})
    FROM {_with_normalized_strings("survivors")})
SELECT row_number() OVER (ORDER BY row_no) AS listing_id, name, year, selling_price, km_driven,
    {_standardize_categories("complete")}, brand, model, row_no, {sql.PARSED_DATE} AS parsed_date
FROM complete"""

STEP_COUNTS = f"""
WITH {sql.CLEANING_CTES},
steps (step_no, step, rows_out, rows_changed) AS (
    SELECT 1, 'duplicates', count(*), 0 FROM distinct_raw
    UNION ALL SELECT 2, 'fill_numbers', count(*), count(*) FILTER (filled IS DISTINCT FROM distinct_raw)
        FROM distinct_raw JOIN filled ON filled.row_no = distinct_raw.row_no
    UNION ALL SELECT 3, 'years', count(*), 0 FROM filled WHERE year BETWEEN 1990 AND 2025
    UNION ALL SELECT 4, 'mileage', count(*), 0 FROM filled
        WHERE year BETWEEN 1990 AND 2025 AND km_driven BETWEEN 0 AND 1000000
    UNION ALL SELECT 5, 'prices', count(*), 0 FROM plausible
    UNION ALL SELECT 6, 'cap_prices', count(*), count(*) FILTER (selling_price <> {sql.CAPPED_PRICE}) FROM plausible
    UNION ALL SELECT 7, 'dates', count(*), count(*) - count({sql.PARSED_DATE}) FROM plausible)
SELECT step_no, step,
    coalesce(lag(rows_out) OVER (ORDER BY step_no), (SELECT count(*) FROM raw_listings)) AS rows_in,
    rows_out, rows_changed
FROM steps"""

CLEANING_STATISTICS = f"""
WITH {sql.CLEANING_CTES},
texts AS {_with_normalized_strings("distinct_raw")}
SELECT (SELECT floor(median(year))::BIGINT FROM distinct_raw) AS median_year,
    (SELECT median(selling_price) FROM distinct_raw) AS median_price,
    (SELECT median(km_driven) FROM distinct_raw) AS median_km,
    {", ".join(f"coalesce({sql.mode(name, 'texts')}, 'Unknown') AS mode_{name}" for name in _STRING_COLUMNS)},
    q1 AS price_q1, q3 AS price_q3, lower_bound, upper_bound
FROM fences"""

DISTINCT_LISTINGS = f"SELECT * FROM {sql.DISTINCT_RAW}"

BRANDS_AND_MODELS = f"SELECT row_no, {sql.extract_brand_and_model()} FROM raw_listings"

_ROW_NULL_COUNT = " + ".join(
    f"({name} IS NULL)::INT"
    for name in ("year", "selling_price", "km_driven", *sql.VALID_CATEGORIES)
)

IMPUTED_LISTINGS = f"""
WITH {_RAW_CTE},
filled AS (
    SELECT row_no, {sql.impute_medians("raw")}, {", ".join(_impute_string(name, "raw") for name in sql.VALID_CATEGORIES)},
        {_ROW_NULL_COUNT} AS gaps
    FROM raw)
SELECT * EXCLUDE (gaps), gaps - ({_ROW_NULL_COUNT}) AS filled_cells FROM filled"""

QUARANTINED_LISTINGS = f"""
WITH {_RAW_CTE}
SELECT row_no, year, km_driven, selling_price,
    if(year BETWEEN 1990 AND 2025, [], ['invalid_year'])
    || if(km_driven BETWEEN 0 AND 1000000, [], ['invalid_mileage'])
    || if(selling_price > 0, [], ['invalid_price']) AS reasons
FROM raw WHERE ({sql.VALID_RANGE_CONDITION}) IS NOT TRUE"""

CAPPED_PRICES = f"""
WITH {_RAW_CTE}, priced AS (SELECT * FROM raw WHERE selling_price > 0), fences AS {sql.fences("priced")}
SELECT row_no, selling_price, {sql.CAPPED_PRICE} AS capped_price, selling_price <> {sql.CAPPED_PRICE} AS was_capped,
    (SELECT lower_bound FROM fences) AS lower_bound, (SELECT upper_bound FROM fences) AS upper_bound
FROM priced"""

STANDARD_CATEGORIES = f"""
WITH {_RAW_CTE}
SELECT row_no, {_standardize_categories("raw")},
    {" + ".join(f"({_category_replacement(name, 'raw')} IS NOT NULL)::INT" for name in sql.VALID_CATEGORIES)} AS replaced_cells
FROM raw"""

# Excludes listing_date for the same reason as CLEANED_LISTINGS.
PARSED_DATES = f"SELECT row_no, {sql.PARSED_DATE} AS parsed_date, parsed_date IS NULL AS date_filled FROM raw_listings"
