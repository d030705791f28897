"""DuckDB SQL equivalents of the data quality jobs."""

from lotmill.plans import shared_sql as sql

_CRITICAL_COLUMNS = (
    "selling_price",
    "year",
    "km_driven",
    "brand",
    "fuel",
    "transmission",
)
_NOT_NULL_COLUMNS = (
    "listing_id",
    "year",
    "selling_price",
    "km_driven",
    *sql.VALID_CATEGORIES,
    "brand",
    "model",
)

# Maps each row-level rule to a SQL expression that counts its violations per row.
ROW_VIOLATIONS = {
    "positive_price": "if(selling_price <= 0, 1, 0)",
    "valid_year_range": "if(year < 1990 OR year > 2025, 1, 0)",
    "non_negative_mileage": "if(km_driven < 0, 1, 0)",
    "brand_not_empty": f"if({sql.strip('brand')} <> '', 0, 1)",
    "valid_transmission": f"if(list_contains({sql.VALID_CATEGORIES['transmission']}, transmission), 0, 1)",
    "valid_fuel_type": f"if(list_contains({sql.VALID_CATEGORIES['fuel']}, fuel), 0, 1)",
    "no_critical_nulls": " + ".join(
        f"({name} IS NULL)::INT" for name in _CRITICAL_COLUMNS
    ),
}
VIOLATION_COUNTS = ", ".join(
    f"coalesce(sum({count_expr}), 0)::BIGINT AS {rule}"
    for rule, count_expr in ROW_VIOLATIONS.items()
)


def _violation_totals_query(table: str) -> str:
    return f"""SELECT '{table}' AS dataset, count(*) AS dataset_rows, {VIOLATION_COUNTS},
        count(*) - count(DISTINCT [listing_id]) AS no_duplicate_ids FROM {sql.nan_to_null(table)}"""


# Returns every column except the free-text `details`.
QUALITY_CHECKS = f"""
WITH totals AS ({_violation_totals_query("stored_listings")} UNION ALL {_violation_totals_query("listing_updates")}),
checks AS (UNPIVOT totals ON COLUMNS(* EXCLUDE (dataset, dataset_rows)) INTO NAME rule VALUE violations)
SELECT dataset, rule, if(violations = 0, 'PASS', 'FAIL') AS status, violations, dataset_rows,
    (count(*) FILTER (violations = 0) OVER (PARTITION BY dataset))::INT AS checks_passed,
    if(max(violations) OVER (PARTITION BY dataset) = 0, 'PASS', 'FAIL') AS overall_status
FROM checks"""

_NOT_NULL_VIOLATIONS = " UNION ALL ".join(
    f"SELECT 'not_null', '{name}', count(*), min(update_id) FROM updates WHERE {name} IS NULL"
    for name in _NOT_NULL_COLUMNS
)

CONSTRAINT_VIOLATIONS = f"""
WITH updates AS {sql.nan_to_null("listing_updates")},
sharing AS (SELECT * FROM updates QUALIFY count(listing_id) OVER (PARTITION BY listing_id) > 1),
found (constraint_type, column_name, violations, first_update_id) AS (
    {_NOT_NULL_VIOLATIONS}
    UNION ALL SELECT 'unique', 'listing_id', count(*) - count(DISTINCT listing_id), min(update_id) FROM sharing)
SELECT constraint_type, column_name, violations, if(violations = 0, 'PASS', 'FAIL') AS status, first_update_id
FROM found"""

FAILED_RULES = f"""
SELECT DISTINCT update_id, listing_id,
    {" || ".join(f"if({count_expr} > 0, ['{rule}'], [])" for rule, count_expr in ROW_VIOLATIONS.items())} AS failed_rules
FROM {sql.nan_to_null("listing_updates")} WHERE len(failed_rules) > 0"""

DUPLICATE_IDS = """
SELECT listing_id, count(*) AS row_count, count(*) - 1 AS violations, count(DISTINCT update_id) AS versions,
    min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at
FROM listing_updates GROUP BY listing_id HAVING count(*) > 1"""

_INVALID_CATEGORY_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, lower({sql.strip(name)}) AS value, row_no FROM raw_listings
        WHERE {name} IS NOT NULL AND {sql.canonicalize_category(name)} IS NULL"""
    for name in sql.VALID_CATEGORIES
)

INVALID_CATEGORIES = f"""
SELECT column_name, value, count(*) AS row_count, min(row_no) AS first_row_no,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INT AS rank
FROM ({_INVALID_CATEGORY_VALUES}) GROUP BY column_name, value"""
