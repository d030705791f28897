"""Validation rules for listings, dealer updates and price requests.

Each rule set maps a violation name to the condition that flags it. Batch and streaming jobs
share the rule sets, so both reject the same rows for the same reasons.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from lotmill.config import VALID_VALUES, Settings
from lotmill.functions.conditions import is_true
from lotmill.functions.text import normalize_for_matching, has_text
from lotmill.schemas import LISTING_NOT_NULL, REQUIRED_REQUEST_FIELDS

# Columns that must be non-null in every published listing.
CRITICAL_COLUMNS = (
    "selling_price",
    "year",
    "km_driven",
    "brand",
    "fuel",
    "transmission",
)

PASS, FAIL = "PASS", "FAIL"

_RANGE_VIOLATION_LABELS = {
    "year": "invalid_year",
    "km_driven": "invalid_mileage",
    "selling_price": "invalid_price",
}


def verdict(violation_count: Column) -> Column:
    return when(violation_count == 0, PASS).otherwise(FAIL)


def is_valid(category: str) -> Column:
    """Return whether the categorical column exactly matches an allowed value; null for null input."""
    return col(category).isin(*VALID_VALUES[category])


def normalize_category(category: str) -> Column:
    """Map a categorical column to its canonical value, ignoring case and surrounding whitespace; null if unmatched."""
    valid_values = list(VALID_VALUES[category])
    lookup = map_from_arrays(
        lit([value.lower() for value in valid_values]), lit(valid_values)
    )
    value = col(category)
    return when(is_valid(category), value).otherwise(
        try_element_at(lookup, normalize_for_matching(value))
    )


def range_checks(settings: Settings) -> dict[str, Column]:
    """Return the valid-range condition for each numeric listing column."""
    return {
        "year": col("year").between(settings.min_year, settings.max_year),
        "km_driven": col("km_driven").between(0, settings.max_km),
        "selling_price": col("selling_price") > 0,
    }


def range_violations(settings: Settings) -> dict[str, Column]:
    """Return conditions that flag null or out-of-range numeric values."""
    return {
        _RANGE_VIOLATION_LABELS[name]: ~is_true(in_range)
        for name, in_range in range_checks(settings).items()
    }


def update_violations(settings: Settings) -> dict[str, Column]:
    """Return the rejection conditions for a dealer's listing update."""
    null_checks = {
        f"missing_{name}": isnull(name)
        for name in LISTING_NOT_NULL
        if name not in _RANGE_VIOLATION_LABELS
    }
    return {**range_violations(settings), **null_checks}


def quality_violations(settings: Settings) -> dict[str, Column]:
    """Return the failure condition of each row-level quality check. Null numbers fail only `no_critical_nulls`."""
    return {
        "positive_price": col("selling_price") <= 0,
        "valid_year_range": ~col("year").between(settings.min_year, settings.max_year),
        "non_negative_mileage": col("km_driven") < 0,
        "brand_not_empty": ~is_true(has_text(col("brand"))),
        "valid_transmission": ~is_true(is_valid("transmission")),
        "valid_fuel_type": ~is_true(is_valid("fuel")),
        "no_critical_nulls": greatest(*(isnull(name) for name in CRITICAL_COLUMNS)),
    }


def request_violations(settings: Settings) -> dict[tuple[str, str], Column]:
    """Return the rejection conditions for a price request, keyed by (field, violation type)."""
    violations = {
        (field, "missing"): isnull(field) for field in REQUIRED_REQUEST_FIELDS
    }
    violations["year", "out_of_range"] = ~col("year").between(
        settings.min_year, settings.max_request_year
    )
    violations["km_driven", "out_of_range"] = col("km_driven") < 0
    return violations


def rejection_reasons(settings: Settings) -> dict[str, Column]:
    """Return `request_violations` keyed by reason code, such as `year_out_of_range`."""
    return {
        f"{field}_{violation}": condition
        for (field, violation), condition in request_violations(settings).items()
    }
