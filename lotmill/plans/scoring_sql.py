"""DuckDB reference queries for the results of the scoring jobs."""

from lotmill.plans import shared_sql as sql

VALID_REQUEST_CONDITION = " AND ".join(
    [
        "year BETWEEN 1990 AND 2030",
        "km_driven >= 0",
        *(f"{name} IS NOT NULL" for name in sql.VALID_CATEGORIES),
    ]
)

_ENCODED_CATEGORIES = ", ".join(
    f"coalesce(list_position({sql.VALID_CATEGORIES[name]}, {name}) - 1, 0) AS {encoded_col}"
    for name, encoded_col in sql.ENCODED_COLUMNS.items()
)

REQUEST_FEATURES = f"""
SELECT request_id, year, km_driven, 2024 - year AS car_age, km_driven / greatest(car_age, 1) AS mileage_per_year,
    {sql.log1p("km_driven")} AS log_mileage,
    5000::DOUBLE AS brand_average_price, 5000::DOUBLE AS model_average_price, {_ENCODED_CATEGORIES}
FROM price_requests WHERE {VALID_REQUEST_CONDITION}"""

PRICE_PREDICTIONS = f"""
WITH priced AS (SELECT request_id, greatest({sql.SAVED_MODEL_PRICE}, 0) AS price FROM ({REQUEST_FEATURES}))
SELECT request_id, if(price IS NULL, 'rejected', 'scored') AS status, {sql.round_half_even("price", 2)} AS predicted_price,
    format('EUR {{:,}}', {sql.round_half_even("price")}::BIGINT) AS predicted_price_formatted,
    if(price IS NULL, NULL, 'Linear Regression') AS model_used
FROM price_requests LEFT JOIN priced USING (request_id)"""


def _market_average_sql(key: str) -> str:
    return f"""coalesce((SELECT {sql.round_half_even("avg(selling_price)")} FROM stored_listings AS listing
        WHERE lower({sql.strip(f"listing.{key}")}) = lower({sql.strip(f"asked.{key}")})), 5000)"""


MARKET_PRICES = f"""
WITH looked_up AS (
    SELECT features.* REPLACE (
        {_market_average_sql("brand")} AS brand_average_price, {_market_average_sql("model")} AS model_average_price)
    FROM ({REQUEST_FEATURES}) AS features JOIN price_requests AS asked USING (request_id)),
priced AS (SELECT *, greatest({sql.SAVED_MODEL_PRICE}, 0) AS price FROM looked_up)
SELECT request_id, brand_average_price, model_average_price, predicted_price AS default_price,
    {sql.round_half_even("price", 2)} AS market_price
FROM priced JOIN ({PRICE_PREDICTIONS}) USING (request_id)"""

_VALIDATION_RULES = [
    *(
        (field, "missing", f"{field} IS NULL")
        for field in ("year", "km_driven", *sql.VALID_CATEGORIES)
    ),
    ("year", "out_of_range", "year < 1990 OR year > 2030"),
    ("km_driven", "out_of_range", "km_driven < 0"),
    *(
        (field, "unknown_value", f"NOT list_contains({valid_values}, {field})")
        for field, valid_values in sql.VALID_CATEGORIES.items()
    ),
]

REQUEST_ERROR_COUNTS = " UNION ALL ".join(
    f"""SELECT '{field}' AS field, '{error_type}' AS problem, count(*) FILTER ({condition}) AS requests,
        requests / nullif(count(*), 0) AS share, {error_type != "unknown_value"} AS rejects FROM price_requests"""
    for field, error_type, condition in _VALIDATION_RULES
)
