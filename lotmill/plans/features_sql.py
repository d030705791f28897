"""DuckDB SQL reference queries for the feature jobs."""

from lotmill.plans import shared_sql as sql

LISTING_FEATURES = f"""
SELECT {sql.LISTING_COLUMNS}, car_age, mileage_per_year, {sql.log1p("selling_price")} AS log_price, log_mileage,
    {sql.PRICE_SEGMENT} AS price_segment, {sql.MILEAGE_BUCKET} AS mileage_bucket,
    brand_average_price, model_average_price, {", ".join(sql.ENCODED_COLUMNS.values())},
    month(listing_date)::INT AS listing_month, year(listing_date)::INT AS listing_year,
    CASE WHEN listing_month IN (12, 1, 2) THEN 'Winter' WHEN listing_month <= 5 THEN 'Spring'
        WHEN listing_month <= 8 THEN 'Summer' WHEN listing_month <= 11 THEN 'Autumn' END AS listing_season,
    {sql.round_half_even("avg(selling_price) OVER same_month")} AS monthly_average_price,
    count(*) OVER same_month AS monthly_listing_count,
    {sql.round_half_even("avg(selling_price) OVER same_brand_month")} AS brand_monthly_average_price,
    count(*) OVER same_brand_month AS brand_monthly_listing_count
FROM {sql.with_model_features("stored_listings")}
WINDOW same_month AS (PARTITION BY {sql.YEAR_MONTH}), same_brand_month AS (PARTITION BY brand, {sql.YEAR_MONTH})"""


def _category_codes_query(name: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, {name} AS value, training_code,
        coalesce(list_position({sql.VALID_CATEGORIES[name]}, {name}) - 1, 0) AS scoring_code,
        training_code IS NOT DISTINCT FROM scoring_code AS codes_agree,
        coalesce(listings, 0) AS listing_count, coalesce(requests, 0) AS request_count
    FROM (SELECT {name}, count(*) AS listings, (row_number() OVER (ORDER BY {name}) - 1)::INT AS training_code
        FROM stored_listings GROUP BY {name})
    FULL JOIN (SELECT {name}, count(*) AS requests FROM price_requests WHERE {name} IS NOT NULL GROUP BY {name})
    USING ({name})"""


CODE_DICTIONARY = " UNION ALL ".join(map(_category_codes_query, sql.VALID_CATEGORIES))


def _training_mean(condition: str) -> str:
    return f"(SELECT {sql.round_half_even('avg(selling_price)')} FROM training WHERE {condition})"


HOLDOUT_AVERAGES = f"""
WITH training AS (SELECT * FROM stored_listings WHERE listing_id % 5 <> 0)
SELECT listing_id, listing_id % 5 = 0 AS is_test,
    coalesce({_training_mean("brand = listing.brand")}, {_training_mean("true")}) AS brand_average_price,
    coalesce({_training_mean("model = listing.model")}, {_training_mean("true")}) AS model_average_price,
    brand IN (SELECT brand FROM training) AS brand_seen, model IN (SELECT model FROM training) AS model_seen
FROM stored_listings AS listing"""

_VARIABLES = ["selling_price", *sql.MODEL_FEATURES]

CORRELATIONS = f"""
WITH examples AS (
    SELECT [{", ".join(_VARIABLES)}] AS numbers FROM {sql.with_model_features("stored_listings")}
    WHERE log_mileage IS NOT NULL),
variables AS (SELECT * FROM unnest({_VARIABLES}) WITH ORDINALITY AS names (name, position)),
points AS (
    SELECT a.name AS variable_a, b.name AS variable_b, numbers[a.position] AS x, numbers[b.position] AS y
    FROM variables AS a JOIN variables AS b ON a.name < b.name LEFT JOIN examples ON true)
SELECT variable_a, variable_b, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
    count(x) AS listing_count
FROM points GROUP BY variable_a, variable_b"""
