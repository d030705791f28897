"""DuckDB SQL equivalents of the maintenance jobs."""

from lotmill.plans import shared_sql as sql
from lotmill.plans.forecasting_sql import with_year_month, measure_aggregates


def _fill_with_stored_mode(expression: str, name: str) -> str:
    return f"coalesce({expression}, {sql.mode(name, 'stored_listings')}, 'Unknown') AS {name}"


CLEANED_ARRIVALS = f"""
WITH messages AS (SELECT DISTINCT * FROM {sql.nan_to_null("incoming_listings")}),
filled AS (SELECT * REPLACE ({sql.impute_medians("stored_listings")}), {sql.extract_brand_and_model()} FROM messages),
fences AS {sql.fences("stored_listings")}
SELECT message_id, name, year, {sql.CAPPED_PRICE} AS selling_price, km_driven,
    {", ".join(_fill_with_stored_mode(sql.canonicalize_category(name), name) for name in sql.VALID_CATEGORIES)},
    {_fill_with_stored_mode("brand", "brand")}, {_fill_with_stored_mode("model", "model")}, {sql.PARSED_DATE} AS listing_date
FROM filled WHERE {sql.VALID_RANGE_CONDITION}"""

APPENDED_LISTINGS = f"""
SELECT message_id,
    (SELECT coalesce(max(listing_id), 0) FROM stored_listings) + row_number() OVER (ORDER BY received_at, message_id)
        AS listing_id,
    {sql.CAR_COLUMNS}, brand, model, listing_date
FROM ({CLEANED_ARRIVALS}) JOIN (SELECT DISTINCT message_id, received_at FROM incoming_listings) USING (message_id)"""

LATEST_VALID_UPDATES = f"""
SELECT {sql.LISTING_COLUMNS}, update_id, changed_at FROM {sql.nan_to_null("listing_updates")}
WHERE {sql.VALID_RANGE_CONDITION} AND COLUMNS(* EXCLUDE (name, listing_date, changed_at)) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1"""

MERGED_LISTINGS = f"""
WITH winners AS ({LATEST_VALID_UPDATES})
SELECT {sql.LISTING_COLUMNS},
    if(listing_id IN (SELECT listing_id FROM stored_listings), 'updated', 'inserted') AS action, update_id
FROM winners
UNION ALL SELECT {sql.LISTING_COLUMNS}, 'kept', NULL FROM stored_listings ANTI JOIN winners USING (listing_id)"""

SERIES_CHANGES = f"""
WITH merged AS ({MERGED_LISTINGS}),
earlier AS (
    SELECT brand, year_month, count(*) AS listings_before,
        bool_or(listing_id IN (SELECT listing_id FROM merged WHERE action = 'updated')) AS was_left
    FROM {with_year_month("stored_listings")} GROUP BY brand, year_month),
later AS (
    SELECT brand, year_month, {measure_aggregates("listing_count avg_price median_price avg_mileage")},
        bool_or(action <> 'kept') AS was_entered
    FROM {with_year_month("merged")} GROUP BY brand, year_month)
SELECT brand, year_month,
    CASE WHEN listing_count IS NULL THEN 'deleted' WHEN listings_before IS NULL THEN 'inserted' ELSE 'updated' END
        AS action,
    coalesce(listings_before, 0) AS previous_count, coalesce(listing_count, 0) AS listing_count,
    avg_price, median_price, avg_mileage
FROM earlier FULL JOIN later USING (brand, year_month) WHERE was_left OR was_entered"""
