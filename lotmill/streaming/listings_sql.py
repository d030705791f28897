"""DuckDB reference queries for the final tables of the listing streams."""

from lotmill.plans import shared_sql as sql
from lotmill.plans.forecasting_sql import with_year_month, measure_aggregates
from lotmill.plans.maintenance_sql import CLEANED_ARRIVALS

INGESTED_MESSAGES = f"""
SELECT DISTINCT message_id, received_at, make_timestamp(epoch_us(received_at))::DATE AS received_day, {sql.RAW_COLUMNS}
FROM {sql.nan_to_null("incoming_listings")}"""

DEDUPLICATED_LISTINGS = f"""
SELECT first(message_id ORDER BY received_at, message_id) AS first_message_id, {sql.RAW_COLUMNS},
    min(received_at) AS first_seen, max(received_at) AS last_seen, count(DISTINCT message_id) AS messages
FROM {sql.nan_to_null("incoming_listings")} GROUP BY {sql.RAW_COLUMNS}"""

# The streaming job applies the same cleaning logic as the batch job for incoming listings.
CLEANED_MESSAGES = CLEANED_ARRIVALS

LIVE_BRAND_SERIES = f"""
SELECT brand, year_month, {measure_aggregates("listing_count avg_price min_price max_price std_price avg_mileage")}
FROM {with_year_month("stored_listings")} GROUP BY brand, year_month"""
