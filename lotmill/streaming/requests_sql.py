"""DuckDB reference queries for the final tables of the request streams."""

from lotmill.plans import shared_sql as sql
from lotmill.plans.scoring_sql import PRICE_PREDICTIONS, VALID_REQUEST_CONDITION

LIVE_PREDICTIONS = f"""
SELECT request_id, requested_at, predicted_price, predicted_price_formatted
FROM ({PRICE_PREDICTIONS}) JOIN price_requests USING (request_id) WHERE status = 'scored'"""

HOURLY_DEMAND = f"""
SELECT requested_at - to_microseconds(epoch_us(requested_at) % 3600000000) AS hour_start,
    coalesce(nullif(lower({sql.strip("brand")}), ''), 'unknown') AS brand_key, count(*) AS requests,
    count(*) FILTER ({VALID_REQUEST_CONDITION}) AS valid_requests, avg(km_driven) FILTER ({VALID_REQUEST_CONDITION}) AS avg_km
FROM price_requests GROUP BY hour_start, brand_key"""
