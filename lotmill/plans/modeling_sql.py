"""DuckDB SQL equivalent of the saved model evaluation job."""

from lotmill.plans import shared_sql as sql

SAVED_MODEL_ERRORS = f"""
WITH errors AS (
    SELECT brand, selling_price, {sql.SAVED_MODEL_PRICE} - selling_price AS error
    FROM {sql.with_model_features("stored_listings")} WHERE log_mileage IS NOT NULL)
SELECT if(grouping(brand) = 0, 'brand', 'all') AS scope, brand, count(*) AS listing_count,
    round(avg(error), 2) AS bias, round(avg(abs(error)), 2) AS mae, round(sqrt(avg(error * error)), 2) AS rmse,
    CASE WHEN min(selling_price) < max(selling_price)
        THEN round(1 - avg(error * error) / var_pop(selling_price), 4) END AS r2_score
FROM errors GROUP BY ROLLUP (brand)"""
