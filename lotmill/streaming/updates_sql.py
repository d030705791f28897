"""DuckDB reference queries for the final tables of the update streams."""

from lotmill.plans import shared_sql as sql
from lotmill.plans.maintenance_sql import LATEST_VALID_UPDATES
from lotmill.plans.quality_sql import ROW_VIOLATIONS, VIOLATION_COUNTS

_UPDATES = f"(SELECT DISTINCT * FROM {sql.nan_to_null('listing_updates')})"

DAILY_VIOLATIONS = f"""
SELECT make_timestamp(epoch_us(changed_at))::DATE AS day, count(*) AS updates, {VIOLATION_COUNTS},
    if({" + ".join(ROW_VIOLATIONS)} = 0, 'PASS', 'FAIL') AS status
FROM {_UPDATES} GROUP BY day"""

UPDATE_FEATURES = f"""
WITH believable AS (SELECT * FROM {_UPDATES} WHERE {sql.VALID_RANGE_CONDITION})
SELECT update_id, listing_id, car_age, mileage_per_year, log_mileage,
    {sql.PRICE_SEGMENT} AS price_segment, {sql.MILEAGE_BUCKET} AS mileage_bucket,
    brand_average_price, model_average_price, {", ".join(sql.ENCODED_COLUMNS.values())}
FROM {sql.with_model_features("believable")}"""

# The streaming job produces the same final versions as a batch merge of all updates.
CURRENT_VERSIONS = LATEST_VALID_UPDATES
