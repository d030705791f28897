"""DuckDB SQL equivalents of the market reports."""

from lotmill.plans import shared_sql as sql
from lotmill.plans.cleaning_sql import CLEANED_LISTINGS
from lotmill.plans.forecasting_sql import BRAND_MONTHLY_SERIES, MONTHLY_SERIES

_COUNT_AND_PRICE = "count(*) AS listing_count, round(avg(selling_price)) AS avg_price"

_NUMERIC_STATISTICS = [
    f"SELECT '{name}', '{label}', NULL, printf('%.2f', {aggregate}({name})::DOUBLE)::DOUBLE FROM stored_listings"
    for name in ("selling_price", "km_driven", "year")
    for label, aggregate in dict(
        mean="avg", median="median", min="min", max="max", std="stddev_samp"
    ).items()
]
_STRING_STATISTICS = [
    f"""SELECT '{name}', 'unique_values', NULL, count(DISTINCT {name}) FROM stored_listings UNION ALL (
        SELECT '{name}', 'top_' || row_number() OVER (ORDER BY count(*) DESC, {name}), {name}, count(*)
        FROM stored_listings GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 5)"""
    for name in ("brand", *sql.VALID_CATEGORIES)
]

DATA_SUMMARY = f"""
SELECT 'all' AS column_name, 'total_records' AS statistic, NULL::VARCHAR AS label, count(*)::DOUBLE AS value
FROM stored_listings UNION ALL {" UNION ALL ".join(_NUMERIC_STATISTICS + _STRING_STATISTICS)}"""


def _top_brands_query(table: str) -> str:
    return f"""SELECT (row_number() OVER (ORDER BY count(*) DESC, brand))::INT AS rank, brand, {_COUNT_AND_PRICE}
        FROM {table} GROUP BY brand ORDER BY rank LIMIT 10"""


TOP_BRANDS = _top_brands_query("stored_listings")

TOP_BRANDS_FROM_RAW = _top_brands_query(f"({CLEANED_LISTINGS})")

MOST_EXPENSIVE_MODELS = f"""
SELECT (row_number() OVER (ORDER BY round(avg(selling_price)) DESC, brand, model))::INT AS rank,
    brand || ' ' || model AS car, {_COUNT_AND_PRICE}
FROM stored_listings GROUP BY brand, model HAVING count(*) >= 5 ORDER BY rank LIMIT 10"""

PRICE_BY_FUEL = f"""
SELECT fuel, {_COUNT_AND_PRICE}, round(min(selling_price)) AS min_price, round(max(selling_price)) AS max_price
FROM stored_listings GROUP BY fuel ORDER BY avg_price DESC, fuel"""

PRICE_BY_PRODUCTION_YEAR = f"""
SELECT year, {_COUNT_AND_PRICE}, round(avg(km_driven)) AS avg_mileage
FROM stored_listings GROUP BY year ORDER BY year DESC"""

PRICE_BY_TRANSMISSION = f"""
SELECT transmission, {_COUNT_AND_PRICE}, round(avg(km_driven)) AS avg_km FROM stored_listings GROUP BY transmission"""

PRICE_BY_OWNER = f"SELECT owner, {_COUNT_AND_PRICE} FROM stored_listings GROUP BY owner ORDER BY avg_price DESC, owner"

PRICE_BY_MILEAGE_BUCKET = f"""
SELECT {sql.MILEAGE_BUCKET} AS mileage_bucket, {_COUNT_AND_PRICE}, round(avg({sql.CAR_AGE}), 1) AS avg_car_age
FROM stored_listings GROUP BY mileage_bucket"""

PRICE_SEGMENT_PROFILE = f"""
SELECT price_segment, count(*) AS listing_count, round(avg(km_driven)) AS avg_km,
    round(avg({sql.CAR_AGE}), 1) AS avg_age
FROM (SELECT *, {sql.PRICE_SEGMENT} AS price_segment FROM stored_listings) GROUP BY price_segment"""

MONTHLY_TREND = f"""
SELECT year_month, listing_count, avg_price AS series_avg_price, round(avg_price) AS avg_price
FROM ({MONTHLY_SERIES}) ORDER BY year_month"""

BRAND_TREND = f"""
SELECT brand, year_month, listing_count, round(avg_price) AS avg_price FROM ({BRAND_MONTHLY_SERIES})
WHERE brand IN ('Velmora', 'Korvane', 'Tessarro', 'Ondrixa', 'Halvenn') ORDER BY brand, year_month"""

PRICE_HISTOGRAMS = """
WITH points AS (
    SELECT 'price' AS measure, selling_price AS value FROM stored_listings
    UNION ALL SELECT 'log_price', ln(1 + selling_price) FROM stored_listings WHERE selling_price > -1),
spans AS (
    SELECT measure, if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS low,
        max(value) + margin AS high, unnest(range(1, 51))::INT AS bin
    FROM points GROUP BY measure),
bins AS (
    SELECT measure, bin, low + (bin - 1) * ((high - low) / 50) AS lower_edge,
        if(bin = 50, high, low + bin * ((high - low) / 50)) AS upper_edge
    FROM spans)
SELECT bins.*, count(value) AS listing_count
FROM bins LEFT JOIN points ON points.measure = bins.measure AND value >= lower_edge AND (value < upper_edge OR bin = 50)
GROUP BY ALL"""

BOX_STATISTICS_BY_FUEL = """
WITH quartiles AS (
    SELECT fuel, count(*) AS listing_count, quantile_cont(selling_price, 0.25) AS q1,
        median(selling_price) AS median, quantile_cont(selling_price, 0.75) AS q3
    FROM stored_listings GROUP BY fuel),
whiskers AS (
    SELECT quartiles.*,
        least(q1, min(selling_price) FILTER (selling_price >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
        greatest(q3, max(selling_price) FILTER (selling_price <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM quartiles JOIN stored_listings USING (fuel) GROUP BY fuel, listing_count, q1, median, q3)
SELECT whiskers.*, count(*) FILTER (selling_price < whisker_low) AS outliers_low,
    count(*) FILTER (selling_price > whisker_high) AS outliers_high
FROM whiskers JOIN stored_listings USING (fuel) GROUP BY ALL"""

UNDERPRICED_LISTINGS = """
WITH compared AS (
    SELECT *, median(selling_price) OVER alike AS median_price, count(*) OVER alike AS comparables
    FROM stored_listings WHERE selling_price > 0 WINDOW alike AS (PARTITION BY brand, model, year)),
bargains AS (
    SELECT *, selling_price / median_price AS price_ratio FROM compared WHERE comparables >= 5 AND price_ratio < 1)
SELECT brand, (row_number() OVER (PARTITION BY brand ORDER BY price_ratio, listing_id))::INT AS rank,
    listing_id, selling_price, median_price, price_ratio, comparables
FROM bargains QUALIFY rank <= 10"""
