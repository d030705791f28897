"""DuckDB SQL reference queries for the time series and forecasting jobs."""

from lotmill.plans import shared_sql as sql

_MEASURES = {
    "listing_count": "count(*)",
    "avg_price": sql.round_half_even("avg(selling_price)", 2),
    "avg_mileage": sql.round_half_even("avg(km_driven)", 2),
    "avg_car_age": sql.round_half_even(f"avg({sql.CAR_AGE})", 2),
    "median_price": sql.round_half_even("median(selling_price)", 2),
    "min_price": sql.round_half_even("min(selling_price)", 2),
    "max_price": sql.round_half_even("max(selling_price)", 2),
    "std_price": sql.round_half_even("stddev_samp(selling_price)", 2),
}


def measure_aggregates(names: str) -> str:
    """Return aliased SQL aggregate expressions for the space-separated measure names."""
    return ", ".join(f"{_MEASURES[name]} AS {name}" for name in names.split())


def with_year_month(table: str) -> str:
    return f"(SELECT *, {sql.YEAR_MONTH} AS year_month FROM {table} WHERE listing_date IS NOT NULL)"


_MONTHLY_AGGREGATES = measure_aggregates(
    "avg_price listing_count avg_mileage avg_car_age median_price min_price max_price std_price"
)

MONTHLY_SERIES = f"""
SELECT year_month, {_MONTHLY_AGGREGATES}, count(DISTINCT brand) AS brand_rows
FROM {with_year_month("stored_listings")} GROUP BY year_month"""

BRAND_MONTHLY_SERIES = f"""
SELECT brand, year_month, {measure_aggregates("avg_price listing_count avg_mileage median_price")}
FROM {with_year_month("stored_listings")} GROUP BY brand, year_month"""

MONTHLY_SERIES_FROM_RAW = f"""
WITH {sql.CLEANING_CTES}, parsed AS (SELECT * REPLACE ({sql.PARSED_DATE} AS listing_date) FROM survivors)
SELECT year_month, {_MONTHLY_AGGREGATES} FROM {with_year_month("parsed")} GROUP BY year_month"""

_BRAND_MONTHS_CTE = """months AS (
    SELECT brand, date_trunc('month', listing_date) AS month, count(*) AS listings, avg(selling_price) AS avg_price
    FROM stored_listings WHERE listing_date IS NOT NULL GROUP BY brand, month)"""

DEMAND_PANEL = f"""
WITH {_BRAND_MONTHS_CTE},
calendar AS (
    SELECT brand, unnest(generate_series(min(month), (SELECT max(month) FROM months), INTERVAL 1 MONTH)) AS month
    FROM months GROUP BY brand),
panel AS (SELECT *, coalesce(listings, 0) AS listing_count FROM calendar LEFT JOIN months USING (brand, month))
SELECT brand, strftime(month, '%Y-%m') AS year_month, listing_count, avg_price,
    last_value(avg_price IGNORE NULLS) OVER history AS last_known_price,
    lag(listing_count, 1) OVER history AS count_1_month_ago,
    lag(listing_count, 12) OVER history AS count_12_months_ago,
    (lag(listing_count, 1) OVER history + lag(listing_count, 2) OVER history + lag(listing_count, 3) OVER history) / 3
        AS mean_count_3_months
FROM panel WINDOW history AS (PARTITION BY brand ORDER BY month)"""

PRICE_BACKTEST = f"""
WITH {_BRAND_MONTHS_CTE}
SELECT own.brand, strftime(own.month, '%Y-%m') AS year_month, count(*)::INT AS history_months,
    own.avg_price AS actual_price,
    regr_intercept(earlier.avg_price, date_diff('month', own.month, earlier.month)) AS forecast_price,
    arg_max(earlier.avg_price, earlier.month) AS naive_price
FROM months AS own JOIN months AS earlier
    ON own.brand = earlier.brand AND date_diff('month', earlier.month, own.month) BETWEEN 1 AND 12
GROUP BY own.brand, own.month, own.avg_price HAVING count(*) >= 6"""
