"""DuckDB SQL fragments shared by the reference queries of several jobs.

The queries hard-code the default rules instead of importing them from the Spark code, so that
bugs in the Spark implementation do not propagate here.
"""

# Unicode whitespace.
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

# The valid values of each categorical column, in code-point order.
VALID_CATEGORIES = {
    "fuel": "['CNG', 'Diesel', 'Electric', 'LPG', 'Petrol']",
    "seller_type": "['Dealer', 'Individual', 'Trustmark Dealer']",
    "transmission": "['Automatic', 'Manual']",
    "owner": "['First Owner', 'Fourth & Above Owner', 'Second Owner', 'Test Drive Car', 'Third Owner']",
}
ENCODED_COLUMNS = {
    "fuel": "fuel_type_encoded",
    "transmission": "transmission_encoded",
    "seller_type": "seller_type_encoded",
    "owner": "owner_type_encoded",
}
MODEL_FEATURES = (
    "year",
    "km_driven",
    "car_age",
    "mileage_per_year",
    "log_mileage",
    "brand_average_price",
    "model_average_price",
    *ENCODED_COLUMNS.values(),
)

CAR_COLUMNS = (
    "name, year, selling_price, km_driven, fuel, seller_type, transmission, owner"
)
RAW_COLUMNS = f"{CAR_COLUMNS}, listing_date"
LISTING_COLUMNS = f"listing_id, {CAR_COLUMNS}, brand, model, listing_date"

VALID_RANGE_CONDITION = "year BETWEEN 1990 AND 2025 AND km_driven BETWEEN 0 AND 1000000 AND selling_price > 0"
CAR_AGE = "greatest(2024 - year, 0)"
YEAR_MONTH = "strftime(listing_date, '%Y-%m')"
MILEAGE_BUCKET = """CASE WHEN km_driven >= 150000 THEN 'Very High' WHEN km_driven >= 75000 THEN 'High'
    WHEN km_driven >= 25000 THEN 'Medium' WHEN km_driven >= 0 THEN 'Low' END"""
PRICE_SEGMENT = """CASE
    WHEN selling_price <= (SELECT quantile_cont(selling_price, 0.25) FROM stored_listings) THEN 'Budget'
    WHEN selling_price <= (SELECT quantile_cont(selling_price, 0.5) FROM stored_listings) THEN 'Economy'
    WHEN selling_price <= (SELECT quantile_cont(selling_price, 0.75) FROM stored_listings) THEN 'Mid-Range'
    ELSE 'Premium' END"""


def nan_to_null(table: str) -> str:
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}"
        for name in ("selling_price", "km_driven")
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(expr: str) -> str:
    """Return SQL that title-cases each sequence of letters and converts the string 'Nan' to null."""
    tokens = rf"regexp_extract_all({expr}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+')"
    return f"nullif(array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), ''), 'Nan')"


def extract_brand_and_model() -> str:
    """Return SQL that derives the `brand` and `model` columns from `name`."""
    words = f"regexp_split_to_array({strip('name')}, '{WHITESPACE_PATTERN}+')"
    remainder = f"regexp_extract({strip('name')}, '(?s){WHITESPACE_PATTERN}+(.*)', 1)"
    brand = f"CASE WHEN {words}[1] = '' THEN 'Unknown' ELSE {words}[1] END"
    model = f"coalesce(nullif({remainder}, ''), 'Unknown')"
    return f"{normalize_text(brand)} AS brand, {normalize_text(model)} AS model"


def canonicalize_category(column: str) -> str:
    return f"list_filter({VALID_CATEGORIES[column]}, lambda valid: lower(valid) = lower({strip(column)}))[1]"


def mode(expr: str, table: str) -> str:
    return f"""(SELECT value FROM (SELECT {expr} AS value FROM {table}) WHERE value IS NOT NULL
        GROUP BY value ORDER BY count(*) DESC, value LIMIT 1)"""


def impute_medians(table: str) -> str:
    """Return SQL that fills nulls in `year`, `selling_price` and `km_driven` with the column medians."""
    return f"""coalesce(year, (SELECT floor(median(year))::BIGINT FROM {table})) AS year,
        coalesce(selling_price, (SELECT median(selling_price) FROM {table})) AS selling_price,
        coalesce(km_driven, (SELECT median(km_driven) FROM {table})) AS km_driven"""


def fences(table: str) -> str:
    return f"""(SELECT quantile_cont(selling_price, 0.25) AS q1, quantile_cont(selling_price, 0.75) AS q3,
        if(q1 - 1.5 * (q3 - q1) < 0, 0, q1 - 1.5 * (q3 - q1)) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
        FROM {table})"""


# The price clipped to the IQR bounds. Requires a table named `fences`.
CAPPED_PRICE = "least(greatest(selling_price, (SELECT lower_bound FROM fences)), (SELECT upper_bound FROM fences))"

PARSED_DATE = """CASE WHEN regexp_full_match(listing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND listing_date >= '0001'
    THEN try_cast(listing_date AS DATE) END"""


def round_half_even(expr: str, decimals: int = 0) -> str:
    scaled = f"(({expr}) * {10**decimals})"
    return f"(if(abs({scaled} % 1) = 0.5, 2 * round({scaled} / 2), round({scaled})) / {10**decimals})"


def log1p(expr: str) -> str:
    return f"CASE WHEN {expr} > -1 THEN ln(1 + {expr}::DOUBLE) END"


DISTINCT_RAW = f"""(SELECT min(row_no) AS row_no, {RAW_COLUMNS}, count(*) AS copies
    FROM {nan_to_null("raw_listings")} GROUP BY {RAW_COLUMNS})"""

# The numeric cleaning steps, as CTEs named `distinct_raw`, `filled`, `plausible`, `fences` and `survivors`.
CLEANING_CTES = f"""distinct_raw AS {DISTINCT_RAW},
filled AS (SELECT * REPLACE ({impute_medians("distinct_raw")}) FROM distinct_raw),
plausible AS (SELECT * FROM filled WHERE {VALID_RANGE_CONDITION}),
fences AS {fences("plausible")},
survivors AS (SELECT * REPLACE ({CAPPED_PRICE} AS selling_price) FROM plausible)"""


def with_model_features(table: str) -> str:
    """Return a subquery that adds the model features, using averages and encodings from `stored_listings`."""
    average_joins = [
        f"""LEFT JOIN (SELECT {key}, {round_half_even("avg(selling_price)")} AS {key}_average_price
            FROM stored_listings GROUP BY {key}) USING ({key})"""
        for key in ("brand", "model")
    ]
    encoding_joins = [
        f"""LEFT JOIN (SELECT {name}, (row_number() OVER (ORDER BY {name}) - 1)::INT AS {encoded_col}
            FROM stored_listings GROUP BY {name}) USING ({name})"""
        for name, encoded_col in ENCODED_COLUMNS.items()
    ]
    return f"""(SELECT *, {CAR_AGE} AS car_age, {log1p("km_driven")} AS log_mileage,
        {round_half_even("km_driven / greatest(2024 - year, 1)")}::BIGINT AS mileage_per_year
        FROM {table} {" ".join(average_joins + encoding_joins)})"""


# The saved linear model's prediction. Requires all eleven feature columns.
SAVED_MODEL_PRICE = " + ".join(
    f"{1 if term == 'intercept' else term} * coalesce((SELECT weight FROM saved_model_terms WHERE term = '{term}'), 0)"
    for term in ("intercept", *MODEL_FEATURES)
)
