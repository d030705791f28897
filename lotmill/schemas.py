"""Schemas of the tables that the library reads and writes, as column name -> SQL type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from lotmill.errors import SchemaError

Schema = Mapping[str, str]

_CAR_FIELDS = {
    "name": "string",
    "year": "bigint",
    "selling_price": "double",
    "km_driven": "double",
    "fuel": "string",
    "seller_type": "string",
    "transmission": "string",
    "owner": "string",
}
RAW_LISTING = {**_CAR_FIELDS, "listing_date": "string"}
# The source file and line of a raw listing that was loaded from files.
LINEAGE_COLUMNS = ("file_id", "line_no")
LISTING_DETAILS = {
    **_CAR_FIELDS,
    "brand": "string",
    "model": "string",
    "listing_date": "date",
}
LISTING = {"listing_id": "bigint", **LISTING_DETAILS}
LISTING_NOT_NULL = tuple(
    name for name in LISTING if name not in ("name", "listing_date")
)

LISTING_FEATURES = {
    "car_age": "bigint",
    "mileage_per_year": "bigint",
    "log_price": "double",
    "log_mileage": "double",
    "price_segment": "string",
    "mileage_bucket": "string",
    "brand_average_price": "double",
    "model_average_price": "double",
    "fuel_type_encoded": "int",
    "transmission_encoded": "int",
    "seller_type_encoded": "int",
    "owner_type_encoded": "int",
    "listing_month": "int",
    "listing_year": "int",
    "listing_season": "string",
    "monthly_average_price": "double",
    "monthly_listing_count": "bigint",
    "brand_monthly_average_price": "double",
    "brand_monthly_listing_count": "bigint",
}

_SERIES_FIELDS = {
    "year_month": "string",
    "avg_price": "double",
    "listing_count": "bigint",
    "avg_mileage": "double",
}
MONTHLY_SERIES = {
    **_SERIES_FIELDS,
    "avg_car_age": "double",
    "median_price": "double",
    "min_price": "double",
    "max_price": "double",
    "std_price": "double",
}
BRAND_MONTHLY_SERIES = {"brand": "string", **_SERIES_FIELDS, "median_price": "double"}

INCOMING_LISTING = {"message_id": "bigint", "received_at": "timestamp", **RAW_LISTING}
LISTING_UPDATE = {"update_id": "bigint", "changed_at": "timestamp", **LISTING}

REQUIRED_REQUEST_FIELDS = {
    "year": "bigint",
    "km_driven": "bigint",
    "fuel": "string",
    "transmission": "string",
    "seller_type": "string",
    "owner": "string",
}
REQUEST_FIELDS = {**REQUIRED_REQUEST_FIELDS, "brand": "string", "model": "string"}
PRICE_REQUEST = {"request_id": "bigint", "requested_at": "timestamp", **REQUEST_FIELDS}

# Maps each categorical column to its label-encoded feature column.
ENCODED_COLUMNS = {
    "fuel": "fuel_type_encoded",
    "transmission": "transmission_encoded",
    "seller_type": "seller_type_encoded",
    "owner": "owner_type_encoded",
}

# Maps each grouping key to its average price feature column.
AVERAGE_COLUMNS = {"brand": "brand_average_price", "model": "model_average_price"}

# Input features of the price models, in order. log_price is excluded to avoid target leakage.
MODEL_FEATURES = (
    "year",
    "km_driven",
    "car_age",
    "mileage_per_year",
    "log_mileage",
    *AVERAGE_COLUMNS.values(),
    *ENCODED_COLUMNS.values(),
)
TARGET = "selling_price"


def to_ddl(schema: Schema) -> str:
    """Return the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns in `names` that exist in the DataFrame, for steps that skip missing columns."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def require_columns(df: DataFrame, names: Iterable[str], operation: str) -> None:
    """Raise a `SchemaError` that names the operation if any required column is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(
            f"{operation} needs the missing column(s) {', '.join(missing)}"
        )


def require_schema(df: DataFrame, schema: Schema, operation: str) -> None:
    """Raise `SchemaError` if any column in `schema` is missing or has the wrong type."""
    require_columns(df, schema, operation)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} as {expected}, not {actual_types[name]}"
        for name, expected in schema.items()
        if actual_types[name] != expected
    ]
    if mismatches:
        raise SchemaError(f"{operation} needs {'; '.join(mismatches)}")
