"""Read input tables at `<data_dir>/<name>.parquet`: a Parquet file, or a directory of files or appended batches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from lotmill.errors import MissingInputError
from lotmill.functions.numbers import nan_as_null
from lotmill.schemas import LISTING, existing_columns
from lotmill.sources.batches import AppendTable
from lotmill.sources.files import Location

RAW_LISTINGS = "raw_listings"
FILE_LINES = "listing_file_lines"
INCOMING_LISTINGS = "incoming_listings"
STORED_LISTINGS = "stored_listings"
LISTING_UPDATES = "listing_updates"
PRICE_REQUESTS = "price_requests"
REQUEST_BODIES = "request_bodies"
MODEL_TERMS = "saved_model_terms"

# Tables published by a full pipeline run.
RAW_TABLE = "raw_car_listings"
CLEANED_TABLE = "cleaned_car_listings"
FEATURE_TABLE = "ml_features"
MONTHLY_TABLE = "monthly_forecasting_data"
BRAND_MONTHLY_TABLE = "brand_monthly_forecasting_data"

# Incremental load tables. The first two expose only batches committed to the ledger, not those of interrupted runs.
LOADED_LISTINGS = "loaded_raw_listings"
LOADED_MALFORMED_LINES = "loaded_malformed_lines"
FILE_LEDGER = "file_ledger"

# The listings after appending, after merging, and after both.
EXTENDED_LISTINGS = "extended_listings"
MERGED_LISTINGS = "merged_listings"
CURRENT_LISTINGS = "current_listings"

# Source tables in priority order, so that one job's output directory can be the next job's data directory.
_RAW_SOURCES = (RAW_LISTINGS, RAW_TABLE, LOADED_LISTINGS)
_LISTING_SOURCES = (
    STORED_LISTINGS,
    CURRENT_LISTINGS,
    EXTENDED_LISTINGS,
    MERGED_LISTINGS,
    CLEANED_TABLE,
)

TABLE_SUFFIX = ".parquet"


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, data_dir) / f"{name}{TABLE_SUFFIX}"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, so that operators only need to handle one kind of missing value."""
    float_cols = [
        name for name, sql_type in df.dtypes if sql_type in ("double", "float")
    ]
    return df.withColumns({name: nan_as_null(col(f"`{name}`")) for name in float_cols})


def read_parquet(location: Location, description: str) -> DataFrame:
    """Read the Parquet data at `location`, replacing NaN with null."""
    return nan_to_null(location.spark.read.parquet(location.require(description).path))


def read_table(
    spark: SparkSession, data_dir: str, name: str, where: Column | None = None
) -> DataFrame:
    """Read an input table, replacing NaN with null. Raise `MissingInputError` if it does not exist.

    A comparison passed as `where` is also applied before NaN replacement to allow predicate pushdown.
    """
    stored_df = _read_as_stored(spark, data_dir, name)
    return (
        nan_to_null(stored_df)
        if where is None
        else nan_to_null(stored_df.filter(where)).filter(where)
    )


def resolve_raw_table_name(spark: SparkSession, data_dir: str) -> str:
    """Return the name of the delivered raw table, falling back to the output of a full or incremental load."""
    return _find_first_existing_table(spark, data_dir, _RAW_SOURCES)


def read_listings(
    spark: SparkSession, data_dir: str, other_than: tuple[str, ...] = ()
) -> DataFrame:
    """Read the accepted listings from the stored table, falling back to the maintenance or cleaning output.

    Their numeric values are finite, so NaN replacement is skipped and filters can be pushed down to the scan.
    """
    name = _find_first_existing_table(
        spark,
        data_dir,
        tuple(name for name in _LISTING_SOURCES if name not in other_than),
    )
    listings_df = _read_as_stored(spark, data_dir, name)
    return listings_df.select(existing_columns(listings_df, LISTING))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether `read_table` has data to read, ignoring the output of uncommitted writes."""
    location = table_location(spark, data_dir, name)
    if location.is_file() or _list_committed_batches(spark, data_dir, name):
        return True
    return any(child.endswith(TABLE_SUFFIX) for child in location.child_names())


def _find_first_existing_table(
    spark: SparkSession, data_dir: str, names: tuple[str, ...]
) -> str:
    for name in names:
        if table_location(spark, data_dir, name).exists():
            return name
    raise MissingInputError(
        f"none of the tables {', '.join(names)} found at {data_dir}"
    )


def _list_committed_batches(spark: SparkSession, data_dir: str, name: str) -> range:
    commit_log_table = (
        FILE_LEDGER if name in (LOADED_LISTINGS, LOADED_MALFORMED_LINES) else name
    )
    return AppendTable(table_location(spark, data_dir, commit_log_table)).batches()


def _read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = AppendTable(table_location(spark, data_dir, name).require(f"table {name}"))
    if table.folder(0).exists():
        return table.read(_list_committed_batches(spark, data_dir, name))
    return spark.read.parquet(table.location.path)
