"""Expose a data directory's batch, incremental and streaming tables as Spark SQL views."""

from pyspark.sql import SparkSession

from lotmill.errors import MissingInputError
from lotmill.sources.tables import TABLE_SUFFIX, has_table, read_table
from lotmill.sources.warehouse import Warehouse
from lotmill.streaming import listings, requests, updates

# These tables are written as upsert batches, so each must be read with its own merge logic.
_UPSERT_TABLES = (
    listings.DISTINCT_LISTINGS_TABLE,
    listings.BRAND_SERIES_TABLE,
    updates.DAILY_QUALITY_TABLE,
    updates.LISTING_VERSIONS_TABLE,
    updates.INVALID_UPDATES_TABLE,
    requests.DEMAND_TABLE,
)


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register each table in `data_dir` as a temp view and return the view names. Incomplete writes are skipped."""
    warehouse = Warehouse(spark, data_dir)
    upsert_tables = {table.name: table for table in _UPSERT_TABLES}
    if not warehouse.root.exists():
        raise MissingInputError(f"data folder not found at {data_dir}")
    children = sorted(
        child for child in warehouse.root.child_names() if child.endswith(TABLE_SUFFIX)
    )
    views = {}
    for name in (child.removesuffix(TABLE_SUFFIX) for child in children):
        if name in upsert_tables and upsert_tables[name].open(warehouse).exists():
            views[name] = upsert_tables[name].read(warehouse)
        elif has_table(spark, data_dir, name):
            views[name] = read_table(spark, data_dir, name)
    for name, df in views.items():
        df.createOrReplaceTempView(f"`{name}`")
    return list(views)
