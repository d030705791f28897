"""Read the raw listings in a data directory, regardless of how they were ingested."""

from pyspark.sql import Column, DataFrame, SparkSession

from lotmill.operators.cleaning import with_row_no
from lotmill.schemas import LINEAGE_COLUMNS
from lotmill.sources.tables import resolve_raw_table_name, read_table


def read_raw(
    spark: SparkSession, data_dir: str, where: Column | None = None
) -> DataFrame:
    """Read the delivered raw table or a load job's output, with a `row_no` column for the delivery order."""
    return with_row_no(
        read_table(spark, data_dir, resolve_raw_table_name(spark, data_dir), where)
    ).drop(*LINEAGE_COLUMNS)
