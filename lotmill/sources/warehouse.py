"""A job's output location for Parquet tables, CSV exports, JSON reports and saved models."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from lotmill.schemas import Schema, to_ddl
from lotmill.session import run_concurrently
from lotmill.sources.files import Location, overwrite_writer
from lotmill.sources.scratch import new_scratch_location
from lotmill.sources.tables import TABLE_SUFFIX

logger = logging.getLogger(__name__)

_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the number of rows per file.
_CSV_ROWS_PER_FILE = 1_000_000


class Warehouse:
    """A directory of job outputs.

    Output tables use the same layout as input tables, so one job's warehouse can be the next job's
    data directory. If no root is given, outputs go to a new directory in the cluster's shared storage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            new_scratch_location(spark, "output")
            if root is None
            else Location(spark, root)
        )
        logger.info("Output location: %s", self.root)

    def table(self, name: str) -> Location:
        return self.root / f"{name}{TABLE_SUFFIX}"

    def csv(self, name: str) -> Location:
        return self.root / f"csv/{name}"

    def report(self, name: str) -> Location:
        return self.root / f"reports/{name}.json"

    def model(self, name: str) -> Location:
        return self.root / f"models/{name}"

    def stream_progress(self, name: str) -> Location:
        return self.root / f"streams/{name}"

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, including partial output from an incomplete write, and read it back."""
        path = self.table(name).path
        overwrite_writer(df).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite multiple tables concurrently using `replace_table`."""
        return run_concurrently(
            self.spark,
            *(partial(self.replace_table, *table) for table in tables.items()),
        )

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table(name).require(f"table {name}").path)

    def replace_csv(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> None:
        """Overwrite a directory of CSV files, each with a header row.

        Nulls are written as empty fields, empty strings as "", and arrays as JSON.
        """
        json_columns = {
            name: to_json(name)
            for name, sql_type in df.dtypes
            if sql_type.startswith("array")
        }
        writer = overwrite_writer(df.withColumns(json_columns)).options(
            maxRecordsPerFile=_CSV_ROWS_PER_FILE, **_CSV_DIALECT
        )
        writer.csv(self.csv(name).path, compression=compression)

    def read_csv(self, name: str, schema: Schema) -> DataFrame:
        """Read back exactly what `replace_csv` wrote."""
        # By default Spark also reads "" as null. With a sentinel that matches no value, only unquoted empty fields are null.
        reader = self.spark.read.options(
            nullValue=uuid.uuid4().hex, multiLine=True, mode="FAILFAST", **_CSV_DIALECT
        )
        return reader.schema(to_ddl(schema)).csv(
            self.csv(name).require(f"CSV export {name}").path
        )

    def publish(
        self,
        name: str,
        df: DataFrame,
        csv_order: Sequence[str] = (),
        csv_compression: str | None = None,
    ) -> DataFrame:
        """Overwrite a table and its CSV export, evaluating `df` only once, and return the table."""
        table = self.replace_table(name, df)
        self.replace_csv(
            name, table.orderBy(*csv_order) if csv_order else table, csv_compression
        )
        return table

    def write_report(self, name: str, document: Any) -> None:
        self.report(name).write_json(document)

    def read_report(self, name: str) -> Any:
        return self.report(name).require(f"report {name}").read_json()
