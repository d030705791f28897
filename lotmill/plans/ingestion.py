"""Jobs that ingest delivered files and export listings."""

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lotmill.config import DEFAULTS, CsvSettings, Settings
from lotmill.operators.ingestion import ParsedFiles, audit_headers
from lotmill.operators.lookups import Lookup, join_lookups, semi_join_lookup
from lotmill.operators.profiling import profile
from lotmill.schemas import LISTING, LINEAGE_COLUMNS
from lotmill.session import run_concurrently
from lotmill.sources import tables
from lotmill.sources.batches import AppendTable
from lotmill.sources.deliveries import list_files, read_csv_lines
from lotmill.sources.files import Location
from lotmill.sources.scratch import checkpoint, materialize
from lotmill.sources.tables import FILE_LEDGER, LOADED_LISTINGS, LOADED_MALFORMED_LINES
from lotmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MALFORMED_LINES = "malformed_lines"
INGESTION_REPORT = "ingestion_report"
SKIPPED_FILES_REPORT = "skipped_files"

# Daily exports of the incoming feed include each listing's message ID and may contain multiline records.
DAILY_CSV_SETTINGS = CsvSettings(
    multiline=True, extra_columns=(("message_id", "bigint"),)
)

_POSITION_COLUMNS = (*LINEAGE_COLUMNS, "row_no")


def ingest_listing_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest delivered CSV files into one typed raw table, parsing each file with its own header.

    Reads from the file or directory at `csv_path` if given, otherwise from the file lines table.
    Null markers such as NA and unparseable numbers become null. Lines with invalid quoting or too many
    fields are routed to `malformed_lines` instead of failing the load. Overwrites and returns
    `raw_car_listings`, and reports its row count, column types, nulls and duplicates.
    """
    warehouse = Warehouse(spark, output_dir)
    if csv_path is None:
        raw = load_lines(
            tables.read_table(spark, data_dir, tables.FILE_LINES),
            warehouse,
            settings.csv,
        )
    else:
        raw = load_delivery(csv_path, warehouse, settings.csv)
    report_raw_table(raw, warehouse)
    return raw


def ingest_new_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally ingest source files that have not been loaded yet.

    Each file appears exactly once in `read_loaded`, even if it is redelivered or a run is interrupted.
    Returns the ledger, with counts of loaded, empty and malformed lines per file.
    """
    warehouse = Warehouse(spark, output_dir)
    if csv_path is None:
        return load_new_files(
            tables.read_table(spark, data_dir, tables.FILE_LINES),
            warehouse,
            settings.csv,
        )
    load_csv_folder(csv_path, warehouse, settings.csv)
    return read_loaded(warehouse, FILE_LEDGER)


def audit_file_headers(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Report how each file's header maps to the raw schema, to catch source errors early.

    Returns one row per file and header field, with its standardized name, whether it is used, duplicated or unknown,
    and the expected columns missing from the file.
    """
    return audit_headers(_read_delivery_lines(spark, data_dir, csv_path))


def profile_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of a raw delivery.

    Returns one row per column with its type and null count, plus total row, null and exact duplicate counts.
    """
    return _profile_data_columns(
        tables.read_table(
            spark, data_dir, tables.resolve_raw_table_name(spark, data_dir)
        )
    )


def export_and_reload_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored listings as a table and as CSV, then read the CSV back.

    Returns the reloaded listings. The round trip is lossless, preserving quotes, line breaks and the
    distinction between nulls and empty strings.
    """
    warehouse = Warehouse(spark, output_dir)
    listings = tables.read_listings(spark, data_dir)
    run_concurrently(
        spark,
        lambda: warehouse.replace_table("exported_listings", listings),
        lambda: warehouse.replace_csv("exported_listings", listings),
    )
    return warehouse.read_csv("exported_listings", LISTING)


def load_lines(
    lines: DataFrame, warehouse: Warehouse, csv: CsvSettings = CsvSettings()
) -> DataFrame:
    """Parse CSV lines and overwrite the raw and malformed lines tables. Returns the raw table."""
    parsed = ParsedFiles(lines, csv)
    raw, _ = warehouse.replace_tables(
        {tables.RAW_TABLE: parsed.listings(), MALFORMED_LINES: parsed.malformed()}
    )
    return raw


def load_delivery(
    csv_path: str, warehouse: Warehouse, csv: CsvSettings = CsvSettings()
) -> DataFrame:
    """Run `load_lines` on a CSV file or, recursively, a directory. Hidden files are skipped and reported."""
    lines = read_csv_lines(warehouse.spark, csv_path, csv.multiline)
    _report_skipped(csv_path, warehouse, changed=[])
    return load_lines(lines, warehouse, csv)


def load_new_files(
    lines: DataFrame, warehouse: Warehouse, csv: CsvSettings = CsvSettings()
) -> DataFrame:
    """Load the files whose `file_id` is not yet in the ledger. Returns the ledger."""
    ledger = AppendTable(warehouse.table(FILE_LEDGER))
    if ledger.exists():
        new_ids = (
            lines.select("file_id")
            .distinct()
            .join(ledger.read(), "file_id", "left_anti")
        )
        new_files = Lookup.of(new_ids, ["file_id"])
        if new_files.frame.isEmpty():
            return ledger.read()
        lines = materialize(semi_join_lookup(lines, new_files))
    parsed = ParsedFiles(lines, csv)
    _append_run(parsed, parsed.ledger, warehouse)
    return ledger.read()


def load_csv_folder(
    csv_path: str, warehouse: Warehouse, csv: CsvSettings = CsvSettings()
) -> DataFrame:
    """Incrementally load new files from a directory tree without rereading previously loaded files.

    Files are identified by full path, and `row_no` continues across runs. Hidden files and files whose size has
    changed since loading are listed in the `skipped_files` report. Returns all listings loaded so far,
    each with its `source_file`.
    """
    spark = warehouse.spark
    ledger = AppendTable(warehouse.table(FILE_LEDGER))
    source_files = checkpoint(list_files(spark, csv_path))
    new_files, changed, last_row_no = source_files, [], 0
    if ledger.exists():
        loaded_files = ledger.read().select(
            "file_id", col("size_bytes").alias("loaded_bytes"), "last_row_no"
        )
        new_files = source_files.join(loaded_files, "file_id", "left_anti")
        resized_files = source_files.join(loaded_files, "file_id").filter(
            "size_bytes <> loaded_bytes"
        )
        changed = sorted(file.source_file for file in resized_files.collect())
        last_row_no = loaded_files.agg(F.max("last_row_no")).first()[0] or 0
    _report_skipped(csv_path, warehouse, changed)

    # Safe to collect: one ID per new file is smaller than the file index Spark holds to plan any directory scan.
    new_ids = [file.file_id for file in new_files.select("file_id").collect()]
    if new_ids or not ledger.exists():
        lines = read_csv_lines(spark, csv_path, csv.multiline, only=new_ids)
        parsed = ParsedFiles(
            lines.withColumn("row_no", col("row_no") + last_row_no), csv
        )
        _append_run(
            parsed,
            lambda: parsed.ledger(F.max("row_no").alias("last_row_no")).join(
                source_files, "file_id"
            ),
            warehouse,
        )
    return join_lookups(
        read_loaded(warehouse),
        Lookup.of(ledger.read().select("file_id", "source_file"), ["file_id"]),
    )


def read_loaded(warehouse: Warehouse, table: str = LOADED_LISTINGS) -> DataFrame:
    """Read the listings or malformed lines of files committed to the ledger, excluding interrupted runs."""
    return tables.read_table(warehouse.spark, warehouse.root.path, table)


def _append_run(
    parsed: ParsedFiles,
    build_ledger_entries: Callable[[], DataFrame],
    warehouse: Warehouse,
) -> None:
    """Append a batch. The ledger assigns batch IDs and is written last, so a retry overwrites any partial output."""
    raw, malformed, ledger = (
        AppendTable(warehouse.table(name))
        for name in (LOADED_LISTINGS, LOADED_MALFORMED_LINES, FILE_LEDGER)
    )
    batch_id = ledger.next_batch()
    run_concurrently(
        warehouse.spark,
        lambda: raw.write(parsed.listings(), batch_id),
        lambda: malformed.write(parsed.malformed(), batch_id),
    )
    ledger.write(build_ledger_entries(), batch_id)


def _report_skipped(csv_path: str, warehouse: Warehouse, changed: list[str]) -> None:
    skipped = {
        "hidden": Location(warehouse.spark, csv_path).hidden_entries(),
        "changed_since_loaded": changed,
    }
    warehouse.write_report(SKIPPED_FILES_REPORT, skipped)
    if count := sum(map(len, skipped.values())):
        logger.warning(
            "%d delivered files were not loaded; see %s",
            count,
            warehouse.report(SKIPPED_FILES_REPORT),
        )


def report_raw_table(raw: DataFrame, warehouse: Warehouse) -> dict[str, Any]:
    """Write and return a report of a raw table's row count, column types, nulls and duplicate rows."""
    column_profiles = _profile_data_columns(raw).collect()
    report = {
        "rows": column_profiles[0].total_rows,
        "column_types": {
            column.column_name: column.data_type for column in column_profiles
        },
        "missing_values": {
            column.column_name: column.missing for column in column_profiles
        },
        "total_missing": column_profiles[0].total_missing,
        "duplicate_rows": column_profiles[0].duplicate_rows,
    }
    warehouse.write_report(INGESTION_REPORT, report)
    return report


def _read_delivery_lines(
    spark: SparkSession, data_dir: str, csv_path: str | None
) -> DataFrame:
    if csv_path is None:
        return tables.read_table(spark, data_dir, tables.FILE_LINES)
    return read_csv_lines(spark, csv_path)


def _profile_data_columns(raw: DataFrame) -> DataFrame:
    return profile(raw, [name for name in raw.columns if name not in _POSITION_COLUMNS])
