"""Jobs that clean a raw delivery, either end to end or one step at a time."""

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull

from lotmill.config import CATEGORIES, DEFAULTS, Settings
from lotmill.functions.rules import range_violations
from lotmill.operators import cleaning, routing
from lotmill.operators.cleaners import DeliveryCleaner
from lotmill.operators.cleaning import NUMERIC_COLUMNS, ROW_NO, STRING_COLUMNS
from lotmill.operators.ingestion import EXTRAS
from lotmill.operators.trimming import trim_until_stable
from lotmill.plans.ingestion import load_delivery, load_lines
from lotmill.schemas import LISTING_DETAILS, LINEAGE_COLUMNS
from lotmill.session import run_concurrently, create_small_dataframe
from lotmill.sources.raw import read_raw
from lotmill.sources.tables import CLEANED_TABLE, FILE_LINES, read_table
from lotmill.sources.warehouse import Warehouse

CLEANING_REPORT = "cleaning_report"
CLEANING_STATISTICS = "cleaning_statistics"
DATE_REPORT = "date_report"

# Date formats known to occur in source files.
SOURCE_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyyMMdd", "dd/MM/yyyy")


def clean_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full cleaning pipeline on a raw delivery and assign listing IDs.

    Steps, in order: deduplicate, derive brand and model, impute missing values with medians and modes, drop invalid
    years, mileages and prices, cap price outliers, standardize categories, and impute dates. IDs are sequential from 1
    in delivery order. Overwrites and returns `cleaned_car_listings`, and writes a CSV export and a report.
    """
    cleaned, _ = publish_cleaned(
        read_raw(spark, data_dir), Warehouse(spark, output_dir), settings
    )
    return cleaned


def clean_delivered_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    settings: Settings = DEFAULTS,
    date_formats: tuple[str, ...] = SOURCE_DATE_FORMATS,
) -> DataFrame:
    """Ingest and clean delivered files, preserving any source columns beyond the nine raw columns.

    Unknown columns are stored as `name=value` in `extras` and are part of the deduplication key. Dates may use
    any format in `date_formats` or the settings. Overwrites `raw_car_listings`, `malformed_lines` and
    `cleaned_car_listings`, and reports how many dates were parsed. Returns the listings with their lineage columns.
    """
    formats = tuple(dict.fromkeys([*date_formats, *settings.date_formats]))
    settings = replace(
        settings, date_formats=formats, csv=replace(settings.csv, keep_extras=True)
    )
    warehouse = Warehouse(spark, output_dir)
    if csv_path is None:
        raw = load_lines(
            read_table(spark, data_dir, FILE_LINES), warehouse, settings.csv
        )
    else:
        raw = load_delivery(csv_path, warehouse, settings.csv)
    cleaned, (*_, date_step) = publish_cleaned(
        cleaning.with_row_no(raw), warehouse, settings
    )
    imputed_count = date_step["rows_changed"]
    warehouse.write_report(
        DATE_REPORT,
        {"parsed": date_step["rows_out"] - imputed_count, "filled": imputed_count},
    )
    return cleaned.select(
        "listing_id",
        *LINEAGE_COLUMNS,
        *LISTING_DETAILS,
        "parsed_date",
        EXTRAS,
        *dict(settings.csv.extra_columns),
    )


def publish_cleaned(
    raw: DataFrame, warehouse: Warehouse, settings: Settings
) -> tuple[DataFrame, list[dict[str, Any]]]:
    """Overwrite the cleaned table, its CSV export and the cleaning reports. Returns the table and per-step counts."""
    cleaner = DeliveryCleaner(raw, settings)
    listings = cleaner.listings()
    cleaned, step_counts = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            CLEANED_TABLE, listings, csv_compression=settings.export_compression
        ),
        cleaner.step_counts,
    )
    warehouse.write_report(CLEANING_REPORT, step_counts)
    warehouse.write_report(CLEANING_STATISTICS, cleaner.statistics.to_document())
    return cleaned, step_counts


def cleaning_step_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows dropped or modified by each cleaning step.

    Returns one row for each of the seven numeric and date steps, with its input, output and changed row
    counts.
    """
    cleaner = DeliveryCleaner(
        read_raw(spark, data_dir), settings, keep=(*NUMERIC_COLUMNS, "listing_date")
    )
    schema = (
        "step_no int, step string, rows_in bigint, rows_out bigint, rows_changed bigint"
    )
    return create_small_dataframe(spark, cleaner.step_counts(), schema)


def cleaning_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute a delivery's imputation and capping statistics, and save them for later batches.

    Returns one row of medians, modes, price quartiles and IQR fences. Load the saved report with
    `CleaningStatistics.from_document`.
    """
    raw = read_raw(spark, data_dir)
    statistics = DeliveryCleaner(
        raw, settings, keep=(*NUMERIC_COLUMNS, *STRING_COLUMNS)
    ).statistics
    Warehouse(spark, output_dir).write_report(
        CLEANING_STATISTICS, statistics.to_document()
    )
    fill_values = statistics.fills
    fences = statistics.fences
    columns = [
        ("median_year", "bigint", fill_values["year"]),
        ("median_price", "double", fill_values["selling_price"]),
        ("median_km", "double", fill_values["km_driven"]),
        *((f"mode_{name}", "string", fill_values[name]) for name in STRING_COLUMNS),
        ("price_q1", "double", fences.q1),
        ("price_q3", "double", fences.q3),
        ("lower_bound", "double", fences.lower),
        ("upper_bound", "double", fences.upper),
    ]
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type, _ in columns)
    return create_small_dataframe(
        spark, [{name: value for name, _, value in columns}], schema
    )


def drop_repeated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw rows on all columns except `row_no`.

    Keeps the row with the lowest `row_no` and records the group size in `copies`. String comparison is exact,
    and nulls compare equal.
    """
    return cleaning.deduplicate(read_raw(spark, data_dir))


def split_listing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract brand and model from the free-text listing name.

    Returns one row per raw row. The first word is the brand and the rest is the model, title-cased or Unknown if absent.
    """
    return cleaning.split_names(read_raw(spark, data_dir)).select(
        ROW_NO, "brand", "model"
    )


def impute_missing_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values with the median for numeric columns and the mode for categorical columns.

    Returns one row per raw row, with a `filled_cells` count. The report lists each column's fill value and
    the number of cells imputed.
    """
    columns = [*NUMERIC_COLUMNS, *CATEGORIES]
    raw = read_raw(spark, data_dir).select(ROW_NO, *columns)
    count_nulls = raw.agg(
        *(count_if(isnull(name)).alias(name) for name in columns)
    ).first
    fill_values, null_counts = run_concurrently(
        spark, lambda: cleaning.compute_fill_values(raw), count_nulls
    )
    report = {
        name: {
            "fill_value": value,
            "cells_filled": 0 if value is None else null_counts[name],
        }
        for name, value in fill_values.items()
    }
    Warehouse(spark, output_dir).write_report("imputation_report", report)
    return cleaning.fill_missing(raw, fill_values, count_as="filled_cells")


def quarantine_invalid_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine raw rows whose year, mileage or price is missing or out of range.

    Splits the input into the `kept_listings` and `quarantined_listings` tables, and reports the
    failure count per rule. Returns the quarantined rows' numeric columns and rejection reasons.
    """
    warehouse = Warehouse(spark, output_dir)
    raw = read_raw(spark, data_dir)
    violations = range_violations(settings)
    _, quarantined = warehouse.replace_tables(
        {
            "kept_listings": routing.filter_accepted(raw, violations),
            "quarantined_listings": routing.filter_rejected(raw, violations),
        }
    )
    failure_counts = quarantined.agg(
        *(count_if(condition).alias(name) for name, condition in violations.items())
    )
    warehouse.write_report("quarantine_report", failure_counts.first().asDict())
    return quarantined.select(ROW_NO, "year", "km_driven", "selling_price", "reasons")


def cap_price_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clip prices to the IQR fences so that outliers do not skew averages.

    Returns one row per raw row with a positive price: the original price, the capped price and the fences.
    """
    price = col("selling_price")
    priced = read_raw(spark, data_dir, where=price > 0)
    fences = cleaning.compute_fences(priced, settings)
    capped_columns = [
        fences.clip(price).alias("capped_price"),
        fences.excludes(price).alias("was_capped"),
    ]
    return priced.select(ROW_NO, price, *capped_columns, *fences.bound_columns())


def standardize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map fuel, seller, transmission and owner to their canonical values.

    Returns one row per raw row. Values that differ only in case or padding are normalized. Invalid values are
    replaced with the column's most frequent valid value and counted in `replaced_cells`. Nulls are preserved.
    """
    raw = read_raw(spark, data_dir).select(ROW_NO, *CATEGORIES)
    return cleaning.fix_categories(
        raw, cleaning.compute_category_replacements(raw), count_as="replaced_cells"
    )


def repair_listing_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing or invalid listing dates so that no row is dropped from the monthly series.

    Rows without a valid yyyy-MM-dd date are flagged as `date_filled` and get a deterministic date derived
    only from `row_no`.
    """
    imputed = cleaning.impute_dates(read_raw(spark, data_dir), ROW_NO, settings)
    return imputed.select(
        ROW_NO,
        "parsed_date",
        isnull("parsed_date").alias("date_filled"),
        "listing_date",
    )


def trim_outliers_until_stable(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Iteratively trim outliers to find the typical price range for each production year.

    Outliers widen the IQR fences used to detect them, so trimming repeats until no rows are removed.
    Returns one row per year with the final fences, the retained and removed row counts, and the trimmed mean.
    """
    return trim_until_stable(read_raw(spark, data_dir), settings)
