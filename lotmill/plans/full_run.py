"""End-to-end pipeline: ingestion, cleaning, validation, features, forecast tables and training, in order.

Each stage reads upstream tables from the warehouse and overwrites its own outputs, so it can
be rerun independently.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from lotmill.config import DEFAULTS, Settings
from lotmill.models.store import BEST_MODEL
from lotmill.operators.cleaning import standardize_column_names
from lotmill.operators.features import examples_from_features, build_model_examples
from lotmill.operators.quality import validate
from lotmill.plans.cleaning import CLEANING_REPORT, CLEANING_STATISTICS, publish_cleaned
from lotmill.plans.features import CATEGORY_CODES, publish_features
from lotmill.plans.forecasting import publish_series
from lotmill.plans.ingestion import INGESTION_REPORT, load_delivery, report_raw_table
from lotmill.plans.modeling import METRICS_REPORT, publish_best_model
from lotmill.plans.quality import VALIDATION_REPORT
from lotmill.plans.stages import StageMetrics, Run, Stage, run_stages
from lotmill.schemas import LISTING, LINEAGE_COLUMNS, existing_columns
from lotmill.session import create_small_dataframe
from lotmill.sources import tables
from lotmill.sources.scratch import materialize
from lotmill.sources.warehouse import Warehouse

_SERIES_TABLES = (tables.MONTHLY_TABLE, tables.BRAND_MONTHLY_TABLE)
_TABLE_KEYS = {
    tables.RAW_TABLE: ["row_no"],
    tables.CLEANED_TABLE: ["listing_id"],
    tables.FEATURE_TABLE: ["listing_id"],
    tables.MONTHLY_TABLE: ["year_month"],
    tables.BRAND_MONTHLY_TABLE: ["brand", "year_month"],
}
_SUMMARY_SCHEMA = (
    "raw_rows bigint, cleaned_rows bigint, rows_removed bigint, checks_passed int, checks_total int, "
    "validation_status string, total_features int, new_features int, monthly_records bigint, "
    "brand_monthly_records bigint, test_samples bigint, best_model string, best_r2 double, best_mae double, "
    "duration_sec double"
)


def _read_cleaned_listings(run: Run) -> DataFrame:
    cleaned = run.warehouse.read_table(tables.CLEANED_TABLE)
    return cleaned.select(existing_columns(cleaned, LISTING))


def _ingest(run: Run) -> StageMetrics:
    if run.source.path.rstrip("/").endswith(tables.TABLE_SUFFIX):
        delivery = standardize_column_names(
            tables.read_parquet(run.source, "raw delivery")
        )
        raw = run.warehouse.replace_table(tables.RAW_TABLE, delivery)
    else:
        raw = load_delivery(run.source.path, run.warehouse, run.settings.csv)
    return {"raw_rows": report_raw_table(raw, run.warehouse)["rows"]}


def _clean(run: Run) -> StageMetrics:
    raw = run.warehouse.read_table(tables.RAW_TABLE).drop(*LINEAGE_COLUMNS)
    _, step_counts = publish_cleaned(raw, run.warehouse, run.settings)
    rows_in = step_counts[0]["rows_in"]
    rows_out = step_counts[-1]["rows_out"]
    return {"cleaned_rows": rows_out, "rows_removed": rows_in - rows_out}


def _validate(run: Run) -> StageMetrics:
    report = validate(_read_cleaned_listings(run), run.settings)
    run.warehouse.write_report(VALIDATION_REPORT, report.to_document())
    return {
        "checks_passed": report.passed,
        "checks_total": len(report.checks),
        "validation_status": report.status,
    }


def _engineer_features(run: Run) -> StageMetrics:
    listings = _read_cleaned_listings(run)
    column_count = len(publish_features(listings, run.warehouse, run.settings).columns)
    return {
        "total_features": column_count,
        "new_features": column_count - len(listings.columns),
    }


def _build_series(run: Run) -> StageMetrics:
    monthly, by_brand = publish_series(
        _read_cleaned_listings(run), run.warehouse, run.settings
    )
    return {
        "monthly_records": monthly.count(),
        "brand_monthly_records": by_brand.count(),
    }


def _train(run: Run) -> StageMetrics:
    if run.settings.training_only_averages:
        examples = materialize(
            build_model_examples(_read_cleaned_listings(run), run.settings)
        )
    else:
        examples = examples_from_features(
            run.warehouse.read_table(tables.FEATURE_TABLE)
        )
    comparison = publish_best_model(examples, run.warehouse, run.settings)
    best_name = comparison.best.name
    metrics = {
        "best_r2": comparison.metrics[best_name]["r2_score"],
        "best_mae": comparison.metrics[best_name]["mae"],
    }
    return {"test_samples": comparison.test_samples, "best_model": best_name, **metrics}


DATA_STAGES = (
    Stage("ingestion", _ingest, tables=[tables.RAW_TABLE], reports=[INGESTION_REPORT]),
    Stage(
        "cleaning",
        _clean,
        tables=[tables.CLEANED_TABLE],
        csv_exports=[tables.CLEANED_TABLE],
        reports=[CLEANING_REPORT, CLEANING_STATISTICS],
    ),
    Stage("validation", _validate, reports=[VALIDATION_REPORT]),
    Stage(
        "features",
        _engineer_features,
        tables=[tables.FEATURE_TABLE, CATEGORY_CODES],
        csv_exports=[tables.FEATURE_TABLE],
    ),
    Stage(
        "forecast_tables",
        _build_series,
        tables=_SERIES_TABLES,
        csv_exports=_SERIES_TABLES,
    ),
)
ALL_STAGES = (
    *DATA_STAGES,
    Stage("training", _train, reports=[METRICS_REPORT], models=[BEST_MODEL]),
)


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run all six stages on the raw delivery and return a single-row run summary."""
    summary = run_stages(
        _create_run_from_raw_table(spark, data_dir, output_dir, settings), ALL_STAGES
    )
    metrics = {
        name: value
        for result in summary["stages"].values()
        for name, value in result["counts"].items()
    }
    return create_small_dataframe(
        spark, [{**metrics, "duration_sec": summary["duration_sec"]}], _SUMMARY_SCHEMA
    )


def run_data_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run or resume all stages except training, then read back and reconcile the five tables."""
    run = _create_run_from_raw_table(spark, data_dir, output_dir, settings)
    run_stages(run, DATA_STAGES)
    return reconcile(run.warehouse)


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Return the row count, underlying listing count and duplicate key count for each published table."""
    audits = []
    for name, keys in _TABLE_KEYS.items():
        listing_count = F.sum("listing_count") if name in _SERIES_TABLES else count("*")
        per_key = (
            warehouse.read_table(name)
            .groupBy(*keys)
            .agg(count("*").alias("rows"), listing_count.alias("listings"))
        )
        totals = {
            "row_count": F.sum("rows"),
            "listings": F.sum("listings"),
            "repeated_keys": F.sum(col("rows") - 1),
        }
        agg_exprs = [zeroifnull(total).alias(label) for label, total in totals.items()]
        audits.append(per_key.agg(lit(name).alias("table_name"), *agg_exprs))
    return reduce(DataFrame.unionByName, audits)


def _create_run_from_raw_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, settings: Settings
) -> Run:
    return Run(
        tables.table_location(spark, data_dir, tables.RAW_LISTINGS),
        Warehouse(spark, output_dir),
        settings,
    )
