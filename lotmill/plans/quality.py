"""Jobs that run data quality checks on the stored listings and the dealer feed, and report violations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotmill.config import DEFAULTS, Settings
from lotmill.functions.rules import quality_violations
from lotmill.operators import quality, routing
from lotmill.operators.profiling import invalid_categories
from lotmill.session import run_concurrently, create_small_dataframe
from lotmill.sources import tables
from lotmill.sources.raw import read_raw
from lotmill.sources.tables import LISTING_UPDATES, read_table
from lotmill.sources.warehouse import Warehouse

VALIDATION_REPORT = "validation_report"

_CHECKS_SCHEMA = (
    "dataset string, rule string, status string, violations bigint, details string, "
    "dataset_rows bigint, checks_passed int, overall_status string"
)


def validate_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Validate the stored listings and the dealer feed against the data quality rules.

    Returns one row per table and check (eight per table), with the violation count and a PASS or FAIL status.
    Also writes one JSON report per table. Failed checks are reported without raising an exception.
    """
    warehouse = Warehouse(spark, output_dir)
    datasets = {
        tables.STORED_LISTINGS: tables.nan_to_null(
            tables.read_listings(spark, data_dir)
        ),
        LISTING_UPDATES: read_table(spark, data_dir, LISTING_UPDATES),
    }
    reports = run_concurrently(
        spark, *(partial(quality.validate, df, settings) for df in datasets.values())
    )
    records = []
    for name, report in zip(datasets, reports):
        warehouse.write_report(f"{VALIDATION_REPORT}_{name}", report.to_document())
        summary = {
            "dataset_rows": report.rows,
            "checks_passed": report.passed,
            "overall_status": report.status,
        }
        records += [
            {"dataset": name, **check.to_document(), **summary}
            for check in report.checks
        ]
    return create_small_dataframe(spark, records, _CHECKS_SCHEMA)


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the dealer feed against the listing table's schema and constraints.

    Returns one row per not-null column and one for the primary key, with the violation count and the first
    violating update. Raises `SchemaError` on a column or type mismatch.
    """
    return quality.constraint_violations(read_table(spark, data_dir, LISTING_UPDATES))


def flag_rule_violations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine dealer updates that violate the data quality rules.

    Updates are deduplicated and written to either `accepted_updates` or `quarantined_updates`. Returns the
    IDs of the quarantined updates with their `failed_rules`.
    """
    updates_df = read_table(spark, data_dir, LISTING_UPDATES).distinct()
    rules = quality_violations(settings)
    _, quarantined_df = Warehouse(spark, output_dir).replace_tables(
        {
            "accepted_updates": routing.filter_accepted(updates_df, rules),
            "quarantined_updates": routing.filter_rejected(
                updates_df, rules, "failed_rules"
            ),
        }
    )
    return quarantined_df.select("update_id", "listing_id", "failed_rules")


def find_duplicate_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listing IDs that fail the uniqueness check on the dealer feed.

    Returns one row per duplicated listing ID, including null. `versions` counts the distinct updates for that
    ID; the remaining rows are redeliveries.
    """
    return quality.duplicate_ids(read_table(spark, data_dir, LISTING_UPDATES))


def invalid_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invalid category values that cleaning would replace, so they can be fixed upstream.

    Returns one row per column and invalid value (trimmed and lowercased), with its frequency rank and the row
    number of its first occurrence.
    """
    return invalid_categories(read_raw(spark, data_dir))
