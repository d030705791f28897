"""Data quality checks for listing tables. Failed checks are reported, never raised as errors."""

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from lotmill.config import DEFAULTS, Settings
from lotmill.functions.conditions import is_true, count_true
from lotmill.functions.dates import utc_day
from lotmill.functions.rules import (
    CRITICAL_COLUMNS,
    FAIL,
    PASS,
    is_valid,
    quality_violations,
    verdict,
)
from lotmill.operators.profiling import stack_records
from lotmill.schemas import LISTING, LISTING_NOT_NULL, require_columns, require_schema
from lotmill.session import run_concurrently

_MAX_EXAMPLES = 5


@dataclass(frozen=True)
class CheckResult:
    """The result of a single quality check."""

    rule: str
    violations: int
    details: str

    @property
    def status(self) -> str:
        return FAIL if self.violations else PASS

    def to_document(self) -> dict[str, Any]:
        return {
            "rule": self.rule,
            "status": self.status,
            "violations": self.violations,
            "details": self.details,
        }


@dataclass(frozen=True)
class QualityReport:
    """The results of all quality checks on one table."""

    rows: int
    columns: int
    checks: tuple[CheckResult, ...]

    @property
    def passed(self) -> int:
        return sum(check.status == PASS for check in self.checks)

    @property
    def status(self) -> str:
        return PASS if self.passed == len(self.checks) else FAIL

    def to_document(self) -> dict[str, Any]:
        total = len(self.checks)
        return {
            "validation_timestamp": datetime.now(UTC).isoformat(),
            "dataset_shape": {"rows": self.rows, "columns": self.columns},
            "summary": {
                "total_checks": total,
                "passed": self.passed,
                "failed": total - self.passed,
                "overall_status": self.status,
            },
            "checks": [check.to_document() for check in self.checks],
        }


def violation_counts(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return a violation count aggregate per row-level rule. `no_critical_nulls` counts null values, not rows."""
    counts = {
        rule: count_if(is_violated)
        for rule, is_violated in quality_violations(settings).items()
    }
    counts["no_critical_nulls"] = zeroifnull(
        F.sum(count_true(isnull(name) for name in CRITICAL_COLUMNS))
    )
    return {rule: count.alias(rule) for rule, count in counts.items()}


def validate(listings: DataFrame, settings: Settings = DEFAULTS) -> QualityReport:
    """Run the eight quality checks: seven in one scan, and the uniqueness check in one shuffle of the ids."""
    require_columns(listings, CRITICAL_COLUMNS, "validation")
    spark = listings.sparkSession
    null_counts = struct(
        *(count_if(isnull(name)).alias(name) for name in CRITICAL_COLUMNS)
    )
    metrics_df = listings.agg(
        F.count("*").alias("rows"),
        null_counts.alias("nulls"),
        *violation_counts(settings).values(),
    )
    metrics, id_check = run_concurrently(
        spark, metrics_df.first, lambda: _check_unique_ids(listings)
    )
    invalid_transmissions, invalid_fuels = run_concurrently(
        spark,
        lambda: (
            _invalid_examples(listings, "transmission")
            if metrics.valid_transmission
            else []
        ),
        lambda: _invalid_examples(listings, "fuel") if metrics.valid_fuel_type else [],
    )
    nulls_by_column = {
        name: count for name, count in metrics.nulls.asDict().items() if count
    }

    def build_result(
        rule: str, description: str, details: object = None
    ) -> CheckResult:
        return CheckResult(
            rule,
            metrics[rule],
            f"{metrics[rule]} {description}" + (f": {details}" if details else ""),
        )

    checks = (
        build_result("positive_price", "rows priced at zero or less"),
        build_result(
            "valid_year_range",
            f"rows built before {settings.min_year} or after {settings.max_year}",
        ),
        build_result("non_negative_mileage", "rows with mileage below zero"),
        build_result("brand_not_empty", "rows without a brand"),
        build_result(
            "valid_transmission",
            "rows without a valid transmission",
            invalid_transmissions,
        ),
        build_result("valid_fuel_type", "rows without a valid fuel", invalid_fuels),
        id_check,
        build_result(
            "no_critical_nulls", "empty cells in critical columns", nulls_by_column
        ),
    )
    return QualityReport(metrics.rows, len(listings.columns), checks)


def repeated_keys(df: DataFrame, keys: list[str]) -> int:
    """Count the duplicate rows beyond the first for each key. Nulls compare as equal."""
    return df.groupBy(*keys).count().agg(zeroifnull(F.sum(col("count") - 1))).first()[0]


def _check_unique_ids(listings: DataFrame) -> CheckResult:
    if "listing_id" not in listings.columns:
        return CheckResult(
            "no_duplicate_ids",
            0,
            "0 repeats; skipped, as there is no listing_id column",
        )
    duplicate_count = repeated_keys(listings, ["listing_id"])
    return CheckResult(
        "no_duplicate_ids",
        duplicate_count,
        f"{duplicate_count} rows repeat a listing_id",
    )


def _invalid_examples(listings: DataFrame, category: str) -> list[str | None]:
    invalid_counts_df = (
        listings.filter(~is_true(is_valid(category))).groupBy(category).count()
    )
    return [
        row[category]
        for row in invalid_counts_df.orderBy(desc("count"), category).take(
            _MAX_EXAMPLES
        )
    ]


def daily_violations(updates: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count updates and rule violations per UTC day of `changed_at`, for batch or streaming input."""
    counts = violation_counts(settings)
    day = utc_day(col("changed_at")).alias("day")
    daily_df = updates.groupBy(day).agg(F.count("*").alias("updates"), *counts.values())
    return daily_df.withColumn("status", verdict(greatest(*counts)))


def constraint_violations(updates: DataFrame) -> DataFrame:
    """Count the dealer updates that would violate the listing table's not-null and primary key constraints."""
    require_schema(updates, LISTING, "loading into the listing table")
    update_id = col("update_id")
    not_null_checks_df = updates.select(
        stack_records(
            [
                {
                    "constraint_type": "not_null",
                    "column_name": name,
                    "violations": count_if(isnull(name)),
                    "first_update_id": F.min(when(isnull(name), update_id)),
                }
                for name in LISTING_NOT_NULL
            ]
        )
    )
    by_listing_id = updates.dropna(subset="listing_id").groupBy("listing_id")
    duplicates_df = by_listing_id.agg(
        (F.count("*") - 1).alias("repeats"), F.min(update_id).alias("update_id")
    ).filter("repeats > 0")
    unique_check_df = duplicates_df.agg(
        lit("unique").alias("constraint_type"),
        lit("listing_id").alias("column_name"),
        zeroifnull(F.sum("repeats")).alias("violations"),
        F.min(update_id).alias("first_update_id"),
    )
    status = verdict(col("violations")).alias("status")
    constraints_df = not_null_checks_df.unionByName(unique_check_df)
    return constraints_df.select(
        "constraint_type", "column_name", "violations", status, "first_update_id"
    )


def duplicate_ids(updates: DataFrame) -> DataFrame:
    """Return the duplicated listing ids with their row counts and number of distinct versions."""
    row_count = F.count("*")
    per_id_df = updates.groupBy("listing_id").agg(
        row_count.alias("row_count"),
        (row_count - 1).alias("violations"),
        count_distinct("update_id").alias("versions"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
    )
    return per_id_df.filter(col("violations") > 0)
