import pytest
from pyspark.sql.functions import lit

from lotmill.errors import SchemaError
from lotmill.operators import quality
from lotmill.plans import quality as jobs
from tests.support import add_parquet_file, frame, listing, rows, update

INVALID_VALUES = {
    "selling_price": -100.0,
    "year": 1950,
    "km_driven": -5.0,
    "brand": " ",
    "fuel": "Steam",
    "transmission": "?",
}


def test_valid_listings_pass_all_checks(spark):
    report = quality.validate(frame(spark, "stored_listings", [listing(1), listing(2)]))
    assert (report.rows, report.passed, report.status) == (2, 8, "PASS")


def test_each_violation_is_detected_by_its_check(spark):
    report = quality.validate(
        frame(
            spark,
            "stored_listings",
            [listing(1), listing(1, **INVALID_VALUES), listing(3)],
        )
    )
    assert [check.violations for check in report.checks] == [1, 1, 1, 1, 1, 1, 1, 0]
    assert (report.passed, report.status) == (1, "FAIL")


def test_details_show_up_to_five_invalid_values_and_null_counts_per_column(spark):
    invalid_rows = [
        listing(None, fuel=f"fuel {min(i, 7)}", year=None) for i in range(9)
    ]
    details = {
        check.rule: check.details
        for check in quality.validate(
            frame(spark, "stored_listings", invalid_rows)
        ).checks
    }
    assert details["valid_fuel_type"].endswith(
        "['fuel 7', 'fuel 0', 'fuel 1', 'fuel 2', 'fuel 3']"
    )
    assert (
        details["no_critical_nulls"] == "9 empty cells in critical columns: {'year': 9}"
    )
    assert details["no_duplicate_ids"].startswith("8 ")
    assert details["valid_year_range"].startswith("0 ")


def test_duplicate_id_check_is_skipped_without_id_column(spark):
    report = quality.validate(
        frame(spark, "stored_listings", [listing(1), listing(1)]).drop("listing_id")
    )
    assert report.status == "PASS"
    assert "skipped" in report.checks[6].details


def test_failed_check_is_reported_without_raising(
    spark, tmp_path, output_dir, warehouse
):
    add_parquet_file(tmp_path, "stored_listings", [listing(1)])
    jobs.validate_listings(
        spark,
        add_parquet_file(tmp_path, "listing_updates", [update(1, 1, fuel=None)]),
        output_dir,
    )
    assert (
        warehouse.read_report("validation_report_stored_listings")["summary"][
            "overall_status"
        ]
        == "PASS"
    )
    report = warehouse.read_report("validation_report_listing_updates")
    assert report["summary"] == {
        "total_checks": 8,
        "passed": 6,
        "failed": 2,
        "overall_status": "FAIL",
    }
    assert report["dataset_shape"] == {"rows": 1, "columns": 14}
    assert report["validation_timestamp"] and len(report["checks"]) == 8


def test_every_update_is_accepted_or_quarantined_once(
    spark, tmp_path, output_dir, warehouse
):
    updates = [update(1, 1), update(2, 1, year=1950)] * 2
    jobs.flag_rule_violations(
        spark, add_parquet_file(tmp_path, "listing_updates", updates), output_dir
    )
    assert rows(warehouse.read_table("accepted_updates")) == [updates[0]]
    assert rows(warehouse.read_table("quarantined_updates")) == [
        {**updates[1], "failed_rules": ["valid_year_range"]}
    ]


def test_constraint_check_raises_on_schema_mismatch(spark):
    updates_df = frame(spark, "listing_updates", [update(1, 1)])
    with pytest.raises(SchemaError, match="owner"):
        quality.constraint_violations(updates_df.drop("owner"))
    with pytest.raises(SchemaError, match="year as bigint, not string"):
        quality.constraint_violations(updates_df.withColumn("year", lit("2018")))
