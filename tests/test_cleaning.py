import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest

from lotmill import Settings
from lotmill.errors import SchemaError
from lotmill.limits import TASK_MAX_ROWS_KEY
from lotmill.operators import cleaning
from lotmill.operators.cleaners import CleaningStatistics, DeliveryCleaner
from lotmill.operators.trimming import trim_until_stable
from lotmill.plans import cleaning as jobs
from tests.support import (
    add_parquet_file,
    assert_same_records,
    column,
    frame,
    message,
    raw,
    read_records,
    rows,
    create_partitioned_df,
)


def test_deduplicate_keeps_first_row_and_treats_nulls_as_equal(spark):
    raw_records = [
        raw(5),
        raw(2),
        raw(3, name="velmora tavik"),
        raw(7, fuel=None),
        raw(9, fuel=None),
    ]
    deduplicated_df = cleaning.deduplicate(frame(spark, "raw_listings", raw_records))
    assert rows(deduplicated_df, "row_no", "copies") == [(2, 2), (3, 1), (7, 2)]


def test_column_names_become_snake_case(spark):
    renamed_df = cleaning.standardize_column_names(
        spark.range(1).selectExpr("1 `Car Name`", "2 `Km. Driven `")
    )
    assert renamed_df.columns == ["car_name", "km_driven"]


def test_column_name_collision_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="km_driven"):
        cleaning.standardize_column_names(
            spark.range(1).selectExpr("1 `Km Driven`", "2 `km-driven`")
        )


def test_names_split_into_brand_and_model(spark):
    expected = {
        "Korvane k40": ("Korvane", "K40"),
        "  a   b  c ": ("A", "B  C"),
        "arvel-doss\tZR-q 4x4": ("Arvel-Doss", "Zr-Q 4X4"),
        "x": ("X", "Unknown"),
        " ": ("Unknown", "Unknown"),
        "NAN nan": (None, None),
        None: (None, "Unknown"),
    }
    actual = rows(
        cleaning.split_names(create_partitioned_df(spark, name=list(expected))),
        "name",
        "brand",
        "model",
    )
    assert {name: (brand, model) for name, brand, model in actual} == expected


def test_nulls_are_imputed_with_median_or_smallest_mode(spark):
    incomplete_df = spark.createDataFrame(
        [
            (2010, 100.0, None, "Petrol", None),
            (2011, None, None, None, None),
            (None, 301.0, None, "Diesel", None),
        ],
        "year bigint, selling_price double, km_driven double, fuel string, owner string",
    )
    fill_values = cleaning.compute_fill_values(incomplete_df)
    assert fill_values == {
        "year": 2010,
        "selling_price": 200.5,
        "km_driven": None,
        "fuel": "Diesel",
        "owner": "Unknown",
    }
    filled_df = cleaning.fill_missing(incomplete_df, fill_values, count_as="filled")
    assert rows(filled_df, "year", "filled", "selling_price") == [
        (2010, 1, 100),
        (2010, 2, 301),
        (2011, 3, 200.5),
    ]


def test_valid_year_range_uses_current_year_setting(spark):
    years_df = create_partitioned_df(spark, year=[1989, 1990, 2025, 2026, 2035, None])
    assert rows(cleaning.filter_valid_ranges(years_df), "year") == [(1990,), (2025,)]
    assert rows(
        cleaning.filter_valid_ranges(years_df, Settings(current_year=2025)), "year"
    ) == [(1990,), (2025,), (2026,)]


def test_valid_mileage_includes_both_bounds(spark):
    mileage_df = create_partitioned_df(
        spark, km_driven=[-500, 0, 1_000_000, 2_000_000, None]
    )
    assert rows(cleaning.filter_valid_ranges(mileage_df), "km_driven") == [
        (0,),
        (1_000_000,),
    ]


def test_zero_iqr_caps_all_prices_to_quartile(spark):
    prices_df = create_partitioned_df(spark, selling_price=[7000.0] * 98 + [5e7, 1.0])
    capped_df = cleaning.cap_prices(prices_df, cleaning.compute_fences(prices_df))
    assert rows(capped_df, "selling_price") == [(7000,)] * 100


def test_categories_are_normalized_or_replaced(spark):
    dirty_df = create_partitioned_df(
        spark,
        row_no=range(5),
        fuel=[" cng", "CNG", "Petrol", "steam", None],
        owner=["nobody"] * 5,
    )
    cleaned_df = cleaning.fix_categories(
        dirty_df, cleaning.compute_category_replacements(dirty_df), count_as="replaced"
    )
    assert column(cleaned_df, "fuel", by="row_no") == [
        "CNG",
        "CNG",
        "Petrol",
        "CNG",
        None,
    ]
    assert rows(cleaned_df, "row_no", "owner", "replaced") == [
        (row_no, "nobody", row_no == 3) for row_no in range(5)
    ]


def test_imputed_dates_are_uniform_and_independent_of_partitioning(spark):
    undated_df = spark.range(20_000).toDF("row_no")
    imputed_dates = column(
        cleaning.impute_dates(undated_df), "listing_date", by="row_no"
    )
    assert imputed_dates == column(
        cleaning.impute_dates(undated_df.repartition(5)), "listing_date", by="row_no"
    )
    assert (min(imputed_dates), max(imputed_dates)) == (
        date(2020, 1, 1),
        date(2024, 12, 30),
    )
    assert all(
        3600 < count < 4400
        for count in Counter(day.year for day in imputed_dates).values()
    )


def test_cleaning_skips_steps_for_missing_columns(spark):
    partial_df = create_partitioned_df(
        spark,
        **{"Selling Price": [300.0, None, 100.0, 100.0, -1.0], "Fuel": ["lpg"] * 5},
    )
    cleaner = DeliveryCleaner(partial_df)
    cleaned_rows = rows(cleaner.listings(), "listing_id", "fuel", "selling_price")
    assert cleaned_rows == [(1, "LPG", 100), (2, "LPG", 100), (3, "LPG", 300)]
    assert {"years", "mileage"}.isdisjoint(
        step["step"] for step in cleaner.step_counts()
    )


def test_cleaning_publishes_table_export_and_report(
    spark, tmp_path, output_dir, warehouse
):
    raw_records = [
        raw(10),
        raw(11),
        raw(12, year=1950),
        raw(
            13, km_driven=math.nan, selling_price=None, owner=None, listing_date="soon"
        ),
        raw(14, fuel="steam"),
    ]
    cleaned_df = jobs.clean_listings(
        spark, add_parquet_file(tmp_path, "raw_listings", raw_records), output_dir
    )
    table_rows = rows(warehouse.read_table("cleaned_car_listings"))
    assert [(row["listing_id"], row["row_no"]) for row in table_rows] == [
        (1, 10),
        (2, 13),
        (3, 14),
    ]
    assert [row["listing_date"] == row["parsed_date"] for row in table_rows] == [
        True,
        False,
        True,
    ]
    assert date(2020, 1, 1) <= table_rows[1]["listing_date"] <= date(2024, 12, 30)
    assert (
        rows(warehouse.read_csv("cleaned_car_listings", dict(cleaned_df.dtypes)))
        == table_rows
    )
    changes_by_step = {
        step["step"]: (step["rows_in"] - step["rows_out"], step["values_changed"])
        for step in warehouse.read_report("cleaning_report")
    }
    assert changes_by_step == {
        "duplicates": (1, 0),
        "fill_numbers": (0, 2),
        "fill_texts": (0, 1),
        "years": (1, 0),
        "mileage": (0, 0),
        "prices": (0, 0),
        "cap_prices": (0, 0),
        "categories": (0, 1),
        "dates": (0, 1),
    }


def test_saved_statistics_apply_to_new_batch(spark, tmp_path, output_dir, warehouse):
    raw_records = [
        raw(row_no, selling_price=1000.0 * row_no, fuel="cng") for row_no in range(1, 6)
    ]
    jobs.cleaning_statistics(
        spark, add_parquet_file(tmp_path, "raw_listings", raw_records), output_dir
    )
    statistics = CleaningStatistics.from_document(
        warehouse.read_report("cleaning_statistics")
    )
    new_batch = [
        message(1, selling_price=None, fuel=None, name=None),
        message(2, selling_price=1e6, fuel="steam"),
    ]
    cleaned_df = statistics.clean(frame(spark, "incoming_listings", new_batch))
    assert rows(cleaned_df, "brand", "fuel", "selling_price") == [
        ("Velmora", "CNG", 3000),
        ("Velmora", "CNG", 7000),
    ]


def test_imputation_reports_fill_values_and_counts(
    spark, tmp_path, output_dir, warehouse
):
    data_dir = add_parquet_file(
        tmp_path,
        "raw_listings",
        [raw(1), raw(2, km_driven=math.nan), raw(3, km_driven=None)],
    )
    jobs.impute_missing_values(spark, data_dir, output_dir)
    report = warehouse.read_report("imputation_report")
    assert report["km_driven"] == {"fill_value": 40000, "cells_filled": 2}
    assert report["fuel"] == {"fill_value": "Petrol", "cells_filled": 0}


def test_quarantine_preserves_all_rows_across_outputs(
    spark, tmp_path, output_dir, warehouse
):
    data_dir = add_parquet_file(
        tmp_path,
        "raw_listings",
        [raw(1), raw(2, year=None, selling_price=0.0), raw(3, year=1989)],
    )
    jobs.quarantine_invalid_listings(spark, data_dir, output_dir)
    assert rows(warehouse.read_table("kept_listings")) == [raw(1)]
    assert rows(warehouse.read_table("quarantined_listings")) == [
        raw(2, year=None, selling_price=0.0, reasons=["invalid_year", "invalid_price"]),
        raw(3, year=1989, reasons=["invalid_year"]),
    ]
    assert warehouse.read_report("quarantine_report") == {
        "invalid_year": 2,
        "invalid_mileage": 0,
        "invalid_price": 1,
    }


def compute_reference_trim_outcomes(records):
    prices_by_year = defaultdict(list)
    for record in records:
        if (
            1990 <= (record["year"] or 0) <= 2025
            and 0 < (record["selling_price"] or 0) < math.inf
        ):
            prices_by_year[record["year"]].append(record["selling_price"])
    outcomes = []
    for year, prices in prices_by_year.items():
        history = [prices]
        while len(history) < 2 or history[-1] != history[-2]:
            q1, q3 = np.quantile(history[-1], [0.25, 0.75]).tolist()
            lower, upper = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            history.append([price for price in history[-1] if lower <= price <= upper])
        inliers = history[-1]
        counts = {
            "year": year,
            "rounds": len(history) - 2,
            "kept": len(inliers),
            "removed": len(prices) - len(inliers),
        }
        outcomes.append(
            {
                **counts,
                "lower_bound": max(lower, 0.0),
                "upper_bound": upper,
                "avg_price": fmean(inliers),
            }
        )
    return outcomes


@pytest.mark.parametrize("rows_per_task", [500_000, 60])
def test_trimming_matches_reference_implementation(
    spark, odd_dir, configure, rows_per_task
):
    configure(TASK_MAX_ROWS_KEY, rows_per_task)
    expected = compute_reference_trim_outcomes(read_records(odd_dir, "raw_listings"))
    assert max(outcome["rounds"] for outcome in expected) > 2
    assert_same_records(rows(jobs.trim_outliers_until_stable(spark, odd_dir)), expected)


def test_trimming_handles_years_exceeding_task_row_limit(spark, configure):
    configure(TASK_MAX_ROWS_KEY, 4)
    prices = {
        2001: [1, *range(100, 110), 105, 105, 117, 150, 400],
        2002: [*range(1, 9)],
        2003: [5, 5, 5, 5, 90],
    }
    raw_records = [
        raw(0, year=year, selling_price=float(price))
        for year in prices
        for price in prices[year]
    ]
    assert_same_records(
        rows(trim_until_stable(frame(spark, "raw_listings", raw_records))),
        compute_reference_trim_outcomes(raw_records),
    )


def test_trimming_handles_empty_input(spark, empty_dir):
    assert rows(jobs.trim_outliers_until_stable(spark, empty_dir)) == []
