import re

import pytest
from pyspark.sql.functions import col

from lotmill.errors import MissingInputError
from lotmill.operators import reports
from lotmill.plans import reports as jobs
from tests.support import (
    add_parquet_file,
    column,
    frame,
    listing,
    get_physical_plan,
    rows,
    create_partitioned_df,
)


def test_top_brands_breaks_ties_by_name_and_rounds_half_up(spark):
    prices = [("b", 1.0), ("b", 4.0), ("a", 1.0), ("B", 1.0)]
    records = [
        listing(listing_id, brand=brand, selling_price=price)
        for listing_id, (brand, price) in enumerate(prices)
    ]
    top_brands_df = reports.top_brands(
        frame(spark, "stored_listings", records), limit=2
    )
    assert rows(top_brands_df, "rank", "brand", "listing_count", "avg_price") == [
        (1, "b", 2, 3),
        (2, "B", 1, 1),
    ]


def test_equal_prices_share_a_segment_when_quartiles_coincide(spark):
    records = [listing(listing_id) for listing_id in range(9)] + [
        listing(9, selling_price=9000.0)
    ]
    profile_df = reports.by_price_segment(frame(spark, "stored_listings", records))
    assert rows(profile_df, "price_segment", "listing_count") == [
        ("Budget", 9),
        ("Premium", 1),
    ]


def test_histogram_bins_include_lower_edge(spark):
    histogram_df = reports.histograms(
        create_partitioned_df(spark, x=[0.0, 1.0, 1.0, 3.999, 4.0]),
        {"x": col("x")},
        bins=4,
    )
    assert column(histogram_df, "listing_count", by="bin") == [1, 2, 0, 2]


def test_histogram_of_constant_column_has_unit_range(spark):
    histogram_df = reports.histograms(
        create_partitioned_df(spark, x=[7.0, 7.0]), {"x": col("x")}, bins=2
    )
    assert rows(histogram_df, "bin", "lower_edge", "upper_edge", "listing_count") == [
        (1, 6.5, 7, 0),
        (2, 7, 7.5, 2),
    ]


def test_summary_report_includes_column_names_and_statistics(
    spark, tmp_path, output_dir, warehouse
):
    jobs.summarize_stored_listings(
        spark, add_parquet_file(tmp_path, "stored_listings", [listing(1)]), output_dir
    )
    summary = warehouse.read_report("data_summary")
    assert summary["columns"] == list(listing(1))
    assert summary["numeric_stats"]["year"] == {
        "mean": 2018,
        "median": 2018,
        "min": 2018,
        "max": 2018,
        "std": None,
    }
    assert summary["categorical_stats"]["fuel"] == {
        "unique_values": 1,
        "top_values": {"Petrol": 1},
    }


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="cleaned_car_listings"):
        jobs.summarize_stored_listings(spark, str(tmp_path))


def test_brand_trend_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(
        jobs.brand_trend_over_time(spark, small_dir, brands=["Korvane", "Velmora"])
    )
    assert re.search(r"PushedFilters: .*In\(brand, \[Korvane,Velmora\]\)", plan)
    assert (
        "ReadSchema: struct<selling_price:double,brand:string,listing_date:date>"
        in plan
    )
